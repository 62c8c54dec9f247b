"""Audit, thinning and repair of the store, and figures derived from its history."""

import datetime as dt

import pytest

from epiframe import schemas
from epiframe.operators.carry import previous_known
from epiframe.operators.resize import resize_messages
from epiframe.plans import audit, repair, retention, trends
from epiframe.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_dir

JOBS = [
    (audit.store_quality_audit_job, audit.STORE_QUALITY_AUDIT_SQL),
    (retention.snapshot_retention_job, retention.SNAPSHOT_RETENTION_SQL),
    (repair.history_repair_job, repair.HISTORY_REPAIR_SQL),
    (trends.reproduction_number_job, trends.REPRODUCTION_NUMBER_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_job_equals_its_sql(spark, duck_cache, job, sql):
    assert_same(job(spark, data_dir("sf0.01")), duck_cache("sf0.01"), sql)


def test_earlier_values_reach_over_months_and_nulls(spark):
    days = [dt.date(2021, 1, 30), dt.date(2021, 1, 31), dt.date(2021, 2, 1), dt.date(2021, 5, 1)]
    rows = [(key, day, value) for key in ("a", None) for day, value in zip(days, (1, None, None, 4))]
    table = spark.createDataFrame(rows, "k string, day date, v int")
    got = previous_known(table, ["k"], "day", ["v", "day"]).orderBy("k", "day").collect()
    assert [r.previous_v for r in got] == [None, 1, 1, 1] * 2
    assert [r.previous_day for r in got] == [None, *days[:3]] * 2


def test_upkeep_done_twice_changes_nothing_more(spark):
    snapshots = read_table(spark, data_dir("sf0.001"), "realtime_country_stats")
    keys = schemas.KEYS["realtime_country_stats"]
    marked = retention.mark_kept(snapshots, keys)
    kept = marked.where("kept").drop("kept")
    assert marked.count() == snapshots.distinct().count() > kept.count()
    assert retention.mark_kept(kept, keys).where("NOT kept").isEmpty()

    history = read_table(spark, data_dir("sf0.001"), "daily_country_history")
    repaired = repair.history_repair(history, snapshots)
    assert not repaired.where("n_filled > 0").isEmpty()
    assert repair.history_repair(repaired.drop("n_filled"), snapshots).where("n_filled > 0").isEmpty()


def test_empty_tables_give_empty_results(spark):
    nothing = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    facts = {name: nothing[name] for name in audit.FACT_TABLES}
    for result in (audit.audit_findings(facts, nothing["country"]),
                   repair.history_repair(nothing["daily_country_history"],
                                         nothing["realtime_country_stats"]),
                   trends.reproduction_number(nothing["daily_country_history"]),
                   resize_messages(nothing["feed_messages"], 100)):
        assert result.isEmpty()
