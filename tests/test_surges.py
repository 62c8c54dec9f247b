"""Surge alerts over the stored snapshots and while they stream in."""

import datetime as dt

from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.streaming import surges
from epiframe.streaming.snapshots import table_stream
from epiframe.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_dir


def test_alerts_equal_their_sql_after_a_restart(spark, duck_cache, tmp_path):
    log = read_table(spark, data_dir("sf0.01"), "realtime_country_stats")
    late = F.hash("collected_at", "country_code") % 3 == 0
    for rows in (log.where(~late), log.where(late).unionByName(log.limit(50))):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        stream = table_stream(spark, f"{tmp_path}/log", schemas.REALTIME_COUNTRY_STATS)
        surges.start_surge_alerts(stream, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    alerts = surges.read_surge_alerts(spark, f"{tmp_path}/out")
    assert alerts.count() > 0
    assert_same(alerts, duck_cache("sf0.01"), surges.SURGE_ALERTS_SQL)


def test_copies_count_once_and_countries_are_shuffled_once(spark):
    # made-up cases: slow growth, then a surge of two snapshots
    cases = {1: 1000, 8: 1100, 15: 1200, 22: 5000, 23: 6000}
    rows = [(code, dt.datetime(2021, 1, day), n) for code in ("AA", None) for day, n in cases.items()]
    rows += [("AA", dt.datetime(2021, 1, 24), None)]
    log = spark.createDataFrame(rows * 2, "country_code string, collected_at timestamp, cases bigint")
    alerts = surges.surge_alerts(log)
    assert alerts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(a)[:4] for a in alerts.collect()} == {
        (code, dt.datetime(2021, 1, 22), dt.datetime(2021, 1, 23), 2) for code in ("AA", None)}
    assert alerts.count() == 2
    assert alerts.dtypes == spark.createDataFrame([], surges.ALERTS).dtypes
