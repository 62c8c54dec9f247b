"""Weekly incidence and feed monitoring."""

import datetime as dt

import pytest

from epiframe.plans import monitoring as M
from epiframe.plans import trends as W
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (W.weekly_incidence_job, W.WEEKLY_INCIDENCE_SQL),
    (M.snapshot_history_reconcile_job, M.SNAPSHOT_HISTORY_RECONCILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck_cache, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck_cache(scale), sql)


def test_topic_monitor_counts_records_retries_and_delay(spark):
    # made-up messages: a list sent again the next day, one object, two unusable ones
    noon = dt.datetime(2021, 1, 1, 12, tzinfo=dt.timezone.utc)
    stamp = int(noon.timestamp())
    listed = f'{{"type": "a", "data": [1, {{}}], "timestamp": {stamp}}}'
    single = f'{{"type": "b", "data": {{}}, "timestamp": {stamp}}}'
    sent = [(0, 0, 5, listed), (0, 0, 5, listed), (0, 1, 7, listed), (1, 0, 86_400, listed),
            (1, 1, -1, single), (1, 2, 0, "{"), (1, 3, 0, "{")]
    messages = spark.createDataFrame(
        [(p, o, noon + dt.timedelta(seconds=s), v) for p, o, s, v in sent],
        "partition int, offset long, timestamp timestamp, value string")
    first, second = noon.date(), noon.date() + dt.timedelta(days=1)
    assert {tuple(row) for row in M.topic_monitor(messages).collect()} == {
        (first, "a", 2, 4, 1, 6.0, 7.0), (second, "a", 1, 2, 1, 86_400.0, 86_400.0),
        (first, "b", 1, 1, 0, -1.0, -1.0), (first, None, 2, 0, 1, None, None)}


def test_topic_monitor_counts_every_position_once(spark):
    messages = spark.read.parquet(f"{data_dir('odd')}/feed_messages.parquet")
    total = sum(row.messages for row in M.topic_monitor_job(spark, data_dir("odd")).collect())
    assert total == messages.select("partition", "offset").distinct().count()
