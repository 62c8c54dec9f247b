"""Tables maintained by the topic stream, batch by batch, against the plain model."""

import pytest
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.operators import envelope
from epiframe.operators.records import read_all_records
from epiframe.sources.feed import topic_stream
from epiframe.streaming import table_store as S
from epiframe.tables import read_table
from tests import feed_model as M
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """A store fed in two runs from one checkpoint: records arrive out of order, and
    the first ones arrive again."""
    root, folder = data_dir("odd"), str(tmp_path_factory.mktemp("ingest"))
    messages = read_table(spark, root, "feed_messages")
    S.create_store(f"{folder}/store", read_table(spark, root, "country"))
    late = F.hash("partition", "offset") % 3 == 0
    for arriving in ([messages.where(~late)], [messages.where(late), messages.where(~late)]):
        for part in arriving:
            part.coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        stream = topic_stream(spark, f"{folder}/topic", max_files_per_trigger=1)
        S.start_ingest(stream, f"{folder}/store", f"{folder}/checkpoint").awaitTermination()
    return f"{folder}/store"


def test_tables_on_disk_equal_the_model(spark, run):
    model = M.tables(data_dir("odd"))
    for name, rows in S.read_tables(spark, run).items():
        assert _rows(rows) == sorted(model.get(name, []), key=repr), name


def test_every_refused_record_is_kept_once(spark, run):
    read_out, messages = M.outcomes(data_dir("odd"))
    want = [(r[1], r[2], r[3], r[0], r[4]) for r in read_out if r[4] != "saved"]
    want += [(p, o, None, t, outcome) for t, p, o, outcome in messages if outcome == "bad_json"]
    assert _rows(S.read_rejects(spark, run).drop("raw")) == sorted(want, key=repr)


def test_a_batch_rewrites_only_the_parts_it_touches(spark, run):
    before = S.read_current(spark, run)
    message = ('{"type": "daily_vaccine_global", "timestamp": 1, '
               '"data": [{"stat_date": "2/3/21", "doses": 1}]}')
    batch = spark.createDataFrame([(9, 9, None, message)],
                                  "partition int, offset bigint, timestamp timestamp, value string")
    for _ in range(2):  # the second time it is run again after a failure
        S.apply_batch(batch, 3, run)
        after = S.read_current(spark, run)
        assert {place for place in after if after[place] != before.get(place)} == {
            ("daily_vaccine_global", "2021-02")}
    with pytest.raises(ValueError):
        S.apply_batch(batch, 1, run)


def test_copies_and_later_writes_are_told_apart_in_one_shuffle(spark):
    # made-up messages: the second one writes the same continent and time again
    value = '{"type": "continent_stats", "timestamp": 1, "data": [{"continent": "Asia", "cases": %d}]}'
    messages = spark.createDataFrame([(0, i, None, value % i) for i in range(2)], schemas.FEED_MESSAGES)
    rows = read_all_records(envelope.topic_records(messages)).withColumn("code", F.col("key_text"))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    decided = S._decide(rows.unionByName(rows))
    assert _rows(decided.select("offset", "shelf", "outcome", "cases")) == [
        (0, "continent_stats", None, 0), (1, "rejects", "duplicate", 1)]
    # whole rows once, keys and write order once
    assert decided._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
