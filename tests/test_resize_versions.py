"""Splitting of large messages, and the store whose tables change together."""

import json

import pytest
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.operators.resize import resize_messages
from epiframe.plans import ingest, versioned
from epiframe.session import run_folder
from epiframe.tables import read_table
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_parts_keep_every_element_and_the_limit(spark):
    # made-up messages: odd elements, wide characters, one huge element, other payloads
    data = [1, None, "é" * 40, [2], {"a": "\"}],"}, "x" * 300, {"b": 1.5}, "y" * 30]
    texts = [json.dumps({"type": "t\"}", "timestamp": 5, "data": d}, ensure_ascii=False)
             for d in (data, data[:1] * 2, ["z" * 200], {"c": "z" * 200})]
    texts += ["{" * 200, "", json.dumps({"data": ["z" * 90] * 2})]
    topic = spark.createDataFrame([(0, i, None, t) for i, t in enumerate(texts)] * 2,
                                  schemas.FEED_MESSAGES)
    parts = {}
    for row in resize_messages(topic, 120).orderBy("offset", "part").collect():
        parts.setdefault(row.offset, []).append(row)
        assert row.part == len(parts[row.offset]) - 1
        assert row.n_bytes == len(row.value.encode())
    for i, text in list(enumerate(texts))[1:]:
        assert [p.value for p in parts[i]] == [text]
    read = [json.loads(p.value) for p in parts[0]]
    assert sum((r["data"] for r in read), []) == data
    assert {(r["type"], r["timestamp"]) for r in read} == {("t\"}", 5)}
    assert all(p.n_bytes <= 120 or len(r["data"]) == 1 for p, r in zip(parts[0], read))
    frame = len(parts[0][0].value.encode()) - len(json.dumps(
        read[0]["data"], ensure_ascii=False, separators=(",", ":")).encode()) + 2
    assert all(a.n_bytes + b.n_bytes - frame + 1 > 120 for a, b in zip(parts[0], parts[0][1:]))


def test_consumers_store_the_same_from_parts(spark):
    topic = read_table(spark, data_dir("sf0.001"), "feed_messages")
    country = read_table(spark, data_dir("sf0.001"), "country")
    parts = resize_messages(topic, 4096)
    resent = parts.select("partition", (F.col("offset") * 100_000 + F.col("part")).alias("offset"),
                          F.lit(None).cast("timestamp").alias("timestamp"), "value")
    assert parts.count() > topic.count()
    for table in ("daily_country_history", "realtime_country_stats"):
        assert _rows(ingest.ingest_table(resent, country, table)) == \
            _rows(ingest.ingest_table(topic, country, table))


@pytest.fixture(scope="module")
def store(spark):
    folder = run_folder(spark, "versions-test")
    with pytest.raises(ValueError):
        versioned.read_store(spark, folder)
    versioned.publish(spark, folder, {name: read_table(spark, data_dir("sf0.001"), name).distinct()
                                      for name in schemas.STORED_TABLES})
    return folder


def _all_rows(tables):
    return {name: _rows(rows) for name, rows in tables.items()}


def test_store_switches_all_tables_at_once(spark, store):
    reader = versioned.read_store(spark, store)
    first = _all_rows(reader)
    broken = reader | {"daily_vaccine_country": reader["daily_vaccine_country"].withColumn(
        "doses", F.raise_error(F.lit("stopped")).cast("bigint"))}
    with pytest.raises(Exception, match="stopped"):
        versioned.publish(spark, store, broken | {"country": reader["country"].limit(0)})
    assert _all_rows(versioned.read_store(spark, store)) == first
    with pytest.raises(ValueError):
        versioned.roll_back(spark, store)

    topic = read_table(spark, data_dir("sf0.001"), "feed_messages")
    country = reader["country"]
    versioned.reload_store(spark, store, topic)
    reloaded = _all_rows(versioned.read_store(spark, store))
    for table in ("country", "continent_stats", "daily_country_history", "daily_vaccine_country"):
        assert reloaded[table] == _rows(ingest.ingest_table(topic, country, table)), table
    assert set(first["realtime_country_stats"]) < set(reloaded["realtime_country_stats"])
    assert _rows(versioned.read_store_rejects(spark, store)) == \
        _rows(ingest.ingest_rejects(topic, country))
    assert _all_rows(reader) == first

    versioned.reload_store(spark, store, topic)
    assert _all_rows(versioned.read_store(spark, store)) == reloaded
    versioned.roll_back(spark, store)
    versioned.roll_back(spark, store)
    assert _all_rows(versioned.read_store(spark, store)) == first
