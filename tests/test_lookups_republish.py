"""Lookups with a fallback, and the store published as messages."""

import datetime as dt
import json

from epiframe import schemas
from epiframe.plans import ingest, lookups, republish
from epiframe.tables import read_table
from tests.conftest import data_dir


def _topic(spark, values):
    return spark.createDataFrame([(0, i, None, value) for i, value in enumerate(values)],
                                 schemas.FEED_MESSAGES)


def test_republished_messages_rebuild_every_table(spark):
    root = data_dir("sf0.001")
    messages = republish.topic_republish_job(spark, root).collect()
    topic = _topic(spark, [r.value for r in messages])
    for r in messages:
        data = json.loads(r.value)["data"]
        assert r.n_records == (1 if isinstance(data, dict) else len(data))
    country = ingest.ingest_table(topic, spark.createDataFrame([], schemas.COUNTRY), "country")
    known = country.select("country_code")
    for table in schemas.STORED_TABLES:
        want = read_table(spark, root, table).distinct()
        if "country_code" in want.columns:
            columns = want.columns
            want = want.join(known, "country_code", "left_semi").select(*columns)
        got = ingest.ingest_table(topic, country, table)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), table


def test_lookups_never_mix_store_and_feed(spark):
    # made-up messages: a newer world snapshot, two continents and two country series
    day = {"stat_date": "2021-01-02"}
    topic = _topic(spark, [json.dumps({"type": t, "timestamp": at, "data": data}) for t, at, data in [
        ("realtime_global_stats", 86_400, {"cases": 9}),
        ("continent_stats", 100, [{"continent": "Asia", "cases": 1}, {"continent": "Europe", "cases": 2}]),
        ("continent_stats", 86_400, [{"continent": "Asia", "cases": 3}]),
        ("daily_country_history", 100, [{"country_code": c, "cases": 5, **day} for c in ("AA", "BB")]),
    ]])
    country = spark.createDataFrame([(c, *[None] * 8) for c in ("AA", "BB", "CC")], schemas.COUNTRY)
    store = {t: spark.createDataFrame([], schemas.TABLES[t]) for t in lookups.LOOKUPS.values()}
    store["realtime_global_stats"] = spark.createDataFrame(
        [(dt.datetime(1970, 1, 1), None, cases, *[None] * 10) for cases in (7,)],
        schemas.REALTIME_GLOBAL_STATS)
    store["daily_country_history"] = spark.createDataFrame(
        [(dt.date(2021, 1, 1), "AA", 4, None, None)], schemas.DAILY_COUNTRY_HISTORY)
    got = {(r.lookup, r.entity, str(r.stat_date), r.cases, r.source)
           for r in lookups.lookup_fallback(store, country, topic).collect()}
    assert got == {
        ("world", None, "1970-01-01", 7, "db"),
        ("continents", "Asia", "1970-01-02", 3, "feed"),
        ("continents", "Europe", "1970-01-01", 2, "feed"),
        ("country_history", "AA", "2021-01-01", 4, "db"),
        ("country_history", "BB", "2021-01-02", 5, "feed"),
    }
