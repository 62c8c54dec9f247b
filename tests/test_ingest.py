"""Feed ingestion against the plain-Python model of the write rules, plus
small hand-made topics for the edge cases."""

import datetime as dt
import json
import time
from collections import Counter

import pytest

from epiframe import schemas
from epiframe.operators import envelope
from epiframe.plans import ingest as I
from tests import feed_model as M
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def models():
    return {s: M.tables(data_dir(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("table", ["country", "realtime_global_stats", "realtime_country_stats",
                                   "continent_stats", "daily_global_history",
                                   "daily_country_history", "daily_vaccine_global",
                                   "daily_vaccine_country"])
def test_tables_match_the_model(spark, models, scale, table):
    root = data_dir(scale)
    got = I.ingest_table(I._messages(spark, root), I._country(spark, root), table)
    want = sorted(models[scale].get(table, []), key=repr)
    assert _rows(got) == want


@pytest.mark.parametrize("scale", SCALES)
def test_audit_matches_the_model(spark, scale):
    root = data_dir(scale)
    got = {(r.table_name, r.outcome): r.n for r in I.ingest_audit_job(spark, root).collect()}
    assert got == dict(M.audit(root))


@pytest.mark.parametrize("scale", SCALES)
def test_rejects_match_the_model_and_the_audit(spark, scale):
    root = data_dir(scale)
    rejects = I.ingest_rejects_job(spark, root).collect()
    read_out, message_level = M.outcomes(root)
    want = Counter((r[1], r[2], r[3], r[0], r[4]) for r in read_out if r[4] not in ("saved",))
    want.update((p, o, None, t, oc) for t, p, o, oc in message_level if oc == "bad_json")
    got = Counter((r.partition, r.offset, r.position, r.table_name, r.reason) for r in rejects)
    assert got == want
    assert all(r.raw for r in rejects)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_route(spark, scale):
    root = data_dir(scale)
    decoded = envelope.decode(I._messages(spark, root)).collect()
    messages = M.unique_messages(root)
    assert len(decoded) == len(messages)
    by_pos = {(m["partition"], m["offset"]): M.usable(m["value"]) for m in messages}
    for r in decoded:
        doc = by_pos[(r.partition, r.offset)]
        assert r.ok == (doc is not None)
        if doc is not None:
            assert r.type == doc["type"]
            assert json.loads(r.data) == doc.get("data")
            assert r.collected_at == M.collected_at(doc["timestamp"])
    routed = envelope.route_by_type(I._messages(spark, root)).collect()
    recs, _ = M.records(root)
    want = {(p, o, pos): (t, rec) for t, p, o, pos, _, rec in recs}
    assert len(routed) == len(want)
    for r in routed:
        table, rec = want[(r.partition, r.offset, r.position)]
        assert r.table_name == table and json.loads(r.record) == rec


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", [
    "country_dim_extract", "country_snapshot_flatten", "global_snapshot_flatten",
    "continent_snapshot_flatten", "dim_upsert", "snapshot_append", "daily_replace", "fk_split",
    "source_fallback"])
def test_jobs_match_the_model(spark, scale, job):
    root = data_dir(scale)
    want = sorted(getattr(M, job)(root), key=repr)
    assert want
    assert _rows(getattr(I, f"{job}_job")(spark, root)) == want


def _topic(spark, envelopes):
    """A landed topic from (partition, offset, value) triples, made up for the test."""
    rows = [(p, o, dt.datetime(2021, 1, 1), v if isinstance(v, str) else json.dumps(v))
            for p, o, v in envelopes]
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value string")


def _country(spark, codes):
    return spark.createDataFrame(
        [(c, f"Name {c}", None, None, None, None, None, None, None) for c in codes],
        "country_code string, country_name string, iso3 string, geo_id int, latitude double, "
        "longitude double, continent string, flag_url string, latest_population bigint")


def test_first_write_wins_and_types_are_exact(spark):
    snap = lambda code, cases: {"countryInfo": {"iso2": code}, "cases": cases}
    topic = _topic(spark, [
        (0, 1, {"type": "realtime_country_stats", "timestamp": 100, "data": [snap("AA", 1)]}),
        (0, 2, {"type": "realtime_country_stats", "timestamp": 100, "data": [snap("AA", 2)]}),
        (0, 2, {"type": "realtime_country_stats", "timestamp": 100, "data": [snap("AA", 2)]}),
        (0, 3, {"type": "realtime_country_stats", "timestamp": 200,
                "data": [snap("AA", "n/a"), snap("AA", 1.5), snap("ZZ", 3), 7, snap("", 1),
                         snap("AA", None)]}),
    ])
    table = I.ingest_table(topic, _country(spark, ["AA"]), "realtime_country_stats")
    got = {(r.collected_at.year, r.cases) for r in table.collect()}
    assert got == {(1970, 1), (1970, None)}
    audit = {(r.table_name, r.outcome): r.n for r in I.ingest_audit(topic, _country(spark, ["AA"])).collect()}
    assert audit == {("realtime_country_stats", "saved"): 2,
                     ("realtime_country_stats", "duplicate"): 1,
                     ("realtime_country_stats", "bad_value"): 2,
                     ("realtime_country_stats", "orphan"): 1,
                     ("realtime_country_stats", "bad_json"): 1,
                     ("realtime_country_stats", "missing_key"): 1}


def test_unusable_messages_are_counted_and_stop_nothing(spark):
    good = {"countryInfo": {"iso2": "AA"}, "cases": 1}
    topic = _topic(spark, [
        (0, 1, {"type": "realtime_country_stats", "timestamp": 100, "data": [good]}),
        # a list is expected; and a time in microseconds
        (0, 2, {"type": "realtime_country_stats", "timestamp": 100, "data": good}),
        (0, 3, {"type": "realtime_country_stats", "timestamp": 1_600_000_000_000_000, "data": [good]}),
        (0, 4, {"type": "realtime_global_stats", "timestamp": 100, "data": [{"cases": 1}]}),
        (0, 5, {"type": "realtime_country_stats", "timestamp": 200, "data": []}),
    ])
    country = _country(spark, ["AA"])
    outcomes = sorted((r.outcome, r.n) for r in I.ingest_audit(topic, country).collect())
    assert sum(n for _, n in outcomes) == 4 and ("saved", 1) in outcomes
    rejects = {r.offset: r.reason for r in I.ingest_rejects(topic, country).collect()}
    assert rejects == {2: "bad_json", 3: "bad_json", 4: "bad_json"}


def test_last_write_wins_and_dimension_applies_first(spark):
    topic = _topic(spark, [
        (0, 5, {"type": "daily_country_history", "timestamp": 50,
                "data": [{"country_code": "NEW", "stat_date": "1/2/21", "cases": 1}]}),
        (0, 6, {"type": "daily_country_history", "timestamp": 60,
                "data": [{"country_code": "NEW", "stat_date": "2021-01-02", "cases": 2},
                         {"country_code": "NEW", "stat_date": "2/30/21", "cases": 3}]}),
        (1, 1, {"type": "country_info", "timestamp": 70,
                "data": [{"country_code": "NEW", "country_name": "New", "geo_id": 1.5}]}),
        (1, 2, {"type": "country_info", "timestamp": 80,
                "data": [{"country_code": "NEW", "country_name": "Newer"}]}),
    ])
    history = I.ingest_table(topic, _country(spark, ["AA"]), "daily_country_history").collect()
    assert [(r.stat_date, r.country_code, r.cases) for r in history] == [
        (dt.date(2021, 1, 2), "NEW", 2)]
    dim = {r.country_code: r.country_name for r in
           I.ingest_table(topic, _country(spark, ["AA"]), "country").collect()}
    assert dim == {"AA": "Name AA", "NEW": "Newer"}


def test_vaccine_names_resolve_to_codes(spark):
    topic = _topic(spark, [
        (0, 1, {"type": "daily_vaccine_country", "timestamp": 10,
                "data": [{"country_code": " Name AA ", "stat_date": "3/1/21", "doses": 5},
                         {"country_code": "Nowhere", "stat_date": "3/1/21", "doses": 6},
                         {"country_code": "AA", "stat_date": "3/2/21", "doses": None}]}),
    ])
    rows = I.ingest_table(topic, _country(spark, ["AA"]), "daily_vaccine_country").collect()
    assert sorted((r.stat_date.day, r.country_code, r.doses) for r in rows) == [
        (1, "AA", 5), (2, "AA", None)]


def test_prefilter_keeps_a_type_written_with_escapes(spark):
    # the type name below is spelled with a JSON unicode escape on purpose
    value = ('{"type": "realtime\\u005fcountry_stats", "timestamp": 100, '
             '"data": [{"countryInfo": {"iso2": "AA"}, "cases": 4}]}')
    topic = _topic(spark, [(0, 1, value)])
    rows = I.ingest_table(topic, _country(spark, ["AA"]), "realtime_country_stats").collect()
    assert [(r.country_code, r.cases) for r in rows] == [("AA", 4)]
    assert I.country_snapshot_flatten(topic).count() == 1


def test_a_repeated_key_keeps_its_last_value(spark):
    # the repeated "cases" key below is made up for the test
    value = ('{"type": "realtime_country_stats", "timestamp": 100, '
             '"data": [{"countryInfo": {"iso2": "AA"}, "cases": 1, "cases": 2}]}')
    rows = I.ingest_table(_topic(spark, [(0, 1, value)]), _country(spark, ["AA"]),
                          "realtime_country_stats").collect()
    assert [r.cases for r in rows] == [2]


def test_split_writes_accepted_records_and_orphans_apart(spark, tmp_path):
    # a made-up message with a known, an unknown and a missing code
    records = [{"countryInfo": {"iso2": code}} for code in ("AA", "ZZ", None)]
    message = json.dumps({"type": "realtime_country_stats", "data": records, "timestamp": 1})
    spark.createDataFrame([(0, 0, None, message)], schemas.FEED_MESSAGES).write.parquet(
        f"{tmp_path}/feed_messages.parquet")
    spark.createDataFrame([("AA", *[None] * 8)], schemas.COUNTRY).write.parquet(
        f"{tmp_path}/country.parquet")
    split = I.fk_split_job(spark, str(tmp_path))
    assert {(r.country_code, r.is_orphan) for r in split.collect()} == {("AA", False), ("ZZ", True)}
    assert {path.split("is_orphan=")[1].split("/")[0] for path in split.inputFiles()} == {
        "false", "true"}


def test_a_long_message_is_split_in_linear_time(spark):
    records = [{"stat_date": "1/22/20", "country_code": f"C{i}", "cases": i} for i in range(20_000)]
    values = [json.dumps({"type": "daily_country_history", "timestamp": 1, "data": data})
              for data in (records, {"not": "a list"})]
    topic = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                  schemas.FEED_MESSAGES)
    started = time.monotonic()
    got = I.envelope.topic_records(topic).groupBy("message_outcome").count().collect()
    assert {tuple(row) for row in got} == {(None, 20_000), ("bad_json", 1)}
    assert time.monotonic() - started < 30
