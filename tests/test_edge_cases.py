"""Small hand-built inputs with exact answers, one rule each."""

import datetime as dt
import json

from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.operators import envelope, keyed
from epiframe.operators.timeline import timeline_entries
from epiframe.plans import dimension, harmonize, snapshots
from epiframe.tables import read_table
from tests.conftest import data_dir

STATS = ("collected_at timestamp, country_code string, updated bigint, cases bigint, "
         "today_cases bigint, deaths bigint, today_deaths bigint, recovered bigint, "
         "today_recovered bigint, active bigint, critical bigint, tests bigint, population bigint")
COUNTRY = ("country_code string, country_name string, iso3 string, geo_id int, latitude double, "
           "longitude double, continent string, flag_url string, latest_population bigint")


def _stat(day, code, cases, deaths=0):
    return (dt.datetime(2021, 1, day), code, None, cases, None, deaths, None, None, None, None,
            None, None, None)


def _country(spark, rows):
    return spark.createDataFrame(rows, COUNTRY)


def test_month_first_keys_sort_by_date(spark):
    df = spark.createDataFrame([({"10/1/20": 1, "2/1/20": 2, "1/1/21": 3, "junk": 4},)],
                               "m map<string,bigint>")
    got = df.select(timeline_entries(F.col("m")).alias("t")).collect()[0].t
    assert [e.stat_date for e in got] == [dt.date(2020, 2, 1), dt.date(2020, 10, 1),
                                          dt.date(2021, 1, 1)]


def test_harmonize_skips_zero_counters(spark):
    rows = spark.createDataFrame(
        [("legacy", dt.datetime(2021, 1, 1), "AA", 0, 9, "")],
        "src string, collected_at timestamp, country_code string, cases bigint, "
        "total_cases bigint, country string")
    out = harmonize.country_harmonize(rows, _country(spark, [])).collect()[0]
    assert (out.cases, out.deaths, out.critical, out.name) == (9, 0, 0, "AA")


def test_upsert_overwrites_with_null(spark):
    stored = _country(spark, [("AA", "A", None, 1, 10.0, 20.0, None, None, None)])
    update = spark.createDataFrame(
        [("AA", "A2", None, 1, None, 21.0, None, None, None, 5, 0, 0, 0)],
        COUNTRY + ", ts bigint, partition int, offset bigint, position int")
    got = keyed.upsert(stored, update, ["country_code"]).collect()[0]
    assert (got.country_name, got.latitude, got.longitude) == ("A2", None, 21.0)


def test_first_and_last_write_on_one_key(spark):
    rows = spark.createDataFrame([("k", 10, 1, 0, 0, 0), ("k", 20, 2, 0, 0, 0)],
                                 "key string, v int, ts bigint, partition int, offset bigint, "
                                 "position int")
    assert keyed.first_write(rows, ["key"]).collect()[0].v == 10
    assert keyed.last_write(rows, ["key"]).collect()[0].v == 20


def test_coordinate_backfill_needs_both_feed_coordinates(spark):
    country = _country(spark, [("AA", "A", None, 1, 1.0, None, None, None, None),
                               ("BB", "B", None, 2, None, None, None, None, None),
                               ("CC", "C", None, 3, None, 0.0, None, None, None)])
    # a made-up feed message for the test
    data = [{"countryInfo": {"iso2": "AA", "lat": 2, "long": 3}},
            {"countryInfo": {"iso2": "BB", "lat": 2, "long": None}},
            {"countryInfo": {"iso2": "CC", "lat": 0, "long": 5.5}},
            {"countryInfo": {"iso2": "ZZ", "lat": 1, "long": 1}}, {"countryInfo": {}}]
    value = json.dumps({"type": "realtime_country_stats", "timestamp": 100, "data": data})
    topic = spark.createDataFrame([(0, 1, dt.datetime(2021, 1, 1), value)],
                                  "partition int, offset bigint, timestamp timestamp, value string")
    got = {r.country_code: (r.latitude, r.longitude)
           for r in dimension.coord_backfill(country, topic).collect()}
    assert got == {"AA": (2.0, 3.0), "BB": (None, None), "CC": (0.0, 5.5)}
    report = {r.outcome: r.n for r in dimension.coord_backfill_report(country, topic).collect()}
    assert report == {"updated": 2, "feed_lacks_coords": 1, "unknown_country": 1, "no_code": 1}


def test_each_country_keeps_its_own_newest_row(spark):
    stats = spark.createDataFrame([_stat(1, "AA", 1), _stat(2, "AA", 2), _stat(1, "BB", 5),
                                   _stat(1, "BB", 5)], STATS)
    country = _country(spark, [("AA", "A", None, 1, 1.0, 1.0, None, None, None),
                               ("BB", "B", None, 2, 1.0, 1.0, None, None, None)])
    got = {r.country_code: r.cases for r in snapshots.countries_latest(stats, country).collect()}
    assert got == {"AA": 2, "BB": 5}


def test_ranking_caps_and_falls_back_to_cases(spark):
    root = data_dir("sf0.01")
    top = snapshots.countries_top_job(spark, root, n=500, sort_by="tests").collect()
    assert len(top) <= 100
    cases = [r.cases for r in top]
    assert cases == sorted(cases, key=lambda c: (c is None, -(c or 0)))


def test_death_rate_threshold_applies_after_the_newest_row(spark):
    stats = spark.createDataFrame([_stat(1, "AA", 5000, 10), _stat(2, "AA", 1000, 900),
                                   _stat(1, "BB", 2000, 50)], STATS)
    country = _country(spark, [("AA", "A", None, 1, 1.0, 1.0, None, None, None),
                               ("BB", "B", None, 2, 1.0, 1.0, None, None, None)])
    got = [(r.country_code, r.death_rate) for r in
           snapshots.death_rate_top(snapshots.countries_latest(stats, country)).collect()]
    assert got == [("BB", 2.5)]


def test_world_map_drops_zero_coordinates_and_keeps_countries_without_snapshots(spark):
    stats = spark.createDataFrame([_stat(1, "AA", 1)], STATS)
    country = _country(spark, [("AA", "A", None, 1, 1.0, 2.0, None, None, None),
                               ("BB", "B", None, 2, 3.0, 4.0, None, None, None),
                               ("CC", "C", None, 3, 0.0, 4.0, None, None, None)])
    got = {r.country_code: (list(r.coordinates), r.cases)
           for r in snapshots.world_map_features(country, stats).collect()}
    assert got == {"AA": ([2.0, 1.0], 1), "BB": ([4.0, 3.0], None)}


def test_encode_then_decode_gives_back_the_rows(spark, tmp_path):
    stats = read_table(spark, data_dir("odd"), "realtime_country_stats")
    envelope.encode(stats, "realtime_country_stats", "collected_at",
                    ("country_code",)).write.parquet(str(tmp_path / "messages"))
    messages = spark.read.parquet(str(tmp_path / "messages"))
    assert messages.filter(F.col("n_records") == 0).count() == 0
    record = spark.createDataFrame([], schemas.REALTIME_COUNTRY_STATS).schema.simpleString()
    flat = (messages.select(F.from_json("value", f"struct<type: string, timestamp: bigint, "
                                                 f"data: array<{record}>>").alias("m"))
            .select(F.explode("m.data").alias("r")).select("r.*"))
    distinct = stats.distinct()
    assert flat.exceptAll(distinct).count() == 0 and distinct.exceptAll(flat).count() == 0


def test_map_layer_as_one_feature_collection(spark):
    from epiframe.functions.display import feature_collection
    stats = spark.createDataFrame([_stat(1, "AA", 1)], STATS)
    country = _country(spark, [("AA", "A", None, 1, 1.0, 2.0, None, None, None),
                               ("BB", "B", None, 2, 3.0, 4.0, None, None, None)])
    doc = json.loads(feature_collection(snapshots.world_map_features(country, stats),
                                        "country_code").collect()[0].geojson)
    assert doc["type"] == "FeatureCollection"
    assert [f["properties"]["country_code"] for f in doc["features"]] == ["AA", "BB"]
    assert doc["features"][1]["geometry"] == {"type": "Point", "coordinates": [4.0, 3.0]}
    assert doc["features"][1]["properties"]["cases"] is None
    empty = feature_collection(snapshots.world_map_features(country.limit(0), stats),
                               "country_code").collect()[0].geojson
    assert json.loads(empty) == {"type": "FeatureCollection", "features": []}


def test_landed_response_fields_of_the_wrong_type_are_null(spark, tmp_path):
    from epiframe.sources.feed import read_landed_responses
    folder = tmp_path / "responses" / "topic_partition=0" / "topic_offset=7"
    folder.mkdir(parents=True)
    # a made-up landed response: a numeric name, text in a count, a non-object element
    (folder / "part-0.json").write_text(json.dumps(
        [{"country": 12, "countryInfo": {"iso2": "AA", "lat": 1}, "cases": "n/a", "deaths": 3},
         7, {"country": "Bee", "countryInfo": {"iso2": 5}}]))
    (tmp_path / "responses" / "topic_partition=0" / "topic_offset=8").mkdir()
    (tmp_path / "responses" / "topic_partition=0" / "topic_offset=8" / "part-0.json").write_text(
        '[{"country": "trunc')
    rows = sorted(tuple(r) for r in read_landed_responses(spark, str(tmp_path / "responses")).collect())
    assert rows == [(0, 7, 0, None, "AA", 1.0, None, None, 3),
                    (0, 7, 2, "Bee", None, None, None, None, None)]


def test_backfill_takes_the_last_element_of_a_code(spark):
    country = _country(spark, [("AA", "A", None, 1, None, None, None, None, None)])
    # made-up feed elements: the same code twice, the later one without coordinates
    data = [{"countryInfo": {"iso2": "AA", "lat": 2, "long": 3}},
            {"countryInfo": {"iso2": "AA", "lat": None, "long": 3}}]
    value = json.dumps({"type": "realtime_country_stats", "timestamp": 100, "data": data})
    topic = spark.createDataFrame([(0, 1, dt.datetime(2021, 1, 1), value)],
                                  "partition int, offset bigint, timestamp timestamp, value string")
    got = [(r.latitude, r.longitude) for r in dimension.coord_backfill(country, topic).collect()]
    assert got == [(None, None)]
