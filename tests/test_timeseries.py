"""Time-series queries against reference SQL, plus hand-made edge cases."""

import datetime as dt

import pytest

from epiframe.operators.timeline import pack_maps, unpack_maps
from epiframe.plans import timeseries as T
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (T.country_history_range_job, T.COUNTRY_HISTORY_RANGE_SQL),
    (T.history_available_range_job, T.HISTORY_AVAILABLE_RANGE_SQL),
    (T.country_history_filled_job, T.COUNTRY_HISTORY_FILLED_SQL),
    (T.global_history_job, T.GLOBAL_HISTORY_SQL),
    (T.vaccine_global_recent_job, T.VACCINE_GLOBAL_RECENT_SQL),
    (T.vaccine_country_filled_job, T.VACCINE_COUNTRY_FILLED_SQL),
    (T.active_series_job, T.ACTIVE_SERIES_SQL),
    (T.timeline_pack_job, T.TIMELINE_PACK_SQL),
    (T.series_pack_job, T.SERIES_PACK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck_cache, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck_cache(scale), sql)


SCHEMA = "country_code string, stat_date date, cases bigint, deaths bigint, recovered bigint"


def d(day):
    return dt.date(2020, 12, 31) + dt.timedelta(days=day)


def test_gap_fill_carries_stored_nulls(spark):
    rows = [("AA", d(1), 1, 1, 3), ("AA", d(3), 2, 2, None), ("AA", d(5), 3, 3, 8)]
    out = T.country_history_filled(spark.createDataFrame(rows, SCHEMA)).orderBy("stat_date")
    assert [r.recovered for r in out.collect()] == [3, 3, None, None, 8]


def test_window_falls_back_to_whole_history(spark):
    rows = [("AA", d(1), 1, 1, 1), ("AA", d(20), 2, 2, 2), ("BB", d(2), 1, 1, 1)]
    out = T.country_history_range(spark.createDataFrame(rows, SCHEMA), d(25), 7)
    assert sorted((r.country_code, r.stat_date) for r in out.collect()) == [
        ("AA", d(20)), ("BB", d(2))]


def test_explicit_range_limits():
    today = dt.date(2023, 3, 9)
    T.check_range(dt.date(2021, 1, 1), dt.date(2021, 12, 31), today)
    T.check_range(dt.date(2019, 12, 1), dt.date(2020, 1, 1), today)
    for start, end in [(dt.date(2021, 1, 1), dt.date(2022, 1, 1)),      # 366 days
                       (dt.date(2021, 1, 2), dt.date(2021, 1, 1)),      # backwards
                       (dt.date(2019, 12, 1), dt.date(2019, 12, 31)),   # before the records
                       (dt.date(2023, 3, 10), dt.date(2023, 3, 11))]:   # after today
        with pytest.raises(ValueError):
            T.check_range(start, end, today)


def test_newest_rows_counts_rows_not_days(spark):
    rows = [(d(i), i, 0, 0) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "stat_date date, cases bigint, deaths bigint, recovered bigint")
    assert T.global_history(df, lastdays=30).count() == 30
    assert T.global_history(df, lastdays="all").count() == 40


def test_pack_then_unpack_gives_back_the_rows(spark):
    hist = spark.read.parquet(data_dir("odd") + "/daily_country_history.parquet")
    packed = pack_maps(hist, ["country_code"], T.MEASURES)
    back = unpack_maps(packed, ["country_code"], T.MEASURES)
    assert back.select("country_code", "stat_date", *T.MEASURES).exceptAll(
        hist.select("country_code", "stat_date", *T.MEASURES)).count() == 0
    assert back.count() == hist.count()
