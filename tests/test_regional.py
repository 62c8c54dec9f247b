"""Regional queries against their reference SQL."""

import json

import pytest

from epiframe.plans import regional as R
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (R.province_list_job, R.PROVINCE_LIST_SQL),
    (R.city_list_job, R.CITY_LIST_SQL),
    (R.national_summary_job, R.NATIONAL_SUMMARY_SQL),
    (R.national_trend_job, R.NATIONAL_TREND_SQL),
    (R.province_stats_latest_job, R.PROVINCE_STATS_LATEST_SQL),
    (R.province_top_job, R.PROVINCE_TOP_SQL),
    (R.province_map_features_job, R.PROVINCE_MAP_FEATURES_SQL),
    (R.severity_bands_job, R.SEVERITY_BANDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck_cache, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck_cache(scale), sql)


def test_band_limits_are_strict(spark):
    from pyspark.sql import functions as F
    from epiframe.functions import display
    df = spark.createDataFrame([(1000,), (1001,), (100000,), (100001,)], "c bigint")
    got = [r[0] for r in df.select(display.band_of(F.col("c"), display.PROVINCE_LIMITS)).collect()]
    assert got == [1, 2, 4, 5]


def test_summary_uses_the_table_wide_latest_date(spark):
    import datetime as dt
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    stats = spark.createDataFrame(
        [("A", d1, 1, None, 1, 1), ("A", d2, 5, None, 2, 2), ("B", d1, 7, 1, 1, 1)],
        "province_name string, stat_date date, confirmed_count bigint, suspected_count bigint, "
        "cured_count bigint, dead_count bigint")
    row = R.national_summary(stats).collect()
    assert [tuple(r) for r in row] == [(d2, 5, None, 2, 2)]


def test_regional_dashboard_has_every_view(spark):
    out = R.regional_dashboard_job(spark, data_dir("sf0.01"))
    views = {r[0] for r in out.select("view").distinct().collect()}
    assert views == {"summary", "trend", "province_map", "province_layer", "province_top",
                     "severity", "city_latest"}
    layer = out.filter("view = 'province_layer'").collect()
    assert len(layer) == 1
    points = out.filter("view = 'province_map'").count()
    assert len(json.loads(json.loads(layer[0].payload)["geojson"])["features"]) == points
