"""Snapshot queries against their reference SQL, at two scales and on the
table copy that carries nulls, repeated rows and repeated keys."""

import pytest

from epiframe import schemas
from epiframe.plans import snapshots as S
from epiframe.streaming import snapshots as SS
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (S.countries_latest_job, S.COUNTRIES_LATEST_SQL),
    (S.countries_top_job, S.COUNTRIES_TOP_SQL),
    (S.death_rate_top_job, S.DEATH_RATE_TOP_SQL),
    (S.continents_latest_job, S.CONTINENTS_LATEST_SQL),
    (S.global_latest_job, S.GLOBAL_LATEST_SQL),
    (S.country_search_job, S.COUNTRY_SEARCH_SQL),
    (S.world_map_features_job, S.WORLD_MAP_FEATURES_SQL),
    (S.marker_scale_job, S.MARKER_SCALE_SQL),
    (S.kpi_report_job, S.KPI_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck_cache, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck_cache(scale), sql)


def test_a_busy_month_is_dealt_over_many_files_and_quiet_ones_are_not(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(SS, "SLICE_ROWS", 100, raising=False)
    names = [f.name for f in schemas.REALTIME_COUNTRY_STATS.fields]

    def log(first, last):
        """One snapshot a minute in March, one in April for every hundredth, each twice."""
        ids = spark.range(first, last).selectExpr("id", "explode(array(1, 2)) AS copy")
        at = "timestamp'2021-{}-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS collected_at"
        counts = [f"id AS {n}" for n in names[2:]]
        march = ids.selectExpr(at.format("03"), "'DE' AS country_code", *counts)
        april = ids.where("id % 100 = 0").selectExpr(at.format("04"), "'FR' AS country_code", *counts)
        return march.unionByName(april)

    out = f"{tmp_path}/out"
    SS.append_first_arrivals(log(0, 1000), 0, out)
    SS.append_first_arrivals(log(500, 1500), 1, out)
    for batch in (0, 1):
        files = {m: len(list(tmp_path.glob(f"out/batch_id={batch}/collected_month={m}/*.parquet")))
                 for m in (202103, 202104)}
        assert files[202103] >= 5 and files[202104] == 1
    got = sorted(map(tuple, SS.read_dedup_snapshots(spark, out).collect()))
    assert got == sorted(map(tuple, log(0, 1500).distinct().collect()))
