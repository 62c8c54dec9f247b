"""Maintenance and dimension jobs against reference SQL, and their laws."""

import pytest

from epiframe.plans import dimension as DM
from epiframe.plans import maintenance as MT
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (DM.coord_missing_job, DM.COORD_MISSING_SQL),
    (DM.coord_coverage_job, DM.COORD_COVERAGE_SQL),
    (MT.compact_snapshots_job, MT.COMPACT_SNAPSHOTS_SQL),
    (MT.table_row_counts_job, MT.TABLE_ROW_COUNTS_SQL),
    (MT.ingest_stats_job, MT.INGEST_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck_cache, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck_cache(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roundtrip_is_identical(spark, scale):
    rows = MT.table_io_roundtrip_job(spark, data_dir(scale)).collect()
    assert len(rows) == 8
    assert all(r.identical and r.rows_written == r.rows_read for r in rows)


def test_compacting_twice_changes_nothing(spark, tmp_path):
    once = MT.compact_snapshots_job(spark, data_dir("odd"))
    path = MT.write_compacted(once, str(tmp_path))
    twice = MT.read_compacted(spark, path)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
