"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from epiframe.session import build_session

TABLE_NAMES = [
    "country", "realtime_global_stats", "realtime_country_stats", "continent_stats",
    "daily_global_history", "daily_country_history", "daily_vaccine_global",
    "daily_vaccine_country", "province_info", "province_stats", "city_stats", "feed_messages",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="epiframe-test-")
    session = build_session("local[*]", "epiframe-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache = {}

    def get(scale: str):
        if scale not in cache:
            cache[scale] = duck_views(data_dir(scale))
        return cache[scale]
    return get
