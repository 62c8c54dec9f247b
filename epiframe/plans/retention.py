"""Thinning the snapshot tables, which otherwise grow without end.

Recent snapshots stay. Of each earlier day only an entity's last one stays, which is
what the daily figures need; the others move to an archive.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.session import run_folder
from epiframe.tables import read_table, table_path

SNAPSHOT_TABLES = ["realtime_global_stats", "realtime_country_stats", "continent_stats"]
AS_OF = dt.datetime(2023, 3, 10, tzinfo=dt.timezone.utc)
KEEP_DAYS = 60


def mark_kept(rows: DataFrame, keys: list[str], as_of: dt.datetime = AS_OF,
              keep_days: int = KEEP_DAYS) -> DataFrame:
    """The distinct snapshots with ``kept``: whether they are of the last ``keep_days``
    days before ``as_of``, or their entity's last of that UTC day. ``keys`` are those of
    the table; a row whose counters are NULL counts like any other."""
    entity = [k for k in keys if k != "collected_at"]
    one_day = Window.partitionBy(*entity, F.to_date("collected_at"))
    recent = F.col("collected_at") >= F.lit(as_of - dt.timedelta(days=keep_days))
    return rows.dropDuplicates(keys).withColumn(
        "kept", recent | (F.col("collected_at") == F.max("collected_at").over(one_day)))


def read_snapshots(spark: SparkSession, folder: str, name: str, kept: bool = True) -> DataFrame:
    """The thinned table ``name`` or, if not ``kept``, its archive."""
    rows = spark.read.schema(f"{schemas.TABLES[name].toDDL()}, kept boolean").parquet(
        table_path(folder, name))
    return rows.where(F.col("kept") == kept).drop("kept")


def thin_snapshots(spark: SparkSession, root: str, folder: str, as_of: dt.datetime = AS_OF,
                   keep_days: int = KEEP_DAYS) -> None:
    """Write the three tables of ``root`` to ``folder``, which must be new: each in one
    pass, rows that stay and archived ones in separate folders (``read_snapshots``)."""
    for name in SNAPSHOT_TABLES:
        (mark_kept(read_table(spark, root, name), schemas.KEYS[name], as_of, keep_days)
         .write.partitionBy("kept").parquet(table_path(folder, name)))


def snapshot_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Thin the three tables and return all kept snapshots in one layout."""
    folder = run_folder(spark, "retention")
    thin_snapshots(spark, root, folder)
    kept = []
    for name in SNAPSHOT_TABLES:
        entity = next((F.col(k) for k in schemas.KEYS[name] if k != "collected_at"),
                      F.lit(None).cast("string"))
        kept.append(read_snapshots(spark, folder, name).select(
            F.lit(name).alias("table_name"), entity.alias("entity"), "collected_at", "updated",
            "cases", "deaths", "recovered", "active"))
    return reduce(DataFrame.unionByName, kept)


SNAPSHOT_RETENTION_SQL = """
WITH s AS (
  SELECT DISTINCT 'realtime_global_stats' AS table_name, NULL AS entity, collected_at, updated,
         cases, deaths, recovered, active FROM realtime_global_stats
  UNION ALL
  SELECT DISTINCT 'realtime_country_stats', country_code, collected_at, updated, cases, deaths,
         recovered, active FROM realtime_country_stats
  UNION ALL
  SELECT DISTINCT 'continent_stats', continent, collected_at, updated, cases, deaths, recovered,
         active FROM continent_stats)
SELECT * FROM s
QUALIFY collected_at >= TIMESTAMP '2023-01-09 00:00:00'
     OR row_number() OVER (PARTITION BY table_name, entity, CAST(collected_at AS DATE)
                           ORDER BY collected_at DESC) = 1
"""
