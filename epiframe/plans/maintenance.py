"""Stored-table maintenance: compaction, typed round trips, reconciling counts
and the ingest monitor.

Compaction turns the append-only country snapshot log (copies included) into
one row per (collected_at, country_code), written to a **new** folder
partitioned by collection date so date filters prune whole folders. It never
overwrites the folder being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.session import run_folder
from epiframe.tables import read_table, read_typed, table_path

SNAPSHOT_KEY = ["collected_at", "country_code"]


def compact_snapshots(stats: DataFrame) -> DataFrame:
    """One row per key. Copies of a key are identical rows, so the
    distinct-on-key aggregate (partially applied before its shuffle) is exact."""
    return stats.dropDuplicates(SNAPSHOT_KEY)


def write_compacted(stats: DataFrame, folder: str) -> str:
    """Write the compacted log partitioned by collection date; return its path.

    Rows are rebalanced by date before the write, so each date folder gets few
    files, while a date that holds an outsized share of rows is split.
    """
    path = f"{folder.rstrip('/')}/realtime_country_stats_compacted"
    compacted = compact_snapshots(stats).withColumn(
        "collected_date", F.to_date(F.col("collected_at")))
    (compacted.hint("rebalance", "collected_date").write.mode("errorifexists")
     .partitionBy("collected_date").parquet(path))
    return path


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    columns = [f.name for f in schemas.REALTIME_COUNTRY_STATS.fields]
    return spark.read.parquet(path).select(*columns)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def roundtrip_report(name: str, original: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row: counts on both sides and whether they are equal as multisets
    with the same column names and types (NULLs compare equal here).

    Equality is checked with ``exceptAll`` both ways, which counts repeats;
    it is a distributed anti join, not a driver-side comparison.
    """
    same_schema = [(f.name, f.dataType) for f in original.schema.fields] == \
        [(f.name, f.dataType) for f in read_back.schema.fields]
    written = original.agg(F.count(F.lit(1)).alias("rows_written"))
    read = read_back.agg(F.count(F.lit(1)).alias("rows_read"))
    if same_schema:
        diff = original.exceptAll(read_back).unionAll(read_back.exceptAll(original))
        differing = diff.agg(F.count(F.lit(1)).alias("_diff"))
    else:
        differing = original.sparkSession.range(1).select(F.lit(1).cast("bigint").alias("_diff"))
    return (written.crossJoin(read).crossJoin(differing)
            .select(F.lit(name).alias("table_name"), "rows_written", "rows_read",
                    (F.col("_diff") == 0).alias("identical")))


def ingest_stats(world: DataFrame, countries: DataFrame, world_history: DataFrame,
                 country_history: DataFrame) -> DataFrame:
    """One-row monitor: distinct-key counts of snapshots and history, and the
    newest world collection time. Every part is a one-row aggregate."""
    g = world.agg(F.count_distinct("collected_at").alias("global_count"),
                  F.max("collected_at").alias("last_collected_at"))
    c = (countries.select(*SNAPSHOT_KEY).distinct()
         .agg(F.count(F.lit(1)).alias("country_count")))
    h1 = world_history.agg(F.count_distinct("stat_date").alias("_h1"))
    h2 = (country_history.select("stat_date", "country_code").distinct()
          .agg(F.count(F.lit(1)).alias("_h2")))
    return (g.crossJoin(c).crossJoin(h1).crossJoin(h2)
            .select(F.col("global_count").cast("bigint"), F.col("country_count").cast("bigint"),
                    (F.col("global_count") + F.col("country_count")).cast("bigint")
                    .alias("message_count"),
                    (F.col("_h1") + F.col("_h2")).cast("bigint").alias("history_count"),
                    "last_collected_at"))


# ---------------------------------------------------------------- jobs

def compact_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    path = write_compacted(read_table(spark, root, "realtime_country_stats"),
                           run_folder(spark, "compaction"))
    return read_compacted(spark, path)


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts({name: read_table(spark, root, name)
                             for name in schemas.STORED_TABLES})


def table_io_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every stored table to its own folder, read it back with its
    declared schema and compare."""
    folder = run_folder(spark, "roundtrip")
    reports = []
    for name in schemas.STORED_TABLES:
        original = read_typed(spark, root, name)
        original.write.mode("errorifexists").parquet(table_path(folder, name))
        reports.append(roundtrip_report(name, original, read_typed(spark, folder, name)))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def ingest_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_stats(read_table(spark, root, "realtime_global_stats"),
                        read_table(spark, root, "realtime_country_stats"),
                        read_table(spark, root, "daily_global_history"),
                        read_table(spark, root, "daily_country_history"))


# ------------------------------------------------- reference SQL (DuckDB)

COMPACT_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM realtime_country_stats"

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in schemas.STORED_TABLES)

INGEST_STATS_SQL = """
WITH g AS (SELECT count(DISTINCT collected_at) AS gc, max(collected_at) AS last FROM realtime_global_stats),
c AS (SELECT count(*) AS cc FROM (SELECT DISTINCT collected_at, country_code FROM realtime_country_stats)),
h AS (SELECT (SELECT count(DISTINCT stat_date) FROM daily_global_history)
           + (SELECT count(*) FROM (SELECT DISTINCT stat_date, country_code FROM daily_country_history)) AS hc)
SELECT gc AS global_count, cc AS country_count, gc + cc AS message_count, hc AS history_count,
       last AS last_collected_at
FROM g, c, h
"""
