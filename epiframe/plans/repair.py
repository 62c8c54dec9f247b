"""Completing the daily history of countries from their snapshots.

The history feed lacks days, values and whole countries that the snapshots have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.session import run_folder
from epiframe.tables import read_table, write_table

MEASURES = ["cases", "deaths", "recovered"]


def history_repair(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``history`` with missing days and NULL values filled: country_code, stat_date, the
    three measures and ``n_filled``, how many of them came from snapshots.

    A day closes with the newest known value of its snapshots. It is used only if it
    lies between the stored values before and after it, since the measures add up over
    time. Stored values never change. One country has at most one row a day here.
    """
    keys = ["country_code", "stat_date"]
    closing = snapshots.groupBy("country_code", F.to_date("collected_at").alias("stat_date")).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("collected_at"))).alias(f"closing_{c}")
          for c in MEASURES])
    both = history.select(*keys, *MEASURES, F.lit(True).alias("stored")).join(closing, keys, "full")
    in_order = Window.partitionBy("country_code").orderBy("stat_date")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(1, Window.unboundedFollowing)
    limited = both.select("*", *[
        F.when(F.col(c).isNull()
               & F.coalesce(F.col(f"closing_{c}") >= F.last(c, ignorenulls=True).over(before), F.lit(True))
               & F.coalesce(F.col(f"closing_{c}") <= F.first(c, ignorenulls=True).over(after), F.lit(True)),
               F.col(f"closing_{c}")).alias(f"filled_{c}") for c in MEASURES])
    n_filled = sum((F.col(f"filled_{c}").isNotNull().cast("int") for c in MEASURES), F.lit(0))
    return (limited.withColumn("n_filled", n_filled)
            .where(F.col("stored") | (F.col("n_filled") > 0))
            .select(*keys, *[F.coalesce(c, f"filled_{c}").alias(c) for c in MEASURES], "n_filled"))


def history_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the repaired history as a new table and return it as stored."""
    repaired = history_repair(read_table(spark, root, "daily_country_history"),
                              read_table(spark, root, "realtime_country_stats"))
    path = write_table(repaired, run_folder(spark, "repair"), "daily_country_history")
    return spark.read.schema(repaired.schema).parquet(path)


def _filled_sql(c: str) -> str:
    def stored(side: str, pick: str) -> str:
        return (f"(SELECT {pick}(h.{c}, h.stat_date) FROM daily_country_history h WHERE h.{c} IS NOT NULL "
                f"AND h.country_code = k.country_code AND h.stat_date {side} k.stat_date)")
    return (f"CASE WHEN d.{c} IS NULL AND s.{c} >= coalesce({stored('<', 'arg_max')}, s.{c}) "
            f"AND s.{c} <= coalesce({stored('>', 'arg_min')}, s.{c}) THEN s.{c} END AS filled_{c}")


HISTORY_REPAIR_SQL = f"""
WITH s AS (
  SELECT country_code, CAST(collected_at AS DATE) AS stat_date,
         {", ".join(f"arg_max({c}, collected_at) FILTER ({c} IS NOT NULL) AS {c}" for c in MEASURES)}
  FROM realtime_country_stats GROUP BY ALL),
k AS (SELECT country_code, stat_date FROM s UNION SELECT country_code, stat_date FROM daily_country_history),
f AS (
  SELECT k.*, d.country_code IS NOT NULL AS stored, {", ".join(f"d.{c}" for c in MEASURES)},
         {", ".join(_filled_sql(c) for c in MEASURES)}
  FROM k LEFT JOIN s USING (country_code, stat_date)
  LEFT JOIN daily_country_history d USING (country_code, stat_date)),
n AS (SELECT *, CAST({" + ".join(f"(filled_{c} IS NOT NULL)::INT" for c in MEASURES)} AS INT) AS n_filled FROM f)
SELECT country_code, stat_date, {", ".join(f"coalesce({c}, filled_{c}) AS {c}" for c in MEASURES)}, n_filled
FROM n WHERE stored OR n_filled > 0
"""
