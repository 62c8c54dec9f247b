"""Health of the feed: topic traffic, and agreement between its two country feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions import jsonval as jv
from epiframe.operators.envelope import parse_envelopes
from epiframe.operators.latest import latest_per_key
from epiframe.tables import read_table


def topic_monitor(messages: DataFrame) -> DataFrame:
    """Messages, records, retries and delay per append day and message type.

    A retry repeats the whole text of an earlier message. Messages are first
    summed up per text and day, so a text sent a million times is one row a day
    when its first sending is looked for. The delay is that of the append
    behind the envelope's time, in seconds. Unusable messages have no type.
    """
    parsed = parse_envelopes(messages.dropDuplicates(["partition", "offset"]))
    payload = F.col("payload")
    records = F.when(jv.is_object(payload), 1).otherwise(
        F.coalesce(F.size(F.try_variant_get(payload, "$", "array<variant>")), F.lit(0)))
    delay = F.unix_micros("timestamp") / 1e6 - F.col("ts")
    sendings = (parsed.select(
        F.to_date("timestamp").alias("day"), "type", F.sha2("value", 256).alias("text"),
        F.when(payload.isNull(), 0).otherwise(records).alias("records"), delay.alias("delay"),
        F.struct("timestamp", "partition", "offset").alias("place"))
        .groupBy("text", "day", "type")
        .agg(F.count("*").alias("messages"), F.sum("records").alias("records"),
             F.sum("delay").alias("delay"), F.max("delay").alias("max_delay"),
             F.min("place").alias("place")))
    first = F.min("place").over(Window.partitionBy("text")) == F.col("place")
    return (sendings.withColumn("fresh", first.cast("int")).groupBy("day", "type")
            .agg(F.sum("messages").alias("messages"), F.sum("records").alias("records"),
                 (F.sum("messages") - F.sum("fresh")).alias("retries"),
                 (F.sum("delay") / F.sum("messages")).alias("mean_delay"),
                 F.max("max_delay").alias("max_delay")))


def snapshot_history_reconcile(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Each country's last snapshot of a day beside its daily history row.

    ``status`` tells whether a side has no row (``no_history``,
    ``no_snapshot``), both agree (``equal``; NULL agrees with NULL) or not
    (``differs``). Differences are snapshot minus history.
    """
    keys = ["country_code", "stat_date"]
    closing = latest_per_key(snapshots.withColumn("stat_date", F.to_date("collected_at")), keys,
                             [F.desc("collected_at")])

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.col("cases").alias(f"{name}_cases"),
                           F.col("deaths").alias(f"{name}_deaths"), F.lit(True).alias(name))

    both = side(closing, "snapshot").join(side(history, "history"), keys, "full")
    same = [F.col(f"snapshot_{c}").eqNullSafe(F.col(f"history_{c}")) for c in ("cases", "deaths")]
    status = (F.when(F.col("history").isNull(), "no_history")
              .when(F.col("snapshot").isNull(), "no_snapshot")
              .when(same[0] & same[1], "equal").otherwise("differs"))
    compared = [column for c in ("cases", "deaths") for column in (
        F.col(f"snapshot_{c}"), F.col(f"history_{c}"),
        (F.col(f"snapshot_{c}") - F.col(f"history_{c}")).alias(f"{c}_diff"))]
    return both.select(*keys, *compared, status.alias("status"))


def topic_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    return topic_monitor(read_table(spark, root, "feed_messages"))


def snapshot_history_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_history_reconcile(read_table(spark, root, "realtime_country_stats"),
                                      read_table(spark, root, "daily_country_history"))


SNAPSHOT_HISTORY_RECONCILE_SQL = """
WITH dated AS (
  SELECT DISTINCT country_code, CAST(collected_at AS DATE) AS stat_date, collected_at, cases, deaths
  FROM realtime_country_stats),
s AS (
  SELECT * FROM dated d WHERE collected_at = (
    SELECT max(collected_at) FROM dated e
    WHERE e.country_code = d.country_code AND e.stat_date = d.stat_date))
SELECT coalesce(s.country_code, h.country_code) AS country_code,
       coalesce(s.stat_date, h.stat_date) AS stat_date,
       s.cases AS snapshot_cases, h.cases AS history_cases, s.cases - h.cases AS cases_diff,
       s.deaths AS snapshot_deaths, h.deaths AS history_deaths, s.deaths - h.deaths AS deaths_diff,
       CASE WHEN h.country_code IS NULL THEN 'no_history'
            WHEN s.country_code IS NULL THEN 'no_snapshot'
            WHEN s.cases IS NOT DISTINCT FROM h.cases AND s.deaths IS NOT DISTINCT FROM h.deaths
              THEN 'equal'
            ELSE 'differs' END AS status
FROM s FULL JOIN daily_country_history h
  ON s.country_code = h.country_code AND s.stat_date = h.stat_date
"""
