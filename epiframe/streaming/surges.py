"""Alerts for countries whose new cases per day have at least doubled within a week.

The stream keeps each snapshot once on disk, and every micro-batch derives the alerts
anew from what is stored. So a late snapshot may start, join, split or withdraw alerts,
and neither the order of arrival nor a restart matters. A batch reads three columns of
the stored snapshots: choose the trigger interval by how soon an alert must be seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiframe.streaming.snapshots import append_first_arrivals, read_dedup_snapshots
from epiframe.tables import latest_version

#: Outbreaks are judged from this many cases on; few cases double by chance.
MIN_CASES = 1000
MIN_GROWTH = 2.0
#: In microseconds.
WEEK = 7 * 86_400_000_000
ALERTS = ("country_code string, started_at timestamp, last_at timestamp, n_rows bigint, "
          "peak_growth double")


def surge_alerts(snapshots: DataFrame) -> DataFrame:
    """One row per alert: the longest unbroken run of a country's snapshots that each
    show a surge. Repeated snapshots count once; those without cases are ignored.

    Each country's snapshots are shuffled and sorted once and all steps read them in that
    order, in which copies are neighbours; a country has no more of them than there are
    collection times."""
    by_time = Window.partitionBy("country_code").orderBy("at")
    week_older = by_time.rangeBetween(Window.unboundedPreceding, -WEEK)
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    rows = (snapshots.where("cases IS NOT NULL")
            .select("country_code", F.unix_micros("collected_at").alias("at"), "cases")
            .withColumns({"before": F.last(F.struct("at", "cases")).over(week_older),
                          "is_copy": F.lag("at").over(by_time) == F.col("at")})
            .where("is_copy IS NOT TRUE").drop("is_copy")
            .withColumn("long_before", F.last("before").over(week_older)))

    def per_day(later: str, earlier: str) -> F.Column:
        days = (F.col(f"{later}at") - F.col(f"{earlier}at")) / 86.4e9
        return (F.col(f"{later}cases") - F.col(f"{earlier}cases")) / days

    week_ago = per_day("before.", "long_before.")
    growth = F.when((F.col("cases") > MIN_CASES) & (week_ago > 0), per_day("", "before.") / week_ago)
    # surges after the same calm snapshot belong together
    return (rows.withColumn("growth", F.when(growth >= MIN_GROWTH, growth))
            .withColumn("calm", F.last(F.when(F.col("growth").isNull(), F.col("at")),
                                       ignorenulls=True).over(earlier))
            .where("growth IS NOT NULL").groupBy("country_code", "calm")
            .agg(F.timestamp_micros(F.min("at")).alias("started_at"),
                 F.timestamp_micros(F.max("at")).alias("last_at"),
                 F.count(F.lit(1)).alias("n_rows"), F.max("growth").alias("peak_growth"))
            .drop("calm"))


def start_surge_alerts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                       interval: str = "10 minutes") -> StreamingQuery:
    """Keep the alerts below ``out`` current with a stream of country snapshots."""
    def update(batch: DataFrame, batch_id: int) -> None:
        append_first_arrivals(batch.where("cases IS NOT NULL"), batch_id, f"{out}/snapshots")
        alerts = surge_alerts(read_dedup_snapshots(batch.sparkSession, f"{out}/snapshots"))
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def read_surge_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts as of the last finished batch."""
    path = latest_version(spark, f"{out}/alerts")
    return spark.read.schema(ALERTS).parquet(path) if path else spark.createDataFrame([], ALERTS)


SURGE_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT country_code, collected_at AS t, cases FROM realtime_country_stats
           WHERE cases IS NOT NULL),
w AS (SELECT a.*, b.t AS bt, b.cases AS bc FROM s a ASOF LEFT JOIN s b
      ON a.country_code = b.country_code AND a.t - INTERVAL 7 DAY >= b.t),
g AS (
  SELECT w.country_code, w.t, w.cases,
         (w.cases - w.bc) / (epoch_us(w.t) - epoch_us(w.bt)) AS fresh,
         (w.bc - c.bc) / (epoch_us(w.bt) - epoch_us(c.bt)) AS former
  FROM w LEFT JOIN w c ON c.country_code = w.country_code AND c.t = w.bt),
m AS (SELECT *, coalesce(cases > 1000 AND former > 0 AND fresh / former >= 2, false) AS surge FROM g),
r AS (SELECT *, count(*) FILTER (NOT surge) OVER (PARTITION BY country_code ORDER BY t) AS run FROM m)
SELECT country_code, min(t) AS started_at, max(t) AS last_at, count(*) AS n_rows,
       max(fresh / former) AS peak_growth
FROM r WHERE surge GROUP BY country_code, run
"""
