"""Streaming views over the snapshot and province logs.

No watermark anywhere: the source keeps late rows (a snapshot collected days
ago may arrive after newer ones), and a watermark would drop them. State is
kept per key instead:

* ``newest_per_country``: one row per country (``max_by`` on collection time),
  so the state is bounded by the number of countries; each batch writes the
  complete, small result as a new version.
* ``dedup_snapshots``: no state store at all. Each micro-batch is grouped by
  key together with the keys already written for the collection months it
  touches, so nothing grows in memory with the log.
* ``province_daily_totals``: one running sum per date, bounded by the number
  of days; each batch folds the dates it changed into a new version.

Readers open only the newest version folder, found by listing folder names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiframe import schemas
from epiframe.tables import latest_version, versions

SNAPSHOT_KEY = ["collected_at", "country_code"]
#: Rows of one month and micro-batch that are compared and written together.
SLICE_ROWS = 50_000
COUNTS = ["confirmed_count", "suspected_count", "cured_count", "dead_count"]
TOTALS = ["confirmed", "suspected", "cured", "dead"]


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)


# ------------------------------------------------------- newest per country

def newest_per_country(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: each country's row with the greatest collected_at.
    A late (older) row never wins; copies of a key are identical."""
    columns = [f.name for f in schemas.REALTIME_COUNTRY_STATS.fields]
    return (stream.groupBy("country_code")
            .agg(F.max_by(F.struct(*columns), F.col("collected_at")).alias("_row"))
            .select("_row.*"))


def start_newest_per_country(stream: DataFrame, out: str, checkpoint: str,
                             available_now: bool = True, interval: str = "10 seconds"
                             ) -> StreamingQuery:
    def write_version(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    writer = (newest_per_country(stream).writeStream.outputMode("complete")
              .foreachBatch(write_version).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_newest_per_country(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed version (the complete result of the last batch)."""
    return spark.read.schema(schemas.REALTIME_COUNTRY_STATS).parquet(latest_version(spark, out))


# ------------------------------------------------------- snapshot dedup

def first_arrivals(batch: DataFrame, stored: DataFrame | None, spread: list[str],
                   parts: int) -> DataFrame:
    """Keys of ``batch`` not yet stored, one row each. Batch rows and stored
    keys go through one shuffle by the ``spread`` columns, which follow from
    the key, into ``parts`` partitions and one grouping by key: a group with a stored key is dropped, any
    other leaves one row. The row's other columns travel as one struct, so
    Spark groups by sorting and holds no table of wide rows in memory."""
    keys = [*SNAPSHOT_KEY, *spread]
    rest = [c for c in batch.columns if c not in keys]
    rows = batch.select(*keys, F.struct(*rest).alias("_row"), F.lit(False).alias("_stored"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*keys, F.lit(True).alias("_stored")),
                                allowMissingColumns=True)
    return (rows.repartition(parts, *spread).groupBy(*keys)
            .agg(F.first("_row", ignorenulls=True).alias("_row"), F.max("_stored").alias("_stored"))
            .where("NOT _stored").select(*keys, "_row.*"))


def month_slice(slices: dict[int, int]) -> Column:
    """Number of a row's slice within its month, by its key; ``slices`` says how
    many each month has."""
    pairs = [F.lit(x) for pair in slices.items() for x in pair]
    count = F.create_map(*pairs)[F.col("collected_month")] if pairs else F.lit(1)
    return F.pmod(F.hash(*SNAPSHOT_KEY), count)


def start_dedup_snapshots(stream: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True, interval: str = "10 seconds"
                          ) -> StreamingQuery:
    """Append each key's first arrival to ``out/batch_id=N/collected_month=M``.

    Each micro-batch checks its keys only against the collection months it
    touches (partition pruning), so no unbounded key state is kept and a late
    row is checked against its own month however old. Months rather than
    days keep the folder count per batch small when a batch spans a long
    stretch of late rows. A retried batch rewrites its own folder and
    compares only with earlier batches, so a restart from the checkpoint
    emits no key twice.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: append_first_arrivals(batch, batch_id, out))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def append_first_arrivals(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store the keys of one micro-batch that no earlier batch brought."""
    spark = batch.sparkSession
    month = (F.year("collected_at") * 100 + F.month("collected_at")).cast("int")
    rows = batch.select(*schemas.SNAPSHOT_COLUMNS).withColumn("collected_month", month)
    # One number for each month of the micro-batch: bounded by the span of its rows. A busy
    # month is dealt over many tasks, while one of few late rows stays in one file.
    slices = {r[0]: -(-r[1] // SLICE_ROWS) for r in rows.where("collected_month IS NOT NULL")
              .groupBy("collected_month").count().collect()}
    part = month_slice(slices)
    stored = None
    if any(n < batch_id for n in versions(spark, out)):
        stored = (spark.read.parquet(out)
                  .filter((F.col("batch_id") < batch_id)
                          & F.col("collected_month").isin(list(slices)))
                  .withColumn("_slice", part))
    new = first_arrivals(rows.withColumn("_slice", part), stored, ["collected_month", "_slice"],
                         max(1, sum(slices.values())))
    # most columns hold counters that hardly repeat, so dictionaries only cost time
    (new.drop("_slice").write.mode("overwrite").option("parquet.enable.dictionary", "false")
     .partitionBy("collected_month").parquet(f"{out}/batch_id={batch_id}"))


def read_dedup_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """The deduplicated log: every committed batch's first arrivals."""
    columns = [f.name for f in schemas.REALTIME_COUNTRY_STATS.fields]
    committed = versions(spark, out)
    if not committed:
        return spark.createDataFrame([], schemas.REALTIME_COUNTRY_STATS)
    return (spark.read.option("basePath", out)
            .parquet(*[f"{out}/batch_id={n}" for n in committed]).select(*columns))


# ------------------------------------------------------- daily totals

def province_daily_totals(stream: DataFrame) -> DataFrame:
    """Running national sums per date (every row counts; NULLs skipped)."""
    return stream.groupBy("stat_date").agg(
        *[F.sum(c).alias(t) for c, t in zip(COUNTS, TOTALS)])


TOTALS_SCHEMA = "stat_date date, confirmed bigint, suspected bigint, cured bigint, dead bigint"


def start_province_daily_totals(stream: DataFrame, out: str, checkpoint: str,
                                available_now: bool = True, interval: str = "10 seconds"
                                ) -> StreamingQuery:
    """Each batch folds the totals it updated into the previous version and
    writes the result as version ``batch_id=N``; a version holds one row per
    date, so its size is bounded by the number of days. A retried batch
    rewrites its own version from the same previous one."""
    def write_updates(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        updates = df.select(*[F.col(c).cast(t) for c, t in
                              zip(["stat_date", *TOTALS], ["date"] + ["bigint"] * 4)])
        previous = latest_version(spark, out, below=batch_id)
        if previous is not None:
            kept = spark.read.schema(TOTALS_SCHEMA).parquet(previous).join(
                updates.select("stat_date"), "stat_date", "left_anti")
            updates = kept.unionByName(updates)
        updates.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    writer = (province_daily_totals(stream).writeStream.outputMode("update")
              .foreachBatch(write_updates).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_province_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals as of the last committed batch."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(latest_version(spark, out))
