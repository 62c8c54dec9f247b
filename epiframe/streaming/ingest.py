"""Streaming ingestion of the message topic into the eight stored tables.

Each micro-batch (``foreachBatch``) parses its messages once, reads every
table's records into typed rows and writes them in one write to
``records/batch_id=N/table_name=T``: the rows that pass the per-record checks
and the per-record rejects (bad JSON, missing key, bad value) with their
reason. The batch folder is overwritten as a whole, so a retried batch
replaces its own output and replaying a batch changes nothing. The write rules (first write,
last write, upsert), the orphan check against the dimension and the
cross-batch ``duplicate`` outcome are applied when the tables are read
(``stored_tables``), over all batches at once. Because ``seq`` orders records
the same way however the topic is cut into batches, the tables equal the
batch answer for any batch split and across restarts. A compaction writes
the same query to a new folder.

Rows never go through the Spark driver: every step is a distributed write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiframe import schemas
from epiframe.operators import envelope, keyed
from epiframe.operators.records import READERS, read_all_records
from epiframe.plans.ingest import (apply_rule, candidate_rows, final_outcomes,
                                   resolve_table_rows)
from epiframe.session import materialize
from epiframe.tables import versions


def _records_path(store: str) -> str:
    return f"{store}/records"


def ingest_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Apply one micro-batch: one write of its typed records, by table.

    The batch goes to its own ``batch_id=N`` folder, replaced as a whole if the
    batch is retried. Rows are rebalanced by table first: small tables get few
    files, and a table that fills the batch is written by several tasks.
    """
    (read_all_records(materialize(envelope.topic_records(batch))).hint("rebalance", "table_name")
     .write.mode("overwrite").partitionBy("table_name")
     .parquet(f"{_records_path(store)}/batch_id={batch_id}"))


def start_ingest(stream: DataFrame, store: str, checkpoint: str,
                 available_now: bool = True, interval: str = "10 seconds",
                 compact_every: int | None = None) -> StreamingQuery:
    """Start the ingest query over a topic stream (``partition, offset,
    timestamp, value``). ``available_now`` drains what is there and stops;
    otherwise a processing-time trigger runs every ``interval``. With
    ``compact_every`` the store is folded into a new compacted base after
    every that many micro-batches, so readers never walk an unbounded number
    of batch folders."""
    def apply(df: DataFrame, batch_id: int) -> None:
        ingest_batch(df, batch_id, store)
        if compact_every and (batch_id + 1) % int(compact_every) == 0:
            compact_store(df.sparkSession, store)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def _committed_records(spark: SparkSession, store: str) -> tuple[DataFrame | None, int | None]:
    """Typed records of the committed state: the newest compacted base plus
    every committed batch after it (a batch still being written is skipped).
    Returns the frame and the last batch id it covers."""
    base_versions = versions(spark, f"{store}/compacted", "upto=")
    base_upto = base_versions[-1] if base_versions else None
    batches = [n for n in versions(spark, _records_path(store))
               if base_upto is None or n > base_upto]
    parts = []
    if base_upto is not None:
        parts.append(spark.read.parquet(f"{store}/compacted/upto={base_upto}"))
    if batches:
        root = _records_path(store)
        parts.append(spark.read.option("basePath", root)
                     .parquet(*[f"{root}/batch_id={n}" for n in batches]).drop("batch_id"))
    if not parts:
        return None, None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    last = batches[-1] if batches else base_upto
    return out, last


# Outcome of stored records that a compaction found beaten by another write.
PASSED_OVER = "passed_over"
RECORD = ["partition", "offset", "position"]


def read_candidates(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """Candidate rows of one table in the committed state, a record once even
    if delivered in two batches."""
    rows, _ = _committed_records(spark, store)
    if rows is None:
        return None
    return (rows.filter((F.col("table_name") == table) & F.col("outcome").isNull())
            .drop("raw").dropDuplicates(["partition", "offset", "position"]))


def _raw_keys(table: str) -> list[str]:
    reader = READERS[table]
    keys = ["collected_at"] if "collected_at" in reader.keys else []
    keys += ["stat_date"] if reader.dated else []
    keys += ["key_text"] if reader.code_path else []
    return keys


def compact_store(spark: SparkSession, store: str) -> str | None:
    """Fold the committed state into a new compacted base and return its path.

    Per table and raw key (time or date, code as written) only the record
    the table's rule could still choose is kept: the first write for snapshot
    tables, the last for the others. Seq columns stay, and records whose code
    is not yet known stay too, so a later batch with an earlier seq, or a
    later dimension row, is still decided exactly as over the whole topic.
    Records that can no longer be chosen stay with the outcome ``passed_over``,
    which table reads skip and reject reports include. Rejects are carried over
    unchanged. The base is written to a new
    ``compacted/upto=N`` folder; nothing is overwritten or removed, and
    readers switch to it once its write has committed. Without new batches the
    present base stays as it is.
    """
    rows, last = _committed_records(spark, store)
    if rows is None:
        return None
    path = f"{store}/compacted/upto={last}"
    if last in versions(spark, f"{store}/compacted", "upto="):
        return path
    rows = rows.dropDuplicates(["partition", "offset", "position", "table_name"])
    parts = [rows.filter(F.col("outcome").isNotNull())]
    for table in schemas.STORED_TABLES:
        reader = READERS[table]
        candidates = rows.filter((F.col("table_name") == table) & F.col("outcome").isNull())
        pick = keyed.first_write if reader.rule == "first" else keyed.last_write
        chosen = pick(candidates, _raw_keys(table))
        parts.append(chosen)
        parts.append(candidates.join(chosen.select(*RECORD), RECORD, "left_anti")
                     .withColumn("outcome", F.lit(PASSED_OVER)).select(*rows.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    out.write.mode("overwrite").partitionBy("table_name").parquet(path)
    return path


def stream_rejects(spark: SparkSession, store: str, country: DataFrame) -> DataFrame:
    """Every rejected record of the committed state with its reason: the
    per-record rejects kept by the batches, plus orphans and duplicates,
    which depend on all batches and are decided here. ``raw`` is kept for
    the per-record rejects; candidates are stored typed, so it is NULL for
    orphans and duplicates."""
    rows, _ = _committed_records(spark, store)
    if rows is None:
        return spark.createDataFrame([], "partition int, offset bigint, position int, "
                                         "table_name string, reason string, raw string")
    rows = rows.dropDuplicates(["partition", "offset", "position", "table_name"])
    parts = [stored_rejects(spark, store)]
    info = rows.filter((F.col("table_name") == "country") & F.col("outcome").isNull())
    for table in schemas.STORED_TABLES:
        candidates = (rows.filter((F.col("table_name") == table)
                                  & (F.col("outcome").isNull() | (F.col("outcome") == PASSED_OVER)))
                      .withColumn("outcome", F.lit(None).cast("string")))
        resolved = final_outcomes(resolve_table_rows(candidates, info, country, table), table)
        parts.append(resolved.filter(F.col("outcome").isin("orphan", "duplicate")).select(
            "partition", "offset", "position", "table_name", F.col("outcome").alias("reason"),
            F.lit(None).cast("string").alias("raw")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stored_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Per-record rejects kept by the stream (bad JSON, missing key, bad value)."""
    rows, _ = _committed_records(spark, store)
    return (rows.filter(F.col("outcome") != PASSED_OVER)
            .select("partition", "offset", "position", "table_name",
                    F.col("outcome").alias("reason"), "raw")
            .dropDuplicates(["partition", "offset", "position", "table_name"]))


def stored_tables(spark: SparkSession, store: str, country: DataFrame) -> dict[str, DataFrame]:
    """The eight stored tables as of the last committed batch, starting from
    the given ``country`` dimension and empty fact tables."""
    info = read_candidates(spark, store, "country")
    out = {}
    for table in schemas.STORED_TABLES:
        rows = read_candidates(spark, store, table)
        if rows is None:
            base = country if table == "country" else spark.createDataFrame(
                [], schemas.TABLES[table])
            out[table] = base.select(*[f.name for f in schemas.TABLES[table].fields])
            continue
        info_rows = info if info is not None else rows.limit(0)
        resolved = resolve_table_rows(rows, info_rows, country, table)
        out[table] = apply_rule(candidate_rows(resolved, table), table,
                                country if table == "country" else None)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def store_report(spark: SparkSession, store: str, country: DataFrame) -> DataFrame:
    """Per table its row count, the sum of its main measure and its rejects.

    One more row, with a NULL table name, counts the rejected messages that
    name no table.
    """
    parts = [spark.range(1).select(F.lit(None).cast("string").alias("table_name"),
                                   F.lit(0).cast("bigint").alias("row_count"),
                                   F.lit(None).cast("decimal(38,0)").alias("total"))]
    for name, df in stored_tables(spark, store, country).items():
        measure = next(c for c in ("cases", "doses", "latest_population") if c in df.columns)
        total = F.sum(F.col(measure).cast("decimal(38,0)")).cast("decimal(38,0)")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("total"))
                     .select(F.lit(name).alias("table_name"), "row_count", "total"))
    tables = parts[0]
    for part in parts[1:]:
        tables = tables.unionByName(part)
    rejects = (stream_rejects(spark, store, country)
               .groupBy(F.col("table_name").alias("rejected_from"))
               .agg(F.count(F.lit(1)).alias("rejects")))
    return (tables.join(rejects, F.col("table_name").eqNullSafe(F.col("rejected_from")), "left")
            .select("table_name", "row_count", "total",
                    F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects")))
