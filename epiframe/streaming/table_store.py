"""The eight stored tables, kept up to date on disk while the topic streams in.

Every micro-batch leaves the tables complete under their write rules, so readers
only read. A table is stored in parts: one per month of its time key, one for the
dimension. A batch reads and rewrites the parts that its records touch and no
others. Stored rows keep their write order, so it doesn't matter in which batch a
record arrives.

Layout below the store's folder::

    versions/batch_id=N/shelf=S/part=P   rows that batch N wrote
    current/batch_id=N                   which version of every part counts after batch N

``current`` is written last and switches all tables at once. A batch that is run
again starts from what stood before it and replaces its own output. Nothing that a
reader may hold is overwritten.

Besides the tables there are two shelves. ``waiting`` holds records of countries that
the dimension lacks; they are looked at again when dimension records arrive.
``rejects`` gains every record that is refused or that loses to an earlier write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from epiframe import schemas
from epiframe.operators import envelope
from epiframe.operators.envelope import SEQ
from epiframe.operators.records import READERS, key_columns, read_all_records, resolve_codes
from epiframe.session import materialize
from epiframe.tables import latest_version, read_typed, versions, write_table

WAITING, REJECTS = "waiting", "rejects"
RECORD = ["partition", "offset", "position"]
LATEST = 2 ** 63 - 1
CURRENT = "shelf string, part string, version bigint"


def row_layout(spark: SparkSession) -> StructType:
    """One layout for the rows of all tables; columns of other tables are NULL."""
    nothing = spark.createDataFrame([], schemas.FEED_MESSAGES)
    layout = read_all_records(envelope.topic_records(nothing)).schema
    return StructType(layout.fields).add("code", StringType())


def create_store(store: str, country: DataFrame) -> None:
    """A new store that holds the given ``country`` table and seven empty ones. Country
    names in vaccine records are always looked up in the given table."""
    write_table(country, f"{store}/start", "country")
    rows = country.select(F.lit("country").alias("table_name"), F.col("country_code").alias("code"),
                          *[f.column for f in READERS["country"].fields])
    nothing = country.sparkSession.createDataFrame([], row_layout(country.sparkSession))
    _write_version(nothing.unionByName(rows, allowMissingColumns=True)
                   .withColumn("shelf", F.lit("country")).withColumn("part", F.lit("all")), store, -1)
    _write_current(country.sparkSession, store, -1, {("country", "all"): [-1]})


def _write_version(rows: DataFrame, store: str, batch_id: int) -> None:
    (rows.hint("rebalance", "shelf", "part").write.mode("overwrite").partitionBy("shelf", "part")
     .parquet(f"{store}/versions/batch_id={batch_id}"))


def _write_current(spark: SparkSession, store: str, batch_id: int, current: dict) -> None:
    rows = [(*place, version) for place, found in current.items() for version in found]
    spark.createDataFrame(rows, CURRENT).coalesce(1).write.mode("overwrite").parquet(
        f"{store}/current/batch_id={batch_id}")


def read_current(spark: SparkSession, store: str, below: int | None = None) -> dict:
    """Versions that count, by (shelf, part): one for a table's part, any number for
    the other shelves. Bounded by tables times months, plus one entry per batch with
    rejects."""
    path = latest_version(spark, f"{store}/current", below)
    if path is None:
        raise ValueError(f"{store} is no store; create_store makes one")
    current: dict[tuple[str, str], list[int]] = {}
    for shelf, part, version in spark.read.schema(CURRENT).parquet(path).collect():
        current.setdefault((shelf, part), []).append(version)
    return current


def _read_places(spark: SparkSession, store: str, current: dict, places,
                 layout: StructType) -> DataFrame:
    paths = [f"{store}/versions/batch_id={version}/shelf={shelf}/part={part}"
             for shelf, part in places for version in current.get((shelf, part), [])]
    return spark.read.schema(layout).parquet(*paths) if paths else spark.createDataFrame([], layout)


def _part(table: Column) -> Column:
    month = F.date_format(F.coalesce("stat_date", "collected_at"), "yyyy-MM")
    return F.when(table == "country", "all").otherwise(month)


def _with_codes(rows: DataFrame, codes: DataFrame, start: DataFrame) -> DataFrame:
    """Stored key and outcome of all records; country codes are looked up in ``codes``."""
    table = F.col("table_name")
    coded = [name for name, reader in READERS.items() if reader.needs_known_code]
    named = [name for name, reader in READERS.items() if reader.resolve_names]
    return (resolve_codes(rows.where(table.isin(coded)), READERS[coded[0]], codes, None)
            .unionByName(resolve_codes(rows.where(table.isin(named)), READERS[named[0]], None, start))
            .unionByName(rows.where(F.coalesce(~table.isin(coded + named), F.lit(True)))
                         .withColumn("code", F.col("key_text"))))


def _decide(rows: DataFrame) -> DataFrame:
    """Give each row its shelf: of all rows with one key the first or last write stays
    in its table. Later writes of a snapshot become duplicates; earlier ones of the
    other tables have served and go.

    A record delivered again equals its stored row and counts once. Both have the same
    key, so the rows are shuffled and sorted once to drop copies and to find the winner."""
    table = F.col("table_name")
    first = [name for name, reader in READERS.items() if reader.rule == "first"]
    # rows of the given dimension have no write order and give way to every update
    order = F.struct(*[F.when(table.isin(first), F.col(c)).otherwise(
        F.coalesce(-F.col(c), F.lit(LATEST))).alias(c) for c in SEQ])
    moment = F.when(table == "country", "").otherwise(
        F.coalesce(F.col("stat_date").cast("string"), F.col("ts").cast("string")))
    keyed = rows.select("*", moment.alias("_moment"), F.coalesce("code", F.lit("")).alias("_key"),
                        order.alias("_order"))
    keys = ["table_name", "_moment", "_key"]
    best = keyed.groupBy(*keys).agg(F.min("_order").alias("_best"))
    record = [*keys, *RECORD]
    rest = F.struct(*[c for c in keyed.columns if c not in record])
    once = (keyed.repartition(*keys).groupBy(*record).agg(F.first(rest).alias("_row"))
            .select(*record, "_row.*"))
    wins = F.col("_order") == F.col("_best")
    return (once.join(best, keys).where(wins | table.isin(first))
            .withColumn("outcome", F.when(~wins, "duplicate"))
            .withColumn("shelf", F.when(wins, table).otherwise(REJECTS))
            .drop("_moment", "_key", "_order", "_best"))


def apply_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Bring the stored tables up to date with one micro-batch."""
    spark = batch.sparkSession
    if any(version > batch_id for version in versions(spark, f"{store}/current")):
        raise ValueError(f"{store} is ahead of batch {batch_id}: it belongs to another checkpoint")
    current = read_current(spark, store, below=batch_id)
    start = read_typed(spark, f"{store}/start", "country")
    rows = read_all_records(materialize(envelope.topic_records(batch)))
    layout = StructType(rows.schema.fields).add("code", StringType())
    arrived = rows.where((F.col("table_name") == "country") & F.col("outcome").isNull())
    waiting = [place for place in current if place[0] == WAITING]
    if waiting and not arrived.isEmpty():
        rows = rows.unionByName(_read_places(spark, store, current, waiting, layout).drop("code")
                                .withColumn("outcome", F.lit(None).cast("string")))
        current = {place: found for place, found in current.items() if place[0] != WAITING}
    codes = (_read_places(spark, store, current, [("country", "all")], layout).select("code")
             .unionByName(arrived.select(F.col("key_text").alias("code"))).distinct()
             .withColumnRenamed("code", "country_code"))
    resolved = materialize(_with_codes(rows, codes, start))

    new = resolved.where("outcome IS NULL")
    touched = [tuple(row) for row in new.select(
        "table_name", _part(F.col("table_name")).alias("part")).distinct().collect()]
    stored = _read_places(spark, store, current, touched, layout)
    refused = resolved.where("outcome IS NOT NULL").withColumn(
        "shelf", F.when(F.col("outcome") == "orphan", WAITING).otherwise(REJECTS))
    table_row = F.col("shelf").isin(schemas.STORED_TABLES)
    _write_version(_decide(stored.unionByName(new)).unionByName(refused).withColumn(
        "part", F.when(table_row, _part(F.col("table_name"))).otherwise("all")), store, batch_id)

    written = {(REJECTS, "all"), (WAITING, "all")} & _places(spark, store, batch_id)
    for place in written:
        current[place] = [*current.get(place, []), batch_id]
    _write_current(spark, store, batch_id, current | {place: [batch_id] for place in touched})


def _places(spark: SparkSession, store: str, batch_id: int) -> set[tuple[str, str]]:
    """The shelves beside the tables that a batch wrote to."""
    jvm = spark.sparkContext._jvm
    folder = f"{store}/versions/batch_id={batch_id}"
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration())
    return {(shelf, "all") for shelf in (WAITING, REJECTS)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/shelf={shelf}"))}


def start_ingest(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                 interval: str = "10 seconds") -> StreamingQuery:
    """Maintain the tables of ``store`` (see ``create_store``) from a topic stream.
    A store belongs to one checkpoint."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, store)))
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def read_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The eight tables after the last finished batch, as they lie on disk."""
    current, tables, layout = read_current(spark, store), {}, row_layout(spark)
    for name in schemas.STORED_TABLES:
        rows = _read_places(spark, store, current, [p for p in current if p[0] == name],
                            layout)
        fields = [F.col(f.column) for f in READERS[name].fields]
        tables[name] = rows.select(*key_columns(READERS[name]), *fields).select(
            *schemas.TABLES[name].fieldNames())
    return tables


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Every record refused so far, once, with its position and reason. The JSON text
    is kept for those that could not be read."""
    current = read_current(spark, store)
    places = [place for place in current if place[0] in (WAITING, REJECTS)]
    rows = _read_places(spark, store, current, places, row_layout(spark))
    return (rows.select(*RECORD, "table_name", F.col("outcome").alias("reason"), "raw")
            .dropDuplicates([*RECORD, "table_name"]))
