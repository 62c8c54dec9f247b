"""Topic envelopes ``{type, data, timestamp}``: decode, split into records, encode.

A landed topic holds one row per record as the stream source delivers it:
``partition, offset, timestamp, value``. The same (partition, offset) may be
delivered twice (overlapping archives); the copies are identical, so one is
kept. The envelope is parsed once into a VARIANT; payloads stay variants
until a table's reader picks its fields.

Write order: every record carries ``seq`` = (envelope timestamp, partition,
offset, position in the payload). That is arrival order for one producer on
one partition and is stable under replay, so first-write and last-write
rules give the same answer however the topic is split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import jsonval as jv

# Message type -> stored table it writes. Every other type writes nothing.
TABLE_OF_TYPE = {
    "country_info": "country",
    "realtime_global_stats": "realtime_global_stats",
    "realtime_country_stats": "realtime_country_stats",
    "continent_stats": "continent_stats",
    "daily_global_history": "daily_global_history",
    "daily_country_history": "daily_country_history",
    "daily_vaccine_global": "daily_vaccine_global",
    "daily_vaccine_country": "daily_vaccine_country",
}
# The one type whose payload is a single object rather than a list.
OBJECT_PAYLOAD_TYPE = "realtime_global_stats"

SEQ = ["ts", "partition", "offset", "position"]


TYPE_OF_TABLE = {table: message_type for message_type, table in TABLE_OF_TYPE.items()}


def messages_of_types(messages: DataFrame, types: list[str]) -> DataFrame:
    """Messages that may be of one of ``types``: a cheap text test applied in
    the scan, before the dedup shuffle and the JSON parse.

    It keeps a superset: a JSON string can spell a letter or an underscore
    only literally or as a ``\\u`` escape, so a message whose type is one of
    ``types`` contains that name as text or contains a ``\\u`` escape. The
    exact type test still runs after parsing.
    """
    keep = F.col("value").contains("\\u")
    for message_type in types:
        keep = keep | F.col("value").contains(message_type)
    return messages.filter(keep)


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies of a position are identical.

    The dedup is partially applied in every map task before its shuffle, so
    a message delivered many times (even a third of the topic) reaches the
    reducer as at most one row per map task. Parsing runs after the exchange,
    on partitions AQE sizes from the shuffled bytes.
    """
    return messages.select("partition", "offset", "value").dropDuplicates(["partition", "offset"])


# The last second of the year 9999. Later times are milli- or microseconds sent
# by mistake, which no timestamp can hold.
LAST_SECOND = 253_402_300_799


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """The given columns, then ok, type, ts, payload (variant) and collected_at.

    ``ok`` means the value is a JSON object with a string ``type`` and an
    integer ``timestamp`` in seconds up to the year 9999; otherwise type, ts
    and payload are NULL.
    """
    j = F.try_parse_json(F.col("value"))
    parsed = messages.select("*", j.alias("_j"))
    type_text = jv.typed(jv.get(F.col("_j"), "$.type"), jv.STRING, "string")
    stamp = jv.typed(jv.get(F.col("_j"), "$.timestamp"), jv.INTEGER, "bigint")
    ok = type_text.isNotNull() & stamp.between(-LAST_SECOND, LAST_SECOND)
    return (parsed
            .select(*messages.columns, ok.alias("ok"),
                    F.when(ok, type_text).alias("type"), F.when(ok, stamp).alias("ts"),
                    F.when(ok, jv.get(F.col("_j"), "$.data")).alias("payload"))
            .withColumn("collected_at", F.timestamp_seconds(F.col("ts"))))


def decode(messages: DataFrame) -> DataFrame:
    """Envelope fields per message, the payload kept as JSON text."""
    env = parse_envelopes(unique_messages(messages))
    return env.select("partition", "offset", "ok", "type", "collected_at",
                      F.to_json(F.col("payload")).alias("data"))


def table_name_of(type_col: F.Column) -> F.Column:
    expr = None
    for message_type, table in TABLE_OF_TYPE.items():
        cond = type_col == message_type
        expr = F.when(cond, table) if expr is None else expr.when(cond, table)
    return expr


def split_records(env: DataFrame) -> DataFrame:
    """One row per record of a table type and one per other message.

    Columns: partition, offset, position, table_name, ts, collected_at, rec
    (variant), message_outcome, raw_message.

    The world snapshot payload is one object at position 0; the other seven
    table types carry a list, each element one record (non-objects included,
    so a reader can reject them). A message that is not usable or whose payload
    has the wrong shape (``bad_json``), or of another type (``ignored``), gives
    one row with a NULL position, so audits can count it.
    """
    payload = F.col("payload")
    is_table = F.col("ok") & F.col("type").isin(list(TABLE_OF_TYPE))
    is_single = F.col("type") == OBJECT_PAYLOAD_TYPE
    records = F.when(is_table,
                     F.when(is_single, F.when(jv.is_object(payload), F.array(payload)))
                     .otherwise(F.try_variant_get(payload, "$", "array<variant>")))
    table = F.when(F.col("ok"), F.coalesce(table_name_of(F.col("type")), F.col("type")))
    # The outcome is decided once per message, in columns of its own below the
    # explode; decided beside it, the payload would be converted for every record.
    # The explode takes an expression: of a plain column Spark would first ask whether
    # it is empty, below the parse, and parse every message dozens of times for that.
    usable = F.col("ok") & (~is_table | F.col("records").isNotNull())
    outcome = F.when(~usable, "bad_json").when(~is_table, "ignored")
    elements = F.coalesce("records", F.array(F.lit(None).cast("variant")))
    return (env.withColumn("records", records)
            .select("partition", "offset", "ts", "collected_at", table.alias("table_name"),
                    outcome.alias("message_outcome"),
                    F.when(~usable, F.col("value")).alias("raw_message"), "records")
            .select("partition", "offset", "ts", "collected_at", "table_name",
                    "message_outcome", "raw_message",
                    F.posexplode(elements).alias("position", "rec"))
            .select("partition", "offset",
                    F.when(F.col("message_outcome").isNull(), F.col("position").cast("int"))
                    .alias("position"),
                    "table_name", "ts", "collected_at", "rec", "message_outcome", "raw_message"))


def topic_records(messages: DataFrame) -> DataFrame:
    """Every record and non-table message of a landed topic, copies once.

    Messages are deduplicated before parsing (see ``unique_messages``), so
    each record appears once.
    """
    return split_records(parse_envelopes(unique_messages(messages)))


def feed_records(messages: DataFrame) -> DataFrame:
    """Records of the eight table types (copies once).

    They are told by their position, which only the explode gives: a filter on
    the message's outcome would be pushed below it and parse every message again.
    """
    return topic_records(messages).filter(F.col("position").isNotNull()).drop(
        "message_outcome", "raw_message")


def route_by_type(messages: DataFrame) -> DataFrame:
    """Per-record rows for the eight target tables, the record as JSON text."""
    return feed_records(messages).select(
        "partition", "offset", "position", "table_name", "collected_at",
        F.to_json(F.col("rec")).alias("record"))


def encode(rows: DataFrame, message_type: str, time_col: str = "collected_at",
           key_cols: tuple[str, ...] = ()) -> DataFrame:
    """One envelope per collection time: timestamp (epoch seconds), type,
    n_records and value, the UTF-8 JSON ``{type, data, timestamp}`` whose data
    lists every row as an object under the row's column names (NULLs as
    JSON null). Rows repeated on ``key_cols`` are taken once.

    A message holds one collection, so its size is bounded by the number of
    locations reporting at one instant, not by the table.
    """
    if key_cols:
        rows = rows.dropDuplicates([time_col, *key_cols])
    grouped = rows.groupBy(time_col).agg(
        F.collect_list(F.struct(*[F.col(c) for c in rows.columns])).alias("data"),
        F.count(F.lit(1)).alias("n_records"))
    stamp = F.unix_seconds(F.col(time_col).cast("timestamp"))
    envelope = F.struct(F.lit(message_type).alias("type"), F.col("data"),
                        stamp.alias("timestamp"))
    return grouped.select(stamp.alias("timestamp"), F.lit(message_type).alias("type"),
                          F.col("n_records").cast("bigint").alias("n_records"),
                          F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"))
