"""Publishing the stored tables as topic messages.

A new consumer that reads the messages from the beginning rebuilds every
table: each record has the shape that the ingest readers expect. Snapshots
travel as one message per collection time, country series as one message per
country, and the small tables as one message each, so the size of a message is
bounded by the number of locations or of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.operators.envelope import OBJECT_PAYLOAD_TYPE, TYPE_OF_TABLE
from epiframe.operators.records import READERS, Reader
from epiframe.operators.resize import resize_messages
from epiframe.session import run_folder
from epiframe.tables import read_table, write_table

#: Tables whose messages are cut by country rather than by collection time.
SENT_PER_COUNTRY = ("daily_country_history", "daily_vaccine_country")
AS_OF = dt.datetime(2023, 3, 10, tzinfo=dt.timezone.utc)
MAX_BYTES = 16_384


def feed_record(reader: Reader) -> Column:
    """A stored row as the feed record that ``reader`` reads it from."""
    fields = []
    if reader.code_path:
        *outer, name = reader.code_path.removeprefix("$.").split(".")
        code = F.col(reader.code_column).alias(name)
        fields.append(F.struct(code).alias(outer[0]) if outer else code)
    if reader.dated:
        fields.append(F.col("stat_date").cast("string").alias("stat_date"))
    fields += [F.col(f.column).alias(f.path.removeprefix("$.")) for f in reader.fields]
    return F.struct(*fields)


def table_messages(rows: DataFrame, table: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Messages of one table: type, timestamp, country_code, n_records, value.

    Repeated rows are sent once. Messages without a collection time of their
    own carry ``as_of``. An empty table gives no message.
    """
    message_type = TYPE_OF_TABLE[table]
    at = F.unix_seconds("collected_at") if "collected_at" in rows.columns \
        else F.lit(int(as_of.timestamp())).cast("bigint")
    country = F.col("country_code") if table in SENT_PER_COUNTRY else F.lit(None).cast("string")
    records = rows.select(at.alias("timestamp"), country.alias("country_code"),
                          feed_record(READERS[table]).alias("record"))
    grouped = records.groupBy("timestamp", "country_code").agg(F.collect_set("record").alias("data"))
    data = F.element_at("data", 1) if message_type == OBJECT_PAYLOAD_TYPE else F.col("data")
    envelope = F.struct(F.lit(message_type).alias("type"), data.alias("data"), "timestamp")
    return grouped.select(F.lit(message_type).alias("type"), "timestamp", "country_code",
                          F.size("data").cast("bigint").alias("n_records"),
                          F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"))


def topic_republish(tables: dict[str, DataFrame], as_of: dt.datetime = AS_OF) -> DataFrame:
    """Messages of all given tables."""
    parts = [table_messages(rows, table, as_of) for table, rows in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def topic_republish_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write the messages of the whole store as message files and read them back."""
    messages = topic_republish({t: read_table(spark, root, t) for t in schemas.STORED_TABLES}, as_of)
    path = write_table(messages, run_folder(spark, "republish"), "messages")
    return spark.read.schema(messages.schema).parquet(path)


def topic_resize_job(spark: SparkSession, root: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Write the topic as message files in which no message is too large; read them back."""
    messages = resize_messages(read_table(spark, root, "feed_messages"), max_bytes)
    path = write_table(messages, run_folder(spark, "resize"), "messages")
    return spark.read.schema(messages.schema).parquet(path)
