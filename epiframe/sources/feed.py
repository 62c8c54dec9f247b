"""Sources: the message topic (batch or stream) and landed feed responses.

The topic is read with the declared envelope schema ``partition, offset,
timestamp, value``; nothing is inferred. From Kafka the same columns come
from the connector's record columns. Landed responses (one JSON document per
fetched response, in a folder named by the topic position it was published
at) are read as whole files and parsed under a declared nested schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.functions import jsonval as jv
from epiframe.session import apply_engine_conf

# Declared shape of one country record in a landed country-snapshot response.
COUNTRY_RESPONSE_RECORD = (
    "country string, countryInfo struct<iso2: string, lat: double, long: double>, "
    "cases bigint, deaths bigint")
MESSAGES_PER_BATCH = 1000
LANDING_LAYOUT = "value string, topic_partition int, topic_offset bigint"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic (Parquet) under the declared envelope schema."""
    apply_engine_conf(spark)
    return spark.read.schema(schemas.FEED_MESSAGES).parquet(path)


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 kafka: dict | None = None) -> DataFrame:
    """The message topic as a stream: a Kafka subscription when ``kafka``
    options are given, else a folder of landed Parquet files.

    The subscription starts at the earliest offset, takes at most
    ``MESSAGES_PER_BATCH`` messages into a micro-batch and stops when messages
    were lost; ``maxOffsetsPerTrigger`` and ``failOnDataLoss`` among the
    ``kafka`` options change that."""
    apply_engine_conf(spark)
    if kafka:
        reader = (spark.readStream.format("kafka")
                  .option("startingOffsets", "earliest")
                  .option("maxOffsetsPerTrigger", MESSAGES_PER_BATCH))
        for key, value in kafka.items():
            reader = reader.option(key, value)
        return reader.load().select(
            F.col("partition").cast("int"), F.col("offset").cast("bigint"),
            F.col("timestamp").cast("timestamp"), F.col("value").cast("string"))
    reader = spark.readStream.schema(schemas.FEED_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Country-snapshot responses landed as one JSON document per file under
    ``topic_partition=P/topic_offset=O/``: one row per element that is a JSON
    object, with its 0-based position. A field of the wrong JSON type or
    absent is NULL; extra fields are ignored; a file that is not a JSON list
    gives no rows.

    Each file is read whole by one task (a response is one document), and
    files spread over tasks like any input split.
    """
    files = spark.read.schema(LANDING_LAYOUT).option("wholetext", True).text(path)
    elements = files.select(
        "topic_partition", "topic_offset",
        F.posexplode(F.from_json(F.col("value"), "array<string>")).alias("position", "element"))
    objects = elements.filter(F.ltrim(F.col("element")).startswith("{"))
    record = F.from_json(F.col("element"), COUNTRY_RESPONSE_RECORD)
    # The JSON reader renders a number as text in a string field; keep such
    # a field only when the element really holds a JSON string there.
    parsed = F.try_parse_json(F.col("element"))

    def text(value, path):
        return F.when(jv.kind(jv.get(parsed, path)) == "STRING", value)

    return objects.select(
        F.col("topic_partition").alias("partition"), F.col("topic_offset").alias("offset"),
        F.col("position").cast("int").alias("position"),
        text(record["country"], "$.country").alias("country"),
        text(record["countryInfo"]["iso2"], "$.countryInfo.iso2").alias("iso2"),
        record["countryInfo"]["lat"].alias("lat"), record["countryInfo"]["long"].alias("long"),
        record["cases"].alias("cases"), record["deaths"].alias("deaths"))
