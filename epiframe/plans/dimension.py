"""Country dimension upkeep: coordinate backfill from the feed and coverage checks.

A backfill replaces **both** stored coordinates of a country when either is
NULL and the newest feed message has both for it. It never adds a country and
treats 0 as a valid coordinate. One shared condition drives both columns, so a
country never ends up with one coordinate from the feed and one stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.functions import jsonval as jv
from epiframe.operators import keyed
from epiframe.plans.ingest import latest_feed_country_records
from epiframe.session import run_folder
from epiframe.tables import read_table, write_table

BACKFILL_OUTCOMES = ("no_code", "feed_lacks_coords", "unknown_country", "updated",
                     "already_complete")


def feed_coordinates(messages: DataFrame) -> DataFrame:
    """Records of the newest country snapshot message: code, lat, long (JSON
    numbers, else NULL) and position."""
    recs = latest_feed_country_records(messages)
    rec = F.col("rec")
    return recs.select(
        jv.typed(jv.get(rec, "$.countryInfo.iso2"), jv.STRING, "string").alias("code"),
        jv.typed(jv.get(rec, "$.countryInfo.lat"), jv.NUMBER, "double").alias("feed_lat"),
        jv.typed(jv.get(rec, "$.countryInfo.long"), jv.NUMBER, "double").alias("feed_long"),
        "ts", "partition", "offset", "position")


def _usable_feed(messages: DataFrame) -> DataFrame:
    """Per code the last element of the newest message; its coordinates are
    used only when it has both."""
    coded = feed_coordinates(messages).filter(F.col("code").isNotNull() & (F.col("code") != ""))
    return (keyed.last_write(coded, ["code"])
            .filter(F.col("feed_lat").isNotNull() & F.col("feed_long").isNotNull())
            .select(F.col("code").alias("country_code"), "feed_lat", "feed_long"))


def coord_backfill(country: DataFrame, messages: DataFrame) -> DataFrame:
    feed = _usable_feed(messages)
    lacking = F.col("latitude").isNull() | F.col("longitude").isNull()
    fill = lacking & F.col("feed_lat").isNotNull()
    joined = country.join(feed, "country_code", "left")
    columns = [f.name for f in schemas.COUNTRY.fields]
    return joined.select(*[
        F.when(fill, F.col("feed_lat")).otherwise(F.col("latitude")).alias("latitude")
        if c == "latitude" else
        F.when(fill, F.col("feed_long")).otherwise(F.col("longitude")).alias("longitude")
        if c == "longitude" else F.col(c)
        for c in columns])


def coord_backfill_report(country: DataFrame, messages: DataFrame) -> DataFrame:
    """Outcome counts over every feed row of the newest message."""
    feed = feed_coordinates(messages)
    stored = country.select(F.col("country_code").alias("code"),
                            (F.col("latitude").isNull() | F.col("longitude").isNull())
                            .alias("_lacking"))
    joined = feed.join(stored, "code", "left")
    outcome = (F.when(F.col("code").isNull() | (F.col("code") == ""), "no_code")
               .when(F.col("feed_lat").isNull() | F.col("feed_long").isNull(), "feed_lacks_coords")
               .when(F.col("_lacking").isNull(), "unknown_country")
               .when(F.col("_lacking"), "updated")
               .otherwise("already_complete"))
    return joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def coord_missing(country: DataFrame) -> DataFrame:
    return (country.filter(F.col("latitude").isNull() | F.col("longitude").isNull())
            .select("country_code", "country_name"))


def coord_coverage(country: DataFrame) -> DataFrame:
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return country.agg(F.count(F.lit(1)).alias("total"), F.count_if(both).alias("with_coords"))


# ---------------------------------------------------------------- jobs

def coord_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Backfill, write the updated dimension and the report of its outcomes to a
    new folder, and read the dimension back."""
    country = read_table(spark, root, "country")
    messages = read_table(spark, root, "feed_messages")
    folder = run_folder(spark, "dimension")
    write_table(coord_backfill_report(country, messages), folder, "coord_backfill_report")
    path = write_table(coord_backfill(country, messages), folder, "country")
    return spark.read.schema(schemas.COUNTRY).parquet(path)


def coord_backfill_report_job(spark: SparkSession, root: str) -> DataFrame:
    return coord_backfill_report(read_table(spark, root, "country"),
                                 read_table(spark, root, "feed_messages"))


def coord_missing_job(spark: SparkSession, root: str) -> DataFrame:
    return coord_missing(read_table(spark, root, "country"))


def coord_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return coord_coverage(read_table(spark, root, "country"))


# ------------------------------------------------- reference SQL (DuckDB)

COORD_MISSING_SQL = """
SELECT country_code, country_name FROM country WHERE latitude IS NULL OR longitude IS NULL
"""

COORD_COVERAGE_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coords
FROM country
"""
