"""A store whose eight tables change together.

Every version of the store is a folder with all eight tables. Readers find the version
that counts in ``switches``, a small log to which one row is added after the last table
is written. A reload that fails before that row leaves everything as it was, and a bad
one is undone by another row. Folders are never changed, so whoever began to read keeps
a consistent view.

Layout below the store's folder::

    switches                     number, and the versions that led to the one in force
    versions-<id>/<table>.parquet
    versions-<id>/rejects.parquet  records that the reload refused, with a reason

Only one job may publish at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.operators import envelope
from epiframe.plans.ingest import topic_rejects
from epiframe.plans.refresh import refresh_tables
from epiframe.session import materialize
from epiframe.tables import read_typed, write_table

#: ``lineage`` lists version folders, the one in force first, then those it replaced.
SWITCH = "number bigint, lineage array<string>"


def _last_switch(spark: SparkSession, store: str) -> tuple[int, list[str]]:
    """Number and lineage of the switch in force; (0, []) for a new store."""
    try:
        last = (spark.read.schema(SWITCH).parquet(f"{store}/switches")
                .orderBy(F.desc("number")).first())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last["number"], last["lineage"]) if last else (0, [])


def _switch(spark: SparkSession, store: str, number: int, lineage: list[str]) -> None:
    # one row in one file, which appears whole or not at all
    row = spark.createDataFrame([(number, lineage)], SWITCH).coalesce(1)
    row.write.mode("append").parquet(f"{store}/switches")


def publish(spark: SparkSession, store: str, tables: dict[str, DataFrame],
            rejects: DataFrame | None = None) -> str:
    """Write all eight tables as a new version, then put it in force; return its folder
    name. The dimension is written first."""
    number, lineage = _last_switch(spark, store)
    version = f"versions-{uuid.uuid4().hex}"
    for name in schemas.STORED_TABLES:
        write_table(tables[name], f"{store}/{version}", name)
    if rejects is not None:
        write_table(rejects, f"{store}/{version}", "rejects")
    _switch(spark, store, number + 1, [version, *lineage])
    return version


def _read_version(spark: SparkSession, store: str, version: str) -> dict[str, DataFrame]:
    return {name: read_typed(spark, f"{store}/{version}", name) for name in schemas.STORED_TABLES}


def _lineage(spark: SparkSession, store: str) -> list[str]:
    lineage = _last_switch(spark, store)[1]
    if not lineage:
        raise ValueError(f"{store} holds no version yet; publish makes the first")
    return lineage


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The eight tables of the version in force, whatever is published later."""
    return _read_version(spark, store, _lineage(spark, store)[0])


def read_store_rejects(spark: SparkSession, store: str) -> DataFrame:
    """What the reload behind the version in force refused."""
    return spark.read.parquet(f"{store}/{_lineage(spark, store)[0]}/rejects.parquet")


def roll_back(spark: SparkSession, store: str) -> str:
    """Put the version before the one in force back in force; return its folder name."""
    number, lineage = _last_switch(spark, store)
    if len(lineage) < 2:
        raise ValueError(f"{store} has no earlier version")
    _switch(spark, store, number + 1, lineage[1:])
    return lineage[1]


def reload_store(spark: SparkSession, store: str, messages: DataFrame) -> str:
    """Reload the store from the whole topic as a new version (rules: ``refresh``).

    Countries in vaccine records are looked up in the store's first version, so a
    reload that is repeated gives the same rows even if the feed renames countries.
    """
    lineage = _lineage(spark, store)
    stored = _read_version(spark, store, lineage[0])
    named = _read_version(spark, store, lineage[-1])["country"]
    topic = materialize(envelope.topic_records(messages))
    records = topic.where("position IS NOT NULL").drop("message_outcome", "raw_message")
    return publish(spark, store, refresh_tables(records, stored, named),
                   topic_rejects(topic, named))


def store_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of every table and the sum of its main measure."""
    def totals(name: str, rows: DataFrame) -> DataFrame:
        measure = next(c for c in ("cases", "doses", "latest_population") if c in rows.columns)
        return rows.agg(F.count(F.lit(1)).alias("row_count"),
                        F.sum(F.col(measure).cast("decimal(28,0)")).cast("decimal(38,0)")
                        .alias("total")).select(F.lit(name).alias("table_name"), "row_count", "total")
    return reduce(DataFrame.unionByName, [totals(*item) for item in tables.items()])
