"""Stored-table layout: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from epiframe import schemas
from epiframe.session import apply_engine_conf


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table; known tables are read with their declared column order.

    Every job starts by reading its tables, so this is also where a session
    handed in from outside gets the settings the jobs rely on (UTC, AQE).
    """
    apply_engine_conf(spark)
    df = spark.read.parquet(table_path(root, name))
    declared = schemas.TABLES.get(name)
    if declared is not None:
        df = df.select(*[f.name for f in declared.fields])
    return df


def read_typed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema and no inference."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """A stored table from a relational database, cast to its declared schema.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries run by separate tasks, so a large table
    is not pulled through one connection.
    """
    props = dict(properties or {})
    if partition_column:
        df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, name, properties=props)
    declared = schemas.TABLES[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def write_jdbc_table(df: DataFrame, url: str, name: str, mode: str = "append",
                     properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Write rows to a database table in batched inserts, one connection per
    task (never row by row through the Spark driver)."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, name, mode=mode, properties=props)


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write a table to its own folder and return the path."""
    path = table_path(root, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _committed(spark: SparkSession, folder: str, prefix: str) -> Iterator[int]:
    """Numbers N of the committed ``<prefix>N`` sub-folders, greatest first.
    Each folder is looked into only when the caller asks for the next number."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    for n in sorted((int(name[len(prefix):]) for name in names if name.startswith(prefix)),
                    reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{prefix}{n}/_SUCCESS")):
            yield n


def versions(spark: SparkSession, folder: str, prefix: str = "batch_id=") -> list[int]:
    """Numbers N of the committed ``<prefix>N`` sub-folders of ``folder``
    (``_SUCCESS`` present), ascending."""
    return sorted(_committed(spark, folder, prefix))


def latest_version(spark: SparkSession, folder: str, below: int | None = None,
                   prefix: str = "batch_id=") -> str | None:
    """Path of the committed ``<prefix>N`` folder with the greatest N (N <
    ``below`` when given), or None. Older versions are never read."""
    for n in _committed(spark, folder, prefix):
        if below is None or n < below:
            return f"{folder.rstrip('/')}/{prefix}{n}"
    return None
