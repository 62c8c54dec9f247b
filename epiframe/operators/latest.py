"""Latest-row, latest-date and ranking operators.

``latest_per_key`` is written as ``row_number() == 1`` so Spark plans a
partial ``WindowGroupLimit`` before the shuffle: each map task keeps one row
per key, so a key holding a large share of the rows never reaches a single
reducer in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (e.g. newest first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def newest_row(df: DataFrame, order: list[Column]) -> DataFrame:
    """The single first row of a whole table under ``order`` (a top-1 scan)."""
    return df.orderBy(*order).limit(1)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows under ``order``, optionally numbered 1..n.

    The limit runs first (a bounded top-k per partition, then a merge), so the
    numbering window only ever sees ``n`` rows.
    """
    head = df.orderBy(*order).limit(int(n))
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def max_value(df: DataFrame, col: str, alias: str) -> DataFrame:
    """A one-row frame holding the maximum of ``col``; always exactly one row."""
    return df.agg(F.max(col).alias(alias))


def at_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the greatest value over the whole frame.

    The maximum is a scalar subquery: it is known before the rows are read, so
    the comparison is pushed into the scan and other files are skipped.
    """
    return df.where(F.col(col) == max_value(df, col, "top").scalar())


def within_days_of_max(df: DataFrame, col: str, days: int) -> DataFrame:
    """Rows with ``col >= max(col) - days`` (dates), the maximum over the whole frame."""
    first = df.agg(F.date_sub(F.max(col), int(days)).alias("first"))
    return df.where(F.col(col) >= first.scalar())
