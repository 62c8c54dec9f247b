"""Values carried forward from a key's earlier rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_known(rows: DataFrame, keys: list[str], time: str, columns: list[str],
                   then_by: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` plus ``previous_<column>``: the newest value of each column, NULLs skipped,
    among the key's earlier rows. ``rows`` hold a key, time and ``then_by`` once, and a value
    is known for at most one row of a key and time.

    A key that owns much of the table is spread over its months: rows are put in order
    within a month, and only one small row per month tells what came before it.
    """
    dated = rows.withColumn("_month", F.trunc(time, "month"))
    in_month = (Window.partitionBy(*keys, "_month").orderBy(time, *then_by)
                .rowsBetween(Window.unboundedPreceding, -1))
    months_before = (Window.partitionBy(*keys).orderBy("_month")
                     .rowsBetween(Window.unboundedPreceding, -1))
    closing = dated.groupBy(*keys, "_month").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(time))).alias(c) for c in columns])
    carried = closing.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_month").alias("_of_month"),
        *[F.last(c, ignorenulls=True).over(months_before).alias(f"_carried_{c}") for c in columns])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys],
                  F.col("_month").eqNullSafe(F.col("_of_month")))
    return dated.select("*", *[F.last(c, ignorenulls=True).over(in_month).alias(f"_near_{c}")
                               for c in columns]).join(carried, same, "left").select(
        *rows.columns, *[F.coalesce(f"_near_{c}", f"_carried_{c}").alias(f"previous_{c}")
                         for c in columns])
