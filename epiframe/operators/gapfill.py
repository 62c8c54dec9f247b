"""Daily gap filling that carries whole rows forward, NULLs included.

``last(..., ignorenulls=True)`` would be wrong here: a stored NULL must be
carried as NULL, not replaced by an older value. Instead each row learns the
date of the next row of its key (``lead``) and expands to cover the days up
to it, so a missing day copies the nearest earlier row whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_daily_gaps(df: DataFrame, keys: list[str], date_col: str = "stat_date") -> DataFrame:
    """One row per key and calendar day from the key's first to last date.

    Dates must be unique per key. Nothing is added before the first or after
    the last row of a key.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead(F.col(date_col)).over(w)
    until = F.coalesce(F.date_sub(nxt, 1), F.col(date_col))
    values = [c for c in df.columns if c not in keys and c != date_col]
    return (df.withColumn("_days", F.sequence(F.col(date_col), until))
            .select(*keys, F.explode("_days").alias(date_col), *values))
