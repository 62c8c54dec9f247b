"""Unify current and legacy country snapshot rows into one set of columns.

Rows of both layouts are unioned by name (missing columns NULL). Each counter
takes the first of its current and legacy columns that is neither NULL nor 0,
else 0. The display name takes the dimension's name, else the row's own
``country`` text, else the code, else ``Unknown`` (NULL and '' both count as
missing). Coordinates and the flag come from the dimension, a lookup of
dimension size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Current column and its legacy name; critical has no legacy column.
COUNTER_SOURCES = [("cases", "total_cases"), ("deaths", "total_deaths"),
                   ("recovered", "total_recovered"), ("active", "active_cases"),
                   ("critical", None)]


def _present(c: Column) -> Column:
    return F.nullif(c, F.lit(0))


def _text(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _col_or_null(df: DataFrame, name: str | None, type_name: str) -> Column:
    if name is not None and name in df.columns:
        return F.col(name)
    return F.lit(None).cast(type_name)


def country_harmonize(rows: DataFrame, country: DataFrame) -> DataFrame:
    """``rows``: any mix of current and legacy country rows with ``src``,
    ``collected_at`` and ``country_code``; one output row per input row."""
    dim = country.select("country_code", F.col("country_name").alias("_dim_name"),
                         "latitude", "longitude", "flag_url")
    joined = rows.join(dim, "country_code", "left")
    counters = [
        F.coalesce(_present(_col_or_null(rows, cur, "bigint")),
                   _present(_col_or_null(rows, old, "bigint")), F.lit(0)).cast("bigint").alias(cur)
        for cur, old in COUNTER_SOURCES]
    name = F.coalesce(_text(F.col("_dim_name")), _text(_col_or_null(rows, "country", "string")),
                      _text(F.col("country_code")), F.lit("Unknown"))
    return joined.select("src", "collected_at", "country_code", *counters, name.alias("name"),
                         "latitude", "longitude", "flag_url")
