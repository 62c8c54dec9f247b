"""Timelines: date-keyed maps to rows and back, and rows to parallel arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO = "yyyy-MM-dd"


def feed_date(text: Column) -> Column:
    """Parse feed date text: month-first ``M/d/yy`` (years 20yy) or ISO
    ``yyyy-MM-dd``; anything else is NULL."""
    month_first = F.try_to_date(text, "M/d/yy")
    iso = F.try_to_date(text, ISO)
    return (F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), month_first)
            .when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), iso))


def month_first_text(date: Column) -> Column:
    """A date as feed text ``M/d/yy`` (no leading zeros, two-digit year)."""
    return F.date_format(date, "M/d/yy")


def _entry_field(name: str, key: str | None = None):
    """A one-argument lambda for ``transform`` picking a struct field (with a key)."""
    if key is None:
        return lambda e: e[name]
    return lambda e: F.struct(e[key], e[name])


def pack_maps(rows: DataFrame, keys: list[str], measures: list[str],
              date_col: str = "stat_date") -> DataFrame:
    """One row per key: each measure as a map from ISO date text to value.

    Every row gives an entry; NULL values stay as null entries. Groups are
    one key's daily rows, bounded by the number of days.
    """
    entry = F.struct(F.date_format(F.col(date_col), ISO).alias("k"),
                     *[F.col(m).alias(m) for m in measures])
    packed = rows.groupBy(*keys).agg(F.collect_list(entry).alias("_e"))
    return packed.select(*keys, *[
        F.map_from_entries(F.transform("_e", _entry_field(m, "k"))).alias(m)
        for m in measures])


def unpack_maps(packed: DataFrame, keys: list[str], measures: list[str],
                date_col: str = "stat_date") -> DataFrame:
    """Inverse of ``pack_maps``: the keys of the first measure make the rows."""
    first = measures[0]
    exploded = packed.select(*keys, *measures, F.explode(F.map_keys(first)).alias("_k"))
    return exploded.select(*keys, F.to_date("_k", ISO).alias(date_col),
                           *[F.element_at(m, F.col("_k")).alias(m) for m in measures])


def pack_arrays(rows: DataFrame, keys: list[str], measures: list[str],
                date_col: str = "stat_date") -> DataFrame:
    """One row per key: ``dates`` ascending and one array per measure, aligned
    by position so NULLs keep their place."""
    entry = F.struct(F.col(date_col).alias("d"), *[F.col(m).alias(m) for m in measures])
    packed = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return packed.select(*keys, F.transform("_e", lambda e: e["d"]).alias("dates"), *[
        F.transform("_e", _entry_field(m)).alias(m) for m in measures])


def timeline_entries(timeline: Column, start=None, end=None) -> Column:
    """Date-keyed map of feed date text to value -> array of (stat_date, value)
    in date order, unparseable keys dropped, trimmed to an inclusive range."""
    entries = F.transform(F.map_entries(timeline), lambda e: F.struct(
        feed_date(e["key"]).alias("stat_date"), e["value"].alias("value")))
    keep = F.filter(entries, lambda e: e["stat_date"].isNotNull()
                    & (F.lit(True) if start is None else e["stat_date"] >= F.lit(start))
                    & (F.lit(True) if end is None else e["stat_date"] <= F.lit(end)))
    return F.array_sort(keep)


# ------------------------------------------------------------ unpivot

HISTORY_DOC = "cases map<string,bigint>, deaths map<string,bigint>, recovered map<string,bigint>"


def _aligned(other: Column, key: Column) -> Column:
    """A companion map's value for ``key``: 0 when the map is null, empty or
    lacks the key; an explicit null stays NULL."""
    return F.when(other.isNotNull() & F.map_contains_key(other, key), F.element_at(other, key)) \
        .otherwise(F.lit(0).cast("bigint"))


def unpivot_history(docs: DataFrame, keys: list[str], timeline: Column) -> DataFrame:
    """Rows of (keys, stat_date, cases, deaths, recovered) from documents whose
    ``timeline`` struct holds three date-keyed maps.

    Only the keys of ``cases`` make rows; a key missing from ``deaths`` or
    ``recovered`` gives 0, an explicit null stays NULL. Unparseable date keys
    are dropped. Each document explodes inside its own task; documents are
    spread over tasks like any rows.
    """
    parsed = docs.select(*keys, timeline.alias("_t"))
    exploded = parsed.select(*keys, "_t", F.explode(F.col("_t.cases")).alias("_k", "cases"))
    return (exploded.select(
        *keys, feed_date(F.col("_k")).alias("stat_date"), F.col("cases"),
        _aligned(F.col("_t.deaths"), F.col("_k")).alias("deaths"),
        _aligned(F.col("_t.recovered"), F.col("_k")).alias("recovered"))
        .filter(F.col("stat_date").isNotNull()))


def unpivot_doses(docs: DataFrame, keys: list[str], timeline: Column) -> DataFrame:
    """Rows of (keys, stat_date, doses) from a date-to-doses map."""
    return (docs.select(*keys, F.explode(timeline).alias("_k", "doses"))
            .select(*keys, feed_date(F.col("_k")).alias("stat_date"), "doses")
            .filter(F.col("stat_date").isNotNull()))
