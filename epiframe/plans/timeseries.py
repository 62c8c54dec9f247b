"""Daily time series: history windows, gap filling, newest rows and packing.

Four meanings of "last N days" are kept apart on purpose:

* newest N **rows** (``global_history``, ``vaccine_global_recent``,
  ``active_series``);
* dates on or after ``as_of - N`` (``country_history_range``,
  ``vaccine_country_filled``);
* dates on or after the table's latest date minus N (``national_trend``);
* the forecast window ``as_of - 60 < stat_date <= as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.gapfill import fill_daily_gaps
from epiframe.operators.timeline import pack_arrays, pack_maps
from epiframe.tables import read_table

HISTORY_AS_OF = dt.date(2023, 3, 9)
MEASURES = ["cases", "deaths", "recovered"]
MAX_RANGE_DAYS = 365
FIRST_DAY = dt.date(2020, 1, 1)


def check_range(start: dt.date, end: dt.date, today: dt.date) -> None:
    """Refuses a range that runs backwards, holds more than ``MAX_RANGE_DAYS``
    days (both ends counted) or lies wholly outside ``FIRST_DAY`` to ``today``."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    if (end - start).days + 1 > MAX_RANGE_DAYS:
        raise ValueError(f"range {start}..{end} holds more than {MAX_RANGE_DAYS} days")
    if start > today or end < FIRST_DAY:
        raise ValueError(f"range {start}..{end} lies outside {FIRST_DAY}..{today}")


def country_history_range(history: DataFrame, as_of: dt.date, lastdays: int = 7,
                          start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Each country's rows since ``as_of - lastdays``; a country with nothing
    in that window selects its whole history. With both ``start`` and
    ``end``, the inclusive range instead (see ``check_range``).

    Without a full-table shuffle: the recent rows are a pushed-down filter,
    and the fallback countries come from a per-country maximum (partially
    aggregated before its shuffle) that is semi-joined back.
    """
    columns = ["country_code", "stat_date"] + MEASURES
    if start is not None and end is not None:
        check_range(start, end, as_of)
        return history.filter(F.col("stat_date").between(F.lit(start), F.lit(end))).select(*columns)
    cutoff = F.date_sub(F.lit(as_of), int(lastdays))
    recent = history.filter(F.col("stat_date") >= cutoff)
    stale = (history.groupBy("country_code").agg(F.max("stat_date").alias("_last"))
             .filter(F.col("_last") < cutoff).select("country_code"))
    fallback = history.join(stale, "country_code", "left_semi")
    return recent.select(*columns).unionByName(fallback.select(*columns))


def history_available_range(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """For countries with no row in ``[start, end]``, the range they do have."""
    in_range = F.col("stat_date").between(F.lit(start), F.lit(end))
    return (history.groupBy("country_code")
            .agg(F.min("stat_date").alias("first_date"), F.max("stat_date").alias("last_date"),
                 F.count_if(in_range).alias("_n"))
            .filter(F.col("_n") == 0).drop("_n"))


def country_history_filled(selected: DataFrame) -> DataFrame:
    """One row per day between each country's first and last selected rows."""
    return fill_daily_gaps(selected.select("country_code", "stat_date", *MEASURES),
                           ["country_code"])


def newest_rows(df: DataFrame, n) -> DataFrame:
    """The ``n`` rows with the greatest ``stat_date``; a non-numeric ``n`` means all."""
    try:
        count = int(n)
    except (TypeError, ValueError):
        return df
    return df.orderBy(F.col("stat_date").desc()).limit(count)


def global_history(history: DataFrame, start: dt.date | None = None,
                   end: dt.date | None = None, lastdays=30) -> DataFrame:
    """Rows within the given inclusive bounds (either alone works); with
    neither, the newest ``lastdays`` rows."""
    if start is None and end is None:
        return newest_rows(history, lastdays)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("stat_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("stat_date") <= F.lit(end))
    return history.filter(cond)


def vaccine_global_recent(doses: DataFrame, lastdays=30) -> DataFrame:
    try:
        count = int(lastdays)
    except (TypeError, ValueError):
        count = 30
    return newest_rows(doses, count)


def vaccine_country_filled(doses: DataFrame, as_of: dt.date, lastdays: int = 30) -> DataFrame:
    """Rows since ``as_of - lastdays`` per country, gap-filled (no fallback)."""
    recent = doses.filter(F.col("stat_date") >= F.date_sub(F.lit(as_of), int(lastdays)))
    return fill_daily_gaps(recent.select("country_code", "stat_date", "doses"), ["country_code"])


def active_series(history: DataFrame, n: int = 7) -> DataFrame:
    """``cases - deaths - recovered`` (NULL read as 0) over the newest ``n`` rows."""
    zero = F.lit(0)
    active = (F.coalesce("cases", zero) - F.coalesce("deaths", zero)
              - F.coalesce("recovered", zero))
    return newest_rows(history, n).select("stat_date", active.cast("bigint").alias("active"))


def timeline_pack(history: DataFrame) -> DataFrame:
    return pack_maps(history, ["country_code"], MEASURES)


def series_pack(history: DataFrame) -> DataFrame:
    return pack_arrays(history, ["country_code"], MEASURES)


# ---------------------------------------------------------------- jobs

def _country(spark, root):
    return read_table(spark, root, "daily_country_history")


def country_history_range_job(spark: SparkSession, root: str, as_of: dt.date = HISTORY_AS_OF,
                              lastdays: int = 7) -> DataFrame:
    return country_history_range(_country(spark, root), as_of, lastdays)


def history_available_range_job(spark: SparkSession, root: str,
                                start: dt.date = dt.date(2020, 1, 1),
                                end: dt.date = dt.date(2020, 2, 20)) -> DataFrame:
    return history_available_range(_country(spark, root), start, end)


def country_history_filled_job(spark: SparkSession, root: str, as_of: dt.date = HISTORY_AS_OF,
                               lastdays: int = 7) -> DataFrame:
    return country_history_filled(country_history_range(_country(spark, root), as_of, lastdays))


def global_history_job(spark: SparkSession, root: str, lastdays=30) -> DataFrame:
    return global_history(read_table(spark, root, "daily_global_history"), lastdays=lastdays)


def vaccine_global_recent_job(spark: SparkSession, root: str, lastdays=30) -> DataFrame:
    return vaccine_global_recent(read_table(spark, root, "daily_vaccine_global"), lastdays)


def vaccine_country_filled_job(spark: SparkSession, root: str, as_of: dt.date = HISTORY_AS_OF,
                               lastdays: int = 30) -> DataFrame:
    return vaccine_country_filled(read_table(spark, root, "daily_vaccine_country"), as_of, lastdays)


def active_series_job(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    return active_series(read_table(spark, root, "daily_global_history"), n)


def timeline_pack_job(spark: SparkSession, root: str) -> DataFrame:
    return timeline_pack(_country(spark, root))


def series_pack_job(spark: SparkSession, root: str) -> DataFrame:
    return series_pack(_country(spark, root))


# ------------------------------------------------- reference SQL (DuckDB)
# Gap filling is stated as a calendar joined to the nearest earlier row
# (an as-of join) rather than the lead-and-expand of the Spark plan.

SELECTED_HISTORY_SQL = """
WITH sel AS (
  SELECT h.country_code, h.stat_date, h.cases, h.deaths, h.recovered
  FROM daily_country_history h
  WHERE h.stat_date >= DATE '2023-03-09' - INTERVAL 7 DAY
     OR NOT EXISTS (SELECT 1 FROM daily_country_history r WHERE r.country_code = h.country_code
                    AND r.stat_date >= DATE '2023-03-09' - INTERVAL 7 DAY))
"""

COUNTRY_HISTORY_RANGE_SQL = SELECTED_HISTORY_SQL + "SELECT * FROM sel"

COUNTRY_HISTORY_FILLED_SQL = SELECTED_HISTORY_SQL + """
, bounds AS (SELECT country_code, min(stat_date) AS lo, max(stat_date) AS hi FROM sel GROUP BY 1),
cal AS (SELECT country_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS stat_date
        FROM bounds)
SELECT cal.country_code, cal.stat_date, sel.cases, sel.deaths, sel.recovered
FROM cal ASOF JOIN sel ON cal.country_code = sel.country_code AND cal.stat_date >= sel.stat_date
"""

HISTORY_AVAILABLE_RANGE_SQL = """
SELECT country_code, min(stat_date) AS first_date, max(stat_date) AS last_date
FROM daily_country_history GROUP BY country_code
HAVING count(*) FILTER (WHERE stat_date BETWEEN DATE '2020-01-01' AND DATE '2020-02-20') = 0
"""

GLOBAL_HISTORY_SQL = "SELECT * FROM daily_global_history ORDER BY stat_date DESC LIMIT 30"

VACCINE_GLOBAL_RECENT_SQL = "SELECT * FROM daily_vaccine_global ORDER BY stat_date DESC LIMIT 30"

VACCINE_COUNTRY_FILLED_SQL = """
WITH sel AS (SELECT country_code, stat_date, doses FROM daily_vaccine_country
             WHERE stat_date >= DATE '2023-03-09' - INTERVAL 30 DAY),
bounds AS (SELECT country_code, min(stat_date) AS lo, max(stat_date) AS hi FROM sel GROUP BY 1),
cal AS (SELECT country_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS stat_date
        FROM bounds)
SELECT cal.country_code, cal.stat_date, sel.doses
FROM cal ASOF JOIN sel ON cal.country_code = sel.country_code AND cal.stat_date >= sel.stat_date
"""

ACTIVE_SERIES_SQL = """
SELECT stat_date, coalesce(cases, 0) - coalesce(deaths, 0) - coalesce(recovered, 0) AS active
FROM daily_global_history ORDER BY stat_date DESC LIMIT 7
"""

TIMELINE_PACK_SQL = """
SELECT country_code,
  map_from_entries(list(struct_pack(k := strftime(stat_date, '%Y-%m-%d'), v := cases))) AS cases,
  map_from_entries(list(struct_pack(k := strftime(stat_date, '%Y-%m-%d'), v := deaths))) AS deaths,
  map_from_entries(list(struct_pack(k := strftime(stat_date, '%Y-%m-%d'), v := recovered))) AS recovered
FROM daily_country_history GROUP BY country_code
"""

SERIES_PACK_SQL = """
SELECT country_code, list(stat_date ORDER BY stat_date) AS dates,
  list(cases ORDER BY stat_date) AS cases, list(deaths ORDER BY stat_date) AS deaths,
  list(recovered ORDER BY stat_date) AS recovered
FROM daily_country_history GROUP BY country_code
"""
