"""Regional (province and city) queries.

"Latest date" here is the greatest ``stat_date`` over the whole province
table, not per province: a province that did not report that day drops out.
The maximum is a one-row aggregate, broadcast into the filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions import display
from epiframe.operators.latest import at_max, latest_per_key, top_n, within_days_of_max
from epiframe.session import materialize
from epiframe.tables import read_table

COUNTS = ["confirmed_count", "suspected_count", "cured_count", "dead_count"]
TOTALS = ["confirmed", "suspected", "cured", "dead"]


def _sums(df: DataFrame) -> DataFrame:
    return df.groupBy("stat_date").agg(
        *[F.sum(c).alias(t) for c, t in zip(COUNTS, TOTALS)])


def province_list(info: DataFrame) -> DataFrame:
    return info.select("province_name", "longitude", "latitude").distinct()


def city_list(cities: DataFrame) -> DataFrame:
    return cities.select("province_name", "city_name").distinct()


def national_summary(stats: DataFrame) -> DataFrame:
    """Sums of the four counts on the latest date; no rows gives no row."""
    return _sums(at_max(stats, "stat_date"))


def national_trend(stats: DataFrame, days: int = 30) -> DataFrame:
    """Daily sums for dates within ``days`` of the latest date (no gap fill)."""
    return _sums(within_days_of_max(stats, "stat_date", days))


def _zero_rows(names: DataFrame, as_of: dt.date) -> DataFrame:
    return names.select("*", F.lit(as_of).alias("stat_date"),
                        *[F.lit(0).cast("bigint").alias(c) for c in COUNTS])


def province_history(stats: DataFrame, provinces: DataFrame, as_of: dt.date,
                     date: dt.date | None = None) -> DataFrame:
    """Rows of the requested provinces (column ``province_name``), on one date
    or all; a name with no row gives one all-zero row dated ``as_of``."""
    wanted = provinces.select("province_name").distinct()
    rows = stats if date is None else stats.filter(F.col("stat_date") == F.lit(date))
    matched = rows.join(wanted, "province_name", "left_semi")
    unmatched = wanted.join(matched.select("province_name").distinct(), "province_name", "left_anti")
    columns = ["province_name", "stat_date"] + COUNTS
    return matched.select(*columns).unionByName(_zero_rows(unmatched, as_of).select(*columns))


def day_report(stats: DataFrame, provinces: DataFrame, date: dt.date, as_of: dt.date) -> DataFrame:
    """National sums on ``date`` and one row per requested province.

    The sums cover all provinces. Of several rows of a province the one with
    the larger counts stands, NULL lowest; a province without a row gives
    zeros dated ``as_of``.
    """
    day = stats.where(F.col("stat_date") == F.lit(date))
    wanted = provinces.select("province_name").distinct()
    order = [F.col(c).desc_nulls_last() for c in COUNTS]
    found = latest_per_key(day.join(wanted, "province_name", "left_semi"), ["province_name"], order)
    unmatched = _zero_rows(wanted.join(found, "province_name", "left_anti"), as_of)
    rows = found.select(*unmatched.columns).unionByName(unmatched)
    counts = [F.col(c).alias(t) for c, t in zip(COUNTS, TOTALS)]
    return (_sums(day).select(F.lit("national").alias("level"),
                              F.lit(None).cast("string").alias("province_name"),
                              "stat_date", *TOTALS)
            .unionByName(rows.select(F.lit("province").alias("level"), "province_name",
                                     "stat_date", *counts)))


def city_latest(cities: DataFrame, requested: DataFrame, as_of: dt.date) -> DataFrame:
    """Newest row of each requested (province_name, city_name); ties on the
    date go to the larger counts, NULL lowest. Unknown pairs give a zero row."""
    keys = ["province_name", "city_name"]
    wanted = requested.select(*keys).distinct()
    order = [F.col("stat_date").desc()] + [F.col(c).desc_nulls_last() for c in COUNTS]
    newest = latest_per_key(cities.join(wanted, keys, "left_semi"), keys, order)
    unmatched = wanted.join(newest.select(*keys), keys, "left_anti")
    columns = keys + ["stat_date"] + COUNTS
    return newest.select(*columns).unionByName(_zero_rows(unmatched, as_of).select(*columns))


def newest_city_rows(cities: DataFrame) -> DataFrame:
    """Newest row of every city (ties as in ``city_latest``)."""
    keys = ["province_name", "city_name"]
    order = [F.col("stat_date").desc()] + [F.col(c).desc_nulls_last() for c in COUNTS]
    return latest_per_key(cities, keys, order).select(*keys, "stat_date", *COUNTS)


def province_stats_latest(stats: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct latest-date rows with coordinates; a province with two
    coordinate pairs gives two rows."""
    latest = at_max(stats, "stat_date")
    coords = info.select("province_name", "longitude", "latitude")
    return (latest.join(coords, "province_name")
            .select("province_name", "stat_date", "longitude", "latitude", *COUNTS)
            .distinct())


def province_top(latest_rows: DataFrame, sort_by: str = "confirmed_count", n: int = 5) -> DataFrame:
    measure = sort_by if sort_by in COUNTS else "confirmed_count"
    order = [F.col(measure).desc_nulls_last(), F.col("province_name").asc(),
             F.col("longitude").asc_nulls_last(), F.col("latitude").asc_nulls_last()]
    ranked = top_n(latest_rows, order, n, rank_col="rank")
    return ranked.select("rank", "province_name", "stat_date", "longitude", "latitude", *COUNTS)


def province_map_features(latest_rows: DataFrame) -> DataFrame:
    """Located latest-date provinces as points; a NULL or zero coordinate drops the row."""
    ok = (F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
          & (F.col("longitude") != 0) & (F.col("latitude") != 0))
    return latest_rows.filter(ok).select(
        F.col("province_name").alias("name"),
        F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"),
        *[F.col(c).alias(t) for c, t in zip(COUNTS, TOTALS)])


def severity_bands(stats: DataFrame) -> DataFrame:
    """Band 1..5 by strict confirmed limits on the latest date, with radius and colour."""
    rows = (at_max(stats, "stat_date")
            .select("province_name",
                    F.coalesce(F.col("confirmed_count"), F.lit(0)).cast("bigint")
                    .alias("confirmed_count"))
            .distinct())
    band = display.band_of(F.col("confirmed_count"), display.PROVINCE_LIMITS)
    return rows.withColumn("band", band).select(
        "province_name", "confirmed_count", "band",
        display.pick(F.col("band"), display.PROVINCE_RADII).cast("int").alias("radius"),
        display.pick(F.col("band"), display.PROVINCE_COLOURS).alias("color"))


def regional_dashboard(stats: DataFrame, info: DataFrame, cities: DataFrame,
                       days: int = 30, top_by: str = "confirmed_count") -> DataFrame:
    """Every regional dashboard view in one job, one JSON row per view item.

    Every province view needs the last ``days`` days at most. They are written
    once, so the province table is read for them and for its latest date only.
    """
    stats = materialize(within_days_of_max(stats, "stat_date", days))
    latest_rows = province_stats_latest(stats, info)
    views = [
        ("summary", national_summary(stats), None),
        ("trend", national_trend(stats, days), "stat_date"),
        ("province_map", province_map_features(latest_rows), "name"),
        ("province_layer", display.feature_collection(province_map_features(latest_rows), "name"),
         None),
        ("province_top", province_top(latest_rows, top_by), "rank"),
        ("severity", severity_bands(stats), "province_name"),
        ("city_latest", newest_city_rows(cities), "city_name"),
    ]
    parts = []
    for view, df, key in views:
        key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
        parts.append(df.select(F.lit(view).alias("view"), key_col.alias("item"),
                               F.to_json(F.struct(*df.columns),
                                         {"ignoreNullFields": "false"}).alias("payload")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- jobs

def _stats(spark, root):
    return read_table(spark, root, "province_stats")


def province_list_job(spark: SparkSession, root: str) -> DataFrame:
    return province_list(read_table(spark, root, "province_info"))


def city_list_job(spark: SparkSession, root: str) -> DataFrame:
    return city_list(read_table(spark, root, "city_stats"))


def national_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return national_summary(_stats(spark, root))


def national_trend_job(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return national_trend(_stats(spark, root), days)


def province_stats_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return province_stats_latest(_stats(spark, root), read_table(spark, root, "province_info"))


def province_top_job(spark: SparkSession, root: str, sort_by: str = "dead_count",
                     n: int = 5) -> DataFrame:
    return province_top(province_stats_latest_job(spark, root), sort_by, n)


def province_map_features_job(spark: SparkSession, root: str) -> DataFrame:
    return province_map_features(province_stats_latest_job(spark, root))


def severity_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return severity_bands(_stats(spark, root))


def regional_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return regional_dashboard(_stats(spark, root), read_table(spark, root, "province_info"),
                              read_table(spark, root, "city_stats"))


# ------------------------------------------------- reference SQL (DuckDB)

PROVINCE_LIST_SQL = "SELECT DISTINCT province_name, longitude, latitude FROM province_info"

CITY_LIST_SQL = "SELECT DISTINCT province_name, city_name FROM city_stats"

NATIONAL_SUMMARY_SQL = """
SELECT stat_date, sum(confirmed_count) AS confirmed, sum(suspected_count) AS suspected,
       sum(cured_count) AS cured, sum(dead_count) AS dead
FROM province_stats WHERE stat_date = (SELECT max(stat_date) FROM province_stats)
GROUP BY stat_date
"""

NATIONAL_TREND_SQL = """
SELECT stat_date, sum(confirmed_count) AS confirmed, sum(suspected_count) AS suspected,
       sum(cured_count) AS cured, sum(dead_count) AS dead
FROM province_stats
WHERE stat_date >= (SELECT max(stat_date) FROM province_stats) - INTERVAL 30 DAY
GROUP BY stat_date
"""

LATEST_PROVINCE_ROWS_SQL = """
WITH latest AS (
  SELECT DISTINCT s.province_name, s.stat_date, i.longitude, i.latitude,
         s.confirmed_count, s.suspected_count, s.cured_count, s.dead_count
  FROM province_stats s JOIN province_info i ON i.province_name = s.province_name
  WHERE s.stat_date = (SELECT max(stat_date) FROM province_stats))
"""

PROVINCE_STATS_LATEST_SQL = LATEST_PROVINCE_ROWS_SQL + "SELECT * FROM latest"

PROVINCE_TOP_SQL = LATEST_PROVINCE_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY dead_count DESC NULLS LAST, province_name,
            longitude NULLS LAST, latitude NULLS LAST) AS INTEGER) AS rank, *
FROM latest
ORDER BY dead_count DESC NULLS LAST, province_name, longitude NULLS LAST, latitude NULLS LAST
LIMIT 5
"""

PROVINCE_MAP_FEATURES_SQL = LATEST_PROVINCE_ROWS_SQL + """
SELECT province_name AS name, [longitude, latitude] AS coordinates,
       confirmed_count AS confirmed, suspected_count AS suspected,
       cured_count AS cured, dead_count AS dead
FROM latest
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0
"""

SEVERITY_BANDS_SQL = """
WITH r AS (
  SELECT DISTINCT province_name, coalesce(confirmed_count, 0) AS confirmed_count
  FROM province_stats WHERE stat_date = (SELECT max(stat_date) FROM province_stats)),
b AS (
  SELECT *, CAST(1 + (confirmed_count > 1000)::INT + (confirmed_count > 10000)::INT
                 + (confirmed_count > 50000)::INT + (confirmed_count > 100000)::INT AS INTEGER) AS band
  FROM r)
SELECT province_name, confirmed_count, band,
       CAST([5, 10, 15, 20, 25][band] AS INTEGER) AS radius,
       ['#FEF0D9', '#FDCC8A', '#FC8D59', '#E34A33', '#B30000'][band] AS color
FROM b
"""
