"""Snapshot queries: newest figures per country, continent and world, rankings,
search and map layers.

Country snapshots are an append-only log in which one country may hold a large
share of the rows. Every query here starts from ``newest_country_snapshots``,
which reduces the log to one row per country with a pre-shuffle group limit,
and only then joins the (small) country dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions import display
from epiframe.operators.latest import latest_per_key, newest_row, top_n
from epiframe.schemas import SNAPSHOT_COLUMNS
from epiframe.tables import read_table

# Measures a country ranking may sort by; anything else sorts by cases.
RANKING_MEASURES = ("cases", "deaths", "recovered", "active", "critical",
                    "today_cases", "today_deaths")
RANKING_CAP = 100

ENRICHED_COLUMNS = SNAPSHOT_COLUMNS + ["country_name", "lat", "long", "continent", "flag_url"]


def newest_country_snapshots(stats: DataFrame) -> DataFrame:
    """Each country's own newest snapshot (copies of a key collapse to one)."""
    return latest_per_key(stats, ["country_code"], [F.col("collected_at").desc()])


def dimension_attributes(country: DataFrame) -> DataFrame:
    return country.select(
        "country_code", "country_name", F.col("latitude").alias("lat"),
        F.col("longitude").alias("long"), "continent", "flag_url")


def enrich(snapshots: DataFrame, country: DataFrame) -> DataFrame:
    """Inner-join snapshots to the dimension's display attributes by exact code.

    The dimension holds one row per country; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return snapshots.join(dimension_attributes(country), "country_code").select(*ENRICHED_COLUMNS)


def countries_latest(stats: DataFrame, country: DataFrame) -> DataFrame:
    return enrich(newest_country_snapshots(stats), country)


def countries_top(enriched: DataFrame, n: int = 20, sort_by: str = "cases") -> DataFrame:
    """Top ``min(n, 100)`` countries by one measure, NULL last, ties by code."""
    measure = sort_by if sort_by in RANKING_MEASURES else "cases"
    order = [F.col(measure).desc_nulls_last(), F.col("country_code").asc()]
    return top_n(enriched, order, min(int(n), RANKING_CAP), rank_col="rank")


def country_latest(stats: DataFrame, country: DataFrame, codes: DataFrame) -> DataFrame:
    """Newest enriched snapshot of requested codes (column ``code``), any case."""
    wanted = codes.select(F.upper(F.col("code")).alias("country_code")).distinct()
    picked = stats.join(wanted, "country_code", "left_semi")
    return enrich(newest_country_snapshots(picked), country)


def death_rate_top(enriched: DataFrame, n: int = 10, min_cases: int = 1000) -> DataFrame:
    """Highest ``deaths / cases * 100`` (four decimals) among countries past
    ``min_cases``; the threshold applies to each country's newest row."""
    rated = (enriched.filter(F.col("cases") > min_cases)
             .withColumn("death_rate",
                         F.round(F.try_divide(F.col("deaths"), F.col("cases")) * 100, 4)))
    order = [F.col("death_rate").desc_nulls_last(), F.col("country_code").asc()]
    return top_n(rated, order, min(int(n), RANKING_CAP))


def continents_latest(continents: DataFrame) -> DataFrame:
    return latest_per_key(continents, ["continent"], [F.col("collected_at").desc()])


def global_latest(world: DataFrame) -> DataFrame:
    return newest_row(world, [F.col("collected_at").desc()])


def country_search(enriched: DataFrame, term: str) -> DataFrame:
    """Case-insensitive literal substring match on the name (the code when
    the name is NULL); an empty term matches every row."""
    haystack = F.lower(F.coalesce(F.col("country_name"), F.col("country_code")))
    return (enriched.filter(haystack.contains(F.lower(F.lit(term))))
            .select("country_code", "country_name", "cases"))


def located(lat: str, long: str):
    """Both coordinates present and non-zero (map layers treat 0 as missing)."""
    return (F.col(lat).isNotNull() & F.col(long).isNotNull()
            & (F.col(lat) != 0) & (F.col(long) != 0))


def world_map_features(country: DataFrame, stats: DataFrame) -> DataFrame:
    """Every located country as a point ``[longitude, latitude]`` with its
    newest counters (NULL when it has no snapshot)."""
    newest = newest_country_snapshots(stats).select(
        "country_code", "cases", "deaths", "recovered", "active")
    return (country.filter(located("latitude", "longitude"))
            .join(newest, "country_code", "left")
            .select("country_code", "country_name", "continent", "flag_url",
                    F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"),
                    "cases", "deaths", "recovered", "active"))


def marker_scale(enriched: DataFrame) -> DataFrame:
    """Marker radius from each located country's share of the largest case
    count, clamped to 50,000..1,000,000, and a colour by case limits."""
    rows = (enriched.filter(located("lat", "long"))
            .select("country_code", "cases", F.coalesce(F.col("cases"), F.lit(0)).alias("_c")))
    largest = rows.agg(F.max("_c").alias("_m"))
    share = F.try_divide(F.col("_c"), F.col("_m")).cast("double")
    radius = F.least(F.greatest(F.col("share") * 1_500_000.0, F.lit(50_000.0)), F.lit(1_000_000.0))
    return (rows.crossJoin(F.broadcast(largest))
            .withColumn("share", share)
            .select("country_code", "cases", "share",
                    F.when(F.col("share").isNotNull(), radius).alias("radius"),
                    display.colour_by_limits(F.col("_c"), display.WORLD_COLOURS,
                                             display.WORLD_BASE_COLOUR).alias("color")))


def kpi_report(world: DataFrame) -> DataFrame:
    """Four headline rows (cases, deaths, recovered, active) from the newest
    world snapshot, with trend arrows and display labels."""
    newest = global_latest(world)
    pairs = [("cases", "cases", "today_cases"), ("deaths", "deaths", "today_deaths"),
             ("recovered", "recovered", "today_recovered"), ("active", "active", "critical")]
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(total).cast("bigint").alias("total"),
                 F.col(today).cast("bigint").alias("today"))
        for m, total, today in pairs])
    exploded = newest.select(F.inline(rows), "updated")
    return exploded.select(
        "measure", "total", "today",
        F.when(F.col("measure") != "active", display.trend(F.col("today"))).alias("trend"),
        display.thousands_label(F.col("total")).alias("label"),
        display.short_label(F.col("total")).alias("short_label"),
        F.timestamp_millis(F.col("updated")).alias("updated_at"))


# ---------------------------------------------------------------- jobs

def _stats(spark, root):
    return read_table(spark, root, "realtime_country_stats")


def _enriched(spark, root):
    return countries_latest(_stats(spark, root), read_table(spark, root, "country"))


def countries_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def countries_top_job(spark: SparkSession, root: str, n: int = 20,
                      sort_by: str = "cases") -> DataFrame:
    return countries_top(_enriched(spark, root), n, sort_by)


def death_rate_top_job(spark: SparkSession, root: str, n: int = 10,
                       min_cases: int = 1000) -> DataFrame:
    return death_rate_top(_enriched(spark, root), n, min_cases)


def continents_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return continents_latest(read_table(spark, root, "continent_stats"))


def global_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return global_latest(read_table(spark, root, "realtime_global_stats"))


def country_search_job(spark: SparkSession, root: str, term: str = "An") -> DataFrame:
    return country_search(_enriched(spark, root), term)


def world_map_features_job(spark: SparkSession, root: str) -> DataFrame:
    return world_map_features(read_table(spark, root, "country"), _stats(spark, root))


def marker_scale_job(spark: SparkSession, root: str) -> DataFrame:
    return marker_scale(_enriched(spark, root))


def kpi_report_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_report(read_table(spark, root, "realtime_global_stats"))


# ------------------------------------------------- reference SQL (DuckDB)
# Written differently from the Spark plans on purpose: the newest row is a
# join to the per-key maximum rather than a row number.

NEWEST_ENRICHED_SQL = """
WITH s AS (SELECT DISTINCT * FROM realtime_country_stats),
m AS (SELECT country_code, max(collected_at) AS mx FROM s GROUP BY country_code),
newest AS (SELECT s.* FROM s JOIN m ON s.country_code = m.country_code AND s.collected_at = m.mx),
enriched AS (
  SELECT newest.*, c.country_name, c.latitude AS lat, c.longitude AS long, c.continent, c.flag_url
  FROM newest JOIN country c ON c.country_code = newest.country_code)
"""

COUNTRIES_LATEST_SQL = NEWEST_ENRICHED_SQL + "SELECT * FROM enriched"

COUNTRIES_TOP_SQL = NEWEST_ENRICHED_SQL + """
SELECT *, CAST(row_number() OVER (ORDER BY cases DESC NULLS LAST, country_code) AS INTEGER) AS rank
FROM enriched ORDER BY cases DESC NULLS LAST, country_code LIMIT 20
"""

DEATH_RATE_TOP_SQL = NEWEST_ENRICHED_SQL + """
SELECT *, round(deaths / cases * 100, 4) AS death_rate FROM enriched
WHERE cases > 1000 ORDER BY death_rate DESC NULLS LAST, country_code LIMIT 10
"""

CONTINENTS_LATEST_SQL = """
WITH s AS (SELECT DISTINCT * FROM continent_stats),
m AS (SELECT continent, max(collected_at) AS mx FROM s GROUP BY continent)
SELECT s.* FROM s JOIN m ON s.continent = m.continent AND s.collected_at = m.mx
"""

GLOBAL_LATEST_SQL = """
SELECT DISTINCT * FROM realtime_global_stats
WHERE collected_at = (SELECT max(collected_at) FROM realtime_global_stats)
"""

COUNTRY_SEARCH_SQL = NEWEST_ENRICHED_SQL + """
SELECT country_code, country_name, cases FROM enriched
WHERE strpos(lower(coalesce(country_name, country_code)), lower('An')) > 0
"""

WORLD_MAP_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT * FROM realtime_country_stats),
m AS (SELECT country_code, max(collected_at) AS mx FROM s GROUP BY country_code),
newest AS (SELECT s.* FROM s JOIN m ON s.country_code = m.country_code AND s.collected_at = m.mx)
SELECT c.country_code, c.country_name, c.continent, c.flag_url,
       [c.longitude, c.latitude] AS coordinates, n.cases, n.deaths, n.recovered, n.active
FROM country c LEFT JOIN newest n ON n.country_code = c.country_code
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.latitude <> 0 AND c.longitude <> 0
"""

MARKER_SCALE_SQL = NEWEST_ENRICHED_SQL + """
, r AS (SELECT country_code, cases, coalesce(cases, 0) AS c FROM enriched
        WHERE lat IS NOT NULL AND long IS NOT NULL AND lat <> 0 AND long <> 0),
mx AS (SELECT max(c) AS m FROM r),
sh AS (SELECT r.*, CASE WHEN mx.m = 0 THEN NULL ELSE r.c / mx.m END AS share FROM r, mx)
SELECT country_code, cases, share,
       CASE WHEN share IS NULL THEN NULL ELSE least(greatest(share * 1500000, 50000), 1000000) END AS radius,
       CASE WHEN c > 10000000 THEN '#d32f2f' WHEN c > 5000000 THEN '#f44336'
            WHEN c > 1000000 THEN '#ff9800' WHEN c > 500000 THEN '#ffc107' ELSE '#2196f3' END AS color
FROM sh
"""

KPI_REPORT_SQL = """
WITH g AS (SELECT * FROM realtime_global_stats
           WHERE collected_at = (SELECT max(collected_at) FROM realtime_global_stats) LIMIT 1),
k AS (
  SELECT 'cases' AS measure, cases AS total, today_cases AS today, updated FROM g UNION ALL
  SELECT 'deaths', deaths, today_deaths, updated FROM g UNION ALL
  SELECT 'recovered', recovered, today_recovered, updated FROM g UNION ALL
  SELECT 'active', active, critical, updated FROM g)
SELECT measure, total, today,
  CASE WHEN measure = 'active' THEN NULL WHEN today > 0 THEN 'up' WHEN today < 0 THEN 'down' ELSE 'flat' END AS trend,
  CASE WHEN total IS NULL OR total = 0 THEN '0' ELSE format('{:,}', total) END AS label,
  CASE WHEN total IS NULL THEN '0'
       WHEN total >= 1000000 THEN printf('%.1fM', floor((total + 50000) / 100000) / 10)
       WHEN total >= 1000 THEN printf('%.1fK', floor((total + 50) / 100) / 10)
       ELSE CAST(total AS VARCHAR) END AS short_label,
  make_timestamp(updated * 1000) AS updated_at
FROM k
"""
