"""Declared schemas of the stored tables.

The write rule of each table is part of its meaning:

* ``country``: upsert, last write per code wins.
* ``realtime_*_stats``, ``continent_stats``: insert, first write per key wins.
* ``daily_*``: replace, last write per key wins.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

_TYPES = {"STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(),
          "DOUBLE": DoubleType(), "DATE": DateType(), "TIMESTAMP": TimestampType(),
          "BOOLEAN": BooleanType()}


def columns(spec: str) -> StructType:
    """Build a schema from ``"name TYPE, name TYPE"`` text of flat columns."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


COUNTRY = columns(
    "country_code STRING, country_name STRING, iso3 STRING, geo_id INT, latitude DOUBLE, "
    "longitude DOUBLE, continent STRING, flag_url STRING, latest_population BIGINT")

REALTIME_GLOBAL_STATS = columns(
    "collected_at TIMESTAMP, updated BIGINT, cases BIGINT, today_cases BIGINT, deaths BIGINT, "
    "today_deaths BIGINT, recovered BIGINT, today_recovered BIGINT, active BIGINT, critical BIGINT, "
    "tests BIGINT, population BIGINT, affected_countries INT")

REALTIME_COUNTRY_STATS = columns(
    "collected_at TIMESTAMP, country_code STRING, updated BIGINT, cases BIGINT, today_cases BIGINT, "
    "deaths BIGINT, today_deaths BIGINT, recovered BIGINT, today_recovered BIGINT, active BIGINT, "
    "critical BIGINT, tests BIGINT, population BIGINT")

CONTINENT_STATS = columns(
    "collected_at TIMESTAMP, continent STRING, updated BIGINT, cases BIGINT, today_cases BIGINT, "
    "deaths BIGINT, today_deaths BIGINT, recovered BIGINT, active BIGINT, critical BIGINT, "
    "tests BIGINT, population BIGINT")

DAILY_GLOBAL_HISTORY = columns(
    "stat_date DATE, cases BIGINT, deaths BIGINT, recovered BIGINT")

DAILY_COUNTRY_HISTORY = columns(
    "stat_date DATE, country_code STRING, cases BIGINT, deaths BIGINT, recovered BIGINT")

DAILY_VACCINE_GLOBAL = columns("stat_date DATE, doses BIGINT")

DAILY_VACCINE_COUNTRY = columns(
    "stat_date DATE, country_code STRING, doses BIGINT")

PROVINCE_INFO = columns(
    "province_name STRING, longitude DOUBLE, latitude DOUBLE")

PROVINCE_STATS = columns(
    "province_name STRING, stat_date DATE, confirmed_count BIGINT, suspected_count BIGINT, "
    "cured_count BIGINT, dead_count BIGINT")

CITY_STATS = columns(
    "province_name STRING, city_name STRING, stat_date DATE, confirmed_count BIGINT, "
    "suspected_count BIGINT, cured_count BIGINT, dead_count BIGINT")

FEED_MESSAGES = columns(
    "partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING")

TABLES = {
    "country": COUNTRY,
    "realtime_global_stats": REALTIME_GLOBAL_STATS,
    "realtime_country_stats": REALTIME_COUNTRY_STATS,
    "continent_stats": CONTINENT_STATS,
    "daily_global_history": DAILY_GLOBAL_HISTORY,
    "daily_country_history": DAILY_COUNTRY_HISTORY,
    "daily_vaccine_global": DAILY_VACCINE_GLOBAL,
    "daily_vaccine_country": DAILY_VACCINE_COUNTRY,
    "province_info": PROVINCE_INFO,
    "province_stats": PROVINCE_STATS,
    "city_stats": CITY_STATS,
    "feed_messages": FEED_MESSAGES,
}

# The eight tables the ingest job maintains, dimension first.
STORED_TABLES = [
    "country", "realtime_global_stats", "realtime_country_stats", "continent_stats",
    "daily_global_history", "daily_country_history", "daily_vaccine_global",
    "daily_vaccine_country",
]

# Table keys, used by the keyed write rules.
KEYS = {
    "country": ["country_code"],
    "realtime_global_stats": ["collected_at"],
    "realtime_country_stats": ["collected_at", "country_code"],
    "continent_stats": ["collected_at", "continent"],
    "daily_global_history": ["stat_date"],
    "daily_country_history": ["stat_date", "country_code"],
    "daily_vaccine_global": ["stat_date"],
    "daily_vaccine_country": ["stat_date", "country_code"],
}

SNAPSHOT_COLUMNS = [f.name for f in REALTIME_COUNTRY_STATS.fields]
