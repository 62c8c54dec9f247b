"""Legacy-to-current schema migration.

The legacy layout has surrogate ``id`` columns, epoch-second ``timestamp``
columns and ``total_`` counter names. Shared renames:
``total_cases -> cases``, ``total_deaths -> deaths``,
``total_recovered -> recovered``, ``active_cases -> active``. Target columns
with no legacy source are NULL. ``updated`` is in milliseconds in the current
layout, so legacy seconds are multiplied by 1,000.

Every step is a projection or a keyed pick (``row_number`` with a pre-shuffle
group limit); none gathers a table on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.operators.latest import latest_per_key
from epiframe.session import run_folder
from epiframe.tables import write_table

MIGRATION_AS_OF = dt.datetime(2023, 3, 10, 0, 0, 0)

RENAMES = {"total_cases": "cases", "total_deaths": "deaths", "total_recovered": "recovered",
           "active_cases": "active"}


def _conform(columns: dict[str, Column], schema) -> list[Column]:
    """Target columns in declared order; those without a source are NULL."""
    return [columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]


def _renamed(legacy: DataFrame, extra: dict[str, str] | None = None) -> dict[str, Column]:
    mapping = {**RENAMES, **(extra or {})}
    out = {}
    for col in legacy.columns:
        out[mapping.get(col, col)] = F.col(col)
    return out


def _times(stamp: Column) -> dict[str, Column]:
    return {"collected_at": F.timestamp_seconds(stamp), "updated": stamp * F.lit(1000)}


def migrate_global(legacy: DataFrame) -> DataFrame:
    cols = _renamed(legacy, {"critical_cases": "critical"})
    cols.update(_times(F.col("timestamp")))
    return legacy.select(*_conform(cols, schemas.REALTIME_GLOBAL_STATS))


def migrate_country_dim(legacy: DataFrame, country: DataFrame) -> DataFrame:
    """Countries of the legacy snapshots whose code the dimension lacks:
    per code the name of the row with the lowest id. Returns the inserted rows."""
    coded = legacy.filter(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    first = latest_per_key(coded, ["country_code"], [F.col("id").asc()])
    return (first.select("country_code", F.col("country").alias("country_name"))
            .join(country.select("country_code"), "country_code", "left_anti"))


def migrate_country_stats(legacy: DataFrame) -> DataFrame:
    coded = legacy.filter(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    cols = _renamed(coded)
    cols.update(_times(F.col("timestamp")))
    return coded.select(*_conform(cols, schemas.REALTIME_COUNTRY_STATS))


def migrate_continent(legacy: DataFrame, as_of: dt.datetime = MIGRATION_AS_OF) -> DataFrame:
    """Rows without a legacy time are stamped with the migration time."""
    cols = _renamed(legacy)
    stamp = F.col("timestamp")
    cols["collected_at"] = F.coalesce(F.timestamp_seconds(stamp),
                                      F.lit(as_of).cast("timestamp"))
    cols["updated"] = stamp * F.lit(1000)
    return legacy.select(*_conform(cols, schemas.CONTINENT_STATS))


def migrate_vaccine(legacy: DataFrame) -> DataFrame:
    """One row per date: the doses of the row with the highest id."""
    newest = latest_per_key(legacy, ["date"], [F.col("id").desc()])
    return newest.select(F.col("date").cast("date").alias("stat_date"),
                         F.col("total_vaccinations").cast("bigint").alias("doses"))


def schema_migration(spark, legacy: dict[str, DataFrame], country: DataFrame,
                     as_of: dt.datetime = MIGRATION_AS_OF) -> DataFrame:
    """Run the five migrations, write each target table to a new folder and
    reconcile legacy and migrated row counts (for the dimension, the
    inserted rows)."""
    targets = {
        "realtime_global_stats": (legacy["global"], migrate_global(legacy["global"])),
        "country": (legacy["country_dim"], migrate_country_dim(legacy["country_dim"], country)),
        "realtime_country_stats": (legacy["country_stats"],
                                   migrate_country_stats(legacy["country_stats"])),
        "continent_stats": (legacy["continent"], migrate_continent(legacy["continent"], as_of)),
        "daily_vaccine_global": (legacy["vaccine"], migrate_vaccine(legacy["vaccine"])),
    }
    folder = run_folder(spark, "migration")
    parts = []
    for name, (source, migrated) in targets.items():
        new_rows = F.count(F.lit(1))
        if name == "country":  # the stored rows stay, but only added ones count
            migrated = country.unionByName(migrated, allowMissingColumns=True)
            new_rows = new_rows - country.agg(F.count(F.lit(1))).scalar()
        path = write_table(migrated, folder, name)
        written = spark.read.schema(migrated.schema).parquet(path)
        before = source.agg(F.count(F.lit(1)).alias("legacy_rows"))
        after = written.agg(new_rows.alias("migrated_rows"))
        parts.append(before.crossJoin(after).select(F.lit(name).alias("table_name"),
                                                    "legacy_rows", "migrated_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
