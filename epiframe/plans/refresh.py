"""Full reload of the stored tables from the feed.

The continent table and the four daily tables are emptied and rebuilt from
the feed alone. The dimension is reloaded first (upsert of the feed's country
records), and the world and country snapshot tables keep their history: feed
snapshots are appended under the first-write rule, never rewriting stored
rows. All eight tables are written to a new folder; nothing is overwritten in
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.operators import envelope, keyed
from epiframe.operators.envelope import SEQ
from epiframe.operators.records import READERS
from epiframe.plans.ingest import apply_rule, candidate_rows, resolved_records
from epiframe.session import materialize, run_folder
from epiframe.tables import read_table, table_path

RELOADED = ("continent_stats", "daily_global_history", "daily_country_history",
            "daily_vaccine_global", "daily_vaccine_country")
KEPT = ("realtime_global_stats", "realtime_country_stats")


def full_refresh(messages: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight tables after a reload. ``stored`` maps table names to their
    current rows. The dimension is loaded first, and every other table is
    checked against it, so a country new in this feed keeps all its rows."""
    return refresh_tables(materialize(envelope.feed_records(messages)), stored)


def refresh_tables(records: DataFrame, stored: dict[str, DataFrame],
                   named: DataFrame | None = None) -> dict[str, DataFrame]:
    """``full_refresh`` from records that are already split and written. Countries in
    vaccine records are looked up in ``named``, else in the reloaded dimension."""
    country = stored["country"]
    out = {"country": apply_rule(candidate_rows(resolved_records(records, country, "country"),
                                                "country"), "country", country)}
    country = out["country"] = materialize(out["country"])
    # the reloaded dimension holds every code that the feed brings, so the other tables
    # need not read the feed's country records again
    no_info = records.limit(0)
    for table in RELOADED:
        by_name = READERS[table].resolve_names and named is not None
        resolved = resolved_records(records, named if by_name else country, table,
                                    info_records=no_info)
        out[table] = apply_rule(candidate_rows(resolved, table), table)
    for table in KEPT:
        columns = [f.name for f in schemas.TABLES[table].fields]
        keys = list(READERS[table].keys)
        resolved = resolved_records(records, country, table, info_records=no_info)
        # only keys stored at the feed's times can collide; the times are known before any
        # record is read
        times = records.where(F.col("table_name") == table).select("collected_at").distinct()
        accepted = keyed.accepted_appends(
            stored[table].select(*keys).join(times, "collected_at", "left_semi"),
            candidate_rows(resolved, table).select(*columns, *SEQ), keys)
        out[table] = stored[table].select(*columns).unionByName(accepted.select(*columns))
    return out


def full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Reload into a new folder (dimension written first) and report, per
    table, the rows before and after and what the reload did."""
    stored = {name: read_table(spark, root, name) for name in schemas.STORED_TABLES}
    tables = full_refresh(read_table(spark, root, "feed_messages"), stored)
    folder = run_folder(spark, "refresh")
    parts = []
    for name in schemas.STORED_TABLES:
        path = table_path(folder, name)
        tables[name].write.mode("errorifexists").parquet(path)
        action = "upserted" if name == "country" else "appended" if name in KEPT else "reloaded"
        before = stored[name].agg(F.count(F.lit(1)).alias("rows_before"))
        after = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(before.crossJoin(after).select(
            F.lit(name).alias("table_name"), F.lit(action).alias("action"),
            "rows_before", "rows_after"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
