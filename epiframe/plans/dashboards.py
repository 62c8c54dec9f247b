"""The world dashboard refreshed in one job.

Every view of the world page (headline figures, the top-20 ranking, map
markers and points, the map layer as one GeoJSON document, the active-cases
series and the history chart) comes
out of one Spark job as rows ``(view, item, payload)``, ``payload`` being the
view row as JSON. The ranking, the markers and the map all start from each
country's newest snapshot, which is written once, so the snapshot log is read
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.display import feature_collection
from epiframe.operators.timeline import pack_arrays
from epiframe.plans import snapshots, timeseries
from epiframe.session import materialize
from epiframe.tables import read_table


def as_view_rows(views: list[tuple[str, DataFrame, str | None]]) -> DataFrame:
    """Union views into (view, item, payload) rows; NULL fields are kept in
    the JSON so every payload of a view has the same keys."""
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


def dashboard_refresh(world: DataFrame, stats: DataFrame, country: DataFrame,
                      world_history: DataFrame, top: int = 20, history_rows: int = 30,
                      active_rows: int = 7) -> DataFrame:
    newest = materialize(snapshots.newest_country_snapshots(stats))
    enriched = snapshots.enrich(newest, country)
    points = snapshots.world_map_features(country, newest)
    history = timeseries.global_history(world_history, lastdays=history_rows)
    chart = pack_arrays(history.withColumn("scope", F.lit("world")), ["scope"],
                        timeseries.MEASURES)
    return as_view_rows([
        ("kpi", snapshots.kpi_report(world), "measure"),
        ("top", snapshots.countries_top(enriched, top, "cases"), "rank"),
        ("markers", snapshots.marker_scale(enriched), "country_code"),
        ("map", points, "country_code"),
        ("map_layer", feature_collection(points, "country_code"), None),
        ("active", timeseries.active_series(world_history, active_rows), "stat_date"),
        ("history", chart, "scope"),
    ])


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_refresh(read_table(spark, root, "realtime_global_stats"),
                             read_table(spark, root, "realtime_country_stats"),
                             read_table(spark, root, "country"),
                             read_table(spark, root, "daily_global_history"))
