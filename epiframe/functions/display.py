"""Display helpers: labels, trend arrows, severity bands and marker colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# World marker colours by strict lower limit on cases, highest limit first.
WORLD_COLOURS = [
    (10_000_000, "#d32f2f"),
    (5_000_000, "#f44336"),
    (1_000_000, "#ff9800"),
    (500_000, "#ffc107"),
]
WORLD_BASE_COLOUR = "#2196f3"

# Province severity limits (strict) and the radius and colour of bands 1..5.
PROVINCE_LIMITS = [1_000, 10_000, 50_000, 100_000]
PROVINCE_RADII = [5, 10, 15, 20, 25]
PROVINCE_COLOURS = ["#FEF0D9", "#FDCC8A", "#FC8D59", "#E34A33", "#B30000"]


def colour_by_limits(value: Column, limits: list[tuple[int, str]], base: str) -> Column:
    """First colour whose limit ``value`` strictly exceeds, else ``base``."""
    expr = None
    for limit, colour in limits:
        expr = (F.when(value > limit, colour) if expr is None
                else expr.when(value > limit, colour))
    return expr.otherwise(base)


def band_of(value: Column, limits: list[int]) -> Column:
    """1 plus the number of limits that ``value`` strictly exceeds."""
    total = F.lit(1)
    for limit in limits:
        total = total + F.when(value > limit, 1).otherwise(0)
    return total.cast("int")


def pick(band: Column, values: list) -> Column:
    """The ``band``-th (1-based) entry of a small constant list."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), band)


def thousands_label(total: Column) -> Column:
    """Digits grouped by commas; NULL and zero read as ``0``."""
    return F.when(total.isNull() | (total == 0), F.lit("0")).otherwise(
        F.format_number(total, 0))


def _one_decimal(total: Column, unit: int, suffix: str) -> Column:
    # Round half up in integer arithmetic: tenths of a unit.
    tenths = F.floor((total + F.lit(unit // 20)) / F.lit(unit // 10)).cast("bigint")
    return F.concat((tenths / 10).cast("bigint").cast("string"), F.lit("."),
                    (tenths % 10).cast("string"), F.lit(suffix))


def short_label(total: Column) -> Column:
    """``2.0M`` / ``3.4K`` / the integer; NULL reads as ``0``."""
    return (F.when(total.isNull(), F.lit("0"))
            .when(total >= 1_000_000, _one_decimal(total, 1_000_000, "M"))
            .when(total >= 1_000, _one_decimal(total, 1_000, "K"))
            .otherwise(total.cast("string")))


def trend(today: Column) -> Column:
    """``up``, ``down`` or ``flat`` by the sign of today's change; NULL is flat."""
    return F.when(today > 0, "up").when(today < 0, "down").otherwise("flat")


def feature_collection(features, id_col: str, coords_col: str = "coordinates"):
    """A map layer as one GeoJSON ``FeatureCollection`` text: every row of
    ``features`` becomes a ``Point`` feature whose properties are the row's
    other columns (NULLs kept). The layer is bounded by the number of
    locations, so one collected document is small; an empty layer gives an
    empty collection."""
    props = [c for c in features.columns if c != coords_col]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.col(coords_col).alias("coordinates"))
        .alias("geometry"),
        F.struct(*[F.col(c) for c in props]).alias("properties"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col(id_col).alias("_k"),
                                                   feature.alias("_f"))))
    return features.agg(F.to_json(
        F.struct(F.lit("FeatureCollection").alias("type"),
                 F.transform(ordered, lambda e: e["_f"]).alias("features")),
        {"ignoreNullFields": "false"}).alias("geojson"))
