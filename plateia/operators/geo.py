"""State map: totals per state, the colour range and the map shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateia.operators.rankings import audience_by

POLYGON = "struct<type: string, coordinates: array<array<array<double>>>>"
MULTIPOLYGON = "struct<type: string, coordinates: array<array<array<array<double>>>>>"


def audience_by_state(df: DataFrame) -> DataFrame:
    """Total audience per state (NULL state is one row): ``state, audience``."""
    return audience_by(df, "state")


def _low() -> Column:
    return F.min("audience")


def _p90() -> Column:
    # Exact percentile with linear interpolation between the two nearest ranks.
    return F.percentile(F.col("audience").cast("double"), F.lit(0.9))


def state_audience_range(by_state: DataFrame) -> DataFrame:
    """Colour range of the map: smallest state total and exact 90th percentile."""
    return by_state.agg(_low().alias("low"), _p90().alias("p90"))


def state_choropleth(by_state: DataFrame, shapes: DataFrame) -> DataFrame:
    """States with a shape, their audience, geometry and the map's colour range.

    The range is computed over every state total, drawn or not, as a window
    over the per-state rows (one row per state).  The shapes join is left to
    adaptive execution, which broadcasts whichever side is measured small.
    """
    every = Window.partitionBy()
    ranged = (by_state.withColumn("range_low", _low().over(every))
                      .withColumn("range_high", _p90().over(every)))
    return (ranged.join(shapes.select(F.col("sigla").alias("state"), "geometry"), "state", "inner")
                  .select("state", "audience", "geometry", "range_low", "range_high"))


def _ring_points(rings: Column) -> Column:
    return F.aggregate(rings, F.lit(0), lambda acc, ring: acc + F.size(ring))


def scan_state_shapes(shapes: DataFrame) -> DataFrame:
    """Geometry type and size of each map feature: polygons, rings and points."""
    poly = F.from_json("geometry", POLYGON)
    multi = F.from_json("geometry", MULTIPOLYGON)
    kind = F.get_json_object("geometry", "$.type")
    is_poly = (kind == "Polygon") & poly["coordinates"].isNotNull()
    is_multi = (kind == "MultiPolygon") & multi["coordinates"].isNotNull()
    gtype = F.when(is_poly, F.lit("Polygon")).when(is_multi, F.lit("MultiPolygon"))
    polygons = F.when(is_poly, F.lit(1)).when(is_multi, F.size(multi["coordinates"]))
    rings = (F.when(is_poly, F.size(poly["coordinates"]))
              .when(is_multi, F.aggregate(multi["coordinates"], F.lit(0),
                                          lambda acc, p: acc + F.size(p))))
    points = (F.when(is_poly, _ring_points(poly["coordinates"]))
               .when(is_multi, F.aggregate(multi["coordinates"], F.lit(0),
                                           lambda acc, p: acc + _ring_points(p))))
    return shapes.select("sigla", gtype.alias("geometry_type"), polygons.cast("int").alias("polygons"),
                         rings.cast("int").alias("rings"), points.cast("int").alias("points"))
