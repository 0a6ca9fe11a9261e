"""Country areas: GeoJSON polygon coordinates with JSON tags.

Each area is parsed into ``parts -> rings -> vertices`` of ``[lon, lat]``
pairs: a Polygon is one part, a MultiPolygon one part per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLYGON_TYPE = "array<array<array<double>>>"
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"


def country_code(tags_col: str = "tags", key: str = "ISO3166-1") -> Column:
    """One key of the JSON tags as text, null when absent."""
    return F.get_json_object(F.col(tags_col), f"$['{key}']")


def parts(coordinates_col: str = "coordinates", geom_type_col: str = "geom_type") -> Column:
    """Polygon parts as ``array<array<array<array<double>>>>``."""
    coords = F.col(coordinates_col)
    return F.when(
        F.col(geom_type_col) == F.lit("Polygon"), F.array(F.from_json(coords, POLYGON_TYPE))
    ).when(F.col(geom_type_col) == F.lit("MultiPolygon"), F.from_json(coords, MULTIPOLYGON_TYPE))


def parse_boundaries(boundaries: DataFrame) -> DataFrame:
    """``osm_id, country_code, parts`` for every area."""
    return boundaries.select("osm_id", country_code().alias("country_code"), parts().alias("parts"))


def edges(parsed: DataFrame) -> DataFrame:
    """One row per polygon edge: ``osm_id, x1, y1, x2, y2``.

    Rings are closed in the data, so consecutive vertices give all edges; an
    unclosed ring gets its closing edge added.
    """
    rings = (
        parsed.select("osm_id", F.explode("parts").alias("part"))
        .select("osm_id", F.explode("part").alias("ring"))
        .where(F.size("ring") >= 2)
    )
    closed = rings.withColumn(
        "ring",
        F.when(
            F.element_at("ring", 1) == F.element_at("ring", -1), F.col("ring")
        ).otherwise(F.concat(F.col("ring"), F.array(F.element_at("ring", 1)))),
    )
    n = F.size("ring")
    pairs = F.arrays_zip(F.slice("ring", 1, n - 1).alias("a"), F.slice("ring", 2, n - 1).alias("b"))
    return closed.select("osm_id", F.explode(pairs).alias("e")).select(
        "osm_id",
        F.get(F.col("e.a"), 0).alias("x1"),
        F.get(F.col("e.a"), 1).alias("y1"),
        F.get(F.col("e.b"), 0).alias("x2"),
        F.get(F.col("e.b"), 1).alias("y2"),
    )
