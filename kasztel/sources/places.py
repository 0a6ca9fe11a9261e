"""The places dataset: nested Parquet rows with a WKB point and a box."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasztel.functions.geo import wkb_point_struct

# The home country's search box: lon 14.06-24.03, lat 49.0-55.04, edges included.
HOME_BOX = (14.06, 49.0, 24.03, 55.04)

# Heritage categories kept for matching against the catalogues.
HERITAGE_CATEGORIES = (
    "castle", "fort", "ruins", "ruin", "historic_site", "palace",
    "landmark_and_historical_building", "museum", "history_museum",
)


def box_contains_bbox(box: tuple[float, float, float, float] = HOME_BOX) -> Column:
    """True when the row's ``bbox`` lies inside ``box`` (xmin, ymin, xmax, ymax).

    Plain comparisons on nested fields, which Parquet filter pushdown accepts.
    """
    xmin, ymin, xmax, ymax = box
    return (
        (F.col("bbox.xmin") >= F.lit(xmin))
        & (F.col("bbox.xmax") <= F.lit(xmax))
        & (F.col("bbox.ymin") >= F.lit(ymin))
        & (F.col("bbox.ymax") <= F.lit(ymax))
    )


def with_point(places: DataFrame, geometry_col: str = "geometry") -> DataFrame:
    """Add ``lon`` and ``lat`` decoded from the WKB point (in Arrow batches)."""
    with_struct = places.withColumn("_pt", wkb_point_struct(F.col(geometry_col)))
    return with_struct.withColumn("lon", F.col("_pt.lon")).withColumn("lat", F.col("_pt.lat")).drop("_pt")


def join_list(values: Column, sep: str) -> Column:
    """Join a list of strings, skipping null items.

    A null list gives null, an empty list the empty string, and a non-empty
    list holding only nulls gives null.
    """
    non_null = F.filter(values, lambda v: v.isNotNull())
    return F.when(values.isNull(), F.lit(None).cast("string")).when(
        (F.size(values) > 0) & (F.size(non_null) == 0), F.lit(None).cast("string")
    ).otherwise(F.array_join(values, sep))


def poi_columns(places_with_point: DataFrame) -> DataFrame:
    """Flatten places to the POI layer's columns (ids, point, texts)."""
    return places_with_point.select(
        F.col("id").alias("poi_id"),
        F.col("basic_category").alias("poi_category"),
        "lon",
        "lat",
        join_list(F.col("sources.dataset"), ", ").alias("poi_source_datasets"),
        F.col("names.primary").alias("poi_name"),
        F.col("confidence").alias("poi_confidence"),
        join_list(F.col("websites"), " | ").alias("poi_websites"),
        join_list(F.col("socials"), " | ").alias("poi_socials"),
        F.col("operating_status").alias("poi_operating_status"),
    )


POI_ATTRIBUTES = [
    "poi_id", "poi_category", "poi_source_datasets", "poi_name", "poi_confidence",
    "poi_websites", "poi_socials", "poi_operating_status",
]
