"""The stored POI layer: binary point geometry, a box, spatial partitions.

Rows are written under ``cell_x=/cell_y=`` folders of whole degrees and
sorted by latitude and longitude inside each file, so a reader filtering on a
region prunes folders and Parquet row groups before reading any geometry.
"""

from __future__ import annotations

from math import floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasztel.functions.geo import wkb_point, wkb_point_struct

PARTITION_DEG = 1.0


def write_poi_layer(pois: DataFrame, path: str, partition_deg: float = PARTITION_DEG) -> None:
    """Store POIs (``poi_id, lon, lat`` and attributes) with WKB and a box."""
    g = F.lit(partition_deg)
    out = (
        pois.withColumn("wkb", wkb_point("lon", "lat"))
        .withColumn("xmin", F.col("lon")).withColumn("xmax", F.col("lon"))
        .withColumn("ymin", F.col("lat")).withColumn("ymax", F.col("lat"))
        .withColumn("cell_x", F.floor(F.col("lon") / g).cast("int"))
        .withColumn("cell_y", F.floor(F.col("lat") / g).cast("int"))
        .drop("lon", "lat")
    )
    # Ranges of points, so that a crowded cell is split over tasks and files.
    (out.repartitionByRange("cell_x", "cell_y", "ymin", "xmin")
        .sortWithinPartitions("ymin", "xmin")
        .write
        .partitionBy("cell_x", "cell_y")
        .parquet(path))


def read_poi_layer(spark: SparkSession, path: str, box: tuple[float, float, float, float] | None = None,
                   partition_deg: float = PARTITION_DEG) -> DataFrame:
    """Read a stored POI layer back; ``lon`` and ``lat`` come from the WKB.

    With a ``box`` (west, south, east, north) only POIs inside it or on its edge
    are returned. Folders outside it aren't listed among the scan's files, and
    row groups outside it aren't read; ``partition_deg`` is the one the layer was
    written with.
    """
    df = spark.read.parquet(path)
    if box is not None:
        west, south, east, north = box
        columns, rows = (tuple(floor(v / partition_deg) for v in ends) for ends in ((west, east), (south, north)))
        df = df.where(F.col("cell_x").between(*columns) & F.col("cell_y").between(*rows))
        df = df.where(F.col("xmin").between(west, east) & F.col("ymin").between(south, north))
    return df.withColumn("_pt", wkb_point_struct(F.col("wkb"))).withColumn("lon", F.col("_pt.lon")).withColumn(
        "lat", F.col("_pt.lat")).drop("_pt")
