"""GeoJSON files: FeatureCollections and feature-per-line text.

A FeatureCollection is one JSON value, so a single task must read each file;
such files are read with ``multiLine`` JSON and their features exploded, and
scale comes from having many files. Feature-per-line files are splittable and
read as text. Both give a ``feature`` text column that the layer parser
(``kasztel.sources.layers.parse_features``) types with an explicit schema.
Gzipped files (``.geojson.gz``) are decompressed transparently by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
])


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of every FeatureCollection file under ``path``:
    ``file, pos, feature`` (the feature's JSON text, in file order)."""
    raw = spark.read.option("multiLine", True).schema(_COLLECTION).json(path)
    return raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.posexplode("features").alias("pos", "feature"),
    )


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-empty line of feature-per-line files: ``feature``."""
    lines = spark.read.text(path)
    return lines.where(F.length(F.trim("value")) > 0).select(F.col("value").alias("feature"))


def read_areas(spark: SparkSession, path: str, collection: bool = True) -> DataFrame:
    """Country areas from GeoJSON: ``osm_id, tags, geom_type, coordinates``.

    ``tags`` is kept as JSON text and the coordinates as GeoJSON text, the
    shape the area parser expects.
    """
    features = read_feature_collections(spark, path) if collection else read_feature_lines(spark, path)
    return features.select(
        F.get_json_object("feature", "$.properties.osm_id").cast("long").alias("osm_id"),
        F.coalesce(F.get_json_object("feature", "$.properties.tags"), F.lit("{}")).alias("tags"),
        F.get_json_object("feature", "$.geometry.type").alias("geom_type"),
        F.get_json_object("feature", "$.geometry.coordinates").alias("coordinates"),
    )
