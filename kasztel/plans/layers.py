"""Jobs over the stored GeoJSON layers (``layer_features``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasztel.operators.dedup import dedup_on_point
from kasztel.session import checkpointed, fresh_path
from kasztel.sources.layers import (
    LAYER_PROPERTIES, feature_json, layer_columns, scan_layer, write_feature_collections, write_feature_lines,
)
from kasztel.sources.tables import read_table

LAYERS = ("registry", "guide", "manors")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layer_features")


def registry_layer_scan(spark: SparkSession, data_dir: str, snapshot_date: str | None = None,
                        layer: str = "registry") -> DataFrame:
    """One stored snapshot of a layer as typed columns (default: the latest)."""
    return scan_layer(_features(spark, data_dir), layer, snapshot_date).select(*layer_columns(layer))


def geometry_dedup(spark: SparkSession, data_dir: str, snapshot_date: str | None = None,
                   layer: str = "registry") -> DataFrame:
    """One record per exact point, the smallest url kept, with the group size."""
    scanned = scan_layer(_features(spark, data_dir), layer, snapshot_date).select("url", "lon", "lat")
    return dedup_on_point(scanned, count_col="record_count")


def layer_preview(spark: SparkSession, data_dir: str, n: int = 10, layer: str = "registry") -> DataFrame:
    """A repeatable preview: the ``n`` records with the smallest url."""
    scanned = scan_layer(_features(spark, data_dir), layer).select("url", "nazwa", "lon", "lat")
    return scanned.orderBy("url").limit(n)


def _snapshot_bounds(features: DataFrame) -> DataFrame:
    return features.groupBy("layer").agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))


def layer_diff(old: DataFrame, new: DataFrame, columns: list[str], key: str = "url") -> DataFrame:
    """``key, change`` for records added, removed or changed between two scans."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    changed = reduce(lambda a, b: a | b, [~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in columns])
    change = (
        F.when(F.col(f"o.{key}").isNull(), F.lit("added"))
        .when(F.col(f"n.{key}").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
    )
    return joined.select(F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key), change.alias("change")).where(
        F.col("change").isNotNull()
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records added, removed or changed between each layer's first and last snapshot."""
    features = _features(spark, data_dir)
    bounds = _snapshot_bounds(features).collect()
    out = []
    for row in bounds:
        layer = row["layer"]
        if layer not in LAYER_PROPERTIES:
            continue
        cols = [c for c in layer_columns(layer) if c != "url"]
        old = scan_layer(features, layer, row["first"])
        new = scan_layer(features, layer, row["last"])
        out.append(layer_diff(old, new, cols).select(F.lit(layer).alias("layer"), "url", "change"))
    none = spark.createDataFrame([], "layer string, url string, change string")
    return reduce(DataFrame.unionByName, out, none)


def layer_geojson_export(spark: SparkSession, data_dir: str, path: str | None = None,
                         collections: bool = False) -> DataFrame:
    """The latest snapshot of every layer as compact GeoJSON feature lines.

    The lines are written to ``<path>/lines``, one folder for each layer, and with
    ``collections`` also as FeatureCollection files of bounded size.
    """
    features = _features(spark, data_dir)
    out = []
    for layer in LAYERS:
        scanned = scan_layer(features, layer)
        out.append(scanned.select(F.lit(layer).alias("layer"), "url", feature_json(scanned, layer).alias("feature")))
    lines = checkpointed(reduce(DataFrame.unionByName, out))
    path = path or fresh_path(spark, "geojson")
    write_feature_lines(lines.select("layer", F.col("feature").alias("value")), f"{path}/lines", ["layer"])
    if collections:
        for layer in LAYERS:
            write_feature_collections(lines.where(F.col("layer") == layer).select("feature"), f"{path}/collections/{layer}")
    return lines


__all__ = [
    "registry_layer_scan", "geometry_dedup", "layer_preview", "snapshot_diff",
    "layer_geojson_export", "layer_diff",
]


def _scan_sql(layer: str, snapshot: str | None, pick: str = "max") -> str:
    """DuckDB text that parses one snapshot of a layer (reference for tests);
    with no ``snapshot`` the latest (``pick='max'``) or earliest one."""
    from kasztel.sources.layers import LAYER_PROPERTIES

    when = (f"(SELECT {pick}(snapshot_date) FROM layer_features WHERE layer = '{layer}')"
            if snapshot is None else f"DATE '{snapshot}'")
    cols = []
    for name, kind in LAYER_PROPERTIES[layer]:
        v = f"json_extract_string(feature, '$.properties.{name}')"
        if kind == "d":
            v = f"TRY_CAST({v} AS DATE)"
        elif kind == "f":
            v = f"TRY_CAST({v} AS DOUBLE)"
        cols.append(f"{v} AS {name}")
    cols.append("TRY_CAST(json_extract_string(feature, '$.geometry.coordinates[0]') AS DOUBLE) AS _x")
    cols.append("TRY_CAST(json_extract_string(feature, '$.geometry.coordinates[1]') AS DOUBLE) AS _y")
    names = ", ".join(n for n, _ in LAYER_PROPERTIES[layer])
    return (
        f"SELECT {names}, CASE WHEN _x IS NOT NULL AND _y IS NOT NULL THEN _x END AS lon, "
        f"CASE WHEN _x IS NOT NULL AND _y IS NOT NULL THEN _y END AS lat FROM ("
        f"SELECT DISTINCT {', '.join(cols)} FROM layer_features "
        f"WHERE layer = '{layer}' AND snapshot_date = {when})"
    )


# Reference SQL (DuckDB, tables as views): the latest registry snapshot parsed.
REGISTRY_LAYER_SCAN_SQL = _scan_sql("registry", None)

# Reference SQL: one record per exact point, smallest url kept, with group size.
GEOMETRY_DEDUP_SQL = f"""
SELECT min(url) AS url, lon, lat, count(*) AS record_count
FROM ({REGISTRY_LAYER_SCAN_SQL}) GROUP BY lon, lat
"""

# Reference SQL: the ten registry records with the smallest url.
LAYER_PREVIEW_SQL = f"""
SELECT url, nazwa, lon, lat FROM ({REGISTRY_LAYER_SCAN_SQL}) ORDER BY url LIMIT 10
"""


def _diff_sql(layer: str) -> str:
    from kasztel.sources.layers import layer_columns

    cols = [c for c in layer_columns(layer) if c != "url"]
    changed = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in cols)
    return (
        f"SELECT '{layer}' AS layer, coalesce(o.url, n.url) AS url, "
        f"CASE WHEN o.url IS NULL THEN 'added' WHEN n.url IS NULL THEN 'removed' ELSE 'changed' END AS change "
        f"FROM ({_scan_sql(layer, None, 'min')}) o FULL OUTER JOIN ({_scan_sql(layer, None, 'max')}) n "
        f"ON o.url = n.url WHERE o.url IS NULL OR n.url IS NULL OR {changed}"
    )


# Reference SQL: records added, removed or changed between each layer's
# earliest and latest snapshot.
SNAPSHOT_DIFF_SQL = " UNION ALL ".join(_diff_sql(layer) for layer in LAYERS)
