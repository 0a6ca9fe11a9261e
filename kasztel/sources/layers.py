"""Stored point layers: GeoJSON features by snapshot, typed scan and sinks.

A stored layer is a table of ``(snapshot_date, layer, feature)`` where each
feature is one GeoJSON Feature text. Reading parses the JSON with an explicit
schema, so escaping, spacing and key order never matter, and drops lines whose
parsed values are equal. Writing produces compact UTF-8 feature lines with
explicit nulls, one per record, which stay splittable at any size.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasztel.session import fresh_path

# Properties of each layer, in their stored order. Types: s string, d date
# (ISO text in the feature), f double.
REGISTRY_PROPERTIES = [
    ("wojewodztwo", "s"), ("powiat", "s"), ("gmina", "s"), ("zamek_id", "s"), ("nazwa", "s"),
    ("typ_oryginalny", "s"), ("typ_interpretowany", "s"), ("data_wprowadzenia", "d"),
    ("data_aktualizacji", "d"), ("opis", "s"), ("url", "s"),
]
GUIDE_PROPERTIES = [
    ("nazwa", "s"), ("url", "s"), ("stan_tekst", "s"), ("stan_opis", "s"), ("wstep", "s"),
    ("parking", "s"), ("trudnosc_odnalezienia_skala", "f"), ("trudnosc_odnalezienia_tekst", "s"),
    ("trudnosc_odnalezienia_opis", "s"), ("trudnosc_dojscia_skala", "f"),
    ("trudnosc_dojscia_tekst", "s"), ("trudnosc_dojscia_opis", "s"), ("ocena_skala", "f"),
    ("ocena_tekst", "s"), ("ocena_opis", "s"),
]
MANOR_PROPERTIES = [
    ("nazwa_sp", "s"), ("wojewodztwo", "s"), ("powiat", "s"), ("gmina", "s"), ("dwor_id_sp", "s"),
    ("zamek_id_sp", "s"), ("twierdza_id_sp", "s"), ("punkt_oporu_id_sp", "s"), ("grod_id_sp", "s"),
    ("data_wprowadzenia", "d"), ("data_aktualizacji", "d"), ("opis", "s"), ("url", "s"),
]
LAYER_PROPERTIES = {
    "registry": REGISTRY_PROPERTIES,
    "guide": GUIDE_PROPERTIES,
    "manors": MANOR_PROPERTIES,
}

_JSON_TYPE = {"s": T.StringType(), "d": T.StringType(), "f": T.DoubleType()}
_COL_TYPE = {"s": "string", "d": "date", "f": "double"}


def property_names(layer: str) -> list[str]:
    return [name for name, _ in LAYER_PROPERTIES[layer]]


def layer_columns(layer: str) -> list[str]:
    """Columns of a typed layer: its properties, then lon and lat."""
    return property_names(layer) + ["lon", "lat"]


def feature_schema(layer: str) -> T.StructType:
    props = T.StructType([T.StructField(n, _JSON_TYPE[t]) for n, t in LAYER_PROPERTIES[layer]])
    geometry = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])
    return T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", props),
        T.StructField("geometry", geometry),
    ])


def parse_features(features: DataFrame, layer: str, feature_col: str = "feature") -> DataFrame:
    """Parse GeoJSON feature text into the layer's typed columns.

    Other columns of ``features`` are kept in front. Dates parse from ISO
    ``yyyy-MM-dd`` text; a point with either coordinate null becomes (null, null).
    """
    parsed = F.from_json(F.col(feature_col), feature_schema(layer))
    keep = [c for c in features.columns if c != feature_col]
    df = features.select(*keep, parsed.alias("_f"))
    cols: list[Column] = []
    for name, kind in LAYER_PROPERTIES[layer]:
        v = F.col("_f.properties").getField(name)
        if kind == "d":
            v = F.try_to_date(v, "yyyy-MM-dd")
        cols.append(v.cast(_COL_TYPE[kind]).alias(name))
    coords = F.col("_f.geometry.coordinates")
    x, y = F.get(coords, 0), F.get(coords, 1)
    ok = x.isNotNull() & y.isNotNull()
    cols += [F.when(ok, x).alias("lon"), F.when(ok, y).alias("lat")]
    return df.select(*keep, *cols)


def scan_layer(layer_features: DataFrame, layer: str, snapshot_date=None, distinct: bool = True) -> DataFrame:
    """One stored snapshot of a layer as typed rows, parsed duplicates removed.

    ``snapshot_date`` defaults to the layer's latest snapshot. The snapshot
    and layer filters run on the raw columns, so they reach the Parquet scan.
    ``distinct=False`` leaves repeated records in, for callers that collapse
    records anyway (deduplication by point keeps one of identical records).
    """
    rows = layer_features.where(F.col("layer") == F.lit(layer))
    if snapshot_date is None:
        # One scalar read from the small snapshot_date column; the date then
        # filters the scan itself, so other snapshots' row groups are skipped.
        snapshot_date = latest_snapshot(layer_features, layer)
    rows = rows.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    typed = parse_features(rows.select("feature"), layer)
    return typed.dropDuplicates() if distinct else typed


def latest_snapshot(layer_features: DataFrame, layer: str):
    """The latest snapshot date of ``layer`` (None when it has no rows)."""
    return layer_features.where(F.col("layer") == F.lit(layer)).agg(F.max("snapshot_date")).first()[0]


def feature_json(df: DataFrame, layer: str) -> Column:
    """Compact GeoJSON Feature text for each row of a typed layer.

    Properties keep the layer's order, nulls are written explicitly, dates as
    ISO text, and the point as ``[lon, lat]`` (``[null, null]`` when absent).
    Non-ASCII letters are written as UTF-8, not escaped.
    """
    return feature_json_for(df, property_names(layer), {n for n, t in LAYER_PROPERTIES[layer] if t == "d"})


def feature_json_for(df: DataFrame, properties: list[str], date_columns: set[str] | None = None) -> Column:
    date_columns = date_columns or {n for n in properties if isinstance(df.schema[n].dataType, T.DateType)}
    props = []
    for name in properties:
        v = F.col(name)
        if name in date_columns:
            v = F.date_format(v, "yyyy-MM-dd")
        props.append(v.alias(name))
    ok = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    coords = F.array(F.when(ok, F.col("lon").cast("double")), F.when(ok, F.col("lat").cast("double")))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*props).alias("properties"),
        F.struct(F.lit("Point").alias("type"), coords.alias("coordinates")).alias("geometry"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def write_feature_lines(features: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a ``feature`` column as text files, one GeoJSON Feature per line."""
    writer = features.write.option("compression", "none")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_feature_collections(features: DataFrame, path: str, shard_rows: int = 10000,
                              shard_bytes: int = 64 * 1024 * 1024) -> None:
    """Write one FeatureCollection file per bounded shard.

    The number of shards is chosen so a shard holds about ``shard_rows``
    features and ``shard_bytes`` of text, whichever gives more shards; shards
    are formed from a hash of the feature text, so no task ever holds more
    than one shard. Each shard is a complete GeoJSON file.
    """
    stats = features.agg(F.count(F.lit(1)), F.sum(F.length("feature"))).first()
    n, size = stats[0] or 0, stats[1] or 0
    shards = max(1, -(-n // shard_rows), -(-size // shard_bytes))
    sharded = features.withColumn("shard", F.pmod(F.xxhash64("feature"), F.lit(shards)))
    collections = sharded.groupBy("shard").agg(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.array_join(F.collect_list("feature"), ","),
            F.lit("]}"),
        ).alias("value")
    )
    collections.write.partitionBy("shard").option("compression", "none").text(path)


def _pointers(out_dir: str, name: str, run_date: str) -> str:
    return f"{out_dir}/{name}_published/snapshot_date={run_date}"


def publish_layer(df: DataFrame, name: str, out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """Store a layer for a run date and return it read back.

    Each run writes a new version: rows to
    ``<out_dir>/<name>/snapshot_date=<run_date>/version=<time>`` as Parquet, and to
    the same place under ``<name>_geojson`` as GeoJSON lines with explicit nulls.
    When both are complete, an empty file named for the version points to it, so
    readers see the version before until then, and a run that stops half-way
    changes nothing for them. The date is today's and the folder a new one in the
    shared folder unless they are given.
    """
    spark = df.sparkSession
    out_dir = out_dir or fresh_path(spark, "published")
    run_date = run_date or datetime.date.today().isoformat()
    version = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    place = f"snapshot_date={run_date}/version={version}"
    df.write.parquet(f"{out_dir}/{name}/{place}")
    stored = spark.read.schema(df.schema).parquet(f"{out_dir}/{name}/{place}")
    feature = feature_json_for(stored, [c for c in stored.columns if c not in ("lon", "lat")])
    write_feature_lines(stored.select(feature.alias("value")), f"{out_dir}/{name}_geojson/{place}")
    fs, pointer = _file_system(spark, f"{_pointers(out_dir, name, run_date)}/{version}")
    fs.create(pointer, False).close()
    return stored


def published_layer(spark: SparkSession, name: str, out_dir: str, run_date: str) -> DataFrame:
    """The newest complete version of a layer that was published for a run date."""
    fs, folder = _file_system(spark, _pointers(out_dir, name, run_date))
    if not fs.exists(folder):
        raise FileNotFoundError(f"{name} is not published for {run_date} in {out_dir}")
    version = max(f.getPath().getName() for f in fs.listStatus(folder))
    return spark.read.parquet(f"{out_dir}/{name}/snapshot_date={run_date}/version={version}")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is stored at ``path``, on any filesystem."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder, on any filesystem."""
    fs, p = _file_system(spark, path)
    return fs.getContentSummary(p).getLength()


def complete_parts(spark: SparkSession, path: str, key: str) -> dict[str, str]:
    """Finished ``key=value`` folders under ``path`` by value; a stopped write
    leaves none of the ``_SUCCESS`` marks that these have."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{key}=*/_SUCCESS")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    parts = [f.getPath().getParent() for f in found]
    return {p.getName().split("=", 1)[1]: p.toString() for p in parts}


def finished_or_new(spark: SparkSession, folder: str, key: str, value: str) -> tuple[str, bool]:
    """Where the finished part ``key=value`` of a folder is, and True; or a new place
    to write it to, and False. What a stopped run left there is neither read nor removed."""
    for name, path in sorted(complete_parts(spark, folder, key).items()):
        if name.split("~")[0] == value:
            return path, True
    path = f"{folder}/{key}={value}"
    return (f"{path}~{uuid.uuid4().hex}" if path_exists(spark, path) else path), False
