"""Jobs that store layers: the POI layer, the merged-castle history, and the
full refresh run that rebuilds every layer for one run date."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasztel.plans import conflation, extraction
from kasztel.plans.places import heritage_pois
from kasztel.session import fresh_path
from kasztel.sources.layers import (
    complete_parts, feature_json, feature_json_for, finished_or_new, scan_layer, write_feature_lines,
)
from kasztel.sources.poi_store import read_poi_layer, write_poi_layer
from kasztel.sources.tables import read_table

KEYS = ["url_sp", "url_net"]


# --- POI layer --------------------------------------------------------------------

def poi_layer_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the heritage POI layer with WKB points and boxes, read it back."""
    pois = heritage_pois(read_table(spark, data_dir, "places"), read_table(spark, data_dir, "boundaries"))
    path = path or fresh_path(spark, "poi_layer")
    write_poi_layer(pois, path)
    return read_poi_layer(spark, path).select("poi_id", "wkb", "xmin", "ymin", "xmax", "ymax")


# --- merged castles over snapshots --------------------------------------------------

def upsert_snapshot(state: DataFrame | None, result: DataFrame, snapshot: datetime.date) -> DataFrame:
    """Fold one snapshot's merged castles into the history, keyed by
    (url_sp, url_net) with nulls equal. Applying a snapshot twice changes
    nothing: dates widen by min/max and the attributes follow the latest
    snapshot producing the key."""
    d = F.lit(snapshot).cast("date")
    batch = result.select(*KEYS, "poi_id", "review_status").dropDuplicates(KEYS).select(
        *KEYS, d.alias("first_seen"), d.alias("last_seen"), "poi_id", "review_status")
    if state is None:
        return batch
    s, b = state.alias("s"), batch.alias("b")
    cond = F.col("s.url_sp").eqNullSafe(F.col("b.url_sp")) & F.col("s.url_net").eqNullSafe(F.col("b.url_net"))
    j = s.join(b, cond, "full_outer")
    in_b = F.col("b.first_seen").isNotNull()
    in_s = F.col("s.first_seen").isNotNull()
    take_b = in_b & (~in_s | (F.col("b.last_seen") >= F.col("s.last_seen")))
    return j.select(
        F.when(in_b, F.col("b.url_sp")).otherwise(F.col("s.url_sp")).alias("url_sp"),
        F.when(in_b, F.col("b.url_net")).otherwise(F.col("s.url_net")).alias("url_net"),
        F.least(F.col("s.first_seen"), F.col("b.first_seen")).alias("first_seen"),
        F.greatest(F.col("s.last_seen"), F.col("b.last_seen")).alias("last_seen"),
        F.when(take_b, F.col("b.poi_id")).otherwise(F.col("s.poi_id")).alias("poi_id"),
        F.when(take_b, F.col("b.review_status")).otherwise(F.col("s.review_status")).alias("review_status"),
    )


def with_active(state: DataFrame, latest: datetime.date) -> DataFrame:
    """``active`` marks keys produced by the latest applied snapshot."""
    return state.select(
        *KEYS, "first_seen", "last_seen", (F.col("last_seen") == F.lit(latest).cast("date")).alias("active"),
        "poi_id", "review_status")


def castle_merge_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert every shared registry/guide snapshot's merged castles into one table.

    Each applied snapshot writes a new version ``<store>/applied=<number>_<date>``. A
    restarted run reads the newest complete version and applies the snapshots that no
    complete version names, late ones included, so a stop loses nothing and repeats nothing.
    """
    store = store or fresh_path(spark, "castle_history")
    features = read_table(spark, data_dir, "layer_features")
    dates = (
        features.where(F.col("layer").isin("registry", "guide"))
        .groupBy("snapshot_date").agg(F.countDistinct("layer").alias("n"))
        .where(F.col("n") == 2).orderBy("snapshot_date").collect()
    )
    snapshots = [r["snapshot_date"] for r in dates]
    versions = complete_parts(spark, store, "applied")
    state = spark.read.parquet(versions[max(versions)]) if versions else None
    applied = {datetime.date.fromisoformat(v.split("_")[1].split("~")[0]) for v in versions}
    pois = heritage_pois(read_table(spark, data_dir, "places"), read_table(spark, data_dir, "boundaries"))
    for snap in snapshots:
        if snap in applied:
            continue
        result = conflation.conflate(
            scan_layer(features, "registry", snap), scan_layer(features, "guide", snap), pois)
        new_state = upsert_snapshot(state, result, snap)
        version, _ = finished_or_new(spark, store, "applied", f"{len(applied):06d}_{snap.isoformat()}")
        new_state.write.parquet(version)
        state = spark.read.parquet(version)
        applied.add(snap)
    if state is None:
        empty = "url_sp string, url_net string, first_seen date, last_seen date, active boolean, " \
                "poi_id string, review_status string"
        return spark.createDataFrame([], empty)
    return with_active(state, max(applied))


# --- the full refresh run ------------------------------------------------------------

#: Degrees that more than cover the radius within which a site gets its POI.
POI_MARGIN_DEG = 0.01


def _box_around(sites: DataFrame, margin: float) -> tuple[float, float, float, float]:
    """West, south, east and north of all sites, with a margin; the whole earth without any."""
    west, south, east, north = sites.agg(F.min("lon"), F.min("lat"), F.max("lon"), F.max("lat")).first()
    return (-180.0, -90.0, 180.0, 90.0) if west is None else (west - margin, south - margin, east + margin, north + margin)


def layer_refresh(spark: SparkSession, data_dir: str, run_date: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Rebuild dictionaries, the three catalogue layers, the POI layer, the
    merged castles and the enriched manors for one run date.

    Every step writes ``<out_dir>/<step>/snapshot_date=<run_date>``; a step
    whose output is already complete is skipped, so a stopped run resumes
    where it stopped. Returns one row per step with its path and row count.
    """
    run_date = run_date or datetime.date.today().isoformat()
    out_dir = out_dir or fresh_path(spark, "refresh")
    caps = extraction.Captures.load(spark, data_dir)
    steps: list[tuple[str, str]] = []

    def step(name: str, build, writer=None) -> DataFrame:
        path, finished = finished_or_new(spark, f"{out_dir}/{name}", "snapshot_date", run_date)
        if not finished:
            df = build()
            if writer is None:
                df.write.parquet(path)
            else:
                writer(df, path)
        steps.append((name, path))
        return spark.read.parquet(path)

    step("county_dictionary", lambda: extraction.county_dictionary_of(caps))
    step("municipality_dictionary", lambda: extraction.municipality_dictionary_of(caps))
    registry = step("registry", lambda: extraction.registry_layer(caps))
    guide = step("guide", lambda: extraction.guide_layer(caps))
    manors = step("manors", lambda: extraction.manor_layer(caps))
    step("quarantine", lambda: extraction.quarantine_of(caps))
    step("poi_layer", lambda: heritage_pois(read_table(spark, data_dir, "places"),
                                            read_table(spark, data_dir, "boundaries")), write_poi_layer)
    sites = registry.select("lon", "lat").unionByName(guide.select("lon", "lat")).unionByName(manors.select("lon", "lat"))
    pois = read_poi_layer(spark, steps[-1][1], _box_around(sites, POI_MARGIN_DEG))
    castles = step("castles", lambda: conflation.conflate(registry, guide, pois))
    palaces = step("palaces", lambda: conflation.enrich(manors, pois))
    for name, df, props in (
        ("registry", registry, None), ("guide", guide, None), ("manors", manors, None),
        ("castles", castles, [c for c in castles.columns if c not in ("lon", "lat")]),
        ("palaces", palaces, [c for c in palaces.columns if c not in ("lon", "lat")]),
    ):
        geo_path, finished = finished_or_new(spark, f"{out_dir}/{name}_geojson", "snapshot_date", run_date)
        if not finished:
            feature = feature_json(df, name) if props is None else feature_json_for(df, props)
            write_feature_lines(df.select(feature.alias("value")), geo_path)
        steps.append((f"{name}_geojson", geo_path))
    rows = [(name, path, spark.read.format("parquet" if not name.endswith("_geojson") else "text").load(path).count())
            for name, path in steps]
    return spark.createDataFrame(rows, "step string, path string, rows long")


__all__ = ["poi_layer_store", "castle_merge_upsert", "layer_refresh", "upsert_snapshot"]
