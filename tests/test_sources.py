import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from kasztel.plans import layers, places
from kasztel.sources.geojson import read_areas, read_feature_collections, read_feature_lines
from kasztel.sources.layers import (
    feature_json, parse_features, publish_layer, published_layer, write_feature_collections, write_feature_lines,
)
from kasztel.sources.poi_store import read_poi_layer, write_poi_layer
from kasztel.sources.tables import save_table


def _bag(df, cols):
    from collections import Counter
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_feature_lines_and_collections_round_trip(spark, sf001, tmp_path):
    reg = layers.registry_layer_scan(spark, sf001)
    feats = reg.select(feature_json(reg, "registry").alias("feature"))
    write_feature_lines(feats.select(F.col("feature").alias("value")), str(tmp_path / "lines"))
    write_feature_collections(feats, str(tmp_path / "fc"), shard_rows=40)
    cols = reg.columns
    back_lines = parse_features(read_feature_lines(spark, str(tmp_path / "lines")), "registry")
    back_fc = parse_features(read_feature_collections(spark, str(tmp_path / "fc")), "registry").drop("file", "pos")
    assert _bag(back_lines, cols) == _bag(reg, cols)
    assert _bag(back_fc, cols) == _bag(reg, cols)
    shard_files = [f for d, _, fs in os.walk(tmp_path / "fc") for f in fs if f.startswith("part-")]
    assert len(shard_files) >= 2


def test_gzipped_area_collection(spark, tmp_path):
    # A made-up square area in a gzipped FeatureCollection.
    fc = {"type": "FeatureCollection", "features": [{
        "type": "Feature", "properties": {"osm_id": 7, "tags": {"ISO3166-1": "XX"}},
        "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}}]}
    path = tmp_path / "areas.geojson.gz"
    with gzip.open(path, "wt") as f:
        json.dump(fc, f)
    rows = read_areas(spark, str(path)).collect()
    assert rows[0].osm_id == 7 and rows[0].geom_type == "Polygon"
    assert json.loads(rows[0].tags)["ISO3166-1"] == "XX"


def test_snapshot_partition_and_named_table(spark, sf001, tmp_path):
    reg = layers.registry_layer_scan(spark, sf001)
    out = str(tmp_path / "layers")
    publish_layer(reg.limit(3), "registry", out, "2026-03-16")
    publish_layer(reg.limit(5), "registry", out, "2026-03-17")
    publish_layer(reg, "registry", out, "2026-03-16")
    counts = [published_layer(spark, "registry", out, f"2026-03-{day}").count() for day in (16, 17)]
    assert counts == [reg.count(), 5]
    t = save_table(reg.select("url", "lon", "lat"), "registry_points", path=str(tmp_path / "tbl"))
    assert t.count() == reg.count()


def test_a_stopped_run_leaves_the_published_version(spark, sf0001, tmp_path, monkeypatch):
    reg = layers.registry_layer_scan(spark, sf0001)
    out = str(tmp_path / "layers")
    publish_layer(reg, "registry", out, "2026-03-16")

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr("kasztel.sources.layers.write_feature_lines", stop)
    with pytest.raises(InterruptedError):
        publish_layer(reg.limit(1), "registry", out, "2026-03-16")
    assert published_layer(spark, "registry", out, "2026-03-16").count() == reg.count()
    with pytest.raises(FileNotFoundError):
        published_layer(spark, "registry", out, "2026-03-17")


def test_a_region_of_the_poi_store_reads_only_its_folders(spark, sf0001, tmp_path):
    path, box = str(tmp_path / "pois"), (18.5, 50.0, 20.0, 52.25)
    pois = places.poi_extract(spark, sf0001)
    write_poi_layer(pois, path)
    found = read_poi_layer(spark, path, box)
    inside = pois.where("lon BETWEEN 18.5 AND 20 AND lat BETWEEN 50 AND 52.25")
    assert {r.poi_id for r in found.collect()} == {r.poi_id for r in inside.collect()} != set()
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):]
    assert "cell_x" in filters.split("]")[0] and "GreaterThanOrEqual(xmin" in filters
