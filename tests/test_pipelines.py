"""Data-level laws of the jobs over the shared test tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from kasztel.functions.geo import spheroid_distance_py
from kasztel.plans import conflation, extraction, layers, places, storage
from kasztel.streaming import captures as streaming


def _rows(df, cols):
    from collections import Counter
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_streamed_registry_equals_batch_and_restart_is_idempotent(spark, sf001, tmp_path):
    batch = extraction.registry_catalogue(spark, sf001)
    store = str(tmp_path / "stream")
    first = streaming.registry_stream_catalogue(spark, sf001, store=store)
    cols = batch.columns
    assert _rows(first, cols) == _rows(batch, cols)
    again = streaming.registry_stream_catalogue(spark, sf001, store=store)
    assert _rows(again, cols) == _rows(batch, cols)
    q = streaming.registry_stream_quarantine(spark, sf001, store)
    want = extraction.page_quarantine(spark, sf001).where(F.col("catalogue") == "registry")
    assert _rows(q, ["url", "reason"]) == _rows(want, ["url", "reason"])


def test_failed_capture_alerts_against_brute_force(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.1")
    got = streaming.failed_capture_alerts(spark, d, store=str(tmp_path / "alerts")).collect()
    caps = spark.read.parquet(f"{d}/site_pages.parquet").select("url", "view", "status", "fetched_at").unionByName(
        spark.read.parquet(f"{d}/admin_pages.parquet").select("url", "view", "status", "fetched_at")).collect()
    pages = {}
    for c in caps:
        pages.setdefault((c.url, c.view), []).append(c)
    want = set()
    for (url, view), cs in pages.items():
        last = max(cs, key=lambda c: c.fetched_at)
        if last.status != 200:
            had = any(c.status == 200 and c.fetched_at < last.fetched_at for c in cs)
            want.add((url, view, last.status, had))
    assert {(r.url, r.view, r.status, r.had_success) for r in got} == want and want


def test_hourly_counts_against_brute_force(spark, sf001, tmp_path):
    got = streaming.capture_hourly_counts(spark, sf001, store=str(tmp_path / "hourly")).collect()
    caps = spark.read.parquet(f"{sf001}/site_pages.parquet").unionByName(
        spark.read.parquet(f"{sf001}/admin_pages.parquet")).select("url", "view", "status", "fetched_at").collect()
    seen, want = set(), {}
    for c in caps:
        k = (c.url, c.view, c.fetched_at)
        if k in seen:
            continue
        seen.add(k)
        host = "/".join(c.url.split("/")[:3])
        hour = c.fetched_at.replace(minute=0, second=0, microsecond=0)
        cap, pages = want.get((host, hour, c.status), (0, set()))
        pages.add((c.url, c.view))
        want[(host, hour, c.status)] = (cap + 1, pages)
    assert {(r.host, r.hour_start, r.status): (r.captures, r.pages) for r in got} == {
        k: (v[0], len(v[1])) for k, v in want.items()}


def test_layer_stream_versions(spark, sf001, tmp_path):
    got = {(r.layer, r.url): r for r in streaming.layer_stream_upsert(spark, sf001, store=str(tmp_path / "ls")).collect()}
    for layer in ("registry", "guide", "manors"):
        feats = spark.read.parquet(f"{sf001}/layer_features.parquet").where(F.col("layer") == layer).collect()
        latest = max(f.snapshot_date for f in feats)
        per = {}
        for f in feats:
            rec = json.loads(f.feature)
            key = json.dumps([rec["properties"], rec["geometry"]["coordinates"]], sort_keys=True)
            per.setdefault(rec["properties"]["url"], {"dates": set(), "versions": set()})
            per[rec["properties"]["url"]]["dates"].add(f.snapshot_date)
            per[rec["properties"]["url"]]["versions"].add(key)
        for url, v in per.items():
            r = got[(layer, url)]
            assert (r.first_snapshot, r.last_snapshot) == (min(v["dates"]), max(v["dates"]))
            assert r.versions == len(v["versions"])
            assert r.present == (max(v["dates"]) == latest)


def test_castle_upsert_is_idempotent_and_resumable(spark, sf001, tmp_path):
    store = str(tmp_path / "history")
    first = storage.castle_merge_upsert(spark, sf001, store=store)
    cols = first.columns
    base = _rows(first, cols)
    assert _rows(storage.castle_merge_upsert(spark, sf001, store=store), cols) == base
    latest = conflation.conflate_catalogues(spark, sf001)
    active = {(r.url_sp, r.url_net) for r in first.where("active").collect()}
    assert active == {(r.url_sp, r.url_net) for r in latest.collect()}


def test_poi_store_round_trip(spark, sf001, tmp_path):
    import struct
    back = storage.poi_layer_store(spark, sf001, path=str(tmp_path / "pois")).collect()
    pois = {r.poi_id: r for r in places.poi_extract(spark, sf001).collect()}
    assert len(back) == len(pois)
    for r in back:
        p = pois[r.poi_id]
        assert bytes(r.wkb) == struct.pack("<bIdd", 1, 1, p.lon, p.lat)
        assert (r.xmin, r.ymin, r.xmax, r.ymax) == (p.lon, p.lat, p.lon, p.lat)


def test_geojson_export_round_trips(spark, sf001):
    out = layers.layer_geojson_export(spark, sf001).collect()
    scans = {lay: {r.url: r for r in layers.registry_layer_scan(spark, sf001, layer=lay).collect()}
             for lay in ("registry", "guide", "manors")}
    for r in out:
        feat = json.loads(r.feature)
        rec = scans[r.layer][r.url]
        for k, v in feat["properties"].items():
            want = rec[k].isoformat() if hasattr(rec[k], "isoformat") else rec[k]
            assert v == want
        assert feat["geometry"]["coordinates"] == [rec.lon, rec.lat]
        assert "\\u" not in r.feature


def test_conflation_laws(spark, sf001):
    castles = conflation.conflate_catalogues(spark, sf001)
    pairs = conflation.catalogue_pairs(spark, sf001).collect()
    unmatched = conflation.unmatched_records(spark, sf001).collect()
    assert castles.count() == len(pairs) + len(unmatched)
    rows = castles.collect()
    pois = {r.poi_id: r for r in places.poi_extract(spark, sf001).collect()}
    for r in rows:
        flagged = r.typ_interpretowany == "zniszczony" or r.stan_tekst == "Brak śladów"
        assert (r.review_status == "odrzucony") == flagged
        if r.poi_id is not None:
            p = pois[r.poi_id]
            assert spheroid_distance_py(r.lon, r.lat, p.lon, p.lat) <= 200.0
            assert r.poi_name == p.poi_name


def test_enrichment_keeps_every_deduplicated_manor(spark, sf001):
    out = conflation.enrich_catalogue(spark, sf001)
    assert out.columns[0] == "review_status"
    n = layers.geometry_dedup(spark, sf001, "2026-03-19", layer="manors").count()
    assert out.count() == n
    assert out.where(F.col("review_status").isNotNull()).count() == 0


def test_catalogue_layers_exclude_quarantine(spark, sf001):
    q = {r.url for r in extraction.page_quarantine(spark, sf001).collect()}
    for job in (extraction.registry_catalogue, extraction.guide_catalogue, extraction.manor_catalogue):
        assert not ({r.url for r in job(spark, sf001).collect()} & q)


def test_dictionary_later_row_wins(spark, sf001):
    conflicts = extraction.dictionary_key_conflicts(spark, sf001).collect()
    assert conflicts
    counties = {(r.site, r.province_code, r.county_code): r.county_name
                for r in extraction.county_dictionary(spark, sf001).collect()}
    for c in conflicts:
        if c.kind == "county":
            p, k = c.key.split("/")
            assert counties[(c.site, p, k)] == c.winner


def test_every_query_runs_on_odd_tables(spark, odd):
    import sys
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from kasztel.plans import conflation as C, extraction as X, layers as L, places as P
    for job in (X.registry_catalogue, X.guide_catalogue, X.manor_catalogue, X.page_quarantine,
                L.snapshot_diff, P.category_census, C.conflate_catalogues, C.enrich_catalogue):
        job(spark, odd).collect()


def test_latest_page_capture_against_brute_force(spark, odd):
    got = {(r.url, r.view): (r.fetched_at, r.captures, r.later_failures, r.listing, r.page_offset, r.html)
           for r in extraction.latest_page_capture(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/site_pages.parquet").unionByName(
        spark.read.parquet(f"{odd}/admin_pages.parquet")).collect()
    pages = {}
    for r in rows:
        pages.setdefault((r.url, r.view), {})[(r.fetched_at, r.status)] = r
    want = {}
    for k, caps in pages.items():
        good = [r for (_, st), r in caps.items() if st == 200]
        if good:
            best = max(good, key=lambda r: r.fetched_at)
            later = sum(1 for (t, st) in caps if st != 200 and t > best.fetched_at)
            want[k] = (best.fetched_at, len(caps), later, best.listing, best.page_offset, best.html)
    assert got == want


def test_strict_mode_and_coordinate_box(spark, sf001):
    caps = extraction.Captures.load(spark, sf001)
    with pytest.raises(Exception) as err:
        extraction.registry_layer(caps, strict=True).collect()
    assert "rejected" in str(err.value)
    loose = extraction.manor_layer(caps).count()
    boxed = extraction.manor_layer(caps, coordinate_box=(14.0, 49.0, 24.2, 55.1))
    assert boxed.count() < loose
    assert boxed.where("lon < 14 or lat < 49").count() == 0


def test_castle_and_palace_features_round_trip(spark, sf001):
    castles = {(r.url_sp, r.url_net): r for r in conflation.conflate_catalogues(spark, sf001).collect()}
    feats = conflation.castle_features(spark, sf001).collect()
    assert len(feats) == len(castles)
    for f in feats:
        rec = castles[(f.url_sp, f.url_net)]
        obj = json.loads(f.feature)
        assert obj["geometry"]["coordinates"] == [rec.lon, rec.lat]
        for k, v in obj["properties"].items():
            want = rec[k].isoformat() if hasattr(rec[k], "isoformat") else rec[k]
            assert v == want
        assert len(obj["properties"]) == len(rec) - 2
    palaces = conflation.palace_features(spark, sf001).collect()
    assert palaces and all(json.loads(p.feature)["properties"]["review_status"] is None for p in palaces)


def test_refresh_run_resumes_without_redoing_steps(spark, sf001, tmp_path):
    out = str(tmp_path / "refresh")
    first = {r.step: r.rows for r in storage.layer_refresh(spark, sf001, run_date="2026-03-16", out_dir=out).collect()}
    assert first["registry"] == extraction.registry_catalogue(spark, sf001).count()
    assert first["castles"] > 0 and first["palaces"] > 0 and first["registry_geojson"] == first["registry"]
    marker = os.path.join(out, "castles", "snapshot_date=2026-03-16", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    second = {r.step: r.rows for r in storage.layer_refresh(spark, sf001, run_date="2026-03-16", out_dir=out).collect()}
    assert second == first
    assert os.path.getmtime(marker) == stamp


def test_approximate_queries_within_their_error(spark, sf001):
    from pyspark.sql import functions as F

    exact = places.places_in_country(
        spark.read.parquet(f"{sf001}/places.parquet"), spark.read.parquet(f"{sf001}/boundaries.parquet"))
    truth = {r.basic_category: (r.d, r.n) for r in exact.groupBy("basic_category").agg(
        F.countDistinct("names.primary").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    for r in places.approx_poi_distinct_names(spark, sf001).collect():
        d, n = truth[r.basic_category]
        assert r.place_count == n
        assert abs(r.distinct_names - d) <= 0.05 * d

    values = sorted(r.distance_m for r in conflation.registry_nearest_poi(spark, sf001).collect()
                    if r.poi_id is not None)
    n = len(values)
    for r in conflation.approx_nearest_distance_quantiles(spark, sf001).collect():
        assert r.n == n
        lo = values[max(0, int((r.quantile - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((r.quantile + 0.01) * n))]
        assert lo <= r.distance_m <= hi

    sampled = {r.basic_category: r.place_count for r in places.approx_category_census(spark, sf001).collect()}
    total = sum(v[1] for v in truth.values())
    assert abs(sum(sampled.values()) - total) <= 0.25 * total
    assert all(v % 10 == 0 for v in sampled.values())


def test_hourly_counts_with_a_generous_watermark_match(spark, sf001, tmp_path):
    exact = streaming.capture_hourly_counts(spark, sf001, store=str(tmp_path / "exact"))
    bounded = streaming.capture_hourly_counts(spark, sf001, store=str(tmp_path / "wm"), allowed_lateness="36500 days")
    cols = exact.columns
    assert _rows(bounded, cols) == _rows(exact, cols)
