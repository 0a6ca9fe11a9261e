import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kasztel.functions.geodesic import geodesics
from kasztel.operators import spatial_join
from kasztel.operators.spatial_join import nearest_records, pairs_within
from kasztel.plans import extraction, review
from kasztel.sources.layers import scan_layer
from kasztel.sources.tables import read_table


def by_distance(points, at, names):
    """Indices of all points from the nearest to the farthest."""
    lon, lat = np.array([p[0] for p in points]), np.array([p[1] for p in points])
    far = geodesics(np.full(len(points), at[0]), np.full(len(points), at[1]), lon, lat)
    return sorted(range(len(points)), key=lambda i: (round(far[i], 3), names[i]))


@pytest.mark.parametrize("n", [0, 3, 250])
def test_nearest_records_equal_brute_force(spark, n):
    draw = random.Random(n)
    points = [(draw.uniform(15, 24), draw.uniform(49, 55)) for _ in range(n)]
    points[5:9] = points[4:5] * len(points[5:9])
    points[20:22] = [(-179.99, 10.0), (179.99, 10.0)][: len(points[20:22])]
    names = [f"r{draw.randrange(10**6):06}" for _ in points]
    records = spark.createDataFrame([(m, *p) for m, p in zip(names, points, strict=True)], "name string, lon double, lat double")
    found = {(r.lon, r.lat): [x.name for x in r.nearest] for r in nearest_records(records, 6, columns=["name"]).collect()}
    assert found == {p: [names[i] for i in by_distance(points, p, names)[:6]] for p in points}


def test_nearest_of_repeated_and_odd_records(spark):
    rows = [("a", 0.0, 50.0), ("a", 0.0, 50.0), ("b", -0.0, 50.0), (None, 0.001, 50.0), ("c", None, 50.0), ("d", 200.0, 50.0), ("e", float("nan"), 50.0), ("f", 0.004, 50.0)]
    found = nearest_records(spark.createDataFrame(rows, "name string, lon double, lat double"), 4, columns=["name"])
    assert {r.lon: [x.name for x in r.nearest] for r in found.collect()} == {0.0: ["a", "a", "b", None], 0.001: [None, "a", "a", "b"], 0.004: ["f", None, "a", "a"]}
    # Floating-point keys would send all neighbours through another shuffle for each step.
    assert not re.search(r"hashpartitioning\([^)]*lon", found._jdf.queryExecution().executedPlan().toString())


def test_crowded_records_are_compared_with_few(spark, monkeypatch):
    # Points made up for the test: a town of some hundred metres, and few records around it.
    draw = random.Random(3)
    points = [(20 + draw.uniform(0, 0.006), 52 + draw.uniform(0, 0.004)) for _ in range(1500)]
    points += [(draw.uniform(19, 21), draw.uniform(51, 53)) for _ in range(60)]
    names, compared = [f"r{i:04}" for i in range(len(points))], []

    def counted(*args, **options):
        pairs = pairs_within(*args, **options)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(spatial_join, "pairs_within", counted)
    records = spark.createDataFrame([(m, *p) for m, p in zip(names, points, strict=True)], "name string, lon double, lat double")
    found = {(r.lon, r.lat): [x.distance_m for x in r.nearest] for r in nearest_records(records, 6, columns=["name"]).collect()}
    lon, lat = np.array(points).T
    for x, y in points:
        nearest = np.sort(geodesics(np.full(len(lon), x), np.full(len(lat), y), lon, lat))[:6]
        assert found[x, y] == pytest.approx(nearest, abs=1e-3)
    assert sum(compared) < 100 * len(points)


def test_misplaced_records_equal_brute_force(spark, sf0001):
    features, records = read_table(spark, sf0001, "layer_features"), []
    for layer, date in (("registry", "2026-03-16"), ("manors", "2026-03-19")):
        rows = scan_layer(features, layer, date).collect()
        records += [(layer, r.url, r.wojewodztwo, r.lon, r.lat) for r in rows if None not in (r.wojewodztwo, r.lon, r.lat)]
    points, urls, expected = [r[3:] for r in records], [r[1] for r in records], set()
    for i, record in enumerate(records):
        near = [records[j][2] for j in by_distance(points, points[i], urls) if j != i][:3]
        if near and record[2] not in near:
            votes = Counter(near)
            expected.add((*record, *min(votes.items(), key=lambda v: (-v[1], v[0]))))
    found = review.misplaced_records(spark, sf0001, neighbours=3).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def divided(points, most, west, south, width, height, name=""):
    """Areas by dividing the map again and again: name to (rows, limits)."""
    if len(points) <= most or len(name) == 24:
        return {name: (sorted(points), (west, south, west + width, south + height))} if points else {}
    parts, areas = defaultdict(list), {}
    for p in points:
        parts[(p[0] >= west + width / 2) + 2 * (p[1] >= south + height / 2)].append(p)
    for digit, held in parts.items():
        areas |= divided(held, most, west + digit % 2 * width / 2, south + digit // 2 * height / 2, width / 2, height / 2, f"{name}{digit}")
    return areas


@pytest.mark.parametrize("most", [2, 1000])
def test_areas_equal_dividing_the_map(spark, most):
    draw = random.Random(8)
    points = [(draw.uniform(14, 24), draw.uniform(49, 55)) for _ in range(120)]
    points += [(0.0, 0.0), (180.0, 90.0), (-180.0, -90.0), (22.5, 45.0), (math.nextafter(22.5, 0), 45.0)] + [(20.5, 50.5)] * 4
    rows = review.with_areas(spark.createDataFrame(points, "lon double, lat double"), most).collect()
    found = defaultdict(list)
    for r in rows:
        found[r.area, r.area_rows, r.xmin, r.ymin, r.xmax, r.ymax].append((r.lon, r.lat))
    expected = divided(points, most, -180.0, -90.0, 360.0, 180.0)
    assert {k: sorted(v) for k, v in found.items()} == {(a, len(p), *box): p for a, (p, box) in expected.items()}


def test_stored_areas_hold_every_waiting_record(spark, sf0001, tmp_path):
    store = str(tmp_path / "areas")
    rows = review.review_areas(spark, sf0001, max_rows=5, store=store).collect()
    waiting = review.heritage_register(spark, sf0001).where("review_status is null and lon is not null").count()
    assert len(rows) == waiting > 5
    sizes = Counter(r.area for r in rows)
    assert all(r.area_rows == sizes[r.area] for r in rows)
    area = rows[0].area
    assert review.stored_area(spark, store, area).count() == sizes[area]


def test_history_equals_the_catalogue_at_every_moment(spark, sf0001):
    caps = extraction.Captures.load(spark, sf0001)
    spans = extraction.guide_history(spark, sf0001).collect()
    of_castle = caps.site_pages.where("view in (1, 2)")
    times = sorted(r[0] for r in of_castle.select("fetched_at").distinct().collect())
    for moment in sorted({times[len(times) // 3], times[2 * len(times) // 3], times[-1]}):
        then = caps.site_pages.where(F.col("view").isNull() | ~F.col("view").isin(1, 2) | (F.col("fetched_at") <= moment))
        expected = extraction.guide_layer(extraction.Captures(then, caps.admin_pages)).distinct().collect()
        valid = [s for s in spans if s.valid_from <= moment and (s.valid_to is None or moment < s.valid_to)]
        columns = extraction.GUIDE_COLUMNS
        assert sorted(repr([s[c] for c in columns]) for s in valid) == sorted(repr([r[c] for c in columns]) for r in expected)
    assert any(s.valid_to for s in spans) or len(spans) == len(expected)
