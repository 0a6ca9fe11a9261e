import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kasztel.functions.geo import spheroid_distance, spheroid_distance_py, wkb_point, wkb_point_coords
from kasztel.functions.geodesic import geodesics
from kasztel.operators.containment import areas_containing, cell_table
from kasztel.operators.neighbour_links import neighbour_links
from kasztel.operators.spatial_join import nearest_anywhere, nearest_within, pairs_within
from kasztel.plans import conflation
from kasztel.sources.layers import scan_layer


def vincenty(lon1, lat1, lon2, lat2):
    """Vincenty's inverse solution on WGS84 (independent reference)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        sin_s = math.hypot(cosU2 * sl, cosU1 * sinU2 - sinU1 * cosU2 * cl)
        if sin_s == 0:
            return 0.0
        cos_s = sinU1 * sinU2 + cosU1 * cosU2 * cl
        s = math.atan2(sin_s, cos_s)
        sin_a = cosU1 * cosU2 * sl / sin_s
        cos2a = 1 - sin_a ** 2
        c2sm = cos_s - 2 * sinU1 * sinU2 / cos2a if cos2a else 0.0
        C = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        prev = lam
        lam = L + (1 - C) * f * sin_a * (s + C * sin_s * (c2sm + C * cos_s * (-1 + 2 * c2sm ** 2)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = cos2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sin_s * (c2sm + B / 4 * (cos_s * (-1 + 2 * c2sm ** 2) - B / 6 * c2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * c2sm ** 2)))
    return b * A * (s - ds)


def test_distance_matches_vincenty_to_a_millimetre(spark):
    rnd = random.Random(7)
    pts = []
    for _ in range(300):
        lon, lat = rnd.uniform(14, 24), rnd.uniform(49, 55)
        d = rnd.uniform(0, 1000) / 111000.0
        pts.append((lon, lat, lon + rnd.uniform(-d, d) * 1.6, lat + rnd.uniform(-d, d)))
    df = spark.createDataFrame(pts, "x1 double, y1 double, x2 double, y2 double")
    got = df.select(spheroid_distance("x1", "y1", "x2", "y2")).collect()
    for (x1, y1, x2, y2), (d,) in zip(pts, got):
        assert abs(d - vincenty(x1, y1, x2, y2)) < 1e-3
        assert abs(d - spheroid_distance_py(x1, y1, x2, y2)) < 1e-6


@pytest.mark.parametrize("to,true_m", [((19, 52.001), 111.267), ((19.001, 52), 68.678), ((19.003, 52), 206.034)])
def test_distance_reference_values(spark, to, true_m):
    df = spark.createDataFrame([(19.0, 52.0, float(to[0]), float(to[1]))], "x1 double, y1 double, x2 double, y2 double")
    (d,) = df.select(spheroid_distance("x1", "y1", "x2", "y2")).first()
    assert abs(d - true_m) < 1e-3


def test_wkb_round_trip(spark):
    import struct
    pts = [(19.43817, 51.76294), (-0.0, 0.0), (179.999999, -89.5), (None, 1.0)]
    df = spark.createDataFrame(pts, "lon double, lat double").withColumn("g", wkb_point("lon", "lat"))
    rows = df.collect()
    assert rows[0].g == struct.pack("<bIdd", 1, 1, 19.43817, 51.76294)
    assert rows[3].g is None
    lon, lat = wkb_point_coords(F.col("g"))
    back = df.select(lon.alias("x"), lat.alias("y")).collect()
    assert [(r.x, r.y) for r in back[:3]] == [(19.43817, 51.76294), (0.0, 0.0), (179.999999, -89.5)]
    # big-endian input decodes too; malformed input gives null
    be = struct.pack(">bIdd", 0, 1, 21.5, 50.25)
    df2 = spark.createDataFrame([(bytearray(be),), (bytearray(b"\x01\x02"),)], "g binary")
    lon, lat = wkb_point_coords(F.col("g"))
    assert [tuple(r) for r in df2.select(lon, lat).collect()] == [(21.5, 50.25), (None, None)]


def _random_points(rnd, n, spread=0.02):
    base = [(19.4 + rnd.uniform(0, spread), 51.7 + rnd.uniform(0, spread)) for _ in range(n)]
    # repeated points and a null point are part of the input
    return base + base[:3] + [(None, None)]


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(3)
    a = [(f"a{i}", x, y) for i, (x, y) in enumerate(_random_points(rnd, 150))]
    b = [(f"b{i}", x, y) for i, (x, y) in enumerate(_random_points(rnd, 150))]
    da = spark.createDataFrame(a, "ida string, ax double, ay double")
    db = spark.createDataFrame(b, "idb string, bx double, by double")
    for explode in ("left", "right"):
        got = {(r.ida, r.idb) for r in pairs_within(da, db, 200.0, left_lon="ax", left_lat="ay",
                                                     right_lon="bx", right_lat="by", explode=explode).collect()}
        want = {(i, j) for i, x1, y1 in a for j, x2, y2 in b
                if x1 is not None and x2 is not None and spheroid_distance_py(x1, y1, x2, y2) <= 200.0}
        assert got == want and len(want) > 0
    plan = pairs_within(da, db, 200.0, left_lon="ax", left_lat="ay", right_lon="bx", right_lat="by")._jdf \
        .queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_nearest_equals_brute_force_with_ties(spark):
    rnd = random.Random(5)
    left = [(f"l{i}", x, y) for i, (x, y) in enumerate(_random_points(rnd, 80))]
    cands = [(f"c{i:03d}", x, y) for i, (x, y) in enumerate(_random_points(rnd, 120))]
    cands += [("c999", cands[0][1], cands[0][2])]  # same spot, larger id: never chosen over c000
    dl = spark.createDataFrame(left, "id string, lon double, lat double")
    dc = spark.createDataFrame(cands, "cid string, lon double, lat double")
    got = {r.id: r.cid for r in nearest_within(dl, dc, 100.0, candidate_id="cid").collect()}
    assert len(got) == len({x[0] for x in left})
    for i, x, y in left:
        best = None
        if x is not None:
            for c, cx, cy in cands:
                if cx is None:
                    continue
                d = spheroid_distance_py(x, y, cx, cy)
                if d <= 100.0 and (best is None or (d, c) < best):
                    best = (d, c)
        assert got[i] == (best[1] if best else None)


BOUNDARY = {
    # Concave outline with a square hole and an island part (lon, lat).
    "outer": [(14.5, 50), (19, 49.2), (23.8, 49.5), (23.5, 54.5), (19, 53), (14.3, 54.2), (14.5, 50)],
    "hole": [(18, 51), (18, 52), (19, 52), (19, 51), (18, 51)],
    "island": [(18.5, 54), (19.5, 54), (19.5, 54.8), (18.5, 54.8), (18.5, 54)],
}


def _area_df(spark):
    import json
    coords = json.dumps([[BOUNDARY["outer"], BOUNDARY["hole"]], [BOUNDARY["island"]]])
    df = spark.createDataFrame([(1, coords)], "osm_id long, coordinates string")
    from kasztel.sources.boundaries import MULTIPOLYGON_TYPE
    return df.select("osm_id", F.from_json("coordinates", MULTIPOLYGON_TYPE).alias("parts"))


def _inside_py(x, y):
    inside = False
    for ring in (BOUNDARY["outer"], BOUNDARY["hole"], BOUNDARY["island"]):
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            cr = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
            if cr == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return True
            if (y1 > y) != (y2 > y) and (cr > 0) == (y2 > y1):
                inside = not inside
    return inside


def test_point_in_area_edge_cases(spark):
    cases = [(18.5, 51.5, False), (19.0, 53.5, False), (19.0, 54.4, True), (18.0, 51.5, True), (16.0, 51.0, True),
             (25.0, 51.0, False)]
    pts = spark.createDataFrame([(i, x, y) for i, (x, y, _) in enumerate(cases)], "i int, lon double, lat double")
    got = {r.i for r in areas_containing(pts, cell_table(_area_df(spark))).collect()}
    assert got == {i for i, (_, _, want) in enumerate(cases) if want}


def test_point_in_area_equals_brute_force(spark):
    rnd = random.Random(11)
    pts = [(i, rnd.uniform(14, 24.5), rnd.uniform(49, 55)) for i in range(3000)]
    df = spark.createDataFrame(pts, "i int, lon double, lat double")
    got = {r.i for r in areas_containing(df, cell_table(_area_df(spark), 0.05), 0.05).collect()}
    assert got == {i for i, x, y in pts if _inside_py(x, y)}


def test_home_area_census_equals_brute_force(spark, sf001):
    """Every place of the table against the real outline, by plain Python."""
    import json
    import struct

    from kasztel.plans.places import category_census
    from kasztel.sources.places import HOME_BOX

    got = {r.basic_category: r.place_count for r in category_census(spark, sf001).collect()}
    b = [r for r in spark.read.parquet(f"{sf001}/boundaries.parquet").collect()
         if json.loads(r.tags).get("ISO3166-1") == "PL"][0]
    parts = json.loads(b.coordinates)
    parts = [parts] if b.geom_type == "Polygon" else parts
    rings = [ring for part in parts for ring in part]

    def inside(x, y):
        odd = False
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                cr = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
                if cr == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return True
                if (y1 > y) != (y2 > y) and (cr > 0) == (y2 > y1):
                    odd = not odd
        return odd

    xmin, ymin, xmax, ymax = HOME_BOX
    want = {}
    for r in spark.read.parquet(f"{sf001}/places.parquet").select("basic_category", "geometry", "bbox").collect():
        bb = r.bbox
        if not (bb.xmin >= xmin and bb.xmax <= xmax and bb.ymin >= ymin and bb.ymax <= ymax):
            continue
        x, y = struct.unpack("<dd", bytes(r.geometry)[5:21])
        if inside(x, y):
            want[r.basic_category] = want.get(r.basic_category, 0) + 1
    assert got == want


def test_connected_components_equal_union_find(spark):
    import random

    from kasztel.operators.components import connected_components

    # A made-up graph: long chains (in shuffled order), a star, a cycle,
    # isolated nodes and repeated edges.
    rnd = random.Random(1)
    edges = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    edges += [("s0", f"s{i}") for i in range(1, 50)] + [("y1", "y2"), ("y2", "y3"), ("y3", "y1"), ("y1", "y2")]
    rnd.shuffle(edges)
    nodes = sorted({n for e in edges for n in e} | {"lonely1", "lonely2"})
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(nd, ed).collect()}
    assert got == want


def test_area_selection_rules(spark):
    import json
    import struct

    from kasztel.plans.places import places_in_country

    square = json.dumps([[[14.5, 49.5], [23.5, 49.5], [23.5, 54.5], [14.5, 54.5], [14.5, 49.5]]])
    # Made-up areas: a square tagged XX, and a second copy for the error case.
    areas = spark.createDataFrame(
        [(1, '{"ISO3166-1": "XX"}', "Polygon", square)], "osm_id long, tags string, geom_type string, coordinates string")
    g = bytearray(struct.pack("<bIdd", 1, 1, 19.0, 52.0))
    places = spark.createDataFrame(
        [("p1", g, (18.9, 19.1, 51.9, 52.1))],
        "id string, geometry binary, bbox struct<xmin:double,xmax:double,ymin:double,ymax:double>")
    assert places_in_country(places, areas, "XX").count() == 1
    assert places_in_country(places, areas, "YY").count() == 0
    twice = areas.unionByName(areas.withColumn("osm_id", areas["osm_id"] + 1))
    with pytest.raises(ValueError):
        places_in_country(places, twice, "XX").count()


def test_long_distances_equal_vincenty(spark, sf001):
    located = spark.read.parquet(f"{sf001}/layer_features.parquet")
    points = {layer: {r.url: r for r in scan_layer(located, layer, day).collect()}
              for layer, day in (("manors", "2026-03-19"), ("registry", "2026-03-16"))}
    rows = [r for r in conflation.manor_registry_links(spark, sf001).collect() if r.distance_m is not None]
    assert max(r.distance_m for r in rows) > 100_000
    for r in rows:
        a, b = points["manors"][r.manor_url], points["registry"][r.registry_url]
        assert abs(r.distance_m - vincenty(a.lon, a.lat, b.lon, b.lat)) < 1e-3


@pytest.mark.parametrize("points, metres", [
    # Published lengths: half a meridian, a quarter, and two nearly opposite points.
    ((0, 0, 180, 0), 20003931.4586), ((0, -90, 77, 90), 20003931.4586), ((0, 0, 5, 90), 10001965.7293),
    ((0, 0, 179.5, 0.5), 19936288.579), ((179.5, 0.5, 0, 0), 19936288.579), ((20, 50, 20, 50), 0.0),
])
def test_distance_of_far_points(points, metres):
    assert abs(geodesics(*(np.array([float(x)]) for x in points))[0] - metres) < 1e-3


def test_pairs_across_the_date_line(spark):
    a = spark.createDataFrame([("a", 179.9999, 10.0), ("b", -180.0, 60.0)], "id string, lon double, lat double")
    b = spark.createDataFrame([("x", -179.9999, 10.0), ("y", 180.0, 60.0), ("z", 179.9999, 60.0)], "other string, x double, y double")
    pairs = pairs_within(a, b, 100.0, left_lon="lon", left_lat="lat", right_lon="x", right_lat="y")
    assert {(r.id, r.other, round(r.distance_m, 1)) for r in pairs.collect()} == {("a", "x", 21.9), ("b", "y", 0.0), ("b", "z", 5.6)}


def test_nearest_at_any_distance_equals_brute_force(spark):
    rnd = random.Random(4)
    spread = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(60)] + [(rnd.uniform(18, 19), 50.0) for _ in range(60)]
    left = [(i, *p) for i, p in enumerate(spread)] + [(900, None, 50.0), (901, 20.0, 95.0)]
    known = [(f"c{i:02d}", rnd.uniform(10, 40), rnd.uniform(30, 60)) for i in range(40)]
    known += [("b", *known[0][1:])]
    found = nearest_anywhere(spark.createDataFrame(left, "id long, lon double, lat double"),
                             spark.createDataFrame(known, "cid string, lon double, lat double"), candidate_id="cid")
    rows = {r.id: r for r in found.collect()}
    assert len(rows) == found.count() == len(left)
    assert rows[900].cid is None and rows[901].cid is None
    for i, lon, lat in left[:-2]:
        metres = geodesics(*(np.array(c, float) for c in ([lon] * 41, [lat] * 41, [k[1] for k in known], [k[2] for k in known])))
        distance, cid = min(zip(metres.tolist(), [k[0] for k in known]))
        assert rows[i].cid == cid and abs(rows[i].distance_m - distance) < 1e-3


def test_links_join_what_all_pairs_would(spark):
    rnd = random.Random(6)
    # Made up: two crowds just out of reach of each other, chains, and single points.
    degree = 100 / 111_000
    crowd = [(20 + rnd.uniform(0, degree / 4), 10 + rnd.uniform(0, degree)) for _ in range(300)]
    points = crowd + [(x + 1.26 * degree, y) for x, y in crowd] + [(21 + rnd.uniform(0, 30 * degree), 10 + rnd.uniform(0, 30 * degree)) for _ in range(500)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "n long, lon double, lat double")
    links = neighbour_links(table, 100.0, id_col="n").collect()
    assert len(links) < 5 * len(points)

    def components(edges):
        parent = list(range(len(points)))

        def root(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i, j in edges:
            parent[max(root(i), root(j))] = min(root(i), root(j))
        return [root(i) for i in range(len(points))]

    every = ((i, j) for i in range(len(points)) for j in range(i) if abs(points[i][0] - points[j][0]) < 2 * degree
             and spheroid_distance_py(*points[i], *points[j]) <= 100)
    assert components([(r.src, r.dst) for r in links]) == components(every)
