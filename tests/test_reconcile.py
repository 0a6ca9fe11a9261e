import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kasztel.functions.geo import wkb_point
from kasztel.functions.geodesic import geodesics
from kasztel.plans import conflation, reconcile, review
from kasztel.sources.layers import scan_layer
from kasztel.sources.places import with_point
from kasztel.sources.tables import read_table


def metres(a, b):
    """Distance of two points given as (lon, lat); None where either is missing."""
    if None in (*a, *b):
        return None
    return float(geodesics(*(np.array([x], float) for x in (*a, *b)))[0])


def near(a, b):
    distance = metres(a, b)
    return distance is not None and distance <= 200


def expected_matches(registry, guide):
    """All pairs of (url, nazwa, lon, lat), tested one by one."""
    sp = [r for r in registry if not any(near(r[2:], g[2:]) for g in guide)]
    net = [g for g in guide if not any(near(r[2:], g[2:]) for r in registry)]
    pairs = [(r, g) for r in sp for g in net if review.plain_name(r[1]) and review.plain_name(r[1]) == review.plain_name(g[1])]
    uses = Counter(r for pair in pairs for r in pair)
    return {(r[0], g[0]): (review.plain_name(r[1]), metres(r[2:], g[2:]), uses[r] == uses[g] == 1) for r, g in pairs}


def check_matches(rows, expected):
    assert len(rows) == len(expected)
    for r in rows:
        name, distance, unambiguous = expected[r.url_sp, r.url_net]
        assert (r.name, r.unambiguous) == (name, unambiguous)
        assert r.distance_m is None if distance is None else r.distance_m == pytest.approx(distance, rel=1e-6)


def test_same_names_of_made_up_records(spark):
    schema = "url string, nazwa string, lon double, lat double"
    registry = [("s1", "Zamek Łęg", 20.0, 50.0), ("s2", "ŁĘG", None, None), ("s3", "Bór", 21.0, 51.0), ("s4", "Nowy Dwór", 22.0, 52.0), ("s5", None, 1.0, 1.0), ("s6", "zamek", 2.0, 2.0)]
    guide = [("n1", "Leg", 25.0, 50.0), ("n3", "Bór", 21.001, 51.0), ("n4", "Nowy  dwór", None, None), ("n5", None, 3.0, 3.0), ("n6", "Zamek", 4.0, 4.0)]
    found = reconcile.same_names(spark.createDataFrame(registry, schema), spark.createDataFrame(guide, schema)).collect()
    assert {(r.url_sp, r.url_net): r.unambiguous for r in found} == {("s1", "n1"): False, ("s2", "n1"): False, ("s4", "n4"): True}
    check_matches(found, expected_matches(registry, guide))
    assert reconcile.same_names(spark.createDataFrame([], schema), spark.createDataFrame(guide, schema)).collect() == []


def test_same_names_of_stored_layers(spark, sf0001):
    features = read_table(spark, sf0001, "layer_features")
    layers = [[tuple(r) for r in scan_layer(features, name, conflation.CASTLE_SNAPSHOT).select("url", "nazwa", "lon", "lat").collect()] for name in ("registry", "guide")]
    check_matches(reconcile.same_name_matches(spark, sf0001).collect(), expected_matches(*layers))


def expected_ids(previous, places):
    """The current id and outcome of each (id, category, name, lon, lat), by looking at all places."""
    current, earlier = {p[0]: p for p in places}, {p[0] for p in previous}
    for p in previous:
        if p[0] in current:
            yield p[0], p[0], "kept", current[p[0]][1], metres(p[3:], current[p[0]][3:])
            continue
        same = [(metres(p[3:], q[3:]), q[0], q[1]) for q in places if p[2] and q[2] == p[2] and q[0] not in earlier and near(p[3:], q[3:])]
        distance, new_id, category = min(same, default=(None, None, None))
        yield p[0], new_id, "renumbered" if same else "gone", category, distance


def check_ids(rows, previous, places):
    expected = sorted(expected_ids(previous, places))
    assert sorted(r.previous_id for r in rows) == [e[0] for e in expected]
    for r, (_, new_id, outcome, category, distance) in zip(sorted(rows, key=lambda r: r.previous_id), expected, strict=True):
        assert (r.current_id, r.outcome, r.category_after) == (new_id, outcome, category)
        assert r.moved_m == (None if distance is None else pytest.approx(distance, rel=1e-5, abs=1e-5))


def places_table(spark, rows):
    made = spark.createDataFrame(rows, "id string, basic_category string, name string, lon double, lat double")
    return made.select("id", "basic_category", F.struct(F.col("name").alias("primary")).alias("names"), wkb_point("lon", "lat").alias("geometry"))


def test_crosswalk_of_made_up_places(spark):
    draw = random.Random(8)

    def place(i):
        name = draw.choice(["Fort", "Dwór", "Zamek", "", None])
        return f"p{i:03}", draw.choice(["museum", "castle", None]), name, 20 + draw.randint(0, 6) / 1000, 50 + draw.randint(0, 6) / 1000

    previous, places = [place(i) for i in range(60)], [place(i) for i in range(40, 110)]
    rows = reconcile.crosswalk(places_table(spark, previous), places_table(spark, places)).collect()
    assert {r.outcome for r in rows} == {"kept", "renumbered", "gone"}
    check_ids(rows, previous, places)
    assert {r.outcome for r in reconcile.crosswalk(places_table(spark, previous), places_table(spark, places).limit(0)).collect()} == {"gone"}


def test_crosswalk_of_repeated_and_missing_ids(spark):
    previous = [("a", "fort", "A", 20.0, 50.0)] * 2 + [(None, "fort", "B", 20.0, 50.0), ("c", None, None, 20.0, 50.0), ("d", None, "D", 20.0, 50.0)]
    places = [("a", "museum", "A", 20.0, 50.0), ("a", "castle", "A", 20.0, 50.0), ("b", "fort", "B", 20.0, 50.0), (None, "fort", "D", 20.0, 50.0), ("e", None, None, 20.0, 50.0)]
    found = reconcile.crosswalk(places_table(spark, previous), places_table(spark, places))
    rows = sorted((str(r.previous_id), r.current_id, r.outcome, r.category_after, r.moved_m) for r in found.collect())
    assert rows == [("None", "b", "renumbered", "fort", 0.0), ("a", "a", "kept", "castle", 0.0), ("a", "a", "kept", "castle", 0.0), ("c", None, "gone", None, None), ("d", None, "gone", "fort", 0.0)]


def test_crosswalk_joins_the_releases_by_id_once(spark):
    table = places_table(spark, [("a", "fort", "A", 20.0, 50.0)])
    plan = reconcile.crosswalk(table, table)._jdf.queryExecution().optimizedPlan().toString()
    # The stored result of that join is all that later steps read.
    assert "Join" in plan and not re.search(r"Join .*previous_id#\d+ = current_id#", plan)


def test_crosswalk_of_stored_places(spark, sf0001):
    def rows(name):
        found = with_point(read_table(spark, sf0001, name))
        return [tuple(r) for r in found.select("id", "basic_category", "names.primary", "lon", "lat").collect()]

    check_ids(reconcile.poi_id_crosswalk(spark, sf0001).collect(), rows("places_previous"), rows("places"))
