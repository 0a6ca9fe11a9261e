import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kasztel.llm import nearest_vectors as nearest_vectors_module
from kasztel.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, top=20):
    """Nearest ids of each tenth row, by comparing it with all rows."""
    usable = {i: np.array(v, float) for i, v, _ in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    return {q: sorted(((-float((v * usable[q]).sum()), i) for i, v in usable.items() if i != q))[:top] for q in usable if q % 10 == 0}


def found_by(spark, rows):
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.mark.parametrize("n", [3, 300])
def test_small_tables_are_exact(spark, n):
    draw = np.random.default_rng(n)
    rows = [(i, draw.normal(size=8).astype(np.float32).tolist(), "x") for i in range(n)]
    rows += [(1000 + i, v, "x") for i, v in enumerate([None, [], [0.0] * 8, [math.nan] * 8, [None] + [1.0] * 7, [math.inf] + [1.0] * 7])]
    rows += [(2000 + i, rows[0][1], "x") for i in range(40)]
    found, expected = found_by(spark, rows), exact(rows)
    assert set(found) == set(expected)
    for q, near in expected.items():
        assert [i for _, i in found[q]] == [i for _, i in near]
        assert [s for s, _ in found[q]] == pytest.approx([s for s, _ in near], abs=1e-12)


def test_ties_between_different_vectors_go_to_smaller_ids(spark):
    # All score the same with the queries, which differ from them in the first place only.
    others = [[3.0, *(1.0 if j == k else 0.0 for j in range(100))] for k in range(100)]
    rows = [(10_000 - 10 * k, [5.0] + [0.0] * 100, "x") for k in range(3)] + [(2 * k + 1, v, "x") for k, v in enumerate(others)]
    found, expected = found_by(spark, rows), exact(rows)
    assert {q: [i for _, i in near] for q, near in found.items()} == {q: [i for _, i in near] for q, near in expected.items()}


def test_recall_on_unclustered_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(4000, 32)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    found, expected = found_by(spark, rows), exact(rows)
    hits = sum(len({i for _, i in found[q]} & {i for _, i in near}) for q, near in expected.items())
    assert hits >= 0.9 * 20 * len(expected)


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_best_are_chosen_among_few_scores(monkeypatch):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-3, 4, size=(5000, 8)).astype(float)
    allowed = draw.random((100, len(vectors))) < 0.3
    allowed[0, 7:] = False
    widths, partition = [], np.partition
    monkeypatch.setattr(nearest_vectors_module.np, "partition", lambda a, *rest, **named: widths.append(a.shape[1]) or partition(a, *rest, **named))
    rows, columns, scores = nearest_vectors_module._best(vectors[:100], vectors, 10, allowed)
    for i in range(100):
        products = np.where(allowed[i], vectors @ vectors[i], -np.inf)
        best = [j for j in np.argsort(-products, kind="stable")[:10] if allowed[i, j]]
        assert columns[rows == i].tolist() == best and scores[rows == i].tolist() == products[best].tolist()
    assert max(widths) <= 400
