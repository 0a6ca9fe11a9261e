import random
import re

import numpy as np

from kasztel.llm import jaccard
from kasztel.llm.jaccard import tile_links, with_near_duplicates
from tests.llm.conftest import invented_words


def brute_force(texts, percent=75):
    """Sizes and smallest reachable index by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def edited(text, seed, share):
    draw = random.Random(seed)
    return " ".join(f"w{draw.random()}" if draw.random() < share else w for w in text.split())


def test_groups_equal_brute_force(make_docs, odd_texts):
    texts = list(odd_texts)
    for size in (4, 5, 6, 30, 63, 64, 90, 200, 700):
        base = invented_words(size, size)
        texts += [base, base + " more", *(edited(base, k, 0.005 * k) for k in range(12))]
    passage = invented_words(99, 40)
    texts += [f"{invented_words(k + 1000, 50)} {passage} {invented_words(k + 2000, 50)}" for k in range(40)]
    found = with_near_duplicates(make_docs(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_force(texts)


def test_empty_table(make_docs):
    assert with_near_duplicates(make_docs(["a"]).limit(0)).collect() == []


def test_copied_rows_and_texts_without_words(make_docs, odd_texts):
    texts = [None, "", " ", *odd_texts, invented_words(7, 90), invented_words(7, 90) + " more"]
    docs = make_docs(texts)
    found = with_near_duplicates(docs.unionByName(docs)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [row for row in brute_force(texts) for _ in range(2)]


def test_small_tiles_are_compared_without_pandas_frames(spark):
    sets = [np.arange(100, dtype=np.uint64), np.arange(2, 102, dtype=np.uint64), np.arange(200, 300, dtype=np.uint64)]
    rows = [(family, "all", "all", 10 * family + i, 10 * family + i, s.tobytes()) for family in (1, 2) for i, s in enumerate(sets)]
    links = jaccard._links(spark.createDataFrame(rows, "family long, tile string, part string, set_id long, group long, shingles binary"), 75)
    assert sorted(map(tuple, links.collect())) == [(10, 11), (20, 21)]
    assert "InPandas" not in links._jdf.queryExecution().toString()


def test_tile_connects_what_belongs_together_with_few_links():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 62, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([draw.choice(base, 390, replace=False), draw.integers(0, 1 << 62, 10, dtype=np.uint64)])) for _ in range(200)]
    sets += [np.unique(draw.integers(0, 1 << 62, 400, dtype=np.uint64)) for _ in range(50)]
    links = tile_links(np.arange(250), sets, np.array(["all"] * 250))
    assert len(links) == 199 and {x for pair in links for x in pair} == set(range(200))


def test_near_copies_of_one_text_need_few_rows(make_docs, monkeypatch):
    rows = []
    links = jaccard._links
    monkeypatch.setattr(jaccard, "_links", lambda tiled, percent: rows.append(tiled.count()) or links(tiled, percent))
    monkeypatch.setattr(jaccard, "SLICE_SETS", 16)
    base = invented_words(5, 200).split()
    texts = [" ".join([*base[:k], f"w{k}", *base[k + 1 :]]) for k in range(200)] * 2 + [f"{' '.join(base)} {k}" for k in range(800)]
    found = with_near_duplicates(make_docs(texts)).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(rows) < 3 * 1000


def test_large_family_is_cut_into_tiles(make_docs, monkeypatch):
    monkeypatch.setattr("kasztel.llm.jaccard.SLICE_SETS", 8)
    base = invented_words(5, 120)
    texts = [edited(base, k, 0.03) for k in range(50)] + [" ".join(base.split()[: 60 + k]) for k in range(60)]
    found = with_near_duplicates(make_docs(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_force(texts)
