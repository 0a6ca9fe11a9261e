import random
from collections import Counter, defaultdict

import pytest

from kasztel.llm.mixing import with_copies
from kasztel.llm.packing import Bins, packed
from kasztel.llm.queries import packed_documents
from tests.llm.conftest import invented_words


def shared_out(sizes, weights=(5, 2, 1), bound=3):
    """Targets by handing out the words again and again until none is above its bound."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {s for s in order if not sizes[s]}
    while True:
        left = total - sum(bound * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: bound * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if target[s] > bound * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def mixed_docs(make_docs, odd_texts):
    texts = [t and t[:2000] for t in odd_texts] + [invented_words(k, 1 + k % 97) for k in range(600)]
    sources = [None if k % 7 == 0 else "hot" if k % 3 else f"é{k % 5}" if k % 2 else "Z" for k in range(len(texts))]
    sources[-2:] = ["tiny", "none"]
    texts[-2:] = ["one two three", None]
    return make_docs(texts, sources=sources)


def test_sources_reach_their_targets(mixed_docs):
    rows = with_copies(mixed_docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r["size"]
    expected = shared_out(sizes)
    assert len(rows) == mixed_docs.count()
    for r in rows:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= max(3, 0.01 * target), source
    again = with_copies(mixed_docs.repartition(5)).select("doc_id", "copies").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.copies) for r in rows}


def test_empty_tables(make_docs):
    none = make_docs(["a"]).limit(0)
    assert with_copies(none).collect() == [] and packed(none).collect() == []
    assert [r.taken for r in with_copies(make_docs([None, ""])).collect()] == [0, 0]


def test_sequences_hold_everything_once_without_conflicts(mixed_docs):
    rows = packed(mixed_docs, capacity=128, per_source=3).collect()
    docs = {r.doc_id: r for r in mixed_docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        if r.n_words:
            sequences[r.sequence_id].append(r)
        else:
            assert r.sequence_id is None
    assert set(pieces) == set(docs)
    for doc_id, found in pieces.items():
        at = 0
        for r in sorted(found, key=lambda r: r.piece):
            assert r.first_word == at
            at += r.n_words
        assert at == len((docs[doc_id].text or "").split())
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.start):
            assert r.start == at
            at += r.n_words
        assert at <= 128
        assert len({docs[r.doc_id].text for r in held}) == len(held)
        assert max(Counter(docs[r.doc_id].source for r in held).values()) <= 3


def test_near_copies_never_share_a_sequence(spark, make_docs, tmp_path):
    text = invented_words(5, 100)
    texts = [f"{text} end{k}" for k in range(6)] + [invented_words(k + 50, 100) for k in range(6)]
    make_docs(texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    rows = packed_documents(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(12))
    assert len({r.sequence_id for r in rows if r.doc_id < 6}) == 6


def test_one_source_alone_fills_its_sequences(make_docs):
    rows = packed(make_docs([invented_words(k, 1 + k % 59) for k in range(3000)])).collect()
    held = Counter()
    for r in rows:
        held[r.sequence_id] += r.n_words
    assert len(rows) == 3000 and max(held.values()) <= 2048
    assert sum(held.values()) >= 0.95 * 2048 * len(held)


def test_pieces_go_to_the_tightest_bin_without_a_conflict():
    draw, bins, by_hand = random.Random(4), Bins(50, 2), []
    for size in sorted((draw.randint(1, 50) for _ in range(400)), reverse=True):
        source, copy = draw.randrange(6), draw.randrange(90)
        fitting = [(50 - sum(s for s, *_ in b), n) for n, b in enumerate(by_hand) if sum(s for s, *_ in b) + size <= 50 and all(c != copy for *_, c in b) and sum(o == source for _, o, _ in b) < 2]
        number = min(fitting)[1] if fitting else len(by_hand)
        if not fitting:
            by_hand.append([])
        start = sum(s for s, *_ in by_hand[number])
        by_hand[number].append((size, source, copy))
        assert bins.place(size, 1 << source, 1 << copy) == (number, start)
