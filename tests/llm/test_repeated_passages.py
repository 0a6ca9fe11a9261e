import hashlib
from collections import Counter

from kasztel.llm.repeated_passages import with_repeats_measured, without_repeats
from tests.llm.conftest import invented_words


def brute_force(texts, length):
    """Bytes that remain, by counting every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        runs = len([r for r in bytes(covered).split(b"\0") if r])
        kept = bytes(b for b, c in zip(d, covered, strict=True) if not c)
        out.append((len(d), sum(covered), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_equals_brute_force(make_docs, odd_texts, monkeypatch):
    shared = [invented_words(k, 45) for k in range(6)]
    texts = [t if t is None or len(t) < 50_000 else t[:3000] for t in odd_texts]
    texts += [f"{invented_words(k + 50, 20)} {shared[k % 6]} {invented_words(k + 90, k)} {shared[k * k % 6][k:]}" for k in range(30)]
    texts += [shared[0][:199] + "!", shared[0][:200] + "?", shared[1] * 3, "ab" * 300, "é" * 150, "no" + "é" * 150]
    expected = brute_force(texts, 200)
    assert sum(removed > 0 for _, removed, _, _ in expected) > 30
    found = with_repeats_measured(make_docs(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected
    # The same when every trigger counts as too frequent for one task.
    monkeypatch.setattr("kasztel.llm.repeated_passages.LOCAL_ENTRIES", 1)
    found = with_repeats_measured(make_docs(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected


def test_cut_texts_keep_rows_and_columns(make_docs):
    passage = invented_words(7, 60)
    docs = make_docs([f"one {passage} two", f"three {passage}", None, "four"])
    found = without_repeats(docs).orderBy("doc_id")
    assert found.columns == docs.columns
    # The "e" and the blank before the passage are common to both, so they go as well.
    assert [r["text"] for r in found.collect()] == ["on two", "thre", None, "four"]


def test_empty_table(make_docs):
    assert with_repeats_measured(make_docs(["a"]).limit(0)).collect() == []
