import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kasztel.llm import tokenizer_alignment as alignment
from tests.llm.conftest import invented_words


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def ends(ids, table):
    found, at = {}, 0
    for i in ids:
        at += len(table[i])
        found[at] = i
    return found


def plainly(texts, files):
    """Expected columns of each text and the counts of all pairs, without bitmaps."""
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        both = alignment.Aligner(a.read(), b.read())
    rows, counts, documents = [], Counter(), Counter()
    for text in texts:
        data = f" {text}".encode() if text else b""
        a = both.first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = both.second.encode(text) if text else []
        if b"".join(both.first_bytes[i] for i in a) != data or b"".join(both.second_bytes[i] for i in b) != data:
            a, b = [], []
        a_ends, b_ends = ends(a, both.first_bytes), ends(b, both.second_bytes)
        links, groups, start = [], [], 0
        a_left, b_left = list(a_ends.items()), list(b_ends.items())
        for end in sorted(a_ends.keys() & b_ends.keys()):
            links.append((a_ends[end], b_ends[end]))
            sides = []
            for left in (a_left, b_left):
                n = next(k for k, (e, _) in enumerate(left) if e == end) + 1
                sides.append(",".join(str(i) for _, i in left[:n]))
                del left[:n]
            groups.append("|".join(sides))
        counts.update(links)
        documents.update(set(links))
        rows.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = [(len(a), len(b), len(x), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), sha) for a, b, x, sha in rows]
    return expected, {(*p, documents[p], n) for p, n in counts.items()}


def test_equals_counting_without_bitmaps(make_docs, odd_texts, files):
    texts = [*odd_texts, "a ▁ b", "</s> <0x41> <unk>", "  two  blanks ", "tie tie\ntie", *(invented_words(k, 40) + " the end of the text" for k in range(30))]
    expected, pairs = plainly(texts, files)
    docs = make_docs(texts).repartition(3, "doc_id")
    rows = alignment.with_alignment(docs, *files).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == expected
    assert expected[0] == expected[1] == (0, 0, 0, 0, 0, 0, "")
    assert {tuple(r) for r in alignment.aligned_pairs(docs, *files).collect()} == pairs


def test_bitmaps_written_in_parts_add_up(monkeypatch):
    monkeypatch.setattr(alignment, "HELD", 20)
    monkeypatch.setattr(alignment, "HELD_RANGES", 1)
    draw = np.random.default_rng(5)
    held = alignment._Held(pa.schema([("row", pa.int64()), *alignment.ROW_FIELDS]))
    expected, bitmaps = Counter(), []
    for first in range(alignment.RANGE - 50, alignment.RANGE + 50, 10):
        rows, pairs = np.sort(draw.integers(first, first + 10, 60)), draw.integers(0, 4, 60)
        expected.update(rows.tolist())
        bitmaps += held.add(rows, pairs)
    bitmaps += held.written()
    scored = pa.Table.from_batches(bitmaps).select(["row", "plane", "bitmap"])
    scored = scored.append_column("links", pa.array([10] * len(scored))).append_column("is_best", pa.array([True] * len(scored)))
    sums, best = Counter(), Counter()
    for batch in alignment._scored(iter(scored.to_batches())):
        for row, total, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[row] += total
            best[row] += n
    assert best == expected and sums == {row: 10 * n for row, n in expected.items()}


def test_pairs_of_many_documents_have_plain_bitmaps(make_docs, files):
    n = alignment.DENSE + 10
    docs = make_docs(["the the end"] * n).coalesce(1)
    expected, pairs = plainly(["the the end"] * n, files)
    assert {tuple(r)[1:] for r in alignment.with_alignment(docs, *files).collect()} == set(expected)
    assert {tuple(r) for r in alignment.aligned_pairs(docs, *files).collect()} == pairs


def test_repeated_ids_and_no_documents(make_docs, files):
    docs = make_docs(["one text", "one text"]).withColumn("doc_id", alignment.F.lit(7))
    assert [r.doc_id for r in alignment.with_alignment(docs, *files).collect()] == [7, 7]
    assert alignment.with_alignment(docs.limit(0), *files).collect() == []


def test_equal_whether_stretches_are_kept_forgotten_or_whole_texts(odd_texts, files, monkeypatch):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        models = a.read(), b.read()
    blanks = ["a \n b", "a\n  b ", " 　 a", "a\x1c b\x85 c", "it's  ", "\n", " ", "one, two", "two, one"]
    texts = [t or "" for t in odd_texts] + blanks + [invented_words(k, 30) for k in range(20)]
    expected = alignment.Aligner(*models)
    expected.stretches = alignment.WHOLE
    expected = expected.align(texts)
    monkeypatch.setattr(alignment, "KEPT", 2000)
    forgetful = alignment.Aligner(*models)
    for _ in range(2):
        found = [forgetful.align([t]) for t in texts]
        assert [f.hashes[0] for f in found] == expected.hashes
        assert [(f.n_a[0], f.n_b[0], f.n_groups[0]) for f in found] == list(zip(expected.n_a, expected.n_b, expected.n_groups, strict=True))
        assert np.concatenate([f.pairs for f in found]).tolist() == expected.pairs.tolist()
