import os
import re
from collections import Counter

import pytest

from kasztel.llm.divergence import DivergenceRules, language_references, with_divergence_rules
from kasztel.llm.language_filters import with_language
from kasztel.llm.rule_ensemble import tree_rules, with_quality
from kasztel.llm.token_counts import with_token_counts
from tests.llm.conftest import invented_words


def base_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 2000 else set()
    inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_base_counts_equal_plain_python(make_docs, odd_texts):
    line = invented_words(4, 12)
    texts = [*odd_texts, f"{line}\n{line}\n\n \n{line} \n|#", f"{line} {line}", f"{line[:20]}\x0b{line}", "a b c d e f g h i a b c d e f g h"]
    rows = with_divergence_rules(make_docs(texts)).orderBy("doc_id").collect()
    for text, r in zip(texts, rows, strict=True):
        expected = base_counts(text)
        assert tuple(r)[1:6] == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_divergence_rejects_what_looks_unlike_its_language(make_docs):
    usual = ["The " + " and of the ".join(invented_words(k, 60).split()) + "." for k in range(60)]
    odd = [" ".join(w.upper() + "!!" for w in invented_words(k, 80).split()) for k in (1, 2)]
    rows = with_divergence_rules(make_docs(usual + odd, langs=["en"] * 62)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 60 + [False] * 2


@pytest.mark.parametrize("held", [1 << 18, 50])
def test_common_words_of_a_rare_language_are_counted_whole(make_docs, monkeypatch, held):
    monkeypatch.setattr("kasztel.llm.divergence.HELD_WORDS", held)
    rare = [f"{invented_words(1, 30)} {invented_words(k + 10, 30)}" for k in range(8)]
    texts = [t for k, r in enumerate(rare) for t in (r, *(invented_words(100 * k + j + 1000, 200) for j in range(20)))]
    docs = make_docs(texts, langs=["rare" if t in rare else "large" for t in texts])
    counts = Counter(" ".join(rare).split())
    expected = sorted(n for n in counts.values() if n >= 0.01 * counts.total())
    for parts in (1, 8):
        rows = language_references(docs.repartition(parts, "doc_id"), DivergenceRules(common_share=0.01)).where("lang = 'rare'").collect()
        assert sorted(r.n for r in rows if r.kind == "word") == expected
        assert [r.n for r in rows if r.kind == "total"] == [counts.total()]


def test_languages_of_held_out_texts(make_docs, odd_texts):
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    texts, langs = list(odd_texts), [None] * len(odd_texts)
    for lang, own in letters.items():
        for k in range(30):
            texts.append(re.sub("[a-z]", lambda m, own=own: own[ord(m[0]) % 5], invented_words(k, 40)))
            langs.append(lang)
    docs = make_docs(texts, langs=langs)
    rows = with_language(docs, learn=docs["doc_id"] % 3 != 0).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[len(odd_texts) :]] == langs[len(odd_texts) :]
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3
    assert all(0 <= r.score <= 1 and r.lang_pred in {*letters, "und"} for r in rows)
    unknown = with_language(docs.withColumn("lang", docs["lang"].substr(9, 1)).where("lang IS NULL"))
    assert {r.lang_pred for r in unknown.collect()} <= {"und"}


def test_rules_are_read_from_a_printed_tree():
    printed = "Tree\n  If (feature 0 <= 0.5)\n   If (feature 1 > 2.0)\n    Predict: 0.0\n   Else (feature 1 <= 2.0)\n    Predict: 1.0\n  Else (feature 0 > 0.5)\n   Predict: 1.0\n"
    found = {r.limits for r in tree_rules(printed)}
    first = ("n_words", True, 0.5)
    assert found == {(first,), (first, ("word_length", False, 2.0)), (first, ("word_length", True, 2.0)), (("n_words", False, 0.5),)}


def test_quality_of_held_out_texts(spark, make_docs, odd_texts):
    good = [invented_words(k, 30 + k) + "." for k in range(120)]
    bad = ["### ".join(invented_words(k, 30 + k).split()) for k in range(120)]
    n = len(odd_texts)
    docs = make_docs([*odd_texts, *good, *bad])
    labels = spark.createDataFrame([(n + i, int(i < 120)) for i in range(240)] + [(0, None), (10**6, 1)], "doc_id long, quality int")
    rows = with_quality(docs, labels, learn=labels["doc_id"] % 4 != 0).orderBy("doc_id").collect()
    assert [r.predicted for r in rows[n:]] == [1] * 120 + [0] * 120
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == n + 240
    alike = with_quality(docs, labels.where("quality = 1")).collect()
    assert len({r.score for r in alike}) == 1


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(make_docs, odd_texts, tokenizer_file):
    from tokenizers import Tokenizer

    texts = [*odd_texts, "  two  spaces\n\n\nand lines \t x", "it's they'll 3.14 ՘ \U0001e6c0b", "a b　c\x85d\x1ce"]
    whole = Tokenizer.from_file(tokenizer_file)
    rows = with_token_counts(make_docs(texts), tokenizer_file).orderBy("doc_id").collect()
    for text, r in zip(texts, rows, strict=True):
        n = len(whole.encode(text or "", add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((text or "").encode()), n, n > 512)


def test_empty_tables(spark, make_docs, tokenizer_file):
    none = make_docs(["a"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (with_divergence_rules(none), with_language(none), with_quality(none, labels), with_token_counts(none, tokenizer_file)):
        assert found.collect() == []
