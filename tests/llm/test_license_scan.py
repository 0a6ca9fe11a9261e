import re

import pytest

from kasztel.llm.license_scan import NOTICES, evaluate, with_licences


@pytest.mark.parametrize("text, labels, strictness", [
    ("MIT", {"mit"}, 0.2),
    ("mit or gpl-2.0-only", {"mit", "gpl"}, 0.2),
    ("MIT AND GPL-3.0-or-later */", {"mit", "gpl"}, 0.8),
    ("MIT OR Apache-2.0 AND GPL-2.0", {"mit", "apache", "gpl"}, 0.2),
    ("(MIT OR Apache-2.0) AND GPL-2.0+", {"mit", "apache", "gpl"}, 0.8),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.4),
    ("((CC-BY-NC-4.0))", {"cc-by-nc"}, 1.0),
    ("MIT and then some prose", {"mit"}, 0.2),
    ("(MIT and (", {"mit"}, 0.2),
    ("MIT) or GPL-2.0", {"mit"}, 0.2),
    ("GPL-2.0 with (MIT)", {"gpl"}, 0.8),
    ("(" * 50_000 + "MIT", {"mit"}, 0.2),
])
def test_expressions(text, labels, strictness):
    assert evaluate(text) == (labels, pytest.approx(strictness))


@pytest.mark.parametrize("text", ["", "unknown", "()", "or MIT", "((", "\nMIT"])
def test_no_expression(text):
    assert evaluate(text) is None


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in NOTICES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_notices_equal_plain_python_and_tags_are_evaluated(make_docs, odd_texts):
    texts = [
        *odd_texts, "MIT License", "the mit-license, MIT LICENSE mit license", "submit license; mit licenses", "Émit license \x7fmit\x00license",
        "GNU General Public License. " * 300, "GNU Lesser General Public License", "Licensed under CC BY-NC 4.0.",
        "Ünï # SPDX-License-Identifier: (MIT OR GPL-2.0)\nApache License", "SPDX license identifier MIT",
    ]
    rows = with_licences(make_docs(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [by_hand(t) for t in texts]
    assert [(r.labels, r.score) for r in rows[-5:]] == [("gpl", 0.8), ("gpl,lgpl", 0.8), ("cc-by-nc", 1.0), ("apache,gpl,mit", 0.2), ("", 0.0)]
    assert all(r.labels == "" and r.score == 0 for r in rows[: len(odd_texts)])


def test_no_documents(make_docs):
    assert with_licences(make_docs(["a"]).limit(0)).collect() == []
