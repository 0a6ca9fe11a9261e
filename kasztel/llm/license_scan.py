"""Licences that texts name in notices or in machine-readable tags.

One Aho-Corasick automaton finds all notice phrases and the words of the tag
``SPDX-License-Identifier:`` in a single pass over a text's words. What follows a
tag is an expression of licence names joined by ``or``, ``and`` and ``with``,
maybe in brackets; a shunting-yard parser evaluates it.

Each licence has a strictness, how far it limits reuse. Of two licences joined by
``or`` a user may choose the milder one, of two joined by ``and`` the stricter one
counts, and an exception after ``with`` halves a licence's strictness.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kasztel.llm.text_arrays import text_slices
from kasztel.session import ship_package

#: Licence notices whose places are counted.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further phrases. Of those that start at one word, the longest names the licence.
OTHER_NOTICES = {
    "affero general public license": "agpl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under cc by sa": "cc-by-sa",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

#: How far each licence limits reuse, from 0 (not at all) to 1.
STRICTNESS = {
    "0bsd": 0.0, "cc0": 0.0, "unlicense": 0.0,
    "apache": 0.2, "bsd": 0.2, "bsl": 0.2, "cc-by": 0.2, "isc": 0.2, "mit": 0.2, "zlib": 0.2,
    "cc-by-sa": 0.5, "epl": 0.5, "lgpl": 0.5, "licenseref": 0.5, "mpl": 0.5,
    "gpl": 0.8, "agpl": 0.9,
    "cc-by-nc": 1.0, "cc-by-nd": 1.0,
}

TAG = "spdx license identifier"
#: One name, operator or bracket of an expression.
TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+:-]+)")
BINDING = {"or": 1, "and": 2, "with": 3}

#: A-Z to a-z; all that is neither a letter, a digit nor beyond ASCII to a blank.
WORD_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def licence_label(name: str) -> str | None:
    """The licence of an identifier such as ``GPL-3.0-or-later``; None if unknown."""
    parts = name.lower().rstrip("+").split("-")[:8]
    return next((label for n in range(len(parts), 0, -1) if (label := "-".join(parts[:n])) in STRICTNESS), None)


def _joined(operator: str, left: tuple[frozenset, float], right: tuple[frozenset, float]) -> tuple[frozenset, float]:
    if operator == "with":
        return left[0], left[1] / 2
    choose = min if operator == "or" else max
    return left[0] | right[0], choose(left[1], right[1])


def evaluate(text: str, start: int = 0) -> tuple[frozenset, float] | None:
    """Labels and strictness of the licence expression at ``start``.

    It ends where it can't go on, so a comment's end or prose after it does no
    harm, and an operator that lacks its right side is ignored."""
    values, waiting, depth, name_next = [], [], 0, True

    def apply() -> None:
        operator = waiting.pop()
        if operator != "(":
            right = values.pop()
            values.append(_joined(operator, values.pop(), right))

    while token := TOKEN.match(text, start):
        word, start = token[1].lower(), token.end()
        if name_next and waiting[-1:] == ["with"] and word not in "()":
            values.append((frozenset(), 0.0))
            name_next = False
        elif name_next and word == "(" and waiting[-1:] != ["with"]:
            waiting.append(word)
            depth += 1
        elif name_next and (label := licence_label(word)):
            values.append((frozenset([label]), STRICTNESS[label]))
            name_next = False
        elif not name_next and word in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[word]:
                apply()
            waiting.append(word)
            name_next = True
        elif not name_next and word == ")" and depth:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            depth -= 1
        else:
            break
    while name_next and waiting:
        name_next = waiting.pop() == "("
    while waiting:
        apply()
    return values[0] if values else None


class LicenceScanner:
    """The automaton; each task builds one."""

    def __init__(self):
        self.phrases = ahocorasick.Automaton()
        for phrase in {**OTHER_NOTICES, **NOTICES, TAG: None}:
            self.phrases.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
        self.phrases.make_automaton()

    def scan(self, text: str) -> tuple:
        """Values of the result's columns after the id."""
        letters = text.encode().translate(WORD_LETTERS)
        words = letters.split()
        line = f" {b' '.join(words).decode('latin-1')} "
        base, tags, longest = [], [], {}
        n, seen = 0, 0
        for end, (phrase, size) in self.phrases.iter(line):
            n, seen = n + line.count(" ", seen, end), end
            start = n - size
            if phrase in NOTICES:
                base.append((start, NOTICES[phrase]))
            if phrase == TAG:
                tags.append(start)
            else:
                longest[start] = max(longest.get(start, (0, "")), (size, phrase))
        base_labels = {label for _, label in base}
        labels = base_labels | {OTHER_NOTICES.get(p) or NOTICES[p] for _, p in longest.values()}
        strictness = [STRICTNESS[label] for label in labels]
        for names, strict in self._tagged(text, letters, tags):
            labels |= names
            strictness.append(strict)
        places = [start for start, _ in base]
        return len(words), len(base), min(places, default=None), max(places, default=None), ",".join(sorted(base_labels)), ",".join(sorted(labels)), max(strictness, default=0.0)

    def _tagged(self, text: str, letters: bytes, tags: list[int]) -> Iterator[tuple[frozenset, float]]:
        """Evaluate the expression after each tag; ``tags`` are the places of their first words."""
        if not tags:
            return
        wanted = {start + 2 for start in tags}
        raw = text.encode().decode("latin-1")
        for i, word in enumerate(re.finditer(rb"[^ ]+", letters)):
            if i in wanted and raw.startswith(":", word.end()) and (found := evaluate(raw, word.end() + 1)):
                yield found


def with_licences(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licences that every whole text names.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
    Returns for each input row the id; ``n_words``; ``n_base``, ``first_word`` and
    ``last_word``: how many notices of ``NOTICES`` there are and at which words (from
    0, null if none) the first and the last start; ``base_labels``, their licences;
    ``labels``, those and the licences of other notices and of tags (both sorted, joined by
    commas, '' if none); and ``score``, the greatest strictness found, 0 if none.
    A null text counts as empty. Other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    long, string = T.LongType(), T.StringType()
    kinds = {"n_words": long, "n_base": long, "first_word": long, "last_word": long, "base_labels": string, "labels": string, "score": T.DoubleType()}
    schema = T.StructType([docs.select(id_col).schema[0], *(T.StructField(name, kind) for name, kind in kinds.items())])
    arrow = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner()
        for batch in batches:
            for part in text_slices(batch.column(1)):
                cut = batch.slice(part.first, part.last - part.first)
                found = zip(*(scanner.scan(t or "") for t in cut.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([cut.column(0), *(pa.array(x, kind) for x, kind in zip(found, arrow, strict=True))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
