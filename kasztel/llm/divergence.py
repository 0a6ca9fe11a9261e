"""Quality rules that compare a document with how its language usually looks.

Base counts (words, symbols, repeated lines and passages) reject what is too
short or repeats itself. The rest is judged by two histograms of the document:
its character classes and its common words. Both are compared with those of
every language by Jensen-Shannon distance; a document far from all of them is
rejected. Short documents have unsteady histograms, so each distance counts
only from a minimum length on.

The references come from the documents themselves, in one pass: characters and
words are added up in each task, so only sums by language are shuffled. What is
common is decided on the sums over all documents, so a language with few of them
has the same standing as a large one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasztel.llm.tables import stored
from kasztel.llm.text_arrays import LOWER, RangeHash, TextSlice, run_hashes, text_slices, words
from kasztel.session import ship_package

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Classes of bytes: 0 space, 1 a-z, 2 A-Z, 3 digits, 4 . and ,  5 other ASCII marks, 6 bytes of other letters, 7 control characters.
CHAR_CLASS = np.full(256, 5, np.int64)
CHAR_CLASS[:32] = 7
CHAR_CLASS[127] = 7
CHAR_CLASS[[32, 9, 10, 11, 12, 13]] = 0
CHAR_CLASS[97:123] = 1
CHAR_CLASS[65:91] = 2
CHAR_CLASS[48:58] = 3
CHAR_CLASS[[44, 46]] = 4
CHAR_CLASS[128:] = 6
N_CLASSES = 8
#: Word sums that a task holds before it passes them on.
HELD_WORDS = 1 << 18

#: Letters have random values and other bytes none, so "of," hashes as "of".
_LETTER_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER_VALUES = _LETTER_VALUES[LOWER]
_LETTER_VALUES[[b for b in range(128) if not chr(b).isalpha()]] = 0

BASE_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class DivergenceRules:
    """Limits of the method; distances lie between 0 (equal) and 1."""

    min_words: int = 20
    max_repeat_percent: int = 30
    #: Words of a language with at least this share of its text are common words.
    common_share: float = 0.002
    max_char_distance: float = 0.25
    max_word_distance: float = 0.45
    char_min_length: int = 100
    word_min_words: int = 50


def _of_each(first: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Count the flags from each text's start to the next one's."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, its words inside a window that the same text has twice."""
    n = len(first) - 1
    windows = run_hashes(hashes, WINDOW)
    text = np.repeat(np.arange(n), np.diff(first))
    if not len(windows):
        return np.zeros(n, np.int64)
    at = np.flatnonzero(text[: len(windows)] == text[WINDOW - 1 :])
    keys, owners = windows[at], text[at]
    order = np.lexsort((keys, owners))
    same = (keys[order][1:] == keys[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    edges = np.zeros(len(hashes) + 1, np.int64)
    begins = at[order[twice]]
    edges[begins] += 1
    edges[begins + WINDOW] -= 1
    return _of_each(first, np.cumsum(edges[:-1]) > 0)


def _duplicate_lines(text: bytes) -> int:
    seen, n = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            n += 1
        elif line.strip(b" \t\n\v\f\r"):
            seen.add(line)
    return n


def base_counts(part: TextSlice) -> dict[str, np.ndarray]:
    """The counts of ``BASE_SCHEMA`` for each text of a slice."""
    data, offsets = part.data, part.offsets
    found = words(part)
    in_word = CHAR_CLASS[data] != 0
    raw = data.tobytes()
    return {
        "n_words": np.diff(found.first),
        "word_chars": _of_each(offsets, in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": _of_each(offsets, np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))),
        "n_dup_lines": np.array([_duplicate_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64),
        "n_repeat_words": _repeated_words(RangeHash(data)(found.starts, found.ends), found.first),
    }


def class_counts(part: TextSlice) -> np.ndarray:
    owner = np.repeat(np.arange(len(part.offsets) - 1) * N_CLASSES, np.diff(part.offsets))
    return np.bincount(owner + CHAR_CLASS[part.data], minlength=(len(part.offsets) - 1) * N_CLASSES).reshape(-1, N_CLASSES)


def _letter_hashes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    found = words(part)
    return RangeHash(part.data, _LETTER_VALUES)(found.starts, found.ends).view(np.int64), found.first


class WordSums:
    """Counts of every word by language, in arrays that are merged as they grow."""

    def __init__(self) -> None:
        self.parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        self.held = 0

    def add(self, lang: str, keys: np.ndarray, n: np.ndarray) -> None:
        self.parts[lang].append((keys, n))
        self.held += len(keys)

    def merge(self) -> None:
        """Leave one entry for each language and word."""
        for lang, parts in self.parts.items():
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, at, np.concatenate([n for _, n in parts]))
            self.parts[lang] = [(keys, sums)]
        self.held = sum(len(parts[0][0]) for parts in self.parts.values())


def _sums_batch(lang: str, kind: str, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    names = [pa.array([x] * len(keys), pa.string()) for x in (lang, kind)]
    return pa.RecordBatch.from_arrays([*names, pa.array(keys, pa.int64()), pa.array(n, pa.int64())], names=["lang", "kind", "key", "n"])


def language_references(docs: DataFrame, rules: DivergenceRules, *, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Histograms of each language over all documents that name one.

    Returns ``lang``, ``kind`` (``class``, ``total`` or ``word``), ``key`` and
    ``n``. Word rows are those with a share of at least ``common_share`` of all
    words of the language, so it has at most ``1 / common_share`` of them.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict[str, np.ndarray] = {}
        total: Counter = Counter()
        found = WordSums()
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for part in text_slices(batch.column(0)):
                of_text = class_counts(part)
                hashes, first = _letter_hashes(part)
                for lang in set(langs[part.first : part.last]) - {None}:
                    mine = langs[part.first : part.last] == lang
                    classes[lang] = classes.get(lang, 0) + of_text[mine].sum(axis=0)
                    keys, n = np.unique(hashes[np.repeat(mine, np.diff(first))], return_counts=True)
                    total[lang] += int(n.sum())
                    found.add(lang, keys, n)
                if found.held > 2 * HELD_WORDS:
                    found.merge()
                    if found.held > HELD_WORDS:
                        yield from (_sums_batch(lang, "word", *parts[0]) for lang, parts in found.parts.items())
                        found = WordSums()
        found.merge()
        yield from (_sums_batch(lang, "word", *parts[0]) for lang, parts in found.parts.items())
        for lang, n in classes.items():
            yield _sums_batch(lang, "class", np.arange(N_CLASSES), n)
            yield _sums_batch(lang, "total", np.zeros(1, np.int64), np.array([total[lang]]))

    counted = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang IS NOT NULL").mapInArrow(count, "lang string, kind string, key long, n long")
    sums = stored(counted.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")), "word-sums")
    totals = F.broadcast(sums.where("kind = 'total'").select("lang", F.col("n").alias("_total")))
    return sums.join(totals, "lang").where((F.col("kind") != "word") | (F.col("n") >= rules.common_share * F.col("_total"))).drop("_total")


class References:
    """Language histograms as arrays: one row for each language."""

    def __init__(self, rows: list[tuple[str, str, int, int]], rules: DivergenceRules):
        total = {lang: n for lang, kind, _, n in rows if kind == "total" and n}
        self.langs = sorted(total)
        index = {lang: i for i, lang in enumerate(self.langs)}
        self.classes = np.zeros((len(index), N_CLASSES))
        common = [(key, index[lang], n / total[lang]) for lang, kind, key, n in rows if kind == "word" and lang in index and n >= rules.common_share * total[lang]]
        self.keys = np.unique(np.array([k for k, _, _ in common], np.int64))
        self.words = np.zeros((len(index), len(self.keys) + 1))
        for key, i, share in common:
            self.words[i, np.searchsorted(self.keys, key)] = share
        self.words[:, -1] = np.maximum(0, 1 - self.words.sum(axis=1))
        for lang, kind, key, n in rows:
            if kind == "class" and lang in index:
                self.classes[index[lang], key] = n
        self.classes /= np.maximum(1, self.classes.sum(axis=1, keepdims=True))


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts to each reference."""
    shares = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    out = np.zeros((len(shares), len(references)))

    def entropy(p: np.ndarray) -> np.ndarray:
        return -np.sum(p * np.log2(np.where(p > 0, p, 1)), axis=1)

    own = entropy(shares)
    for i, reference in enumerate(references):
        out[:, i] = entropy((shares + reference) / 2) - (own + entropy(reference[None])) / 2
    return np.sqrt(np.clip(out, 0, 1))


def with_divergence_rules(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rules: DivergenceRules = DivergenceRules()) -> DataFrame:
    """Judge every whole text by the base counts and by its divergence.

    Returns the id, the base counts, ``base_failed``, ``kept``, and the two
    distances to the nearest language (``char_distance``, ``word_distance``;
    null where the text is too short or no language is known, which rejects
    nothing). A null text has no words and fails the base rules. The
    references are read when the job is started; they hold at most
    ``1 / common_share`` words for each language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = language_references(docs, rules, text_col=text_col, lang_col=lang_col).collect()
    shared = spark.sparkContext.broadcast(References([tuple(r) for r in rows], rules))
    names = [*(c.split()[0] for c in BASE_SCHEMA.split(", ")), "base_failed", "kept", "char_distance", "word_distance"]
    id_type = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reference = shared.value
        for batch in batches:
            for part in text_slices(batch.column(1)):
                out = base_counts(part)
                n_words = out["n_words"]
                failed = (n_words < rules.min_words) | (100 * out["n_repeat_words"] > rules.max_repeat_percent * n_words)
                char = np.full(len(n_words), np.nan)
                word = char.copy()
                if reference.langs:
                    by_char = distances(class_counts(part), reference.classes)
                    by_word = distances(_common_counts(part, reference.keys), reference.words)
                    nearest = np.argmin(by_char + by_word, axis=1)
                    rows = np.arange(len(nearest))
                    char = np.where(np.diff(part.offsets) >= rules.char_min_length, by_char[rows, nearest], np.nan)
                    word = np.where(n_words >= rules.word_min_words, by_word[rows, nearest], np.nan)
                far = (char > rules.max_char_distance) | (word > rules.max_word_distance)
                columns = [batch.column(0).slice(part.first, part.last - part.first), *map(pa.array, out.values()), pa.array(failed), pa.array(~failed & ~far)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(char, from_pandas=True), pa.array(word, from_pandas=True)], names=[id_col, *names])

    return docs.select(id_col, text_col).mapInArrow(judge, f"`{id_col}` {id_type}, {BASE_SCHEMA}, base_failed boolean, kept boolean, char_distance double, word_distance double")


def _common_counts(part: TextSlice, keys: np.ndarray) -> np.ndarray:
    """How often each text has each common word; the last column has all others."""
    hashes, first = _letter_hashes(part)
    n = len(first) - 1
    at = np.searchsorted(keys, hashes)
    at[(at == len(keys)) | (keys[np.minimum(at, len(keys) - 1)] != hashes if len(keys) else True)] = len(keys)
    owner = np.repeat(np.arange(n) * (len(keys) + 1), np.diff(first))
    return np.bincount(owner + at, minlength=n * (len(keys) + 1)).reshape(n, -1)
