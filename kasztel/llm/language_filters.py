"""Language identification with Bloom filters that hold all languages at once.

Each slot of the filter has one bit for every language. The slots of an n-gram,
combined by AND, give the languages in which it is usual. A document's votes are
the n-grams that each language holds, less what its filter would answer by
chance at its fill; the language with the largest corrected share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasztel.llm.text_arrays import LOWER, TextSlice, mixed, text_slices
from kasztel.session import ship_package

UNDETERMINED = "und"
N = 4
HASHES = 3

#: a-z and the bytes of non-ASCII characters as they are, all else as a gap.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0


@dataclass(frozen=True)
class FilterParams:
    """Size of the filters and of the sample from which they learn."""

    #: Documents of each language to learn from, about; all if it has fewer.
    sample_per_language: int = 3000
    #: N-grams with at least this share of a language's n-grams are usual in it.
    usual_share: float = 1 / 10_000
    slots: int = 1 << 18


def _ngrams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """N-grams with letters in the middle, and the index of each one's text."""
    codes = _LETTERS[part.data].astype(np.uint64)
    if len(codes) < N:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    length = len(codes) - N + 1
    grams = np.zeros(length, np.uint64)
    for k in range(N):
        grams = grams << np.uint64(8) | codes[k : k + length]
    owner = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))
    valid = (codes[1 : 1 + length] > 0) & (codes[2 : 2 + length] > 0) & (owner[:length] == owner[N - 1 :])
    return grams[valid], owner[:length][valid]


class LanguageFilters:
    """A bit for each language in every slot, eight languages to a byte."""

    def __init__(self, usual: dict[str, list[int]], slots: int, sizes: dict[str, int]):
        self.langs = sorted(usual, key=lambda lang: (-sizes[lang], lang))
        self.slots = slots
        self.bits = np.zeros((-(-len(self.langs) // 8), slots), np.uint8)
        chance = []
        for i, lang in enumerate(self.langs):
            plane, bit = self.bits[i // 8], np.uint8(1 << i % 8)
            for at in self._places(np.array(usual[lang], np.uint64)):
                plane[at] |= bit
            chance.append(np.mean((plane & bit) > 0) ** HASHES)
        self.chance = np.array(chance)

    def _places(self, grams: np.ndarray) -> list[np.ndarray]:
        spread = mixed(grams + np.uint64(1))
        return [(spread >> np.uint64(20 * k)) % np.uint64(self.slots) for k in range(HASHES)]

    def shares(self, part: TextSlice) -> np.ndarray:
        """For each text and language, the corrected share of n-grams it holds."""
        grams, owner = _ngrams(part)
        n = len(part.offsets) - 1
        places = self._places(grams)
        hits = np.zeros((n, 8 * len(self.bits)))
        members = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        for k, plane in enumerate(self.bits):
            found = plane[places[0]]
            for at in places[1:]:
                found &= plane[at]
            hits[:, 8 * k : 8 * k + 8] = np.bincount(owner * 256 + found, minlength=256 * n).reshape(n, 256) @ members
        share = hits[:, : len(self.langs)] / np.maximum(1, np.bincount(owner, minlength=n))[:, None]
        return np.clip((share - self.chance) / (1 - self.chance), 0, 1)


def fit_filters(docs: DataFrame, learn: Column, params: FilterParams, *, id_col: str, text_col: str, lang_col: str) -> LanguageFilters | None:
    """Learn from documents where ``learn`` holds and the language is known.

    The sample of each language is bounded by ``sample_per_language`` and chosen
    by a hash of the id. Only n-grams above the share limit reach the driver, at
    most ``1 / usual_share`` for each language. None if no row can be used.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull())
    sizes = {lang: n for lang, n in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    parts = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, params.sample_per_language / n))])
    chosen = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 20)) < parts[F.col(lang_col)] * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for part in text_slices(batch.column(0)):
                grams, owner = _ngrams(part)
                mine = langs[part.first : part.last][owner]
                for lang in set(langs[part.first : part.last]):
                    keys, n = np.unique(grams[mine == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    counted = known.where(chosen).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_lang = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rows = counted.join(by_lang, "lang").where(F.col("n") >= F.col("total") * params.usual_share).select("lang", "gram").collect()
    usual: dict[str, list[int]] = {lang: [] for lang in sizes}
    for lang, gram in rows:
        usual[lang].append(gram)
    return LanguageFilters(usual, params.slots, sizes)


def with_language(docs: DataFrame, *, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", carried: list[str] | None = None, params: FilterParams = FilterParams()) -> DataFrame:
    """Predict the language of every whole text.

    ``learn`` marks the rows whose text and language may be learnt from (all, if
    not given); ids and languages are no inputs of a prediction. Returns the id,
    ``lang_pred`` and ``score`` (0 to 1: the winner's share of the n-grams that
    tell languages apart), one row for each input row. ``carried`` names the columns
    to return instead of the id alone. Texts that are null or
    without a letter, and all texts if no language is known, get ``und`` and 0.
    Ties go to the language with more documents, then by name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    filters = fit_filters(docs, F.lit(True) if learn is None else F.coalesce(learn, F.lit(False)), params, id_col=id_col, text_col=text_col, lang_col=lang_col)
    shared = spark.sparkContext.broadcast(filters)
    carried = [id_col] if carried is None else carried
    # A text that is carried isn't sent to the workers a second time.
    columns = docs.select(*carried, *([] if text_col in carried else [text_col]))
    text_at = columns.columns.index(text_col)
    schema = T.StructType([*columns.schema.fields[: len(carried)], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            for part in text_slices(batch.column(text_at)):
                langs, scores = [UNDETERMINED] * (part.last - part.first), np.zeros(part.last - part.first)
                if filters:
                    share = filters.shares(part)
                    best = np.argmax(share, axis=1)
                    plain = np.concatenate([[0], np.cumsum((_LETTERS[part.data] > 0) & (part.data < 128))])
                    for i, k in enumerate(best):
                        a, b = part.offsets[i], part.offsets[i + 1]
                        if plain[b] > plain[a] or any(c.isalpha() for c in part.data[a:b].tobytes().decode()):
                            langs[i] = filters.langs[k]
                            scores[i] = share[i, k]
                kept = batch.slice(part.first, part.last - part.first).columns[: len(carried)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(scores)], names=schema.names)

    return columns.mapInArrow(predict, schema)
