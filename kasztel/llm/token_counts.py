"""Token counts of documents under a byte-level BPE tokenizer file.

A byte-level BPE never merges across the pieces ("pre-tokens") that its split
pattern makes, so a text has as many tokens as its pieces together. Lengths are
looked up in two tiers, inside the task that reads the text: a table of the
vocabulary's own entries, which are the frequent pieces, is broadcast; all
other pieces are encoded once by each worker and kept in its cache. Nothing is
shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from unicodedata import category

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kasztel.session import ship_package

#: How byte-level BPE files split a text.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces that one worker keeps beside the table; when full, it starts anew.
CACHE_SIZE = 400_000
#: Stands for the length of a piece that the tokenizer may split otherwise.
UNSURE = -(1 << 40)

_counters: dict[str, "PieceCounter"] = {}


def byte_letters() -> dict[str, int]:
    """The printable character by which such files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_tokenizer(model: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(model)


def may_be_split_otherwise(piece: str) -> bool:
    """Whether a piece has letters newer than this Unicode table."""
    return not piece.isascii() and any(category(c) == "Cn" for c in piece)


def frequent_lengths(model: str) -> dict[str, int]:
    """Token count of each vocabulary entry that is one whole piece of text."""
    letters = byte_letters()
    entries = []
    for entry in json.loads(model)["model"]["vocab"]:
        try:
            text = bytes(letters[c] for c in entry).decode()
        except (KeyError, UnicodeDecodeError):
            continue
        if PIECES.fullmatch(text) and PIECES.findall(text) == [text]:
            entries.append(text)
    encoded = load_tokenizer(model).encode_batch_fast(entries, add_special_tokens=False)
    return dict(zip(entries, map(len, encoded), strict=True))


class PieceCounter:
    """Counts tokens by piece; one lives in each Python worker."""

    def __init__(self, model: str, frequent: dict[str, int]):
        self.tokenizer = load_tokenizer(model)
        self.frequent = frequent
        self.cache: dict[str, int] = {}
        self.special = [t["content"] for t in json.loads(model).get("added_tokens", [])]

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def learn(self, pieces: list[str]) -> None:
        if len(self.cache) + len(pieces) > CACHE_SIZE:
            self.cache.clear()
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        self.cache.update(zip(pieces, map(len, encoded), strict=True))
        self.cache.update((p, UNSURE) for p in pieces if may_be_split_otherwise(p))

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return self.whole(text)
        total, rest = 0, []
        frequent, cache = self.frequent.get, self.cache.get
        for piece in PIECES.findall(text):
            n = frequent(piece) or cache(piece)
            if n is None:
                rest.append(piece)
            else:
                total += n
        if rest:
            self.learn(list(set(rest)))
            total += sum(map(self.cache.__getitem__, rest))
        return total if total >= 0 else self.whole(text)


def worker_counter(key: str, shared: Broadcast) -> PieceCounter:
    """This worker's counter for a tokenizer; it outlives the task."""
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(*shared.value)
    return _counters[key]


def with_token_counts(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer_file`` is a byte-level BPE file in JSON form, read where the
    job is started. Strings of added tokens inside a text count as that token.
    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row for each input row; a null text
    counts as empty, and other columns of ``docs`` are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    kind = json.loads(model)
    if (kind.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or kind.get("normalizer") or kind["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError(f"{tokenizer_file} is no plain byte-level BPE tokenizer")
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((model, frequent_lengths(model)))
    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])

    key = hashlib.sha256(model.encode()).hexdigest()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(key, shared)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                n_bytes.append(len(text.encode()))
                n_tokens.append(counter.count(text))
            columns = [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(count, schema)
