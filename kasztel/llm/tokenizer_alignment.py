"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the two are linked; these places also cut a text into groups of tokens that
cover the same bytes.

How often a pair of tokens is linked is counted from an inverted index. For each
pair, and each range of 65,536 documents, it holds a compressed bitmap of the
documents where the pair is linked, merged by OR from the slices of text that a
task reads. Documents that link a pair more than once are also in bitmaps for the
binary digits of the further links ("planes"). So the number of set bits is the
number of documents, and the weighted sum over the planes the number of links.
The same bitmaps carry each pair's count back to its documents. No token
is shuffled, and a pair that every document has costs a few bitmaps.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasztel.llm.tables import sent_if_small, stored
from kasztel.llm.text_arrays import text_slices
from kasztel.llm.token_counts import byte_letters, load_tokenizer
from kasztel.session import shared_dir, ship_package

#: Documents of one bitmap, as a power of two.
RANGE_BITS = 16
RANGE = 1 << RANGE_BITS
#: From so many documents on, a plain bitmap is smaller than a list of positions.
DENSE = RANGE // 16
#: Links of documents with pairs that a task holds before it writes its bitmaps.
HELD = 1 << 21
#: Ranges whose scores a task holds at once.
HELD_RANGES = 64

#: A pair is A's id times two to this power, plus B's id.
PAIR_BITS = 23

ROW_FIELDS = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("documents", pa.int64()), ("bitmap", pa.binary())]

#: Both tokenizers begin a new token at a blank after anything but white space. What lies between two such blanks is a stretch.
STRETCHES = re.compile(r" \s*(?:[^ ]*[^\S ] +)*[^ ]*(?: +\Z)?")
WHOLE = re.compile(r".+", re.S)
#: Characters of stretches that a worker keeps aligned, each stretch with ``OWN_SIZE`` more. When
#: so much is new, stretches go that were not seen since the last time.
KEPT = 3 << 23
OWN_SIZE = 100

_aligners: dict[str, "Aligner"] = {}


class Stretch(NamedTuple):
    """An aligned part of a text; ``pairs`` has one link for each group."""

    n_a: int
    n_b: int
    groups: bytes
    pairs: bytes


class Aligned(NamedTuple):
    """Tokens, groups and links of some texts; ``text`` is the number of each link's text."""

    n_a: list[int]
    n_b: list[int]
    n_groups: np.ndarray
    hashes: list[str]
    text: np.ndarray
    pairs: np.ndarray


class Aligner:
    """Both tokenizers with the bytes of their tokens; one lives in each Python worker.

    Stretches repeat all over a corpus, so each is aligned once and kept for the next text that has it.
    """

    def __init__(self, byte_bpe: str, piece_model: bytes):
        self.first = load_tokenizer(byte_bpe)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.known: dict[str, Stretch | None] = {}
        self.older: dict[str, Stretch | None] = {}
        self.size = 0
        letters = byte_letters()
        entries = self.first.get_vocab(with_added_tokens=True)
        self.first_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.first_bytes[i] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()
        ids = range(self.second.get_piece_size())
        pieces = list(map(self.second.id_to_piece, ids))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces, strict=True)]
        self.first_lengths, self.second_lengths = (np.array([len(t) for t in table]) for table in (self.first_bytes, self.second_bytes))
        # Ids as text with what follows them: a comma inside a group, else the end of their side.
        self.written = [b"%d%c" % (i, end) for table, ends in ((self.first_bytes, b",|"), (self.second_bytes, b",;")) for end in ends for i in range(len(table))]
        # A model with tokens over several words needs whole texts.
        self.stretches = WHOLE if any(re.search("[^▁]▁", p) for p in pieces) else STRETCHES

    def _encoded(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; none where the tokens don't spell the stretch."""
        first = [e.ids for e in self.first.encode_batch_fast(stretches, add_special_tokens=False)]
        # The second adds the blank itself.
        second = self.second.encode([s[1:] for s in stretches], num_threads=1)
        sides = ((self.first_bytes, first), (self.second_bytes, second))
        data = list(map(str.encode, stretches))
        # Nearly always all are spelled, which is quickly seen from all of them together.
        if any(b"".join(map(table.__getitem__, chain.from_iterable(ids))) != b"".join(data) for table, ids in sides):
            for k, stretch in enumerate(data):
                if any(b"".join(map(table.__getitem__, ids[k])) != stretch for table, ids in sides):
                    first[k], second[k] = [], []
        return first, second

    def _align(self, stretches: list[str]) -> Iterator[Stretch | None]:
        """Each stretch aligned; None where the tokens don't spell it."""
        first, second = self._encoded(stretches)
        a_starts, b_starts = _starts(first), _starts(second)
        a, b = _flat(first), _flat(second)
        # Stretches have equal lengths on both sides, so ends can be compared across all of them.
        a_ends, b_ends = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        at = np.searchsorted(b_ends, a_ends)
        a_last = np.flatnonzero(b_ends[at] == a_ends) if len(at) else at
        b_last = at[a_last]
        pairs = (a[a_last] << PAIR_BITS) | b[b_last]
        link_starts = np.searchsorted(a_last, a_starts).tolist()
        a_codes, b_codes = a.copy(), b + 2 * len(self.first_bytes)
        a_codes[a_last] += len(self.first_bytes)
        b_codes[b_last] += len(self.second_bytes)
        # A token stands after all earlier ones of its own side and the finished groups of the other.
        a_group, b_group = _groups(a_last), _groups(b_last)
        a_size, b_size = np.concatenate([[0], a_last + 1]), np.concatenate([[0], b_last + 1])
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + b_size[a_group]] = a_codes
        codes[np.arange(len(b)) + a_size[b_group + 1]] = b_codes
        written = list(map(self.written.__getitem__, codes.tolist()))
        ends = (a_starts + b_starts).tolist()
        for k, (n_a, n_b) in enumerate(zip(map(len, first), map(len, second), strict=True)):
            yield Stretch(n_a, n_b, b"".join(written[ends[k] : ends[k + 1]]), pairs[link_starts[k] : link_starts[k + 1]].tobytes()) if n_a else None

    def _learn(self, stretches: set[str]) -> None:
        missing = stretches.difference(self.known)
        if self.size > KEPT:
            self.older, self.known, self.size = self.known, {}, 0
            missing = stretches
        self.known.update((s, self.older[s]) for s in missing if s in self.older)
        if new := [s for s in missing if s not in self.older]:
            self.known.update(zip(new, self._align(new), strict=True))
        self.size += sum(map(len, missing)) + OWN_SIZE * len(missing)

    def align(self, texts: list[str]) -> Aligned:
        """Align whole texts, each after a blank. A text that the tokens don't spell has none."""
        parts = [self.stretches.findall(f" {t}") if t else [] for t in texts]
        self._learn(set().union(*parts))
        n_a, n_b, hashes, links = [], [], [], []
        for part in parts:
            found = list(map(self.known.__getitem__, part))
            if not found or None in found:
                found = []
            a, b, groups, pairs = zip(*found, strict=True) if found else ((), (), (), ())
            n_a.append(sum(a))
            n_b.append(sum(b))
            hashes.append(hashlib.sha256(b"".join(groups)[:-1]).hexdigest() if found else "")
            links.append(b"".join(pairs))
        n_groups = np.array([len(x) // 8 for x in links], np.int64)
        return Aligned(n_a, n_b, n_groups, hashes, np.repeat(np.arange(len(texts)), n_groups), np.frombuffer(b"".join(links), np.int64))


def _starts(lists: list) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _groups(last: np.ndarray) -> np.ndarray:
    """The group of each token, from the last token of each group."""
    return np.repeat(np.arange(len(last)), np.diff(last, prepend=-1))


def _planes(keys: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Plane 0 has every key; the others have the binary digits of ``times - 1``."""
    yield 0, keys
    more = times - 1
    for plane in range(1, int(more.max(initial=0)).bit_length() + 1):
        if len(found := keys[(more >> (plane - 1)) & 1 > 0]):
            yield plane, found


def _bitmaps(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """``pair, documents, bitmap`` from sorted keys of a pair and a place in its range."""
    pairs, places = keys >> RANGE_BITS, (keys & (RANGE - 1)).astype(np.uint16)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    ends = np.append(starts[1:], len(pairs))
    sizes, found = ends - starts, pairs[starts]
    offsets = pa.py_buffer(2 * np.append(starts, len(pairs)))
    listed = pa.Array.from_buffers(pa.large_binary(), len(found), [None, offsets, pa.py_buffer(places)])
    sparse, dense = np.flatnonzero(sizes < DENSE), np.flatnonzero(sizes >= DENSE)
    if len(sparse):
        yield found[sparse], sizes[sparse], listed.take(pa.array(sparse)).cast(pa.binary())
    for i in dense:
        bits = np.zeros(RANGE, np.uint8)
        bits[places[starts[i] : ends[i]]] = 1
        yield found[i : i + 1], sizes[i : i + 1], pa.array([np.packbits(bits).tobytes()], pa.binary())


def _places(bitmap: bytes) -> np.ndarray:
    if len(bitmap) == RANGE // 8:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
    return np.frombuffer(bitmap, np.uint16)


def _worker_aligner(key: str, shared: Broadcast) -> Aligner:
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*shared.value)
    return _aligners[key]


class _Held:
    """Links of a task's documents, by pair, until they are written as bitmaps."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.range, self.parts, self.n = schema, None, [], 0

    def add(self, rows: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take links of documents with ascending row numbers."""
        ranges = rows >> RANGE_BITS
        for which in np.unique(ranges):
            if which != self.range or self.n > HELD:
                yield from self.written()
                self.range = which
            inside = ranges == which
            part = np.unique((pairs[inside] << RANGE_BITS) | (rows[inside] & (RANGE - 1)), return_counts=True)
            self.parts.append(part)
            self.n += len(part[0])

    def written(self) -> Iterator[pa.RecordBatch]:
        if self.n:
            keys, times = (np.concatenate(x) for x in zip(*self.parts, strict=True))
            order = np.argsort(keys, kind="stable")
            for plane, chosen in _planes(keys[order], times[order]):
                for pair, documents, bitmap in _bitmaps(chosen):
                    known = {"row": np.full(len(pair), self.range << RANGE_BITS), "pair": pair, "plane": np.full(len(pair), plane, np.int32), "documents": documents, "bitmap": bitmap}
                    yield _batch(self.schema, len(pair), known)
        self.parts, self.n = [], 0


def _batch(schema: pa.Schema, n: int, known: dict) -> pa.RecordBatch:
    """A batch with the given columns; the others are null."""
    return pa.RecordBatch.from_arrays([pa.array(known[f.name], f.type) if f.name in known else pa.nulls(n, f.type) for f in schema], schema=schema)


def _aligned(docs: DataFrame, byte_bpe_file: str, piece_model_file: str, id_col: str, text_col: str) -> DataFrame:
    """One row for each document, and one for each bitmap (where ``pair`` is set).

    Both come from the same pass, as encoding the texts is most of the work.
    """
    with open(byte_bpe_file, encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(piece_model_file, "rb") as file:
        piece_model = file.read()
    if (json.loads(byte_bpe).get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{byte_bpe_file} is no byte-level BPE tokenizer")
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    shared = spark.sparkContext.broadcast((byte_bpe, piece_model))
    key = hashlib.sha256(byte_bpe.encode() + piece_model).hexdigest()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = _worker_aligner(key, shared), None
        for batch in batches:
            schema = pa.schema([("row", pa.int64()), ("id", batch.schema.field(1).type), *ROW_FIELDS])
            held = held or _Held(schema)
            for part in text_slices(batch.column(2)):
                cut = batch.slice(part.first, part.last - part.first)
                found = aligner.align([t or "" for t in cut.column(2).to_pylist()])
                rows = cut.column(0).to_numpy()
                known = {"row": rows, "id": cut.column(1), "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "groups_sha256": found.hashes}
                yield _batch(schema, len(cut), known)
                yield from held.add(rows[found.text], found.pairs)
        if held:
            yield from held.written()

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = f"row long, id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, pair long, plane int, documents long, bitmap binary"
    return stored(numbered.mapInArrow(align, result), "aligned")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, documents, links``: set bits, and set bits weighed by their plane."""
    first = F.col("plane") == 0
    weight = F.when(first, F.lit(1)).otherwise(F.pow(F.lit(2), F.col("plane") - 1)).cast("long")
    counts = aligned.where("pair is not null").select("pair", F.when(first, F.col("documents")).alias("documents"), (F.col("documents") * weight).alias("links"))
    return counts.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))


def aligned_pairs(docs: DataFrame, byte_bpe_file: str, piece_model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every pair of linked tokens: ``a, b``, and the numbers of documents and links
    that have it. A text that is null or empty has none."""
    counts = _pair_counts(_aligned(docs, byte_bpe_file, piece_model_file, id_col, text_col))
    a, b = F.shiftright("pair", PAIR_BITS), F.col("pair").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))
    return counts.select(a.cast("int").alias("a"), b.cast("int").alias("b"), "documents", "links")


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each document's scores from bitmaps ``row, plane, bitmap, links, is_best``."""
    sums: dict[int, np.ndarray] = {}

    def written() -> Iterator[pa.RecordBatch]:
        for first, both in sums.items():
            places = np.flatnonzero(both[0])
            yield pa.RecordBatch.from_arrays([pa.array(first + places), pa.array(both[0, places]), pa.array(both[1, places])], names=["row", "count_sum", "n_best"])
        sums.clear()

    for batch in batches:
        rows, planes, bitmaps, links, best = (batch.column(i).to_pylist() for i in range(5))
        for row, plane, bitmap, count, is_best in zip(rows, planes, bitmaps, links, best, strict=True):
            if row not in sums:
                if len(sums) >= HELD_RANGES:
                    yield from written()
                sums[row] = np.zeros((2, RANGE), np.int64)
            weight, places = 1 << max(plane - 1, 0), _places(bitmap)
            sums[row][0, places] += weight * count
            if is_best:
                sums[row][1, places] += weight
    yield from written()


def with_alignment(docs: DataFrame, byte_bpe_file: str, piece_model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    ``byte_bpe_file`` (A) is a byte-level BPE file in JSON form and encodes the text
    after a blank; ``piece_model_file`` (B) is a SentencePiece model that adds the
    blank itself. Both are read where the job is started. Special strings in a text
    are ordinary text.

    Returns for each input row the id, the numbers of tokens ``n_a`` and ``n_b``,
    of groups ``n_groups`` and of links ``n_links``; ``n_best``, the links that are
    the commonest of the corpus for their B token (ties included); ``count_sum``, the
    corpus-wide counts of its links together; and ``groups_sha256`` over the ids
    by group. A text that is null or empty, or that the tokens don't spell byte for
    byte, has zeros and ''. Repeated ids are rows of their own; other columns
    of ``docs`` are not read.
    """
    aligned = _aligned(docs, byte_bpe_file, piece_model_file, id_col, text_col)
    counts = stored(_pair_counts(aligned), "pair-counts")
    b = F.col("pair").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))
    # One row for each entry of B's vocabulary at most.
    highest = F.broadcast(counts.groupBy(b.alias("_b")).agg(F.max("links").alias("_most")))
    judged = stored(counts.join(highest, b == F.col("_b")).select("pair", "links", (F.col("links") == F.col("_most")).alias("is_best")), "judged-pairs")
    postings = aligned.where("pair is not null").select("row", "plane", "bitmap", "pair").join(sent_if_small(judged), "pair")
    scores = postings.select("row", "plane", "bitmap", "links", "is_best").mapInArrow(_scored, "row long, count_sum long, n_best long")
    scores = scores.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    found = aligned.where("pair is null").join(scores, "row", "left")
    none = F.lit(0).cast("long")
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
