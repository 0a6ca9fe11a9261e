"""Pack documents into training sequences of a fixed length.

Best fit: pieces go, longest first, into the open bin with the least room that
still holds them. Each bin carries two bitmaps, of the sources and of the groups
of copies it has, so that no bin gets two copies of a text, nor more pieces of
one source than allowed. Bins are ordered by their room; from the tightest that
fits, the search goes on to the next larger one until the bitmaps agree.

Unless the caller sets the limit for each source, it gives way where a source has
so many pieces that it would leave bins half empty. Such a shard is packed again:
the limit then holds only until as many bins are open as all words need, and later
pieces go to the tightest bin without a copy of them.

Documents are dealt by a hash into shards of about equal size, each packed by
one task. Bins never cross shards, which costs one partly filled row of bins a
shard and keeps every task small however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from math import inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasztel.llm.mixing import WORD
from kasztel.session import ship_package

#: Documents of a shard, about.
SHARD_DOCUMENTS = 5000
#: Pieces that a source should have in a bin at most, if the caller sets no limit,
PER_SOURCE = 8
#: and the bins that this may cost, as a share of those that all words need.
SPARE_BINS = 0.03


class Bins:
    """Open bins of one shard, ordered by room."""

    def __init__(self, capacity: int, per_source: int, strict_bins: float = inf):
        self.capacity, self.per_source, self.strict_bins = capacity, per_source, strict_bins
        self.order: list[tuple[int, int]] = []
        self.filled: list[int] = []
        self.copies: list[int] = []
        #: One bitmap for each piece that a source may have in the bin.
        self.sources: list[list[int]] = []

    def tightest(self, size: int, source_bit: int, copy_bit: int) -> int | None:
        """Place in the order of the first bin with enough room and no conflict."""
        for at in range(bisect_left(self.order, (size, -1)), len(self.order)):
            number = self.order[at][1]
            if not self.copies[number] & copy_bit and not self.sources[number][-1] & source_bit:
                return at
        return None

    def place(self, size: int, source_bit: int, copy_bit: int) -> tuple[int, int]:
        """Put a piece into its bin: the bin's number and the piece's start in it."""
        at = self.tightest(size, source_bit, copy_bit)
        if at is None and len(self.filled) >= self.strict_bins:
            at = self.tightest(size, 0, copy_bit)
        if at is not None:
            room, number = self.order.pop(at)
        else:
            room, number = self.capacity, len(self.filled)
            self.filled.append(0)
            self.copies.append(0)
            self.sources.append([0] * self.per_source)
        start = self.filled[number]
        self.filled[number] += size
        self.copies[number] |= copy_bit
        for k, seen in enumerate(self.sources[number]):
            if not seen & source_bit:
                self.sources[number][k] |= source_bit
                break
        if room > size:
            insort(self.order, (room - size, number))
        return number, start


def pack_shard(documents: pd.DataFrame, capacity: int, per_source: int | None) -> pd.DataFrame:
    """Place all pieces of a shard's documents (id, size, source, copy_group)."""
    documents = documents.sort_values(["id", "size", "copy_group"], kind="stable", ignore_index=True)
    source = pd.factorize(documents["source"], use_na_sentinel=False)[0]
    # Only groups with several pieces here can meet; the others need no bit.
    pieces = -(-documents["size"] // capacity)
    together = pieces.groupby(documents["copy_group"]).transform("sum") > 1
    copy = pd.factorize(documents["copy_group"].where(together))[0]
    todo = []
    for i, size in enumerate(documents["size"]):
        for piece, first in enumerate(range(0, size, capacity)):
            todo.append((-min(capacity, size - first), i, piece, first))
    todo.sort()
    needed = -(-int(documents["size"].sum()) // capacity)
    for strict_bins in (inf, needed):
        bins, rows = Bins(capacity, per_source or PER_SOURCE, strict_bins), []
        for less, i, piece, first in todo:
            number, start = bins.place(-less, 1 << int(source[i]), 1 << int(copy[i]) if copy[i] >= 0 else 0)
            rows.append((i, piece, first, -less, number, start))
        if per_source or len(bins.filled) <= needed * (1 + SPARE_BINS) + 1:
            break
    placed = pd.DataFrame(rows, columns=["row", "piece", "first_word", "n_words", "bin", "start"])
    placed.insert(0, "id", documents["id"].to_numpy()[placed.pop("row").to_numpy(int)])
    return placed


def packed(docs: DataFrame, clusters: DataFrame | None = None, *, cluster_col: str = "component_id", capacity: int = 2048, per_source: int | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Assign every document to sequences of ``capacity`` words.

    A longer document is cut into full pieces and a rest. No sequence holds two
    pieces with the same text, nor two of one document, nor more than
    ``per_source`` of one source (null is a source). Without ``per_source``, eight of
    a source are the limit where it leaves no more than about 3% of the room empty.
    ``clusters`` names the group of near copies of each id in ``cluster_col``; no
    sequence holds two pieces of a group. It is a table of its own so that no text is
    moved to join it. Returns a row for each piece: the id, ``piece``, ``first_word``
    and ``n_words`` in the document, ``sequence_id`` and ``start`` in the sequence. A
    text that is null or without a word takes no room: it has one row with 0 words and
    no sequence.
    """
    ship_package(docs.sparkSession)
    size = F.when(F.col(text_col).isNull(), 0).otherwise(F.regexp_count(F.col(text_col), F.lit(WORD))).cast("long")
    sizes = docs.select(F.col(id_col).alias("id"), size.alias("size"), F.col(source_col).cast("string").alias("source"), F.xxhash64(text_col).alias("copy_group"))
    if clusters is not None:
        by_id = clusters.groupBy(F.col(id_col).alias("id")).agg(F.xxhash64(F.min(cluster_col)).alias("cluster"))
        sizes = sizes.join(by_id, "id", "left").select("id", "size", "source", F.coalesce("cluster", "copy_group").alias("copy_group"))
    shards = max(1, docs.count() // SHARD_DOCUMENTS)
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(key: tuple, documents: pd.DataFrame) -> pd.DataFrame:
        filled = documents[documents["size"] > 0]
        placed = pack_shard(filled, capacity, per_source)
        placed["sequence_id"] = (placed.pop("bin") * shards + key[0]).astype("Int64")
        empty = documents.loc[documents["size"] == 0, ["id"]].assign(piece=0, first_word=0, n_words=0, start=None, sequence_id=None)
        return pd.concat([placed, empty.astype({"sequence_id": "Int64", "start": "Int64"})]) if len(empty) else placed

    by_shard = sizes.withColumn("shard", F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shards))).groupBy("shard")
    placed = by_shard.applyInPandas(pack, f"id {id_type}, piece int, first_word long, n_words long, sequence_id long, start long")
    return placed.withColumnRenamed("id", id_col)
