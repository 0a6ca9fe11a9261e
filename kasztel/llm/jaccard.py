"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents meet by the shingles with the smallest hashes, some tens of each
document, chosen alike for documents of similar size. Two documents over the
threshold share most of what they show, so it is enough to meet in one of the
rarer ones.

First each document is compared with one other that it meets most often, and by
then most groups of near copies are whole: a group of thousands costs one comparison for
each document. Only documents that also meet others outside their group go on. These form
families, of all that meet directly or through others.

Families are compared in tiles. A large one is cut into bands of sizes, of which
only neighbours can hold similar documents, and the bands into slices, so a tile
stays small. If the family's largest group fills more than a slice, it is compared with the others only.
In a tile each document has a hashed bitmap of its shingles; the
bits in which two bitmaps differ bound their overlap from above. Pairs that pass
are decided exactly by intersecting their sorted arrays of shingles, unless
links already connect them.

A true pair is missed only if it shares so few of the shingles it shows as happens once in
ten million million such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasztel.llm.tables import sent_if_small, stored
from kasztel.llm.text_arrays import LOWER, RangeHash, TextSlice, mixed, run_hashes, text_slices, words
from kasztel.operators.components import component_stars
from kasztel.session import shared_dir, ship_package

#: Shingles shown by the smallest documents of a tile; larger ones show up to twice as many.
SHOWN = 40
#: Chance that a pair at the threshold is missed.
MISSED = 1e-13
#: One in so many keys is used to find the first document to compare each with.
HUB_KEYS = 8
#: Documents and shingles of a slice, about.
SLICE_SETS = 2048
SLICE_SHINGLES = 1 << 20


def shingle_sets(part: TextSlice, n: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z."""
    found = words(part)
    hashes = RangeHash(LOWER[part.data])(found.starts, found.ends)
    runs = run_hashes(hashes, n)
    sets = []
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        if b - a >= n:
            sets.append(np.unique(runs[a : b - n + 1]))
        elif b > a:  # a shorter text is one shingle
            sets.append(mixed(run_hashes(hashes[a:b], int(b - a)) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _shown(shingles: np.ndarray, tile: int) -> np.ndarray:
    """What a document shows in a tile for sizes from 2**tile on."""
    share = SHOWN / (1 << tile)
    small = shingles if share >= 1 else shingles[: np.searchsorted(shingles, np.uint64(share * 2**64))]
    return mixed(small + np.uint64(tile + 1))


def _sketches(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int) -> DataFrame:
    """``id``, ``set_id`` (equal for equal sets), ``size`` and what each shows in its tiles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                set_ids, sizes, tiles = [], [], []
                for shingles in shingle_sets(part, n):
                    size = len(shingles)
                    sizes.append(size)
                    set_ids.append(int(mixed(np.array([np.sum(mixed(shingles)) + np.uint64(size)])).view(np.int64)[0]) if size else None)
                    own = size.bit_length() - 1
                    mine = [own] if size else []
                    if size and 100 * size >= percent << (own + 1):
                        mine.append(own + 1)
                    shown = [_shown(shingles, t) for t in mine]
                    tiles.append([{"tile": t, "keys": s.view(np.int64).tolist()} for t, s in zip(mine, shown, strict=True)])
                columns = [batch.column(0).slice(part.first, part.last - part.first), pa.array(set_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(tiles, tile_type)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "set_id", "size", "tiles"])

    tile_type = pa.list_(pa.struct([("tile", pa.int32()), ("keys", pa.list_(pa.int64()))]))
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sketch, f"id {id_type}, set_id long, size long, tiles array<struct<tile: int, keys: array<long>>>")


@cache
def _least_shared(percent: int) -> list[int]:
    """How many shown shingles a pair over the threshold shares at least, by how many
    a document shows; rarer cases have a chance below ``MISSED``."""
    p, out = percent / 100, [0]
    for shown in range(1, 4 * SHOWN):
        chance, least = 0.0, 0
        while (chance := chance + comb(shown, least) * p**least * (1 - p) ** (shown - least)) < MISSED:
            least += 1
        out.append(max(1, least))
    return out


def _candidates(distinct: DataFrame, percent: int) -> DataFrame:
    """``set_id, key`` for sets that show enough shared shingles: the rarer of these.

    A pair shares at least m shown shingles; so its rarest common one is not
    among the m - 1 most frequent ones of either, which need not be looked at.
    """
    shows = distinct.select("set_id", F.explode("tiles").alias("t")).select("set_id", "t.tile", F.size("t.keys").alias("shown"), F.explode("t.keys").alias("key"))
    frequent = shows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    common = shows.join(frequent, "key")
    by_set = common.groupBy("set_id", "tile", "shown").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    # Small documents show all they have, so their share is exact.
    whole = F.pow(F.lit(2), F.col("tile")) <= SHOWN
    sampled = F.array(*map(F.lit, _least_shared(percent)))[F.least("shown", F.lit(4 * SHOWN - 1))]
    least = F.when(whole, F.ceil(F.col("shown") * percent / 100)).otherwise(sampled).cast("int")
    enough = by_set.withColumn("least", least).where(F.size("keys") >= F.col("least"))
    rare = F.transform(F.slice("keys", 1, F.size("keys") - F.col("least") + 1), lambda k: k["key"])
    return enough.select("set_id", F.explode(rare).alias("key"))


def _hub_tiles(candidates: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``family, tile, part, set_id, group`` to compare each set with one hub.

    Each key has a hub, the same for most keys of a group of near copies. A set is
    compared with the hub that it shares most keys with; many sets of
    one hub are cut into slices, each with a copy of the hub."""
    hubs = candidates.groupBy("key").agg(F.min_by("set_id", F.xxhash64("set_id")).alias("hub"))
    shared = candidates.join(hubs, "key").where("set_id != hub").groupBy("set_id", "hub").agg(F.count("*").alias("n"))
    best = shared.groupBy("set_id").agg(F.max(F.struct("n", "hub")).alias("b")).select("set_id", "b.hub")
    best = best.join(sizes, "set_id").join(sizes.toDF("hub", "hub_size"), "hub")
    best = stored(best.where(100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size")), "hubs")
    slices = F.ceil(F.count("*") * F.greatest(F.lit(1 / SLICE_SETS), F.max("hub_size") / SLICE_SHINGLES)).cast("int")
    sliced = stored(best.groupBy("hub").agg(slices.alias("slices")), "sliced")
    part = lambda name: F.lit(name).alias("part")
    tile = F.pmod(F.xxhash64("set_id"), F.col("slices")).cast("string").alias("tile")
    followers = best.join(sent_if_small(sliced), "hub").select(F.col("hub").alias("family"), tile, part("set"), "set_id", F.col("set_id").alias("group"))
    copies = sliced.select(F.col("hub").alias("family"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1).cast("array<string>")).alias("tile"), part("hub"), F.col("hub").alias("set_id"), F.col("hub").alias("group"))
    return followers.unionByName(copies)


def _followed(links: DataFrame) -> DataFrame:
    """``set_id, group``: the hub of a linked set, or that hub's own hub, and so on.

    A hub has the smaller hash, so no set follows itself. Sets of one group are
    connected; a chain longer than four links may be left as several groups."""
    is_first = F.xxhash64("a") < F.xxhash64("b")
    follows = stored(links.select(F.when(is_first, F.col("b")).otherwise(F.col("a")).alias("set_id"), F.when(is_first, F.col("a")).otherwise(F.col("b")).alias("group")), "hub-links")
    for _ in range(2):
        further = sent_if_small(follows.toDF("_hub", "_further"))
        follows = stored(follows.join(further, F.col("group") == F.col("_hub"), "left").select("set_id", F.coalesce("_further", "group").alias("group")), "groups")
    return follows


def _between_groups(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidates whose key is in more than one group, with their ``group``."""
    grouped = candidates.join(sent_if_small(groups), "set_id", "left").select("set_id", "key", F.coalesce("group", "set_id").alias("group"))
    keys = grouped.groupBy("key").agg(F.min("group").alias("_first"), F.max("group").alias("_last")).where("_first < _last")
    return grouped.join(sent_if_small(stored(keys.select("key"), "open-keys")), "key", "left_semi")


def _families(candidates: DataFrame, sizes: DataFrame) -> DataFrame:
    """``set_id, size, group, family`` for sets that meet another one."""
    hubs = candidates.groupBy("key").agg(F.min("set_id").alias("hub"))
    stars = component_stars(candidates.join(hubs, "key").where("set_id != hub"), "set_id", "hub")
    sets = candidates.select("set_id", "group").distinct().join(sizes, "set_id")
    return sets.join(stars, F.col("set_id") == F.col("node"), "left").select("set_id", "size", "group", F.coalesce("component", "set_id").alias("family"))


def _in_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Place ``set_id, family, size, group`` in every tile where it has to be compared."""
    # Sizes of a pair over the threshold lie in one band or in neighbouring ones.
    banded = members.withColumn("band", F.floor(F.log(F.col("size")) / F.log(F.lit(100 / percent)) + 1e-9).cast("int"))
    largest = banded.groupBy("family", "group").agg(F.count("*").alias("n")).where(F.col("n") > SLICE_SETS)
    largest = largest.groupBy("family").agg(F.max_by("group", F.struct("n", "group")).alias("core"))
    banded = banded.join(sent_if_small(stored(largest, "cores")), "family", "left").withColumn("kind", F.when(F.col("group") == F.col("core"), "core").otherwise("rest")).drop("core")
    slices = F.ceil(F.greatest(F.count("*") / SLICE_SETS, F.sum("size") / SLICE_SHINGLES)).cast("int")
    unit = F.concat_ws(":", "kind", "band")
    counts = banded.groupBy("family", unit.alias("unit")).agg(slices.alias("slices"), F.count("*").alias("n"), F.sum("size").alias("shingles"))
    by_family = counts.groupBy("family").agg(F.map_from_entries(F.collect_list(F.struct("unit", "slices"))).alias("slices"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
    small = (F.col("n") <= SLICE_SETS) & (F.col("shingles") <= SLICE_SHINGLES)
    known = banded.join(sent_if_small(stored(by_family.select("family", "slices", small.alias("small")), "bands")), "family")
    part = F.concat_ws(":", "kind", "band", F.pmod(F.xxhash64("set_id"), F.col("slices")[unit]))

    def with_others(kind: str, step: int) -> Column:
        """Tiles of this slice and each slice of another kind or band."""
        other = F.concat_ws(":", F.lit(kind), F.col("band") + step)
        n = F.coalesce(F.try_element_at("slices", other), F.lit(0))
        if kind == "core":  # the largest group is connected already
            n = F.when(F.col("kind") == "core", 0).otherwise(n)
        name = lambda k: F.concat_ws("|", F.least("part", F.concat_ws(":", other, k)), F.greatest("part", F.concat_ws(":", other, k)))
        return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), name)).otherwise(F.array().cast("array<string>"))

    tiles = F.concat(*(with_others(kind, step) for kind in ("core", "rest") for step in (-1, 0, 1)))
    tiles = F.when(F.col("small"), F.array(F.lit("all"))).otherwise(tiles)
    placed = known.withColumn("part", F.when(F.col("small"), "all").otherwise(part))
    return placed.select("set_id", "family", "part", "group", F.explode(tiles).alias("tile"))


def tile_links(ids: np.ndarray, sets: list[np.ndarray], parts: np.ndarray, percent: int = 75, groups: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile that belong together.

    Sets of one of the ``groups`` are connected already. With two parts only pairs between them are compared, as each part has a tile
    of its own.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, parts, sets = ids[order], sizes[order], parts[order], [sets[i] for i in order]
    width = max(256, 1 << int(4 * sizes[-1] - 1).bit_length())
    bitmaps = np.stack([np.packbits((np.bincount((s % np.uint64(width)).astype(np.int64), minlength=width) & 1).astype(np.uint8)) for s in sets]).view(np.uint64)
    across = len(set(parts)) > 1
    group, links = np.arange(len(ids)) if groups is None else groups[order].copy(), []
    for i in range(len(ids) - 1):
        last = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        others = np.arange(i + 1, last)
        others = others[(group[others] != group[i]) & ((parts[others] != parts[i]) | (not across))]
        if not len(others):
            continue
        total = sizes[others] + sizes[i]
        most = (total - np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)) // 2
        others = others[100 * most >= percent * (total - most)]
        while len(others):
            j = others[0]
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
            others = others[1:][group[others[1:]] != group[i]]
    return links


def _links(tiled: DataFrame, percent: int) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile["shingles"]]
        links = tile_links(tile["set_id"].to_numpy(), sets, tile["part"].to_numpy(), percent, tile["group"].to_numpy())
        return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in range(2)], names=["a", "b"])

    # Most tiles hold two or three sets, for which making pandas frames costs far more than the comparison.
    return tiled.groupBy("family", "tile").applyInArrow(compare, "a long, b long")


def with_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity from ``percent`` on.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id that can
    be reached by links, for each input row. A text with fewer than ``n`` words
    is one shingle; texts that are null or without a word are linked with nothing.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    sketches = stored(_sketches(docs, id_col, text_col, n, percent), "sketches")
    filled = sketches.where("set_id is not null")
    first = filled.groupBy("set_id").agg(F.min("id").alias("first_id"))
    # Copies of a text show the same; the first one stands for all.
    distinct = stored(filled.join(first.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["set_id"]), "sets")
    candidates = stored(_candidates(distinct, percent), "candidates")
    meeting = candidates.select("set_id").distinct().join(distinct.select("set_id", "id"), "set_id")
    wanted = sent_if_small(stored(meeting.select(F.col("id").alias("_id"), "set_id"), "wanted"))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                arrays = pa.array([s.tobytes() for s in shingle_sets(part, n)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.last - part.first), arrays], names=["set_id", "shingles"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(wanted, "_id").select("set_id", "_text")
    shingles = stored(texts.mapInArrow(full, "set_id long, shingles binary").dropDuplicates(["set_id"]), "shingles")
    sizes = distinct.select("set_id", "size")
    # A few of the keys are enough to find hubs; what these leave open is found by all keys.
    some = candidates.where(F.pmod("key", F.lit(HUB_KEYS)) == 0)
    links = stored(_links(_hub_tiles(some, sizes, percent).join(shingles, "set_id"), percent), "links")
    left = stored(_between_groups(candidates, _followed(links)), "left")
    members = stored(_families(left, sizes), "members")
    links = links.unionByName(stored(_links(_in_tiles(members, percent).join(shingles, "set_id"), percent), "links"))
    stars = component_stars(links, "a", "b")
    stars = stars.withColumnRenamed("node", "set_id")
    sets = distinct.select("set_id", F.col("id").alias("first_id")).join(stars, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    sets = sets.join(lowest, "component").select("set_id", "component_id")
    found = sketches.select("id", "set_id", "size").join(sets, "set_id", "left")
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
