"""Mix sources to target weights by entropy balancing.

Every document gets a rate at which the mix repeats it. Of all rates that bring
each source to its target number of words, the ones closest to "take everything
once" are exponentially tilted in the document's length: the odds of a rate r
within its bound c are those of rate 1 times exp(tilt * length). The tilts solve
a convex dual problem, one unknown for each source, found by Newton steps over
the histogram of lengths. Rates are then rounded to whole copies so that each
source's sum stays at its target. Everything is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasztel.llm.tables import sent_if_small, stored
from kasztel.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are rounded up or down in so many groups.
GROUPS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), bound: float = 3.0) -> DataFrame:
    """Share out all words among the sources: one row for each source.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, take the ``weights`` in turn. A target ends at ``bound`` times its
    source's size; what is left over goes to the others by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size").cast("double") * F.col("size")).alias("squares"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = by_source.withColumn("source_id", F.row_number().over(order)).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    # Sources reach their bound in the order of bound by weight. If those before
    # a source are full, the level (words for each unit of weight) is what
    # remains by the remaining weight; it holds from the first source not full.
    cap = F.col("source_size") * bound
    full_at = F.when(F.col("source_size") > 0, cap / F.col("weight")).otherwise(0.0)
    filling = Window.orderBy("full_at", "source_id")
    total = F.sum("source_size").over(Window.partitionBy())
    before = F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (total - before) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("full_at", full_at).withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_id", "level"))).over(Window.partitionBy())["level"]
    return levels.withColumn("reached", reached).select("source", "source_id", "source_size", "squares", F.least(cap, F.col("weight") * F.coalesce("reached", F.lit(0.0))).alias("target"))


def _rate(tilt: Column, length: Column, bound: float) -> Column:
    """Rate between 0 and ``bound``; 1 where nothing is tilted."""
    return bound / (1 + (bound - 1) * F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), -tilt * length))))


def solve_tilts(sizes: DataFrame, targets: DataFrame, bound: float, steps: int = 40, tolerance: float = 1e-7) -> DataFrame:
    """Newton's method on the dual, for all sources at once.

    ``sizes`` has ``source_id`` and ``size``. Lengths are measured in their
    source's mean length as seen by a word, so tilts are about 1. A step that
    leaves the interval known to hold the solution is replaced by its middle.
    """
    unit = F.col("squares") / F.greatest(F.col("source_size"), F.lit(1))
    lengths = sizes.where("size > 0").groupBy("source_id", "size").count().join(targets.select("source_id", unit.alias("unit")), "source_id").select("source_id", "size", "count", (F.col("size") / F.col("unit")).alias("length"))
    lengths = stored(lengths, "lengths")
    # At its bound a source takes every document that often; no tilt says so.
    state = targets.where(f"source_size > 0 and target < source_size * {bound} * (1 - 1e-9)").select("source_id", "target", F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"), F.lit(1.0).alias("off"))
    words = F.col("count") * F.col("size")
    for step in range(1, steps + 1):
        rate = _rate(F.col("tilt"), F.col("length"), bound)
        sums = lengths.join(state, "source_id").groupBy("source_id", "target", "tilt", "low", "high").agg(F.sum(words * rate).alias("taken"), F.sum(words * F.col("length") * rate * (bound - rate) / bound).alias("slope"))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - (F.col("taken") - F.col("target")) / F.greatest(F.col("slope"), F.lit(1e-12))
        off = F.abs(F.col("taken") - F.col("target")) / F.greatest(F.col("target"), F.lit(1.0))
        moved = sums.select("source_id", "target", "tilt", low.alias("low"), high.alias("high"), newton.alias("newton"), off.alias("off"))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        tilt = F.when(F.col("off") <= tolerance, F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = moved.select("source_id", "target", tilt.alias("tilt"), "low", "high", "off")
        if step % 4 == 0:
            state = state.checkpoint()
            if not state.where(F.col("off") > tolerance).take(1):
                break
    return state.join(targets.select("source_id", unit.alias("unit")), "source_id").select("source_id", (F.round("tilt", 9) / F.col("unit")).alias("tilt"))


def _round_to_copies(rated: DataFrame, targets: DataFrame, id_col: str, bound: int) -> DataFrame:
    """Whole copies from rates, with each source's words at its target.

    A hash of the id rounds each rate up or down with the right chance. What a
    source is then off by is made good in the documents whose rates were closest
    to the other side: in groups, from the closest on, each group that still fits.
    """
    chance = F.pmod(F.xxhash64(id_col, F.lit("round")), F.lit(1 << 30)) / float(1 << 30)
    shifted = F.col("rate") + chance
    first = rated.withColumn("copies", F.least(F.floor(shifted), F.lit(bound))).withColumn("above", shifted - F.floor(shifted))
    taken = first.groupBy("source_id").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    off = stored(taken.join(targets.select("source_id", "target"), "source_id").select("source_id", (F.col("target") - F.col("taken")).alias("missing")), "missing")
    up = F.col("missing") > 0
    distance = F.when(up, 1 - F.col("above")).otherwise(F.col("above"))
    movable = (F.col("size") > 0) & F.when(up, F.col("copies") < bound).otherwise(F.col("copies") > 0)
    grouped = first.join(sent_if_small(off), "source_id").withColumn("group", F.when(movable, F.least(F.floor(distance * GROUPS), F.lit(GROUPS - 1)).cast("int")))
    sums = grouped.where("group is not null").groupBy("source_id", "group").agg(F.sum("size").alias("size"), F.first("missing").alias("missing"))
    groups = sums.groupBy("source_id").agg(F.sort_array(F.collect_list(F.struct("group", "size"))).alias("groups"), F.abs(F.first("missing")).alias("missing"))
    start = F.struct(F.col("missing").alias("left"), F.array().cast("array<int>").alias("moved"))
    fits = lambda state, group: F.when(group["size"] <= state["left"], F.struct((state["left"] - group["size"]).alias("left"), F.concat(state["moved"], F.array(group["group"])).alias("moved"))).otherwise(state)
    moved = stored(groups.select("source_id", F.explode(F.aggregate("groups", start, fits)["moved"]).alias("group"), F.lit(True).alias("moves")), "moved")
    step = F.when(F.col("moves"), F.when(up, 1).otherwise(-1)).otherwise(0)
    return grouped.join(sent_if_small(moved), ["source_id", "group"], "left").withColumn("copies", (F.col("copies") + step).cast("int"))


def with_copies(docs: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), bound: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, 0 to ``bound`` times.

    A document's size is its number of words; null and empty texts have none and
    are taken 0 times. Returns id, ``source``, ``size``, ``source_size``,
    ``target`` (words that the mix shall take of the source), ``copies`` and
    ``taken`` (size times copies), one row for each input row. Equal runs agree,
    as rounding depends on ids only. A source comes as near to its target as its
    shortest documents allow.
    """
    shared_dir(docs.sparkSession)
    size = F.when(F.col(text_col).isNull(), 0).otherwise(F.regexp_count(F.col(text_col), F.lit(WORD))).cast("long")
    plain = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    targets = stored(source_targets(plain, weights, float(bound)), "targets")
    by_source = sent_if_small(targets.select(F.col("source").alias("_source"), "source_id", "source_size", "target"))
    sizes = plain.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    tilts = stored(solve_tilts(sizes.select("source_id", "size"), targets, float(bound)), "tilts")
    rate = F.when(F.col("size") == 0, 0.0).when(F.col("tilt").isNull(), float(bound)).otherwise(_rate(F.col("tilt"), F.col("size"), float(bound)))
    rated = sizes.join(sent_if_small(tilts), "source_id", "left").withColumn("rate", rate).drop("tilt")
    copies = _round_to_copies(rated, targets, "id", bound)
    return copies.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
