"""Distance joins on the WGS84 ellipsoid as grid equi-joins.

A theta join on distance plans as a nested loop. Here both sides get an
integer grid cell sized so that any two points within the radius share a cell
or touch one; one side is exploded to its 3 x 3 neighbourhood and the join is
an equi-join on the cell, followed by the exact distance test. Each pair is
produced exactly once, because the unexploded side has one cell per point.

Cells widen towards the poles, row by row, as degrees of longitude shrink. Each row
closes to a ring at the date line.
Points that can't exist (beyond 90 degrees of latitude or 180 of longitude)
pair with nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasztel.functions.geo import MAX_RADIUS_M, cell_height, cell_index, cell_widths, filtered_distance
from kasztel.functions.geodesic import HALF_ROUND_M, geodesic_distance
from kasztel.session import checkpointed

#: The search for the nearest records starts with a radius divided so many times at most.
FINER_STEPS = 6


def _on_earth(df: DataFrame, lon: str, lat: str) -> DataFrame:
    return df.where(F.col(lon).between(-180, 180) & F.col(lat).between(-90, 90))


def _columns(row: Column, radius_m: float) -> Column:
    """Number of cells in a row, by the degree of latitude farthest from the equator
    that the row and its neighbours reach. With fewer than three, a cell would be
    its own neighbour's neighbour; such a row is one cell."""
    degree = F.least(F.floor((F.abs(row) + 2) * F.lit(cell_height(radius_m))), F.lit(89)).cast("int")
    counts = [int(360 / w) if w <= 120 else 1 for w in cell_widths(radius_m)]
    return F.element_at(F.array(*map(F.lit, counts)), degree + 1)


def _cells(df: DataFrame, lon: str, lat: str, radius_m: float, neighbours: bool) -> DataFrame:
    steps = (-1, 0, 1) if neighbours else (0,)
    rows = df.withColumn("_cy", F.explode(F.array(*[cell_index(lat, cell_height(radius_m)) + d for d in steps])))
    n = _columns(F.col("_cy"), radius_m)
    column = F.floor((F.col(lon) + 180) / 360 * n)
    return rows.withColumn("_cx", F.explode(F.array_distinct(F.array(*[F.pmod(column + d, n) for d in steps]))))


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    *,
    left_lon: str,
    left_lat: str,
    right_lon: str,
    right_lat: str,
    explode: str = "right",
    inclusive: bool = True,
    distance_col: str = "distance_m",
) -> DataFrame:
    """Every (left row, right row) pair at most ``radius_m`` metres apart.

    Column names of the two sides must be distinct. Rows with a null or
    impossible coordinate never pair. ``explode`` names the side replicated to its 3 x 3
    cell neighbourhood: pick the smaller one. ``inclusive=False`` keeps pairs
    strictly closer than the radius. Any radius is allowed; above 10 km, distances
    are full geodesics.
    """
    lc = _cells(_on_earth(left, left_lon, left_lat), left_lon, left_lat, radius_m, explode == "left")
    rc = _cells(_on_earth(right, right_lon, right_lat), right_lon, right_lat, radius_m, explode == "right")
    joined = lc.join(rc, ["_cx", "_cy"]).drop("_cx", "_cy")
    distance = filtered_distance if radius_m <= MAX_RADIUS_M else geodesic_distance
    d = distance(left_lon, left_lat, right_lon, right_lat)
    joined = joined.withColumn(distance_col, d)
    keep = F.col(distance_col) <= F.lit(radius_m) if inclusive else F.col(distance_col) < F.lit(radius_m)
    return joined.where(keep)


def nearest_within(
    left: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    *,
    candidate_id: str,
    out_id: str | None = None,
    carry: list[str] | None = None,
    lon: str = "lon",
    lat: str = "lat",
    candidate_lon: str = "lon",
    candidate_lat: str = "lat",
    distance_col: str = "distance_m",
) -> DataFrame:
    """Every ``left`` row once, with the nearest candidate within the radius.

    Adds ``out_id`` (default ``candidate_id``), the id of the candidate at the
    least distance (the smallest id among equally near ones), ``distance_col``,
    and the candidate columns named in ``carry``; all null when no candidate
    is in range or the left point is null.

    The answer depends on the left point only, so the search runs over the
    distinct left points and the distinct candidate points (keeping the
    smallest id per point, with its ``carry`` columns), and is joined back on
    the exact point. Many rows on one spot therefore cost one search, on
    either side, and the candidates are read once.
    """
    carry = [c for c in (carry or []) if c != candidate_id]
    cand_pts = (
        candidates.where(F.col(candidate_lon).isNotNull() & F.col(candidate_lat).isNotNull())
        .groupBy(F.col(candidate_lon).alias("_clon"), F.col(candidate_lat).alias("_clat"))
        .agg(F.min(F.struct(F.col(candidate_id).alias("_cid"), *[F.col(c) for c in carry])).alias("_c"))
    )
    left_pts = (
        left.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
        .select(F.col(lon).alias("_plon"), F.col(lat).alias("_plat"))
        .distinct()
    )
    pairs = pairs_within(
        left_pts, cand_pts, radius_m,
        left_lon="_plon", left_lat="_plat", right_lon="_clon", right_lat="_clat",
        explode="left", distance_col="_d",
    )
    best = pairs.groupBy("_plon", "_plat").agg(
        F.min(F.struct(F.col("_d"), F.col("_c._cid").alias("_cid"), F.col("_c"))).alias("_best")
    ).select(
        "_plon", "_plat",
        F.col("_best._cid").alias(out_id or candidate_id),
        F.col("_best._d").alias(distance_col),
        *[F.col(f"_best._c.{c}").alias(c) for c in carry],
    )
    joined = left.join(
        best,
        (F.col(lon) == F.col("_plon")) & (F.col(lat) == F.col("_plat")),
        "left",
    )
    return joined.drop("_plon", "_plat")


def nearest_anywhere(left: DataFrame, candidates: DataFrame, *, first_radius_m: float = 2000.0, growth: float = 5.0,
                     **options) -> DataFrame:
    """Every ``left`` row once, with the nearest candidate, however far away.

    The search goes in growing rings: rows without a candidate within one radius
    are searched again within a larger one. What is left for a wide ring has no
    candidate nearby, so few pairs are compared. ``options`` are those of
    :func:`nearest_within`; the result is null only without a point or candidates.
    """
    lon, lat = options.get("lon", "lon"), options.get("lat", "lat")
    found_col = options.get("distance_col", "distance_m")
    candidates = checkpointed(candidates)
    rest, radius, found = left, first_radius_m, []
    while True:
        searched = checkpointed(nearest_within(rest, candidates, min(radius, HALF_ROUND_M), **options))
        located = F.col(lon).between(-180, 180) & F.col(lat).between(-90, 90)
        open_rows = F.col(found_col).isNull() & F.coalesce(located, F.lit(False))
        rest = searched.where(open_rows).select(left.columns)
        if radius >= HALF_ROUND_M or rest.isEmpty() or candidates.isEmpty():
            return reduce(DataFrame.unionByName, [*found, searched])
        found.append(searched.where(~open_rows))
        radius *= growth


def _first_steps(spots: DataFrame, k: int, radius_m: float, growth: float) -> DataFrame:
    """``_spot, _step`` for spots in crowded places: how many times (negative) the
    radius is to be divided by ``growth``, so that a cell holds ``4 * k`` records at most."""
    sized = spots.select("_spot", "lon", "lat", F.size("_held").alias("_n"))
    placed = checkpointed(reduce(DataFrame.unionByName, [
        _cells(sized, "lon", "lat", radius_m * growth**step, False).drop("lon", "lat").withColumn("_step", F.lit(step)) for step in range(1 - FINER_STEPS, 1)]))
    cell = ["_step", "_cx", "_cy"]
    crowded = placed.groupBy(*cell).agg(F.sum("_n").alias("_all")).where(F.col("_all") > 4 * k)
    return placed.join(crowded, cell, "left_semi").groupBy("_spot").agg((F.min("_step") - 1).alias("_step"))


def nearest_records(records: DataFrame, k: int, *, columns: list[str], first_radius_m: float = 1000.0,
                    growth: float = 3.0) -> DataFrame:
    """The ``k`` records nearest to every distinct point (``lon, lat``) of ``records``.

    ``nearest`` holds them in order, those on the point itself first, as structs of
    ``distance_m`` and ``columns``; equally near ones are in the order of
    ``columns``. It is shorter only if there are fewer than ``k`` records. The
    search starts closer in crowded places and widens for points that haven't found
    enough, so each is compared with few others; records on one spot are compared once.
    """
    record = F.struct(*columns)
    located = _on_earth(records, "lon", "lat").withColumn("_record", record)
    on_spot = F.row_number().over(Window.partitionBy("lon", "lat").orderBy("_record"))
    held = located.withColumn("_n", on_spot).where(F.col("_n") <= k)
    # Later steps know a spot by its number: rows are smaller than with coordinates, and what is
    # partitioned by a whole number is grouped where it is, while floating-point keys are shuffled again.
    spots = checkpointed(held.groupBy("lon", "lat").agg(F.collect_list("_record").alias("_held")).withColumn("_spot", F.monotonically_increasing_id()))
    total = spots.agg(F.sum(F.size("_held"))).first()[0] or 0
    others = spots.select(F.col("lon").alias("_clon"), F.col("lat").alias("_clat"), F.col("_spot").alias("_other"), F.size("_held").alias("_size"))
    of_spot = Window.partitionBy("_spot")
    first_radius_m = first_radius_m if total > k else HALF_ROUND_M
    waiting, step = spots.select("_spot", "lon", "lat", F.lit(0).alias("_step")), 0
    if total > 4 * k:
        closer = _first_steps(spots, k, first_radius_m, growth)
        waiting = checkpointed(spots.select("_spot", "lon", "lat").join(closer, "_spot", "left").fillna(0, ["_step"]))
        step = waiting.agg(F.min("_step")).first()[0]
    rest, found = None, []
    while True:
        radius = first_radius_m * growth**step
        starting = waiting.where(F.col("_step") == step).drop("_step")
        rest = starting if rest is None else rest.unionByName(starting)
        pairs = pairs_within(rest, others, min(radius, HALF_ROUND_M), left_lon="lon", left_lat="lat",
                             right_lon="_clon", right_lat="_clat", explode="left")
        pairs = pairs.select("_spot", "_other", "_size", "distance_m")
        # The k nearest points and all as near as the last of them hold the k nearest records.
        near = pairs.withColumn("_rank", F.rank().over(of_spot.orderBy("distance_m"))).where(F.col("_rank") <= k)
        near = checkpointed(near.withColumn("_found", F.sum("_size").over(of_spot)).drop("_rank", "_size"))
        enough = near.where(F.lit(radius >= HALF_ROUND_M) | (F.col("_found") >= k)).drop("_found")
        found.append(enough)
        rest = checkpointed(rest.join(enough.select("_spot").distinct(), "_spot", "left_anti"))
        if radius >= HALF_ROUND_M or (step >= 0 and rest.isEmpty()):
            break
        step += 1
    held_there = spots.select(F.col("_spot").alias("_other"), F.explode("_held").alias("_record"))
    ranked = reduce(DataFrame.unionByName, found).join(held_there, "_other").select("_spot", F.struct("distance_m", "_record.*").alias("_near"))
    nearest = ranked.withColumn("_n", F.row_number().over(of_spot.orderBy("_near"))).where(F.col("_n") <= k).groupBy("_spot").agg(
        F.sort_array(F.collect_list("_near")).alias("nearest"))
    return spots.select("_spot", "lon", "lat").join(nearest, "_spot").drop("_spot")
