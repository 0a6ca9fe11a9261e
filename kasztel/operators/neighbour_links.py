"""Links that join all points within a radius of each other, directly or by a chain.

Points are put into square cells so small that all points of one cell are
within the radius; each is linked to the smallest of its cell. Two cells need one link
between them, so the search for it stops early: the point of one cell that is
nearest to the other is compared with the other's points only. Where these are all
too far, the remaining chance is in points close to the other cell's edge, and only
those are compared with each other. So the work grows with the number of points, not
with the pairs in a crowded area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasztel.functions.geo import spheroid_distance
from kasztel.operators.spatial_join import pairs_within
from kasztel.session import checkpointed

#: Metres of the longest degree of latitude or of longitude.
LONGEST_DEGREE_M = 111_700.0


def _to_box(lon: str, lat: str, box: str) -> Column:
    """Metres from a point to a cell's box, slightly underestimated."""
    x = F.greatest(F.col(f"{box}.west"), F.least(F.col(lon), F.col(f"{box}.east")))
    y = F.greatest(F.col(f"{box}.south"), F.least(F.col(lat), F.col(f"{box}.north")))
    return 0.999 * spheroid_distance(F.col(lon), F.col(lat), x, y)


def _cells(points: DataFrame, radius_m: float) -> DataFrame:
    """``id, lon, lat`` and ``cell``, the smallest id of the point's cell."""
    side = 0.99 * radius_m / 2**0.5 / LONGEST_DEGREE_M
    placed = points.select("id", "lon", "lat", F.floor(F.col("lon") / side).alias("_x"), F.floor(F.col("lat") / side).alias("_y"))
    first = placed.groupBy("_x", "_y").agg(F.min("id").alias("cell"))
    return placed.join(first, ["_x", "_y"]).drop("_x", "_y")


def _cell_pairs(cells: DataFrame, radius_m: float) -> DataFrame:
    """``a, b, a_box, b_box`` for cells that may hold points within the radius."""
    box = F.struct(F.min("lon").alias("west"), F.max("lon").alias("east"), F.min("lat").alias("south"), F.max("lat").alias("north"))
    boxes = cells.groupBy("cell").agg(box.alias("box"))
    middle = [(F.col("box.west") + F.col("box.east")) / 2, (F.col("box.south") + F.col("box.north")) / 2]
    a, b = (boxes.select(F.col("cell").alias(s), F.col("box").alias(f"{s}_box"), middle[0].alias(f"{s}_lon"), middle[1].alias(f"{s}_lat")) for s in "ab")
    # The middle of a box is at most half a radius from its points.
    near = pairs_within(a, b, 2 * radius_m, left_lon="a_lon", left_lat="a_lat", right_lon="b_lon", right_lat="b_lat")
    return near.where("a < b").select("a", "b", "a_box", "b_box")


def neighbour_links(points: DataFrame, radius_m: float, *, id_col: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """``src, dst``: links whose connected components are those of all pairs of points
    at most ``radius_m`` apart. Ids are unique; points without coordinates have no link."""
    located = points.select(F.col(id_col).alias("id"), F.col(lon).alias("lon"), F.col(lat).alias("lat")).dropna()
    cells = checkpointed(_cells(located, radius_m))
    stars = cells.where("id != cell").select(F.col("id").alias("src"), F.col("cell").alias("dst"))
    pairs = checkpointed(_cell_pairs(cells, radius_m))
    of_a, of_b = (cells.select(F.col("cell").alias(s), F.col("lon").alias(f"{s}_lon"), F.col("lat").alias(f"{s}_lat")) for s in "ab")
    apart = spheroid_distance("a_lon", "a_lat", "b_lon", "b_lat")
    nearest = pairs.join(of_a, "a").groupBy("a", "b").agg(F.min_by(F.struct("a_lon", "a_lat"), _to_box("a_lon", "a_lat", "b_box")).alias("p"))
    tried = nearest.select("a", "b", "p.*").join(of_b, "b").groupBy("a", "b").agg(F.min(apart).alias("apart"))
    tried = checkpointed(tried.select("a", "b", (F.col("apart") <= radius_m).alias("linked")))
    rest = pairs.join(tried.where("not linked"), ["a", "b"], "left_semi")
    a_edge = rest.join(of_a, "a").where(_to_box("a_lon", "a_lat", "b_box") <= radius_m).select("a", "b", "a_lon", "a_lat")
    b_edge = rest.join(of_b, "b").where(_to_box("b_lon", "b_lat", "a_box") <= radius_m).select("a", "b", "b_lon", "b_lat")
    late = a_edge.join(b_edge, ["a", "b"]).where(apart <= radius_m).select("a", "b").distinct()
    return stars.unionByName(tried.where("linked").select("a", "b").unionByName(late).toDF("src", "dst"))
