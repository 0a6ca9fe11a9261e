"""Point-in-area tests against country areas, without a spatial library.

The plane is cut into square cells of ``cell_deg`` degrees.

* A cell that an edge of the area passes through keeps the edges that touch it,
  and whether its reference point lies inside. A point in it is inside by the
  number of these edges crossed on the way to the reference point.
* All other cells of a row are inside or outside as a whole. Inside ones are
  kept as runs (first and last cell), so a large area costs a few runs a row.

Edges are stored once for each cell they touch, so the table grows with the
outline's detail and length. It is keyed by row and by blocks of a few degrees.
Each point needs one hash lookup; only points near a border evaluate edges. The
table's size is measured before it is broadcast; beyond the bound it is joined
by a shuffle.

Edges count as inside (a point on an edge is in the area); holes are outside
and islands inside, by the even-odd rule over all rings of an area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasztel.session import checkpointed
from kasztel.sources.boundaries import edges

DEFAULT_CELL_DEG = 0.02
# Largest cell table broadcast to every task, in edge entries, cells and runs.
MAX_BROADCAST_ENTRIES = 4_000_000
# Cells of a row that share an entry of the table.
BLOCK = 256
# Where a cell's reference point lies in it; outlines with rounded coordinates avoid it.
REF_X, REF_Y = 0.48712365, 0.51374129

_EDGE = "struct<x1:double,y1:double,x2:double,y2:double>"


def _edges_by_row(parsed_areas: DataFrame, g: float) -> DataFrame:
    """One row for each edge and cell row it passes, with its first and last cell there."""
    e = edges(parsed_areas).select("osm_id", "x1", "y1", "x2", "y2")
    first, last = F.floor(F.least("y1", "y2") / g), F.floor(F.greatest("y1", "y2") / g)
    e = e.withColumn("cy", F.explode(F.sequence(first, last)))
    # The part of the edge inside the row; the margin outweighs rounding.
    rise = F.col("y2") - F.col("y1")
    at = lambda y: F.col("x1") + (F.least(F.greatest(y, F.least("y1", "y2")), F.greatest("y1", "y2")) - F.col("y1")) * (F.col("x2") - F.col("x1")) / rise
    low, high = at(F.col("cy") * g), at((F.col("cy") + 1) * g)
    flat = rise == 0
    west = F.when(flat, F.least("x1", "x2")).otherwise(F.least(low, high)) - 1e-9
    east = F.when(flat, F.greatest("x1", "x2")).otherwise(F.greatest(low, high)) + 1e-9
    return e.withColumn("cx0", F.floor(west / g)).withColumn("cx1", F.floor(east / g))


def cell_table(parsed_areas: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``osm_id, cy, block, runs, cells``: per row and block, the runs of inside
    cells and the cells that edges touch (``base``: reference point inside)."""
    g = float(cell_deg)
    by_row = _edges_by_row(parsed_areas, g)
    ref_y = (F.col("cy") + REF_Y) * g
    crossing = by_row.where((F.col("y1") > ref_y) != (F.col("y2") > ref_y))
    x = F.col("x1") + (ref_y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    crossings = crossing.groupBy("osm_id", "cy").agg(F.sort_array(F.collect_list(x)).alias("xs"))

    touched = by_row.withColumn("cx", F.explode(F.sequence("cx0", "cx1"))).groupBy("osm_id", "cy", "cx").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2").cast(_EDGE)).alias("edges"))
    ref_x = (F.col("cx") + REF_X) * g
    beyond = F.size(F.filter(F.coalesce("xs", F.array().cast("array<double>")), lambda v: v > ref_x))
    cells = touched.join(crossings, ["osm_id", "cy"], "left").select(
        "osm_id", "cy", F.floor(F.col("cx") / BLOCK).alias("block"),
        F.struct("cx", F.struct((beyond % 2 == 1).alias("base"), "edges")).alias("cell"))
    cells = cells.groupBy("osm_id", "cy", "block").agg(F.map_from_entries(F.collect_list("cell")).alias("cells"))

    # Reference points between an odd crossing and the next one are inside.
    pair = F.explode(F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1))
    runs = crossings.where(F.size("xs") >= 2).select("osm_id", "cy", "xs", pair.alias("i")).select(
        "osm_id", "cy",
        F.ceil(F.get("xs", F.col("i") * 2) / g - REF_X).alias("first"),
        F.floor(F.get("xs", F.col("i") * 2 + 1) / g - REF_X).alias("last")).where("first <= last")
    runs = runs.withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))))
    runs = runs.groupBy("osm_id", "cy", "block").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return runs.join(cells, ["osm_id", "cy", "block"], "full_outer")


def _inside_cell(lon: Column, lat: Column, cx: Column, cy: Column, cell: Column, g: float) -> Column:
    """Even-odd test by the edges crossed on the way to the reference point, first
    along the parallel and then along the meridian, folded into one integer:
    bit 0 is the parity, 2 marks a point on an edge; non-zero is inside.
    """
    ref_x, ref_y = (cx + REF_X) * g, (cy + REF_Y) * g

    def step(acc: Column, e: Column) -> Column:
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        side = lambda x, y: (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        here, corner, there = side(lon, lat), side(ref_x, lat), side(ref_x, ref_y)
        on_edge = (
            (here == 0)
            & (lon >= F.least(x1, x2)) & (lon <= F.greatest(x1, x2))
            & (lat >= F.least(y1, y2)) & (lat <= F.greatest(y1, y2))
        )
        along_parallel = ((y1 > lat) != (y2 > lat)) & ((here > 0) != (corner > 0))
        along_meridian = ((x1 > ref_x) != (x2 > ref_x)) & ((corner > 0) != (there > 0))
        return (F.when(acc >= 2, F.lit(2)).when(on_edge, F.lit(2))
                .when(along_parallel != along_meridian, F.lit(1) - acc).otherwise(acc))

    return F.aggregate(cell["edges"], F.when(cell["base"], F.lit(1)).otherwise(F.lit(0)), step) != 0


def areas_containing(
    points: DataFrame,
    cells: DataFrame,
    cell_deg: float = DEFAULT_CELL_DEG,
    lon: str = "lon",
    lat: str = "lat",
    broadcast_cells: bool | None = None,
    single_area: bool = False,
) -> DataFrame:
    """Rows of ``points`` joined to every area containing them (adds ``osm_id``).

    The cell table is written to the shared folder; its
    measured size decides between a broadcast and a shuffle join.

    A point inside two overlapping areas appears twice; a point in none is
    dropped; points with a null coordinate never match.
    """
    if broadcast_cells is None or single_area:
        cells = checkpointed(cells)
        stored_edges = F.aggregate(F.map_values("cells"), F.lit(0), lambda n, c: n + 1 + F.size(c["edges"]))
        stats = cells.agg(F.sum(1 + F.greatest(F.size("runs"), F.lit(0)) + F.coalesce(stored_edges, F.lit(0))),
                          F.countDistinct("osm_id")).first()
        if single_area and (stats[1] or 0) > 1:
            raise ValueError(f"{stats[1]} areas match where one was expected")
        if broadcast_cells is None:
            broadcast_cells = (stats[0] or 0) <= MAX_BROADCAST_ENTRIES
    c = cells.select("osm_id", F.col("cy").alias("_cy"), F.col("block").alias("_block"), F.col("runs").alias("_runs"),
                     F.col("cells").alias("_cells"))
    if broadcast_cells:
        c = F.broadcast(c)
    g = float(cell_deg)
    p = (
        points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
        .withColumn("_cx", F.floor(F.col(lon) / g))
        .withColumn("_cy", F.floor(F.col(lat) / g))
        .withColumn("_block", F.floor(F.col("_cx") / BLOCK))
    )
    joined = p.join(c, ["_cy", "_block"]).withColumn("_cell", F.try_element_at("_cells", F.col("_cx")))
    in_run = F.exists("_runs", lambda r: (r["first"] <= F.col("_cx")) & (r["last"] >= F.col("_cx")))
    inside = F.when(F.col("_cell").isNull(), F.coalesce(in_run, F.lit(False))).otherwise(
        _inside_cell(F.col(lon), F.col(lat), F.col("_cx"), F.col("_cy"), F.col("_cell"), g))
    return joined.where(inside).drop("_cx", "_cy", "_block", "_runs", "_cells", "_cell")


def select_area(parsed_areas: DataFrame, code: str) -> DataFrame:
    """The areas tagged with ``code``. No such area yields no cells (and so
    no places inside); :func:`within_area` fails when two carry the code."""
    return parsed_areas.where(F.col("country_code") == F.lit(code))


def within_area(points: DataFrame, area_cells: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
                lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Rows of ``points`` inside one area (the cell table of a single area);
    an error when the cell table holds more than one area."""
    return areas_containing(points, area_cells, cell_deg, lon, lat, single_area=True).drop("osm_id")
