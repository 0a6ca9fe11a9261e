"""Jobs over the places dataset and the country areas.

The home-country test is a box filter on the stored ``bbox`` (pushed into the
Parquet scan) followed by the exact point-in-area test against the area whose
tags carry the country code. WKB points are decoded only after the box
filter, natively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kasztel.operators.containment import (
    DEFAULT_CELL_DEG, areas_containing, cell_table, select_area, within_area,
)
from kasztel.sources.boundaries import country_code, parse_boundaries
from kasztel.sources.places import (
    HERITAGE_CATEGORIES, HOME_BOX, box_contains_bbox, poi_columns, with_point,
)
from kasztel.session import checkpointed
from kasztel.sources.tables import read_table

HOME_COUNTRY = "PL"


# --- DataFrame-level building blocks ---------------------------------------

def places_in_country(places: DataFrame, boundaries: DataFrame, code: str = HOME_COUNTRY,
                      cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Places whose point lies in area ``code``.

    In the home country a place's box must lie in the search box as well, which
    lets the scan skip all other regions. Other areas have no such rule, and
    boxes may miss their point, so all places are tested there. Columns: all of
    ``places`` plus ``lon`` and ``lat``.
    """
    area = select_area(parse_boundaries(boundaries), code)
    chosen = places.where(box_contains_bbox(HOME_BOX)) if code == HOME_COUNTRY else places
    return within_area(with_point(chosen), cell_table(area, cell_deg), cell_deg)


def heritage_pois(places: DataFrame, boundaries: DataFrame, code: str = HOME_COUNTRY,
                  categories: tuple[str, ...] = HERITAGE_CATEGORIES) -> DataFrame:
    """The POI layer: heritage places in the country, flattened to 10 columns.

    The layer is stored in the shared folder, as jobs read it more than once.
    """
    chosen = places.where(F.col("basic_category").isin(*categories))
    return checkpointed(poi_columns(places_in_country(chosen, boundaries, code)))


def census(in_country: DataFrame) -> DataFrame:
    """Place count per basic category (null is a group), null category last."""
    return (
        in_country.groupBy("basic_category")
        .agg(F.count(F.lit(1)).alias("place_count"))
        .orderBy(F.col("basic_category").asc_nulls_last())
    )


def density_grid(in_country: DataFrame, cells_per_degree: int = 10,
                 categories: tuple[str, ...] = HERITAGE_CATEGORIES) -> DataFrame:
    heritage = F.col("basic_category").isin(*categories)
    return (
        in_country.select(
            F.floor(F.col("lon") * F.lit(float(cells_per_degree))).cast("int").alias("cell_x"),
            F.floor(F.col("lat") * F.lit(float(cells_per_degree))).cast("int").alias("cell_y"),
            F.when(heritage, 1).otherwise(0).alias("_h"),
        )
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("place_count"), F.sum("_h").cast("long").alias("heritage_count"))
    )


# --- jobs: (spark, data_dir) -> DataFrame ------------------------------------

def _load(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "places"), read_table(spark, data_dir, "boundaries")


def category_census(spark: SparkSession, data_dir: str, code: str = HOME_COUNTRY) -> DataFrame:
    """Count the places inside the home country by basic category."""
    places, boundaries = _load(spark, data_dir)
    return census(places_in_country(places.select("basic_category", "bbox", "geometry"), boundaries, code))


def category_search(spark: SparkSession, data_dir: str, substring: str = "hist",
                    code: str = HOME_COUNTRY) -> DataFrame:
    """In-country categories whose name contains ``substring`` (case-sensitive)."""
    counts = category_census(spark, data_dir, code)
    return counts.where(F.col("basic_category").contains(substring))


def poi_extract(spark: SparkSession, data_dir: str, code: str = HOME_COUNTRY) -> DataFrame:
    """Heritage POIs inside the home country, flattened for matching."""
    places, boundaries = _load(spark, data_dir)
    return heritage_pois(places, boundaries, code)


def places_in_box(spark: SparkSession, data_dir: str,
                  box: tuple[float, float, float, float] = HOME_BOX) -> DataFrame:
    """Places whose stored box lies inside the search box (edges included)."""
    places = read_table(spark, data_dir, "places")
    return with_point(places.where(box_contains_bbox(box))).select("id", "lon", "lat")


def places_by_country(spark: SparkSession, data_dir: str,
                      cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Places per country area (overlapping areas both count; empty areas 0)."""
    places, boundaries = _load(spark, data_dir)
    parsed = parse_boundaries(boundaries)
    pts = with_point(places.select("id", "geometry")).select("id", "lon", "lat")
    hits = areas_containing(pts, cell_table(parsed, cell_deg), cell_deg)
    counts = hits.groupBy("osm_id").agg(F.count(F.lit(1)).alias("place_count"))
    return (
        boundaries.select("osm_id", country_code().alias("country_code"))
        .join(counts, "osm_id", "left")
        .select("osm_id", "country_code", F.coalesce("place_count", F.lit(0)).cast("long").alias("place_count"))
    )


def boundary_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon structure of every area: parts, rings and vertices."""
    parsed = parse_boundaries(read_table(spark, data_dir, "boundaries"))
    rings = F.flatten(F.col("parts"))
    return parsed.select(
        "osm_id",
        "country_code",
        F.size("parts").cast("int").alias("parts"),
        F.size(rings).cast("int").alias("rings"),
        F.aggregate(F.transform(rings, lambda r: F.size(r).cast("long")), F.lit(0).cast("long"),
                    lambda a, b: a + b).alias("vertices"),
    )


def boundary_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each area over all vertices of all rings and parts."""
    parsed = parse_boundaries(read_table(spark, data_dir, "boundaries"))
    verts = F.flatten(F.flatten(F.col("parts")))
    xs = F.transform(verts, lambda v: F.get(v, 0))
    ys = F.transform(verts, lambda v: F.get(v, 1))
    return parsed.select(
        "osm_id", "country_code",
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
    )


def poi_density_grid(spark: SparkSession, data_dir: str, code: str = HOME_COUNTRY) -> DataFrame:
    """In-country places and heritage places per tenth-of-a-degree cell."""
    places, boundaries = _load(spark, data_dir)
    inside = places_in_country(places.select("basic_category", "bbox", "geometry"), boundaries, code)
    return density_grid(inside)


def top_dense_cells(spark: SparkSession, data_dir: str, k: int = 20, code: str = HOME_COUNTRY) -> DataFrame:
    """The ``k`` grid cells with the most in-country places, ranked from 1."""
    grid = poi_density_grid(spark, data_dir, code)
    order = [F.col("place_count").desc(), F.col("cell_x").asc(), F.col("cell_y").asc()]
    # A top-k report: orderBy + limit plans as a per-partition top-k merged
    # once; only the k winners are then numbered.
    top = grid.orderBy(*order).limit(k)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "cell_x", "cell_y", "place_count")
    )


def geometry_hot_spots(spark: SparkSession, data_dir: str, min_count: int = 20) -> DataFrame:
    """Exact points shared by at least ``min_count`` places."""
    places = read_table(spark, data_dir, "places").select("basic_category", "geometry")
    pts = with_point(places)
    heritage = F.col("basic_category").isin(*HERITAGE_CATEGORIES)
    # Two-level aggregation: (point, category) first, so a hot point is
    # combined map-side and the distinct count needs no per-point set.
    per_cat = pts.groupBy("lon", "lat", "basic_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(heritage, 1).otherwise(0)).alias("h"),
    )
    return (
        per_cat.groupBy("lon", "lat")
        .agg(
            F.sum("n").cast("long").alias("place_count"),
            F.count("basic_category").cast("long").alias("category_count"),
            (F.sum("h") / F.sum("n")).alias("heritage_share"),
        )
        .where(F.col("place_count") >= min_count)
    )


def poi_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places per source dataset, and how often each dataset is listed.

    Each place contributes one row per distinct dataset in its list, with the
    number of times the list names it, so the shuffle is keyed by dataset
    alone (a handful of keys, combined map-side) instead of by place.
    """
    places = read_table(spark, data_dir, "places").select(F.col("sources.dataset").alias("ds"))
    per_place = places.select(
        F.explode(F.array_distinct(F.filter("ds", lambda d: d.isNotNull()))).alias("dataset"), "ds")
    counted = per_place.select(
        "dataset", F.size(F.filter("ds", lambda d: d == F.col("dataset"))).alias("m"))
    return counted.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("long").alias("place_count"),
        F.sum("m").cast("long").alias("mention_count"),
    )


def bbox_point_mismatch(spark: SparkSession, data_dir: str, tolerance_deg: float = 1e-5) -> DataFrame:
    """Places whose box misses their point or is wider than ``tolerance_deg``."""
    places = with_point(read_table(spark, data_dir, "places").select("id", "bbox", "geometry"))
    contains = (
        (F.col("bbox.xmin") <= F.col("lon")) & (F.col("lon") <= F.col("bbox.xmax"))
        & (F.col("bbox.ymin") <= F.col("lat")) & (F.col("lat") <= F.col("bbox.ymax"))
    )
    width = F.col("bbox.xmax") - F.col("bbox.xmin")
    height = F.col("bbox.ymax") - F.col("bbox.ymin")
    out = places.select("id", F.coalesce(contains, F.lit(False)).alias("contains"),
                        width.alias("width"), height.alias("height"))
    return out.where(~F.col("contains") | (F.col("width") > tolerance_deg) | (F.col("height") > tolerance_deg))


def approx_poi_distinct_names(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                              code: str = HOME_COUNTRY) -> DataFrame:
    """Estimated distinct names per category (HyperLogLog++), exact place count."""
    places, boundaries = _load(spark, data_dir)
    inside = places_in_country(places.select("basic_category", "names", "bbox", "geometry"), boundaries, code)
    return inside.groupBy("basic_category").agg(
        F.approx_count_distinct(F.col("names.primary"), rsd).cast("long").alias("distinct_names"),
        F.count(F.lit(1)).alias("place_count"),
    )


def approx_category_census(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17,
                           code: str = HOME_COUNTRY) -> DataFrame:
    """In-country counts per category estimated from a Bernoulli sample.

    The sample is taken before the point decode and the area test, so only
    the sampled places are tested.
    """
    places, boundaries = _load(spark, data_dir)
    sampled = places.select("basic_category", "bbox", "geometry").where(box_contains_bbox(HOME_BOX))
    sampled = sampled.sample(withReplacement=False, fraction=fraction, seed=seed)
    inside = places_in_country(sampled, boundaries, code)
    return inside.groupBy("basic_category").agg(
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("place_count")
    )


# Reference SQL (DuckDB, tables as views): places and list items per dataset.
POI_SOURCE_COUNTS_SQL = """
WITH items AS (SELECT id, unnest(sources).dataset AS dataset FROM places)
SELECT dataset, count(DISTINCT id) AS place_count, count(*) AS mention_count
FROM items WHERE dataset IS NOT NULL GROUP BY dataset
"""


# --- reference SQL (DuckDB, tables as views) ----------------------------------
#
# The same answers by brute force: WKB doubles decoded from hex in SQL, area
# edges unnested from the GeoJSON text, and the even-odd test evaluated for
# every place against every edge spanning its latitude.

def _wkb_coord_sql(byte_offset: int) -> str:
    h = "hex(geometry)"
    be = " || ".join(f"substr({h}, {byte_offset * 2 + 1 + 2 * (7 - i)}, 2)" for i in range(8))
    bits = f"CAST('0x' || ({be}) AS UBIGINT)"
    sign = f"CASE WHEN ({bits} >> 63) = 1 THEN -1.0 ELSE 1.0 END"
    exp = f"CAST(({bits} >> 52) & 2047 AS INTEGER)"
    mant = f"CAST({bits} & 4503599627370495 AS DOUBLE)"
    return f"({sign} * (1.0 + {mant} / 4503599627370496.0) * pow(2.0, {exp} - 1023))"


_POINTS_SQL = f"SELECT *, {_wkb_coord_sql(5)} AS lon, {_wkb_coord_sql(13)} AS lat FROM places"

_AREA_EDGES_SQL = """
SELECT osm_id, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
FROM (
  SELECT osm_id, unnest(part) AS ring FROM (
    SELECT osm_id, unnest(CASE WHEN geom_type = 'Polygon' THEN [CAST(coordinates AS DOUBLE[][][])]
                               ELSE CAST(coordinates AS DOUBLE[][][][]) END) AS part
    FROM boundaries)
), LATERAL (SELECT unnest(range(1, len(ring))) AS i)
"""


def _inside_sql(points: str, edges: str) -> str:
    """Rows (point columns..., osm_id) for points inside an area of ``edges``."""
    cross = "((e.x2 - e.x1) * (p.lat - e.y1) - (p.lon - e.x1) * (e.y2 - e.y1))"
    on_edge = (f"({cross} = 0 AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
               f"AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))")
    crosses = f"(((e.y1 > p.lat) <> (e.y2 > p.lat)) AND (({cross} > 0) = (e.y2 > e.y1)))"
    return f"""
SELECT p._pid, e.osm_id
FROM ({points}) p JOIN ({edges}) e
  ON p.lat >= least(e.y1, e.y2) AND p.lat <= greatest(e.y1, e.y2)
GROUP BY p._pid, e.osm_id
HAVING bool_or({on_edge}) OR sum(CASE WHEN {crosses} THEN 1 ELSE 0 END) % 2 = 1
"""


_HOME_AREA_EDGES_SQL = f"""
SELECT * FROM ({_AREA_EDGES_SQL}) WHERE osm_id IN (
  SELECT osm_id FROM boundaries WHERE json_extract_string(tags, '$."ISO3166-1"') = '{HOME_COUNTRY}')
"""

_BOX_SQL = (f"bbox.xmin >= {HOME_BOX[0]} AND bbox.xmax <= {HOME_BOX[2]} "
            f"AND bbox.ymin >= {HOME_BOX[1]} AND bbox.ymax <= {HOME_BOX[3]}")

_IN_COUNTRY_SQL = f"""
WITH pts AS (SELECT row_number() OVER () AS _pid, * FROM ({_POINTS_SQL}) WHERE {_BOX_SQL}),
     hit AS ({_inside_sql("SELECT _pid, lon, lat FROM pts", _HOME_AREA_EDGES_SQL)})
SELECT pts.* FROM pts WHERE _pid IN (SELECT _pid FROM hit)
"""

_HERITAGE_SQL_LIST = ", ".join(f"'{c}'" for c in HERITAGE_CATEGORIES)

# Reference SQL: in-country places per category.
CATEGORY_CENSUS_SQL = f"""
SELECT basic_category, count(*) AS place_count FROM ({_IN_COUNTRY_SQL})
GROUP BY basic_category ORDER BY basic_category NULLS LAST
"""

# Reference SQL: in-country categories containing 'hist'.
CATEGORY_SEARCH_SQL = f"""
SELECT basic_category, count(*) AS place_count FROM ({_IN_COUNTRY_SQL})
WHERE basic_category LIKE '%hist%' GROUP BY basic_category
"""

# Reference SQL: the heritage POI layer.
POI_EXTRACT_SQL = f"""
SELECT id AS poi_id, basic_category AS poi_category, lon, lat,
       array_to_string(list_transform(sources, lambda s: s.dataset), ', ') AS poi_source_datasets,
       names."primary" AS poi_name, confidence AS poi_confidence,
       array_to_string(websites, ' | ') AS poi_websites, array_to_string(socials, ' | ') AS poi_socials,
       operating_status AS poi_operating_status
FROM ({_IN_COUNTRY_SQL}) WHERE basic_category IN ({_HERITAGE_SQL_LIST})
"""

# Reference SQL: places whose box lies in the search box, with their points.
PLACES_IN_BOX_SQL = f"SELECT id, lon, lat FROM ({_POINTS_SQL}) WHERE {_BOX_SQL}"

# Reference SQL: places per country area (no box prefilter).
PLACES_BY_COUNTRY_SQL = f"""
WITH pts AS (SELECT row_number() OVER () AS _pid, lon, lat FROM ({_POINTS_SQL})),
     hit AS ({_inside_sql("SELECT _pid, lon, lat FROM pts", _AREA_EDGES_SQL)})
SELECT b.osm_id, json_extract_string(b.tags, '$."ISO3166-1"') AS country_code,
       coalesce(c.n, 0) AS place_count
FROM boundaries b LEFT JOIN (SELECT osm_id, count(*) AS n FROM hit GROUP BY osm_id) c ON c.osm_id = b.osm_id
"""

# Reference SQL: in-country places and heritage places per 0.1-degree cell.
POI_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(lon * 10.0) AS INTEGER) AS cell_x, CAST(floor(lat * 10.0) AS INTEGER) AS cell_y,
       count(*) AS place_count,
       sum(CASE WHEN basic_category IN ({_HERITAGE_SQL_LIST}) THEN 1 ELSE 0 END) AS heritage_count
FROM ({_IN_COUNTRY_SQL}) GROUP BY 1, 2
"""

# Reference SQL: the twenty densest cells.
TOP_DENSE_CELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY place_count DESC, cell_x, cell_y) AS INTEGER) AS rank,
       cell_x, cell_y, place_count
FROM ({POI_DENSITY_GRID_SQL}) ORDER BY place_count DESC, cell_x, cell_y LIMIT 20
"""

# Reference SQL: exact points shared by at least twenty places.
GEOMETRY_HOT_SPOTS_SQL = f"""
SELECT lon, lat, count(*) AS place_count, count(DISTINCT basic_category) AS category_count,
       avg(CASE WHEN basic_category IN ({_HERITAGE_SQL_LIST}) THEN 1.0 ELSE 0.0 END) AS heritage_share
FROM ({_POINTS_SQL}) GROUP BY lon, lat HAVING count(*) >= 20
"""

# Reference SQL: places whose box misses their point or is not degenerate.
BBOX_POINT_MISMATCH_SQL = f"""
SELECT id, contains, width, height FROM (
  SELECT id, coalesce(bbox.xmin <= lon AND lon <= bbox.xmax AND bbox.ymin <= lat AND lat <= bbox.ymax, false)
           AS contains,
         bbox.xmax - bbox.xmin AS width, bbox.ymax - bbox.ymin AS height
  FROM ({_POINTS_SQL}))
WHERE NOT contains OR width > 1e-5 OR height > 1e-5
"""

# Reference SQL: polygon structure of every area.
BOUNDARY_POLYGONS_SQL = """
WITH parsed AS (
  SELECT osm_id, json_extract_string(tags, '$."ISO3166-1"') AS country_code,
         CASE WHEN geom_type = 'Polygon' THEN [CAST(coordinates AS DOUBLE[][][])]
              ELSE CAST(coordinates AS DOUBLE[][][][]) END AS parts
  FROM boundaries)
SELECT osm_id, country_code, CAST(len(parts) AS INTEGER) AS parts,
       CAST(len(flatten(parts)) AS INTEGER) AS rings,
       CAST(len(flatten(flatten(parts))) AS BIGINT) AS vertices
FROM parsed
"""

# Reference SQL: bounding box of each area.
BOUNDARY_EXTENT_SQL = """
WITH v AS (
  SELECT osm_id, json_extract_string(tags, '$."ISO3166-1"') AS country_code,
         unnest(flatten(flatten(CASE WHEN geom_type = 'Polygon' THEN [CAST(coordinates AS DOUBLE[][][])]
                                     ELSE CAST(coordinates AS DOUBLE[][][][]) END))) AS xy
  FROM boundaries)
SELECT osm_id, country_code, min(xy[1]) AS xmin, min(xy[2]) AS ymin, max(xy[1]) AS xmax, max(xy[2]) AS ymax
FROM v GROUP BY osm_id, country_code
"""
