"""Merging and enriching the catalogue layers by distance.

The registry and the guide are reduced to one record per exact point, paired
many-to-many within 200 m, merged into one castle layer (pairs plus the
unpaired records of both sides), flagged for review and given the nearest
heritage POI. The manor layer is reduced the same way and given its nearest
POI within 100 m. All distances are on the WGS84 ellipsoid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasztel.functions.geo import spheroid_distance
from kasztel.functions.geodesic import geodesic_distance
from kasztel.operators.components import connected_components
from kasztel.operators.containment import cell_table, select_area, within_area
from kasztel.operators.dedup import dedup_on_point
from kasztel.operators.neighbour_links import neighbour_links
from kasztel.operators.spatial_join import nearest_anywhere, nearest_within, pairs_within
from kasztel.plans.places import HOME_COUNTRY, heritage_pois
from kasztel.sources.boundaries import parse_boundaries
from kasztel.sources.layers import feature_json_for, layer_columns, property_names, publish_layer, scan_layer
from kasztel.sources.places import POI_ATTRIBUTES
from kasztel.session import checkpointed
from kasztel.sources.tables import read_table

CASTLE_SNAPSHOT = "2026-03-16"
MANOR_SNAPSHOT = "2026-03-19"
PAIR_RADIUS_M = 200.0
CASTLE_POI_RADIUS_M = 200.0
MANOR_POI_RADIUS_M = 100.0
REJECTED = "odrzucony"
REGISTRY_REJECT_STATE = "zniszczony"
GUIDE_REJECT_STATE = "Brak śladów"

CASTLE_COLUMNS = [
    "nazwa_sp", "nazwa_net", "url_sp", "url_net", "zamek_id_sp", "wojewodztwo", "powiat", "gmina",
    "typ_oryginalny", "typ_interpretowany", "data_wprowadzenia", "data_aktualizacji", "opis",
    "stan_tekst", "stan_opis", "wstep", "parking", "trudnosc_odnalezienia_skala",
    "trudnosc_odnalezienia_tekst", "trudnosc_odnalezienia_opis", "trudnosc_dojscia_skala",
    "trudnosc_dojscia_tekst", "trudnosc_dojscia_opis", "ocena_skala", "ocena_tekst", "ocena_opis",
    "lon", "lat", "review_status",
] + POI_ATTRIBUTES


# --- DataFrame-level operators ----------------------------------------------

def catalogue_pairs_of(registry: DataFrame, guide: DataFrame, radius_m: float = PAIR_RADIUS_M,
                       swap_axes: bool = False) -> DataFrame:
    """``url_sp, url_net, distance_m`` for deduplicated records within the radius.

    ``swap_axes`` measures with latitude and longitude exchanged, which is how
    a point written ``[lon, lat]`` reads to a function expecting ``[lat, lon]``.
    """
    sp = registry.select(F.col("url").alias("url_sp"), F.col("lon").alias("lon_sp"), F.col("lat").alias("lat_sp"))
    net = guide.select(F.col("url").alias("url_net"), F.col("lon").alias("lon_net"), F.col("lat").alias("lat_net"))
    if swap_axes:
        sp = sp.select("url_sp", F.col("lat_sp").alias("lon_sp"), F.col("lon_sp").alias("lat_sp"))
        net = net.select("url_net", F.col("lat_net").alias("lon_net"), F.col("lon_net").alias("lat_net"))
    pairs = pairs_within(sp, net, radius_m, left_lon="lon_sp", left_lat="lat_sp",
                         right_lon="lon_net", right_lat="lat_net", explode="right")
    return pairs.select("url_sp", "url_net", "distance_m")


def merge_castles(registry: DataFrame, guide: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs plus unpaired records of both sides, one schema, review flag set.

    A registry record left-joins its pairs (an unpaired one keeps a null
    partner), and the result meets the guide in one full outer join on the
    guide url; guide records without a pair come out as guide-only rows. The
    null partner key is replaced by a per-row value that cannot match, so
    unpaired rows spread over partitions instead of meeting on one null key.
    """
    reg_props = [c for c in property_names("registry") if c not in ("nazwa", "url", "zamek_id")]
    guide_props = [c for c in property_names("guide") if c not in ("nazwa", "url")]
    sp = registry.select(
        F.col("nazwa").alias("nazwa_sp"), F.col("url").alias("url_sp"), F.col("zamek_id").alias("zamek_id_sp"),
        *reg_props, F.col("lon").alias("lon_sp"), F.col("lat").alias("lat_sp"),
    )
    net = guide.select(
        F.col("nazwa").alias("nazwa_net"), F.col("url").alias("url_net"), *guide_props,
        F.col("lon").alias("lon_net"), F.col("lat").alias("lat_net"),
    )
    left = sp.join(pairs.select("url_sp", "url_net"), "url_sp", "left")
    left = left.withColumn("_k", F.coalesce(F.col("url_net"), F.concat(F.lit("\u0000"), F.col("url_sp"))))
    right = net.withColumn("_k", F.col("url_net")).withColumnRenamed("url_net", "_url_net")
    merged = left.join(right, "_k", "full_outer")
    paired = F.col("url_sp").isNotNull() & F.col("_url_net").isNotNull()
    lon = F.when(paired, (F.col("lon_sp") + F.col("lon_net")) / 2.0).otherwise(F.coalesce("lon_sp", "lon_net"))
    lat = F.when(paired, (F.col("lat_sp") + F.col("lat_net")) / 2.0).otherwise(F.coalesce("lat_sp", "lat_net"))
    review = F.when(
        (F.col("typ_interpretowany") == F.lit(REGISTRY_REJECT_STATE)) | (F.col("stan_tekst") == F.lit(GUIDE_REJECT_STATE)),
        F.lit(REJECTED),
    )
    out = merged.select(
        "nazwa_sp", "nazwa_net", "url_sp", F.col("_url_net").alias("url_net"), "zamek_id_sp",
        *reg_props, *guide_props, lon.alias("lon"), lat.alias("lat"), review.alias("review_status"),
    )
    return out


def attach_nearest_poi(rows: DataFrame, pois: DataFrame, radius_m: float) -> DataFrame:
    """Every row once, with the attributes of the nearest POI within the radius
    (smallest ``poi_id`` among equally near; nulls when none)."""
    near = nearest_within(rows, pois, radius_m, candidate_id="poi_id", carry=POI_ATTRIBUTES,
                          distance_col="_poi_d")
    return near.drop("_poi_d")


# --- loading -------------------------------------------------------------------

def _layer(spark: SparkSession, data_dir: str, layer: str, snapshot: str | None) -> DataFrame:
    features = read_table(spark, data_dir, "layer_features")
    return scan_layer(features, layer, snapshot).select(*layer_columns(layer))


def deduplicated_layer(spark: SparkSession, data_dir: str, layer: str, snapshot: str | None) -> DataFrame:
    """A layer reduced to one record per point, stored as the pairs and the
    merge both read it."""
    features = read_table(spark, data_dir, "layer_features")
    scanned = scan_layer(features, layer, snapshot, distinct=False).select(*layer_columns(layer))
    return checkpointed(dedup_on_point(scanned))


def _pois(spark: SparkSession, data_dir: str, code: str = HOME_COUNTRY) -> DataFrame:
    return heritage_pois(read_table(spark, data_dir, "places"), read_table(spark, data_dir, "boundaries"), code)


# --- jobs: (spark, data_dir) -> DataFrame ------------------------------------

def catalogue_pairs(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT,
                    radius_m: float = PAIR_RADIUS_M) -> DataFrame:
    """Every registry-guide pair within 200 m, many-to-many."""
    sp = deduplicated_layer(spark, data_dir, "registry", snapshot)
    net = deduplicated_layer(spark, data_dir, "guide", snapshot)
    return catalogue_pairs_of(sp, net, radius_m)


def unmatched_records(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT,
                      radius_m: float = PAIR_RADIUS_M) -> DataFrame:
    """Deduplicated registry and guide records in no pair."""
    sp = deduplicated_layer(spark, data_dir, "registry", snapshot).select("url", "lon", "lat")
    net = deduplicated_layer(spark, data_dir, "guide", snapshot).select("url", "lon", "lat")
    pairs = catalogue_pairs_of(sp, net, radius_m)
    a = sp.join(pairs.select(F.col("url_sp").alias("url")), "url", "left_anti").select(
        F.lit("registry").alias("layer"), "url", "lon", "lat")
    b = net.join(pairs.select(F.col("url_net").alias("url")), "url", "left_anti").select(
        F.lit("guide").alias("layer"), "url", "lon", "lat")
    return a.unionByName(b)


def guide_region_fill(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT) -> DataFrame:
    """A guess at the region of castles that only the guide has, as it names none:
    province, county and municipality of the nearest registry castle, and how far that is."""
    regions = ["wojewodztwo", "powiat", "gmina"]
    castles = unmatched_records(spark, data_dir, snapshot).where("layer = 'guide'").select("url", "lon", "lat")
    known = _layer(spark, data_dir, "registry", snapshot).dropna(subset=[*regions, "lon", "lat"])
    known = known.select(F.col("url").alias("registry_url"), *regions, "lon", "lat")
    found = nearest_anywhere(castles, known, candidate_id="registry_url", carry=regions)
    return found.select("url", *regions, "registry_url", "distance_m")


def ambiguous_matches(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT,
                      radius_m: float = PAIR_RADIUS_M) -> DataFrame:
    """Records in two or more pairs, with their pair count and nearest partner."""
    pairs = catalogue_pairs(spark, data_dir, snapshot, radius_m)
    sides = pairs.select(
        F.explode(F.array(
            F.struct(F.lit("registry").alias("layer"), F.col("url_sp").alias("url"), "distance_m"),
            F.struct(F.lit("guide").alias("layer"), F.col("url_net").alias("url"), "distance_m"),
        )).alias("s")
    ).select("s.*")
    return (
        sides.groupBy("layer", "url")
        .agg(F.count(F.lit(1)).alias("pair_count"), F.min("distance_m").alias("nearest_m"))
        .where(F.col("pair_count") >= 2)
    )


def axis_order_comparison(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT,
                          radius_m: float = PAIR_RADIUS_M) -> DataFrame:
    """Pairs within the radius under true distance or under swapped axes."""
    sp = deduplicated_layer(spark, data_dir, "registry", snapshot).select("url", "lon", "lat")
    net = deduplicated_layer(spark, data_dir, "guide", snapshot).select("url", "lon", "lat")
    true_pairs = catalogue_pairs_of(sp, net, radius_m).select("url_sp", "url_net")
    swapped_pairs = catalogue_pairs_of(sp, net, radius_m, swap_axes=True).select("url_sp", "url_net")
    candidates = true_pairs.unionByName(swapped_pairs).distinct()
    a = sp.select(F.col("url").alias("url_sp"), F.col("lon").alias("x1"), F.col("lat").alias("y1"))
    b = net.select(F.col("url").alias("url_net"), F.col("lon").alias("x2"), F.col("lat").alias("y2"))
    joined = candidates.join(a, "url_sp").join(b, "url_net")
    true_m = spheroid_distance("x1", "y1", "x2", "y2")
    swapped_m = spheroid_distance("y1", "x1", "y2", "x2")
    return joined.select(
        "url_sp", "url_net",
        (true_m <= radius_m).alias("in_true"), (swapped_m <= radius_m).alias("in_swapped"),
        true_m.alias("true_m"), swapped_m.alias("swapped_m"),
    )


def registry_nearest_poi(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT,
                         radius_m: float = CASTLE_POI_RADIUS_M) -> DataFrame:
    """Every deduplicated registry record with its nearest heritage POI."""
    sp = deduplicated_layer(spark, data_dir, "registry", snapshot).select("url", "lon", "lat")
    pois = _pois(spark, data_dir)
    return nearest_within(sp, pois, radius_m, candidate_id="poi_id").select("url", "poi_id", "distance_m")


def conflate(registry: DataFrame, guide: DataFrame, pois: DataFrame,
             radius_m: float = PAIR_RADIUS_M, poi_radius_m: float = CASTLE_POI_RADIUS_M,
             swap_axes: bool = False, deduplicated: bool = False) -> DataFrame:
    """The merged castle layer from two typed layers and the POI layer.

    ``deduplicated=True`` states that both layers already hold one record
    per point."""
    sp = registry if deduplicated else dedup_on_point(registry)
    net = guide if deduplicated else dedup_on_point(guide)
    pairs = catalogue_pairs_of(sp.select("url", "lon", "lat"), net.select("url", "lon", "lat"), radius_m, swap_axes)
    merged = merge_castles(sp, net, pairs)
    return attach_nearest_poi(merged, pois, poi_radius_m).select(*CASTLE_COLUMNS)


def conflate_catalogues(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT,
                        out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """Merge registry and guide by proximity, flag rejects, attach the nearest
    POI, and publish the layer for the run date."""
    return publish_layer(merged_castles(spark, data_dir, snapshot), "castles", out_dir, run_date)


def merged_castles(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT) -> DataFrame:
    """The merged castle layer, as other jobs use it."""
    return conflate(
        deduplicated_layer(spark, data_dir, "registry", snapshot),
        deduplicated_layer(spark, data_dir, "guide", snapshot),
        _pois(spark, data_dir),
        deduplicated=True,
    )


def enrich(manors: DataFrame, pois: DataFrame, poi_radius_m: float = MANOR_POI_RADIUS_M,
           deduplicated: bool = False) -> DataFrame:
    """Deduplicated manors with their nearest POI and an empty review status."""
    p = manors if deduplicated else dedup_on_point(manors)
    out = attach_nearest_poi(p, pois, poi_radius_m)
    return out.select(F.lit(None).cast("string").alias("review_status"), *layer_columns("manors"), *POI_ATTRIBUTES)


def enrich_catalogue(spark: SparkSession, data_dir: str, snapshot: str = MANOR_SNAPSHOT,
                     out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """Deduplicate the manor layer, attach the nearest heritage POI within 100 m,
    and publish the layer for the run date."""
    return publish_layer(enriched_manors(spark, data_dir, snapshot), "palaces", out_dir, run_date)


def enriched_manors(spark: SparkSession, data_dir: str, snapshot: str = MANOR_SNAPSHOT) -> DataFrame:
    """The manor layer with its POIs, as other jobs use it."""
    return enrich(deduplicated_layer(spark, data_dir, "manors", snapshot), _pois(spark, data_dir), deduplicated=True)


def castle_features(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT) -> DataFrame:
    """The merged castle layer as GeoJSON feature lines: ``url_sp, url_net,
    feature``, with every attribute as a property (nulls written) and the
    merged point as ``[lon, lat]``."""
    castles = merged_castles(spark, data_dir, snapshot)
    props = [c for c in castles.columns if c not in ("lon", "lat")]
    return castles.select("url_sp", "url_net", feature_json_for(castles, props).alias("feature"))


def palace_features(spark: SparkSession, data_dir: str, snapshot: str = MANOR_SNAPSHOT) -> DataFrame:
    """The enriched manor layer as GeoJSON feature lines: ``url, feature``."""
    palaces = enriched_manors(spark, data_dir, snapshot)
    props = [c for c in palaces.columns if c not in ("lon", "lat")]
    return palaces.select("url", feature_json_for(palaces, props).alias("feature"))


def poi_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heritage POIs attached to two or more merged castle rows."""
    castles = merged_castles(spark, data_dir)
    paired = F.col("url_sp").isNotNull() & F.col("url_net").isNotNull()
    return (
        castles.where(F.col("poi_id").isNotNull())
        .groupBy("poi_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.when(paired, 1).otherwise(0)).cast("long").alias("paired_rows"))
        .where(F.col("row_count") >= 2)
    )


def castle_status_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged castles per province: pairs, single-source rows, rejects, POIs."""
    castles = merged_castles(spark, data_dir)
    sp, net = F.col("url_sp").isNotNull(), F.col("url_net").isNotNull()

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return castles.groupBy("wojewodztwo").agg(
        F.count(F.lit(1)).alias("rows"),
        n(sp & net).alias("paired"),
        n(sp & ~net).alias("registry_only"),
        n(~sp & net).alias("guide_only"),
        n(F.col("review_status") == F.lit(REJECTED)).alias("rejected"),
        n(F.col("poi_id").isNotNull()).alias("with_poi"),
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source flagged each rejected merged castle."""
    castles = merged_castles(spark, data_dir)
    return castles.where(F.col("review_status") == F.lit(REJECTED)).select(
        "url_sp", "url_net",
        F.coalesce(F.col("typ_interpretowany") == F.lit(REGISTRY_REJECT_STATE), F.lit(False)).alias("by_registry"),
        F.coalesce(F.col("stan_tekst") == F.lit(GUIDE_REJECT_STATE), F.lit(False)).alias("by_guide"),
    )


def castles_outside_country(spark: SparkSession, data_dir: str, code: str = HOME_COUNTRY) -> DataFrame:
    """Merged castle rows whose point lies outside the home country's area."""
    castles = merged_castles(spark, data_dir).select("url_sp", "url_net", "lon", "lat")
    located = castles.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    area = select_area(parse_boundaries(read_table(spark, data_dir, "boundaries")), code)
    inside = within_area(located, cell_table(area)).select("url_sp", "url_net")
    return located.join(inside, [located["url_sp"].eqNullSafe(inside["url_sp"]),
                                 located["url_net"].eqNullSafe(inside["url_net"])], "left_anti")


def province_rating_summary(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT) -> DataFrame:
    """Guide ratings averaged per registry province over matched castles."""
    sp = deduplicated_layer(spark, data_dir, "registry", snapshot)
    net = deduplicated_layer(spark, data_dir, "guide", snapshot)
    pairs = catalogue_pairs_of(sp.select("url", "lon", "lat"), net.select("url", "lon", "lat"))
    joined = (
        pairs.join(sp.select(F.col("url").alias("url_sp"), "wojewodztwo"), "url_sp")
        .join(net.select(F.col("url").alias("url_net"), "ocena_skala", "trudnosc_odnalezienia_skala",
                         "trudnosc_dojscia_skala"), "url_net")
    )
    return joined.groupBy("wojewodztwo").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("ocena_skala").alias("avg_ocena"),
        F.avg("trudnosc_odnalezienia_skala").alias("avg_odnalezienia"),
        F.avg("trudnosc_dojscia_skala").alias("avg_dojscia"),
    )


def manor_castle_neighbours(spark: SparkSession, data_dir: str, radius_m: float = 1000.0,
                            manor_snapshot: str = MANOR_SNAPSHOT, castle_snapshot: str = CASTLE_SNAPSHOT) -> DataFrame:
    """Manors within one kilometre of a registry castle."""
    m = deduplicated_layer(spark, data_dir, "manors", manor_snapshot).select(
        F.col("url").alias("manor_url"), F.col("lon").alias("mlon"), F.col("lat").alias("mlat"))
    r = deduplicated_layer(spark, data_dir, "registry", castle_snapshot).select(
        F.col("url").alias("registry_url"), F.col("lon").alias("rlon"), F.col("lat").alias("rlat"))
    pairs = pairs_within(m, r, radius_m, left_lon="mlon", left_lat="mlat", right_lon="rlon", right_lat="rlat",
                         explode="left")
    return pairs.select("manor_url", "registry_url", "distance_m")


def manor_registry_links(spark: SparkSession, data_dir: str, manor_snapshot: str = MANOR_SNAPSHOT,
                         castle_snapshot: str = CASTLE_SNAPSHOT) -> DataFrame:
    """Manor references to registry castle ids, checked against the registry layer."""
    m = _layer(spark, data_dir, "manors", manor_snapshot).where(
        F.col("zamek_id_sp").isNotNull() & ~F.col("zamek_id_sp").isin("", "---")
    ).select(F.col("url").alias("manor_url"), "zamek_id_sp", F.col("lon").alias("mlon"), F.col("lat").alias("mlat"))
    r = _layer(spark, data_dir, "registry", castle_snapshot).where(F.col("zamek_id").isNotNull())
    first = r.groupBy("zamek_id").agg(F.min(F.struct("url", "lon", "lat")).alias("r")).select(
        F.col("zamek_id").alias("zamek_id_sp"), F.col("r.url").alias("registry_url"),
        F.col("r.lon").alias("rlon"), F.col("r.lat").alias("rlat"))
    joined = m.join(first, "zamek_id_sp", "left")
    return joined.select("manor_url", "zamek_id_sp", "registry_url",
                         geodesic_distance("mlon", "mlat", "rlon", "rlat").alias("distance_m"))


def within_catalogue_near_duplicates(spark: SparkSession, data_dir: str, radius_m: float = 50.0,
                                     snapshot: str = CASTLE_SNAPSHOT) -> DataFrame:
    """Registry records at different points strictly closer than 50 m."""
    r = deduplicated_layer(spark, data_dir, "registry", snapshot).select("url", "lon", "lat")
    a = r.select(F.col("url").alias("url_a"), F.col("lon").alias("ax"), F.col("lat").alias("ay"))
    b = r.select(F.col("url").alias("url_b"), F.col("lon").alias("bx"), F.col("lat").alias("by"))
    pairs = pairs_within(a, b, radius_m, left_lon="ax", left_lat="ay", right_lon="bx", right_lat="by",
                         inclusive=False)
    return pairs.where(F.col("url_a") < F.col("url_b")).select("url_a", "url_b", "distance_m")


def uncatalogued_heritage_pois(spark: SparkSession, data_dir: str, radius_m: float = 500.0,
                               castle_snapshot: str = CASTLE_SNAPSHOT,
                               manor_snapshot: str = MANOR_SNAPSHOT) -> DataFrame:
    """Castle-like POIs with no catalogue record within 500 m."""
    pois = _pois(spark, data_dir).where(F.col("poi_category").isin("castle", "fort", "ruins", "ruin", "palace"))
    records = reduce(DataFrame.unionByName, [
        _layer(spark, data_dir, "registry", castle_snapshot).select("lon", "lat"),
        _layer(spark, data_dir, "guide", castle_snapshot).select("lon", "lat"),
        _layer(spark, data_dir, "manors", manor_snapshot).select("lon", "lat"),
    ]).where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    poi_pts = pois.select(F.col("lon").alias("px"), F.col("lat").alias("py")).distinct()
    near = pairs_within(
        poi_pts, records.select(F.col("lon").alias("rx"), F.col("lat").alias("ry")), radius_m,
        left_lon="px", left_lat="py", right_lon="rx", right_lat="ry", explode="right",
    ).select("px", "py").distinct()
    covered = near.select(F.col("px").alias("lon"), F.col("py").alias("lat"))
    return pois.join(covered, ["lon", "lat"], "left_anti").select("poi_id", "poi_category", "poi_name", "lon", "lat")


def match_clusters(spark: SparkSession, data_dir: str, snapshot: str = CASTLE_SNAPSHOT,
                   radius_m: float = PAIR_RADIUS_M) -> DataFrame:
    """Registry and guide records grouped by chains of 200 m matches."""
    sp = deduplicated_layer(spark, data_dir, "registry", snapshot).select("url", "lon", "lat")
    net = deduplicated_layer(spark, data_dir, "guide", snapshot).select("url", "lon", "lat")
    pairs = catalogue_pairs_of(sp, net, radius_m)
    nodes = sp.select(F.lit("registry").alias("layer"), "url").unionByName(
        net.select(F.lit("guide").alias("layer"), "url"))
    comp = connected_components(nodes.select(F.col("url").alias("node")), pairs, src="url_sp", dst="url_net")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        nodes.join(comp.withColumnRenamed("node", "url"), "url")
        .join(sizes, "component")
        .select("layer", "url", F.col("component").alias("cluster_id"), "cluster_size")
    )


def heritage_site_clusters(spark: SparkSession, data_dir: str, radius_m: float = 100.0) -> DataFrame:
    """Heritage POIs grouped into sites by chains of neighbours within 100 m.

    POIs on the same spot are one node, so a crowded point never produces
    all pairs among its POIs.
    """
    pois = checkpointed(_pois(spark, data_dir).select("poi_id", "lon", "lat"))
    spots = pois.groupBy("lon", "lat").agg(F.min("poi_id").alias("spot"))
    links = neighbour_links(spots, radius_m, id_col="spot")
    comp = connected_components(spots.select(F.col("spot").alias("node")), links)
    per_poi = pois.join(spots, ["lon", "lat"]).join(comp.withColumnRenamed("node", "spot"), "spot")
    per_comp = per_poi.groupBy("component").agg(
        F.min("poi_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return per_poi.join(per_comp, "component").select("poi_id", "cluster_id", "cluster_size")


def approx_nearest_distance_quantiles(spark: SparkSession, data_dir: str,
                                      quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of registry-to-nearest-POI distances."""
    d = registry_nearest_poi(spark, data_dir).where(F.col("poi_id").isNotNull())
    agg = d.agg(F.percentile_approx("distance_m", list(quantiles), accuracy).alias("q"),
                F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("q").alias("distance_m"))).alias("z"), "n") \
        .select(F.col("z.quantile").alias("quantile"), F.col("z.distance_m").alias("distance_m"), "n")


# --- reference SQL (DuckDB, tables as views) ----------------------------------
#
# The same answers by brute force: every registry record against every guide
# record, with the ellipsoid distance written out in SQL.

def _distance_sql(x1: str, y1: str, x2: str, y2: str) -> str:
    from kasztel.functions.geo import distance_sql
    return distance_sql(x1, y1, x2, y2)


def _scan_sql_of(layer: str, snapshot: str) -> str:
    from kasztel.plans.layers import _scan_sql
    return _scan_sql(layer, snapshot)


def _dedup_sql(layer: str, snapshot: str) -> str:
    from kasztel.plans.layers import _scan_sql
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY url) AS _rn "
            f"FROM ({_scan_sql(layer, snapshot)})) WHERE _rn = 1")


CATALOGUE_PAIRS_SQL = f"""
WITH sp AS ({_dedup_sql("registry", CASTLE_SNAPSHOT)}),
     net AS ({_dedup_sql("guide", CASTLE_SNAPSHOT)}),
     d AS (SELECT sp.url AS url_sp, net.url AS url_net,
                  {_distance_sql("sp.lon", "sp.lat", "net.lon", "net.lat")} AS distance_m
           FROM sp, net WHERE sp.lon IS NOT NULL AND net.lon IS NOT NULL)
SELECT url_sp, url_net, distance_m FROM d WHERE distance_m <= 200.0
"""

UNMATCHED_RECORDS_SQL = f"""
WITH sp AS ({_dedup_sql("registry", CASTLE_SNAPSHOT)}),
     net AS ({_dedup_sql("guide", CASTLE_SNAPSHOT)}),
     p AS ({CATALOGUE_PAIRS_SQL})
SELECT 'registry' AS layer, url, lon, lat FROM sp WHERE url NOT IN (SELECT url_sp FROM p)
UNION ALL
SELECT 'guide' AS layer, url, lon, lat FROM net WHERE url NOT IN (SELECT url_net FROM p)
"""

AMBIGUOUS_MATCHES_SQL = f"""
WITH p AS ({CATALOGUE_PAIRS_SQL})
SELECT 'registry' AS layer, url_sp AS url, count(*) AS pair_count, min(distance_m) AS nearest_m
FROM p GROUP BY url_sp HAVING count(*) >= 2
UNION ALL
SELECT 'guide' AS layer, url_net AS url, count(*) AS pair_count, min(distance_m) AS nearest_m
FROM p GROUP BY url_net HAVING count(*) >= 2
"""


# Reference SQL: registry records at different points closer than 50 m.
WITHIN_CATALOGUE_NEAR_DUPLICATES_SQL = f"""
WITH r AS ({_dedup_sql("registry", CASTLE_SNAPSHOT)}),
     d AS (SELECT a.url AS url_a, b.url AS url_b, {_distance_sql("a.lon", "a.lat", "b.lon", "b.lat")} AS distance_m
           FROM r a, r b WHERE a.url < b.url AND a.lon IS NOT NULL AND b.lon IS NOT NULL)
SELECT url_a, url_b, distance_m FROM d WHERE distance_m < 50.0
"""

# Reference SQL: manors within a kilometre of a registry castle.
MANOR_CASTLE_NEIGHBOURS_SQL = f"""
WITH m AS ({_dedup_sql("manors", MANOR_SNAPSHOT)}),
     r AS ({_dedup_sql("registry", CASTLE_SNAPSHOT)}),
     d AS (SELECT m.url AS manor_url, r.url AS registry_url,
                  {_distance_sql("m.lon", "m.lat", "r.lon", "r.lat")} AS distance_m
           FROM m, r WHERE m.lon IS NOT NULL AND r.lon IS NOT NULL)
SELECT manor_url, registry_url, distance_m FROM d WHERE distance_m <= 1000.0
"""

# Reference SQL: guide ratings averaged per registry province over pairs.
PROVINCE_RATING_SUMMARY_SQL = f"""
WITH sp AS ({_dedup_sql("registry", CASTLE_SNAPSHOT)}),
     net AS ({_dedup_sql("guide", CASTLE_SNAPSHOT)}),
     p AS ({CATALOGUE_PAIRS_SQL})
SELECT sp.wojewodztwo, count(*) AS pairs, avg(net.ocena_skala) AS avg_ocena,
       avg(net.trudnosc_odnalezienia_skala) AS avg_odnalezienia, avg(net.trudnosc_dojscia_skala) AS avg_dojscia
FROM p JOIN sp ON sp.url = p.url_sp JOIN net ON net.url = p.url_net
GROUP BY sp.wojewodztwo
"""

# Reference SQL: pairs under true and under swapped-axis distance.
AXIS_ORDER_COMPARISON_SQL = f"""
WITH sp AS ({_dedup_sql("registry", CASTLE_SNAPSHOT)}),
     net AS ({_dedup_sql("guide", CASTLE_SNAPSHOT)}),
     d AS (SELECT sp.url AS url_sp, net.url AS url_net,
                  {_distance_sql("sp.lon", "sp.lat", "net.lon", "net.lat")} AS true_m,
                  {_distance_sql("sp.lat", "sp.lon", "net.lat", "net.lon")} AS swapped_m
           FROM sp, net WHERE sp.lon IS NOT NULL AND net.lon IS NOT NULL)
SELECT url_sp, url_net, true_m <= 200.0 AS in_true, swapped_m <= 200.0 AS in_swapped, true_m, swapped_m
FROM d WHERE true_m <= 200.0 OR swapped_m <= 200.0
"""


def _poi_sql() -> str:
    from kasztel.plans.places import POI_EXTRACT_SQL
    return POI_EXTRACT_SQL


_POI_ATTRS_SQL = ", ".join(f"p.{c}" for c in POI_ATTRIBUTES)

# Reference SQL: nearest heritage POI within 200 m of each registry record.
REGISTRY_NEAREST_POI_SQL = f"""
WITH sp AS ({_dedup_sql("registry", CASTLE_SNAPSHOT)}),
     pois AS ({_poi_sql()}),
     c AS (SELECT sp.url, p.poi_id, {_distance_sql("sp.lon", "sp.lat", "p.lon", "p.lat")} AS d
           FROM sp, pois p WHERE sp.lon IS NOT NULL),
     best AS (SELECT url, poi_id, d, row_number() OVER (PARTITION BY url ORDER BY d, poi_id) AS rn
              FROM c WHERE d <= 200.0)
SELECT sp.url, best.poi_id, best.d AS distance_m
FROM sp LEFT JOIN best ON best.url = sp.url AND best.rn = 1
"""

_REG_COLS = ["wojewodztwo", "powiat", "gmina", "typ_oryginalny", "typ_interpretowany",
             "data_wprowadzenia", "data_aktualizacji", "opis"]
_NET_COLS = ["stan_tekst", "stan_opis", "wstep", "parking", "trudnosc_odnalezienia_skala",
             "trudnosc_odnalezienia_tekst", "trudnosc_odnalezienia_opis", "trudnosc_dojscia_skala",
             "trudnosc_dojscia_tekst", "trudnosc_dojscia_opis", "ocena_skala", "ocena_tekst", "ocena_opis"]

_MERGED_SQL = f"""
WITH sp AS ({_dedup_sql("registry", CASTLE_SNAPSHOT)}),
     net AS ({_dedup_sql("guide", CASTLE_SNAPSHOT)}),
     pr AS ({CATALOGUE_PAIRS_SQL}),
     u AS (
       SELECT sp.nazwa AS nazwa_sp, net.nazwa AS nazwa_net, sp.url AS url_sp, net.url AS url_net,
              sp.zamek_id AS zamek_id_sp, {", ".join("sp." + c for c in _REG_COLS)},
              {", ".join("net." + c for c in _NET_COLS)},
              (sp.lon + net.lon) / 2.0 AS lon, (sp.lat + net.lat) / 2.0 AS lat
       FROM pr JOIN sp ON sp.url = pr.url_sp JOIN net ON net.url = pr.url_net
       UNION ALL BY NAME
       SELECT nazwa AS nazwa_sp, url AS url_sp, zamek_id AS zamek_id_sp, {", ".join(_REG_COLS)}, lon, lat
       FROM sp WHERE url NOT IN (SELECT url_sp FROM pr)
       UNION ALL BY NAME
       SELECT nazwa AS nazwa_net, url AS url_net, {", ".join(_NET_COLS)}, lon, lat
       FROM net WHERE url NOT IN (SELECT url_net FROM pr))
SELECT *, CASE WHEN typ_interpretowany = 'zniszczony' OR stan_tekst = 'Brak śladów' THEN 'odrzucony' END
       AS review_status
FROM u
"""

# Reference SQL: the merged castle layer with its nearest POI.
CONFLATE_CATALOGUES_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS _rid, * FROM ({_MERGED_SQL})),
     pois AS ({_poi_sql()}),
     c AS (SELECT m._rid, p.poi_id, {_distance_sql("m.lon", "m.lat", "p.lon", "p.lat")} AS d
           FROM m, pois p WHERE m.lon IS NOT NULL),
     best AS (SELECT _rid, poi_id, row_number() OVER (PARTITION BY _rid ORDER BY d, poi_id) AS rn
              FROM c WHERE d <= 200.0)
SELECT {", ".join("m." + c for c in CASTLE_COLUMNS if c not in POI_ATTRIBUTES)}, {_POI_ATTRS_SQL}
FROM m LEFT JOIN best b ON b._rid = m._rid AND b.rn = 1 LEFT JOIN pois p ON p.poi_id = b.poi_id
"""

# Reference SQL: the enriched manor layer.
ENRICH_CATALOGUE_SQL = f"""
WITH m AS ({_dedup_sql("manors", MANOR_SNAPSHOT)}),
     pois AS ({_poi_sql()}),
     c AS (SELECT m.url, p.poi_id, {_distance_sql("m.lon", "m.lat", "p.lon", "p.lat")} AS d
           FROM m, pois p WHERE m.lon IS NOT NULL),
     best AS (SELECT url, poi_id, row_number() OVER (PARTITION BY url ORDER BY d, poi_id) AS rn
              FROM c WHERE d <= 100.0)
SELECT CAST(NULL AS VARCHAR) AS review_status, {", ".join("m." + c for c in layer_columns("manors"))},
       {_POI_ATTRS_SQL}
FROM m LEFT JOIN best b ON b.url = m.url AND b.rn = 1 LEFT JOIN pois p ON p.poi_id = b.poi_id
"""

# Reference SQL: merged castles per province.
CASTLE_STATUS_BY_PROVINCE_SQL = f"""
SELECT wojewodztwo, count(*) AS rows,
       sum(CASE WHEN url_sp IS NOT NULL AND url_net IS NOT NULL THEN 1 ELSE 0 END) AS paired,
       sum(CASE WHEN url_sp IS NOT NULL AND url_net IS NULL THEN 1 ELSE 0 END) AS registry_only,
       sum(CASE WHEN url_sp IS NULL AND url_net IS NOT NULL THEN 1 ELSE 0 END) AS guide_only,
       sum(CASE WHEN review_status = 'odrzucony' THEN 1 ELSE 0 END) AS rejected,
       sum(CASE WHEN poi_id IS NOT NULL THEN 1 ELSE 0 END) AS with_poi
FROM ({CONFLATE_CATALOGUES_SQL}) GROUP BY wojewodztwo
"""

# Reference SQL: POIs attached to two or more merged castle rows.
POI_REUSE_SQL = f"""
SELECT poi_id, count(*) AS row_count,
       sum(CASE WHEN url_sp IS NOT NULL AND url_net IS NOT NULL THEN 1 ELSE 0 END) AS paired_rows
FROM ({CONFLATE_CATALOGUES_SQL}) WHERE poi_id IS NOT NULL GROUP BY poi_id HAVING count(*) >= 2
"""

# Reference SQL: which source flagged each rejected castle.
REJECTION_REASONS_SQL = f"""
SELECT url_sp, url_net, coalesce(typ_interpretowany = 'zniszczony', false) AS by_registry,
       coalesce(stan_tekst = 'Brak śladów', false) AS by_guide
FROM ({_MERGED_SQL}) WHERE review_status = 'odrzucony'
"""

# Reference SQL: castle-like POIs with no catalogue record within 500 m.
UNCATALOGUED_HERITAGE_POIS_SQL = f"""
WITH pois AS (SELECT * FROM ({_poi_sql()}) WHERE poi_category IN ('castle', 'fort', 'ruins', 'ruin', 'palace')),
     rec AS (SELECT lon, lat FROM ({_scan_sql_of("registry", CASTLE_SNAPSHOT)})
             UNION ALL SELECT lon, lat FROM ({_scan_sql_of("guide", CASTLE_SNAPSHOT)})
             UNION ALL SELECT lon, lat FROM ({_scan_sql_of("manors", MANOR_SNAPSHOT)}))
SELECT poi_id, poi_category, poi_name, lon, lat FROM pois p
WHERE NOT EXISTS (SELECT 1 FROM rec r WHERE r.lon IS NOT NULL
                  AND {_distance_sql("p.lon", "p.lat", "r.lon", "r.lat")} <= 500.0)
"""


def _outside_sql() -> str:
    from kasztel.plans.places import _HOME_AREA_EDGES_SQL, _inside_sql
    return f"""
WITH m AS (SELECT row_number() OVER () AS _pid, url_sp, url_net, lon, lat
           FROM ({_MERGED_SQL}) WHERE lon IS NOT NULL AND lat IS NOT NULL),
     hit AS ({_inside_sql("SELECT _pid, lon, lat FROM m", _HOME_AREA_EDGES_SQL)})
SELECT url_sp, url_net, lon, lat FROM m WHERE _pid NOT IN (SELECT _pid FROM hit)
"""


# Reference SQL: merged castle points outside the home country's area.
CASTLES_OUTSIDE_COUNTRY_SQL = _outside_sql()


def _components_sql(nodes: str, edges: str) -> str:
    """Rows (node, component) by a recursive closure: every node collects the
    ids reachable from it; its component is the smallest."""
    return f"""
WITH RECURSIVE e AS (SELECT a, b FROM ({edges}) UNION SELECT b AS a, a AS b FROM ({edges})),
r(node, comp) AS (SELECT node, node FROM ({nodes})
                  UNION SELECT e.b, r.comp FROM r JOIN e ON e.a = r.node)
SELECT node, min(comp) AS component FROM r GROUP BY node
"""


# Reference SQL: registry and guide records clustered by chains of matches.
MATCH_CLUSTERS_SQL = f"""
WITH sp AS ({_dedup_sql("registry", CASTLE_SNAPSHOT)}),
     net AS ({_dedup_sql("guide", CASTLE_SNAPSHOT)}),
     nodes AS (SELECT 'registry' AS layer, url FROM sp UNION ALL SELECT 'guide' AS layer, url FROM net),
     comp AS ({_components_sql("SELECT url AS node FROM nodes",
                               f"SELECT url_sp AS a, url_net AS b FROM ({CATALOGUE_PAIRS_SQL})")}),
     sizes AS (SELECT component, count(*) AS cluster_size FROM comp GROUP BY component)
SELECT nodes.layer, nodes.url, comp.component AS cluster_id, sizes.cluster_size
FROM nodes JOIN comp ON comp.node = nodes.url JOIN sizes ON sizes.component = comp.component
"""

# Reference SQL: heritage POIs clustered by chains of neighbours within 100 m.
HERITAGE_SITE_CLUSTERS_SQL = f"""
WITH pois AS ({_poi_sql()}),
     e AS (SELECT a.poi_id AS a, b.poi_id AS b FROM pois a, pois b
           WHERE a.poi_id < b.poi_id AND {_distance_sql("a.lon", "a.lat", "b.lon", "b.lat")} <= 100.0),
     comp AS ({_components_sql("SELECT poi_id AS node FROM pois", "SELECT a, b FROM e")}),
     sizes AS (SELECT component, count(*) AS cluster_size FROM comp GROUP BY component)
SELECT comp.node AS poi_id, comp.component AS cluster_id, sizes.cluster_size
FROM comp JOIN sizes ON sizes.component = comp.component
"""
