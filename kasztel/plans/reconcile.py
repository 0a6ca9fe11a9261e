"""Jobs that find the same thing again where its point or its id has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasztel.functions.geodesic import geodesic_distance
from kasztel.operators.spatial_join import nearest_within, pairs_within
from kasztel.plans import conflation
from kasztel.plans.review import with_plain_name
from kasztel.session import checkpointed
from kasztel.sources.layers import scan_layer
from kasztel.sources.places import with_point
from kasztel.sources.tables import read_table

SUCCESSOR_RADIUS_M = 200.0


def _alone(records: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """Records with no other one within the radius, those without a point included."""
    others = others.select(F.col("url").alias("_other"), "lon", "lat")
    return nearest_within(records, others, radius_m, candidate_id="_other", distance_col="_near_m").where("_near_m is null").drop("_other", "_near_m")


def same_names(registry: DataFrame, guide: DataFrame, radius_m: float = conflation.PAIR_RADIUS_M) -> DataFrame:
    """Pairs of records with the same normalised name, of those that have no record
    of the other layer within the radius.

    ``distance_m`` is null where either has no point. A pair is ``unambiguous`` if no
    other record of either layer has its name.
    """
    sides = []
    for suffix, records, others in (("sp", registry, guide), ("net", guide, registry)):
        named = with_plain_name(_alone(records, others, radius_m), "nazwa", "name").where("name != ''")
        named = checkpointed(named.select("name", *(F.col(c).alias(f"{c}_{suffix}") for c in ("url", "lon", "lat"))))
        # All records of a name on one side pair with all of the other, so counting each side is enough.
        sides.append(named.join(named.groupBy("name").agg(F.count("*").alias(f"n_{suffix}")), "name"))
    return sides[0].join(sides[1], "name").select(
        "url_sp", "url_net", "name", geodesic_distance("lon_sp", "lat_sp", "lon_net", "lat_net").alias("distance_m"),
        ((F.col("n_sp") == 1) & (F.col("n_net") == 1)).alias("unambiguous"))


def same_name_matches(spark: SparkSession, data_dir: str, snapshot: str = conflation.CASTLE_SNAPSHOT,
                      radius_m: float = conflation.PAIR_RADIUS_M) -> DataFrame:
    """Castles that matching by distance misses, as a point is wrong or absent:
    unmatched registry and guide records of the same name."""
    features = read_table(spark, data_dir, "layer_features")
    return same_names(*(scan_layer(features, layer, snapshot) for layer in ("registry", "guide")), radius_m)


def successors(gone: DataFrame, new: DataFrame, radius_m: float = SUCCESSOR_RADIUS_M) -> DataFrame:
    """For each ``name, lon, lat`` of ``gone``, the nearest of the ``new`` places with
    the same name within the radius, then the one with the smallest id.

    Places of one name on one spot are searched, and found, as one.
    """
    spot = ["name", "lon", "lat"]
    wanted = gone.where("name != ''").select(spot).distinct()
    offered = new.where("name != ''").groupBy(F.col("name").alias("_name"), F.col("lon").alias("_lon"), F.col("lat").alias("_lat")).agg(
        F.min(F.struct("current_id", "category_after")).alias("_place"))
    pairs = pairs_within(wanted, offered, radius_m, left_lon="lon", left_lat="lat", right_lon="_lon", right_lat="_lat", explode="left", distance_col="moved_m")
    nearest = pairs.where("name = _name").groupBy(spot).agg(F.min(F.struct("moved_m", "_place")).alias("_best"))
    return nearest.select(*spot, "_best._place.*", "_best.moved_m")


def crosswalk(previous: DataFrame, places: DataFrame, radius_m: float = SUCCESSOR_RADIUS_M) -> DataFrame:
    """Every previous place with its current id: ``kept``, ``renumbered`` or ``gone``."""
    def of_interest(table: DataFrame, id_name: str, category_name: str) -> DataFrame:
        return with_point(table).select(F.col("id").alias(id_name), F.col("basic_category").alias(category_name), F.col("names.primary").alias("name"), "lon", "lat")

    old = of_interest(previous, "previous_id", "category_before").withColumn("_was", F.lit(True))
    # An id that is repeated counts once.
    current = of_interest(places, "current_id", "category_after").groupBy("current_id").agg(F.min(F.struct("category_after", "name", "lon", "lat")).alias("_p"))
    current = current.select("current_id", "_p.category_after", *(F.col(f"_p.{c}").alias(f"_{c}") for c in ("name", "lon", "lat")), F.lit(True).alias("_is"))
    # One join by id tells kept, missing and new places apart.
    both = checkpointed(old.join(current, F.col("previous_id") == F.col("current_id"), "full"))
    columns = ["previous_id", "current_id", "outcome", "category_before", "category_after", "moved_m"]

    moved = geodesic_distance("lon", "lat", "_lon", "_lat")
    kept = both.where("_was and _is").withColumn("outcome", F.lit("kept")).withColumn("moved_m", moved).select(columns)

    missing = both.where("_is is null").select("previous_id", "category_before", "name", "lon", "lat")
    new = both.where("_was is null").select("current_id", "category_after", *(F.col(f"_{c}").alias(c) for c in ("name", "lon", "lat")))
    found = successors(missing, new, radius_m)
    outcome = F.when(F.col("current_id").isNull(), "gone").otherwise("renumbered")
    return kept.unionByName(missing.join(found, ["name", "lon", "lat"], "left").withColumn("outcome", outcome).select(columns))


def poi_id_crosswalk(spark: SparkSession, data_dir: str, radius_m: float = SUCCESSOR_RADIUS_M) -> DataFrame:
    """Carry references to places over to a new release, where some ids have changed."""
    return crosswalk(read_table(spark, data_dir, "places_previous"), read_table(spark, data_dir, "places"), radius_m)
