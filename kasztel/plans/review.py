"""Jobs that help people review and use the merged catalogues."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasztel.operators.spatial_join import nearest_records
from kasztel.plans import conflation
from kasztel.plans.places import heritage_pois
from kasztel.session import checkpointed, fresh_path, ship_package
from kasztel.sources.layers import finished_or_new, scan_layer
from kasztel.sources.tables import read_table

KEYS = ["url_sp", "url_net"]
PREVIOUS_SNAPSHOT = "2026-02-16"
NEAR_LIMIT_M = 150.0
#: First words of a castle's name that say only what it is: castle, ruins, in.
PLAIN_WORDS = ("zamek", "zamku", "ruiny", "ruina", "w", "we")
#: Times that the map is divided at most to find areas for reviewers.
DIVISIONS = 24


def plain_name(name: str | None) -> str | None:
    """A castle's name without case, accents, punctuation and plain first words."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", name.lower().replace("ł", "l"))
    kept = ((c, unicodedata.category(c)) for c in letters)
    words = "".join(c if k[0] == "L" or k == "Nd" else "" if k[0] == "M" else " " for c, k in kept).split()
    while words and words[0] in PLAIN_WORDS:
        words.pop(0)
    return " ".join(words)


def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def with_plain_name(rows: DataFrame, name_col: str, out_col: str) -> DataFrame:
    """Add the normalised name, as :func:`plain_name` gives it."""
    ship_package(rows.sparkSession)
    return rows.withColumn(out_col, F.pandas_udf(_plain_names, "string")(name_col))


def with_name_agreement(pairs: DataFrame, registry: DataFrame, guide: DataFrame) -> DataFrame:
    """``pairs`` with both names as stored and normalised, and how alike they are."""
    ship_package(pairs.sparkSession)
    plain = F.pandas_udf(_plain_names, "string")
    sp = registry.select(F.col("url").alias("url_sp"), F.col("nazwa").alias("nazwa_sp"), plain("nazwa").alias("name_sp"))
    net = guide.select(F.col("url").alias("url_net"), F.col("nazwa").alias("nazwa_net"), plain("nazwa").alias("name_net"))
    named = pairs.join(sp, "url_sp").join(net, "url_net")
    comparable = (F.length("name_sp") > 0) & (F.length("name_net") > 0)
    alike = 1 - F.levenshtein("name_sp", "name_net") / F.greatest(F.length("name_sp"), F.length("name_net"))
    return named.withColumn("similarity", F.when(comparable, alike)).withColumn(
        "names_agree", F.when(comparable, F.col("name_sp") == F.col("name_net")))


def _named_pairs(spark: SparkSession, data_dir: str, snapshot: str, radius_m: float) -> DataFrame:
    sp = conflation.deduplicated_layer(spark, data_dir, "registry", snapshot)
    net = conflation.deduplicated_layer(spark, data_dir, "guide", snapshot)
    return with_name_agreement(conflation.catalogue_pairs_of(sp, net, radius_m), sp, net)


def registry_guide_name_agreement(spark: SparkSession, data_dir: str, snapshot: str = conflation.CASTLE_SNAPSHOT,
                                  radius_m: float = conflation.PAIR_RADIUS_M) -> DataFrame:
    """Compare the names of each registry-guide pair.

    The share of comparable pairs whose names agree is reported as the observed
    metric ``name_agreement``.
    """
    named = _named_pairs(spark, data_dir, snapshot, radius_m)
    found = named.select(*KEYS, "name_sp", "name_net", "similarity", "names_agree")
    return found.observe("name_agreement", F.avg(F.col("names_agree").cast("double")).alias("share"))


def numbered(rows: DataFrame, order: list, name: str) -> DataFrame:
    """Number all rows from 1 in ``order``, each partition of the sorted rows by
    itself, so that none holds them all."""
    rows = checkpointed(rows.orderBy(*order)).withColumn("_part", F.spark_partition_id())
    sizes = rows.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_part = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return rows.withColumn("_at", in_part).join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part").withColumn(
        name, F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")


def match_review_queue(spark: SparkSession, data_dir: str, near_limit_m: float = NEAR_LIMIT_M,
                       snapshot: str = conflation.CASTLE_SNAPSHOT,
                       radius_m: float = conflation.PAIR_RADIUS_M) -> DataFrame:
    """Rank the pairs that are doubtful by distance or by name, worst first."""
    named = _named_pairs(spark, data_dir, snapshot, radius_m)
    doubtful = named.withColumn("near_limit", F.col("distance_m") >= near_limit_m).withColumn(
        "names_differ", F.coalesce(~F.col("names_agree"), F.lit(False))).where("near_limit or names_differ")
    order = [F.col("similarity").asc_nulls_last(), F.desc("distance_m"), F.asc("url_sp"), F.asc("url_net")]
    return numbered(doubtful, order, "review_rank").select(
        "review_rank", *KEYS, "nazwa_sp", "nazwa_net", "distance_m", "similarity", "near_limit", "names_differ")


def closest_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs accepted from the shortest on, each record once.

    In every round the pairs that are the closest choice of both their records
    are accepted, and all others of these records go; this accepts the same
    pairs as one pass over the sorted list.
    """
    rank = F.struct("distance_m", *KEYS)
    left, accepted = checkpointed(pairs.select("distance_m", *KEYS)), None
    while left.take(1):
        best_sp = left.groupBy("url_sp").agg(F.min(rank).alias("_best_sp"))
        best_net = left.groupBy("url_net").agg(F.min(rank).alias("_best_net"))
        chosen = left.join(best_sp, "url_sp").join(best_net, "url_net").where(
            (F.col("_best_sp") == rank) & (F.col("_best_net") == rank)).select("distance_m", *KEYS)
        chosen = checkpointed(chosen)
        accepted = chosen if accepted is None else accepted.unionByName(chosen)
        left = checkpointed(left.join(chosen.select("url_sp"), "url_sp", "left_anti").join(
            chosen.select("url_net"), "url_net", "left_anti").select("distance_m", *KEYS))
    return left if accepted is None else accepted


def one_to_one_castles(spark: SparkSession, data_dir: str, snapshot: str = conflation.CASTLE_SNAPSHOT,
                       radius_m: float = conflation.PAIR_RADIUS_M) -> DataFrame:
    """Merge registry and guide castles so that each record is used once."""
    sp = conflation.deduplicated_layer(spark, data_dir, "registry", snapshot)
    net = conflation.deduplicated_layer(spark, data_dir, "guide", snapshot)
    pairs = closest_pairs(conflation.catalogue_pairs_of(sp, net, radius_m))
    return conflation.merge_castles(sp, net, pairs).select(*KEYS, "nazwa_sp", "nazwa_net", "lon", "lat")


def heritage_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All castles and manors in one list; a manor that refers to a listed castle
    is shown with it, any other on a row of its own."""
    castles = checkpointed(conflation.merged_castles(spark, data_dir))
    manors = checkpointed(conflation.enriched_manors(spark, data_dir))
    shared = ["wojewodztwo", "powiat", "gmina", "lon", "lat", "review_status", "poi_id"]
    castle_id = F.when(~F.col("zamek_id_sp").isin("", "---"), F.col("zamek_id_sp"))
    referring = manors.withColumn("_castle", castle_id)
    listed = castles.select(castle_id.alias("_castle")).where("_castle is not null").distinct()
    of_castle = referring.where("_castle is not null").groupBy("_castle").agg(F.sort_array(F.collect_list("url")).alias("_manors"))
    none = F.array().cast("array<string>")
    first = castles.withColumn("_castle", castle_id).join(of_castle, "_castle", "left").select(
        *KEYS, F.lit(None).cast("string").alias("url_manor"), F.coalesce("_manors", none).alias("manor_urls"),
        F.coalesce("nazwa_sp", "nazwa_net").alias("nazwa"), *shared)
    alone = referring.join(listed, "_castle", "left_anti").select(
        *[F.lit(None).cast("string").alias(k) for k in KEYS], F.col("url").alias("url_manor"), none.alias("manor_urls"),
        F.col("nazwa_sp").alias("nazwa"), *shared)
    return first.unionByName(alone)


def poi_attachment_changes(spark: SparkSession, data_dir: str, before: str = PREVIOUS_SNAPSHOT,
                           after: str = conflation.CASTLE_SNAPSHOT, store: str | None = None) -> DataFrame:
    """Merged castles whose attached POI differs between two snapshots.

    Each snapshot's attachments are kept in ``store`` under its date; one that is
    complete is read again, so a repeated or resumed run changes nothing.
    """
    store = store or fresh_path(spark, "poi_attachments")
    features, boundaries = read_table(spark, data_dir, "layer_features"), read_table(spark, data_dir, "boundaries")
    attached = []
    for date, table in ((before, "places_previous"), (after, "places")):
        path, finished = finished_or_new(spark, store, "snapshot", date)
        if not finished:
            pois = heritage_pois(read_table(spark, data_dir, table), boundaries)
            castles = conflation.conflate(scan_layer(features, "registry", date), scan_layer(features, "guide", date), pois)
            castles.select(*KEYS, "poi_id", "poi_name").write.parquet(path)
        attached.append(spark.read.parquet(path))
    old, new = attached[0].alias("old"), attached[1].alias("new")
    same = F.col("old.url_sp").eqNullSafe(F.col("new.url_sp")) & F.col("old.url_net").eqNullSafe(F.col("new.url_net"))
    return old.join(new, same).where(~F.col("old.poi_id").eqNullSafe(F.col("new.poi_id"))).select(
        "new.url_sp", "new.url_net", F.col("old.poi_id").alias("poi_id_before"), F.col("old.poi_name").alias("poi_name_before"),
        F.col("new.poi_id").alias("poi_id_after"), F.col("new.poi_name").alias("poi_name_after"))


def misplaced_records(spark: SparkSession, data_dir: str, snapshot: str = conflation.CASTLE_SNAPSHOT,
                      manor_snapshot: str = conflation.MANOR_SNAPSHOT, neighbours: int = 10) -> DataFrame:
    """Castles and manors whose nearest records are all in other provinces: their
    point or their province is probably wrong. Names the province that most of the
    neighbours have, and how many have it."""
    features = read_table(spark, data_dir, "layer_features")
    columns = ["url", "layer", "wojewodztwo"]
    layers = [scan_layer(features, layer, date).select("url", F.lit(layer).alias("layer"), "wojewodztwo", "lon", "lat")
              for layer, date in (("registry", snapshot), ("manors", manor_snapshot))]
    records = checkpointed(layers[0].unionByName(layers[1]).dropna())
    # One more than asked for, as a record is the nearest to itself.
    near = nearest_records(records, neighbours + 1, columns=columns)
    itself = [F.col(c) for c in columns]
    others = F.filter("nearest", lambda x: ~((x["url"] == itself[0]) & (x["layer"] == itself[1]) & (x["wojewodztwo"] == itself[2])))
    around = records.join(near, ["lon", "lat"]).withColumn("_around", F.transform(F.slice(others, 1, neighbours), lambda x: x["wojewodztwo"]))
    votes = F.transform(F.array_distinct("_around"), lambda p: F.struct(
        (-F.size(F.filter("_around", lambda x: x == p))).alias("less"), p.alias("name")))
    alone = (F.size("_around") > 0) & ~F.array_contains("_around", F.col("wojewodztwo"))
    return around.where(alone).withColumn("_most", F.array_min(votes)).select(
        "layer", "url", "wojewodztwo", "lon", "lat", F.col("_most.name").alias("likely_wojewodztwo"),
        (-F.col("_most.less")).cast("long").alias("votes"))


def _half_steps(value: Column, low: float, width: float) -> Column:
    """Number of the finest strip that holds ``value``; one on a border is in the upper strip."""
    size, last = width / (1 << DIVISIONS), (1 << DIVISIONS) - 1
    near = F.floor((value - low) / size)
    # The quotient is rounded, the borders are exact.
    exact = near + F.when(value < near * size + low, -1).when(value >= (near + 1) * size + low, 1).otherwise(0)
    return F.least(F.greatest(exact, F.lit(0)), F.lit(last)).cast("long")


def with_areas(rows: DataFrame, max_rows: int = 50) -> DataFrame:
    """Add the map area of each row's point (``lon, lat``).

    The whole map is divided into four, and so is every part with more than
    ``max_rows`` rows, up to 24 times. ``area`` has one digit for each division (0
    south-west, 1 south-east, 2 north-west, 3 north-east); ``area_rows`` is the number
    of rows in it, and ``xmin, ymin, xmax, ymax`` are its limits.
    """
    placed = rows.withColumn("_x", _half_steps(F.col("lon"), -180.0, 360.0)).withColumn("_y", _half_steps(F.col("lat"), -90.0, 180.0))
    # Rows of one spot count as one from here on.
    spots = checkpointed(placed.groupBy("_x", "_y").agg(F.count("*").alias("_n")))
    level = F.explode(F.sequence(F.lit(0), F.lit(DIVISIONS))).alias("_level")
    parts = spots.select("_x", "_y", "_n", level)
    parts = parts.withColumn("_px", F.expr(f"shiftright(_x, {DIVISIONS} - _level)")).withColumn("_py", F.expr(f"shiftright(_y, {DIVISIONS} - _level)"))
    part = ["_level", "_px", "_py"]
    whole = parts.groupBy(*part).agg(F.sum("_n").alias("area_rows")).where((F.col("area_rows") <= max_rows) | (F.col("_level") == DIVISIONS))
    # Of the parts that need no division, the largest around a spot is its area.
    areas = parts.drop("_n").join(whole, part).groupBy("_x", "_y").agg(F.min(F.struct(*part, "area_rows")).alias("_area"))
    found = placed.join(areas, ["_x", "_y"]).drop("_x", "_y").select(*rows.columns, "_area.*")
    digits = F.transform(F.sequence(F.lit(1), F.lit(DIVISIONS)), lambda i: F.when(
        i <= F.col("_level"), F.call_function("getbit", F.col("_px"), F.greatest(F.col("_level") - i, F.lit(0)))
        + 2 * F.call_function("getbit", F.col("_py"), F.greatest(F.col("_level") - i, F.lit(0)))).cast("string"))
    width = F.pow(F.lit(2.0), -F.col("_level"))
    limits = [(low + (F.col(at) + step) * size * width).alias(name) for name, at, step, low, size in (
        ("xmin", "_px", 0, -180.0, 360.0), ("ymin", "_py", 0, -90.0, 180.0), ("xmax", "_px", 1, -180.0, 360.0), ("ymax", "_py", 1, -90.0, 180.0))]
    return found.select(*rows.columns, F.array_join(digits, "").alias("area"), "area_rows", *limits)


def stored_area(spark: SparkSession, store: str, area: str) -> DataFrame:
    """The stored records of one area. Files are sorted by area, so little else is read."""
    return spark.read.parquet(store).where(F.col("area") == area)


def review_areas(spark: SparkSession, data_dir: str, max_rows: int = 50, store: str | None = None) -> DataFrame:
    """Share out all castles and manors that await review by map areas of limited size.

    The whole records are kept in ``store``, from which :func:`stored_area` loads one area.
    """
    store = store or fresh_path(spark, "review_areas")
    waiting = checkpointed(heritage_register(spark, data_dir).where("review_status is null").dropna(subset=["lon", "lat"]))
    with_areas(waiting, max_rows).repartitionByRange("area").sortWithinPartitions("area").write.parquet(store)
    return spark.read.parquet(store).select(*KEYS, "url_manor", "area", "area_rows", "xmin", "ymin", "xmax", "ymax")
