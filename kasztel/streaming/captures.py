"""Structured Streaming over page captures and stored layer snapshots.

Captures arrive as new Parquet files of ``site_pages`` / ``admin_pages``
rows; snapshots as new ``layer_features`` files. The jobs here keep their
results current as files land, with any lateness: nothing is dropped by a
watermark, because a capture that lands days late must still count.

Results count everything exactly once. Spark's checkpoint records which files
each micro-batch read, and every batch writes its output under its own batch
id (``.../batch=<id>``). A batch replayed after a stop adds equal rows there;
nothing that is stored is ever removed. Results are read as the newest logged
row of each key, or its least and greatest values, so a second copy makes no
difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasztel.functions.text import code_lookup
from kasztel.operators.pages import DETAIL_PAGE, LIST_PAGE, extract_detail_pages, extract_list_pages
from kasztel.plans.extraction import (
    DETAIL_CONTAINERS, LISTING_CONTAINERS, REGISTRY_COLUMNS, REGISTRY_HOST, Captures, registry_records,
)
from kasztel.session import fresh_path
from kasztel.sources.layers import path_exists, stored_bytes

#: Types of the registry layer's columns that aren't text.
REGISTRY_TYPES = {"data_wprowadzenia": "date", "data_aktualizacji": "date", "lon": "double", "lat": "double"}
#: Files of so many bytes together make one micro-batch, after which a stopped stream can go on.
BATCH_BYTES = 1 << 30
#: A larger table is read in about so many micro-batches.
BATCHES = 4
CAPTURE_COLUMNS = ["url", "html", "status", "listing", "page_offset", "view", "fetched_at", "ingested_at"]


def table_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over ``<data_dir>/<name>.parquet`` (a file or a folder of
    part files), with the table's own schema.

    A micro-batch takes new files up to ``batch_bytes``, or up to a quarter of a
    larger table, and one at least. Every batch works on the whole state, so with
    more of them for a larger table the work would grow faster than the table.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    batch_bytes = max(batch_bytes, -(-stored_bytes(spark, path) // BATCHES))
    # A stream takes folders or patterns, so a single file is given as a pattern
    # that matches nothing else.
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(path[:-1] + "[t]"))


def capture_stream(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("site_pages", "admin_pages"),
                   columns: list[str] | None = None) -> DataFrame:
    """One stream of captures from the capture tables, optionally narrowed."""
    cols = columns or CAPTURE_COLUMNS
    streams = [table_stream(spark, data_dir, t).select(*cols) for t in tables]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def view_key() -> F.Column:
    return F.coalesce(F.col("view"), F.lit(-1))


def run_stream(stream: DataFrame, store: str, write: Callable[[DataFrame, int], None],
               output_mode: str = "update") -> None:
    """Give every micro-batch to ``write`` until all available input is read.

    Progress is kept in ``<store>/checkpoint``: a later run with the same store
    goes on after the last committed batch, and may replay the one after it.
    """
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{store}/checkpoint")
             .foreachBatch(write)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_to_log(stream: DataFrame, store: str, output_mode: str = "update",
               summary: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
    """Run ``stream`` until all available input is processed, writing each
    micro-batch's rows to ``<store>/log/batch=<id>``; return the whole log.

    With ``summary`` a batch is written as what this makes of its own rows. If
    readers can merge the batches' summaries (by minimum and maximum, say), the
    stream needs no state, and a batch costs no more than its own rows.

    In update mode a batch holds the complete current aggregate of every key
    it touched, so the newest row per key (:func:`latest_by_key`) is the
    current state; each batch writes only its own rows, whatever the size of
    the state. The streaming checkpoint lives in ``<store>/checkpoint``;
    re-running with the same ``store`` resumes after the last committed
    batch. A replayed batch adds its rows once more; readers take one row per key.
    """
    spark = stream.sparkSession
    log_dir = f"{store}/log"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = summary(batch) if summary else batch
        rows.write.mode("append").parquet(f"{log_dir}/batch={batch_id}")

    run_stream(stream, store, on_batch, output_mode)
    if not path_exists(spark, log_dir):
        return None
    return spark.read.parquet(log_dir)


def latest_by_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest logged row of every key (highest batch id)."""
    values = [c for c in log.columns if c not in keys and c != "batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --- jobs ----------------------------------------------------------------------------

def failed_capture_alerts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Pages whose most recent capture failed, kept current from the stream.

    Each batch logs, for the pages it brought, their latest capture (by
    fetched_at) and the time of their latest success. The latest of these over
    all batches is a page's current state, in whatever order captures land.
    """
    store = store or fresh_path(spark, "failed_capture_alerts")
    caps = capture_stream(spark, data_dir, columns=["url", "view", "status", "fetched_at"])
    page = ["url", "view_key"]

    def latest_of_batch(batch: DataFrame) -> DataFrame:
        return batch.withColumn("view_key", view_key()).groupBy(*page).agg(
            F.max_by(F.struct("status", "fetched_at", "view"), F.col("fetched_at")).alias("last"),
            F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("last_good"),
        )

    log = run_to_log(caps, store, "append", latest_of_batch)
    if log is None:
        return spark.createDataFrame([], "url string, view int, status int, fetched_at timestamp, had_success boolean")
    state = log.groupBy(*page).agg(
        F.max_by("last", F.col("last.fetched_at")).alias("last"), F.max("last_good").alias("last_good"))
    return state.where(F.col("last.status") != 200).select(
        "url", F.col("last.view").alias("view"), F.col("last.status").alias("status"),
        F.col("last.fetched_at").alias("fetched_at"),
        (F.col("last_good").isNotNull() & (F.col("last_good") < F.col("last.fetched_at"))).alias("had_success"),
    )


def capture_hourly_counts(spark: SparkSession, data_dir: str, store: str | None = None,
                          allowed_lateness: str | None = None) -> DataFrame:
    """Captures and distinct pages per site, hour and status, from the stream.

    Identical captures are dropped by streaming deduplication; a streaming
    count per (site, hour, status, page) is upserted each batch, and the
    final rollup sums captures and counts pages per (site, hour, status).

    By default every capture counts however late it lands, so the
    deduplication state keeps every capture key. ``allowed_lateness`` (for
    example ``"7 days"``) instead sets a watermark on ``fetched_at``: state
    older than that is dropped and so are captures arriving later than that,
    which bounds state for endless streams.
    """
    store = store or fresh_path(spark, "capture_hourly_counts")
    caps = capture_stream(spark, data_dir, columns=["url", "view", "status", "fetched_at"])
    caps = caps.withColumn("view_key", view_key())
    host = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    if allowed_lateness is None:
        hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("fetched_at")) / 3600) * 3600)
        deduped = caps.dropDuplicates(["url", "view_key", "fetched_at"])
    else:
        hour = F.window("fetched_at", "1 hour").start
        deduped = caps.withWatermark("fetched_at", allowed_lateness).dropDuplicatesWithinWatermark(
            ["url", "view_key", "fetched_at"])
    per_page = deduped.groupBy(host.alias("host"), hour.alias("hour_start"), "status", "url", "view_key").agg(
        F.count(F.lit(1)).alias("captures"))
    keys = ["host", "hour_start", "status", "url", "view_key"]
    log = run_to_log(per_page, store)
    if log is None:
        return spark.createDataFrame([], "host string, hour_start timestamp, status int, captures long, pages long")
    state = latest_by_key(log, keys)
    return state.groupBy("host", "hour_start", "status").agg(
        F.sum("captures").cast("long").alias("captures"), F.count(F.lit(1)).alias("pages"))


class ParsedCaptures(Captures):
    """Registry pages parsed as they arrived, in place of the capture tables.

    Every capture is parsed once, in the batch that brings it. The logs hold the
    parsed rows with the page and time of their capture, so the latest good
    capture of each page can be chosen without its text.
    """

    LISTS = ("registry", "registry_county", "registry_municipality")

    def __init__(self, spark: SparkSession, store: str, only: DataFrame | None = None):
        """``only`` names the addresses of the detail pages to look at, if not all."""
        super().__init__(None, None)
        self.spark, self.store, self.only = spark, store, only

    @classmethod
    def kinds(cls) -> tuple[Column, Column]:
        """Whether a capture is a good one of a list page, and of a castle's detail page."""
        good = F.col("status") == 200
        return (good & F.col("listing").isin(*cls.LISTS),
                good & F.col("listing").isNull() & F.col("view").isNull() & F.col("url").startswith(REGISTRY_HOST))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Parse a batch. Replaying it adds equal rows, of which readers take one."""
        is_list, is_detail = self.kinds()
        page = ["url", "view", view_key().alias("view_key"), "listing", "page_offset", "fetched_at"]
        container = code_lookup(LISTING_CONTAINERS, F.col("listing"))
        lists = batch.where(is_list).select(*page, container.alias("container"), "html")
        details = batch.where(is_detail).select(*page, F.lit(DETAIL_CONTAINERS[REGISTRY_HOST]).alias("container"), "html")
        for kind, parsed in (("lists", extract_list_pages(lists)), ("details", extract_detail_pages(details))):
            parsed.drop("container").write.mode("append").parquet(f"{self.store}/{kind}/batch={batch_id}")

    def latest(self, where: Column, columns: list, extract: Callable[[DataFrame], DataFrame],
               admin: bool = False) -> DataFrame:
        kind, schema = ("lists", LIST_PAGE) if extract is extract_list_pages else ("details", DETAIL_PAGE)
        parsed = self.spark.read.parquet(f"{self.store}/{kind}").where(where)
        if self.only is not None and kind == "details":
            parsed = parsed.join(self.only, "url", "left_semi")
        keys = ["url", "view_key"]
        newest = parsed.groupBy(*keys).agg(F.max("fetched_at").alias("fetched_at"))
        chosen = parsed.join(newest, [*keys, "fetched_at"], "left_semi").dropDuplicates(keys)
        return chosen.select(*columns, *schema.names)


class RegistryStream:
    """Registry pages and the quarantine, both kept in ``store`` batch by batch.

    The quarantine is a log of states by record: each batch writes the reasons of
    the records whose detail page it brought (none for a record that is good now).
    A batch with list pages can change which records exist, so it writes
    all rejected ones, and what earlier batches wrote no longer counts.
    """

    STATE = "url string, reasons array<string>, whole boolean"

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store
        #: All records as of the last batch, if that batch had to look at all of them.
        self.current: DataFrame | None = None

    def write(self, batch: DataFrame, batch_id: int) -> None:
        ParsedCaptures(self.spark, self.store).write(batch, batch_id)
        lists, details = (self.spark.read.parquet(f"{self.store}/{kind}/batch={batch_id}") for kind in ("lists", "details"))
        whole = not lists.where(F.col("listing") == "registry").isEmpty()
        touched = None if whole else details.select("url").distinct()
        records = registry_records(ParsedCaptures(self.spark, self.store, touched))
        self.current = records if whole else None
        records = records.select("url", "reason")
        if touched is not None:
            records = touched.join(records, "url", "left")
        # collect_list leaves out nulls, so a good record has no reasons.
        state = records.groupBy("url").agg(F.collect_list("reason").alias("reasons")).withColumn("whole", F.lit(False))
        if whole:
            state = state.where(F.size("reasons") > 0).unionByName(self.spark.createDataFrame([(None, [], True)], self.STATE))
        state.write.mode("append").parquet(f"{self.store}/quarantine/batch={batch_id}")

    def read_all(self, data_dir: str) -> None:
        """Read the captures that are new since the last run with this store."""
        is_list, is_detail = ParsedCaptures.kinds()
        run_stream(capture_stream(self.spark, data_dir).where(is_list | is_detail), self.store, self.write, "append")

    def quarantine(self) -> DataFrame:
        """Rejected records as of the last finished batch; may be called while the stream runs."""
        if not path_exists(self.spark, f"{self.store}/quarantine"):
            return self.spark.createDataFrame([], "url string, reason string")
        log = self.spark.read.schema(f"{self.STATE}, batch long").parquet(f"{self.store}/quarantine")
        start = log.where("whole").agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
        current = latest_by_key(log.where((F.col("batch") >= start) & F.col("url").isNotNull()), ["url"])
        return current.select("url", F.explode("reasons").alias("reason"))

    def records(self) -> DataFrame | None:
        """All registry records, good or not; None before the first batch."""
        if self.current is not None:
            return self.current
        return registry_records(ParsedCaptures(self.spark, self.store)) if path_exists(self.spark, f"{self.store}/lists") else None


def registry_stream_catalogue(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The registry layer kept current while captures stream in.

    Each run parses only the captures that are new since the last one with the
    same ``store``; the layer follows from the latest good capture of each page by
    the rules of the batch extraction, so a late capture replaces an older one
    only if it was fetched later. Rejected records are written with every batch.
    """
    stream = RegistryStream(spark, store or fresh_path(spark, "registry_stream"))
    stream.read_all(data_dir)
    records = stream.records()
    if records is None:
        return spark.createDataFrame([], ", ".join(f"{c} {REGISTRY_TYPES.get(c, 'string')}" for c in REGISTRY_COLUMNS))
    return records.where(F.col("reason").isNull()).select(*REGISTRY_COLUMNS)


def registry_stream_quarantine(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Registry records that are rejected as of the captures read so far.

    They are updated within every batch of the stream; other jobs can read them
    meanwhile with ``RegistryStream(spark, store).quarantine()``.
    """
    stream = RegistryStream(spark, store or fresh_path(spark, "registry_quarantine"))
    stream.read_all(data_dir)
    return stream.quarantine()


def layer_stream_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each layer record tracked across stored snapshots as they arrive.

    Each batch logs when it saw each distinct version (layer, url, parsed
    record). Merged over all batches, these give first and last appearance, the
    version count, and whether the record is in its layer's latest snapshot.
    """
    from kasztel.sources.layers import LAYER_PROPERTIES, layer_columns, parse_features

    store = store or fresh_path(spark, "layer_stream")
    stream = table_stream(spark, data_dir, "layer_features")
    parts = []
    for layer in LAYER_PROPERTIES:
        typed = parse_features(stream.where(F.col("layer") == layer).select("snapshot_date", "feature"), layer)
        record = F.to_json(F.struct(*[F.col(c) for c in layer_columns(layer)]))
        parts.append(typed.select(F.lit(layer).alias("layer"), "url", "snapshot_date", F.sha2(record, 256).alias("version")))
    versions = parts[0]
    for p in parts[1:]:
        versions = versions.unionByName(p)
    version = ["layer", "url", "version"]
    log = run_to_log(versions, store, "append", lambda batch: batch.groupBy(*version).agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")))
    if log is None:
        return spark.createDataFrame([], "layer string, url string, first_snapshot date, last_snapshot date, "
                                         "versions long, present boolean")
    state = log.groupBy(*version).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    latest = state.groupBy("layer").agg(F.max("last").alias("_latest"))
    per_record = state.groupBy("layer", "url").agg(
        F.min("first").alias("first_snapshot"), F.max("last").alias("last_snapshot"),
        F.count(F.lit(1)).alias("versions"))
    return per_record.join(F.broadcast(latest), "layer").select(
        "layer", "url", "first_snapshot", "last_snapshot", "versions",
        (F.col("last_snapshot") == F.col("_latest")).alias("present"))


# --- reference SQL (DuckDB, tables as views) ----------------------------------

_ALL_CAPTURES_SQL = """
SELECT url, view, status, fetched_at AT TIME ZONE 'UTC' AS fetched_at FROM site_pages
UNION ALL
SELECT url, view, status, fetched_at AT TIME ZONE 'UTC' AS fetched_at FROM admin_pages
"""

# Reference SQL: pages whose latest capture failed.
FAILED_CAPTURE_ALERTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({_ALL_CAPTURES_SQL})),
     l AS (SELECT *, row_number() OVER (PARTITION BY url, view ORDER BY fetched_at DESC) AS rn FROM d)
SELECT l.url, l.view, l.status, l.fetched_at,
       EXISTS (SELECT 1 FROM d WHERE d.url = l.url AND d.view IS NOT DISTINCT FROM l.view
               AND d.status = 200 AND d.fetched_at < l.fetched_at) AS had_success
FROM l WHERE rn = 1 AND status <> 200
"""

# Reference SQL: captures and distinct pages per site, hour and status.
CAPTURE_HOURLY_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT url, coalesce(view, -1) AS vk, status, fetched_at FROM ({_ALL_CAPTURES_SQL}))
SELECT regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)', 1) AS host,
       date_trunc('hour', fetched_at) AS hour_start, status,
       count(*) AS captures, count(DISTINCT (url, vk)) AS pages
FROM d GROUP BY ALL
"""


def _layer_versions_sql(layer: str) -> str:
    from kasztel.sources.layers import LAYER_PROPERTIES

    cols = []
    for name, kind in LAYER_PROPERTIES[layer]:
        v = f"json_extract_string(feature, '$.properties.{name}')"
        if kind == "d":
            v = f"TRY_CAST({v} AS DATE)"
        elif kind == "f":
            v = f"TRY_CAST({v} AS DOUBLE)"
        cols.append(f"{v} AS {name}")
    x = "TRY_CAST(json_extract_string(feature, '$.geometry.coordinates[0]') AS DOUBLE)"
    y = "TRY_CAST(json_extract_string(feature, '$.geometry.coordinates[1]') AS DOUBLE)"
    cols.append(f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN {x} END AS lon")
    cols.append(f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN {y} END AS lat")
    names = [n for n, _ in LAYER_PROPERTIES[layer]] + ["lon", "lat"]
    return f"""
SELECT '{layer}' AS layer, url, snapshot_date, struct_pack({", ".join(f"{n} := {n}" for n in names)}) AS rec
FROM (SELECT snapshot_date, {", ".join(cols)} FROM layer_features WHERE layer = '{layer}')
"""


# Reference SQL: each layer record's first and last snapshot, versions and presence.
LAYER_STREAM_UPSERT_SQL = f"""
WITH v AS ({" UNION ALL ".join(_layer_versions_sql(layer) for layer in ("registry", "guide", "manors"))}),
     latest AS (SELECT layer, max(snapshot_date) AS d FROM v GROUP BY layer)
SELECT v.layer, v.url, min(v.snapshot_date) AS first_snapshot, max(v.snapshot_date) AS last_snapshot,
       count(DISTINCT v.rec) AS versions, max(v.snapshot_date) = any_value(latest.d) AS present
FROM v JOIN latest ON latest.layer = v.layer GROUP BY v.layer, v.url
"""
