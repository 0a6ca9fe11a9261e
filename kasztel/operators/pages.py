"""Captured pages: choosing the capture to read, and extracting page rows.

A page is a ``(url, view)`` pair; it may be captured many times, with any
HTTP status. Extraction always reads the latest successful capture, so a
failed or older capture never changes a result. Page text is parsed once per
page in Arrow batches (``mapInArrow``) into raw strings and arrays; cleaning,
typing and joining happen in Spark expressions afterwards.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasztel.functions import html as H
from kasztel.session import checkpointed, ship_package

# Unicode whitespace as Python's str.strip() removes it (Java's Unicode \s
# plus the four information separators).
_WS = r"[\s\x{1c}-\x{1f}]"
_TRIM_RE = rf"(?U)^{_WS}+|{_WS}+$"

VIEW_KEY = "view_key"
# So many hashed keys of captures are sent to every executor at most (64 MB).
SENT_KEYS = 8_000_000
PAGES_PER_SLICE = 256


def trim_text(c) -> Column:
    """Remove leading and trailing Unicode whitespace, including no-break space."""
    c = c if isinstance(c, Column) else F.col(c)
    return F.regexp_replace(c, _TRIM_RE, "")


def _view_key() -> Column:
    # (url, view) with null view equal to null view, as a non-null join key.
    return F.coalesce(F.col("view"), F.lit(-1))


def all_captures(site_pages: DataFrame, admin_pages: DataFrame | None = None) -> DataFrame:
    cols = ["url", "view", "listing", "page_offset", "status", "fetched_at", "html"]
    pages = site_pages.select(*cols)
    if admin_pages is not None:
        pages = pages.unionByName(admin_pages.select(*cols))
    return pages


def latest_good(captures: DataFrame) -> DataFrame:
    """The latest status-200 capture of every page that has one.

    ``max_by`` is a partial aggregation, so repeated captures of a page are
    reduced before the shuffle rather than all carried to one task.
    """
    good = captures.where(F.col("status") == 200).withColumn(VIEW_KEY, _view_key())
    chosen = good.groupBy("url", VIEW_KEY).agg(
        F.max_by(F.struct("fetched_at", "view", "listing", "page_offset", "html"), F.col("fetched_at")).alias("c")
    )
    return chosen.select("url", F.col("c.view").alias("view"), F.col("c.listing").alias("listing"),
                         F.col("c.page_offset").alias("page_offset"), F.col("c.fetched_at").alias("fetched_at"),
                         F.col("c.html").alias("html"))


def latest_extracted(captures: DataFrame, columns: list, extract: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``extract`` makes of the latest status-200 capture of every page.

    Page text is parsed where it is read. Only addresses, times and the parsed
    rows are shuffled to choose each page's capture, never the text itself. The
    chosen captures' keys, hashed, are sent to the scan's tasks, which parse only
    these; beyond ``SENT_KEYS`` pages every capture is parsed, with the same result.
    """
    good = captures.where(F.col("status") == 200).withColumn(VIEW_KEY, _view_key())
    page, keys = ["_url", "_view_key"], ["_url", "_view_key", "_fetched_at"]
    named = [F.col("url").alias("_url"), F.col(VIEW_KEY).alias("_view_key")]
    chosen = good.select(*named, "fetched_at").groupBy(*page).agg(F.max("fetched_at").alias("_fetched_at"))
    chosen = checkpointed(chosen)
    if chosen.count() <= SENT_KEYS:
        wanted = chosen.select(F.xxhash64(*keys).alias("_key"))
        good = good.join(F.broadcast(wanted), F.xxhash64("url", VIEW_KEY, "fetched_at") == F.col("_key"), "left_semi")
    parsed = extract(good.select(*named, F.col("fetched_at").alias("_fetched_at"), *columns, "html"))
    return parsed.join(chosen, keys, "left_semi").dropDuplicates(page).drop(*keys)


def capture_stats(captures: DataFrame) -> DataFrame:
    """Per page: distinct captures, and failures after the chosen capture.

    Two partial aggregations and a join on the page key: a page captured very
    often is combined map-side, and AQE can split a skewed join partition.
    """
    caps = captures.select("url", "fetched_at", "status", _view_key().alias(VIEW_KEY))
    caps = caps.dropDuplicates(["url", VIEW_KEY, "fetched_at", "status"])
    chosen = caps.where(F.col("status") == 200).groupBy("url", VIEW_KEY).agg(F.max("fetched_at").alias("_chosen"))
    joined = caps.join(chosen, ["url", VIEW_KEY], "left")
    return joined.groupBy("url", VIEW_KEY).agg(
        F.count(F.lit(1)).alias("captures"),
        F.sum(F.when((F.col("status") != 200) & (F.col("fetched_at") > F.col("_chosen")), 1).otherwise(0))
        .cast("long").alias("later_failures"),
    )


def latest_page_capture_of(site_pages: DataFrame, admin_pages: DataFrame) -> DataFrame:
    caps = all_captures(site_pages, admin_pages)
    chosen = latest_good(caps).withColumn(VIEW_KEY, _view_key())
    stats = capture_stats(caps)
    return chosen.join(stats, ["url", VIEW_KEY]).select(
        "url", "view", "listing", "page_offset", "fetched_at", "html", "captures", "later_failures")


# --- extraction in Arrow batches ---------------------------------------------

def _map_pages(pages: DataFrame, key_cols: list[str], schema: T.StructType,
               extract: Callable[[dict], dict]) -> DataFrame:
    """Run ``extract`` on every page row; keep ``key_cols`` and add its fields."""
    ship_package(pages.sparkSession)
    out_schema = T.StructType([pages.schema[c] for c in key_cols] + list(schema.fields))
    arrow_schema = _to_arrow_schema(out_schema)
    in_cols = list(dict.fromkeys(key_cols + ["html"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pages are converted to Python objects a slice at a time, so the
        # worker's memory stays bounded whatever the batch and page sizes.
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_PER_SLICE):
                out = []
                for r in batch.slice(start, PAGES_PER_SLICE).to_pylist():
                    rec = {c: r[c] for c in key_cols}
                    rec.update(extract(r))
                    out.append(rec)
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return pages.select(*in_cols).mapInArrow(run, out_schema)


def _to_arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema, timestamp_utc=True, prefers_large_types=False)


LIST_ROW = T.StructType([
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(T.StringType())),
])
LIST_PAGE = T.StructType([
    T.StructField("has_container", T.BooleanType()),
    T.StructField("has_table", T.BooleanType()),
    T.StructField("direct_rows", T.IntegerType()),
    T.StructField("rows", T.ArrayType(LIST_ROW)),
])
DETAIL_ROW = T.StructType([
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("textarea", T.StringType()),
])
DETAIL_PAGE = T.StructType([
    T.StructField("has_container", T.BooleanType()),
    T.StructField("has_table", T.BooleanType()),
    T.StructField("rows", T.ArrayType(DETAIL_ROW)),
])
ICON_ROW = T.StructType([
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("has_icon", T.BooleanType()),
    T.StructField("icon_src", T.StringType()),
    T.StructField("icon_alt", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("has_label", T.BooleanType()),
    T.StructField("has_text", T.BooleanType()),
])
DESCRIPTION_PAGE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("has_body", T.BooleanType()),
    T.StructField("rows", T.ArrayType(ICON_ROW)),
])
LOCATION_PAGE = T.StructType([T.StructField("location_text", T.StringType())])
INDEX_PAGE = T.StructType([
    T.StructField("has_container", T.BooleanType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
])


def extract_list_pages(pages: DataFrame, container_col: str = "container") -> DataFrame:
    """List pages → ``has_container, has_table, direct_rows, rows``.

    ``pages`` must carry the container id to look for in ``container_col``.
    """
    keys = [c for c in pages.columns if c != "html"]
    return _map_pages(pages, keys, LIST_PAGE, lambda r: H.list_page(r["html"], r[container_col]))


def extract_detail_pages(pages: DataFrame, container_col: str = "container") -> DataFrame:
    keys = [c for c in pages.columns if c != "html"]
    return _map_pages(pages, keys, DETAIL_PAGE, lambda r: H.detail_page(r["html"], r[container_col]))


def extract_description_pages(pages: DataFrame) -> DataFrame:
    keys = [c for c in pages.columns if c != "html"]
    return _map_pages(pages, keys, DESCRIPTION_PAGE, lambda r: H.guide_description(r["html"]))


def extract_location_pages(pages: DataFrame, element_id: str = "licznik") -> DataFrame:
    keys = [c for c in pages.columns if c != "html"]
    return _map_pages(pages, keys, LOCATION_PAGE,
                      lambda r: {"location_text": H.element_text(r["html"], element_id)})


def extract_index_pages(pages: DataFrame) -> DataFrame:
    keys = [c for c in pages.columns if c != "html"]
    return _map_pages(pages, keys, INDEX_PAGE, lambda r: H.index_links(r["html"]))
