"""Catalogue extraction from captured pages.

Three sites are read from ``site_pages`` and ``admin_pages``:

* the castle registry: paged list rows plus one detail page per castle;
* the castle guide: an index of links plus two views per castle (a
  description with icon rows, and a location text with coordinates);
* the manor registry: paged list rows giving links, all attributes on the
  detail page.

Each site's county and municipality dictionaries come from paged admin lists.
Every page is read through its latest successful capture. Bad pages and rows
are not fatal: they are routed to a quarantine of ``(catalogue, url, reason)``
and left out of the layer.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasztel.functions.codes import PROVINCES, STATES
from kasztel.functions.text import (
    code_lookup, date_parse, guide_coordinates, icon_score, manor_coordinates, null_if_sentinel,
    parse_plain_decimal,
)
from kasztel.operators.pages import (
    extract_description_pages, extract_detail_pages, extract_index_pages,
    extract_list_pages, extract_location_pages, latest_extracted, latest_page_capture_of, trim_text,
)
from kasztel.session import checkpointed
from kasztel.sources.layers import publish_layer
from kasztel.sources.tables import read_table

REGISTRY_HOST = "https://rejestr-warowni.example"
MANOR_HOST = "https://dwory-rejestr.example"

# List container of each paged listing.
LISTING_CONTAINERS = {
    "registry": "main_full",
    "registry_county": "main_full",
    "registry_municipality": "main_full",
    "manors": "ja-content",
    "manors_county": "ja-content",
    "manors_municipality": "ja-content",
}
DETAIL_CONTAINERS = {REGISTRY_HOST: "main_full", MANOR_HOST: "userForm"}

# Detail labels, matched by substring in this order (the first rule wins).
REGISTRY_LABELS = [
    ("Opis:", "opis"),
    ("(5x.xxxxx):", "lat"),
    ("(1x.xxxx):", "lon"),
    ("Data wprowadzenia:", "data_wprowadzenia"),
    ("Aktualizacja danych:", "data_aktualizacji"),
]
MANOR_LABELS = [
    ("Oznaczenie:", "dwor_id_sp"),
    ("Nazwa:", "nazwa_sp"),
    ("Województwo:", "province_code"),
    ("Powiat:", "county_code"),
    ("PGA:", "municipality_code"),
    ("Koordynaty:", "coordinates"),
    ("Zamek:", "zamek_id_sp"),
    ("Twierdza/Fort:", "twierdza_id_sp"),
    ("Punkt oporu:", "punkt_oporu_id_sp"),
    ("Gród:", "grod_id_sp"),
    ("Opis:", "opis"),
    ("Data wprowadzenia:", "data_wprowadzenia"),
    ("Aktualizacja danych:", "data_aktualizacji"),
]
# Guide description labels, matched exactly, and the fields they fill.
GUIDE_LABELS = {
    "Stan zachowania:": "stan",
    "Wstęp:": "wstep",
    "Parking:": "parking",
    "Trudność odnalezienia:": "trudnosc_odnalezienia",
    "Trudność dojścia:": "trudnosc_dojscia",
    "Subiektywna ocena:": "ocena",
}
GUIDE_SCORED = ("trudnosc_odnalezienia", "trudnosc_dojscia", "ocena")

REGISTRY_COLUMNS = [
    "wojewodztwo", "powiat", "gmina", "zamek_id", "nazwa", "typ_oryginalny", "typ_interpretowany",
    "data_wprowadzenia", "data_aktualizacji", "opis", "url", "lon", "lat",
]
GUIDE_COLUMNS = [
    "nazwa", "url", "stan_tekst", "stan_opis", "wstep", "parking",
    "trudnosc_odnalezienia_skala", "trudnosc_odnalezienia_tekst", "trudnosc_odnalezienia_opis",
    "trudnosc_dojscia_skala", "trudnosc_dojscia_tekst", "trudnosc_dojscia_opis",
    "ocena_skala", "ocena_tekst", "ocena_opis", "lon", "lat",
]
MANOR_COLUMNS = [
    "nazwa_sp", "wojewodztwo", "powiat", "gmina", "dwor_id_sp", "zamek_id_sp", "twierdza_id_sp",
    "punkt_oporu_id_sp", "grod_id_sp", "data_wprowadzenia", "data_aktualizacji", "opis", "url", "lon", "lat",
]


def _reason(*checks: tuple[Column, str]) -> Column:
    """All failed checks' texts joined with '; ', or null when none failed."""
    parts = [F.when(cond, F.lit(text)) for cond, text in checks]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined != F.lit(""), joined)


def _outside(lon: Column, lat: Column, box: tuple[float, float, float, float] | None) -> Column:
    if box is None:
        return F.lit(False)
    xmin, ymin, xmax, ymax = box
    return lon.isNotNull() & ~((lon >= xmin) & (lon <= xmax) & (lat >= ymin) & (lat <= ymax))


def _cell(cells: str, i: int) -> Column:
    return F.get(F.col(cells), i)


# --- captures -------------------------------------------------------------------

class Captures:
    """The capture tables of one run, and the tables that its steps share."""

    def __init__(self, site_pages: DataFrame, admin_pages: DataFrame):
        self.site_pages = site_pages
        self.admin_pages = admin_pages
        self._shared: dict[tuple, DataFrame] = {}

    def once(self, *key: object, build: Callable[[], DataFrame]) -> DataFrame:
        """The table called ``key``, built and stored when it is first asked for."""
        if key not in self._shared:
            self._shared[key] = checkpointed(build())
        return self._shared[key]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Captures":
        return cls(read_table(spark, data_dir, "site_pages"), read_table(spark, data_dir, "admin_pages"))

    def latest(self, where: Column, columns: list, extract: Callable[[DataFrame], DataFrame],
               admin: bool = False) -> DataFrame:
        """``columns`` and the extracted rows of the latest good capture of the
        pages matching ``where`` (pushed to the scan)."""
        src = self.admin_pages if admin else self.site_pages
        return latest_extracted(src.where(where), columns, extract)


# --- paged listings -------------------------------------------------------------

def listing_pages(caps: Captures, listings: list[str]) -> DataFrame:
    """Parsed list pages of ``listings`` (one row per page), stored once for a
    run, as the listing end is found from the same pages."""
    return caps.once("list_pages", *listings, build=lambda: _parse_listings(caps, listings))


def _parse_listings(caps: Captures, listings: list[str]) -> DataFrame:
    site = [lst for lst in listings if lst in ("registry", "manors")]
    admin = [lst for lst in listings if lst not in ("registry", "manors")]
    columns = ["listing", "page_offset", "url", code_lookup(LISTING_CONTAINERS, F.col("listing")).alias("container")]
    parts = [caps.latest(F.col("listing").isin(*wanted), columns, extract_list_pages, admin=wanted is admin)
             for wanted in (site, admin) if wanted]
    return reduce(DataFrame.unionByName, parts)


def listing_ends(parsed: DataFrame) -> DataFrame:
    """Per listing, the lowest offset of an empty page (no direct-child tr)."""
    empty = F.col("has_table") & (F.col("direct_rows") == 0)
    return parsed.groupBy("listing").agg(F.min(F.when(empty, F.col("page_offset"))).alias("end_offset"))


def listing_rows_of(parsed: DataFrame) -> DataFrame:
    """Data rows of the pages before each listing's first empty page.

    Columns: listing, page_offset, url (of the list page), row_pos, cells
    (trimmed texts), links.
    """
    ends = listing_ends(parsed)
    kept = parsed.join(F.broadcast(ends), "listing").where(
        F.col("end_offset").isNull() | (F.col("page_offset") < F.col("end_offset")))
    rows = kept.select("listing", "page_offset", "url", F.explode("rows").alias("r"))
    return rows.select(
        "listing", "page_offset", "url", F.col("r.row_pos").alias("row_pos"),
        F.transform("r.cells", lambda c: trim_text(c)).alias("cells"), F.col("r.links").alias("links"),
    )


def listing_rows(caps: Captures, listings: list[str]) -> DataFrame:
    return listing_rows_of(listing_pages(caps, listings))


# --- dictionaries -----------------------------------------------------------------

def _site(listing: Column) -> Column:
    return F.when(listing.startswith("registry"), F.lit("registry")).otherwise(F.lit("manors"))


def dictionary_entries(rows: DataFrame, kind: str) -> DataFrame:
    """Dictionary rows before the later-wins rule: site, codes, name, order."""
    cells = "cells"
    province, county = _cell(cells, 1), _cell(cells, 2)
    base = rows.where(F.coalesce(province, F.lit("")) != "").where(F.coalesce(county, F.lit("")) != "")
    if kind == "county":
        keys = [province.alias("province_code"), county.alias("county_code")]
        name = F.coalesce(_cell(cells, 3), F.lit(""))
    else:
        keys = [province.alias("province_code"), county.alias("county_code"),
                F.coalesce(_cell(cells, 3), F.lit("")).alias("municipality_code")]
        name = F.coalesce(_cell(cells, 4), F.lit(""))
    return base.select(_site(F.col("listing")).alias("site"), *keys, name.alias("name"), "page_offset", "row_pos")


def later_wins(entries: DataFrame, keys: list[str], name_col: str) -> DataFrame:
    """One row per key: the name from the highest (page_offset, row_pos)."""
    return entries.groupBy("site", *keys).agg(
        F.max_by(F.col("name"), F.struct("page_offset", "row_pos")).alias(name_col))


COUNTY_KEYS = ["province_code", "county_code"]
MUNICIPALITY_KEYS = ["province_code", "county_code", "municipality_code"]


SITES = ("registry", "manors")


def county_dictionary_of(caps: Captures, sites: tuple[str, ...] = SITES) -> DataFrame:
    """County dictionaries of ``sites``. The lists of all sites are parsed
    together once, and the wanted sites are selected afterwards."""
    rows = listing_rows(caps, [f"{s}_county" for s in SITES])
    out = later_wins(dictionary_entries(rows, "county"), COUNTY_KEYS, "county_name")
    return out if tuple(sites) == SITES else out.where(F.col("site").isin(*sites))


def municipality_dictionary_of(caps: Captures, sites: tuple[str, ...] = SITES) -> DataFrame:
    """Municipality dictionaries of ``sites`` (parsed together, as counties)."""
    rows = listing_rows(caps, [f"{s}_municipality" for s in SITES])
    out = later_wins(dictionary_entries(rows, "municipality"), MUNICIPALITY_KEYS, "municipality_name")
    return out if tuple(sites) == SITES else out.where(F.col("site").isin(*sites))


# --- detail pages ------------------------------------------------------------------

def detail_pages(caps: Captures, host: str) -> DataFrame:
    """Parsed detail pages of one site: url, has_container, has_table, rows."""
    where = F.col("listing").isNull() & F.col("view").isNull() & F.col("url").startswith(host)
    columns = ["url", F.lit(DETAIL_CONTAINERS[host]).alias("container")]
    return caps.latest(where, columns, extract_detail_pages).drop("container")


def label_values_of(details: DataFrame) -> DataFrame:
    """One row per label/value row: url, row_pos, label (raw), value and
    textarea (trimmed)."""
    rows = details.select("url", F.explode("rows").alias("r"))
    return rows.select(
        "url", F.col("r.row_pos").alias("row_pos"), F.col("r.label").alias("label"),
        trim_text(F.col("r.value")).alias("value"), trim_text(F.col("r.textarea")).alias("textarea"),
    )


def classify(label: Column, rules: list[tuple[str, str]]) -> Column:
    """The field of the first rule whose text the label contains."""
    expr = None
    for text, field in rules:
        cond = label.contains(text)
        expr = F.when(cond, F.lit(field)) if expr is None else expr.when(cond, F.lit(field))
    return expr


def pivot_last(rows: DataFrame, key: str, field_col: str, fields: list[str], payload: list[str]) -> DataFrame:
    """Per key and field, the payload of the field's last row (highest row_pos).

    One aggregation with ``max_by`` per field; each output field is a struct
    of the payload columns plus ``present``, or null when the field is absent.
    """
    value = F.struct(*[F.col(c) for c in payload], F.lit(True).alias("present"))
    aggs = [F.max_by(value, F.when(F.col(field_col) == F.lit(f), F.col("row_pos"))).alias(f) for f in fields]
    return rows.groupBy(key).agg(*aggs)


def _page_fields(details: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Detail pages with their pivoted label fields (pages without rows kept)."""
    rows = details.select("url", "has_container", "has_table", F.explode_outer("rows").alias("r")).select(
        "url", "has_container", "has_table",
        F.col("r.row_pos").alias("row_pos"),
        classify(F.col("r.label"), rules).alias("field"),
        trim_text(F.col("r.value")).alias("value"),
        trim_text(F.col("r.textarea")).alias("textarea"),
    )
    fields = list(dict.fromkeys(f for _, f in rules))
    value = F.struct(F.col("value"), F.col("textarea"), F.lit(True).alias("present"))
    aggs = [F.max_by(value, F.when(F.col("field") == F.lit(f), F.col("row_pos"))).alias(f) for f in fields]
    return rows.groupBy("url", "has_container", "has_table").agg(*aggs)


# --- registry --------------------------------------------------------------------

def registry_records(caps: Captures) -> DataFrame:
    """All registry list rows with at least 9 cells, decoded, with ``reason``
    set on the ones to quarantine. Stored once for a run: the layer, the
    quarantine and the reports read the same copy."""
    return caps.once("registry_records", build=lambda: _registry_records(caps))


def _registry_records(caps: Captures) -> DataFrame:
    rows = listing_rows(caps, ["registry"]).where(F.size("cells") >= 9)
    link = F.get(F.col("links"), 8)
    lst = rows.select(
        _cell("cells", 1).alias("province_code"), _cell("cells", 2).alias("county_code"),
        _cell("cells", 3).alias("zamek_id"), _cell("cells", 4).alias("nazwa"),
        _cell("cells", 5).alias("municipality_code"), _cell("cells", 7).alias("typ_oryginalny"),
        F.when(link.isNotNull(), F.concat(F.lit(REGISTRY_HOST), link)).alias("url"),
        F.col("url").alias("list_url"),
    )
    counties = county_dictionary_of(caps, ("registry",)).drop("site")
    munis = municipality_dictionary_of(caps, ("registry",)).drop("site")
    lst = lst.join(counties, COUNTY_KEYS, "left").join(munis, MUNICIPALITY_KEYS, "left")

    det = _page_fields(detail_pages(caps, REGISTRY_HOST), REGISTRY_LABELS)
    joined = lst.join(det, "url", "left")
    lat = parse_plain_decimal(F.col("lat.value"))
    lon = parse_plain_decimal(F.col("lon.value"))
    d1, v1 = date_parse(F.col("data_wprowadzenia.value"))
    d2, v2 = date_parse(F.col("data_aktualizacji.value"))
    captured = F.col("has_container").isNotNull()
    reason = _reason(
        (F.col("url").isNull(), "no link in cell 8"),
        (F.col("url").isNotNull() & ~captured, "no good detail capture"),
        (captured & ~(F.col("has_container") & F.col("has_table")), "no table in main_full"),
        (F.col("opis.present") & F.col("opis.textarea").isNull(), "Opis without textarea"),
        (F.col("data_wprowadzenia.present") & ~v1, "invalid date"),
        (F.col("data_aktualizacji.present") & ~v2, "invalid date"),
        ((F.col("lat.present") & lat.isNull()) | (F.col("lon.present") & lon.isNull()), "coordinate not a plain decimal"),
    )
    return joined.select(
        code_lookup(PROVINCES, F.col("province_code")).alias("wojewodztwo"),
        F.col("county_name").alias("powiat"),
        F.col("municipality_name").alias("gmina"),
        "zamek_id", "nazwa", "typ_oryginalny",
        code_lookup(STATES, F.col("typ_oryginalny")).alias("typ_interpretowany"),
        d1.alias("data_wprowadzenia"), d2.alias("data_aktualizacji"),
        F.coalesce(F.col("opis.textarea"), F.lit("")).alias("opis"),
        F.coalesce(F.col("url"), F.col("list_url")).alias("url"),
        lon.alias("lon"), lat.alias("lat"),
        reason.alias("reason"),
    )


def _accepted(records: DataFrame, columns: list[str], strict: bool) -> DataFrame:
    """Records without a quarantine reason; with ``strict`` the first rejected
    record fails the job instead, naming its url and reason."""
    if strict:
        fail = F.raise_error(F.concat(F.lit("rejected "), F.col("url"), F.lit(": "), F.col("reason")))
        records = records.where(F.when(F.col("reason").isNotNull(), fail).otherwise(F.lit(True)))
    return records.where(F.col("reason").isNull()).select(*columns)


def registry_layer(caps: Captures, strict: bool = False) -> DataFrame:
    return _accepted(registry_records(caps), REGISTRY_COLUMNS, strict)


# --- guide ------------------------------------------------------------------------

def guide_index(caps: Captures) -> DataFrame:
    """Parsed index pages: index_offset, url, has_container, hrefs."""
    return caps.latest(F.col("listing") == "guide_index", [F.col("page_offset").alias("index_offset"), "url"],
                       extract_index_pages)


def guide_links_of(index: DataFrame) -> DataFrame:
    return index.select("index_offset", F.posexplode("hrefs").alias("pos", "href")).select(
        "index_offset", F.col("pos").cast("int").alias("pos"), "href")


def guide_descriptions(caps: Captures) -> DataFrame:
    return caps.latest(F.col("view") == 1, ["url"], extract_description_pages)


def guide_locations(caps: Captures) -> DataFrame:
    return caps.latest(F.col("view") == 2, ["url"], extract_location_pages)


def guide_titles_of(descriptions: DataFrame, locations: DataFrame) -> DataFrame:
    d = descriptions.select("url", "title", F.lit(True).alias("has_view1"))
    loc = locations.select("url", "location_text", F.lit(True).alias("has_view2"))
    return d.join(loc, "url", "full_outer")


def guide_fields_of(descriptions: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """Per description page, named by ``keys``: the pivoted icon fields and row faults."""
    page = [*keys, "title", "has_body"]
    rows = descriptions.select(*page, F.explode_outer("rows").alias("r")).select(*page, "r.*")
    field = code_lookup(GUIDE_LABELS, F.col("label"))
    scored = field.isin(*GUIDE_SCORED)
    rows = rows.withColumn("field", field)
    bad_row = F.col("row_pos").isNotNull() & ~(F.col("has_label") & F.col("has_icon") & F.col("has_text"))
    bad_score = scored & icon_score(F.col("icon_src")).isNull()
    value = F.struct("icon_src", "icon_alt", "text")
    aggs = [F.max_by(value, F.when(F.col("field") == F.lit(f), F.col("row_pos"))).alias(f)
            for f in dict.fromkeys(GUIDE_LABELS.values())]
    aggs += [F.max(F.when(bad_row, 1).otherwise(0)).alias("bad_rows"),
             F.max(F.when(bad_score, 1).otherwise(0)).alias("bad_scores")]
    return rows.groupBy(*page).agg(*aggs)


def guide_records(caps: Captures) -> DataFrame:
    """One row per index link with its fields, coordinates, status and reason
    (stored once for a run, like the registry records)."""
    return caps.once("guide_records", build=lambda: _guide_records(caps))


def _guide_records(caps: Captures) -> DataFrame:
    index = guide_index(caps)
    links = guide_links_of(index)
    desc = guide_descriptions(caps)
    locs = guide_locations(caps)
    fields = guide_fields_of(desc).withColumn("has_view1", F.lit(True))
    loc = locs.select("url", "location_text", F.lit(True).alias("has_view2"))
    joined = (
        links.join(fields, links["href"] == fields["url"], "left").drop("url")
        .join(loc, links["href"] == loc["url"], "left").drop("url")
    )
    return joined.withColumnRenamed("href", "url").select(*_guide_record_columns(), "index_offset", "pos")


def _guide_record_columns() -> list[Column]:
    """A castle's record, status and reason from the fields of its description
    and the text of its location."""
    lat, lon, status = guide_coordinates(F.col("location_text"))
    reason = _reason(
        (F.col("has_view1").isNull(), "missing view 1"),
        (F.col("has_view2").isNull(), "missing view 2"),
        (F.col("has_view1") & F.col("title").isNull(), "no title in srodek-zp-gorap"),
        (F.col("bad_rows") == 1, "row without opis1, opis2 image or opis3"),
        (F.col("bad_scores") == 1, "score character not a digit"),
    )
    cols = [
        F.col("title").alias("nazwa"), F.col("url"),
        F.col("stan.icon_alt").alias("stan_tekst"), F.col("stan.text").alias("stan_opis"),
        F.col("wstep.text").alias("wstep"), F.col("parking.text").alias("parking"),
    ]
    for f in GUIDE_SCORED:
        cols += [icon_score(F.col(f"{f}.icon_src")).alias(f"{f}_skala"),
                 F.col(f"{f}.icon_alt").alias(f"{f}_tekst"), F.col(f"{f}.text").alias(f"{f}_opis")]
    return cols + [lon.alias("lon"), lat.alias("lat"), status.alias("location_status"), reason.alias("reason")]


def guide_layer(caps: Captures, strict: bool = False) -> DataFrame:
    recs = guide_records(caps)
    return _accepted(recs, GUIDE_COLUMNS + ["location_status"], strict).where(
        F.col("location_status") == "located").select(*GUIDE_COLUMNS)


# --- manors ----------------------------------------------------------------------

def manor_records(caps: Captures,
                  coordinate_box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """All manor list rows, decoded, with ``reason`` set on the ones to
    quarantine. ``coordinate_box`` (lon/lat min, max) optionally rejects
    points outside it, which catches decimal commas read as separators."""
    return caps.once("manor_records", coordinate_box, build=lambda: _manor_records(caps, coordinate_box))


def _manor_records(caps: Captures, coordinate_box: tuple[float, float, float, float] | None) -> DataFrame:
    rows = listing_rows(caps, ["manors"])
    link = F.get(F.col("links"), 9)
    is_short = F.size("cells") < 10
    lst = rows.select(
        F.when(~is_short & link.isNotNull(), F.concat(F.lit(MANOR_HOST), link)).alias("url"),
        F.col("url").alias("list_url"), is_short.alias("short"),
    )
    short = F.col("short")
    det = _page_fields(detail_pages(caps, MANOR_HOST), MANOR_LABELS)
    joined = lst.join(det, "url", "left")
    counties = county_dictionary_of(caps, ("manors",)).drop("site")
    munis = municipality_dictionary_of(caps, ("manors",)).drop("site")
    codes = joined.select(
        "*",
        F.coalesce(F.col("province_code.value"), F.lit("")).alias("_p"),
        F.coalesce(F.col("county_code.value"), F.lit("")).alias("_c"),
        F.coalesce(F.col("municipality_code.value"), F.lit("")).alias("_m"),
    )
    codes = (
        codes.join(counties.withColumnRenamed("province_code", "_p").withColumnRenamed("county_code", "_c"),
                   ["_p", "_c"], "left")
        .join(munis.withColumnRenamed("province_code", "_p").withColumnRenamed("county_code", "_c")
              .withColumnRenamed("municipality_code", "_m"), ["_p", "_c", "_m"], "left")
    )
    lat, lon = manor_coordinates(F.col("coordinates.value"))
    d1, v1 = date_parse(F.col("data_wprowadzenia.value"))
    d2, v2 = date_parse(F.col("data_aktualizacji.value"))
    captured = F.col("has_container").isNotNull()
    fields = list(dict.fromkeys(f for _, f in MANOR_LABELS))
    missing = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in fields])
    reason = _reason(
        (short, "list row with fewer than 10 cells"),
        (~short & F.col("url").isNull(), "no link in cell 9"),
        (F.col("url").isNotNull() & ~captured, "no good detail capture"),
        (captured & ~(F.col("has_container") & F.col("has_table")), "no table in userForm"),
        (captured & F.col("has_table") & missing, "missing label"),
        (F.col("coordinates.present") & lat.isNull(), "unparsable coordinates"),
        (_outside(lon, lat, coordinate_box), "coordinates outside the expected box"),
        (F.col("data_wprowadzenia.present") & ~v1, "invalid date"),
        (F.col("data_aktualizacji.present") & ~v2, "invalid date"),
    )
    return codes.select(
        F.col("nazwa_sp.value").alias("nazwa_sp"),
        code_lookup(PROVINCES, F.col("_p")).alias("wojewodztwo"),
        F.col("county_name").alias("powiat"),
        F.col("municipality_name").alias("gmina"),
        F.col("dwor_id_sp.value").alias("dwor_id_sp"),
        null_if_sentinel(F.col("zamek_id_sp.value")).alias("zamek_id_sp"),
        null_if_sentinel(F.col("twierdza_id_sp.value")).alias("twierdza_id_sp"),
        null_if_sentinel(F.col("punkt_oporu_id_sp.value")).alias("punkt_oporu_id_sp"),
        null_if_sentinel(F.col("grod_id_sp.value")).alias("grod_id_sp"),
        d1.alias("data_wprowadzenia"), d2.alias("data_aktualizacji"),
        F.col("opis.textarea").alias("opis"),
        F.coalesce(F.col("url"), F.col("list_url")).alias("url"),
        lon.alias("lon"), lat.alias("lat"),
        reason.alias("reason"),
    )


def manor_layer(caps: Captures, strict: bool = False,
                coordinate_box: tuple[float, float, float, float] | None = None) -> DataFrame:
    return _accepted(manor_records(caps, coordinate_box), MANOR_COLUMNS, strict)


# --- jobs: (spark, data_dir) -> DataFrame ------------------------------------------

def latest_page_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture every extraction reads, per page, with capture counts."""
    caps = Captures.load(spark, data_dir)
    return latest_page_capture_of(caps.site_pages, caps.admin_pages)


def paged_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered data rows of every paged listing, up to its first empty page."""
    rows = listing_rows(Captures.load(spark, data_dir), list(LISTING_CONTAINERS))
    return rows.select("listing", "page_offset", "row_pos", "cells", "links")


def county_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's county dictionary: (site, province, county) -> name."""
    return county_dictionary_of(Captures.load(spark, data_dir)).select(
        "site", "province_code", "county_code", "county_name")


def municipality_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's municipality dictionary: (site, province, county, municipality) -> name."""
    return municipality_dictionary_of(Captures.load(spark, data_dir)).select(
        "site", "province_code", "county_code", "municipality_code", "municipality_name")


def dictionary_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary keys listed more than once, their distinct names and the winner."""
    caps = Captures.load(spark, data_dir)
    rows = listing_rows(caps, ["registry_county", "manors_county", "registry_municipality", "manors_municipality"])
    out = []
    for kind, keys in (("county", COUNTY_KEYS), ("municipality", MUNICIPALITY_KEYS)):
        kind_rows = rows.where(F.col("listing").endswith(kind))
        e = dictionary_entries(kind_rows, kind)
        # First appearance of each distinct name, then names in that order.
        firsts = e.groupBy("site", *keys, "name").agg(F.min(F.struct("page_offset", "row_pos")).alias("first"),
                                                      F.count(F.lit(1)).alias("n"))
        grouped = firsts.groupBy("site", *keys).agg(
            F.sum("n").alias("occurrences"),
            F.sort_array(F.collect_list(F.struct("first", "name"))).alias("names_ordered"),
        ).where(F.col("occurrences") >= 2)
        winners = later_wins(e, keys, "winner")
        out.append(grouped.join(winners, ["site", *keys]).select(
            "site", F.lit(kind).alias("kind"), F.concat_ws("/", *keys).alias("key"),
            F.col("occurrences").cast("long").alias("occurrences"),
            F.transform("names_ordered", lambda s: s["name"]).alias("names"), "winner"))
    return reduce(DataFrame.unionByName, out)


def registry_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       run_date: str | None = None) -> DataFrame:
    """The registry castle layer from list and detail pages, codes decoded; published for the run date."""
    return publish_layer(registry_layer(Captures.load(spark, data_dir)), "registry", out_dir, run_date)


def guide_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    run_date: str | None = None) -> DataFrame:
    """The guide castle layer: located, unquarantined records only; published for the run date."""
    return publish_layer(guide_layer(Captures.load(spark, data_dir)), "guide", out_dir, run_date)


def manor_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    run_date: str | None = None) -> DataFrame:
    """The manor layer: links from the list, attributes from detail pages; published for the run date."""
    return publish_layer(manor_layer(Captures.load(spark, data_dir)), "manors", out_dir, run_date)


def quarantine_of(caps: Captures) -> DataFrame:
    reg = registry_records(caps).where(F.col("reason").isNotNull()).select(
        F.lit("registry").alias("catalogue"), "url", "reason")
    man = manor_records(caps).where(F.col("reason").isNotNull()).select(
        F.lit("manors").alias("catalogue"), "url", "reason")
    gui = guide_records(caps).where(F.col("reason").isNotNull()).select(
        F.lit("guide").alias("catalogue"), "url", "reason")
    idx = guide_index(caps).where(~F.col("has_container")).select(
        F.lit("guide").alias("catalogue"), "url", F.lit("index page without srodek-zp-srodek").alias("reason"))
    return reg.unionByName(man).unionByName(gui).unionByName(idx)


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page or list row the catalogue extractions rejected, with a reason."""
    return quarantine_of(Captures.load(spark, data_dir))


def guide_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the guide published about every castle, and from when to when.

    A row is a span in which the castle's record, taken from the latest good
    captures of its two views at each moment, exists and stays the same;
    ``valid_to`` is null for the current one. Captures that change nothing start
    no span. A page captured very often is sorted, never held in memory.
    """
    caps = Captures.load(spark, data_dir)
    castles = guide_links_of(guide_index(caps)).select(F.col("href").alias("url")).distinct()
    capture = ["url", "fetched_at"]

    def parsed(view: int, extract: Callable[[DataFrame], DataFrame]) -> DataFrame:
        good = caps.site_pages.where((F.col("view") == view) & (F.col("status") == 200))
        return extract(good.select(*capture, "html")).dropDuplicates(capture).join(castles, "url", "left_semi")

    fields = guide_fields_of(parsed(1, extract_description_pages), tuple(capture)).withColumn("has_view1", F.lit(True))
    texts = parsed(2, extract_location_pages).select(*capture, "location_text", F.lit(True).alias("has_view2"))
    views = [F.struct(*[c for c in view.columns if c not in capture]).alias(name) for view, name in ((fields, "_about"), (texts, "_place"))]
    moments = fields.select(*capture, views[0]).join(texts.select(*capture, views[1]), capture, "full_outer")
    in_time = Window.partitionBy("url").orderBy("fetched_at")
    known = moments.select(*capture, *[F.last(v, ignorenulls=True).over(in_time).alias(v) for v in ("_about", "_place")])
    records = known.select(*capture, "_about.*", "_place.*").select("fetched_at", *_guide_record_columns())
    accepted = F.col("reason").isNull() & (F.col("location_status") == "located")
    values = [c for c in GUIDE_COLUMNS if c != "url"]
    states = records.select(*capture, F.when(accepted, F.struct(*values)).alias("_state"))
    changes = states.withColumn("_before", F.lag("_state").over(in_time)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    spans = changes.withColumn("valid_to", F.lead("fetched_at").over(in_time)).where("_state is not null")
    return spans.select("url", F.col("fetched_at").alias("valid_from"), "valid_to", "_state.*")


def unlocated_guide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guide castles skipped for lacking usable coordinates."""
    recs = guide_records(Captures.load(spark, data_dir))
    return recs.where(F.col("reason").isNull() & (F.col("location_status") != "located")).select(
        "url", "nazwa", F.col("location_status").alias("reason"))


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the dictionaries, link list, layers and quarantine of one run."""
    caps = Captures.load(spark, data_dir)
    counties = county_dictionary_of(caps)
    munis = municipality_dictionary_of(caps)
    guide = guide_records(caps)

    def metric(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")

    parts = [
        metric("registry_counties", counties.where(F.col("site") == "registry")),
        metric("manor_counties", counties.where(F.col("site") == "manors")),
        metric("registry_municipalities", munis.where(F.col("site") == "registry")),
        metric("manor_municipalities", munis.where(F.col("site") == "manors")),
        metric("guide_links", guide_links_of(guide_index(caps))),
        metric("registry_records", registry_layer(caps)),
        metric("guide_records", guide.where(F.col("reason").isNull() & (F.col("location_status") == "located"))),
        metric("manor_records", manor_layer(caps)),
        metric("unlocated_guide_records", guide.where(F.col("reason").isNull() & (F.col("location_status") != "located"))),
        metric("quarantined", quarantine_of(caps)),
    ]
    return reduce(DataFrame.unionByName, parts)


def guide_index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link on the guide's index pages, in order, repeats kept."""
    return guide_links_of(guide_index(Captures.load(spark, data_dir)))


def detail_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label/value rows of registry and manor detail pages."""
    caps = Captures.load(spark, data_dir)
    parts = [label_values_of(detail_pages(caps, host)) for host in (REGISTRY_HOST, MANOR_HOST)]
    return parts[0].unionByName(parts[1])


def guide_icon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Icon-labelled rows of each guide description page."""
    desc = guide_descriptions(Captures.load(spark, data_dir))
    return desc.select("url", F.explode("rows").alias("r")).select(
        "url", "r.row_pos", "r.label", "r.icon_src", "r.icon_alt", "r.text")


def guide_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each guide castle's title and raw location text."""
    caps = Captures.load(spark, data_dir)
    return guide_titles_of(guide_descriptions(caps), guide_locations(caps)).select("url", "title", "location_text")


def guide_coordinate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates read from each guide castle's location view."""
    locs = guide_locations(Captures.load(spark, data_dir))
    lat, lon, status = guide_coordinates(F.col("location_text"))
    return locs.select("url", lat.alias("lat"), lon.alias("lon"), status.alias("status"))


def registry_code_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and preservation-state codes of registry list rows, decoded."""
    rows = listing_rows(Captures.load(spark, data_dir), ["registry"]).where(F.size("cells") >= 9)
    return rows.select(
        _cell("cells", 3).alias("zamek_id"), _cell("cells", 1).alias("province_code"),
        code_lookup(PROVINCES, _cell("cells", 1)).alias("wojewodztwo"),
        _cell("cells", 7).alias("state_code"), code_lookup(STATES, _cell("cells", 7)).alias("typ_interpretowany"),
    )


def manor_admin_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manor province, county and municipality codes resolved to names."""
    caps = Captures.load(spark, data_dir)
    rules = [("Województwo:", "p"), ("Powiat:", "c"), ("PGA:", "m")]
    lv = label_values_of(detail_pages(caps, MANOR_HOST))
    lv = lv.withColumn("field", classify(F.col("label"), rules))
    piv = pivot_last(lv, "url", "field", ["p", "c", "m"], ["value"])
    codes = piv.select("url", *[F.coalesce(F.col(f"{f}.value"), F.lit("")).alias(n)
                                for f, n in (("p", "province_code"), ("c", "county_code"), ("m", "municipality_code"))])
    counties = county_dictionary_of(caps, ("manors",)).drop("site")
    munis = municipality_dictionary_of(caps, ("manors",)).drop("site")
    out = codes.join(counties, COUNTY_KEYS, "left").join(munis, MUNICIPALITY_KEYS, "left")
    return out.select("url", "province_code", "county_code", "municipality_code",
                      code_lookup(PROVINCES, F.col("province_code")).alias("wojewodztwo"),
                      F.col("county_name").alias("powiat"), F.col("municipality_name").alias("gmina"))


def manor_coordinate_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text coordinates of every manor detail page, parsed."""
    lv = label_values_of(detail_pages(Captures.load(spark, data_dir), MANOR_HOST))
    lv = lv.where(F.col("label").contains("Koordynaty:"))
    last = lv.groupBy("url").agg(F.max_by("value", "row_pos").alias("raw"))
    lat, lon = manor_coordinates(F.col("raw"))
    return last.select("url", "raw", lat.alias("lat"), lon.alias("lon"), lat.isNotNull().alias("ok"))


def detail_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry and update dates of registry and manor detail pages, audited."""
    caps = Captures.load(spark, data_dir)
    lv = reduce(DataFrame.unionByName, [label_values_of(detail_pages(caps, h)) for h in (REGISTRY_HOST, MANOR_HOST)])
    field = F.when(F.col("label").contains("Data wprowadzenia:"), F.lit("data_wprowadzenia")).when(
        F.col("label").contains("Aktualizacja danych:"), F.lit("data_aktualizacji"))
    lv = lv.withColumn("field", field).where(F.col("field").isNotNull())
    last = lv.groupBy("url", "field").agg(F.max_by("value", "row_pos").alias("raw"))
    value, valid = date_parse(F.col("raw"))
    return last.select("url", "field", "raw", value.alias("value"), valid.alias("valid"))


def missing_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed links whose detail page or guide view has no successful capture."""
    caps = Captures.load(spark, data_dir)
    reg = listing_rows(caps, ["registry"]).where(F.size("cells") >= 9).select(
        F.lit("registry").alias("catalogue"), F.concat(F.lit(REGISTRY_HOST), F.get(F.col("links"), 8)).alias("url"),
        F.lit(None).cast("int").alias("view"))
    man = listing_rows(caps, ["manors"]).where(F.size("cells") >= 10).select(
        F.lit("manors").alias("catalogue"), F.concat(F.lit(MANOR_HOST), F.get(F.col("links"), 9)).alias("url"),
        F.lit(None).cast("int").alias("view"))
    links = guide_links_of(guide_index(caps)).select("href")
    gui = links.select(F.lit("guide").alias("catalogue"), F.col("href").alias("url"),
                       F.explode(F.array(F.lit(1), F.lit(2))).alias("view"))
    wanted = reg.unionByName(man).unionByName(gui).where(F.col("url").isNotNull()).distinct()
    vkey = F.coalesce(F.col("view"), F.lit(-1))
    caps_all = caps.site_pages.select("url", "view", "status", "fetched_at").withColumn("_vk", vkey)
    last = caps_all.groupBy("url", "_vk").agg(
        F.max_by("status", "fetched_at").alias("last_status"),
        F.max(F.when(F.col("status") == 200, 1).otherwise(0)).alias("has_good"),
    )
    joined = wanted.withColumn("_vk", vkey).join(last, ["url", "_vk"], "left")
    return joined.where(F.coalesce(F.col("has_good"), F.lit(0)) == 0).select("catalogue", "url", "view", "last_status")


def listing_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of each paged listing: pages used, gaps, stale pages, rows."""
    caps = Captures.load(spark, data_dir)
    listings = list(LISTING_CONTAINERS)
    parsed = listing_pages(caps, listings)
    ends = listing_ends(parsed)
    pages = parsed.select("listing", "page_offset").join(F.broadcast(ends), "listing")
    per = pages.groupBy("listing", "end_offset").agg(
        F.sum(F.when(F.col("end_offset").isNull() | (F.col("page_offset") < F.col("end_offset")), 1).otherwise(0))
        .cast("long").alias("pages_used"),
        F.sum(F.when(F.col("page_offset") > F.col("end_offset"), 1).otherwise(0)).cast("long").alias("stale_pages"),
        F.max("page_offset").alias("max_offset"),
    )
    upper = F.coalesce(F.col("end_offset"), F.col("max_offset"))
    # Offsets 0, 100, ... below the end are expected; distinct ones present are taken off.
    present = pages.where((F.col("page_offset") % 100 == 0) & (F.col("page_offset") >= 0)).select("listing", "page_offset").distinct()
    present = present.join(F.broadcast(per.select("listing", upper.alias("upper"))), "listing").where("page_offset < upper")
    per = per.join(present.groupBy("listing").agg(F.count(F.lit(1)).alias("n_present")), "listing", "left")
    missing = F.ceil(upper / 100) - F.coalesce("n_present", F.lit(0))
    rows = listing_rows_of(parsed).groupBy("listing").agg(F.count(F.lit(1)).alias("data_rows"))
    return per.join(rows, "listing", "left").select(
        "listing", F.col("end_offset").cast("int").alias("end_offset"), "pages_used",
        missing.cast("long").alias("missing_offsets"), "stale_pages",
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows"))


def admin_code_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry list rows whose county or municipality key is not in the dictionaries."""
    caps = Captures.load(spark, data_dir)
    rows = listing_rows(caps, ["registry"]).where(F.size("cells") >= 9).select(
        _cell("cells", 3).alias("zamek_id"), _cell("cells", 1).alias("province_code"),
        _cell("cells", 2).alias("county_code"), _cell("cells", 5).alias("municipality_code"))
    counties = county_dictionary_of(caps, ("registry",)).select(*COUNTY_KEYS, F.lit(True).alias("_c"))
    munis = municipality_dictionary_of(caps, ("registry",)).select(*MUNICIPALITY_KEYS, F.lit(True).alias("_m"))
    j = rows.join(counties, COUNTY_KEYS, "left").join(munis, MUNICIPALITY_KEYS, "left")
    return j.select("zamek_id", "province_code", "county_code", "municipality_code",
                    F.col("_c").isNull().alias("county_miss"), F.col("_m").isNull().alias("municipality_miss")).where(
        F.col("county_miss") | F.col("municipality_miss"))


def layer_page_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored registry layer versus a fresh extraction from captured pages."""
    from kasztel.sources.layers import scan_layer

    old = scan_layer(read_table(spark, data_dir, "layer_features"), "registry").select(
        "url", "nazwa", "zamek_id", "typ_oryginalny", "lon", "lat")
    new = registry_layer(Captures.load(spark, data_dir)).select(
        "url", "nazwa", "zamek_id", "typ_oryginalny", "lon", "lat")
    fields = ["nazwa", "zamek_id", "typ_oryginalny", "lon", "lat"]
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.url") == F.col("n.url"), "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in fields]),
        lambda x: x.isNotNull())
    change = F.when(F.col("o.url").isNull(), F.lit("added")).when(F.col("n.url").isNull(), F.lit("removed")).when(
        F.size(diffs) > 0, F.lit("changed"))
    out = joined.select(F.coalesce(F.col("n.url"), F.col("o.url")).alias("url"), change.alias("change"),
                        F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_fields"))
    return out.where(F.col("change").isNotNull())


# Reference SQL (DuckDB, tables as views): the capture every job reads.
LATEST_PAGE_CAPTURE_SQL = """
WITH c AS (
  SELECT url, view, listing, page_offset, status, fetched_at AT TIME ZONE 'UTC' AS fetched_at, html FROM site_pages
  UNION ALL
  SELECT url, view, listing, page_offset, status, fetched_at AT TIME ZONE 'UTC' AS fetched_at, html FROM admin_pages),
d AS (SELECT DISTINCT url, view, status, fetched_at FROM c),
g AS (SELECT *, row_number() OVER (PARTITION BY url, view ORDER BY fetched_at DESC) AS rn FROM c WHERE status = 200)
SELECT g.url, g.view, g.listing, g.page_offset, g.fetched_at, g.html,
       (SELECT count(*) FROM d WHERE d.url = g.url AND d.view IS NOT DISTINCT FROM g.view) AS captures,
       (SELECT count(*) FROM d WHERE d.url = g.url AND d.view IS NOT DISTINCT FROM g.view
          AND d.status <> 200 AND d.fetched_at > g.fetched_at) AS later_failures
FROM g WHERE rn = 1
"""
