"""Cleaning and parsing of page text as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain finite decimal: optional sign, ASCII digits, optionally one point
# followed by digits. Exponents, 'nan', 'inf' and decimal commas are refused.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
NO_DATE = "0000-00-00"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def parse_plain_decimal(c) -> Column:
    """Double from a plain decimal text, null for anything else."""
    c = _c(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.cast("double"))


def date_parse(raw) -> tuple[Column, Column]:
    """(value, valid) for a trimmed date text.

    ``0000-00-00`` means no date: null and valid. Otherwise only a real
    calendar date written exactly ``yyyy-MM-dd`` is valid.
    """
    raw = _c(raw)
    parsed = F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    value = F.when(raw != F.lit(NO_DATE), parsed)
    valid = (raw == F.lit(NO_DATE)) | parsed.isNotNull()
    return value, F.coalesce(valid, F.lit(False))


def manor_coordinates(raw) -> tuple[Column, Column]:
    """(lat, lon) from free-text manor coordinates, both null unless both parse.

    Commas and semicolons become spaces; ``°N``, ``°E`` and ``°`` are deleted;
    whitespace runs collapse; the first token is the latitude and the second
    the longitude. So ``52,1 19,2`` reads as 52 and 1 (a decimal comma is not
    recognised), and ``52.1 19.2 7`` as 52.1 and 19.2.
    """
    s = F.translate(_c(raw), ",;", "  ")
    s = F.replace(F.replace(F.replace(s, F.lit("°N"), F.lit("")), F.lit("°E"), F.lit("")), F.lit("°"), F.lit(""))
    s = F.regexp_replace(s, r"(?U)[\s\x{1c}-\x{1f}]+", " ")
    s = F.regexp_replace(s, r"^ +| +$", "")
    tokens = F.split(s, " ")
    lat = parse_plain_decimal(F.get(tokens, 0))
    lon = parse_plain_decimal(F.get(tokens, 1))
    ok = lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


# Parenthesised decimals with two integer digits: latitudes start with 4 or 5,
# longitudes with 1 or 2, e.g. "(52.1234)" and "(19.4321)".
GUIDE_LAT_RE = r"\(([45][0-9]\.[0-9]+)\)"
GUIDE_LON_RE = r"\(([12][0-9]\.[0-9]+)\)"


def guide_coordinates(text) -> tuple[Column, Column, Column]:
    """(lat, lon, status) from a guide location text.

    Coordinates count only when exactly one latitude and one longitude
    candidate appear. status: located, unparsed (text present, no unique
    pair) or missing (no text).
    """
    t = _c(text)
    lats = F.regexp_extract_all(t, F.lit(GUIDE_LAT_RE), 1)
    lons = F.regexp_extract_all(t, F.lit(GUIDE_LON_RE), 1)
    ok = t.isNotNull() & (F.size(lats) == 1) & (F.size(lons) == 1)
    lat = F.when(ok, F.get(lats, 0).cast("double"))
    lon = F.when(ok, F.get(lons, 0).cast("double"))
    status = F.when(t.isNull(), F.lit("missing")).when(ok, F.lit("located")).otherwise(F.lit("unparsed"))
    return lat, lon, status


def icon_score(src) -> Column:
    """The digit five characters from the end of an icon URL, as a double;
    null when that character is not a digit (``skala4.gif`` gives 4.0)."""
    ch = F.substring(_c(src), -5, 1)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("double"))


def null_if_sentinel(c, sentinels: tuple[str, ...] = ("", "---")) -> Column:
    """Null for empty or placeholder text (``---``); other text unchanged."""
    c = _c(c)
    return F.when(~c.isin(*sentinels), c)


def code_lookup(mapping: dict[str, str], code) -> Column:
    """Exact, case-sensitive code decode; unknown codes give null."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, _c(code))
