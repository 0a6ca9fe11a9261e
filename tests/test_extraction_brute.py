"""The registry and manor extractions re-done in plain Python over the
collected tables (sharing only the HTML tree builder)."""

import datetime
import os
import re

import pytest

from kasztel.functions import html as H
from kasztel.plans import extraction

REG = "https://rejestr-warowni.example"
MAN = "https://dwory-rejestr.example"
DEC = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def _latest(spark, d):
    rows = spark.read.parquet(f"{d}/site_pages.parquet").unionByName(
        spark.read.parquet(f"{d}/admin_pages.parquet")).collect()
    best = {}
    for r in rows:
        if r.status == 200:
            k = (r.url, r.view)
            if k not in best or r.fetched_at > best[k].fetched_at:
                best[k] = r
    return list(best.values())


def _listing(pages, listing, container):
    parsed = [(p, H.list_page(p.html, container)) for p in pages if p.listing == listing]
    empties = [p.page_offset for p, x in parsed if x["has_table"] and x["direct_rows"] == 0]
    end = min(empties) if empties else None
    out = []
    for p, x in parsed:
        if end is None or p.page_offset < end:
            for row in x["rows"]:
                out.append((p.page_offset, row["row_pos"], [c.strip() for c in row["cells"]], row["links"], p.url))
    return out


def _dicts(pages, site, container):
    counties, munis = {}, {}
    for kind, target in (("county", counties), ("municipality", munis)):
        for off, pos, cells, _, _ in sorted(_listing(pages, f"{site}_{kind}", container)):
            def get(i, cells=cells):
                return cells[i] if i < len(cells) else ""

            if not get(1) or not get(2):
                continue
            if kind == "county":
                target[(get(1), get(2))] = get(3)
            else:
                target[(get(1), get(2), get(3))] = get(4)
    return counties, munis


def _date(raw):
    if raw == "0000-00-00":
        return None, True
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", raw):
        return None, False
    try:
        return datetime.date.fromisoformat(raw), True
    except ValueError:
        return None, False


def _fields(page, container, rules):
    x = H.detail_page(page.html, container)
    if not x["has_table"]:
        return None
    found = {}
    for r in x["rows"]:
        for text, field in rules:
            if text in r["label"]:
                ta = r["textarea"].strip() if r["textarea"] is not None else None
                found[field] = (r["value"].strip(), ta)
                break
    return found


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_guide_catalogue_brute_force(spark, data_root, which):
    sf001 = os.path.join(data_root, which)
    pages = _latest(spark, sf001)
    views = {(p.url, p.view): p for p in pages if p.view in (1, 2)}
    links = []
    for p in sorted((p for p in pages if p.listing == "guide_index"), key=lambda p: p.page_offset):
        links += H.index_links(p.html)["hrefs"]
    lat_re = re.compile(r"\(([45][0-9]\.[0-9]+)\)")
    lon_re = re.compile(r"\(([12][0-9]\.[0-9]+)\)")
    labels = {"Stan zachowania:": "stan", "Wstęp:": "wstep", "Parking:": "parking",
              "Trudność odnalezienia:": "trudnosc_odnalezienia", "Trudność dojścia:": "trudnosc_dojscia",
              "Subiektywna ocena:": "ocena"}
    scored = ("trudnosc_odnalezienia", "trudnosc_dojscia", "ocena")
    want = []
    for href in links:
        v1, v2 = views.get((href, 1)), views.get((href, 2))
        if v1 is None or v2 is None:
            continue
        d = H.guide_description(v1.html)
        if d["title"] is None:
            continue
        bad, f = False, {}
        for r in d["rows"]:
            if not (r["has_label"] and r["has_icon"] and r["has_text"]):
                bad = True
            field = labels.get(r["label"])
            if field in scored:
                ch = (r["icon_src"] or "")[-5:-4]
                if not (len(ch) == 1 and ch.isdigit()):
                    bad = True
            if field:
                f[field] = r
        if bad:
            continue
        text = H.element_text(v2.html, "licznik")
        if text is None:
            continue
        lats, lons = lat_re.findall(text), lon_re.findall(text)
        if len(lats) != 1 or len(lons) != 1:
            continue
        row = [d["title"], href, f["stan"]["icon_alt"] if "stan" in f else None,
               f["stan"]["text"] if "stan" in f else None,
               f["wstep"]["text"] if "wstep" in f else None, f["parking"]["text"] if "parking" in f else None]
        for s in scored:
            row += [float(f[s]["icon_src"][-5]) if s in f else None, f[s]["icon_alt"] if s in f else None,
                    f[s]["text"] if s in f else None]
        row += [float(lons[0]), float(lats[0])]
        want.append(tuple(row))
    from collections import Counter
    got = Counter(tuple(r) for r in extraction.guide_catalogue(spark, sf001).collect())
    assert got == Counter(want) and len(want) > 100


LISTINGS = {"registry": "main_full", "registry_county": "main_full", "registry_municipality": "main_full",
            "manors": "ja-content", "manors_county": "ja-content", "manors_municipality": "ja-content"}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_listing_rows_dictionaries_and_gaps(spark, data_root, which):
    d = os.path.join(data_root, which)
    pages = _latest(spark, d)
    want_rows = set()
    for listing, container in LISTINGS.items():
        for off, pos, cells, links, _ in _listing(pages, listing, container):
            want_rows.add((listing, off, pos, tuple(cells), tuple(links)))
    got_rows = {(r.listing, r.page_offset, r.row_pos, tuple(r.cells), tuple(r.links))
                for r in extraction.paged_listing_rows(spark, d).collect()}
    assert got_rows == want_rows

    for site, container in (("registry", "main_full"), ("manors", "ja-content")):
        counties, munis = _dicts(pages, site, container)
        got_c = {(r.province_code, r.county_code): r.county_name
                 for r in extraction.county_dictionary(spark, d).collect() if r.site == site}
        got_m = {(r.province_code, r.county_code, r.municipality_code): r.municipality_name
                 for r in extraction.municipality_dictionary(spark, d).collect() if r.site == site}
        assert got_c == counties and got_m == munis

    gaps = {r.listing: r for r in extraction.listing_gap_report(spark, d).collect()}
    for listing, container in LISTINGS.items():
        mine = [p for p in pages if p.listing == listing]
        parsed = [(p.page_offset, H.list_page(p.html, container)) for p in mine]
        empties = [o for o, x in parsed if x["has_table"] and x["direct_rows"] == 0]
        end = min(empties) if empties else None
        offsets = {o for o, _ in parsed}
        upper = end if end is not None else max(offsets)
        g = gaps[listing]
        assert g.end_offset == end
        assert g.pages_used == sum(1 for o in offsets if end is None or o < end)
        assert g.stale_pages == sum(1 for o in offsets if end is not None and o > end)
        assert g.missing_offsets == sum(1 for o in range(0, upper, 100) if o not in offsets)
        assert g.data_rows == sum(1 for r in want_rows if r[0] == listing)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_detail_audits(spark, data_root, which):
    d = os.path.join(data_root, which)
    pages = _latest(spark, d)
    details = [p for p in pages if p.listing is None and p.view is None]
    want_dates, want_coords = set(), set()
    for p in details:
        container = "main_full" if p.url.startswith(REG) else "userForm" if p.url.startswith(MAN) else None
        if container is None:
            continue
        x = H.detail_page(p.html, container)
        last = {}
        for r in x["rows"]:
            for text, field in (("Data wprowadzenia:", "data_wprowadzenia"), ("Aktualizacja danych:", "data_aktualizacji")):
                if text in r["label"]:
                    last[field] = r["value"].strip()
            if container == "userForm" and "Koordynaty:" in r["label"]:
                last["coords"] = r["value"].strip()
        for field in ("data_wprowadzenia", "data_aktualizacji"):
            if field in last:
                v, ok = _date(last[field])
                want_dates.add((p.url, field, last[field], v, ok))
        if "coords" in last:
            s = last["coords"].replace(",", " ").replace(";", " ").replace("°N", "").replace("°E", "").replace("°", "")
            toks = " ".join(s.split()).split(" ")
            ok = len(toks) >= 2 and bool(DEC.match(toks[0])) and bool(DEC.match(toks[1]))
            want_coords.add((p.url, last["coords"], float(toks[0]) if ok else None, float(toks[1]) if ok else None, ok))
    got_dates = {tuple(r) for r in extraction.detail_date_parse(spark, d).collect()}
    got_coords = {tuple(r) for r in extraction.manor_coordinate_parse(spark, d).collect()}
    assert got_dates == want_dates and got_coords == want_coords


def test_missing_pages_and_unlocated_records(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    pages = _latest(spark, d)
    allcaps = spark.read.parquet(f"{d}/site_pages.parquet").select("url", "view", "status", "fetched_at").collect()
    last = {}
    for c in allcaps:
        k = (c.url, c.view)
        if k not in last or c.fetched_at > last[k].fetched_at:
            last[k] = c
    good = {(p.url, p.view) for p in pages}
    want = set()
    for _, _, cells, links, _ in _listing(pages, "registry", "main_full"):
        if len(cells) >= 9 and links[8] is not None and (REG + links[8], None) not in good:
            want.add(("registry", REG + links[8], None, getattr(last.get((REG + links[8], None)), "status", None)))
    for _, _, cells, links, _ in _listing(pages, "manors", "ja-content"):
        if len(cells) >= 10 and links[9] is not None and (MAN + links[9], None) not in good:
            want.add(("manors", MAN + links[9], None, getattr(last.get((MAN + links[9], None)), "status", None)))
    hrefs = []
    for p in sorted((p for p in pages if p.listing == "guide_index"), key=lambda p: p.page_offset):
        hrefs += H.index_links(p.html)["hrefs"]
    for h in set(hrefs):
        for v in (1, 2):
            if h is not None and (h, v) not in good:
                want.add(("guide", h, v, getattr(last.get((h, v)), "status", None)))
    got = {tuple(r) for r in extraction.missing_detail_pages(spark, d).collect()}
    assert got == want and want

    coords = {r.url: r for r in extraction.guide_coordinate_extract(spark, d).collect()}
    views2 = {p.url: p for p in pages if p.view == 2}
    assert set(coords) == set(views2)
    quarantined = {r.url for r in extraction.page_quarantine(spark, d).collect() if r.catalogue == "guide"}
    from collections import Counter
    want_unlocated = Counter()
    for h in hrefs:
        if h in quarantined or h not in coords:
            continue
        if coords[h].status != "located":
            title = H.guide_description(next(p.html for p in pages if p.url == h and p.view == 1))["title"]
            want_unlocated[(h, title, coords[h].status)] += 1
    got_unlocated = Counter(tuple(r) for r in extraction.unlocated_guide_records(spark, d).collect())
    assert got_unlocated == want_unlocated
