"""Page jobs on a few pages made up for the test, with results worked out by hand."""

import datetime
import json

import pytest

from kasztel.plans import extraction

REGISTRY, MANORS, GUIDE = "https://rejestr-warowni.example", "https://dwory-rejestr.example", "https://guide.example"
SCHEMA = "url string, html string, status int, listing string, page_offset int, view int, fetched_at timestamp, ingested_at timestamp"


def cells(*texts):
    return "<tr>" + "".join(f"<td>{t}</td>" for t in ("", *texts)) + "</tr>"


def listing(container, *rows):
    return f"<div id={container}><table><tr><td>search</td></tr></table><table>{''.join(rows)}</table></div>"


def details(container, *pairs):
    return f"<div id={container}><table>{''.join(cells(*p) for p in pairs)}</table></div>"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("pages")

    def page(url, html, listing=None, offset=None, view=None, day=1, status=200):
        when = datetime.datetime(2026, 1, day)
        return url, html, status, listing, offset, view, when, when

    castle = '<a href="/z?id=1">x</a>'
    site = [
        page(f"{REGISTRY}/l?start=0", listing("main_full", cells("D", "A", "77", " Zamek ", "01", "", "Z", castle)), "registry", 0),
        page(f"{REGISTRY}/l?start=100", listing("main_full"), "registry", 100),
        page(f"{REGISTRY}/z?id=1", details("main_full", ("Stary:", "old"))),
        page(f"{REGISTRY}/z?id=1", details("main_full", ("Opis: ", "<textarea> text </textarea>"), ("(5x.xxxxx):", "&nbsp;50.5\n"), ("(1x.xxxx):", "17.25"), ("short",)), day=2),
        page(f"{REGISTRY}/z?id=1", "gone", day=3, status=404),
        page(f"{MANORS}/d?id=5", details("userForm", ("Województwo:", "D"), ("Powiat:", "A"), ("PGA:", "01"), ("PGA:", "02"))),
        page(f"{GUIDE}/i", '<div class="x srodek-zp-srodek"><a href="/a?b=1&amp;c=2">A</a><p><a href=" /b">B</a></p></div><a href="/no">no</a>', "guide_index", 400),
        page(f"{GUIDE}/a", '<div class="srodek-zp-gorap"><h1> Ruiny&nbsp;A </h1></div><div class="srodek-zp-srodek"><table><tr><td class="opis1">Parking: </td>'
             '<td class="opis2"><img src="/i/3.png" alt="good"></td><td class="opis3"> near </td></tr><tr><td>none</td></tr></table></div>', view=1),
        page(f"{GUIDE}/a", "<p id=licznik>at <b>(50.1, 19.2)</b></p>", view=2),
        page(f"{GUIDE}/only", "<p>nothing</p>", view=2),
    ]
    admin = []
    for host, box, name in ((REGISTRY, "main_full", "registry"), (MANORS, "ja-content", "manors")):
        admin += [
            page(f"{host}/c?start=0", listing(box, cells("D", "A", f"{name} county"), cells("E", "A", "other")), f"{name}_county", 0),
            page(f"{host}/m?start=0", listing(box, cells("D", "A", "02", "old"), cells("D", "A", "02", f"{name} town")), f"{name}_municipality", 0),
        ]
    spark.createDataFrame(site, SCHEMA).write.parquet(f"{path}/site_pages.parquet")
    spark.createDataFrame(admin, SCHEMA).write.parquet(f"{path}/admin_pages.parquet")

    def stored(url, name, point):
        return json.dumps({"type": "Feature", "properties": {"url": url, "nazwa": name, "zamek_id": "77", "typ_oryginalny": "Z"}, "geometry": {"type": "Point", "coordinates": point}})

    features = [(datetime.date(2026, 3, 16), "registry", stored(f"{REGISTRY}/z?id=1", "Zamek", [17.25, 50.0])), (datetime.date(2026, 3, 16), "registry", stored("gone", "x", [1.0, 2.0]))]
    spark.createDataFrame(features, "snapshot_date date, layer string, feature string").write.parquet(f"{path}/layer_features.parquet")
    return str(path)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_detail_label_values(spark, folder):
    castle, manor = f"{REGISTRY}/z?id=1", f"{MANORS}/d?id=5"
    assert rows(extraction.detail_label_values(spark, folder), "url", "row_pos") == [
        (manor, 0, "Województwo:", "D", None), (manor, 1, "Powiat:", "A", None), (manor, 2, "PGA:", "01", None), (manor, 3, "PGA:", "02", None),
        (castle, 0, "Opis: ", "text", "text"), (castle, 1, "(5x.xxxxx):", "50.5", None), (castle, 2, "(1x.xxxx):", "17.25", None)]


def test_guide_pages(spark, folder):
    assert rows(extraction.guide_index_links(spark, folder), "pos") == [(400, 0, "/a?b=1&c=2"), (400, 1, " /b")]
    assert rows(extraction.guide_icon_rows(spark, folder), "row_pos") == [
        (f"{GUIDE}/a", 0, "Parking: ", "/i/3.png", "good", " near "), (f"{GUIDE}/a", 1, None, None, None, None)]
    assert rows(extraction.guide_page_titles(spark, folder), "url") == [
        (f"{GUIDE}/a", " Ruiny\xa0A ", "at (50.1, 19.2)"), (f"{GUIDE}/only", None, None)]


def test_manor_admin_lookup(spark, folder):
    (found,) = rows(extraction.manor_admin_lookup(spark, folder), "url")
    assert found[:4] == (f"{MANORS}/d?id=5", "D", "A", "02") and found[5:] == ("manors county", "manors town")


def test_layer_page_drift(spark, folder):
    assert rows(extraction.layer_page_drift(spark, folder), "url") == [
        ("gone", "removed", []), (f"{REGISTRY}/z?id=1", "changed", ["lat"])]


def test_extraction_counts(spark, folder):
    counts = dict(rows(extraction.extraction_counts(spark, folder), "metric"))
    assert counts == {
        "registry_counties": 2, "manor_counties": 2, "registry_municipalities": 1, "manor_municipalities": 1, "guide_links": 2,
        "registry_records": 1, "guide_records": 0, "manor_records": 0, "unlocated_guide_records": 0, "quarantined": 2}
