"""HTML tree and extractors; all pages here are made-up markup for the test,
shaped like the catalogue pages."""

from kasztel.functions import html as H


def test_list_rows_are_direct_children_only():
    page = (
        '<div id="main_full"><table><tr><td>filter</td></tr></table>'
        "<table><thead><tr><td>x</td><td>in thead</td></tr></thead>"
        "<tr><th>h</th></tr>"
        '<tr><td> 1 </td><td>&nbsp;B&amp;C<br></td><td><a href="/a?x=1&amp;y=2">go</a></td></tr>'
        "<tbody><tr><td>in tbody</td></tr></tbody>"
        "<tr><td>2<td>unclosed</tr>"
        "</table></div>"
    )
    out = H.list_page(page, "main_full")
    assert out["has_table"] and out["direct_rows"] == 3
    rows = out["rows"]
    assert [r["row_pos"] for r in rows] == [1, 2]
    assert rows[0]["cells"] == [" 1 ", "\xa0B&C", "go"]
    assert rows[0]["links"] == [None, None, "/a?x=1&y=2"]
    # An unclosed td nests the next one; both are cells at any depth.
    assert rows[1]["cells"][0].startswith("2")
    assert len(rows[1]["cells"]) == 2


def test_empty_list_page_and_missing_table():
    empty = '<div id="main_full"><table></table><table><thead><tr><td>a</td></tr></thead></table></div>'
    out = H.list_page(empty, "main_full")
    assert out["has_table"] and out["direct_rows"] == 0 and out["rows"] == []
    assert H.list_page('<div id="main_full"><table></table></div>', "main_full")["has_table"] is False
    assert H.list_page("<p>nothing</p>", "main_full")["has_container"] is False


def test_detail_rows_any_depth_and_textarea():
    page = (
        '<form id="userForm"><table><tr><td></td><td>Nazwa:</td><td> Dwór </td></tr>'
        "<tr><td>only two</td><td>cells</td></tr>"
        "<tr><td></td><td><b>Opis:</b></td><td><textarea> long &oacute; text </textarea></td></tr>"
        "</table></form>"
    )
    out = H.detail_page(page, "userForm")
    assert out["has_table"]
    assert [(r["row_pos"], r["label"]) for r in out["rows"]] == [(0, "Nazwa:"), (2, "Opis:")]
    assert out["rows"][0]["textarea"] is None
    assert out["rows"][1]["textarea"] == " long ó text "


def test_script_style_and_comments_are_not_text():
    page = '<div id="x">a<script>var s = "<td>";</script><!-- c -->b<style>p{}</style>c</div>'
    assert H.element_text(page, "x") == "abc"
    assert H.element_text(page, "missing") is None


def test_guide_description_rows():
    page = (
        '<div class="srodek-zp-gorap extra"><h1>Zamek &amp; park</h1></div>'
        '<div class="srodek-zp-srodek"><table>'
        '<tr><td class="opis1">Parking: </td><td class="opis2"><img src="/p.gif" alt=""></td>'
        '<td class="opis3">pod bramą</td></tr>'
        '<tr><td class="opis1">Wstęp:</td><td class="opis2"></td><td class="opis3">x</td></tr>'
        "</table></div>"
    )
    out = H.guide_description(page)
    assert out["title"] == "Zamek & park"
    assert out["rows"][0]["label"] == "Parking: " and out["rows"][0]["icon_src"] == "/p.gif"
    assert out["rows"][1]["has_icon"] is False


def test_index_links_keep_order_and_repeats():
    page = '<div class="srodek-zp-srodek"><a href="u1">1</a><p><a href="u2">2</a></p><a href="u1">1</a><a>x</a></div>'
    assert H.index_links(page) == {"has_container": True, "hrefs": ["u1", "u2", "u1", None]}
    assert H.index_links("<div></div>")["has_container"] is False
