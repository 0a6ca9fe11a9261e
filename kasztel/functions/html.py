"""A small HTML tree and the page extractors run inside Arrow batches.

Captured catalogue pages are old, hand-written markup: tables without
``tbody``, unclosed tags, entities. The tree built here follows the markup
literally, which is what the extraction rules rely on:

* no implied elements are inserted (a ``tr`` stays a direct child of its
  ``table``);
* void elements (``br``, ``img``, ...) never hold children;
* an end tag closes the nearest open element with that name, and an end tag
  with no open match is ignored;
* entities are decoded in text and attribute values;
* comments and the contents of ``script`` and ``style`` are not text.

Each extractor takes the page text and returns plain Python values (raw,
untrimmed strings); cleaning and typing happen afterwards in Spark
expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr", "keygen", "command",
})
NON_TEXT_TAGS = frozenset({"script", "style"})


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    # -- navigation ------------------------------------------------------
    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, tag: str) -> list["Node"]:
        return [n for n in self.iter() if n.tag == tag]

    def find(self, tag: str | None = None, *, id: str | None = None, cls: str | None = None) -> "Node | None":
        for n in self.iter():
            if tag is not None and n.tag != tag:
                continue
            if id is not None and n.attrs.get("id") != id:
                continue
            if cls is not None and not has_class(n, cls):
                continue
            return n
        return None

    def child_elements(self, tag: str) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node) and c.tag == tag]

    def text(self) -> str:
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            elif item.tag not in NON_TEXT_TAGS:
                stack.extend(reversed(item.children))
        return "".join(parts)


def has_class(node: Node, cls: str) -> bool:
    value = node.attrs.get("class")
    if value is None:
        return False
    return value == cls or cls in value.split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


# --- extractors ------------------------------------------------------------

def list_page(html: str | None, container_id: str) -> dict:
    """The list table: the second table inside the first element with
    ``container_id``. Rows are its direct-child ``tr`` having at least one
    ``td``; ``row_pos`` counts all direct-child ``tr``."""
    root = parse(html)
    container = root.find(id=container_id)
    out = {"has_container": container is not None, "has_table": False, "direct_rows": 0, "rows": []}
    if container is None:
        return out
    tables = container.find_all("table")
    if len(tables) < 2:
        return out
    out["has_table"] = True
    trs = tables[1].child_elements("tr")
    out["direct_rows"] = len(trs)
    for pos, tr in enumerate(trs):
        tds = tr.find_all("td")
        if not tds:
            continue
        cells, links = [], []
        for td in tds:
            cells.append(td.text())
            a = td.find("a")
            links.append(a.attrs.get("href") if a is not None else None)
        out["rows"].append({"row_pos": pos, "cells": cells, "links": links})
    return out


def detail_page(html: str | None, container_id: str) -> dict:
    """Label/value rows of the first table inside the element ``container_id``:
    every ``tr`` at any depth with at least three ``td`` (at any depth)."""
    root = parse(html)
    container = root.find(id=container_id)
    out = {"has_container": container is not None, "has_table": False, "rows": []}
    if container is None:
        return out
    table = container.find("table")
    if table is None:
        return out
    out["has_table"] = True
    for pos, tr in enumerate(table.find_all("tr")):
        tds = tr.find_all("td")
        if len(tds) < 3:
            continue
        ta = tds[2].find("textarea")
        out["rows"].append({
            "row_pos": pos,
            "label": tds[1].text(),
            "value": tds[2].text(),
            "textarea": ta.text() if ta is not None else None,
        })
    return out


def guide_description(html: str | None) -> dict:
    """Title and icon rows of a guide castle's description view."""
    root = parse(html)
    head = root.find("div", cls="srodek-zp-gorap")
    h1 = head.find("h1") if head is not None else None
    body = root.find("div", cls="srodek-zp-srodek")
    out = {
        "title": h1.text() if h1 is not None else None,
        "has_body": body is not None,
        "rows": [],
    }
    if body is None:
        return out
    for pos, tr in enumerate(body.find_all("tr")):
        c1 = tr.find("td", cls="opis1")
        c2 = tr.find("td", cls="opis2")
        c3 = tr.find("td", cls="opis3")
        img = c2.find("img") if c2 is not None else None
        out["rows"].append({
            "row_pos": pos,
            "label": c1.text() if c1 is not None else None,
            "has_icon": img is not None,
            "icon_src": img.attrs.get("src") if img is not None else None,
            "icon_alt": img.attrs.get("alt") if img is not None else None,
            "text": c3.text() if c3 is not None else None,
            "has_label": c1 is not None,
            "has_text": c3 is not None,
        })
    return out


def element_text(html: str | None, element_id: str) -> str | None:
    """All text of the first element with ``element_id``; None when absent."""
    node = parse(html).find(id=element_id)
    return node.text() if node is not None else None


def index_links(html: str | None, cls: str = "srodek-zp-srodek") -> dict:
    """Every ``href`` under the first ``div`` of class ``cls``, in order."""
    div = parse(html).find("div", cls=cls)
    if div is None:
        return {"has_container": False, "hrefs": []}
    return {"has_container": True, "hrefs": [a.attrs.get("href") for a in div.find_all("a")]}
