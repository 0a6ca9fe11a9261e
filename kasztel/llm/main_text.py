"""Main text of web pages by composite text density.

Every page becomes a tree. A node's density is its number of characters for
each tag inside it, lowered where many of these characters are link text. The
sum of its children's densities is largest at the node that holds the article's
paragraphs; nodes beside it belong to the article as well if they are as dense
as the thinnest node on the path from the body to it. Parts that pages mark as
something else (menus, adverts, forms, comments) are left out from the start. A
class or a form can also lie around the article, as in "page has-sidebar"; such
marks are void where most of the text belongs to them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kasztel.session import ship_package

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?(?=[\s/]|$)""", re.I)

#: The slash of <p/>, but not the one of <a href=/>.
_ENDS_ITSELF = re.compile(r"""(?:^|[\s"'])/$""")

#: Elements whose content is no markup; it runs up to their end tag.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never part of an article's text.
LEFT_OUT = frozenset("head nav footer aside button select dialog template svg math object canvas audio video menu datalist".split()) | RAW
#: Words in a class or id that mark something other than the article.
OTHER_PARTS = frozenset(
    """ad ads adbox advert adverts advertisement adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice
    notices popup modal overlay newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments
    commentlist disqus respond replies share sharing social related recommended recommendations footer widget widgets toolbar pagination
    pager skip login""".split()
)
#: Those of them that a section's name may hold as well, as in "related-work".
ALSO_TOPICS = frozenset("related recommended share sharing social promotion".split())
#: Elements that are left out unless they lie around the article.
FORMS = frozenset(("form", "fieldset"))
#: A class or id that begins so has what readers wrote, which may be longer than the article.
BY_READERS = re.compile(r"""(?:^|\s)(?:class|id)\s*=\s*["']?(?:[^"'>]*\s)?(?:comments?|commentlist|disqus|respond|replies)(?![a-z])""", re.I)
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Elements within a line; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that close an open element of the listed kinds when they begin.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: End tags and implied ends don't reach beyond these.
WALLS = frozenset("table ul ol dl article section main body html td th div".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "out", "chars", "tags", "link_chars", "link_tags", "density", "total", "mark", "topic", "by_readers")

    def __init__(self, tag: str, parent: Node | None, out: bool):
        self.tag, self.parent, self.out = tag, parent, out
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        #: The innermost marked element that the node is or lies in.
        self.mark: Node | None = parent and parent.mark
        #: Whether the mark may just name what a part of the article is about.
        self.topic = False
        self.by_readers = parent is not None and parent.by_readers


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
        if name == "role" and value in OTHER_ROLES - FORMS:
            return True
    return False


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether an element is something other than the article, or lies around it."""
    if tag in FORMS:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "role" and value in FORMS:
            return True
        if name in ("class", "id") and not OTHER_PARTS.isdisjoint(re.split(r"[\s_-]+", value)):
            return True
    return False


def _names_topic(attributes: str) -> bool:
    """Whether an element is marked only by a word that is part of a longer name."""
    names = [n for kind, value in _ATTRIBUTE.findall(attributes) if kind.lower() in ("class", "id") for n in value.strip("\"'").lower().split()]
    marks = {part for n in names for part in re.split("[_-]+", n)} & OTHER_PARTS
    return bool(marks) and marks <= ALSO_TOPICS and marks.isdisjoint(names)


def _leave_out_marked(nodes: list[Node]) -> None:
    """Leave out marked elements, but not those around most of the text.

    Text outside links counts for the innermost marked element that it lies in,
    or for the page. If there is text in <article> or <main>, only that counts.
    A part of it whose mark may name its topic stays too, unless it is mostly links.
    """
    if all(node.mark is None for node in nodes):
        return
    sizes: dict[bool, Counter[Node | None]] = {True: Counter(), False: Counter()}
    linked: Counter[Node | None] = Counter()
    inside: dict[Node | None, tuple[bool, bool]] = {None: (False, False)}
    for node in nodes:
        in_article, in_link = inside[node.parent]
        inside[node] = in_article, in_link = in_article or node.tag in ("article", "main"), in_link or node.tag == "a"
        if not (node.out or node.by_readers):
            counter = linked if in_link else sizes[in_article]
            counter[node.mark] += sum(len(part) - part.count(" ") for part in node.parts if isinstance(part, str) and not part.isspace())
    counted = sizes[True] if sizes[True].total() else sizes[False]
    around, mark = set(), max(counted, key=counted.__getitem__, default=None)
    while mark:
        around.add(mark)
        mark = mark.parent.mark
    around |= {node for node in nodes if node.topic and sizes[True][node] > 4 * linked[node]}
    for node in nodes:
        node.out = node.out or node.parent is not None and node.parent.out or node.mark is node and node not in around


def parse(html: str) -> list[Node]:
    """Nodes of a page in page order, the root first; broken markup is mended."""
    root = Node("html", None, False)
    nodes, node, at = [root], root, 0
    still_open: Counter[str] = Counter()

    def close(last: Node) -> Node:
        """Leave all open elements up to ``last``."""
        inner = node
        while inner is not last.parent:
            still_open[inner.tag] -= 1
            inner = inner.parent
        return inner

    while found := _MARKUP.search(html, at):
        if found.start() > at and not node.out:
            node.parts.append(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            top = node if still_open[tag] else root
            while top.parent and top.tag != tag and (top.tag not in WALLS or tag in WALLS):
                top = top.parent
            if top.parent and top.tag == tag:
                node = close(top)
            continue
        ends = CLOSES.get(tag, ()) + (() if tag in INLINE else ("p",))
        top, last = node if any(still_open[t] for t in ends) else root, None
        while top.parent and (top.tag not in WALLS or top.tag in ends):
            if top.tag in ends:
                last = top
            top = top.parent
        if last:
            node = close(last)
        if tag in ("html", "body"):
            continue
        new = Node(tag, node, node.out or _is_other(tag, attributes, still_open["article"] > 0))
        if not new.out and _is_marked(tag, attributes):
            new.mark, new.topic = new, _names_topic(attributes)
            new.by_readers = new.by_readers or BY_READERS.search(attributes) is not None
        node.parts.append(new)
        nodes.append(new)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
        if tag not in VOID and not _ENDS_ITSELF.search(attributes) or tag in RAW:
            node = new
            still_open[tag] += 1
    if not node.out:
        node.parts.append(html[at:])
    _leave_out_marked(nodes)
    return nodes


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        if node.out:
            continue
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part) - part.count(" ") if not part.isspace() else 0
            elif not part.out:
                node.chars += part.chars
                node.tags += 1 + part.tags
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.out or not node.chars:
            continue
        chars, tags, links, link_tags = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        base = log(chars / max(1, chars - node.link_chars) * node.link_chars + share * chars + e)
        node.density = chars / tags * max(0.0, log(chars / links * tags / link_tags) / log(max(base, 1.01)))
        if node.parent:
            node.parent.total += node.density


def _article(nodes: list[Node]) -> Node:
    """The subtree with the article."""
    best = max((n for n in nodes if not n.out), key=lambda n: n.total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    # What a page itself marks as its article is never cut, but may be one part of several.
    first = next((i for i, n in enumerate(path) if n.tag in ("article", "main")), 0)
    best = path[first]
    marked = best.tag in ("article", "main")
    link_lists: list[Node] = []
    for i, node in enumerate(path[first:], first):
        beside = [p for p in node.parent.parts if isinstance(p, Node) and p is not node and not p.out and p.chars] if node.parent else []
        thin = [p for p in beside if p.density < threshold and p.tag not in ("h1", "h2")]
        if thin and (marked or any(2 * p.link_chars <= p.chars for p in thin)):
            break
        # Lists of links don't part the text from its heading; they go if more text is found beyond them.
        link_lists += thin
        if len(beside) > len(thin):
            best = path[i + 1]
            for links in link_lists:
                links.out = True
            link_lists = []
    return best


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line."""
    if not html:
        return ""
    nodes = parse(html)
    _measure(nodes)
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    todo: list[Node | str | None] = [_article(nodes)]
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag in ("br", "img", "wbr"):
            line.append(" " if part.tag == "br" else "")
        elif not part.out:
            if part.tag not in INLINE:
                end_block()
                todo.append(None)
            todo.extend(reversed(part.parts))
    end_block()
    return "\n\n".join(blocks)


def with_main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Returns id, url, ``text`` (empty where there is none, also for null pages)
    and ``n_chars``, one row for each input row; other columns aren't read.
    """
    ship_package(pages.sparkSession)
    columns = pages.select(id_col, url_col, html_col)
    schema = T.StructType([*columns.schema.fields[:2], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=schema.names)

    return columns.mapInArrow(extract, schema)
