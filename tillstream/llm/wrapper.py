"""Main text of web pages, without what all pages of a host have in common."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import lists, map_arrow, pieces, read_table, stored, texts_of

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on inside a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
# Elements that never hold article text.
OTHER = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
         "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
# Class names, ids and roles that mark what surrounds an article.
OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
MAIN = {"article", "main"}
# Words that end such a name and only say that it is a part of the page, as in "comment-list".
PART_WORDS = {"area", "bar", "block", "box", "container", "list", "section", "slot", "unit", "widget", "wrapper"}
# With one of these a name tells how an element looks, not what it is, as in "no-comments".
STATE_WORDS = {"has", "hide", "is", "no", "not", "with", "without"}
# Names say nothing about these elements, nor about those around them.
ALWAYS_READ = MAIN | {"html", "body"}
# An open element of the key is closed by the start of one of its values.
BLOCK_STARTS = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
                "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
CLOSED_BY = {"p": BLOCK_STARTS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# An end tag never closes elements outside of these.
SCOPES = {"table", "td", "th", "ul", "ol", "dl", "article", "main", "section", "div", "body", "html"}
DEEPEST = 200
# A host's template is what stands on this share of its pages; error pages and broken ones may lack it.
TEMPLATE_SHARE = 0.9
# Every page is aligned with this many others of its host, so that one odd page among them does no harm.
REFERENCES = 3
# Two articles with this share of the longer one's text blocks in common are copies.
COPY_SHARE = 2 / 3


class Node:
    """An element, its child elements and texts in page order."""

    __slots__ = ("tag", "never", "named", "parts")

    def __init__(self, tag: str, never: bool = False, named: bool = False):
        self.tag, self.never, self.named, self.parts = tag, never, named, []

    @property
    def other(self) -> bool:
        """Whether the element belongs to what surrounds an article, by its kind or by its names."""
        return self.never or self.named


def surrounds(name: str) -> bool:
    """Whether a class name, id or role marks what surrounds an article: "footer", "site-footer", "comment-list"."""
    words = name.replace("_", "-").split("-")
    while len(words) > 1 and words[-1] in PART_WORDS:
        words.pop()
    return words[-1] in OTHER_NAMES and STATE_WORDS.isdisjoint(words)


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if tag in CLOSED_BY.get(self.open[at].tag, ()):
                del self.open[at:]
                break
            if self.open[at].tag in SCOPES:
                break
        names = {w for name, value in attributes if value and name in ("class", "id", "role")
                 for w in value.lower().split()}
        hidden = any(name == "hidden" for name, _ in attributes)
        if tag in ALWAYS_READ:
            self._read_around()
        named = tag not in ALWAYS_READ and any(map(surrounds, names))
        node = Node(tag, tag in OTHER or hidden, named)
        self.open[-1].parts.append(node)
        if tag not in VOID and len(self.open) < DEEPEST:
            self.open.append(node)

    def _read_around(self) -> None:
        """Ignore the names of the open elements, but not within an article: its comments may be articles too."""
        for node in self.open:
            if node.tag == "article":
                break
            node.named = False

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                break
            if self.open[at].tag in SCOPES and tag not in SCOPES:
                break

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)

    def parse_html_declaration(self, i: int) -> int:
        """Skip ``<![`` up to its ``>`` as browsers do, unless it starts a CDATA section."""
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)


def parse(html: str) -> Node:
    """The tree of a page, however broken; elements nested deeper than 200 levels become siblings."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree.root


def text_blocks(page: Node) -> tuple[bool, list[str | int]]:
    """Whether the page marks its article, and the text blocks of the article or else of the whole page.

    Between the texts stand the elements around them: a negative number for the start of
    an element, which tells its kind, and 0 for an end.
    """
    marked, waiting = [], [page]
    while waiting:
        node = waiting.pop()
        if not node.other:
            if node.tag in MAIN:
                marked.append(node)
            else:
                waiting += [p for p in reversed(node.parts) if isinstance(p, Node)]
    found: list[list[str] | int] = [[]]
    for start in marked or [page]:
        steps: list = [start]
        while steps:
            part = steps.pop()
            if isinstance(part, str):
                found[-1].append(part)
            elif part is None:
                found += [0, []]
            elif part.other or not marked and part.tag == "header":
                continue
            elif part.tag in INLINE:
                steps += [" "] * (part.tag == "br") + part.parts[::-1]
            else:
                found += [-block_hash(part.tag), []]
                steps += [None, *part.parts[::-1]]
    texts = (x if isinstance(x, int) else " ".join("".join(x).split()) for x in found)
    return bool(marked), [x for x in texts if x != ""]


def block_hash(block: str) -> int:
    """A positive number for a text."""
    return xxhash.xxh64_intdigest(block.encode("utf-8", "replace")) >> 1 or 1


def main_text(page: Node, constant: set[int]) -> str:
    """The text blocks of the page's article that are not in the host's template, joined by line ends.

    The article is what stands in ``article`` or ``main`` elements, or the whole page
    without them.  ``constant`` has the hashes of the template's blocks.
    """
    blocks = (b for b in text_blocks(page)[1] if isinstance(b, str))
    return "\n".join(b for b in blocks if not constant or block_hash(b) not in constant)


def block_tree(nodes: list[int], wanted: set[int]) -> tuple:
    """Nested tuples of an element's kind and its parts, with only the ``wanted`` text blocks and what holds them."""
    parts: list[list] = [[0]]
    for x in nodes:
        if x < 0:
            parts.append([x])
        elif x > 0:
            if x in wanted:
                parts[-1].append(x)
        else:
            closed = tuple(parts.pop())
            if len(closed) > 1:
                parts[-1].append(closed)
    return tuple(parts[0])


def _whole(tree: tuple | int) -> tuple[int, list[int]]:
    if isinstance(tree, int):
        return 1, [tree]
    found = [_whole(x) for x in tree[1:]]
    return 1 + sum(n for n, _ in found), [x for _, texts in found for x in texts]


def align(a: tuple | int, b: tuple | int) -> tuple[int, list[int]]:
    """Simple tree matching: the largest number of nodes of two trees that pair up, and the texts among them.

    Elements of one kind and equal texts pair up if their parents do, in the same order.
    Equal parts at both ends pair up at once; the time grows with the product of the rest.
    """
    if a == b:
        return _whole(a)
    if isinstance(a, int) or isinstance(b, int) or a[0] != b[0]:
        return 0, []
    start, ends = 1, 0
    shorter = min(len(a), len(b))
    while start < shorter and a[start] == b[start]:
        start += 1
    while ends < shorter - start and a[-1 - ends] == b[-1 - ends]:
        ends += 1
    size, texts = _whole(a[:start])
    last_size, last_texts = _whole((0, *a[len(a) - ends:]))
    right = b[start:len(b) - ends]
    # The best pairing of the parts so far with the first j on the right, as a count and a chain of texts.
    best: list[tuple[int, tuple | None]] = [(0, None)] * (len(right) + 1)
    for part in a[start:len(a) - ends]:
        row = [best[0]]
        for j, other in enumerate(right):
            choice = max(best[j + 1], row[j], key=lambda x: x[0])
            n, same = align(part, other)
            if n and best[j][0] + n > choice[0]:
                choice = best[j][0] + n, (best[j][1], same)
            row.append(choice)
        best = row
    inner, chain = best[-1]
    found = []
    while chain:
        chain, same = chain
        found.append(same)
    return size + inner + last_size - 1, texts + [x for same in reversed(found) for x in same] + last_texts


def constant_blocks(page: list[int], reference: list[int], marked: bool) -> list[int] | None:
    """The text blocks that stand at the same place of two pages, or None if one article is a copy of the other.

    Copies say nothing about a template: all that they share may be the article.
    """
    texts, others = {x for x in page if x > 0}, {x for x in reference if x > 0}
    shared = texts & others
    if marked and len(shared) >= COPY_SHARE * max(len(texts), len(others)):
        return None
    return sorted(set(align(block_tree(page, shared), block_tree(reference, shared))[1]))


def templates(pages: DataFrame) -> DataFrame:
    """``host, constant``: hashes of the text blocks that stand at one place on nearly all pages of a host.

    ``pages`` has the columns ``host`` and ``html``.  The tree of every page is aligned with
    those of three pages of its host, picked by hash.  Text that stays the same on nine
    tenths of the pages is template, what varies is content.  Equal pages count once, copies
    of one article not at all, and a host with a single page has no template.
    """
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1, 4 << 20):
            found = [text_blocks(parse(html)) for html in texts_of(batch.column(1))]
            nodes = [[x if isinstance(x, int) else block_hash(x) for x in blocks] for _, blocks in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([marked for marked, _ in found], pa.bool_()),
                 lists([len(n) for n in nodes], pa.array([x for n in nodes for x in n], pa.int64()))],
                ["host", "marked", "nodes"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 3):
            found = [constant_blocks(page, reference, marked)
                     for marked, page, reference in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))],
                                             ["host", "number", "blocks"])

    found = map_arrow(pages.select("host", "html"), trees, "host string, marked boolean, nodes array<long>")
    different = stored(found.where(F.exists("nodes", lambda x: x > 0)).distinct(), "page-trees")
    picked = [F.min_by("nodes", F.xxhash64(F.lit(i), "nodes")) for i in range(REFERENCES)]
    references = (different.groupBy("host").agg(F.array_distinct(F.array(*picked)).alias("picked"))
                  .select("host", F.posexplode("picked").alias("number", "reference")))
    pairs = (different.join(references, "host").where("nodes != reference")
             .select("host", "number", "marked", "nodes", "reference"))
    same = stored(map_arrow(pairs, aligned, "host string, number int, blocks array<long>").where("blocks is not null"),
                  "page-constants")
    compared = same.groupBy("host", "number").agg(F.count("*").alias("pages"))
    repeated = (same.select("host", "number", F.explode("blocks").alias("block")).groupBy("host", "number", "block")
                .agg(F.count("*").alias("n")))
    return (repeated.join(compared, ["host", "number"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_set("block").alias("constant")))


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
            html_column: str = "html") -> DataFrame:
    """``page_id, url, text`` of every row; a null page and one without an article have the empty text.

    A first pass aligns the pages of each host to learn its template, a second one leaves
    the template out.  Pages with a null or broken url count as one host.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2, 4 << 20):
            texts = [main_text(parse(html), set(constant or ()))
                     for html, constant in zip(texts_of(batch.column(2)), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(host.alias("host"), F.col(id_column).cast("long").alias("page_id"),
                        F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    joined = rows.join(stored(templates(rows), "page-templates"), "host", "left")
    return map_arrow(joined.select("page_id", "url", "html", "constant"), run, "page_id long, url string, text string")


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
