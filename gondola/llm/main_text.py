"""The main text of web pages, by comparing the pages of a site.

The pages of a host are merged into one site style tree. Its nodes are containers
(divisions, lists, tables), told apart by the elements around them; each has the
presentations (child elements) and the contents it has been seen with. A node is
important as far as its presentations differ and its text stands on one page
only; nodes of low importance are left out of every page. Copies of a page count
once, as they say nothing about what different pages share.

Elements whose tag says that they are no main text (menus, footers, forms) go
wherever they occur. Names in class or id only count against containers beside
the article or, on pages without one, beside the container that holds most of the
text. What stands in an article stays, headings that all articles share included.
"""

from __future__ import annotations

import html
import re
from math import inf

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.url_rules import host_and_path
from gondola.session import keep

# One piece of markup: a comment or declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>?",
    re.DOTALL,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run within a line of text; all others begin a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that a new element of the same group closes.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}

# Elements that group others. Headings, paragraphs and items belong to the one around them.
CONTAINERS = {"", "html", "body", "div", "section", "main", "header", "ul", "ol", "dl", "table", "center", "fieldset", "details"}
# Elements that may stand in a page's head; any other one ends it.
IN_HEAD = {"title", "meta", "link", "style", "script", "base", "noscript", "template"}

# Elements that never hold main text, and words in class, id or role that say so.
FURNITURE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "template", "svg",
             "canvas", "object", "audio", "video"} | RAW
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "replies", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "contentinfo", "complementary",
    "search", "alert",
}
# Headers above the article are the site's; one within it holds its title.
ARTICLE = {"article", "main"}

# Nodes of less importance are left out: 0 means always the same, 1 never.
LEAST_IMPORTANCE = 0.5

BLOCKS = "page long, blocks array<struct<node: long, presentation: long, text: string>>"


def says_furniture(attributes: str) -> bool:
    if "=" not in attributes:
        return False
    words = {w for m in NAMES.finditer(attributes) for w in re.split(r"[\s_-]+", "".join(g or "" for g in m.groups()).lower())}
    return not words.isdisjoint(FURNITURE_WORDS)


def element_name(tag: str, attributes: str) -> str:
    """Tag and first class, digits left out: what pages of one template share."""
    named = re.search(r"class\s*=\s*[\"']?([^\s\"'>]+)", attributes) if "class" in attributes else None
    return f"{tag}.{re.sub(r'[0-9]+', '', named[1])}" if named else tag


class Element:
    """An element of a page, the container it belongs to, and what it holds."""

    def __init__(self, tag: str, name: str, parent: Element | None, labelled: bool = False):
        self.tag, self.parent = tag, parent
        self.in_article = tag in ARTICLE or parent is not None and parent.in_article
        self.labelled = labelled
        self.has_article, self.gone, self.chars = tag in ARTICLE, False, 0
        self.children: list[str] = []
        self.node = number_of(f"{parent.node if parent else ''}/{name}")
        self.container = self if parent is None or tag in CONTAINERS else parent.container


def read_blocks(page: str) -> list[tuple[int | None, int | None, str]]:
    """(node, presentation, text) of each block outside furniture, in page order.

    White space within a block is one space. Elements left open end with their
    parent; text outside any body counts as well. Blocks that stay whatever their
    site looks like have no node: those in an article or, on a page without one,
    in a container that holds half of the page's text or more by itself.
    """
    root = Element("", "", None)
    elements, blocks = [root], []
    open_elements = [root]
    parts: list[str] = []
    hidden = 0  # how many elements were open when furniture began
    at = 0

    def end_block() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append((open_elements[-1], text))
        parts.clear()

    def close(depth: int) -> None:
        nonlocal hidden
        end_block()
        del open_elements[depth:]
        if hidden >= depth:
            hidden = 0

    while found := MARKUP.search(page, at):
        if not hidden:
            parts.append(page[at:found.start()])
        at = found.end()
        if not (tag := (found["tag"] or "").lower()):
            continue
        attributes = found["attributes"]
        if found["end"]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag), 0)
            if depth:
                close(depth)
            elif tag not in INLINE and not hidden:
                end_block()
            continue
        if hidden and open_elements[hidden].tag == "head" and tag not in IN_HEAD:
            close(hidden)
        if tag in RAW and not attributes.endswith("/"):
            # The content runs to the element's own end tag, whatever it holds.
            end = re.compile(rf"</{re.escape(tag)}[^>]*+>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            if tag not in INLINE and not hidden:
                end_block()
            continue
        furniture = not hidden and (tag in FURNITURE or tag == "header" and not open_elements[-1].in_article)
        if tag in INLINE and not furniture:
            continue
        if not hidden and tag not in INLINE:
            end_block()
        if tag in VOID:
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph, a new item the one before.
            ends = {"p"} | CLOSED_BY_NEXT.get(tag, set())
            while len(open_elements) > 1 and open_elements[-1].tag in ends:
                close(len(open_elements) - 1)
        name, parent = element_name(tag, attributes), open_elements[-1]
        parent.children.append(name)
        open_elements.append(Element(tag, name, parent, tag in CONTAINERS and says_furniture(attributes)))
        elements.append(open_elements[-1])
        if furniture:
            hidden = len(open_elements) - 1
    if not hidden:
        parts.append(page[at:])
    end_block()
    return judge_blocks(elements, blocks)


def judge_blocks(elements: list[Element], blocks: list[tuple[Element, str]]) -> list[tuple[int | None, int | None, str]]:
    """Leave out labelled containers beside the main text; number the others."""
    for element, text in blocks:
        element.chars += len(text)
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_article |= element.has_article
    # Without an article, the container that holds most of the text is taken for it.
    no_article = not elements[0].has_article
    half = elements[0].chars / 2 if no_article else inf
    for element in elements[1:]:
        beside = not element.in_article and not element.has_article and element.chars < half
        element.gone = element.parent.gone or element.labelled and beside
    blocks = [(element, text) for element, text in blocks if not element.gone]
    own: dict[Element, int] = {}
    for element, text in blocks:
        own[element.container] = own.get(element.container, 0) + len(text)
    half = sum(own.values()) / 2 if no_article else inf
    return [
        (None, None, text) if element.in_article or own[element.container] >= half
        else (element.container.node, number_of(",".join(element.container.children)), text)
        for element, text in blocks
    ]


def number_of(value: str) -> int:
    return xxhash.xxh64_intdigest(value) - (1 << 63)


def page_number(blocks: list[tuple[int | None, int | None, str]]) -> int:
    """Equal for pages whose blocks are."""
    return number_of("\0".join(f"{node}/{text}" for node, _, text in blocks))


def blocks_of(page: Column) -> Column:
    """The blocks of a page and their number, see :func:`read_blocks`."""

    @F.pandas_udf(BLOCKS)
    def run(pages: pd.Series) -> pd.DataFrame:
        found = [read_blocks(page or "") for page in pages]
        return pd.DataFrame({
            "page": [page_number(blocks) for blocks in found],
            "blocks": [[dict(zip(("node", "presentation", "text"), block)) for block in blocks] for blocks in found],
        })

    return run(page)


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """Per ``host`` and ``page``, the page's ``nodes`` that are of low importance.

    ``pages`` has host and html; ``page`` is its :func:`page_number`, and pages
    without such nodes are left out. The rule is the same for sites of any size:
    a text counts as shared if any other page shows it, of this host or another.
    """
    found = pages.select("host", blocks_of(F.col("html")).alias("found"))
    judged = F.filter("found.blocks", lambda b: b["node"].isNotNull())
    numbers = F.transform(judged, lambda b: F.struct(
        b["node"].alias("node"), b["presentation"].alias("presentation"),
        F.xxhash64(b["text"]).alias("content"), F.char_length(b["text"]).alias("chars")))
    of_hosts = keep(found.select("host", "found.page", numbers.alias("blocks")).dropDuplicates(["host", "page"]), "site-pages")
    blocks = of_hosts.select("host", "page", F.inline("blocks"))

    # A text's pages: none of its entropy is information if there is only one.
    shared = blocks.groupBy("content").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    shared = shared.where("first < last").select("content", F.lit(True).alias("shared"))
    contents = blocks.join(shared, "content", "left").groupBy("host", "node").agg(
        F.coalesce(F.sum(F.when(F.col("shared").isNull(), F.col("chars"))) / F.sum("chars"), F.lit(0.0)).alias("content"))

    # From 0, always the same children, to 1, never twice the same.
    counts = blocks.groupBy("host", "node", "presentation").agg(F.count_distinct("page").alias("n"))
    total = F.sum("n")
    spread = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    presentations = counts.groupBy("host", "node").agg(F.coalesce(F.try_divide(spread, F.log(total)), F.lit(0.0)).alias("presentation"))

    low = contents.join(presentations, ["host", "node"]).where((F.col("content") + F.col("presentation")) / 2 < LEAST_IMPORTANCE / 2)
    # Each page gets its own nodes only, so a host may have any number of them.
    nodes = blocks.select("host", "page", "node").distinct().join(keep(low.select("host", "node"), "site-furniture"), ["host", "node"])
    return nodes.groupBy("host", "page").agg(F.collect_set("node").alias("nodes"))


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``: the main text of each page's ``html``.

    Blocks are joined by one space in page order, character references are
    decoded. Null and empty pages, and pages of furniture alone, give an empty
    text. Pages whose ``url`` is null or malformed are compared with all pages.
    """
    host = F.coalesce(host_and_path(F.col("url"))[0], F.lit(""))
    others = [c for c in pages.columns if c not in ("text", "site_host", "site_page", "site_blocks", "site_nodes")]
    hosted = pages.select(*others, host.alias("site_host"))
    low = keep(unimportant_nodes(hosted.select(F.col("site_host").alias("host"), "html")), "page-furniture")

    read = hosted.withColumn("site_blocks", blocks_of(F.col("html"))).withColumns(
        {"site_page": F.col("site_blocks.page"), "site_blocks": F.col("site_blocks.blocks")})
    of_page = low.select(F.col("host").alias("site_host"), F.col("page").alias("site_page"), F.col("nodes").alias("site_nodes"))
    left = F.filter("site_blocks", lambda b: ~F.coalesce(F.array_contains("site_nodes", b["node"]), F.lit(False)))
    return read.join(of_page, ["site_host", "site_page"], "left").select(
        *others, F.array_join(F.transform(left, lambda b: b["text"]), " ").alias("text"))
