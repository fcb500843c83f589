"""Main text of web pages, without what a site repeats around its articles."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.storage import written

#: Markup in order: what is skipped with its content, comments and declarations, tags, a tag cut off by the end.
MARKUP = re.compile(
    r"<(script|style|noscript|template|svg|title|textarea|iframe)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd tr figcaption caption".split())
CONTAINERS = frozenset("address article aside body details div dl fieldset figure footer form header hr main nav ol section summary table tbody tfoot thead ul".split())
BLOCKS = TEXT_BLOCKS | CONTAINERS
#: Elements that end an open one of the same group, up to the list or table they belong to.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
LISTS = frozenset("ul ol dl table select".split())
ARTICLES = frozenset(("article", "main"))
#: Element names, and words in class, id or role, that mark what is not part of an article.
ASIDE_TAGS = frozenset("nav aside footer form button select dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "complementary contentinfo footer cookie cookies consent notice notices newsletter subscribe signup login popup modal comment comments "
    "respond replies disqus share sharing social related".split()
)
#: The same for what stands outside an article only: an article's own header holds its title.
HEADER_TAGS, HEADER_WORDS = frozenset(("header",)), frozenset("header masthead banner".split())
#: Words that may stand beside those in a name, as in site-footer or related-posts; no-sidebar and category-social mean something else.
PLACE_WORDS = frozenset(
    "site page main global top bottom left right primary secondary area bar list box container wrapper wrap section block widget "
    "inner outer link links button buttons icons form post posts entry body".split()
)
#: Elements whose names never make them asides, and names of what can be longer than the article it belongs to.
CONTENT_TAGS = frozenset("html body main article".split())
COMMENT_WORDS = frozenset("comment comments respond replies disqus".split())


@lru_cache(1 << 16)
def words_of(name: str) -> frozenset[str]:
    """The words of a class, id or role, if all of them are known; else none."""
    words = frozenset(w for w in re.split(r"[^a-z0-9]+", name) if w and not w.isdigit())
    return words if words <= ASIDE_WORDS | HEADER_WORDS | PLACE_WORDS else frozenset()


class Element:
    """An element with its texts and child elements in order."""

    __slots__ = ("tag", "parts", "aside", "holds_article", "in_article", "key", "comments", "size", "paragraphs")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parts, self.holds_article, self.key = tag, [], False, 0
        self.in_article = parent is not None and (parent.in_article or parent.tag in ARTICLES)
        self.size, self.paragraphs = 0, tag == "p"
        named = attributes and tag not in CONTENT_TAGS
        names = {w for m in NAMES.finditer(attributes) for name in m[1].strip("\"'").lower().split() for w in words_of(name)} if named else ()
        self.comments = not COMMENT_WORDS.isdisjoint(names)
        self.aside = tag in ASIDE_TAGS or not ASIDE_WORDS.isdisjoint(names)
        if not self.in_article:
            self.aside = self.aside or tag in HEADER_TAGS or not HEADER_WORDS.isdisjoint(names)

    def close(self) -> None:
        """Hash the finished subtree from its tag, texts and children's hashes; measure its text outside links."""
        for part in self.parts:
            if isinstance(part, Element):
                self.size += part.size
                self.paragraphs = self.paragraphs or part.paragraphs
            elif self.tag != "a" and not part.isspace():
                self.size += len(part)
        text = "\0".join(p if isinstance(p, str) else str(p.key) for p in self.parts)
        self.key = xxhash.xxh64_intdigest(f"{self.tag}\0{text}".encode("utf-8", "surrogatepass")) >> 1 or 1


def parse(html: str) -> Element:
    """The element tree of a page; unclosed and stray tags are accepted as browsers accept them."""
    root = Element("html", "", None)
    stack, at, wrappers = [root], 0, []
    opened = Counter()  # open elements by name, so a tag that closes none costs no search

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            opened[element.tag] -= 1
            element.close()

    for found in MARKUP.finditer(html):
        if found.start() > at:
            text = html[at : found.start()]
            stack[-1].parts.append(unescape(text) if "&" in text else text)
        at = found.end()
        if not (tag := found[3]):
            continue
        tag = tag.lower()
        if found[2]:
            if opened[tag] > 0:
                close_to(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
            continue
        if tag in VOID:
            stack[-1].parts.append("\n" if tag == "br" else " ")
            if tag != "hr":
                continue
        ends = SIBLINGS.get(tag, "p" if tag in BLOCKS else "").split()
        if any(opened[end] > 0 for end in ends):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    close_to(depth)
                    break
                if stack[depth].tag in (CONTAINERS if ends == ["p"] else LISTS):
                    break
        element = Element(tag, found[4], stack[-1])
        stack[-1].parts.append(element)
        if element.aside and not element.comments and (tag == "form" or tag not in ASIDE_TAGS | HEADER_TAGS):
            wrappers.append(element)
        if tag in ARTICLES and not any(above.comments for above in stack):
            for above in stack:
                above.holds_article = True
        if tag not in VOID:
            stack.append(element)
            opened[tag] += 1
    if at < len(html):
        stack[-1].parts.append(unescape(html[at:]))
    close_to(0)
    for element in wrappers:  # what holds most of the page's text and paragraphs is no aside
        if element.paragraphs and 2 * element.size > root.size:
            element.aside = False
    return root


def walk(start: Element, skip) -> Iterator[tuple[Element | str, bool]]:
    """(part, True) as each text or element begins and (element, False) as it ends, without skipped subtrees."""
    stack = [(start, iter(start.parts))]
    yield start, True
    while stack:
        element, parts = stack[-1]
        part = next(parts, None)
        if part is None:
            stack.pop()
            yield element, False
        elif isinstance(part, str):
            yield part, True
        elif not skip(part):
            yield part, True
            stack.append((part, iter(part.parts)))


def articles(root: Element) -> list[Element]:
    """The page's outermost articles, else its main element, else the whole page."""
    for tag in ("article", "main"):
        found = [e for e, begins in walk(root, lambda e: e.aside and not e.holds_article) if begins and isinstance(e, Element) and e.tag == tag]
        inner = {id(p) for e in found for p, begins in walk(e, lambda _: False) if begins and p is not e}
        if found := [e for e in found if id(e) not in inner]:
            return found
    return [root]


def repeatable(root: Element) -> set[int]:
    """Hashes of the subtrees that can be template parts.

    Paragraphs and other texts of an article are its own, however often a site repeats them.
    """
    content = articles(root)
    whole = {id(e) for e in content} if content != [root] else set()
    keys = set()
    for element, begins in walk(root, lambda e: e.in_article and e.tag not in CONTAINERS):
        if begins and isinstance(element, Element) and element is not root and not element.holds_article and id(element) not in whole and element.tag != "body":
            keys.add(element.key)
    return keys


def main_text(root: Element, template: set[int]) -> str:
    """Text of the page's articles, a line per block, without template subtrees and asides."""
    lines, line = [], []

    def end_line() -> None:
        if text := " ".join("".join(line).split()):
            lines.append(text)
        line.clear()

    for article in articles(root):
        for part, _ in walk(article, lambda e: (e.aside and not e.holds_article) or e.key in template):
            if isinstance(part, str):
                line.append(part)
            elif part.tag in BLOCKS:
                end_line()
            elif part.tag in ("td", "th"):
                line.append(" ")
        end_line()
    return "\n".join(lines)


def host(url: Column) -> Column:
    """Lower-case host of a URL; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))


def site_templates(pages: DataFrame, share: float, least_pages: int) -> DataFrame:
    """(host, keys): per host, the subtrees found on at least ``share`` of its pages and on ``least_pages``.

    Pages with the same article count once, so copies of a page don't turn its
    text into a template. A host keeps at most a page's subtrees divided by ``share``.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, keys, bodies = [], [], []
            for site, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                root = parse(html.as_py() or "")
                body = xxhash.xxh64_intdigest("".join(str(e.key) for e in articles(root))) >> 1
                own = [0, *repeatable(root)]  # 0 counts the page itself
                hosts += [site] * len(own)
                keys += own
                bodies += [body] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(keys, pa.int64()), pa.array(bodies, pa.int64())], names=["host", "key", "body"])

    seen = pages.select("host", "html").mapInArrow(sign, "host string, key long, body long")
    counts = written(seen.groupBy("host", "key").agg(F.count_distinct("body").alias("n")).where(F.col("n") >= least_pages), "subtree-counts")
    totals = counts.where("key = 0").select("host", F.col("n").alias("pages"))
    common = counts.where("key <> 0").join(totals, "host").where(F.col("n") >= share * F.col("pages"))
    return written(common.groupBy("host").agg(F.collect_list("key").alias("keys")), "site-templates")


def extract_text(pages: DataFrame, share: float = 0.3, least_pages: int = 5) -> DataFrame:
    """The main text of every page (page_id, url, html).

    Subtrees that recur across a site's pages are removed, as are menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and comments by
    their markup. Character references are decoded, white space within a block
    becomes one space, and blocks are joined by line ends. Null or empty pages,
    and pages without text, give an empty text; pages without a valid URL are
    counted as one site.

    Returns page_id, url, text, n_chars (code points).
    """
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), host(F.col("url")).alias("host"))
    known = site_templates(pages, share, least_pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parse(html.as_py() or ""), set(keys.as_py() or ())) for html, keys in zip(batch.column(2), batch.column(3), strict=True)]
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths], names=["page_id", "url", "text", "n_chars"])

    rows = pages.join(known, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "keys")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
