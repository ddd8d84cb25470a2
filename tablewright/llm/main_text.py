"""Main text of web pages by site style trees.

Pages of one host are laid out alike.  Merging their element trees shows, for
each element, in how many ways pages fill it.  Two entropies measure that:
*presentation*, over the sequences of child elements, and *content*, over the
texts below the element.  An element that looks and reads the same on every
page carries nothing of the page itself: it is template, and its branch is
removed from each page, except between the other text of a marked article,
where it is a usual subheading or the like.  Pages that are mostly copies of one another also
repeat their articles, so a branch counts as template only where the page
around it does vary.

Much template text differs from page to page, such as menus with changing
links and adverts.  Elements that state such a purpose by their tag, role or
class therefore have no importance from the start, and where a page marks its
article, only that is its text.  A stated purpose does not count where the
element turns out to be a wrapper of the page's own text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import whole_columns
from ..session import run_folder
from ..sources.tables import table
from .words import row_slices

#: An element below this importance is template, if met on ``LEAST_PAGES``.
TEMPLATE, LEAST_PAGES = 0.2, 5
#: Counts that a task holds before it sends them.
HELD = 200_000

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that are never the article's text.
NO_TEXT = {
    "aside", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
    "option", "script", "select", "style", "svg", "template", "textarea", "title",
}
NO_TEXT_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search", "toolbar"}
#: Words in class names and ids that state a purpose other than the article.
NO_TEXT_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "aside", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notification", "pager", "pagination", "popup", "promo", "related", "replies", "reply", "respond", "share", "sharing",
    "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those that an article's own sections have in longer names too, such as
#: related-work and notice-period, unless they name what pages list.
SUBJECT_NAMES = {"notice", "related"}
LISTED_NAMES = {"articles", "content", "links", "news", "pages", "posts", "stories", "topics"}
ARTICLE_TAGS = {"article", "main"}
#: What an element's tag, role or names state: nothing; a purpose that the
#: names of layout boxes may state by accident; a purpose; text never shown.
NOTHING, LAYOUT, PURPOSE, NEVER = range(4)
#: Elements that state a purpose by their tag, yet may stand around an article.
PURPOSE_TAGS = {"aside", "footer", "menu", "nav"}
#: An opening tag of the key ends open elements of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "html", "main"}


#: Elements open at once, the limit that browsers keep too.
DEEPEST = 512


class Element:
    """An open element: a number for its path from the root, and what it is
    for."""

    __slots__ = ("tag", "path", "above", "states", "no_text", "article", "children")

    def __init__(self, tag: str, path: int, above: Element | None, states: int):
        self.tag, self.path, self.above, self.states, self.children = tag, path, above, states, []
        self.no_text = states > NOTHING or above is not None and above.no_text
        # The innermost marked article around the element's text.
        self.article = self if tag in ARTICLE_TAGS else above and above.article

    def around(self) -> list[Element]:
        """The element and all around it, outermost first."""
        out, e = [], self
        while e:
            out.append(e)
            e = e.above
        return out[::-1]


class PageReader(HTMLParser):
    """Collects the text blocks of a page, each with its chain of elements,
    and the child sequences of all elements.  Copes with missing end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, None, NOTHING)]
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[list[Element], str]] = []
        self.elements: list[Element] = []
        self.all: list[Element] = []
        self.text: list[str] = []

    def _end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append(([e for e in self.open if e.tag not in INLINE], text))
            self.text = []

    def _states(self, tag: str, attrs: dict[str, str | None]) -> int:
        if tag in ("html", "body") or tag in ARTICLE_TAGS and not attrs:
            return NOTHING
        if "hidden" in attrs or tag in NO_TEXT and tag not in PURPOSE_TAGS and tag != "form":
            return NEVER
        if tag in PURPOSE_TAGS or tag == "header" and not self.open[-1].article or (attrs.get("role") or "").lower() in NO_TEXT_ROLES - {"form"}:
            return PURPOSE
        given = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()
        names = re.split(r"[^a-z0-9]+", given)
        if not NO_TEXT_NAMES.isdisjoint(names) and not {"has", "with", "no"} & set(names):
            if NO_TEXT_NAMES.isdisjoint(given.split()):
                subject = NO_TEXT_NAMES & set(names) <= SUBJECT_NAMES and LISTED_NAMES.isdisjoint(names)
                return NOTHING if subject and self.open[-1].article else LAYOUT
            return PURPOSE
        return LAYOUT if tag == "form" or (attrs.get("role") or "").lower() == "form" else NOTHING

    def _clear(self, wrappers: list[Element]) -> None:
        for e in wrappers:
            e.states = NOTHING
        for e in self.all:
            e.no_text = e.states > NOTHING or e.above.no_text

    def find_wrappers(self) -> None:
        """Clears the purpose of elements that hold the page's own text: first,
        from the outside, of layout boxes with most of all text, then of what
        is around the largest marked article.  Ends once a marked article has
        text, so that comments and teasers beside it stay out."""
        if not any(chain[-1].no_text for chain, _ in self.blocks):
            return
        inside, total = Counter(), 0
        for chain, text in self.blocks:
            around = chain[-1].around()
            if not any(e.states == NEVER for e in around):
                total += len(text)
                inside.update({e: len(text) for e in around if e.states == LAYOUT})
        for e in [e for e in self.all if 2 * inside[e] > total]:
            if self._has_article():
                return
            self._clear([e])
        if self._has_article():
            return
        articles, shown = Counter(), 0
        for chain, text in self.blocks:
            last = chain[-1]
            shown += 0 if last.no_text else len(text)
            if last.article and not any(e.states for e in last.around()[len(last.article.around()) - 1 :]):
                if not any(e.states == NEVER for e in last.article.around()):
                    articles[last.article] += len(text)
        if articles:
            (article, size), = articles.most_common(1)
            if size > shown:
                self._clear(article.around())

    def _has_article(self) -> bool:
        return any(chain[-1].article and not chain[-1].no_text for chain, _ in self.blocks)

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        if tag not in INLINE:
            self._end_block()
            self._close_implied(tag)
            self.open[-1].children.append(tag)
        attrs = dict(attrs)
        # As browsers do: what is nested deeper stands beside its parent.
        if len(self.open) > DEEPEST:
            self.open.pop()
        above = self.open[-1]
        name = f"{tag}.{attrs.get('class') or attrs.get('id') or ''}" if tag not in INLINE else tag
        path = above.path
        if tag not in INLINE:
            path = self.paths.get((above.path, name)) or self.paths.setdefault((above.path, name), _number(f"{above.path}/{name}"))
        self.open.append(Element(tag, path, above, self._states(tag, attrs)))
        self.all.append(self.open[-1])
        if tag not in INLINE:
            self.elements.append(self.open[-1])

    def _close_implied(self, tag: str) -> None:
        ends = ENDS.get(tag)
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == "p" or ends and self.open[k].tag in ends:
                del self.open[k:]
                if not ends:
                    return
            elif k < len(self.open) and self.open[k].tag in SCOPES:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if tag in INLINE and self.open[k].tag not in INLINE:
                return

    def parse_marked_section(self, i, report=1):
        """Marked sections such as ``<![endif]>`` mean nothing in HTML; they end
        like a comment at the next ``>``."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data):
        self.text.append(data)


def read_page(html: str | None) -> PageReader:
    page = PageReader()
    page.feed(html or "")
    page.close()
    page._end_block()
    page.find_wrappers()
    return page


def _number(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def page_features(html: str | None) -> set[tuple[int, bool, int]]:
    """What a page adds to its host's style tree: for every element, its
    child sequences (True) and the texts below it (False), as numbers."""
    page, number = read_page(html), {}

    def of(value: str) -> int:
        return number.get(value) or number.setdefault(value, _number(value))

    out = {(e.path, True, of(" ".join(dict.fromkeys(e.children)))) for e in page.elements if not e.no_text}
    for chain, text in page.blocks:
        if not chain[-1].no_text:
            t = _number(text)
            out.update((e.path, False, t) for e in chain[1:])
    return out


def template_elements(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, its elements without importance, from rows
    of ``host`` and ``html``.  Averages run over different texts, so copies of
    a page weigh no more than the page."""

    def run(batches):
        seen: Counter = Counter()
        for b in row_slices(batches, 200):
            for host, html in zip(b["host"].to_pylist(), b["html"].to_pylist(), strict=True):
                seen.update((host, *f) for f in page_features(html))
            if len(seen) > HELD:
                yield counts(seen)
                seen.clear()
        yield counts(seen)

    def counts(seen):
        columns = list(zip(*seen, strict=True)) or [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.bool_(), pa.int64())
        return pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), pa.array(list(seen.values()), pa.int64())], names)

    names = ["host", "element", "is_style", "value", "n"]
    values = (
        pages.filter("host IS NOT NULL")
        .mapInArrow(run, "host string, element bigint, is_style boolean, value bigint, n bigint")
        .groupBy(*names[:4])
        .agg(F.sum("n").alias("n"))
    )
    # Every page with an element has one style of it, so styles add up to its pages.
    tree = values.groupBy("host", "element").agg(
        F.sum(F.when(F.col("is_style"), F.col("n"))).alias("pages"),
        F.sum(F.when(F.col("is_style"), F.col("n") * F.log("n"))).alias("styles"),
        F.avg(F.when(~F.col("is_style"), F.log("n"))).alias("texts"),
    )
    size = F.log("pages")
    presentation = (size - F.col("styles") / F.col("pages")) / size
    content = 1 - F.coalesce("texts", F.lit(0.0)) / size
    low = tree.filter(F.col("pages") >= LEAST_PAGES).filter(F.greatest(presentation, content) < TEMPLATE)
    return low.groupBy("host").agg(F.collect_set("element").alias("template"))


def main_text(html: str | None, template: set[int]) -> str:
    """The text of a page without its template: blocks joined by line breaks,
    white space within each reduced to single spaces."""
    page = read_page(html)
    blocks = [(chain, text) for chain, text in page.blocks if not chain[-1].no_text]
    if any(chain[-1].article for chain, _ in blocks):
        blocks = [(chain, text) for chain, text in blocks if chain[-1].article]
    if template:
        own = [not any(e.path in template for e in c[1:]) for c, _ in blocks]
        # What many pages repeat amid the text of a marked article is part of it, such as usual subheadings.
        spans = {}
        for k, (chain, _) in enumerate(blocks):
            if own[k] and (article := chain[-1].article):
                spans[article] = (spans.get(article, (k,))[0], k)
        kept = []
        for k, (chain, text) in enumerate(blocks):
            first, last = spans.get(chain[-1].article, (k, k))
            if own[k] or first < k < last:
                kept.append((chain, text))
        # On a page of a site that repeats whole articles, everything looks like template.
        blocks = kept or blocks
    return "\n".join(text for _, text in blocks)


def extract_main_text(pages: DataFrame, carry: list[str], *, url: str = "url", html: str = "html") -> DataFrame:
    """One row for each page: ``page``, a struct of its ``carry`` columns, and
    its main ``text``.

    A NULL or empty html gives an empty text, and so does a page without an
    article.  Pages without a URL belong to no site, so only stated purposes
    count for them.  Repeated pages give repeated rows.
    """
    host = F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.struct(*whole_columns(carry)).alias("page"), host.alias("host"), F.col(html).alias("html"))
    # Read back from files, the templates have a known size: Spark broadcasts
    # them below its threshold, and the pages need not be shuffled.
    folder = run_folder(pages.sparkSession, "site-templates")
    template_elements(rows.select("host", "html")).write.parquet(folder)
    templates = pages.sparkSession.read.parquet(folder)
    joined = rows.join(templates, "host", "left").select("page", "html", "template")

    def run(batches):
        for b in row_slices(batches, 200):
            texts = [main_text(h, set(t or ())) for h, t in zip(b["html"].to_pylist(), b["template"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([b["page"], pa.array(texts, pa.string())], ["page", "text"])

    return joined.mapInArrow(run, rows.select("page", F.lit("").alias("text")).schema)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(table(spark, tables_dir, "pages"), ["page_id", "url"])
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
