"""Main text of web pages by composite text density.

For every element of the page's tree the density is its characters per tag, adjusted for
links: text outside links raises it, text inside links lowers it. The element whose
children have the largest density sum holds the article; the least density on its path to
the body is the threshold that tells other article parts from the blocks around them. An
``article`` or ``main`` element is only a hint: it shows how far the text found in it extends.
Elements that by their kind or class never hold article text are left out of the tree.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.frames import map_texts
from tillwave.sources.tables import read_table

# Elements without article text, and those among them that may stand in an article's head.
BOILERPLATE = set("nav footer aside form script style noscript template iframe svg select button "
                  "dialog menu head title textarea object canvas".split())
PAGE_HEADS = {"header"}
# Class, id and role words of menus, notices, adverts and reader comments.
BOILERPLATE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies copyright disqus footer login menu modal nav navbar "
                        "navigation newsletter notice overlay pagination popup promo promoted related "
                        "replies reply respond share sharing sidebar social sponsor sponsored subscribe "
                        "toolbar widget".split())
# Words that a name may hold beside these: where a box stands, or what kind of box it is.
BOX_WORDS = set("area article articles bar block blog body bottom box button buttons container content "
                "element entry form global group icons inner item items js left link links list main message "
                "outer page panel post posts primary right secondary section site slot stories text top "
                "unit wrap wrapper".split())
BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
             "h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr "
             "ul header".split()) | BOILERPLATE
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLES = {"article", "main"}
# What an opening tag ends implicitly: itself, within the elements listed as its limits.
_ENDS_SELF = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"},
              "option": {"select"}}

_WORD_IN_NAME = re.compile(r"[a-z]+")


def names_boilerplate(names: str) -> bool:
    """Whether one of the ``names`` in a class, id or role says the element holds no article text.

    ``site-footer`` does; ``has-sidebar``, ``ad-free`` and ``notice-period`` say something else.
    """
    for name in names.lower().split():
        words = set(_WORD_IN_NAME.findall(name))
        if words & BOILERPLATE_WORDS and words <= BOILERPLATE_WORDS | BOX_WORDS:
            return True
    return False


class Element:
    """An element with what its subtree holds: characters, tags, and both inside links."""

    __slots__ = ("tag", "parts", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "inner")

    def __init__(self, tag: str, skipped: bool):
        self.tag, self.skipped, self.parts = tag, skipped, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.inner = 0.0


class _Tree(HTMLParser):
    """Builds the element tree, closing what authors left open as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("body", False)]

    def _close(self, tag: str, limits: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close("p", BLOCKS - {"p"})
        if tag in _ENDS_SELF:
            self._close(tag, _ENDS_SELF[tag])
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        inside = any(e.tag in ARTICLES for e in self.open) if tag in PAGE_HEADS else True
        skipped = (tag in BOILERPLATE or not inside or any(k == "hidden" for k, _ in attrs)
                   or tag not in ARTICLES and names_boilerplate(named))
        element = Element(tag, skipped)
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, BLOCKS - {tag} if tag not in BLOCKS else set())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _measure(body: Element) -> list[Element]:
    """Fill in counts and densities bottom-up; returns the elements, parents first."""
    order, linked = [body], [False]
    for element, link in zip(order, linked):
        element.parts = [p for p in element.parts if isinstance(p, str) or not p.skipped]
        for part in element.parts:
            if isinstance(part, Element):
                order.append(part)
                linked.append(link or part.tag == "a")
    for element, link in zip(reversed(order), reversed(linked)):
        for part in element.parts:
            if isinstance(part, str):
                size = len(part) - part.count(" ") if part.strip() else 0
                element.chars += size
                element.link_chars += size if link else 0
            else:
                element.chars += part.chars
                element.link_chars += part.link_chars
                element.tags += part.tags + 1
                element.link_tags += part.link_tags + (part.tag == "a")
    share = body.link_chars / max(body.chars, 1)
    for element in order:
        chars, tags = element.chars, max(element.tags, 1)
        if chars:
            free = max(chars - element.link_chars, 1)
            base = math.log(chars / free * element.link_chars + share * chars + math.e)
            ratio = chars / max(element.link_chars, 1) * tags / max(element.link_tags, 1)
            element.density = chars / tags * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0) + 1.0)
    for element in order:
        element.inner = sum(p.density for p in element.parts if isinstance(p, Element))
    return order


def _runs(parts: list[Element | str]) -> Iterator[list[Element | str]]:
    """``parts`` in order: every block alone, and what stands between two blocks together."""
    run = []
    for part in parts:
        if isinstance(part, Element) and part.tag in BLOCKS:
            if run:
                yield run
            yield [part]
            run = []
        else:
            run.append(part)
    if run:
        yield run


def _extent(path: list[Element], order: list[Element]) -> Element:
    """The widest ``article`` or ``main`` on ``path`` without others beside the path, or its start."""
    marks = {}
    for element in reversed(order):
        marks[id(element)] = (element.tag in ARTICLES) + sum(
            marks[id(p)] for p in element.parts if isinstance(p, Element))
    extent, known = path[0], marks[id(path[0])]
    for element in path[1:]:
        known += element.tag in ARTICLES
        if marks[id(element)] > known:
            break
        if element.tag in ARTICLES:
            extent = element
    return extent


def _article(order: list[Element]) -> list[Element | str | None]:
    """The parts of the page that make up its article, in page order; None where others stood."""
    parents = {id(p): e for e in order for p in e.parts if isinstance(p, Element)}
    best = max(order, key=lambda e: e.inner if e.inner else e.density / 1e6)
    path = [best]
    while id(path[-1]) in parents:
        path.append(parents[id(path[-1])])
    threshold = min(e.density for e in path)
    inner = _extent(path, order)
    loose = inner.tag not in ARTICLES
    article = deque([inner])
    while id(inner) in parents:
        above, before, after = parents[id(inner)], [], []
        side = before
        for run in _runs(above.parts):
            around = any(p is inner for p in run)
            if not around and not _belongs(run, threshold, loose):
                side.append(None)
                continue
            for part in run:
                if part is inner:
                    side = after
                else:
                    side.append(part)
        article.extendleft(reversed(before))
        article.extend(after)
        inner, loose = above, False
    return list(article)


def _belongs(run: list[Element | str], threshold: float, loose: bool) -> bool:
    """Whether a block, or text between blocks, is as dense as the thinnest element around the
    article. Any ``loose`` text counts, as what stands directly beside the article's core."""
    if isinstance(run[0], Element) and run[0].tag in BLOCKS:
        return run[0].density >= threshold > 0
    linked = sum(p.link_chars for p in run if isinstance(p, Element))
    free = sum(len(p) - p.count(" ") if isinstance(p, str) and p.strip() else 0 if isinstance(p, str) else p.chars
               for p in run) - linked
    return free > linked and (loose or free >= threshold)


def _blocks(roots: list[Element | str | None]) -> list[str]:
    """Texts of all blocks below ``roots``; white space inside a block becomes one space."""
    blocks, inline = [], []

    def end_block() -> None:
        text = " ".join("".join(inline).split())
        inline.clear()
        if text:
            blocks.append(text)

    todo: list[Element | str | None] = list(reversed(roots))
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            inline.append(part)
        elif part.tag == "br":
            inline.append(" ")
        else:
            if part.tag in BLOCKS:
                end_block()
                todo.append(None)
            todo.extend(reversed(part.parts))
    end_block()
    return blocks


def main_text(html: str) -> str:
    """The article of one page, a line per block; empty if it has none."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return "\n".join(_blocks(_article(_measure(tree.open[0]))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Null and empty pages, and pages of menus only, have an empty text. Repeated pages are
    extracted once each.
    """
    rows = map_texts(pages.select("page_id", "url", "html"), "html", "text string",
                     lambda pages: {"text": [main_text(p) for p in pages]})
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
