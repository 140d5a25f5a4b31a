"""Main text of web pages, found by the consensus of each host's pages.

Pages of one host share a layout.  Every page scores its containers by the
text they hold outside links, moves out from its best one while that adds more
such text, and votes for the path: tags with their classes, digits left out.
Spark adds up the votes per host, and each page's text is then taken from the
containers on its host's winning path, moving out in the same way.  A page that
has no such container uses its own best one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import staged
from tally.sources import read_table

# Winning paths are broadcast up to this many hosts, and joined by a shuffle beyond.
BROADCAST_HOSTS = 100_000

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page's text.
UNREAD = frozenset("head script style template noscript svg math canvas iframe object button select textarea".split())
#: Elements that stand beside an article.
ASIDES = frozenset("nav header footer aside form dialog menu".split())
#: Whole class names and ids, without digits at their end, of menus, notices, adverts and sidebars.
ASIDE_NAMES = frozenset(
    """nav navbar nav-bar nav-menu nav-links navigation main-nav site-nav top-nav post-navigation menu main-menu breadcrumb breadcrumbs pagination pager
    header site-header footer site-footer page-footer sidebar side-bar left-sidebar right-sidebar aside widget widget-area
    ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot banner sponsored promo notice popup modal login
    newsletter newsletter-signup subscribe share share-buttons sharing social social-links social-share search search-box search-form
    related related-posts related-articles recommended""".split()
)
#: The same for comments and consent texts, which are often longer than the article.
LONG_NAMES = frozenset(
    """comment comments comment-list comment-form comments-area comments-section replies disqus disqus-thread
    cookie cookies cookie-banner cookie-notice cookie-consent consent""".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that are text themselves: a class or an id such as ``search`` tells what they are about.
TEXT_BLOCKS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote html body main".split())
HEADINGS = frozenset("h1 h2 h3".split())
#: Elements that can hold a page's main text, besides its body.
CONTAINERS = frozenset("article div main section td".split())
#: Start tags that end an open element whose end tag may be left out.
CLOSES = {"head": BLOCKS, "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_NAME = re.compile(r"""(?:^|\s)(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
_SPACE = re.compile(r"\s+")
_ARTICLE = re.compile(r"/(?:article|main)[^/]*$")


class Span:
    """An element's blocks: those from ``begin`` up to ``end``."""

    __slots__ = ("begin", "end", "long")

    def __init__(self, begin: int, long: bool = False):
        self.begin, self.end, self.long = begin, begin, long


def _covered(spans: Iterable[Span]) -> Iterator[int]:
    """The blocks of spans in page order, each once."""
    done = 0
    for span in spans:
        yield from range(max(span.begin, done), span.end)
        done = max(done, span.end)


class Blocks:
    """A page's blocks in page order: texts, their lengths, and their lengths outside links."""

    __slots__ = ("texts", "lengths", "free")

    def __init__(self):
        self.texts, self.lengths, self.free = [], [], []

    def hide(self, asides: list[Span]) -> None:
        """Empty the blocks of ``asides``, except of those that hold most of the page's text outside links.

        Comments and consent texts count only on a page without other text.
        When all text lies in asides, only those made of links are emptied.
        """
        free = self.free.copy()
        for i in _covered(a for a in asides if a.long):
            free[i] = 0
        before = [0, *accumulate(free)]
        total = before[-1]
        hidden = [a for a in asides if (total > 0 if a.long else 2 * (before[a.end] - before[a.begin]) <= total)]
        covered = set(_covered(hidden))
        if total and not any(n for i, n in enumerate(free) if i not in covered):
            lengths = [0, *accumulate(self.lengths)]
            hidden = [a for a in hidden if a.long or 2 * (before[a.end] - before[a.begin]) < lengths[a.end] - lengths[a.begin]]
            covered = set(_covered(hidden))
        for i in covered:
            self.texts[i], self.lengths[i], self.free[i] = "", 0, 0


class Container(Span):
    """An element that may hold the main text; ``inner`` has the total and free length of its next containers by path."""

    __slots__ = ("path", "parent", "page", "size", "titled", "length", "free", "inner")

    def __init__(self, path: str, parent: Container | None, page: Blocks):
        super().__init__(len(page.texts))
        self.path, self.parent, self.page, self.size, self.titled = path, parent, page, 0.0, False
        self.length, self.free, self.inner = 0, 0, {}

    @property
    def blocks(self) -> list[str]:
        return [text for text in self.page.texts[self.begin : self.end] if text]


def _aside(name: str, marks: dict[str, str], inside: list[str]) -> Span | None:
    """A span, still without place, if an element stands beside the article by its kind, class or id."""
    if name not in BLOCKS or name in TEXT_BLOCKS:
        return None
    names = {n.replace("_", "-").rstrip("0123456789-") for value in marks.values() for n in value.lower().split()}
    if name in ASIDES:
        names.add(name)
    if "article" in inside or "main" in inside:
        names.discard("header")  # the article's own, with its title
    long = not names.isdisjoint(LONG_NAMES)
    return Span(0, long) if long or not names.isdisjoint(ASIDE_NAMES | ASIDES) else None


def containers(page: str) -> list[Container]:
    """A page's containers in page order, each with the blocks inside it.

    The first is the body, whether or not the page has its tag, so that every
    block lies in a container.
    ``size`` is the text a container holds outside links, each block counted
    for the innermost container and half as much for every one further out.
    """
    blocks = Blocks()
    body = Container("/body", None, blocks)
    found = [body]
    asides: list[Span] = []
    owners: list[Container] = []  # the innermost container of each block
    stack: list[tuple[str, Container | None, Span | None, bool]] = []  # name, container, aside, unread
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        pieces.clear()
        if text:
            blocks.texts.append(text)
            blocks.lengths.append(len(text))
            blocks.free.append(max(len(text) - linked, 0))
            owners.append(next((entry[1] for entry in reversed(stack) if entry[1]), body))
        linked = 0

    def close(depth: int) -> None:
        for _, container, aside, _ in stack[depth:]:
            for span in (container, aside):
                if span:
                    span.end = len(blocks.texts)
        del stack[depth:]

    def text(piece: str) -> None:
        nonlocal linked
        if piece and not (stack and stack[-1][3]):
            pieces.append(piece)
            if any(entry[0] == "a" for entry in stack[-3:]):
                linked += len(piece)

    at = 0
    while token := _TOKEN.search(page, at):
        text(page[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            names = [entry[0] for entry in stack]
            if name in BLOCKS:
                end_block()
            if name in names:
                depth = len(names) - 1 - names[::-1].index(name)
                if name in BLOCKS or not any(n in BLOCKS for n in names[depth + 1 :]):
                    close(depth)
            continue
        if name == "br":
            text(" ")
        if name in BLOCKS:
            end_block()
        if name in VOID:
            continue
        for open_name, closed_by in CLOSES.items():
            if name in closed_by:
                own = [i for i, entry in enumerate(stack) if entry[0] == open_name]
                if own and not any(entry[0] in CONTAINERS or entry[0] in ("ul", "ol", "table", "dl") for entry in stack[own[-1] + 1 :]):
                    close(own[-1])
        unread = name in UNREAD or bool(stack and stack[-1][3])
        container = aside = None
        if name in BLOCKS and not unread:
            marks = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAME.finditer(token[3])}
            if aside := _aside(name, marks, [entry[0] for entry in stack]):
                aside.begin = len(blocks.texts)
                asides.append(aside)
            if name in CONTAINERS:
                above = next((entry[1] for entry in reversed(stack) if entry[1]), body)
                kind = ".".join([name, *sorted(re.sub(r"\d+", "", marks.get("class", "")).lower().split())])
                found.append(container := Container(f"{above.path}/{kind}", above, blocks))
        if name in _RAW:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        stack.append((name, container, aside, unread))
        if name in HEADINGS:
            for entry in stack:
                if entry[1]:
                    entry[1].titled = True
    text(page[at:])
    end_block()
    close(0)
    body.end = len(blocks.texts)
    if asides:
        blocks.hide(asides)
    for owner, free in zip(owners, blocks.free):
        owner.size += free
    lengths, frees = [0, *accumulate(blocks.lengths)], [0, *accumulate(blocks.free)]
    for container in reversed(found):
        container.length, container.free = lengths[container.end] - lengths[container.begin], frees[container.end] - frees[container.begin]
        if outer := container.parent:
            outer.size += container.size / 2
            length, free = outer.inner.get(container.path, (0, 0))
            outer.inner[container.path] = length + container.length, free + container.free
    return found


def widened(inner: Container) -> Container:
    """The container around ``inner`` with the title, lead and other parts of its text.

    Containers further out are taken as long as what they add is mostly text
    outside links.  An ``article`` or ``main`` with a heading is complete.
    """
    best = inner
    while (outer := inner.parent) and not (inner.titled and _ARTICLE.search(inner.path)):
        length, free = outer.inner[inner.path]
        if outer.length > length:
            if 2 * (outer.free - free) <= outer.length - length:
                break
            best = outer
        inner = outer
    return best


def best_path(found: list[Container]) -> tuple[str, float]:
    """The path of the container with most text, widened; ``article`` and ``main`` count double."""
    worth = lambda c: c.size * (2 if _ARTICLE.search(c.path) else 1)
    best = max(found, key=worth)
    return widened(best).path, float(worth(best))


def main_text(found: list[Container], path: str | None) -> str:
    """Blocks of the containers on ``path``, widened, else of those on the page's best path."""
    if not any(c.path == path and c.blocks for c in found):
        path = best_path(found)[0]
    chosen = {id(c): c for c in (widened(c) for c in found if c.path == path and c.blocks)}
    texts = found[0].page.texts
    return "\n\n".join(texts[i] for i in _covered(sorted(chosen.values(), key=lambda c: c.begin)) if texts[i])


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple, float] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            path, worth = best_path(containers(page.as_py() or ""))
            if worth > 0:
                votes[host, path] = votes.get((host, path), 0.0) + min(worth, 1000.0)
        columns = [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()), pa.array(list(votes.values()), pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "votes"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(containers(page.as_py() or ""), path) for page, path in zip(batch.column("html"), batch.column("path").to_pylist())]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])


def host_of(url: Column) -> Column:
    """The lower-case host of a URL; null when it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page -> page_id, url, text.

    ``pages`` has page_id, url and html; other columns are ignored.  Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined in page order by an empty line.  A null or empty page has
    an empty text.  Pages without a host vote together.  Paths with equally
    many votes are decided by name.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host_of(F.col("url").cast("string")).alias("host"))
    votes = rows.select("host", "html").mapInArrow(_vote, "host string, path string, votes double")
    votes = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    winners = votes.groupBy("host").agg(F.min_by("path", F.struct(-F.round("votes"), F.col("path"))).alias("path"))
    winners = staged(winners.select(F.col("host").alias("winner_host"), "path"), "host-paths")
    if winners.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    found = rows.join(winners, F.col("host").eqNullSafe(F.col("winner_host")), "left").select("page_id", "url", "html", "path")
    kind = found.schema["page_id"].dataType.simpleString()
    return found.mapInArrow(_extract, f"page_id {kind}, url string, text string")


def extract_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages of the folder ``root``, with its length in characters."""
    found = extract_text(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
