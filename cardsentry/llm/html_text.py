"""Main text of web pages, by wrappers inferred from pages of the same host.

Pages of one host share templates.  The wrapper of a template is a union-free regular
expression over html tokens: tags, text slots, optional and repeated groups.  It starts as
one page and is aligned with further ones; pages too unlike it start another wrapper.

A page is matched against the wrappers of its host, which gives each of its texts a slot.
A wrapper knows of each slot which elements surround it and which texts the template
repeats there; that decides which slots hold the article.  Wrappers come from a
bounded number of pages per host, then again from the pages that fit none; all are read.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.patterns import Matcher, Pattern, aligned, alike, folded
from cardsentry.llm.tables import landed
from cardsentry.llm.url_filter import host_of

SAMPLE_PAGES = 12
TEXT = "#text"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[/!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# A new one of these ends an open one.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
ASIDE_TAGS = frozenset("nav header footer aside form button select menu dialog head title".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer menu nav navbar navigation"
    " newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Beside these, a word only says how the element is set up: has-sidebar, no-comments, share-enabled.
SETTING_WORDS = frozenset("has no not with without is show hide enabled disabled on off open closed".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Piece(NamedTuple):
    """A tag, or a text with the path of block elements around it."""

    kind: str
    path: str = ""
    text: str = ""
    block: int = 0


def tokens(page: str) -> Iterator[Piece]:
    """Tags and texts of a page; comments, scripts and styles are left out."""
    open_: list[str] = []
    at, block = 0, 0

    def words(to: int) -> Iterator[Piece]:
        if page[at:to].strip():
            yield Piece(TEXT, "/".join(open_), page[at:to], block)
        elif to > at:
            yield Piece("", "", " ", block)

    for found in _TOKEN.finditer(page):
        yield from words(found.start())
        at = found.end()
        name = (found[3] or "").lower()
        if not name or name in INLINE:
            if name == "br":
                yield Piece("", "", " ", block)
            continue
        block += 1
        if found[2]:
            same = [i for i, x in enumerate(open_) if x.split(".")[0] == name]
            if same:
                del open_[same[-1] :]
            yield Piece(f"/{name}")
            continue
        if name in CLOSES_ITSELF and open_ and open_[-1].split(".")[0] == name:
            open_.pop()
        names = (w for _, value in _NAMED.findall(found[4]) for w in value.lower().split())
        marks = sorted({re.sub(r"[^a-z]+", "-", w).strip("-") for w in names} - {""})
        label = ".".join([name, *marks])
        if name not in VOID and not found[4].endswith("/"):
            open_.append(label)
        yield Piece(label)
    yield from words(len(page))


def names_aside(mark: str) -> bool:
    """Whether a class name such as ``comment-list`` or ``site-footer`` stands for something beside the text."""
    words = mark.split("-")
    return not ASIDE_WORDS.isdisjoint(words) and SETTING_WORDS.isdisjoint(words)


def is_aside(path: str, named: bool = True) -> bool:
    """Whether a text stands in a menu, header, footer, form or the like, or with ``named`` in an element with such a class.

    A class of the whole page says nothing about its parts.
    """
    for label in path.split("/"):
        name, *marks = label.split(".")
        if name in ASIDE_TAGS or named and name not in ("html", "body") and any(map(names_aside, marks)):
            return True
    return False


def in_article(path: str) -> bool:
    return any(label.split(".")[0] in ("article", "main") or "article" in re.split("[.-]", label)[1:] for label in path.split("/"))


def article_part(path: str) -> str:
    """The path from its outermost article on."""
    labels = path.split("/")
    return "/".join(labels[next((i for i, label in enumerate(labels) if in_article(label)), 0) :])


class Slot(NamedTuple):
    """A place for text in a wrapper."""

    path: str  # the block elements around it
    fixed: frozenset[str]  # texts that most pages repeat here

    @property
    def plain(self) -> bool:
        return not is_aside(self.path)

    @property
    def unnamed(self) -> bool:
        return not is_aside(self.path, named=False)

    @property
    def article(self) -> bool:
        return in_article(self.path) and (self.plain or self.unnamed and not is_aside(article_part(self.path)))

    @property
    def heading(self) -> bool:
        return self.path.rsplit("/", 1)[-1].split(".")[0] in HEADINGS


def outline(found: list[Piece]) -> tuple[list[str], list[int]]:
    """The token stream of a page for its wrapper, and the place in it of every piece.

    Text of one block is one token.  Ends that html lets a page leave out count only
    between two texts, and paragraphs without text not at all.
    """
    stream: list[str] = []
    places: list[int] = []
    ended = ""
    for piece in found:
        if piece.kind[1:] in CLOSES_ITSELF:
            ended = piece.kind
        elif piece.kind == TEXT:
            if stream and stream[-1] == TEXT and ended:
                stream.append(ended)
            if not stream or stream[-1] != TEXT:
                stream.append(TEXT)
            ended = ""
        elif piece.kind:
            if stream and stream[-1].split(".")[0] == "p":
                stream.pop()
            stream.append(piece.kind)
            ended = ""
        places.append(len(stream) - 1)
    return stream, places


def page_pattern(stream: list[str]) -> Pattern:
    """The pattern of one page.  Paragraphs, list items and the like may always repeat."""
    items: list = []
    for token in stream:
        if token == TEXT and items and isinstance(items[-1], str) and items[-1].split(".")[0] in CLOSES_ITSELF:
            items.append(("+", (items.pop(), TEXT)))
        else:
            items.append(token)
    return folded(tuple(items), TEXT)


class Wrapper:
    """The pattern of a template, and its text slots by their position in the pattern."""

    def __init__(self, pattern: Pattern, slots: dict[int, Slot]) -> None:
        self.pattern = pattern
        self.matcher = Matcher(pattern)
        self.slots = slots
        self.plain = {at for at, slot in slots.items() if slot.plain}
        self.unnamed = {at for at, slot in slots.items() if slot.unnamed}
        self.article = {at for at, slot in slots.items() if slot.article}
        self.heading = {at for at, slot in slots.items() if slot.heading}

    def read(self, found: list[Piece]) -> str | None:
        """Blocks of main text of a page, one per line; None if the page has another template.

        That is the text in slots of an article if the page fills any, else in all slots
        outside menus, adverts and the like, without what the template repeats there.
        Articles that hold less than half of that text, headings aside, only point to other
        pages.  A slot in an element whose class names an aside still counts if nothing
        else holds the article or any text.
        """
        stream, places = outline(found)
        positions = self.matcher.positions(stream)
        if positions is None or any(token == TEXT and at not in self.slots for token, at in zip(stream, positions)):
            return None
        size: Counter[int] = Counter()
        for piece, place in zip(found, places):
            if piece.kind == TEXT:
                size[positions[place]] += 0 if positions[place] in self.heading else len(piece.text.strip())
        plain, article = self.plain & size.keys(), self.article & size.keys()
        if 2 * sum(size[at] for at in article) < sum(size[at] for at in plain | article):
            plain, article = plain - article, set()
        keep = article or plain or self.unnamed & size.keys()
        blocks: dict[int, list[str]] = defaultdict(list)
        for piece, place in zip(found, places):
            if piece.kind == TEXT:
                at = positions[place]
                if at in keep and (article or piece.text.strip() not in self.slots[at].fixed):
                    blocks[piece.block].append(piece.text)
            elif not piece.kind and piece.block in blocks:
                blocks[piece.block].append(piece.text)
        lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def infer_wrappers(pages: list[str]) -> list[Wrapper]:
    """The templates of some pages of one host.

    Each page is aligned with the pattern most like it, or starts a new one if none
    has half of its tokens in common.
    """
    streams = [list(tokens(page)) for page in pages]
    patterns: list[Pattern] = []
    for found in streams:
        own = page_pattern(outline(found)[0])
        share, best = max(((alike(pattern, own), -at) for at, pattern in enumerate(patterns)), default=(0.0, 0))
        if share >= 0.5:
            patterns[-best] = aligned(patterns[-best], own)
        else:
            patterns.append(own)
    return [Wrapper(pattern, text_slots(Matcher(pattern), streams)) for pattern in patterns]


def text_slots(matcher: Matcher, streams: list[list[Piece]]) -> dict[int, Slot]:
    """The text slots that the pages which fit a pattern fill."""
    paths: dict[int, str] = {}
    texts: dict[int, Counter[str]] = defaultdict(Counter)
    filled: Counter[int] = Counter()
    for found in streams:
        stream, places = outline(found)
        positions = matcher.positions(stream)
        if positions is None:
            continue
        here: dict[int, set[str]] = defaultdict(set)
        for piece, place in zip(found, places):
            if piece.kind == TEXT:
                paths.setdefault(positions[place], piece.path)
                here[positions[place]].add(piece.text.strip())
        for at, own in here.items():
            texts[at].update(own)
            filled[at] += 1
    return {at: Slot(path, frozenset(text for text, n in texts[at].items() if n > 2 and 2 * n > filled[at])) for at, path in paths.items()}


def own_wrapper(found: list[Piece]) -> Wrapper:
    """The pattern of a single page."""
    pattern = page_pattern(outline(found)[0])
    return Wrapper(pattern, text_slots(Matcher(pattern), [found]))


def wrapped_text(found: list[Piece], wrappers: Iterable[Wrapper]) -> str | None:
    """The main text of a page by the first wrapper that fits it."""
    return next((text for wrapper in wrappers if (text := wrapper.read(found)) is not None), None)


def main_text(page: str, wrappers: Iterable[Wrapper] = ()) -> str:
    """The main text of a page by the first wrapper that fits it, else by the page's own pattern."""
    found = list(tokens(page))
    text = wrapped_text(found, wrappers)
    return own_wrapper(found).read(found) or "" if text is None else text


def dumped(wrappers: list[Wrapper]) -> str:
    return json.dumps([[w.pattern, [[at, slot.path, sorted(slot.fixed)] for at, slot in w.slots.items()]] for w in wrappers])


@lru_cache(64)
def loaded(wrappers: str) -> list[Wrapper]:
    return [Wrapper(pattern, {at: Slot(path, frozenset(fixed)) for at, path, fixed in slots}) for pattern, slots in json.loads(wrappers)]


def host_wrappers(pages: DataFrame, sample: int = SAMPLE_PAGES) -> DataFrame:
    """(host, wrappers) from at most ``sample`` pages of each host, chosen by a hash.  Takes page_id, url, host and html."""
    chosen = pages.where("html is not null").select("host", "html", F.xxhash64("page_id", "url").alias("draw"))
    chosen = chosen.withColumn("nth", F.row_number().over(Window.partitionBy("host").orderBy("draw", F.xxhash64("html")))).where(F.col("nth") <= sample)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "wrappers": [dumped(infer_wrappers(rows.sort_values("nth")["html"].tolist()))]})

    return chosen.select("host", "html", "nth").groupBy("host").applyInPandas(run, "host string, wrappers string")


def read_pages(pages: DataFrame, own: bool) -> DataFrame:
    """page_id, url, host, text and html: the text by the wrappers of the page's host.

    Pages that no wrapper fits are read by their own pattern if ``own``; else they have
    no text yet and keep their html.
    """
    # Written first, so that the join knows the size of the wrappers: it sends small ones to all tasks.
    wrapped = pages.join(landed(host_wrappers(pages), "page-wrappers"), "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, left = [], []
            for page, wrappers in zip(batch.column("html").to_pylist(), batch.column("wrappers").to_pylist()):
                found = list(tokens(page or ""))
                text = wrapped_text(found, loaded(wrappers or "[]")) if found else ""
                if text is None and own:
                    text = own_wrapper(found).read(found)
                texts.append(text)
                left.append(page if text is None else None)
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("page_id", "url", "host")), pa.array(texts, pa.string()), pa.array(left, pa.string())], names=["page_id", "url", "host", "text", "html"])

    return wrapped.select("page_id", "url", "host", "html", "wrappers").mapInArrow(run, "page_id bigint, url string, host string, text string, html string")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page, from its whole html.

    Pages that don't fit the first wrappers of their host are used to learn further ones; a
    page that fits none of those either is read by its own pattern.  Null and empty
    html give an empty text.  Pages without a host share their wrappers.
    Character references are decoded and white space in a block becomes one space.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host_of(F.col("url")).alias("host"), F.col("html").cast("string"))
    first = landed(read_pages(rows, own=False), "page-texts")
    rest = first.where("text is null")
    texts = first.where("text is not null").select("page_id", "url", "text")
    return texts if rest.isEmpty() else texts.unionByName(read_pages(rest.drop("text"), own=True).select("page_id", "url", "text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
