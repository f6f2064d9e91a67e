"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of one host share a frame: menus, headers, notices. Pages are put in the
order of their URLs, and each is paired with the page next to it on the same host
whose path is closer. Their lines are aligned by longest common subsequence, and
the lines that both have are deleted.

Markup has the last word where it says what a line is. Text inside an article is never
deleted, as two articles may well quote the same passage; what stands in elements made
for menus, forms, adverts, comments and the like is dropped even where it is unlike the
neighbour's. On all other lines the comparison decides, on pages with an article too: a
headline above the article stays, the site's name beside it goes. Elements whose end tag
is left out end where HTML ends them.

A line is one block of text: character references decoded, white space turned
into single spaces, trimmed. NULL and broken pages give what text can be read, or
an empty one. Pages without a URL, or alone on their host, are not compared; if such a
page has an article, its text is the article's.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus, stored

ARTICLE, OPEN, FRAME = "a", "o", "f"
#: Elements that hold no text to read.
HIDDEN = {"script", "style", "noscript", "template", "title", "iframe", "object", "svg", "canvas", "audio", "video"}
#: Elements around a page's text or for its use.
FRAMING = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
#: Words in a class, id or role that say the same of any element.
FRAMING_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "label", "picture", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements in whose place a line of text goes on.
FLOWING = INLINE | HIDDEN
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

CELLS, ROWS = {"td", "th"}, {"thead", "tbody", "tfoot"}
#: Elements that end an open paragraph when they start.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "dd", "dt", "main", "menu",
    "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul",
}
#: For elements that end others when they start: which, and the elements that they do not reach out of.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table"})),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(CELLS, (CELLS, {"table"})),
    "tr": (CELLS | {"tr", "caption"}, {"table"}),
    **dict.fromkeys(ROWS, (CELLS | ROWS | {"tr", "caption"}, {"table"})),
}
#: Elements that a start or end tag in them does not reach out of, unless it is one of a table's or of an article.
CLOSED = CELLS | {"caption", "button", "object", "template", "article", "main"}
REACHING = CELLS | ROWS | {"table", "tr", "caption", "article", "main"}


class _Blocks(HTMLParser):
    """Collects the blocks of a page and where each stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, str]] = []
        self.text: list[str] = []
        # The open elements and where text in them stands; nothing for hidden text.
        self.open: list[tuple[str, str]] = []
        self.count: Counter[str] = Counter()

    @property
    def place(self) -> str:
        return self.open[-1][1] if self.open else OPEN

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read on after a declaration that is none, as after a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.place:
            if tag not in FLOWING:
                self.end_block()
            if tag in ENDS_PARAGRAPH:
                self._end({"p"}, CLOSED)
            if tag in ENDS:
                self._end(*ENDS[tag])
        if tag in VOID:
            return
        place = self.place
        if place in (OPEN, ARTICLE):
            if tag in HIDDEN:
                place = ""
            elif self._frames(tag, attrs):
                place = FRAME
            elif tag in ("article", "main"):
                place = ARTICLE
        if place and place != self.place:
            self.end_block()
        self.open.append((tag, place))
        self.count[tag] += 1

    def _end(self, tags: set[str], within: set[str]) -> None:
        """End the outermost open element of ``tags`` that is not outside one of ``within``, and all in it."""
        if not any(self.count[tag] for tag in tags):
            return
        last = None
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in tags:
                last = i
            elif tag in within:
                break
        if last is not None:
            self._close(last)

    def _close(self, first: int) -> None:
        outside = self.open[first - 1][1] if first else OPEN
        if self.place and outside and self.place != outside:
            self.end_block()
        self.count.subtract(tag for tag, _ in self.open[first:])
        del self.open[first:]

    def _frames(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in FRAMING or tag == "header" and self.place != ARTICLE:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        return not FRAMING_WORDS.isdisjoint(re.split(r"[^a-z]+", named.lower()))

    def handle_endtag(self, tag: str) -> None:
        if tag not in FLOWING:
            self.end_block()
        if not self.count[tag] or tag in ("html", "body"):
            return
        for i in range(len(self.open) - 1, -1, -1):
            inner = self.open[i][0]
            if inner == tag:
                return self._close(i)
            # An end tag of a phrase does not end the blocks in it, nor does a stray one end an article.
            if tag in INLINE and inner not in INLINE or inner in CLOSED and tag not in REACHING:
                return

    def handle_data(self, data: str) -> None:
        if self.place:
            self.text.append(data)

    def end_block(self) -> None:
        # What is hidden does not end the line around it.
        if self.open and not self.place:
            return
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.found.append((line, self.place))


def page_blocks(html: str | None) -> tuple[list[str], str]:
    """The lines of a page and, one letter for each, where they stand."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return [line for line, _ in parser.found], "".join(place for _, place in parser.found)


def common_lines(ours: Sequence, theirs: Sequence) -> set[int]:
    """Places in ``ours`` of one longest common subsequence with ``theirs``.

    A whole row of the usual table is kept in the bits of one number: a bit is
    clear where one more of our lines makes the subsequence longer.
    """
    places: dict[object, int] = {}
    for i, line in enumerate(ours):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(ours)) - 1
    row, rows = every, []
    for line in theirs:
        met = row & places.get(line, 0)
        row = (row + met | row - met) & every
        rows.append(row)
    found, i, j = set(), len(ours), len(theirs)
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i -= 1
        elif j > 1 and not rows[j - 2] >> i - 1 & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def packed_page(html: str | None) -> tuple[bytes, list[int]]:
    """A page as it is stored and moved: where its lines stand and those that can be its text, compressed.

    Of the lines outside articles hashes are enough to compare them.
    """
    lines, places = page_blocks(html)
    outside = [xxhash.xxh64_intdigest(line.encode()) - 2**63 for line, place in zip(lines, places) if place != ARTICLE]
    return zlib.compress("\n".join([places, *(x for x, place in zip(lines, places) if place != FRAME)]).encode()), outside


def main_text(packed: bytes, ours: Sequence[int], theirs: Sequence[int] | None) -> str:
    """The text of a packed page without the lines outside articles, ``ours``, that it shares with ``theirs``."""
    places, *lines = zlib.decompress(packed).decode().split("\n")
    if theirs is None and ARTICLE in places:
        dropped = set(range(len(ours)))
    else:
        dropped = common_lines(ours, theirs) if theirs is not None else set()
    text, rest, outside = [], iter(lines), 0
    for place in places:
        line = next(rest) if place != FRAME else None
        if place == ARTICLE or place == OPEN and outside not in dropped:
            text.append(line)
        outside += place != ARTICLE
    return "\n".join(text)


def _neighbours(pages: DataFrame) -> DataFrame:
    """``row`` and ``theirs``, the outside lines of the nearest page on the host.

    Pages are ordered over all partitions, not host by host, so a host may have any
    number of them; the pages at the ends of partitions find theirs in a table with
    one row for each partition.
    """
    page = F.struct("host", "path", "row", "ours")
    ordered = pages.select(page.alias("page")).repartitionByRange("page.host", "page.path", "page.row")
    ordered = stored(ordered.withColumn("part", F.spark_partition_id()), "page-text")
    inside = Window.partitionBy("part").orderBy("page.host", "page.path", "page.row")
    ends = ordered.groupBy("part").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    across = Window.orderBy("part")
    ends = ends.select("part", F.lag("last").over(across).alias("earlier"), F.lead("first").over(across).alias("later"))
    both = ordered.select("part", "page", F.lag("page").over(inside).alias("before"), F.lead("page").over(inside).alias("after"))
    both = both.join(ends, "part").select(
        "page", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")
    )

    def distance(other: str) -> Column:
        same_host = F.col(f"{other}.host") == F.col("page.host")
        return F.when(same_host, F.levenshtein(F.col("page.path"), F.col(f"{other}.path")))

    far = F.lit(2**31 - 1)
    nearer = F.when(F.coalesce(distance("before"), far) <= F.coalesce(distance("after"), far), F.col("before.ours"))
    theirs = F.when(F.coalesce(distance("before"), distance("after")).isNotNull(), nearer.otherwise(F.col("after.ours")))
    return both.select("page.row", theirs.alias("theirs"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page."""

    @F.pandas_udf("packed binary, ours array<long>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([packed_page(html) for html in batch], columns=["packed", "ours"])

    @F.pandas_udf("string")
    def text(packed: pd.Series, ours: pd.Series, theirs: pd.Series) -> pd.Series:
        return pd.Series([main_text(*page) for page in zip(packed, ours, theirs)], dtype=object)

    found = pages.select("page_id", "url", read(F.col("html")).alias("page")).select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        "url",
        "page.packed",
        "page.ours",
        F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract("url", r"^\w+://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    found = stored(found, "page-text")
    near = _neighbours(found.where("host != ''").select("host", "path", "row", "ours"))
    paired = found.select("row", "page_id", "url", "packed", "ours").join(near, "row", "left")
    return paired.select("page_id", "url", text("packed", "ours", "theirs").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(read_corpus(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
