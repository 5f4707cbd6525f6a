"""The main text of web pages, found by comparing each page with its nearest neighbour on the same host.

Pages whose URLs lie next to each other mostly come from one template. Their
lines are aligned by a longest common subsequence, and what both pages
share is the template's: menus, notices, footers. It is deleted. Markup then settles
what a comparison can't know: lines of an element that a page marks as its article
stay even if a neighbour repeats them, and lines of elements made for other
purposes go even if no neighbour has them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tables import stored

OPEN, ARTICLE, FURNITURE = 0, 1, 2
#: Elements that hold no text of the page.
SILENT = {"script", "style", "template", "noscript", "head", "title", "svg", "canvas", "iframe", "object", "select",
          "button", "textarea", "datalist"}
#: Elements that hold text for other purposes than the article.
OTHER = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Words in class names and ids that say the same.
NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
         "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
         "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog"}
#: Elements that text doesn't run through. Others, line breaks and table cells too, lie inside a line.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
          "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table",
          "tbody", "tfoot", "thead", "tr", "ul"}
#: Elements whose end matters for what their text is.
HOLDERS = SILENT | OTHER | {"article", "body", "div", "header", "html", "li", "main", "ol", "p", "section", "span", "table", "ul"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Cells of an alignment table that are kept at once, as bits.
CELLS = 1 << 27


class _Lines(HTMLParser):
    """Collects a page's lines of text and what kind of element each stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.words: list[str] = []
        self.inside: list[tuple[str, int, bool]] = []  # element, kind, silent

    def _state(self) -> tuple[int, bool]:
        return self.inside[-1][1:] if self.inside else (OPEN, False)

    def _end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append((text, self._state()[0]))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        if tag not in HOLDERS:
            return
        if tag in ("p", "li") and self.inside and self.inside[-1][0] == tag:
            self.inside.pop()  # a paragraph or item ends where the next begins
        kind, silent = self._state()
        if tag in OTHER or (tag == "header" and kind != ARTICLE) or _named(tag, attrs):
            kind = FURNITURE
        elif tag in ("article", "main") and kind != FURNITURE:
            kind = ARTICLE
        self.inside.append((tag, kind, silent or tag in SILENT))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        if tag in HOLDERS and any(t == tag for t, _, _ in self.inside):
            while self.inside.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._state()[1]:
            self.words.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def _named(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's role, class or id says that it isn't the article. Those of the whole page say nothing."""
    if tag in ("html", "body", "main"):
        return False
    for name, value in attrs:
        if name == "role" and value in ROLES:
            return True
        if name in ("class", "id") and value:
            for word in value.lower().split():
                parts = re.split("[-_]+", word)
                if parts[0] not in ("has", "no", "with") and not NAMES.isdisjoint(parts):
                    return True
    return False


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """(text, kind) of each line: character references decoded, white space single."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    return parser.lines


def _shared_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of `a` and each beginning of `b`."""
    rows = _table(a, b, keep=False)
    bits = np.frombuffer(rows[0].to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.r_[0, np.cumsum(1 - np.unpackbits(bits, bitorder="little")[:len(b)].astype(np.int64))]


def _table(a: list[int], b: list[int], keep: bool = True) -> list[int]:
    """One row of bits for each line of `a` (the last only unless `keep`): a cleared bit means that
    the common subsequence grows at that line of `b`."""
    at: dict[int, int] = {}
    for j, line in enumerate(b):
        at[line] = at.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, []
    for line in a:
        both = row & at.get(line, 0)
        row = ((row + both) | (row - both)) & full
        if keep:
            rows.append(row)
    return rows if keep else [row]


def common_lines(a: list[int], b: list[int], first: int = 0) -> list[int]:
    """Numbers of the lines of `a` in a longest common subsequence of both pages.

    Large pages are halved, so memory stays bounded whatever their length.
    """
    if not a or not b:
        return []
    if len(a) * len(b) > CELLS and len(a) > 1:
        half = len(a) // 2
        before = _shared_lengths(a[:half], b)
        after = _shared_lengths(a[half:][::-1], b[::-1])[::-1]
        cut = int((before + after).argmax())
        return common_lines(a[:half], b[:cut], first) + common_lines(a[half:], b[cut:], first + half)
    rows, found = _table(a, b), []
    i, j = len(a), len(b)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if not i or rows[i - 1] >> (j - 1) & 1:
                found.append(first + i)
                j -= 1
    return found[::-1]


def main_text(lines: list[tuple[str, int]], shared: list[int]) -> str:
    """The lines that a neighbour doesn't share, and that markup doesn't contradict."""
    marked = any(kind == ARTICLE for _, kind in lines)
    gone = set(shared)
    return "\n".join(text for i, (text, kind) in enumerate(lines)
                     if kind == ARTICLE or (kind == OPEN and not marked and i not in gone))


def _place(url: str | None) -> tuple[str | None, str]:
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or None), parts.path.rstrip("/")
    except ValueError:
        return None, ""


def _hashed(lines: list[tuple[str, int]]) -> list[int]:
    from xxhash import xxh3_64_intdigest
    return [xxh3_64_intdigest(text) - (1 << 63) for text, _ in lines]


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [_place(u) for u in batch["url"].to_pylist()]
        lines = [_hashed(page_lines(h.as_py())) if host else None for h, (host, _) in zip(batch["html"], places)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in places], pa.string()), pa.array([p for _, p in places], pa.string()),
             pa.array(lines, pa.list_(pa.int64()))], ["host", "path", "lines"])


def _nearer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the pages before and after in path order, the one with the longer common path."""
    for batch in batches:
        chosen = []
        for host, path, before, after in zip(*(batch[c] for c in ("host", "path", "before", "after"))):
            near = [(-len(commonprefix([path.as_py(), p["path"].as_py()])), i, p["lines"].as_py())
                    for i, p in enumerate((before, after)) if p.is_valid and p["host"].as_py() == host.as_py()]
            chosen.append(min(near)[2] if near else None)
        yield pa.RecordBatch.from_arrays([batch["host"], batch["path"], pa.array(chosen, pa.list_(pa.int64()))],
                                         ["host", "path", "neighbour"])


def nearest_pages(pages: DataFrame) -> DataFrame:
    """(host, path, neighbour): for each path of a host, the line hashes of the page with the nearest path."""
    outlines = pages.select("url", "html").mapInArrow(_outlines, "host string, path string, lines array<long>")
    # Pages that differ only in their query or are delivered again are one page.
    paths = outlines.filter("host is not null").groupBy("host", "path").agg(F.min("lines").alias("lines"))
    order = ["host", "path"]
    # Ranges of the sorted paths, so that a host that holds most pages is dealt over tasks.
    placed = stored(paths.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("part", F.spark_partition_id()), "paths")
    page = F.struct("host", "path", "lines")
    within, parts = Window.partitionBy("part").orderBy(*order), Window.orderBy("part")
    # The first and last page of each range meet those of the ranges beside it.
    edges = placed.groupBy("part").agg(F.min(page).alias("first"), F.max(page).alias("last")).select(
        "part", F.lag("last").over(parts).alias("earlier"), F.lead("first").over(parts).alias("later"))
    return (placed.withColumns({"before": F.lag(page).over(within), "after": F.lead(page).over(within)})
            .join(edges, "part")
            .select(*order, F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
            .mapInArrow(_nearer, "host string, path string, neighbour array<long>"))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [_place(u) for u in batch["url"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], batch["html"], pa.array([h for h, _ in places], pa.string()),
             pa.array([p for _, p in places], pa.string())], ["page_id", "url", "html", "host", "path"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for html, neighbour in zip(batch["html"], batch["neighbour"]):
            lines = page_lines(html.as_py())
            shared = common_lines(_hashed(lines), neighbour.as_py() or [])
            texts.append(main_text(lines, shared))
            counts.append(len(shared))
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64()),
             pa.array(counts, pa.int64())], ["page_id", "url", "text", "n_chars", "n_shared"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars, n_shared) of every row of `pages` (page_id, url, html).

    text joins the lines of the main text by line feeds; n_chars counts its characters and
    n_shared the lines that the nearest page of the host shares. Null and empty pages, and pages
    without main text, give an empty text. Pages without a readable URL, and the only path of a host, have no
    neighbour and are judged by markup alone. Repeated rows all stay. An empty table gives an empty one.
    """
    placed = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _keyed, "page_id long, url string, html string, host string, path string")
    return (placed.join(nearest_pages(pages), ["host", "path"], "left").select("page_id", "url", "html", "neighbour")
            .mapInArrow(_extracted, "page_id long, url string, text string, n_chars long, n_shared long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
