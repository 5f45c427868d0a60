"""Main text of web pages by comparing each page with its nearest neighbour.

1. A page is read as blocks of text without page furniture such as menus and
   footers, each with whether it lies in an article.
2. Pages of a host are sorted by URL path, and each page is compared with the one
   before and the one after it.  Only line hashes travel.
3. The lines of two pages are aligned by longest common subsequence.  A line outside
   articles that is aligned with one of the nearer page belongs to the site and is
   deleted.  In an article, where it can be a headline or a quotation, it must also
   stand in an unbroken run with such lines, and in both pages.
4. Everything else is the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legstats.llm.tables import stored

#: Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "canvas", "annotation"}
#: Elements of page furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"}
#: Words that mark furniture in a class, id or role.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion"
    " related reply replies share sharing sidebar social sponsor sponsored sponsors subscribe toolbar widget widgets".split()
)
#: Words that can stand beside them without changing that: "site-footer", "comment-list".
PLAIN_NAMES = set(
    "area articles bar block body bottom box buttons container desktop global group inner item items left links list main"
    " mobile outer page panel posts right section site sticky stories top wrap wrapper".split()
)
#: Words that only say how a page is laid out, such as "has-sidebar".
LAYOUT_NAMES = re.compile(r"(?:has|no|with|without)[_-]", re.IGNORECASE)
#: Elements that don't break a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "msub", "msup", "mtext", "q", "s", "semantics", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_MARKUP = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?", re.DOTALL)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_NAMES = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_PARTS = re.compile(r"[_-]+|(?<=[a-z])(?=[A-Z])")


class _Markup:
    """Finds comments and tags one after another, in time that grows with the page."""

    def __init__(self, page: str) -> None:
        self._page, self._tag, self._last = page, _TAG, page.rfind(">")

    def next(self, at: int) -> re.Match[str] | None:
        while start := _MARKUP.search(self._page, at):
            at = start.start()
            found = _HIDDEN.match(self._page, at) if self._page[at + 1] in "!?" else None
            if not found and at < self._last:
                found = self._tag.match(self._page, at)
                if not found and self._tag is _TAG:  # a quote is never closed, so quotes mean nothing from here on
                    self._tag = _LOOSE_TAG
                    found = self._tag.match(self._page, at)
            if found:
                return found
            at += 1
        return None


def _is_furniture(attributes: str, in_article: bool) -> bool:
    """Whether a class or role consists of words for furniture, or an id, which in an
    article can be the anchor of a chapter."""
    for kind, *values in _NAMES.findall(attributes):
        if in_article and kind.lower() == "id":
            continue
        for name in "".join(values).split():
            parts = {part.lower() for part in _PARTS.split(name) if not part.isdigit()}
            if parts & FURNITURE_NAMES and parts <= FURNITURE_NAMES | PLAIN_NAMES and not LAYOUT_NAMES.match(name):
                return True
    return False


def blocks(page: str | None) -> list[tuple[str, bool]]:
    """The page's lines of text in order, without furniture, and whether each one
    lies inside an article."""
    page = page or ""
    lines: list[tuple[list[tuple[str, int]], bool]] = []
    line: list[tuple[str, int]] = []
    #: Open elements: name, whether it is unseen, whether it is an article, the furniture around it.
    opened: list[tuple[str, bool, bool, int]] = []
    #: The page and its furniture: the furniture around each, and whether it is a frame
    #: around the page's content instead.
    parents, frame = [0], [True]
    forms = [False]  # frames of whole pages, on some sites
    hidden = articles = inside = 0
    markup = _Markup(page)

    def end_line() -> None:
        if line:
            lines.append((line.copy(), articles > 0))
            line.clear()

    at = 0
    while at < len(page):
        token = markup.next(at)
        text = page[at : token.start() if token else len(page)]
        if text and not hidden:
            line.append((text, inside))
        if not token:
            break
        at = token.end()
        if token.re is _HIDDEN:
            continue
        closing, name, attributes = token[1], token[2].lower(), token[3]
        if name not in INLINE and not hidden:
            end_line()
        elif name == "br":
            line.append((" ", inside))
        if closing:
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth][0] == name:
                    for _, unseen, article, _ in opened[depth:]:
                        hidden -= unseen
                        articles -= article
                    inside = opened[depth][3]
                    del opened[depth:]
                    break
        elif name in ("script", "style", "textarea", "title"):  # their content isn't markup
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not attributes.endswith("/"):
            named = bool(attributes) and name not in ("html", "body", "main", "article") and _is_furniture(attributes, articles > 0)
            opened.append((name, name in UNSEEN, name == "article", inside))
            hidden += name in UNSEEN
            heads_article = name == "header" and articles > 0
            articles += name == "article"
            if named or name in FURNITURE and not heads_article:
                parents.append(inside)
                frame.append(False)
                forms.append(name == "form" and not named)
                inside = len(parents) - 1
            elif name in ("main", "article", "h1") and not hidden:
                around = inside
                while around and (name == "main" or forms[around]):
                    frame[around] = True
                    around = parents[around]
    end_line()
    for at in range(1, len(parents)):
        frame[at] = frame[at] and frame[parents[at]]
    found = []
    for pieces, article in lines:
        text = " ".join(html.unescape("".join(piece for piece, place in pieces if frame[place])).split())
        if text:
            found.append((text, article))
    return found


def common_lines(own: list[int], other: list[int]) -> list[tuple[int, int]]:
    """Where a longest common subsequence has its lines in ``own`` and in ``other``.

    Row i of the usual table is one integer: bit j is clear where the longest
    subsequence of ``own[:i]`` grows with line j of ``other``.
    """
    places: dict[int, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    row = full = (1 << len(other)) - 1
    rows = [row]
    for line in own:
        match = row & places.get(line, 0)
        row = (row + match | row - match) & full
        rows.append(row)
    shared = []
    i, j = len(own), len(other)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            shared.append((i, j))
    return shared[::-1]


def _hash(line: str, article: bool) -> int:
    """A hash of the line that is odd in an article and even elsewhere."""
    value = xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) & ~1 | article
    return value - (1 << 64) if value >> 63 else value


def site_lines(own: list[int], nearest: list[int], further: list[int] | None) -> list[int]:
    """Which lines of a page belong to its site, by the pages beside it.

    If these would be most lines of the article, it is the same article and stays whole.
    """
    runs: list[list[int]] = []
    before = None
    for i, j in common_lines(own, nearest):
        if (i - 1, j - 1) != before:
            runs.append([])
        runs[-1].append(i)
        before = i, j
    found = [i for run in runs for i in run if not own[i] & 1]
    beside = [i for run in runs for i in run if own[i] & 1 and any(not own[k] & 1 for k in run)]
    if beside and further:
        both = {i for i, _ in common_lines(own, further)}.intersection(beside)
        if 2 * len(both) <= sum(line & 1 for line in own):
            found += both
    return sorted(found)


def _line_hashes(pages: DataFrame) -> DataFrame:
    """``(page_key, url, lines)``: hashes of the pages' lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [[_hash(*line) for line in blocks(page.as_py())] for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hashes, pa.list_(pa.int64()))], ["page_key", "url", "lines"]
            )

    hashed = pages.select(F.col("page").alias("page_key"), F.coalesce("url", F.lit("")).alias("url"), "html").mapInArrow(
        run, "page_key string, url string, lines array<long>"
    )
    return hashed.where(F.size("lines") > 0)


def _of_host(other: str) -> Column:
    """The neighbouring page if it is of the same host, else null."""
    return F.when(F.col(f"{other}.host") == F.col("page.host"), F.col(other))


def _steps(other: str) -> Column:
    """Number of leading path steps shared with the neighbour; -1 without one."""
    both = F.zip_with(
        F.split("page.path", "/"), F.split(f"{other}.path", "/"), lambda x, y: F.coalesce(x == y, F.lit(False))
    )
    different = F.array_position(both, False)
    return F.coalesce(F.when(different == 0, F.size(both) + 1).otherwise(different), F.lit(-1))


def template_lines(pages: DataFrame) -> DataFrame:
    """``(page, template)``: the places of those of a page's lines that belong to the
    site, by the pages of its host that are nearest by URL path.

    A neighbour with exactly the same lines is a copy and deletes nothing.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    path = F.regexp_replace("url", r"^[a-zA-Z][\w+.-]*://[^/?#]*|[?#].*$", "")
    # Stored first, since dealing rows out by ranges reads them twice.
    lines = stored(_line_hashes(pages), "line_hashes").withColumn("host", host).withColumn("path", path)
    ordered = (
        lines.select(F.struct("host", "path", "page_key", "lines").alias("page"))
        .repartitionByRange("page.host", "page.path", "page.page_key")
        .sortWithinPartitions("page.host", "page.path", "page.page_key")
        .select("page", F.spark_partition_id().alias("part"))
    )
    ordered = stored(ordered, "page_lines")
    # Neighbours within a range; those across its ends come from a table with
    # the first and last page of every range.
    order = Window.partitionBy("part").orderBy("page")
    ends = ordered.groupBy("part").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    ranges = Window.orderBy("part")
    ends = ends.select("part", F.lag("last").over(ranges).alias("before"), F.lead("first").over(ranges).alias("after"))
    near = (
        ordered.withColumn("previous", F.lag("page").over(order))
        .withColumn("next", F.lead("page").over(order))
        .join(ends, "part")
        .select("page", F.coalesce("previous", "before").alias("previous"), F.coalesce("next", "after").alias("next"))
    )
    near = near.select("page", _of_host("previous").alias("previous"), _of_host("next").alias("next"))
    follows = F.col("previous").isNull() | (_steps("next") > _steps("previous"))
    paired = near.select(
        F.col("page.page_key").alias("page"),
        "page.lines",
        F.when(follows, F.col("next.lines")).otherwise(F.col("previous.lines")).alias("nearest"),
        F.when(follows, F.col("previous.lines")).otherwise(F.col("next.lines")).alias("further"),
    ).where(F.col("nearest") != F.col("lines"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [site_lines(*lines) for lines in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared, pa.list_(pa.int32()))], ["page", "template"]
            )

    return paired.mapInArrow(run, "page string, template array<int>").where(F.size("template") > 0)


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    ``text`` has one line per block of text that is neither furniture nor the site's.
    It is empty if nothing is left or the page is null.  Repeated rows each give a row,
    different pages may share an id, and other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    pages = pages.withColumn("page", F.concat_ws(":", "page_id", F.xxhash64("url", "html")))
    templates = template_lines(pages).groupBy("page").agg(F.max("template").alias("template"))
    templates = stored(templates, "page_templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                of_site = set(template or ())
                texts.append("\n".join([text for i, (text, _) in enumerate(blocks(page.as_py())) if i not in of_site]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return (
        pages.join(templates, "page", "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")
    )
