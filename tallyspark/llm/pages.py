"""Main text of web pages.

Elements such as navigation, forms and scripts are dropped by their markup. Then
the page with the nearest URL path on the same host is laid beside each page,
and the lines that both have in the same order (their longest common
subsequence) are deleted as the site's frame. An explicit article is guarded:
its lines stay, also where a neighbouring article shares them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import written
from tallyspark.operators.ordering import running_totals

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
DROPPED = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that mark what is not part of an article.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Inside an article, a class or id marks other content only as a whole: one of these words, with words for a container or a control at most.
DROPPED_IN_ARTICLE = frozenset(
    "ad ads advert advertisement breadcrumb breadcrumbs comment comments disqus nav navbar navigation newsletter replies sidebar sponsor sponsored".split()
)
CONTAINERS = frozenset("area bar block box container inner items links list section slot thread unit wrap wrapper".split())
#: Words that articles are also about; they mark other content only together with a control.
TOPICS = frozenset("consent cookie cookies promo related share sharing social subscribe".split())
CONTROLS = frozenset("articles banner bar button buttons form icons links modal notice popup posts signup stories widget".split())
#: Elements that may stand in a head; any other closes it, as its end tag is optional.
HEAD_CONTENT = frozenset("base basefont bgsound link meta noscript script style template title".split())
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split()
)
CELLS = ("table", "td", "th", "caption")
LISTS = ("ul", "ol", "menu", "dl", "article", "section", *CELLS)
#: Elements whose end tag is optional: what else their start ends, and the elements that shield those around them.
ENDED_BY_START = {
    "li": (("li",), LISTS),
    "dt": (("dt", "dd"), LISTS),
    "dd": (("dt", "dd"), LISTS),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
    "tr": (("tr", "caption"), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr", "caption"), ("table",))),
}
#: Elements that an end tag does not reach across; ``CELLS`` for all others.
END_TAG_SHIELDS = {"table": (), "li": LISTS[:3] + CELLS, **dict.fromkeys(("caption", "thead", "tbody", "tfoot", "tr", "td", "th"), ("table",))}


@dataclass
class Line:
    text: str
    in_article: bool


def marks_other_content(name: str) -> bool:
    """Whether a single class or id as a whole stands for an advert, comments, navigation or a control."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    if words & DROPPED_IN_ARTICLE:
        return words <= DROPPED_IN_ARTICLE | CONTAINERS | CONTROLS
    return bool(words & TOPICS and words & CONTROLS) and words <= TOPICS | CONTROLS


class PageLines(HTMLParser):
    """Collects one line per block element, without dropped elements.

    The places of open elements are kept by tag, so a tag costs the same
    however many elements are open.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, dropped, in article
        self._places: defaultdict[str, list[int]] = defaultdict(lambda: [0])
        self._blocks = [0]  # places of open elements that are not inline
        self._text: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(text, self._open[-1][2]))
        self._text.clear()

    def _end(self, tag: str, shield: int) -> bool:
        """End the innermost ``tag``, and all inside it, if it was opened after the place ``shield``."""
        place = self._places[tag][-1]
        if place <= shield:
            return False
        if tag not in INLINE:
            self.end_line()
        while len(self._open) > place:
            name = self._open.pop()[0]
            self._places[name].pop()
            if name not in INLINE:
                self._blocks.pop()
        return True

    def _last(self, tags: tuple[str, ...]) -> int:
        return max((self._places[tag][-1] for tag in tags), default=0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self._open[-1][0] == "head" and tag not in HEAD_CONTENT):
            self._end("head", 0)
        if tag in PARAGRAPH_ENDS:
            self._end("p", self._last(CELLS))
        if tag in ENDED_BY_START:
            ended, shields = ENDED_BY_START[tag]
            while any(self._end(name, self._last(shields)) for name in ended):
                pass
        if tag == "br":
            self._text.append(" ")
        elif tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        _, dropped, in_article = self._open[-1]
        if attrs and not dropped:
            known = dict(attrs)
            names = f"{known.get('class') or ''} {known.get('id') or ''}".lower()
            role = (known.get("role") or "").lower()
            named = any(map(marks_other_content, names.split())) if in_article else bool(DROPPED_NAMES.intersection(re.split(r"[^a-z]+", names)))
            dropped = role in DROPPED_ROLES or "hidden" in known or (named and tag not in ("html", "body", "article", "main"))
            in_article |= not dropped and (role in ("article", "main") or known.get("itemprop") == "articleBody")
        dropped |= tag in DROPPED or (tag == "header" and not in_article)
        in_article |= not dropped and tag in ("article", "main")
        self._places[tag].append(len(self._open))
        if tag not in INLINE:
            self._blocks.append(len(self._open))
        self._open.append((tag, dropped, in_article))

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, self._blocks[-1] if tag in INLINE else self._last(END_TAG_SHIELDS.get(tag, CELLS)))

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and not data.isspace():
            self._end("head", 0)
        if not self._open[-1][1]:
            self._text.append(data)


def page_lines(html: str) -> list[Line]:
    parser = PageLines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def shared_places(one: Sequence, other: Sequence) -> list[int]:
    """Places in ``one``, ascending, that belong to a longest common subsequence of both."""
    start, end = 0, 0
    least = min(len(one), len(other))
    while start < least and one[start] == other[start]:
        start += 1
    while end < least - start and one[-1 - end] == other[-1 - end]:
        end += 1
    where: dict = {}
    for place in range(start, len(other) - end):
        where.setdefault(other[place], []).insert(0, place)
    ends: list[int] = []  # least end in ``other`` of a common subsequence of each length
    chains: list[tuple[int, tuple | None]] = []
    for place in range(start, len(one) - end):
        for at in where.get(one[place], ()):
            length = bisect_left(ends, at)
            link = (place, chains[length - 1] if length else None)
            ends[length : length + 1], chains[length : length + 1] = [at], [link]
    found, link = [], chains[-1] if chains else None
    while link:
        found.append(link[0])
        link = link[1]
    return [*range(start), *reversed(found), *range(len(one) - end, len(one))]


def frame_places(lines: Sequence, path: str, neighbours: list[tuple[str, Sequence]]) -> list[int] | None:
    """Places of the site's frame in a page's ``lines``: what it shares with the nearest of ``neighbours`` (path, lines).

    Nearest is the path with the longest start in common, the first of equal
    ones. Where that page has every line, the two are copies, which say
    nothing about the frame, and the next one counts. None if none is left.
    """
    for _, other in sorted(neighbours, key=lambda known: -len(commonprefix([path, known[0]]))):
        shared = shared_places(lines, other)
        if len(shared) < len(lines):
            return shared
    return None


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Lines of every page with their hashes, and the page's host and path; ``key`` is distinct for every row."""
    url = F.coalesce(F.col("url"), F.lit(""))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_lines(html or "") for html in batch["html"]]
            yield batch.drop(columns="html").assign(
                lines=[[line.text for line in lines] for lines in found], guarded=[[line.in_article for line in lines] for lines in found]
            )

    keyed = pages.select(
        F.monotonically_increasing_id().alias("key"),
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.regexp_extract(url, r"^[A-Za-z]+://([^/?#]*)", 1).alias("host"),
        F.regexp_extract(url, r"^(?:[A-Za-z]+://[^/?#]*)?([^?#]*)", 1).alias("path"),
        "html",
    )
    return written(keyed.mapInPandas(
        parse, "key long, page_id long, url string, host string, path string, lines array<string>, guarded array<boolean>"
    ))


def page_frames(parsed: DataFrame) -> DataFrame:
    """Frame of every page that has a neighbour on its host: key and frame (places of its lines).

    All pages are numbered by host, path and id, and each is joined with the
    ones before and after it. Only hashes of lines move, a large host is
    spread over many tasks, and the result is the same for any number of them.
    """
    order = F.struct("host", "path", "page_id", F.coalesce("url", F.lit("")).alias("url"), F.xxhash64("lines").alias("content"), "key")
    hashed = parsed.select(order.alias("place"), F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"), F.lit(1).alias("one"))
    numbered = running_totals(hashed, "place", ["one"])
    beside = numbered.select(
        "place.host", "place.path", "place.key", "hashes", F.explode(F.array(*map(F.lit, (0, -1, 1)))).alias("step"), "one_before"
    ).withColumn("number", F.col("one_before") + F.col("step"))
    groups = beside.groupBy("number").agg(F.sort_array(F.collect_list(F.struct("step", "key", "host", "path", "hashes"))).alias("pages"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for pages in batch["pages"]:
                page = next((page for page in pages if page["step"] == 0), None)
                if page:
                    # A step of 1 comes from the page before this one.
                    others = [(other["path"], other["hashes"].tolist()) for other in reversed(pages) if other["step"] and other["host"] == page["host"]]
                    frame = frame_places(page["hashes"].tolist(), page["path"], others)
                    if frame is not None:
                        rows.append((page["key"], frame))
            yield pd.DataFrame(rows, columns=["key", "frame"])

    return groups.select("pages").mapInPandas(compare, "key long, frame array<int>")


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html).

    Lines that the nearest page of the host shares are deleted, unless they
    stand in an explicit article. A page without a neighbour to compare keeps
    its article, or all lines if it has none. Returns page_id, url, text (one
    line per block, empty if there is none) and n_chars. Null html is empty;
    null urls share one empty host; repeated rows each get their own text.
    """
    parsed = parsed_pages(pages)
    has_open_lines = F.exists("guarded", lambda guarded: ~guarded)
    # A page whose lines are all guarded can lose none, so only the others' texts are moved to their frames.
    guarded = parsed.where(~has_open_lines).select("page_id", "url", F.array_join("lines", "\n").alias("text"))
    own = F.when(F.exists("guarded", lambda guarded: guarded), F.filter("lines", lambda line, at: F.get("guarded", at))).otherwise(F.col("lines"))
    unshared = F.filter("lines", lambda line, at: F.get("guarded", at) | ~F.array_contains("frame", at))
    text = F.array_join(F.when(F.col("frame").isNull(), own).otherwise(unshared), "\n")
    compared = parsed.where(has_open_lines).join(page_frames(parsed), "key", "left").select("page_id", "url", text.alias("text"))
    return guarded.unionAll(compared).withColumn("n_chars", F.length("text").cast("long"))
