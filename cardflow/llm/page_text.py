"""Main text of web pages by differencing against the nearest page of the host.

Elements that never hold main text (menus, forms, adverts, comments and the
like) are left out. Where a page marks its article, the lines inside are its
main text. All other pages are ordered by host and URL path, their lines are
aligned with those of the nearest different page by a longest common
subsequence, and the shared lines, the site's template, are deleted.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.tables import saved

#: Pages that share this much of their text are copies of each other.
COPY_SHARE = 0.8

#: Elements whose text ends at the closing tag whatever stands between.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
#: Elements that never hold main text.
APART = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "svg", "dialog", "object", "canvas", "audio", "video", "head"}
ARTICLE = {"article", "main"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_APART_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|nav|navigation|navbar|menu"
    r"|breadcrumbs?|sidebar|side|footer|header|masthead|comments?|replies|disqus|share|sharing|social|related|recommended|complementary|contentinfo|search|login)(?:$|[\s_-])",
    re.I,
)


def page_lines(html: str | None) -> tuple[list[str], list[bool]]:
    """Text lines (one per block) outside elements that never hold main text,
    and whether each lies in a marked article. Null and empty pages have none."""
    html, lines, marked = html or "", [], []
    text: list[str] = []
    apart, depth, article, at = "", 0, 0, 0

    def end_line() -> None:
        if line := " ".join(unescape("".join(text)).split()):
            lines.append(line)
            marked.append(article > 0)
        text.clear()

    while tag := _TAG.search(html, at):
        if not apart:
            text.append(html[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        opens = not tag[1]
        if opens and name in RAW:
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if apart:
            if name == apart:
                depth += 1 if opens else -1
            if depth == 0 or opens and name in ARTICLE and not article:  # the element was never closed
                apart = ""
            if name not in ARTICLE or apart:
                continue
        if name not in INLINE:
            end_line()
        if opens and name not in VOID and (name in APART or any(_APART_NAME.search(n.strip("\"'")) for n in _NAMES.findall(tag[3] or ""))):
            if name not in ("html", "body"):
                end_line() if name in INLINE else None
                apart, depth = name, 1
                continue
        if name in ARTICLE:
            article = max(0, article + (1 if opens else -1))
    if not apart:
        text.append(html[at:])
    end_line()
    return lines, marked


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``. The
    n-th copy of a line is aligned with the n-th copy on the other side."""

    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    where = {line: k for k, line in enumerate(numbered(other))}
    tops: list[int] = []
    last: list[int] = []
    before: dict[int, int] = {}
    for k, line in enumerate(numbered(own)):
        if (to := where.get(line)) is not None:
            rank = bisect_left(tops, to)
            before[k] = last[rank - 1] if rank else -1
            tops[rank : rank + 1], last[rank : rank + 1] = [to], [k]
    chain, k = set(), last[-1] if last else -1
    while k >= 0:
        chain.add(k)
        k = before[k]
    return chain


def main_text(lines: list[str], marked: list[bool], neighbour: list[str] | None) -> str:
    """The page's text after differencing, its lines joined by spaces."""
    loose = [k for k, own in enumerate(marked) if not own]
    gone = {loose[k] for k in shared_lines([lines[k] for k in loose], neighbour or [])}
    return " ".join(line for k, line in enumerate(lines) if (marked[k] if any(marked) else k not in gone))


def copies(one: list[str], other: list[str]) -> bool:
    """Whether at least ``COPY_SHARE`` of the longer text lies in lines that both share."""
    shared = sum(len(one[k]) for k in shared_lines(one, other))
    return one == other or shared >= COPY_SHARE * max(sum(map(len, one)), sum(map(len, other)))


@dataclass
class Run:
    """Pages that follow each other on a host, each a copy of the one before.
    A page with a marked article is a run of its own: outside the article it
    has the template only, so any page can be compared with it."""

    host: str
    marked: bool
    first: list[str]
    last: list[str]

    def goes_on(self, host: str, marked: bool, lines: list[str]) -> bool:
        return host == self.host and not marked and not self.marked and copies(self.last, lines)


def border_neighbours(runs: list[tuple[int, int, Run]]) -> dict[tuple[int, int], list[str] | None]:
    """Lines to compare the pages of each run with, by partition and number.

    ``runs`` are the outer runs of all partitions in order. A run that goes on
    in the next partition is one run. Its pages meet the last page before it on
    the host, or the first one behind it where none comes before."""
    joined: list[tuple[Run, list[tuple[int, int]]]] = []
    for part, number, run in runs:
        if joined and joined[-1][1][-1][0] != part and joined[-1][0].goes_on(run.host, run.marked, run.first):
            before, places = joined.pop()
            joined.append((Run(run.host, run.marked, before.first, run.last), [*places, (part, number)]))
        else:
            joined.append((run, [(part, number)]))
    found: dict[tuple[int, int], list[str] | None] = {}
    for k, (run, places) in enumerate(joined):
        before = joined[k - 1][0] if k else None
        behind = joined[k + 1][0] if k + 1 < len(joined) else None
        lines = before.last if before and before.host == run.host else behind.first if behind and behind.host == run.host else None
        found.update(dict.fromkeys(places, lines))
    return found


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the text, where the page alone decides it, and the lines outside articles."""
    for batch in batches:
        rows = []
        for html in batch.pop("html"):
            lines, marked = page_lines(html)
            text = main_text(lines, marked, None) if any(marked) or not lines else None
            rows.append((text, "\n".join(line for line, own in zip(lines, marked) if not own)))
        yield batch.assign(text=[text for text, _ in rows], lines=[lines for _, lines in rows])


def _differenced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of the pages of one partition, in order of host and path. Pages
    whose neighbour may lie in another partition keep their lines and the
    number of their run; the outer runs follow as rows of their own."""
    part, number, before = TaskContext.get().partitionId(), 0, None
    runs: list[tuple[int, Run]] = []
    waiting: list[tuple] = []
    columns = ["part", "run", "id", "url", "text", "lines", "border"]

    def settled(page: tuple, neighbour: list[str] | None) -> tuple:
        lines = page[2].split("\n")
        return part, None, page[0], page[1], main_text(lines, [False] * len(lines), neighbour), None, None

    for batch in batches:
        out = []
        for page in batch.itertuples(index=False):
            lines, run = page.lines.split("\n"), runs[-1][1] if runs else None
            if run and run.goes_on(page.host, page.marked, lines):
                run.last = lines
            else:
                before = run.last if run and run.host == page.host else None
                out += [settled(other, lines if before else None) for other in waiting]
                waiting, number = [], number + 1
                runs.append((number, Run(page.host, page.marked, lines, lines)))
                del runs[2:-2]
            if page.marked:
                continue
            if number == 1:
                out.append((part, number, page.id, page.url, None, page.lines, None))
            elif before:
                out.append(settled((page.id, page.url, page.lines), before))
            else:
                waiting.append((page.id, page.url, page.lines))
        yield pd.DataFrame(out, columns=columns)
    yield pd.DataFrame([(part, number, i, url, None, lines, None) for i, url, lines in waiting], columns=columns)
    # In a frame of their own: beside null ids, pandas would turn long ones into floats.
    yield pd.DataFrame([(part, n, None, None, None, None, pickle.dumps(run)) for n, run in runs], columns=columns)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` (empty if there is none) of every page.

    Pages meet the nearest different page before them on their host, or behind
    them where none comes before, in whatever partitions the two lie. Copies and
    near copies are passed over, as they share the main text too; a host with
    nothing else keeps all lines. Null URLs form one host; null pages have empty
    text. Up to eight pages of each partition reach the driver.
    """
    address = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.lower(address).alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    id_type = read.schema["id"].dataType.simpleString()
    parsed = saved(read.mapInPandas(_parsed, f"id {id_type}, url string, host string, path string, text string, lines string"))

    compared = parsed.where("lines <> ''").select("id", F.when(F.col("text").isNull(), F.col("url")).alias("url"), "host", "path", F.col("text").isNotNull().alias("marked"), "lines")
    ordered = compared.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id", "lines")
    found = saved(ordered.mapInPandas(_differenced, f"part int, run int, id {id_type}, url string, text string, lines string, border binary"))
    borders = found.where("border is not null").select("part", "run", "border").collect()
    neighbours = border_neighbours([(r["part"], r["run"], pickle.loads(r["border"])) for r in sorted(borders, key=lambda r: (r["part"], r["run"]))])

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            split = [lines.split("\n") for lines in batch["lines"]]
            places = zip(batch["part"], batch["run"])
            yield batch[["id", "url"]].assign(text=[main_text(lines, [False] * len(lines), neighbours[place]) for lines, place in zip(split, places)])

    at_borders = found.where("lines is not null").mapInPandas(settle, f"id {id_type}, url string, text string")
    texts = [df.where("text is not null").select("id", "url", "text") for df in (parsed, found)]
    return texts[0].union(texts[1]).union(at_borders).withColumnRenamed("id", "page_id")
