"""Main text of web pages, by markup and by comparing pages with nearest URLs.

Pages of a host are put in order of their URL path, so a page stands beside the pages nearest
to it. Text lines that a page shares with its nearest neighbour of another text, in the same
order (longest common subsequence), and with a further one are the host's template and are
deleted. Copies of the page, such as print versions and mirrors, don't count as neighbours, and
without two pages of other texts nearby all lines stay. Inside the element that a page declares as
its article only whole sections go, those without a line of their own, because quotes and licence
notes recur in running text. Menus, footers, adverts and the like go even if their words differ on
every page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold main text, elements without an end tag, and inline elements.
SKIPPED = frozenset(("head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg",
                     "button", "select", "textarea", "dialog", "menu"))
EMPTY = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
                    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
                    "wbr"))
# Words in class, id or role that name page furniture.
FURNITURE = re.compile(r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav|navbar|"
                       r"navigation|newsletter|notice|popup|promo\w*|related|share(?=[-_ ]?(bar|buttons?|icons?|links?|tools)?(?![-_a-z]))|"
                       r"sharing|sidebar|social|sponsor\w*|subscribe)(?![a-z])", re.I)
TITLE = re.compile(r"(?<![a-z])header(?![a-z])", re.I)  # in an article, the part with its title
# Elements whose end tag may be left out: the start tags that end them, and the elements that such a tag doesn't reach out of.
IMPLIED_ENDS = (
    ({"p"}, None, {"button", "td", "th", "table", "li", "dd", "article", "section", "div"}),  # None: any block
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    ({"tr"}, {"tr", "tbody", "tfoot"}, {"table"}),
    ({"option"}, {"option", "optgroup"}, {"select"}),
)
SECTIONS = frozenset(("div", "section"))
NEAR = 8  # paths on each side that a page is compared with


class Blocks(HTMLParser):
    """Text blocks of a page in order, each with its section of the declared article.

    0: outside an article, 1: directly in it, from 2 on: in that div or section within it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, skipped, section
        self.text: list[str] = []
        self.sections = 1

    def flush(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.blocks.append((self.open[-1][2] if self.open else 0, line))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.flush()
            self.end_implied(tag)
        if tag in EMPTY:
            return
        _, skipped, article = self.open[-1] if self.open else ("", False, 0)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        furniture = tag not in ("html", "body", "article", "main") and bool(FURNITURE.search(TITLE.sub("", names) if article else names))
        skipped = skipped or tag in SKIPPED or furniture or (tag == "header" and not article)
        if article and tag in SECTIONS:
            article = self.sections = self.sections + 1
        self.open.append((tag, skipped, article or int(tag in ("article", "main"))))

    def end_implied(self, tag: str) -> None:
        """Close the elements that end where this one starts."""
        for ended, by, within in IMPLIED_ENDS:
            if by is not None and tag not in by:
                continue
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ended:
                    del self.open[i:]
                    break
                if self.open[i][0] in within:
                    break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def text_blocks(html: str | None) -> list[tuple[int, str]]:
    """(section, text) of each block outside page furniture; only the article's if there is one."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    inside = [b for b in parser.blocks if b[0]]
    return inside or parser.blocks


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in a of a longest common subsequence of a and b.

    Keeps, for every length, the common subsequence that ends earliest in b. Time grows with the
    pairs of equal lines, not with the product of the page lengths.
    """
    places: dict[str, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []  # last place in b, by length
    chains: list[tuple[int, tuple | None]] = []  # place in a, and the chain before it
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            n = bisect_left(ends, j)
            chain = (i, chains[n - 1] if n else None)
            ends[n:n + 1], chains[n:n + 1] = [j], [chain]
    shared, chain = set(), chains[-1] if chains else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return shared


def _common_prefix(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def own_lines(blocks: list[tuple[int, str]], path: str, near: list[tuple[str, list[str]]]) -> list[str]:
    """The lines without the host's template; `near` has the path and lines of neighbouring pages.

    Pages with the same longest line, apart from lines that all pages have, are copies. In an
    article, shared lines stay if they stand directly in it or beside own lines of their section.
    """
    lines = [line for _, line in blocks]
    everywhere = set(lines).intersection(*(other for _, other in near))
    mark = lambda of: max((line for line in of if line not in everywhere), key=len, default=None)
    others: dict[str, list[str]] = {}
    for _, other in sorted(near, key=lambda n: -_common_prefix(n[0], path)):
        others.setdefault(mark(other), other)
    own = mark(lines)
    different = [other for m, other in others.items() if m not in (None, own)]
    if own is None or len(different) < 2:
        return lines
    often = Counter(line for other in different for line in set(other))
    drop = {i for i in shared_lines(lines, different[0]) if often[lines[i]] > 1}
    own_sections = {1, *(section for i, (section, _) in enumerate(blocks) if i not in drop)} - {0}
    return [line for i, (section, line) in enumerate(blocks) if i not in drop or section in own_sections]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come in order of host and path; each waits for the next NEAR paths."""
    host_now: str | None = None
    window: list[tuple[str, list[str], list[tuple]]] = []  # of one host: path, its first page's lines, waiting pages

    def finish(at: int) -> list[tuple]:
        path, _, waiting = window[at]
        near = [w[:2] for w in window[max(0, at - NEAR):at] + window[at + 1:at + 1 + NEAR]] if waiting else []
        done = [(key, url, "\n\n".join(own_lines(blocks, path, near))) for key, url, blocks in waiting]
        waiting.clear()
        return done

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        keys, urls, texts = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())],
                                          names=["page_id", "url", "text"])

    for batch in batches:
        rows = []
        for key, url, html, host, path in zip(*(c.to_pylist() for c in batch.columns)):
            blocks = text_blocks(html)
            lines = [text for _, text in blocks]
            if host != host_now:
                rows += [row for at in range(len(window)) for row in finish(at)]
                host_now, window = host, []
            if not window or window[-1][0] != path:
                window.append((path, lines, []))
                if len(window) > NEAR:
                    rows += finish(len(window) - 1 - NEAR)
                del window[:-2 * NEAR]
            waiting = window[-1][2]
            if waiting and waiting[-1][2] == blocks:
                blocks = waiting[-1][2]  # copies of a page are kept once
            waiting.append((key, url, blocks))
            if len(waiting) == 1000:  # many copies of one path go on without waiting for further paths
                rows += finish(len(window) - 1)
        yield batch_of(rows)
    yield batch_of([row for at in range(len(window)) for row in finish(at)])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url and text of each page: its blocks in page order, joined by an empty line.

    The path leaves out query, fragment, a closing slash and a file ending, so variants of one
    address are not compared with each other. A page without two neighbours of other texts on its
    host keeps all lines outside page furniture, as does one with a null url beside pages of known
    hosts. A null or empty page has an empty text. Repeated rows give repeated results; other
    columns are ignored. At the edge of a partition a page is compared with its inner neighbours.
    """
    address = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z]+://", "")
    path = F.regexp_replace(F.regexp_replace(address, r"[?#].*$", ""), r"(\.[a-z]+)?/*$", "")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.lower(F.regexp_replace(address, r"[/?#].*$", "")).alias("host"), path.alias("path"))
    return (rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
            .mapInArrow(_extract, "page_id long, url string, text string"))
