"""Main text of web pages, by page differencing and a check against the markup.

Every page is compared with the page of the nearest URL on its host: both are aligned line by
line (longest common subsequence). The lines they share are the site's template, the others
the page's own text. The markup then corrects this where it is clear: lines of an article
element stay although other pages have them too, and menus, forms, adverts and comments go
although no other page has them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelkit.sources.tables import read_table

ROWS_AT_ONCE = 256
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|textarea|title)\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"<]*+\"|'[^'<]*+'|[^>\"'])*+)>"
    r"|</?[a-zA-Z!?][^>]*+>", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that run inside a line of text; every other tag ends the line.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
# Elements without content or whose end tag is usually left out.
OPEN_ENDED = set("area base br col embed hr img input link meta source track wbr "
                 "li dt dd tr td th option thead tbody tfoot html body".split())
# Elements that never hold main text.
CHROME = set("head nav footer aside form button select menu dialog iframe".split())
# Words in class, id or role that mark such a part when the whole name consists of them and of
# PART_WORDS ("share-buttons"). With other words ("share-price") they only cast doubt on it.
CHROME_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
                   "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice "
                   "popup promo promoted related search share sharing sidebar social sponsor sponsored "
                   "subscribe toolbar widget".split())
PART_WORDS = set("area articles bar block bottom box btn button buttons container content cta form global header "
                 "icons inner item items left level link links list main message page pages posts primary right "
                 "section signup site slot stories toggle top unit wrap wrapper".split())


def page_lines(source: str) -> tuple[list[str], list[bool | None]]:
    """All lines of a page, and whether the markup shows them to be main text.

    True in an article element, outside any part with a doubtful name; False in a menu or
    another part that never is main text, and outside the article of a page that has one;
    None where the markup does not tell.
    """
    # Open elements as (tag, chrome, article, doubtful); these hold for all inside.
    stack: list[tuple[str, bool, bool, bool]] = []
    # Each line's texts in an article, outside one, and in parts that never are main text.
    inside, outside, dropped = [[]], [[]], [[]]
    doubted: set[int] = set()
    at = 0

    def add(text: str) -> None:
        _, chrome, article, doubtful = stack[-1] if stack else ("", False, False, False)
        if text:
            (dropped if chrome else inside if article else outside)[-1].append(text)
            if article and doubtful and not chrome:
                doubted.add(len(inside) - 1)

    for m in _MARKUP.finditer(source):
        add(source[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag not in INLINE:
            if tag or m[1]:
                for part in (inside, outside, dropped):
                    part.append([])
        if not tag:
            continue
        if m[2]:
            if any(tag == s[0] for s in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag == "body":
            stack.clear()
        if tag == "p" and stack and stack[-1][0] == "p":
            stack.pop()
        _, chrome, article, doubtful = stack[-1] if stack else ("", False, False, False)
        names = [set(re.findall(r"[a-z]+", name)) for a in _ATTRIBUTE.finditer(m[4])
                 for name in (a[2] or a[3] or a[4] or "").lower().split()]
        hints = [name for name in names if name & CHROME_WORDS]
        hidden = (tag in CHROME or any(name <= CHROME_WORDS | PART_WORDS for name in hints)
                  or tag == "header" and not article)
        shown = tag in ("article", "main") or {"articlebody"} in names
        if not m[4].endswith("/") and (tag not in OPEN_ENDED and tag not in INLINE or hidden and tag not in OPEN_ENDED):
            stack.append((tag, chrome or hidden, article or shown, doubtful or bool(hints)))
    add(source[at:])
    parts = [[" ".join(html.unescape("".join(line)).split()) for line in part] for part in (inside, outside, dropped)]
    other = False if any(parts[0]) else None
    found = [(line, mark) for i, lines in enumerate(zip(*parts))
             for line, mark in zip(lines, (None if i in doubted else True, other, False)) if line]
    return [line for line, _ in found], [mark for _, mark in found]


def shared_lines(a: list[str], b: list[str]) -> np.ndarray:
    """Which lines of ``a`` lie on a longest common subsequence with ``b``."""
    shared = np.zeros(len(a), bool)
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    tail = next((i for i, (x, y) in enumerate(zip(a[head:][::-1], b[head:][::-1])) if x != y),
                min(len(a), len(b)) - head)
    if head or tail:
        shared[:head] = shared[len(a) - tail:] = True
        shared[head:len(a) - tail] = shared_lines(a[head:len(a) - tail], b[head:len(b) - tail])
        return shared
    both = set(a) & set(b)
    places = [i for i, line in enumerate(a) if line in both]
    names = {line: i for i, line in enumerate(both)}
    x = np.array([names[a[i]] for i in places], np.int64)
    y = np.array([names[line] for line in b if line in both], np.int64)
    row = np.zeros(len(y) + 1, np.int32)
    up, left = [], []
    for word in x:
        longer = row.copy()
        longer[1:] = np.maximum(row[1:], np.where(y == word, row[:-1] + 1, 0))
        longer = np.maximum.accumulate(longer)
        up.append(np.packbits(longer == row))
        left.append(np.packbits(longer[1:] == longer[:-1]))
        row = longer
    i, j = len(x), len(y)
    while i and j:
        if up[i - 1][j >> 3] >> (7 - (j & 7)) & 1:
            i -= 1
        elif left[i - 1][(j - 1) >> 3] >> (7 - ((j - 1) & 7)) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            shared[places[i]] = True
    return shared


def _differences(rows: Iterator[dict]) -> Iterator[dict]:
    """Replace the lines of each page, in URL order, by those of its main text.

    Lines shared with the nearest neighbour go and the others stay, unless the markup says
    otherwise. Neighbours with the same lines are copies of one page and share one neighbour.
    """
    def nearness(a: dict | None, b: dict) -> tuple[int, int]:
        if a is None or a["host"] != b["host"]:
            return -1, 0
        same = next((i for i, (x, y) in enumerate(zip(a["path"], b["path"])) if x != y),
                    min(len(a["path"]), len(b["path"])))
        return same, -abs(len(a["path"]) - len(b["path"]))

    before, current = None, None
    for following in chain((list(g) for _, g in groupby(rows, lambda r: (r["host"], r["lines"], r["marks"]))), [None]):
        if current:
            page = current[0]
            near = max((before, following and following[0]), key=lambda other: nearness(other, page))
            lines = page["lines"]
            shared = shared_lines(lines, near["lines"] if nearness(near, page)[0] >= 0 else [])
            lines = [line for line, gone, mark in zip(lines, shared, page["marks"])
                     if mark or mark is None and not gone]
            for copy in current:
                yield copy | {"lines": lines}
            before = page
        current = following


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its number of characters for every page.

    Needs ``page_id``, ``url`` and ``html``. White space within a line becomes one blank, and
    one blank joins the lines. Null, empty and text-free pages give an empty text;
    repeated rows give equal texts. Pages are dealt out by ranges of URLs, so a host of
    any size spreads over tasks; the first page of a range has only a later neighbour.
    """
    schema = pa.schema([("page_id", to_arrow_type(pages.schema["page_id"].dataType)),
                        ("url", pa.string()), ("text", pa.string())])

    def parsed(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                for row in batch.slice(i, ROWS_AT_ONCE).to_pylist():
                    lines, marks = page_lines(row.pop("html") or "")
                    yield row | {"lines": lines, "marks": marks}

    def difference(batches):
        for rows in batched(_differences(parsed(batches)), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_pylist(
                [{"page_id": r["page_id"], "url": r["url"], "text": " ".join(r["lines"])} for r in rows], schema)

    parts = F.split(F.regexp_replace(F.coalesce("url", F.lit("")), r"^\w+://|[?#].*$", ""), "/", 2)
    kind = pages.schema["page_id"].dataType.simpleString()
    texts = (pages.select("page_id", "url", "html", parts[0].alias("host"),
                          F.coalesce(F.get(parts, F.lit(1)), F.lit("")).alias("path"))
             .repartitionByRange("host", "path", "page_id")
             .sortWithinPartitions("host", "path", "page_id")
             .mapInArrow(difference, f"page_id {kind}, url string, text string"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return main_texts(read_table(spark, source_dir, "pages"))
