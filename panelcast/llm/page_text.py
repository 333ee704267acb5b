"""Main text of HTML pages by line-block distribution.

A page without its markup is a list of lines, one per block element. Lines that
the page itself marks as menus, notices, adverts, forms or other furniture are left
out. Where a page names its article, the lines in it are the text. On other pages
the distribution of text decides: summed over a sliding window of lines, text
outside links surges where an article starts and dives to nothing in lists of
links, and the lines between the two are kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table

# Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead title tr ul".split())
# Elements whose content is never running text.
FURNITURE = frozenset("aside button dialog footer form head header iframe menu nav noscript select svg template".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id or role attributes that mark page furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"consent|disqus|footer|header|login|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|promoted|"
    r"related|replies|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?=$|[\s_\d-])")
# Comments, declarations and tags. Quotes delimit an attribute's value only right after its equals sign.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)"
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>\"'][^\s>]*+)?+)*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=$|[\s=/])|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

# Lines in a window, and the characters outside links that make it a surge.
WINDOW = 3
SURGE = 80


class Line(NamedTuple):
    text: str
    weight: int  # characters outside links
    in_article: bool


def page_lines(page: str) -> list[Line]:
    """The lines of a page, in page order, without those of page furniture."""
    lines: list[Line] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []
    opened: Counter[str] = Counter()
    furniture = article = linked = at = 0

    def add(piece: str) -> None:
        nonlocal linked
        pieces.append(piece)
        if opened["a"]:
            linked += len("".join(html.unescape(piece).split()))

    def end_line() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split()
        if words and not furniture:
            lines.append(Line(" ".join(words), sum(map(len, words)) - linked, article > 0))
        pieces.clear()
        linked = 0

    def close_last() -> str:
        nonlocal furniture, article
        name, was_furniture, was_article = open_tags.pop()
        opened[name] -= 1
        furniture -= was_furniture
        article -= was_article
        return name

    while match := TAG.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            end_line()
        elif name == "br":
            pieces.append(" ")
        if match[1]:
            if opened[name]:
                while close_last() != name:
                    pass
            continue
        if name in RAW:
            at = re.compile(rf"</{name}\s*>|\Z", re.I).search(page, at).end()
            continue
        if name in VOID or match[3].endswith("/"):
            continue
        marked = name in FURNITURE and not (name == "header" and article)
        if match[3] and name not in ("html", "body", "article", "main"):
            names = " ".join(a or b or c for a, b, c in NAMES.findall(match[3])).lower()
            marked = marked or bool(FURNITURE_NAMES.search(names) or HIDDEN.search(match[3]))
        if name == "p" and open_tags and open_tags[-1][0] == "p":
            close_last()
        inside = name in ("article", "main") and not furniture
        open_tags.append((name, marked, inside))
        opened[name] += 1
        furniture += marked
        article += inside
    add(page[at:])
    end_line()
    return lines


def between_surge_and_dive(lines: list[Line], window: int = WINDOW, surge: int = SURGE) -> list[Line]:
    """Lines of all stretches in which some window of lines holds ``surge`` characters outside links.

    A stretch ends where a whole window holds none. If no window of the page
    reaches ``surge``, the fullest one counts. Lines of links are kept within a
    stretch, but not at its ends.
    """
    blocks = [sum(line.weight for line in lines[n:n + window]) for n in range(max(len(lines) - window + 1, 1))]
    needed = max(min(surge, max(blocks)), 1)
    kept: list[Line] = []
    n = 0
    while n < len(blocks):
        start, peak = n, 0
        while n < len(blocks) and blocks[n]:
            peak = max(peak, blocks[n])
            n += 1
        if peak >= needed:
            stretch = range(start, min(n + window - 1, len(lines)))
            texts = [i for i in stretch if lines[i].weight]
            kept += lines[texts[0]:texts[-1] + 1]
        n += 1
    return kept


def main_text(page: str | None, window: int = WINDOW) -> str:
    """The article of an HTML page, its blocks joined by two line ends; empty if there is none."""
    lines = page_lines(page or "")
    article = [line for line in lines if line.in_article]
    return "\n\n".join(line.text for line in article or between_surge_and_dive(lines, window))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (empty if none) and n_chars.

    ``pages`` needs page_id, url and html; other columns are ignored. Missing and
    empty pages give an empty text, and pages cut short are read to their end.
    Repeated rows and ids are extracted one by one.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
               F.col("html").cast("string").alias("html")]
    return pages.select(*columns).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
