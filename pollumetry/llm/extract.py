"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block of a page is a line and each menu or
footer leaves a gap, also one that only its links give away. Where the text length summed over a sliding window of lines
surges, the article begins; where it dives to nothing, it ends.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines in a window, and the summed text length that marks a surge.
WINDOW, SURGE = 3, 120

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>"
    r"|<(script|style|noscript|template|iframe|object|svg|math|canvas|textarea|select|button|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>",
    re.S | re.I,
)
# Elements whose text runs on within a line; any other tag begins a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the article's text.
APART = frozenset("nav footer aside form dialog menu head".split())
# Those that end a text; the others may stand within it.
ENDS = frozenset("nav footer head".split())
# Elements that hold one line each or may be left open; the others are containers of lines.
LOOSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption colgroup option optgroup".split())
# Words of a class, id or role that name a part which does not belong to the article, and words that may go with them.
# A name with any other word, as in has-sidebar or post-header, says something else.
APART_WORDS = re.compile(
    r"ads?|advert[a-z]*|adsense|banner|breadcrumbs?|comments?|commentlist|cookies?|consent|disqus|disclaimer|footer|menu|nav[a-z]*|newsletter|notice|notification|pager|pagination|popup"
    r"|modal|promo[a-z]*|related|recommend[a-z]*|respond|replies|share|sharing|sidebar|skip|social|sponsor[a-z]*|subscribe|toolbar|complementary|contentinfo|search|alert|login|signup|widgets?"
)
WITH_APART = re.compile(r"site|global|main|primary|secondary|top|bottom|left|right|side|bar|block|box|area|section|container|wrapper|wrap|inner|slot|unit|list|links?|buttons?|icons?|posts|articles|form|thread|\d+")
# Names of page headers; within an article they hold its title.
HEADERS = frozenset("header site-header global-header masthead".split())
COMMENTS = re.compile(r"comments?|commentlist|disqus|respond|replies")
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# A line that states who holds the rights, as at the foot of a page.
RIGHTS = re.compile(r"(?:copyright\s*)?(?:©|\(c\))\s*\w", re.I)
HOLDERS = frozenset("html body main article".split())


@lru_cache(1 << 14)
def names_apart(name: str, in_article: bool) -> bool:
    """Whether a whole class name, id or role is that of a part outside the article."""
    if name in HEADERS:
        return not in_article
    words = [word for word in re.split(r"[_-]+", name.replace("side-bar", "sidebar")) if word]
    apart = [bool(APART_WORDS.fullmatch(word)) for word in words]
    return any(apart) and all(known or WITH_APART.fullmatch(word) for word, known in zip(words, apart))


def marks(attributes: str) -> list[str]:
    """The class names, id and role of an element."""
    return [name for mark in MARKS.findall(attributes) for name in "".join(mark).lower().split()]


def is_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a menu, header, footer, sidebar, notice, advert, form or comment section."""
    if name in HOLDERS:
        return False
    if name in APART or (name == "header" and not in_article):
        return True
    if re.search(r"\bhidden\b|aria-hidden\s*=\s*[\"']?true", re.sub(r"\"[^\"]*\"", lambda m: m[0] if "true" in m[0] else '""', attributes)):
        return True
    return any(names_apart(mark, in_article) for mark in marks(attributes))


def large_parts(page: str) -> set[int]:
    """Where elements begin that hold most of the page's running text, which is the text outside links.

    A comment section may be longer than the article beside it and does not count.
    """
    opened: dict[str, list[tuple[int, int, str]]] = {}
    parts: list[tuple[int, int, str]] = []
    running, at, linked = 0, 0, False
    for tag in TOKEN.finditer(page):
        running += 0 if linked else len(page[at : tag.start()].strip())
        at = tag.end()
        name, attributes = (tag[3] or tag[6] or "").lower(), tag[4] or tag[7] or ""
        if name == "a":
            linked = not (tag[2] or tag[5])
        elif not (tag[2] or tag[5]):
            if name and name not in VOID:
                opened.setdefault(name, []).append((tag.start(), running, attributes))
        elif opened.get(name):
            start, before, attributes = opened[name].pop()
            parts.append((start, running - before, attributes))
    running += 0 if linked else len(page[at:].strip())
    parts += [(start, running - before, attributes) for left in opened.values() for start, before, attributes in left]
    return {
        start for start, size, attributes in parts
        if size >= SURGE and 2 * size > running and not (running - size >= SURGE and any(COMMENTS.match(mark) for mark in marks(attributes)))
    }


def page_lines(page: str, spared: set[int] | None = None) -> tuple[list[str], list[int], list[int], list[int]]:
    """The text of each block in page order, with empty lines where a menu or footer was taken out.

    Beside each line stand the least number of containers open since the line
    before, the number open at the line, and the number of links in it if it has
    no other words and stands outside an article element. Elements that begin at a place in ``spared`` are never taken out; by
    default these are the ``large_parts``, looked for only if one was taken out.
    """
    lines, least, opened, links, text = [], [], [], [], []
    skipped, depth, articles, at = "", 0, 0, 0
    containers: list[str] = []
    open_names: Counter[str] = Counter()
    level, linked, kept_size, part_size, largest = 0, False, 0, 0, 0
    anchors, worded = 0, False

    def close(gap: int = 0) -> None:
        nonlocal level, anchors, worded
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if not articles and RIGHTS.match(line):
            line = ""
        for added in [line] * bool(line) + [""] * gap:
            lines.append(added)
            least.append(level)
            level = len(containers)
            opened.append(level)
            links.append(anchors if added and not worded else 0)
        if line or gap:
            anchors, worded = 0, False

    for tag in TOKEN.finditer(page):
        piece = page[at : tag.start()]
        if not skipped:
            text.append(piece)
            worded = worded or ((not linked or articles > 0) and any(map(str.isalnum, piece)))
        if not linked:
            if skipped:
                part_size += len(piece.strip())
            else:
                kept_size += len(piece.strip())
        at = tag.end()
        name = (tag[3] or tag[6] or "").lower()
        if not name:
            if tag[1] and tag[1].lower() == "title":
                close(WINDOW)
            continue
        closing, attributes = tag[2] or tag[5], tag[4] or tag[7] or ""
        if name == "a":
            linked = not closing
            anchors += not closing and not skipped
        if skipped:
            # A part left open ends where the article begins or the body ends.
            if name == skipped:
                depth += -1 if closing else not attributes.rstrip().endswith("/")
            if depth > 0 and not (name in ("article", "main") and not closing) and not (name in ("body", "html") and closing):
                continue
            ended = depth <= 0
            skipped, depth = "", 0
            largest, kept_size, part_size = max(largest, part_size), kept_size + part_size, 0
            if ended:
                continue
        if name == "article":
            articles = max(0, articles + (-1 if closing else 1))
        if not closing and name not in VOID and tag.start() not in (spared or ()) and is_apart(name, attributes, articles > 0):
            # Menus and footers end a text; adverts, notices, asides and forms interrupt it.
            close(WINDOW if name in ENDS and not articles else 0)
            skipped, depth = name, 1
        elif name == "br":
            text.append(" ")
        elif name not in INLINE:
            close()
            if name in VOID or name in LOOSE:
                continue
            if not closing:
                containers.append(name)
                open_names[name] += 1
            elif open_names[name]:
                ended = ""
                while ended != name:
                    ended = containers.pop()
                    open_names[ended] -= 1
                level = min(level, len(containers))
    rest = 0 if linked else len(page[at:].strip())
    if skipped:
        largest = max(largest, part_size + rest)
    else:
        text.append(page[at:])
        worded = worded or (not linked and any(map(str.isalnum, page[at:])))
    close()
    if spared is None and largest >= SURGE and 2 * largest > kept_size + part_size + rest and (large := large_parts(page)):
        return page_lines(page, large)
    return lines, least, opened, links


def main_text(page: str | None) -> str:
    """Lines between surge and dive points, joined by line feeds.

    A region runs from the first line with text to the dive, where a whole
    window has none. Regions in which the window sum surges are kept, with all
    other lines in the container that holds such a region; if none surges, as
    on a very short page, all are kept. Lines of links alone, ``WINDOW`` links or
    more in a row, are a menu and count as having no text.
    """
    lines, least, opened, links = page_lines(page or "")
    for only_links, run in groupby(range(len(lines)), lambda i: links[i] > 0):
        menu = list(run) if only_links else []
        if sum(links[i] for i in menu) >= WINDOW:
            for i in menu:
                lines[i] = ""
    regions: list[list[int]] = [[]]
    empty = 0
    for i, line in enumerate(lines):
        empty = 0 if line else empty + 1
        if line:
            regions[-1].append(i)
        elif empty == WINDOW:
            regions.append([])
    sizes = [[len(lines[i]) for i in region] for region in regions]
    surging = [region for region, size in zip(regions, sizes) if max((sum(size[i : i + WINDOW]) for i in range(len(size))), default=0) >= SURGE]
    if not surging:
        return "\n".join(filter(None, lines))
    # As many containers are open everywhere between the lines of one, so lines belong to it until fewer are.
    homes = {i: home for region in surging for home in [min([opened[region[0]], *least[region[0] + 1 : region[-1] + 1]])] for i in region}
    kept = set(homes)
    for order, step in ((range(len(lines)), 0), (range(len(lines) - 1, -1, -1), 1)):
        home = None
        for i in order:
            if home is not None and i + step < len(lines) and least[i + step] < home:
                home = None
            if i in homes:
                home = homes[i] if home is None else min(home, homes[i])
            if home is not None:
                kept.add(i)
    return "\n".join(lines[i] for i in sorted(kept) if lines[i])


def page_texts(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to every page (``html`` and any other columns, except ``html`` itself).

    Null, empty and text-free pages have an empty text. A column ``text`` that
    ``pages`` may already have is replaced.
    """
    pages = pages.drop("text")
    kept = [name for name in pages.columns if name != "html"]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.record_batch([*(batch[name] for name in kept), texts], [*kept, "text"])

    return pages.mapInArrow(extracted, pages.select(*kept, F.lit("").alias("text")).schema)
