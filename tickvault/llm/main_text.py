"""Main text of web pages by tag-path ratios.

A page is read as text blocks, each under its root-to-leaf path of tags. Text
length, link text and punctuation are summed per path. Content paths hold long
blocks with much punctuation; menus and teasers hold short ones or links. Each
path's two ratios are smoothed with those of its neighbours in page order and fused
into one score. Paths that reach a share of the page's best score show where the
content is: the articles that hold them, else their common ancestor. All text there
is kept, short list items, table cells and captions too.

Elements whose tag says that they are never content (navigation, asides, ...) are
left out before counting. A class, id or role that says so (adverts, comments, ...)
is evidence only: layout wrappers carry such words too, so an element that holds the
article or most of the page's text stays.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.sources.tables import read_table

#: Content paths reach this share of the page's best fused score.
THRESHOLD = 0.1
#: Weight of each neighbouring path when smoothing.
NEIGHBOUR = 0.5

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes template svg annotation".split())
#: Elements that are never a page's main text.
BOILERPLATE = frozenset("head nav footer aside button select menu dialog object canvas audio video".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
                   "math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id or role that mark boilerplate.
MARKS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments commentlist "
    "complementary consent contentinfo cookie cookies disqus footer gdpr header hidden masthead menu modal nav navbar "
    "navigation newsletter notice notification pagination popup promo promoted related replies reply respond search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe teaser toolbar widget".split())
#: Names that begin with one of these are given to what readers wrote.
READERS = frozenset("comment comments commentlist disqus replies reply respond".split())
#: Elements that can hold a page's whole content; others are parts of it.
CONTAINERS = frozenset("html body div article main form center".split())
#: What an open element's start tag closes when it comes without an end tag.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
    **dict.fromkeys("address article aside blockquote center details dir div dl fieldset figure footer form h1 h2 h3 h4 "
                    "h5 h6 header hr main menu nav ol p pre section table ul".split(), {"p"})}
#: Elements that an unclosed one cannot be closed through.
SCOPE = frozenset("table td th ul ol dl div article section body html blockquote nav aside footer form header main".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"
                    # Quotes count after "=" only, and where a value can end: others are stray ones.
                    r"|<([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')(?=[\s/>]|\Z)|[^>])*)(?:>|\Z)", re.S)
_MARK = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|[\s"'/])(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？…]")


class Element(NamedTuple):
    tag: str
    #: Words of its names that mark boilerplate.
    marks: frozenset[str]
    #: Whether a name consists of such words only, or the element is hidden.
    plain: bool
    #: Whether it is named for what readers wrote.
    readers: bool


class Block(NamedTuple):
    path: str
    text: str
    #: Characters in links.
    links: int
    #: Places of the open elements in the page's list, outermost first.
    within: tuple[int, ...]

    @property
    def own(self) -> int:
        """Characters outside links."""
        return len(self.text) - self.links


def _element(tag: str, attributes: str, in_article: bool) -> Element:
    marks: set[str] = {"form"} if tag == "form" else set()
    plain = readers = False
    if attributes and tag not in ("html", "body"):
        for m in _MARK.finditer(attributes):
            for name in m[1].lower().strip("\"'").split():
                words = {w for w in re.split(r"[^a-z]+", name) if w}
                found = words & MARKS - ({"header"} if in_article else set())
                marks |= found
                plain |= bool(found) and found == words
                readers |= re.split(r"[^a-z]+", name)[0] in READERS
        if _HIDDEN.search(attributes):
            marks.add("hidden")
            plain = True
    return Element(tag, frozenset(marks), plain, readers)


def text_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The blocks that may be content, in page order, and the page's elements.
    Character references are decoded and white space is one space."""
    blocks: list[Block] = []
    elements: list[Element] = []
    stack: list[str] = []
    places: list[int] = []
    skipped: int | None = None  # depth of the outermost boilerplate element
    parts: list[str] = []
    links = at = 0

    def end_block() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block("/".join(t for t in stack if t not in INLINE), text, min(links, len(text)), tuple(places)))
        parts.clear()
        links = 0

    def close(depth: int) -> None:
        nonlocal skipped
        if any(t not in INLINE for t in stack[depth:]):
            end_block()
        del stack[depth:], places[depth:]
        if skipped is not None and depth <= skipped:
            skipped = None

    def text(piece: str) -> None:
        nonlocal links
        if piece and skipped is None:
            piece = html.unescape(piece)
            parts.append(piece)
            if "a" in stack:
                links += len(piece.strip())

    while m := _TOKEN.search(page, at):
        text(page[at:m.start()])
        at = m.end()
        if m[1]:
            tag = m[1].lower()
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i] == tag), None)
            if depth is not None:
                close(depth)
            elif tag == "p":
                end_block()
        elif m[2]:
            tag = m[2].lower()
            if tag in RAW:
                if not m[3].endswith("/"):
                    end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
                    at = end.end() if end else len(page)
                continue
            if tag in CLOSES:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i] in CLOSES[tag]:
                        close(i)
                        break
                    if stack[i] in SCOPE:
                        break
            if tag == "br":
                if skipped is None:
                    parts.append(" ")
                continue
            if tag not in INLINE:
                end_block()
            if tag in VOID:
                continue
            in_article = "article" in stack or "main" in stack
            element = _element(tag, m[3], in_article)
            # Words within a line cannot wrap the article; in code, names are colours.
            marked = tag in INLINE and element.marks and "pre" not in stack and "code" not in stack
            if skipped is None and (tag in BOILERPLATE or tag == "header" and not in_article or marked):
                end_block()
                skipped = len(stack)
            stack.append(tag)
            places.append(len(elements))
            elements.append(element)
    text(page[at:])
    end_block()
    return blocks, elements


def _without_marked(blocks: list[Block], elements: list[Element]) -> list[Block]:
    """``blocks`` outside the elements that their names mark as boilerplate. A
    mark does not count on an element that holds the article or most of the
    page's text, nor a word whose elements hold most of it together. What readers
    wrote goes however long it is, unless the page has nothing else."""
    blocks = [b for b in blocks if not any(elements[i].readers for i in b.within)] or blocks
    suspects = {i for b in blocks for i in b.within if elements[i].marks and elements[i].tag not in INLINE | {"article", "main"}}
    if not suspects:
        return blocks

    def held(left: list[Block]) -> dict[int, int]:
        sums: dict[int, int] = defaultdict(int)
        for b in left:
            for i in b.within:
                sums[i] += b.own
        return sums

    def outside(marked: set[int]) -> list[Block]:
        return [b for b in blocks if marked.isdisjoint(b.within)]

    size, total = held(blocks), sum(b.own for b in blocks)
    # The article: the longest, where possible one that is not marked itself.
    articles = [i for i in size if elements[i].tag in ("article", "main") and size[i] > THRESHOLD * total]
    article = max(articles, key=lambda i: (not elements[i].marks, size[i], i), default=None)
    if article is not None:
        around = next(b.within for b in blocks if article in b.within)
        suspects -= set(around[:around.index(article)])
    # Names like "comments" need more to be overruled than ones like "has-sidebar".
    plain = {i for i in suspects if elements[i].plain and size[i] < (1 - THRESHOLD) * total}
    left = outside(plain)
    size, total = held(left), sum(b.own for b in left)
    others = {i for i in suspects - plain if not elements[i].plain and 2 * size[i] <= total}
    words: dict[str, int] = defaultdict(int)
    for b in left:
        for word in {w for i in b.within if i in others for w in elements[i].marks}:
            words[word] += b.own
    idle = {w for w, n in words.items() if 2 * n > total}
    return outside(plain | {i for i in others if elements[i].marks - idle})


def _regions(content: list[Block], elements: list[Element]) -> set[int | None]:
    """The elements that hold ``content``: outermost articles, and the common
    container of what is in none (None: the whole page)."""
    found: set[int | None] = set()
    common: tuple[int, ...] | None = None
    for b in content:
        article = next((i for i in b.within if elements[i].tag == "article"), None)
        if article is not None:
            found.add(article)
        elif common is None:
            common = b.within
        else:
            n = next((n for n, (i, j) in enumerate(zip(common, b.within)) if i != j), min(len(common), len(b.within)))
            common = common[:n]
    if common is not None:
        # A table, list or section is a part of the content, not all of it.
        first = next((n for n, i in enumerate(common) if elements[i].tag not in CONTAINERS), len(common))
        found.add(common[first - 1] if first else None)
    return found


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The content blocks of a page, joined by newlines; "" if there are none."""
    blocks, elements = text_blocks(page or "")
    blocks = _without_marked(blocks, elements)
    sums: dict[str, list[float]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        own = sums[b.path]
        own[0] += b.own
        own[1] += len(_PUNCTUATION.findall(b.text)) if b.own else 0
        own[2] += 1
    # Two ratios per path: text and punctuation, each per block.
    paths = list(sums)
    ratios = [(chars / n, 1 + marks / n) for chars, marks, n in sums.values()]
    scores = {}
    for i, path in enumerate(paths):
        near = [ratios[j] for j in (i - 1, i + 1) if 0 <= j < len(paths)
                and paths[j].rpartition("/")[0] == path.rpartition("/")[0]]
        length, marks = (own + NEIGHBOUR * sum(r[k] for r in near) for k, own in enumerate(ratios[i]))
        scores[path] = length * marks if sums[path][0] else 0.0
    least = threshold * max(scores.values(), default=0.0)
    keep = {path for path, score in scores.items() if score and score >= least}
    regions = _regions([b for b in blocks if b.path in keep], elements)

    def is_content(b: Block) -> bool:
        if b.path in keep or any(i in regions and elements[i].tag == "article" for i in b.within):
            return True
        # Outside articles, lines of links are menus.
        return 2 * b.links <= len(b.text) and (None in regions or not regions.isdisjoint(b.within))

    kept = [is_content(b) for b in blocks]
    # A heading belongs to the content that follows it under the same parent.
    for i in range(len(blocks) - 2, -1, -1):
        parent, _, tag = blocks[i].path.rpartition("/")
        if tag in HEADINGS and kept[i + 1] and blocks[i + 1].path.startswith(parent):
            kept[i] = True
    # So do lists of links between two parts of it.
    last = None
    for i in [i for i, k in enumerate(kept) if k]:
        if last is not None and i - last > 1:
            parent = blocks[last].path.rpartition("/")[0]
            if parent == blocks[i].path.rpartition("/")[0] and all(b.path.startswith(parent) for b in blocks[last + 1:i]):
                kept[last + 1:i] = [True] * (i - last - 1)
        last = i
    return "\n".join(b.text for b, k in zip(blocks, kept) if k)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every row of
    ``pages`` (page_id, url, html, ...). Null or empty html gives ""."""
    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(p, threshold) for p in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))
