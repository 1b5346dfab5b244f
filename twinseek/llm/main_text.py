"""Main text of web pages by tag-path ratios.

Text is summed up by tag path, the names of the block elements from the root
down to it. Paths that carry long text with much punctuation per element hold
the article; menus, lists of links and notices have short text and little
punctuation. Ratios are smoothed over neighbouring blocks, both are fused
into one score, and paths above a share of the best select the element that
holds the article. All of that element is kept but for parts whose tag, role,
class or id says that they are something else. Such a mark doesn't count on an
element around the article. Where no article or main element sets a border,
text outside the selected element stays too, unless it is mostly links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.sources.tables import read_table

# Share of the best path's score from which on a path counts as content.
THRESHOLD = 0.25

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|textarea|title|svg|iframe|noscript|select)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>"""
    r"|<[!?/][^>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

# Elements that run on within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that begins closes an open one of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table div section article main body blockquote aside nav form".split())

BESIDE_TAGS = frozenset("nav footer aside form button menu dialog head fieldset".split())
BESIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
BESIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices popup modal "
    "overlay newsletter subscribe subscription signup login social share sharing related recommended comment comments "
    "disqus reply replies respond pagination pager toolbar widget widgets".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


Block = tuple[tuple[tuple[str, int], ...], str, int]


def _hidden(attributes: str) -> bool:
    return any(name.lower() == "hidden" or (name.lower() == "style" and re.search(r"display\s*:\s*none", value, re.I))
               for name, value in ATTRIBUTE.findall(attributes))


def _beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's own marks say that it isn't part of the article."""
    if tag in BESIDE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes.strip(" /\n\t\r"):
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "role" and value.lower() in BESIDE_ROLES:
            return True
        if name in ("class", "id") and tag not in ("body", "html", "article", "main"):
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
            if BESIDE_NAMES.intersection(words) or ("header" in words and not in_article):
                return True
    return False


def _without_beside(found: list[Block], marked: set[int]) -> list[Block]:
    """Blocks that aren't in a marked element. Marks of elements that hold most
    of the page's text, or its only article, are void."""
    sizes = [max(len(text) - linked, 0) for _, text, linked in found]
    while True:
        free, free_article = 0, False
        held: dict[int, int] = defaultdict(int)
        articles: dict[int, int] = defaultdict(int)
        kept = []
        for block, size in zip(found, sizes):
            mark = max((n for _, n in block[0] if n in marked), default=0)
            article = any(t in ("article", "main") and n >= mark for t, n in block[0])
            if mark:
                held[mark] += size
                articles[mark] += size * article
            else:
                free += size
                free_article |= article and size > 0
                kept.append(block)
        around = set() if free_article else {n for n in held if 2 * held[n] > sum(sizes) or articles[n] > free}
        if not around:
            return kept
        marked = marked - around


def blocks(html: str) -> list[Block]:
    """Blocks of text in page order: the elements that hold each (tag and a
    number), its text, and how many characters of it stand in links. Hidden
    blocks and those beside the article are left out."""
    out: list[Block] = []
    stack: list[tuple[str, int, bool]] = []
    marked: set[int] = set()
    pieces: list[str] = []
    linked = number = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text and not (stack and stack[-1][2]):
            out.append((tuple((t, n) for t, n, _ in stack), text, linked))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = unescape(raw)
        pieces.append(text)
        linked += len(text) if links else 0

    for m in TOKEN.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            pieces.append(" ")
        if tag in INLINE and not (not closing and (_hidden(m[4]) or _beside(tag, m[4], True))) or tag in ("br", "img", "input"):
            if not closing or not any(t == tag for t, _, _ in stack):
                continue
        flush()
        if tag in EMPTY:
            continue
        if closing:
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        for k in range(len(stack) - 1, -1, -1):  # end tags that may be left out
            if stack[k][0] == "p" or stack[k][0] in CLOSES.get(tag, ()):
                del stack[k:]
                break
            if stack[k][0] in HOLDERS:
                break
        number += 1
        in_article = any(t in ("article", "main") for t, _, _ in stack)
        stack.append((tag, number, bool(stack and stack[-1][2]) or _hidden(m[4])))
        if _beside(tag, m[4], in_article):
            marked.add(number)
    if at < len(html):
        add(html[at:])
    flush()
    return _without_beside(out, marked)


def path_scores(found: list[Block]) -> dict[tuple[str, ...], float]:
    """Text and punctuation per element of each tag path, smoothed and fused."""
    sums: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    paths = [tuple(t for t, _ in holders) for holders, _, _ in found]
    for path, (_, text, linked) in zip(paths, found):
        own = sums[path]
        own[0] += max(len(text) - linked, 0)
        own[1] += len(PUNCTUATION.findall(text))
        own[2] += 1
    ratios = [(sums[p][0] / sums[p][2], sums[p][1] / sums[p][2]) for p in paths]
    smooth: dict[tuple[str, ...], list[float]] = defaultdict(list)
    for k, path in enumerate(paths):
        near = ratios[max(k - 1, 0):k + 2]
        text, marks = (sum(r[j] for r in near) / len(near) for j in (0, 1))
        smooth[path].append(((ratios[k][0] + text) / 2) * (1 + (ratios[k][1] + marks) / 2))
    return {p: sum(s) / len(s) * (sums[p][0] > 0) for p, s in smooth.items()}


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    found = blocks(html or "")
    if not found:
        return ""
    scores = path_scores(found)
    least = THRESHOLD * max(scores.values())
    content = [(holders, max(len(text) - linked, 0)) for holders, text, linked in found
               if scores[tuple(t for t, _ in holders)] >= least]
    # Outermost article and main elements that hold most of the content, or
    # else the innermost element around all of it.
    outer = [next((h for h in holders if h[0] in ("article", "main")), None) for holders, _ in content]
    bordered = 2 * sum(size for h, (_, size) in zip(outer, content) if h) > sum(size for _, size in content)
    if bordered:
        regions = {h for h in outer if h}
    else:
        regions = set([h for h in content[0][0] if all(h in holders for holders, _ in content)][-1:])
    kept = []
    for holders, text, linked in found:
        if any(t == "header" for t, _ in holders) and not re.fullmatch("h[1-6]", holders[-1][0]):
            continue
        if regions.intersection(holders) or (not bordered and 2 * linked <= len(text)):
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line ends in page order. A page that is
    null, empty or has no text gives an empty text. Repeated rows and null
    ids stay; extra columns are ignored.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.col("html").cast("string").alias("html"))
    return source.mapInArrow(extracted, "page_id long, url string, text string").withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
