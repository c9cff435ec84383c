"""Extract the main text of web pages with two passes over their blocks.

A page is cut into blocks at the tags that start a new line. The first pass
labels a block by its stop words, length and links: text with many stop words is
content, a block made of links is not. On a page in a language whose stop words
aren't known, length and links alone decide. What lies in a menu, footer, form or
advert is never content. Short blocks stay undecided; in the second pass they
take the label of the nearest decided block of their part of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from punctuality.llm.tables import widened

#: Common words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the a an and or of to in is was are be been for with that this it as on at by from not have has he she they we you i his her their"
    " der die das den dem des ein eine einen und oder in im ist sind war von zu mit auf für nicht sich auch es er sie wir als an bei aus dass"
    " le la les un une des du de et ou est sont dans en pour par sur avec que qui pas ne il elle nous vous au aux ce cette"
    " el los las una unos y o es son del al por para con no se lo su sus como más pero que".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Parts that hold no article text, whatever they say.
OUTSIDE_TAGS = frozenset("aside button dialog fieldset footer head header menu nav select".split())
#: Elements that hold the article itself, whatever their names say.
HOLDERS = frozenset("html body main article form".split())
#: A class or id names a side part if it has one of the first words and, besides them, only words of the second list:
#: "site-footer" does, "has-sidebar" and "category-legal" say something about the article.
SIDE = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|legal|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)"
)
BESIDE = (
    r"(?:site|page|main|global|header|sub|top|bottom|left|right|primary|secondary|mobile|desktop|container|wrapper|wrap|inner|outer|box|block|area|section|bar|slot|unit"
    r"|lists?|items?|links?|icons?|buttons?|posts?|articles?|stories|content|text|title|message|overlay|signup|form|media|thread|respond|[0-9x]+)"
)
#: "right-sidebar" can also name a page that has its sidebar there.
LAYOUT = r"(?:(?:left|right)[_-]sidebar|sidebar[_-](?:left|right))"
OUTSIDE_NAMES = re.compile(rf"(?<!\S)(?!{LAYOUT}(?!\S))(?:{BESIDE}[_-]+)*{SIDE}(?:[_-]+(?:{SIDE}|{BESIDE}))*(?!\S)", re.I)
#: Elements whose content is no markup, and those that never have an end tag.
HIDDEN = "script|style|noscript|template|textarea|iframe|svg|title"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PIECES = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.I | re.S
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Limits of the first pass: share of linked characters, characters of a long block, shares of stop words.
MOST_LINKED, LONG, MANY_STOPS, SOME_STOPS = 0.5, 70, 0.25, 0.1


@dataclass
class Block:
    text: str
    linked: int
    outside: bool
    part: int  # the innermost article or main element, 0 outside any
    form: int  # the form that it lies in, 0 outside any


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order.

    A form is a side part, unless it holds most of the page's other text or an
    article: then it is wrapped around the page.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, bool, int, int]] = []  # name, outside, part, form
    text: list[str] = []
    linked = parts = links = forms = 0
    around: set[int] = set()

    def flush() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            _, outside, part, form = open_tags[-1] if open_tags else ("", False, 0, 0)
            found.append(Block(joined, linked, outside, part, form))
        text.clear()
        linked = 0

    for piece in PIECES.finditer(page):
        name = (piece[3] or "").lower()
        if not name:
            if piece[0][0] != "<" or piece[0] == "<":
                text.append(piece[0])
                linked += len(piece[0].strip()) if links else 0
            continue
        if name in BLOCK_TAGS:
            flush()
        if piece[2]:
            if name == "a":
                links = max(0, links - 1)
            # An end tag closes what was left open inside its element.
            at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if at is not None:
                del open_tags[at:]
        elif name == "a":
            links = 1
        elif name in BLOCK_TAGS and name not in VOID:
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            _, outside, part, form = open_tags[-1] if open_tags else ("", False, 0, 0)
            named = " ".join(filter(None, (value for m in NAMES.finditer(piece[4]) for value in m.groups())))
            in_article = part and name == "header"  # an article's own header has its title
            outside = outside or name in OUTSIDE_TAGS and not in_article or name not in HOLDERS and bool(named and OUTSIDE_NAMES.search(named))
            if name == "main" or name == "article" and not outside:
                parts += 1
                part = parts
                around.add(form)
            if name == "form" and not form:
                forms += 1
                form = forms
            open_tags.append((name, outside, part, form))
    flush()
    if forms:
        sizes = Counter()
        for block in found:
            sizes[block.form] += 0 if block.outside else len(block.text)
        for block in found:
            inside = block.form and block.form not in around and 2 * sizes[block.form] <= sizes.total()
            block.outside = block.outside or bool(inside)
    return found


def _stop_words(block: Block) -> tuple[int, int]:
    """How many stop words and how many words a block has."""
    words = block.text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words), len(words)


def _first_pass(block: Block, by_length: bool) -> bool | None:
    if block.outside or block.linked > MOST_LINKED * len(block.text):
        return False
    if len(block.text) < LONG:
        return None
    stops, words = _stop_words(block)
    if by_length or stops >= (SOME_STOPS if block.part else MANY_STOPS) * words:
        return True
    return None if block.part or stops >= SOME_STOPS * words else False


def _known_language(found: list[Block]) -> bool:
    """Whether the page's text outside menus and other side parts has as many stop words as prose."""
    counts = [_stop_words(block) for block in found if not block.outside and len(block.text) >= LONG and block.linked <= MOST_LINKED * len(block.text)]
    return sum(stops for stops, _ in counts) >= MANY_STOPS * sum(words for _, words in counts)


def main_text(page: str) -> str:
    """The page's content blocks, joined by empty lines."""
    found = blocks(page)
    unknown, marked = not _known_language(found), any(block.part for block in found)
    first = [_first_pass(block, unknown and (bool(block.part) or not marked)) for block in found]
    # The nearest decided block on either side; blocks outside the article say nothing about those inside it.
    near: list[list[tuple[int, bool]]] = [[] for _ in found]
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        decided: dict[int, int] = {}
        for i in order:
            if first[i] is None and found[i].part in decided:
                j = decided[found[i].part]
                near[i].append((abs(i - j), not first[j]))
            elif first[i] is not None and not found[i].outside:
                decided[found[i].part] = i
    kept = []
    for block, label, sides in zip(found, first, near, strict=True):
        if label is None:
            label = not min(sides)[1] if sides else bool(block.part)
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page and its number of characters.

    The text is empty if a page has no content; null counts as an empty page.
    Broken markup, unclosed tags and text outside any tag are read as far as
    they go. Repeated pages give repeated rows, other columns are not read.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch["html"]]
            lengths = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    ids = pages.select("page_id", "url")
    return pages.select("page_id", "url", "html").mapInArrow(extracted, widened(ids, "text string, n_chars long"))
