"""Main text of web pages by the best-scoring stretch of their markup.

A page is a sequence of words and tags. Words score for and tags against, by weights
learned from pages that mark their article; one pass finds the contiguous stretch
with the highest total, and its text is the article. Boxes that the text leaves out
score nothing where they may interrupt an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.sampling import least_hashed

#: Labelled pages that the weights are learned from at most.
LABELLED_PAGES = 1000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|$)|<[!?][^>]*>?"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)>?", re.IGNORECASE | re.DOTALL)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements inside a line of text; all others end a block.
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr img input link meta source track wbr br".split())
#: What is never part of an article, by element and by the words of its class, id or role; "has-sidebar" names no sidebar.
_ASIDE = frozenset("nav footer header aside form button select head menu dialog".split())
_ASIDE_CLASS = re.compile(r"(?:^|\s|(?<!\bhas)(?<!\bwith)(?<!\bno)[_-])(ads?|advert\w*|banner|comments?|cookies?|consent|footer|menu|nav\w*|newsletter|notice|promo|related|share|sidebar|social|subscribe)(?:$|[\s_-])", re.IGNORECASE)
#: Names of boxes inside an article: such a word by itself or with a word for a part of a page, but not "notice-period".
_PART = r"list|items?|box|slot|unit|links?|buttons?|bar|posts?|articles?|stories|signup|form|widget|section|area|block|container|wrapper|\d+"
_BOX_CLASS = re.compile(rf"(?:(?:post|article|entry|page|inline)[_-])?(ads?|advert\w*|banner|comments?|cookies?|consent|footer|menu|nav\w*|newsletter|notice|promo|related|share|sidebar|social|subscribe)(?:[_-](?:{_PART}))*", re.IGNORECASE)
#: Headings and text are never boxes, whatever their names: ids such as "related-work" are made from what they say.
_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th tr table pre blockquote figcaption".split())
#: How the names begin of those that frame a page; the others are boxes that may interrupt an article.
_FRAMES = ("nav", "menu", "head", "foot")
BOX, FRAME = 1, 2
_ARTICLE = frozenset({"article", "main"})
#: What a weight is for: a word or a tag, where it stands, and its context.
Key = tuple[bool, str, str]

#: One piece of a page: the text before a tag or None for the tag, its context, whether it lies in a marked article, and 0, BOX or FRAME.
Piece = tuple[str | None, str, bool, int]


def _kind(name: str, names: str, article: bool) -> int:
    """Whether an element is a box or frame by its name and ``names``, its classes, ids and role.

    Inside an article only names that mean nothing but a box count: a section named
    "notice-period" is part of what the article says. So is the article's own header.
    """
    if name in _ASIDE and not (article and name == "header"):
        word = name
    elif name in _TEXT:
        word = ""
    elif article:
        word = next((found[1].lower() for own in names.split() if (found := _BOX_CLASS.fullmatch(own))), "")
    else:
        found = _ASIDE_CLASS.search(names)
        word = found[1].lower() if found else ""
    return (FRAME if word.startswith(_FRAMES) else BOX) if word else 0


def pieces(html: str) -> list[Piece]:
    """Text and tags in page order, each with the innermost block element around it."""
    found: list[tuple[str | None, str, bool, int]] = []
    open_elements = [("", "", False, 0)]
    elements, parents, boxes, sizes = [""], [0], [0], [0]
    still_open = Counter()
    at = 0
    for match in _TOKEN.finditer(html):
        _, context, article, number = open_elements[-1]
        if match.start() > at:
            found.append((html[at:match.start()], context, article, number))
            sizes[number] += match.start() - at
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                found.append((" ", context, article, number))
            continue
        if match["close"]:
            while still_open[name]:  # what was left open inside ends with it; a stray tag ends nothing
                ended = open_elements.pop()[0]
                still_open[ended] -= 1
                if ended == name:
                    break
        elif name not in _VOID:
            if name in ("p", "li") and open_elements[-1][0] == name:
                open_elements.pop()  # the next one ends it
                still_open[name] -= 1
            names = " ".join(x or y or z for x, y, z in _CLASS.findall(match["rest"]))
            _, _, article, number = open_elements[-1]
            open_elements.append((name, f"{name}.{names}" if names else name, article or name in _ARTICLE, len(elements)))
            still_open[name] += 1
            elements.append(name)
            parents.append(number)
            boxes.append(_kind(name, names, article))
            sizes.append(0)
        found.append((None, name, *open_elements[-1][2:]))
    if at < len(html):
        found.append((html[at:], *open_elements[-1][1:]))
        sizes[open_elements[-1][3]] += len(html) - at
    aside = _set_aside(elements, parents, boxes, sizes)
    return [(text, context, article, aside[number]) for text, context, article, number in found]


def _set_aside(elements: list[str], parents: list[int], boxes: list[int], sizes: list[int]) -> list[int]:
    """Whether each element lies in a box or frame beside the article; what wraps the article is no box, whatever its name.

    The article is any marked one with over half the text of the longest. Without a
    mark, a form or class with over half of the page's text and all its top headings
    is a wrapper.
    """
    sizes, heads = sizes[:], [name == "h1" for name in elements]
    for number in range(len(elements) - 1, 0, -1):
        sizes[parents[number]] += sizes[number]
        heads[parents[number]] += heads[number]
    marked = [number for number, name in enumerate(elements) if name in _ARTICLE]
    marked = [number for number in marked if not boxes[number]] or marked
    longest = max((sizes[number] for number in marked), default=0)
    wraps = [False] * len(elements)
    for number in marked:
        wraps[number] = 2 * sizes[number] >= longest
    for number in range(len(elements) - 1, 0, -1):
        if not marked and (elements[number] == "form" or elements[number] not in _ASIDE):
            wraps[number] = 2 * sizes[number] > sizes[0] and heads[number] == heads[0]
        elif wraps[number]:
            wraps[parents[number]] = True
    aside = [0]
    for number in range(1, len(elements)):
        own = 0 if wraps[number] or elements[number] == "html" else boxes[number]
        aside.append(0 if elements[number] == "body" else max(own, aside[parents[number]]))
    return aside


def _keys(word: bool, place: str, context: str) -> tuple[Key, Key, Key]:
    return (word, place, context), (word, place, context.partition(".")[0]), (word, place, "")


def learn(pages: list[str]) -> dict[Key, float]:
    """Weights of words by context and of tags by name: log odds of lying in the marked article.

    They are learned apart for boxes, for all else, and for what stands in a marked
    article, so that a list there is not taken for a menu.
    """
    inside, outside = Counter(), Counter()
    for html in pages:
        for text, context, article, aside in pieces(html):
            count = 1 if text is None else len(text.split())
            if not count or article and aside:
                continue
            for place in ("aside",) if aside else ("text", "article") if article else ("text",):
                for key in set(_keys(text is not None, place, context)):
                    (inside if article else outside)[key] += count
    odds = {key: log((inside[key] + 0.5) / (outside[key] + 0.5)) for key in inside.keys() | outside.keys()}
    return {key: value if key[0] else min(value, 0) - 0.5 for key, value in odds.items()}


def _weight(weights: dict[Key, float], word: bool, context: str, article: bool, aside: int) -> float:
    if aside == BOX or article and aside:
        return 0.0
    for key in _keys(word, "aside" if aside else "article" if article else "text", context):
        if key in weights:
            return weights[key]
    return (-1.0 if aside else 1.0) if word else -0.5


def main_text(html: str, weights: dict[Key, float]) -> str:
    """Text of the stretch with the highest score: blocks in page order, one per line."""
    found = pieces(html)
    best = total = 0.0
    begin = first = last = 0
    for place, (text, context, article, aside) in enumerate(found):
        count = 1 if text is None else len(text.split())
        total += count * _weight(weights, text is not None, context, article, aside)
        if total <= 0:
            total, begin = 0.0, place + 1
        elif total > best:
            best, first, last = total, begin, place + 1
    blocks, block = [], []
    for text, _, _, aside in [*found[first:last], (None, "", False, False)]:
        if text is None:
            if line := " ".join(unescape("".join(block)).split()):
                blocks.append(line)
            block = []
        elif not aside:
            block.append(text)
    return "\n".join(blocks)


def extract(pages: DataFrame, labelled: int = LABELLED_PAGES) -> DataFrame:
    """Main text of every whole page: returns page_id, url and text, empty where there is none.

    The weights come from at most ``labelled`` pages that mark an article, chosen by a
    hash of the page; without any, all words count alike. Null pages are empty; rows
    with repeated ids are kept, other columns are ignored, and an empty table gives no rows.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[\\s>]")).select("html", F.xxhash64("html").alias("order"))
    weights = learn([row["html"] for row in least_hashed(marked, "order", labelled)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", weights) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
