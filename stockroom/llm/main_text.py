"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each with the path of tags that leads to it. Text length and punctuation are
added up for each path: article paragraphs share a path with much text and many marks per block, while menus,
captions and buttons have little. The ratios are smoothed over neighbouring blocks and fused, and blocks whose
value lies above the page's threshold are the seeds. The article is the smallest section that holds all seeds, or
the article or main element around it; headings, short paragraphs and lists within it belong to it although their own
ratios are low. Parts that are never article text (navigation, forms, scripts, ...) are left out beforehand, and so are
those whose class, id or role names such a part, unless they hold an article or most of the seeds.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
LEFT_OUT = set(
    "head title script style noscript template nav footer aside form button select textarea option label menu dialog svg "
    "math iframe object audio video canvas map".split()
)
#: Words in a class, id or role that mark such parts; those that end in * stand for all that begin so.
MARKS = set(
    "ad ads advert* adsense sponsor* promo* banner nav navbar navigation menu breadcrumb* sidebar* aside footer masthead "
    "topbar cookie* consent gdpr notice notification alert popup modal overlay newsletter subscribe signup login search "
    "share sharing social related recommended comment* disqus replies widget* toolbar pagination pager copyright "
    "complementary contentinfo".split()
)
STARTS = tuple(m[:-1] for m in MARKS if m.endswith("*"))
#: Elements that can stand in a head; any other ends it, as its end tag may be omitted.
IN_HEAD = set("html head base basefont bgsound link meta title style script noscript noframes template".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt s samp small span strike strong "
    "sub sup time tt u var br wbr img".split()
)
SECTIONS = set("html body main article section div td".split())
#: Elements that end an open one of the second kind.
ENDS = {tag: {"li"} for tag in ["li"]} | {tag: {"dt", "dd"} for tag in ["dt", "dd"]}
ENDS |= {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?。，、؟]")
WHITE = re.compile(r"[ \t\n\r\f\v\xa0]+")


class Element:
    """An element: its tag, its place among the page's elements, a number for the path to it, and its parent.

    ``left_out`` says that its text isn't read, ``marked`` that its class, id or role names it as surroundings.
    """

    def __init__(self, at: int, tag: str, path: int, parent: Element | None, left_out: bool, marked: bool = False):
        self.at, self.tag, self.path, self.parent, self.left_out, self.marked = at, tag, path, parent, left_out, marked
        self.in_part: bool = marked or (parent is not None and parent.in_part)
        self.in_article: bool = tag in ("article", "main") or (parent is not None and parent.in_article)
        self.holds_article = False


def marked(attributes: list[tuple[str, str | None]]) -> bool:
    for name, value in attributes:
        if name == "hidden":
            return True
        if name in ("class", "id", "role") and value:
            words = re.split(r"[^a-z0-9]+", value.lower())
            if any(w in MARKS or w.startswith(STARTS) for w in words if w):
                return True
    return False


class Blocks(HTMLParser):
    """Blocks of text in page order, each as its pieces with the element that holds them.

    All elements are listed in page order, parents before their children. Pages can leave any number of tags open, so
    no step looks through all open elements: ``depths`` knows where those of each tag stand.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "", 0, None, False)]
        self.open = self.elements[:]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.paths: dict[tuple[int, str], int] = {}
        self.found: list[list[tuple[Element, str]]] = []
        self.pieces: list[tuple[Element, str]] = []

    def end_block(self) -> None:
        if self.pieces:
            self.found.append(self.pieces)
            self.pieces = []

    def innermost(self, tags: set[str]) -> int:
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def pop(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` stands before it."""
        at = self.innermost(tags)
        if at and at >= self.innermost(within):
            while len(self.open) > at:
                self.depths[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.pop({"head"}, {"template"} if tag == "body" else {"template", "noscript"})
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                if tag != "wbr" and self.pieces:
                    self.pieces.append((self.pieces[-1][0], " "))
                return
        else:
            self.end_block()
            self.pop({"p"}, SECTIONS | {"table", "button"})
            if tag in ENDS:
                self.pop(ENDS[tag], {"ul", "ol", "dl", "table"})
        if tag in VOID:
            return
        above = self.open[-1]
        left_out = above.left_out or tag in LEFT_OUT or (tag == "header" and not above.in_article)
        is_part = not left_out and marked(attrs)
        if tag in ("main", "article") and not left_out and (tag == "main" or not is_part):
            # A comment or teaser may be an article too, but its class says so.
            element: Element | None = above
            while element and not element.holds_article:
                element.holds_article = True
                element = element.parent
        path = above.path if tag in INLINE else self.paths.setdefault((above.path, tag), len(self.paths) + 1)
        is_part = is_part and tag not in ("html", "body", "main", "article")
        self.depths[tag].append(len(self.open))
        self.open.append(Element(len(self.elements), tag, path, above, left_out, is_part))
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.pop({tag}, set() if tag not in INLINE else SECTIONS)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.pop({"head"}, set())
        if not self.open[-1].left_out:
            self.pieces.append((self.open[-1], data))

    def close(self) -> None:
        super().close()
        self.end_block()


def joined(found: list[list[tuple[Element, str]]]) -> list[tuple[Element, str]]:
    """The text of each block that has any, with the element that holds its first piece."""
    texts = [(pieces[0][0], WHITE.sub(" ", "".join([text for _, text in pieces])).strip(" ")) for pieces in found if pieces]
    return [(holder, text) for holder, text in texts if text]


def totals(elements: list[Element], found: list[tuple[Element, str]], values: list[int]) -> list[int]:
    """Sum of the blocks' values within each element."""
    held = [0] * len(elements)
    for (holder, _), value in zip(found, values, strict=True):
        held[holder.at] += value
    for element in reversed(elements[1:]):
        held[element.parent.at] += held[element.at]
    return held


def blocks(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All elements, and the blocks of text but for marked parts that hold neither an article nor most seeds."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    elements, found = parser.elements, joined(parser.found)
    if not found or not any(holder.in_part for pieces in parser.found for holder, _ in pieces):
        return elements, found
    chosen = seeds(found)
    held = totals(elements, found, [len(text) if seed else 0 for (_, text), seed in zip(found, chosen, strict=True)])
    # Beside an article, even a longer part such as its comments is none.
    has_article = any(seed and h.in_article and not h.in_part for (h, _), seed in zip(found, chosen, strict=True))
    stays = [True]
    for element in elements[1:]:
        most = 2 * held[element.at] > held[0] and not has_article
        stays.append(stays[element.parent.at] and (not element.marked or element.holds_article or most))
    return elements, joined([[piece for piece in pieces if stays[piece[0].at]] for pieces in parser.found]) or found


def smooth(values: np.ndarray) -> np.ndarray:
    """Gaussian mean over the nearest blocks."""
    weights = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    return np.convolve(values, weights)[2:-2] / np.convolve(np.ones(len(values)), weights)[2:-2]


def seeds(found: list[tuple[Element, str]]) -> np.ndarray:
    """Whether each block's fused path ratio lies above the page's threshold."""
    length, marks, times = Counter(), Counter(), Counter()
    for holder, text in found:
        length[holder.path] += len(text)
        marks[holder.path] += len(PUNCTUATION.findall(text))
        times[holder.path] += 1
    ratios = [np.array([total[h.path] / times[h.path] for h, _ in found]) for total in (length, marks)]
    fused = smooth(ratios[0]) * (1 + smooth(ratios[1]))
    return fused >= min(fused.std(), fused.max() / 2)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for a page without text."""
    elements, found = blocks(html or "")
    if not found:
        return ""
    held = totals(elements, found, seeds(found).astype(int).tolist())
    # From the page down, all that hold every seed.
    around = [e for e in elements if held[e.at] == held[0] and (e.tag in SECTIONS or not e.parent)]
    article = next((e for e in around if e.tag in ("article", "main")), around[-1])
    inside = [False] * len(elements)
    for element in elements[article.at :]:
        inside[element.at] = element is article or (element.parent is not None and inside[element.parent.at])
    return "\n".join(text for holder, text in found if inside[holder.at])


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of ``html``. Pages without any, null among them, get an empty text."""

    @F.pandas_udf("string")
    def of(found: pd.Series) -> pd.Series:
        return found.map(main_text, na_action=None)

    return pages.withColumn("text", of(F.col(html)))
