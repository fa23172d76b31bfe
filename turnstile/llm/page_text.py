"""Main text of web pages by text-to-tag ratio.

A page is read once by the standard library's streaming parser, whose events fill
lines: one for each block of text between block-level tags. A line's ratio is its
text length over the tags that it took. Menus, notices and footers have short texts
and many tags, articles the reverse. The ratios are smoothed along the page by a
Gaussian, so that a short paragraph inside an article profits from its neighbours,
and a threshold set by the page's own spread clusters the lines into content and rest.

The content region is the article or main element that holds nearly all content text. If
there is none, it is the smallest element that does, widened to its parents as long as they
add nothing but content and headings, such as a title, a lead or a short section beside the
body. The region's lines are the result, short ones included.

What is cut before that:

- elements that never are main text (scripts, navigation and the like), by tag name;
- elements whose class, id or role names readers' comments, adverts, side bars or cookie
  notices, however long they are;
- forms, and elements named after other page furniture, unless they hold most of the
  content text: of the article and main elements if there are any, else of the page. Those
  wrap the main text. Headings, paragraphs and phrases are never cut for such a name.

Every step takes time in proportion to the page, however deeply its elements are nested.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is never main text.
SKIPPED = frozenset(
    "script style noscript template nav header footer aside button select textarea iframe svg head title dialog menu".split()
)
#: What may stand in a page's head; anything else starts its body.
_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind, or the end of their parent, closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Names of what is never main text, as whole words of a class, id or role.
_FOREIGN = re.compile(
    r"(?i)(?:^|[_-])(?:ads?|advert\w*|sponsor(?:ed|s)?|comments?|commentlist|respond|replies|disqus|sidebars?|"
    r"cookies?|consent|newsletter|complementary)(?:$|[_-])"
)
#: Such a word in one of these names tells how a page is laid out, not what an element holds.
_LAYOUT = re.compile(r"(?i)^(?:has|no|with|without|is|show|hide)[_-]|[_-](?:open|closed|enabled|disabled|on|off|left|right|layout)$")
#: Names of page furniture, which may also wrap the main text.
_FURNITURE = re.compile(
    r"(?i)(?:^|[_-])(?:promo\w*|banner|notice|popup|modal|subscribe|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|"
    r"footer|aside|widget|recommended|share|sharing|social|login|search|pagination|contentinfo)(?:$|[_-])|"
    r"^related(?:[_-]?(?:posts?|articles?|stories|links|content|news|items|pages|products))?$"
)
_KEPT = frozenset(("html", "body", "main", "article"))
#: Elements that are a block of text themselves, so never the region around the blocks.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary address".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIGMA = 1.0
#: Part of the content text that the content region must hold.
REGION_SHARE = 0.9


def _named(attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether an element is named after what is never main text, and after page furniture."""
    names = [word for name, value in attrs if value and name in ("class", "id", "role") for word in value.split()]
    foreign = any(_FOREIGN.search(word) and not _LAYOUT.search(word) for word in names)
    return foreign, any(_FURNITURE.search(word) for word in names)


class _Lines(HTMLParser):
    """Collects the lines of a page: text, tags, and the region that holds each.

    Regions are the elements around blocks of text, numbered as they open, so a region's
    parent has a lower number. Region 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.headings: list[bool] = []
        self.regions: list[int] = []
        self.parents = [0]
        self.whole: list[int] = []  # regions that mark an article as such
        self.doubtful: list[int] = []  # regions that go unless they wrap the main text
        # Open elements: name, region, whether its text is skipped, place of the innermost that is not inline.
        self.open: list[tuple[str, int, bool, int]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements of each name
        self.in_headings = 0
        self.parts: list[str] = []
        self.count = 0

    # How the parser steps over markup. What never ends takes the rest of the page, at once.

    def feed(self, data: str) -> None:
        self.last = data.rfind(">")
        super().feed(data)

    def _past(self, mark: str, start: int) -> int:
        end = self.rawdata.find(mark, start)
        return len(self.rawdata) if end < 0 else end + len(mark)

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self._past("-->", i + 2)

    def parse_html_declaration(self, i: int) -> int:
        return self._past(">", i + 2)

    parse_pi = parse_html_declaration

    def parse_starttag(self, i: int) -> int:
        return super().parse_starttag(i) if i < self.last else len(self.rawdata)

    def parse_endtag(self, i: int) -> int:
        return super().parse_endtag(i) if i < self.last else len(self.rawdata)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.texts.append(text)
            self.tags.append(self.count)
            self.headings.append(self.in_headings > 0)
            self.regions.append(self.open[-1][1] if self.open else 0)
            self.count = 0
        self.parts.clear()

    def _close(self, place: int) -> None:
        for tag, *_ in self.open[place:]:
            self.places[tag].pop()
            self.in_headings -= tag in _HEADINGS
        del self.open[place:]

    def _end_head(self, nested: bool = False) -> None:
        """Close the head if it is the innermost open element, or wherever it is open."""
        if self.places["head"] and (nested or self.open[-1][0] == "head"):
            self._close(self.places["head"][-1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.count += 1
        if tag not in INLINE:
            self.end_line()
        if tag not in _HEAD:
            self._end_head(tag == "body")
        if tag in VOID:
            return
        if tag in SELF_CLOSING and self.open:
            block = self.open[-1][3]
            if block >= 0 and self.open[block][0] == tag:
                self._close(block)
        around = self.open[-1] if self.open else ("", 0, False, -1)
        region, skipped = around[1], around[2] or tag in SKIPPED
        text = tag in INLINE or tag in _TEXT_BLOCKS
        if not text:
            region = len(self.parents)
            self.parents.append(around[1])
        if not skipped and tag not in ("html", "body"):
            foreign, furniture = _named(attrs)
            skipped = foreign and tag not in _HEADINGS or any(name == "hidden" for name, _ in attrs)
            if not text and tag not in _KEPT and (furniture or tag == "form"):
                self.doubtful.append(region)
            if tag in ("article", "main") and not skipped:
                self.whole.append(region)
        place = len(self.open)
        self.places[tag].append(place)
        self.in_headings += tag in _HEADINGS
        self.open.append((tag, region, skipped, around[3] if tag in INLINE else place))

    def handle_endtag(self, tag: str) -> None:
        self.count += 1
        if tag not in INLINE:
            self.end_line()
        # A phrase ends within its block, a block wherever it began.
        if self.places[tag] and (tag not in INLINE or self.places[tag][-1] > self.open[-1][3]):
            self._close(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)


class _Regions:
    """The lines of a page and sums over its regions."""

    def __init__(self, page: _Lines) -> None:
        self.texts, self.parents = page.texts, page.parents
        self.tags, self.regions = np.array(page.tags), np.array(page.regions)
        self.headings = np.array(page.headings)
        self.whole = page.whole

    def within(self, regions: list[int]) -> np.ndarray:
        """Whether each line lies in one of ``regions``."""
        inside = np.zeros(len(self.parents), bool)
        inside[regions] = True
        for number, parent in enumerate(self.parents):
            inside[number] |= inside[parent] and number > 0
        return inside[self.regions]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the lines' values in each region, inner regions included."""
        held = np.bincount(self.regions, values, len(self.parents)).tolist()
        for number in range(len(held) - 1, 0, -1):
            held[self.parents[number]] += held[number]
        return np.array(held)

    def content(self) -> np.ndarray:
        """The length of each line whose smoothed ratio makes it content, else 0."""
        sizes = np.array([len(text) for text in self.texts], float)
        ratio = _smoothed(sizes / np.maximum(self.tags, 1))
        return np.where(ratio >= min(ratio.std(), ratio.max()), sizes, 0.0)

    def drop(self, gone: np.ndarray) -> None:
        """Take out lines; their tags count towards the next line that stays."""
        upto = np.cumsum(self.tags)[~gone]
        self.texts = [text for text, out in zip(self.texts, gone.tolist(), strict=True) if not out]
        self.tags, self.regions, self.headings = np.diff(upto, prepend=0), self.regions[~gone], self.headings[~gone]


def _smoothed(values: np.ndarray) -> np.ndarray:
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    padded = np.pad(values, reach, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def _drop_furniture(page: _Regions, doubtful: list[int]) -> None:
    """Take out the lines of doubtful regions that don't hold most of the content text."""
    sizes = page.content()
    marked = page.within(page.whole)
    if sizes[marked].any():
        sizes = np.where(marked, sizes, 0.0)
    held = page.sums(sizes)
    page.drop(page.within([number for number in doubtful if 2 * held[number] <= sizes.sum()]))


def main_text(html: str) -> str:
    """The blocks of the content region, each with single spaces, joined by a space."""
    lines = _Lines()
    lines.feed(html)
    lines.close()
    lines.end_line()
    page = _Regions(lines)
    if page.texts and lines.doubtful:
        _drop_furniture(page, lines.doubtful)
    if not page.texts:
        return ""
    sizes = page.content()
    held = page.sums(sizes)
    # Regions with nearly all content text lie within each other, the innermost last.
    around = np.flatnonzero(held >= REGION_SHARE * sizes.sum())
    region = max(set(around.tolist()).intersection(page.whole), default=0)
    if not region:
        other = page.sums((sizes == 0) & ~page.headings)
        region = around[-1]
        # Widen it as long as nothing but content and headings is added.
        region = around[other[around] == other[region]][0]
    return " ".join(text for text, kept in zip(page.texts, page.within([region]).tolist(), strict=True) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` (code points) of every page.

    A NULL or empty page, or one without text, gives an empty text. Unclosed, malformed and
    cut-off markup is read as far as it goes. Repeated rows get equal results.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
