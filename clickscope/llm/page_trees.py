"""Web pages as trees of text blocks, and the alignment of such trees by simple tree matching.

A page becomes a tree of block elements whose leaves are stretches of text. What never belongs to an article
(scripts, menus, forms and the like) is left out while reading. Inline elements don't interrupt a text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import xxhash

TEXT = "#text"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
#: Elements that hold no article text, wherever they stand. A header counts only outside an article.
LEFT_OUT = frozenset("applet aside audio button canvas dialog footer form head iframe menu nav noscript object script "
                     "select style svg template textarea title video".split())
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Elements that a start tag of the same group ends, unless one of the second group opened in between.
ENDED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
#: Elements nested deeper count as part of the one at this depth.
MOST_DEPTH = 60
#: Different pages that a slot remembers having seen.
SEEN = 8

_WORD = re.compile("[a-z]+")


@dataclass(slots=True)
class Shape:
    """A node of a tree that stands for one or more aligned page trees.

    A text slot has the digests of the texts that are ``common`` to all pages with this slot, some of the pages
    it was ``seen`` on, and how many of its characters are links.
    """

    label: str
    kids: list[Shape] = field(default_factory=list)
    common: frozenset[int] = frozenset()
    seen: frozenset[int] = frozenset()
    chars: int = 0
    linked: int = 0

    def dump(self) -> list:
        return [self.label, [kid.dump() for kid in self.kids], sorted(self.common), sorted(self.seen), self.chars, self.linked]

    @staticmethod
    def load(stored: list) -> Shape:
        label, kids, common, seen, chars, linked = stored
        return Shape(label, [*map(Shape.load, kids)], frozenset(common), frozenset(seen), chars, linked)


def _matching(xs: list[Shape], ys: list[Shape]) -> tuple[int, list[tuple[int, int]]]:
    """The largest number of nodes that two lists of trees share in order, and the pairs of roots that give it."""
    if [x.label for x in xs] == [y.label for y in ys]:
        return 1, [(i, i) for i in range(len(xs))]
    best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    worth = {}
    for i in reversed(range(len(xs))):
        for j in reversed(range(len(ys))):
            best[i][j] = max(best[i + 1][j], best[i][j + 1])
            if xs[i].label == ys[j].label:
                worth[i, j] = 1 + _matching(xs[i].kids, ys[j].kids)[0]
                best[i][j] = max(best[i][j], worth[i, j] + best[i + 1][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(xs) and j < len(ys):
        if (i, j) in worth and best[i][j] == worth[i, j] + best[i + 1][j + 1]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return best[0][0], pairs


def align(xs: list[Shape], ys: list[Shape]) -> list[tuple[int, int]]:
    """Pairs of places in ``xs`` and ``ys`` whose trees match, in order."""
    return _matching(xs, ys)[1]


def merge(a: Shape, b: Shape, same_page: bool = False) -> Shape:
    """One tree for two with the same root label; texts stay common if both have them, or either on the ``same_page``."""
    if a.label == TEXT:
        return Shape(TEXT, [], a.common | b.common if same_page else a.common & b.common,
                     frozenset(sorted(a.seen | b.seen)[:SEEN]), a.chars + b.chars, a.linked + b.linked)
    kids, i, j = [], 0, 0
    for x, y in [*align(a.kids, b.kids), (len(a.kids), len(b.kids))]:
        kids += a.kids[i:x] + b.kids[j:y]
        if x < len(a.kids):
            kids.append(merge(a.kids[x], b.kids[y], same_page))
        i, j = x + 1, y + 1
    return Shape(a.label, kids)


def digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


@dataclass(slots=True)
class Element:
    """A block of a page: its tag, its parts in order, and these grouped into runs of neighbours of one kind."""

    tag: str
    parts: list = field(default_factory=list)
    runs: list = field(default_factory=list)
    shape: Shape | None = None


class PageTree(HTMLParser):
    """The tree of one page; ``root`` is complete after the whole page was fed and closed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("body")
        self._open = [self.root]            # blocks
        self._inline: list[str] = []        # inline elements inside the innermost block
        self._hidden: list[str] = []        # open elements from the outermost one that is left out
        self._text, self._linked = [], 0
        self.feed(html)
        self.close()
        while self._open:
            self._end_block()
        longest = max(self._texts(self.root), key=len, default="")
        self._stamp(self.root.shape, frozenset([digest(longest)]))

    def _end_text(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self._open[-1].parts.append((text, Shape(TEXT, [], frozenset([digest(text)]), frozenset(), len(text), self._linked)))
        self._text, self._linked = [], 0

    def _end_block(self) -> None:
        self._end_text()
        self._inline = []
        block = self._open.pop()
        kinds = groupby(block.parts, key=lambda part: part[1].label)
        for _, members in kinds:
            members = [*members]
            shape = members[0][1]
            for _, other in members[1:]:
                shape = merge(shape, other, same_page=True)
            block.runs.append((shape, [part for part, _ in members]))
        block.shape = Shape(block.tag, [shape for shape, _ in block.runs])
        if self._open and block.parts:
            self._open[-1].parts.append((block, block.shape))

    def _texts(self, block: Element):
        for part, _ in block.parts:
            yield from [part] if isinstance(part, str) else self._texts(part)

    def _stamp(self, shape: Shape, page: frozenset[int]) -> None:
        shape.seen = page
        for kid in shape.kids:
            self._stamp(kid, page)

    def _end_through(self, tags: set[str], stop: set[str]) -> None:
        """End the innermost open block with one of ``tags`` and all inside it, if no ``stop`` lies in between."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._end_block()
                return
            if self._open[depth].tag in stop:
                return

    def _surrounds(self, tag: str, attrs: list) -> bool:
        """Whether an element belongs to the page around the article."""
        if tag in ("body", "html", "main"):
            return False
        inside = any(block.tag in ("article", "main") for block in self._open)
        words = {word for name, value in attrs if name in ("class", "id", "role") and value
                 for word in _WORD.findall(value.lower())}
        return (tag in LEFT_OUT or not words.isdisjoint(SURROUNDINGS) or any(name == "hidden" for name, _ in attrs)
                or not inside and (tag == "header" or "header" in words and words.isdisjoint({"article", "entry", "post"})))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        block = tag not in INLINE and tag not in VOID
        if self._hidden and (tag == "body" or block and self._hidden[-1] == "p"
                             or tag in ENDED_BY and self._hidden[-1] in ENDED_BY[tag][0]):
            self._hidden.pop()
            if tag == "body":
                self._hidden = []
        if self._hidden:
            if tag not in VOID:
                self._hidden.append(tag)
        elif tag in VOID:
            if tag in ("br", "hr"):
                self._end_text()
        elif self._surrounds(tag, attrs):
            if block:
                self._end_text()
            self._hidden.append(tag)
        elif not block:
            self._inline.append(tag)
        elif tag not in ("html", "body"):
            self._end_through({"p"}, {"table", "td", "th"})
            if tag in ENDED_BY:
                self._end_through(*ENDED_BY[tag])
            self._end_text()
            if len(self._open) < MOST_DEPTH:
                self._open.append(Element(tag))
                self._inline = []

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)    # a slash doesn't end an element that can have content

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag in self._hidden:
                while self._hidden.pop() != tag:
                    pass
                return
            if tag not in ("article", "main", "body", "html"):
                return
            self._hidden = []               # never ended, so it ends with what holds it
        if tag in INLINE:
            if tag in self._inline:
                self._inline.remove(tag)
        else:
            self._end_text()
            self._end_through({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if "a" in self._inline:
                self._linked += len(data)
