"""Main text of web pages by composite text density.

Every element gets its density: characters outside links for each tag in it.  The element
whose children's densities sum highest is the core of the page; the lowest density on the
path from it up to the body is the least that other parts need to be taken along.  A core
within an ``article`` or ``main`` element stands for all of it and for other articles beside it.
Without these, the article's
container reaches from the core up to where links outweigh the text that would be added; all in
it is taken, and above it whatever isn't mostly links.

Elements whose name, role, class or id marks them as something else than the article (menus,
footers, sidebars, adverts, notices, forms, reader comments, scripts) never count.  A page
header goes too, while a header inside the article stays.  A class marks an element only if its
whole name does (``cookie-notice``, not ``has-sidebar``).  Two kinds of marks are not believed: a
loose one, such as a form or widget around most of the page's text, unless an ``article`` or ``main``
stands beside it; and any mark on the longest part of a page that has no unmarked text.

Character references are decoded, white space within a block becomes one space, and blocks
are joined by an empty line.  Null or empty pages, and pages without text, give an empty
text; markup that is cut off or badly nested is read as far as it goes.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)", re.I | re.S)
_ATTR = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++))?")
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
SCOPES = frozenset("article aside body blockquote div dl main nav ol section table ul".split())
#: Elements that end at the next of their kind.
REPEATED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
DROPPED = frozenset("aside button dialog footer form head menu nav select".split())
#: Words of a class, id or role that mark something else than the article.
MARKS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice notices overlay pager pagination paywall "
    "popup promo promoted promotion related replies search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget".split())
#: Marks that also occur on elements around a whole page.
LOOSE = frozenset("alert banner form header hidden modal overlay paywall widget".split())
#: Words that may stand beside these in a name without changing what it marks.
PLACES = frozenset("area bar block bottom box container left link links list main page posts primary "
                   "right secondary section site slot top wrap wrapper".split())


def _marks(attrs: str) -> set[str]:
    """The words by which its attributes mark an element as something else than the article."""
    for name, value in _ATTR.findall(attrs):
        name = name.lower()
        if name == "hidden":
            return {"hidden"}
        if name in ("class", "id", "role"):
            for whole in value.strip("\"'").lower().split():
                words = set(_WORD.findall(whole))
                if words & MARKS and words <= MARKS | PLACES:
                    return words & MARKS
    return set()


class _Page:
    """The elements of a page in document order, and its blocks of text."""

    def __init__(self) -> None:
        self.parent, self.tag, self.within = [-1], ["#page"], [False]
        self.marks: list[set[str]] = [set()]
        self.chars, self.linked, self.tags = [0], [0], [1]
        self.dropped: list[bool] = []
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []
        self.open, self.links, self.words = [0], 0, []
        #: Depths of the open elements by name, of those that end an inner search, and of blocks.
        self.depths: dict[str, list[int]] = defaultdict(list)

    def flush(self) -> None:
        if self.words:
            self.blocks.append((self.open[-1], self.words))
        self.words = []

    def start(self, tag: str, attrs: str) -> None:
        if tag not in INLINE:
            self.flush()
            last = max(map(self.last, REPEATED.get(tag, {"p"})))
            if last > max(self.last("#scope"), self.last("tr") if tag in ("td", "th") else 0):
                self.close(last)
        if tag in VOID:
            self.tags[self.open[-1]] += 1
            if tag == "br":
                self.words.append((self.open[-1], " "))
            return
        above = self.open[-1]
        if tag in DROPPED or tag == "header" and not self.within[above]:
            self.marks.append({tag})
        else:
            self.marks.append(set() if tag in ("html", "body") else _marks(attrs))
        for name in self.names(tag):
            self.depths[name].append(len(self.open))
        self.parent.append(above)
        self.tag.append(tag)
        self.within.append(self.within[above] or tag in ("article", "main"))
        self.chars.append(0)
        self.linked.append(0)
        self.tags.append(1)
        self.open.append(len(self.tag) - 1)
        self.links += tag == "a"

    @staticmethod
    def names(tag: str) -> list[str]:
        return [tag, *["#scope"] * (tag in SCOPES), *["#block"] * (tag not in INLINE)]

    def last(self, name: str) -> int:
        """The depth of the innermost open element of a name, or 0."""
        return self.depths[name][-1] if self.depths.get(name) else 0

    def close(self, depth: int) -> None:
        for k in self.open[depth:]:
            self.links -= self.tag[k] == "a"
            for name in self.names(self.tag[k]):
                self.depths[name].pop()
        del self.open[depth:]

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        depth = self.last(tag)
        if depth and not (tag in INLINE and self.last("#block") > depth):
            self.close(depth)

    def text(self, raw: str) -> None:
        text = html.unescape(raw)
        self.words.append((self.open[-1], text))
        n = len(text) - sum(map(str.isspace, text))
        self.chars[self.open[-1]] += n
        self.linked[self.open[-1]] += n if self.links else 0

    def drop(self) -> None:
        """Decide which elements don't count, once the whole page is known."""
        n = len(self.tag)
        text = [c - a for c, a in zip(self.chars, self.linked)]
        holds = [tag in ("article", "main") for tag in self.tag]
        under = [bool(m) for m in self.marks]
        #: The nearest marked element around each one (itself included), and the text right in it.
        around, own = [0] * n, text[:1] + [0] * (n - 1)
        for k in range(1, n):
            under[k] = under[k] or under[self.parent[k]]
            around[k] = k if self.marks[k] else around[self.parent[k]]
            own[around[k]] += text[k]
        beside = any(h and not u for h, u in zip(holds, under))
        for k in range(n - 1, 0, -1):
            text[self.parent[k]] += text[k]
            holds[self.parent[k]] |= holds[k]
        believed = [bool(m) for m in self.marks]
        longest = [0] * n  # the longest marked element right in a marked one, or in the page
        for k in range(1, n):
            if believed[k]:
                if self.marks[k] <= LOOSE and 2 * text[k] > text[0] and (holds[k] or not beside):
                    believed[k] = False
                    own[around[self.parent[k]]] += own[k]
                best = longest[around[self.parent[k]]]
                if text[k] > (text[best] if best else 0):
                    longest[around[self.parent[k]]] = k
        k = 0
        while not own[k] and longest[k]:
            k = longest[k]
            believed[k] = False
        self.dropped = [False] * n
        for k in range(1, n):
            self.dropped[k] = self.dropped[self.parent[k]] or believed[k]


def _core(page: _Page) -> tuple[list[int], list[float], bool]:
    """The path from the core up to the page, the density of each element, and whether the core
    is in an ``article`` or ``main`` element."""
    n = len(page.tag)
    for k in range(n - 1, 0, -1):
        if not page.dropped[k]:
            for total in (page.chars, page.linked, page.tags):
                total[page.parent[k]] += total[k]
    density = [(c - a) / t for c, a, t in zip(page.chars, page.linked, page.tags)]
    sums = [0.0] * n
    for k in range(1, n):
        if not page.dropped[k]:
            sums[page.parent[k]] += density[k]
    core = max(range(n), key=lambda k: (sums[k], -k))
    path = [core]
    while path[-1]:
        path.append(page.parent[path[-1]])
    whole = [k for k in path if page.tag[k] in ("article", "main")]
    if whole:
        path = path[path.index(whole[-1]):]
    return path, density, bool(whole)


def _container(page: _Page, path: list[int]) -> int:
    """The place on the path of the highest element to which no step adds more links than text."""
    for at, (inner, outer) in enumerate(zip(path, path[1:])):
        linked = page.linked[outer] - page.linked[inner]
        if 2 * linked > page.chars[outer] - page.chars[inner]:
            return at
    return len(path) - 1


def main_text(markup: str | None) -> str:
    """The main text of one page."""
    page = _Page()
    for m in _TOKEN.finditer(markup or ""):
        if m["text"]:
            page.text(m["text"])
        elif m["tag"]:
            (page.end if m["end"] else lambda t: page.start(t, m["attrs"]))(m["tag"].lower())
    page.flush()
    page.drop()
    path, density, whole = _core(page)
    least = min(density[k] for k in path)
    above_container = set(path[1:] if whole else path[_container(page, path) + 1:])
    taken = [False] * len(page.tag)
    for k in path:
        taken[k] = True
    for k, above in enumerate(page.parent):
        if not taken[k]:
            fits = (density[k] >= least or whole and page.tag[k] in ("article", "main")
                    or not whole and 2 * page.linked[k] <= page.chars[k])
            taken[k] = taken[above] and not page.dropped[k] and (above not in above_container or fits)
    blocks = (" ".join("".join(text for at, text in words if not page.dropped[at]).split())
              for k, words in page.blocks if taken[k])
    return "\n\n".join(filter(None, blocks))


def main_text_of(markup: str | Column) -> Column:
    """The main text of each page of a column."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in pages:
            yield pd.Series([main_text(x) for x in part], dtype=object)

    return extract(markup)
