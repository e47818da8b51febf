"""The main text of web pages by scoring their element trees.

Every stretch of text passes points for its length and commas to the elements
around it, fewer the farther up.  An element loses points by the share of its
text that is links.  The best element holds the article; neighbours that read
like a part of it are kept as well.  Menus, adverts, comments and the like are
left out beforehand by their tags, roles and names.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that are never part of an article.
LEFT_OUT = frozenset("head script style noscript template nav footer aside menu form button select textarea input label datalist dialog iframe object embed applet svg math canvas audio video map".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "html body address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup"
    " hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold a paragraph rather than a part of the page.
PARAGRAPHS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 li dt dd td th tr caption figcaption summary address".split())
#: Elements that hold a whole article.
ARTICLES = frozenset(("article", "main"))
#: A start tag ends open elements of these kinds, unless one of the second kinds lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_HOLDS_P = frozenset("article aside blockquote body button dd details div fieldset figure footer form header li main nav object section table td th".split())

#: Words in roles, ids and class names of what stands around an article.
AROUND = frozenset(
    "ad ads adv advert advertisement advertisements adverts advertising adsense banner billboard breadcrumb breadcrumbs byline-social captcha combx comment comments consent"
    " contentinfo cookie cookies copyright dialog discussion disqus donate footer footers gdpr header login masthead menu menus modal nav navbar navigation newsletter"
    " notice notices notification overlay pager pagination paywall popup popups privacy promo promotion promotions recommended related remark replies reply respond rss search"
    " share sharing shoutbox sidebar sidebars signup skip social sponsor sponsored sponsors subscribe subscription tags teaser toolbar tooltip widget widgets complementary alert".split()
)
READERS = frozenset("comment comments discussion disqus replies reply respond remark shoutbox".split())
#: Names such as "has-sidebar" speak of the page's layout.
_LAYOUT = re.compile(r"(?:has|no|with|without|is|js|page|layout)[-_]", re.I)

#: Comments, tags and declarations; one that the page never ends reaches to the page's end.
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<end>/)?(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?|<[!?/][^>]*>?""", re.I | re.S
)
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|([^\s"'<>/=]+)""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _stands_around(tag: str, rest: str, in_article: bool) -> bool:
    """Whether an element is no part of an article, by its attributes."""
    values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(rest) if m[1]}
    flags = {m[5].lower() for m in _ATTRIBUTE.finditer(rest) if m[5]}
    if "hidden" in flags | values.keys() or values.get("aria-hidden", "").lower() == "true":
        return True
    if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", values.get("style", ""), re.I):
        return True
    if tag in ("html", "body"):
        return False
    names = " ".join(values.get(a, "") for a in ("role", "id", "class")).split()
    parts = {p.lower() for name in names if not _LAYOUT.match(name) for p in _NAME_PARTS.findall(name)}
    if in_article or not parts.isdisjoint(("article", "entry", "post", "story")):
        parts.discard("header")  # the article's own, with its title
    return not parts.isdisjoint(READERS if tag in ARTICLES else AROUND)


class _Page:
    """Elements in page order with their texts.

    Element k holds elements up to ``last[k]`` and texts ``first_text[k]`` to
    ``end_text[k]``.  Links and text are counted in characters.
    """

    def __init__(self, source: str):
        self.tags, self.names, self.parents = ["html"], [""], [-1]
        self.first_text, self.end_text = [0], [0]
        self.texts: list[str] = []
        self.holders: list[int] = []  # the block around each text
        self.links = [0]  # characters in links before each text
        self.chars = [0]
        self._open: list[tuple[str, int]] = [("html", 0)]  # tags and elements; -1 for tags inside a block
        self._blocks = [0]  # open elements
        self._count = {"html": 1}
        self._left_out = 0  # depth of the outermost open element that is left out
        self._link = 0  # depth of the open link
        self._now: list[str] = []
        self._linked: list[str] = []
        self._read(source)

    def _read(self, source: str) -> None:
        at = 0
        while found := _TOKEN.search(source, at):
            self._text(source[at : found.start()])
            at = found.end()
            if not (tag := found["tag"]):
                continue
            tag = tag.lower()
            if found["end"]:
                self._end(tag)
                continue
            self._start(tag, found["rest"])
            if tag in RAW:
                close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(source, at)
                if tag not in LEFT_OUT:
                    self._text(source[at : close.start() if close else len(source)])
                at = close.end() if close else len(source)
                self._end(tag)
        self._text(source[at:])
        while self._open:
            self._pop()

    def _text(self, text: str) -> None:
        if text and not self._left_out:
            text = html.unescape(text)
            self._now.append(text)
            if self._link:
                self._linked.append(text)

    def _flush(self) -> None:
        """End a block of text."""
        text = " ".join("".join(self._now).split())
        if text:
            self.texts.append(text)
            self.holders.append(self._blocks[-1])
            self.chars.append(self.chars[-1] + len(text))
            self.links.append(self.links[-1] + len(" ".join("".join(self._linked).split())))
        self._now, self._linked = [], []

    def _start(self, tag: str, rest: str) -> None:
        if tag in ("html", "body") and self._count.get(tag):
            return
        if self._left_out:
            if tag not in VOID:
                self._push(tag, -1)
            return
        if tag in BLOCKS:
            self._close({"p"}, _HOLDS_P)
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag in BLOCKS:
            self._flush()
        if tag == "br":
            self._text(" ")
        if tag in VOID:
            return
        in_article = any(map(self._count.get, ARTICLES))
        of_site = tag == "header" and not in_article and self.tags[self._blocks[-1]] in ("html", "body")
        out = tag in LEFT_OUT or of_site or (rest.strip(" /") != "" and _stands_around(tag, rest, in_article))
        if tag in BLOCKS and not out:
            self.parents.append(self._blocks[-1])
            self._push(tag, len(self.tags))
            self.tags.append(tag)
            self.names.append(rest)
            self.first_text.append(len(self.texts))
            self.end_text.append(0)
        else:
            self._push(tag, -1)
        if out:
            self._left_out = len(self._open)
        if tag == "a" and not self._link:
            self._link = len(self._open)

    def _push(self, tag: str, element: int) -> None:
        self._open.append((tag, element))
        if element >= 0:
            self._blocks.append(element)
        self._count[tag] = self._count.get(tag, 0) + 1

    def _pop(self) -> None:
        tag, element = self._open[-1]
        if tag in BLOCKS and not self._left_out:
            self._flush()
        if element >= 0:
            self.end_text[element] = len(self.texts)
            self._blocks.pop()
        self._open.pop()
        self._count[tag] -= 1
        if len(self._open) < self._left_out:
            self._left_out = 0
        if len(self._open) < self._link:
            self._link = 0

    def _close(self, tags: set[str], within: frozenset[str] | set[str]) -> None:
        """End the innermost open element of these kinds, if none of ``within`` lies inside it."""
        if not any(map(self._count.get, tags)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth][0]
            if tag in tags:
                while len(self._open) > depth:
                    self._pop()
                return
            if tag in within:
                return

    def _end(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, frozenset() if tag in BLOCKS or self._left_out else BLOCKS)

    def link_share(self, k: int) -> float:
        a, b = self.first_text[k], self.end_text[k]
        return (self.links[b] - self.links[a]) / max(self.chars[b] - self.chars[a], 1)


def _points(page: _Page) -> list[float]:
    """Points of each element from the texts inside it."""
    points = [0.0] * len(page.tags)
    for text, holder in zip(page.texts, page.holders):
        gift = 1 + sum(map(text.count, ",،、，")) + min(len(text) / 100, 3)
        if len(text) < 25:
            continue
        level = 0
        while holder >= 0 and level < 6:
            if page.tags[holder] not in PARAGRAPHS:
                level += 1
                points[holder] += gift / (1 if level == 1 else 2 if level == 2 else 3 * level)
            holder = page.parents[holder]
    return [p * (1 - page.link_share(k)) for k, p in enumerate(points)]


def main_text(source: str) -> str:
    """The blocks of a page's article, one a line."""
    page = _Page(source)
    if not page.texts:
        return ""
    points = _points(page)
    best = max(range(len(points)), key=points.__getitem__)
    holders, k = [], best
    while k >= 0:
        if page.tags[k] in ARTICLES:
            holders.append(k)
        k = page.parents[k]
    if not holders and not points[best]:  # only short texts
        holders = [k for k, tag in enumerate(page.tags) if tag in ARTICLES][:1]
        best = 0
    if holders:
        kept = [next((k for k in holders if page.tags[k] == "article"), holders[0])]
    else:
        kept = [best]
        for k, parent in enumerate(page.parents):
            if parent == page.parents[best] and parent >= 0 and k != best and page.link_share(k) < 0.5:
                alike = (page.tags[k], page.names[k]) == (page.tags[best], page.names[best])
                if page.tags[k] in PARAGRAPHS or alike or points[k] >= 0.2 * points[best]:
                    kept.append(k)
    keep = [False] * len(page.texts)
    for k in kept:
        keep[page.first_text[k] : page.end_text[k]] = [True] * (page.end_text[k] - page.first_text[k])
    for k, tag in enumerate(page.tags):  # lists of links inside the article
        a, b = page.first_text[k], page.end_text[k]
        if tag in ("ul", "ol", "dl", "table", "div", "section") and k not in kept and b - a > 2 and page.link_share(k) > 0.5:
            keep[a:b] = [False] * (b - a)
    return "\n".join(text for text, here in zip(page.texts, keep) if here)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main text of each page.

    Returns the columns of ``pages`` without the source, then ``text``, the
    article's blocks in page order joined by line feeds, and ``n_chars``, its
    characters.  Character references are decoded, and white space inside a
    block is one space.  A null or empty source, or one without an article,
    gives an empty text.  Each row is read on its own, so repeated rows give
    equal texts.  Columns already called ``text`` or ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "") for source in batch.column(len(kept))]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*kept, "text", "n_chars"])

    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, html_col).mapInArrow(run, schema)
