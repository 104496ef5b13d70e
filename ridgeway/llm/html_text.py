"""Extract the main text of web pages by scoring the element tree.

Every paragraph passes points to the elements around it, more for long texts and for
commas.  Elements made up of links lose points.  The best element is the article.  What
stands around it and is not mostly links belongs to it as well: on pages with a main
element all that is in there, on others further article elements next to it, and on pages
without such tags everything.  Articles whose headline is a link are other stories.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that start a block of their own.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
# Elements without content.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
NOT_TEXT = set(
    "aside audio button canvas datalist dialog footer form header head iframe input menu nav noscript object option "
    "script select style svg template textarea title video".split()
)
# Words in class, id or role that mark such elements, whole or as parts joined by - or _.
NOT_TEXT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|"
    r"discussion|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|"
    r"popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# Such words that also name parts of an article, if other words stand beside them.
TEXT_NAMES = {"menu", "search", "share", "sharing", "social"}
# Start tags that end an open element of these kinds.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SENTENCE_ENDS = set(".!?:;\u2026\"')\u201d\u00bb")
LISTS = {"ul", "ol", "dl", "table", "menu"}


class Element:
    """An element with its children, texts included, in page order."""

    __slots__ = (
        "tag", "parent", "children", "dropped", "points", "block", "article", "inside",
        "size", "linked", "article_size", "sentences", "elsewhere",
    )

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Element | str] = []
        self.points = 0.0
        # The nearest block and the outermost article that this element is or stands in.
        self.block: Element = self if parent is None or tag in BLOCKS else parent.block
        outer = parent.article if parent else None
        self.article: Element | None = outer or (self if tag == "article" else None)
        self.inside: bool = tag in ("article", "main") or (parent is not None and parent.inside)
        # An article whose headline leads to another page.
        self.elsewhere = False
        self.clear()

    def clear(self) -> None:
        self.size = self.linked = self.article_size = self.sentences = 0


class TreeBuilder(HTMLParser):
    """Build the element tree, closing what the page leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        # All elements, each after its parent, and how many of a kind are open.
        self.elements = [self.root]
        self.open: Counter[str] = Counter()
        # Elements whose names only have a marking word as a part, such as has-sidebar.
        self.unsure: list[Element] = []
        # Elements in an article with names such as share-price.
        self.parts: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_nearest({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._end_nearest(CLOSES[tag], LISTS)
        if tag in ("html", "body"):
            return
        named = dict(attrs)
        element = Element(tag, self.at)
        hidden = "hidden" in named or (named.get("aria-hidden") or "") == "true"
        # The header of an article holds its headline.
        element.dropped = hidden or (tag in NOT_TEXT and not (tag == "header" and self.at.inside))
        if tag not in ("article", "main") and not element.dropped:
            self._judge_names(element, " ".join(named.get(k) or "" for k in ("class", "id", "role")))
        self.at.children.append(element)
        self.elements.append(element)
        if tag not in EMPTY:
            self.at = element
            self.open[tag] += 1

    def _judge_names(self, element: Element, names: str) -> None:
        """Drop an element that its names mark, or note it if they leave doubt."""
        words = [w for w in re.split(r"[\s_-]+", names.lower()) if w]
        marks = {w for w in words if NOT_TEXT_NAMES.fullmatch(w)}
        if self.at.inside:
            marks.discard("header")
        if not marks:
            return
        if self.at.inside and marks <= TEXT_NAMES and len(marks) < len(set(words)):
            self.parts.append(element)
        elif any(name in marks for name in names.lower().split()):
            element.dropped = True
        else:
            self.unsure.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_nearest({tag}, set())
        else:
            self._end_nearest({tag}, BLOCKS)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _end_nearest(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest open element of ``tags``, if none of ``within`` is nearer."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.at
        while element.parent is not None:
            if element.tag in tags:
                while self.at is not element.parent:
                    self.open[self.at.tag] -= 1
                    self.at = self.at.parent
                return
            if element.tag in within:
                return
            element = element.parent


def blocks_of(top: Element) -> Iterator[tuple[Element, str, int]]:
    """The blocks below ``top`` in page order: innermost block element, text, characters in links."""
    parts: list[str] = []
    linked = 0
    stack: list[tuple[Element, int, bool]] = [(top, 0, False)]

    def block(owner: Element) -> Iterator[tuple[Element, str, int]]:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield owner, text, linked
        linked = 0

    while stack:
        element, place, in_link = stack.pop()
        if place == len(element.children):
            if element.tag in BLOCKS or element is top:
                yield from block(element)
            continue
        stack.append((element, place + 1, in_link))
        child = element.children[place]
        if isinstance(child, str):
            parts.append(child)
            linked += len(child.strip()) if in_link else 0
        elif child.tag == "br":
            parts.append(" ")
        elif not child.dropped:
            if child.tag in BLOCKS:
                yield from block(element.block)
            stack.append((child, 0, in_link or child.tag == "a"))


def add_up(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Give each element the sizes of all blocks in it."""
    for element in elements:
        element.clear()
    for owner, text, linked in blocks:
        owner.size += len(text)
        owner.linked += linked
        owner.article_size += (len(text) - linked) * owner.inside
        owner.sentences += 2 * linked < len(text) and (owner.tag in HEADINGS or text[-1] in SENTENCE_ENDS)
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.size += element.size
            element.parent.linked += element.linked
            element.parent.article_size += element.article_size
            element.parent.sentences += element.sentences


def drop_unsure(builder: TreeBuilder) -> None:
    """Drop doubtful elements that hold neither most of the article nor, within it, sentences.

    The article is the text in article and main elements, or all text of a page without them.
    """
    add_up(builder.elements, list(blocks_of(builder.root)))
    root = builder.root
    for element in builder.unsure:
        if root.article_size:
            element.dropped = 2 * element.article_size <= root.article_size
        else:
            element.dropped = 2 * (element.size - element.linked) <= root.size - root.linked
    for element in builder.parts:
        element.dropped = not element.sentences or 2 * element.linked >= element.size


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by line feeds, or an empty text."""
    builder = TreeBuilder()
    builder.feed(html)
    if not re.match("<[a-zA-Z!/?]", builder.rawdata):  # else the page ends within a tag or comment
        builder.close()
    if builder.unsure or builder.parts:
        drop_unsure(builder)
    blocks = list(blocks_of(builder.root))
    if not blocks:
        return ""
    add_up(builder.elements, blocks)
    scored: list[Element] = []
    for owner, text, linked in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        # A paragraph's points go to its parent, half to the next one up, then a third.
        element, share = (owner.parent or owner) if owner.tag not in ("div", "article", "section", "main") else owner, 1
        while element is not None and share <= 3:
            if not element.points:
                scored.append(element)
            element.points += points / share
            element, share = element.parent, share + 1
        if owner.tag in HEADINGS and 2 * linked >= len(text) and owner.article:
            owner.article.elsewhere = True
    # Where article or main elements hold most of the text, the best element is one of those or in one.
    most = (builder.root.size - builder.root.linked) / 2
    if sum(len(text) - linked for owner, text, linked in blocks if owner.article) > most:
        scored = [e for e in scored if e.article]
    elif builder.root.article_size > most:
        scored = [e for e in scored if e.inside]
    best = max(scored, key=lambda e: e.points * (1 - e.linked / max(1, e.size)))
    return "\n".join(_article_blocks(builder.elements, blocks, best))


def _article_blocks(elements: list[Element], blocks: list[tuple[Element, str, int]], best: Element) -> Iterator[str]:
    """The blocks in ``best`` or the article that it stands in, and those around that belong to it."""
    tagged = best.inside
    if best.article:
        best = best.article
    while tagged and best.tag not in ("article", "main"):
        best = best.parent
    # Ancestors of the best element, up to the main one if there is any.
    around: list[Element] = []
    element = best
    while element.parent is not None and element.tag != "main":
        element = element.parent
        around.append(element)
    in_main = bool(around) and around[-1].tag == "main"
    if tagged and not in_main:
        around = around[:1]
    path = set(map(id, around))
    # The child of such an ancestor that each element stands in.
    branches: dict[int, Element] = {}
    for element in elements:
        if element is best or (id(element.parent) in path and id(element) not in path):
            branches[id(element)] = element
        elif id(element.parent) in branches:
            branches[id(element)] = branches[id(element.parent)]

    for owner, text, linked in blocks:
        branch = branches.get(id(owner))
        if branch is best:
            yield text
        elif branch is None:
            if id(owner) in path and (in_main or not tagged) and 2 * linked < len(text):
                yield text
        elif tagged and not in_main and branch.tag != "article":
            continue
        elif owner.article and owner.article.elsewhere:
            continue
        elif (branch.tag in HEADINGS and not tagged) or 2 * branch.linked < branch.size:
            yield text


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.  Menus,
    headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles
    are left out; everything else in the article is kept.

    A null or empty page, or one without text, gives an empty text.  Repeated rows give
    repeated results, other columns are ignored, and an empty table gives an empty one.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kept = pages.select("page_id", "url", "html")
    kinds = dict(kept.dtypes)
    return kept.mapInArrow(extract, f"page_id {kinds['page_id']}, url string, text string, n_chars bigint")
