"""A small element tree for web pages, with the features of each element."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without readable text.
SILENT = frozenset("head script style noscript template svg iframe object canvas select textarea button".split())
#: An opening tag of the key ends an open element of the values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "body": {"head"}}
HOLDS = frozenset("ul ol dl table select article section div body td th main aside".split())

#: Words in class, id and role attributes that name what surrounds an article.
AROUND = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer form
    header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted
    recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that name the article itself.
WITHIN = frozenset("article body content entry main post story text".split())
AROUND_TAGS = frozenset("nav header footer aside form menu dialog".split())
WITHIN_TAGS = frozenset("article main".split())


class Element:
    __slots__ = ("tag", "words", "parts", "parent")

    def __init__(self, tag: str, words: frozenset[str], parent: Element | None):
        self.tag, self.words, self.parent = tag, words, parent
        self.parts: list[Element | str] = []

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", frozenset(), None)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if tag == "p" or tag not in INLINE:
            self._end({"p"})
        if tag in ENDS:
            self._end(ENDS[tag])
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        words = frozenset(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower())) if named else frozenset()
        element = Element(tag, words, self.at)
        self.at.parts.append(element)
        if tag not in VOID:
            self.at = element

    def _end(self, tags: set[str]) -> None:
        """Close the nearest open element of these kinds, if nothing that holds its own stands between."""
        at = self.at
        while at.parent and at.tag not in HOLDS:
            if at.tag in tags:
                self.at = at.parent
                return
            at = at.parent
        if at.tag in tags and at.parent:
            self.at = at.parent

    def handle_endtag(self, tag: str) -> None:
        at = self.at
        while at.parent:
            if at.tag == tag:
                self.at = at.parent
                return
            at = at.parent

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def _wrap_loose_text(holder: Element) -> None:
    """Put each run of text and inline elements straight inside ``holder`` into a paragraph."""
    parts, run = holder.parts, None
    holder.parts = []
    for part in parts:
        if isinstance(part, Element) and part.tag not in INLINE:
            run = None
            holder.parts.append(part)
        elif run or isinstance(part, Element) or part.strip():
            if run is None:
                run = Element("p", frozenset(), holder)
                holder.parts.append(run)
            run.parts.append(part)
            if isinstance(part, Element):
                part.parent = run


def parse_page(html: str) -> Element:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    root = builder.root
    for holder in [root, *(e for e in root.children() if e.tag == "body")]:
        _wrap_loose_text(holder)
    return root


FEATURES = ("around_tag", "within_tag", "around_words", "within_words", "above_around", "above_within", "paragraph", "heading", "list",
            "inline", "depth", "chars", "density", "link_share", "elements", "place", "siblings", "alike_siblings", "sibling_share")


def page_order(root: Element) -> list[Element]:
    """The elements in page order, without those inside silent ones."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        if element.tag not in SILENT:
            stack.extend(reversed(element.children()))
    return order


def text_sizes(order: list[Element]) -> tuple[dict[Element, int], dict[Element, int], dict[Element, int]]:
    """For each element its characters, those of them in links, and its number of elements."""
    chars, links, sizes = {}, {}, {}
    for element in reversed(order):
        n, linked, size = 0, 0, 1
        if element.tag not in SILENT:
            for part in element.parts:
                if isinstance(part, str):
                    n += len(part)
                else:
                    n, linked, size = n + chars[part], linked + links[part], size + sizes[part]
        chars[element], links[element], sizes[element] = n, n if element.tag == "a" else linked, size
    return chars, links, sizes


def page_features(order: list[Element]) -> list[tuple]:
    """The feature row of each element of a page, in time linear in the page."""
    chars, links, sizes = text_sizes(order)
    over: dict[Element | None, tuple[int, int, int]] = {None: (0, 0, -1)}
    beside: dict[Element, tuple[int, int, int]] = {order[0]: (0, 1, 1)}
    rows = []
    for element in order:
        around, within = element.tag in AROUND_TAGS, element.tag in WITHIN_TAGS
        near, far = len(element.words & AROUND), len(element.words & WITHIN)
        above_around, above_within, depth = over[element.parent]
        over[element] = (above_around + around + near, above_within + within + far, depth + 1)
        inside = element.children() if element.tag not in SILENT else []
        alike = Counter(child.tag for child in inside)
        beside.update((child, (place, len(inside), alike[child.tag])) for place, child in enumerate(inside))
        n, size = chars[element], sizes[element]
        rows.append((around, within, near, far, above_around, above_within, element.tag == "p", element.tag in ("h1", "h2", "h3", "h4"),
                     element.tag in ("ul", "ol", "li"), element.tag in INLINE, depth + 1, n, n / size, links[element] / max(n, 1), size,
                     *beside[element], n / max(chars[element.parent] if element.parent else n, 1)))
    return rows


def block_texts(root: Element, kept: set[Element]) -> list[str]:
    """Text of the kept elements, one string for each block, in page order.

    White space inside a block, line breaks included, becomes one space.
    """
    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    stack: list[Element | str | None] = [root]
    while stack:
        part = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag in INLINE:
            line.append(" " if part.tag == "br" else "")
            stack.extend(p for p in reversed(part.parts) if isinstance(p, str) and part in kept or isinstance(p, Element))
        elif part.tag not in SILENT:
            end_block()
            stack.append(None)
            stack.extend(p for p in reversed(part.parts) if isinstance(p, str) and part in kept or isinstance(p, Element))
    end_block()
    return blocks
