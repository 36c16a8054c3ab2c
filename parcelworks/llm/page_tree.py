"""Lenient HTML parser that builds a tree of elements and text nodes."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select textarea".split()
)
_ROOT_TAGS = frozenset("html head body".split())
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe".split()
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """An HTML element. Its descendants follow it in document order, up to index ``end`` (exclusive)."""

    tag: str
    parent: int
    classes: str = ""
    hidden: bool = False
    """Whether this element or an ancestor is never article text, such as a script or a navigation bar."""
    suspect: bool = False
    """Whether the tag, class or id suggests boilerplate."""
    in_link: bool = False
    in_article: bool = False
    end: int = 0


@dataclass(slots=True)
class Page:
    """A parsed page: elements in document order (body first) and text nodes as (element index, text) pairs."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1)])
    pieces: list[tuple[int, str]] = field(default_factory=list)

    def children(self, idx: int) -> Iterator[int]:
        """Yield the indices of an element's direct children."""
        child = idx + 1
        while child < self.elements[idx].end:
            yield child
            child = self.elements[child].end

    def path_to(self, idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, ending with the body."""
        path = [idx]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def totals(self, values: Iterable[int]) -> list[int]:
        """Sum per-element values over each element's subtree."""
        totals = list(map(int, values))
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating unclosed tags, unmatched tags and arbitrarily deep nesting."""
    parser = _PageParser()
    # The standard parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.close_from(0)
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._open = [0]
        self._depths: dict[str, list[int]] = {"body": [0]}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ROOT_TAGS:
            return
        if tag not in INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self._end_implied(
                {"p", *HEADING_TAGS} if tag in HEADING_TAGS else {"p"},
                {"table", *_HIDDEN_TAGS},
                tag,
            )
            self.handle_data(" ")
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag], tag)
        if tag in _VOID_TAGS:
            return
        elements = self.page.elements
        self._depths.setdefault(tag, []).append(len(self._open))
        elements.append(
            _build_element(tag, dict(attrs), self._open[-1], elements[self._open[-1]])
        )
        self._open.append(len(elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in _ROOT_TAGS:
            return
        if depth := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,)):
            crosses_block = (
                tag in INLINE_TAGS
                and self.page.elements[self._open[-1]].tag not in INLINE_TAGS
            )
            if not crosses_block:
                self.close_from(depth)
        if tag not in INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        self.page.pieces.append((self._open[-1], data))

    def close_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and all of its open descendants."""
        for idx in self._open[depth:]:
            element = self.page.elements[idx]
            element.end = len(self.page.elements)
            self._depths[element.tag].pop()
        del self._open[depth:]

    def _end_implied(
        self,
        tags_to_close: Collection[str],
        scope_tags: Collection[str],
        start_tag: str,
    ) -> None:
        is_inline = start_tag in _VOID_TAGS or start_tag in (
            "button",
            "select",
            "textarea",
        )
        if (
            not is_inline
            and (depth := self._innermost(tags_to_close))
            and depth > self._innermost(scope_tags)
        ):
            self.close_from(depth)

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )


def _build_element(
    tag: str, attributes: dict[str, str | None], parent_idx: int, parent: Element
) -> Element:
    hidden = parent.hidden or tag in _HIDDEN_TAGS or tag in _BOILERPLATE_TAGS
    likely_boilerplate = tag == "form" or (tag == "header" and not parent.in_article)
    role = attributes.get("role")
    classes = attributes.get("class") or ""
    if attributes and not hidden:
        hidden = (
            "hidden" in attributes
            or role in _BOILERPLATE_ROLES
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        identifiers = _LAYOUT_CLASS_PATTERN.sub(
            "", f"{classes} {attributes.get('id') or ''}"
        )
        words = {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers)}
        likely_boilerplate |= bool(words & _BOILERPLATE_KEYWORDS) or (
            "header" in words and not parent.in_article
        )
    in_link = parent.in_link or (tag == "a" and "href" in attributes)
    in_article = (
        parent.in_article or tag in ("article", "main") or role in ("article", "main")
    )
    return Element(
        tag, parent_idx, classes, hidden, likely_boilerplate, in_link, in_article
    )
