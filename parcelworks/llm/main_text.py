"""Main content extraction from web pages using composite text density.

Each element's density is its number of characters per tag, penalised for links. The element whose
children have the largest density sum is the core of the article, and the minimum density on the
path from the body down to it is the threshold that other content must reach (Sun, Song and Liao,
"DOM Based Content Extraction via Text Density", 2011).
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from parcelworks.llm.page_furniture import find_boilerplate
from parcelworks.llm.page_tree import HEADING_TAGS, INLINE_TAGS, Page, parse_page
from parcelworks.llm.tasks import sanitize_text

# An additional region counts as content if its density sum is at least this fraction of the largest.
_EXTRA_REGION_MIN_RATIO = 0.5
# Elements that hold prose. They can be part of an article, but never its root container.
_PROSE_TAGS = (
    HEADING_TAGS
    | INLINE_TAGS
    | frozenset("blockquote dd dl dt figcaption figure li ol p pre ul".split())
)
# Weight multiplier for the title's container, since short articles otherwise score no higher than notices.
_TITLE_BONUS = 3
_ARTICLE_TAGS = ("article", "main")
_LINK_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())


def main_text(html_col: str = "html") -> Column:
    """Extract the article text from HTML, removing boilerplate such as menus, adverts, forms, scripts and comments.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces.
    Pages of any size and depth are parsed in full, and malformed markup is tolerated. Null, empty
    and boilerplate-only pages return an empty string. Density ties go to the first region. The
    expression is evaluated per row, needs no shuffle and does not affect other columns.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py()) for page in pages], pa.string()
        )

    return arrow_udf(extract, "string")(sanitize_text(html_col))


def extract_main_text(html: str) -> str:
    """Extract the article text from a single page. See `main_text`."""
    page = parse_page(html)
    densities = TextDensities(page)
    is_content = [False] * len(page.elements)
    for region in densities.content_regions():
        is_content[region] = True
    for idx, element in enumerate(page.elements[1:], 1):
        is_content[idx] |= is_content[element.parent] and not densities.is_clutter(idx)
    fragments = (
        text if is_content[idx] else " " * densities.separates(idx)
        for idx, text in page.pieces
    )
    return " ".join("".join(fragments).split())


class TextDensities:
    """Composite text density and sum of child densities for every element of a page."""

    def __init__(self, page: Page):
        self._page, self._elements = page, page.elements
        direct_chars = [0] * len(page.elements)
        for idx, text in page.pieces:
            if not page.elements[idx].hidden:
                direct_chars[idx] += len(text.strip())
        self._dropped = find_boilerplate(page, direct_chars)
        keep_mask = [not dropped for dropped in self._dropped]
        direct_chars = [size * keep for size, keep in zip(direct_chars, keep_mask)]
        link_chars = [
            size * element.in_link for size, element in zip(direct_chars, page.elements)
        ]
        anchors = (
            element.tag == "a" and element.in_link and keep
            for element, keep in zip(page.elements, keep_mask)
        )

        self.characters = page.totals(direct_chars)
        self.link_characters = page.totals(link_chars)
        tags = [max(count - 1, 1) for count in page.totals(keep_mask)]
        self._body_link_share = self.link_characters[0] / max(self.characters[0], 1)
        self.density = list(
            map(
                self._composite,
                self.characters,
                tags,
                self.link_characters,
                page.totals(anchors),
            )
        )

        # Text directly inside a container counts as one additional child.
        self.density_sum = [
            self._composite(size, 1, link_size, 0)
            for size, link_size in zip(direct_chars, link_chars)
        ]
        for element, density in zip(page.elements[1:], self.density[1:]):
            self.density_sum[element.parent] += density
        self._title_in = self._titles()
        self._heart_of = self._hearts()
        self.threshold = min(
            self.density[idx] for idx in page.path_to(self._heart_of[0])
        )

    def content_regions(self) -> list[int]:
        """Return the indices of the article's elements: the core element and others that pass the threshold."""
        elements, core = self._elements, self._heart_of[0]
        if declared := self._declared_article(core):
            return declared
        scope = next(
            (idx for idx in self._page.path_to(core) if idx in self._title_in), 0
        )
        regions = {core, *self._companions(scope, core)}
        reachable = {0}
        for idx, element in enumerate(elements):
            if element.parent in reachable and self.density[idx] >= self.threshold:
                reachable.add(idx)
        for region in {self._heart_of[idx] for idx in reachable}:
            is_large = (
                self._weight(region)
                >= _EXTRA_REGION_MIN_RATIO * self.density_sum[core]
                > 0
            )
            # Past the end of the title's container, only link-free paragraphs can continue an article.
            if (
                is_large
                and scope < region
                and (region < elements[scope].end or self._is_running_text(region))
            ):
                regions.add(region)
        return sorted(regions)

    def is_clutter(self, idx: int) -> bool:
        """Return whether an element within the article is boilerplate or a low-density list of links."""
        mostly_links = 2 * self.link_characters[idx] > self.characters[idx]
        is_link_list = mostly_links and self._elements[idx].tag in _LINK_CONTAINER_TAGS
        return self._dropped[idx] or (
            is_link_list and self.density[idx] < self.threshold
        )

    def separates(self, idx: int) -> bool:
        """Return whether this element's text should be replaced with a space when it is removed."""
        return not self._elements[idx].hidden

    def _composite(
        self, characters: int, tags: int, link_characters: int, links: int
    ) -> float:
        if not characters:
            return 0.0
        link_penalty = (
            characters / max(characters - link_characters, 1) * link_characters
        )
        base = math.log(
            link_penalty + max(self._body_link_share * characters, 1) + math.e
        )
        inverse_link_ratio = characters / max(link_characters, 1) * tags / max(links, 1)
        return characters / tags * math.log(max(inverse_link_ratio, 1), base)

    def _declared_article(self, core: int) -> list[int]:
        """Find the semantic element, if any, that delimits the article around or within the core element."""
        elements = self._elements
        if enclosing := [
            idx for idx in self._page.path_to(core) if elements[idx].tag == "article"
        ]:
            return enclosing[-1:]
        if core in self._title_in:
            return []
        nested = (
            idx
            for idx in range(core + 1, elements[core].end)
            if elements[idx].tag in _ARTICLE_TAGS
        )
        return [
            i
            for i in nested
            if i in self._title_in or 2 * self.characters[i] > self.characters[core]
        ][-1:]

    def _companions(self, scope: int, core: int) -> list[int]:
        """Find the core element's title, the prose after it and matching siblings, even if their density is low."""
        elements = self._elements
        node = self._elements[core]
        title = self._title_in.get(scope, len(elements))
        related = [
            i
            for i in self._page.children(scope)
            if i == title or (i > title and elements[i].tag in _PROSE_TAGS)
        ]
        if core != scope and (node.classes or node.tag == "section"):
            siblings = self._page.children(node.parent)
            related += [
                i
                for i in siblings
                if (elements[i].tag, elements[i].classes) == (node.tag, node.classes)
            ]
        return [idx for idx in related if not self.is_clutter(idx)]

    def _is_running_text(self, idx: int) -> bool:
        tags = [
            self._elements[child].tag
            for child in self._page.children(idx)
            if self.characters[child]
        ]
        return len(tags) > 2 and set(tags) == {"p"} and not self.link_characters[idx]

    def _titles(self) -> dict[int, int]:
        """Map each element with an ``h1`` and other text to the child that is or wraps that heading."""
        titles: dict[int, int] = {}
        for idx, element in enumerate(self._elements):
            if element.tag == "h1" and self.characters[idx] > self.link_characters[idx]:
                while (
                    idx
                    and self.characters[self._elements[idx].parent]
                    == self.characters[idx]
                ):
                    idx = self._elements[idx].parent
                titles.setdefault(self._elements[idx].parent, idx)
        return titles

    def _hearts(self) -> list[int]:
        """Return the index of the element with the largest weighted density sum in each element's subtree."""
        best = list(range(len(self._elements)))
        sort_keys = [(self._weight(idx), -idx) for idx in best]
        for idx in range(len(best) - 1, 0, -1):
            parent = self._elements[idx].parent
            if sort_keys[best[idx]] > sort_keys[best[parent]]:
                best[parent] = best[idx]
        return best

    def _weight(self, idx: int) -> float:
        if self._elements[idx].tag in _PROSE_TAGS:
            return 0.0
        return self.density_sum[idx] * (
            _TITLE_BONUS if idx and idx in self._title_in else 1
        )
