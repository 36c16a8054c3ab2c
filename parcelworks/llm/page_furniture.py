"""Detect page boilerplate that could be mistaken for article text."""

from __future__ import annotations

from parcelworks.llm.page_tree import Page

_WRAPPER_TEXT_RATIO = 0.8
_MAX_BYLINE_LENGTH = 48
_POST_TAGS = frozenset("article div li".split())
_SECTION_HEADING_TAGS = frozenset("h1 h2 h3".split())


def find_boilerplate(page: Page, direct_char_counts: list[int]) -> list[bool]:
    """Return a mask of hidden elements, marked boilerplate and likely comment threads, including descendants.

    Markup hints are unreliable, so they are ignored for an element that wraps the title and most of the text.
    """
    elements = page.elements
    lengths = page.totals(direct_char_counts)
    title_counts = page.totals(
        element.tag in ("h1", "main") and not element.hidden for element in elements
    )
    is_boilerplate = [False] * len(elements)
    chars_since_title = 0
    has_title = False
    for idx, element in enumerate(elements[1:], 1):
        wraps_page = (
            title_counts[idx]
            and element.tag != "header"
            and lengths[idx] > _WRAPPER_TEXT_RATIO * lengths[0]
        )
        is_boilerplate[idx] = (
            element.hidden
            or is_boilerplate[element.parent]
            or (element.suspect and not wraps_page)
            or (
                chars_since_title > 0
                and not title_counts[idx]
                and _is_comment_thread(page, lengths, idx)
            )
        )
        if element.tag == "h1" and not is_boilerplate[idx]:
            chars_since_title, has_title = 0, True
        elif has_title and not is_boilerplate[idx]:
            chars_since_title += direct_char_counts[idx]
    return is_boilerplate


def _is_comment_thread(page: Page, lengths: list[int], idx: int) -> bool:
    """Check whether an element consists almost entirely of uniform posts: a short byline, then a body."""
    elements = page.elements
    posts = [
        child
        for child in page.children(idx)
        if elements[child].tag in _POST_TAGS and lengths[child]
    ]
    if (
        len(posts) < 2
        or lengths[idx] - sum(lengths[post] for post in posts) > _MAX_BYLINE_LENGTH
    ):
        return False
    byline_signatures = set()
    for post in posts:
        parts = [part for part in page.children(post) if lengths[part]]
        if len(parts) < 2 or lengths[parts[0]] > _MAX_BYLINE_LENGTH:
            return False
        byline, body = (
            _element_signature(page, part)
            for part in (parts[0], max(parts[1:], key=lengths.__getitem__))
        )
        if (
            byline == body
            or byline[0] in _SECTION_HEADING_TAGS
            or body[0] not in ("p", "div")
        ):
            return False
        byline_signatures.add(byline)
    return len(byline_signatures) == 1


def _element_signature(page: Page, idx: int) -> tuple[str, str, bool]:
    element = page.elements[idx]
    return element.tag, element.classes, element.end > idx + 1
