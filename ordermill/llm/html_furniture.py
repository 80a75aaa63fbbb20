"""Detect boilerplate from a page's own markup and captions."""

import re
from collections.abc import Iterator, Mapping
from itertools import accumulate

from ordermill.llm.html_template import ParsedPage
from ordermill.llm.html_tokens import COMMENT_WORDS, HEADINGS, Element, Token

# Captions that introduce comments, related links or ads. Matched against a token's full text.
CAPTION = re.compile(
    r"""(?: (?:\d+\s | readers?'?\s | user\s)? comments | \d+\s(?:comment|replies|responses)
    | leave\sa\s(?:comment|reply) | related\s(?:articles|posts|stories) | advertisement | sponsored
    ) (?:\s\(\d+\))? :?""",
    re.IGNORECASE | re.VERBOSE,
)


def find_boilerplate(
    page: ParsedPage, content_root: Mapping[Element, Element | None]
) -> set[Element]:
    """Return elements marked or captioned as boilerplate and their descendants, except titles.

    `content_root` maps each element to its enclosing `article` or `main` element, if any.
    """
    tokens = page.tokens
    prose_lengths = _BlockTotals(len(token.text) - token.linked for token in tokens)
    content_hints = _BlockTotals(
        token.element.tag in ("article", "h1", "main") for token in tokens
    )
    paragraphs = _BlockTotals(token.element.tag == "p" for token in tokens)
    page_titles = _BlockTotals(
        token.element.tag == "h1" and len(token.text) > token.linked and not eq_class
        for token, eq_class in zip(tokens, page.printed_by)
    )
    has_template = any(page.printed_by)

    def contains_most_prose(element: Element) -> bool:
        return 2 * prose_lengths[element] > prose_lengths[tokens[0].element]

    def is_article_wrapper(element: Element) -> bool:
        has_content = (
            content_hints[element]
            and paragraphs[element]
            and contains_most_prose(element)
        )
        return has_content and not COMMENT_WORDS & element.names

    def is_article_header(element: Element) -> bool:
        has_title = page_titles[element] and (has_template or element.depth > 1)
        is_header = element.tag == "header" or "header" in element.names
        is_short = 2 * paragraphs[element] <= paragraphs[tokens[0].element]
        return is_header and (content_root[element] or (has_title and is_short))

    captioned = {
        element
        for position, token in enumerate(tokens)
        if CAPTION.fullmatch(token.text)
        for element in _find_captioned_blocks(tokens, position)
        if not content_hints[element]
        and (token.element.tag in HEADINGS or not contains_most_prose(element))
    }
    boilerplate, header_elements = set(), set()
    for element in page.elements():
        if element.parent in boilerplate or element in captioned:
            boilerplate.add(element)
        elif element.is_furniture and is_article_header(element):
            header_elements.add(element)
        elif element.is_furniture and not is_article_wrapper(element):
            boilerplate.add(element)
        elif element.parent in header_elements:
            header_elements.add(element)
    return boilerplate | {
        element for element in header_elements if element.tag not in HEADINGS
    }


def find_container_starting_at(tokens: list[Token], position: int) -> Element | None:
    """Return the div or section that starts with the text at `position` and has more content."""
    for distance, element in enumerate(tokens[position].element.lineage(), 1):
        if element.start < position - distance:
            break
        if element.stop > position + distance + 1:
            return element if element.tag in ("div", "section") else None
    return None


def _find_captioned_blocks(tokens: list[Token], position: int) -> Iterator[Element]:
    """Yield the container a caption starts, or else its heading and siblings until prose resumes."""
    caption = tokens[position].element
    if container := find_container_starting_at(tokens, position):
        yield container
    elif caption.tag in HEADINGS:
        following = tokens[caption.stop].element
        if following.tag != "p":
            yield caption
        while following.parent is caption.parent and following.tag not in HEADINGS | {
            "p"
        }:
            yield following
            following = tokens[following.stop].element


class _BlockTotals:
    """Prefix sums of per-token values, for looking up the total within any element."""

    def __init__(self, values: Iterator[int]):
        self._before = [0, *accumulate(values)]

    def __getitem__(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.start]
