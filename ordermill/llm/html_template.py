"""Infer the template shared by pages from one site.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (SIGMOD 2003). Tokens
generated by the same part of a template occur equally often in each page, so tokens are grouped by
occurrence vector. A large, frequent group is valid if its tokens are consistently ordered and it
nests within the previously accepted groups. Slots are the gaps between the tokens of valid groups.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from ordermill.llm.html_tokens import Element, Token

MIN_TOKENS = 3
# A group found in this many pages is always frequent. For small inputs, a fraction of pages suffices.
MIN_SUPPORT_PAGES = 4
MIN_SUPPORT_SHARE = 0.25
LAYOUT_TAGS = frozenset({"div", "table", "td", "tr", "ul"})


@dataclass(frozen=True, eq=False)
class EquivalenceClass:
    """A valid token group: its page count, whether it repeats in a page, and its ordered tags."""

    pages: int
    repeats: bool
    tags: tuple[str, ...]


@dataclass(frozen=True)
class ParsedPage:
    """A page's tokens, each mapped to its equivalence class or the (class, gap) slot it fills."""

    tokens: list[Token]
    printed_by: list[EquivalenceClass | None]
    slots: list[tuple[EquivalenceClass | None, int]]

    def elements(self) -> list[Element]:
        """Return the elements in document order."""
        return [
            token.element
            for i, token in enumerate(self.tokens)
            if i == token.element.start
        ]


def apply_template(pages: Sequence[list[Token]]) -> list[ParsedPage]:
    """Infer a template from distinct pages and split each page into template tokens and slots."""
    _assign_roles(pages)
    parsed = [
        ParsedPage(page, [None] * len(page), [(None, 0)] * len(page)) for page in pages
    ]
    for group in _find_frequent_groups(pages):
        markup = {key: locations for key, locations in group.items() if not key[2]}
        # Fall back to markup only, so a text token whose position varies can't invalidate the group.
        for members in (group, markup) if len(markup) < len(group) else (group,):
            occurrences = (
                _ordered_occurrences(members) if len(members) >= MIN_TOKENS else None
            )
            if (
                markup
                and occurrences
                and all(_is_properly_nested(parsed[i], pos) for i, pos in occurrences)
            ):
                _add_equivalence_class(parsed, occurrences)
                break
    return parsed


def _assign_roles(pages: Sequence[list[Token]]) -> None:
    """Assign roles by element path, and by sibling index where the sibling count is fixed."""
    levels = defaultdict(list)
    roles = {}
    layout_labels = find_layout_labels(pages)
    for page in pages:
        for token in page[:-1]:
            if token.is_end:
                levels[token.element.depth].append(token.element)
    for depth in sorted(levels):
        by_path = defaultdict(lambda: defaultdict(list))
        for element in levels[depth]:
            path = element.parent.role, element.tag, element.labels & layout_labels
            by_path[path][element.parent].append(element)
        for path, by_parent in by_path.items():
            sibling_counts = {len(siblings) for siblings in by_parent.values()}
            is_fixed = (
                len(by_parent) > 1
                and len(sibling_counts) == 1
                and path[1] in LAYOUT_TAGS
            )
            for siblings in by_parent.values():
                for index, element in enumerate(siblings):
                    element.role = roles.setdefault(
                        (path, index * is_fixed), len(roles) + 1
                    )


def find_layout_labels(pages: Sequence[list[Token]]) -> set[str]:
    """Return the labels that belong to the layout, excluding page-specific ones like `post-4711`."""
    labels_per_page = (
        set().union(*(token.element.labels for token in page)) for page in pages
    )
    counts = Counter(label for labels in labels_per_page for label in labels)
    return {
        label
        for label, count in counts.items()
        if count >= min(2, len(pages))
        and (
            count >= MIN_SUPPORT_SHARE * len(pages) or not any(map(str.isdigit, label))
        )
    }


def _find_frequent_groups(
    pages: Sequence[list[Token]],
) -> list[dict[tuple, list[tuple[int, int]]]]:
    """Group frequent tokens and their locations by occurrence vector, outermost groups first."""
    token_locations = defaultdict(list)
    for page_index, page in enumerate(pages):
        for position, token in enumerate(page):
            token_locations[token.element.role, token.is_end, token.text].append(
                (page_index, position)
            )
    groups = defaultdict(dict)
    min_support = max(2, min(MIN_SUPPORT_PAGES, MIN_SUPPORT_SHARE * len(pages)))
    for key, locations in token_locations.items():
        if (
            len(locations) >= min_support
            and len(vector := Counter(i for i, _ in locations)) >= min_support
        ):
            groups[tuple(vector.items())][key] = locations
    vectors = sorted(
        groups, key=lambda vector: (-len(vector), sum(n for _, n in vector))
    )
    return [groups[vector] for vector in vectors]


def _ordered_occurrences(members: dict) -> list[tuple[int, list[int]]] | None:
    """Return (page index, positions) per occurrence of a group, or None if token order varies."""
    merged = sorted(
        (*location, key) for key, locations in members.items() for location in locations
    )
    keys = [key for _, _, key in merged]
    size = len(members)
    if keys != keys[:size] * (len(keys) // size):
        return None
    return [
        (
            merged[start][0],
            [position for _, position, _ in merged[start : start + size]],
        )
        for start in range(0, len(merged), size)
    ]


def _is_properly_nested(page: ParsedPage, positions: list[int]) -> bool:
    return not any(page.printed_by[positions[0] : positions[-1]])


def _add_equivalence_class(
    parsed: list[ParsedPage], occurrences: list[tuple[int, list[int]]]
) -> None:
    num_pages = len({page_index for page_index, _ in occurrences})
    page_index, positions = occurrences[0]
    tags = tuple(
        parsed[page_index].tokens[position].element.tag for position in positions
    )
    eq_class = EquivalenceClass(num_pages, len(occurrences) > num_pages, tags)
    for page_index, positions in occurrences:
        for position in positions:
            parsed[page_index].printed_by[position] = eq_class
        for gap, (start, stop) in enumerate(pairwise(positions)):
            parsed[page_index].slots[start + 1 : stop] = [(eq_class, gap)] * (
                stop - start - 1
            )
