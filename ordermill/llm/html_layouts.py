"""Layout fingerprints that sort pages with similar markup next to each other."""

import re
import zlib
from collections import defaultdict
from collections.abc import Sequence, Set

from ordermill.llm.html_tokens import HEADINGS, Token

# Tags that make up body text. Their container is the nearest ancestor with any other tag.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
OPTIONAL_PROSE_TAGS = PROSE_TAGS - {"h1", "p"}
NUMBER = re.compile(r"\d+")
PART_BYTES = 4


def fingerprint_layout(
    page: list[Token], layout_labels: Set[str] | None = None
) -> bytes:
    """Hash the tag paths and the labels at each depth, using only `layout_labels` if given.

    Element repeat counts and numbers in labels are ignored. The deeper two layouts match, the
    longer the common prefix of their fingerprints.
    """
    tags = defaultdict(dict)
    labels = defaultdict(set)
    paths = {page[0].element: 0}
    for token in page:
        element = token.element
        if element in paths:
            continue
        path = paths[element] = paths[element.parent]
        if (
            element.tag not in OPTIONAL_PROSE_TAGS
            and element.parent.tag not in PROSE_TAGS
        ):
            path = paths[element] = zlib.crc32(f"/{element.tag}".encode(), path)
            tags[element.depth][path] = None
            for label in (
                element.labels
                if layout_labels is None
                else element.labels & layout_labels
            ):
                labels[element.depth].add((path, NUMBER.sub("0", label)))
    parts = (
        part
        for depth in sorted(tags)
        for part in (list(tags[depth]), sorted(labels[depth]))
    )
    return b"".join(
        zlib.crc32(repr(part).encode()).to_bytes(PART_BYTES) for part in parts
    )


def group_layout_families(fingerprints: Sequence[bytes]) -> list[list[int]]:
    """Group fingerprint indices by common prefix, listing each family before its supersets."""
    families = []
    stack = [(list(range(len(fingerprints))), 0)]
    while stack:
        members, offset = stack.pop()
        branches = defaultdict(list)
        for member in members:
            branches[fingerprints[member][offset : offset + PART_BYTES]].append(member)
        if len(branches) > 1 or b"" in branches:
            families.append(members)
        if len(branches) > 1 or b"" not in branches:
            stack += [(branch, offset + PART_BYTES) for branch in branches.values()]
    return families[::-1]
