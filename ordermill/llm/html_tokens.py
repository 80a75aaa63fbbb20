"""Tokenize HTML, including malformed markup, into block start, block end and text tokens."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Element categories from the HTML standard. Elements with non-prose content are skipped entirely.
UNPARSED = (
    "audio canvas iframe noembed noframes noscript script select style svg template textarea title "
    "video"
)
INLINE = frozenset(
    "a abbr area b base bdi bdo big body button cite code col data del dfn em embed font head html "
    "i img input ins kbd label link mark meta nobr picture q rp rt ruby s samp small source span "
    "strike strong sub sup time track tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDED_BY_START_OF = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
END_OF_UNPARSED = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I) for tag in UNPARSED.split()
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes with these prefixes describe an article or its layout, not the element's purpose.
DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning tokens `start` to `stop`; `role` identifies it in the site's layout.

    `labels` holds its raw classes, id and ARIA role, and `names` holds the words they contain.
    """

    tag: str
    labels: frozenset[str]
    names: frozenset[str]
    parent: "Element | None"
    depth: int
    start: int
    is_furniture: bool
    stop: int = 0
    role: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True, eq=False)
class Token:
    """A start tag, end tag or direct `text` of `element`; `linked` counts anchor text characters."""

    element: Element
    is_end: bool = False
    text: str = ""
    linked: int = 0


def tokenize(page: str) -> list[Token]:
    """Return a page's tokens, wrapped in the start and end tokens of a synthetic root element."""
    state, position = _TokenizerState(), 0
    while match := MARKUP.search(page, position):
        if match.start() > position:
            state.read_text(page[position : match.start()])
        position = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            state.end(tag)
        elif tag not in END_OF_UNPARSED:
            state.start(tag, match[3])
        elif not match[3].endswith("/"):
            position = END_OF_UNPARSED[tag].search(page, position).end()
    state.read_text(page[position:])
    state.end("")
    return state.tokens


class _TokenizerState:
    """Tracks the open elements and the text buffered since the last token."""

    def __init__(self):
        self.open = Element("", frozenset(), frozenset(), None, 0, 0, False)
        self.open_tags = Counter([""])
        self.tokens = [Token(self.open)]
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        self.muted: list[str] = []

    def read_text(self, raw: str) -> None:
        if not self.muted:
            self.parts.append(html.unescape(raw))
            self.linked += len(self.parts[-1].strip()) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            return self.read_text(" ")
        labels, is_hidden = _parse_attributes(attributes)
        names = frozenset(map(str.lower, NAME_PART.findall(" ".join(labels))))
        is_boilerplate = (
            is_hidden
            or tag in BOILERPLATE_TAGS
            or not BOILERPLATE_WORDS.isdisjoint(names)
        )
        if tag in INLINE:
            self.in_link = self.in_link or (tag == "a" and "href" in attributes.lower())
            if tag in self.muted[-1:] or (
                is_boilerplate and tag in ("a", "button", "span")
            ):
                self.muted.append(tag)
            return None
        self._flush()
        while self.open.tag == "p" or self.open.tag in ENDED_BY_START_OF.get(tag, ()):
            self._close()
        if tag != "hr" and not (is_boilerplate and attributes.endswith("/")):
            depth = self.open.depth + 1
            start = len(self.tokens)
            self.open = Element(
                tag, labels, names, self.open, depth, start, is_boilerplate
            )
            self.open_tags[tag] += 1
            self.tokens.append(Token(self.open))
        return None

    def end(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            if tag in self.muted[-1:]:
                self.muted.pop()
            return
        self._flush()
        if self.open_tags[tag]:
            while self._close() != tag:
                continue

    def _close(self) -> str:
        closed, self.open = self.open, self.open.parent
        self.tokens.append(Token(closed, is_end=True))
        closed.stop = len(self.tokens)
        self.open_tags[closed.tag] -= 1
        return closed.tag

    def _flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.tokens.append(
                Token(self.open, text=text, linked=min(self.linked, len(text)))
            )
            self.in_link = False
        self.parts, self.linked, self.muted = [], 0, []


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's labels and whether it is hidden."""
    if not attributes:
        return frozenset(), False
    values = {
        name.lower(): "".join(groups) for name, *groups in ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    is_hidden = "hidden" in values or bool(
        INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return (
        frozenset(
            label for label in labels if not label.startswith(DESCRIPTIVE_PREFIXES)
        ),
        is_hidden,
    )
