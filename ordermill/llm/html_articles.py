"""Select the slots of a site's template that contain each page's article."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from ordermill.llm.html_furniture import find_container_starting_at, find_boilerplate
from ordermill.llm.html_layouts import (
    PROSE_TAGS,
    group_layout_families,
    fingerprint_layout,
)
from ordermill.llm.html_template import ParsedPage, apply_template, find_layout_labels
from ordermill.llm.html_tokens import HEADINGS, Element, Token, tokenize

# Minimum number of distinct articles that must share a title or paragraph to make it template text.
MIN_SUPPORTING_PAGES = 4
MARKED_AS_CONTENT_BONUS = 4
LINK_DENSITY_THRESHOLD = 0.7


def extract_site_articles(pages: Sequence[str]) -> list[str]:
    """Return the article text of each page from one site. Duplicate pages count once.

    Each page is processed together with the pages that share its layout. If those contain too few
    distinct articles, fall back to progressively broader layout families, and finally to all pages.
    """
    unique_pages = sorted(set(pages))
    tokenized, texts = [tokenize(page) for page in unique_pages], {}
    layout_labels = find_layout_labels(tokenized)
    for family in group_layout_families(
        [fingerprint_layout(page, layout_labels) for page in tokenized]
    ):
        min_support = MIN_SUPPORTING_PAGES if len(family) < len(unique_pages) else 0
        if len(family) >= min_support and any(
            unique_pages[i] not in texts for i in family
        ):
            articles, support = _extract_with_shared_template(
                [tokenized[i] for i in family]
            )
            if support >= min_support:
                texts = {
                    unique_pages[i]: text for i, text in zip(family, articles)
                } | texts
    return [texts[page] for page in pages]


def _extract_with_shared_template(
    pages: Sequence[list[Token]],
) -> tuple[list[str], int]:
    """Return the articles extracted with one template and the number of pages that support it."""
    parsed = apply_template(pages)
    tokens = [token for page in parsed for token in page.tokens]
    sibling_counts = Counter(
        (t.element.parent, t.element.role) for t in tokens if t.is_end
    )
    repeating_roles = {role for (_, role), count in sibling_counts.items() if count > 1}
    layouts = [_Layout(page, repeating_roles) for page in parsed]
    weights = defaultdict(list)
    for layout in layouts:
        for key, (weight, _) in layout.candidates.items():
            weights[key].append(weight)
    mean_weights = {
        key: fmean(vals) * len(vals) / len(layouts) for key, vals in weights.items()
    }

    articles = [layout.article(mean_weights) for layout in layouts]
    supporting = [article for article in articles if article.is_mostly_own()]
    support = Counter(
        eq_class for article in supporting for eq_class in set(article.page.printed_by)
    )
    content_roles = set().union(*(article.written_roles() for article in articles))
    return [article.text(content_roles, support) for article in articles], len(
        supporting
    )


@dataclass(frozen=True)
class _Article:
    """An article's text token `positions` and its `core` elements (title and body)."""

    page: ParsedPage
    positions: list[int]
    core: list[Element]

    def is_mostly_own(self) -> bool:
        """Return whether most text is page-specific, so the page counts toward template support."""
        tokens = self.page.tokens
        classes = self.page.printed_by
        return (
            sum(len(tokens[i].text) * (-1 if classes[i] else 1) for i in self.positions)
            > 0
        )

    def written_roles(self) -> set[int]:
        """Return the roles of the elements that contain non-template text."""
        content_positions = (i for i in self.positions if not self.page.printed_by[i])
        return {self.page.tokens[i].element.role for i in content_positions}

    def text(self, content_roles: set[int], support: Counter) -> str:
        """Return the article text, excluding template text and side containers starting with it."""
        tokens = self.page.tokens
        paragraphs = []
        skip_until = 0
        core_ancestors = {element for part in self.core for element in part.lineage()}
        for i in self.positions:
            eq_class, element = self.page.printed_by[i], tokens[i].element
            min_support = (
                MIN_SUPPORTING_PAGES
                if element.role in content_roles or element.tag == "h1"
                else 2
            )
            if eq_class and support[eq_class] >= min_support:
                container = find_container_starting_at(tokens, i)
                if container and container not in core_ancestors:
                    skip_until = max(skip_until, container.stop)
            elif i >= skip_until:
                paragraphs.append(tokens[i].text)
        return "\n\n".join(paragraphs)


class _Layout:
    """A page's non-boilerplate text tokens and the highest-weighted prose container per slot."""

    def __init__(self, page: ParsedPage, repeating_roles: set[int]):
        self.page = page
        self.repeating_roles = repeating_roles
        self.elements = page.elements()
        self.content_root: dict[Element | None, Element | None] = {None: None}
        for element in self.elements:
            parent_root = self.content_root[element.parent]
            is_root = element.tag == "article" or (
                element.tag == "main" and not parent_root
            )
            self.content_root[element] = element if is_root else parent_root

        boilerplate = find_boilerplate(page, self.content_root)
        self.texts = [
            i
            for i, t in enumerate(page.tokens)
            if t.text and t.element not in boilerplate
        ]
        weights = Counter(
            {(None, e): 0 for e in self.elements if e.tag in ("article", "main")}
        )
        title_parents = {
            e.parent for e in self.elements if e.tag == "h1" and e.parent.parent
        }
        for position in self.texts:
            token = page.tokens[position]
            eq_class = page.printed_by[position]
            container = self._container(position)
            weight = (len(token.text) - token.linked) / (
                eq_class.pages**3 if eq_class else 1
            )
            num_hints = bool(self.content_root[container]) + (
                container in title_parents
            )
            weights[page.slots[position], container] += (
                weight * MARKED_AS_CONTENT_BONUS**num_hints
            )
        self.candidates = {
            (slot, container.role): (weight, container)
            for (slot, container), weight in reversed(weights.most_common())
            if container not in boilerplate
        }

    def article(self, mean_weights: dict[tuple, float]) -> _Article:
        """Select the text in and around the slot with the highest mean weight across the site."""
        if not self.candidates:
            return _Article(self.page, [], [])
        _, body = self.candidates[max(self.candidates, key=mean_weights.get)]
        siblings = [
            e for e in self.elements if e.parent is body.parent and e.role == body.role
        ]
        is_multipart = body.tag == "section" or all(
            e.labels & body.labels for e in siblings
        )
        if len(siblings) > 1 and body.tag != "article" and is_multipart:
            body = body.parent
        region = self.content_root[body] or body
        in_region = [i for i in self.texts if region.start <= i < region.stop]
        selected = [
            i
            for i in [*self._lead(region, in_region), *in_region]
            if not self._is_menu(i)
        ]
        while len(selected) > 1 and self._is_record(selected[-1], siblings):
            selected.pop()
        return _Article(
            self.page, selected, siblings + [e for e in self.elements if e.tag == "h1"]
        )

    def _container(self, position: int) -> Element:
        """Return a text's nearest container, skipping prose tags and divs used as paragraphs."""
        block = self.page.tokens[position].element
        is_text_div = (
            block.tag == "div" and block.stop - block.start == 3 and block.depth > 1
        )
        start = (
            block.parent
            if is_text_div and block.role in self.repeating_roles
            else block
        )
        return next(
            element for element in start.lineage() if element.tag not in PROSE_TAGS
        )

    def _lead(self, region: Element, in_region: list[int]) -> list[int]:
        """Find a title before the region, plus the text in between if they share a container."""
        tags = {i: self.page.tokens[i].element.tag for i in self.texts}
        preceding = [i for i in self.texts if i < region.start]
        if not preceding or not in_region or any(tags[i] == "h1" for i in in_region):
            return []
        in_parent = [
            i for i in preceding if region.depth > 1 and i > region.parent.start
        ]
        titles = [i for i in preceding if tags[i] == "h1"][-1:]
        if titles and titles[0] in in_parent:
            return in_parent[in_parent.index(titles[0]) :]
        if (
            in_parent
            and tags[in_parent[-1]] in HEADINGS
            and tags[in_region[0]] not in HEADINGS
        ):
            return in_parent[-1:]
        return titles

    def _is_menu(self, position: int) -> bool:
        token = self.page.tokens[position]
        is_prose = token.element.tag in HEADINGS or token.element.tag == "p"
        return not is_prose and token.linked > LINK_DENSITY_THRESHOLD * len(token.text)

    def _is_record(self, position: int, bodies: list[Element]) -> bool:
        """Return whether a text is part of a repeating record with fields, such as a comment."""
        eq_class, _ = self.page.slots[position]
        if (
            eq_class is None
            or not eq_class.repeats
            or not {"h1", "h2", "h3"}.isdisjoint(eq_class.tags)
        ):
            return False
        if eq_class.tags[0] == "li":
            return {"div", "p"} <= set(eq_class.tags)
        return (
            eq_class.tags[0] in ("article", "div")
            and self._container(position) not in bodies
        )
