"""Detect license notices using a positional inverted index of their rare words.

1. Look up a text's words among the template words with the highest inverse document frequency.
2. Each posting (template, position) of a matching word gives a candidate start offset. Check the
   template's other words against the text at their relative positions.
3. Keep candidates that cover enough of the template's weight and contain all its key phrases.

The index is a query plan literal and every step is a Spark expression, so a scan needs no shuffle.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    exists,
    flatten,
    floor,
    forall,
    get,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from ordermill.llm.frames import select_key_and_text
from ordermill.llm.license_templates import TEMPLATES, LicenseTemplate

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    slack: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, `n_words` and license `matches`, with matches sorted by position.

    Words are ASCII-lowercased runs of letters, digits and non-ASCII characters. A match has a
    zero-based `start` word offset, the `template` index, its `label` and its `coverage`: the
    fraction of the template's IDF weight found within `slack` words of the expected positions.
    If a modified notice matches at several nearby offsets, only the first is kept.

    A null text is treated as empty and has no matches. Every input row, including duplicates and
    null keys, produces one output row; other columns are ignored. Runtime is linear in text length.
    """
    index = _TemplateIndex(templates, min_coverage, slack)
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(WORD), 0)
    tokenized = select_key_and_text(docs, key, text).select("key", words.alias("words"))
    scanned = tokenized.select(
        "key",
        size("words").cast("long").alias("n_words"),
        index.matches("words").alias("found"),
    )

    def is_distinct_match(match: Column, position: Column) -> Column:
        previous = get("found", position - 1)
        is_near = match.start - previous.start <= 2 * index.slacks[match.template]
        return (position == 0) | (previous.template != match.template) | ~is_near

    def add_label(match: Column) -> Column:
        label = lit([template.label for template in templates])[match.template]
        return _struct(
            start=match.start,
            template=match.template,
            label=label,
            coverage=match.coverage,
        )

    matches = sort_array(transform(F.filter("found", is_distinct_match), add_label))
    return scanned.select(col("key").alias(key), "n_words", matches.alias("matches"))


class _TemplateIndex:
    """An inverted index of license templates, with their data in array literals indexed by template id."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, slack: int
    ):
        template_words = [_split_words(template.text) for template in templates]
        if not template_words or not all(template_words) or not 0 < min_coverage <= 1:
            raise ValueError(
                "A scan needs templates with words, and a coverage above 0 up to 1"
            )
        doc_frequency = Counter(word for words in template_words for word in set(words))
        idf = {
            word: math.log(1 + len(template_words) / count)
            for word, count in doc_frequency.items()
        }

        # Encode each posting as one integer: template id - word position * template count.
        self.count = len(template_words)
        self.postings = defaultdict(list)
        for template_id, (template, words) in enumerate(zip(templates, template_words)):
            required_coverage = min_coverage if template.key_phrases else 1
            for position in _rare_positions(words, idf, required_coverage):
                self.postings[words[position]].append(
                    template_id - position * self.count
                )

        self.min_coverage = min_coverage
        self.words = lit(template_words)
        self.weights = lit([[idf[word] for word in words] for words in template_words])
        self.totals = lit([sum(map(idf.get, words)) for words in template_words])
        self.slacks = lit(
            [slack if template.key_phrases else 0 for template in templates]
        )
        phrase_lists = [
            template.key_phrases or [template.text] for template in templates
        ]
        self.phrases = lit(
            [
                [f" {' '.join(_split_words(p))} " for p in phrases]
                for phrases in phrase_lists
            ]
        )

    def matches(self, words_col: str) -> Column:
        """Return the verified matches in `words_col` as sorted (`template`, `start`, `coverage`) structs."""
        postings = map_from_arrays(
            lit(list(self.postings)), lit([*self.postings.values()])
        )

        def find_candidates(word: Column, position: Column) -> Column:
            offset = position.cast("long") * self.count
            candidates = transform(postings[word], lambda posting: posting + offset)
            return when(word.isin(*self.postings), candidates)

        def score_candidate(candidate: Column) -> Column:
            template_id = pmod(candidate, lit(self.count)).cast("int")
            start = floor(candidate / self.count)
            coverage = self._coverage(words_col, template_id, start.cast("int"))
            return _struct(template=template_id, start=start, coverage=coverage)

        def is_verified(match: Column) -> Column:
            has_phrases = self._has_phrases(
                words_col, match.template, match.start.cast("int")
            )
            return (match.coverage >= self.min_coverage) & has_phrases

        candidates = array_distinct(
            flatten(array_compact(transform(words_col, find_candidates)))
        )
        return sort_array(F.filter(transform(candidates, score_candidate), is_verified))

    def _coverage(self, words_col: str, template_id: Column, start: Column) -> Column:
        slack = self.slacks[template_id]

        def get_matched_weight(word: Column, position: Column) -> Column:
            search_window = sequence(start + position - slack, start + position + slack)
            is_matched = exists(
                search_window, lambda i: get(words_col, i).eqNullSafe(word)
            )
            return when(is_matched, self.weights[template_id][position]).otherwise(0.0)

        weights = transform(self.words[template_id], get_matched_weight)
        matched_weight = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        return F.round(matched_weight / self.totals[template_id], 9)

    def _has_phrases(
        self, words_col: str, template_id: Column, start: Column
    ) -> Column:
        slack = self.slacks[template_id]
        positions = sequence(
            start - slack, start + size(self.words[template_id]) - 1 + slack
        )
        passage = array_join(transform(positions, lambda i: get(words_col, i)), " ")
        padded = concat(lit(" "), passage, lit(" "))
        return forall(self.phrases[template_id], lambda phrase: padded.contains(phrase))


def _rare_positions(
    words: list[str], idf: dict[str, float], min_coverage: float
) -> list[int]:
    """Return positions of the rarest words, enough that reaching `min_coverage` requires at least one."""
    by_rarity = sorted(
        range(len(words)), key=lambda i: (-idf[words[i]], -len(words[i]))
    )
    weight_budget = (1 - min_coverage) * sum(map(idf.get, words))
    positions = []
    for position in by_rarity:
        if weight_budget >= 0:
            positions.append(position)
            weight_budget -= idf[words[position]]
    return positions


def _split_words(text: str) -> list[str]:
    return re.findall(WORD, text.translate(LOWER_CASE))


def _struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
