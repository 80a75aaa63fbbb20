"""Render conversations with a chat template and compute the spans used for training loss.

Uses only Spark expressions. A *run* is a sequence of consecutive turns, rendered without the first
opening marker and the last closing marker. Sorted runs merge into a longer run, so a long
conversation is sorted and pre-aggregated across many tasks before it is combined into one row.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
    expr,
    flatten,
    floor,
    get,
    isnull,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from ordermill.functions.columns import to_column

TURNS_PER_RUN = 256
NO_SPANS = "CAST(array() AS array<struct<start: bigint, length: bigint>>)"


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format.

    `roles` maps each role to its opening and closing markers. Any other role's name is written
    between `name_markers`, and its message ends with `other_end`. Consecutive turns of one role are
    joined into one message with `separator`. Loss is computed on the texts of `trained_role`.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    name_markers: tuple[str, str] = ("[ROLE]", "[SAYS]")
    other_end: str = "[/ROLE]"
    separator: str = "[NEXT]"
    trained_role: str = "assistant"

    def __post_init__(self):
        tokens = self.controls()
        suffix_chars = "".join(token[1:] for token in tokens)
        has_prefix_overlap = sum(a.startswith(b) for a in tokens for b in tokens) > len(
            tokens
        )
        if has_prefix_overlap or any(
            len(t) < 2 or t[0] in suffix_chars or "\\" in t for t in tokens
        ):
            raise ValueError(
                "Control strings must not overlap each other or hold a backslash"
            )

    def controls(self) -> list[str]:
        """Return the distinct control tokens, sorted."""
        markers = [marker for pair in self.roles.values() for marker in pair]
        return sorted(
            {self.begin, *markers, *self.name_markers, self.other_end, self.separator}
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each control token's first character, even if escaped before."""
        return regexp_replace(text, self._first_characters(r"(?=\\*{})"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        first_char = self._first_characters(r"(?=\\+{})")
        unescaped = regexp_replace(text, rf"({first_char})\\", "$1")
        return when(text.contains("\\"), unescaped).otherwise(text)

    def opening(self, role: Column) -> Column:
        """Return the opening marker for a message from `role`."""
        prefix, suffix = map(lit, self.name_markers)
        cases = [when(role == name, markers[0]) for name, markers in self.roles.items()]
        return coalesce(*cases, concat(prefix, self.escape(role), suffix))

    def closing(self, role: Column) -> Column:
        """Return the closing marker for a message from `role`."""
        cases = [when(role == name, markers[1]) for name, markers in self.roles.items()]
        return coalesce(*cases, lit(self.other_end))

    def message_pattern(self) -> str:
        """Return a regex for one message that captures the custom role name and the body."""
        prefix, suffix = map(re.escape, self.name_markers)
        openings = "|".join(re.escape(opening) for opening, _ in self.roles.values())
        ends = "|".join(
            map(re.escape, [self.other_end, *(end for _, end in self.roles.values())])
        )
        body = f"(?:[^{self._initials()}]++|(?!{ends}).)*+"
        return f"(?s)(?:{openings}|{prefix}(.*?){suffix})({body})(?:{ends})"

    def _initials(self) -> str:
        return re.escape("".join(sorted({token[0] for token in self.controls()})))

    def _first_characters(self, lookahead_template: str) -> str:
        """Return a regex for a control token's first character. Other characters fail fast."""
        lookarounds = "|".join(
            f"(?<={re.escape(token[0])})"
            + lookahead_template.format(re.escape(token[1:]))
            for token in self.controls()
        )
        return f"[{self._initials()}](?:{lookarounds})"


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    key: str = "conv_id",
    turns_per_run: int = TURNS_PER_RUN,
) -> DataFrame:
    """Render (`key`, `turn`, `role`, `text`) rows into each conversation's `text` and `loss_spans`.

    Each span has a zero-based `start` and a `length`, in code points, and covers one escaped text
    of the trained role. Null roles and texts are treated as empty. Null turn numbers sort last,
    ties are broken by role and then text, and duplicates are kept. Rows with a null key form one
    conversation, and other columns are ignored. A rendered conversation is a single string and
    must fit in one row; use `format_in_parts` for longer ones.
    """
    role = coalesce("role", lit(""))
    body = template.escape(coalesce("text", lit("")))
    df = turns.select(
        to_column(key).alias("key"),
        col("turn").cast("long"),
        role.alias("role"),
        body.alias("body"),
    )
    length = F.length("body").cast("long")
    turn_span = array(_make_span(lit(0).cast("long"), length))
    spans = when(col("role") == template.trained_role, turn_span).otherwise(
        expr(NO_SPANS)
    )
    sort_key = struct(isnull("turn").alias("unnumbered"), "turn")
    run = _make_run(sort_key, col("role"), col("body"), col("role"), length, spans)
    df = df.select("key", "turn", run.alias("run"))

    # Early turns skip pre-aggregation, so a typical conversation is shuffled only once.
    bucket = floor(col("turn") / turns_per_run)
    is_early = col("turn").between(0, turns_per_run - 1)
    later = df.filter(~is_early | isnull("turn")).withColumn("stretch", bucket)
    early = df.filter(is_early).select("key", "run")
    merged = _merge_runs(
        early.union(_merge_runs(later, template, "stretch")), template
    ).select("key", "run.*")

    prefix = concat(lit(template.begin), template.opening(col("first_role")))
    return merged.withColumn("head", prefix).select(
        col("key").alias(key),
        concat("head", "body", template.closing(col("last_role"))).alias("text"),
        _shift_spans(col("spans"), F.length("head")).alias("loss_spans"),
    )


def format_in_parts(
    turns: DataFrame,
    turns_per_part: int = TURNS_PER_RUN,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    key: str = "conv_id",
) -> DataFrame:
    """Like `format_conversations`, but render one `part` per `turns_per_part` turn numbers.

    Each part is a complete chat with its own `loss_spans`. Parts are aggregated independently, so
    conversations can be any length. Turns with a null turn number go into a null part.
    """
    if turns_per_part < 1:
        raise ValueError("A part has at least one turn")
    turn_offset = f"pmod(bigint(turn), {turns_per_part})"
    part = expr(f"(bigint(turn) - {turn_offset}) DIV {turns_per_part} AS part")
    part_key = struct(to_column(key).alias("conversation"), part).alias("owner")
    renumbered = turns.select(part_key, expr(f"{turn_offset} AS turn"), "role", "text")
    return format_conversations(renumbered, template, "owner").select(
        col("owner.conversation").alias(key), "owner.part", "text", "loss_spans"
    )


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a rendered conversation into an array of (`role`, `text`) structs, one per turn."""
    pattern = template.message_pattern()

    def parse_message(message: Column) -> Column:
        cases = [
            when(message.startswith(pair[0]), name)
            for name, pair in template.roles.items()
        ]
        role = coalesce(*cases, template.unescape(regexp_extract(message, pattern, 1)))
        texts = split(
            regexp_extract(message, pattern, 2), re.escape(template.separator)
        )
        return zip_with(
            array_repeat(role, size(texts)),
            texts,
            lambda name, body: struct(
                name.alias("role"), template.unescape(body).alias("text")
            ),
        )

    return flatten(transform(regexp_extract_all(text, lit(pattern), 0), parse_message))


def loss_texts(
    text: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Extract and unescape the text covered by each span."""

    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text. The
    # leading dot stops the decoder from treating U+FEFF at the span's start as a byte order mark.
    def extract(utf32: Column, span: Column) -> Column:
        raw = substring(
            utf32, (4 * span.start + 1).cast("int"), (4 * span.length).cast("int")
        )
        prefixed = decode(concat(encode(lit("."), "UTF-32"), raw), "UTF-32")
        return template.unescape(substr(prefixed, lit(2)))

    encoded = array(encode(text, "UTF-32"))
    return flatten(
        transform(encoded, lambda x: transform(spans, lambda s: extract(x, s)))
    )


def _merge_runs(runs: DataFrame, template: ChatTemplate, *extra_keys: str) -> DataFrame:
    """Sort each group's runs and merge them into one."""

    def get_delimiter(run: Column, index: Column) -> Column:
        previous_role = get("runs", index - 1).last_role
        transition = concat(
            template.closing(previous_role), template.opening(run.first_role)
        )
        same_role = previous_role == run.first_role
        return (
            when(index == 0, "")
            .when(same_role, template.separator)
            .otherwise(transition)
        )

    grouped = runs.groupBy("key", *extra_keys)
    collected = grouped.agg(sort_array(collect_list("run")).alias("runs"))
    collected = collected.withColumn("glue", transform("runs", get_delimiter))
    sizes = zip_with(
        "glue", "runs.length", lambda marker, length: F.length(marker) + length
    )
    spans = zip_with(
        "runs", "ends", lambda run, end: _shift_spans(run.spans, end - run.length)
    )
    merged = _make_run(
        col("runs")[0].place,
        col("runs")[0].first_role,
        array_join(zip_with("glue", "runs.body", lambda a, b: concat(a, b)), ""),
        element_at("runs", -1).last_role,
        element_at("ends", -1),
        flatten(spans),
    )
    return collected.withColumn("ends", _prefix_sums(sizes)).select(
        "key", merged.alias("run")
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan. Appending would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )


def _make_run(*values: Column) -> Column:
    names = ("place", "first_role", "body", "last_role", "length", "spans")
    return struct(
        *[value.alias(name) for value, name in zip(values, names, strict=True)]
    )


def _make_span(start: Column, length: Column) -> Column:
    return struct(start.alias("start"), length.alias("length"))


def _shift_spans(spans: Column, offset: Column) -> Column:
    return transform(spans, lambda span: _make_span(span.start + offset, span.length))
