"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from ordermill.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    format_in_parts,
    loss_texts,
    parse_turns,
)
from ordermill.llm.queries import audit_chats, formatted_chats
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, rows


def table(spark, turns):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(spark.createDataFrame(turns, schema))


def compute_reference_digests(turns):
    """Yield the ID, turn count, turn digest, loss length and loss digest of each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(t.encode()) for t in (transcript, loss_text)
        )
        yield conv_id, len(conv_turns), transcript_digest.hexdigest(), len(
            loss_text
        ), loss_digest.hexdigest()


@pytest.fixture(scope="module")
def hostile_turns():
    rng = random.Random(1)
    fragments = [
        *DEFAULT_TEMPLATE.controls(),
        *EDGE_CASE_TEXTS[1:],
        "[",
        "<",
        "INST]",
        "[\\INST]",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[SAYS]", "", None]
    turns = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(-3, 9), 700, 2**40]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 4))) or None,
        )
        for _ in range(300)
    ]
    long_chat = [
        (50, n, ("user", "assistant")[n % 3 > 0], f"\ufeff😀{n}") for n in range(3_000)
    ]
    return [*turns, *turns[:20], *long_chat, (51, 0, "assistant", "</s> é" * 200_000)]


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    turns = [
        (1, 2, "assistant", "é"),
        (1, 0, "user", "a</s>"),
        (1, 1, "assistant", "yes"),
        (1, None, "tool", None),
    ]
    ((_, text, spans),) = rows(format_conversations(table(spark, turns)))
    assert (
        text == r"<s>[INST]a<\/s>[/INST][ANSWER]yes[NEXT]é</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [text[start : start + length] for start, length in spans] == ["yes", "é"]


def test_turns_and_assistant_responses_round_trip(spark, hostile_turns):
    audit_df = audit_chats(table(spark, hostile_turns)).drop("formatted_chars")
    assert_same_rows(audit_df, compute_reference_digests(hostile_turns))


def test_output_is_independent_of_turns_per_run(spark, hostile_turns):
    turns = table(spark, hostile_turns)
    expected = rows(format_conversations(turns))
    assert_same_rows(format_conversations(turns, turns_per_run=2), expected)


def test_handles_long_conversations_with_sparse_or_null_turn_numbers(spark):
    turns = [
        (
            conv_id,
            index * 1_000 if conv_id else None,
            ("user", "assistant")[index % 2],
            f"é{index}",
        )
        for conv_id, turn_count in enumerate([4_096, 4_097, 30_000])
        for index in range(turn_count)
    ]
    assert_same_rows(
        audit_chats(table(spark, turns)).drop("formatted_chars"),
        compute_reference_digests(turns),
    )


def test_parts_contain_each_turn_and_response_exactly_once(spark, hostile_turns):
    expected = defaultdict(list)
    for conv_id, turn, role, text in hostile_turns:
        expected[conv_id, turn and turn // 5].append(
            (turn or 0, role or "", text or "")
        )
    text = col("text")
    parts = format_in_parts(table(spark, hostile_turns), 5).select(
        "conv_id", "part", parse_turns(text), loss_texts(text, col("loss_spans"))
    )
    for conv_id, part, turns, responses in parts.collect():
        expected_turns = [turn[1:] for turn in sorted(expected.pop((conv_id, part)))]
        assert turns == expected_turns
        assert responses == [
            content for role, content in expected_turns if role == "assistant"
        ]
    assert not expected
    assert rows(format_in_parts(table(spark, []))) == []


def test_custom_template_round_trips_and_rejects_overlapping_tokens(spark):
    roles = {"user": ("<|user|>", "<|end|>"), "assistant": ("<|assistant|>", "<|end|>")}
    template = ChatTemplate(roles=roles)
    turns = [(1, 0, "user", "<|end|><|assistant|>"), (1, 1, "assistant", "no")]
    formatted_df = format_conversations(table(spark, turns), template)
    assert formatted_df.select(parse_turns(col("text"), template)).first()[0] == [
        turn[2:] for turn in turns
    ]
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(separator="[INST]x")


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, typical):
    assert rows(audit_chats(table(spark, []))) == []
    assert "Python" not in get_physical_plan(formatted_chats(spark, typical))
