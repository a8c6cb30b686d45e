"""Tests for chat templating and reply expansion. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from lakeshift.llm.chat import ChatTemplate, expand_replies, trainable_text
from lakeshift.session import session_settings
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def test_each_reply_becomes_an_example_with_only_that_reply_trainable(frame):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    messages = ["s", "é?", "one", "more", "two </s>", "bye"]
    turns = frame(
        TURNS_SCHEMA,
        [(7, turn, *pair) for turn, pair in enumerate(zip(roles, messages))][::-1],
    )
    first_prompt = (
        "<|turn|>system<|text|>s</s><|turn|>user<|text|>é?</s><|turn|>assistant<|text|>"
    )
    second_prompt = (
        first_prompt + "one</s><|turn|>user<|text|>more</s><|turn|>assistant<|text|>"
    )
    expected = [
        (7, 0, False, first_prompt + "one</s>", len(first_prompt), 3),
        (7, 1, True, second_prompt + r"two <\/s></s>", len(second_prompt), 9),
    ]
    assert_rows_equal(expand_replies(turns), expected)
    assert_rows_equal(
        expand_replies(turns).select(trainable_text()), [("one",), ("two </s>",)]
    )


def test_unanswered_turns_are_kept_only_on_request(frame):
    turns = frame(
        TURNS_SCHEMA,
        [(1, 0, "user", "hello"), (2, 0, "assistant", "hi"), (2, 1, "user", "bye")],
    )
    assert_rows_equal(
        expand_replies(turns).select("conv_id", trainable_text()), [(2, "hi")]
    )
    examples = expand_replies(turns, keep_unanswered=True)
    actual = examples.select(
        "conv_id", "is_last", F.size(TEMPLATE.parse("formatted")), trainable_text()
    )
    assert_rows_equal(actual, [(1, True, 1, ""), (2, False, 1, "hi"), (2, True, 2, "")])


@pytest.mark.parametrize("template", [TEMPLATE, ChatTemplate("$(", "$.*", "^)", ())])
def test_text_and_roles_cannot_inject_control_strings(frame, template):
    rng = random.Random(0)
    fragments = ["\\", "\\\\", "$1", "\n", "🌱"]
    fragments += [
        part
        for marker in template.control_strings
        for part in (marker, marker[0], marker[1:], marker[:-1])
    ]
    pairs = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "rt")
        for _ in range(1500)
    ]
    replies = [(n, 1, "assistant", text) for n, (_, text) in enumerate(pairs)]
    turns = frame(
        TURNS_SCHEMA, [(n, 0, *pair) for n, pair in enumerate(pairs)] + replies
    )
    examples = expand_replies(turns, template)
    actual = examples.select(
        "conv_id", "formatted", template.parse("formatted"), trainable_text(template)
    )
    for n, formatted, parsed, trainable in actual.collect():
        assert (parsed, trainable) == (
            [pairs[n], ("assistant", pairs[n][1])],
            pairs[n][1],
        )
        assert list(map(formatted.count, template.control_strings)) == [2, 2, 2] + [
            0
        ] * len(template.reserved)


@pytest.mark.parametrize(
    "marks",
    [("<", "[a", "[b"), ("<a", "<ab", "[c"), ("<a<", "[b", "[c"), ("<a\\", "[b", "[c")],
)
def test_rejects_control_strings_that_cannot_be_escaped(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks, reserved=())


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(frame):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    conflicting_columns = {
        name: F.lit(0) for name in ("end", "marked", "first", "formatted")
    }
    turns = frame(TURNS_SCHEMA, rows + rows[:1]).withColumns(conflicting_columns)
    first_example = [("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")]
    actual = expand_replies(turns).select(
        "conv_id", "example_no", TEMPLATE.parse("formatted")
    )
    assert_rows_equal(
        actual,
        [(None, 0, first_example), (None, 1, [*first_example, ("assistant", "last")])],
    )
    assert_rows_equal(expand_replies(frame(TURNS_SCHEMA, []), keep_unanswered=True), [])


def test_edge_case_and_long_replies_are_fully_trainable(frame):
    replies = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "<" + "\\" * 100_000]
    examples = expand_replies(
        frame(
            TURNS_SCHEMA,
            [(1, turn, "assistant", text) for turn, text in enumerate(replies)],
        )
    )
    assert_rows_equal(
        examples.select("example_no", trainable_text()),
        [(turn, text or "") for turn, text in enumerate(replies)],
    )


def test_long_conversation_expands_across_partitions_without_python_udfs(spark, frame):
    turns = frame(
        TURNS_SCHEMA,
        [
            (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(401)
        ],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        examples = expand_replies(turns).select(
            "example_no", trainable_text(), F.spark_partition_id().alias("task")
        )
        rows = examples.collect()
    assert sorted(row[:2] for row in rows) == [
        (n, f"turn {2 * n + 1}") for n in range(200)
    ]
    assert len({row.task for row in rows}) > 3
    assert not any(
        keyword in get_query_plan(examples) for keyword in ("Python", "Arrow", "Pandas")
    )
