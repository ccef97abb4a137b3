"""Tests for chat formatting and auditing. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest

from hopweave.llm.chat import ChatTemplate, format_chats
from hopweave.llm.chat_audit import audit_chats
from tests.llm.corpus import with_conflicting_columns

FRAGMENTS = [
    "<|role|>",
    "<|text|>",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<",
    "\\",
    "/s>",
    "|role|>",
    "é😀",
    "\n",
    "$1",
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def expected_digests(rows, conv_id):
    turns = sorted(
        (turn is None, turn or 0, role or "", text or "")
        for cid, turn, role, text in rows
        if cid == conv_id
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    loss_text = "".join(text for *_, role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_turns_are_delimited_escaped_and_loss_masked(spark):
    rows = [(1, 1, "assistant", "é</s> a<b"), (1, 0, "user", "[INST] hi")]
    (actual,) = format_chats(make_turns_df(spark, rows)).collect()
    assert (
        actual.text
        == r"<|role|>user<|text|>[\INST] hi</s><|role|>assistant<|text|>é<\/s> a<b</s>"
    )
    assert [actual.text[start:end] for start, end in actual.loss_spans] == [
        r"é<\/s> a<b"
    ]


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_row):
    rng = Random(0)
    roles = ["user", "assistant", "assistant", None, "", "x<|text|>", "Assistant"]
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 9)) for n in range(600)]
    rows = [
        (rng.randrange(40), rng.randrange(-2, 9), rng.choice(roles), text)
        for text in texts
    ]
    rows += [
        *rows[:30],
        (None, 0, "user", "a"),
        (None, 1, "assistant", None),
        (2, None, "assistant", "last"),
    ]
    rows += [
        (50, 0, "assistant", "long é</s> " * 200_000),
        *[(51, 7, "assistant", "same")] * 10,
    ]
    actual = audit_chats(
        format_chats(make_turns_df(spark, rows), turns_per_row=turns_per_row)
    ).collect()
    assert {row[0]: row[1:5] for row in actual} == {
        row[0]: expected_digests(rows, row[0]) for row in rows
    }


def test_splits_long_conversation_by_turn_limit(spark):
    turns = make_turns_df(
        spark, [(1, n if n < 2500 else 7, "user", "a") for n in range(5000)]
    )
    sizes = [
        len(list(ChatTemplate().parse(row.text)))
        for row in format_chats(turns, turns_per_row=100).collect()
    ]
    assert (sum(sizes), max(sizes)) == (5000, 100)


def test_splits_conversation_with_long_turns_by_byte_limit(spark):
    rows = [(1, min(n, 20), "assistant", f"{n} " + "é" * 15 * n) for n in range(40)] + [
        (2, 0, None, None)
    ]
    formatted = format_chats(make_turns_df(spark, rows), bytes_per_row=3000)
    sizes = [
        sum(len(text.encode()) for _, text in ChatTemplate().parse(row.text))
        for row in formatted.collect()
    ]
    assert max(sizes) < 3000 + len(rows[39][3].encode())
    actual = audit_chats(formatted).collect()
    assert {row[0]: row[1:5] for row in actual} == {
        conv_id: expected_digests(rows, conv_id) for conv_id in (1, 2)
    }


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    short_turns = [
        (1, turn, "user", text)
        for turn, text in [(None, "c"), (10**12, "b"), (-5000, "a")]
    ]
    long_turns = [(None, turn, "user", "d") for turn in range(4)]
    actual = format_chats(
        make_turns_df(spark, short_turns + long_turns), turns_per_row=3
    ).collect()
    (unsplit_row,) = (row for row in actual if row.whole)
    assert [text for _, text in ChatTemplate().parse(unsplit_row.text)] == [
        "a",
        "b",
        "c",
    ]
    assert sorted(row.section for row in actual if not row.whole) == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(format_chats(make_turns_df(spark, []))).collect() == []


@pytest.mark.parametrize("turn_end", ["x", "<a<b>", "<|role|>!", "<\\s>"])
def test_rejects_templates_that_cannot_be_escaped(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
