"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from hopweave.llm import prefix_trie
from hopweave.llm.prefix_trie import build_trie
from hopweave.llm.queries import describe_trie
from tests.graphs import assert_rows, make_df
from tests.llm.corpus import with_conflicting_columns, split_words


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    ).withColumns(dict.fromkeys(["node", "depth", "parent", "n_tokens"], F.lit(0)))


def brute_force_trie(conversations):
    """Return the trie rows for ``{conv_id: [(role, text), ...]}`` by inserting each conversation from the root."""
    node_ids = {}
    nodes = [(None, 0, "")]
    conv_ids = defaultdict(list)
    terminal_conv_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        node = 0
        conv_ids[node].append(conv_id)
        for depth, (role, text) in enumerate(turns, 1):
            key = (node, role or "", text or "")
            if key not in node_ids:
                node_ids[key] = len(nodes)
                nodes.append((node, depth, text))
            node = node_ids[key]
            conv_ids[node].append(conv_id)
        terminal_conv_ids[node].append(conv_id)
    rows, child_totals = [], defaultdict(list)
    for node, (parent, depth, text) in reversed(list(enumerate(nodes))):
        n_leaves = sum(leaves for leaves, _ in child_totals[node]) or 1
        saved_tokens = sum(tokens for _, tokens in child_totals[node]) + (
            len(conv_ids[node]) - 1
        ) * len(split_words(text))
        child_totals[parent].append((n_leaves, saved_tokens))
        digest = hashlib.sha256(
            ",".join(map(str, terminal_conv_ids[node])).encode()
        ).hexdigest()
        id_fields = (
            conv_ids[node][0],
            depth,
            None if parent is None else conv_ids[parent][0],
        )
        rows.append(
            (
                *id_fields,
                len(conv_ids[node]),
                len(child_totals[node]),
                n_leaves,
                saved_tokens,
                digest,
            )
        )
    return rows


def turn_rows(conversations):
    return [
        (conv_id, 3 * i - 7, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("band_height", [3, 64])
def test_nodes_and_subtree_totals_match_brute_force(spark, monkeypatch, band_height):
    monkeypatch.setattr(prefix_trie, "STRETCH_BITS", 3)
    rng, conversations = Random(0), {-5: []}
    messages = [
        (role, text)
        for role in ("user", "us", None)
        for text in ("er one", "one\ttwo three", "", None)
    ]
    for conv_id in rng.sample(range(-4, 2000), 150):
        prefix = rng.choice(list(conversations.values()))[: rng.randint(0, 60)]
        conversations[conv_id] = prefix + rng.choices(
            messages, k=rng.choice([0, 0, 1, 3, 9])
        )
    assert max(map(len, conversations.values())) >= 27
    conv_ids_df = make_df(
        spark, [*zip(conversations), (None,), (-5,)], "conv_id bigint"
    )
    trie = build_trie(
        make_turns_df(spark, turn_rows(conversations)),
        conv_ids_df,
        band_height=band_height,
    )
    assert_rows(describe_trie(trie), brute_force_trie(conversations))


def test_deep_conversation_has_bounded_iterations_and_intermediate_rows(
    spark, scratch_rows
):
    long_conv = [("user", f"turn {i}") for i in range(20_000)]
    conversations = {
        1: long_conv,
        2: long_conv[:12_345] + [("user", "else")],
    } | dict.fromkeys(range(3, 9000), long_conv[:1])
    turns = make_turns_df(spark, turn_rows(conversations))
    assert_rows(describe_trie(build_trie(turns)), brute_force_trie(conversations))
    assert len(scratch_rows) <= 12 and max(scratch_rows) <= turns.count()


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (1, 5, "a", long_text),
        (1, None, None, None),
        (2, None, "", ""),
        (2, 0, "a", long_text),
        (None, 0, "a", "lost"),
    ]
    rows += [
        (3, 0, "a", "twice"),
        (3, 0, "a", "twice"),
        (4, None, "", ""),
        (4, 0, "a", long_text + "x"),
    ]
    rows += [(5, 1, "a", "x"), (5, 1, "b", "y"), (6, 9, "b", "y"), (6, 9, "a", "x")]
    expected = dict.fromkeys([1, 2], [("", ""), ("a", long_text)]) | dict.fromkeys(
        [5, 6], [("a", "x"), ("b", "y")]
    )
    expected |= {3: [("a", "twice")] * 2, 4: [("", ""), ("a", long_text + "x")]}
    assert_rows(
        describe_trie(build_trie(make_turns_df(spark, rows))),
        brute_force_trie(expected),
    )


def test_accepts_custom_token_count_expression(spark):
    trie = build_trie(
        make_turns_df(spark, [(1, 0, "a", "four"), (2, 0, "a", "four")]),
        n_tokens=F.length("text"),
    )
    assert_rows(trie.nodes.select("depth", "saved_tokens"), [(0, 4), (1, 4)])


def test_empty_turns_produce_empty_or_root_only_trie(spark):
    assert_rows(describe_trie(build_trie(make_turns_df(spark, []))), [])
    root_only_trie = build_trie(
        make_turns_df(spark, []), make_df(spark, [(10,), (9,)], "conv_id bigint")
    )
    assert_rows(describe_trie(root_only_trie), brute_force_trie({9: [], 10: []}))
