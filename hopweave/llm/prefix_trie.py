"""Prefix trie over conversation turns, with subtree totals computed by a rollup over depth bands.

A node ID is the sum of the 108-bit hashes of its turns, each hashed together with its depth. Texts are reduced
to a digest and a token count on the map side and are never shuffled.

To compute subtree totals, depths are split into fixed-height bands. Each node propagates its values only to its
ancestors in the same band. The band roots form a tree that is shallower by a factor of the band height. That tree
is rolled up recursively, and its final totals are propagated to the band above. Each row therefore explodes into at
most ``band_height`` rows, and the number of rounds is logarithmic in the length of the longest conversation.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.arrays import WORD_REGEX
from hopweave.operators.spans import running_total
from hopweave.sources.scratch import ScratchTable, materialize

BAND_HEIGHT = 16
# Turns are numbered in buckets of 2**STRETCH_BITS, and conversation IDs are collected in blocks of the same range.
STRETCH_BITS = 12

_TOTALS = ["n_leaves", "saved_tokens"]
_VISIT = ["conv_id", "node"]
_ROOT = "CAST(0 AS DECIMAL(38, 0))"
_STEP = f"""CAST(CAST(xxhash64(depth, digest) AS DECIMAL(20, 0)) * {1 << 44}BD
    + shiftrightunsigned(xxhash64(digest, depth), 20) AS DECIMAL(38, 0))"""


class PrefixTrie(NamedTuple):
    """The DataFrames returned by :func:`build_trie`.

    Attributes:
        nodes: ``(node, parent, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens)``.
        ends: ``(conv_id, node)``, the terminal node of each conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def _build_prefix_rows(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, depth, node, parent, n_tokens)`` for materialized turn digests.

    Long conversations are split across tasks.
    """
    numbered = running_total(
        turns, ["conv_id"], f"shiftright(turn, {STRETCH_BITS})", "turn, digest", "1L"
    )
    with_depth = materialize(
        numbered.selectExpr("conv_id", "before + 1 AS depth", "digest", "n_tokens")
    )
    turn_hashes = with_depth.selectExpr(
        "conv_id", "depth", "n_tokens", f"{_STEP} AS step"
    )
    prefix_sums = running_total(
        turn_hashes, ["conv_id"], f"shiftright(depth, {STRETCH_BITS})", "depth", "step"
    )
    return prefix_sums.selectExpr(
        "conv_id", "depth", "before + step AS node", "before AS parent", "n_tokens"
    )


def _add_to_ancestors(
    totals: DataFrame, descendants: DataFrame, ancestor_paths: DataFrame
) -> DataFrame:
    """Add the totals of ``descendants`` to the ancestors listed in the ``above`` column.

    Each node joins only on its minimum ``conv_id``, so it is counted once.
    """
    increments = descendants.join(ancestor_paths, _VISIT).selectExpr(
        "conv_id", "explode(above) AS node", *_TOTALS
    )
    sums = (F.sum(name).alias(name) for name in _TOTALS)
    return (
        totals.unionByName(increments)
        .groupBy("node")
        .agg(F.min("conv_id").alias("conv_id"), *sums)
    )


def _roll_up(
    node_values: DataFrame, visits: DataFrame, height: int, has_lower_bands: bool
) -> DataFrame:
    """Compute subtree sums of ``node_values`` ``(conv_id, node, *_TOTALS)``.

    ``visits`` ``(conv_id, depth, node, parent)`` holds each conversation's path through the trie. A band root's
    ancestor list covers the whole band above it; any other node's list stops at its own band root.
    """
    band_window = f"PARTITION BY conv_id, (depth - 1) DIV {height} ORDER BY depth ROWS UNBOUNDED PRECEDING"
    ancestor_paths = visits.selectExpr(
        *_VISIT, "depth", f"collect_list(parent) OVER ({band_window}) AS above"
    )
    band_totals = _add_to_ancestors(
        node_values, node_values, ancestor_paths.filter(f"depth % {height} <> 0")
    )
    if not has_lower_bands:
        return band_totals
    band_totals = materialize(band_totals)
    band_roots = ScratchTable(
        ancestor_paths.filter(f"depth % {height} = 0"), counting=f"depth >= {height**2}"
    )
    root_visits = band_roots.rows.selectExpr(
        *_VISIT, f"depth DIV {height} AS depth", "above[0] AS parent"
    )
    root_totals = _roll_up(
        band_totals.join(root_visits, _VISIT, "left_semi"),
        root_visits,
        height,
        band_roots.count > 0,
    )
    return _add_to_ancestors(band_totals, root_totals, band_roots.rows)


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    band_height: int = BAND_HEIGHT,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns`` ``(conv_id, turn, role, text)``.

    Each distinct prefix of ``(role, text)`` turns is a node. ``n_convs`` counts the conversations that share the
    prefix, and ``conv_id`` is their minimum ID. Over the node's subtree, including the node itself, ``n_leaves``
    counts the leaves and ``saved_tokens`` counts the tokens that prefix sharing avoids recomputing.
    ``n_tokens`` computes a turn's token count from its role and text, and defaults to a word count.
    ``conversations`` ``(conv_id)`` may list additional conversations; those without turns end at the root.

    Null turn numbers sort first, ties are broken by a digest of role and text, and duplicate rows count as separate
    turns. A null role or text is treated as empty, and texts are never truncated. Rows with a null ``conv_id`` are
    ignored, as are extra columns, regardless of their names. With no conversations, the trie has no nodes.
    """
    if band_height < 2:
        raise ValueError("A band must be at least two turns high.")
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", "role", "text"
    ).fillna("")
    token_count = (
        F.regexp_count("text", F.lit(WORD_REGEX)) if n_tokens is None else n_tokens
    )
    digest = F.expr(
        "substr(unhex(sha2(concat(octet_length(role), ':', role, text), 256)), 1, 16) AS digest"
    )
    hashed = normalized.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", digest, token_count.alias("n_tokens")
    )
    prefixes = ScratchTable(
        _build_prefix_rows(materialize(hashed)), counting=f"depth >= {band_height}"
    )

    conv_ids = prefixes.rows.filter("depth = 1").select("conv_id")
    if conversations is not None:
        conv_ids = materialize(
            conv_ids.union(
                conversations.selectExpr("bigint(conv_id)").dropna()
            ).distinct()
        )
    root_visits = conv_ids.selectExpr(
        "conv_id", "0L AS depth", f"{_ROOT} AS node", "0L AS n_tokens"
    )
    visits = prefixes.rows.unionByName(root_visits, allowMissingColumns=True)
    min_exprs = (
        F.min(name).alias(name) for name in ("parent", "depth", "conv_id", "n_tokens")
    )
    nodes = visits.groupBy("node").agg(*min_exprs, F.expr("count(*) AS n_convs"))
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.expr("count(*) AS n_children")
    )
    nodes = materialize(
        nodes.join(child_counts, "node", "left").fillna(0, ["n_children"])
    )

    values = nodes.selectExpr(
        *_VISIT,
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * n_tokens AS saved_tokens",
    )
    totals = _roll_up(values, prefixes.rows, band_height, prefixes.count > 0).drop(
        "conv_id"
    )
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    enriched = nodes.join(totals, "node").join(parents, "parent", "left")
    return PrefixTrie(
        enriched.select(
            "node",
            "parent",
            "depth",
            "conv_id",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *_TOTALS,
        ),
        visits.groupBy("conv_id").agg(F.expr("max_by(node, depth) AS node")),
    )


def _hash_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[str, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["ids"].to_pylist())
        )
        for name, blocks in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(blocks)[1].encode())
            for _, ids in blocks:
                hasher.update(f",{ids}".encode())
            yield name, hasher.hexdigest()

    digests = iter_digests()
    while chunk := list(islice(digests, 10_000)):
        yield pa.record_batch(list(zip(*chunk)), ["name", "ends_sha256"])


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-joined IDs of conversations ending there.

    SHA-256 is sequential, so IDs are collected in bounded blocks and each node's blocks are hashed in order.
    """
    joined_ids = F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids")
    blocks = trie.ends.groupBy(
        F.expr("string(node) AS name"),
        F.shiftright("conv_id", STRETCH_BITS).alias("block"),
    )
    sorted_blocks = (
        blocks.agg(joined_ids).repartition("name").sortWithinPartitions("name", "block")
    )
    digests = sorted_blocks.mapInArrow(_hash_blocks, "name string, ends_sha256 string")
    digests = digests.selectExpr("CAST(name AS DECIMAL(38, 0)) AS node", "ends_sha256")
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
