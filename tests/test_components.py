import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.functions.pieces import (
    rebatch,
    bypass_thin_nodes,
    local_cycles,
    local_roots,
)
from hopweave.operators import components
from hopweave.operators.chunks import Chunks, partition_edges
from hopweave.operators.components import (
    connected_groups,
    find_large_component_cycles,
    cycle_members,
    find_cycles_in_chunks,
    weak_components,
)
from hopweave.operators.cores import contract_cores
from tests import brute_force
from tests.graphs import (
    RELATIONS,
    SHAPES,
    assert_rows,
    make_edges_df,
    make_df,
    rows_of,
    path_edges,
)

small_graphs = st.sets(
    st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=1, max_size=35
)


def expected_cyclic_nodes(relations):
    return [
        (expr, node, cluster, size)
        for expr, pairs in relations.items()
        for node, (cluster, cyclic, size) in brute_force.strongly_connected_components(
            pairs
        ).items()
        if cyclic
    ]


def partition(node_labels):
    return {
        frozenset(group)
        for group in brute_force.successors(
            (label, node) for node, label in node_labels
        ).values()
    }


def weakly_connected_components(pairs):
    return brute_force.strongly_connected_components(
        pairs | brute_force.reverse_edges(pairs)
    )


@given(small_graphs)
@settings(deadline=None, max_examples=300, database=None)
def test_local_cycles_match_brute_force(pairs):
    actual = local_cycles(
        pd.DataFrame([("p", s, o) for s, o in pairs], columns=["expr", "s", "o"])
    )
    assert sorted(actual.itertuples(index=False, name=None)) == sorted(
        expected_cyclic_nodes({"p": pairs})
    )


@given(small_graphs, st.integers(0, 5))
@settings(deadline=None, database=None)
def test_local_roots_match_weakly_connected_components(pairs, salt):
    actual = local_roots(pd.DataFrame(sorted(pairs), columns=["s", "o"]), salt)
    assert partition(zip(actual["node"], actual["root"])) == partition(
        weakly_connected_components(pairs).items()
    )


@given(small_graphs, st.sets(st.integers(0, 14)))
@settings(deadline=None, max_examples=300, database=None)
def test_bypassing_nodes_preserves_reachability_between_remaining_nodes(pairs, shared):
    pairs = {(s, o) for s, o in pairs if s != o} | {(20, 21)}
    rows = [("p", s, o, s in shared, o in shared) for s, o in pairs]
    reduced = bypass_thin_nodes(
        pd.DataFrame(rows, columns=["expr", "s", "o", "s_shared", "o_shared"])
    )
    remaining_edges = set(zip(reduced["s"], reduced["o"]))
    remaining_nodes = shared | brute_force.nodes_of(remaining_edges)
    before, after = (
        {(s, o) for s, o in brute_force.closure(edges) if s != o}
        for edges in (pairs, remaining_edges)
    )
    assert len(remaining_edges) < len(pairs) and after == {
        pair for pair in before if remaining_nodes.issuperset(pair)
    }


def test_rebatch_limits_chunk_size_and_preserves_row_count():
    batches = [pd.DataFrame({"s": range(n)}) for n in (3, 3, 0, 3, 1)]
    assert [len(chunk) for chunk in rebatch(batches, 4)] == [4, 4, 2]


def test_finds_cycles_in_small_components(edges):
    assert_rows(cycle_members(edges.distinct()), expected_cyclic_nodes(RELATIONS))


def test_finds_multi_chunk_cycles_without_collecting_them_in_one_task(
    edges, monkeypatch
):
    def bounded_search(chunk):
        if chunk["expr"].eq("long ring").sum() > 50:
            raise ValueError("most of a large cycle reached one task")
        return local_cycles(chunk)

    monkeypatch.setattr(components, "local_cycles", bounded_search)
    assert_rows(
        cycle_members(edges.distinct(), chunk_edges=12),
        expected_cyclic_nodes(RELATIONS),
    )


def test_bidirectional_edges_are_contracted_across_chunks_before_colouring(
    spark, monkeypatch
):
    relations = {"friends": path_edges(*range(200)) | path_edges(*range(199, -1, -1))}
    original_split = components._split_by_colour

    def assert_empty_and_split(remaining_edges):
        assert remaining_edges.isEmpty()
        return original_split(remaining_edges)

    monkeypatch.setattr(components, "_split_by_colour", assert_empty_and_split)
    assert_rows(
        cycle_members(make_edges_df(spark, relations), chunk_edges=20),
        expected_cyclic_nodes(relations),
    )


def test_merged_scc_includes_path_between_its_distant_nodes(spark):
    relations = {
        "p": path_edges(*range(40))
        | path_edges(*range(39, -1, -1))
        | path_edges(0, -1, 39)
    }
    rows = [("p", s, o, min(s, o) // 10) for s, o in relations["p"]]
    chunked = make_df(spark, rows, "expr string, s bigint, o bigint, chunk bigint")
    assert_rows(
        find_cycles_in_chunks(Chunks(chunked.limit(0), chunked, len(rows), size=20)),
        expected_cyclic_nodes(relations),
    )


def test_deep_components_with_shortcuts_take_few_passes(spark, scratch_rows):
    chain = path_edges(*range(20_001)) | {
        (node, node + 2) for node in range(0, 20_000, 5)
    }
    actual = cycle_members(
        make_edges_df(spark, {"chain": chain, "ring": chain | {(15_000, 100)}}),
        chunk_edges=3000,
    )
    assert_rows(actual, [("ring", node, 100, 14_901) for node in range(100, 15_001)])
    assert len(scratch_rows) < 35


def link_graph():
    """Build a graph with a giant strongly connected component (SCC) that has no locality.

    The SCC contains paths too long for the core search, and has smaller cycles upstream, downstream and alongside it.
    """
    rng = random.Random(1)
    pairs = {(rng.randrange(300), rng.randrange(300)) for _ in range(1500)}
    pairs |= (
        path_edges(1, *range(-40, 0), 2)
        | path_edges(3, *range(400, 440), 4)
        | path_edges(420, 450, 451, 420)
    )
    return (
        pairs
        | path_edges(500, 501, 500, 5)
        | path_edges(6, 600, 601, 602, 600, 603)
        | path_edges(500, 700, 700, 600)
    )


@pytest.mark.parametrize("dealt_first", [False, True])
def test_giant_scc_splits_into_single_chunk_components_around_its_core(
    spark, monkeypatch, dealt_first
):
    relations = {"links": link_graph()}
    edges = make_edges_df(spark, relations)
    monkeypatch.setattr(
        components,
        "_spanning_cycles",
        lambda chunks: pytest.fail("a piece is still cut"),
    )
    actual = (
        find_large_component_cycles(
            partition_edges(edges, len(relations["links"]), 400)
        )
        if dealt_first
        else cycle_members(edges, 400)
    )
    assert_rows(actual, expected_cyclic_nodes(relations))


def test_core_search_stops_early_on_long_ring(spark, scratch_rows):
    edges = make_edges_df(spark, {"ring": path_edges(*range(3000), 0)})
    scratch_rows.clear()
    assert_rows(contract_cores(edges).members, [("ring", 2999, 2999)])
    assert len(scratch_rows) == 3


def test_colouring_finds_dense_scc_and_rewrites_only_changed_rows(spark, scratch_rows):
    rng = random.Random(0)
    pairs = {(rng.randrange(150), rng.randrange(150)) for _ in range(600)} | path_edges(
        *range(200, 330), 200
    )
    edges = make_edges_df(
        spark, {"p": pairs | {(-1, -leaf) for leaf in range(2, 3000)}}
    )
    scratch_rows.clear()
    members, unresolved = components._split_by_colour(edges)
    assert_rows(
        members.union(cycle_members(unresolved).drop("cluster_size")),
        [row[:3] for row in expected_cyclic_nodes({"p": pairs})],
    )
    assert sum(n_rows > 2000 for n_rows in scratch_rows) <= 4 < len(scratch_rows) - 4


@pytest.mark.parametrize("chunk_edges", [2, 1000])
def test_finds_cycles_with_string_node_ids(spark, chunk_edges):
    names = ("self-loop", "rings in a row", "long tails")
    relations = {
        name: {(f"né {s}", f"né {o}") for s, o in SHAPES[name]} for name in names
    }
    assert_rows(
        cycle_members(make_edges_df(spark, relations, "string"), chunk_edges),
        expected_cyclic_nodes(relations),
    )


def test_partitioning_large_component_limits_chunk_size_and_preserves_locality(spark):
    pairs = path_edges(*(i * 7919 % 6007 for i in range(6001))) | path_edges(-1, -2, -3)
    chunks = partition_edges(make_edges_df(spark, {"p": pairs}), len(pairs), size=500)
    assert_rows(chunks.whole.select("s", "o"), path_edges(-1, -2, -3))
    edges_by_chunk = brute_force.successors(
        (chunk, (s, o)) for chunk, s, o in rows_of(chunks.cut, "chunk", "s", "o")
    )
    assert (
        sum(map(len, edges_by_chunk.values())) == 6000
        and max(map(len, edges_by_chunk.values())) <= 500
    )
    assert (
        sum(len(brute_force.nodes_of(edges)) for edges in edges_by_chunk.values())
        < 1.02 * 6000
    )


def test_weak_components_that_span_many_chunks(spark):
    pairs = (
        path_edges(*(i * 37 % 211 for i in range(211)))
        | {(leaf, 500) for leaf in range(300, 400)}
        | {(900, 900)}
    )
    actual = rows_of(
        weak_components(make_df(spark, pairs, "s bigint, o bigint"), chunk_rows=8)
    )
    assert len(actual) == len(brute_force.nodes_of(pairs))
    assert partition(actual) == partition(weakly_connected_components(pairs).items())


def test_groups_are_labelled_by_min_node_id(spark):
    pairs = make_df(
        spark, [("b", "a"), ("b", "c"), ("b", "c"), ("z", "z")], "s string, o string"
    )
    assert_rows(
        connected_groups(pairs),
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("z", "z", 1)],
    )
