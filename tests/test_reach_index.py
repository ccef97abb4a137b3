import random
from collections import Counter
from functools import cache

import pytest

from hopweave.operators import reach_index, spans, stars
from hopweave.operators.condensation import condense
from hopweave.operators.reach_index import build_index
from hopweave.operators.reduction import classify_edges
from tests import brute_force
from tests.graphs import (
    RELATIONS,
    assert_rows,
    make_edges_df,
    make_df,
    rows_of,
    scattered_hub_graph,
    path_edges,
)

CLOSURES = {expr: brute_force.closure(pairs) for expr, pairs in RELATIONS.items()}
ALL_PAIRS = [(expr, s, o) for expr, pairs in CLOSURES.items() for s, o in pairs]
LABELLINGS = {
    "no hubs": {},
    "many hubs": {"max_copied": 1},
    "pieces cut into chunks": {"max_copied": 1, "chunk_edges": 12},
}


@pytest.fixture(scope="module")
def graph(edges):
    return condense(edges)


@pytest.fixture(scope="module")
def labelled(edges):
    return cache(lambda name: build_index(edges, **LABELLINGS[name]))


@pytest.fixture(scope="module", params=LABELLINGS)
def index(request, labelled):
    return labelled(request.param)


def test_chunk_size_does_not_change_index_rows(labelled):
    unchunked = labelled("many hubs").tables()
    chunked = labelled("pieces cut into chunks").tables()
    for name in ("members", "reach", "hubs", "beyond"):
        assert_rows(
            chunked[name].select(*unchunked[name].columns), rows_of(unchunked[name])
        )
    assert not unchunked["beyond"].isEmpty()


def test_pairs_match_closure_without_duplicates(index):
    assert_rows(index.pairs(), ALL_PAIRS)


def test_small_tiles_and_reversed_view_return_same_pairs(index, monkeypatch):
    monkeypatch.setattr(reach_index, "TILE_NODES", 4)
    monkeypatch.setattr(spans, "STRETCH", 5)
    assert_rows(index.pairs(), ALL_PAIRS)
    assert_rows(index.reversed().pairs().select("expr", "o", "s"), ALL_PAIRS)


@pytest.mark.parametrize("end", [1, 2], ids=["forwards", "backwards"])
def test_reach_counts_match_closure(index, end):
    counts = Counter((pair[0], pair[end]) for pair in ALL_PAIRS)
    expected = [
        (expr, node, cluster, cyclic, counts[expr, node])
        for expr, pairs in RELATIONS.items()
        for node, (cluster, cyclic, _) in brute_force.strongly_connected_components(
            pairs
        ).items()
    ]
    assert_rows((index if end == 1 else index.reversed()).reach_counts(), expected)


def test_summary(index):
    expected = [
        (
            expr,
            len(pairs),
            len(CLOSURES[expr]),
            brute_force.max_hops(pairs),
            any(s == o for s, o in CLOSURES[expr]),
        )
        for expr, pairs in RELATIONS.items()
    ]
    assert_rows(
        index.summary().select("expr", "n_edges", "n_pairs", "max_hops", "cyclic"),
        expected,
    )


def test_chains_and_cycles_use_one_index_row_per_node(index):
    sizes = dict(rows_of(index.summary(), "expr", "index_rows"))
    assert (sizes["long chain"], sizes["long ring"]) == (151, 70)


def test_pairwise_reachability_queries(spark, index):
    rng = random.Random(0)
    queries = [(None, 1, 2), ("unknown", 1, 2), ("one edge", None, 2)]
    for expr, pairs in RELATIONS.items():
        nodes = [*sorted(brute_force.nodes_of(pairs)), 999]
        queries += [(expr, *rng.choices(nodes, k=2)) for _ in range(80)]
    actual = index.connects(make_df(spark, queries, "expr string, s bigint, o bigint"))
    assert_rows(
        actual,
        [(expr, s, o, (s, o) in CLOSURES.get(expr, ())) for expr, s, o in queries],
    )


@pytest.mark.parametrize("end", [1, 2], ids=["forwards", "backwards"])
def test_reachability_from_start_nodes(spark, index, end):
    starts = {
        (expr, node)
        for expr, pairs in RELATIONS.items()
        for node in sorted(brute_force.nodes_of(pairs))[1::3]
    }
    view = index if end == 1 else index.reversed()
    nodes = make_df(spark, starts, "expr string, node bigint")
    expected = [
        (pair[0], pair[end], pair[3 - end])
        for pair in ALL_PAIRS
        if (pair[0], pair[end]) in starts
    ]
    assert_rows(
        view.follow(nodes.selectExpr("expr", "node AS s", "node AS o")), expected
    )
    assert_rows(view.reached_from_any(nodes), {(expr, o) for expr, _, o in expected})


def test_star_from_includes_start_node_once_even_if_not_in_graph(spark, index):
    starts = make_df(
        spark,
        [("tail in", 2), ("tail in", 99), ("unknown", 1)],
        "expr string, s bigint",
    )
    expected = [
        ("tail in", 2, 2),
        ("tail in", 2, 3),
        ("tail in", 99, 99),
        ("unknown", 1, 1),
    ]
    assert_rows(stars.star_from(index, starts), expected)


def test_kleene_star_composes_with_other_steps(spark, index):
    step_pairs = {(0, 1), (3, 50), (6, 6), (60, 61)}
    step = make_df(spark, step_pairs, "s bigint, o bigint")
    nodes = make_df(spark, zip(range(62)), "node bigint")
    first_star, second_star = (
        {(n, n) for n in range(62)} | CLOSURES[expr]
        for expr in ("long tails", "ladder")
    )
    assert_rows(
        stars.then_star(step, index, "long tails"),
        brute_force.compose(step_pairs, first_star),
    )
    assert_rows(
        stars.star_then(index, "ladder", step).select("s", "o"),
        brute_force.compose(second_star, step_pairs),
    )
    assert_rows(
        stars.star_then_star(index, "long tails", "ladder", nodes),
        brute_force.compose(first_star, second_star),
    )


def test_bow_tie_graph_is_indexed_in_linear_space(spark):
    n = 300
    pairs = (
        path_edges(*range(n), 0)
        | {(1000 + i, i) for i in range(n)}
        | {(i, 2000 + i) for i in range(n)}
    )
    summary = build_index(make_edges_df(spark, {"p": pairs})).summary().first()
    assert (summary["n_pairs"], summary["max_hops"]) == (4 * n * n, 2)
    assert summary["index_rows"] <= 7 * n


def chain_with_side_branches(n):
    """Build a chain where each node also has a leaf, a two-node branch and an extra predecessor."""
    return path_edges(*range(n)) | {
        edge
        for i in range(n)
        for edge in path_edges(-1 - i, i, n + i) | path_edges(i, 2 * n + i, 3 * n + i)
    }


def hubs_before_a_cycle(n):
    """Build small hubs upstream of a cycle with many sinks, plus a separate long chain to every second sink."""
    hub_edges = {
        edge
        for hub in range(100, 100 + n // 10)
        for i in range(20)
        for edge in path_edges(-100 * hub - i, hub, 0)
    }
    sinks = range(10**6, 10**6 + 5 * n)
    chain_edges = path_edges(*range(50, 60))
    return (
        hub_edges
        | path_edges(0, 1, 0)
        | {(1, sink) for sink in sinks}
        | chain_edges
        | {(59, sink) for sink in sinks[::2]}
    )


def test_sparse_graph_index_grows_linearly_with_edge_count(spark):
    builders = (chain_with_side_branches, hubs_before_a_cycle)
    relations = {
        f"{builder.__name__} {n}": builder(n)
        for builder in builders
        for n in (30, 1000, 2000)
    }
    summary = {
        row.expr: row
        for row in build_index(make_edges_df(spark, relations)).summary().collect()
    }
    for name in (builder.__name__ for builder in builders):
        assert summary[f"{name} 30"].n_pairs == len(
            brute_force.closure(relations[f"{name} 30"])
        )
        assert (
            summary[f"{name} 2000"].index_rows
            <= 2.1 * summary[f"{name} 1000"].index_rows
        )
        assert summary[f"{name} 2000"].index_rows <= 2 * summary[f"{name} 2000"].n_edges


def test_index_rows_per_edge_are_bounded_regardless_of_hub_count(spark):
    relations = {str(n): scattered_hub_graph(n) for n in (62, 124, 500)} | {
        "shared": scattered_hub_graph(97, hubs_per_entry=5)
    }
    summary = {
        row.expr: row
        for row in build_index(make_edges_df(spark, relations)).summary().collect()
    }
    assert all(row.index_rows <= 2 * row.n_edges for row in summary.values())
    for n in (62, 124, 500):
        assert summary[str(n)].n_pairs == n * len(
            brute_force.closure(scattered_hub_graph(1))
        )


def test_handles_overlapping_chained_and_multi_chunk_hubs(spark):
    rng = random.Random(4)
    relations = {
        "cited": {
            (node, rng.randrange(node)) for node in range(1, 90) for _ in range(3)
        },
        "wide": scattered_hub_graph(3, n_ways=70, hubs_per_entry=2, in_a_row=True),
    }
    index = build_index(make_edges_df(spark, relations), max_copied=4, chunk_edges=60)
    pairs = [
        (expr, s, o)
        for expr, edges in relations.items()
        for s, o in brute_force.closure(edges)
    ]
    assert_rows(index.pairs(), pairs)
    for view, end in ((index, 1), (index.reversed(), 2)):
        counts = (
            view.reach_counts()
            .filter("n_reachable > 0")
            .select("expr", "node", "n_reachable")
        )
        assert_rows(
            counts,
            [
                (*key, n)
                for key, n in Counter((pair[0], pair[end]) for pair in pairs).items()
            ],
        )


def test_transitive_reduction_preserves_closure_and_drops_redundant_edges(graph):
    roles = {(expr, s, o): role for expr, s, o, role in rows_of(classify_edges(graph))}
    for expr, pairs in RELATIONS.items():
        reduced_edges = {
            (s, o) for s, o in pairs if roles[expr, s, o] in ("cycle", "needed")
        }
        assert brute_force.closure(reduced_edges) == CLOSURES[expr]
        required_edges = [
            edge
            for edge in reduced_edges
            if roles[(expr, *edge)] == "needed" and expr != "long chain"
        ]
        assert not any(
            edge in brute_force.closure(reduced_edges - {edge})
            for edge in required_edges
        )
