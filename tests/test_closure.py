import random
from itertools import pairwise

import pytest

from hopweave.operators import closure, hubs
from hopweave.operators.rollup import rollup
from tests import brute_force
from tests.duck import connect
from tests.graphs import (
    RELATIONS,
    assert_rows,
    make_edges_df,
    make_df,
    rows_of,
    path_edges,
)

STARTS = [
    (expr, s)
    for expr, pairs in RELATIONS.items()
    for s in [*sorted(brute_force.nodes_of(pairs))[:3], 999]
]


def expected_closure_rows(relations):
    return [
        (expr, s, o)
        for expr, pairs in relations.items()
        for s, o in brute_force.closure(pairs)
    ]


def test_transitive_closure_matches_brute_force(edges):
    assert_rows(closure.transitive_closure(edges), expected_closure_rows(RELATIONS))


def test_each_closure_pair_is_written_about_once(edges, scratch_rows):
    n_pairs = closure.transitive_closure(edges.filter("expr = 'long chain'")).count()
    assert n_pairs == 151 * 75 and sum(scratch_rows) < 1.1 * n_pairs


@pytest.mark.parametrize("n_leaves", [5, 20])
def test_leaves_on_chain_need_no_extra_passes(spark, scratch_rows, n_leaves):
    leaves = (
        path_edges(-100 * node - leaf, node, 100 * node + leaf)
        for node in range(1, 42)
        for leaf in range(n_leaves)
    )
    relations = {"p": path_edges(*range(1, 42)).union(*leaves)}
    edges = make_edges_df(spark, relations)
    scratch_rows.clear()
    actual = closure.transitive_closure(edges).toArrow()
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        expected_closure_rows(relations)
    )
    assert len(scratch_rows) <= 9 and sum(scratch_rows) <= len(relations["p"]) + 1000


def test_closure_of_dense_scc_avoids_joining_its_pairs(spark, scratch_rows):
    rng = random.Random(0)
    pairs = (
        path_edges(*range(1500), 0)
        | {(rng.randrange(1500), rng.randrange(1500)) for _ in range(6000)}
        | path_edges(-1, 0, -2)
    )
    actual = closure.transitive_closure(make_edges_df(spark, {"p": pairs}))
    assert actual.count() == actual.distinct().count() == 1501**2 and max(
        scratch_rows
    ) <= len(pairs)


def test_closure_is_complete_with_tiled_joins(spark, monkeypatch):
    monkeypatch.setattr(hubs, "TILE_ROWS", 2)
    relations = {
        expr: pairs for expr, pairs in RELATIONS.items() if expr.startswith("random")
    }
    assert_rows(
        closure.transitive_closure(make_edges_df(spark, relations)),
        expected_closure_rows(relations),
    )


def test_seeded_closure_matches_brute_force(spark, edges):
    seeds = [(expr, s, s) for expr, s in STARTS]
    actual = closure.seeded_closure(
        make_df(spark, seeds * 2, "expr string, s bigint, o bigint"), edges
    )
    assert_rows(
        actual,
        {pair for pair in expected_closure_rows(RELATIONS) if pair[:2] in STARTS}
        | set(seeds),
    )


def test_paths_are_shortest_and_follow_edges(spark):
    # From node 30, a long non-branching chain reaches 90 in one iteration, before a shorter path that branches at every node.
    detour = (
        path_edges(*range(100))
        | path_edges(30, *range(200, 215), 90)
        | {(node, -1) for node in range(200, 215)}
    )
    relations = RELATIONS | {"detour": detour}
    starts = [*STARTS, ("detour", 0), ("unknown", 1)]
    paths = closure.shortest_paths(
        make_edges_df(spark, relations), make_df(spark, starts, "expr string, s bigint")
    )
    assert_shortest_paths(paths, relations, starts)


def assert_shortest_paths(paths, relations, starts):
    expected = [
        (expr, s, o, hops)
        for expr, pairs in relations.items()
        for (s, o), hops in brute_force.shortest_distances(pairs).items()
        if s != o and (expr, s) in starts
    ]
    assert_rows(paths.drop("path"), expected)
    for expr, s, o, hops, path in rows_of(paths):
        nodes = [int(node) for node in path.split(",")]
        assert (nodes[0], nodes[-1], len(nodes)) == (s, o, hops + 1)
        assert set(pairwise(nodes)) <= relations[expr]


def test_rollup_counts_each_member_once_per_node(spark):
    hierarchy = path_edges(1, 2, 4, 5, 4) | path_edges(1, 3, 4)
    born, living = [(100, 1), (101, 2), (101, 3), (102, 9)], [(100, 5)]
    born, living, ancestors = (
        make_df(spark, pairs, "s bigint, o bigint")
        for pairs in (born, living, brute_force.closure(hierarchy))
    )
    expected = [(1, 1, 0), (2, 2, 0), (3, 2, 0), (4, 2, 1), (5, 2, 1), (9, 1, 0)]
    assert_rows(rollup({"born": born, "living": living}, ancestors), expected)


def test_rollup_uses_tiled_join_for_hub_members(spark, monkeypatch):
    monkeypatch.setattr(hubs, "TILE_ROWS", 4)
    homes = make_df(
        spark,
        [(member, place) for member in range(100, 130) for place in (0, 20)],
        "s bigint, o bigint",
    )
    ancestors = make_df(
        spark,
        brute_force.closure(path_edges(*range(10)) | path_edges(20, 5)),
        "s bigint, o bigint",
    )
    counts = rollup({"living": homes}, ancestors)
    assert "far_tile" in counts._jdf.queryExecution().optimizedPlan().toString()
    assert_rows(counts, [(place, 30) for place in [*range(10), 20]])
