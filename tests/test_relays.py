import random
from collections import Counter
from functools import reduce
from itertools import permutations

import pytest

from hopweave.frames import value_frame
from hopweave.operators import relays, requests
from hopweave.operators.paths import predicate_relations, sequence, step
from hopweave.operators.reach_index import build_reach_index
from hopweave.operators.relays import plain_relations, build_layered_relations
from hopweave.operators.sequences import expression_frame
from hopweave.operators.stars import answer_sizes
from hopweave.plans.common_sql import build_query
from hopweave.plans.indexing import index_hub_sequences
from hopweave.sources.index_store import IndexStore
from hopweave.sources.tables import table_schema
from tests import brute_force
from tests.duck import connect
from tests.graphs import assert_rows, make_edges_df, make_df, rows_of, make_triples_df

RANDOM = random.Random(1)
GRAPH = {
    pred: {(RANDOM.randrange(24), RANDOM.randrange(24)) for _ in range(22)}
    for pred in "pqrs"
}
SEQUENCES = [
    *permutations(GRAPH, 2),
    *permutations(GRAPH, 3),
    tuple("ppqp"),
    ("p", "absent"),
]
COMPOSED = {
    "/".join(steps): reduce(brute_force.compose, (GRAPH.get(p, ()) for p in steps))
    for steps in SEQUENCES
}


@pytest.fixture(scope="module")
def relayed(spark):
    """Build random sequence relations where every intermediate node with at least three edges is a relay."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(relays, "MAX_GROWTH", 0.6)
        patch.setattr(relays, "RANKED_HUBS", 2)
        return build_layered_relations(
            make_triples_df(spark, GRAPH), expression_frame(spark, SEQUENCES)
        )


def test_relay_profiles_and_edge_counts_match_materialized_edges(spark, relayed):
    assert relayed.edges.filter("from_relay").count() > 100
    assert_rows(
        relayed.profile(),
        rows_of(plain_relations(make_edges_df(spark, COMPOSED)).profile()),
    )
    assert_rows(
        relayed.edge_counts(),
        [(expr, len(pairs)) for expr, pairs in COMPOSED.items() if pairs],
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"max_copied": 1, "chunk_edges": 15}],
    ids=["whole", "with hubs, in chunks"],
)
def test_relay_index_matches_brute_force_on_composed_edges(relayed, sizes):
    index = build_reach_index(relayed, **sizes)
    closures = {expr: brute_force.closure(pairs) for expr, pairs in COMPOSED.items()}
    assert_rows(
        index.pairs(),
        [(expr, *pair) for expr, pairs in closures.items() for pair in pairs],
    )
    ancestor_counts = Counter(
        (expr, o) for expr, pairs in closures.items() for _, o in pairs
    )
    expected = [
        (expr, node, cluster, cyclic, ancestor_counts[expr, node])
        for expr, pairs in COMPOSED.items()
        for node, (cluster, cyclic, _) in brute_force.strongly_connected_components(
            pairs
        ).items()
    ]
    assert_rows(index.reversed().reach_counts(), expected)
    summary_rows = [
        (expr, len(pairs), len(closures[expr]), brute_force.max_hops(pairs))
        for expr, pairs in COMPOSED.items()
    ]
    assert_rows(
        index.summary().select("expr", "n_edges", "n_pairs", "max_hops"),
        [row for row in summary_rows if row[1]],
    )


def test_relay_ids_do_not_collide_with_node_ids(spark, monkeypatch):
    monkeypatch.setattr(relays, "MAX_GROWTH", 0.6)
    graph = {"a": {("x", "hub"), ("y", "hub")}, "b": {("hub", "z")}}
    expressions_df = expression_frame(spark, [("a", "b")])
    relay_id = (
        build_layered_relations(make_triples_df(spark, graph, "string"), expressions_df)
        .edges.filter("from_relay")
        .first()
        .s
    )
    graph["b"].add(("hub", relay_id))
    index = build_reach_index(
        build_layered_relations(make_triples_df(spark, graph, "string"), expressions_df)
    )
    assert_rows(index.pairs(), [("a/b", s, o) for s in "xy" for o in ("z", relay_id)])


def hub_graph(n):
    """Build a hub with ``n`` incoming and ``n`` outgoing spokes. Each source/target pair also has its own intermediate node."""
    spokes = range(1, n + 1)
    return {
        "in": {(-i, via) for i in spokes for via in (0, 10**6 + i)},
        "out": {(via, i) for i in spokes for via in (0, 10**6 + i)} | {(0, -1)},
    }


def test_hub_sequence_is_indexed_without_materializing_edges(
    spark, tmp_path, scratch_rows
):
    triples_df = make_triples_df(spark, hub_graph(2000))
    store = IndexStore(spark, str(tmp_path))
    store.add_sequences(triples_df, value_frame(spark, "pred", ["in", "out"]))
    assert_rows(
        store.entries([("in", "out")]).select("n_edges", "n_pairs", "n_nodes"),
        [(4_002_000, 4_002_000, 4000)],
    )
    assert sum(scratch_rows) <= 20 * 8000


def test_hub_pair_counts_scale_when_all_neighbour_sets_differ(spark, scratch_rows):
    requests_df = make_df(
        spark, [(1, None, "sequence", ["in", "out"])], table_schema("path_requests")
    )
    assert_rows(
        requests.pair_counts(requests_df, make_triples_df(spark, hub_graph(50_000))),
        [(1, 50_000 * 50_001)],
    )
    assert sum(scratch_rows) <= 20 * 200_000


def test_answer_sizes_expands_each_hub_once(spark, scratch_rows):
    graph = hub_graph(300)
    graph["in"] |= {(-1000, 0), (-1001, 0), (-1002, 10**6 + 1)}
    graph["out"] |= {(0, -1001), (10**6 + 1, -1), (10**6 + 2, -2)}
    triples_df = make_triples_df(spark, graph)
    pairs = brute_force.compose(graph["in"], graph["out"])
    sizes_df = answer_sizes(
        predicate_relations(triples_df, ["in"]),
        lambda df: sequence(df, step(triples_df, "out")),
    )
    non_loop_subjects = [s for s, o in pairs if s != o]
    assert_rows(
        sizes_df,
        [
            (
                len(non_loop_subjects),
                len(pairs) - len(non_loop_subjects),
                len(set(non_loop_subjects)),
            )
        ],
    )
    assert max(scratch_rows) <= 5 * 300


def test_index_hub_sequences_matches_brute_force(spark, small_dir):
    rows = (
        connect(small_dir)
        .execute(build_query("SELECT expr, (s, o) FROM relations"))
        .fetchall()
    )
    graph, expected = brute_force.successors(rows), []
    for first, second in (("isA", "isA"), ("cites", "cites"), ("bornIn", "livesIn")):
        pairs = brute_force.compose(
            graph[first], brute_force.reverse_edges(graph[second])
        )
        successors, reachable = brute_force.successors(pairs), {}
        for node in brute_force.nodes_of(pairs):
            reachable[node], frontier = set(), successors[node]
            while frontier:
                reachable[node] |= frontier
                frontier = (
                    set().union(*map(successors.__getitem__, frontier))
                    - reachable[node]
                )
        for node, descendants in reachable.items():
            cluster = min(
                [node, *(other for other in descendants if node in reachable[other])]
            )
            expected.append(
                (
                    f"{first}/^{second}",
                    node,
                    cluster,
                    node in descendants,
                    len(successors[node]),
                    len(descendants),
                )
            )
    assert_rows(index_hub_sequences(spark, small_dir), expected)
