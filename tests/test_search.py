import random
from datetime import timedelta
from hopweave.operators.requests import ask
from hopweave.sources.tables import table_schema
from tests import brute_force
from tests.graphs import (
    MIDNIGHT,
    RELATIONS,
    assert_rows,
    make_df,
    make_triples_df,
    path_edges,
)

CLOSURES = {expr: brute_force.closure(pairs) for expr, pairs in RELATIONS.items()}
NODES = {
    expr: [*sorted(brute_force.nodes_of(pairs)), 999]
    for expr, pairs in RELATIONS.items()
}


def test_bidirectional_search_stops_when_frontiers_meet_or_one_is_empty(
    spark, scratch_rows
):
    triples_df = make_triples_df(
        spark, {"p": path_edges(*range(30_000)) | path_edges(-3, -2, -1)}
    )
    endpoints = [(15_000, 15_030), (100, -1), (-3, 29_000)]
    request_rows = [
        (i, MIDNIGHT, "one_or_more", ["p"], None, *pair)
        for i, pair in enumerate(endpoints)
    ]
    requests_df = make_df(spark, request_rows, table_schema("path_requests"))
    scratch_rows.clear()
    assert_rows(ask(requests_df, triples_df), [(0, True), (1, False), (2, False)])
    assert sum(scratch_rows) < 100


def make_hub_requests_and_triples(spark, n_requests):
    """Return request and triple DataFrames for 10,000 nodes that are mutually reachable through one hub."""
    spokes = {edge for node in range(1, 10_001) for edge in path_edges(0, node, 0)}
    request_rows = [
        (i, MIDNIGHT + timedelta(minutes=1), "one_or_more", ["p"], None, i, i + 1)
        for i in range(n_requests)
    ]
    return make_df(spark, request_rows, table_schema("path_requests")), make_triples_df(
        spark, {"p": spokes}
    )


def test_large_request_batch_does_not_materialize_visited_nodes(spark, scratch_rows):
    inputs = make_hub_requests_and_triples(spark, 10_001)
    scratch_rows.clear()
    assert_rows(ask(*inputs), [(i, i < 10_000) for i in range(10_001)])
    assert sum(scratch_rows) < 4 * (20_000 + 10_000)
