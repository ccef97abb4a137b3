"""Test every property path kind with every query form on a small graph of string nodes."""

from functools import reduce
from itertools import product

import pytest

from hopweave.frames import value_frame
from hopweave.operators import closure, paths, requests, stars
from hopweave.operators.paths import step
from hopweave.operators.reach_index import build_index
from hopweave.sources.scratch import materialize
from hopweave.sources.tables import table_schema
from tests import brute_force
from tests.graphs import assert_rows, make_df, rows_of, make_triples_df, path_edges

GRAPH = {
    "twin": {("a", "b")},
    "fan in": {("a", "b"), ("c", "b"), ("d", "b")},
    "fan out": {("b", "a"), ("b", "c"), ("b", "e")},
    "loop": {("a", "a")},
    "ring+": path_edges(*"uvwu"),
    "chain": path_edges(*"uvwxyz"),
}
NODES = brute_force.nodes_of(set().union(*GRAPH.values()))
KINDS = [
    "inverse",
    "sequence",
    "alternative",
    "zero_or_one",
    "one_or_more",
    "zero_or_more",
    "negated",
]


def labelled(preds):
    return set().union(*(GRAPH.get(pred, set()) for pred in preds))


def expected_pairs(kind, preds, inverse_preds=None, nodes=NODES):
    preds = preds or []
    first_step = labelled(preds[:1])
    identity = {(node, node) for node in nodes}
    forward = labelled(GRAPH.keys() - preds) if preds else set()
    backward = labelled(GRAPH.keys() - inverse_preds) if inverse_preds else set()
    return {
        "inverse": brute_force.reverse_edges(first_step),
        "sequence": reduce(
            brute_force.compose, (labelled([pred]) for pred in preds[1:]), first_step
        ),
        "alternative": labelled(preds),
        "zero_or_one": first_step | identity,
        "one_or_more": brute_force.closure(first_step),
        "zero_or_more": brute_force.closure(first_step) | identity,
        "negated": forward | brute_force.reverse_edges(backward),
    }.get(kind, set())


@pytest.fixture(scope="module")
def triples(spark):
    df = make_triples_df(spark, GRAPH, "string")
    return df.union(df)


@pytest.mark.parametrize(
    ("kind", "preds", "inverse_preds"),
    [
        ("inverse", ["fan in"], []),
        ("inverse", ["absent"], []),
        ("sequence", ["fan in", "fan out"], []),
        ("sequence", ["loop", "loop", "twin"], []),
        ("alternative", ["twin", "fan in", "twin", "absent"], []),
        ("zero_or_one", ["loop"], []),
        ("zero_or_one", ["chain"], []),
        ("zero_or_one", ["absent"], []),
        ("one_or_more", ["loop"], []),
        ("one_or_more", ["ring+"], []),
        ("one_or_more", ["absent"], []),
        ("zero_or_more", ["chain"], []),
        ("zero_or_more", ["ring+"], []),
        ("zero_or_more", ["absent"], []),
        ("negated", ["twin", "chain"], []),
        ("negated", [], ["fan in"]),
        ("negated", ["fan in", "twin"], ["absent"]),
        ("negated", [], []),
    ],
)
def test_composed_paths(spark, triples, kind, preds, inverse_preds):
    nodes = paths.graph_nodes(triples).union(value_frame(spark, "node", ["stranger"]))
    first_step = step(triples, *preds[:1])
    builders = {
        "inverse": lambda: paths.inverse(first_step),
        "sequence": lambda: paths.steps(triples, *preds),
        "alternative": lambda: paths.alternative(
            *(step(triples, pred) for pred in preds)
        ),
        "zero_or_one": lambda: paths.zero_or_one(first_step, nodes),
        "one_or_more": lambda: closure.one_or_more(first_step),
        "zero_or_more": lambda: closure.zero_or_more(first_step, nodes),
        "negated": lambda: paths.negated(triples, preds, inverse_preds),
    }
    path_df = materialize(builders[kind]())
    expected = expected_pairs(kind, preds, inverse_preds, NODES | {"stranger"})
    assert_rows(path_df, expected)
    for sub, obj in [("a", "b"), ("u", "w"), ("stranger", "stranger")]:
        assert_rows(paths.ask(path_df, sub, obj), [((sub, obj) in expected,)])
        assert_rows(
            paths.objects_of(path_df, sub), [(o,) for s, o in expected if s == sub]
        )
        assert_rows(
            paths.subjects_of(path_df, obj), [(s,) for s, o in expected if o == obj]
        )


LISTS = [
    None,
    [],
    [None],
    ["absent"],
    *([pred] for pred in GRAPH),
    ["twin", "twin"],
    ["twin", None],
    [None, "twin"],
]
LISTS += [
    ["fan in", "fan out"],
    ["twin", "fan in"],
    ["loop", "loop", "twin", "fan out"],
]
PATHS = [
    (kind, preds, None) for kind, preds in product([*KINDS, "shortest", None], LISTS)
]
PATHS += [
    ("negated", preds, inverse_preds)
    for preds, inverse_preds in product(LISTS, LISTS[1:])
]
ENDPOINTS = [None, "a", "b", "c", "u", "w", "stranger"]
REQUESTS = [
    (request_id, *path, *endpoints)
    for request_id, (path, *endpoints) in enumerate(
        product(PATHS, ENDPOINTS, ENDPOINTS)
    )
]


@pytest.fixture(scope="module")
def batch(spark, triples):
    schema = "request_id bigint, path_kind string, preds array<string>, inverse_preds array<string>"
    requests_df = make_df(
        spark, REQUESTS + REQUESTS[::7], f"{schema}, sub string, obj string"
    )
    return requests_df, triples, build_index(paths.predicate_relations(triples))


def answers(sub_bound, obj_bound):
    """Yield (request ID, expected pairs) for each request with the given combination of bound endpoints."""
    for request_id, kind, preds, inverse_preds, sub, obj in REQUESTS:
        if (sub is not None, obj is not None) == (sub_bound, obj_bound):
            pairs = expected_pairs(
                kind, preds, inverse_preds, NODES | {sub, obj} - {None}
            )
            yield request_id, [
                (s, o) for s, o in pairs if sub in (None, s) and obj in (None, o)
            ]


def test_requests_with_both_endpoints_bound(batch):
    assert_rows(
        requests.ask(*batch),
        [(request_id, bool(pairs)) for request_id, pairs in answers(True, True)],
    )


def test_partial_index_does_not_change_results(batch):
    requests_df, triples, index = batch
    actual = requests.ask(requests_df, triples, index.only("chain"))
    assert_rows(
        actual, [(request_id, bool(pairs)) for request_id, pairs in answers(True, True)]
    )


def test_requests_with_bound_subject(batch):
    assert_rows(
        requests.objects_of(*batch),
        [
            (request_id, o)
            for request_id, pairs in answers(True, False)
            for _, o in pairs
        ],
    )


def test_requests_with_bound_object(batch):
    assert_rows(
        requests.subjects_of(*batch),
        [
            (request_id, s)
            for request_id, pairs in answers(False, True)
            for s, _ in pairs
        ],
    )


def test_requests_with_bound_endpoint_do_not_build_index(batch, monkeypatch):
    monkeypatch.delattr(requests, "build_index")
    requests_df, triples, index = batch
    for query_fn in (requests.ask, requests.objects_of, requests.subjects_of):
        assert_rows(
            query_fn(requests_df, triples),
            rows_of(query_fn(requests_df, triples, index)),
        )


def test_requests_with_unbound_endpoints(batch):
    assert_rows(
        requests.pair_counts(*batch),
        [(request_id, len(pairs)) for request_id, pairs in answers(False, False)],
    )


def test_counts_pairs_through_hub_without_materializing_them(spark, scratch_rows):
    n = 2000
    hub_edges = {
        "in": {(-i, 0) for i in range(1, n + 1)},
        "out": {(0, i) for i in range(1, n + 1)},
    }
    hub_triples = make_triples_df(
        spark, hub_edges | {"on": {(i, n + i) for i in range(1, n + 1)}}
    )
    request_rows = [
        (1, None, "sequence", ["in", "out"]),
        (2, None, "sequence", ["in", "out", "on"]),
    ]
    assert_rows(
        requests.pair_counts(
            make_df(spark, request_rows, table_schema("path_requests")), hub_triples
        ),
        [(1, n * n), (2, n * n)],
    )

    def append_last_step(prefixes):
        return materialize(paths.sequence(prefixes, step(hub_triples, "out")))

    assert_rows(
        stars.answer_sizes(
            paths.predicate_relations(hub_triples, ["in"]), append_last_step
        ),
        [(n * n, 0, n)],
    )
    assert max(scratch_rows) <= 3 * n
