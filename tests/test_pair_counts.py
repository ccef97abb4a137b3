import pytest

from hopweave.operators import requests
from hopweave.operators.reach_index import build_index
from tests import brute_force
from tests.graphs import RELATIONS, assert_rows, make_df, make_triples_df

REQUEST_SCHEMA = "request_id bigint, path_kind string, preds array<string>, inverse_preds array<string>, sub bigint, obj bigint"


@pytest.mark.parametrize("n_named", [1, 31, 32, 70])
def test_unrequested_predicates_do_not_create_label_sets(spark, scratch_rows, n_named):
    requested = {
        f"named {n}": {(n, n + 1), (n + 1, n), (0, 1), (-1, -1), (-2 - n, 0)}
        for n in range(n_named)
    }
    unrequested = {
        f"other {bit}": {(n, n + 1) for n in range(2048) if n >> bit & 1} | {(5, 5)}
        for bit in range(11)
    }
    requested_pairs, unrequested_pairs = (
        set().union(*relations.values()) for relations in (requested, unrequested)
    )
    request_rows = [
        (1, "alternative", [*requested], None),
        (2, "negated", [*requested], [*requested]),
        (3, "inverse", ["named 0"], []),
    ]
    requests_df = make_df(spark, request_rows, REQUEST_SCHEMA)
    triples = make_triples_df(spark, requested | unrequested)
    scratch_rows.clear()
    expected = [
        (1, len(requested_pairs)),
        (2, len(unrequested_pairs | brute_force.reverse_edges(unrequested_pairs))),
        (3, len(requested["named 0"])),
    ]
    assert_rows(requests.pair_counts(requests_df, triples), expected)
    assert max(scratch_rows) < 500


def test_pair_totals_do_not_double_count_through_cycles_or_hubs(edges):
    closures = {expr: brute_force.closure(pairs) for expr, pairs in RELATIONS.items()}
    self_pair_counts = {
        expr: sum(s == o for s, o in pairs) for expr, pairs in closures.items()
    }
    expected = [
        (expr, len(closures[expr]) - n_self, n_self)
        for expr, n_self in self_pair_counts.items()
    ]
    assert_rows(build_index(edges, max_copied=1).pair_totals(), expected)
