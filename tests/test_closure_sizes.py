import pytest

from hopweave.operators import estimates
from tests import brute_force
from tests.graphs import RELATIONS, assert_rows

EXPECTED_SIZES = [
    (expr, len(pairs), len(brute_force.closure(pairs)))
    for expr, pairs in RELATIONS.items()
]


def test_skips_sketches_for_components_with_few_reachable_nodes(edges, monkeypatch):
    monkeypatch.setattr(
        estimates, "merge_backwards", lambda *_: pytest.fail("sketches were sent")
    )
    assert_rows(estimates.estimate_closure_sizes(edges), EXPECTED_SIZES)


def test_falls_back_to_sketches_above_max_listed_nodes(edges, monkeypatch):
    monkeypatch.setattr(estimates, "MAX_LISTED_NODES", 4)
    assert_rows(estimates.estimate_closure_sizes(edges), EXPECTED_SIZES)
