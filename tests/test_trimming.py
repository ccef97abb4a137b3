import pytest

from hopweave.operators import components
from tests.graphs import assert_rows, make_edges_df, path_edges


def test_skips_core_contraction_for_small_components_and_large_hierarchies(
    spark, monkeypatch
):
    cycle_edges = {
        edge
        for start in range(0, 900, 3)
        for edge in path_edges(start, start + 1, start + 2, start)
    }
    tree_edges = {(node, node // 3) for node in range(1, 3000)} | {(4, 12)}
    monkeypatch.setattr(
        components, "contract_cores", lambda edges: pytest.fail("a core was sought")
    )
    members_df = components.cycle_members(
        make_edges_df(spark, {"rings": cycle_edges, "tree": tree_edges}),
        chunk_edges=500,
    )
    expected_cycle_rows = [("rings", node, node - node % 3, 3) for node in range(900)]
    assert_rows(
        members_df, [*expected_cycle_rows, ("tree", 4, 4, 2), ("tree", 12, 4, 2)]
    )
