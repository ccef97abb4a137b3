from hopweave.operators import labels
from hopweave.operators.reach_index import build_index
from tests import brute_force
from tests.graphs import assert_rows, make_edges_df, rows_of, path_edges


def test_large_symmetric_component_forms_one_cluster_without_cycle_search(
    spark, monkeypatch
):
    stars = {(leaf, -1 - leaf % 2) for leaf in range(60)} | {(0, -2)}
    symmetric = stars | brute_force.reverse_edges(stars)
    relations = {
        "mutual": symmetric | path_edges(100, 101, 100),
        "one way between": symmetric - {(0, -2)},
    }
    edges = make_edges_df(spark, relations)
    searched = set()
    original_cycle_members = labels.cycle_members

    def spy_cycle_members(df, size):
        searched.update(rows_of(df, "expr"))
        return original_cycle_members(df, size)

    monkeypatch.setattr(labels, "cycle_members", spy_cycle_members)
    unchunked = build_index(edges).tables()
    chunked = build_index(edges, chunk_edges=100).tables()
    assert searched == {("one way between",)} and unchunked.keys() == chunked.keys()
    for name, df in unchunked.items():
        assert_rows(chunked[name].select(*df.columns), rows_of(df))
