from hopweave.operators.changes import affected_nodes
from hopweave.operators.reach_index import build_index
from hopweave.operators.relays import plain_relations
from tests.graphs import assert_rows, make_edges_df, path_edges


def test_members_are_prefiltered_before_join_with_changed_components(spark, capsys):
    old = {
        edge
        for start in range(0, 300, 3)
        for edge in path_edges(start, start + 1, start + 2)
    }
    new = plain_relations(
        make_edges_df(spark, {"p": old - {(0, 1)} | {(5, 6), (-1, -2)}})
    ).edges
    affected = affected_nodes(build_index(make_edges_df(spark, {"p": old})), new)
    assert_rows(
        affected.select("node", "piece"),
        [(-1, None), *((node, node - node % 3) for node in range(9))],
    )
    affected.explain()
    assert "sieve_bits" in capsys.readouterr().out
