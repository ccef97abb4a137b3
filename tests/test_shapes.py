from hopweave.operators import condensation
from tests import brute_force
from tests.graphs import assert_rows, make_edges_df, path_edges

COLUMNS = [
    "expr",
    "n_edges",
    "n_nodes",
    "n_sources",
    "n_sinks",
    "cyclic",
    "max_cluster",
    "n_cycles",
]


def expected_shapes(relations):
    for expr, pairs in relations.items():
        subjects, objects = map(set, zip(*pairs))
        cyclic_scc_sizes = {
            cluster: size
            for cluster, cyclic, size in brute_force.strongly_connected_components(
                pairs
            ).values()
            if cyclic
        }
        node_counts = (
            len(subjects | objects),
            len(subjects - objects),
            len(objects - subjects),
        )
        yield expr, len(pairs), *node_counts, bool(cyclic_scc_sizes), max(
            cyclic_scc_sizes.values(), default=1
        ), len(cyclic_scc_sizes)


def test_metrics_are_aggregated_across_small_and_large_components(spark):
    relations = {
        "p": {(leaf, 0) for leaf in range(40)}
        | path_edges(50, 51, 52, 51)
        | path_edges(60, 61),
        "q": path_edges(1, 2, 3),
    }
    graph = condensation.condense(make_edges_df(spark, relations), chunk_edges=30)
    assert_rows(graph.measures().select(*COLUMNS), expected_shapes(relations))
