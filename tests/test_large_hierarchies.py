import random

from hopweave.operators import labels
from hopweave.operators.reach_index import build_index
from tests.graphs import assert_rows, make_edges_df, rows_of, path_edges


def hierarchy_graph(n):
    """Build n small, deep hierarchies with shortcut edges, each upstream or downstream of a shared chain of hubs."""
    rng = random.Random(2)
    pairs = path_edges(-1, -2, -3, -4, -5) | path_edges(-2, -6, -5) | path_edges(-7, -6)
    for root in range(0, 20 * n, 20):
        pairs |= {
            (node, rng.randrange(max(root, node - 3), node))
            for node in 2 * [*range(root + 1, root + 20)]
        }
        pairs |= (
            {(root, rng.choice([-1, -3]))}
            if root % 100
            else {(-5, root + 19), (root + 3, root + 5)}
        )
    return pairs


def test_multi_chunk_hierarchy_is_labelled_in_one_pass_over_edges(spark, monkeypatch):
    pairs = hierarchy_graph(300)
    link_counts = []
    original_fn = labels._told
    edges = make_edges_df(spark, {"p": pairs, "ring": path_edges(*range(1300), 0)})
    monkeypatch.setattr(
        labels,
        "_told",
        lambda links, labelled: link_counts.append(links.count())
        or original_fn(links, labelled),
    )
    unchunked = build_index(edges).tables()
    chunked = build_index(edges, chunk_edges=1200).tables()
    assert unchunked.keys() == chunked.keys() and 0 < sum(link_counts) < len(pairs)
    for name, df in unchunked.items():
        assert_rows(chunked[name].select(*df.columns), rows_of(df))
