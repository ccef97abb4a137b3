import numpy as np
import pyarrow as pa

from hopweave.functions.parcels import bucket_pairs
from hopweave.operators.chunks import ConnectedComponents
from tests import brute_force
from tests.graphs import assert_rows, make_edges_df, rows_of, path_edges


def test_bucket_pairs_packs_into_few_rows_without_hub_skew():
    pairs = {(0, leaf) for leaf in range(1, 20_000)} | path_edges(*range(-5000, 1))
    batch = pa.record_batch(list(np.array(sorted(pairs)).T), ["s", "o"])
    packed_rows = pa.Table.from_batches(
        bucket_pairs([batch], size=5000, n_buckets=5)
    ).to_pylist()
    pairs_by_bucket = brute_force.successors(
        (row["bucket"], pair) for row in packed_rows for pair in zip(row["s"], row["o"])
    )
    assert {
        tuple(sorted(pair)) for bucket in pairs_by_bucket.values() for pair in bucket
    } == pairs
    assert (
        len(packed_rows) < len(pairs) / 100
        and max(map(len, pairs_by_bucket.values())) < 7000
    )


def test_small_components_stay_in_one_chunk_and_large_ones_are_returned_separately(
    spark,
):
    small_edges = {
        edge
        for start in range(0, 2000, 10)
        for edge in path_edges(*range(start, start + 10))
    }
    large_edges = {(-1, leaf) for leaf in range(-700, -1)}
    components = ConnectedComponents(
        make_edges_df(spark, {"p": small_edges | large_edges}),
        len(small_edges | large_edges),
        size=500,
    )
    assert_rows(components.large.select("s", "o"), large_edges)
    chunked_edges = rows_of(components.whole, "s", "o", "chunk")
    assert sorted(row[:2] for row in chunked_edges) == sorted(
        small_edges
    ) and components.n_cut == len(large_edges)
    assert len({(s // 10, chunk) for s, _, chunk in chunked_edges}) == 200
