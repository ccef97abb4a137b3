import pytest

from hopweave import frames
from hopweave.operators import requests
from tests.graphs import assert_rows, make_df, make_triples_df, path_edges
from tests.test_pair_counts import REQUEST_SCHEMA


@pytest.mark.parametrize("n_words", [1, frames.SIEVE_WORDS])
def test_filter_by_keys_is_exact_with_sparse_or_saturated_bloom_filter(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", n_words)
    rows = [(node, pred) for node in [*range(-500, 500), 3, None] for pred in "pq"]
    keys_df = make_df(
        spark,
        [(node, "p") for node in [*range(-900, 900, 3), 3, None]],
        "node int, pred string",
    )
    filtered_df = frames.filter_by_keys(
        make_df(spark, rows, "node bigint, pred string"), keys_df, ["node", "pred"]
    )
    assert_rows(
        filtered_df,
        [
            (node, pred)
            for node, pred in rows
            if pred == "p" and node is not None and node % 3 == 0
        ],
    )


def test_sequence_with_bound_subject_materializes_only_traversed_edges(
    spark, scratch_rows
):
    triples_df = make_triples_df(
        spark, {"p": path_edges(*range(3000)), "q": path_edges(*range(0, 3000, 2))}
    )
    requests_df = make_df(
        spark, [(1, "sequence", ["p", "q", "p"], None, 7, None)], REQUEST_SCHEMA
    )
    scratch_rows.clear()
    assert_rows(requests.objects_of(requests_df, triples_df), [(1, 11)])
    assert max(scratch_rows) < 10
