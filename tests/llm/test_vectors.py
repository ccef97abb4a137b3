"""Test near-duplicate vector detection and exact top-k search against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from hopweave.llm.embedding_dedup import near_duplicate_vectors, principal_axes
from hopweave.llm.top_k import quantize, top_k
from tests.llm.corpus import min_reachable_ids, with_conflicting_columns

INVALID_VECTORS = [None, [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0]]


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    )


def clustered_vectors(dim):
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(30, dim))[rng.integers(-15, 30, 1300).clip(0)]
    vectors += rng.normal(size=vectors.shape) * rng.uniform(0.1, 0.4, (1300, 1))
    vectors[100:140], vectors[140:150] = vectors[0], 3 * vectors[1]
    return vectors


def search(spark, rows, where="true", **options):
    vectors = with_conflicting_columns(
        make_vectors_df(spark, rows).select(
            "vec_id", quantize("embedding").alias("vector")
        )
    )
    return sorted(
        map(tuple, top_k(vectors.filter(where), vectors, **options).collect())
    )


@pytest.mark.parametrize(
    ("length", "threshold", "slab_rows"),
    [(70, 0.95, 8192), (40, 0.95, 300), (3, 0.999, 60)],
)
def test_links_and_components_match_brute_force(spark, length, threshold, slab_rows):
    vectors = clustered_vectors(length)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= threshold) & ~np.eye(
        len(normalized), dtype=bool
    )
    component = min_reachable_ids(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    actual = near_duplicate_vectors(
        make_vectors_df(spark, enumerate(vectors.tolist())), threshold, slab_rows
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in component.items()
    ]


def test_principal_axes_are_sorted_by_descending_energy(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 3)) * [1, 20, 4]
    axes = principal_axes(
        spark.createDataFrame(
            [(row,) for row in vectors.tolist()], "vector array<double>"
        )
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_near_duplicate_detection_handles_edge_case_vectors(spark):
    isolated = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [],
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [
        *enumerate(isolated),
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    actual = near_duplicate_vectors(
        make_vectors_df(spark, [*rows, (None, [1.0, 1.0])])
    ).collect()
    linked = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (22, 3, 20, False),
        (None, 0, None, True),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [*((n, 0, n, True) for n in range(len(isolated))), *linked]
    )


@pytest.mark.parametrize(
    ("length", "n_slices", "block_rows"), [(32, 2, 8192), (9, 3, 100), (2, 4, 500)]
)
def test_search_matches_brute_force(spark, length, n_slices, block_rows):
    vectors = clustered_vectors(length) / (300 if length == 2 else 1)
    vectors[10] = 0
    quantized = np.floor(1024 * vectors).astype(np.int64)
    expected = []
    for query in range(0, len(quantized), 10):
        best = sorted(
            (-score, n)
            for n, score in enumerate((quantized @ quantized[query]).tolist())
            if n != query
        )[:10]
        expected += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(best, 1)
        ]
    options = {"n_slices": n_slices, "block_rows": block_rows}
    assert (
        search(spark, enumerate(vectors.tolist()), "vec_id % 10 = 0", **options)
        == expected
    )


def test_search_handles_small_inputs_and_edge_case_vectors(spark):
    big = 2**30 + 1
    rows = [*enumerate([*INVALID_VECTORS, [1e30, None]]), (None, [1.0])]
    rows += [(7, [big / 1024, -1e-9]), (8, [-big / 1024]), (9, []), (9, [])]
    assert search(spark, rows) == [
        (7, 1, 9, 0),
        (7, 2, 8, -big * big),
        (8, 1, 9, 0),
        (8, 2, 7, -big * big),
        (9, 1, 7, 0),
        (9, 2, 8, 0),
    ]
    assert search(spark, [(1, [1.0])]) == []


@pytest.mark.parametrize(
    "vectors",
    [
        [[3e6, 0.0], [1.0, 0.0], [-1.0, 0.5], [0.5, 0.5], [0.0, -5e12]],
        # The partial dot products of the first two vectors overflow int64, but cancel out.
        [
            [2.0**30, 2.0**30],
            [2.0**30 + 1, -(2.0**30)],
            [1.0, 0.0],
            [0.0, 1.0],
            [-1.0, 0.5],
        ],
    ],
)
def test_search_handles_large_norm_vectors_when_scores_fit_int64(spark, vectors):
    quantized = np.floor(1024 * np.array(vectors)).astype(np.int64).astype(object)
    expected = []
    for query, scores in enumerate(quantized @ quantized.T):
        best = sorted((-score, n) for n, score in enumerate(scores) if n != query)[:2]
        expected += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(best, 1)
        ]
    assert search(spark, enumerate(vectors), k=2) == expected


@pytest.mark.parametrize("vectors", [[[3e6], [3e6]], [[1e30], [1.0]]])
def test_search_raises_when_score_overflows_int64(spark, vectors):
    with pytest.raises(Exception, match="does not fit 64 bits"):
        search(spark, enumerate(vectors))


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(make_vectors_df(spark, [])).collect()
        == search(spark, [])
        == []
    )
