from collections import Counter
from functools import partial
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hopweave.llm import hamming_join, near_dedup, tables
from hopweave.llm.hamming_join import HammingIndex, hamming_links
from hopweave.llm.linking import regroup, spanning_cells, spanning_links
from hopweave.llm.near_dedup import drop_near_duplicates, near_duplicates
from hopweave.llm.shingles import shingle_sets, minhash_signatures
from hopweave.sources.scratch import materialize
from tests.llm.corpus import random_text, min_reachable_ids, make_text_df, split_words


def shingles_of(text):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows):
    doc_shingles = [(doc_id, shingles_of(text)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in doc_shingles if doc_id is not None
    ]
    links = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if x and y and 100 * len(x & y) >= 75 * len(x | y)
    ]
    component_ids = min_reachable_ids([doc_id for doc_id, _ in docs_with_id], links)
    return Counter(
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingles in doc_shingles
    )


def generate_near_duplicates(rng):
    """Generate chains of randomly edited texts with similarities both above and below the threshold."""
    texts = []
    for n_members in (2, 3, 8, 90):
        variants = [random_text(rng, 90).split()]
        while len(variants) < n_members:
            edited = list(rng.choice(variants))
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(90)] = random_text(rng, 1)
            variants.append(edited)
        texts += map(" ".join, variants)
    footer = random_text(rng, 30)
    texts += [f"{random_text(rng, rng.randrange(1, 12))} {footer}" for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_rows", [1024, 4])
def test_components_match_brute_force(spark, block_rows):
    rows = generate_near_duplicates(Random(block_rows))
    result_df = near_duplicates(
        make_text_df(spark, rows), index=HammingIndex(block_rows=block_rows)
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_duplicates(rows)


def test_handles_edge_case_rows(spark):
    rng = Random(1)
    long_text = random_text(rng, 150_000)
    eight_words = random_text(rng, 8)
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["x " * 50, "x " * 5]
    texts += [
        long_text,
        long_text[:-2000],
        long_text[:300_000] + random_text(rng, 100_000),
        eight_words,
        eight_words.rpartition(" ")[0],
    ]
    rows = [
        *enumerate(texts),
        (None, "one two"),
        (None, None),
        (3, "One two"),
        (-7, "é"),
        (-7, "a b"),
        (2**62, ""),
    ]
    assert Counter(
        map(tuple, near_duplicates(make_text_df(spark, rows)).collect())
    ) == brute_force_near_duplicates(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_text_df(spark, [])).collect() == []


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = make_text_df(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A B"),
            (3, "c"),
            (4, None),
            (5, None),
            (None, "c"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:3] for row in deduped_df.collect()) == Counter(
        (doc_id, text, "extra")
        for doc_id, text in [(1, "a b"), (3, "c"), (4, None), (5, None), (None, "c")]
    )


@pytest.mark.parametrize(
    "n_words", [tables.BITMAP_WORDS, 1], ids=["sparse bitmap", "crowded bitmap"]
)
def test_bitmap_split_preserves_all_rows_without_shuffle(spark, monkeypatch, n_words):
    monkeypatch.setattr(tables, "BITMAP_WORDS", n_words)
    lookup_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1, *range(100, 400, 7)]
    docs = make_text_df(
        spark, [(doc_id, "a") for doc_id in [None, *lookup_ids, *range(1000)]]
    )
    docs = docs.withColumns({"word": F.lit(1), "bits": F.lit(2)})
    splits = tables.split_by_id_bitmap(
        docs, make_text_df(spark, [(doc_id, "") for doc_id in [None, *lookup_ids]])
    )
    candidate_ids, unmatched_ids = (
        [row.doc_id for row in df.collect()] for df in splits
    )
    assert Counter(candidate_ids + unmatched_ids) == Counter(
        [None, *lookup_ids, *range(1000)]
    )
    assert not set(unmatched_ids) & set(lookup_ids) and (
        set(candidate_ids) == set(lookup_ids)
    ) == (n_words > 1)
    assert all(
        "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
        for df in splits
    )


@pytest.mark.parametrize(
    "index", [HammingIndex(4, 4, 1, block_rows=3), HammingIndex(2, 6, 2)]
)
def test_hamming_join_components_match_brute_force(spark, index):
    rng = np.random.default_rng(0)
    signatures = list(rng.integers(0, 30_000, (25, index.length)))
    while len(signatures) < 250:
        mutated = signatures[rng.integers(len(signatures))].copy()
        positions = rng.choice(
            index.length, index.max_distance + rng.integers(2), replace=False
        )
        mutated[positions] = rng.integers(-30_000, 0, len(positions))
        signatures.append(mutated)
    df = spark.createDataFrame(
        list(enumerate(np.array(signatures).tolist())),
        "id bigint, signature array<smallint>",
    )
    expected_links = [
        (a, b)
        for a, b in combinations(range(250), 2)
        if (signatures[a] != signatures[b]).sum() <= index.max_distance
    ]
    links = hamming_links(df, index).collect()
    assert min_reachable_ids(range(250), links) == min_reachable_ids(
        range(250), expected_links
    )


@pytest.mark.parametrize("density", [0, 0.002, 0.01, 0.5, 1])
@pytest.mark.parametrize("shape", [(0, 0), (0, 3), (3, 0), (1, 200), (300, 200)])
def test_spanning_cells_are_sparse_and_preserve_components(shape, density):
    adjacency = np.random.default_rng(0).random(shape) < density

    def find_components(rows, columns):
        return min_reachable_ids(
            range(sum(shape)), zip(rows.tolist(), (columns + shape[0]).tolist())
        )

    cells = spanning_cells(adjacency)
    assert len(cells[0]) <= 5 * sum(shape)
    assert find_components(*cells) == find_components(*np.nonzero(adjacency))


def test_near_duplicate_bucket_needs_one_comparison_per_member(spark):
    memberships = materialize(
        spark.range(20_000).selectExpr("0L AS bucket", "id", "0L AS pivot")
    )
    items = spark.range(20_000).selectExpr("id", "id % 3 AS item", "0.001D AS load")
    links = spanning_links(
        memberships,
        items,
        lambda left, right: F.abs(left - right) < 3,
        link_matrix=None,
    )
    assert links.count() == 19_999


@pytest.mark.parametrize(
    "pivot_item",
    [-100, 0],
    ids=["the pivot is an outlier", "the pivot links with a few"],
)
def test_large_group_not_matching_pivot_avoids_all_pairs_comparison(spark, pivot_item):
    n = 20_000
    n_comparisons = spark.sparkContext.accumulator(0)

    def link_matrix(left, right):
        n_comparisons.add(len(left) * len(right))
        return np.abs(left.to_numpy()[:, None] - right.to_numpy()) < 3

    memberships = materialize(
        spark.range(n).selectExpr("0L AS bucket", "id", "0L AS pivot")
    )
    item_expr = f"CASE WHEN id = 0 THEN {pivot_item} WHEN id % 5000 = 7 THEN 100 ELSE id % 10 END AS item"
    items = spark.range(n).selectExpr("id", item_expr, "0.01D AS load")
    links = spanning_links(
        memberships, items, lambda left, right: F.abs(left - right) < 3, link_matrix
    ).collect()
    expected = {
        i: 7 if i % 5000 == 7 else min(i, 1 if pivot_item else 0) for i in range(n)
    }
    assert min_reachable_ids(range(n), links) == expected
    assert n_comparisons.value < 300 * n


def test_chain_is_compared_only_within_sub_buckets(spark):
    n = 20_000
    n_comparisons = spark.sparkContext.accumulator(0)

    def link_matrix(left, right):
        n_comparisons.add(len(left) * len(right))
        return np.abs(left.to_numpy()[:, None] - right.to_numpy()) < 2

    memberships = materialize(
        spark.range(n).selectExpr("0L AS bucket", "id", "0L AS pivot")
    )
    items = spark.range(n).selectExpr("id", "id + id DIV 5000 AS item", "0.01D AS load")
    sub_buckets = spark.range(n).selectExpr(
        "id", "explode(array(2 * (id DIV 8), 2 * ((id + 4) DIV 8) + 1)) AS bucket"
    )
    refine = partial(regroup, finer=sub_buckets)
    links = spanning_links(
        memberships,
        items,
        lambda left, right: F.abs(left - right) < 2,
        link_matrix,
        refine,
    )
    assert min_reachable_ids(range(n), links.collect()) == {
        i: i - i % 5000 for i in range(n)
    }
    assert n_comparisons.value < 300 * n


def test_bucket_is_split_only_if_it_reduces_candidate_pairs(spark):
    members = spark.range(200).selectExpr(
        "id DIV 100 AS bucket", "id", "id >= 180 AS core"
    )
    overlapping_expr = "array_remove(array(-1L, -2L, -3L, -4L), -1 - id % 4)"
    sub_buckets = members.selectExpr(
        "id", f"explode(if(id < 100, {overlapping_expr}, array(id DIV 10))) AS bucket"
    )
    expected = [(i, 0 if i < 100 else i - i % 10) for i in range(180)]
    assert (
        sorted(
            map(tuple, regroup(members, sub_buckets).select("id", "pivot").collect())
        )
        == expected
    )


def verify_and_get_rebucketed_ids(spark, rows):
    """Check the result against brute force and return the IDs of the documents passed to ``regroup``."""
    with patch.object(near_dedup, "regroup", wraps=regroup) as regroup_spy:
        result_df = near_duplicates(
            make_text_df(spark, rows), index=HammingIndex(block_rows=16)
        )
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_duplicates(rows)
    return {row.id for row in regroup_spy.call_args.args[0].collect()}


def test_long_revision_chain_matches_brute_force(spark):
    rng = Random(3)
    words = random_text(rng, 4000).split()
    # Excerpts of 104 words match if they start at most 14 words apart, so the chain breaks at every step of 15.
    starts = np.cumsum(rng.choices([3, 9, 14, 15], [4, 4, 4, 1], k=250)).tolist()
    rng.shuffle(starts)
    rows = [
        (doc_id, " ".join(words[start : start + 104]))
        for doc_id, start in enumerate(starts)
    ]
    rows += [(0, rows[100][1] + " more"), (7, rows[200][1] + " more")]
    assert len(verify_and_get_rebucketed_ids(spark, rows)) > 200


def test_documents_sharing_only_a_template_are_pruned_before_comparison(spark):
    rng = Random(4)
    template = random_text(rng, 94)
    # With 90 shared shingles and 15 unique ones each, Jaccard similarity is exactly 75%; with 16 it falls below.
    texts = [
        f"{template} {random_text(rng, 15 if n in (50, 150) else 16 + n % 5)}"
        for n in range(220)
    ]
    rows = [*enumerate(texts), (220, random_text(rng, 100))]
    assert {50, 150} <= (
        candidate_ids := verify_and_get_rebucketed_ids(spark, rows)
    ) and len(candidate_ids) < 10


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = Random(5)
    n = 4000
    n_comparisons = spark.sparkContext.accumulator(0)

    def spanning_links_spy(memberships, items, is_linked, link_matrix, **options):
        def link_matrix_spy(left, right):
            n_comparisons.add(len(left) * len(right))
            return link_matrix(left, right)

        return spanning_links(memberships, items, is_linked, link_matrix_spy, **options)

    monkeypatch.setattr(hamming_join, "spanning_links", spanning_links_spy)
    template = random_text(rng, 100)
    pages = [f"{template} {random_text(rng, 100)}" for _ in range(n)]
    # Half of the pages have a revision, so their non-template shingles are rare but not unique to one document.
    texts = pages + [f"{page} {random_text(rng, 20)}" for page in pages[: n // 2]]
    result = near_duplicates(make_text_df(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.component_id for row in result} == {
        doc_id: doc_id % n for doc_id in range(len(texts))
    }
    assert n_comparisons.value < 200 * len(texts)


def test_signature_distance_distribution_matches_independent_minhashes():
    rng = Random(2)
    texts = [
        text
        for _ in range(600)
        for full_text in [random_text(rng, 204)]
        for text in (full_text, full_text.split(" ", 50)[-1])
    ]
    signatures = minhash_signatures(*shingle_sets(pa.array(texts), 5), 64)
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(16, abs=0.5)
    assert distances.var() == pytest.approx(12, rel=0.2)
