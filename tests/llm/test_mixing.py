from collections import Counter
from itertools import groupby
from random import Random

import pytest

from hopweave.llm import mixing
from tests.llm.corpus import with_conflicting_columns


def make_docs_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )


def plan_and_allocate(docs, scale, max_epochs=2):
    sizes = mixing.measure_documents(docs)
    plan = mixing.plan_mix(
        sizes, mixing.assign_round_robin_weights(sizes, (3, 1, 2)), scale, max_epochs
    )
    return plan, mixing.assign_copy_counts(sizes, plan).collect()


def targets_by_source(plan):
    return {row.source: row.target for row in plan.collect()}


def expected_copies(rows):
    """Return copy counts per hash, cycling through one source in hash order until the total is closest to its target."""
    sorted_rows = sorted(rows, key=lambda row: row.draw)
    epochs, remaining = divmod(int(rows[0].target + 0.5), rows[0].source_size)
    copies = {}
    for draw, tied_rows in groupby(sorted_rows, lambda row: row.draw):
        n_words = sum(row.size for row in tied_rows)
        copies[draw] = epochs + (remaining > 0 and 2 * remaining >= n_words)
        remaining -= n_words
    return copies


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 1000, "é": 260, None: 730}
    plan, _ = plan_and_allocate(
        make_docs_df(
            spark, [(1, "w " * size, source) for source, size in sizes.items()]
        ),
        scale=1,
    )
    assert targets_by_source(plan) == pytest.approx(
        {"B": 20, "a": 365, "é": 520, None: 1095}
    )


@pytest.mark.parametrize("level_bits", [12, 3])
def test_threshold_sampling_matches_sorting_and_mixes_are_nested(
    spark, monkeypatch, level_bits
):
    monkeypatch.setattr(mixing, "LEVEL_BITS", level_bits)
    rng = Random(0)
    sources = ["hot", "hot", "hot", "a", "b", None]
    rows = [(n, "w " * rng.randrange(1, 40), rng.choice(sources)) for n in range(900)]
    docs = make_docs_df(
        spark, [*rows, *rows[:50], (None, "x y", "a"), (None, "z", "a")]
    )
    (_, small_mix), (_, large_mix) = plan_and_allocate(docs, 0.4), plan_and_allocate(
        docs, 1.5
    )
    for allocations in (small_mix, large_mix):
        for source in ("hot", "a", "b", None):
            source_rows = [row for row in allocations if row.source == source]
            assert {row.draw: row.copies for row in source_rows} == expected_copies(
                source_rows
            )
    large_mix_copies = {row.draw: row.copies for row in large_mix}
    assert all(row.copies <= large_mix_copies[row.draw] <= 2 for row in small_mix)


def test_mix_replicates_rows_and_preserves_columns(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "w\n" * 300_000, "a"),
        (4, "x y", None),
        (4, "x y", None),
    ]
    docs = make_docs_df(spark, rows)
    plan, allocations = plan_and_allocate(docs, scale=2)
    assert sorted((row.doc_id, row.size, row.target) for row in allocations) == [
        (1, 0, 600_000),
        (2, 0, 0),
        (3, 300_000, 600_000),
        (4, 2, 8),
        (4, 2, 8),
    ]
    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    copies = Counter((row.doc_id, row.size) for row in mixed_df.collect())
    assert copies == {(1, "extra"): 2, (3, "extra"): 2, (4, "extra"): 4}


def test_sources_without_weight_get_zero_target(spark):
    sizes = mixing.measure_documents(
        make_docs_df(spark, [(1, "a b", "in"), (2, "c d", "out"), (3, "e f", "null")])
    )
    weights = spark.createDataFrame(
        [("in", 1.0), ("null", None), ("absent", 5.0)], "source string, weight double"
    )
    assert targets_by_source(mixing.plan_mix(sizes, weights)) == {
        "in": 2,
        "out": 0,
        "null": 0,
    }


def test_empty_input_returns_empty_mix(spark):
    docs = make_docs_df(spark, [])
    plan, allocations = plan_and_allocate(docs, 1.5)
    assert allocations == mixing.apply_mix(docs, plan).collect() == []
