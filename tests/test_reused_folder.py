"""Tests for index jobs that reuse the output folder of a previous job or an interrupted build."""

from collections import defaultdict

import pytest

from hopweave.plans import edits, edits_sql, indexing, indexing_sql, stars, stars_sql
from hopweave.sources.index_store import IndexStore
from tests.duck import assert_matches_sql
from tests.graphs import (
    assert_rows,
    change,
    rows_of,
    triple_rows,
    path_edges,
    write_tables,
)

GRAPH = {
    "liesIn": path_edges(20, 21, 22),
    "defersTo": path_edges(*range(1, 9), 1),
    "followedBy": path_edges(1, 2, 3, 4),
    "bornIn": {(1, 20), (2, 21)},
    "notedFor": {(20, 2), (21, 1)},
    "bornOn": {(1, 90)},
}
CHANGES = [
    change(1, 0, "delete", 21, 22, "liesIn"),
    change(2, 0, "add", 3, 21, "bornIn"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    allowed_preds = [("bornIn",), ("notedFor",)]
    return write_tables(
        tmp_path,
        triples=triple_rows(GRAPH),
        sequence_preds=allowed_preds,
        triple_changes=CHANGES,
    )


def test_interrupted_build_keeps_progress_and_later_jobs_report_only_their_indexes(
    spark, data_dir, tmp_path
):
    index_dir = tmp_path / "indexes"
    store = IndexStore(spark, str(index_dir))
    original_save = IndexStore._save

    def save_or_interrupt(self, graph, expressions, started):
        if ["liesIn"] in expressions:
            raise InterruptedError
        original_save(self, graph, expressions, started)

    def assert_job_matches_sql(job, sql):
        assert_matches_sql(
            job(spark, data_dir, str(index_dir)).toArrow(), sql, data_dir
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IndexStore, "_save", save_or_interrupt)
        indexing.build_all_indexes(spark, data_dir, str(index_dir))
    saved_entries = set(rows_of(store.catalogue()))
    assert {row[0] for row in saved_entries} == {"defersTo", "followedBy"}

    build_log = indexing.index_build_log(spark, data_dir, str(index_dir)).collect()
    assert saved_entries < set(rows_of(store.catalogue()))
    assert_is_build_log(build_log)

    assert_job_matches_sql(stars.run_star_workload, stars_sql.RUN_STAR_WORKLOAD)
    files_before = set(index_dir.rglob("*"))
    assert_job_matches_sql(indexing.build_all_indexes, indexing_sql.BUILD_ALL_INDEXES)
    assert_job_matches_sql(indexing.index_predicates, indexing_sql.INDEX_PREDICATES)
    assert_job_matches_sql(indexing.index_sequences, indexing_sql.INDEX_SEQUENCES)
    resumed_df = indexing.resume_index_build(spark, data_dir, str(index_dir)).filter(
        "pred IN ('bornOn', 'liesIn')"
    )
    assert_rows(
        resumed_df, [("bornOn", "not_chainable", 1, None), ("liesIn", "kept", 2, 3)]
    )
    assert set(index_dir.rglob("*")) == files_before

    assert_job_matches_sql(edits.refresh_stale_indexes, edits_sql.REFRESH_STALE_INDEXES)
    assert_job_matches_sql(
        edits.refresh_sequence_indexes, edits_sql.REFRESH_SEQUENCE_INDEXES
    )
    write_tables(
        tmp_path, triples=triple_rows(GRAPH | {"followedBy": path_edges(3, 2, 77)})
    )
    assert_job_matches_sql(stars.star_long_paths, stars_sql.STAR_LONG_PATHS)


def test_ignores_stale_indexes_from_another_graph(spark, tmp_path):
    index_dir = str(tmp_path / "indexes")
    stars.star_then_step(
        spark,
        write_tables(tmp_path, triples=triple_rows({"cites": path_edges(1, 2, 3)})),
        index_dir,
    )
    data_dir = write_tables(tmp_path, triples=triple_rows({"kindOf": path_edges(5, 5)}))
    assert_rows(
        indexing.replace_and_read_index(spark, data_dir, index_dir),
        [("kindOf", 5, 5, True)],
    )


def assert_is_build_log(build_log):
    edge_counts_by_save = defaultdict(list)
    for entry in build_log:
        edge_counts_by_save[entry.save_no].append(entry.n_edges)
    total_edges = sum(entry.n_edges for entry in build_log)
    assert sorted(edge_counts_by_save) == list(
        range(1, len(edge_counts_by_save) + 1)
    ) and all(entry.index_rows > 0 for entry in build_log)
    assert all(
        len(counts) == 1 or 4 * sum(counts) <= total_edges
        for counts in edge_counts_by_save.values()
    )
    is_sequence = [
        "/" in entry.expr
        for entry in sorted(build_log, key=lambda entry: entry.save_no)
    ]
    assert is_sequence == sorted(is_sequence) and is_sequence[-1]


def test_indexes_are_saved_in_small_batches_with_predicates_first(spark, small_dir):
    assert_is_build_log(indexing.index_build_log(spark, small_dir).collect())
