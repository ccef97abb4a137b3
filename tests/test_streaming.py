"""Streaming recovery tests: each job receives several micro-batches and is interrupted during the last one."""

import pytest
from pyspark.errors import StreamingQueryException

from hopweave.sources.tables import table_schema
from hopweave.streaming.edits import ChangeCountJob, IndexMaintenanceJob, TripleStateJob
from hopweave.streaming.job import read_parquet_stream
from hopweave.streaming.ntriples import NTriplesIngestJob, read_text_stream
from hopweave.streaming.requests import ReachService
from tests.graphs import (
    MIDNIGHT,
    assert_rows,
    change,
    make_df,
    make_triples_df,
    path_edges,
)

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def run_and_fail_after(job, stream_df, target, method_name):
    """Run the job and inject a failure after ``method_name`` of ``target`` returns, before Spark commits the batch."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(target, method_name, call_then_fail)
        job.start(stream_df).awaitTermination()


@pytest.fixture
def deliver(spark, tmp_path):
    def append_to_stream(table_name, rows):
        make_df(spark, rows, table_schema(table_name)).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return read_parquet_stream(spark, str(tmp_path / "inbox"), table_name)

    return append_to_stream


def test_ntriples_ingest_deduplicates_triples(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = NTriplesIngestJob(spark, str(tmp_path))
    stream_df = read_text_stream(spark, str(input_dir), files_per_batch=1)
    # Synthetic test data; "broken" represents a malformed line.
    (input_dir / "a.nt").write_text("<x:a> <x:p> <x:b> .\nbroken\n")
    (input_dir / "b.nt").write_text("# nothing new\n<x:a>\t<x:p> <x:b>.\n")
    job.start(stream_df).awaitTermination()
    (input_dir / "c.nt").write_text(
        "<x:a> <x:p> <x:b> .\n<x:a> <x:p> _:c .\n<x:a> <x:p> _:c .\nbroken\n"
    )
    run_and_fail_after(job, stream_df, job, "apply")
    job.start(stream_df).awaitTermination()
    assert_rows(job.result(), [("x:a", "x:p", "x:b"), ("x:a", "x:p", "_:c")])
    assert_rows(
        job.quarantine.read().drop("line_id"), [("a.nt", "broken"), ("c.nt", "broken")]
    )


def test_batches_run_with_adaptive_execution(spark, tmp_path, deliver, monkeypatch):
    job = TripleStateJob(spark, str(tmp_path))
    aqe_settings = []
    monkeypatch.setattr(
        job,
        "apply",
        lambda batch_df: aqe_settings.append(
            batch_df.sparkSession.conf.get(AQE_ENABLED_KEY)
        ),
    )
    job.start(deliver("triple_changes", [change(1, 0, "add", 1, 1)])).awaitTermination()
    assert aqe_settings == ["true"]


def test_late_arriving_change_does_not_overwrite_newer_state(spark, tmp_path, deliver):
    job = TripleStateJob(spark, str(tmp_path))
    job.start(
        deliver(
            "triple_changes", [change(1, 50, "delete", 1, 1), change(2, 0, "add", 2, 2)]
        )
    ).awaitTermination()
    stream_df = deliver(
        "triple_changes",
        [change(3, 10, "add", 1, 1, delay=9000), change(4, 0, "delete", 2, 2)],
    )
    run_and_fail_after(job, stream_df, job, "apply")
    job.start(stream_df).awaitTermination()
    assert_rows(
        job.result().select("sub", "present", "change_id"),
        [(1, False, 1), (2, False, 4)],
    )


def test_changes_are_counted_exactly_once_by_event_hour(spark, tmp_path, deliver):
    job = ChangeCountJob(spark, str(tmp_path))
    first_batch = [
        change(1, 59, "add", 1, 1, delay=500),
        change(2, 60, "add", 1, 1, delay=60),
        change(3, 0, "ADD", 1, 1),
    ]
    job.start(deliver("triple_changes", first_batch)).awaitTermination()
    second_batch = [
        change(1, 59, "add", 1, 1),
        change(2, 60, "add", 1, 1, delay=99),
        change(4, 0, "delete", 1, 1, delay=61),
    ]
    stream_df = deliver("triple_changes", second_batch)
    run_and_fail_after(job, stream_df, job.ledger, "upsert")
    job.start(stream_df).awaitTermination()
    counts_df = job.result().selectExpr(
        "hour(hour_start)", "n_adds", "n_deletes", "n_late"
    )
    assert_rows(counts_df, [(0, 1, 1, 1), (1, 1, 0, 0)])


def test_index_is_updated_when_cycles_merge_and_split(spark, tmp_path, deliver):
    triples_df = make_triples_df(
        spark,
        {"p": path_edges(1, 2, 1) | path_edges(2, 3, 4, 3), "q": path_edges(4, 1)},
    )
    job = IndexMaintenanceJob(spark, str(tmp_path), triples_df, "p")
    job.start(deliver("triple_changes", [change(1, 0, "add", 4, 1)])).awaitTermination()
    assert_rows(job.result(), [(node, 1, True, 4) for node in (1, 2, 3, 4)])
    stream_df = deliver(
        "triple_changes",
        [change(2, 1, "delete", 1, 2), change(3, 1, "add", 1, 2, pred="q")],
    )
    run_and_fail_after(job, stream_df, job.graph, "merge")
    restarted_job = IndexMaintenanceJob(spark, str(tmp_path), triples_df, "p")
    restarted_job.start(stream_df).awaitTermination()
    assert_rows(
        restarted_job.result(),
        [(1, 1, False, 0), (2, 2, False, 3), (3, 3, True, 3), (4, 3, True, 3)],
    )


def test_each_request_is_answered_exactly_once(spark, tmp_path, deliver):
    def make_request(request_id, kind, preds, sub, obj):
        return request_id, MIDNIGHT, kind, preds, None, sub, obj

    job = ReachService(
        spark,
        str(tmp_path),
        make_triples_df(spark, {"p": path_edges(1, 2, 3), "flat": path_edges(1, 2)}),
    )
    first_batch = [
        make_request(1, "one_or_more", ["p"], 1, 3),
        make_request(2, "one_or_more", ["p"], 1, 1),
    ]
    job.start(deliver("path_requests", first_batch * 2)).awaitTermination()
    second_batch = [
        make_request(3, "zero_or_more", None, 9, 9),
        make_request(4, "one_or_more", ["flat"], 1, 2),
        make_request(5, "one_or_more", ["p"], 1, None),
        make_request(6, "inverse", ["p"], 2, 1),
    ]
    stream_df = deliver("path_requests", first_batch + second_batch)
    run_and_fail_after(job, stream_df, job, "apply")
    job.start(stream_df).awaitTermination()
    assert_rows(
        job.result(),
        [(1, "p", True), (2, "p", False), (3, None, True), (4, "flat", True)],
    )
