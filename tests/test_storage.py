from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hopweave.concurrency import run_together
from hopweave.sources import versioned
from hopweave.sources.scratch import (
    ScratchTable,
    materialize_dataframes,
    materialize,
    new_scratch_folder,
    scratch_scope,
)
from hopweave.sources.triple_table import MutableGraph
from hopweave.sources.versioned import ONE_BUCKET, VersionedTable
from tests.graphs import assert_rows, make_df

SCHEMA = "key bigint, value string"


def is_stored(table):
    return all(Path(urlparse(file).path).exists() for file in table.inputFiles())


@pytest.mark.parametrize("max_deltas", [16, 2])
def test_last_write_wins_with_or_without_compaction(
    spark, tmp_path, monkeypatch, max_deltas
):
    monkeypatch.setattr(versioned, "MAX_DELTAS", max_deltas)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], ONE_BUCKET)
    assert table.read().isEmpty()
    table.insert_new(make_df(spark, [(1, "a"), (2, "b")], SCHEMA))
    snapshot_df = table.read()
    table.upsert(make_df(spark, [(2, "c"), (3, "d")], SCHEMA))
    table.upsert(make_df(spark, [(2, None)], SCHEMA))
    table.insert_new(make_df(spark, [(3, "ignored"), (4, "e")], SCHEMA))
    assert_rows(table.read(), [(1, "a"), (2, None), (3, "d"), (4, "e")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert bool(table.obsolete_folders()) == (max_deltas == 2)


def test_single_row_batch_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_DELTAS", 1)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    batch_df = make_df(spark, [(7, "new")], SCHEMA)
    table.replace(make_df(spark, [(key, "old") for key in range(200)], SCHEMA))
    files_before = set(tmp_path.rglob("*.parquet"))
    (scanned_file,) = table.read(near=batch_df).inputFiles()
    table.upsert(batch_df)
    new_files = set(tmp_path.rglob("*.parquet")) - files_before
    assert len(files_before) == versioned.DEFAULT_BUCKETS
    assert [file.parent.name for file in new_files] == [
        Path(scanned_file).parent.name
    ] * 2
    assert_rows(
        table.read(), [(key, "new" if key == 7 else "old") for key in range(200)]
    )


def test_small_lookup_across_all_buckets_reads_only_matching_parquet_pages(
    spark, tmp_path, request
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(spark.range(1_500_000).selectExpr("id AS key", "'old' AS value"))
    keys = [*range(20), *range(900_000, 900_020)]
    keys_df = make_df(spark, [(key, None) for key in [*keys, -(2**63)]], SCHEMA)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.adaptive.enabled", "true"))
    result_df = table.lookup(keys_df)
    assert_rows(result_df, [(key, "old") for key in keys])
    scan_metrics = (
        result_df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    assert scan_metrics.apply("numFiles").value() >= versioned.DEFAULT_BUCKETS
    assert scan_metrics.apply("numOutputRows").value() < 500_000


def test_initial_graph_load_splits_bucket_sorts_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "LOAD_ROWS", 500)
    graph = MutableGraph(spark, str(tmp_path))
    graph.initialize(
        materialize(
            spark.range(16_000).selectExpr(
                "id % 8000 AS sub", "'p' AS pred", "0L AS obj"
            )
        )
    )
    assert_rows(
        graph.triples(), [(sub, "p", 0, "untouched", None) for sub in range(8000)]
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 500
    )


def test_materialize_dataframes_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return [intermediate_dfs[0].filter("id > 0")]

    (result_df,) = materialize_dataframes(spark, compute)
    assert result_df.count() == 2 and not is_stored(intermediate_dfs[0])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr(
                "key", "if(key = 1, raise_error('stopped'), value) AS value"
            )
        )
    assert_rows(table.read(), [(1, "a")])
    table.upsert(make_df(spark, [(2, "b")], SCHEMA))
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_together(spark, lambda: materialize(outer_df)),
        ]
        assert all(map(is_stored, scoped_dfs))
    assert is_stored(outer_df) and not any(map(is_stored, scoped_dfs))


def test_scratch_table_counts_rows_on_write(spark):
    assert ScratchTable(spark.range(10), counting="id > 6").count == 3
    assert ScratchTable(spark.range(10).limit(0)).count == 0


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
