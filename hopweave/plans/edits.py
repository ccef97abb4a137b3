"""Jobs that apply a batch of changes to the triple table, stored indexes and query results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.operators import changes
from hopweave.operators.paths import step
from hopweave.plans.indexing import open_store
from hopweave.sources.index_store import IndexStore
from hopweave.sources.scratch import resolve_output_folder
from hopweave.sources.tables import load_allowed_predicates, load_triples, read_table
from hopweave.sources.triple_table import MutableGraph


def merge_triple_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving, duplicate and conflicting changes into the stored triple table and return its triples."""
    graph = MutableGraph(spark, resolve_output_folder(spark, output_dir))
    graph.initialize(load_triples(spark, data_dir))
    graph.merge(read_table(spark, data_dir, "triple_changes"))
    return graph.triples()


def refresh_stale_indexes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild, create or drop only the predicate indexes affected by the changes.

    Any missing indexes for the original graph are built first.
    """
    old_triples, store = open_store(spark, data_dir, output_dir)
    store.add_predicates(old_triples)
    new_triples = changes.apply_changes(
        old_triples, read_table(spark, data_dir, "triple_changes")
    )
    return (
        IndexStore(spark, store.path)
        .refresh_predicates(new_triples)
        .withColumnRenamed("expr", "pred")
    )


def refresh_sequence_indexes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the indexes of the allowed sequences, as ``refresh_stale_indexes`` does for predicates.

    An index is kept if the sequence's edges are unchanged, even if its individual steps were modified.
    """
    old_triples, store = open_store(spark, data_dir, output_dir)
    preds = load_allowed_predicates(spark, data_dir)
    store.add_sequences(old_triples, preds)
    new_triples = changes.apply_changes(
        old_triples, read_table(spark, data_dir, "triple_changes")
    )
    return IndexStore(spark, store.path).refresh_sequences(new_triples, preds)


def closure_delta(
    spark: SparkSession, data_dir: str, pred: str = "defersTo"
) -> DataFrame:
    """Return the pairs that the changes add to or remove from ``pred+``."""
    old_df = load_triples(spark, data_dir)
    new_df = changes.apply_changes(
        old_df,
        read_table(spark, data_dir, "triple_changes").filter(F.col("pred") == pred),
    )
    return changes.closure_delta(step(old_df, pred), step(new_df, pred))
