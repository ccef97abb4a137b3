"""Jobs for cycle analysis, connected components, graph condensation and transitive reduction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators import cycles
from hopweave.operators.chunks import CHUNK_EDGES
from hopweave.operators.components import connected_groups
from hopweave.operators.condensation import condense, condense_chainable
from hopweave.operators.propagation import levelled_links
from hopweave.operators.reduction import classify_edges
from hopweave.operators.segments import SegmentGraph
from hopweave.operators.statistics import cycle_statistics
from hopweave.sources.scratch import materialize_dataframes, resolve_output_folder
from hopweave.sources.sinks import write_table
from hopweave.sources.tables import load_edges, load_triples, table_path


def classify_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each predicate as flat, acyclic, cyclic or mixed."""
    return cycles.classify_shapes(load_edges(spark, data_dir)).withColumnRenamed(
        "expr", "pred"
    )


def cycle_clusters(
    spark: SparkSession,
    data_dir: str,
    pred: str = "linksTo",
    chunk_edges: int = CHUNK_EDGES,
) -> DataFrame:
    """Find the strongly connected components of one predicate. ``chunk_edges`` sets the chunk size per task."""
    graph = condense(load_edges(spark, data_dir, [pred]), chunk_edges)
    return graph.nodes().select("node", "cluster", "cyclic", "cluster_size")


def cycle_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing edges of each cycle, per predicate."""
    return cycles.cycle_exits(
        condense_chainable(load_edges(spark, data_dir))
    ).withColumnRenamed("expr", "pred")


def cycle_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming edges of each cycle, per predicate."""
    return cycles.cycle_entries(
        condense_chainable(load_edges(spark, data_dir))
    ).withColumnRenamed("expr", "pred")


def cycle_throughs(
    spark: SparkSession, data_dir: str, pred: str = "defersTo"
) -> DataFrame:
    """Return the (entry, exit) node pairs for each cycle of ``pred`` that has both an entry and an exit."""
    return cycles.cycle_entry_exit_pairs(
        condense(load_edges(spark, data_dir, [pred]))
    ).drop("expr")


def cycle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cycle's size relative to its predicate and to the whole graph."""
    graph = condense_chainable(load_edges(spark, data_dir))
    return cycle_statistics(graph, load_triples(spark, data_dir)).withColumnRenamed(
        "expr", "pred"
    )


def condensed_graph(
    spark: SparkSession,
    data_dir: str,
    preds: Sequence[str] = ("kindOf", "liesIn", "linksTo"),
) -> DataFrame:
    """Condense each of ``preds`` into a DAG and return its edges with their clusters' topological levels."""
    links = levelled_links(SegmentGraph(condense(load_edges(spark, data_dir, preds))))
    return links.select("expr", "s", "o", "n_edges", "s_level", "o_level").toDF(
        "pred", "from_cluster", "to_cluster", "n_edges", "from_level", "to_level"
    )


def prune_implied_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``triples.parquet`` without transitively redundant edges and return the role of each chainable edge.

    Pruning is idempotent and preserves the result of every Kleene star query.
    """
    (roles,) = materialize_dataframes(
        spark, lambda: [classify_edges(condense_chainable(load_edges(spark, data_dir)))]
    )
    roles = roles.toDF("pred", "sub", "obj", "role")
    redundant_edges = roles.filter("role IN ('shortcut', 'parallel')")
    pruned = (
        load_triples(spark, data_dir)
        .distinct()
        .join(redundant_edges, ["sub", "pred", "obj"], "left_anti")
    )
    write_table(pruned, table_path(resolve_output_folder(spark, output_dir), "triples"))
    return roles


def same_entity_groups(
    spark: SparkSession, data_dir: str, pred: str = "sameEntity"
) -> DataFrame:
    """Group aliases by evaluating ``(pred|^pred)*`` as connected components instead of node pairs."""
    return connected_groups(load_edges(spark, data_dir, [pred]))
