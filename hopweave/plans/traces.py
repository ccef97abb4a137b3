"""Jobs that process traces: graph walks recorded by clients as comma-separated node lists."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.functions.node_lists import format_node_list
from hopweave.operators import traces
from hopweave.sources.tables import load_edges, read_table


def path_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trace into a typed node list and format it back to canonical text."""
    parsed = traces.parse_traces(read_table(spark, data_dir, "traced_paths"))
    return parsed.withColumn("value", format_node_list("nodes")).selectExpr(
        "trace_id",
        "nodes IS NOT NULL AS valid",
        "nodes",
        "array_size(nodes) - 1L AS hops",
        "value",
    )


def canonical_node_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group traces by sorted node set, which deduplicates rotations of the same cycle."""
    return traces.canonical_node_sets(
        read_table(spark, data_dir, "traced_paths")
    ).withColumnRenamed("expr", "pred")


def audit_traced_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each trace against the graph and find its first hop with no matching edge."""
    return traces.audit_traces(
        read_table(spark, data_dir, "traced_paths"), load_edges(spark, data_dir)
    )


def extend_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each trace by one hop and flag those whose last node has no outgoing edge."""
    return traces.extend_traces(
        read_table(spark, data_dir, "traced_paths"), load_edges(spark, data_dir)
    )


def attach_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete traces by prepending an edge from a source and appending an edge to a sink."""
    return traces.attach_boundary(
        read_table(spark, data_dir, "traced_paths"), load_edges(spark, data_dir)
    )
