"""Path and cycle statistics relative to the size of their relation and of the whole graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.concurrency import run_together
from hopweave.frames import top_k_per_group
from hopweave.functions.node_lists import format_node_list
from hopweave.operators.condensation import CondensedGraph
from hopweave.operators.cycles import cycle_sizes, member_lists
from hopweave.operators.maximal_paths import list_paths, longest_paths
from hopweave.operators.propagation import longest_distances
from hopweave.operators.segments import SegmentGraph
from hopweave.sources.scratch import materialize


def _relation_metrics(graph: CondensedGraph, triples: DataFrame) -> DataFrame:
    """Return one row per relation with its metrics and ``n_triples``, the size of the whole graph."""
    n_triples = triples.distinct().groupBy().count().scalar()
    return materialize(
        graph.measures().drop("n_nodes").withColumn("n_triples", n_triples)
    )


def shape_summary(graph: SegmentGraph) -> DataFrame:
    """Return one row per relation with the ``NODE_METRICS`` and ``max_hops``, without computing a closure."""
    depths = (
        longest_distances(graph)
        .groupBy("expr")
        .agg(F.expr("max(distance) - 1 AS max_hops"))
    )
    return (
        graph.condensed.measures().join(depths, "expr", "left").fillna({"max_hops": 0})
    )


def path_statistics(graph: SegmentGraph, triples: DataFrame) -> DataFrame:
    """Return ``(expr, s, path, hops, pred_ratio, graph_ratio)`` for every maximal path."""
    paths = list_paths(graph).withColumn("path", format_node_list("path"))
    return paths.join(_relation_metrics(graph.condensed, triples), "expr").selectExpr(
        "expr",
        "s",
        "path",
        "hops",
        "hops / n_edges AS pred_ratio",
        "hops / n_triples AS graph_ratio",
    )


def _add_cycle_lengths(cycles: DataFrame) -> DataFrame:
    """Return each cycle's members and ``length``: the number of hops to visit each member once, at least 1."""
    return member_lists(cycles).select(
        "expr",
        "cluster",
        format_node_list("members").alias("members"),
        F.expr("CAST(size(members) AS BIGINT) AS n_nodes"),
        F.expr("greatest(size(members) - 1L, 1L) AS length"),
    )


def cycle_statistics(graph: CondensedGraph, triples: DataFrame) -> DataFrame:
    """Return ``(expr, cluster, members, n_nodes, length, n_cycles, pred_ratio, graph_ratio)`` for every cycle."""
    cycles = _add_cycle_lengths(graph.cycles)
    return cycles.join(_relation_metrics(graph, triples), "expr").selectExpr(
        *cycles.columns,
        "n_cycles",
        "length / n_edges AS pred_ratio",
        "length / n_triples AS graph_ratio"
    )


def index_statistics(
    graph: SegmentGraph, triples: DataFrame, k: int = 100
) -> DataFrame:
    """Build the 15-column report: a row for each of the ``k`` longest paths and ``k`` largest cycles per predicate.

    Cycle columns are empty or 0 in path rows, and vice versa.
    """
    top_paths, metrics = run_together(
        triples.sparkSession,
        lambda: longest_paths(graph, k),
        lambda: _relation_metrics(graph.condensed, triples),
    )
    paths = top_paths.withColumn("path", format_node_list("path")).selectExpr(
        "expr", "s AS start", "path", "hops", "'' AS members", "0L AS length"
    )
    top_cycles = top_k_per_group(
        cycle_sizes(graph.condensed), k, "expr", "cluster_size DESC, cluster"
    )
    cycles = _add_cycle_lengths(
        graph.condensed.cycles.join(top_cycles, ["cluster", "expr"], "left_semi")
    ).selectExpr(
        "expr", "cluster AS start", "'' AS path", "0L AS hops", "members", "length"
    )
    return (
        paths.unionByName(cycles)
        .join(metrics, "expr")
        .selectExpr(
            "expr AS pred",
            "n_edges AS pred_count",
            "n_sources AS st_count",
            "n_sinks AS end_count",
            "CAST(start AS STRING) AS st_path",
            "path AS max_path",
            "hops AS max_path_len",
            "hops / n_edges AS len_ratio_base_pred",
            "hops / n_triples AS len_ratio_base_tri",
            "cyclic AS cir_exist",
            "CAST(n_cycles AS INT) AS cir_num",
            "members AS cir_min_path",
            "length AS cir_min_path_len",
            "length / n_edges AS cir_len_ratio_base_pred",
            "length / n_triples AS cir_len_ratio_base_tri",
        )
    )
