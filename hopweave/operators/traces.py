"""Validate recorded walks ``(trace_id, pred, node_list)`` against the graph and extend them along its edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split
from hopweave.functions.node_lists import format_node_list, node_set, parse_node_list
from hopweave.operators.boundary import boundary_edges
from hopweave.operators.hubs import Fanout
from hopweave.operators.condensation import distinct_edges
from hopweave.operators.paths import filter_relations
from hopweave.sources.scratch import materialize


def parse_traces(traces: DataFrame) -> DataFrame:
    """Parse traces into ``(trace_id, expr, nodes)``; ``nodes`` is null where the text is not a valid list."""
    # Wrap the parse in a generator so it runs once, rather than again in each filter that Spark pushes down.
    nodes = F.explode(F.array(parse_node_list("node_list")))
    return traces.select("trace_id", F.expr("pred AS expr"), nodes.alias("nodes"))


def _filter_valid_traces(parsed: DataFrame) -> DataFrame:
    return parsed.filter("expr IS NOT NULL AND nodes IS NOT NULL")


def _filter_traced_relations(traces: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct edges of the predicates referenced by any trace."""
    return distinct_edges(
        filter_relations(edges, traces.selectExpr("pred AS expr"))
    ).rows


def _add_path_columns(paths: DataFrame) -> DataFrame:
    return paths.withColumns(
        {"path": format_node_list("nodes"), "hops": F.expr("size(nodes) - 1L")}
    )


def canonical_node_sets(traces: DataFrame) -> DataFrame:
    """Group valid traces by the set of nodes they visit, returning ``(expr, members, n_nodes, n_traces)``."""
    node_sets = _filter_valid_traces(parse_traces(traces)).select(
        "expr", node_set("nodes").alias("nodes")
    )
    return node_sets.groupBy(
        "expr",
        format_node_list("nodes").alias("members"),
        F.expr("CAST(size(nodes) AS BIGINT) AS n_nodes"),
    ).agg(F.expr("count(*) AS n_traces"))


def audit_traces(traces: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(trace_id, status, n_missing, first_missing)``, where a hop is missing if no edge matches it.

    The status is ``unreadable``, ``broken`` (a hop is missing), ``closed`` (ends at its start node) or ``open``.
    """
    parsed = parse_traces(traces)
    hops = _filter_valid_traces(parsed).selectExpr(
        "trace_id",
        "expr",
        "nodes",
        "posexplode(slice(nodes, 2, size(nodes))) AS (i, o)",
    )
    missing_hops = (
        hops.selectExpr("trace_id", "expr", "nodes[i] AS s", "o", "i + 1L AS position")
        .join(_filter_traced_relations(traces, edges), ["s", "o", "expr"], "left_anti")
        .groupBy("trace_id")
        .agg(F.expr("count(*) AS n_missing"), F.expr("min(position) AS first_missing"))
    )
    trace_flags = parsed.selectExpr(
        "trace_id",
        "expr IS NOT NULL AND nodes IS NOT NULL AS readable",
        "size(nodes) > 1 AND nodes[0] = element_at(nodes, -1) AS closed",
    )
    return trace_flags.join(missing_hops, "trace_id", "left").selectExpr(
        "trace_id",
        """CASE WHEN NOT readable THEN 'unreadable' WHEN n_missing > 0 THEN 'broken'
                WHEN closed THEN 'closed' ELSE 'open' END AS status""",
        "if(readable, coalesce(n_missing, 0), NULL) AS n_missing",
        "first_missing",
    )


def extend_traces(traces: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each valid trace by every possible next hop, returning ``(trace_id, path, hops, extended, done)``.

    A trace whose last node has no outgoing edge keeps its original path.
    """
    edges = _filter_traced_relations(traces, edges)
    subjects = allow_skew_split(
        edges.selectExpr("expr", "s", "true AS goes_on").distinct()
    )
    trace_ends = _filter_valid_traces(parse_traces(traces)).selectExpr(
        "*", "element_at(nodes, -1) AS s"
    )
    next_edges = materialize(
        edges.join(subjects.withColumnRenamed("s", "o"), ["o", "expr"], "left")
    )
    extended = (
        Fanout(next_edges, ["s", "expr"])
        .join(trace_ends)
        .selectExpr(
            "trace_id",
            "array_append(nodes, o) AS nodes",
            "true AS extended",
            "goes_on IS NULL AS done",
        )
    )
    unextended = trace_ends.join(subjects, ["s", "expr"], "left_anti").selectExpr(
        "trace_id", "nodes", "false AS extended", "true AS done"
    )
    return _add_path_columns(extended.union(unextended)).select(
        "trace_id", "path", "hops", "extended", "done"
    )


def attach_boundary(traces: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(trace_id, s, o, path, hops)`` for each valid trace extended by each adjacent source and sink pair."""
    boundary = materialize(boundary_edges(_filter_traced_relations(traces, edges)))
    source_edges = Fanout(
        boundary.filter("side = 'source'").selectExpr("expr", "s", "o AS first"),
        ["first", "expr"],
    )
    sink_edges = Fanout(
        boundary.filter("side = 'sink'").selectExpr("expr", "s AS last", "o"),
        ["last", "expr"],
    )
    trace_ends = _filter_valid_traces(parse_traces(traces)).selectExpr(
        "*", "nodes[0] AS first", "element_at(nodes, -1) AS last"
    )
    full_paths = source_edges.join(sink_edges.join(trace_ends)).withColumn(
        "nodes", F.expr("concat(array(s), nodes, array(o))")
    )
    return _add_path_columns(full_paths.select("trace_id", "s", "o", "nodes")).drop(
        "nodes"
    )
