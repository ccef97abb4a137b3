"""Find the nodes and edges where each relation's paths start and end.

A source is a subject that is never an object, a sink is the reverse, and a link is both a subject and an object.
A relation is chainable if it has a link; otherwise ``p+`` equals ``p`` and needs no index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split
from hopweave.functions.chunk_ends import bucket_endpoints
from hopweave.operators.chunks import CHUNK_EDGES
from hopweave.operators.paths import filter_relations

IS_SOURCE = "n_in = 0"
IS_SINK = "n_out = 0"
IS_LINK = "n_in > 0 AND n_out > 0"


def node_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(expr, node, n_out, n_in)`` for each edge endpoint. Duplicate edges are counted each time."""
    endpoints = edges.selectExpr(
        "expr", "stack(2, s, 1, 0, o, 0, 1) AS (node, leaves, enters)"
    )
    return endpoints.groupBy("expr", "node").agg(
        F.expr("sum(leaves) AS n_out"), F.expr("sum(enters) AS n_in")
    )


def source_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(expr, node)`` for subjects that are never objects."""
    return node_degrees(edges).filter(IS_SOURCE).select("expr", "node")


def sink_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(expr, node)`` for objects that are never subjects."""
    return node_degrees(edges).filter(IS_SINK).select("expr", "node")


def link_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(expr, node)`` for nodes with both incoming and outgoing edges."""
    return node_degrees(edges).filter(IS_LINK).select("expr", "node")


def filter_chainable(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Filter ``edges``, which must not contain nulls, to the relations that have a link node.

    For inputs larger than one chunk, subjects and objects are compared as arrays in roughly chunk-sized buckets.
    The bucket count is chosen per relation, so the arrays stay long regardless of how many relations there are.
    """
    counts = dict(
        edges.rollup("expr").count().filter(f"count >= {chunk_edges}").collect()
    )
    if not counts:
        return filter_relations(edges, link_nodes(edges))
    n_buckets = {
        expr: n_edges // chunk_edges + 1
        for expr, n_edges in counts.items()
        if expr is not None
    }
    schema = f"expr string, bucket bigint, leaves boolean, nodes array<{dict(edges.dtypes)['s']}>"
    endpoints = edges.select("expr", "s", "o").mapInArrow(
        lambda batches: bucket_endpoints(batches, chunk_edges, n_buckets), schema
    )
    subjects, objects = (
        f"flatten(collect_list(if({side}, nodes, NULL)))"
        for side in ("leaves", "NOT leaves")
    )
    buckets = endpoints.repartition("expr", "bucket").groupBy("expr", "bucket")
    return filter_relations(
        edges,
        buckets.agg(F.expr(f"arrays_overlap({subjects}, {objects}) AS meet")).filter(
            "meet"
        ),
    )


def _filter_by_endpoint(edges: DataFrame, end: str, nodes: DataFrame) -> DataFrame:
    """Keep the edges whose endpoint in column ``end`` is in ``nodes``."""
    return edges.join(
        nodes.selectExpr("expr", f"node AS {end}"), [end, "expr"], "left_semi"
    ).select("expr", "s", "o")


def interior_edges(edges: DataFrame) -> DataFrame:
    """Return the edges between two link nodes. Only these can lie on a cycle or in the middle of a path."""
    links = allow_skew_split(link_nodes(edges))
    return _filter_by_endpoint(_filter_by_endpoint(edges, "s", links), "o", links)


def boundary_edges(edges: DataFrame) -> DataFrame:
    """Return distinct ``(expr, s, o, side)``: side is ``source`` if ``s`` is a source, ``sink`` if ``o`` is a sink."""
    endpoints = edges.selectExpr(
        "expr", "s", "o", "stack(2, 'source', s, 'sink', o) AS (side, node)"
    )
    boundary = endpoints.join(
        allow_skew_split(link_nodes(edges)), ["node", "expr"], "left_anti"
    )
    return boundary.select("expr", "s", "o", "side").distinct()
