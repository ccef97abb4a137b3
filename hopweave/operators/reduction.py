"""Transitive reduction of condensed relations: identify the edges required to preserve reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split
from hopweave.operators.condensation import CondensedGraph
from hopweave.operators.reach_index import build_index
from hopweave.operators.spans import add_span_coverage
from hopweave.sources.scratch import materialize

_LINK_KEYS = ["s_cluster", "o_cluster", "expr"]


def classify_edges(graph: CondensedGraph) -> DataFrame:
    """Return ``(expr, s, o, role)`` for every edge, assigning the first role that applies.

    * ``cycle``: both endpoints are in the same cluster.
    * ``shortcut``: a path through a third cluster connects the same endpoints.
    * ``parallel``: an edge with a smaller ``(s, o)`` connects the same two clusters.
    * ``needed``: removing it and its parallel edges would remove a pair from ``p+``.

    A link between clusters is a shortcut if its target lies in a span of another target of the same source cluster.
    """
    index = build_index(graph.edges)
    edges = materialize(graph.clustered_edges().select("s", "o", *_LINK_KEYS))
    target_positions = index.members.selectExpr("expr", "node AS o_cluster", "position")
    links = (
        edges.filter("s_cluster <> o_cluster")
        .groupBy(*_LINK_KEYS)
        .agg(F.expr("min(struct(s, o)) AS smallest"))
    )
    links = materialize(
        allow_skew_split(links).join(target_positions, ["o_cluster", "expr"])
    )
    target_spans = links.join(
        index.spans(own_cycle=False).withColumnRenamed("cluster", "o_cluster"),
        ["o_cluster", "expr"],
    )
    link_coverage = add_span_coverage(links, target_spans, ["s_cluster", "expr"])
    role_expr = """CASE WHEN s_cluster = o_cluster THEN 'cycle' WHEN cover > 0 THEN 'shortcut'
                   WHEN struct(s, o) > smallest THEN 'parallel' ELSE 'needed' END AS role"""
    return edges.join(link_coverage, _LINK_KEYS, "left").selectExpr(
        "expr", "s", "o", role_expr
    )
