"""Exact statistics on the predicates and nodes of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.boundary import IS_LINK, IS_SINK, IS_SOURCE, node_degrees
from hopweave.operators.paths import as_relation, predicate_relations


def relation_profile(edges: DataFrame) -> DataFrame:
    """Profile each relation in distinct ``edges``: edge, subject, object, source and sink counts, and chainability."""
    return degree_profile(node_degrees(edges))


def degree_profile(degrees: DataFrame) -> DataFrame:
    """Compute :func:`relation_profile` from one row ``(expr, n_out, n_in)`` per node."""
    return (
        degrees.groupBy("expr")
        .agg(
            F.expr("sum(n_out) AS n_edges"),
            F.expr("count_if(n_out > 0) AS n_subjects"),
            F.expr("count_if(n_in > 0) AS n_objects"),
            F.expr(f"count_if({IS_SOURCE}) AS n_sources"),
            F.expr(f"count_if({IS_SINK}) AS n_sinks"),
            F.expr(f"count_if({IS_LINK}) AS n_links"),
        )
        .selectExpr("*", "n_links > 0 AS chainable")
    )


def edge_counts(edges: DataFrame) -> DataFrame:
    """Return the edge count ``(expr, n_edges)`` of each relation. ``edges`` must be distinct."""
    return edges.groupBy("expr").agg(F.expr("count(*) AS n_edges"))


def graph_degrees(triples: DataFrame) -> DataFrame:
    """Return node degrees ``(node, n_out, n_in)`` across all predicates. ``triples`` must be distinct."""
    return node_degrees(as_relation(predicate_relations(triples), "any")).drop("expr")


def predicate_adjacency(triples: DataFrame) -> DataFrame:
    """Count the two-step walks for each ordered pair of adjacent predicates. ``triples`` must be distinct.

    The walks are counted from degrees, so a hub adds one row per predicate, not one per edge.
    """
    in_degrees = (
        triples.groupBy("pred", "obj").count().toDF("first_pred", "node", "n_in")
    )
    out_degrees = (
        triples.groupBy("pred", "sub").count().toDF("second_pred", "node", "n_out")
    )
    return (
        in_degrees.join(out_degrees, "node")
        .groupBy("first_pred", "second_pred")
        .agg(
            F.expr("count(*) AS n_nodes"),
            F.expr("sum(n_in * n_out) AS n_walks"),
            F.expr("max(n_in * n_out) AS max_walks"),
        )
    )
