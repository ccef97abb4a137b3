"""Graph profiling jobs: predicate statistics, sources and sinks, and candidate sequences for indexing."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.frames import allow_skew_split
from hopweave.operators import boundary, profile, sequences
from hopweave.operators.relays import build_layered_relations
from hopweave.sources.scratch import materialize
from hopweave.sources.tables import load_allowed_predicates, load_edges, load_triples


def list_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct predicates in the graph."""
    return load_triples(spark, data_dir).select("pred").distinct()


def is_chainable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each predicate needs a closure index.

    Deduplication is skipped because duplicate rows do not affect the result.
    """
    return profile.relation_profile(load_edges(spark, data_dir)).selectExpr(
        "expr AS pred", "chainable"
    )


def predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicate's triple and endpoint counts, and whether it needs a closure index."""
    return profile.relation_profile(load_edges(spark, data_dir).distinct()).selectExpr(
        "expr AS pred",
        "n_edges AS n_triples",
        "n_subjects",
        "n_objects",
        "n_sources",
        "n_sinks",
        "chainable",
    )


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node in the graph with its out-degree and in-degree."""
    return profile.graph_degrees(load_triples(spark, data_dir).distinct())


def source_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicate's source nodes (those with no incoming edges)."""
    return boundary.source_nodes(load_edges(spark, data_dir)).withColumnRenamed(
        "expr", "pred"
    )


def sink_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicate's sink nodes (those with no outgoing edges)."""
    return boundary.sink_nodes(load_edges(spark, data_dir)).withColumnRenamed(
        "expr", "pred"
    )


def boundary_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that leave a source or enter a sink, for every chainable predicate."""
    chainable_edges = boundary.filter_chainable(load_edges(spark, data_dir))
    return boundary.boundary_edges(chainable_edges).withColumnRenamed("expr", "pred")


def interior_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that can occur in the middle of a path or on a cycle."""
    return (
        allow_skew_split(boundary.interior_edges(load_edges(spark, data_dir)))
        .distinct()
        .withColumnRenamed("expr", "pred")
    )


def predicate_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent predicates with their two-hop walk counts."""
    return profile.predicate_adjacency(load_triples(spark, data_dir).distinct())


def candidate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sequence of two or three allowed predicates that is a candidate for indexing."""
    return sequences.candidate_sequences(load_allowed_predicates(spark, data_dir))


def chainable_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeatable sequences with counts of their edges and of the nodes that link consecutive edges."""
    allowed_triples = sequences.allowed_triples(
        load_triples(spark, data_dir), load_allowed_predicates(spark, data_dir)
    )
    candidates = materialize(sequences.repeatable_sequences(allowed_triples))
    chainable = profile.degree_profile(
        build_layered_relations(allowed_triples, candidates).nodes()
    ).filter("chainable")
    return chainable.join(candidates, "expr").select(
        "expr", "n_steps", "n_edges", "n_links"
    )
