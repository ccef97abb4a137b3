"""Property path queries evaluated directly on the triples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.operators import closure, paths
from hopweave.operators.paths import step
from hopweave.operators.rollup import rollup
from hopweave.sources.dictionary import decode
from hopweave.sources.scratch import materialize, resolve_output_folder
from hopweave.sources.sinks import write_result_csv
from hopweave.sources.tables import (
    load_dictionary,
    load_edges,
    load_triples,
    read_table,
)


def predicate_edges(spark: SparkSession, data_dir: str, pred: str = "isA") -> DataFrame:
    """Return the distinct edges of ``pred``."""
    return step(load_triples(spark, data_dir), pred)


def inverse(spark: SparkSession, data_dir: str, pred: str = "worksAt") -> DataFrame:
    """Evaluate the inverse path ``^pred``, by default from organisations to their employees."""
    return paths.inverse(step(load_triples(spark, data_dir), pred))


def alternative(
    spark: SparkSession, data_dir: str, preds: Sequence[str] = ("bornIn", "livesIn")
) -> DataFrame:
    """Evaluate the alternative path ``p|q``, by default from people to their places of birth or residence."""
    return step(load_triples(spark, data_dir), *preds)


def sequence_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``isA/kindOf``: the direct superclasses of each instance's classes.

    The intermediate node is often a hub.
    """
    return paths.steps(load_triples(spark, data_dir), "isA", "kindOf")


def sequence_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``friendWith/friendWith/worksAt``: the employers of friends of friends."""
    return paths.steps(
        load_triples(spark, data_dir), "friendWith", "friendWith", "worksAt"
    )


def zero_or_one(
    spark: SparkSession, data_dir: str, pred: str = "defersTo"
) -> DataFrame:
    """Evaluate ``pred?``: the predicate's edges plus a self-pair for every node in the graph."""
    triples = load_triples(spark, data_dir)
    return paths.zero_or_one(step(triples, pred), paths.graph_nodes(triples))


def one_or_more(
    spark: SparkSession,
    data_dir: str,
    preds: Sequence[str] = ("defersTo", "handsOverTo"),
) -> DataFrame:
    """Compute the transitive closure ``p+`` for each of ``preds`` without an index."""
    return closure.transitive_closure(
        load_edges(spark, data_dir, preds)
    ).withColumnRenamed("expr", "pred")


def zero_or_more(spark: SparkSession, data_dir: str, pred: str = "liesIn") -> DataFrame:
    """Compute the reflexive transitive closure ``pred*`` without an index."""
    triples = load_triples(spark, data_dir)
    return paths.zero_or_one(
        closure.one_or_more(step(triples, pred)), paths.graph_nodes(triples)
    )


def negated(
    spark: SparkSession,
    data_dir: str,
    preds: Sequence[str] = ("isA", "calledAs", "bornIn"),
) -> DataFrame:
    """Evaluate ``!(p|q|...)``: edges whose predicate is not in ``preds``."""
    return paths.negated(load_triples(spark, data_dir), forward=preds)


def negated_inverse(
    spark: SparkSession, data_dir: str, preds: Sequence[str] = ("isA", "livesIn")
) -> DataFrame:
    """Evaluate ``!(^p|^q|...)``: reversed edges whose predicate is not in ``preds``."""
    return paths.negated(load_triples(spark, data_dir), backward=preds)


def negated_mixed(
    spark: SparkSession,
    data_dir: str,
    forward: Sequence[str] = ("isA", "friendWith"),
    backward: Sequence[str] = ("isA", "worksAt"),
) -> DataFrame:
    """Evaluate ``!(p|^q|...)``: edges in either direction, with separate excluded predicates per direction."""
    return paths.negated(load_triples(spark, data_dir), forward, backward)


def nested_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``^ledBy/(unitOf|basedIn|liesIn)+/notedFor?``.

    Pairs each leader with the ancestors of the entities they lead and the people those ancestors are noted for.
    """
    triples = load_triples(spark, data_dir)
    parent_edges = step(triples, "unitOf", "basedIn", "liesIn")
    ancestors = closure.then_zero_or_more(
        paths.sequence(paths.inverse(step(triples, "ledBy")), parent_edges),
        parent_edges,
    )
    return paths.then_zero_or_one(ancestors, step(triples, "notedFor"))


def all_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``basedIn/liesIn*`` with both endpoints unbound, decode ids to terms and write the result as CSV."""
    triples = load_triples(spark, data_dir)
    pairs = closure.then_zero_or_more(step(triples, "basedIn"), step(triples, "liesIn"))
    result = materialize(decode(pairs, load_dictionary(spark, data_dir), ["s", "o"]))
    write_result_csv(
        result.selectExpr("s_term AS s", "o_term AS o"),
        f"{resolve_output_folder(spark, output_dir)}/answer",
    )
    return result


def instances_of_class(
    spark: SparkSession, data_dir: str, iri: str = "http://kg.example/class/Agent"
) -> DataFrame:
    """Evaluate ``?s isA/kindOf* <iri>``.

    Subclasses are resolved first to keep instances out of the hierarchy traversal.
    """
    triples = load_triples(spark, data_dir)
    targets = (
        read_table(spark, data_dir, "vocabulary")
        .filter(F.col("term") == iri)
        .selectExpr("term_id AS node")
    )
    classes = closure.reached_from_any(paths.inverse(step(triples, "kindOf")), targets)
    type_edges = paths.predicate_relations(triples, ["isA"])
    return (
        type_edges.join(classes.selectExpr("node AS o"), "o", "left_semi")
        .select("s")
        .distinct()
    )


def ancestor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up birth and resident counts through the place hierarchy, counting each person once per place."""
    triples = load_triples(spark, data_dir)
    edges_by_metric = {
        "n_born": step(triples, "bornIn"),
        "n_living": step(triples, "livesIn"),
    }
    return rollup(
        edges_by_metric, closure.one_or_more(step(triples, "liesIn"))
    ).withColumnRenamed("node", "place")
