"""Materialize inferred triples so that simple lookups can replace path queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import union_all
from hopweave.operators.closure import transitive_closure
from hopweave.operators.components import connected_groups
from hopweave.operators.paths import as_relation, predicate_relations, sequence, step
from hopweave.sources.scratch import materialize

# Possible origins of a triple, in order of precedence.
ORIGINS = ["stated", "merged", "inferred"]


def find_aliases(triples: DataFrame, same_as_pred: str) -> DataFrame:
    """Return ``(node, alias)`` for each node connected to a smaller one via ``same_as_pred``, in either direction."""
    return (
        connected_groups(step(triples, same_as_pred))
        .filter("node <> group_id")
        .selectExpr("node", "group_id AS alias")
    )


def merge_aliases(triples: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace subjects and objects with their aliases, and flag the affected triples as ``changed``."""
    for endpoint in ("sub", "obj"):
        triples = triples.join(
            aliases.toDF(endpoint, f"{endpoint}_alias"), endpoint, "left"
        )
    changed_sql = "nvl(sub_alias, obj_alias) IS NOT NULL AS changed"
    return triples.selectExpr(
        "nvl(sub_alias, sub) AS sub", "pred", "nvl(obj_alias, obj) AS obj", changed_sql
    )


def infer_triples(
    merged: DataFrame, transitive: Sequence[str], inherited: Mapping[str, str]
) -> DataFrame:
    """Return distinct ``(sub, pred, obj, origin)`` for the input triples and all triples inferred from them.

    ``merged`` is the materialized output of :func:`merge_aliases`. Each ``transitive`` predicate is expanded to its
    transitive closure. ``inherited`` maps other predicates to the transitive one along which their objects are
    generalised. Inheritance never produces a transitive predicate, so a single pass is sufficient.
    """
    if not set(inherited.values()) <= set(transitive) or inherited.keys() & set(
        transitive
    ):
        raise ValueError(
            "Only a predicate that is not transitive can be inherited, and only along one that is."
        )
    closure = materialize(transitive_closure(predicate_relations(merged, transitive)))
    inherited_relations = (
        as_relation(
            sequence(
                step(merged, pred), closure.filter(F.col("expr") == transitive_pred)
            ),
            pred,
        )
        for pred, transitive_pred in inherited.items()
    )
    inferred = union_all([closure, *inherited_relations]).selectExpr(
        "s", "expr", "o", "2"
    )
    ranked = merged.selectExpr("sub", "pred", "obj", "int(changed) AS rank").union(
        inferred
    )
    return ranked.groupBy("sub", "pred", "obj").agg(
        F.lit(ORIGINS)[F.min("rank")].alias("origin")
    )
