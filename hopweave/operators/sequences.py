"""Predicate sequences of two or three steps, which are indexed like single predicates."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.frames import union_all
from hopweave.operators.hubs import Fanout
from hopweave.operators.paths import as_relation, predicate_relations, steps
from hopweave.operators.profile import predicate_adjacency
from hopweave.sources.scratch import materialize

STEP_SEPARATOR = "/"
# Characters of a step that are backslash-escaped in a sequence name.
_ESCAPE_PATTERN = r"([/\\])"
# Minimum number of sequences at which they are composed in shared joins instead of one plan each.
MIN_SHARED_SEQUENCES = 4

# A predicate, or the predicates of a sequence in order.
Expression = str | Sequence[str]


def steps_of(expression: Expression) -> tuple[str, ...]:
    """Return the predicates of an expression."""
    return (expression,) if isinstance(expression, str) else tuple(expression)


def expression_name(expression: Expression) -> str:
    """Return an expression's ``expr`` name. It is unique among sequences, but may collide with a predicate name."""
    preds = steps_of(expression)
    return (
        preds[0]
        if len(preds) == 1
        else STEP_SEPARATOR.join(
            re.sub(_ESCAPE_PATTERN, r"\\\1", pred) for pred in preds
        )
    )


def expression_frame(
    spark: SparkSession, expressions: Sequence[Expression]
) -> DataFrame:
    """Return ``(expr, steps)`` for each distinct expression."""
    step_lists = sorted({steps_of(expression) for expression in expressions})
    names = pa.array(map(expression_name, step_lists), pa.string())
    return spark.createDataFrame(
        pa.table({"expr": names, "steps": pa.array(step_lists, pa.list_(pa.string()))})
    )


def expression_edges(
    triples: DataFrame, expressions: Sequence[Expression]
) -> DataFrame:
    """Return the edges ``(expr, s, o)`` of the given expressions. Single predicates share one scan."""
    step_lists = [steps_of(expression) for expression in expressions]
    relations = [
        predicate_relations(
            triples, [preds[0] for preds in step_lists if len(preds) == 1]
        )
    ]
    short_sequences = [preds for preds in step_lists if len(preds) in (2, 3)]
    if len(short_sequences) >= MIN_SHARED_SEQUENCES:
        sequences = expression_frame(triples.sparkSession, short_sequences)
        relations.append(
            sequence_edges(
                allowed_triples(
                    triples, sequences.selectExpr("explode(steps) AS pred")
                ),
                sequences,
            )
        )
        step_lists = [preds for preds in step_lists if len(preds) > 3]
    composed = (
        as_relation(steps(triples, *preds), expression_name(preds))
        for preds in step_lists
        if len(preds) > 1
    )
    return union_all([*relations, *composed])


def _add_sequence_names(sequences: DataFrame) -> DataFrame:
    escaped = F.transform(
        "steps", lambda pred: F.regexp_replace(pred, _ESCAPE_PATTERN, r"\\$1")
    )
    name = F.array_join(
        F.when(F.size("steps") > 1, escaped).otherwise(F.col("steps")), STEP_SEPARATOR
    )
    return sequences.select(
        name.alias("expr"), "steps", F.size("steps").alias("n_steps")
    )


def step_triples(triples: DataFrame, expressions: Sequence[Expression]) -> DataFrame:
    """Return the triples used by the steps of ``expressions``. A step ``^p`` uses the reversed triples of ``p``."""
    preds = sorted(
        {pred for expression in expressions for pred in steps_of(expression)}
    )
    forward = triples.filter(
        F.col("pred").isin(*(pred for pred in preds if not pred.startswith("^")))
    )
    backward = triples.filter(
        F.col("pred").isin(*(pred[1:] for pred in preds if pred.startswith("^")))
    )
    return forward.select("sub", "pred", "obj").union(
        backward.selectExpr("obj", "'^' || pred", "sub")
    )


def filter_allowed_sequences(sequences: DataFrame, preds: DataFrame) -> DataFrame:
    """Keep the rows whose ``steps`` are 2 or 3 distinct predicates from ``preds``."""
    disallowed_steps = sequences.selectExpr("expr", "explode(steps) AS pred").join(
        preds, "pred", "left_anti"
    )
    return sequences.filter(
        "size(steps) IN (2, 3) AND steps = array_distinct(steps)"
    ).join(disallowed_steps, "expr", "left_anti")


def candidate_sequences(preds: DataFrame) -> DataFrame:
    """Return ``(expr, steps, n_steps)`` for all permutations of 2 or 3 distinct predicates from ``preds``.

    Collecting the n configured names into one row is safe: the n**3 output would exceed cluster capacity long
    before that row got too large. Each two-step prefix carries the names and is extended with the unused ones.
    """
    names = preds.agg(F.expr("collect_set(pred) AS names"))
    first_steps = names.selectExpr("explode(names) AS a", "names").repartition("a")
    prefixes = first_steps.selectExpr(
        "a", "explode(array_remove(names, a)) AS b", "names"
    )
    three_step_expr = "transform(array_except(names, array(a, b)), c -> array(a, b, c))"
    return _add_sequence_names(
        prefixes.selectExpr(
            f"explode(concat(array(array(a, b)), {three_step_expr})) AS steps"
        )
    )


def allowed_triples(triples: DataFrame, preds: DataFrame) -> DataFrame:
    """Return the distinct triples of the predicates in ``preds``, materialized for reuse across joins."""
    return materialize(
        triples.join(preds, "pred", "left_semi").select("sub", "pred", "obj").distinct()
    )


def repeatable_sequences(filtered_triples: DataFrame) -> DataFrame:
    """Return the potentially chainable sequences: each step can follow the previous one, and the first the last.

    Sequences are built from the predicate pairs that are adjacent in the data, which avoids enumerating
    all n**3 candidates. They cannot be pruned by prefix: ``a/b/c`` may be repeatable even when
    ``a/b`` is not.
    """
    adjacency = materialize(
        predicate_adjacency(filtered_triples)
        .filter("first_pred <> second_pred")
        .select("first_pred", "second_pred")
    )
    two_step = adjacency.toDF("a", "b").join(
        adjacency.toDF("b", "a"), ["a", "b"], "left_semi"
    )
    three_step = (
        adjacency.toDF("a", "b")
        .join(adjacency.toDF("b", "c"), "b")
        .join(adjacency.toDF("c", "a"), ["c", "a"], "left_semi")
    )
    return _add_sequence_names(
        two_step.selectExpr("array(a, b) AS steps").union(
            three_step.selectExpr("array(a, b, c) AS steps")
        )
    )


def sequence_edges(filtered_triples: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return the distinct edges of ``sequences`` using two shared joins. Common prefixes are composed once."""
    plan = materialize(
        sequences.selectExpr(
            "expr", "steps[0] AS a", "steps[1] AS b", "get(steps, 2) AS c"
        )
    )
    next_edges = Fanout(
        filtered_triples.selectExpr("pred", "sub AS via", "obj AS o"), ["via", "pred"]
    )
    second_steps = plan.selectExpr("a", "b AS pred").distinct()
    first_edges = filtered_triples.selectExpr(
        "pred AS a", "sub AS s", "obj AS via"
    ).join(second_steps, "a")
    prefixes = materialize(
        next_edges.join(first_edges).selectExpr("a", "pred AS b", "s", "o").distinct()
    )
    two_step = prefixes.join(plan.filter("c IS NULL"), ["a", "b"]).select(
        "expr", "s", "o"
    )
    partial_paths = prefixes.join(plan, ["a", "b"]).selectExpr(
        "expr", "s", "o AS via", "c AS pred"
    )
    three_step = next_edges.join(partial_paths).select("expr", "s", "o").distinct()
    return materialize(two_step.union(three_step))


def sequence_relations(triples: DataFrame, preds: DataFrame) -> DataFrame:
    """Return the distinct edges of every potentially chainable sequence over ``preds``."""
    filtered_triples = allowed_triples(triples, preds)
    return sequence_edges(filtered_triples, repeatable_sequences(filtered_triples))
