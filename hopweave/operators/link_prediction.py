"""Link prediction: infer a predicate's missing edges from the paths that tend to co-occur with it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split, union_all
from hopweave.operators.paths import as_relation
from hopweave.sources.scratch import materialize

N_FOLDS = 5
# Number of observations after which a pattern's own hit rate outweighs the prior from its paths.
PRIOR_WEIGHT = 10


def _generate_candidates(
    paths: Mapping[str, DataFrame], known_edges: DataFrame
) -> DataFrame:
    """Return ``(s, o, pattern, fold, labelled, correct)`` for each node that a path reaches from ``s``.

    The pattern lists the paths that reach ``o``, each with the role of ``o`` among that path's
    results: the ``only`` one, the ``first`` of several, or an ``other``.
    """
    path_edges = materialize(
        union_all(as_relation(pairs, name) for name, pairs in paths.items())
    )
    object_bounds = path_edges.groupBy("expr", "s").agg(
        F.expr("min(o) AS least"), F.expr("max(o) AS most")
    )
    role_expr = "CASE WHEN least = most THEN 'only' WHEN o = least THEN 'first' ELSE 'other' END"
    return (
        path_edges.join(allow_skew_split(object_bounds), ["s", "expr"])
        .groupBy("s", "o")
        .agg(
            F.expr(
                f"sort_array(collect_list(concat(expr, ' ', {role_expr}))) AS pattern"
            )
        )
        .join(known_edges.selectExpr("s", "o", "true AS correct"), ["s", "o"], "left")
        .join(
            allow_skew_split(
                known_edges.selectExpr("s", "true AS labelled").distinct()
            ),
            "s",
            "left",
        )
        .fillna(False, ["correct", "labelled"])
        .selectExpr("*", f"CAST(pmod(xxhash64(s), {N_FOLDS}) AS INT) AS fold")
    )


def _pattern_scores(candidates: DataFrame) -> DataFrame:
    """Return ``(fold, pattern, score)``: each pattern's out-of-fold hit rate on labelled nodes.

    The rate of a rare pattern is smoothed towards that of its best single path.
    """
    out_of_fold_counts = (
        candidates.groupBy("pattern", F.expr("fold AS seen_in"))
        .agg(F.expr("count_if(labelled) AS n"), F.expr("count_if(correct) AS hits"))
        .selectExpr("*", f"explode(sequence(0, {N_FOLDS - 1})) AS fold")
        .groupBy("fold", "pattern")
        .agg(
            F.expr("sum(if(seen_in = fold, 0, n)) AS n"),
            F.expr("sum(if(seen_in = fold, 0, hits)) AS hits"),
        )
        .selectExpr("*", "explode(pattern) AS clue")
    )
    path_priors = out_of_fold_counts.groupBy("fold", "clue").agg(
        F.expr("(sum(hits) + 1) / (sum(n) + 2) AS rate")
    )
    return (
        out_of_fold_counts.join(path_priors, ["fold", "clue"])
        .groupBy("fold", "pattern")
        .agg(
            F.expr(
                f"max((hits + {PRIOR_WEIGHT} * rate) / (n + {PRIOR_WEIGHT})) AS score"
            )
        )
    )


def predict_links(paths: Mapping[str, DataFrame], known_edges: DataFrame) -> DataFrame:
    """Return ``(s, n_candidates, labelled, o, score, correct)``: the top-scoring candidate for each subject.

    ``paths`` are the named paths that generate candidates, and ``known_edges`` the predicate's existing edges.
    Nodes are cross-fitted in folds, so no score depends on the node's own edges in ``known_edges``.
    """
    candidates = materialize(_generate_candidates(paths, known_edges))
    return (
        candidates.join(materialize(_pattern_scores(candidates)), ["fold", "pattern"])
        .groupBy("s", "labelled")
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr("min(struct(-score AS doubt, o, score, correct)) AS best"),
        )
        .select("s", "n_candidates", "labelled", "best.o", "best.score", "best.correct")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row ``(n_labelled, n_correct, share)`` with the prediction accuracy on labelled nodes."""
    return predictions.selectExpr(
        "count_if(labelled) AS n_labelled",
        "count_if(correct) AS n_correct",
        "try_divide(count_if(correct), count_if(labelled)) AS share",
    )
