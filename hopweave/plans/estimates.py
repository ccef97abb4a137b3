"""Cardinality estimates for sizing an index build, and link prediction."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators import estimates
from hopweave.operators.link_prediction import held_out_accuracy, predict_links
from hopweave.operators.paths import as_relation, inverse, step, steps
from hopweave.sources.scratch import resolve_output_folder, scratch_scope
from hopweave.sources.sinks import write_table
from hopweave.sources.tables import load_allowed_predicates, load_edges, load_triples

log = logging.getLogger(__name__)


def approx_predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw triples per predicate: row count and approximate distinct edge, subject and object counts."""
    return estimates.estimate_profile(load_triples(spark, data_dir))


def approx_reach_counts(
    spark: SparkSession,
    data_dir: str,
    preds: Sequence[str] = ("friendWith", "defersTo", "linksTo"),
) -> DataFrame:
    """Estimate the number of nodes reachable from each node via any combination of ``preds``."""
    return estimates.estimate_reach(
        as_relation(load_edges(spark, data_dir, preds), "mix")
    ).drop("expr")


def approx_closure_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each predicate's closure size, to decide whether to materialize, index or skip it."""
    return estimates.estimate_closure_sizes(
        load_edges(spark, data_dir)
    ).withColumnRenamed("expr", "pred")


def approx_hop_profile(
    spark: SparkSession, data_dir: str, pred: str = "linksTo", max_hops: int = 16
) -> DataFrame:
    """Estimate the cumulative number of reachable pairs by hop count, to show what a depth limit would exclude."""
    return estimates.estimate_hop_profile(
        step(load_triples(spark, data_dir), pred), max_hops
    )


def approx_sequence_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of edges of every candidate sequence."""
    return estimates.estimate_sequence_sizes(
        load_triples(spark, data_dir), load_allowed_predicates(spark, data_dir)
    )


def predict_links_from_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on path features, predict a ``livesIn`` link for each person and report the held-out accuracy."""
    output_dir = resolve_output_folder(spark, output_dir)
    triples = load_triples(spark, data_dir)
    paths = {
        "bornIn": step(triples, "bornIn"),
        "worksAt/basedIn": steps(triples, "worksAt", "basedIn"),
        "^notedFor": inverse(step(triples, "notedFor")),
    }
    with scratch_scope(spark):
        predictions = write_table(
            predict_links(paths, step(triples, "livesIn")), f"{output_dir}/predictions"
        )
    accuracy = write_table(
        held_out_accuracy(predictions), f"{output_dir}/accuracy"
    ).first()
    log.info(
        "Held-out share of correct homes: %s of %d labelled nodes",
        accuracy["share"],
        accuracy["n_labelled"],
    )
    return predictions.selectExpr(
        "s", "n_candidates", "labelled", "o AS place", "score"
    )
