"""Kleene star queries evaluated against stored indexes.

Each job builds any indexes missing from ``output_dir`` and then only reads them. When an earlier
build is reused, a query takes a fixed number of joins regardless of path depth.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.concurrency import run_together
from hopweave.frames import allow_skew_split, union_all, value_frame
from hopweave.operators import stars
from hopweave.operators.hubs import Fanout
from hopweave.operators.paths import (
    filter_relations,
    predicate_relations,
    sequence,
    step,
    steps,
)
from hopweave.operators.reach_index import ReachIndex
from hopweave.operators.sequences import Expression, expression_name
from hopweave.plans.indexing import open_store
from hopweave.sources.index_store import IS_PREDICATE
from hopweave.sources.scratch import materialize
from hopweave.sources.tables import load_start_nodes

# Workload queries whose result sizes can be computed from the index without enumerating pairs.
WORKLOAD_STARS: dict[str, Expression] = {
    "unitOf*": "unitOf",
    "followedBy*": "followedBy",
    "friendWith*": "friendWith",
    "handsOverTo*": "handsOverTo",
    "linksTo*": "linksTo",
    "bornOn*": "bornOn",
    "retiredLink*": "retiredLink",
    "crew(s)_*": "crew(s)_",
    "(bornIn/notedFor)*": ("bornIn", "notedFor"),
    "(notedFor/bornIn/liesIn)*": ("notedFor", "bornIn", "liesIn"),
}


def star_from_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expression: Expression = "handsOverTo",
) -> DataFrame:
    """Evaluate ``p*`` for any predicate or sequence. The default predicate forms disjoint cycles."""
    triples, store = open_store(spark, data_dir, output_dir)
    return stars.star(
        store.ensure(triples, [expression]),
        expression_name(expression),
        store.nodes(triples),
    )


def star_short_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``unitOf*``: the closure of a shallow hierarchy."""
    return star_from_index(spark, data_dir, output_dir, "unitOf")


def star_long_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``followedBy*``: the closure of very long chains."""
    return star_from_index(spark, data_dir, output_dir, "followedBy")


def star_cyclic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``friendWith*``: the closure of a predicate with many cycles."""
    return star_from_index(spark, data_dir, output_dir, "friendWith")


def star_of_sequence_2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``(worksAt/ledBy)*``: the leader of a person's employer, that leader's leader, and so on."""
    return star_from_index(spark, data_dir, output_dir, ("worksAt", "ledBy"))


def star_of_sequence_3(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``(worksAt/unitOf/ledBy)*``. The sequence is chainable although its two-step prefix is not."""
    return star_from_index(spark, data_dir, output_dir, ("worksAt", "unitOf", "ledBy"))


def step_then_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``writtenBy/(worksAt/ledBy)*``: a work's authors and their direct and indirect leaders."""
    triples, store = open_store(spark, data_dir, output_dir)
    return stars.then_star(
        step(triples, "writtenBy"),
        store.ensure(triples, [("worksAt", "ledBy")]),
        "worksAt/ledBy",
    )


def star_then_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``admires*/unitOf*``: the composition of two closures."""
    triples, store = open_store(spark, data_dir, output_dir)
    index = store.ensure(triples, ["admires", "unitOf"])
    return stars.star_then_star(index, "admires", "unitOf", store.nodes(triples))


def star_then_step(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``cites*/writtenBy``: the authors of a work and of every work it cites, directly or transitively."""
    triples, store = open_store(spark, data_dir, output_dir)
    return stars.star_then(
        store.ensure(triples, ["cites"]), "cites", step(triples, "writtenBy")
    )


def sequence_then_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``friendWith/bornIn/liesIn*``: every place that contains a friend's birthplace."""
    triples, store = open_store(spark, data_dir, output_dir)
    return stars.then_star(
        steps(triples, "friendWith", "bornIn"),
        store.ensure(triples, ["liesIn"]),
        "liesIn",
    )


def seeded_star_from_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ``p*`` from each start node. Non-chainable predicates have no index and use their direct edges."""
    triples, store = open_store(spark, data_dir, output_dir)
    start_nodes = materialize(load_start_nodes(spark, data_dir))
    store.add_predicates(triples, only=start_nodes)
    edges = filter_relations(predicate_relations(triples), start_nodes)
    direct_edges = allow_skew_split(
        store.pending(edges).join(start_nodes, ["s", "expr"], "left_semi")
    ).distinct()
    index = store.read_entries(
        filter_relations(store.catalogue().filter(IS_PREDICATE), start_nodes)
    )
    return (
        stars.star_from(index, start_nodes)
        .unionByName(direct_edges)
        .withColumnRenamed("expr", "pred")
    )


def star_without_entry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    indexed: Sequence[str] = ("unitOf",),
    preds: Sequence[str] = ("bornOn", "retiredLink", "usedIn"),
) -> DataFrame:
    """Evaluate ``p*`` for each of ``preds`` when only ``indexed`` are guaranteed to have a stored index.

    A missing index does not affect the result.
    """
    triples, store = open_store(spark, data_dir, output_dir)
    store.ensure(triples, indexed)
    self_pairs = (
        store.nodes(triples)
        .select(F.explode(F.lit(sorted(set(preds)))), "node", "node")
        .toDF("expr", "s", "o")
    )
    return (
        store.closure(triples, preds)
        .filter("s <> o")
        .unionByName(self_pairs)
        .withColumnRenamed("expr", "pred")
    )


def join_path_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the places that contain both a person's birthplace and the location of a direct or indirect employer.

    ``resident`` is true if the place also contains their home. All four star patterns read the stored indexes.
    """
    triples, store = open_store(spark, data_dir, output_dir)
    index = store.ensure(triples, ["unitOf", "liesIn"])

    def make_pattern_task(
        start_col: str, first_pred: str, star_pred: str, end_col: str
    ) -> Callable[[], DataFrame]:
        return lambda: materialize(
            stars.then_star(step(triples, first_pred), index, star_pred).toDF(
                start_col, end_col
            )
        )

    employers, org_locations, birthplaces, residences = run_together(
        spark,
        make_pattern_task("person", "worksAt", "unitOf", "org"),
        make_pattern_task("org", "basedIn", "liesIn", "place"),
        make_pattern_task("person", "bornIn", "liesIn", "place"),
        make_pattern_task("person", "livesIn", "liesIn", "place"),
    )
    # Places are hub nodes, so always join on the composite (person, place) key to avoid skew.
    join_keys = ["person", "place"]
    matches = (
        Fanout(org_locations, ["org"])
        .join(employers)
        .join(birthplaces, join_keys, "left_semi")
    )
    with_residency = matches.join(
        residences.selectExpr("*", "true AS at_home"), join_keys, "left"
    )
    return with_residency.selectExpr(
        "person", "org", "place", "at_home IS NOT NULL AS resident"
    )


def _compound_path_sizes(triples: DataFrame, index: ReachIndex) -> dict[str, DataFrame]:
    """Compute result sizes for the workload paths that combine a star with other steps."""
    born_in = step(triples, "bornIn")

    def select_pairs(edges: DataFrame, pred: str) -> DataFrame:
        return edges.filter(F.col("expr") == pred).select("s", "o")

    def expand_noted_for(edges: DataFrame) -> DataFrame:
        return stars.then_star(select_pairs(edges, "notedFor"), index, "notedFor")

    # Map each path to its possible first predicates and a function that evaluates it from those edges.
    path_specs = {
        "defersTo/(bornIn/notedFor)*": (
            ["defersTo"],
            lambda edges: stars.then_star(
                select_pairs(edges, "defersTo"), index, "bornIn/notedFor"
            ),
        ),
        "notedFor*/bornIn*": (
            ["notedFor", "bornIn"],
            lambda edges: stars.then_star(
                expand_noted_for(edges).union(select_pairs(edges, "bornIn")),
                index,
                "bornIn",
            ),
        ),
        "notedFor*/bornIn": (
            ["notedFor", "bornIn"],
            lambda edges: sequence(expand_noted_for(edges), born_in)
            .union(select_pairs(edges, "bornIn"))
            .distinct(),
        ),
        "notedFor/bornIn/liesIn*": (
            ["notedFor"],
            lambda edges: stars.then_star(
                sequence(select_pairs(edges, "notedFor"), born_in), index, "liesIn"
            ),
        ),
    }
    tasks = (
        partial(stars.answer_sizes, predicate_relations(triples, preds), evaluate)
        for preds, evaluate in path_specs.values()
    )
    return dict(zip(path_specs, run_together(triples.sparkSession, *tasks)))


def run_star_workload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute result sizes for 14 star queries (single-predicate, sequence and compound) using shared indexes."""
    triples, store = open_store(spark, data_dir, output_dir)
    index = store.ensure(
        triples, [*WORKLOAD_STARS.values(), "notedFor", "bornIn", "liesIn"]
    )
    compound_sizes = _compound_path_sizes(triples, index)
    labelled_sizes = (
        size_df.withColumn("expr", F.lit(path_text))
        for path_text, size_df in compound_sizes.items()
    )
    sizes = union_all([stars.closure_sizes(index), *labelled_sizes])

    exprs = [*map(expression_name, WORKLOAD_STARS.values()), *compound_sizes]
    path_text_by_expr = F.map_from_arrays(
        F.lit(exprs), F.lit([*WORKLOAD_STARS, *compound_sizes])
    )
    allows_zero_length = F.col("path_text").isin(*WORKLOAD_STARS, "notedFor*/bornIn*")
    n_nodes = store.nodes(triples).groupBy().count().scalar()
    return (
        value_frame(spark, "expr", exprs)
        .withColumn("path_text", path_text_by_expr[F.col("expr")])
        .join(sizes, "expr", "left")
        .fillna(0)
        .withColumn(
            "n_self", F.when(allows_zero_length, n_nodes).otherwise(F.col("n_self"))
        )
        .selectExpr("path_text", "n_other + n_self AS n_pairs", "n_self", "n_starts")
    )
