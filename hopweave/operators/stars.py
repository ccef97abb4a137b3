"""Kleene star paths, evaluated from a closure index without iteration.

The index must cover the starred ``expr``; ``IndexStore.closure`` also handles expressions that are not indexed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.hubs import group_equivalent_starts
from hopweave.operators.paths import alternative, as_relation, inverse, zero_or_one
from hopweave.operators.reach_index import ReachIndex
from hopweave.operators.relays import ends_through_hubs
from hopweave.sources.scratch import ScratchTable, materialize

# When counting results, a node with edges from more start nodes than this is a hub, traversed once for all of them.
MAX_SEPARATE_STARTS = 128


def one_or_more(index: ReachIndex, expr: str) -> DataFrame:
    """Evaluate ``p+``. The pairs are already distinct, so no deduplication shuffle is needed."""
    return index.only(expr).pairs().drop("expr")


def star(index: ReachIndex, expr: str, nodes: DataFrame) -> DataFrame:
    """Evaluate ``p*``, where ``nodes`` contains every node in the graph."""
    return zero_or_one(one_or_more(index, expr), nodes)


def star_from(index: ReachIndex, starts: DataFrame) -> DataFrame:
    """Return ``(expr, s, o)`` for ``p*`` from distinct ``starts`` ``(expr, s)``, enumerating only reachable nodes."""
    self_pairs = starts.selectExpr("expr", "s", "s AS o")
    return self_pairs.unionByName(index.follow(self_pairs).filter("s <> o"))


def then_star(prefix: DataFrame, index: ReachIndex, expr: str) -> DataFrame:
    """Evaluate ``prefix/p*``."""
    return alternative(
        prefix, index.only(expr).follow(as_relation(prefix, expr)).drop("expr")
    )


def star_then(index: ReachIndex, expr: str, suffix: DataFrame) -> DataFrame:
    """Evaluate ``p*/suffix`` backwards from ``suffix`` to avoid enumerating the rest of the closure."""
    return inverse(then_star(inverse(suffix), index.reversed(), expr))


def star_then_star(
    index: ReachIndex, first_expr: str, second_expr: str, nodes: DataFrame
) -> DataFrame:
    """Evaluate ``p*/q*``, where ``nodes`` contains every node in the graph."""
    first_closure = one_or_more(index, first_expr)
    composed = (
        index.only(second_expr)
        .follow(as_relation(first_closure, second_expr))
        .drop("expr")
    )
    return zero_or_one(
        alternative(first_closure, one_or_more(index, second_expr), composed), nodes
    )


def closure_sizes(index: ReachIndex) -> DataFrame:
    """Compute ``(expr, n_other, n_self, n_starts)`` for each ``p+`` directly from spans; see :func:`answer_sizes`."""
    counts = index.reach_counts().selectExpr(
        "expr", "cyclic", "n_reachable - if(cyclic, 1, 0) AS n_other"
    )
    return counts.groupBy("expr").agg(
        F.expr("sum(n_other) AS n_other"),
        F.expr("count_if(cyclic) AS n_self"),
        F.expr("count_if(n_other > 0) AS n_starts"),
    )


def _hub_count_terms(
    hub_starts: DataFrame, hub_ends: DataFrame, ends: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return partial counts ``(s, n, n_back)`` of the nodes each start reaches via hubs, excluding its ``ends``."""
    hub_endpoints = hub_starts.selectExpr("s AS node", "hub", "true AS is_start").union(
        hub_ends.selectExpr("o", "hub", "false")
    )
    extra_counts = ends_through_hubs(
        hub_endpoints.withColumn("expr", F.lit("path")), as_relation(ends, "path")
    )
    self_matches = (
        groups.join(hub_ends, "o")
        .join(hub_starts, ["s", "hub"])
        .select("s", "o")
        .subtract(ends.select("s", "o"))
    )
    return extra_counts.selectExpr("node AS s", "n_out AS n", "0L AS n_back").union(
        self_matches.selectExpr("s", "0", "1")
    )


def answer_sizes(
    openings: DataFrame, finish: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count non-self pairs, self pairs and nodes that reach another node, as one row ``(n_other, n_self, n_starts)``.

    ``openings`` holds the path's first edges ``(expr, s, o)``. ``finish`` maps such edges to their distinct
    result pairs and must accept any type of ``s``. Start nodes with the same first edges reach the same end nodes,
    so only one representative is traversed. Each hub is also traversed once, and its ends count for all its starts.
    """
    openings = materialize(openings.distinct())
    equivalent_starts = materialize(group_equivalent_starts(openings, ["expr", "o"]))
    representatives = equivalent_starts.filter("s = twin").drop("twin")
    groups = equivalent_starts.selectExpr("twin AS s", "s AS o", "1L AS n_back")
    seed_edges = materialize(openings.join(representatives, "s", "left_semi"))
    high_degree_nodes = (
        seed_edges.groupBy("expr", "o").count().filter(f"count > {MAX_SEPARATE_STARTS}")
    )
    hubs = ScratchTable(
        high_degree_nodes.selectExpr("expr", "o", "to_json(struct(expr, o)) AS hub")
    )
    ends = (
        materialize(finish(seed_edges.join(hubs.rows, ["o", "expr"], "left_anti")))
        if hubs.count
        else finish(seed_edges)
    )
    partial_counts = ends.join(groups, ["s", "o"], "left").selectExpr(
        "s", "1L AS n", "nvl(n_back, 0) AS n_back"
    )
    if hubs.count:
        hub_ends = materialize(
            finish(hubs.rows.withColumnRenamed("hub", "s"))
        ).withColumnRenamed("s", "hub")
        hub_starts = seed_edges.join(hubs.rows, ["o", "expr"]).select("s", "hub")
        partial_counts = partial_counts.union(
            _hub_count_terms(hub_starts, hub_ends, ends, groups)
        )
    group_counts = partial_counts.groupBy("s").agg(
        F.expr("sum(n) AS n"), F.expr("sum(n_back) AS n_back")
    )
    return group_counts.join(representatives, "s").selectExpr(
        "sum(n * weight - n_back) AS n_other",
        "sum(n_back) AS n_self",
        "sum(weight - if(n = 1, n_back, 0)) AS n_starts",
    )
