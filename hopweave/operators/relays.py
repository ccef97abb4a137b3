"""Build the edges of predicate sequences while avoiding join explosion at hubs.

A sequence is a walk through a layered graph of (node, step). Most intermediate nodes are cheapest to eliminate by
joining their incoming and outgoing edges. Where that would inflate the row count, the node is kept as a *relay*:
a synthetic node that paths pass through, but that is never an endpoint of a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.concurrency import run_together
from hopweave.frames import top_k_per_group, allow_skew_split, union_all
from hopweave.functions.digests import edge_digest, set_digest
from hopweave.operators.boundary import filter_chainable
from hopweave.operators.hubs import Fanout
from hopweave.sources.scratch import ScratchTable, materialize

# An intermediate node becomes a relay if joining through it would grow its edge count by more than this factor.
MAX_GROWTH = 16
# Maximum hubs ranked per node when counting pairs. Pairs through its other hubs are enumerated by hub set (``kind``).
RANKED_HUBS = 32

_EDGE = ["expr", "s", "o", "from_relay"]
_NODE = ["node", "expr"]
_HUB = ["hub", "expr"]
_KIND = ["kind", "expr"]
_TOTALS = ["sum(n_out) AS n_out", "bit_xor(ends_digest) AS ends_digest"]


class Relations(NamedTuple):
    """Relations in which two nodes are neighbours if connected by an edge or by a path through relays only.

    Attributes:
        edges: the distinct ``(expr, s, o, from_relay)``. Every relay lies on a path between two other nodes.
        corrections: deltas ``(expr, node, n_out, ends_digest)`` that convert aggregates over a node's edges into
            aggregates over its neighbours; None if there are no relays.
    """

    edges: DataFrame
    corrections: DataFrame | None = None

    def only(self, exprs: Sequence[str]) -> Relations:
        """Return only the relations in ``exprs``."""
        return Relations(
            *(df.filter(F.col("expr").isin(*exprs)) for df in self if df is not None)
        )

    def stored(self) -> Relations:
        """Materialize the relations for reuse. Relations with relays are already materialized."""
        return (
            self._replace(edges=materialize(self.edges))
            if self.corrections is None
            else self
        )

    def corrected(self, nodes: DataFrame) -> DataFrame:
        """Apply the corrections to rows ``(expr, node, n_out, ends_digest, ...)``."""
        if self.corrections is None:
            return nodes
        deltas = self.corrections.withColumnsRenamed(
            {"n_out": "more", "ends_digest": "others"}
        )
        corrected_cols = {
            "n_out": F.expr("n_out + nvl(more, 0)"),
            "ends_digest": F.expr("ends_digest ^ nvl(others, 0)"),
        }
        return (
            nodes.join(deltas, _NODE, "left")
            .withColumns(corrected_cols)
            .select(*nodes.columns)
        )

    def nodes(self) -> DataFrame:
        """Return ``(expr, node, n_out, ends_digest, n_in)`` for every non-relay node.

        These are the count and digest of a node's successors, and its in-degree, in which a relay counts once.
        """
        unpivot_expr = (
            "stack(2, s, 1L, xxhash64(o), 0L, from_relay, o, 0L, 0L, 1L, false)"
        )
        endpoints = self.edges.selectExpr(
            "expr", f"{unpivot_expr} AS (node, n_out, ends_digest, n_in, relay)"
        )
        totals = endpoints.groupBy(*_NODE).agg(
            *map(F.expr, [*_TOTALS, "sum(n_in) AS n_in", "bool_or(relay) AS relay"])
        )
        return self.corrected(totals.filter("NOT relay").drop("relay"))

    def edge_counts(self) -> DataFrame:
        """Return ``(expr, n_edges)``: the number of neighbour pairs per relation."""
        partial_counts = self.edges.filter("NOT from_relay").selectExpr(
            "expr", "1L AS n_out"
        )
        partial_counts = (
            partial_counts
            if self.corrections is None
            else partial_counts.union(self.corrections.select("expr", "n_out"))
        )
        return partial_counts.groupBy("expr").agg(F.expr("sum(n_out) AS n_edges"))

    def chainable_sizes(self) -> DataFrame:
        """Return :meth:`edge_counts` for materialized relations that are chainable. Only relays need per-node rows."""
        if self.corrections is not None:
            return self.profile().filter("chainable").select("expr", "n_edges")
        return Relations(filter_chainable(self.edges)).edge_counts()

    def profile(self) -> DataFrame:
        """Return ``(expr, n_edges, chainable, fingerprint)`` as if all neighbour pairs were enumerated."""
        agg_exprs = F.expr("sum(n_out) AS n_edges"), F.expr(
            "bool_or(n_in > 0 AND n_out > 0) AS chainable"
        )
        return (
            self.nodes()
            .groupBy("expr")
            .agg(*agg_exprs, edge_digest().alias("fingerprint"))
        )


def plain_relations(edges: DataFrame) -> Relations:
    """Build relay-free relations from edges ``(expr, s, o)``, removing duplicates."""
    return Relations(
        edges.select("expr", "s", "o").distinct().selectExpr("*", "false AS from_relay")
    )


def _build_step_plan(named: DataFrame) -> ScratchTable:
    """Build one row per ``step`` of each sequence. Common prefixes share a ``prefix`` id and are evaluated once."""
    steps = named.selectExpr("expr", "steps", "posexplode(steps) AS (step, pred)")
    with_prefix = steps.selectExpr(
        "*", "min(expr) OVER (PARTITION BY slice(steps, 1, step + 1)) AS prefix"
    )
    prev_prefix_expr = "lag(prefix) OVER (PARTITION BY expr ORDER BY step) AS before"
    return ScratchTable(
        with_prefix.selectExpr(
            "*", prev_prefix_expr, "step + 1 = size(steps) AS is_last"
        ),
        measuring="step",
    )


def _find_high_fanout_nodes(moves: DataFrame, named: DataFrame) -> ScratchTable:
    """Return ``(via, pred, n_out)`` for nodes with enough fan-out to become a relay at any step after the first."""
    later_step_edges = moves.join(
        named.selectExpr("explode(slice(steps, 2, size(steps))) AS pred"),
        "pred",
        "left_semi",
    )
    return ScratchTable(
        later_step_edges.groupBy("via", "pred")
        .agg(F.expr("count(*) AS n_out"))
        .filter(f"n_out > {MAX_GROWTH}")
    )


def _build_relay_layers(
    moves: DataFrame, plan: ScratchTable, high_fanout_nodes: ScratchTable, salt: int
) -> tuple[list[DataFrame], list[DataFrame], DataFrame]:
    """Return the relay ids and the edges into them, per step, and the edges into each sequence's end nodes."""

    def select_plan_step(
        step: int, *columns: str, where: str = "expr = prefix"
    ) -> DataFrame:
        return plan.rows.filter(f"step = {step} AND {where}").select(*columns)

    step_keys = ["via", "pred"]
    relay_keys = ["via", "pred", "prefix"]
    first_edges = moves.join(select_plan_step(0, "pred", "prefix"), "pred")
    prefix_paths = [
        first_edges.selectExpr("prefix", "via AS s", "o", "false AS from_relay")
    ]
    relay_ids = []
    relay_layers = []
    for step in range(1, plan.greatest + 1):
        if step > 1:
            prefix_paths[-1] = materialize(prefix_paths[-1])
        frontier = prefix_paths[-1].withColumnsRenamed({"prefix": "before", "o": "via"})
        frontier = frontier.join(
            select_plan_step(step, "before", "pred", "prefix"), "before"
        ).drop("before")
        degrees = (
            frontier.join(high_fanout_nodes.rows, step_keys)
            .groupBy(*relay_keys, "n_out")
            .agg(F.expr("double(count(*)) AS n_in"))
        )
        relay_id_expr = f"CAST(xxhash64({salt}, {step}, prefix, via) AS {dict(moves.dtypes)['o']}) AS relay"
        relay_nodes = degrees.filter(
            f"n_in * n_out > {MAX_GROWTH} * (n_in + n_out)"
        ).selectExpr(*relay_keys, relay_id_expr)
        if high_fanout_nodes.count and (hubs := ScratchTable(relay_nodes)).count:
            incoming_edges = frontier.join(hubs.rows, relay_keys).join(
                select_plan_step(step, "prefix", "expr", where="true"), "prefix"
            )
            relay_ids.append(hubs.rows.select("relay"))
            relay_layers.append(
                incoming_edges.withColumnRenamed("relay", "o").select(*_EDGE)
            )
            relay_frontier = hubs.rows.selectExpr(
                *relay_keys, "relay AS s", "true AS from_relay"
            )
            frontier = frontier.join(hubs.rows, relay_keys, "left_anti").unionByName(
                relay_frontier
            )
        prefix_paths.append(
            frontier.join(moves, step_keys)
            .select("prefix", "s", "o", "from_relay")
            .distinct()
        )
    final_edges = (
        df.join(select_plan_step(step, "prefix", "expr", where="is_last"), "prefix")
        for step, df in enumerate(prefix_paths)
    )
    return relay_ids, relay_layers, union_all(final_edges).select(*_EDGE)


def _relay_ids_are_unique(relay_ids: DataFrame, triples: DataFrame) -> bool:
    """Return whether relay ids are free of collisions with each other and with existing node ids."""
    colliding_ids = triples.selectExpr("explode(array(sub, obj)) AS relay").join(
        relay_ids, "relay", "left_semi"
    )
    return (
        relay_ids.union(colliding_ids)
        .groupBy("relay")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _rank_hubs(node_hubs: DataFrame, node_kinds: DataFrame) -> ScratchTable:
    """Return one row per hub of each hub set (``kind``), with the set's node totals and most used hubs, ``ranked``.

    The table's count is the number of rows whose hub is unranked (``place = 0``).
    """
    agg_exprs = (
        "min(node) AS node",
        "count(*) AS n_out",
        "bit_xor(xxhash64(node)) AS ends_digest",
    )
    representatives = node_kinds.groupBy(*_KIND, "is_start").agg(
        *map(F.expr, agg_exprs)
    )
    kind_hubs = materialize(
        node_hubs.join(representatives, [*_NODE, "is_start"]).drop("node")
    )
    with_counts = kind_hubs.join(
        allow_skew_split(kind_hubs.groupBy(*_HUB).count()), _HUB
    )
    top_hubs = top_k_per_group(
        with_counts, RANKED_HUBS, "kind, expr", "count DESC, hub"
    ).groupBy(*_KIND)
    rankings = top_hubs.agg(
        F.expr("sort_array(collect_list(struct(place, hub))).hub AS ranked")
    )
    return ScratchTable(
        kind_hubs.join(rankings, _KIND).selectExpr(
            "*", "array_position(ranked, hub) AS place"
        ),
        "place = 0",
    )


def _retraction_terms(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "expr", "s AS node", "-1L AS n_out", "xxhash64(o) AS ends_digest"
    )


def ends_through_hubs(node_hubs: DataFrame, direct_edges: DataFrame) -> DataFrame:
    """Return deltas ``(expr, node, n_out, ends_digest)`` for start-end pairs that share a hub but no direct edge.

    ``node_hubs`` ``(expr, node, hub, is_start)`` maps start and end nodes to hubs. Nodes with the same hubs share a
    ``kind``. Each pair is counted at its highest-ranked shared hub. There, nodes differ only in their higher-ranked
    (``busier``) hubs, so the join runs on groups of nodes rather than individual nodes.
    """
    node_kinds = node_hubs.groupBy(*_NODE, "is_start").agg(
        set_digest("hub", "is_start").alias("kind")
    )
    materialize_tasks = (
        partial(materialize, node_kinds.filter(condition))
        for condition in ("is_start", "NOT is_start")
    )
    node_kinds = union_all(run_together(node_hubs.sparkSession, *materialize_tasks))
    rank_table = _rank_hubs(node_hubs, node_kinds)
    rank_cols = ["kind", "ranked", "place", "busier"]
    kind_hubs = rank_table.rows.selectExpr(
        "*", "slice(ranked, 1, int(greatest(place - 1, 0))) AS busier"
    )
    starts = kind_hubs.filter("is_start").select(*_HUB, *rank_cols)
    ends = kind_hubs.filter("NOT is_start").withColumnsRenamed(
        {name: f"end_{name}" for name in rank_cols}
    )

    end_groups = (
        ends.filter("end_place > 0")
        .groupBy(*_HUB, "end_busier")
        .agg(*map(F.expr, _TOTALS))
    )
    group_pairs = Fanout(end_groups, _HUB).join(
        starts.filter("place > 0").select(*_HUB, "busier").distinct()
    )
    group_totals = (
        group_pairs.filter("NOT arrays_overlap(busier, end_busier)")
        .groupBy(*_HUB, "busier")
        .agg(*map(F.expr, _TOTALS))
    )
    ranked_totals = starts.filter("place > 0").join(
        allow_skew_split(group_totals), [*_HUB, "busier"]
    )

    unranked_inputs = (starts.filter("place > 0"), ends.filter("end_place = 0")), (
        ends,
        starts.filter("place = 0"),
    )
    unranked_pairs = union_all(
        Fanout(unranked_df, _HUB, rank_table.count).join(probe_df)
        for probe_df, unranked_df in unranked_inputs
    )
    unranked_pairs = unranked_pairs.filter(
        "NOT arrays_overlap(ranked, end_ranked)"
    ).select(*_KIND, "end_kind", "n_out", "ends_digest")
    unranked_pairs = (
        materialize(unranked_pairs.distinct())
        if rank_table.count
        else unranked_pairs.limit(0)
    )
    grouped_by_kind = union_all(
        df.select(*_KIND, "n_out", "ends_digest")
        for df in (ranked_totals, unranked_pairs)
    ).groupBy(*_KIND)
    node_totals = node_kinds.join(
        allow_skew_split(grouped_by_kind.agg(*map(F.expr, _TOTALS))), _KIND
    )

    nodes = node_kinds.join(
        kind_hubs.filter("place = 1").select(*_KIND, "ranked"), _KIND
    )
    subjects = nodes.filter("is_start").selectExpr(
        "expr", "node AS s", "kind", "ranked"
    )
    objects = nodes.filter("NOT is_start").selectExpr(
        "expr", "node AS o", "kind AS end_kind", "ranked AS end_ranked"
    )
    annotated_edges = (
        direct_edges.join(subjects, ["s", "expr"])
        .join(objects, ["o", "expr"])
        .join(unranked_pairs, [*_KIND, "end_kind"], "left")
    )
    double_counted_edges = annotated_edges.filter(
        "arrays_overlap(ranked, end_ranked) OR n_out IS NOT NULL"
    )
    return node_totals.select(*_NODE, "n_out", "ends_digest").unionByName(
        _retraction_terms(double_counted_edges)
    )


def _build_relay_relations(
    relay_layers: list[DataFrame], final_edges: DataFrame
) -> Relations:
    """Prune edges into dead-end relays and compute the corrections for the start nodes of the remaining paths."""
    layers = [materialize(final_edges)]
    for layer in reversed(relay_layers):
        live_relays = (
            union_all(layers)
            .filter("from_relay")
            .selectExpr("expr", "s AS o")
            .distinct()
        )
        layers.insert(
            0,
            materialize(
                layer.join(allow_skew_split(live_relays), ["o", "expr"]).select(*_EDGE)
            ),
        )
    *relay_layers, final_edges = layers
    reachable_relays = relay_layers[0].drop("from_relay")
    for layer in relay_layers[1:]:
        relay_fanout = Fanout(
            layer.filter("from_relay").selectExpr("expr", "s AS via", "o"),
            ["via", "expr"],
        )
        paths = (
            reachable_relays,
            layer.filter("NOT from_relay"),
            relay_fanout.join(reachable_relays.withColumnRenamed("o", "via")),
        )
        reachable_relays = materialize(
            union_all(path.select("expr", "s", "o") for path in paths).distinct()
        )
    node_hubs = reachable_relays.selectExpr(
        "expr", "s AS node", "o AS hub", "true AS is_start"
    )
    node_hubs = node_hubs.union(
        final_edges.filter("from_relay").selectExpr("expr", "o", "s", "false")
    )
    deltas = ends_through_hubs(node_hubs, final_edges.filter("NOT from_relay"))
    deltas = deltas.unionByName(
        _retraction_terms(union_all(relay_layers).filter("NOT from_relay"))
    )
    return Relations(
        union_all(layers),
        materialize(deltas.groupBy(*_NODE).agg(*map(F.expr, _TOTALS))),
    )


def build_layered_relations(triples: DataFrame, named: DataFrame) -> Relations:
    """Build relations for sequences ``(expr, steps)`` of any length. ``triples`` must be distinct and materialized."""
    moves = triples.selectExpr("pred", "sub AS via", "obj AS o")
    plan, high_fanout_nodes = run_together(
        triples.sparkSession,
        partial(_build_step_plan, named),
        partial(_find_high_fanout_nodes, moves, named),
    )
    for salt in count():
        relay_ids, relay_layers, final_edges = _build_relay_layers(
            moves, plan, high_fanout_nodes, salt
        )
        if not relay_ids:
            return Relations(final_edges)
        if _relay_ids_are_unique(union_all(relay_ids), triples):
            return _build_relay_relations(relay_layers, final_edges)
