"""The closure index: reachability of any depth as a fixed number of joins.

Within each connected piece, nodes are numbered so that a cluster takes consecutive positions and reaches a few
spans of them (see ``labels``). ``x p+ y`` holds if the position of ``y`` lies in a span of the cluster of ``x``,
or of a hub that it leads to. The spans of one cluster never overlap; those of different hubs may.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split, union_all
from hopweave.functions.digests import edge_digest, set_digest
from hopweave.operators.condensation import NODE_METRICS
from hopweave.operators.hubs import Fanout
from hopweave.operators.labels import OWNER, TABLE_SCHEMAS, build_interval_labels
from hopweave.operators.paths import inverse
from hopweave.operators.relays import Relations, plain_relations
from hopweave.operators.spans import (
    STRETCH,
    add_span_coverage,
    merge_overlapping_spans,
    count_covered_before,
    point_cells,
    running_total,
    span_cells,
)
from hopweave.sources.scratch import materialize_dataframes, materialize

# Nodes are listed from arrays of this many consecutive positions, each under a join key of its own.
TILE_NODES = 256

_PIECE = ["piece", "expr"]
_CLUSTER = ["cluster", *_PIECE]
_HUB = ["hub", *_PIECE]
_CELL = ["cell", *_PIECE]
_TEAM = ["team", *_PIECE]
_PAST_ALL = f"{2**62}L"


@dataclass(frozen=True)
class ReachIndex:
    """The closures of one or more relations.

    Every row has an ``expr`` and the ``piece``, named by its smallest node, in which its positions count. A
    ``cluster`` takes the ``cluster_size`` positions from its ``place`` on.

    Attributes:
        members: each ``node`` with its cluster, that cluster's ``depth`` and ``cyclic`` flag, its ``position``, the
            ``bound`` up to which the positions after it lie below it, and the columns of :meth:`Relations.nodes`.
        reach: the further spans ``[start, stop)`` that a cluster reaches.
        hubs: each nearest ``hub`` that a cluster points to; None if no cluster does.
        beyond: each ``further`` hub that a ``hub`` leads to; None likewise.
        backward: whether queries are answered for the inverse relations.
    """

    members: DataFrame
    reach: DataFrame
    hubs: DataFrame | None = None
    beyond: DataFrame | None = None
    backward: bool = False

    def tables(self) -> dict[str, DataFrame]:
        """The tables that the index has, by name."""
        return {
            name: rows
            for name in TABLE_SCHEMAS
            if (rows := getattr(self, name)) is not None
        }

    def filtered(self, keep: Callable[[DataFrame], DataFrame]) -> ReachIndex:
        """The relations or pieces that a function keeps of every table."""
        return replace(
            self,
            **{
                name: keep(rows).select(*rows.columns)
                for name, rows in self.tables().items()
            },
        )

    def only(self, *exprs: str) -> ReachIndex:
        """The part of the index that covers ``exprs``."""
        return self.filtered(lambda rows: rows.filter(F.col("expr").isin(*exprs)))

    def union(self, other: ReachIndex) -> ReachIndex:
        """This index together with one of other relations or pieces."""
        both = self.tables(), other.tables()
        return replace(
            self,
            **{
                name: union_all(t[name] for t in both if name in t)
                for name in both[0] | both[1]
            },
        )

    def reversed(self) -> ReachIndex:
        """A view that answers queries for the inverse relations."""
        return replace(self, backward=not self.backward)

    def spans(
        self, own_cycle: bool = True, needed: DataFrame | None = None
    ) -> DataFrame:
        """Disjoint spans ``(*OWNER, start, stop)`` for all that each cluster reaches, with or without its own nodes.

        If some rows name the ``needed`` clusters, the spans of others may be incomplete.
        """
        own = self._own_spans(own_cycle)
        if self.hubs is None:
            return own
        pointers = (
            self.hubs
            if needed is None
            else self.hubs.join(_distinct(needed, _CLUSTER), _CLUSTER)
        )
        mixed, plain = (
            own.join(_distinct(pointers, _CLUSTER), _CLUSTER, how)
            for how in ("left_semi", "left_anti")
        )
        return plain.unionByName(
            merge_overlapping_spans(mixed.unionByName(self._hub_spans(pointers)), OWNER)
        )

    def pairs(self) -> DataFrame:
        """All distinct ``(expr, s, o)`` joined by one or more edges."""
        pairs = self._expand(
            self._located("s").join(self.spans(), _CLUSTER), ["expr", "s"]
        )
        return inverse(pairs) if self.backward else pairs

    def follow(self, rows: DataFrame) -> DataFrame:
        """Replace each row's ``o`` by every node that it reaches by one or more edges of the row's ``expr``."""
        located = rows.join(self._located("o"), ["o", "expr"])
        point = ["position", *_PIECE]
        if self.backward:
            holders = point_cells(_distinct(located, point)).join(
                span_cells(self._own_spans()), _CELL
            )
            sources = self._with_pointing(holders.select("position", *OWNER))
            spanned = located.join(
                sources.selectExpr(
                    *point, "place AS start", "place + cluster_size AS stop"
                ),
                point,
            )
        else:
            spanned = located.join(
                self.spans(needed=located).select(*_CLUSTER, "start", "stop"), _CLUSTER
            )
        return self._expand(
            spanned, [column for column in rows.columns if column != "o"]
        )

    def connects(self, rows: DataFrame) -> DataFrame:
        """Add ``connected``: whether one or more edges of ``expr`` lead from ``s`` to ``o``. Nothing is listed.

        A question looks its goal up by cell, so it never meets the other spans of a hub.
        """
        first, last = ("o", "s") if self.backward else ("s", "o")
        pair = ["s", "o", "expr"]
        asked = _distinct(rows, pair).join(
            self._located(first).drop("position"), [first, "expr"]
        )
        asked = asked.join(self._located(last).drop("cluster"), [last, *_PIECE])
        if self.hubs is not None:
            nearest = asked.join(self.hubs, _CLUSTER).select(
                *pair, "piece", "position", "hub"
            )
            asked = asked.unionByName(
                self._with_further(nearest).withColumnRenamed("hub", "cluster")
            )
        found = point_cells(asked).join(
            span_cells(self._own_spans()), ["cluster", *_CELL]
        )
        marked = rows.join(
            _distinct(found, pair).selectExpr("*", "true AS found"), pair, "left"
        )
        return marked.selectExpr(*rows.columns, "found IS NOT NULL AS connected")

    def reached_from_any(self, nodes: DataFrame) -> DataFrame:
        """The distinct ``(expr, node)`` that one or more edges lead to from any of ``nodes``. No pair is listed."""
        everyone = self._located("node")
        given = everyone.join(nodes, ["node", "expr"], "left_semi")
        if self.backward:
            holders = span_cells(self._own_spans()).join(
                _distinct(point_cells(given), _CELL), _CELL
            )
            sources = self._with_pointing(_distinct(holders, OWNER))
            return everyone.join(allow_skew_split(sources), _CLUSTER).select(
                "expr", "node"
            )
        owners = _distinct(given, _CLUSTER)
        if self.hubs is not None:
            hubs = self._with_further(_distinct(self.hubs.join(owners, _CLUSTER), _HUB))
            owners = owners.unionByName(hubs.withColumnRenamed("hub", "cluster"))
        spans = self._own_spans().join(owners, _CLUSTER, "left_semi")
        return (
            add_span_coverage(everyone, spans, _PIECE)
            .filter("cover > 0")
            .select("expr", "node")
        )

    def reach_counts(self) -> DataFrame:
        """``(expr, node, cluster, cyclic, n_reachable)``, added up from spans."""
        described = ["expr", "node", "cluster", "cyclic"]
        if self.backward:
            spans = self._own_spans().select(*_PIECE, "start", "stop", "cluster_size")
            spans = (
                spans
                if self.hubs is None
                else spans.unionByName(self._reaching_through_hubs())
            )
            counted = add_span_coverage(
                self.members.select(*described, "piece", "position"),
                spans,
                _PIECE,
                "cluster_size",
            )
        else:
            terms = self._own_spans().selectExpr(
                *_CLUSTER, "cluster_size", "stop - start AS n"
            )
            terms = (
                terms
                if self.hubs is None
                else terms.unionByName(self._reached_through_hubs())
            )
            totals = terms.groupBy(*_CLUSTER).agg(F.expr("sum(n) AS cover"))
            counted = self.members.join(allow_skew_split(totals), _CLUSTER, "left")
        return counted.selectExpr(*described, "coalesce(cover, 0) AS n_reachable")

    def pair_totals(self) -> DataFrame:
        """``(expr, n_other, n_self)``: the pairs of two nodes, and of a node with itself, added up from spans."""
        terms = self._own_spans().selectExpr(
            "expr", "cluster_size * (stop - start) AS n", "0L AS n_self"
        )
        terms = terms.union(
            self.members.filter("cyclic").selectExpr("expr", "0L", "1L")
        )
        if self.hubs is not None:
            terms = terms.union(
                self._reached_through_hubs().selectExpr(
                    "expr", "cluster_size * n", "0L"
                )
            )
        return terms.groupBy("expr").agg(
            F.expr("sum(n - n_self) AS n_other"), F.expr("sum(n_self) AS n_self")
        )

    def summary(self) -> DataFrame:
        """A row per relation: the ``NODE_MEASURES``, ``max_hops``, ``n_pairs`` and a ``fingerprint`` of its edges.

        Its size is ``index_rows``, of which ``hub_rows`` are pointers.
        """
        below = (
            "if(node = cluster, cluster_size * (bound - place - if(cyclic, 0, 1)), 0)"
        )
        measures = [
            *NODE_METRICS,
            "max(depth) AS max_hops",
            f"sum({below}) AS pairs_below",
        ]
        within = self.members.groupBy("expr").agg(
            *map(F.expr, measures), edge_digest().alias("fingerprint")
        )
        terms = self.reach.selectExpr(
            "expr",
            "cluster_size * (stop - start) AS n_pairs",
            "1 AS spans",
            "0 AS pointers",
        )
        if self.hubs is not None:
            terms = terms.union(
                self._reached_through_hubs().selectExpr(
                    "expr", "cluster_size * n", "0", "0"
                )
            )
            for pointers in (self.hubs, self.beyond):
                terms = terms.union(pointers.selectExpr("expr", "0", "0", "1"))
        beside = (
            terms.groupBy("expr")
            .sum()
            .toDF("expr", "pairs_beside", "span_rows", "hub_rows")
        )
        return (
            within.join(beside, "expr", "left")
            .fillna(0)
            .selectExpr(
                "* EXCEPT (pairs_below, pairs_beside, span_rows)",
                "pairs_below + pairs_beside AS n_pairs",
                "n_nodes + span_rows + hub_rows AS index_rows",
            )
        )

    def _located(self, column: str) -> DataFrame:
        return self.members.selectExpr(f"node AS {column}", "position", *_CLUSTER)

    def _own_spans(self, own_cycle: bool = True) -> DataFrame:
        start = f"place + if(cyclic AND {own_cycle}, 0, cluster_size) AS start"
        below = self.members.filter("node = cluster").selectExpr(
            *OWNER, start, "bound AS stop"
        )
        return below.filter("start < stop").unionByName(self.reach)

    def _with_further(self, pointers: DataFrame) -> DataFrame:
        """Distinct rows for each row's ``hub`` and all hubs beyond it."""
        further = (
            pointers.join(self.beyond, _HUB)
            .drop("hub")
            .withColumnRenamed("further", "hub")
        )
        return pointers.unionByName(further).distinct()

    def _hub_spans(self, pointers: DataFrame) -> DataFrame:
        """Replace each row's ``hub`` by the spans of that hub and of all beyond it."""
        spans = Fanout(
            self.reach.selectExpr("cluster AS hub", *_PIECE, "start", "stop"), _HUB
        )
        return spans.join(self._with_further(pointers)).drop("hub")

    def _with_pointing(self, holders: DataFrame) -> DataFrame:
        """Distinct rows ``(*OWNER, ...)`` for each row's cluster and all that lead to it as a hub."""
        if self.hubs is not None:
            hubs = holders.drop("place", "cluster_size").withColumnRenamed(
                "cluster", "hub"
            )
            earlier = (
                hubs.withColumnRenamed("hub", "further")
                .join(self.beyond, ["further", *_PIECE])
                .drop("further")
            )
            pointing = (
                hubs.unionByName(earlier).distinct().join(self.hubs, _HUB).drop("hub")
            )
            holders = holders.unionByName(pointing).distinct()
        return holders.filter("cluster_size > 0")

    def _teams(self) -> tuple[DataFrame, DataFrame]:
        """The clusters that point to hubs, each with the ``team`` of those that point to the same; and their spans.

        The spans of a team's hubs are made disjoint once, however many clusters it has.
        """
        teams = materialize(
            self.hubs.groupBy(*_CLUSTER, "cluster_size").agg(
                set_digest("hub").alias("team")
            )
        )
        leaders = teams.groupBy(*_TEAM).agg(F.expr("min(cluster) AS cluster"))
        pointers = self.hubs.join(leaders, _CLUSTER).select("hub", *_TEAM)
        return teams, merge_overlapping_spans(self._hub_spans(pointers), _TEAM)

    def _reached_through_hubs(self) -> DataFrame:
        """``(*_CLUSTER, cluster_size, n)``: all that a cluster's team reaches, less what lies in its own spans."""
        teams, shared = self._teams()
        own = self._own_spans().drop("cluster_size").join(teams, _CLUSTER)
        borders = own.selectExpr(
            *teams.columns, "stack(2, start, 1, stop, -1) AS (position, sign)"
        )
        points = borders.unionByName(
            teams.selectExpr("*", f"{_PAST_ALL} AS position", "1 AS sign")
        )
        terms = count_covered_before(points, shared, _TEAM).groupBy(
            *_CLUSTER, "cluster_size"
        )
        return terms.agg(F.expr("sum(sign * held) AS n"))

    def _reaching_through_hubs(self) -> DataFrame:
        """Spans whose ``cluster_size`` adds up, at each position, to the nodes that reach it only through a hub.

        Along a team's positions, the state counts 1 within a span of its hubs, and 2 for each of its nodes that
        has a span of its own there.
        """
        teams, shared = self._teams()
        own = self._own_spans().drop("cluster_size").join(teams, _CLUSTER)
        borders = union_all(
            spans.selectExpr(
                *_TEAM, f"stack(2, start, {step}, stop, -{step}) AS (position, change)"
            )
            for spans, step in ((shared, "1L"), (own, "2 * cluster_size"))
        )
        changes = borders.groupBy("position", *_TEAM).agg(
            F.expr("sum(change) AS change")
        )
        states = running_total(
            changes, _TEAM, f"position DIV {STRETCH}", "position", "change"
        )
        sized = states.join(
            allow_skew_split(
                teams.groupBy(*_TEAM).agg(F.expr("sum(cluster_size) AS size"))
            ),
            _TEAM,
        )
        after, before = (
            f"{state} % 2 * (size - {state} DIV 2)"
            for state in ("(before + change)", "before")
        )
        steps = sized.groupBy("position", *_PIECE).agg(
            F.expr(f"sum({after} - {before}) AS cluster_size")
        )
        return materialize(
            steps.selectExpr(
                *_PIECE, "position AS start", f"{_PAST_ALL} AS stop", "cluster_size"
            )
        )

    def _expand(self, spanned: DataFrame, carried: list[str]) -> DataFrame:
        """List, as ``o``, the nodes in each row's span."""
        packs = self.members.groupBy(
            *_PIECE, F.expr(f"position DIV {TILE_NODES} AS tile")
        ).agg(
            F.expr("min(position) AS low"),
            F.expr("sort_array(collect_list(struct(position, node))).node AS pack"),
        )
        tiles = f"explode(sequence(start DIV {TILE_NODES}, (stop - 1) DIV {TILE_NODES})) AS tile"
        first = "greatest(start, low)"
        end = "least(stop, low + size(pack))"
        return (
            spanned.selectExpr(*carried, "piece", "start", "stop", tiles)
            .join(allow_skew_split(packs), ["piece", "tile", "expr"])
            .selectExpr(
                *carried,
                f"explode(slice(pack, int({first} - low) + 1, int({end} - {first}))) AS o",
            )
        )


def _distinct(rows: DataFrame, columns: list[str]) -> DataFrame:
    return allow_skew_split(rows.select(*columns).distinct())


def build_reach_index(relations: Relations, **sizes: int) -> ReachIndex:
    """Index ``relations`` in the current scratch scope. ``sizes`` are those of :func:`interval_labels`."""
    index = ReachIndex(**build_interval_labels(relations.edges, **sizes))
    return replace(index, members=relations.corrected(index.members))


def build_index(edges: DataFrame, **sizes: int) -> ReachIndex:
    """Index ``edges``, which may repeat, for this application. ``IndexStore`` keeps indexes between runs."""
    tables = materialize_dataframes(
        edges.sparkSession,
        lambda: list(
            build_reach_index(plain_relations(edges), **sizes).tables().values()
        ),
    )
    return ReachIndex(*tables)
