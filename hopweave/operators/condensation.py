"""Graph condensation: contract each strongly connected component of a relation to a single node."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.concurrency import run_together
from hopweave.frames import union_all
from hopweave.functions.chunk_segments import condense_pieces
from hopweave.operators.boundary import filter_chainable, node_degrees
from hopweave.operators.chunks import CHUNK_EDGES, ConnectedComponents
from hopweave.operators.components import cycle_members
from hopweave.sources.scratch import ScratchTable, materialize

# Aggregate expressions that compute per-relation metrics from ``CondensedGraph.nodes``.
NODE_METRICS = (
    "sum(n_out) AS n_edges",
    "count(*) AS n_nodes",
    "count_if(n_in = 0) AS n_sources",
    "count_if(n_out = 0) AS n_sinks",
    "bool_or(cyclic) AS cyclic",
    "max(cluster_size) AS max_cluster",
)
_TOTAL_COLUMNS = ["n_out", "n_nodes", "n_sources", "n_sinks"]


def _add_cluster_columns(edges: DataFrame, cycles: DataFrame) -> DataFrame:
    for endpoint in ("s", "o"):
        edges = edges.join(
            cycles.withColumnRenamed("node", endpoint), [endpoint, "expr"], "left"
        ).selectExpr(
            *edges.columns,
            f"coalesce(cluster, {endpoint}) AS {endpoint}_cluster",
            f"cluster IS NOT NULL AS {endpoint}_cyclic",
            f"coalesce(cluster_size, 1) AS {endpoint}_size",
        )
    return edges


def _condense_small_components(pieces: ConnectedComponents) -> DataFrame:
    schema = "expr string, s {0}, o {0}, s_size bigint, o_size bigint, n_edges bigint, chunk bigint"
    schema += "".join(f", {name} bigint" for name in _TOTAL_COLUMNS)
    by_chunk = pieces.whole.drop("root").groupBy("chunk")
    return materialize(
        by_chunk.applyInPandas(
            condense_pieces, schema.format(dict(pieces.whole.dtypes)["s"])
        )
    )


def _large_component_cycle_members(pieces: ConnectedComponents) -> DataFrame:
    return materialize(cycle_members(pieces.large, pieces.size))


class CondensedGraph:
    """The clusters of a set of relations and the directed acyclic graph between them.

    A cluster is a strongly connected component, identified by its smallest node. It is cyclic
    if it contains an edge; every other node is a singleton cluster.

    Attributes:
        edges: the distinct ``(expr, s, o)`` edges.
        cycles: ``(expr, node, cluster, cluster_size)`` for the nodes of cyclic clusters only.
        whole_links: the :attr:`links` of the connected components that fit in one chunk, with their ``chunk``.
    """

    def __init__(self, edges: ScratchTable, chunk_edges: int = CHUNK_EDGES) -> None:
        self.edges = edges.rows
        self._pieces = ConnectedComponents(edges.rows, edges.count, chunk_edges)
        jobs = (
            [_condense_small_components, _large_component_cycle_members]
            if self._pieces.n_cut
            else [_condense_small_components]
        )
        condensed, *self._in_large = run_together(
            self.edges.sparkSession, *(partial(job, self._pieces) for job in jobs)
        )
        self.whole_links = condensed.where("n_edges > 0").drop(*_TOTAL_COLUMNS)
        self._whole_totals = condensed.where("n_nodes > 0").select(
            "expr", *_TOTAL_COLUMNS
        )
        members = condensed.where("n_edges = 0").selectExpr(
            "expr", "s AS node", "o AS cluster", "o_size AS cluster_size"
        )
        all_members = ScratchTable(union_all([members, *self._in_large]))
        # When the table is empty, limit(0) lets the optimizer eliminate every join against it.
        self.cycles = (
            all_members.rows if all_members.count else all_members.rows.limit(0)
        )

    def nodes(self) -> DataFrame:
        """Return ``(expr, node, n_out, n_in, cluster, cyclic, cluster_size)`` for each node that has an edge."""
        return (
            node_degrees(self.edges)
            .join(self.cycles, ["node", "expr"], "left")
            .selectExpr(
                "expr",
                "node",
                "n_out",
                "n_in",
                "coalesce(cluster, node) AS cluster",
                "cluster_size IS NOT NULL AS cyclic",
                "coalesce(cluster_size, 1) AS cluster_size",
            )
        )

    def measures(self) -> DataFrame:
        """Return the ``NODE_METRICS`` and ``n_cycles`` per relation. Only large components need per-node rows."""
        subtotals = self._whole_totals
        if self._in_large:
            count_exprs = "1L", "bigint(n_in = 0)", "bigint(n_out = 0)"
            subtotals = subtotals.union(
                node_degrees(self._pieces.large).selectExpr(
                    "expr", "n_out", *count_exprs
                )
            )
        totals = (
            subtotals.groupBy("expr")
            .sum(*_TOTAL_COLUMNS)
            .toDF("expr", "n_edges", *_TOTAL_COLUMNS[1:])
        )
        cycle_aggs = (
            "true AS cyclic",
            "max(cluster_size) AS max_cluster",
            "count_if(node = cluster) AS n_cycles",
        )
        cycle_metrics = self.cycles.groupBy("expr").agg(*map(F.expr, cycle_aggs))
        return totals.join(cycle_metrics, "expr", "left").fillna(
            {"cyclic": False, "max_cluster": 1, "n_cycles": 0}
        )

    def clustered_edges(self) -> DataFrame:
        """Return the edges with ``s_cluster``, ``s_cyclic``, ``s_size`` and the corresponding columns for ``o``."""
        return _add_cluster_columns(self.edges, self.cycles)

    @property
    def links(self) -> DataFrame:
        """``(expr, s, o, s_size, o_size, n_edges)`` for each pair of distinct clusters connected by an edge."""
        small_links = self.whole_links.drop("chunk")
        return (
            small_links
            if self.large_links is None
            else small_links.unionByName(self.large_links)
        )

    @cached_property
    def large_links(self) -> DataFrame | None:
        """The :attr:`links` of the connected components that exceed the chunk size, or None if there are none."""
        if not self._in_large:
            return None
        return materialize(
            _add_cluster_columns(self._pieces.large, *self._in_large)
            .where("s_cluster <> o_cluster")
            .selectExpr("expr", "s_cluster AS s", "o_cluster AS o", "s_size", "o_size")
            .groupBy("expr", "s", "o", "s_size", "o_size")
            .agg(F.expr("count(*) AS n_edges"))
        )


def distinct_edges(edges: DataFrame) -> ScratchTable:
    """Deduplicate the ``(expr, s, o)`` edges and materialize them for repeated reads."""
    return ScratchTable(edges.select("expr", "s", "o").distinct())


def condense(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> CondensedGraph:
    """Build the condensed graph of ``edges``, which may contain duplicates."""
    return CondensedGraph(distinct_edges(edges), chunk_edges)


def condense_chainable(edges: DataFrame) -> CondensedGraph:
    """Condense the chainable relations of ``edges``. Other relations have no cycles or multi-hop paths."""
    return condense(filter_chainable(edges))
