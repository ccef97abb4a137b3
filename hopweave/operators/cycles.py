"""Cycle structure of a condensed graph: sizes, members, and entry and exit edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split
from hopweave.operators.condensation import CondensedGraph, condense
from hopweave.operators.profile import relation_profile
from hopweave.operators.spans import running_total
from hopweave.sources.scratch import materialize

# Target number of exits per salted join key when pairing a cycle's exits with its entries.
TILE_EXITS = 256
# Maximum number of members in each stored part of a cycle.
PART_MEMBERS = 65_536
# Maximum cycle size for reports that emit a single value per cycle. Twenty million ids are about 400 MB of text.
MAX_LISTED_MEMBERS = 20_000_000


def _cycle_boundary_edges(graph: CondensedGraph, cycle_endpoint: str) -> DataFrame:
    boundary_edges = graph.clustered_edges().filter(
        f"s_cluster <> o_cluster AND {cycle_endpoint}_cyclic"
    )
    return boundary_edges.selectExpr(
        "expr", f"{cycle_endpoint}_cluster AS cluster", "s", "o"
    )


def cycle_exits(graph: CondensedGraph) -> DataFrame:
    """Return ``(expr, cluster, s, o)`` for the edges that leave a cyclic cluster."""
    return _cycle_boundary_edges(graph, "s")


def cycle_entries(graph: CondensedGraph) -> DataFrame:
    """Return ``(expr, cluster, s, o)`` for the edges that enter a cyclic cluster."""
    return _cycle_boundary_edges(graph, "o")


def cycle_entry_exit_pairs(graph: CondensedGraph) -> DataFrame:
    """Return ``(expr, entry_node, cluster, exit_node)`` for every entry/exit pair of each cycle.

    The result is inherently a Cartesian product per cycle. Cycles with many exits are salted into tiles to
    spread the join across tasks.
    """
    cycle_keys = ["cluster", "expr"]
    entries = cycle_entries(graph).selectExpr(*cycle_keys, "s AS entry_node").distinct()
    exits = materialize(
        cycle_exits(graph).selectExpr(*cycle_keys, "o AS exit_node").distinct()
    )
    tiles = allow_skew_split(
        exits.groupBy(*cycle_keys).agg(
            F.expr(f"count(*) DIV {TILE_EXITS} + 1 AS n_tiles")
        )
    )
    entries = entries.join(tiles, cycle_keys).selectExpr(
        *cycle_keys, "entry_node", "explode(sequence(0, n_tiles - 1)) AS tile"
    )
    exits = exits.join(tiles, cycle_keys).selectExpr(
        *cycle_keys, "exit_node", "pmod(xxhash64(exit_node), n_tiles) AS tile"
    )
    return entries.join(exits, [*cycle_keys, "tile"]).select(
        "expr", "entry_node", "cluster", "exit_node"
    )


def cycle_sizes(graph: CondensedGraph) -> DataFrame:
    """Return ``(expr, cluster, cluster_size)`` for each cyclic cluster."""
    return graph.cycles.filter("node = cluster").drop("node")


def split_member_lists(cycles: DataFrame) -> DataFrame:
    """Split each cycle's sorted members into parts of bounded size, numbered from 0.

    Returns ``(expr, cluster, cluster_size, part, members)``.
    """
    partitioned = cycles.repartitionByRange("cluster", "expr", "node").withColumn(
        "shard", F.spark_partition_id()
    )
    ranked = running_total(
        materialize(partitioned), ["cluster", "expr"], "shard", "node", "1L"
    )
    parts = ranked.groupBy(
        "cluster", "expr", "cluster_size", F.expr(f"before DIV {PART_MEMBERS} AS part")
    )
    return parts.agg(F.expr("sort_array(collect_list(node)) AS members"))


def guard_cycle_size(value_sql: str, cluster: str, size: str) -> str:
    """Wrap ``value_sql`` in a SQL check that raises an error for an oversized cycle, to avoid silent truncation."""
    error_message = f"concat('Cycle ', {cluster}, ' has over {MAX_LISTED_MEMBERS} members; read it in parts.')"
    return (
        f"if({size} <= {MAX_LISTED_MEMBERS}, {value_sql}, raise_error({error_message}))"
    )


def member_lists(cycles: DataFrame) -> DataFrame:
    """Aggregate ``CondensedGraph.cycles`` into ``(expr, cluster, members)``, with one sorted array per cycle.

    Used only by reports that emit a single value per cycle. Cycle sizes are validated before aggregation.
    """
    validated = cycles.selectExpr(
        "expr",
        "cluster",
        f"{guard_cycle_size('node', 'cluster', 'cluster_size')} AS node",
    )
    return validated.groupBy("cluster", "expr").agg(
        F.expr("sort_array(collect_list(node)) AS members")
    )


def classify_shapes(edges: DataFrame) -> DataFrame:
    """Classify each relation and return ``(expr, shape, n_edges, n_cycle_edges)``.

    A relation is ``flat`` if it cannot chain. Otherwise it is ``acyclic``, ``mixed`` or ``cyclic``,
    depending on whether none, some or all of its edges lie on a cycle.
    """
    profile = materialize(relation_profile(edges.distinct()))
    graph = condense(edges.join(profile.filter("chainable"), "expr", "left_semi"))
    cycle_edge_counts = (
        graph.clustered_edges().filter("s_cluster = o_cluster").groupBy("expr").count()
    )
    return profile.join(cycle_edge_counts, "expr", "left").selectExpr(
        "expr",
        """CASE WHEN NOT chainable THEN 'flat' WHEN count IS NULL THEN 'acyclic'
                WHEN count = n_edges THEN 'cyclic' ELSE 'mixed' END AS shape""",
        "n_edges",
        "coalesce(count, 0) AS n_cycle_edges",
    )
