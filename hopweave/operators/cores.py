"""Find the core of a giant strongly connected component (SCC) by a short forward-backward search from a pivot.

In a link graph, nearly all of the giant SCC is within a few hops of any high-degree member, while a single chunk
of its edges contains almost no cycles. The search therefore uses joins (Slota, Rajamanickam and Madduri, 2014),
but only while it expands quickly. The SCC's remaining long chains are left to chunk-based processing.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.boundary import node_degrees
from hopweave.sources.scratch import ScratchTable

HOPS_PER_JOB = 10
# Search only while the frontier exceeds this fraction of the visited nodes, which keeps the job count logarithmic.
MIN_FRONTIER_FRACTION = 1 / 8

# Bit flags for the direction of a transition.
_STAY, _FORWARD, _BACKWARD, _BOTH = range(4)


class Cores(NamedTuple):
    """A core of mutually reachable nodes per relation, and the graph with each core contracted to one node.

    Attributes:
        members: ``(expr, node, pivot)``. A pivot is a member even if it is not on a cycle.
        rest: the distinct ``(expr, s, o, pivot)`` edges, with every member replaced by its pivot. Edges within
            a core collapse to one self-loop.
    """

    members: DataFrame
    rest: ScratchTable


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return forward, backward and self-transitions as ``(expr, node, next, way, width)``.

    Self-transitions allow inner joins, for which Spark can split skewed keys.
    """
    directed = edges.selectExpr(
        "expr", f"stack(2, s, o, {_FORWARD}, o, s, {_BACKWARD}) AS (node, next, way)"
    )
    loop_exprs = ("node AS next", f"{_STAY} AS way", "least(n_in, n_out) AS width")
    return directed.unionByName(
        node_degrees(edges).selectExpr("expr", "node", *loop_exprs),
        allowMissingColumns=True,
    )


def _advance_frontier(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Advance the search by one hop.

    ``seen`` is a bitmask of the directions in which a node has been reached; only the new ones, ``open``, propagate.
    The state has at most one row per node. A shuffle hash join avoids sorting the transitions on every hop.
    """
    joined = (
        state.hint("shuffle_hash")
        .join(transitions, ["node", "expr"])
        .filter("(open & way) = way")
    )
    reached = joined.groupBy("expr", "pivot", "next").agg(
        F.expr(f"bit_or(if(way = {_STAY}, seen, 0)) AS known"),
        F.expr("bit_or(way) AS arrived"),
    )
    return reached.selectExpr(
        "expr",
        "pivot",
        "next AS node",
        "known | arrived AS seen",
        "arrived & ~known AS open",
    )


def _search_from_pivots(transitions: DataFrame) -> DataFrame:
    """Search in both directions from each relation's pivot and return the materialized visited nodes.

    The pivot is the node with the highest ``min(in-degree, out-degree)``.
    """
    pivots = (
        transitions.filter(f"way = {_STAY}")
        .groupBy("expr")
        .agg(F.expr("max(struct(width, node)).node AS pivot"))
    )
    state = pivots.selectExpr(
        "*", "pivot AS node", f"{_BOTH} AS seen", f"{_BOTH} AS open"
    )
    while True:
        for _ in range(HOPS_PER_JOB):
            state = _advance_frontier(state, transitions)
        visited = ScratchTable(state, counting="open > 0")
        state = visited.rows
        if visited.count <= MIN_FRONTIER_FRACTION * visited.n_rows:
            return state


def contract_cores(edges: DataFrame) -> Cores:
    """Find one core per relation in materialized ``edges`` and contract it, without creating or losing cycles."""
    transitions = ScratchTable(_build_transitions(edges))
    members = (
        _search_from_pivots(transitions.rows)
        .filter(f"seen = {_BOTH}")
        .select("expr", "node", "pivot")
    )
    transitions.discard()
    for endpoint in ("s", "o"):
        edges = edges.join(
            members.toDF("expr", endpoint, f"{endpoint}_pivot"),
            [endpoint, "expr"],
            "left",
        )
    contracted = edges.selectExpr(
        "expr",
        "nvl(s_pivot, s) AS s",
        "nvl(o_pivot, o) AS o",
        "nvl(s_pivot, o_pivot) AS pivot",
    )
    return Cores(members, ScratchTable(contracted.distinct()))
