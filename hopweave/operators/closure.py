"""Transitive closure without an index, for ad hoc queries and searches from given nodes.

The full closure is computed by path doubling on a skeleton of the graph. Given start nodes, a breadth-first
search visits only the nodes reachable from them. Neither has a depth limit.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split, union_all
from hopweave.operators.boundary import IS_LINK, node_degrees
from hopweave.operators.components import contract_edges, find_interior_cycles
from hopweave.operators.hubs import Fanout
from hopweave.operators.iteration import PartialResults
from hopweave.operators.paths import as_relation, filter_relations, zero_or_one
from hopweave.sources.scratch import ScratchTable, materialize

# Search steps per job before the new results are deduplicated against all earlier ones.
STEPS_PER_JOB = 5
# If a search is still running after each of these jobs, its lanes (precomputed paths) grow 8x, up to 64 nodes.
LANE_JOBS = (3, 4)
LANE_GROWTH = 8

_PAIR = ["expr", "s", "o"]
_PAIR_KEY = ["s", "o", "expr"]
_VIA_KEY = ["via", "expr"]
_IS_INTERIOR = "s_inner AND o_inner"


def _flag_interior_endpoints(edges: DataFrame) -> ScratchTable:
    """Materialize distinct edges with ``s_inner`` and ``o_inner``, true if that endpoint is neither source nor sink.

    The table records the number of interior edges and the maximum in- or out-degree of an interior node.
    """
    degrees = allow_skew_split(
        node_degrees(edges)
        .filter(IS_LINK)
        .selectExpr("expr", "node", "greatest(n_in, n_out)")
    )
    for endpoint in ("s", "o"):
        edges = edges.join(
            degrees.toDF("expr", endpoint, f"{endpoint}_width"),
            [endpoint, "expr"],
            "left",
        )
    flags = (
        f"{endpoint}_width IS NOT NULL AS {endpoint}_inner" for endpoint in ("s", "o")
    )
    return ScratchTable(
        edges.selectExpr(*_PAIR, *flags, "greatest(s_width, o_width) AS width"),
        _IS_INTERIOR,
        "width",
    )


def _find_cycles(flagged_edges: ScratchTable) -> ScratchTable:
    interior = flagged_edges.rows.filter(_IS_INTERIOR).select(*_PAIR)
    return ScratchTable(
        find_interior_cycles(interior, flagged_edges.count), measuring="cluster_size"
    )


def _skeleton_closure(links: ScratchTable) -> DataFrame:
    """Return the transitive closure of the ``links`` flagged as interior.

    All pairs up to ``depth`` hops apart are known. Pairs at exactly that distance serve as shortcuts that extend
    the others three times in a row, so each pass quadruples the depth. A pass writes only its new pairs.
    """
    closure = delta = links.rows.filter(_IS_INTERIOR).selectExpr(*_PAIR, "1L AS hops")
    depth = 1
    n_shortcuts = links.count
    max_fanout = links.greatest
    while n_shortcuts:
        frontier = delta.filter(f"hops = {depth}").selectExpr("expr", "s AS via", "o")
        shortcuts = Fanout(frontier, _VIA_KEY, min(max_fanout, n_shortcuts))
        expansions = [closure]
        for _ in range(3):
            extended = shortcuts.join(
                expansions[-1].withColumnRenamed("o", "via")
            ).groupBy(*_PAIR_KEY)
            expansions.append(extended.agg(F.expr(f"min(hops) + {depth} AS hops")))
        distances = (
            union_all(expansions).groupBy(*_PAIR_KEY).agg(F.expr("min(hops) AS hops"))
        )
        new_pairs = ScratchTable(
            distances.filter(f"hops > {depth}"), counting=f"hops = {4 * depth}"
        )
        closure = closure.unionByName(new_pairs.rows)
        delta = new_pairs.rows
        depth = 4 * depth
        n_shortcuts = new_pairs.count
        max_fanout = shortcuts.widest**4
    return closure.drop("hops")


def _flagged_links_closure(links: ScratchTable) -> DataFrame:
    """Return the closure of flagged acyclic links by joining sinks, then sources, onto the skeleton's closure."""
    sink_edges, source_edges = (
        links.rows.filter(cond).select(*_PAIR)
        for cond in ("s_inner AND NOT o_inner", "NOT s_inner")
    )
    skeleton = _skeleton_closure(links)
    sink_fanout = Fanout(
        sink_edges.withColumnRenamed("s", "via"), _VIA_KEY, links.greatest
    )
    to_sinks = (
        sink_fanout.join(skeleton.withColumnRenamed("o", "via"))
        .drop("via")
        .unionByName(sink_edges)
        .distinct()
    )
    from_interior = skeleton.unionByName(to_sinks)
    source_fanout = Fanout(
        source_edges.withColumnRenamed("o", "via"), _VIA_KEY, links.greatest
    )
    from_sources = (
        source_fanout.join(from_interior.withColumnRenamed("s", "via"))
        .drop("via")
        .unionByName(source_edges)
        .distinct()
    )
    return from_interior.unionByName(from_sources)


def acyclic_closure(links: DataFrame) -> DataFrame:
    """Compute :func:`transitive_closure` for distinct ``links`` that are known to be acyclic."""
    return _flagged_links_closure(_flag_interior_endpoints(links))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Evaluate ``p+`` for each relation in ``edges``. A node is paired with itself only if it is on a cycle.

    Iteration covers only the skeleton: the graph with sources and sinks removed and each cycle contracted to one
    node. Keeping them would multiply the shortcuts without lengthening any path. Contracted cycles are expanded
    back to their members at the end.
    """
    flagged_edges = _flag_interior_endpoints(edges.select(*_PAIR).distinct())
    if not flagged_edges.count or not (cycles := _find_cycles(flagged_edges)).count:
        return _flagged_links_closure(flagged_edges)
    self_loops = cycles.rows.filter("node = cluster").selectExpr(
        "expr", "node AS s", "node AS o"
    )
    pairs = acyclic_closure(
        contract_edges(flagged_edges.rows, cycles.rows)
    ).unionByName(self_loops)
    members = Fanout(
        cycles.rows.drop("cluster_size"), ["cluster", "expr"], cycles.greatest
    )
    for endpoint, other_endpoint in (("s", "o"), ("o", "s")):
        expanded = members.join(pairs.withColumnRenamed(endpoint, "cluster"), "left")
        pairs = expanded.selectExpr(
            "expr", f"nvl(node, cluster) AS {endpoint}", other_endpoint
        )
    return pairs.select(*_PAIR)


def extend_lanes(lanes: DataFrame, condition: str = "true") -> DataFrame:
    """Extend each lane while it has exactly one continuation and that continuation satisfies the SQL ``condition``.

    A lane ``(expr, via, lane, ...)`` is a non-branching path: an edge's object and the nodes that must follow it.
    One search step traverses a whole lane, so long chains and rings take few steps.
    """
    continuations = materialize(
        lanes.groupBy(F.expr("via AS last"), "expr")
        .agg(
            F.expr(f"count(*) = 1 AND bool_and({condition}) AS goes_on"),
            F.expr("first(lane) AS rest"),
        )
        .filter("goes_on")
    )
    passthrough_cols = [column for column in lanes.columns if column != "lane"]
    for _ in range(LANE_GROWTH - 1):
        with_last_node = lanes.selectExpr("*", "element_at(lane, -1) AS last")
        lanes = with_last_node.join(continuations, ["last", "expr"], "left").selectExpr(
            *passthrough_cols, "concat(lane, coalesce(rest, array())) AS lane"
        )
    return lanes


def _expand_frontier(
    seeds: DataFrame,
    edges: DataFrame,
    best: Callable[[DataFrame], DataFrame],
    unseen: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Expand the distinct rows of ``seeds`` along ``edges`` until no new rows are found.

    ``best`` takes rows that have advanced ``n_moved`` nodes along a ``lane`` and deduplicates them to one per pair.
    ``unseen`` filters out rows made redundant by earlier results.
    """
    results = PartialResults()
    state = results.add(ScratchTable(seeds.selectExpr("*", "true AS open"))).rows
    # Give every node an empty lane that leaves a row in place. This allows an inner join,
    # for which Spark can split skewed keys on either side.
    nodes = edges.select("expr", "o").union(state.select("expr", "o")).distinct()
    empty_lanes = nodes.selectExpr("expr", "o AS via", "slice(array(o), 1, 0) AS lane")
    lanes = (
        edges.select(*_PAIR)
        .distinct()
        .selectExpr("expr", "s AS via", "array(o) AS lane")
    )
    transitions = materialize(lanes.union(empty_lanes))

    def advance(state: DataFrame) -> DataFrame:
        joined = (
            state.withColumnRenamed("o", "via")
            .join(transitions, ["via", "expr"])
            .filter("open OR size(lane) = 0")
        )
        return best(
            joined.selectExpr(
                "* EXCEPT (open)", "posexplode_outer(lane) AS (i, node)"
            ).selectExpr(
                "*",
                "coalesce(node, via) AS o",
                "coalesce(i + 1, 0) AS n_moved",
                "i + 1 <=> size(lane) AS open",
            )
        )

    for job in count(1):
        for _ in range(STEPS_PER_JOB):
            state = advance(state)
        delta = results.add(
            ScratchTable(unseen(state, results.rows()), counting="open")
        )
        if not delta.count:
            return results.rows().drop("open")
        state = delta.rows.filter("open")
        if job in LANE_JOBS:
            transitions = filter_relations(transitions, state)
            transitions = materialize(
                extend_lanes(transitions.filter("size(lane) > 0")).unionByName(
                    transitions.filter("size(lane) = 0")
                )
            )


def seeded_closure(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Evaluate ``seeds/p*`` per relation: the distinct ``(expr, s, o)`` seeds and their extensions along ``edges``."""
    return _expand_frontier(
        seeds.select(*_PAIR).distinct(),
        edges,
        best=lambda df: df.groupBy(*_PAIR).agg(F.expr("bool_and(open) AS open")),
        unseen=lambda df, visited: df.join(visited, _PAIR_KEY, "left_anti"),
    ).select(*_PAIR)


def then_zero_or_more(seeds: DataFrame, path: DataFrame) -> DataFrame:
    """Evaluate ``seeds/p*``, searching only the part of ``p`` that is reachable from ``seeds``."""
    return seeded_closure(as_relation(seeds, "path"), as_relation(path, "path")).drop(
        "expr"
    )


def one_or_more(path: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Evaluate ``p+`` from every node, or only from ``starts`` ``(node)`` if given."""
    if starts is None:
        return transitive_closure(as_relation(path, "path")).drop("expr")
    return then_zero_or_more(
        path.join(allow_skew_split(starts.selectExpr("node AS s")), "s", "left_semi"),
        path,
    )


def zero_or_more(path: DataFrame, starts: DataFrame) -> DataFrame:
    """Evaluate ``p*`` from the distinct ``starts`` ``(node)``. Each matches itself, even if it is in no triple."""
    return zero_or_one(one_or_more(path, starts), starts)


def reached_from_any(path: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``(node)`` for ``starts`` and every node reachable from them, using one multi-source search."""
    return then_zero_or_more(starts.selectExpr("0 AS s", "node AS o"), path).selectExpr(
        "o AS node"
    )


def shortest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Find one shortest path from each distinct start ``(expr, s)`` to every other node it reaches.

    Returns ``(expr, s, o, hops, path)``, where ``path`` is comma-separated. A lane may reach a node by a longer
    path first, so a pair is revisited when a shorter path is found.
    """
    edges = filter_relations(edges, starts)

    def select_min_per_pair(df: DataFrame, *columns: str) -> DataFrame:
        return (
            df.groupBy(*_PAIR_KEY)
            .agg(F.expr(f"min(struct({', '.join(columns)})) AS b"))
            .select(*_PAIR, "b.*")
        )

    def keep_shortest(df: DataFrame) -> DataFrame:
        path_sql = (
            "concat_ws(',', path, CAST(slice(lane, 1, n_moved) AS ARRAY<STRING>))"
        )
        return select_min_per_pair(
            df, "hops + n_moved AS hops", "open", f"{path_sql} AS path"
        )

    def drop_dominated(df: DataFrame, visited: DataFrame) -> DataFrame:
        is_dominated = F.expr(
            "new.s = old.s AND new.o = old.o AND new.expr = old.expr AND old.hops <= new.hops"
        )
        return df.alias("new").join(visited.alias("old"), is_dominated, "left_anti")

    seeds = starts.selectExpr(
        "expr", "s", "s AS o", "0L AS hops", "CAST(s AS STRING) AS path"
    )
    return select_min_per_pair(
        _expand_frontier(seeds, edges, keep_shortest, drop_dominated).filter(
            "hops > 0"
        ),
        "hops",
        "path",
    )
