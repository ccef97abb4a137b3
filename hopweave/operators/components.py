"""Weakly and strongly connected components (SCCs), for graphs with many small components and a few giant ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import empty_frame, allow_skew_split, union_all
from hopweave.functions.pieces import bypass_thin_nodes, local_cycles
from hopweave.operators.boundary import interior_edges
from hopweave.operators.chunks import (
    CHUNK_EDGES,
    Chunks,
    ConnectedComponents,
    contraction_levels,
    partition_edges,
    resolve_components,
)
from hopweave.operators.cores import Cores, contract_cores
from hopweave.operators.iteration import PartialResults
from hopweave.sources.scratch import ScratchTable, materialize

# Number of hops a colour propagates in one job.
HOPS_PER_JOB = 4
# Repartition the split components if chunk-local reduction leaves at most this fraction of their edges;
# otherwise fall back to colour propagation.
MAX_LEFT_SHARE = 0.75


def weak_components(
    pairs: DataFrame, chunk_rows: int = 2 * CHUNK_EDGES, n_pairs: int | None = None
) -> DataFrame:
    """Return materialized ``(node, component)`` for the endpoints of ``pairs``, ignoring edge direction.

    Each component is identified by an arbitrary member.
    """
    levels = contraction_levels(pairs, chunk_rows, n_pairs)
    return materialize(resolve_components(levels)) if len(levels) > 1 else levels[0]


def connected_groups(pairs: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """Return weakly connected components as ``(node, group_id, group_size)``, using the smallest node as the ID."""
    members = weak_components(pairs, n_pairs=n_pairs)
    groups = members.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    return members.join(allow_skew_split(groups), "component").select(
        "node", "group_id", "group_size"
    )


def _color_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(expr, node, upstream, downstream)``: the minimum ranks among each node's ancestors and descendants.

    Nodes with high in- and out-degree rank first because they tend to be in large SCCs; a deterministic hash breaks
    ties. Each job propagates the newly changed colours over several hops and writes only the rows it updates.
    A node that receives colours from a single neighbour also uses pointer jumping: its ``anchor`` doubles in
    distance with each job, so chains and rings converge in a logarithmic number of jobs.
    """
    # xxhash64 is collision-free on 64-bit integers; string IDs are appended to their hash as a tie-breaker.
    rank = f"CAST(xxhash64(bigint(node)) + grade * {2**64}BD AS DECIMAL(22, 0))"
    rank = (
        "concat(grade, xxhash64(node), ':', node)"
        if dict(edges.dtypes)["s"] == "string"
        else rank
    )
    node_key = ["node", "forward", "expr"]
    sender_key = ["sender", "forward", "expr"]
    # Add a self-loop to every node so that it retains its colour between hops.
    with_loops = edges.selectExpr(
        "expr", "stack(3, s, o, s, s, o, o) AS (s, o)"
    ).distinct()
    adjacency = materialize(
        with_loops.selectExpr(
            "expr", "stack(2, true, s, o, false, o, s) AS (forward, sender, node)"
        )
    )
    degrees = adjacency.groupBy(*node_key).agg(
        F.expr("count(*) AS n"), F.expr("min(nullif(sender, node)) AS neighbour")
    )
    prioritized = degrees.selectExpr(
        "*", "99 - length(bin(min(n) OVER (PARTITION BY node, expr))) AS grade"
    )
    initial = prioritized.selectExpr(
        *node_key,
        "if(n = 2, neighbour, node) AS anchor",
        f"{rank} AS colour",
        "true AS open",
    )
    history, job = PartialResults(), 0
    changed = history.add(ScratchTable(initial.withColumn("job", F.lit(job))))
    while changed.count:
        job += 1
        state = (
            history.rows()
            .groupBy(*node_key)
            .agg(F.expr("max_by(anchor, job) AS anchor"), F.expr("min(colour) AS old"))
        )
        anchors = state.selectExpr(
            "expr", "forward", "node AS sender", "anchor AS further", "old AS colour"
        )
        from_anchors = (
            state.where("anchor <> node")
            .withColumnRenamed("anchor", "sender")
            .join(anchors, sender_key)
        )
        messages = changed.rows.where("open").select(*node_key, "colour")
        for _ in range(HOPS_PER_JOB):
            received = messages.withColumnRenamed("node", "sender").join(
                adjacency, sender_key
            )
            messages = received.groupBy(*node_key).agg(F.expr("min(colour) AS colour"))
        by_node = (
            from_anchors.select(*node_key, "colour", "further")
            .unionByName(messages, allowMissingColumns=True)
            .groupBy(*node_key)
        )
        candidates = by_node.agg(
            F.expr("min(colour) AS colour"), F.expr("min(further) AS further")
        ).join(state, node_key)
        updates = candidates.where("colour < old OR further <> anchor").selectExpr(
            *node_key,
            "nvl(further, anchor) AS anchor",
            "least(colour, old) AS colour",
            "colour < old AS open",
        )
        changed = history.add(
            ScratchTable(updates.withColumn("job", F.lit(job)), counting="open")
        )
    return (
        history.rows()
        .groupBy("expr", "node")
        .agg(
            F.expr("min(if(forward, colour, NULL)) AS upstream"),
            F.expr("min(if(forward, NULL, colour)) AS downstream"),
        )
    )


def _split_by_colour(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find SCCs by colour propagation. Return their members ``(expr, node, cluster)`` and the unresolved edges.

    Mutually reachable nodes share both colours, so an edge between differently coloured nodes is on no cycle.
    Nodes whose two colours are equal both reach and are reachable from the node of that rank, so they form its SCC.
    """
    colours = materialize(_color_nodes(edges))
    same_colour_edges = materialize(
        edges.join(colours.withColumnRenamed("node", "s"), ["s", "expr"]).join(
            colours.withColumnRenamed("node", "o"),
            ["o", "upstream", "downstream", "expr"],
            "left_semi",
        )
    )
    members = (
        same_colour_edges.where("upstream = downstream")
        .selectExpr("expr", "s AS node", "upstream")
        .distinct()
    )
    clusters = members.groupBy("expr", "upstream").agg(F.expr("min(node) AS cluster"))
    resolved = members.join(allow_skew_split(clusters), ["upstream", "expr"]).drop(
        "upstream"
    )
    return resolved, same_colour_edges.where("upstream <> downstream").select(
        "expr", "s", "o"
    )


def map_nodes_to_clusters(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its cluster ID from ``members``, leaving unmatched nodes unchanged."""
    lookup = members.selectExpr("expr", f"node AS {column}", "cluster AS name")
    return (
        df.join(lookup, [column, "expr"], "left")
        .withColumn(column, F.coalesce("name", column))
        .drop("name")
    )


def contract_edges(
    edges: DataFrame, members: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the distinct ``(expr, s, o, *passthrough_cols)`` edges between different clusters.

    A node that is not in ``members`` is its own cluster.
    """
    cross_edges = map_nodes_to_clusters(
        map_nodes_to_clusters(edges, "s", members), "o", members
    ).where("s <> o")
    return cross_edges.select("expr", "s", "o", *passthrough_cols).distinct()


def _merge_overlapping(members: DataFrame) -> DataFrame:
    """Merge clusters ``(expr, node, cluster)`` that were found in different chunks and share a node."""
    min_cluster_sql = "min(cluster) OVER (PARTITION BY node, expr) AS chosen"
    assignments = ScratchTable(
        members.selectExpr("expr", "node", "cluster", min_cluster_sql),
        counting="cluster <> chosen",
    )
    deduplicated = assignments.rows.where("cluster = chosen").drop("chosen").distinct()
    if not assignments.count:
        return deduplicated
    key_exprs = (
        "to_json(struct(expr, cluster)) AS s",
        "to_json(struct(expr, chosen AS cluster)) AS o",
    )
    overlaps = (
        assignments.rows.where("cluster <> chosen")
        .drop("node")
        .distinct()
        .selectExpr("*", *key_exprs)
    )
    clusters = overlaps.selectExpr(
        "expr", "stack(2, s, cluster, o, chosen) AS (name, node)"
    ).distinct()
    joined = clusters.join(
        weak_components(overlaps, n_pairs=assignments.count).withColumnRenamed(
            "node", "name"
        ),
        "name",
    )
    merged_ids = joined.groupBy("component").agg(F.expr("min(node) AS cluster"))
    return materialize(
        map_nodes_to_clusters(
            deduplicated,
            "cluster",
            joined.join(allow_skew_split(merged_ids), "component"),
        )
    )


def _member_schema(edges: DataFrame) -> str:
    node_type = dict(edges.dtypes)["s"]
    return f"expr string, node {node_type}, cluster {node_type}, cluster_size bigint"


def _find_cycles_per_chunk(edges: DataFrame) -> DataFrame:
    return (
        edges.select("expr", "s", "o", "chunk")
        .groupBy("chunk")
        .applyInPandas(local_cycles, _member_schema(edges))
    )


def _compress_chunk_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges that bypass low-degree nodes but preserve reachability between nodes shared by chunks."""
    by_node = edges.selectExpr("expr", "chunk", "explode(array(s, o)) AS node").groupBy(
        "expr", "node"
    )
    shared_nodes = allow_skew_split(
        by_node.agg(F.expr("min(chunk) < max(chunk) AS shared")).where("shared")
    )
    for endpoint in ("s", "o"):
        edges = edges.join(
            shared_nodes.toDF("expr", endpoint, f"{endpoint}_shared"),
            [endpoint, "expr"],
            "left",
        )
    by_chunk = edges.fillna(False).groupBy("chunk")
    return by_chunk.applyInPandas(
        bypass_thin_nodes, edges.select("expr", "s", "o").schema
    ).distinct()


def _spanning_cycles(chunks: Chunks | ConnectedComponents) -> DataFrame:
    """Return the cycle members of the components that are split across chunks.

    Once the members of an SCC that remain after compression are contracted to one node, each bypassed member is
    on a cycle within its own chunk.
    """
    local_sccs = _merge_overlapping(_find_cycles_per_chunk(chunks.cut))
    contracted = materialize(contract_edges(chunks.cut, local_sccs, "chunk"))
    compressed = ScratchTable(_compress_chunk_edges(contracted))
    if compressed.count <= MAX_LEFT_SHARE * chunks.n_cut:
        spanning_sccs = [_partition_and_find_cycles(compressed.rows, chunks.size)]
    else:
        resolved, unresolved_edges = _split_by_colour(compressed.rows)
        spanning_sccs = [
            resolved,
            _partition_and_find_cycles(unresolved_edges, chunks.size),
        ]
    spanning_sccs = materialize(
        union_all(df.select(*local_sccs.columns) for df in spanning_sccs)
    )
    bypassed = _find_cycles_per_chunk(
        contract_edges(contracted, spanning_sccs, "chunk")
    ).select(*local_sccs.columns)
    members = _merge_overlapping(union_all([local_sccs, spanning_sccs, bypassed]))
    sizes = members.groupBy("cluster", "expr").agg(F.expr("count(*) AS cluster_size"))
    return members.join(allow_skew_split(sizes), ["cluster", "expr"])


def find_cycles_in_chunks(chunks: Chunks) -> DataFrame:
    """Compute :func:`cycle_members` for edges that are already partitioned into chunks."""
    local_sccs = _find_cycles_per_chunk(chunks.whole)
    return (
        local_sccs.unionByName(_spanning_cycles(chunks)) if chunks.n_cut else local_sccs
    )


def _partition_and_find_cycles(edges: DataFrame, chunk_edges: int) -> DataFrame:
    interior = ScratchTable(interior_edges(edges))
    if not interior.count:
        return empty_frame(edges.sparkSession, _member_schema(edges))
    return find_cycles_in_chunks(
        partition_edges(interior.rows, interior.count, chunk_edges)
    )


def _find_cycles_from_cores(cores: Cores, chunk_edges: int) -> DataFrame:
    """Extend each core to its full SCC and find all remaining cycles.

    A path that leaves a core and returns to it stays within one connected component of the non-core nodes. Each
    component is therefore searched independently, with its own edges to the pivot, and the clusters that contain
    the pivot are merged afterwards.
    """
    cycles = materialize(
        find_cycles_in_chunks(
            partition_edges(
                cores.rest.rows, cores.rest.count, chunk_edges, common="pivot"
            )
        )
    )
    pivot_clusters = cycles.join(
        cores.members.where("node = pivot"), ["node", "expr"], "left_semi"
    )
    pivot_clusters = allow_skew_split(
        pivot_clusters.select("cluster", "expr").distinct()
    )
    core_cycles, other_cycles = (
        cycles.join(pivot_clusters, ["cluster", "expr"], how)
        for how in ("left_semi", "left_anti")
    )
    members = (
        core_cycles.select("expr", "node")
        .union(cores.members.where("node <> pivot").drop("pivot"))
        .distinct()
    )
    clusters = members.groupBy("expr").agg(
        F.expr("min(node) AS cluster"), F.expr("count(*) AS cluster_size")
    )
    return members.join(allow_skew_split(clusters), "expr").unionByName(other_cycles)


def find_large_component_cycles(chunks: Chunks | ConnectedComponents) -> DataFrame:
    """Compute :func:`cycle_members` for only the components that exceed the chunk size.

    Trimming shrinks hierarchies quickly, and core contraction does the same for link graphs. If neither removes
    enough edges, the existing chunks are used.
    """
    interior = ScratchTable(interior_edges(chunks.large))
    if interior.count <= MAX_LEFT_SHARE * chunks.n_cut:
        return find_interior_cycles(interior.rows, interior.count, chunks.size)
    cores = contract_cores(interior.rows)
    interior.discard()
    if cores.rest.count <= MAX_LEFT_SHARE * chunks.n_cut:
        return _find_cycles_from_cores(cores, chunks.size)
    cores.rest.discard()
    return _spanning_cycles(chunks)


def find_interior_cycles(
    interior: DataFrame, n_edges: int, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Compute :func:`cycle_members` for ``n_edges`` materialized edges that are already trimmed."""
    if not n_edges:
        return empty_frame(interior.sparkSession, _member_schema(interior))
    components = ConnectedComponents(interior, n_edges, chunk_edges, in_turn=True)
    local_sccs = _find_cycles_per_chunk(components.whole)
    return (
        local_sccs.unionByName(find_large_component_cycles(components))
        if components.n_cut
        else local_sccs
    )


def cycle_members(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return ``(expr, node, cluster, cluster_size)`` for each node on a cycle or self-loop of distinct ``edges``.

    A cluster is an SCC, identified by its smallest node. The algorithm follows Hong, Rodia and Olukotun (2013)
    and stops as soon as every edge is resolved:

    1. Trim boundary edges.
    2. Partition the rest into bounded chunks by neighbourhood. If a component exceeds the chunk size, trim it further
       or contract the core of its giant SCC; outside that core, a link graph decomposes into small components.
    3. Contract the cycles within each chunk. This fully resolves components that fit in one chunk.
    4. In each chunk of a split component, bypass the local low-degree nodes so that long paths become single edges.
    5. If that removes too few edges, propagate colours forwards and backwards with joins, which finds
       cycles spanning any number of chunks.
    """
    interior = ScratchTable(interior_edges(edges))
    return find_interior_cycles(interior.rows, interior.count, chunk_edges)
