"""Longest-path depth of each cluster in a large component, and its predecessor on that path.

Links are partitioned around hubs, so chunks share few endpoints. Only links on paths between shared endpoints depend
on another chunk's results, so only those are iterated over. All other links are read twice, regardless of depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.chunk_depths import hang_clusters, survey_links
from hopweave.operators.boundary import node_degrees
from hopweave.operators.chunks import partition_edges
from hopweave.operators.forest import path_sums
from hopweave.sources.scratch import ScratchTable, materialize

_NODE_KEYS = ["node", "expr"]


def _flag_shared_endpoints(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Set ``s_shared`` and ``o_shared`` for endpoints found in ``nodes``, preserving existing flags."""
    flags = materialize(nodes.selectExpr("expr", "node", "true AS marked"))
    for endpoint in ("s", "o"):
        joined = links.join(
            flags.withColumnRenamed("node", endpoint), [endpoint, "expr"], "left"
        )
        links = joined.withColumn(
            f"{endpoint}_shared", F.coalesce("marked", f"{endpoint}_shared")
        ).drop("marked")
    return links


def _partition_around_hubs(links: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``chunk``, ``s_shared`` and ``o_shared`` to materialized links.

    A link incident to a hub is partitioned by its other endpoint.
    """
    hubs = node_degrees(links).where(f"n_in + n_out > sqrt({chunk_size})")
    flagged = ScratchTable(
        _flag_shared_endpoints(
            links.selectExpr("*", "false AS s_shared", "false AS o_shared"), hubs
        )
    )
    chunks = partition_edges(
        flagged.rows,
        flagged.count,
        chunk_size,
        "CASE WHEN s_shared THEN s WHEN o_shared THEN o END",
    )
    if not chunks.n_cut:
        return chunks.whole.drop("root")
    by_node = chunks.cut.selectExpr(
        "expr", "chunk", "explode(array(s, o)) AS node"
    ).groupBy(*_NODE_KEYS)
    split_links = _flag_shared_endpoints(
        chunks.cut,
        by_node.agg(F.expr("min(chunk) < max(chunk) AS shared")).where("shared"),
    )
    return chunks.whole.unionByName(
        split_links.withColumn("chunk", -1 - F.col("chunk"))
    ).drop("root")


def partition_and_annotate_links(links: DataFrame, chunk_size: int) -> ScratchTable:
    """Partition links into chunks and add the columns computed by :func:`survey_links`.

    Expects distinct acyclic ``(expr, s, o, piece, s_size, o_size)``. The returned table counts the ``bridges`` rows.
    """
    partitioned = _partition_around_hubs(materialize(links), chunk_size)
    extra_fields = "s_depth bigint, o_depth bigint, upstream boolean, bridges boolean"
    schema = ", ".join([*map(" ".join, partitioned.dtypes), extra_fields])
    return ScratchTable(
        partitioned.groupBy("chunk").applyInPandas(survey_links, schema),
        counting="bridges",
    )


def _assign_parents_per_chunk(links: DataFrame, depths: DataFrame) -> DataFrame:
    """Apply :func:`hang_clusters` to each chunk, overriding subject depths with ``depths`` where available."""
    schema = """expr string, node {0}, piece {0}, chunk bigint, cluster_size bigint, n_links bigint, shared boolean,
        depth bigint, above {0}, above_depth bigint, scattered boolean""".format(
        dict(links.dtypes)["s"]
    )
    joined = links.join(
        depths.selectExpr("expr", "node AS s", "depth"), ["s", "expr"], "left"
    )
    updated = joined.withColumn("s_depth", F.coalesce("depth", "s_depth")).drop(
        "depth", "o_depth", "bridges"
    )
    return updated.groupBy("chunk").applyInPandas(hang_clusters, schema)


def _shared_node_depths(links: ScratchTable, chunk_size: int) -> DataFrame:
    """Return ``(expr, node, depth)`` for shared nodes with an incoming link and all nodes on the bridges between them.

    Chunk-local depths are lower bounds. If the bridges do not fit in one chunk, each iteration picks the currently
    deepest predecessors and recomputes whole branches at once, until no depth increases (policy iteration).
    """
    bridges = links.rows.where("bridges")
    endpoints = links.rows.where("o_shared").selectExpr(
        "o AS node", "expr", "o_depth AS depth", "chunk"
    )
    endpoints = endpoints.union(
        bridges.select("s", "expr", "s_depth", "chunk")
    ).groupBy(*_NODE_KEYS)
    lower_bounds = materialize(
        endpoints.agg(F.expr("max(depth) AS depth"), F.expr("min(chunk) AS chunk"))
    )
    depths = lower_bounds.drop("chunk")
    if not links.count:
        return depths
    if links.count <= chunk_size:
        bridge_depths = _assign_parents_per_chunk(
            bridges.withColumn("chunk", F.expr("0L")), depths
        ).select(*depths.columns)
        return materialize(
            depths.union(bridge_depths)
            .groupBy(*_NODE_KEYS)
            .agg(F.expr("max(depth) AS depth"))
        )
    baseline = lower_bounds.selectExpr(
        *_NODE_KEYS,
        "depth",
        "false AS moves",
        "node AS above",
        "depth AS step",
        "chunk",
    )
    steps = bridges.selectExpr(
        "expr", "s AS node", "o", "least(o_size, 1) AS step", "chunk"
    )
    while True:
        candidates = steps.join(depths, _NODE_KEYS).selectExpr(
            "o", "expr", "depth + step", "true", "node", "step", "chunk"
        )
        deepest = F.expr("max(struct(depth, moves, above, step, chunk)) AS best")
        compared = (
            baseline.union(candidates)
            .groupBy(*_NODE_KEYS)
            .agg(deepest)
            .join(depths, _NODE_KEYS)
        )
        selected = ScratchTable(
            compared.selectExpr(*_NODE_KEYS, "best.*", "best.depth > depth AS grown"),
            counting="grown",
        )
        if not selected.count:
            return selected.rows.select(*_NODE_KEYS, "depth")
        pointers = selected.rows.selectExpr(
            *_NODE_KEYS, "above", "chunk", "step AS depth"
        )
        depths = path_sums(pointers, chunk_size, "depth").select(*_NODE_KEYS, "depth")
        selected.discard()


def build_longest_path_forest(links: ScratchTable, chunk_size: int) -> DataFrame:
    """Return one materialized row per endpoint in the output of :func:`partition_and_annotate_links`.

    Each row has the node's ``depth``, ``n_links`` and parent (``above``). A root is its own parent. ``chunk`` is
    the chunk of the link from the parent; siblings that are not ``scattered`` share it.
    """
    chunk_nodes = materialize(
        _assign_parents_per_chunk(links.rows, _shared_node_depths(links, chunk_size))
    )
    deepest = F.expr("max(struct(above_depth, above, depth, chunk, scattered)) AS best")
    by_shared_node = chunk_nodes.where("shared").groupBy(
        *_NODE_KEYS, "piece", "cluster_size", "shared"
    )
    merged = by_shared_node.agg(F.expr("sum(n_links) AS n_links"), deepest).selectExpr(
        "* EXCEPT (best)", "best.*"
    )
    return (
        chunk_nodes.where("NOT shared")
        .unionByName(materialize(merged))
        .drop("shared", "above_depth")
    )
