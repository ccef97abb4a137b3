"""HyperLogLog cardinality estimates for results that are too large to enumerate.

Node sets are represented as sketches of bounded size, so the cost is linear in the number of edges regardless of
how many pairs they connect. Sketches of small sets are practically exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import (
    allow_skew_split,
    repartition_by_keys,
    union_all,
    value_frame,
)
from hopweave.functions.chunk_segments import count_downstream_nodes
from hopweave.operators.condensation import condense
from hopweave.operators.profile import relation_profile
from hopweave.operators.propagation import merge_backwards
from hopweave.operators.segments import SegmentGraph, Segments
from hopweave.operators.sequences import allowed_triples, candidate_sequences
from hopweave.sources.scratch import ScratchTable, materialize

# A sketch has 2**bits registers and a standard error of about 1.04 / sqrt(2**bits): 1.6% and 3.3%.
FINE_BITS = 12
COARSE_BITS = 10
HOPS_PER_JOB = 4
# A task counts a component exactly if no segment has more downstream nodes than this. Other components use sketches.
MAX_LISTED_NODES = 200

_SEGMENT = ["segment", "expr"]


def _hll_sketch_sql(value_sql: str, bits: int) -> str:
    return f"hll_sketch_agg(xxhash64({value_sql}), {bits})"


def estimate_profile(triples: DataFrame) -> DataFrame:
    """Return ``(pred, n_rows, est_edges, est_subjects, est_objects)`` in one pass that shuffles only sketches."""
    metric_columns = {
        "est_edges": "sub, obj",
        "est_subjects": "sub",
        "est_objects": "obj",
    }
    return triples.groupBy("pred").agg(
        F.expr("count(*) AS n_rows"),
        *(
            F.expr(
                f"least(hll_sketch_estimate({_hll_sketch_sql(columns, FINE_BITS)}), count(*)) AS {metric}"
            )
            for metric, columns in metric_columns.items()
        ),
    )


def _estimate_downstream_sizes(graph: Segments, cycles: DataFrame) -> DataFrame:
    """Estimate :func:`_downstream_sizes` for components of any size by propagating sketches backwards along links."""
    heads = graph.segments.where("NOT is_first").selectExpr(
        *_SEGMENT, "segment AS cluster"
    )
    clusters = heads.union(graph.chained.select(*heads.columns))
    other_members = clusters.join(
        cycles.where("node <> cluster"), ["cluster", "expr"]
    ).select(*_SEGMENT, "node")
    sketches = (
        other_members.union(clusters)
        .groupBy(*_SEGMENT)
        .agg(F.expr(f"{_hll_sketch_sql('node', FINE_BITS)} AS value"))
    )
    downstream = merge_backwards(graph, allow_skew_split(sketches), "hll_union_agg")
    sizes = graph.links.selectExpr("expr", "s AS segment", "s_size AS size").distinct()
    return downstream.selectExpr(
        *_SEGMENT, "hll_sketch_estimate(value) AS n_beyond"
    ).join(sizes, _SEGMENT)


def _downstream_sizes(graph: SegmentGraph) -> DataFrame:
    """Count the nodes in and downstream of each segment with an outgoing link.

    Returns ``(expr, segment, size, n_beyond)``.
    """
    links = graph.whole_links.drop("s_length", "o_length")
    limit = MAX_LISTED_NODES
    schema = "expr string, piece {0}, s {0}, s_size bigint, n_beyond bigint".format(
        dict(links.dtypes)["s"]
    )
    by_chunk = repartition_by_keys(links, "chunk").groupBy("chunk")
    counts = ScratchTable(
        by_chunk.applyInPandas(
            lambda chunk: count_downstream_nodes(chunk, limit), schema
        ),
        "n_beyond = 0",
    )
    sizes = counts.rows.where("n_beyond > 0").selectExpr(
        "expr", "s AS segment", "s_size AS size", "n_beyond"
    )
    to_estimate = graph.large
    if counts.count:
        to_estimate = graph.large_and(
            materialize(counts.rows.where("n_beyond = 0").select("piece", "expr"))
        )
    return (
        sizes
        if to_estimate is None
        else sizes.unionByName(
            _estimate_downstream_sizes(to_estimate, graph.condensed.cycles)
        )
    )


def estimate_reach(edges: DataFrame) -> DataFrame:
    """Return ``(expr, node, est_reachable)`` for each subject of ``edges``.

    Cycles and chains are collapsed and counted exactly. Only the count downstream of a node's own segment is
    estimated, by propagating sketches backwards along the links.
    """
    graph = SegmentGraph(condense(edges))
    subjects = (
        graph.members()
        .where("n_out > 0")
        .join(_downstream_sizes(graph), _SEGMENT, "left")
    )
    reachable_sql = "segment_size - rank - if(cyclic, 0, 1) + coalesce(n_beyond, 0) AS est_reachable"
    return subjects.selectExpr("expr", "node", reachable_sql)


def estimate_closure_sizes(edges: DataFrame) -> DataFrame:
    """Estimate the size of ``p+`` as ``(expr, n_edges, est_pairs)``. Exact for relations that cannot chain.

    Equals the sum of :func:`estimate_reach`, computed from the pairs within cycles, along segments and downstream.
    """
    profile = materialize(relation_profile(edges.distinct()))
    graph = SegmentGraph(
        condense(edges.join(profile.where("chainable"), "expr", "left_semi"))
    )
    pair_counts = [
        graph.condensed.cycles.selectExpr("expr", "cluster_size AS n"),
        graph.chained.selectExpr("expr", "cluster_size * rank AS n"),
        _downstream_sizes(graph).selectExpr("expr", "size * n_beyond AS n"),
    ]
    totals = union_all(pair_counts).groupBy("expr").agg(F.expr("sum(n) AS n"))
    return profile.join(totals, "expr", "left").selectExpr(
        "expr", "n_edges", "greatest(n, n_edges) AS est_pairs"
    )


def estimate_hop_profile(pairs: DataFrame, max_hops: int) -> DataFrame:
    """Estimate the number of pairs within 1, 2, ... hops (HyperANF: Boldi, Rosa and Vigna, 2011).

    Returns ``(max_hops, est_pairs)``. Each hop merges a node's neighborhood sketch (``ball``) with those of its
    successors. Each node keeps its size estimates for all previous hops, so several hops can run in one job.
    """
    pairs = materialize(pairs)
    adjacency = materialize(
        pairs.union(pairs.select("s", "s")).toDF("listener", "node").distinct()
    )
    one_hop = pairs.groupBy(F.expr("s AS node")).agg(
        F.expr(f"{_hll_sketch_sql('o', COARSE_BITS)} AS ball")
    )
    table = ScratchTable(
        one_hop.selectExpr("*", "array(hll_sketch_estimate(ball)) AS sizes")
    )
    for completed_hops in range(1, max_hops, HOPS_PER_JOB):
        sketches = table.rows
        for _ in range(min(HOPS_PER_JOB, max_hops - completed_hops)):
            sketches = (
                adjacency.join(allow_skew_split(sketches), "node")
                .groupBy("listener")
                .agg(
                    F.expr("hll_union_agg(ball) AS ball"),
                    F.expr("max(if(listener = node, sizes, NULL)) AS sizes"),
                )
                .selectExpr(
                    "listener AS node",
                    "ball",
                    "array_append(sizes, greatest(hll_sketch_estimate(ball), element_at(sizes, -1))) AS sizes",
                )
            )
        previous, table = table, ScratchTable(sketches)
        previous.discard()
    sizes = table.rows.selectExpr("posexplode(sizes) AS (i, n)")
    zeros = value_frame(pairs.sparkSession, "i", range(max_hops), "int").selectExpr(
        "i", "0L AS n"
    )
    return (
        sizes.union(zeros)
        .groupBy(F.expr("i + 1 AS max_hops"))
        .agg(F.expr("sum(n) AS est_pairs"))
    )


def estimate_sequence_sizes(triples: DataFrame, preds: DataFrame) -> DataFrame:
    """Return ``(expr, n_steps, est_edges)`` for every candidate sequence built from ``preds``.

    Sequences are built backwards from their last step. Each start node holds a sketch of its end nodes, so an
    intermediate hub contributes a single sketch instead of causing a join explosion.
    """
    allowed = allowed_triples(triples, preds)

    def prepend_step(suffixes: DataFrame) -> DataFrame:
        return (
            allowed.join(suffixes.withColumnRenamed("sub", "obj"), "obj")
            .where("NOT array_contains(steps, pred)")
            .groupBy("sub", F.expr("concat(array(pred), steps) AS steps"))
            .agg(F.expr("hll_union_agg(ends) AS ends"))
        )

    one_step = allowed.groupBy("sub", F.expr("array(pred) AS steps")).agg(
        F.expr(f"{_hll_sketch_sql('obj', COARSE_BITS)} AS ends")
    )
    two_step = materialize(prepend_step(one_step))
    sizes = (
        two_step.union(prepend_step(two_step))
        .groupBy("steps")
        .agg(F.expr("sum(hll_sketch_estimate(ends)) AS n"))
    )
    estimates = candidate_sequences(preds).join(sizes, "steps", "left")
    return estimates.selectExpr("expr", "n_steps", "coalesce(n, 0) AS est_edges")
