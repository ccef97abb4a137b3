"""Interval labels for reachability (Agrawal, Borgida and Jagadish, 1989), with pointers to hubs.

Each connected component (``piece``) of a relation is labelled independently, in four steps:

1. Condense cycles into clusters.
2. Make each cluster a child of its deepest predecessor, so chains run through their side branches and shortcut
   edges add no label rows. The other members of a cycle become the first children of its representative.
3. Number the nodes in preorder. Everything a cluster reaches through that forest is then one span of positions.
4. Add to each cluster's label the spans of its successors that lie outside its own. A successor with a long label
   is a hub: it is referenced instead of copied (after Cohen, Halperin, Kaplan and Zwick, 2003). Each link therefore
   adds a bounded number of rows, regardless of the number of hubs.

Tasks run these steps within chunks, and joins exchange results between the chunks of a split component. Such a
component is partitioned around its hubs after condensation, which keeps that exchange small. A component that fits
in one chunk runs all steps in a single task. Both code paths produce the same rows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.concurrency import run_together
from hopweave.frames import allow_skew_split, union_all
from hopweave.functions.chunk_labels import label_links, label_components
from hopweave.operators.chunks import CHUNK_EDGES, ConnectedComponents
from hopweave.operators.closure import acyclic_closure
from hopweave.operators.components import cycle_members
from hopweave.operators.depths import (
    build_longest_path_forest,
    partition_and_annotate_links,
)
from hopweave.operators.forest import path_sums, subtree_sums
from hopweave.operators.iteration import PartialResults
from hopweave.operators.spans import merge_overlapping_spans, running_total
from hopweave.sources.scratch import ScratchTable, materialize

# A cluster whose label has more rows than this is a hub.
MAX_COPIED_ROWS = 32

# Schemas of the index tables; ``{0}`` is the node data type.
_OWNER_SCHEMA = "cluster {0}, piece {0}, expr string, place bigint, cluster_size bigint"
TABLE_SCHEMAS = {
    "members": f"""{_OWNER_SCHEMA}, node {{0}}, cyclic boolean, depth bigint, position bigint, bound bigint,
        n_out bigint, n_in bigint, ends_digest bigint""",
    "reach": f"{_OWNER_SCHEMA}, start bigint, stop bigint",
    "hubs": f"{_OWNER_SCHEMA}, hub {{0}}",
    "beyond": "expr string, piece {0}, hub {0}, further {0}",
}
OWNER, _MEMBER = (
    [field.split()[0] for field in ddl.split(",")]
    for ddl in (_OWNER_SCHEMA, TABLE_SCHEMAS["members"])
)

_LABEL_TYPE = "array<struct<start: bigint, stop: bigint, hub: {0}>>"
_POINTS_TO_HUB = "exists(label, item -> item.hub IS NOT NULL)"
_NODE = ["node", "expr"]
_ROOT = ["root", "expr"]
_SMALLEST = "min(if(weight > 0, node, NULL))"
# Order siblings by hash and sum them in hash-range buckets, so no single task holds all children of a hub.
_SIBLING_ORDER = "xxhash64(node), node"
_SIBLING_STRETCH = "shiftright(xxhash64(node), 54)"


def _build_weighted_nodes(edges: DataFrame) -> DataFrame:
    """Materialize the nodes of split components. Relays have ``weight`` 0 and never represent a component or cycle."""
    unpivot_sql = "stack(2, s, 1L, 0L, xxhash64(o), from_relay, o, 0L, 1L, 0L, false) AS (node, n_out, n_in, digest, relay)"
    edge_aggs = [
        "sum(n_out) AS n_out",
        "sum(n_in) AS n_in",
        "bit_xor(digest) AS ends_digest",
    ]
    node_aggs = ["bigint(NOT bool_or(relay)) AS weight", "min(root) AS root"]
    return materialize(
        edges.selectExpr("*", unpivot_sql)
        .groupBy(*_NODE)
        .agg(*map(F.expr, edge_aggs + node_aggs))
    )


def _summarize_components(nodes: DataFrame) -> DataFrame:
    """Materialize ``(root, expr, piece, piece_size, is_cycle)`` for each component.

    If in-degree equals out-degree at every node, a component has an Eulerian circuit. This holds for every symmetric
    relation. A root is only guaranteed to identify one component if ids are numeric and it occurs in one relation.
    """
    aggs = (
        f"{_SMALLEST} AS piece",
        "sum(weight) AS piece_size",
        "bool_and(n_in = n_out) AS balanced",
    )
    pieces = nodes.groupBy(*_ROOT).agg(*map(F.expr, aggs))
    is_single_component = (
        "count(*) OVER (PARTITION BY root) = 1"
        if dict(nodes.dtypes)["node"] == "bigint"
        else "false"
    )
    return materialize(
        pieces.selectExpr(
            "* EXCEPT (balanced)", f"balanced AND {is_single_component} AS is_cycle"
        )
    )


def _assign_node_clusters(
    nodes: DataFrame, pieces: DataFrame, cyclic_nodes: DataFrame
) -> DataFrame:
    """Materialize the nodes with their component and cluster.

    ``cyclic_nodes`` excludes components already known to be a single cycle.
    """
    members = materialize(
        cyclic_nodes.join(nodes, _NODE).select(*_NODE, "cluster", "weight")
    )
    cycles = members.groupBy("cluster", "expr").agg(
        F.expr(f"{_SMALLEST} AS name"), F.expr("sum(weight) AS size")
    )
    assignments = members.join(allow_skew_split(cycles), ["cluster", "expr"]).select(
        *_NODE, "name", "size"
    )
    cluster_exprs = (
        "is_cycle OR size IS NOT NULL AS cyclic",
        "if(is_cycle, piece, nvl(name, node)) AS cluster",
        "if(is_cycle, piece_size, nvl(size, weight)) AS cluster_size",
    )
    joined = nodes.join(pieces, _ROOT).join(assignments, _NODE, "left")
    return materialize(
        joined.selectExpr(*nodes.drop("root").columns, "piece", *cluster_exprs)
    )


def _build_cluster_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct links ``(expr, s, o, piece, s_size, o_size)`` between clusters."""
    subjects = nodes.selectExpr(
        "expr", "node AS s", "cluster AS first", "cluster_size AS s_size"
    )
    objects = nodes.selectExpr(
        "expr", "node AS o", "cluster AS last", "cluster_size AS o_size", "piece"
    )
    cross_cluster = (
        edges.join(subjects, ["s", "expr"])
        .join(objects, ["o", "expr"])
        .filter("first <> last")
    )
    return cross_cluster.selectExpr(
        "expr", "first AS s", "last AS o", "piece", "s_size", "o_size"
    ).distinct()


def _assign_cluster_intervals(forest: DataFrame, size: int) -> DataFrame:
    """Materialize each cluster's interval (``place``, ``bound``). ``beside`` flags subtrees with non-tree links."""
    weighted = forest.selectExpr("*", "cluster_size AS size", "n_links - 1 AS surplus")
    subtrees = materialize(subtree_sums(weighted, size, "size", "surplus"))
    scattered = subtrees.filter("scattered").selectExpr(
        "*", "nullif(above, node) AS parent"
    )
    scattered_offsets = running_total(
        scattered, ["parent", "piece", "expr"], _SIBLING_STRETCH, _SIBLING_ORDER, "size"
    )
    offset_sql = f"sum(size) OVER (PARTITION BY above, expr ORDER BY {_SIBLING_ORDER} ROWS UNBOUNDED PRECEDING) - size"
    offsets = (
        subtrees.filter("NOT scattered")
        .selectExpr("*", f"{offset_sql} AS before")
        .unionByName(scattered_offsets.drop("parent"))
    )
    increments = offsets.selectExpr(
        "* EXCEPT (before, scattered)", "before + cluster_size AS through"
    )
    numbered = path_sums(increments, size, "through").selectExpr(
        "*", "node AS cluster", "through - cluster_size + 1 AS place"
    )
    return materialize(
        numbered.selectExpr(
            *OWNER,
            "depth",
            "n_links",
            "place + size AS bound",
            "surplus >= 0 AS beside",
        )
    )


def _assign_node_positions(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Materialize the nodes with their preorder positions. Single-cycle components have no row in ``clusters``."""
    other_members = nodes.filter("node <> cluster")
    other_members = running_total(
        other_members, ["cluster", "expr"], _SIBLING_STRETCH, _SIBLING_ORDER, "weight"
    )
    ranked = (
        nodes.filter("node = cluster")
        .selectExpr("*", "-1L AS before")
        .unionByName(other_members)
    )
    joined = ranked.join(
        clusters.select("cluster", "expr", "place", "depth", "bound"),
        ["cluster", "expr"],
        "left",
    )
    numbered = joined.fillna({"place": 1, "depth": 0}).selectExpr(
        "*", "place + 1 + before AS position"
    )
    bound = F.expr(
        "if(node = cluster, nvl(bound, place + cluster_size), position + weight)"
    )
    return materialize(numbered.withColumn("bound", bound).select(*_MEMBER, "weight"))


def _pending_links(clusters: DataFrame, links: DataFrame, size: int) -> ScratchTable:
    """Prepare the links of clusters that may need a label for :func:`label_links`, counting those not ``upstream``.

    A cluster's links are co-located in one chunk. A cluster with more links than fit in a chunk is treated as a hub
    up front, so no other label has to wait for it.
    """
    label_type = _LABEL_TYPE.format(dict(links.dtypes)["s"])
    pointer_sql = (
        f"array(named_struct('start', 0L, 'stop', {2**63 - 1}L, 'hub', cluster))"
    )
    label_sql = f"CAST(CASE WHEN NOT beside THEN array() WHEN n_links > {size} THEN {pointer_sql} END AS {label_type})"
    subjects = clusters.filter("beside").selectExpr(
        "expr", "cluster AS s", "place", "bound"
    )
    objects = clusters.selectExpr(
        "expr",
        "cluster AS o",
        "place AS start",
        "bound AS stop",
        f"{label_sql} AS offer",
    )
    target_chunk = F.expr(
        f"if(count(*) <= {size}, min_by(chunk, xxhash64(s, o)), NULL) AS home"
    )
    chunk_assignments = materialize(
        links.filter("s_shared").groupBy("s", "expr").agg(target_chunk)
    )
    colocated = links.join(chunk_assignments, ["s", "expr"], "left")
    colocated = colocated.selectExpr(
        "expr", "s", "o", "upstream", "nvl(home, chunk) AS chunk"
    )
    return ScratchTable(
        colocated.join(subjects, ["s", "expr"]).join(objects, ["o", "expr"]),
        counting="NOT upstream",
    )


def _told(links: DataFrame, labelled: DataFrame) -> DataFrame:
    """Fill each link's missing ``offer`` (the label propagated from its target cluster) from ``labelled``."""
    successor_labels = labelled.selectExpr("expr", "node AS o", "offer")
    updated = (
        links.filter("offer IS NULL")
        .drop("offer")
        .join(successor_labels, ["o", "expr"], "left")
    )
    return links.filter("offer IS NOT NULL").unionByName(updated)


def _propagate_labels(
    links: ScratchTable, size: int, max_copied: int
) -> tuple[DataFrame, int]:
    """Return ``(expr, cluster, label)`` and the number of labels that point to a hub.

    Each pass computes the labels that can be resolved within a chunk and propagates them. Once the remaining links
    fit, they are processed as one chunk. No other chunk depends on ``upstream`` links, so they are labelled once,
    at the end.
    """
    node_type = dict(links.rows.dtypes)["s"]
    schema = f"expr string, node {{0}}, chunk bigint, label {_LABEL_TYPE}, offer {_LABEL_TYPE}".format(
        node_type
    )
    labelled, hub_ref_counts = PartialResults(), []

    def label_chunks(df: DataFrame) -> DataFrame:
        chunk_labels = df.groupBy("chunk").applyInArrow(
            lambda chunk: label_links(chunk, max_copied), schema
        )
        table = labelled.add(ScratchTable(chunk_labels, counting=_POINTS_TO_HUB))
        hub_ref_counts.append(table.count)
        return table.rows

    pending = links
    upstream = links.rows.filter("upstream")
    while pending.count > size:
        new_labels = label_chunks(active := pending.rows.filter("NOT upstream"))
        remaining = active.join(
            new_labels.withColumnRenamed("node", "s"),
            ["s", "chunk", "expr"],
            "left_anti",
        )
        previous = pending
        pending = ScratchTable(_told(remaining, new_labels))
        if previous is not links:
            previous.discard()
    if pending.count:
        label_chunks(
            pending.rows.filter("NOT upstream").withColumn("chunk", F.expr("0L"))
        )
    label_chunks(_told(upstream, labelled.rows()) if links.count else upstream)
    return labelled.rows().filter("size(label) > 0").selectExpr(
        "expr", "node AS cluster", "label"
    ), sum(hub_ref_counts)


def _label_rows(labelled: DataFrame, is_hub: str) -> DataFrame:
    """Explode labels into ``(*OWNER, start, stop, hub)``.

    No path starts at a relay, so a relay's label is kept only if it is a hub.
    """
    return labelled.filter(f"weight > 0 OR {is_hub}").selectExpr(
        *OWNER, "inline(label)"
    )


def _cluster_labels(
    clusters: DataFrame, links: DataFrame, size: int, max_copied: int
) -> tuple[DataFrame, int]:
    labels, n_hub_refs = _propagate_labels(
        _pending_links(clusters, links, size), size, max_copied
    )
    labelled = clusters.join(labels, ["cluster", "expr"]).selectExpr(
        "*", "cluster_size AS weight"
    )
    exceeds_chunk = F.col("n_links") > size
    partial_labels = _label_rows(labelled.filter(exceeds_chunk), "true")
    spans = merge_overlapping_spans(partial_labels.filter("hub IS NULL"), OWNER)
    pointers = partial_labels.filter("hub IS NOT NULL").select(*OWNER, "hub").distinct()
    complete_labels = _label_rows(
        labelled.filter(~exceeds_chunk), f"size(label) > {max_copied}"
    )
    return (
        materialize(
            complete_labels.unionByName(
                spans.unionByName(pointers, allowMissingColumns=True)
            )
        ),
        n_hub_refs,
    )


def _label_large_components(
    pieces: ConnectedComponents, max_copied: int
) -> tuple[DataFrame, DataFrame, int]:
    weighted_nodes = _build_weighted_nodes(pieces.large)
    size = pieces.size
    summaries = _summarize_components(weighted_nodes)
    edges = pieces.large.join(summaries.filter("NOT is_cycle"), _ROOT, "left_semi")
    nodes = _assign_node_clusters(weighted_nodes, summaries, cycle_members(edges, size))
    links = partition_and_annotate_links(_build_cluster_links(edges, nodes), size)
    clusters = _assign_cluster_intervals(build_longest_path_forest(links, size), size)
    jobs = partial(_assign_node_positions, nodes, clusters), partial(
        _cluster_labels, clusters, links.rows, size, max_copied
    )
    members, labels = run_together(edges.sparkSession, *jobs)
    return members, *labels


def _label_small_components(
    pieces: ConnectedComponents, max_copied: int
) -> tuple[DataFrame, DataFrame, int]:
    schema = f"{TABLE_SCHEMAS['members']}, weight bigint, label {_LABEL_TYPE}".format(
        dict(pieces.whole.dtypes)["s"]
    )
    by_chunk = pieces.whole.selectExpr(
        "* EXCEPT (root)", "xxhash64(s) AS s_key", "xxhash64(o) AS o_key"
    ).groupBy("chunk")
    table = ScratchTable(
        by_chunk.applyInArrow(
            lambda edges: label_components(edges, max_copied), schema
        ),
        _POINTS_TO_HUB,
    )
    return (
        table.rows,
        _label_rows(table.rows, f"size(label) > {max_copied}"),
        table.count,
    )


def _build_hub_tables(pointers: DataFrame) -> dict[str, DataFrame]:
    """Build ``hubs`` (each cluster's nearest hubs only) and ``beyond`` (the transitive closure between hubs)."""
    hubs = pointers.select("expr", "piece", "hub").distinct()
    hub_links = pointers.selectExpr("expr", "cluster AS hub", "hub AS further").join(
        hubs, ["hub", "expr"], "left_semi"
    )
    closure = acyclic_closure(hub_links.selectExpr("expr", "hub AS s", "further AS o"))
    downstream_hubs = closure.selectExpr("expr", "s AS hub", "o AS further").join(
        hubs, ["hub", "expr"]
    )
    return {
        "hubs": pointers.filter("cluster_size > 0"),
        "beyond": materialize(downstream_hubs),
    }


def build_interval_labels(
    edges: DataFrame, chunk_edges: int = CHUNK_EDGES, max_copied: int = MAX_COPIED_ROWS
) -> dict[str, DataFrame]:
    """Build the tables of a ``ReachIndex``, keyed by name, from distinct edges ``(expr, s, o, from_relay)``."""
    edge_table = ScratchTable(edges)
    pieces = ConnectedComponents(edge_table.rows, edge_table.count, chunk_edges)
    label_fns = (
        [_label_small_components, _label_large_components]
        if pieces.n_cut
        else [_label_small_components]
    )
    results = run_together(
        edges.sparkSession,
        *(partial(label_fn, pieces, max_copied) for label_fn in label_fns),
    )
    members = union_all(
        nodes.filter("weight > 0").select(*_MEMBER) for nodes, _, _ in results
    )
    label_rows = union_all(rows for _, rows, _ in results)
    tables = {"members": members, "reach": label_rows.filter("hub IS NULL").drop("hub")}
    if any(n_hub_refs for _, _, n_hub_refs in results):
        tables |= _build_hub_tables(
            label_rows.filter("hub IS NOT NULL").select(*OWNER, "hub")
        )
    return tables
