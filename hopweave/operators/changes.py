"""Apply graph changes, which may be late, duplicated or conflicting, and compute their effect on closures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import filter_by_keys, allow_skew_split, union_all
from hopweave.operators.components import cycle_members, weak_components
from hopweave.operators.condensation import distinct_edges
from hopweave.operators.hubs import Fanout
from hopweave.operators.paths import as_relation, inverse
from hopweave.operators.reach_index import ReachIndex, build_index
from hopweave.sources.scratch import materialize

TRIPLE_COLUMNS = ["sub", "pred", "obj"]

_REJECTION_REASON_SQL = """CASE
    WHEN op IS NULL OR op NOT IN ('add', 'delete') THEN 'unknown op'
    WHEN changed_at IS NULL THEN 'no edit time'
    WHEN sub IS NULL OR pred IS NULL OR obj IS NULL THEN 'incomplete triple'
END"""
# Sort key for conflicting changes to the same triple; the greatest value takes precedence.
PRECEDENCE = "struct(changed_at, change_id, NOT present AS deleted)"


def valid_changes(changes: DataFrame) -> DataFrame:
    """Keep the changes that have an op of exactly ``add`` or ``delete``, a complete triple and a timestamp."""
    return changes.filter(f"({_REJECTION_REASON_SQL}) IS NULL")


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes, with the rejection reason in ``fault``."""
    return changes.selectExpr("*", f"{_REJECTION_REASON_SQL} AS fault").filter(
        "fault IS NOT NULL"
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per triple as ``(sub, pred, obj, present, changed_at, change_id)``.

    Timestamp ties are broken by the highest change id, then by delete over add.
    """
    return (
        valid_changes(changes)
        .selectExpr("*", "op = 'add' AS present")
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.expr(f"max({PRECEDENCE}) AS winner"))
        .selectExpr(
            *TRIPLE_COLUMNS,
            "NOT winner.deleted AS present",
            "winner.changed_at",
            "winner.change_id",
        )
    )


def apply_changes(triples: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the triples with the changes applied. Deleting a missing triple is a no-op."""
    latest = materialize(latest_changes(changes))
    return union_all(
        [
            triples.join(latest, TRIPLE_COLUMNS, "left_anti"),
            latest.filter("present").select(*TRIPLE_COLUMNS),
        ]
    )


def _compare_versions(edges: DataFrame) -> DataFrame:
    """Return ``(s, o, in_old, in_new)`` for edges whose ``expr`` is ``old`` or ``new``."""
    return edges.groupBy("s", "o").agg(
        *(
            F.expr(f"bool_or(expr = '{version}') AS in_{version}")
            for version in ("old", "new")
        )
    )


def _changed_components(edges: DataFrame) -> DataFrame:
    """Return both versions' edges in the connected components that differ. Reachability is unchanged elsewhere."""
    components = weak_components(edges).withColumnRenamed("node", "s")
    changed = (
        _compare_versions(edges)
        .filter("in_old <> in_new")
        .join(components, "s")
        .select("component")
        .distinct()
    )
    return distinct_edges(
        edges.join(components, "s").join(
            allow_skew_split(changed), "component", "left_semi"
        )
    ).rows


def _stable_groups(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)``, grouping nodes that share a strongly connected component in both versions.

    All nodes in a group have the same reachability.
    """
    nodes = edges.selectExpr("explode(array(s, o)) AS node").unionByName(
        cycle_members(edges), allowMissingColumns=True
    )
    cluster_exprs = (
        F.expr(
            f"coalesce(min(if(expr = '{version}', cluster, NULL)), node) AS {version}"
        )
        for version in ("old", "new")
    )
    clusters = materialize(nodes.groupBy("node").agg(*cluster_exprs))
    groups = clusters.groupBy("old", "new").agg(F.expr("min(node) AS leader"))
    return materialize(
        clusters.join(allow_skew_split(groups), ["old", "new"]).select("node", "leader")
    )


def closure_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(s, o, effect)`` for the pairs of ``p+`` that are ``gained`` or ``lost`` between two versions of ``p``.

    Both versions are indexed over groups of nodes with the same reachability. A pair can differ only if its path
    uses an edge whose endpoints are not connected in the other version, so only those group pairs are looked up,
    and only the ones that differ are expanded into nodes.
    """
    edges = _changed_components(
        materialize(union_all([as_relation(old, "old"), as_relation(new, "new")]))
    )
    groups = _stable_groups(edges)
    for end in ("s", "o"):
        edges = (
            edges.join(groups.toDF(end, "leader"), end)
            .drop(end)
            .withColumnRenamed("leader", end)
        )
    edges = distinct_edges(edges).rows
    index = build_index(edges)

    def filter_changed_pairs(pairs: DataFrame) -> DataFrame:
        swap_expr = "if(expr = 'old', 'new', 'old') AS expr"
        return (
            index.connects(pairs.selectExpr(swap_expr, "s", "o"))
            .filter("NOT connected")
            .selectExpr(swap_expr, "s", "o")
        )

    delta_edges = materialize(filter_changed_pairs(edges))
    path_prefixes = materialize(
        delta_edges.unionByName(
            inverse(index.reversed().follow(inverse(delta_edges)))
        ).distinct()
    )
    pairs = materialize(
        filter_changed_pairs(
            path_prefixes.unionByName(index.follow(path_prefixes)).distinct()
        )
    )
    members = Fanout(groups, ["leader"])
    for end in ("s", "o"):
        pairs = (
            members.join(pairs.withColumnRenamed(end, "leader"))
            .drop("leader")
            .withColumnRenamed("node", end)
        )
    return pairs.selectExpr("s", "o", "if(expr = 'new', 'gained', 'lost') AS effect")


def affected_nodes(
    index: ReachIndex, edges: DataFrame, changed_edges: DataFrame | None = None
) -> DataFrame:
    """Return ``(expr, node, piece)``: the nodes to reindex so that ``index`` matches the edges of plain ``Relations``.

    These are all members of each connected component (``piece``) that contains a node whose successors changed,
    or that such a node now points into, plus new subjects, whose ``piece`` is null. If given, ``changed_edges``
    ``(expr, s, o)`` must include every added and removed edge, and only their subjects are compared.
    """
    node_keys = ["node", "expr"]
    compare_cols = ["node", "expr", "n_out", "ends_digest"]
    members = index.members
    if changed_edges is not None:
        candidates = materialize(changed_edges.select("expr", "s").distinct())
        members = members.join(candidates.toDF("expr", "node"), node_keys, "left_semi")
        edges = edges.join(candidates, ["s", "expr"], "left_semi")
    digests = F.expr("count(*) AS n_out"), F.expr("bit_xor(xxhash64(o)) AS ends_digest")
    subjects = edges.groupBy(F.expr("s AS node"), "expr").agg(*digests)
    versions = members.filter("n_out > 0").select(*compare_cols).unionByName(subjects)
    changed = materialize(
        versions.groupBy(*compare_cols)
        .count()
        .filter("count = 1")
        .select(*node_keys)
        .distinct()
    )
    successors = filter_by_keys(
        edges.withColumnRenamed("s", "node"), changed, node_keys
    ).selectExpr("o AS node", "expr")
    components = (
        filter_by_keys(index.members, materialize(changed.union(successors)), node_keys)
        .select("piece", "expr")
        .distinct()
    )
    stale_members = filter_by_keys(
        index.members, materialize(components), ["piece", "expr"]
    ).select(*node_keys, "piece")
    return (
        stale_members.unionByName(changed, allowMissingColumns=True)
        .groupBy(*node_keys)
        .agg(F.expr("max(piece) AS piece"))
    )
