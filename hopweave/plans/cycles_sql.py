"""DuckDB reference queries for the cycle jobs."""

from hopweave.plans.common_sql import CLUSTERS, chainable, named, build_query

CLASSIFY_SHAPE = build_query(
    """SELECT pred, CASE WHEN pred NOT IN (SELECT expr FROM edges) THEN 'flat' WHEN n_cycle_edges = 0 THEN 'acyclic'
                         WHEN n_cycle_edges = n_edges THEN 'cyclic' ELSE 'mixed' END AS shape, n_edges, n_cycle_edges
       FROM (SELECT pred, count(*) AS n_edges,
                    (SELECT count(*) FROM clustered WHERE expr = pred AND s_cluster = o_cluster) AS n_cycle_edges
             FROM graph GROUP BY pred)""",
    chainable(),
    CLUSTERS,
)

CYCLE_CLUSTERS = build_query(
    "SELECT node, cluster, cyclic, cluster_size FROM clusters",
    named("linksTo"),
    CLUSTERS,
)

CYCLE_EXITS = build_query(
    "SELECT expr AS pred, s_cluster AS cluster, s, o FROM clustered WHERE s_cyclic AND s_cluster <> o_cluster",
    chainable(),
    CLUSTERS,
)

CYCLE_ENTRIES = build_query(
    "SELECT expr AS pred, o_cluster AS cluster, s, o FROM clustered WHERE o_cyclic AND s_cluster <> o_cluster",
    chainable(),
    CLUSTERS,
)

CYCLE_THROUGHS = build_query(
    """SELECT DISTINCT a.s AS entry_node, a.o_cluster AS cluster, b.o AS exit_node
       FROM clustered a JOIN clustered b ON a.o_cluster = b.s_cluster
       WHERE a.o_cyclic AND a.s_cluster <> a.o_cluster AND b.s_cluster <> b.o_cluster""",
    named("defersTo"),
    CLUSTERS,
)

CYCLE_STATS = build_query(
    """SELECT expr AS pred, cluster, array_to_string(c.members, ',') AS members, len(c.members) AS n_nodes,
              greatest(n_nodes - 1, 1) AS length, count(*) OVER (PARTITION BY expr) AS n_cycles,
              length / n_edges AS pred_ratio, length / (SELECT count(*) FROM graph) AS graph_ratio
       FROM cycles c JOIN (SELECT expr, count(*) AS n_edges FROM edges GROUP BY expr) USING (expr)""",
    chainable(),
    CLUSTERS,
)

CONDENSED_GRAPH = build_query(
    """SELECT l.expr AS pred, s AS from_cluster, o AS to_cluster, n_edges, a.level AS from_level, b.level AS to_level
       FROM links l JOIN levels a ON l.expr = a.expr AND s = a.cluster
       JOIN levels b ON l.expr = b.expr AND o = b.cluster""",
    named("kindOf", "liesIn", "linksTo"),
    CLUSTERS,
    """depths(expr, cluster, depth) AS (
        SELECT expr, s, CAST(0 AS BIGINT) FROM links
        UNION
        SELECT d.expr, o, depth + 1 FROM depths d JOIN links l ON d.expr = l.expr AND cluster = s)""",
    "levels AS (SELECT expr, cluster, max(depth) AS level FROM depths GROUP BY ALL)",
)

SAME_ENTITY_GROUPS = build_query(
    "SELECT node, cluster AS group_id, cluster_size AS group_size FROM clusters",
    "aliases AS (FROM relations WHERE expr = 'sameEntity')",
    "edges AS (FROM aliases UNION SELECT expr, o, s FROM aliases)",
    CLUSTERS,
)

PRUNE_IMPLIED_EDGES = build_query(
    """SELECT expr AS pred, s AS sub, o AS obj,
              CASE WHEN s_cluster = o_cluster THEN 'cycle' WHEN implied THEN 'shortcut'
                   WHEN row_number() OVER (PARTITION BY expr, s_cluster, o_cluster ORDER BY s, o) > 1 THEN 'parallel'
                   ELSE 'needed' END AS role
       FROM clustered LEFT JOIN detours USING (expr, s_cluster, o_cluster)""",
    chainable(),
    CLUSTERS,
    """detours AS (
        SELECT DISTINCT l.expr, l.s AS s_cluster, c.o AS o_cluster, true AS implied
        FROM links l JOIN closure c ON l.expr = c.expr AND l.o = c.s AND c.s <> c.o)""",
)
