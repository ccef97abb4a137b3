"""DuckDB reference queries for the indexing jobs."""

from hopweave.plans.common_sql import (
    CLUSTERS,
    N_STEPS,
    PATHS,
    SEQUENCES,
    chainable,
    expression_edges_cte,
    named,
    build_query,
)

_SHAPE_COLUMNS = "expr, cyclic, n_nodes, n_sources, n_sinks, max_hops, max_cluster"

BUILD_ALL_INDEXES = build_query(
    f"SELECT expr, {N_STEPS}, n_edges, n_nodes, cyclic, n_pairs FROM shapes",
    SEQUENCES,
    chainable("expressions"),
    PATHS,
)

INDEX_PREDICATES = build_query(
    "SELECT expr AS pred, node, cluster, cyclic, n_reachable FROM clusters",
    chainable(),
    CLUSTERS,
)

INDEX_SEQUENCES = build_query(
    "SELECT expr, node, cluster, cyclic, n_reachable FROM clusters",
    SEQUENCES,
    chainable("sequences"),
    CLUSTERS,
)

PENDING_EXPRESSIONS = build_query(
    f"SELECT DISTINCT expr, {N_STEPS} FROM edges WHERE expr NOT IN ('unitOf', 'worksAt/ledBy')",
    SEQUENCES,
    chainable("expressions"),
)

BUILD_INDEX = build_query(
    "SELECT node, cluster, cyclic, n_reachable FROM clusters",
    named("defersTo"),
    CLUSTERS,
)

WRITE_INDEX = build_query(
    f"SELECT {_SHAPE_COLUMNS}, n_pairs FROM shapes",
    expression_edges_cte("handsOverTo", "bornIn/notedFor"),
    PATHS,
)

READ_INDEX = build_query(
    "SELECT node, cluster, cyclic, (SELECT count(*) FROM closure WHERE o = node) AS n_reaching FROM clusters",
    named("kindOf"),
    CLUSTERS,
)

REPLACE_AND_READ_INDEX = build_query(
    "SELECT expr AS pred, node, cluster, cyclic FROM clusters",
    named("unitof", "kindOf", "crew(s)_"),
    CLUSTERS,
)

INDEX_SUMMARY = build_query(
    f"SELECT {_SHAPE_COLUMNS} FROM shapes", SEQUENCES, chainable("expressions"), PATHS
)
