"""DuckDB reference queries for the route jobs."""

from hopweave.plans.common_sql import PATHS, SEQUENCES, chainable, named, build_query

_PATH_LISTS_CTE = """lists AS (
    SELECT expr AS pred, s AS sub, ids, o AS obj, '0' AS cir FROM paths
    UNION ALL SELECT expr, cluster, members, cluster, '1' FROM cycles)"""

MAXIMAL_PATHS = build_query(
    "SELECT expr AS pred, s, o, path, hops FROM paths",
    named("usedIn", "defersTo"),
    PATHS,
)

PATH_STATS = build_query(
    """SELECT expr AS pred, s, path, hops, hops / (SELECT count(*) FROM edges) AS pred_ratio,
              hops / (SELECT count(*) FROM graph) AS graph_ratio FROM paths""",
    named("followedBy"),
    PATHS,
)

TOP_PATHS = build_query(
    """SELECT expr, CAST(row_number() OVER (PARTITION BY expr ORDER BY hops DESC, ids) AS INTEGER) AS path_rank,
              path, hops FROM paths QUALIFY path_rank <= 100""",
    SEQUENCES,
    chainable("sequences"),
    PATHS,
)

RESTRICT_TO_STARTS = build_query(
    """SELECT s, o, path, hops FROM starts LEFT JOIN paths USING (s)
       UNION ALL SELECT s, o, path, hops FROM paths WHERE NOT EXISTS (FROM starts)""",
    "starts AS (SELECT DISTINCT sub AS s FROM start_nodes WHERE pred = 'usedIn' AND sub IS NOT NULL)",
    named("usedIn"),
    PATHS,
)

PATH_LENGTH_COUNTS = build_query(
    "SELECT expr AS pred, hops, count(*) AS n_paths FROM paths GROUP BY ALL",
    chainable(),
    PATHS,
)

WRITE_PATH_INDEX = build_query(
    "SELECT pred, sub, array_to_string(ids, ',') AS value, obj, cir FROM lists",
    chainable(),
    PATHS,
    _PATH_LISTS_CTE,
)

EXPORT_BY_START = build_query(
    """SELECT pred, sub AS start_node, cir = '1' AS cyclic, count(*) AS n_entries,
              CAST(sum(len(ids)) AS BIGINT) AS n_ids FROM lists GROUP BY ALL""",
    chainable(),
    PATHS,
    _PATH_LISTS_CTE,
)

INDEX_STATISTICS = build_query(
    """SELECT pred, n_edges AS pred_count, n_sources AS st_count, n_sinks AS end_count, CAST(sub AS VARCHAR) AS st_path,
              if(cir = '0', array_to_string(ids, ','), '') AS max_path, if(cir = '0', len(ids) - 1, 0) AS max_path_len,
              max_path_len / n_edges AS len_ratio_base_pred, max_path_len / n_triples AS len_ratio_base_tri,
              n_cycles > 0 AS cir_exist, CAST(n_cycles AS INTEGER) AS cir_num,
              if(cir = '1', array_to_string(ids, ','), '') AS cir_min_path,
              if(cir = '1', greatest(len(ids) - 1, 1), 0) AS cir_min_path_len,
              cir_min_path_len / n_edges AS cir_len_ratio_base_pred,
              cir_min_path_len / n_triples AS cir_len_ratio_base_tri
       FROM longest JOIN shapes ON pred = expr""",
    chainable(),
    PATHS,
    _PATH_LISTS_CTE,
    """longest AS (
        SELECT *, count(*) FILTER (cir = '1') OVER (PARTITION BY pred) AS n_cycles,
               (SELECT count(*) FROM graph) AS n_triples
        FROM lists QUALIFY row_number() OVER (PARTITION BY pred, cir ORDER BY len(ids) DESC, ids) <= 100)""",
)
