"""DuckDB reference queries for the trace jobs."""

from hopweave.plans.common_sql import build_query

_TRACE_CTES = """
pieces AS (
    SELECT trace_id, pred,
           [if(regexp_full_match(piece, ' *[0-9]+ *'), TRY_CAST(trim(piece) AS BIGINT), NULL)
            FOR piece IN string_split(replace(replace(node_list, '[', ''), ']', ''), ',')] AS numbers
    FROM traced_paths),
parsed AS (SELECT trace_id, pred, if(list_count(numbers) = len(numbers), numbers, NULL) AS ids FROM pieces),
readable AS (SELECT * FROM parsed WHERE pred IS NOT NULL AND ids IS NOT NULL)"""

PATH_TEXT = build_query(
    """SELECT trace_id, ids IS NOT NULL AS valid, ids AS nodes, len(ids) - 1 AS hops, array_to_string(ids, ',') AS value
       FROM parsed""",
    _TRACE_CTES,
)

CANONICAL_NODE_SETS = build_query(
    """SELECT pred, array_to_string(list_sort(list_distinct(ids)), ',') AS members, len(list_distinct(ids)) AS n_nodes,
              count(*) AS n_traces FROM readable GROUP BY ALL""",
    _TRACE_CTES,
)

AUDIT_TRACED_PATHS = build_query(
    """SELECT trace_id,
              CASE WHEN pred IS NULL OR ids IS NULL THEN 'unreadable' WHEN n > 0 THEN 'broken'
                   WHEN len(ids) > 1 AND ids[1] = ids[-1] THEN 'closed' ELSE 'open' END AS status,
              if(status = 'unreadable', NULL, coalesce(n, 0)) AS n_missing, first_missing
       FROM parsed LEFT JOIN missing USING (trace_id)""",
    _TRACE_CTES,
    "hops AS (SELECT trace_id, pred, ids, unnest(range(1, len(ids))) AS i FROM readable)",
    """missing AS (
        SELECT trace_id, count(*) AS n, min(i) AS first_missing
        FROM hops ANTI JOIN relations ON pred = expr AND ids[i] = s AND ids[i + 1] = o GROUP BY trace_id)""",
)

EXTEND_PATHS = build_query(
    """SELECT trace_id, array_to_string(walk, ',') AS path, len(walk) - 1 AS hops, extended,
              NOT EXISTS (FROM relations WHERE expr = pred AND s = walk[-1]) AS done
       FROM (SELECT trace_id, pred, o IS NOT NULL AS extended, if(extended, list_append(ids, o), ids) AS walk
             FROM readable LEFT JOIN relations ON pred = expr AND ids[-1] = s)""",
    _TRACE_CTES,
)

ATTACH_BOUNDARY = build_query(
    """SELECT trace_id, a.s, b.o, concat_ws(',', a.s, array_to_string(ids, ','), b.o) AS path, len(ids) + 1 AS hops
       FROM readable JOIN relations a ON pred = a.expr AND ids[1] = a.o
       JOIN relations b ON pred = b.expr AND ids[-1] = b.s
       WHERE NOT EXISTS (FROM relations r WHERE r.expr = pred AND r.o = a.s)
         AND NOT EXISTS (FROM relations r WHERE r.expr = pred AND r.s = b.o)""",
    _TRACE_CTES,
)
