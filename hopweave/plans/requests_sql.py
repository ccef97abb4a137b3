"""DuckDB reference queries for the request jobs."""

from hopweave.plans.common_sql import CHANGES, CLOSURE, build_query

_ALLOWS_ZERO_LENGTH = "path_kind IN ('zero_or_one', 'zero_or_more')"


def _request_match_ctes(endpoint_filter: str) -> str:
    """Build the CTEs that match requests against the graph.

    ``asked`` holds the requests that satisfy ``endpoint_filter``. ``matches`` holds the node pairs
    connected by their paths, excluding zero-length matches.
    """
    return f"""
    asked AS (
        SELECT DISTINCT *, dense_rank() OVER (ORDER BY path_kind, preds, inverse_preds) AS path
        FROM path_requests WHERE {endpoint_filter}),
    kinds AS (SELECT DISTINCT path, path_kind AS kind, preds, inverse_preds FROM asked),
    edges AS (
        SELECT * FROM relations
        WHERE expr IN (SELECT preds[1] FROM kinds WHERE kind IN ('one_or_more', 'zero_or_more'))),
    {CLOSURE},
    walked(path, todo, s, o) AS (
        SELECT path, preds[2:], s, o FROM kinds JOIN relations ON expr = preds[1] WHERE kind = 'sequence'
        UNION
        SELECT path, todo[2:], w.s, r.o FROM walked w JOIN relations r ON r.expr = todo[1] AND w.o = r.s),
    matches AS (
        SELECT path, o AS s, s AS o FROM kinds JOIN relations ON expr = preds[1] WHERE kind = 'inverse'
        UNION SELECT path, s, o FROM kinds JOIN relations ON expr = preds[1] WHERE kind = 'zero_or_one'
        UNION SELECT path, s, o FROM kinds JOIN closure ON expr = preds[1] WHERE kind IN ('one_or_more', 'zero_or_more')
        UNION SELECT path, s, o FROM kinds JOIN relations ON list_contains(preds, expr) WHERE kind = 'alternative'
        UNION SELECT path, s, o FROM walked WHERE len(todo) = 0
        UNION SELECT path, s, o FROM kinds JOIN relations ON NOT list_contains(preds, expr)
              WHERE kind = 'negated' AND len(preds) > 0
        UNION SELECT path, o, s FROM kinds JOIN relations ON NOT list_contains(inverse_preds, expr)
              WHERE kind = 'negated' AND len(inverse_preds) > 0)"""


ASK = build_query(
    f"""SELECT request_id, coalesce(m.s IS NOT NULL OR ({_ALLOWS_ZERO_LENGTH} AND sub = obj), false) AS answer
        FROM asked a LEFT JOIN matches m ON a.path = m.path AND sub = s AND obj = o""",
    _request_match_ctes("sub IS NOT NULL AND obj IS NOT NULL"),
)

OBJECTS_OF = build_query(
    f"""SELECT request_id, o FROM asked a JOIN matches m ON a.path = m.path AND sub = s
        UNION SELECT request_id, sub FROM asked WHERE {_ALLOWS_ZERO_LENGTH}""",
    _request_match_ctes("sub IS NOT NULL AND obj IS NULL"),
)

SUBJECTS_OF = build_query(
    f"""SELECT request_id, s FROM asked a JOIN matches m ON a.path = m.path AND obj = o
        UNION SELECT request_id, obj FROM asked WHERE {_ALLOWS_ZERO_LENGTH}""",
    _request_match_ctes("sub IS NULL AND obj IS NOT NULL"),
)

REQUEST_PAIR_COUNTS = build_query(
    f"""SELECT request_id,
               CASE WHEN {_ALLOWS_ZERO_LENGTH} THEN coalesce(n_other, 0) + (SELECT count(*) FROM nodes)
                    ELSE coalesce(n, 0) END AS n_pairs
        FROM asked
        LEFT JOIN (SELECT path, count(*) AS n, count(*) FILTER (s <> o) AS n_other FROM matches GROUP BY path)
        USING (path)""",
    _request_match_ctes("sub IS NULL AND obj IS NULL"),
)

SERVE_REQUEST_LOG = build_query(
    f"""SELECT request_id,
               coalesce(n, 0) + CASE WHEN {_ALLOWS_ZERO_LENGTH} AND coalesce(sub, obj) IS NULL THEN (SELECT count(*) FROM nodes)
                                     WHEN {_ALLOWS_ZERO_LENGTH} AND coalesce(sub = obj, true) THEN 1 ELSE 0 END AS n_answers,
               coalesce(path_kind IN ('one_or_more', 'zero_or_more') AND preds[1] IN (FROM chains), false) AS from_index
        FROM asked LEFT JOIN counted USING (request_id)""",
    _request_match_ctes("true"),
    "chains AS (SELECT expr FROM (SELECT expr, s FROM relations INTERSECT SELECT expr, o FROM relations))",
    """sizes AS (
        SELECT path, s, o, count(*) AS n, count(*) FILTER (s <> o) AS n_other
        FROM matches GROUP BY path, CUBE (s, o))""",
    f"""counted AS (
        SELECT request_id, if({_ALLOWS_ZERO_LENGTH}, n_other, n) AS n
        FROM asked a JOIN sizes z ON a.path = z.path AND sub IS NOT DISTINCT FROM s AND obj IS NOT DISTINCT FROM o)""",
)

REACH_AS_OF = build_query(
    """SELECT request_id, coalesce(sub, node) AS s, coalesce(obj, node) AS o,
              CASE WHEN NOT bool_or(is_old) THEN 'gained' WHEN bool_and(is_old) THEN 'lost' ELSE 'kept' END AS effect
       FROM visited JOIN asked USING (request_id)
       WHERE (moved OR path_kind = 'zero_or_more') AND (sub IS NULL OR obj IS NULL OR node = obj) GROUP BY ALL""",
    CHANGES,
    """asked AS (
        SELECT DISTINCT * FROM path_requests
        WHERE path_kind IN ('one_or_more', 'zero_or_more') AND coalesce(sub, obj) IS NOT NULL)""",
    """histories AS (
        SELECT sub, pred, obj, bool_or(op IS NULL) AS in_old,
               list((changed_at, op) ORDER BY changed_at, change_id, op) FILTER (op IS NOT NULL) AS edits
        FROM (FROM graph UNION ALL BY NAME FROM counted) GROUP BY ALL)""",
    """ways AS (
        SELECT true AS forward, sub AS here, obj AS there, pred, in_old, edits FROM histories
        UNION ALL SELECT false, obj, sub, pred, in_old, edits FROM histories)""",
    """visited(request_id, pred, forward, asked_at, is_old, node, moved) AS (
        SELECT request_id, preds[1], sub IS NOT NULL, asked_at, unnest([true, false]), coalesce(sub, obj), false
        FROM asked
        UNION SELECT request_id, pred, forward, asked_at, is_old, there, true
        FROM visited JOIN ways USING (pred, forward) WHERE here = node
        AND coalesce([e[2] = 'add' FOR e IN edits IF e[1] <= asked_at AND NOT is_old][-1], in_old))""",
)

BOW_TIE_REACH = build_query(
    """SELECT expr AS pred, s, o, joined IS NOT NULL AS answer,
              coalesce(n_after, 0) AS n_from_s, coalesce(n_before, 0) AS n_to_o
       FROM questions LEFT JOIN (SELECT *, true AS joined FROM closure) USING (expr, s, o)
       LEFT JOIN (SELECT expr, s, count(*) AS n_after FROM closure GROUP BY ALL) USING (expr, s)
       LEFT JOIN (SELECT expr, o, count(*) AS n_before FROM closure GROUP BY ALL) USING (expr, o)""",
    "edges (expr, s, o) AS (SELECT DISTINCT pred, sub, obj FROM link_triples WHERE COLUMNS(*) IS NOT NULL)",
    CLOSURE,
    """questions (expr, s, o) AS (
        SELECT pred, sub, obj FROM link_questions WHERE COLUMNS(*) IS NOT NULL
        UNION SELECT expr, s, s FROM edges UNION SELECT expr, o, o FROM edges)""",
)
