"""DuckDB reference queries for the derived graph jobs."""

from hopweave.plans.common_sql import CLOSURE, named, build_query

MATERIALIZE_INFERRED_GRAPH = build_query(
    """SELECT s AS sub, expr AS pred, o AS obj,
              CASE WHEN (expr, s, o) IN (SELECT (expr, s, o) FROM relations) THEN 'stated'
                   WHEN (expr, s, o) IN (SELECT (expr, s, o) FROM merged) THEN 'merged' ELSE 'inferred' END AS origin
       FROM (FROM merged UNION FROM closure
             UNION SELECT m.expr, m.s, c.o FROM merged m JOIN closure c
                   ON m.o = c.s AND m.expr = 'isA' AND c.expr = 'kindOf')""",
    """same AS (
        SELECT s, o FROM relations WHERE expr = 'sameEntity'
        UNION SELECT o, s FROM relations WHERE expr = 'sameEntity')""",
    "alike(node, other) AS (SELECT node, node FROM nodes UNION SELECT node, o FROM alike JOIN same ON other = s)",
    "smallest AS (SELECT node, min(other) AS name FROM alike GROUP BY node)",
    """merged AS (
        SELECT DISTINCT expr, a.name AS s, b.name AS o
        FROM relations r JOIN smallest a ON a.node = r.s JOIN smallest b ON b.node = r.o WHERE expr <> 'sameEntity')""",
    named("kindOf", "liesIn", "unitOf", source="merged"),
    CLOSURE,
)

EXPORT_REACHABLE_SUBGRAPH = build_query(
    """SELECT sub, pred, obj, a.text || ' <http://kg.example/p/' || pred || '> ' || b.text || ' .' AS line,
              obj IN (SELECT node FROM selected) AS obj_selected
       FROM graph JOIN written a ON a.node = sub JOIN written b ON b.node = obj
       WHERE sub IN (SELECT node FROM selected)""",
    """selected(expr, node) AS (
        SELECT pred, sub FROM start_nodes WHERE COLUMNS(*) IS NOT NULL
        UNION SELECT r.expr, o FROM selected c JOIN relations r ON c.expr = r.expr AND node = s)""",
    """written AS (
        SELECT node, coalesce(v.term, t.term) AS known,
               CASE WHEN known IS NULL THEN '_:id' || node WHEN known[1] = '"' OR known[:2] = '_:' THEN known
                    ELSE '<' || known || '>' END AS text
        FROM nodes LEFT JOIN vocabulary v ON v.term_id = node LEFT JOIN terms t ON t.term_id = node)""",
)
