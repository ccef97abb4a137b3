"""DuckDB reference queries for the edit jobs."""

from hopweave.plans.common_sql import (
    CHANGES,
    CLOSURE,
    SEQUENCES,
    chainable,
    sequence_edges_sql,
    build_query,
)

MERGE_TRIPLE_CHANGES = build_query(
    """SELECT s AS sub, expr AS pred, o AS obj,
              CASE WHEN w.op IS NULL THEN 'untouched' WHEN g.pred IS NULL THEN 'inserted'
                   ELSE 'confirmed' END AS origin,
              make_timestamp(epoch_us(changed_at)) AS changed_at
       FROM new_relations LEFT JOIN winners w ON (s, expr, o) = (w.sub, w.pred, w.obj)
       LEFT JOIN graph g ON (s, expr, o) = (g.sub, g.pred, g.obj)""",
    CHANGES,
)

REFRESH_STALE_INDEXES = build_query(
    """SELECT pred,
              CASE WHEN pred NOT IN (FROM was_chainable) THEN 'created'
                   WHEN pred NOT IN (SELECT expr FROM edges) THEN 'dropped'
                   WHEN pred IN (SELECT expr FROM differing) THEN 'rebuilt' ELSE 'kept' END AS outcome,
              (SELECT count(*) FROM new_relations WHERE expr = pred) AS n_edges,
              (SELECT nullif(count(*), 0) FROM closure WHERE expr = pred) AS n_pairs
       FROM (FROM was_chainable UNION SELECT expr FROM edges)""",
    CHANGES,
    chainable("new_relations"),
    CLOSURE,
    "was_chainable AS (SELECT DISTINCT a.pred FROM graph a JOIN graph b ON a.pred = b.pred AND a.obj = b.sub)",
    "differing AS ((FROM relations EXCEPT FROM new_relations) UNION ALL (FROM new_relations EXCEPT FROM relations))",
)

REFRESH_SEQUENCE_INDEXES = build_query(
    """SELECT name AS expr,
              CASE WHEN name NOT IN (FROM was_chainable) THEN 'created'
                   WHEN name NOT IN (SELECT e.expr FROM edges e) THEN 'dropped'
                   WHEN name IN (SELECT d.expr FROM differing d) THEN 'rebuilt' ELSE 'kept' END AS outcome,
              (SELECT count(*) FROM new_sequences n WHERE n.expr = name) AS n_edges,
              (SELECT nullif(count(*), 0) FROM closure c WHERE c.expr = name) AS n_pairs
       FROM (FROM was_chainable UNION SELECT expr FROM edges)""",
    CHANGES,
    SEQUENCES,
    f"new_sequences AS ({sequence_edges_sql('new_relations')})",
    chainable("new_sequences"),
    CLOSURE,
    """was_chainable AS (
        SELECT DISTINCT expr AS name FROM (SELECT expr, s FROM sequences INTERSECT SELECT expr, o FROM sequences))""",
    "differing AS ((FROM sequences EXCEPT FROM new_sequences) UNION ALL (FROM new_sequences EXCEPT FROM sequences))",
)

CLOSURE_DELTA = build_query(
    "SELECT s, o, min(expr) AS effect FROM closure GROUP BY s, o HAVING count(*) = 1",
    CHANGES,
    """edges AS (
        SELECT 'lost' AS expr, s, o FROM relations WHERE relations.expr = 'defersTo'
        UNION ALL SELECT 'gained', s, o FROM new_relations WHERE expr = 'defersTo')""",
    CLOSURE,
)
