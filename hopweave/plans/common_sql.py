"""Shared common table expressions (CTEs) for the jobs' DuckDB reference queries.

They implement the definitions directly, by enumerating full closures and all paths, and share no logic
with the operators. They provide an independent check on small datasets but do not scale to large ones.
"""

GRAPH = """
graph AS (SELECT DISTINCT sub, pred, obj FROM triples WHERE sub IS NOT NULL AND pred IS NOT NULL AND obj IS NOT NULL),
relations AS (SELECT pred AS expr, sub AS s, obj AS o FROM graph),
nodes AS (SELECT sub AS node FROM graph UNION SELECT obj FROM graph)"""


def sequence_edges_sql(source: str) -> str:
    """Return a query for the edges of all allowed sequences over the relations in ``source``."""
    steps = f"(FROM {source} WHERE expr IN (SELECT predid FROM sequence_preds))"
    two_step_join = f"{steps} a JOIN {steps} b ON a.o = b.s AND a.expr <> b.expr"
    return f"""SELECT a.expr || '/' || b.expr AS expr, a.s, b.o FROM {two_step_join}
        UNION SELECT a.expr || '/' || b.expr || '/' || c.expr, a.s, c.o
        FROM {two_step_join} JOIN {steps} c ON b.o = c.s AND c.expr <> a.expr AND c.expr <> b.expr"""


SEQUENCES = f"""
allowed AS (SELECT * FROM graph WHERE pred IN (SELECT predid FROM sequence_preds)),
sequences AS ({sequence_edges_sql("relations")}),
expressions AS (SELECT * FROM relations UNION ALL SELECT * FROM sequences)"""

N_STEPS = "CAST(len(string_split(expr, '/')) AS INTEGER) AS n_steps"

# CLOSURE, CLUSTERS and PATHS require a table ``edges (expr, s, o)``. Each extends the previous fragment.
CLOSURE = """
closure(expr, s, o) AS (
    SELECT expr, s, o FROM edges
    UNION
    SELECT c.expr, c.s, e.o FROM closure c JOIN edges e ON c.expr = e.expr AND c.o = e.s)"""

CLUSTERS = f"""{CLOSURE},
ends AS (SELECT expr, s AS node FROM edges UNION SELECT expr, o FROM edges),
mutual AS (
    SELECT a.expr, a.s AS node, min(a.o) AS smallest, count(*) AS n
    FROM closure a JOIN closure b ON a.expr = b.expr AND a.s = b.o AND a.o = b.s GROUP BY ALL),
reached AS (SELECT expr, s AS node, count(*) AS n FROM closure GROUP BY ALL),
clusters AS (
    SELECT expr, node, coalesce(smallest, node) AS cluster, smallest IS NOT NULL AS cyclic,
           coalesce(mutual.n, 1) AS cluster_size, coalesce(reached.n, 0) AS n_reachable
    FROM ends LEFT JOIN mutual USING (expr, node) LEFT JOIN reached USING (expr, node)),
cycles AS (SELECT expr, cluster, list(node ORDER BY node) AS members FROM clusters WHERE cyclic GROUP BY ALL),
clustered AS (
    SELECT e.*, a.cluster AS s_cluster, a.cyclic AS s_cyclic, b.cluster AS o_cluster, b.cyclic AS o_cyclic
    FROM edges e JOIN clusters a ON e.expr = a.expr AND e.s = a.node
    JOIN clusters b ON e.expr = b.expr AND e.o = b.node),
links AS (
    SELECT expr, s_cluster AS s, o_cluster AS o, count(*) AS n_edges
    FROM clustered WHERE s_cluster <> o_cluster GROUP BY ALL)"""

PATHS = f"""{CLUSTERS},
walks(expr, s, o, ids) AS (
    SELECT expr, s, o, [s, o] FROM links l WHERE NOT EXISTS (FROM links k WHERE k.expr = l.expr AND k.o = l.s)
    UNION ALL
    SELECT w.expr, w.s, l.o, list_append(ids, l.o) FROM walks w JOIN links l ON w.expr = l.expr AND w.o = l.s),
paths AS (
    SELECT *, array_to_string(ids, ',') AS path, len(ids) - 1 AS hops
    FROM walks w WHERE NOT EXISTS (FROM links k WHERE k.expr = w.expr AND k.s = w.o)),
shapes AS (
    SELECT expr, bool_or(cyclic) AS cyclic, count(*) AS n_nodes, max(cluster_size) AS max_cluster,
           count(*) - (SELECT count(DISTINCT o) FROM edges e WHERE e.expr = c.expr) AS n_sources,
           count(*) - (SELECT count(DISTINCT s) FROM edges e WHERE e.expr = c.expr) AS n_sinks,
           (SELECT coalesce(max(hops), 0) FROM paths p WHERE p.expr = c.expr) AS max_hops,
           (SELECT count(*) FROM edges e WHERE e.expr = c.expr) AS n_edges,
           CAST(sum(n_reachable) AS BIGINT) AS n_pairs
    FROM clusters c GROUP BY expr)"""

CHANGES = """
counted AS (
    SELECT * FROM triple_changes
    WHERE op IN ('add', 'delete') AND changed_at IS NOT NULL
      AND sub IS NOT NULL AND pred IS NOT NULL AND obj IS NOT NULL),
winners AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY sub, pred, obj ORDER BY changed_at DESC, change_id DESC, op DESC) = 1),
new_relations AS (
    (SELECT * FROM relations UNION SELECT pred, sub, obj FROM winners WHERE op = 'add')
    EXCEPT SELECT pred, sub, obj FROM winners WHERE op = 'delete')"""


def build_query(select: str, *ctes: str) -> str:
    """Build a query that can reference ``graph``, ``relations``, ``nodes`` and the given CTEs."""
    return f"WITH RECURSIVE {', '.join([GRAPH, *ctes])}\n{select}"


def named(*exprs: str, source: str = "relations") -> str:
    """Return an ``edges`` CTE that filters ``source`` to the given relations."""
    in_list = ", ".join(f"'{expr}'" for expr in exprs)
    return f"edges AS (SELECT * FROM {source} WHERE expr IN ({in_list}))"


def chainable(source: str = "relations") -> str:
    """Return an ``edges`` CTE with the relations in ``source`` where at least one subject is also an object."""
    link_nodes_sql = (
        f"SELECT expr, s FROM {source} INTERSECT SELECT expr, o FROM {source}"
    )
    return f"edges AS (SELECT * FROM {source} WHERE expr IN (SELECT expr FROM ({link_nodes_sql})))"


def one_step(*preds: str) -> str:
    """Return a subquery for the distinct node pairs directly connected by any of ``preds``."""
    in_list = ", ".join(f"'{pred}'" for pred in preds)
    return f"(SELECT DISTINCT s, o FROM relations WHERE expr IN ({in_list}))"


def zero_or_more_sql(expr: str) -> str:
    """Return a subquery for ``expr*``. Requires the ``closure`` CTE."""
    return f"(SELECT s, o FROM closure WHERE expr = '{expr}' UNION SELECT node, node FROM nodes)"


def chain(path_sql: str, *subqueries: str) -> str:
    """Return a subquery that joins the given subqueries into a sequence path."""
    for subquery in subqueries:
        path_sql = f"(SELECT DISTINCT a.s, b.o FROM {path_sql} a JOIN {subquery} b ON a.o = b.s)"
    return path_sql


def expression_edges_cte(*exprs: str) -> str:
    """Return an ``edges`` CTE for the given predicates and sequences, ignoring the predicate allowlist."""
    selects = [
        f"SELECT '{expr}' AS expr, s, o FROM {chain(*map(one_step, expr.split('/')))}"
        for expr in exprs
    ]
    return f"edges AS ({' UNION ALL '.join(selects)})"
