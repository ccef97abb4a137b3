"""DuckDB reference queries for the profiling jobs."""

from hopweave.plans.common_sql import N_STEPS, SEQUENCES, chainable, build_query

_NODE_ROLE_CTES = """
subjects AS (SELECT DISTINCT pred, sub AS node FROM graph),
objects AS (SELECT DISTINCT pred, obj AS node FROM graph),
sources AS (FROM subjects EXCEPT FROM objects),
sinks AS (FROM objects EXCEPT FROM subjects)"""

LIST_PREDICATES = build_query("SELECT DISTINCT pred FROM graph")
IS_CHAINABLE = build_query(
    "SELECT DISTINCT pred, pred IN (SELECT expr FROM edges) AS chainable FROM graph",
    chainable(),
)
SOURCE_NODES = build_query("FROM sources", _NODE_ROLE_CTES)
SINK_NODES = build_query("FROM sinks", _NODE_ROLE_CTES)

PREDICATE_PROFILE = build_query(
    """SELECT pred, count(*) AS n_triples, count(DISTINCT sub) AS n_subjects, count(DISTINCT obj) AS n_objects,
              (SELECT count(*) FROM sources WHERE sources.pred = graph.pred) AS n_sources,
              (SELECT count(*) FROM sinks WHERE sinks.pred = graph.pred) AS n_sinks,
              pred IN (SELECT expr FROM edges) AS chainable
       FROM graph GROUP BY pred""",
    _NODE_ROLE_CTES,
    chainable(),
)

GRAPH_NODES = build_query(
    """SELECT node, (SELECT count(*) FROM graph WHERE sub = node) AS n_out,
              (SELECT count(*) FROM graph WHERE obj = node) AS n_in FROM nodes"""
)

BOUNDARY_EDGES = build_query(
    """SELECT pred, s, o, 'source' AS side FROM edges JOIN sources ON expr = pred AND s = node
       UNION ALL SELECT pred, s, o, 'sink' FROM edges JOIN sinks ON expr = pred AND o = node""",
    _NODE_ROLE_CTES,
    chainable(),
)

INTERIOR_EDGES = build_query(
    """SELECT expr AS pred, s, o FROM relations
       SEMI JOIN objects a ON expr = a.pred AND s = a.node SEMI JOIN subjects b ON expr = b.pred AND o = b.node""",
    _NODE_ROLE_CTES,
)

PREDICATE_ADJACENCY = build_query(
    """SELECT first_pred, second_pred, count(*) AS n_nodes, CAST(sum(n) AS BIGINT) AS n_walks, max(n) AS max_walks
       FROM (SELECT a.pred AS first_pred, b.pred AS second_pred, a.obj, count(*) AS n
             FROM graph a JOIN graph b ON a.obj = b.sub GROUP BY ALL)
       GROUP BY ALL"""
)

CANDIDATE_SEQUENCES = build_query(
    """SELECT array_to_string(steps, '/') AS expr, steps, CAST(len(steps) AS INTEGER) AS n_steps
       FROM lists WHERE len(steps) > 1""",
    "listed AS (SELECT DISTINCT predid FROM sequence_preds WHERE predid IS NOT NULL)",
    """lists(steps) AS (
        SELECT [predid] FROM listed
        UNION ALL
        SELECT list_append(steps, predid) FROM lists JOIN listed ON NOT list_contains(steps, predid)
        WHERE len(steps) < 3)""",
)

CHAINABLE_SEQUENCES = build_query(
    f"""SELECT expr, {N_STEPS}, (SELECT count(*) FROM sequences WHERE sequences.expr = meeting.expr) AS n_edges,
               count(*) AS n_links
        FROM (SELECT expr, s FROM sequences INTERSECT SELECT expr, o FROM sequences) meeting GROUP BY expr""",
    SEQUENCES,
)
