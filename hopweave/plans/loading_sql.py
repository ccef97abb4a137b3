"""DuckDB reference queries for the loading jobs."""

from hopweave.plans.common_sql import CLOSURE, build_query

# RE2 patterns for N-Triples terms. Unicode classes approximate the grammar's character ranges for blank node labels.
_CODE_POINT = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_IRI = rf'<[A-Za-z][A-Za-z0-9+.-]*:(?:[^\x00-\x20<>"{{}}|^`\\]|{_CODE_POINT})*>'
_BLANK = r"_:[\pL0-9_:](?:[\pL\pM0-9_:.-]*[\pL\pM0-9_:-])?"
_LITERAL = rf'"(?:[^"\\\n\r]|\\[tbnrf"\x27\\]|{_CODE_POINT})*"(?:\^\^{_IRI}|@[A-Za-z]+(?:-[A-Za-z0-9]+)*)?'
_LINE = rf"^[ \t]*({_IRI}|{_BLANK})[ \t]*({_IRI})[ \t]*({_IRI}|{_BLANK}|{_LITERAL})[ \t]*\.[ \t]*(?:#[^\n\r]*)?\r?$"

STATEMENTS = rf"""
matched AS (
    SELECT *, regexp_extract(raw_line, '{_LINE}', ['sub', 'pred', 'obj']) AS found,
           coalesce(regexp_matches(raw_line, '^[ \t\r]*(#|$)'), true) AS skipped,
           coalesce(found['sub'] <> '', false) AS good
    FROM dump_lines),
stated AS (
    SELECT line_id, trim(found.sub, '<>') AS sub, trim(found.pred, '<>') AS pred,
           if(found.obj LIKE '<%', trim(found.obj, '<>'), found.obj) AS obj
    FROM matched WHERE good)"""

SCAN_TRIPLES = build_query(
    "SELECT sub, pred, obj, count(*) AS n_copies FROM triples NATURAL JOIN graph GROUP BY ALL"
)

SCAN_PREDICATES = build_query(
    """SELECT DISTINCT predid AS pred, (SELECT count(*) FROM graph WHERE graph.pred = predid) AS n_triples
       FROM sequence_preds WHERE predid IS NOT NULL"""
)

LOAD_NTRIPLES = build_query(
    "SELECT sub, pred, obj, count(*) AS n_lines FROM stated GROUP BY ALL", STATEMENTS
)

NTRIPLES_FILE_REPORT = build_query(
    """SELECT file_name, count(*) AS n_lines, count(*) FILTER (good) AS n_good,
              count(*) FILTER (good AND line_id NOT IN (SELECT min(line_id) FROM stated GROUP BY sub, pred, obj))
                  AS n_repeats,
              count(*) FILTER (skipped) AS n_skipped, count(*) FILTER (NOT good AND NOT skipped) AS n_malformed,
              min(line_id) FILTER (NOT good AND NOT skipped) AS first_malformed
       FROM matched GROUP BY file_name""",
    STATEMENTS,
)

DUMP_TO_STAR_ANSWERS = build_query(
    "SELECT s, o FROM closure UNION SELECT sub, sub FROM stated UNION SELECT obj, obj FROM stated",
    STATEMENTS,
    "edges AS (SELECT pred AS expr, sub AS s, obj AS o FROM stated WHERE pred = 'http://dump.example/p/narrowerThan')",
    CLOSURE,
)
