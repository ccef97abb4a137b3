"""DuckDB reference queries for the Kleene star jobs."""

from hopweave.plans.common_sql import (
    CLOSURE,
    zero_or_more_sql,
    chain,
    expression_edges_cte,
    named,
    one_step,
    build_query,
)


def _pairs_query(path_sql: str, *star_exprs: str) -> str:
    return build_query(
        f"SELECT s, o FROM {path_sql}", expression_edges_cte(*star_exprs), CLOSURE
    )


def _star_query(expr: str) -> str:
    return _pairs_query(zero_or_more_sql(expr), expr)


STAR_FROM_INDEX = _star_query("handsOverTo")
STAR_SHORT_PATHS = _star_query("unitOf")
STAR_LONG_PATHS = _star_query("followedBy")
STAR_CYCLIC = _star_query("friendWith")
STAR_OF_SEQUENCE_2 = _star_query("worksAt/ledBy")
STAR_OF_SEQUENCE_3 = _star_query("worksAt/unitOf/ledBy")
STEP_THEN_STAR = _pairs_query(
    chain(one_step("writtenBy"), zero_or_more_sql("worksAt/ledBy")), "worksAt/ledBy"
)
STAR_THEN_STAR = _pairs_query(
    chain(zero_or_more_sql("admires"), zero_or_more_sql("unitOf")), "admires", "unitOf"
)
STAR_THEN_STEP = _pairs_query(
    chain(zero_or_more_sql("cites"), one_step("writtenBy")), "cites"
)
SEQUENCE_THEN_STAR = _pairs_query(
    chain(one_step("friendWith"), one_step("bornIn"), zero_or_more_sql("liesIn")),
    "liesIn",
)

SEEDED_STAR_FROM_INDEX = build_query(
    "SELECT * FROM reached",
    """reached(pred, s, o) AS (
        SELECT pred, sub, sub FROM start_nodes WHERE pred IS NOT NULL AND sub IS NOT NULL
        UNION
        SELECT r.pred, r.s, g.obj FROM reached r JOIN graph g ON r.pred = g.pred AND r.o = g.sub)""",
)

STAR_WITHOUT_ENTRY = build_query(
    " UNION ALL ".join(
        f"SELECT '{pred}' AS pred, s, o FROM {zero_or_more_sql(pred)}"
        for pred in ("bornOn", "retiredLink", "usedIn")
    ),
    named("bornOn", "retiredLink", "usedIn"),
    CLOSURE,
)

JOIN_PATH_PATTERNS = build_query(
    f"""SELECT job.s AS person, job.o AS org, seat.o AS place, home.s IS NOT NULL AS resident
        FROM {chain(one_step("worksAt"), zero_or_more_sql("unitOf"))} job
        JOIN {chain(one_step("basedIn"), zero_or_more_sql("liesIn"))} seat ON job.o = seat.s
        SEMI JOIN {chain(one_step("bornIn"), zero_or_more_sql("liesIn"))} birth ON job.s = birth.s AND seat.o = birth.o
        LEFT JOIN {chain(one_step("livesIn"), zero_or_more_sql("liesIn"))} home ON job.s = home.s AND seat.o = home.o""",
    named("unitOf", "liesIn"),
    CLOSURE,
)

_SINGLE_PREDICATES = (
    "unitOf",
    "followedBy",
    "friendWith",
    "handsOverTo",
    "linksTo",
    "bornOn",
    "retiredLink",
    "crew(s)_",
)
_SEQUENCES = ("bornIn/notedFor", "notedFor/bornIn/liesIn")
_WORKLOAD = {
    **{f"{pred}*": zero_or_more_sql(pred) for pred in _SINGLE_PREDICATES},
    **{f"({expr})*": zero_or_more_sql(expr) for expr in _SEQUENCES},
    "defersTo/(bornIn/notedFor)*": chain(
        one_step("defersTo"), zero_or_more_sql("bornIn/notedFor")
    ),
    "notedFor*/bornIn*": chain(
        zero_or_more_sql("notedFor"), zero_or_more_sql("bornIn")
    ),
    "notedFor*/bornIn": chain(zero_or_more_sql("notedFor"), one_step("bornIn")),
    "notedFor/bornIn/liesIn*": chain(
        one_step("notedFor"), one_step("bornIn"), zero_or_more_sql("liesIn")
    ),
}

RUN_STAR_WORKLOAD = build_query(
    " UNION ALL ".join(
        f"""SELECT '{path_text}' AS path_text, count(*) AS n_pairs, count(*) FILTER (s = o) AS n_self,
                   count(DISTINCT s) FILTER (s <> o) AS n_starts FROM {path_sql}"""
        for path_text, path_sql in _WORKLOAD.items()
    ),
    expression_edges_cte(
        *_SINGLE_PREDICATES, *_SEQUENCES, "notedFor", "bornIn", "liesIn"
    ),
    CLOSURE,
)
