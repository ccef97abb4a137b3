"""DuckDB reference queries for the property path jobs."""

from hopweave.plans.common_sql import (
    CLOSURE,
    zero_or_more_sql,
    chain,
    named,
    one_step,
    build_query,
)


def _zero_or_one_sql(pred: str) -> str:
    return f"(SELECT s, o FROM {one_step(pred)} UNION SELECT node, node FROM nodes)"


def _inverse_sql(pred: str) -> str:
    return f"(SELECT o AS s, s AS o FROM {one_step(pred)})"


PREDICATE_EDGES = build_query(f"FROM {one_step('isA')}")
INVERSE = build_query(f"FROM {_inverse_sql('worksAt')}")
ALTERNATIVE = build_query(f"FROM {one_step('bornIn', 'livesIn')}")
SEQUENCE_2 = build_query(f"FROM {chain(one_step('isA'), one_step('kindOf'))}")
SEQUENCE_3 = build_query(
    f"FROM {chain(one_step('friendWith'), one_step('friendWith'), one_step('worksAt'))}"
)
ZERO_OR_ONE = build_query(f"FROM {_zero_or_one_sql('defersTo')}")
ONE_OR_MORE = build_query(
    "SELECT expr AS pred, s, o FROM closure", named("defersTo", "handsOverTo"), CLOSURE
)
ZERO_OR_MORE = build_query(
    f"FROM {zero_or_more_sql('liesIn')}", named("liesIn"), CLOSURE
)
NEGATED = build_query(
    "SELECT DISTINCT s, o FROM relations WHERE expr NOT IN ('isA', 'calledAs', 'bornIn')"
)
NEGATED_INVERSE = build_query(
    "SELECT DISTINCT o AS s, s AS o FROM relations WHERE expr NOT IN ('isA', 'livesIn')"
)

NEGATED_MIXED = build_query(
    """SELECT s, o FROM relations WHERE expr NOT IN ('isA', 'friendWith')
       UNION SELECT o, s FROM relations WHERE expr NOT IN ('isA', 'worksAt')"""
)

NESTED_PATH = build_query(
    f"FROM {chain(_inverse_sql('ledBy'), 'closure', _zero_or_one_sql('notedFor'))}",
    f"edges AS (SELECT 'up' AS expr, s, o FROM {one_step('unitOf', 'basedIn', 'liesIn')})",
    CLOSURE,
)

ALL_PAIRS = build_query(
    f"""SELECT s, o, a.term AS s_term, b.term AS o_term FROM {chain(one_step("basedIn"), zero_or_more_sql("liesIn"))}
        LEFT JOIN texts a ON s = a.term_id LEFT JOIN texts b ON o = b.term_id""",
    "texts AS (SELECT term_id, coalesce(v.term, t.term) AS term FROM vocabulary v FULL JOIN terms t USING (term_id))",
    named("liesIn"),
    CLOSURE,
)

INSTANCES_OF_CLASS = build_query(
    f"""SELECT DISTINCT s FROM {chain(one_step("isA"), zero_or_more_sql("kindOf"))}
        WHERE o IN (SELECT term_id FROM vocabulary WHERE term = 'http://kg.example/class/Agent')""",
    named("kindOf"),
    CLOSURE,
)

ANCESTOR_ROLLUP = build_query(
    f"""SELECT o AS place, coalesce(born.n, 0) AS n_born, coalesce(living.n, 0) AS n_living
        FROM (SELECT o, count(*) AS n FROM {chain(one_step("bornIn"), zero_or_more_sql("liesIn"))} GROUP BY o) born
        FULL JOIN (SELECT o, count(*) AS n FROM {chain(one_step("livesIn"), zero_or_more_sql("liesIn"))} GROUP BY o) living
        USING (o)""",
    named("liesIn"),
    CLOSURE,
)
