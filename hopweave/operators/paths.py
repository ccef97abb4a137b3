"""Fixed-length property paths and their query forms.

Every path is a set of pairs ``(s, o)``, so paths compose by calling one function on the result of
another. Unknown predicates and nodes never raise errors. See ``closure`` and ``stars`` for repetition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import union_all
from hopweave.operators.hubs import Fanout
from hopweave.sources.scratch import materialize

Node = int | str


def predicate_relations(
    triples: DataFrame, predicates: Sequence[str] | None = None
) -> DataFrame:
    """Convert triples to edges ``(expr, s, o)``, one relation per predicate, optionally limited to ``predicates``."""
    if predicates is not None:
        triples = triples.filter(F.col("pred").isin(*predicates))
    return triples.selectExpr("pred AS expr", "sub AS s", "obj AS o")


def filter_relations(edges: DataFrame, relation_names: DataFrame) -> DataFrame:
    """Return the rows of ``edges`` whose ``expr`` occurs in ``relation_names``.

    The names are materialized first so that Spark sees their small size and filters without shuffling the edges.
    """
    return edges.join(
        materialize(relation_names.select("expr").distinct()), "expr", "left_semi"
    )


def as_relation(pairs: DataFrame, expr: str) -> DataFrame:
    """Label ``pairs`` as the edges of the relation ``expr``."""
    return pairs.withColumn("expr", F.lit(expr)).select("expr", "s", "o")


def step(triples: DataFrame, *predicates: str) -> DataFrame:
    """Evaluate ``p`` or ``p|q|...`` in one scan, matching a single edge with any of the predicates."""
    return predicate_relations(triples, predicates).select("s", "o").distinct()


def inverse(path: DataFrame) -> DataFrame:
    """Evaluate ``^p`` by swapping ``s`` and ``o``. Other columns, such as ``expr``, are preserved."""
    swap_exprs = {"s": "o AS s", "o": "s AS o"}
    return path.selectExpr(*(swap_exprs.get(column, column) for column in path.columns))


def alternative(*paths: DataFrame) -> DataFrame:
    """Evaluate ``p|q|...`` as the deduplicated union of the paths."""
    return union_all(paths).distinct()


def sequence(first: DataFrame, *rest: DataFrame) -> DataFrame:
    """Evaluate ``p/q/...``. Walks may revisit nodes and edges; pairs are deduplicated after every step."""
    for path in rest:
        joined = Fanout(path.selectExpr("s AS via", "o"), ["via"]).join(
            first.selectExpr("s", "o AS via")
        )
        first = joined.select("s", "o").distinct()
    return first


def steps(triples: DataFrame, *predicates: str) -> DataFrame:
    """Evaluate ``p/q/...`` over plain predicates."""
    return sequence(*(step(triples, predicate) for predicate in predicates))


def negated(
    triples: DataFrame, forward: Sequence[str] = (), backward: Sequence[str] = ()
) -> DataFrame:
    """Evaluate ``!(p|^q)``: one forward edge not in ``forward``, or one backward edge not in ``backward``.

    This selects edges with other predicates; it is not the complement of a set of pairs. A direction
    with no listed predicates contributes no rows.
    """

    def exclude_predicates(predicates: Sequence[str]) -> DataFrame:
        filtered_triples = (
            triples.filter(~F.col("pred").isin(*predicates))
            if predicates
            else triples.limit(0)
        )
        return filtered_triples.selectExpr("sub AS s", "obj AS o")

    return alternative(
        exclude_predicates(forward), inverse(exclude_predicates(backward))
    )


def graph_nodes(triples: DataFrame) -> DataFrame:
    """Return ``(node)`` for every subject and object: the matches of a zero-length path with both ends unbound."""
    return triples.selectExpr("explode(array(sub, obj)) AS node").distinct()


def zero_or_one(path: DataFrame, nodes: DataFrame) -> DataFrame:
    """Evaluate ``p?``, where the zero-length path pairs each of ``nodes`` with itself.

    ``nodes`` must be distinct and contain every subject of ``path``. To query a node outside the graph,
    add it to ``nodes`` so that it also matches itself.
    """
    return path.filter("s <> o").unionByName(nodes.selectExpr("node AS s", "node AS o"))


def then_zero_or_one(first: DataFrame, path: DataFrame) -> DataFrame:
    """Evaluate ``first/p?`` without generating a self-pair for every node in the graph."""
    return alternative(first, sequence(first, path))


def ask(path: DataFrame, sub: Node, obj: Node) -> DataFrame:
    """Return one row ``(answer)`` indicating whether the path connects ``sub`` to ``obj``."""
    return path.filter((F.col("s") == sub) & (F.col("o") == obj)).selectExpr(
        "count(*) > 0 AS answer"
    )


def objects_of(path: DataFrame, sub: Node) -> DataFrame:
    """Return ``(o)`` for the nodes that the path reaches from ``sub``."""
    return path.filter(F.col("s") == sub).select("o")


def subjects_of(path: DataFrame, obj: Node) -> DataFrame:
    """Return ``(s)`` for the nodes from which the path reaches ``obj``."""
    return path.filter(F.col("o") == obj).select("s")
