"""Batch evaluation of a table of path requests.

A request is ``(request_id, path_kind, preds, inverse_preds, sub, obj)``; a null endpoint is unbound. With
``p`` the first of ``preds``, the kinds are ``inverse`` (``^p``), ``zero_or_one`` (``p?``),
``one_or_more`` (``p+``), ``zero_or_more`` (``p*``), ``alternative`` and ``sequence`` (over all of
``preds``) and ``negated`` (forward edges not in ``preds``, backward edges not in ``inverse_preds``).
Unknown kinds, unknown predicates and null list entries match nothing.

Paths are represented as rows, so the number of Spark jobs does not depend on the number of requests. Closures
are looked up in ``index`` if one is given and covers the predicate. Otherwise a request with a bound endpoint is
answered by a search from that node, and only those with both endpoints unbound need an index built on demand.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.concurrency import run_together
from hopweave.frames import filter_by_keys, allow_skew_split, union_all
from hopweave.operators.boundary import link_nodes
from hopweave.operators.condensation import distinct_edges
from hopweave.operators.hubs import Fanout
from hopweave.operators.iteration import PartialResults
from hopweave.operators.paths import graph_nodes, filter_relations, predicate_relations
from hopweave.operators.profile import edge_counts
from hopweave.operators.reach_index import ReachIndex, build_index
from hopweave.operators.relays import build_layered_relations
from hopweave.operators.search import connected, number_seeds, reachable
from hopweave.sources.scratch import ScratchTable, materialize_dataframes, materialize

# Returns the distinct edges that match the given ``(expr, s, o)`` pairs.
EdgeLookup = Callable[[DataFrame], DataFrame]

IS_CLOSURE = "path_kind IN ('one_or_more', 'zero_or_more')"
ALLOWS_ZERO = "path_kind IN ('zero_or_one', 'zero_or_more')"
FIRST_PRED = "get(preds, 0)"
_VIA = ["via", "expr"]

# Whether a single-edge request matches an edge with predicate ``pred`` and direction flag ``forward``.
_ACCEPTS_EDGE = f"""CASE path_kind
    WHEN 'inverse' THEN NOT forward AND pred = {FIRST_PRED}
    WHEN 'zero_or_one' THEN forward AND pred = {FIRST_PRED}
    WHEN 'alternative' THEN forward AND array_position(preds, pred) > 0
    WHEN 'negated' THEN size(if(forward, preds, inverse_preds)) > 0
        AND array_position(if(forward, preds, inverse_preds), pred) = 0
END"""
_IS_ONE_EDGE = "path_kind IN ('inverse', 'zero_or_one', 'alternative', 'negated')"
_IS_SEQUENCE = "path_kind = 'sequence' AND size(preds) > 0"


def _select_requests(requests: DataFrame, endpoint_filter: str) -> DataFrame:
    return materialize(
        requests.filter(endpoint_filter)
        .select("request_id", "path_kind", "preds", "inverse_preds", "sub", "obj")
        .distinct()
    )


def _bidirectional_edges(triples: DataFrame) -> DataFrame:
    """Return ``(sub, pred, obj, forward)`` for each edge in both directions."""
    return triples.selectExpr(
        "pred", "stack(2, sub, obj, true, obj, sub, false) AS (sub, obj, forward)"
    )


def _filter_requested_rows(
    df: DataFrame, asked: DataFrame, keys: list[str]
) -> ScratchTable:
    """Return the rows of ``df`` whose ``keys`` occur in ``asked``, deduplicated so joins do not multiply duplicates."""
    return ScratchTable(allow_skew_split(filter_by_keys(df, asked, keys)).distinct())


def _advance_one_step(frontier: DataFrame, triples: DataFrame) -> DataFrame:
    """Advance materialized rows from their node ``o`` along the first of their remaining predicates ``todo``."""
    next_step_cols = [
        "o AS via",
        "get(todo, 0) AS expr",
        "slice(todo, 2, size(todo)) AS todo",
    ]
    pending = frontier.filter("size(todo) > 0").selectExpr(
        "* EXCEPT (o, todo)", *next_step_cols
    )
    edges = _filter_requested_rows(
        predicate_relations(triples).withColumnRenamed("s", "via"), pending, _VIA
    )
    return (
        Fanout(edges.rows, _VIA, edges.count)
        .join(pending)
        .drop("via", "expr")
        .distinct()
    )


def _follow_sequences(
    requests: DataFrame, triples: DataFrame, *start: str
) -> DataFrame:
    """Evaluate the sequence requests with one shared join per step.

    The ``start`` columns include a node ``o`` and the predicates ``todo``. In the result, ``o`` is the final node.
    """
    sequences = requests.filter(_IS_SEQUENCE)
    completed = PartialResults(keeping="size(todo) = 0")
    frontier = completed.add(
        ScratchTable(sequences.selectExpr(*start), counting="size(todo) > 0")
    )
    while frontier.count:
        frontier = completed.add(
            ScratchTable(
                _advance_one_step(frontier.rows, triples), counting="size(todo) > 0"
            )
        )
    return completed.merge().drop("todo")


def _unindexed(
    df: DataFrame, triples: DataFrame, index: ReachIndex | None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``df`` whose predicate ``expr`` is not indexed, and the edges of those predicates."""
    missing_preds = df.select("expr").distinct()
    if index is not None:
        missing_preds = missing_preds.join(
            index.members.select("expr").distinct(), "expr", "left_anti"
        )
    missing_preds = materialize(missing_preds)
    return df.join(missing_preds, "expr", "left_semi"), predicate_relations(
        triples
    ).join(missing_preds, "expr", "left_semi")


def closure_answers(
    requests: DataFrame, index: ReachIndex, edge_lookup: EdgeLookup | None = None
) -> DataFrame:
    """Return ``(request_id, pred, answer)`` for the ``p+`` and ``p*`` requests with both endpoints bound.

    ``edge_lookup`` supplies the edges of the predicates that ``index`` omits because they are not chainable.
    """
    pair_keys = ["s", "o", "expr"]
    queries = requests.filter(f"{IS_CLOSURE} AND sub IS NOT NULL AND obj IS NOT NULL")
    queries = queries.selectExpr(
        "request_id", "path_kind", f"{FIRST_PRED} AS expr", "sub AS s", "obj AS o"
    ).distinct()
    results = index.connects(queries)
    is_connected = "connected"
    if edge_lookup is not None:
        direct_edges = edge_lookup(queries).selectExpr(*pair_keys, "true AS direct")
        results = results.join(direct_edges, pair_keys, "left")
        is_connected = "connected OR direct IS NOT NULL"
    return results.selectExpr(
        "request_id",
        "expr AS pred",
        f"{is_connected} OR ({ALLOWS_ZERO} AND s = o) AS answer",
    )


def reach_report(queries: DataFrame, index: ReachIndex) -> DataFrame:
    """Return ``(expr, s, o, answer, n_from_s, n_to_o)`` for each distinct ``p+`` query from ``s`` to ``o``.

    The counts are the nodes reachable from ``s`` and those that reach ``o``; 0 for entries missing from the index.
    """
    report = index.connects(allow_skew_split(queries.distinct())).selectExpr(
        "expr", "s", "o", "connected AS answer"
    )
    for view, endpoint, count_col in (
        (index, "s", "n_from_s"),
        (index.reversed(), "o", "n_to_o"),
    ):
        with_counts = report.join(
            view.reach_counts().withColumnRenamed("node", endpoint),
            [endpoint, "expr"],
            "left",
        )
        report = with_counts.selectExpr(
            *report.columns, f"coalesce(n_reachable, 0) AS {count_col}"
        )
    return report


def ask(
    requests: DataFrame, triples: DataFrame, index: ReachIndex | None = None
) -> DataFrame:
    """Return ``(request_id, answer)`` for the requests with both endpoints bound."""
    queries = _select_requests(requests, "sub IS NOT NULL AND obj IS NOT NULL")
    prefix_cols = [
        "sub AS o",
        "slice(preds, 1, size(preds) - 1) AS todo",
        "element_at(preds, -1) AS pred",
    ]

    def match_fixed_length_paths() -> DataFrame:
        one_edge = queries.filter(_IS_ONE_EDGE)
        pair_keys = ["sub", "obj"]
        triple_keys = ["sub", "obj", "pred"]
        # The last step of a sequence is looked up between two known nodes, so it never fans out.
        last_steps = _follow_sequences(
            queries, triples, "request_id", "obj", *prefix_cols
        ).withColumnRenamed("o", "sub")
        matches = [
            queries.filter(f"{ALLOWS_ZERO} AND sub = obj"),
            one_edge.join(
                _filter_requested_rows(
                    _bidirectional_edges(triples), one_edge, pair_keys
                ).rows,
                pair_keys,
            ).filter(_ACCEPTS_EDGE),
            last_steps.join(
                _filter_requested_rows(triples, last_steps, triple_keys).rows,
                triple_keys,
            ),
        ]
        return materialize(
            union_all(
                match.selectExpr("request_id", "true AS answer") for match in matches
            )
        )

    def match_closures() -> DataFrame:
        pair_keys = ["s", "o", "expr"]
        closure_queries = queries.filter(IS_CLOSURE).selectExpr(
            "request_id", f"{FIRST_PRED} AS expr", "sub AS s", "obj AS o"
        )
        unindexed_pairs, edges = _unindexed(
            closure_queries.select(*pair_keys).distinct(), triples, index
        )
        matches = [
            closure_queries.join(
                connected(number_seeds(unindexed_pairs), edges), pair_keys
            )
        ]
        matches += (
            []
            if index is None
            else [index.connects(closure_queries).filter("connected")]
        )
        return union_all(
            match.selectExpr("request_id", "true AS answer") for match in matches
        )

    partial_answers = run_together(
        queries.sparkSession, match_fixed_length_paths, match_closures
    )
    partial_answers.append(queries.selectExpr("request_id", "false AS answer"))
    return (
        union_all(partial_answers)
        .groupBy("request_id")
        .agg(F.expr("bool_or(answer) AS answer"))
    )


def _fixed_length_objects(asked: DataFrame, triples: DataFrame) -> DataFrame:
    one_edge = asked.filter(_IS_ONE_EDGE).drop("obj")
    incident_edges = _filter_requested_rows(
        _bidirectional_edges(triples), one_edge, ["sub"]
    ).rows
    # Match the distinct labels at each node first, so a request is never joined to hub edges that it would reject.
    labels = one_edge.join(
        incident_edges.select("sub", "pred", "forward").distinct(), "sub"
    ).filter(_ACCEPTS_EDGE)
    answers = [
        asked.filter(ALLOWS_ZERO).selectExpr("request_id", "sub AS o"),
        labels.join(incident_edges, ["sub", "pred", "forward"]).selectExpr(
            "request_id", "obj AS o"
        ),
        _follow_sequences(asked, triples, "request_id", "sub AS o", "preds AS todo"),
    ]
    return union_all(answers)


def _repeated_objects(
    asked: DataFrame, triples: DataFrame, index: ReachIndex | None
) -> DataFrame:
    closure_queries = asked.filter(IS_CLOSURE).selectExpr(
        "request_id", f"{FIRST_PRED} AS expr", "sub AS s"
    )
    unindexed_starts, edges = _unindexed(
        closure_queries.select("expr", "s").distinct(), triples, index
    )
    matches = [
        Fanout(closure_queries, ["s", "expr"]).join(
            reachable(number_seeds(unindexed_starts), edges)
        )
    ]
    matches += (
        []
        if index is None
        else [index.follow(closure_queries.withColumnRenamed("s", "o"))]
    )
    return union_all(match.select("request_id", "o") for match in matches)


def _objects(
    asked: DataFrame, triples: DataFrame, index: ReachIndex | None
) -> DataFrame:
    jobs = partial(_fixed_length_objects, asked, triples), partial(
        _repeated_objects, asked, triples, index
    )
    return union_all(run_together(asked.sparkSession, *jobs)).distinct()


def objects_of(
    requests: DataFrame, triples: DataFrame, index: ReachIndex | None = None
) -> DataFrame:
    """Return ``(request_id, o)`` for the requests that bind only ``sub``."""
    return _objects(
        _select_requests(requests, "sub IS NOT NULL AND obj IS NULL"), triples, index
    )


def subjects_of(
    requests: DataFrame, triples: DataFrame, index: ReachIndex | None = None
) -> DataFrame:
    """Return ``(request_id, s)`` for the requests that bind only ``obj``, by searching the reversed graph."""
    queries = _select_requests(requests, "sub IS NULL AND obj IS NOT NULL")
    preds_expr = "if(path_kind = 'sequence', reverse(preds), preds) AS preds"
    return _objects(
        queries.selectExpr(
            "request_id", "path_kind", preds_expr, "inverse_preds", "obj AS sub"
        ),
        triples.selectExpr("obj AS sub", "pred", "sub AS obj"),
        index and index.reversed(),
    ).withColumnRenamed("o", "s")


def _count_pair_bitmaps(triples: DataFrame, pred_names: list[str]) -> DataFrame:
    """Count unordered node pairs per label bitmap as ``(masks, loop, count)``; ``masks`` maps word index to bits.

    The predicate at 1-based position ``n`` of ``pred_names`` uses bit ``2 * n`` forwards and ``2 * n + 1`` backwards.
    Unlisted predicates share ``n = 0``.
    """
    indexed_names = triples.sparkSession.range(1).select(
        F.posexplode(F.lit(pred_names).cast("array<string>"))
    )
    pred_ids = indexed_names.selectExpr("col AS pred", "pos + 1 AS n")
    pair_cols = "least(sub, obj) AS low", "greatest(sub, obj) AS high"
    bits = triples.join(F.broadcast(pred_ids), "pred", "left").selectExpr(
        *pair_cols, "2 * nvl(n, 0) + int(sub > obj) AS bit"
    )
    words = bits.groupBy("low", "high", F.expr("bit DIV 64 AS word"))
    masks = words.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask"))
    if 2 * len(pred_names) + 1 < 64:
        counts = masks.groupBy("word", "mask", F.expr("low = high AS loop")).count()
        return counts.selectExpr("map(word, mask) AS masks", "loop", "count")
    bitmaps = masks.groupBy("low", "high").agg(
        F.expr("sort_array(collect_list(struct(word, mask))) AS words")
    )
    counts = bitmaps.groupBy("words", F.expr("low = high AS loop")).count()
    return counts.selectExpr("map_from_entries(words) AS masks", "loop", "count")


def _count_label_sets(triples: DataFrame, paths: DataFrame) -> DataFrame:
    """Count ordered node pairs per set of ``(pred, forward)`` edge labels, returning ``(labels, loop, count)``.

    Predicates not referenced by ``paths`` are interchangeable, so they all map to null. A set holds each
    predicate at most twice. Pairs are grouped in one direction only and then reversed.
    """
    referenced_preds = union_all(
        paths.selectExpr(f"explode({column}) AS pred")
        for column in ("preds", "inverse_preds")
    )
    pred_names = [row.pred for row in referenced_preds.dropna().distinct().collect()]
    counts = _count_pair_bitmaps(triples, pred_names).withColumn(
        "names", F.lit(pred_names).cast("array<string>")
    )
    set_bits = "transform(filter(sequence(0, 63), i -> getbit(word.value, i) = 1), i -> 64 * word.key + i)"
    label = "struct(get(names, int(bit DIV 2) - 1) AS pred, bit % 2 = 0 AS forward)"
    labels = f"transform(flatten(transform(map_entries(masks), word -> {set_bits})), bit -> {label}) AS labels"
    reversed_labels = "transform(labels, label -> struct(label.pred AS pred, NOT label.forward AS forward))"
    both_directions = f"if(loop, array(concat(labels, {reversed_labels})), array(labels, {reversed_labels}))"
    return (
        counts.selectExpr(labels, "loop", "count")
        .selectExpr(f"explode({both_directions}) AS labels", "loop", "count")
        .groupBy(F.expr("sort_array(labels) AS labels"), "loop")
        .agg(F.expr("sum(count) AS count"))
    )


def _one_edge_counts(paths: DataFrame, triples: DataFrame) -> DataFrame:
    """Return partial counts ``(path, n)`` that sum to the number of pairs matching each single-edge path.

    The graph is scanned once regardless of the number of paths, which are joined only to its label sets.
    """
    label_sets = materialize(
        _count_label_sets(triples, paths.filter(_IS_ONE_EDGE))
    ).selectExpr("*", "inline(labels)")
    one_edge = paths.filter(_IS_ONE_EDGE).selectExpr(
        "*", "explode(array(true, false)) AS forward"
    )
    label_matches = one_edge.selectExpr(
        "*",
        "explode(array_distinct(if(path_kind = 'negated' AND NOT forward, inverse_preds, preds))) AS pred",
    ).join(label_sets, ["pred", "forward"])
    # The self-loops of p? are already counted as zero-length paths.
    accepted = label_matches.filter(_ACCEPTS_EDGE).filter(
        f"NOT (loop AND {ALLOWS_ZERO})"
    )
    accepted = (
        accepted.select("path", "labels", "loop", "count")
        .distinct()
        .selectExpr("path", "count AS n")
    )

    # A negated set matches the pairs with a label in a direction it uses, minus those with only excluded labels.
    direction_flags = [
        "coalesce(size(preds) > 0, false) AS forwards",
        "coalesce(size(inverse_preds) > 0, false) AS backwards",
    ]
    direction_totals = (
        label_sets.selectExpr(
            "*", "stack(2, forward, NOT forward, true, true) AS (forwards, backwards)"
        )
        .select("labels", "loop", "count", "forwards", "backwards")
        .distinct()
        .groupBy("forwards", "backwards")
        .agg(F.expr("sum(count) AS n"))
    )
    is_negated = "path_kind = 'negated'"
    candidates = (
        paths.filter(is_negated)
        .selectExpr("path", *direction_flags)
        .join(direction_totals, ["forwards", "backwards"])
    )
    excluded = (
        label_matches.filter(is_negated)
        .selectExpr("path", "labels", "loop", "count", *direction_flags)
        .groupBy("path", "labels", "loop", "count", "forwards", "backwards")
        .agg(F.expr("count(*) AS n_listed"))
        .filter(
            "n_listed = size(filter(labels, label -> if(label.forward, forwards, backwards)))"
        )
    )
    return union_all(
        [
            accepted,
            candidates.select("path", "n"),
            excluded.selectExpr("path", "-count AS n"),
        ]
    )


def _sequence_counts(paths: DataFrame, triples: DataFrame) -> DataFrame:
    """Return the pair count ``(path, n)`` of each sequence, without cross joining a hub's start and end nodes."""
    sequences = paths.filter(_IS_SEQUENCE)
    referenced_preds = sequences.selectExpr("explode(preds) AS expr")
    edges = distinct_edges(
        filter_relations(predicate_relations(triples), referenced_preds)
    ).rows
    filtered_triples = edges.selectExpr("s AS sub", "expr AS pred", "o AS obj")
    relations = build_layered_relations(
        filtered_triples, sequences.selectExpr("path AS expr", "preds AS steps")
    )
    return relations.edge_counts().toDF("path", "n")


def _closure_counts(
    paths: DataFrame, triples: DataFrame, index: ReachIndex | None
) -> DataFrame:
    """Return pair counts ``(path, n)`` for ``p+`` and ``p*``, excluding zero-length paths.

    The closure of a non-chainable predicate is just its edges.
    """
    closure_paths = paths.filter(IS_CLOSURE).selectExpr(
        "path", "path_kind", f"{FIRST_PRED} AS expr"
    )
    _, edges = _unindexed(closure_paths, triples, index)
    chainable = ScratchTable(link_nodes(edges).select("expr").distinct())
    indexes = [] if index is None else [index]
    indexes += (
        [build_index(edges.join(chainable.rows, "expr"))] if chainable.count else []
    )
    non_chainable_counts = edge_counts(
        edges.join(chainable.rows, "expr", "left_anti").distinct()
    )
    sizes = [
        non_chainable_counts.selectExpr("expr", "n_edges AS n_other", "0L AS n_self")
    ]
    sizes += [reach_index.pair_totals() for reach_index in indexes]
    return closure_paths.join(union_all(sizes), "expr").selectExpr(
        "path", f"n_other + if({ALLOWS_ZERO}, 0, n_self) AS n"
    )


def pair_counts(
    requests: DataFrame, triples: DataFrame, index: ReachIndex | None = None
) -> DataFrame:
    """Return ``(request_id, n_pairs)`` for requests with both endpoints unbound. Identical paths are evaluated once."""
    queries = _select_requests(requests, "sub IS NULL AND obj IS NULL")
    queries = queries.selectExpr(
        "*", "to_json(struct(path_kind, preds, inverse_preds)) AS path"
    )
    paths = materialize(
        queries.select("path", "path_kind", "preds", "inverse_preds").distinct()
    )
    partial_counts = run_together(
        queries.sparkSession,
        lambda: _closure_counts(paths, triples, index),
        lambda: _one_edge_counts(paths, triples),
        lambda: materialize_dataframes(
            queries.sparkSession, lambda: [_sequence_counts(paths, triples)]
        )[0],
    )
    partial_counts.append(
        paths.filter(ALLOWS_ZERO).select(
            "path", graph_nodes(triples).groupBy().count().scalar().alias("n")
        )
    )
    totals = allow_skew_split(
        union_all(partial_counts).groupBy("path").agg(F.expr("sum(n) AS n"))
    )
    return queries.join(totals, "path", "left").selectExpr(
        "request_id", "coalesce(n, 0) AS n_pairs"
    )
