import random
from functools import reduce
from itertools import permutations

from hopweave.frames import value_frame
from hopweave.operators.boundary import filter_chainable
from hopweave.operators.sequences import (
    candidate_sequences,
    expression_frame,
    expression_name,
    sequence_relations,
)
from tests import brute_force
from tests.graphs import assert_rows, make_triples_df


def predicate_permutations(preds):
    return [*permutations(preds, 2), *permutations(preds, 3)]


def test_candidates_are_all_permutations_of_two_or_three_predicates(spark):
    preds = ["a", "A", "a_b", "c,d"]
    expected = [
        ("/".join(steps), steps, len(steps)) for steps in predicate_permutations(preds)
    ]
    assert_rows(candidate_sequences(value_frame(spark, "pred", preds)), expected)
    assert candidate_sequences(value_frame(spark, "pred", ["a"])).isEmpty()


def test_pruning_preserves_all_chainable_sequences(spark):
    rng = random.Random(1)
    graph = {
        pred: {(rng.randrange(14), rng.randrange(14)) for _ in range(7)}
        for pred in "pqrstu"
    }
    graph |= {"a": {(101, 102)}, "b": {(102, 103)}, "c": {(103, 101)}}
    composed = {
        "/".join(steps): reduce(brute_force.compose, map(graph.get, steps))
        for steps in predicate_permutations("pqrstabc")
    }
    chainable = {
        expr for expr, pairs in composed.items() if brute_force.compose(pairs, pairs)
    }
    assert "a/b/c" in chainable and "a/b" not in chainable
    relations_df = sequence_relations(
        make_triples_df(spark, graph),
        value_frame(spark, "pred", [*"pqrstabc", "absent"]),
    )
    assert_rows(
        filter_chainable(relations_df),
        [(expr, s, o) for expr in chainable for s, o in composed[expr]],
    )


def test_sequence_names_are_unique(spark):
    preds = ["a", "b", "a/b", "b/a", "a\\", "/"]
    named_sequences = [
        (expression_name(steps), steps) for steps in predicate_permutations(preds)
    ]
    assert len(dict(named_sequences)) == len(named_sequences)
    assert_rows(
        candidate_sequences(value_frame(spark, "pred", preds)).drop("n_steps"),
        named_sequences,
    )
    assert_rows(
        expression_frame(spark, [*predicate_permutations(preds), "a/b"]),
        [*named_sequences, ("a/b", ("a/b",))],
    )
