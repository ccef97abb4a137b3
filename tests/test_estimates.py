"""Validate estimates against exact results and link predictions against held-out edges."""

from collections import Counter

import pytest

from hopweave.operators.condensation import condense
from hopweave.operators.estimates import estimate_hop_profile, estimate_reach
from hopweave.operators.link_prediction import predict_links
from hopweave.plans import estimates
from hopweave.plans.common_sql import CLOSURE, SEQUENCES, chain, one_step, build_query
from hopweave.plans.profiling_sql import CANDIDATE_SEQUENCES, PREDICATE_PROFILE
from tests import brute_force
from tests.duck import connect
from tests.graphs import RELATIONS, assert_rows, make_df, rows_of, path_edges


@pytest.fixture(scope="module")
def exact(medium_dir):
    conn = connect(medium_dir)
    return lambda sql: conn.execute(sql).fetchall()


def test_predicate_profile(spark, medium_dir, exact):
    expected = {pred: counts[:3] for pred, *counts in exact(PREDICATE_PROFILE)}
    actual = rows_of(estimates.approx_predicate_profile(spark, medium_dir))
    assert len(actual) == len(expected)
    for pred, n_rows, *counts in actual:
        assert counts == pytest.approx(expected[pred], rel=0.1)
        assert max(counts) <= n_rows


def test_reach_counts(spark, medium_dir, exact):
    edges_cte = f"edges AS (SELECT 'mix' AS expr, s, o FROM {one_step('friendWith', 'defersTo', 'linksTo')})"
    expected = dict(
        exact(
            build_query(
                "SELECT s, count(*) FROM closure GROUP BY s", edges_cte, CLOSURE
            )
        )
    )
    assert dict(
        rows_of(estimates.approx_reach_counts(spark, medium_dir))
    ) == pytest.approx(expected, rel=0.1)


def test_small_reach_counts_are_exact(edges):
    expected = Counter(
        (expr, s)
        for expr, pairs in RELATIONS.items()
        for s, _ in brute_force.closure(pairs)
    )
    assert_rows(estimate_reach(edges), [(*key, n) for key, n in expected.items()])


def test_closure_sizes(spark, medium_dir, exact):
    sizes_sql = build_query(
        "SELECT expr, count(*) FROM closure GROUP BY expr",
        "edges AS (FROM relations)",
        CLOSURE,
    )
    expected = dict(exact(sizes_sql))
    actual = dict(
        rows_of(estimates.approx_closure_sizes(spark, medium_dir), "pred", "est_pairs")
    )
    assert actual == pytest.approx(expected, rel=0.1)


def test_hop_profile(spark, medium_dir, exact):
    hop_counts = Counter(
        brute_force.shortest_distances(
            set(exact(build_query(f"FROM {one_step('linksTo')}")))
        ).values()
    )
    expected = [
        sum(hop_counts[hops] for hops in range(limit + 1)) for limit in range(1, 17)
    ]
    actual = [
        n for _, n in sorted(rows_of(estimates.approx_hop_profile(spark, medium_dir)))
    ]
    assert actual == pytest.approx(expected, rel=0.15)
    assert actual == sorted(actual)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [(set(), [0, 0, 0]), (path_edges(1, 2, 3, 2) | path_edges(3, 4), [4, 8, 9])],
)
def test_hop_profile_of_tiny_graphs(spark, pairs, expected):
    assert_rows(
        estimate_hop_profile(make_df(spark, pairs, "s bigint, o bigint"), 3),
        enumerate(expected, 1),
    )


def test_sequence_sizes(spark, medium_dir, exact):
    expected = {expr: 0 for expr, *_ in exact(CANDIDATE_SEQUENCES)}
    expected.update(
        exact(
            build_query("SELECT expr, count(*) FROM sequences GROUP BY expr", SEQUENCES)
        )
    )
    actual = dict(
        rows_of(estimates.approx_sequence_sizes(spark, medium_dir), "expr", "est_edges")
    )
    assert actual == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_link_prediction_accuracy_meets_single_path_baseline(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)

    def fetch_pairs(path):
        return set(connect(data_dir).execute(build_query(f"FROM {path}")).fetchall())

    true_edges = fetch_pairs(one_step("livesIn"))
    paths = [
        fetch_pairs(one_step("bornIn")),
        fetch_pairs(chain(one_step("worksAt"), one_step("basedIn"))),
        brute_force.reverse_edges(fetch_pairs(one_step("notedFor"))),
    ]
    candidates = brute_force.successors(set().union(*paths))
    labelled = {s for s, _ in true_edges} & candidates.keys()
    predictions = estimates.predict_links_from_paths(spark, data_dir, str(tmp_path))
    assert_rows(
        predictions.drop("place", "score"),
        [(s, len(places), s in labelled) for s, places in candidates.items()],
    )
    assert all(
        place in candidates[s] and 0 <= score <= 1
        for s, place, score in rows_of(predictions, "s", "place", "score")
    )

    accuracy = len(true_edges & set(rows_of(predictions, "s", "place"))) / len(labelled)
    hits = [
        sum(
            (s, min(places)) in true_edges
            for s, places in brute_force.successors(path).items()
        )
        for path in paths
    ]
    assert accuracy >= max(hits) / len(labelled) - 0.02
    assert spark.read.parquet(str(tmp_path / "accuracy")).first()[
        "share"
    ] == pytest.approx(accuracy)


def test_node_label_does_not_leak_into_its_score(spark):
    def make_pairs_df(pairs):
        return make_df(spark, pairs, "s bigint, o bigint")

    paths = {
        "good": make_pairs_df((s, 100 + s) for s in range(40)),
        "poor": make_pairs_df((s, 200 + s) for s in range(40)),
    }
    known_edges = [(s, 100 + s) for s in range(1, 30)]
    first, second = (
        rows_of(
            predict_links(paths, make_pairs_df([*known_edges, (0, target)])).filter(
                "s = 0"
            ),
            "o",
            "score",
        )
        for target in (100, 200)
    )
    assert first == second and first[0][0] == 100
