from hopweave.operators import cores
from tests.graphs import assert_rows, make_edges_df, make_df, path_edges

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_advance_frontier_does_not_sort_transitions(spark, capsys):
    transitions = cores._build_transitions(
        make_edges_df(spark, {"p": path_edges(1, 2, 3, 1)})
    )
    state = make_df(
        spark,
        [("p", 1, 1, 3, 3)],
        "expr string, pivot bigint, node bigint, seen int, open int",
    )
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    try:
        next_state = cores._advance_frontier(state, transitions)
        next_state.explain()
        assert_rows(next_state.select("node", "seen"), [(1, 3), (2, 1), (3, 2)])
    finally:
        spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)
    assert "Sort" not in capsys.readouterr().out
