"""Test physical plan properties that matter on large graphs but are not visible in small results."""

import pytest

from hopweave.frames import top_k_per_group
from hopweave.operators import paths
from hopweave.operators.boundary import boundary_edges, interior_edges
from hopweave.operators.hubs import Fanout
from hopweave.operators.traces import extend_traces
from hopweave.sources.scratch import materialize
from hopweave.sources.tables import load_triples

# Lower the thresholds so Spark plans a small table as it would a very large one.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "128",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def hub_edges(spark):
    """Yield a skewed chain with every other edge redirected to node 0, with LARGE_SCALE_CONF applied."""
    edges = spark.range(60_000, numPartitions=8).selectExpr(
        "'p' AS expr", "id AS s", "if(id % 2 = 0, id + 1, 0) AS o"
    )
    original_conf = {key: spark.conf.get(key) for key in LARGE_SCALE_CONF}
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield materialize(edges)
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def two_steps(edges):
    return paths.sequence(edges, edges)


@pytest.mark.parametrize("operator", [interior_edges, boundary_edges, two_steps])
def test_hub_join_uses_skew_join_optimization(hub_edges, operator, capsys):
    assert "skew=true" in final_plan(operator(hub_edges), capsys)


def test_top_k_applies_group_limit_before_shuffle(hub_edges, capsys):
    _, _, before_shuffle = final_plan(
        top_k_per_group(hub_edges, 100, "expr", "s"), capsys
    ).partition("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_top_k_uses_salting_for_large_k(hub_edges, capsys):
    top_k_df = top_k_per_group(hub_edges, 1500, "expr", "s")
    assert "xxhash64" in final_plan(top_k_df, capsys)
    assert sorted((row.place, row.s) for row in top_k_df.collect()) == [
        (n + 1, n) for n in range(1500)
    ]


def test_fanout_join_distributes_small_hub_across_tasks(spark):
    left_df, right_df = (
        materialize(
            spark.range(4000).coalesce(1).selectExpr("0L AS via", f"id AS {column}")
        )
        for column in "so"
    )
    partition_counts = (
        Fanout(right_df, ["via"])
        .join(left_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    counts = [row["count"] for row in partition_counts.collect()]
    assert sum(counts) == 4000**2 and max(counts) < sum(counts) / 2


def test_extend_traces_distributes_hub_across_tasks(spark):
    traces = materialize(
        spark.range(1500)
        .coalesce(1)
        .selectExpr("id AS trace_id", "'p' AS pred", "'0' AS node_list")
    )
    edges = materialize(
        spark.range(1, 2501).coalesce(1).selectExpr("'p' AS expr", "0L AS s", "id AS o")
    )
    partition_counts = (
        extend_traces(traces, edges)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    counts = [row["count"] for row in partition_counts.collect()]
    assert sum(counts) == 1500 * 2500 and max(counts) < 0.6 * sum(counts)


def test_predicate_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    paths.step(load_triples(spark, small_dir), "isA").explain("formatted")
    assert "EqualTo(pred,isA)" in capsys.readouterr().out
