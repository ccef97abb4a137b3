import pyarrow as pa
import pytest

from hopweave.functions.chunk_ends import bucket_endpoints
from hopweave.operators import boundary
from tests.graphs import RELATIONS, assert_rows, make_edges_df


@pytest.mark.parametrize(("node_type", "name"), [("bigint", int), ("string", str)])
def test_filters_multi_chunk_relations_without_computing_node_degrees(
    spark, monkeypatch, node_type, name
):
    flat = {(node, -1 - node % 3) for node in range(500)}
    shapes = RELATIONS | {"flat": flat, "one link": flat | {(-2, 999)}}
    relations = {
        expr: {(name(s), name(o)) for s, o in pairs} for expr, pairs in shapes.items()
    }
    chainable = [
        expr
        for expr, pairs in relations.items()
        if {s for s, _ in pairs} & {o for _, o in pairs}
    ]
    monkeypatch.setattr(boundary, "node_degrees", None)
    actual = boundary.filter_chainable(
        make_edges_df(spark, relations, node_type), chunk_edges=200
    )
    assert_rows(
        actual, [(expr, s, o) for expr in chainable for s, o in relations[expr]]
    )


def test_small_relation_uses_one_bucket_and_chainable_relation_emits_one_node():
    signs = {"large": -1, "small": -1, "chain": 1}
    edges = [
        {"expr": expr, "s": s, "o": sign * (s + 1)}
        for s in range(1000)
        for expr, sign in signs.items()
    ]
    buckets = pa.Table.from_batches(
        bucket_endpoints([pa.RecordBatch.from_pylist(edges)], 1000, {"large": 8})
    ).to_pandas()
    nodes_by_expr = buckets.explode("nodes").groupby("expr")
    assert nodes_by_expr["bucket"].nunique().to_dict() == {
        "large": 8,
        "small": 1,
        "chain": 1,
    }
    assert nodes_by_expr.size().to_dict() == {"large": 2000, "small": 2000, "chain": 2}
