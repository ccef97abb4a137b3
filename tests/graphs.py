"""Sample graphs and helpers for creating and collecting small DataFrames."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopweave.sources.scratch import materialize
from hopweave.sources.tables import TABLE_COLUMNS, table_path, table_schema

MIDNIGHT = datetime(2024, 3, 1, tzinfo=timezone.utc)


def path_edges(*nodes):
    return set(pairwise(nodes))


def ladder(n_diamonds):
    """Build a chain of diamond subgraphs with 2**n_diamonds maximal paths."""
    return {
        edge
        for i in range(0, 3 * n_diamonds, 3)
        for edge in path_edges(i, i + 1, i + 3) | path_edges(i, i + 2, i + 3)
    }


def layered_graph(first_id, width, depth):
    """Build a graph of fully connected layers with width**depth maximal paths."""
    nodes = range(first_id, first_id + width * depth)
    return {
        (s, o)
        for s in nodes
        for o in nodes
        if (o - first_id) // width == (s - first_id) // width + 1
    }


def scattered_hub_graph(n_hubs, n_ways=100, hubs_per_entry=1, in_a_row=False):
    """Build a graph of hubs with high fan-in and fan-out.

    Each sink also ends a separate, longer chain, which makes the sinks' index positions non-contiguous.
    """
    edges = path_edges(*range(n_hubs)) if in_a_row else set()
    for hub in range(n_hubs):
        for base_id in range(10**6 * (hub + 1), 10**6 * (hub + 1) + 10 * n_ways, 10):
            edges |= path_edges(base_id + 1, base_id + 2, base_id + 3, base_id + 4) | {
                (hub, base_id + 4)
            }
            edges |= {
                (base_id, (hub + step * base_id // 10) % n_hubs)
                for step in range(hubs_per_entry)
            }
    return edges


def random_graph(seed):
    """Generate a sparse graph with node IDs spanning the full 64-bit range. Odd seeds produce acyclic graphs."""
    rng = random.Random(seed)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(rng.randint(2, 30))]
    index_pairs = [
        rng.choices(range(len(nodes)), k=2)
        for _ in range(int(len(nodes) * rng.uniform(0.8, 2)))
    ]
    if seed % 2:
        index_pairs = [
            sorted(pair) for pair in [*index_pairs, (0, 1)] if pair[0] != pair[1]
        ]
    return {(nodes[s], nodes[o]) for s, o in index_pairs}


# These graphs share node IDs so that tests catch rows leaking between relations.
SHAPES = {
    "one edge": path_edges(1, 2),
    "self-loop": path_edges(1, 1),
    "two rings": path_edges(1, 2, 1) | path_edges(3, 4, 3),
    "tail in": path_edges(1, 2, 3, 2),
    "tail out": path_edges(1, 2, 1) | path_edges(2, 3),
    "long tails": path_edges(1, 2, 3, 4, 5, 6) | path_edges(4, 3),
    "rings in a row": path_edges(9, 8, 7, 9)
    | path_edges(7, 5, 6, 5)
    | path_edges(6, 4, 4, 1, 2, 3, 1),
    "diamond": path_edges(1, 2, 3, 5, 6, 7, 8) | path_edges(2, 4, 5),
    "shortcut": path_edges(9, 10, 11) | path_edges(9, 11),
    "short paths": path_edges(1, 2, 3) | path_edges(4, 5),
    "midway entry": path_edges(1, 2, 3, 4, 5) | path_edges(6, 3),
    "long chain": path_edges(*range(151)),
    "long ring": path_edges(*range(70), 0),
    "ladder": ladder(4),
    "hubs in a row": scattered_hub_graph(4, n_ways=3, hubs_per_entry=2, in_a_row=True),
}
RELATIONS = SHAPES | {f"random {seed}": random_graph(seed) for seed in range(40)}


def change(change_id, minute, op, sub, obj, pred="p", delay=0):
    """Build a change event that occurs ``minute`` minutes after midnight and is received ``delay`` minutes later."""
    changed_at = MIDNIGHT + timedelta(minutes=minute)
    return (
        change_id,
        changed_at,
        changed_at + timedelta(minutes=delay),
        op,
        sub,
        pred,
        obj,
    )


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    """Create a materialized DataFrame from ``rows``, using Arrow to avoid starting a Python worker."""
    return materialize(
        spark.createDataFrame(make_arrow_table(rows, schema), schema).coalesce(2)
    )


def triple_rows(relations):
    return [(s, pred, o) for pred, edges in relations.items() for s, o in edges]


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), table_schema(name)),
            table_path(data_dir, name),
        )
    return str(data_dir)


def make_edges_df(spark, relations, node_type="bigint"):
    rows = [(expr, s, o) for expr, edges in relations.items() for s, o in edges]
    return make_df(spark, rows, f"expr string, s {node_type}, o {node_type}")


def make_triples_df(spark, relations, node_type="bigint"):
    return make_edges_df(spark, relations, node_type).selectExpr(
        "s AS sub", "expr AS pred", "o AS obj"
    )


def rows_of(df, *columns):
    """Collect rows as tuples, also converting array values to tuples."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]


def assert_rows(df, expected_rows):
    """Assert that ``df`` contains exactly ``expected_rows``, including duplicates, in any order."""
    actual = Counter(rows_of(df))
    expected = Counter(expected_rows)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), "unexpected and missing rows"
