"""Subtree and path aggregations over a forest, in a number of jobs logarithmic in the tree height."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.pieces import local_sums
from hopweave.operators.iteration import fixpoint
from hopweave.sources.scratch import ScratchTable, materialize

# Pointer jumps per Spark job. They all read the same table, so one job multiplies the distance by 8.
JUMPS_PER_JOB = 7

_NODE_KEYS = ["node", "expr"]
_PARENT_KEYS = ["above", "expr"]
# A row that has passed its root points to itself, so finished rows do not skew the join key.
_CONTINUE_CONDITION = "open AND further IS NOT NULL"


def aggregate_ancestors(
    pointers: DataFrame, merge_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate each node's values with those of all its ancestors, returning ``(expr, node, ...)``.

    ``pointers`` holds materialized rows ``(expr, node, above, ...)``. ``merge_exprs`` maps each column ``x`` to
    the associative SQL expression that merges it with ``x_above``.
    """
    passthrough_columns = [
        column for column in pointers.columns if column not in ("above", *merge_exprs)
    ]

    def jump_pointers(state: DataFrame) -> DataFrame:
        values = (f"{name} AS {name}_above" for name in merge_exprs)
        parents = state.selectExpr(
            "expr", "node AS above", "above AS further", "open AS open_above", *values
        )
        active = state.where("open")
        for _ in range(JUMPS_PER_JOB):
            active = active.join(parents, _PARENT_KEYS, "left").selectExpr(
                *passthrough_columns,
                *(
                    f"if({_CONTINUE_CONDITION}, {merge_sql}, {name}) AS {name}"
                    for name, merge_sql in merge_exprs.items()
                ),
                f"if({_CONTINUE_CONDITION} AND open_above, further, node) AS above",
                f"{_CONTINUE_CONDITION} AND open_above AS open",
            )
        return active.unionByName(state.where("NOT open"))

    return fixpoint(
        ScratchTable(
            jump_pointers(pointers.selectExpr("*", "true AS open")), counting="open"
        ),
        jump_pointers,
    ).drop("above")


def _sum_within_chunks(
    nodes: DataFrame, columns: Sequence[str], downwards: bool
) -> DataFrame:
    extra_fields = [
        *(f"{name}_within bigint" for name in columns),
        f"exit {dict(nodes.dtypes)['node']}",
        "leaves boolean",
    ]
    schema = ", ".join([*map(" ".join, nodes.dtypes), *extra_fields])
    return nodes.groupBy("chunk").applyInPandas(
        lambda chunk: local_sums(chunk, list(columns), downwards), schema
    )


def _sum_across_chunks(
    exits: DataFrame, chunk_size: int, columns: Sequence[str], downwards: bool
) -> DataFrame:
    """Compute sums over the forest of ``exits`` ``(expr, node, above, open, ...)``.

    Up to ``chunk_size`` exits are processed as a single chunk. Larger forests use one pointer-doubling step per job.
    """

    def jump_pointers(state: DataFrame) -> DataFrame:
        active = state.where("open")
        parents = state.selectExpr(
            "expr", "node AS above", "if(open, above, NULL) AS further", *columns
        )
        parts = [
            state.select(*_NODE_KEYS, *columns),
            active.select(*_NODE_KEYS, "above")
            .join(parents, _PARENT_KEYS)
            .drop("above"),
        ]
        if not downwards:
            parts[1:] = parts[1].drop(*columns), active.selectExpr(
                "expr", "above AS node", *columns
            )
        messages = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
        )
        pointer_aggs = F.expr("nvl(max(further), node) AS above"), F.expr(
            "count(further) > 0 AS open"
        )
        return messages.groupBy(*_NODE_KEYS).agg(
            *pointer_aggs, *(F.sum(name).alias(name) for name in columns)
        )

    table = ScratchTable(exits, counting="open")
    if not table.count or table.n_rows > chunk_size:
        return fixpoint(table, jump_pointers).drop("above")
    summed = _sum_within_chunks(
        table.rows.selectExpr("*", "0L AS chunk"), columns, downwards
    )
    return materialize(
        summed.selectExpr(
            *_NODE_KEYS, *(f"{name}_within AS {name}" for name in columns)
        )
    )


def subtree_sums(nodes: DataFrame, chunk_size: int, *columns: str) -> DataFrame:
    """Sum ``columns`` over each node and its descendants, given materialized rows ``(expr, node, above, chunk, ...)``.

    A root is its own parent (``above``). Each chunk contracts its part of the forest locally. Only the exits, where
    that part attaches to another chunk, take part in joins; their incoming totals are then propagated within chunks.
    """
    contracted = materialize(
        _sum_within_chunks(
            nodes.select(*_NODE_KEYS, "above", "chunk", *columns), [], downwards=False
        )
    )
    by_exit = contracted.where("leaves").groupBy(F.col("exit").alias("node"), "expr")
    exits = by_exit.agg(*(F.sum(name).alias(f"{name}_in") for name in columns))
    exits = exits.join(
        contracted.selectExpr(*_NODE_KEYS, "exit AS above", "leaves AS open"),
        _NODE_KEYS,
    )
    incoming = _sum_across_chunks(
        exits, chunk_size, [f"{name}_in" for name in columns], downwards=False
    )
    updates = {name: F.expr(f"{name} + nvl({name}_in, 0)") for name in columns}
    summed = _sum_within_chunks(
        nodes.join(incoming, _NODE_KEYS, "left")
        .withColumns(updates)
        .select(*nodes.columns),
        columns,
        False,
    )
    return summed.withColumns(
        {name: F.col(f"{name}_within") for name in columns}
    ).select(*nodes.columns)


def path_sums(nodes: DataFrame, chunk_size: int, column: str) -> DataFrame:
    """Like :func:`subtree_sums`, but sum ``column`` over each node and its ancestors. Root rows may be omitted."""
    contracted = materialize(_sum_within_chunks(nodes, [column], downwards=True))
    exits = contracted.join(
        contracted.where("leaves").selectExpr("expr", "exit AS node").distinct(),
        _NODE_KEYS,
    )
    exits = exits.selectExpr(
        *_NODE_KEYS, "exit AS above", "leaves AS open", f"{column}_within AS total"
    )
    totals = _sum_across_chunks(
        exits, chunk_size, ["total"], downwards=True
    ).withColumnRenamed("node", "exit")
    joined = contracted.join(totals, ["exit", "expr"], "left")
    return joined.withColumn(
        column, F.expr(f"{column}_within + if(leaves, nvl(total, 0), 0)")
    ).select(*nodes.columns)
