"""Running totals and ``[start, stop)`` ranges of numbered nodes. No step shuffles a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bucket size: the number of positions per window partition when summing coverage.
STRETCH = 65_536


def running_total(
    df: DataFrame, keys: Sequence[str], bucket_expr: str, order: str, value_expr: str
) -> DataFrame:
    """Add ``before``: the sum of ``value_expr`` over the preceding rows with the same ``keys``.

    Rows are ordered by ``bucket_expr`` and then by ``order``. Each bucket is summed independently,
    and only the bucket totals are combined per group.
    """
    key_list = ", ".join(keys)
    bucketed = df.selectExpr("*", f"{bucket_expr} AS stretch", f"{value_expr} AS value")
    totals = bucketed.groupBy(*keys, "stretch").agg(F.expr("sum(value) AS total"))
    offsets = totals.selectExpr(
        *(f"{column} AS own_{column}" for column in (*keys, "stretch")),
        f"sum(total) OVER (PARTITION BY {key_list} ORDER BY stretch ROWS UNBOUNDED PRECEDING) - total AS earlier",
    )
    window = (
        f"PARTITION BY {key_list}, stretch ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    )
    join_condition = F.expr(
        " AND ".join(f"{column} <=> own_{column}" for column in (*keys, "stretch"))
    )
    return (
        bucketed.selectExpr("*", f"sum(value) OVER ({window}) - value AS within")
        .join(offsets.filter("earlier <> 0"), join_condition, "left")
        .selectExpr(*df.columns, "within + coalesce(earlier, 0) AS before")
    )


def add_span_coverage(
    points: DataFrame, spans: DataFrame, keys: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Add ``cover``: the total weight of the spans with the same keys that contain the row's ``position``."""
    boundaries = spans.selectExpr(
        *keys, f"stack(2, start, {weight}, stop, -{weight}) AS (position, change)"
    )
    deltas = boundaries.groupBy("position", *keys).agg(F.expr("sum(change) AS change"))
    events = points.unionByName(deltas, allowMissingColumns=True)
    totals = running_total(
        events,
        keys,
        f"position DIV {STRETCH}",
        "position, change NULLS LAST",
        "nvl(change, 0)",
    )
    return totals.filter("change IS NULL").selectExpr(
        *points.columns, "before AS cover"
    )


def merge_overlapping_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return disjoint spans ``(*keys, start, stop)`` with the same coverage per key, split at bucket boundaries."""
    bucketed = spans.selectExpr(
        "*",
        f"explode(sequence(start DIV {STRETCH}, (stop - 1) DIV {STRETCH})) AS stretch",
    )
    start = f"greatest(start, stretch * {STRETCH}) AS start"
    stop = f"least(stop, (stretch + 1) * {STRETCH}) AS stop"
    window = f"PARTITION BY {', '.join(keys)}, stretch ORDER BY start, stop DESC"
    prev_max_stop = (
        f"max(stop) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    clipped = bucketed.selectExpr(*keys, "stretch", start, stop)
    return clipped.selectExpr(
        *keys, f"greatest(start, {prev_max_stop}) AS start", "stop"
    ).filter("start < stop")


def count_covered_before(
    points: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``held``: the number of positions below ``position`` covered by the disjoint spans with the same keys.

    Positions are positive, so the running sum of stops minus starts is negative exactly when inside a span.
    """
    boundaries = spans.selectExpr(
        *keys, "stack(2, start, -start, stop, stop) AS (position, change)"
    )
    events = points.unionByName(boundaries, allowMissingColumns=True)
    totals = running_total(
        events,
        keys,
        f"position DIV {STRETCH}",
        "position, change NULLS LAST",
        "nvl(change, 0)",
    )
    return totals.filter("change IS NULL").selectExpr(
        *points.columns, "before + if(before < 0, position, 0) AS held"
    )


def span_cells(spans: DataFrame) -> DataFrame:
    """Split each span into the fewest dyadic intervals (aligned blocks of 2**n positions), one row per ``cell``.

    A position lies in a span if and only if they share a cell, and they share at most one. This turns
    a range join into an equi-join.
    """
    levels = spans.selectExpr(
        "*", "explode(sequence(0, length(bin(stop - start)) - 1)) AS level"
    )
    blocks = levels.selectExpr(
        "*",
        "shiftright(start - 1, level) + 1 AS low",
        "shiftright(stop, level) AS high",
    )
    unpaired = "array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))"
    cells = (
        blocks.filter("low < high")
        .selectExpr("*", f"explode({unpaired}) AS block")
        .filter("block IS NOT NULL")
    )
    return cells.selectExpr(*spans.columns, "shiftleft(2 * block + 1, level) AS cell")


def point_cells(points: DataFrame) -> DataFrame:
    """Return one row per ``cell`` that a point could share with a span containing its positive ``position``."""
    levels = points.selectExpr(
        "*", "explode(sequence(0, length(bin(position)) - 1)) AS level"
    )
    return levels.selectExpr(
        *points.columns, "shiftleft(2 * shiftright(position, level) + 1, level) AS cell"
    )
