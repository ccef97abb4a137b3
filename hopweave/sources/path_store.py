"""Storage for the path index: every maximal path and cycle of a predicate as a comma-separated node list.

This is an exchange format for tools that need the actual paths. It can be exponentially larger
than the closure index, so count the paths before writing it.

Each write creates a new version directory, and readers see the latest committed version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.node_lists import format_node_list
from hopweave.operators.condensation import condense_chainable
from hopweave.operators.cycles import guard_cycle_size, split_member_lists
from hopweave.operators.maximal_paths import list_paths
from hopweave.operators.segments import SegmentGraph
from hopweave.sources import folders
from hopweave.sources.scratch import scratch_scope
from hopweave.sources.sinks import (
    read_partitioned_by_name,
    write_partitioned_by_name,
    write_table,
)

_LISTS_SCHEMA = "pred string, sub bigint, obj bigint, cir string, n_ids bigint, part bigint, value string"
_EXPORT_SCHEMA = "pred string, start_node bigint, cyclic boolean, n_ids bigint, part bigint, value string"
_FINISHED = "catalogue/_SUCCESS"


def _current_version_path(spark: SparkSession, path: str, marker: str) -> str:
    if version_path := folders.latest_committed_version(spark, path, marker):
        return version_path
    raise FileNotFoundError(f"No write to {path} has finished.")


def write_path_index(edges: DataFrame, path: str) -> None:
    """Write the ``lists`` table, partitioned by chainable predicate, then a ``catalogue`` of per-predicate statistics.

    ``cir`` is ``'0'`` for a path from ``sub`` to ``obj``, and ``'1'`` for the members of the cycle ``sub``.
    A large cycle is split across rows numbered by ``part``; ``n_ids`` is the length of the full list.
    """
    spark = edges.sparkSession
    version_path = folders.next_version_path(spark, path)
    with scratch_scope(spark):
        graph = condense_chainable(edges)
        paths = list_paths(SegmentGraph(graph)).selectExpr(
            "expr", "s", "o", "'0'", "hops + 1", "0L", "path"
        )
        cycles = split_member_lists(graph.cycles).selectExpr(
            "expr", "cluster", "cluster", "'1'", "cluster_size", "part", "members"
        )
        lists = paths.union(cycles).toDF(
            "pred", "sub", "obj", "cir", "n_ids", "part", "value"
        )
        write_partitioned_by_name(
            lists.withColumn("value", format_node_list("value")),
            "pred",
            f"{version_path}/lists",
        )
    predicate_stats = (
        read_partitioned_by_name(spark, f"{version_path}/lists", _LISTS_SCHEMA)
        .groupBy("pred")
        .agg(
            F.expr("bool_or(cir = '1') AS cyclic"),
            F.expr("max(if(cir = '0', n_ids - 1, 0)) AS max_hops"),
            F.expr("max(if(cir = '1', n_ids, 1)) AS max_cluster"),
            F.expr("count_if(part = 0) AS n_lists"),
        )
    )
    write_table(predicate_stats, f"{version_path}/catalogue")


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a committed path index exists at ``path``."""
    return folders.latest_committed_version(spark, path, _FINISHED) is not None


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(pred, cyclic, max_hops, max_cluster, n_lists)`` for each predicate in a path index."""
    return spark.read.parquet(
        f"{_current_version_path(spark, path, _FINISHED)}/catalogue"
    )


def read_path_index(
    spark: SparkSession, path: str, preds: Sequence[str] | None = None
) -> DataFrame:
    """Read ``(pred, sub, obj, cir, n_ids, part, value)`` for all predicates, or only for ``preds``."""
    return read_partitioned_by_name(
        spark,
        f"{_current_version_path(spark, path, _FINISHED)}/lists",
        _LISTS_SCHEMA,
        preds,
    )


def merge_list_parts(lists: DataFrame) -> DataFrame:
    """Return ``(pred, sub, value, obj, cir)``, merging cycle parts. Fails if a cycle is too large for one value."""
    cycles = lists.filter("cir = '1'").withColumn(
        "value", F.expr(guard_cycle_size("value", "sub", "n_ids"))
    )
    merged_cycles = cycles.groupBy("sub", "pred", "obj", "cir").agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(part, value))).value, ',') AS value"
        )
    )
    return (
        lists.filter("cir = '0'")
        .select("pred", "sub", "value", "obj", "cir")
        .unionByName(merged_cycles)
    )


def export_by_start(lists: DataFrame, path: str) -> None:
    """Write the path index partitioned by predicate and sorted by start node and cyclic flag.

    Sorting clusters each start node's rows, so readers can skip the rest using Parquet statistics. Partitioning
    by start node would create billions of directories. The hash lets a skewed start node span several files.
    """
    entries = lists.selectExpr(
        "pred", "sub AS start_node", "cir = '1' AS cyclic", "n_ids", "part", "value"
    )
    version_path = folders.next_version_path(lists.sparkSession, path)
    write_partitioned_by_name(
        entries,
        "pred",
        version_path,
        order=["start_node", "cyclic", "part"],
        spread="xxhash64(value)",
    )


def read_export(
    spark: SparkSession, path: str, preds: Sequence[str] | None = None
) -> DataFrame:
    """Read ``(pred, start_node, cyclic, n_ids, part, value)``. Filter on ``start_node`` for a point lookup."""
    return read_partitioned_by_name(
        spark, _current_version_path(spark, path, "_SUCCESS"), _EXPORT_SCHEMA, preds
    )
