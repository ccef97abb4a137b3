"""Connected components of similar rows, computed without materializing all pairs of any group."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split
from hopweave.functions.pieces import local_roots
from hopweave.llm.arrays import iter_sorted_groups
from hopweave.operators.components import connected_groups
from hopweave.sources.scratch import ScratchTable, materialize

LINK_SCHEMA = "s bigint, o bigint"
# A task reduces its buffered links to a spanning forest whenever the buffer reaches this size.
MAX_BUFFERED_LINKS = 500_000
# Buckets with more non-core blocks than this go through core expansion before tiling.
MAX_NON_CORE_BLOCKS = 8
# A bucket whose non-core load exceeds this fraction of a block is worth splitting before any tile is compared.
HOT_LOAD_THRESHOLD = 0.25

LinkMatrix = Callable[[pa.Array, pa.Array], np.ndarray]

_MEMBER_COLUMNS = ["bucket", "id", "item", "load", "core", "pivot"]


def spanning_cells(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) pairs with the same connectivity as the true cells of a boolean matrix.

    Rows with the same first true column are connected through it, so their cells are merged into one
    representative row. A dense matrix therefore yields few pairs, though not every pair is itself a true cell.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    if not len(rows):
        return rows, rows
    first_column = adjacency.argmax(axis=1)
    rows = rows[np.argsort(first_column[rows], kind="stable")]
    group_starts = np.flatnonzero(np.diff(first_column[rows], prepend=-1))
    groups, columns = np.nonzero(np.logical_or.reduceat(adjacency[rows], group_starts))
    other_rows = np.delete(rows, group_starts)
    return np.append(other_rows, rows[group_starts[groups]]), np.append(
        first_column[other_rows], columns
    )


def spanning_forest(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce ``(2, n)`` arrays of linked ids to batches ``(s, o)`` that connect the same ids with fewer rows."""

    def reduce_to_forest(buffer: list[np.ndarray]) -> pa.RecordBatch:
        roots = local_roots(
            pd.DataFrame(np.hstack(buffer).T, columns=["s", "o"]), salt=0
        )
        node_ids = roots["node"].to_numpy()
        root_ids = roots["root"].to_numpy()
        return pa.record_batch(
            {"s": node_ids[node_ids != root_ids], "o": root_ids[node_ids != root_ids]}
        )

    buffer, n_buffered = [], 0
    for batch in links:
        if batch.size:
            buffer.append(batch)
            n_buffered += batch.shape[1]
        if n_buffered >= MAX_BUFFERED_LINKS:
            yield reduce_to_forest(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield reduce_to_forest(buffer)


def _bucket_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("bucket").agg(
        F.expr("ceil(sum(if(core, 0, load))) AS loose_blocks"),
        F.expr("ceil(sum(if(core, load, 0))) AS core_blocks"),
        F.expr("count(*) AS n_members"),
    )


def _find_oversized_buckets(members: DataFrame) -> DataFrame | None:
    """Return the materialized sizes of buckets with too many non-core blocks, or ``None`` if there are none."""
    oversized = _bucket_sizes(members).where(
        F.col("loose_blocks") > MAX_NON_CORE_BLOCKS
    )
    return None if oversized.isEmpty() else materialize(oversized)


def _find_hot_buckets(members: DataFrame) -> ScratchTable:
    loads = members.where("NOT core").groupBy("bucket").agg(F.sum("load").alias("load"))
    return ScratchTable(loads.where(F.col("load") > HOT_LOAD_THRESHOLD))


def _with_pivots(members: DataFrame) -> DataFrame:
    pivots = members.groupBy("bucket").agg(F.min("id").alias("pivot"))
    return members.join(allow_skew_split(pivots), "bucket")


def _assign_core_from_sample(
    tile: pa.RecordBatch, link_matrix: LinkMatrix
) -> pa.RecordBatch:
    """Set a block's ``core`` and ``pivot`` from the sample's largest component, which is the same in every tile."""
    sample = tile.filter(tile["in_jury"])
    block = tile.filter(tile["in_block"])
    ids = sample["id"].to_numpy()
    pivot = tile["pivot"][0].as_py()
    old_core = np.append(sample["id"].filter(sample["core"]).to_numpy(), pivot)
    rows, columns = spanning_cells(link_matrix(sample["item"], sample["item"]))
    links = {
        "s": np.append(ids[rows], old_core),
        "o": np.append(ids[columns], np.full_like(old_core, pivot)),
    }
    roots = local_roots(pd.DataFrame(links), salt=0)
    new_pivot = roots["root"].mode().min()
    core_ids = roots["node"][roots["root"] == new_pivot].to_numpy()
    core = block["core"].to_numpy(zero_copy_only=False) & (pivot in core_ids)
    core[~core] = link_matrix(
        block["item"].filter(~core), sample["item"].filter(np.isin(ids, core_ids))
    ).any(axis=1)
    member_columns = {name: block[name] for name in _MEMBER_COLUMNS}
    return pa.record_batch(
        member_columns | {"core": core, "pivot": np.full(len(block), new_pivot)}
    )


def _expand_cores(
    members: DataFrame, oversized: DataFrame, link_matrix: LinkMatrix
) -> DataFrame:
    """Recompute core membership in the ``oversized`` buckets, using one hashed block of each as its sample."""

    def assign_cores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _assign_core_from_sample(tile, link_matrix)
            for tile in iter_sorted_groups(batches, "tile")
        )

    sizes = oversized.selectExpr("bucket", "loose_blocks + core_blocks AS n_blocks")
    with_blocks = members.join(sizes, "bucket").selectExpr(
        "*", "pmod(xxhash64(id, bucket), n_blocks) AS block"
    )
    replicas = with_blocks.selectExpr(
        "*", "explode(if(block = 0, sequence(0L, n_blocks - 1), array(block))) AS other"
    )
    tiles = replicas.selectExpr(
        *_MEMBER_COLUMNS,
        "block = 0 AS in_jury",
        "block = other AS in_block",
        "xxhash64(bucket, other) AS tile",
    )
    return materialize(
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(assign_cores, members.schema)
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks of load 1, and pair each non-core block with every block."""
    sizes = _bucket_sizes(members).where("loose_blocks > 0 AND n_members > 1")
    replicas = members.join(allow_skew_split(sizes), "bucket").selectExpr(
        "*",
        "if(core, loose_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), loose_blocks)) AS block",
        "explode(sequence(0, loose_blocks + if(core, 0, core_blocks) - 1)) AS other",
    )
    return replicas.selectExpr(
        "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
        "block <= other AS on_left",
        "block >= other AS on_right",
        "id",
        "item",
    )


def regroup(members: DataFrame, finer: DataFrame) -> DataFrame:
    """Rebucket ``(bucket, id, core)`` members when only pairs within a ``finer`` ``(bucket, id)`` need comparing.

    Finer buckets overlap, so a bucket is split into them only if that leaves fewer pairs to compare.
    """
    coarse = members.groupBy("id", F.expr("bucket AS coarse")).agg(
        F.expr("bool_and(core) AS core")
    )
    fine = coarse.join(finer, "id").selectExpr(
        *coarse.columns, "true AS is_cut", "xxhash64(coarse, bucket) AS part"
    )
    candidates = materialize(
        fine.union(coarse.selectExpr("*", "false", "xxhash64(coarse)"))
    )
    layout_keys = ["coarse", "is_cut"]
    parts = candidates.groupBy(*layout_keys, "part").agg(
        F.expr("min(id) AS pivot"),
        F.expr("count_if(NOT core) * (count(*) - 1D) AS n_pairs"),
    )
    costs = parts.groupBy(*layout_keys).agg(F.expr("sum(n_pairs) AS n_pairs"))
    best_layouts = costs.groupBy("coarse").agg(
        F.expr("min(struct(n_pairs, is_cut)).is_cut AS is_cut")
    )
    selected_parts = materialize(
        parts.where("n_pairs > 0").join(allow_skew_split(best_layouts), layout_keys)
    )
    return candidates.join(selected_parts, [*layout_keys, "part"]).selectExpr(
        "part AS bucket", "id", "pivot"
    )


def spanning_links(
    memberships: DataFrame,
    items: DataFrame,
    is_linked: Callable[[Column, Column], Column],
    link_matrix: LinkMatrix,
    refine: Callable[[DataFrame], DataFrame] | None = None,
    split: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links ``(s, o)`` with the same connectivity as all linked pairs within the buckets.

    ``memberships`` is ``(bucket, id, pivot)``, where the pivot is one member of the bucket and each id belongs
    to a bounded number of buckets. ``items`` is ``(id, item, load)``, where ``load`` is the fraction of a block
    of rows that the item occupies. ``is_linked`` compares two items, and ``link_matrix`` two arrays of items.

    Every member is first compared with its pivot. Those that link to it form the core and are already connected,
    so a bucket of near-duplicates takes linear time. If many do not, because the pivot is an outlier or the
    duplicates vary, a sample block of members replaces it. The remaining non-core members are compared with all
    members in tiles of two blocks.

    A bucket with no dominant core, such as a long chain of revisions, would need all its tiles. ``refine``
    receives the members ``(bucket, id, item, core)`` of such buckets and returns the memberships to use instead.

    Core expansion does not pay off when most members of a bucket are dissimilar. If given, ``split`` receives the
    members ``(bucket, id)`` of all buckets with many non-core members and returns the ``(bucket, id)`` to compare.
    """

    def find_tile_links(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for tile in iter_sorted_groups(batches, "tile"):
            if len(tile) > 1:
                left = tile.filter(tile["on_left"])
                right = tile.filter(tile["on_right"])
                rows, columns = spanning_cells(link_matrix(left["item"], right["item"]))
                yield np.stack(
                    [left["id"].to_numpy()[rows], right["id"].to_numpy()[columns]]
                )

    pivot_pairs = (
        memberships.where("id <> pivot")
        .groupBy("id", "pivot")
        .agg(F.collect_set("bucket").alias("buckets"))
    )
    compared = materialize(
        pivot_pairs.join(items, "id")
        .join(items.selectExpr("id AS pivot", "item AS pivot_item"), "pivot")
        .withColumn("core", is_linked(F.col("item"), F.col("pivot_item")))
        .drop("pivot_item")
    )
    members = compared.withColumn("bucket", F.explode("buckets")).select(
        _MEMBER_COLUMNS
    )
    links = compared.where("core").selectExpr("id AS s", "pivot AS o")
    if split:
        if (hot_buckets := _find_hot_buckets(members)).count:
            regrouped = split(
                materialize(
                    members.select("bucket", "id").join(
                        hot_buckets.rows, "bucket", "left_semi"
                    )
                )
            )
            links = links.union(
                spanning_links(_with_pivots(regrouped), items, is_linked, link_matrix)
            )
            members = members.join(hot_buckets.rows, "bucket", "left_anti")
    elif (oversized := _find_oversized_buckets(members)) is not None:
        expanded = _expand_cores(members, oversized, link_matrix)
        links = links.union(expanded.where("core").select("id", "pivot"))
        if (
            refine
            and (still_oversized := _find_oversized_buckets(expanded)) is not None
        ):
            refined = refine(expanded.join(still_oversized, "bucket", "left_semi"))
            links = links.union(spanning_links(refined, items, is_linked, link_matrix))
            expanded = expanded.join(still_oversized, "bucket", "left_anti")
        members = members.join(oversized, "bucket", "left_anti").union(expanded)
    sorted_tiles = (
        _build_tiles(members).repartition("tile").sortWithinPartitions("tile")
    )
    return links.union(
        sorted_tiles.mapInArrow(
            lambda batches: spanning_forest(find_tile_links(batches)), LINK_SCHEMA
        )
    )


def find_link_components(links: DataFrame) -> DataFrame:
    """Return ``(node, group_id)`` with each component's smallest id. Links are counted first to size the tasks."""
    link_table = ScratchTable(links)
    return connected_groups(link_table.rows, link_table.count).drop("group_size")


def with_components(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in the row's component, and ``kept``, whether it equals the row's id."""
    components = find_link_components(links).withColumnRenamed("node", id_column)
    component_id = F.coalesce("group_id", id_column)
    return df.join(components, id_column, "left").select(
        *df.columns,
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col(id_column)).alias("kept"),
    )
