"""Find near-duplicate vectors with an exact, tiled cosine similarity join that prunes along the principal axes."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.llm.arrays import list_view, concat_ranges, iter_sorted_groups
from hopweave.llm.linking import spanning_forest, spanning_cells, with_components
from hopweave.llm.tables import is_finite_vector, deterministic_uniform
from hopweave.sources.scratch import ScratchTable, materialize

# Vector components per slab (a range partition of the first principal axis). A task holds two slabs, and a vector
# is replicated once per slab within its search radius.
SLAB_COMPONENTS = 1 << 21
# Block size, in rows and columns, of each matrix multiplication in a task.
PANEL_ROWS = 512
# Number of axes in the first pruning step; each later step doubles the cumulative count.
LEADING_AXES = 16
# Bounds are computed in single precision and relaxed by this much so that rounding never drops a link.
BOUND_TOLERANCE = 1e-3
# Maximum jitter used to spread vectors that tie on the first axis across slabs.
TIE_SHIFT = 1e-6
# Rows (s, o) are links of a spanning forest; rows (s, digest, n_links) are partial counts for one vector.
TILE_RESULT_SCHEMA = pa.schema(
    {"s": pa.int64(), "o": pa.int64(), "digest": pa.int64(), "n_links": pa.int64()}
)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow and underflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(
        matrix,
        -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1],
        dtype=np.float64,
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_by_dimension(
    vectors: pa.ListArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the vectors of dimension ``dim``, and those vectors as a rescaled matrix."""
    values, bounds = list_view(vectors)
    rows = np.flatnonzero(np.diff(bounds) == dim)
    return rows, _rescale_rows(
        values[concat_ranges(bounds[rows], np.full_like(rows, dim))].reshape(-1, dim)
    )


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize rows and project them onto ``axes``. A dimension mismatch skips the projection; results stay exact."""
    return (
        _normalize_rows(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _normalize_rows(matrix)
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes as orthonormal columns, in descending eigenvalue order.

    They are computed from the second moments of all vectors of the most common dimension.
    """
    most_common = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.zeros((0, 0))
    dim = most_common.length

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalized = (
            _normalize_rows(_select_by_dimension(batch["vector"], dim)[1])
            for batch in batches
        )
        total = sum((matrix.T @ matrix for matrix in normalized), np.zeros((dim, dim)))
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    partial_moments = vectors.select("vector").mapInArrow(
        compute_moments, "cell bigint, moment double"
    )
    moments = (
        partial_moments.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        np.linalg.eigh(moments["moment"].to_numpy().reshape(dim, dim))
        .eigenvectors[:, ::-1]
        .copy()
    )


class _Panel:
    """A block of a tile's vectors, with the projected coordinates and residual norms for each pruning step."""

    def __init__(self, rows: np.ndarray, matrix: np.ndarray, axes: np.ndarray) -> None:
        self.rows, self.vectors = rows, matrix[rows]
        projected = _project_onto_axes(self.vectors, axes).astype(np.float32)
        ends = [
            LEADING_AXES << step
            for step in range(((matrix.shape[1] - 1) // LEADING_AXES).bit_length())
        ]
        self.steps = [
            (projected[:, start:end], np.linalg.norm(projected[:, end:], axis=1))
            for start, end in zip([0, *ends], ends)
        ]

    def links_with(
        self, other: "_Panel", threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both panels' candidate rows and a mask of the pairs with cosine similarity >= ``threshold``.

        After each step, the rest of a dot product is bounded by the product of the residual norms
        (Cauchy-Schwarz). Rows and columns with no pair that can still reach the threshold are pruned.
        """
        left_idx = np.arange(len(self.rows))
        right_idx = np.arange(len(other.rows))
        partial_dots = None
        for (left, left_resid), (right, right_resid) in zip(self.steps, other.steps):
            upper_bounds = (
                np.column_stack([left, left_resid])[left_idx]
                @ np.column_stack([right, right_resid])[right_idx].T
            )
            if partial_dots is not None:
                upper_bounds += partial_dots
            is_candidate = upper_bounds >= threshold - BOUND_TOLERANCE
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            left_idx = left_idx[rows]
            right_idx = right_idx[columns]
            partial_dots = upper_bounds[rows].take(columns, axis=1) - np.outer(
                left_resid[left_idx], right_resid[right_idx]
            )
        left = self.vectors[left_idx]
        right = other.vectors[right_idx]
        cosines = (
            left
            @ right.T
            / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        )
        return self.rows[left_idx], other.rows[right_idx], cosines >= threshold


def _compare_tile(
    tile: pa.RecordBatch, axes: np.ndarray, threshold: float
) -> Iterator[dict]:
    """Compare a slab with itself, or with the vectors replicated from one earlier slab."""
    is_left = tile["at_home"].to_numpy(zero_copy_only=False)
    is_right = tile["visiting"].to_numpy(zero_copy_only=False)
    matrix = _rescale_rows(tile["vector"].flatten().to_numpy().reshape(len(tile), -1))
    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    left_panels, right_panels = (
        [
            _Panel(rows[start : start + PANEL_ROWS], matrix, axes)
            for start in range(0, len(rows), PANEL_ROWS)
        ]
        for rows in map(np.flatnonzero, (is_left, is_right))
    )
    is_self_join = (is_left & is_right).any()

    def find_and_count_links() -> Iterator[np.ndarray]:
        for i, left_panel in enumerate(left_panels):
            for right_panel in right_panels[: i + 1] if is_self_join else right_panels:
                left_rows, right_rows, is_linked = left_panel.links_with(
                    right_panel, threshold
                )
                if is_self_join:
                    is_linked &= left_rows[:, None] > right_rows
                n_links[left_rows] += np.einsum(
                    "ij,j->i", is_linked, n_copies[right_rows]
                )
                n_links[right_rows] += np.einsum(
                    "ij,i->j", is_linked, n_copies[left_rows]
                )
                rows, columns = spanning_cells(is_linked)
                yield np.stack([ids[left_rows[rows]], ids[right_rows[columns]]])

    yield from (
        {"s": links["s"], "o": links["o"]}
        for links in spanning_forest(find_and_count_links())
    )
    yield {
        "digest": tile["digest"].filter(n_links > 0),
        "s": ids[n_links > 0],
        "n_links": n_links[n_links > 0],
    }


def _choose_slab_rows(distinct: ScratchTable, dim: int) -> int:
    """Return the largest row count per slab that fits ``SLAB_COMPONENTS`` and still gives each core a tile."""
    min_slabs = math.sqrt(
        2 * distinct.rows.sparkSession.sparkContext.defaultParallelism
    )
    return max(
        min(SLAB_COMPONENTS // max(dim, 1), math.ceil(distinct.count / min_slabs)), 1
    )


def _build_tiles(
    distinct: ScratchTable, axes: np.ndarray, threshold: float, slab_rows: int
) -> DataFrame:
    """Range-partition vectors into equal-sized slabs on the first axis, and replicate each to all slabs in range."""

    @F.arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        projections = np.zeros(len(vectors))
        for dim in np.unique(vectors.value_lengths()):
            rows, matrix = _select_by_dimension(vectors, dim)
            projections[rows] = _project_onto_axes(matrix, axes[:, :1])[:, 0]
        return pa.array(projections)

    jitter = TIE_SHIFT * deterministic_uniform("digest")
    projected = materialize(
        distinct.rows.withColumn("place", project_onto_first_axis("vector") + jitter)
    )
    n_slabs = max(math.ceil(distinct.count / slab_rows), 1)
    splits = np.array(
        projected.approxQuantile(
            "place", [n / n_slabs for n in range(n_slabs)], 0.1 / n_slabs
        )[1:]
    )
    radius = math.sqrt(2 - 2 * threshold) + BOUND_TOLERANCE

    @F.arrow_udf("first bigint, own bigint, last bigint")
    def assign_slabs(projections: pa.Array) -> pa.Array:
        slab_ids = [
            np.searchsorted(splits, projections.to_numpy() + offset)
            for offset in (-radius, 0, radius)
        ]
        return pa.StructArray.from_arrays(slab_ids, ["first", "own", "last"])

    pair_expr = f"least(slabs.own, other) * {n_slabs} + greatest(slabs.own, other)"
    with_slabs = projected.withColumn("slabs", assign_slabs("place"))
    return with_slabs.withColumn(
        "other", F.explode(F.sequence("slabs.first", "slabs.last"))
    ).selectExpr(
        f"size(vector) * {n_slabs**2}L + {pair_expr} AS tile",
        "slabs.own >= other AS at_home",
        "slabs.own <= other AS visiting",
        *distinct.rows.columns,
    )


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, slab_rows: int | None = None
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``; no link is missed.
    ``n_links`` counts the other rows linked directly. ``component_id`` is the smallest id in the connected
    component, and that vector is kept. Identical vectors are deduplicated before comparison, and tasks return
    counts and spanning forests instead of all pairs. Unless ``slab_rows`` is given, slabs are sized in bytes,
    so memory use does not grow with the vector dimension.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors of different
    dimensions are never linked. Rows that share an id are counted separately and belong to the same component.
    A row with a null id has no links and is kept, with a null component. Empty input returns no rows.
    Other columns are ignored, regardless of name.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")
    is_valid = (
        is_finite_vector("embedding")
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull()
    )
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    rows = rows.selectExpr(
        "*",
        "xxhash64(vector) AS digest",
        "if(vector IS NULL, NULL, xxhash64(1, vector)) AS check",
    )
    distinct = ScratchTable(
        rows.filter("vector IS NOT NULL")
        .groupBy("digest", "check")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("n_copies"),
            F.any_value("vector").alias("vector"),
        )
    )
    axes = principal_axes(distinct.rows)

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            for result in _compare_tile(tile, axes, threshold):
                nulls = pa.nulls(len(result["s"]), pa.int64())
                yield pa.record_batch(
                    [result.get(name, nulls) for name in TILE_RESULT_SCHEMA.names],
                    TILE_RESULT_SCHEMA,
                )

    tiles = _build_tiles(
        distinct, axes, threshold, slab_rows or _choose_slab_rows(distinct, len(axes))
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    results = materialize(
        sorted_tiles.mapInArrow(
            compare_tiles, "s bigint, o bigint, digest bigint, n_links bigint"
        )
    )
    counts = (
        results.filter("o IS NULL")
        .groupBy("digest", F.expr("s AS id"))
        .agg(F.expr("sum(n_links) AS n_links"))
    )
    duplicate_groups = distinct.rows.drop("vector").join(
        counts, ["digest", "id"], "left"
    )
    members = materialize(
        rows.join(duplicate_groups, ["digest", "check"], "left").selectExpr(
            "vec_id",
            "id",
            "coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links",
        )
    )
    links = (
        results.filter("o IS NOT NULL")
        .select("s", "o")
        .union(members.filter("vec_id <> id").select("vec_id", "id"))
    )
    return with_components(members.drop("id"), "vec_id", links)
