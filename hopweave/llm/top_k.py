"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Vector components are assigned round-robin to a few slices. For a given query, each slice produces a list of
partial scores, and a candidate's score is the sum of its partial scores.

1. Fully score the top entries of each list. Their k-th best score is a lower bound that serves as the cutoff.
2. A candidate that reaches the cutoff must score at least ``cutoff / n_slices`` in some list. Send the cutoff
   to every candidate block and collect the entries that meet this threshold.
3. Score those entries exactly and rank them.

Queries and candidates are cogrouped into tiles of two bounded blocks, so neither side has to fit on one machine.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.frames import top_k_per_group
from hopweave.llm.arrays import list_array, list_view, concat_ranges
from hopweave.llm.tables import is_finite_vector
from hopweave.sources.scratch import ScratchTable, materialize

# If the product of two vectors' norms is below this, all their partial scores fit in 64 bits.
SAFE_NORM_PRODUCT = 2.0**62
# Number of partial scores that a task holds in memory at once.
PANEL_CELLS = 1 << 20
# Phase 1 takes the top HEAD_FACTOR * k entries of each list; more entries give a tighter cutoff.
HEAD_FACTOR = 8
INT64_MIN = np.iinfo(np.int64).min

TileHandler = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], dict]


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null or non-finite. Fails on int64 overflow."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    quantized = F.when(
        F.forall(scaled, lambda x: F.abs(x) < 2.0**63),
        F.transform(scaled, lambda x: F.floor(x)),
    )
    overflow_error = F.raise_error(
        "A quantised component does not fit 64 bits; use a smaller scale."
    )
    return F.when(is_finite_vector(vector), quantized.otherwise(overflow_error))


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert integer vectors to a zero-padded matrix with one row per vector."""
    values, bounds = list_view(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix.ravel()[
        concat_ranges(width * np.arange(len(vectors)), np.diff(bounds))
    ] = values
    return matrix


def _score_large_norm_pairs(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the pairs whose norms risk overflow, and their scores computed with arbitrary precision."""
    norms = (np.linalg.norm(side, axis=1) for side in (queries, candidates))
    is_large = (np.outer(*norms) >= SAFE_NORM_PRODUCT) & (query_ids[:, None] != ids)
    scores = np.zeros(is_large.shape, np.int64)
    for row in np.flatnonzero(is_large.any(axis=1)):
        exact = candidates[is_large[row]].astype(object) @ queries[row].astype(object)
        if len(overflow_ids := ids[is_large[row]][np.abs(exact) >= 2**63]):
            raise OverflowError(
                f"The score of query {query_ids[row]} and vector {overflow_ids[0]} does not fit 64 bits."
            )
        scores[row, is_large[row]] = exact
    return is_large, scores[is_large]


def _iter_partial_scores(
    requests: pa.RecordBatch,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    n_slices: int,
) -> Iterator[np.ndarray]:
    """Yield each slice's partial scores, with self-matches ranked last. Uses float64 where it is exact.

    A partial score can overflow even when the total fits, so the totals of large-norm pairs are split evenly
    across the slices.
    """
    score_bound = (
        float(np.abs(queries).max(initial=0))
        * float(np.abs(candidates).max(initial=0))
        * queries.shape[1]
    )
    dtype = np.float64 if score_bound < 2.0**53 else np.int64
    query_ids = requests["query_id"].to_numpy()
    self_matches = np.nonzero(query_ids[:, None] == ids)
    if may_overflow := score_bound >= SAFE_NORM_PRODUCT:
        is_large, totals = _score_large_norm_pairs(query_ids, queries, ids, candidates)
    for slice_index in range(n_slices):
        left, right = (
            side[:, slice_index::n_slices].astype(dtype)
            for side in (queries, candidates)
        )
        scores = (left @ right.T).astype(np.int64)
        if may_overflow:
            scores[is_large] = -(-totals // n_slices)
        scores[self_matches] = INT64_MIN
        yield scores


def _top_indices_per_row(
    rows: np.ndarray, scores: np.ndarray, columns: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each row's ``count`` highest scores, breaking ties by lowest column."""
    order = np.lexsort((columns, -scores, rows))
    return order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < count
    ]


def _make_top_entries_handler(n_slices: int, depth: int) -> TileHandler:
    """Build the phase 1 tile handler, which returns the top ``depth`` entries of each list."""

    def handler(
        requests: pa.RecordBatch,
        queries: np.ndarray,
        ids: np.ndarray,
        candidates: np.ndarray,
    ) -> dict:
        scores = np.vstack(
            list(_iter_partial_scores(requests, queries, ids, candidates, n_slices))
        )
        kth = max(len(ids) - depth, 0)
        rows, columns = np.nonzero(
            scores >= np.maximum(np.partition(scores, kth)[:, [kth]], INT64_MIN + 1)
        )
        top = _top_indices_per_row(rows, scores[rows, columns], columns, depth)
        rows, columns = rows[top], columns[top]
        list_indices, query_indices = np.divmod(rows, len(requests))
        query_ids = requests["query_id"].take(query_indices)
        return {
            "query_id": query_ids,
            "list": list_indices,
            "vec_id": ids[columns],
            "score": scores[rows, columns],
        }

    return handler


def _make_threshold_handler(n_slices: int) -> TileHandler:
    """Build the phase 2 tile handler, which returns the entries that reach ``cutoff / n_slices`` in some list.

    Entries that would lose the tie-break on id must exceed that threshold.
    """

    def handler(
        requests: pa.RecordBatch,
        queries: np.ndarray,
        ids: np.ndarray,
        candidates: np.ndarray,
    ) -> dict:
        cutoffs, cutoff_ids = (
            requests[name].to_numpy()[:, None] for name in ("cutoff", "cutoff_id")
        )
        thresholds = np.where(
            ids > cutoff_ids, cutoffs // n_slices + 1, -(-cutoffs // n_slices)
        )
        max_scores = np.maximum.reduce(
            list(_iter_partial_scores(requests, queries, ids, candidates, n_slices))
        )
        rows, columns = np.nonzero(max_scores >= thresholds)
        entries = list_array(
            ids[columns], np.searchsorted(rows, np.arange(len(requests) + 1))
        )
        return {name: requests[name] for name in ("query_id", "vector", "block")} | {
            "entries": entries
        }

    return handler


def _make_exact_score_handler(k: int) -> TileHandler:
    """Build the phase 3 tile handler, which returns the top k of each request's entries by exact score."""

    def handler(
        requests: pa.RecordBatch,
        queries: np.ndarray,
        ids: np.ndarray,
        candidates: np.ndarray,
    ) -> dict:
        entries, bounds = list_view(requests["entries"])
        rows = np.repeat(np.arange(len(requests)), np.diff(bounds))
        columns = np.searchsorted(ids, entries)
        per_query = zip(np.split(columns, bounds[1:-1]), queries)
        # Phase 1 verified that every score fits in 64 bits, so intermediate wraparound does not affect the result.
        scores = np.concatenate(
            [candidates[indices] @ query for indices, query in per_query]
        )
        top = _top_indices_per_row(rows, scores, columns, k)
        return {
            "query_id": requests["query_id"].take(rows[top]),
            "vec_id": entries[top],
            "score": scores[top],
        }

    return handler


@dataclass(frozen=True)
class _Tiling:
    """Candidates hash-partitioned into ``n_blocks`` blocks, each paired with ``n_groups`` groups of queries."""

    candidates: DataFrame
    n_blocks: int
    n_groups: int

    def block_of(self, id_column: str) -> Column:
        return F.pmod(F.xxhash64(id_column), F.lit(self.n_blocks)).alias("block")

    def to_every_block(self, queries: DataFrame) -> DataFrame:
        return queries.selectExpr(
            "*", f"explode(sequence(0L, {self.n_blocks - 1}L)) AS block"
        )

    def ask(self, requests: DataFrame, handler: TileHandler, schema: str) -> DataFrame:
        """Apply ``handler`` to requests ``(query_id, vector, block, ...)`` and their candidate block, sorted by id."""

        def process_tile(tile_requests: pa.Table, block: pa.Table) -> pa.Table:
            if not len(tile_requests) or not len(block):
                return pa.table({})
            block = pa.concat_batches(block.sort_by("vec_id").to_batches())
            tile_requests = pa.concat_batches(tile_requests.to_batches())
            width = max(
                side["vector"].value_lengths().to_numpy().max()
                for side in (tile_requests, block)
            )
            ids = block["vec_id"].to_numpy()
            candidates = _to_padded_matrix(block["vector"], width)
            batch_size = math.ceil(PANEL_CELLS / len(ids))
            batches = (
                tile_requests[start : start + batch_size]
                for start in range(0, len(tile_requests), batch_size)
            )
            return pa.concat_tables(
                pa.table(
                    handler(
                        batch,
                        _to_padded_matrix(batch["vector"], width),
                        ids,
                        candidates,
                    )
                )
                for batch in batches
            )

        grouped = requests.withColumn(
            "group", F.pmod(F.xxhash64("query_id"), F.lit(self.n_groups))
        )
        groups = F.expr(f"explode(sequence(0L, {self.n_groups - 1}L)) AS group")
        replicated = self.candidates.select(
            "vec_id", "vector", self.block_of("vec_id"), groups
        )
        return (
            grouped.groupBy("block", "group")
            .cogroup(replicated.groupBy("block", "group"))
            .applyInArrow(process_tile, schema)
        )


def _top_by_score(entries: DataFrame, count: int, group: str) -> DataFrame:
    return top_k_per_group(entries, count, group, "score DESC, vec_id", "rank")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    ).dropna()
    return non_null.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    n_slices: int = 2,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest inner products per query.

    Both inputs are ``(vec_id, vector)`` with vectors from :func:`quantize`. Ties are broken by smallest id, and
    the candidate with the query's own id is excluded. Rows with a null id or vector are dropped. Rows are
    deduplicated by id, keeping the minimum vector. Missing components are treated as zero. If either input is
    empty, so is the result. Vectors of any norm are supported; a score of magnitude 2**63 or more raises an error.
    """
    query_table = ScratchTable(
        _deduplicate_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    # Identical vectors tie for every query, so keep only the first k, plus one in case a self-match is excluded.
    eligible = ScratchTable(
        top_k_per_group(
            _deduplicate_vectors(candidates), k + 1, "vector", "vec_id"
        ).drop("place")
    )
    tiling = _Tiling(
        eligible.rows,
        eligible.count // block_rows + 1,
        query_table.count // block_rows + 1,
    )

    def score_and_rank(requests: DataFrame) -> DataFrame:
        return _top_by_score(
            tiling.ask(
                requests,
                _make_exact_score_handler(k),
                "query_id bigint, vec_id bigint, score bigint",
            ),
            k,
            "query_id",
        )

    depth = HEAD_FACTOR * k
    schema = "query_id bigint, list bigint, vec_id bigint, score bigint"
    top_entries = tiling.ask(
        tiling.to_every_block(query_table.rows),
        _make_top_entries_handler(n_slices, depth),
        schema,
    )
    entries_by_block = _top_by_score(top_entries, depth, "query_id, list").groupBy(
        "query_id", tiling.block_of("vec_id")
    )
    initial_top_k = score_and_rank(
        entries_by_block.agg(F.collect_set("vec_id").alias("entries")).join(
            query_table.rows, "query_id"
        )
    )
    cutoffs = initial_top_k.groupBy("query_id").agg(
        F.expr("min(score) AS cutoff"), F.expr("max_by(vec_id, rank) AS cutoff_id")
    )

    cutoff_requests = tiling.to_every_block(
        materialize(query_table.rows.join(cutoffs, "query_id"))
    )
    schema = (
        "query_id bigint, vector array<bigint>, block bigint, entries array<bigint>"
    )
    qualifying = tiling.ask(
        cutoff_requests, _make_threshold_handler(n_slices), schema
    ).filter("size(entries) > 0")
    return score_and_rank(qualifying).select("query_id", "rank", "vec_id", "score")
