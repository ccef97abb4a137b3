"""A multi-index Hamming self-join (Norouzi, Punjani and Fleet, 2012) over signatures of 16-bit symbols."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.linking import spanning_links
from hopweave.llm.tables import broadcast_if_small


@dataclass(frozen=True)
class HammingIndex:
    """Index configuration that splits signatures into ``n_chunks`` chunks of ``chunk_size`` symbols.

    The Hamming distance is the number of symbols in which two signatures differ. By the pigeonhole principle, a pair
    within ``max_distance`` has a chunk with at most ``chunk_errors`` mismatches. Each chunk is indexed once for
    every way to omit that many symbols, so all such pairs share a bucket.
    """

    n_chunks: int = 16
    chunk_size: int = 4
    chunk_errors: int = 1
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if self.n_chunks < 1 or not 0 <= self.chunk_errors < self.chunk_size:
            raise ValueError(
                "An index needs at least one chunk, with fewer errors than symbols."
            )

    @property
    def length(self) -> int:
        """The number of symbols per signature."""
        return self.n_chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance with guaranteed full recall."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def probes(self) -> list[tuple[int, ...]]:
        """Return the positions that must match, for each chunk and each choice of omitted symbols."""
        chunks = (
            range(start, start + self.chunk_size)
            for start in range(0, self.length, self.chunk_size)
        )
        return [
            probe
            for chunk in chunks
            for probe in combinations(chunk, self.chunk_size - self.chunk_errors)
        ]


def signature_buckets(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return ``(id, bucket)`` per signature and probe. Every pair within ``index.max_distance`` shares a bucket."""
    probes = ", ".join(
        f"array({', '.join(map(str, positions))})" for positions in index.probes()
    )
    symbols = ", ".join(
        f"signature[positions[{i}]]"
        for i in range(index.chunk_size - index.chunk_errors)
    )
    exploded = signatures.selectExpr(
        "id", "signature", f"posexplode(array({probes})) AS (probe, positions)"
    )
    return exploded.selectExpr("id", f"xxhash64(probe, {symbols}) AS bucket")


def hamming_links(
    signatures: DataFrame,
    index: HammingIndex,
    split: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links ``(s, o)`` that connect every pair of ``(id, signature)`` rows within ``index.max_distance``.

    The links connect nothing outside the transitive closure of those pairs. For signatures that share no bucket,
    only ids and bucket keys are shuffled. Callers with additional information can pass ``split`` to subdivide hot
    buckets, as in :func:`hopweave.llm.linking.spanning_links`; pairs it separates are not compared in that bucket.
    """

    def is_close(left: Column, right: Column) -> Column:
        mismatches = F.array_remove(F.zip_with(left, right, lambda x, y: x != y), False)
        return F.size(mismatches) <= index.max_distance

    def compute_match_matrix(left: pa.Array, right: pa.Array) -> np.ndarray:
        rows, columns = (
            side.flatten().to_numpy().reshape(-1, index.length)
            for side in (left, right)
        )
        is_match = np.empty((len(rows), len(columns)), bool)
        for start in range(0, len(rows), 32):
            distances = (rows[start : start + 32, None] != columns).sum(
                axis=2, dtype=np.uint16
            )
            is_match[start : start + 32] = distances <= index.max_distance
        return is_match

    buckets = signature_buckets(signatures, index)
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("n_members")
    )
    memberships = buckets.join(
        broadcast_if_small(bucket_stats.filter("n_members > 1").drop("n_members")),
        "bucket",
    )
    items = signatures.select(
        "id",
        F.col("signature").alias("item"),
        F.lit(1 / index.block_rows).alias("load"),
    )
    return spanning_links(
        memberships, items, is_close, compute_match_matrix, split=split
    )
