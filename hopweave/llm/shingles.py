"""Word shingle sets, b-bit MinHash signatures and set overlaps for batches of texts."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopweave.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    list_view,
    concat_ranges,
    mix64,
    word_spans,
)

# Number of shingles per matrix multiplication when counting overlaps.
OVERLAP_COLUMNS = 4096


def _odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and the per-text bounds.

    ASCII letters are lowercased. A text shorter than ``width`` words has one shingle; a text without words has none.
    """
    data, starts, ends, word_bounds = word_spans(pc.ascii_lower(texts))
    word_hashes = hash_spans(data, starts, ends)
    n_words = np.diff(word_bounds)
    offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes
    sums = sum(
        padded[shift : shift + offsets[-1]] * factor
        for shift, factor in enumerate(_odd_multipliers(width))
    )
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = mix64(sums[concat_ranges(offsets[:-1], counts)])
    bounds = lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new)[bounds]


def set_digests(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each shingle set."""
    return [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in pairwise(bounds.tolist())
    ]


def minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return the low 16 bits of ``n_hashes`` MinHash values per set (Li and Koenig, 2010); zeros for an empty set."""
    non_empty = np.flatnonzero(np.diff(bounds))
    values = shingles.astype(np.uint32)
    starts = bounds[non_empty]
    signatures = np.zeros((len(bounds) - 1, n_hashes), np.uint32)
    for position, factor in enumerate(_odd_multipliers(n_hashes).astype(np.uint32)):
        signatures[non_empty, position] = np.minimum.reduceat(values * factor, starts)
    return signatures.astype(np.int16)


def pairwise_overlap_sizes(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact intersection and union sizes for every pair of left and right sets."""
    sides = []
    for values, bounds in (list_view(left), list_view(right)):
        order, sizes = np.argsort(values), np.diff(bounds)
        sides.append(
            (values[order], np.repeat(np.arange(len(sizes)), sizes)[order], sizes)
        )

    def build_incidence(
        columns: np.ndarray, values: np.ndarray, set_ids: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        in_range = slice(
            np.searchsorted(values, columns[0]),
            np.searchsorted(values, columns[-1], "right"),
        )
        column_indices = np.searchsorted(columns, values[in_range])
        is_match = columns[column_indices] == values[in_range]
        matrix = np.zeros((len(sizes), len(columns)), np.float32)
        matrix[set_ids[in_range][is_match], column_indices[is_match]] = 1
        return matrix

    (left_values, _, left_sizes), (right_values, _, right_sizes) = sides
    distinct = [
        np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
        for values in (left_values, right_values)
    ]
    shared = np.intersect1d(*distinct, assume_unique=True)
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), OVERLAP_COLUMNS):
        columns = shared[start : start + OVERLAP_COLUMNS]
        intersections += (
            build_incidence(columns, *sides[0]) @ build_incidence(columns, *sides[1]).T
        ).astype(np.int64)
    return intersections, left_sizes[:, None] + right_sizes - intersections
