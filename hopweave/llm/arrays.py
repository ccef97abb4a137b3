"""NumPy views of Arrow columns, for use on executors.

A ragged column is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_REGEX = r"[^\x20\x09-\x0D]+"
# Text is processed in slices of about this size to keep intermediate arrays small regardless of batch size.
SLICE_BYTES = 1 << 18
# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit window.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string column. Nulls are treated as empty strings."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_view(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column with no nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def string_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 bytes and offsets, without copying the bytes."""
    offset_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def slices_by_size(
    rows: pa.Array, sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split rows into consecutive slices, each no larger than ``limit`` plus the size of its first row."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        rows[start:end] for start, end in pairwise([0, *boundaries.tolist(), len(rows)])
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string column between rows into slices of about ``limit`` bytes, replacing nulls with empty strings."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    return slices_by_size(texts, pc.binary_length(texts).to_numpy(), limit)


def word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split non-null texts on ASCII whitespace. Return the bytes, word starts, word ends and per-text word offsets."""
    data, text_offsets = utf8_view(pc.binary_join_element_wise(texts, "", " "))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return (
        data,
        boundaries[0::2],
        boundaries[1::2],
        np.searchsorted(boundaries[0::2], text_offsets),
    )


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mix to 64-bit integers, using the constants of the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each non-empty span."""
    n_blocks = (ends - starts + 7) >> 3
    remaining = np.repeat(ends - starts, n_blocks) - 8 * concat_ranges(
        np.zeros_like(starts), n_blocks
    )
    blocks = (
        byte_windows(data)[np.repeat(ends, n_blocks) - remaining]
        & BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining.view(np.uint64)),
        lengths_to_offsets(n_blocks)[:-1],
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. The partition must be sorted by ``key``."""
    buffered, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
            if buffered and keys[start] != current_key:
                yield buffered[0] if len(buffered) == 1 else pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch[start:end])
            current_key = keys[start]
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by the integer column ``key`` so no key spans two batches. Sizes stay about the same."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows`` rows. The last batch may be smaller."""
    buffered, n_buffered = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, n_buffered = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
