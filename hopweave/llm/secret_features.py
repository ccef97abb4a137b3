"""Batch tokenization and feature extraction for the secret tagger."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopweave.llm.arrays import BYTE_MASKS, lengths_to_offsets, byte_windows, utf8_view

VALUE_BITS = 15
N_VALUES = 1 << VALUE_BITS
SPACE = 0
LOWER = 1
UPPER = 2
DIGIT = 4
SYMBOL = 8
NON_ASCII = 16
# Context window for shape and word features, as offsets from the current token (negative means preceding).
SHAPE_OFFSETS = (-1, 0, 1)
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
# Thresholds on a document's fraction of symbol tokens that separate prose, markup, config and code.
SYMBOL_RATIO_THRESHOLDS = (0.15, 0.3, 0.45)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, NON_ASCII, np.uint8)
    classes[:128] = SPACE
    chars_by_class = {
        LOWER: string.ascii_lowercase,
        UPPER: string.ascii_uppercase,
        DIGIT: string.digits,
        SYMBOL: string.punctuation,
    }
    for char_class, characters in chars_by_class.items():
        classes[list(characters.encode())] = char_class
    return classes


BYTE_CLASSES = _byte_classes()
BYTE_FAMILIES = np.where(BYTE_CLASSES & (UPPER | DIGIT), LOWER, BYTE_CLASSES).astype(
    np.uint8
)
LENGTH_BINS = np.digitize(np.arange(33), (2, 4, 7, 11, 16, 22, 32))
# The highest bin separates random keys from long camelCase identifiers.
CLASS_CHANGE_BINS = np.digitize(np.arange(15), (3, 7, 14))


class Tokens(NamedTuple):
    """Token byte ranges, token index bounds per text, starting byte offset per text, and token features."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    features: np.ndarray


def _shape_features(
    classes: np.ndarray, lengths: np.ndarray, changes: np.ndarray
) -> np.ndarray:
    """Pack the character class mask, binned length and binned class change count into 10 bits."""
    return (
        classes
        | LENGTH_BINS.take(lengths, mode="clip") << 5
        | CLASS_CHANGE_BINS.take(changes, mode="clip") << 8
    )


def _values_at_offset(
    values: np.ndarray, bounds: np.ndarray, offset: int
) -> np.ndarray:
    """Return the value at ``offset`` from each token, or zero if that position is outside the token's text."""
    shifted = np.roll(values, -offset)
    pad_indices = (
        bounds[:, None] + np.arange(min(-offset, 0), max(-offset, 0))
    ).ravel()
    shifted[pad_indices[(pad_indices >= 0) & (pad_indices < len(values))]] = 0
    return shifted


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into runs of ASCII letters and digits, runs of non-ASCII characters, and single symbols."""
    data, text_offsets = utf8_view(pc.binary_join_element_wise(texts, "", " "))
    classes = BYTE_CLASSES.take(data)
    families = BYTE_FAMILIES.take(data)
    split_points = np.flatnonzero(
        (families != np.roll(families, 1)) | (families == SYMBOL)
    )
    non_space = np.flatnonzero(families[split_points] != SPACE)
    starts = split_points[non_space]
    ends = split_points[non_space + 1]
    lengths = ends - starts
    bounds = np.searchsorted(starts, text_offsets)

    class_masks = np.bitwise_or.reduceat(classes, starts)
    cumulative_changes = np.cumsum(classes != np.roll(classes, 1), dtype=np.int32)
    changes = cumulative_changes[ends - 1] - cumulative_changes[starts]
    after_space = families[starts - 1] == SPACE
    before_space = families[ends] == SPACE
    shapes = (
        _shape_features(class_masks, lengths, changes)
        | after_space << 10
        | before_space << 11
    )

    run_first = np.flatnonzero(after_space)
    run_last = np.flatnonzero(before_space)
    run_shapes = _shape_features(
        np.bitwise_or.reduceat(class_masks, run_first),
        ends[run_last] - starts[run_first],
        np.add.reduceat(changes, run_first),
    )
    run_features = np.repeat(run_shapes, run_last - run_first + 1) << 5 | class_masks

    lowered = byte_windows(data | (classes == UPPER) * np.uint8(0x20))[
        starts
    ] & BYTE_MASKS.take(lengths, mode="clip")
    word_hashes = (lowered * np.uint64(0x9E3779B97F4A7C15) >> (64 - VALUE_BITS)).view(
        np.int64
    )

    n_tokens = np.diff(bounds)
    symbol_ratio = np.diff(
        lengths_to_offsets(class_masks == SYMBOL)[bounds]
    ) / np.maximum(n_tokens, 1)
    has_assignment = (
        np.diff(np.searchsorted(np.flatnonzero(data == ord("=")), text_offsets)) > 0
    )
    doc_features = (
        np.repeat(
            2 * np.digitize(symbol_ratio, SYMBOL_RATIO_THRESHOLDS) + has_assignment,
            n_tokens,
        )
        << 5
        | class_masks
    )

    features = [
        *(_values_at_offset(shapes, bounds, offset) for offset in SHAPE_OFFSETS),
        *(_values_at_offset(word_hashes, bounds, offset) for offset in WORD_OFFSETS),
        run_features,
        doc_features,
    ]
    return Tokens(starts, ends, bounds, text_offsets, np.stack(features))
