"""Span deduplication that hashes lines or paragraphs and keeps the earliest occurrence of each."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopweave.functions.pieces import min_per_group
from hopweave.llm.arrays import (
    lengths_to_offsets,
    coalesce_batches,
    hash_spans,
    list_array,
    list_view,
    concat_ranges,
    mix64,
    string_array,
    text_slices,
    utf8_view,
    rebatch_by_key,
    word_spans,
)
from hopweave.sources.scratch import materialize

# Units hashed per batch. In repetitive text a window starts at every word, so units are far larger than the text.
HASHED_UNITS = 16_384
# Units per batch for map-side duplicate detection before the shuffle.
SETTLED_UNITS = 500_000
# Occurrences of one window whose extensions are compared in one task. More frequent windows are salted into parts.
PART_OCCURRENCES = 4096

TEXT_SCHEMA = "doc_id bigint, variant int"
UNIT_SCHEMA = f"{TEXT_SCHEMA}, digest bigint, check int, first_word int, n_words int, is_line boolean"
SETTLED_SCHEMA = f"{UNIT_SCHEMA}, again boolean, shared boolean"
EXTENSIONS_SCHEMA = f"{TEXT_SCHEMA}, digests array<bigint>, check int, first_word int, side int, covered int, parts int"
PROBE_FIELDS = ("digest", "check", "first_word", "side", "covered", "parts")
RANGE_COLUMNS = ("removed", "removed_lines", "removed_passages")
RANGES_SCHEMA = "array<struct<start: bigint, end: bigint>>"
CUT_SCHEMA = "text string, " + ", ".join(
    f"{name} {RANGES_SCHEMA}" for name in RANGE_COLUMNS
)

_TEXT = ["doc_id", "variant"]


@dataclass(frozen=True)
class DedupConfig:
    """Settings for which units are hashed and how long a duplicate must be to be removed.

    A unit is a line, or with ``paragraphs`` the text between blank lines, ignoring case and spacing.

    A passage embedded in a line matches no such unit, so windows of ``window_words`` words are also hashed,
    starting at content-defined positions (winnowing). Every duplicate passage of ``passage_words`` words
    contains one. Matched windows are then extended word by word for as long as any earlier occurrence
    matches, so the entire passage is removed. With ``passage_words=None`` only whole lines or paragraphs
    are hashed.

    By default every duplicate line is removed. A higher ``min_words`` keeps those with fewer words, counted
    together with adjacent duplicates. Note that a line without spaces is one word, regardless of its length.
    """

    paragraphs: bool = False
    min_words: int = 1
    window_words: int = 32
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if (
            self.passage_words
            and not 2 <= self.window_words <= self.passage_words < 2 * self.window_words
        ):
            raise ValueError(
                "A passage must be at least as long as a window, and shorter than two."
            )


def _rolling_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling minimum or maximum over ``width`` consecutive values."""
    covered = 1
    while (step := min(covered, width - covered)) > 0:
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def _select_minimizers(
    word_hashes: np.ndarray, offsets: np.ndarray, units: DedupConfig
) -> np.ndarray:
    """Return the starts of windows that rank lowest within some passage, by the hash of their first two words."""
    n_windows = units.passage_words - units.window_words + 1
    in_bounds = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word_hashes))
        >= units.window_words
    )
    ranks = (
        mix64(word_hashes + 3 * np.roll(word_hashes, -1)) | np.uint64(1)
    ) * in_bounds
    min_ranks = _rolling_reduce(np.minimum, np.pad(ranks, n_windows - 1), n_windows)
    return np.flatnonzero(
        in_bounds & (ranks == _rolling_reduce(np.maximum, min_ranks, n_windows))
    )


def _hash_word_spans(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return two rows of span hashes: the sum and the XOR of the word hashes, each mixed with its position."""
    positions = concat_ranges(np.zeros_like(starts), lengths)
    offsets = lengths_to_offsets(lengths)
    mixed = mix64(
        word_hashes[np.repeat(starts, lengths) + positions] + positions.view(np.uint64)
    ).view(np.int64)
    return np.stack(
        [ufunc.reduceat(mixed, offsets[:-1]) for ufunc in (np.add, np.bitwise_xor)]
    )


def _hash_units(
    texts: pa.Array, units: DedupConfig
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each unit's row index, and columns with its 96-bit digest, word span and kind."""
    data, byte_starts, byte_ends, offsets = word_spans(pc.utf8_lower(texts))
    word_hashes = hash_spans(data, byte_starts, byte_ends)
    line_starts, n_breaks = np.unique(
        np.searchsorted(byte_starts, np.flatnonzero(data == 0x0A)), return_counts=True
    )
    bounds = np.union1d(
        line_starts[n_breaks >= (2 if units.paragraphs else 1)], offsets
    )
    anchors = (
        _select_minimizers(word_hashes, offsets, units)
        if units.passage_words
        else bounds[:0]
    )
    starts = np.concatenate([bounds[:-1], anchors])
    order = np.argsort(starts, kind="stable")
    starts, lengths = (
        starts[order],
        np.concatenate([np.diff(bounds), np.full_like(anchors, units.window_words)])[
            order
        ],
    )

    batches = (
        slice(i, i + HASHED_UNITS) for i in range(0, len(starts) + 1, HASHED_UNITS)
    )
    digests, checks = np.hstack(
        [
            _hash_word_spans(word_hashes, starts[batch], lengths[batch])
            for batch in batches
        ]
    )
    # A window-length line must not count as an earlier occurrence of the window that starts at the same word.
    is_line = order < len(bounds) - 1
    digests = np.where(is_line, ~digests, digests)
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    return row_idx, {
        "digest": digests,
        "check": (checks >> 32).astype(np.int32),
        "first_word": (starts - offsets[row_idx]).astype(np.int32),
        "n_words": lengths.astype(np.int32),
        "is_line": is_line,
    }


def _flag_batch_duplicates(units: pa.RecordBatch) -> pa.RecordBatch:
    """Flag units that have an earlier occurrence (``again``) or any other occurrence (``shared``) in the batch."""

    def factorize_with(codes: np.ndarray, column: str) -> np.ndarray:
        return pd.factorize((codes << 32) + units[column].to_numpy())[0]

    doc_ids = units["doc_id"].to_numpy()
    starts = units["first_word"].to_numpy()
    unit_ids = factorize_with(pd.factorize(units["digest"].to_numpy())[0], "check")
    in_later_doc = doc_ids > min_per_group(doc_ids, unit_ids)
    is_repeat = in_later_doc | (
        starts
        > min_per_group(starts, factorize_with(2 * unit_ids + in_later_doc, "variant"))
    )
    is_shared = np.bincount(unit_ids)[unit_ids] > 1
    return units.append_column("again", pa.array(is_repeat)).append_column(
        "shared", pa.array(is_shared)
    )


def _flag_global_duplicates(flagged_units: DataFrame) -> DataFrame:
    """Find all occurrences of non-unique units in one shuffle, setting ``is_repeat`` on all but the earliest.

    Duplicates already flagged within a batch are salted, so a hot key receives only one row per batch.
    """
    spec = "PARTITION BY digest, check, salt"
    salted = flagged_units.selectExpr(
        "*", "if(again, hash(doc_id, first_word), 0) AS salt"
    )
    counted = salted.selectExpr(
        "*", f"min(doc_id) OVER ({spec}) AS owner", f"count(*) OVER ({spec}) AS n"
    )
    is_repeat = f"again OR doc_id > owner OR first_word > min(first_word) OVER ({spec}, doc_id, variant) AS is_repeat"
    return counted.where("shared OR n > 1").selectExpr(
        "* EXCEPT (again, shared, salt, owner, n)", is_repeat
    )


def _build_extension_probes(shared: DataFrame, units: DedupConfig) -> DataFrame:
    """Return all occurrences of windows whose extension to one ``side`` (-1 or 1) could lengthen a duplicate run.

    A passage has a window within ``passage_words - window_words`` words of either end, so only windows that
    close to the end of some run are extended. Extensions of up to ``covered`` words stay within every run.
    """
    by_position = Window.partitionBy(*_TEXT).orderBy("first_word", "n_words")
    start = F.col("first_word")
    end = F.expr("first_word + n_words")
    max_prev_end = F.max(end).over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.max(
        F.when(max_prev_end.isNull() | (start > max_prev_end), start)
    ).over(by_position)
    runs = shared.where("is_repeat").withColumn("run_start", run_start)
    runs = runs.withColumn(
        "run_end", F.max(end).over(Window.partitionBy(*_TEXT, "run_start"))
    )
    margins = (
        "min(first_word - run_start) AS before",
        "min(run_end - first_word - n_words) AS after",
    )
    parts_expr = f"int(count(*) DIV {PART_OCCURRENCES}) + 1 AS parts"
    windows = (
        runs.where("NOT is_line")
        .groupBy("digest", "check")
        .agg(*map(F.expr, [*margins, parts_expr]))
    )
    sides = windows.selectExpr(
        "digest", "check", "parts", "stack(2, -1, before, 1, after) AS (side, covered)"
    )
    extendable = materialize(
        sides.where(F.col("covered") < units.passage_words - units.window_words)
    )
    return shared.where("NOT is_line").join(extendable, ["digest", "check"])


def _hash_extensions(
    texts: pa.Array, probes: pa.ListArray, units: DedupConfig
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield row indices and probes in batches, with ``digests`` of the window plus ``covered`` + 1, + 2, ... words."""
    data, byte_starts, byte_ends, offsets = word_spans(pc.utf8_lower(texts))
    word_hashes = hash_spans(data, byte_starts, byte_ends)
    flat_probes = probes.flatten()
    probe_rows = np.repeat(np.arange(len(probes)), probes.value_lengths().to_numpy())
    for i in range(0, len(probe_rows), HASHED_UNITS):
        row_idx = probe_rows[i : i + HASHED_UNITS]
        fields = {
            name: flat_probes.field(name).to_numpy()[i : i + HASHED_UNITS]
            for name in PROBE_FIELDS
        }
        starts = fields["first_word"]
        is_backward = fields["side"] < 0
        covered = fields["covered"]
        n_available = np.where(
            is_backward, starts, np.diff(offsets)[row_idx] - starts - units.window_words
        )
        active = n_available > covered
        counts = (
            np.minimum(n_available, units.passage_words - units.window_words) * active
        )
        steps = concat_ranges(np.ones_like(counts), counts)
        probe_idx = np.repeat(np.arange(len(row_idx)), counts)
        positions = np.where(
            is_backward[probe_idx], -steps, units.window_words - 1 + steps
        )
        mixed = mix64(
            word_hashes[(offsets[row_idx] + starts)[probe_idx] + positions]
            + positions.view(np.uint64)
        )
        prefix_sums = lengths_to_offsets(mixed.view(np.int64))
        digests = (
            prefix_sums[1:]
            + (fields.pop("digest") - prefix_sums[lengths_to_offsets(counts)[:-1]])[
                probe_idx
            ]
        )
        uncovered = list_array(
            digests[steps > covered[probe_idx]],
            lengths_to_offsets((counts - covered)[active]),
        )
        yield row_idx[active], {"digests": uncovered} | {
            name: values[active] for name, values in fields.items()
        }


def _resolve_batch_extensions(
    probes: pa.RecordBatch, window_words: int
) -> pa.RecordBatch:
    """Return, as units, each probe's longest duplicate extension and any that may occur earlier in another part."""
    digests, offsets = list_view(probes["digests"])
    exploded = probes.drop_columns(["digests"]).take(
        np.repeat(np.arange(len(probes)), np.diff(offsets))
    )
    steps = concat_ranges(probes["covered"].to_numpy() + 1, np.diff(offsets)).astype(
        np.int32
    )
    columns = {
        "digest": digests,
        "check": exploded["check"],
        "first_word": exploded["first_word"].to_numpy()
        - steps * (exploded["side"].to_numpy() < 0),
        "n_words": window_words + steps,
        "is_line": np.zeros(len(steps), bool),
    }
    flagged = _flag_batch_duplicates(
        pa.record_batch({key: exploded[key] for key in _TEXT} | columns)
    )
    is_repeat = flagged["again"].to_numpy(zero_copy_only=False)
    next_is_repeat = np.roll(is_repeat, -1)
    next_is_repeat[offsets[1:] - 1] = False
    return flagged.filter(
        np.where(is_repeat, ~next_is_repeat, exploded["parts"].to_numpy() > 1)
    )


def _attach_items(docs: DataFrame, items: DataFrame, *fields: str) -> DataFrame:
    """Collect the ``fields`` of each document's items into the column ``listed``, which is null if it has none."""
    items_by_doc = items.groupBy(*_TEXT).agg(
        F.collect_set(F.struct(*fields)).alias("listed")
    )
    return docs.join(items_by_doc, _TEXT, "left")


def _iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield small slices of each batch, paired with their null-free texts."""
    for batch in filter(len, batches):
        offset = 0
        for texts in text_slices(batch["text"]):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)


def _remove_spans(
    texts: pa.Array, duplicates: pa.ListArray, min_words: int
) -> pa.StructArray:
    """Remove duplicate units from null-free texts, and report the removed ranges split into lines and passages.

    Removed ranges start and end at slots: the start of each word, and the end of each text.
    """
    (data, text_offsets), (_, byte_starts, _, bounds) = utf8_view(texts), word_spans(
        texts
    )
    offsets = np.insert(
        byte_starts - np.repeat(np.arange(len(texts)), np.diff(bounds)),
        bounds[1:],
        text_offsets[1:],
    )
    slots = bounds + np.arange(len(bounds))
    units = duplicates.flatten()
    starts = (
        np.repeat(slots[:-1], duplicates.value_lengths().fill_null(0))
        + units.field("first_word").to_numpy()
    )
    spans = np.column_stack([starts, starts + units.field("n_words").to_numpy()])
    continuations = np.flatnonzero((data & 0xC0) == 0x80)

    def to_mask(ranges: np.ndarray) -> np.ndarray:
        n_starts, n_ends = (
            np.bincount(endpoints, minlength=len(offsets)) for endpoints in ranges.T
        )
        return np.cumsum(n_starts - n_ends) > 0

    def find_edges(mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(mask, prepend=False))

    def to_code_point_ranges(endpoints: np.ndarray) -> pa.ListArray:
        per_text = np.searchsorted(endpoints, slots)
        byte_positions = np.stack(
            [offsets[endpoints], np.repeat(text_offsets[:-1], np.diff(per_text))]
        )
        points = np.subtract(
            *(byte_positions - np.searchsorted(continuations, byte_positions))
        )
        return list_array(
            pa.StructArray.from_arrays([points[0::2], points[1::2]], ["start", "end"]),
            per_text // 2,
        )

    runs = find_edges(to_mask(spans)).reshape(-1, 2)
    is_removed = to_mask(runs[runs[:, 1] - runs[:, 0] >= min_words])
    is_line = is_removed & to_mask(
        spans[units.field("is_line").to_numpy(zero_copy_only=False)]
    )
    edges = find_edges(is_removed)
    sizes = np.diff(offsets[edges], prepend=0, append=len(data))
    retained = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    deduped = string_array(
        retained,
        text_offsets
        - lengths_to_offsets(sizes[1::2])[np.searchsorted(edges, slots) // 2],
    )
    columns = [
        deduped,
        *map(
            to_code_point_ranges,
            (edges, find_edges(is_line), find_edges(is_removed & ~is_line)),
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["text", *RANGE_COLUMNS])


def remove_duplicate_spans(
    docs: DataFrame, units: DedupConfig = DedupConfig()
) -> DataFrame:
    """Run :func:`remove_duplicate_spans_by_kind` and return only ``(doc_id, text, removed)``."""
    return remove_duplicate_spans_by_kind(docs, units).select(
        "doc_id", "text", "removed"
    )


def remove_duplicate_spans_by_kind(
    docs: DataFrame, units: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove duplicate spans and return ``(doc_id, text, removed, removed_lines, removed_passages)`` for each row.

    Occurrences of a unit are ordered by ``doc_id``, then by position, and all but the first are duplicates.
    ``removed`` lists the code point ranges ``[start, end)`` removed from the original text, each including its
    trailing whitespace. ``removed_lines`` holds the parts of those ranges that are whole duplicate lines or
    paragraphs, and ``removed_passages`` holds the rest.

    Texts are never truncated. Null and empty texts, and rows with a null id, are returned unchanged. Rows that
    share an id tie in the ordering, so they are not deduplicated against each other. Empty input returns no
    rows. Other columns are ignored, regardless of their names.
    """

    def with_doc_keys(
        batch: pa.RecordBatch, row_idx: np.ndarray, columns: dict
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {key: batch[key].take(row_idx) for key in _TEXT} | columns
        )

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = (
            with_doc_keys(batch, *_hash_units(texts, units))
            for batch, texts in _iter_text_slices(batches)
        )
        return map(_flag_batch_duplicates, coalesce_batches(hashed, SETTLED_UNITS))

    def extend_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _iter_text_slices(batch.drop_null() for batch in batches):
            yield from (
                with_doc_keys(batch, *hashed)
                for hashed in _hash_extensions(texts, batch["listed"], units)
            )

    def resolve_extensions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _resolve_batch_extensions(probes, units.window_words)
            for probes in rebatch_by_key(batches, "part")
        )

    @F.arrow_udf(CUT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        slices = _iter_text_slices(
            [pa.record_batch({"text": texts, "listed": duplicates})]
        )
        return pa.concat_arrays(
            [
                _remove_spans(chunk, batch["listed"], units.min_words)
                for batch, chunk in slices
            ]
        )

    df = docs.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("variant"), "text"
    )
    shared = materialize(
        _flag_global_duplicates(
            df.where("doc_id IS NOT NULL").mapInArrow(hash_batches, SETTLED_SCHEMA)
        )
    )
    masked_text = F.when(F.col("listed").isNotNull(), F.col("text"))
    if units.passage_words:
        probed = _attach_items(
            df, _build_extension_probes(shared, units), *PROBE_FIELDS
        )
        # Rows without probes are dropped in the task. A filter here would cost a second shuffle of the texts.
        probed = probed.select(*_TEXT, masked_text.alias("text"), "listed").mapInArrow(
            extend_probes, EXTENSIONS_SCHEMA
        )
        salted = probed.selectExpr(
            "*", "digests[0] ^ pmod(hash(doc_id, first_word), parts) AS part"
        ).repartition("part")
        extensions = salted.sortWithinPartitions("part").mapInArrow(
            resolve_extensions, SETTLED_SCHEMA
        )
        # Known duplicates no longer need their hashes, and zeros add almost nothing to the shuffle size.
        hashes = {name: F.expr(f"if(again, 0, {name})") for name in ("digest", "check")}
        shared = shared.unionByName(
            _flag_global_duplicates(extensions.withColumns(hashes))
        )
    annotated = _attach_items(
        df, shared.where("is_repeat"), "first_word", "n_words", "is_line"
    )
    return annotated.withColumn(
        "cut", remove_spans_udf(masked_text, "listed")
    ).selectExpr(
        "doc_id",
        "if(listed IS NULL, text, cut.text) AS text",
        *(f"cut.{name}" for name in RANGE_COLUMNS),
    )
