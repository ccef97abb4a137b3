"""Detect and remove benchmark contamination in training texts using a broadcast hash index of word n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case. A window is
``window_words`` consecutive words of a benchmark item, and a shorter item forms a single window. Hash matches
are only candidates: each is verified against the actual words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split, union_all
from hopweave.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    list_array,
    concat_ranges,
    slices_by_size,
    text_slices,
    utf8_view,
)
from hopweave.operators.spans import running_total
from hopweave.sources.scratch import materialize

WINDOW_WORDS = 10
# Benchmark bytes per shard. Its broadcast index is about eight times as large. Each extra shard costs a corpus scan.
SHARD_BYTES = 16 << 20

IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Base of the rolling hash; any odd number works.
BASE = 0x9E3779B97F4A7C15
SPAN_FIELDS = ("start", "end", "first_word", "n_words")
SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: bigint' for name in SPAN_FIELDS)}>>"
FOUND_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_SCHEMA}"
)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. Word ``i`` is ``data[offsets[i]:offsets[i + 1]]``, including a trailing space."""

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    hash_sums: np.ndarray
    unshift: np.ndarray
    raw: np.ndarray
    raw_starts: np.ndarray
    raw_bounds: np.ndarray


class WindowIndex(NamedTuple):
    """Distinct windows sorted by hash (``keys``), with their bytes in ``data`` and the items that contain each."""

    widths: list[int]
    occupied: np.ndarray
    keys: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray
    item_ids: pa.Array


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    raw, raw_bounds = utf8_view(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    keep_mask = IS_WORD_BYTE.take(raw)
    word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    keep_mask[ends] = True
    data = raw[keep_mask]
    offsets = lengths_to_offsets(ends - starts + 1)
    data[offsets[1:] - 1] = 0x20
    hash_sums = np.zeros(len(starts) + 1, np.uint64)
    np.cumsum(
        hash_spans(raw, starts, ends) * _powers(BASE, len(starts)), out=hash_sums[1:]
    )
    inv_powers = _powers(pow(BASE, -1, 1 << 64), len(starts))
    return TokenizedTexts(
        data,
        offsets,
        np.searchsorted(starts, raw_bounds),
        hash_sums,
        inv_powers,
        raw,
        starts,
        raw_bounds,
    )


def _window_keys(
    words: TokenizedTexts, starts: np.ndarray | slice, stops: np.ndarray | slice
) -> np.ndarray:
    return (words.hash_sums[stops] - words.hash_sums[starts]) * words.unshift[starts]


def _hash_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return (keys >> (65 - n_slots.bit_length())).view(np.int64)


def _spans_equal(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Test non-empty spans for pairwise equality. Each side is a ``(data, starts, ends)`` tuple."""
    lengths = left[2] - left[1]
    is_equal = lengths == right[2] - right[1]
    for pairs in slices_by_size(np.flatnonzero(is_equal), lengths[is_equal]):
        lhs, rhs = (
            data[concat_ranges(starts[pairs], lengths[pairs])]
            for data, starts, _ in (left, right)
        )
        is_equal[pairs] = np.logical_and.reduceat(
            lhs == rhs, lengths_to_offsets(lengths[pairs])[:-1]
        )
    return is_equal


def _build_window_index(items: pa.Table, width: int) -> WindowIndex:
    words = _tokenize(items["text"].cast(pa.string()).combine_chunks())
    n_words = np.diff(words.bounds)
    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    first_words = concat_ranges(words.bounds[:-1], n_windows)
    widths = np.repeat(np.minimum(n_words, width), n_windows)
    keys = _window_keys(words, first_words, first_words + widths)
    order = np.argsort(keys)
    keys = keys[order]
    starts = words.offsets[first_words[order]]
    ends = words.offsets[(first_words + widths)[order]]

    is_new = np.ones(len(keys), bool)
    duplicate_idx = np.flatnonzero(keys[1:] == keys[:-1])
    is_new[duplicate_idx + 1] = ~_spans_equal(
        *((words.data, starts[i], ends[i]) for i in (duplicate_idx, duplicate_idx + 1))
    )
    occupied = np.zeros(1 << max(len(keys).bit_length() + 3, 20), bool)
    occupied[_hash_slots(keys, len(occupied))] = True
    encoded_ids = (
        items["item_id"]
        .cast(pa.string())
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
    )
    postings = np.repeat(encoded_ids.indices.to_numpy(), n_windows)[order], np.append(
        np.flatnonzero(is_new), len(keys)
    )
    windows = keys[is_new], words.data, starts[is_new], ends[is_new]
    return WindowIndex(
        np.unique(widths).tolist(),
        occupied,
        *windows,
        *postings,
        encoded_ids.dictionary,
    )


def _find_matches(words: TokenizedTexts, index: WindowIndex) -> np.ndarray:
    """Return the verified matches as a 3-row array: first word index, word count and window id."""
    remaining_words = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        words.bounds[-1]
    )
    matches = [np.zeros((3, 0), np.int64)]
    for width in (width for width in index.widths if width <= len(remaining_words)):
        keys = _window_keys(
            words, slice(len(remaining_words) - width + 1), slice(width, None)
        )
        starts = np.flatnonzero(
            index.occupied.take(_hash_slots(keys, len(index.occupied)))
        )
        starts = starts[remaining_words[starts] >= width]
        low, high = (
            np.searchsorted(index.keys, keys[starts], side)
            for side in ("left", "right")
        )
        starts, window_ids = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        candidates = words.data, words.offsets[starts], words.offsets[starts + width]
        is_match = _spans_equal(
            candidates, (index.data, index.starts[window_ids], index.ends[window_ids])
        )
        matches.append(
            np.stack([starts, np.full_like(starts, width), window_ids])[:, is_match]
        )
    return np.hstack(matches)


def _word_to_row(words: TokenizedTexts, word: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, word, "right") - 1


def _item_lists(
    rows: np.ndarray, window_ids: np.ndarray, index: WindowIndex, n_rows: int
) -> pa.ListArray:
    rows, window_ids = np.divmod(np.unique((rows << 32) + window_ids), 1 << 32)
    starts = index.holder_bounds[window_ids]
    counts = index.holder_bounds[window_ids + 1] - starts
    rows, items = np.divmod(
        np.unique(
            np.repeat(rows << 32, counts) + index.holders[concat_ranges(starts, counts)]
        ),
        1 << 32,
    )
    return list_array(
        index.item_ids.take(items), np.searchsorted(rows, np.arange(n_rows + 1))
    )


def _merge_match_spans(
    words: TokenizedTexts, starts: np.ndarray, widths: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Merge overlapping or adjacent matches, and return the spans and matched word count for each text."""
    starts, stops = np.sort(starts), np.sort(starts + widths)
    rows = _word_to_row(words, starts)
    is_span_start = (starts > np.roll(stops, 1)) | (np.diff(rows, prepend=-1) > 0)
    rows, starts, stops = (
        rows[is_span_start],
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)],
    )
    continuations = np.flatnonzero((words.raw & 0xC0) == 0x80)

    def to_char_offsets(offsets: np.ndarray) -> np.ndarray:
        row_starts = words.raw_bounds[rows]
        return (
            offsets
            - row_starts
            - np.searchsorted(continuations, offsets)
            + np.searchsorted(continuations, row_starts)
        )

    raw_ends = (
        words.raw_starts[stops - 1]
        + words.offsets[stops]
        - words.offsets[stops - 1]
        - 1
    )
    columns = [
        to_char_offsets(words.raw_starts[starts]),
        to_char_offsets(raw_ends),
        starts - words.bounds[rows],
        stops - starts,
    ]
    bounds = np.searchsorted(rows, np.arange(len(words.bounds)))
    spans = list_array(pa.StructArray.from_arrays(columns, SPAN_FIELDS), bounds)
    return spans, np.diff(lengths_to_offsets(stops - starts)[bounds])


def _scan(
    texts: pa.Array, prior_spans: pa.ListArray, index: WindowIndex
) -> pa.StructArray:
    """Return a ``FOUND_SCHEMA`` struct per text, merging new matches with ``prior_spans`` from other shards."""
    words = _tokenize(texts)
    starts, widths, window_ids = _find_matches(words, index)
    items = _item_lists(_word_to_row(words, starts), window_ids, index, len(texts))
    prior = prior_spans.flatten()
    row_starts = np.repeat(
        words.bounds[:-1], prior_spans.value_lengths().fill_null(0).to_numpy()
    )
    starts = np.append(starts, row_starts + prior.field("first_word").to_numpy())
    spans, n_hit = _merge_match_spans(
        words, starts, np.append(widths, prior.field("n_words").to_numpy())
    )
    columns = {
        "n_words": np.diff(words.bounds),
        "n_hit": n_hit,
        "item_ids": items,
        "spans": spans,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into one or more shards of at most ``shard_bytes`` plus one item."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text <> ''")
        .distinct()
    )
    size_expr = "bigint(octet_length(text)) + nvl(octet_length(item_id), 0)"
    single_group = materialize(items.selectExpr("*", "0 AS whole"))
    sharded = running_total(
        single_group,
        ["whole"],
        "pmod(xxhash64(item_id, text), 1024)",
        "item_id, text",
        size_expr,
    )
    sharded = materialize(
        sharded.selectExpr("item_id", "text", f"before DIV {shard_bytes} AS shard")
    )
    shard_ids = sorted(
        row.shard for row in sharded.select("shard").distinct().collect()
    )
    return [sharded.filter(F.col("shard") == shard_id) for shard_id in shard_ids or [0]]


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    """Return ``(row, found)``: each row of ``docs`` as a struct, along with its benchmark matches.

    Executors hold one shard's index in memory at a time. Every scan but the last materializes only its matches,
    keyed by text digest, and the last scan joins and merges them.
    """

    def broadcast_index(shard: DataFrame):
        return docs.sparkSession.sparkContext.broadcast(
            tuple(_build_window_index(shard.toArrow(), window_words))
        )

    def build_match_column(index_bc, prior_spans: Column) -> Column:
        @F.arrow_udf(FOUND_SCHEMA)
        def scan(texts: pa.Array, spans: pa.Array) -> pa.Array:
            results, offset = [], 0
            for chunk in text_slices(texts):
                results.append(
                    _scan(
                        chunk,
                        spans.slice(offset, len(chunk)),
                        WindowIndex(*index_bc.value),
                    )
                )
                offset += len(chunk)
            return pa.concat_arrays(results)

        return scan("row.text", prior_spans).alias("found")

    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    rows = docs.select(F.struct("*").alias("row"))
    digest = F.sha2("row.text", 256).alias("digest")
    *prior_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    null_spans = F.lit(None).cast(SPANS_SCHEMA)
    match_dfs = []
    for index_bc in map(broadcast_index, prior_shards):
        match_dfs.append(
            materialize(
                rows.select(digest, build_match_column(index_bc, null_spans))
                .filter("found.n_hit > 0")
                .distinct()
            )
        )
        index_bc.destroy()
    if not match_dfs:
        return rows.select(
            "row", build_match_column(broadcast_index(last_shard), null_spans)
        )
    agg_exprs = (
        F.expr(f"flatten(collect_list(found.{name})) AS {name}")
        for name in ("spans", "item_ids")
    )
    prior_df = allow_skew_split(union_all(match_dfs).groupBy("digest").agg(*agg_exprs))
    rows = (
        rows.select("row", digest)
        .join(prior_df, "digest", "left")
        .select("*", build_match_column(broadcast_index(last_shard), F.col("spans")))
    )
    item_ids = F.expr("array_union(found.item_ids, nvl(item_ids, array()))")
    return rows.select(
        "row", F.col("found").withField("item_ids", item_ids).alias("found")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match ``(doc_id, text)`` documents against ``(item_id, text)`` benchmark items.

    Returns ``(doc_id, n_words, n_hit, item_ids, spans)`` for each document. ``n_hit`` counts the words covered by
    any matching window. ``spans`` lists the runs of matched words, as code point offsets ``[start, end)`` and as
    ``first_word`` and ``n_words``. ``item_ids`` lists the items with a matching window, as sorted strings.
    Texts are not shuffled unless the benchmark exceeds ``shard_bytes``.

    Texts are never truncated. Null and empty texts have no words, in either input. Documents are processed
    independently, so duplicate rows get identical results, with or without an id. Benchmark rows that share an id
    are one item; a row with a null id still matches but is omitted from ``item_ids``. An empty benchmark matches
    nothing, and an empty ``docs`` returns no rows. Other columns are ignored, regardless of name.
    """
    return _scan_documents(
        docs.select("doc_id", "text"), benchmark, window_words, shard_bytes
    ).selectExpr(
        "row.doc_id",
        "found.n_words",
        "found.n_hit",
        "sort_array(array_compact(found.item_ids)) AS item_ids",
        "found.spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_share: float = 0.0,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows where :func:`find_contamination` matches more than ``max_share`` of the words, keeping all columns."""
    scanned = _scan_documents(docs, benchmark, window_words, shard_bytes)
    return scanned.filter(
        F.col("found.n_hit") <= max_share * F.col("found.n_words")
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination` from each text, keeping all rows and columns.

    Text outside the spans is unchanged, as are null texts and texts with no matches.
    """

    def iter_clean_segments(text: str, spans: list[dict]) -> Iterator[str]:
        offset = 0
        for span in spans:
            yield text[offset : span["start"]]
            offset = span["end"]
        yield text[offset:]

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and "".join(iter_clean_segments(text, row_spans))
                for text, row_spans in rows
            ],
            pa.string(),
        )

    text = F.coalesce(
        remove_spans(
            F.when(F.col("found.n_hit") > 0, F.col("row.text")), "found.spans"
        ),
        "row.text",
    )
    scanned = _scan_documents(docs, benchmark, window_words, shard_bytes)
    return scanned.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
