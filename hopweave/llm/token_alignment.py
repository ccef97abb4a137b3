"""Align the tokens of two tokenizers over a corpus and count how often each pair of token ids overlaps.

Tokenizer A encodes the text with a space prepended; tokenizer B adds that prefix space itself. Special tokens
are treated as plain text. Token boundaries shared by both tokenizers split the tokens into groups. A link is
an A token and a B token whose byte ranges overlap.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split
from hopweave.llm.arrays import lengths_to_offsets, list_array, list_view, text_slices
from hopweave.llm.tokenizer_pair import AlignedWords, Aligner, TokenizerPair
from hopweave.sources.scratch import materialize_dataframes, materialize

# Size of a text slice. Each distinct word is encoded once per slice.
SHARED_WORDS_BYTES = 8 << 20
# Maximum number of id pairs whose counts are broadcast, at 17 bytes each. Rarer pairs are looked up with a join.
MAX_BROADCAST_PAIRS = 4_000_000
# Number of tasks that sum the per-partition count vectors.
VECTOR_TASKS = 16

_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_SCORES = ("n_best", "count_sum")
_DETAILS = {"a_ids": "array<int>", "b_ids": "array<int>", "groups": "string"}


def _align_batches(
    batches: Iterable[pa.RecordBatch], pair: TokenizerPair
) -> Iterator[tuple[pa.RecordBatch, AlignedWords]]:
    """Yield slices of each batch together with the alignment of their texts."""
    aligner = None
    for batch in filter(len, batches):
        aligner, offset = aligner or Aligner(pair), 0
        for texts in text_slices(batch["text"], SHARED_WORDS_BYTES):
            yield batch.slice(offset, len(texts)), aligner.align(texts)
            offset += len(texts)


def _pair_keys(words: AlignedWords) -> np.ndarray:
    return (words.link_a.astype(np.int64) << 32) + words.link_b


def count_links(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return ``(a_id, b_id, n_links, is_best)`` for each id pair that is linked in the ``text`` of any row.

    A pair ``is_best`` if no other pair with the same B id has more links. Many groups are exact matches: one token
    on each side, with the same bytes. Each task counts those in a dense vector the size of A's vocabulary, and
    only the remaining links are shuffled by pair. Rows are handled as in :func:`align_tokens`; empty input
    returns no pairs.
    """
    schema = pa.schema(
        {"key": pa.int64(), "n_links": pa.int64(), "vector": pa.list_(pa.int64())}
    )

    def to_vector_batch(vector: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([[None], [None], [vector]], schema=schema)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(pair.same), np.int64)
        for _, words in _align_batches(batches, pair):
            weights = np.repeat(
                np.bincount(words.codes, minlength=len(words.a_ids)),
                np.diff(words.link_bounds),
            )
            is_exact = (
                words.closes
                & np.roll(words.closes, 1)
                & (pair.same[words.link_a] == words.link_b)
            )
            vector += np.bincount(
                words.link_a[is_exact], weights[is_exact], len(vector)
            ).astype(np.int64)
            is_inexact = ~is_exact & (weights > 0)
            codes, keys = pd.factorize(_pair_keys(words)[is_inexact])
            counts = np.bincount(codes, weights[is_inexact]).astype(np.int64)
            yield pa.record_batch(
                [keys, counts, pa.nulls(len(keys), schema.field("vector").type)],
                schema=schema,
            )
        if vector.any():
            yield to_vector_batch(vector)

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pair.same), np.int64)
        for batch in batches:
            total += list_view(batch["vector"])[0].reshape(-1, len(total)).sum(axis=0)
        a_ids = np.flatnonzero(total)
        yield pa.record_batch(
            {"key": (a_ids << 32) + pair.same[a_ids], "n_links": total[a_ids]}
        )

    def build_counts() -> list[DataFrame]:
        partials = materialize(
            docs.select("text").mapInArrow(
                count_partition, "key bigint, n_links bigint, vector array<bigint>"
            )
        )
        vectors = partials.where("key IS NULL").select("vector").coalesce(VECTOR_TASKS)
        exact_counts = vectors.mapInArrow(sum_vectors, "key bigint, n_links bigint")
        totals = (
            partials.where("key IS NOT NULL")
            .drop("vector")
            .union(exact_counts)
            .groupBy("key")
            .sum("n_links")
        )
        pairs = totals.toDF("key", "n_links").selectExpr(
            "int(shiftright(key, 32)) AS a_id",
            f"int(key % {1 << 32}) AS b_id",
            "n_links",
        )
        return [
            pairs.selectExpr(
                "*", "n_links = max(n_links) OVER (PARTITION BY b_id) AS is_best"
            )
        ]

    return materialize_dataframes(docs.sparkSession, build_counts)[0]


def _sum_per_text(words: AlignedWords, per_word: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(per_word[words.codes])[words.bounds])


def _lists_per_text(words: AlignedWords, per_word: pa.ListArray) -> pa.ListArray:
    return list_array(
        per_word.take(words.codes).flatten(),
        lengths_to_offsets(_sum_per_text(words, np.diff(per_word.offsets))),
    )


def _format_groups(words: AlignedWords) -> pa.Array:
    def format_ids(ids: pa.ListArray, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(list_array(ids.flatten().cast(pa.string()), offsets), ",")

    groups = pc.binary_join_element_wise(
        format_ids(words.a_ids, words.a_cuts),
        format_ids(words.b_ids, words.b_cuts),
        "|",
    )
    per_word = pc.binary_join(
        list_array(groups, lengths_to_offsets(words.closes)[words.link_bounds]), ";"
    )
    return pc.binary_join(list_array(per_word.take(words.codes), words.bounds), ";")


def _detail_column(words: AlignedWords, name: str) -> pa.Array:
    return (
        _format_groups(words)
        if name == "groups"
        else _lists_per_text(words, getattr(words, name))
    )


def _lookup_link_indices(words: AlignedWords, keys: np.ndarray) -> np.ndarray:
    """Return each link's index in the sorted ``keys``. The last key is a sentinel for pairs that are not found."""
    codes, lookup_keys = pd.factorize(_pair_keys(words))
    indices = np.searchsorted(keys, lookup_keys)
    return np.where(keys[indices] == lookup_keys, indices, len(keys) - 1)[codes]


def _broadcast_frequent_pairs(
    counts: DataFrame, max_pairs: int
) -> tuple[Broadcast, DataFrame | None]:
    """Broadcast the keys, flags and counts of at most ``max_pairs`` frequent pairs.

    Return the broadcast variable and the remaining pairs, or None if there are none. The frequency threshold
    relies on the fact that at most n pairs can each account for more than 1 / (n + 1) of all links.
    """
    keyed = counts.selectExpr(
        "shiftleft(bigint(a_id), 32) + b_id AS key", "is_best", "n_links"
    )
    n_pairs, n_links = keyed.selectExpr("count(*)", "sum(n_links)").first()
    is_common = F.col("n_links") > (
        0 if n_pairs <= max_pairs else n_links // (max_pairs + 1)
    )
    common = keyed.where(is_common).toArrow().sort_by("key")
    columns = [
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(common, (2**63 - 1, False, 0))
    ]
    rare = keyed.where(~is_common) if len(common) < n_pairs else None
    return counts.sparkSession.sparkContext.broadcast(columns), rare


def _score_rare_pairs(
    docs: DataFrame, pair: TokenizerPair, common: Broadcast, rare: DataFrame
) -> DataFrame:
    """Return ``(digest, *_SCORES)``: the contribution of non-broadcast pairs to each distinct text's scores."""

    def extract_rare_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _align_batches(batches, pair):
            is_rare = (
                _lookup_link_indices(words, common.value[0]) == len(common.value[0]) - 1
            )
            per_word = list_array(
                _pair_keys(words)[is_rare],
                lengths_to_offsets(is_rare)[words.link_bounds],
            )
            yield pa.record_batch(
                {"digest": batch["digest"], "keys": _lists_per_text(words, per_word)}
            )

    rare_keys = docs.select("digest", "text").mapInArrow(
        extract_rare_keys, "digest binary, keys array<bigint>"
    )
    links = (
        rare_keys.where("size(keys) > 0")
        .distinct()
        .selectExpr("digest", "explode(keys) AS key")
        .join(rare, "key")
    )
    return links.groupBy("digest").agg(
        F.expr("count_if(is_best) AS n_best"), F.expr("sum(n_links) AS count_sum")
    )


def align_tokens(
    docs: DataFrame,
    pair: TokenizerPair,
    counts: DataFrame,
    details: Sequence[str] = tuple(_DETAILS),
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, *details)`` per ``(doc_id, text)`` row.

    ``counts`` is the output of :func:`count_links` for this or another corpus. ``count_sum`` is the sum of the
    counts of a text's links, and ``n_best`` is the number of links flagged ``is_best``; unknown pairs count as 0.
    The available ``details`` are ``a_ids``, ``b_ids`` and ``groups``, which formats the ids of each group as in
    ``a1,a2|b1;a3|b2,b3``.

    Texts are never truncated. A text that is null, empty, or does not round-trip byte for byte through both
    tokenizers gets zero counts and empty details. Every row is returned, including duplicates and rows with a
    null id, and empty input returns no rows. Other columns are ignored regardless of their names.
    """
    common, rare = _broadcast_frequent_pairs(counts, max_broadcast_pairs)
    df = docs.select(F.col("doc_id").cast("bigint"), "text")
    if rare is None:
        df = df.withColumns(dict.fromkeys(_SCORES, F.lit(0)))
    else:
        df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
        df = df.join(
            allow_skew_split(_score_rare_pairs(df, pair, common, rare)),
            "digest",
            "left",
        ).fillna(0, _SCORES)

    def summarize_alignments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _align_batches(batches, pair):
            keys, *values = common.value
            indices = _lookup_link_indices(words, keys)
            columns = {"doc_id": batch["doc_id"]}
            link_bounds = words.link_bounds
            group_bounds = lengths_to_offsets(words.closes)[words.link_bounds]
            for name, bounds in zip(
                _SIZES,
                (words.a_ids.offsets, words.b_ids.offsets, group_bounds, link_bounds),
            ):
                columns[name] = _sum_per_text(words, np.diff(bounds))
            for name, value in zip(_SCORES, values):
                per_word = np.diff(
                    lengths_to_offsets(value[indices])[words.link_bounds]
                )
                columns[name] = _sum_per_text(words, per_word) + batch[name].to_numpy()
            yield pa.record_batch(
                columns | {name: _detail_column(words, name) for name in details}
            )

    fields = [f"{name} bigint" for name in ("doc_id", *_SIZES, *_SCORES)]
    return df.mapInArrow(
        summarize_alignments,
        ", ".join([*fields, *(f"{name} {_DETAILS[name]}" for name in details)]),
    )
