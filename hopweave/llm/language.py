"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and
are stored as one bit per language in every slot, so two lookups and a bitwise AND return all the
languages whose filter contains an n-gram.
"""

import warnings
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.arrays import (
    BYTE_MASKS,
    SLICE_BYTES,
    byte_windows,
    text_slices,
    utf8_view,
)
from hopweave.llm.tables import deterministic_uniform
from hopweave.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_BYTES = (3, 4, 5)
SLOT_BITS = 20
N_PROBES = 2
# Eight languages share a byte per slot, so the filters take 64 MB at this limit.
MAX_LANGUAGES = 512
# Number of histogram bins used to choose the training sample's cutoff.
SAMPLE_HISTOGRAM_BINS = 1024
# N-gram counts are pre-aggregated over this many bytes of training text before the shuffle.
COUNT_SLICE_BYTES = 1 << 21
# Maps ASCII characters other than lowercase letters to spaces.
NORMALIZED_BYTES = np.array(
    [byte if chr(byte).islower() or byte > 0x7F else 0x20 for byte in range(256)],
    np.uint8,
)
MASK_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class LanguageModel(NamedTuple):
    """Bit ``b`` of ``filters[p, slot]`` belongs to ``languages[8 * p + b]``. The most frequent languages come first."""

    languages: list[str]
    filters: np.ndarray
    false_positives: np.ndarray


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, with single spaces around and between words."""
    data, bounds = utf8_view(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    data = NORMALIZED_BYTES.take(data)
    keep_mask = (data != 0x20) | (np.roll(data, 1) != 0x20)
    keep_mask[bounds[:-1]] = True
    return data[keep_mask], bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds)


def _hash_ngrams(windows: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash the n-gram at each position into a key that packs its ``N_PROBES`` slot indices."""
    keys = (windows & BYTE_MASKS[n_bytes]) * np.uint64(0x9E3779B97F4A7C15)
    return (keys >> (64 - N_PROBES * SLOT_BITS)).view(np.int64)


def _out_of_bounds_positions(bounds: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the positions whose n-gram would run past the end of its text."""
    return np.maximum(bounds[1:, None] - np.arange(1, n_bytes), 0).ravel()


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            for texts in text_slices(
                batch["text"].filter(pc.equal(batch["language"], language)),
                COUNT_SLICE_BYTES,
            ):
                data, bounds = _normalize_texts(texts)
                for n_bytes in NGRAM_BYTES:
                    hashes = np.delete(
                        _hash_ngrams(byte_windows(data), n_bytes),
                        _out_of_bounds_positions(bounds, n_bytes),
                    )
                    keys, counts = np.unique(hashes, return_counts=True)
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(keys)),
                            "key": keys,
                            "n": counts,
                        }
                    )


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], max_docs: int
) -> DataFrame:
    """Sample at most ``max_docs`` rows per language as ``(language, text)``, where ``language`` is an integer id.

    Each language's cutoff comes from a histogram of deterministic random values, which avoids shuffling the texts.
    """

    def broadcast_lookup(rows: list[tuple], schema: str) -> DataFrame:
        return F.broadcast(labelled.sparkSession.createDataFrame(rows, schema))

    fractions = [
        (lang, lang_id, 1.2 * max_docs / n_docs)
        for lang_id, (lang, n_docs) in enumerate(doc_counts.items())
    ]
    bin_id = F.floor(
        SAMPLE_HISTOGRAM_BINS * deterministic_uniform("doc_id", "text") / F.col("share")
    )
    candidates = labelled.join(
        broadcast_lookup(fractions, "lang string, language int, share double"), "lang"
    )
    candidates = candidates.select("language", "text", bin_id.alias("step")).filter(
        F.col("step") < SAMPLE_HISTOGRAM_BINS
    )
    cumulative_counts, cutoffs = Counter(), {}
    for language, bin_id, n_rows in sorted(
        candidates.groupBy("language", "step").count().collect()
    ):
        cumulative_counts[language] += n_rows
        if cumulative_counts[language] <= max_docs:
            cutoffs[language] = bin_id
    with_cutoffs = candidates.join(
        broadcast_lookup(list(cutoffs.items()), "language int, last_step bigint"),
        "language",
    )
    return with_cutoffs.filter("step <= last_step").select("language", "text")


def train_language_model(
    docs: DataFrame,
    max_docs: int = 5000,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.25,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train Bloom filters on the ``(doc_id, text, lang)`` rows with a non-null text and language.

    The model is fitted to a deterministic sample of at most ``max_docs`` full documents for each of the
    ``max_languages`` most frequent labels. Rarer labels, as found in dirty data, are treated as missing with a warning.
    An n-gram is added to a language's filter if its rate there is at least ``min_rate``, which bounds the fill ratio,
    and at least ``min_relative_rate`` of its highest rate in any language, which excludes quotations and label noise.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        warnings.warn(
            f"Only {max_languages} labels are learned; {doc_counts.popitem()[0]!r} and all rarer ones are not."
        )
    partial_counts = _sample_per_language(labelled, doc_counts, max_docs).mapInArrow(
        _count_ngrams, "language int, key bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("language", "key").agg(F.sum("n").alias("n"))
    )
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    frequent = (
        counts.join(totals, "language")
        .withColumn("rate", F.expr("n / total"))
        .filter(F.col("rate") >= min_rate)
    )
    rates = frequent.withColumn(
        "relative_rate", F.expr("rate / max(rate) OVER (PARTITION BY key)")
    )
    return LanguageModel(
        list(doc_counts),
        *_build_bloom_filters(
            rates.filter(F.col("relative_rate") >= min_relative_rate), len(doc_counts)
        ),
    )


def _build_bloom_filters(
    ngrams: DataFrame, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-sliced filters for the ``(language, key)`` rows, and each language's false positive rate."""
    probes = ", ".join(
        f"shiftright(key, {probe * SLOT_BITS}) % {1 << SLOT_BITS}"
        for probe in range(N_PROBES)
    )
    slots = ngrams.selectExpr("language", f"explode(array({probes})) AS slot")
    words = slots.groupBy("language", F.expr("int(slot DIV 64) AS word"))
    bitmaps = words.agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    ).toArrow()
    packed = np.zeros((n_languages, (1 << SLOT_BITS) // 64), "<i8")
    packed[bitmaps["language"].to_numpy(), bitmaps["word"].to_numpy()] = bitmaps[
        "bits"
    ].to_numpy()

    filters = np.zeros(((n_languages + 7) // 8, 1 << SLOT_BITS), np.uint8)
    false_positives = np.zeros(n_languages)
    for language, packed_filter in enumerate(packed):
        bits = np.unpackbits(packed_filter.view(np.uint8), bitorder="little")
        filters[language // 8] |= bits << (language % 8)
        false_positives[language] = bits.mean() ** N_PROBES
    return filters, false_positives


def _probe_slots(keys: np.ndarray) -> list[np.ndarray]:
    return [
        (keys >> probe * SLOT_BITS) & ((1 << SLOT_BITS) - 1)
        for probe in range(N_PROBES)
    ]


def _score_languages(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the fraction of each text's n-grams in each language's filter, corrected for false positives."""
    data, bounds = _normalize_texts(texts)
    windows = byte_windows(data)
    lengths = np.diff(bounds)
    hits = np.zeros((len(texts), len(model.filters), 8))
    n_ngrams = np.zeros(len(texts))
    bin_offsets = np.repeat(
        np.arange(0, 256 * len(texts), 256, dtype=np.int32), lengths
    )
    for n_bytes in NGRAM_BYTES:
        bin_offsets[_out_of_bounds_positions(bounds, n_bytes)] = 256 * len(texts)
        n_ngrams += np.maximum(lengths - n_bytes + 1, 0)
        for chunk in (
            slice(start, start + SLICE_BYTES)
            for start in range(0, len(data), SLICE_BYTES)
        ):
            slots = _probe_slots(_hash_ngrams(windows[chunk], n_bytes))
            for plane_idx, plane in enumerate(model.filters):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    bin_offsets[chunk] + masks, minlength=256 * (len(texts) + 1)
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256)[:-1] @ MASK_TO_BITS
    rates = (
        hits.reshape(len(texts), -1)[:, : len(model.languages)]
        / np.maximum(n_ngrams, 1)[:, None]
    )
    return np.clip((rates - model.false_positives) / (1 - model.false_positives), 0, 1)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return ``struct<lang, score>``: the best-matching language for the full text and its n-gram match rate.

    Ties go to the language with more training documents, then to the first by name. A text that is null or
    has no letters is ``und`` with score 0, as is every text if the model is empty.
    Rows are scored independently, so duplicate rows get identical results.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_chunk(texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.column_stack([_score_languages(texts, model), np.zeros(len(texts))])
        best_idx = np.where(has_letter, scores.argmax(axis=1), len(model.languages))
        return pa.StructArray.from_arrays(
            [labels.take(best_idx), scores.max(axis=1) * has_letter], ["lang", "score"]
        )

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([predict_chunk(chunk) for chunk in text_slices(texts)])

    return identify(text)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score`` for a known language, preserving all columns.

    An empty model cannot identify languages, so it only drops texts that contain no letters.
    """
    if not model.filters.any():
        return docs.filter(F.col("text").rlike(r"\pL"))
    prediction = identify_language("text", model)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
