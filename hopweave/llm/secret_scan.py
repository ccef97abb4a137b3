"""Detect and mask credentials using regex rules, plus a conditional random field (CRF) for what the rules miss."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.arrays import text_slices
from hopweave.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel, decode, emissions, fit
from hopweave.llm.secret_examples import generate_synthetic_examples
from hopweave.llm.secret_features import N_VALUES, tokenize
from hopweave.llm.tables import sample_texts

# Secret kind -> (regex whose last group captures the secret, minimum length of that group).
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"
KINDS = (*RULES, TAGGED)
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The code point range ``[start, end)`` of a detected secret."""

    kind: str
    start: int
    end: int


def _find_rule_spans(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    """Find each rule's leftmost non-overlapping matches, using Arrow to prefilter the texts."""
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in RULES.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    spans_by_row[row].append(
                        Span(kind, *match.span(0 if whole_matches else match.lastindex))
                    )
    return spans_by_row


def _predict_spans(
    texts: pa.Array, model: ChainModel
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row index and predicted code point spans for each text in which the model tags a secret."""
    tokens = tokenize(texts)
    tags = decode(
        emissions(model.weights, tokens.features), model.transitions, tokens.bounds
    )
    tagged = np.flatnonzero(tags != OUTSIDE)
    for row, (first, last) in enumerate(
        pairwise(np.searchsorted(tagged, tokens.bounds).tolist())
    ):
        if first < last:
            indices = tagged[first:last]
            is_start = (tags[indices] == BEGIN) | (np.diff(indices, prepend=-2) > 1)
            byte_spans = np.column_stack(
                [
                    tokens.starts[indices[is_start]],
                    tokens.ends[indices[np.roll(is_start, -1)]],
                ]
            )
            byte_spans -= tokens.origins[row]
            continuation_offsets = np.flatnonzero(
                np.frombuffer(texts[row].as_buffer(), np.uint8) >> 6 == 2
            )
            yield row, byte_spans - np.searchsorted(continuation_offsets, byte_spans)


def _scan(
    texts: pa.Array, model: ChainModel, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row = _find_rule_spans(texts, whole_matches)
    for row, predicted in _predict_spans(texts, model):
        covered = np.zeros(predicted.max(), bool)
        for span in spans_by_row[row]:
            covered[span.start : span.end] = True
        spans_by_row[row] += [
            Span(TAGGED, start, end)
            for start, end in predicted.tolist()
            if not covered[start:end].all()
        ]
    return [
        sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
        for spans in spans_by_row
    ]


def fit_tagger(examples: Iterable[tuple[str, Sequence[tuple[int, int]]]]) -> ChainModel:
    """Fit the tagger on texts labeled with the code point spans of secrets. Rule matches also count as secrets."""
    raw_texts, labels = zip(*examples)
    texts = pa.array(raw_texts, pa.string())
    tokens = tokenize(texts)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text, text_offset, label_spans, rule_spans in zip(
        raw_texts, tokens.origins, labels, _find_rule_spans(texts)
    ):
        for span in [*(span[1:] for span in rule_spans), *label_spans]:
            start, end = (
                text_offset + len(text[:position].encode()) for position in span
            )
            first = np.searchsorted(tokens.ends, start, "right")
            last = np.searchsorted(tokens.starts, end)
            tags[first:last] = INSIDE
            tags[first:last][:1] = BEGIN
    return fit(tokens.features, tags, tokens.bounds, N_VALUES)


def train_tagger(
    docs: DataFrame,
    n_docs: int = 1000,
    max_doc_chars: int = 8000,
    n_examples: int = 6000,
) -> ChainModel:
    """Train the tagger on an unlabeled corpus ``(doc_id, text)``.

    The training set is ``n_examples`` excerpts with synthetic secrets, drawn from a sample of at most ``n_docs``
    documents of at most ``max_doc_chars`` characters. Falls back to built-in prose if the corpus is empty.
    """
    return fit_tagger(
        generate_synthetic_examples(
            sample_texts(docs, n_docs, max_doc_chars), n_examples
        )
    )


def secret_spans(
    text: Column | str, model: ChainModel, whole_matches: bool = False
) -> Column:
    """Return the secrets in the full text as ``array<struct<kind, start, end>>``, ordered by start, then ``KINDS``.

    Offsets are in code points, with exclusive ends. An assignment's span covers its value, or everything from the
    keyword to the end of the value if ``whole_matches`` is set. All rule matches are reported, even where kinds
    overlap. Model predictions are added unless rule matches already cover them completely.
    Null or empty text has no spans. Rows are scanned independently, so duplicate rows get identical results.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = [
            spans
            for chunk in text_slices(texts)
            for spans in _scan(chunk, model, whole_matches)
        ]
        return pa.array(spans_by_row, SPANS_TYPE)

    return scan(text)


def mask_secrets(
    text: Column | str, model: ChainModel, mask: str = "[SECRET]"
) -> Column:
    """Replace each group of overlapping :func:`secret_spans` with a single ``mask``. Nulls are preserved."""

    def apply_mask(original: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [original[cursor : span.start], mask]
            cursor = max(cursor, span.end)
        return "".join([*parts, original[cursor:]])

    @F.arrow_udf("string")
    def mask_or_null(texts: pa.Array) -> pa.Array:
        scanned = (
            pair
            for chunk in text_slices(texts)
            for pair in zip(chunk, _scan(chunk, model))
        )
        return pa.array(
            [
                apply_mask(value.as_py(), spans) if spans else None
                for value, spans in scanned
            ],
            pa.string(),
        )

    return F.coalesce(mask_or_null(text), text)
