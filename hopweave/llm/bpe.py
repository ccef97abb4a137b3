"""Byte-pair encoding and decoding of text columns using a compiled automaton."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopweave.llm.arrays import (
    lengths_to_offsets,
    list_array,
    slices_by_size,
    text_slices,
    utf8_view,
)
from hopweave.llm.bpe_automaton import TokenAutomaton, compile_merges, encode_words
from hopweave.llm.bpe_words import WORD_PATTERN, WordSplitter

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Words are deduplicated within this many bytes of text, so each distinct word is encoded once.
SHARED_WORDS_BYTES = 8 << 20
# The tokenizer pipeline steps that WordSplitter implements.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class Vocabulary:
    """A compiled tokenizer file: its automaton, the string for each token id, and its special tokens."""

    automaton: TokenAutomaton
    labels: pa.StringArray
    specials: dict[str, int]


def byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 maps to itself, other bytes to code points from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load and compile a tokenizer file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` unless the file describes lowercase, byte-level BPE with an end-of-word suffix.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
        encoding="utf-8",
    ) as file:
        spec = json.load(file)
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if (
        (spec["normalizer"] or {}).get("normalizers") != NORMALIZERS
        or (spec["pre_tokenizer"] or {}).get("pretokenizers") != PRE_TOKENIZERS
        or spec["decoder"]
        or not model.get("end_of_word_suffix")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        raise ValueError("Only lower-case, byte-level BPE with word ends is supported.")
    ids = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    symbols = [
        ids[byte + suffix]
        for suffix in ("", model["end_of_word_suffix"])
        for byte in byte_characters()
    ]
    merges = [
        (ids[left], ids[right], ids[left + right]) for left, right in model["merges"]
    ]
    id_to_token = {
        token_id: token for token, token_id in (ids | special_tokens).items()
    }
    labels = pa.array(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
        pa.string(),
    )
    return Vocabulary(compile_merges(symbols, merges), labels, special_tokens)


def _split_on_special_tokens(
    texts: list[str], special_tokens: dict[str, int]
) -> tuple[list[str], np.ndarray]:
    """Split texts on special tokens. Return the plain segments and the token id after each (-1 at end of text)."""
    pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    segments, special_ids = [], []
    for text in texts:
        parts = pattern.split(text)
        segments += parts[0::2]
        special_ids += [*map(special_tokens.get, parts[1::2]), -1]
    return segments, np.array(special_ids, np.int32)


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, splitter: WordSplitter
) -> Iterator[pa.ListArray]:
    """Yield the token ids for consecutive slices of the texts."""
    slices = []
    for text_slice in text_slices(texts):
        segments, special_ids = _split_on_special_tokens(
            text_slice.to_pylist(), vocabulary.specials
        )
        slices.append((*splitter.split(segments), special_ids))
    dict_array = pa.concat_arrays([words for words, *_ in slices]).dictionary_encode()
    encoded = (
        encode_words(vocabulary.automaton, *utf8_view(words))
        for words in text_slices(dict_array.dictionary)
    )
    word_tokens = pa.concat_arrays([list_array(*ragged) for ragged in encoded])
    n_processed = 0
    for words, segment_offsets, special_ids in slices:
        slice_tokens = word_tokens.take(
            dict_array.indices[n_processed : n_processed + len(words)]
        )
        n_processed += len(words)
        segment_ends = slice_tokens.offsets.to_numpy()[segment_offsets[1:]]
        is_special = special_ids >= 0
        tokens = np.insert(
            slice_tokens.flatten().to_numpy(),
            segment_ends[is_special],
            special_ids[is_special],
        )
        yield list_array(
            tokens, np.append(0, (segment_ends + np.cumsum(is_special))[~is_special])
        )


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    splitter = WordSplitter()
    for batch in batches:
        for texts in text_slices(batch, SHARED_WORDS_BYTES):
            yield from _encode(texts, vocabulary, splitter)
    # Python workers are reused across tasks, and Arrow's pool would retain the memory of the freed word tables.
    pa.default_memory_pool().release_unused()


def _decode_ids(id_lists: pa.ListArray, labels: pa.StringArray) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = labels.take(pa.array(ids, mask=(ids < 0) | (ids >= len(labels))))
    cumulative_valid = lengths_to_offsets(
        tokens.is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = cumulative_valid[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    return pc.binary_join(list_array(tokens.drop_null(), offsets), " ")


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as ``array<int>`` token ids. Special tokens in the text are recognised, but none are added.

    Null, empty or blank text produces no tokens. There is no length limit on texts or words. Rows are
    encoded independently, so duplicate rows get identical results.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, vocabulary)

    return encode_udf(text)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ids to space-separated token strings, as specified for a tokenizer file with no decoder.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    labels = vocabulary.labels

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for id_lists in slices_by_size(
                batch, batch.value_lengths().fill_null(0).to_numpy()
            ):
                yield _decode_ids(id_lists, labels)

    return decode_udf(token_ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return ``struct<ids, decoded>`` from :func:`encode` then :func:`decode`, in one Python worker instead of two."""

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, vocabulary):
            yield pa.StructArray.from_arrays(
                [ids, _decode_ids(ids, vocabulary.labels)], ["ids", "decoded"]
            )

    return round_trip_udf(text)
