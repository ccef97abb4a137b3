"""Byte-offset alignment of two tokenizers: a byte-level BPE (A) and a SentencePiece model (B).

Both always start a new token at a single space that precedes a word. Texts are therefore split at those spaces,
and each distinct word is encoded and aligned once per slice of texts.
"""

import json
import os
import re
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hopweave.llm.arrays import lengths_to_offsets, list_view, string_array, utf8_view
from hopweave.llm.bpe import byte_characters

DEFAULT_BYTE_BPE = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
# Pre-tokenization regex that a byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Words encoded with tiktoken instead of the slower tokenizers library. Length is capped because tiktoken takes
# quadratic time on long words, and the character range because the libraries may use different Unicode versions.
PLAIN_WORD = r"^[\x{0}-\x{52F}]{1,200}$"
# Lookup table of the bytes that can start a whitespace character in UTF-8.
IS_WHITESPACE_LEAD_BYTE = np.array(
    [byte <= 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class TokenizerPair(NamedTuple):
    """Both models and their token bytes. ``same`` maps each A id to the B id with identical bytes, or -1."""

    a_model: str
    b_model: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array
    same: np.ndarray


class AlignedWords(NamedTuple):
    """A dictionary-encoded alignment: text ``i`` consists of the distinct words at ``codes[bounds[i]:bounds[i + 1]]``.

    The other fields are concatenated over the distinct words: their token ids, the A and B ids of each link,
    whether a link ends a group, and the group offsets into each tokenizer's tokens.
    """

    codes: np.ndarray
    bounds: np.ndarray
    a_ids: pa.ListArray
    b_ids: pa.ListArray
    link_a: np.ndarray
    link_b: np.ndarray
    link_bounds: np.ndarray
    closes: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray


def _byte_bpe_tokens(spec: dict) -> list[bytes]:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"].get("".join(merge)) for merge in model.get("merges", ())
    ]
    if (
        spec["normalizer"]
        or [pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")]
        != ["ByteLevel", False, True]
        or merge_ids != list(range(256, 256 + len(merge_ids)))
    ):
        raise ValueError(
            "A must be a plain byte-level BPE whose ids follow the order of its merges."
        )
    char_to_byte = {character: byte for byte, character in enumerate(byte_characters())}
    return [
        bytes(map(char_to_byte.get, token))
        for token in sorted(model["vocab"], key=model["vocab"].get)
    ]


def load_pair(
    byte_bpe_path: str | None = None, piece_model_path: str | None = None
) -> TokenizerPair:
    """Load both tokenizers, from the TOKENIZER_DIR directory by default, and match their vocabularies."""
    with open(
        byte_bpe_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_BPE),
        encoding="utf-8",
    ) as file:
        a_model = file.read()
    with open(
        piece_model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL),
        "rb",
    ) as file:
        b_model = file.read()
    a_bytes = _byte_bpe_tokens(json.loads(a_model))
    b = SentencePieceProcessor(model_proto=b_model)
    pieces = [b.id_to_piece(token) for token in range(b.vocab_size())]
    if any(re.search("[^▁]▁", piece) for piece in pieces):
        raise ValueError("The pieces of B must not reach across words.")
    b_bytes = [
        (
            bytes.fromhex(piece[3:-1])
            if b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in enumerate(pieces)
    ]
    # B uses byte fallback only when no regular piece matches, so regular pieces take precedence.
    bytes_to_b_id = {
        b_bytes[token]: token
        for token in sorted(range(len(pieces)), key=b.is_byte, reverse=True)
    }
    a_to_b_id = np.array([bytes_to_b_id.get(token, -1) for token in a_bytes], np.int32)
    return TokenizerPair(
        a_model, b_model, pa.array(a_bytes), pa.array(b_bytes), a_to_b_id
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each non-empty text and return the dictionary-encoded words with per-text offsets."""
    data, text_offsets = utf8_view(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-2] = (
        (data[:-2] != 0x20) & (data[1:-1] == 0x20) & ~IS_WHITESPACE_LEAD_BYTE[data[2:]]
    )
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return string_array(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, text_offsets
    )


def _decode_to_bytes(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b""
    )


class Aligner:
    """Encodes and aligns texts with a tokenizer pair. Intended for use within a single task."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._pair = pair
        ranks = {token: rank for rank, token in enumerate(pair.a_bytes.to_pylist())}
        self._plain_a = tiktoken.Encoding(
            "a", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._b = SentencePieceProcessor(model_proto=pair.b_model)

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._pair.a_model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        rows = zip(
            words.to_pylist(),
            pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False),
        )
        fast_encode = self._plain_a.encode_ordinary
        a = [
            (
                fast_encode(word)
                if plain
                else self._a.encode(word, add_special_tokens=False).ids
            )
            for word, plain in rows
        ]
        b = self._b.encode(pc.utf8_slice_codeunits(words, 1).to_pylist(), num_threads=1)
        return pa.array(a, pa.list_(pa.int32())), pa.array(b, pa.list_(pa.int32()))

    def align(self, texts: pa.Array) -> AlignedWords:
        """Align non-null texts. A text that is empty or fails to round-trip through either tokenizer has no words."""
        pair, (words, bounds) = self._pair, _split_words(texts)
        distinct = words.dictionary
        codes = words.indices.to_numpy()
        batches = (
            self._encode(distinct[start : start + 10_000])
            for start in range(0, len(distinct) + 1, 10_000)
        )
        a, b = map(pa.concat_arrays, zip(*batches))
        word_bytes = distinct.cast(pa.binary())
        is_valid = pc.and_(
            pc.equal(_decode_to_bytes(a, pair.a_bytes), word_bytes),
            pc.equal(_decode_to_bytes(b, pair.b_bytes), word_bytes),
        )
        is_valid = is_valid.to_numpy(zero_copy_only=False)
        if not is_valid.all():
            is_valid_text = np.diff(lengths_to_offsets(~is_valid[codes])[bounds]) == 0
            codes = lengths_to_offsets(is_valid)[
                codes[np.repeat(is_valid_text, np.diff(bounds))]
            ]
            a = a.filter(is_valid)
            b = b.filter(is_valid)
            bounds = lengths_to_offsets(np.diff(bounds) * is_valid_text)

        # Every token end offset ends one link. Flag whose token ends there: 1 for A, 2 for B and 3 for both.
        (a_ids, a_bounds), (b_ids, _) = list_view(a), list_view(b)
        a_ends = np.cumsum(pc.binary_length(pair.a_bytes).to_numpy()[a_ids])
        end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        end_flags[a_ends] = 1
        end_flags[np.cumsum(pc.binary_length(pair.b_bytes).to_numpy()[b_ids])] += 2
        end_flags = end_flags[end_flags > 0]
        a_pos = lengths_to_offsets(end_flags & 1)
        b_pos = lengths_to_offsets(end_flags >> 1)
        ends_group = end_flags == 3
        links = (
            a_ids[a_pos[:-1]],
            b_ids[b_pos[:-1]],
            np.searchsorted(a_pos, a_bounds),
            ends_group,
        )
        is_group_boundary = np.append(True, ends_group)
        return AlignedWords(
            codes,
            bounds,
            a,
            b,
            *links,
            a_pos[is_group_boundary],
            b_pos[is_group_boundary],
        )
