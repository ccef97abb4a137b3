import os
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hopweave.llm import bpe
from hopweave.llm.arrays import lengths_to_offsets
from hopweave.llm.bpe_automaton import N_SYMBOLS, WORD_END, compile_merges, encode_words
from tests.llm.corpus import random_text, make_text_df

FRAGMENTS = [
    "'",
    "s",
    "'re",
    "'LL",
    "l",
    "!",
    "...",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\0",
    "12",
    "½",
    "Σ",
    "İ",
    "ß",
]
FRAGMENTS += [
    "e\u0301",
    "\u0323",
    "<\u0338",
    "한",
    "\u1161",
    "😀",
    "漢字",
    "</w>",
    "the",
    "aaa",
    "<|endoftext|>",
]
FRAGMENTS += ["<|startoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def assert_matches_reference_tokenizer(spark, vocabulary, texts):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )
    encoded = make_text_df(spark, enumerate(texts)).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    actual = sorted(
        encoded.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    )
    expected = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for row, encoding in zip(actual, expected, strict=True):
        assert row.ids == encoding.ids, texts[row.doc_id][:80]
        assert row.decoded == reference.decode(encoding.ids, skip_special_tokens=False)


def test_edge_case_texts_match_reference_tokenizer(spark, vocabulary):
    rng = Random(0)
    texts = [
        None,
        "",
        " \n",
        "same",
        "same",
        random_text(rng, 60_000),
        "a" * 30_001,
        "ΟΔΟΣ e\u0301" * 20_000,
        "-" * 999,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=n % 12)) for n in range(3000)]
    assert_matches_reference_tokenizer(spark, vocabulary, texts)


def test_code_points_and_vocabulary_tokens_match_reference_tokenizer(spark, vocabulary):
    chars = [
        chr(code_point)
        for code_point in (
            *range(0xD800),
            *range(0xE000, 0x34000),
            *range(0xE0000, 0xE0200),
        )
    ]
    texts = [
        "a".join(chars[start : start + 500]) for start in range(0, len(chars), 500)
    ]
    tokens = [
        token.removesuffix("</w>")
        for token in vocabulary.labels.to_pylist()
        if token.isascii()
    ]
    compounds = map(str.__add__, tokens, tokens[::-1])
    assert_matches_reference_tokenizer(
        spark, vocabulary, [*texts, " ".join(tokens), " ".join(compounds)]
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert_matches_reference_tokenizer(spark, vocabulary, [])


def test_decode_skips_null_and_invalid_token_ids(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([320, None, -1, 10**6, 49407],)], "ids array<int>"
    )
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == ["", "", "a</w> <|endoftext|>"]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def apply_merges_by_rank(word, merges):
    tokens = [*word[:-1], word[-1] + WORD_END]
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.integers(0, 10**6))
def test_automaton_matches_rank_order_merging_for_random_merges(seed):
    rng = Random(seed)
    inner_tokens = [0, 1]
    final_tokens = [WORD_END, WORD_END + 1]
    merges = []
    for merged in range(N_SYMBOLS, N_SYMBOLS + rng.randrange(14)):
        right = rng.choice([*inner_tokens, *inner_tokens, *final_tokens])
        merges.append((rng.choice(inner_tokens), right, merged))
        (final_tokens if right in final_tokens else inner_tokens).append(merged)
    words = [rng.choices([0, 0, 1], k=rng.randint(1, 14)) for _ in range(30)]
    data = np.concatenate(words).astype(np.uint8)
    offsets = lengths_to_offsets(list(map(len, words)))
    tokens, token_offsets = encode_words(
        compile_merges(range(N_SYMBOLS), merges), data, offsets
    )
    assert [ids.tolist() for ids in np.split(tokens, token_offsets[1:-1])] == [
        apply_merges_by_rank(w, merges) for w in words
    ]
