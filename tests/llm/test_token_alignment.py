import os
import sys
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hopweave.llm import token_alignment
from hopweave.llm.bpe import DEFAULT_VOCABULARY
from hopweave.llm.queries import tokenizer_agreement
from hopweave.llm.token_alignment import align_tokens, count_links
from hopweave.llm.tokenizer_pair import (
    DEFAULT_BYTE_BPE,
    DEFAULT_PIECE_MODEL,
    Aligner,
    load_pair,
)
from tests.graphs import assert_rows
from tests.llm.corpus import random_text, sha256, make_text_df

FRAGMENTS = [
    *"  \n\t\r'sa1.é日\x00\x1c\x85\xa0 　—😀",
    "the",
    "aaa",
    "'ll",
    "<|endoftext|>",
    "</s>",
    "<0x0A>",
]
short_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def pair():
    return load_pair()


@pytest.fixture(scope="module")
def aligner(pair):
    return Aligner(pair)


@pytest.fixture(scope="module")
def encode():
    """Return a function that tokenizes a full text with both libraries into ``(id, start, end)`` byte spans."""
    a = Tokenizer.from_file(vocabulary(DEFAULT_BYTE_BPE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=vocabulary(DEFAULT_PIECE_MODEL))

    def piece_bytes(token):
        piece = b.id_to_piece(token)
        return (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    def with_offsets(ids, tokens):
        return [
            (token, *span)
            for token, span in zip(
                ids, pairwise(accumulate(map(len, tokens), initial=0))
            )
        ]

    def encode_both(text):
        b_ids = b.encode(text or "")
        if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
            return [], []
        a_encoding = a.encode(f" {text}", add_special_tokens=False)
        return with_offsets(a_encoding.ids, a_encoding.tokens), with_offsets(
            b_ids, map(piece_bytes, b_ids)
        )

    return encode_both


def brute_force_alignment(encode, docs):
    """Return the expected alignment and link count rows by mapping each byte to its token in both tokenizers."""
    alignments = []
    for doc_id, text in docs:
        a, b = encode(text)
        tokens_by_byte = (
            [token for token in side for _ in range(*token[1:])] for side in (a, b)
        )
        links = [
            (a_token[0], b_token[0]) for a_token, b_token in set(zip(*tokens_by_byte))
        ]
        boundaries = {end for *_, end in a} & {end for *_, end in b}
        sides = (
            "".join(
                f"{token}{';' if end in boundaries else ','}" for token, _, end in side
            )
            for side in (a, b)
        )
        groups = ";".join(map("|".join, zip(*(side.split(";")[:-1] for side in sides))))
        alignments.append(
            (
                doc_id,
                tuple(token[0] for token in a),
                tuple(token[0] for token in b),
                boundaries,
                links,
                groups,
            )
        )
    counts = Counter(link for *_, links, _ in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    rows = []
    for doc_id, a, b, boundaries, links, groups in alignments:
        scores = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            map(counts.get, links)
        )
        rows.append(
            (doc_id, len(a), len(b), len(boundaries), len(links), *scores, a, b, groups)
        )
    return rows, [(*link, n, n == max_counts[link[1]]) for link, n in counts.items()]


@given(st.lists(short_texts, max_size=4))
@settings(deadline=None, max_examples=500, database=None)
def test_per_word_encoding_matches_full_text_encoding(aligner, encode, texts):
    words = aligner.align(pa.array(texts, pa.string()))
    for side, ids in enumerate((words.a_ids, words.b_ids)):
        actual = token_alignment._lists_per_text(words, ids).to_pylist()
        assert actual == [[token[0] for token in encode(text)[side]] for text in texts]


def test_byte_level_encoders_agree_on_low_code_points(aligner, encode):
    texts = [
        f"a{char}a 1{char}1 .{char}. x{char}{char}'s" for char in map(chr, range(0x600))
    ]
    words = aligner.align(pa.array(texts))
    actual = token_alignment._lists_per_text(words, words.a_ids).to_pylist()
    assert actual == [[token[0] for token in encode(text)[0]] for text in texts]


@pytest.mark.parametrize(
    "max_pairs",
    [sys.maxsize, 200, 0],
    ids=["all broadcast", "some joined", "all joined"],
)
def test_groups_links_and_counts_match_brute_force(
    spark, pair, encode, max_pairs, monkeypatch
):
    monkeypatch.setattr(token_alignment, "SHARED_WORDS_BYTES", 2000)
    rng = Random(0)
    docs = [
        (n, random_text(rng, n % 20) + "".join(rng.choices(FRAGMENTS, k=n)))
        for n in range(80)
    ]
    docs += [
        (100, None),
        (101, ""),
        (102, " "),
        (103, "unique▁ zyzzyva"),
        (None, "no id"),
        docs[9],
        (9, "same id"),
    ]
    docs += [
        (104, random_text(rng, 20_000, "abc")),
        (105, "a" * 30_000),
        (106, " " * 5000),
    ]
    expected_rows, expected_counts = brute_force_alignment(encode, docs)
    docs_df = make_text_df(spark, docs).selectExpr("*", "1 AS n_best", "2 AS key")
    counts = count_links(docs_df, pair)
    assert_rows(counts, expected_counts)
    assert_rows(
        align_tokens(docs_df, pair, counts, max_broadcast_pairs=max_pairs),
        expected_rows,
    )


def test_one_to_one_groups_are_aggregated_into_one_vector_per_task(
    spark, pair, scratch_rows
):
    counts = count_links(
        make_text_df(spark, [(n, "the cat sat on a mat.") for n in range(50)]).coalesce(
            1
        ),
        pair,
    )
    assert [row.n_links for row in counts.collect()] == [50] * 7 and scratch_rows[
        0
    ] == 1


def test_empty_input_returns_no_rows(spark, pair):
    docs = make_text_df(spark, [])
    assert align_tokens(docs, pair, count_links(docs, pair)).collect() == []


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="byte-level"):
        load_pair(vocabulary(DEFAULT_VOCABULARY))


def test_job_matches_brute_force_on_stored_documents(spark, small_dir, encode):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    rows, _ = brute_force_alignment(
        encode, list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    assert_rows(
        tokenizer_agreement(spark, small_dir),
        [(*row[:7], row[-1] and sha256(row[-1])) for row in rows],
    )
