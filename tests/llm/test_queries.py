"""Test the built-in jobs on the shared tables against SQL or plain Python reference implementations."""

import os
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hopweave.llm import queries, queries_sql
from hopweave.llm.bpe import DEFAULT_VOCABULARY
from hopweave.llm.tables import CORPUS_COLUMNS
from tests.duck import assert_matches_sql
from tests.llm.corpus import sha256, make_text_df, split_words

# Maps each secret type to (regex, minimum secret length). The last capture group holds the secret.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def docs(medium_dir):
    return {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "job",
    [name.lower() for name in vars(queries_sql) if re.fullmatch("[A-Z][A-Z_]+", name)],
)
def test_jobs_match_reference_sql(spark, medium_dir, job):
    result = getattr(queries, job)(spark, medium_dir).toArrow()
    assert_matches_sql(
        result, getattr(queries_sql, job.upper()), medium_dir, CORPUS_COLUMNS
    )


def test_secret_report_matches_reference_regexes(spark, medium_dir, docs):
    result = queries.secret_report(spark, medium_dir).collect()
    assert len(result) == len(docs) and any(row.spans for row in result)
    for row in result:
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, min_length)) in enumerate(RULES.items())
            for match in re.finditer(pattern, docs[row.doc_id]["text"] or "", re.ASCII)
            if len(match[match.lastindex]) >= min_length
        )
        formatted_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans)) and set(
            formatted_spans
        ) <= set(row.spans.split(","))
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[2] == kind for span in spans) for kind in RULES
        ]


def test_secret_report_assignment_span_starts_at_keyword(spark, tmp_path):
    # Fake credentials, used only for this test.
    text = f'é😀 Token = "{"0a" * 12}" secret=short'
    documents = make_text_df(spark, [(1, text)]).selectExpr(
        "doc_id", "text", "'en' lang", "'web' source", "0 n_chars"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = queries.secret_report(spark, str(tmp_path)).collect()
    assert row[:5] == (1, 1, 0, 1, sha256("assign:3:36,hex:12:36"))


def test_source_mix_is_within_half_a_document_of_each_target(spark, medium_dir, docs):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, medium_dir).collect():
        assert row.size == len(split_words(docs[row.doc_id]["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        by_source[docs[row.doc_id]["source"]].append(row)
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= (max(row.size for row in rows) + 1) / 2
        )
    n_words = sum(len(split_words(doc["text"])) for doc in docs.values())
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        1.5 * n_words
    )


def test_token_digests_match_reference_tokenizer(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    encoded = {
        doc_id: tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        for doc_id, doc in docs.items()
    }
    assert {
        row[0]: row[1:] for row in queries.token_digests(spark, medium_dir).collect()
    } == {
        doc_id: (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded.items()
    }


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, medium_dir, docs
):
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in docs
    }
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in predictions
    )
