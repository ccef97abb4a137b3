"""Corpus pipeline: language filtering, near-deduplication, secret masking, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All stages except the last return exactly
the columns of the documents table, dropping any extra input columns. Every stage returns an empty DataFrame
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.llm import bpe, language, mixing, secret_scan
from hopweave.llm.near_dedup import drop_near_duplicates
from hopweave.llm.queries import standard_mix_plan
from hopweave.llm.tables import CORPUS_COLUMNS, read_corpus
from hopweave.sources.scratch import materialize_tables

DOCUMENT_COLUMNS = list(CORPUS_COLUMNS["documents"])


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled documents and drop documents that match none of its languages.

    Texts that are null or contain no letters are dropped. Documents are scored on their full text, labelled or not,
    and duplicate rows get the same result. If no row is labelled, there is no training data and all other texts are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words never count as duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and update ``n_chars``.

    Each text is scanned independently and in full. Rows without secrets, including nulls and duplicates, are unchanged.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    masked_df = docs.withColumn(
        "masked", secret_scan.mask_secrets("text", secret_scan.train_tagger(docs))
    )
    column_updates = {
        "text": F.col("masked"),
        "n_chars": F.expr("if(masked <=> text, n_chars, length(masked))"),
    }
    return masked_df.withColumns(column_updates).drop("masked")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with the standard mix plan, emitting each document zero, one or two times with its original id.

    Texts are never truncated, and null texts have zero weight. Duplicate rows are sampled identically.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return mixing.apply_mix(docs, standard_mix_plan(mixing.measure_documents(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, token count and a SHA-256 hash of the decoded tokens.

    Texts are never truncated. A null text has no tokens, and duplicate rows are preserved.
    """
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        bpe.round_trip("text", bpe.load_vocabulary()).alias("tokens"),
    )
    return encoded_df.selectExpr(
        "* EXCEPT (tokens)",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs, previous = read_corpus(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        (materialized,) = materialize_tables(
            spark, lambda: [stage(spark, docs, sf_dir)]
        )
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs
