"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and returns the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.llm import bpe, language, mixing, secret_scan, top_k, url_filter
from hopweave.llm.chat import format_chats
from hopweave.llm.chat_audit import audit_chats
from hopweave.llm.decontamination import find_contamination
from hopweave.llm.embedding_dedup import near_duplicate_vectors
from hopweave.llm.line_dedup import remove_duplicate_spans_by_kind
from hopweave.llm.near_dedup import near_duplicates
from hopweave.llm.prefix_trie import PrefixTrie, build_trie, with_end_digests
from hopweave.llm.tables import read_corpus
from hopweave.llm.token_alignment import align_tokens, count_links
from hopweave.llm.tokenizer_pair import load_pair
from hopweave.llm.url_filter import ALLOW, BLOCK, Rule

# Standard mix: weights are assigned round-robin to sources sorted by name; the total budget is 150% of the corpus.
MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_EPOCHS = 2
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Hold out a quarter of the documents from language ID training to measure accuracy.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with 5-word shingle Jaccard similarity >= 0.75 and flag one per cluster to keep."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation, then compute digests of its turns and loss mask from the formatted output."""
    return audit_chats(format_chats(read_corpus(spark, data_dir, "conversations")))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by rule, a digest of the rule spans, and all spans as ``kind:start:end``.

    Rule spans cover the full match, so an assignment's span starts at the keyword.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus(spark, data_dir, "documents")
    detected_spans = secret_scan.secret_spans(
        "text", secret_scan.train_tagger(docs), whole_matches=True
    )
    scanned = docs.select("doc_id", detected_spans.alias("found"))
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def standard_mix_plan(sizes: DataFrame) -> DataFrame:
    """Build the standard mix plan from document sizes."""
    return mixing.plan_mix(
        sizes,
        mixing.assign_round_robin_weights(sizes, MIX_WEIGHTS),
        MIX_SCALE,
        MIX_MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, source size, source target and contribution to the standard mix, in words."""
    sizes = mixing.measure_documents(read_corpus(spark, data_dir, "documents"))
    copy_counts = mixing.assign_copy_counts(sizes, standard_mix_plan(sizes))
    return copy_counts.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    tokens = bpe.round_trip("text", bpe.load_vocabulary(tokenizer_path)).alias("tokens")
    encoded = (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", tokens)
        .select("doc_id", "tokens.*")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, returning each document's text and removed spans."""
    return remove_duplicate_spans_by_kind(
        read_corpus(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "size(removed) > 0 AS has_repeats",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
        "removed",
        "removed_lines",
        "removed_passages",
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with cosine similarity >= 0.95, count their links, and flag one per cluster to keep."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict the language of every document."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", F.expr(HELD_OUT)
    )
    prediction = language.identify_language(
        "text", language.train_language_model(docs.filter("NOT held_out"))
    )
    return docs.select(
        "doc_id",
        "held_out",
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL host and path, the longest matching rule in ``URL_RULES``, and the verdict."""
    classification = url_filter.classify_url(spark, "url", URL_RULES)
    return read_corpus(spark, data_dir, "pages").select(
        "page_id",
        url_filter.url_host("url").alias("host"),
        url_filter.url_path("url").alias("path"),
        classification["rule"].alias("rule"),
        classification["verdict"].alias("verdict"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every hundredth vector by inner product after quantization."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantize("embedding").alias("vector"))
    return top_k.top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, words covered by benchmark 10-grams, and matching benchmark items."""
    contamination = find_contamination(
        *(read_corpus(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return one row per trie node, keyed by depth and minimum conversation ID."""
    count_columns = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return with_end_digests(trie).select(
        "conv_id", "depth", "parent_conv_id", *count_columns, "ends_sha256"
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its subtree statistics and the words saved by prefix sharing."""
    return describe_trie(build_trie(read_corpus(spark, data_dir, "conversations")))


def tokenizer_agreement(
    spark: SparkSession,
    data_dir: str,
    byte_bpe_path: str | None = None,
    piece_model_path: str | None = None,
) -> DataFrame:
    """Align two tokenizers' output for each document and report how frequent its token links are in the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    tokenizers = load_pair(byte_bpe_path, piece_model_path)
    aligned = align_tokens(
        docs, tokenizers, count_links(docs, tokenizers), details=["groups"]
    )
    return aligned.selectExpr(
        "* EXCEPT (groups)", "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )
