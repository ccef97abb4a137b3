"""Corpus table schemas and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.sources.scratch import ScratchTable, materialize
from hopweave.sources.tables import table_path

CORPUS_COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string"},
    "benchmark": {"item_id": "string", "text": "string"},
}
# Maximum row count for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000
# Size of the ID bitmap in 64-bit words, independent of the number of IDs.
BITMAP_WORDS = 1_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``CORPUS_COLUMNS``, selecting and casting its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(
        [
            F.col(column).cast(dtype).alias(column)
            for column, dtype in CORPUS_COLUMNS[name].items()
        ]
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow join input. Broadcast it if small enough; otherwise leave it to be shuffled."""
    table = ScratchTable(df)
    return F.broadcast(table.rows) if table.count <= MAX_BROADCAST_ROWS else table.rows


def split_by_id_bitmap(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into rows whose ``doc_id`` may be in ``ids`` and rows whose ID is not.

    Only a fixed-size bitmap is broadcast. False positives in the first DataFrame increase as the bitmap fills up.
    """

    def get_word_and_bit(doc_id: Column) -> tuple[Column, Column]:
        block_hash = F.xxhash64(F.shiftright(doc_id, 6))
        bit_index = block_hash.bitwiseXOR(doc_id).bitwiseAND(63).cast("int")
        return F.pmod(F.shiftright(block_hash, 6), BITMAP_WORDS), F.call_function(
            "shiftleft", F.expr("1L"), bit_index
        )

    word, bit = get_word_and_bit(ids["doc_id"].cast("bigint"))
    bitmap = materialize(
        ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    )
    word, bit = get_word_and_bit(docs["doc_id"].cast("bigint"))
    is_bit_set = (word == bitmap["word"]) & (bit.bitwiseAND(bitmap["bits"]) != 0)
    return tuple(
        docs.join(F.broadcast(bitmap), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a uniform value in [0, 1) that is stable across retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def is_finite_vector(vector: Column | str) -> Column:
    """Check that every vector component is non-null and finite. Returns null for a null vector."""
    return F.forall(
        vector,
        lambda component: component.isNotNull() & (F.abs(component) < float("inf")),
    )


def sample_texts(docs: DataFrame, n_texts: int, max_chars: int) -> list[str]:
    """Collect a deterministic sample of up to ``n_texts`` texts, skipping those over ``max_chars`` characters."""
    fraction = 4 * n_texts / max(docs.count(), 1)
    with_draw = docs.select(
        "text", deterministic_uniform("doc_id", "text").alias("draw")
    )
    candidates = with_draw.filter(
        (F.col("draw") < fraction) & (F.length("text") <= max_chars)
    )
    return [
        row.text for row in candidates.orderBy("draw", "text").limit(n_texts).collect()
    ]
