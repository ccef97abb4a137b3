"""Small DataFrame helpers used throughout the library."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of salt buckets per group in the partial top-k pass.
TOP_SALTS = 64
# Maximum Bloom filter size in 64-bit words. It saturates beyond a few million keys, leaving more work to the join.
SIEVE_WORDS = 2**19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def value_frame(
    spark: SparkSession, column: str, values: Iterable, data_type: str = "string"
) -> DataFrame:
    """Create a single-column DataFrame with one row per value."""
    values_array = F.lit(list(values)).cast(f"array<{data_type}>")
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(values_array).alias(column)
    )


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Prevent a potentially skewed join from sharing its partitioning with an upstream or downstream aggregation.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle
    and no later step relies on the partitioning. Coalescing to the maximum partition count moves
    no data, but makes Spark treat the output partitioning as unknown.
    """
    return df.coalesce(2**31 - 1)


def repartition_by_keys(
    df: DataFrame, *keys: str, n_keys: int | None = None
) -> DataFrame:
    """Repartition by key with an explicit count, so AQE does not coalesce small, compute-heavy data into one task."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(n_partitions, n_keys or n_partitions), *keys)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` on ``keys`` with ``keys_df``, which is read twice and may be too large to broadcast.

    A bounded-size Bloom filter (Bloom, 1970) is applied map-side, so that few unmatched rows are shuffled for the join.
    """
    cast_keys_df = keys_df.select(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys)
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 12), {SIEVE_WORDS})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    bloom_df = cast_keys_df.groupBy(F.expr(f"{word_index} AS sieve_word")).agg(
        F.expr(f"bit_or({bitmask}) AS sieve_bits")
    )
    candidates_df = df.join(
        F.broadcast(bloom_df),
        F.expr(f"sieve_word = {word_index} AND ({bitmask} & ~sieve_bits) = 0"),
        "left_semi",
    )
    return candidates_df.join(
        allow_skew_split(cast_keys_df.distinct()), list(keys), "left_semi"
    )


def top_k_per_group(
    df: DataFrame, k: int, group_by: str, order: str, rank: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered in column ``rank``, without sending a whole skewed group to one task.

    A partial top-k runs first. Spark does this per task for a small ``k``; for a larger ``k``,
    the groups are salted.
    """

    def take_top_k(input_df: DataFrame, keys: str) -> DataFrame:
        ranked_df = input_df.selectExpr(
            "*", f"row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS {rank}"
        )
        return ranked_df.filter(f"{rank} <= {k}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df, f"{group_by}, pmod(xxhash64({', '.join(df.columns)}), {TOP_SALTS})"
        ).drop(rank)
    return take_top_k(df, group_by)
