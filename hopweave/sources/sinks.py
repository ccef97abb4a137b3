"""Result writers. They never overwrite: writing to an existing path raises an error."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.frames import empty_frame
from hopweave.sources import folders

# RFC 4180 quoting, with whitespace trimming disabled so that terms are preserved exactly.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_by_name(
    df: DataFrame,
    name_column: str,
    path: str,
    order: Sequence[str] = (),
    spread: str | None = None,
) -> None:
    """Write Parquet partitioned by predicate or expression name, with each file sorted by ``order``.

    The partition key is a hash, since names may be long IRIs, contain any character or differ only in
    case. A small partition gets one file and a large one is split across many tasks. With ``spread``, a
    tie-breaker expression for ``order``, rows are range-partitioned so the sort order also holds across files.
    """
    keyed_df = df.selectExpr("*", f"sha2({name_column}, 224) AS name_key")
    if spread:
        keyed_df = keyed_df.repartitionByRange("name_key", *order, F.expr(spread))
    else:
        keyed_df = keyed_df.hint("rebalance", "name_key")
    keyed_df.sortWithinPartitions("name_key", *order).write.partitionBy(
        "name_key"
    ).parquet(path)


def partition_path(path: str, name: str) -> str:
    """Return the partition directory that :func:`write_partitioned_by_name` uses for ``name``."""
    return f"{path}/name_key={hashlib.sha224(name.encode()).hexdigest()}"


def read_partitioned_by_name(
    spark: SparkSession, path: str, schema: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read the output of :func:`write_partitioned_by_name`. With ``names``, only those partitions are listed."""
    if names is None:
        return (
            spark.read.schema(f"{schema}, name_key string")
            .parquet(path)
            .drop("name_key")
        )
    existing_dirs = [
        folder
        for name in dict.fromkeys(names)
        if folders.exists(spark, folder := partition_path(path, name))
    ]
    return (
        spark.read.schema(schema).parquet(*existing_dirs)
        if existing_dirs
        else empty_frame(spark, schema)
    )


def write_result_csv(pairs: DataFrame, path: str) -> None:
    """Write decoded pairs as CSV with the header ``s,o``."""
    pairs.select("s", "o").write.options(**CSV_OPTIONS).csv(path)


def read_result_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_result_csv`."""
    return (
        spark.read.schema("s string, o string")
        .options(**CSV_OPTIONS, multiLine="true")
        .csv(path)
    )
