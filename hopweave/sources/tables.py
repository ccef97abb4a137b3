"""Parquet readers that validate input schemas before processing starts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hopweave.frames import union_all
from hopweave.operators.paths import predicate_relations
from hopweave.sources import folders

TABLE_COLUMNS = {
    "triples": {"sub": "bigint", "pred": "string", "obj": "bigint"},
    "sequence_preds": {"predid": "string"},
    "terms": {"term_id": "bigint", "term": "string"},
    "vocabulary": {"term_id": "bigint", "term": "string"},
    "dump_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "triple_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        "op": "string",
        "sub": "bigint",
        "pred": "string",
        "obj": "bigint",
    },
    "path_requests": {
        "request_id": "bigint",
        "asked_at": "timestamp",
        "path_kind": "string",
        "preds": "array<string>",
        "inverse_preds": "array<string>",
        "sub": "bigint",
        "obj": "bigint",
    },
    "start_nodes": {"sub": "bigint", "pred": "string"},
    "traced_paths": {"trace_id": "bigint", "pred": "string", "node_list": "string"},
    "link_triples": {"sub": "bigint", "pred": "string", "obj": "bigint"},
    "link_questions": {"sub": "bigint", "pred": "string", "obj": "bigint"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def table_schema(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_COLUMNS[name].items()
    )


def read_validated(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of a Parquet table, or raise :class:`SchemaError` listing every mismatch."""
    df = spark.read.parquet(path)
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    errors = []
    for column, expected in columns.items():
        actual = actual_types.get(column)
        if actual is None:
            errors.append(f"column {column} is missing")
        elif actual != expected:
            errors.append(f"column {column} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")
    return df.select(*columns)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``TABLE_COLUMNS`` without filtering any rows."""
    return read_validated(spark, table_path(data_dir, name), TABLE_COLUMNS[name])


def read_triples(
    spark: SparkSession, path: str, node_type: str = "bigint", pred_type: str = "string"
) -> DataFrame:
    """Read a triple table, dropping rows with nulls and casting numeric predicates to strings.

    Duplicates are kept: each operator deduplicates after applying its own filters, where it is cheapest.
    """
    df = read_validated(
        spark, path, {"sub": node_type, "pred": pred_type, "obj": node_type}
    )
    non_null_df = df.filter("sub IS NOT NULL AND pred IS NOT NULL AND obj IS NOT NULL")
    return non_null_df.selectExpr("sub", "CAST(pred AS STRING) AS pred", "obj")


def read_predicates(
    spark: SparkSession, path: str, pred_type: str = "string"
) -> DataFrame:
    """Read the distinct predicates ``(pred)`` allowed in sequences from an allowlist table."""
    allowlist_df = read_validated(spark, path, {"predid": pred_type})
    return (
        allowlist_df.filter("predid IS NOT NULL")
        .selectExpr("CAST(predid AS STRING) AS pred")
        .distinct()
    )


def load_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the triples in ``data_dir``, dropping rows with nulls."""
    return read_triples(spark, table_path(data_dir, "triples"))


def graph_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the current triples in ``data_dir``, based on their file listing."""
    return folders.fingerprint_files(spark, table_path(data_dir, "triples"))


def load_edges(
    spark: SparkSession, data_dir: str, preds: Sequence[str] | None = None
) -> DataFrame:
    """Load the edges ``(expr, s, o)`` in ``data_dir``, optionally filtered to ``preds``."""
    return predicate_relations(load_triples(spark, data_dir), preds)


def load_allowed_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predicates allowed in sequences from ``data_dir``."""
    return read_predicates(spark, table_path(data_dir, "sequence_preds"))


def load_start_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct start nodes ``(expr, s)`` in ``data_dir``, dropping rows with nulls."""
    return (
        read_table(spark, data_dir, "start_nodes")
        .dropna()
        .selectExpr("pred AS expr", "sub AS s")
        .distinct()
    )


def load_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one term per ID. The shared vocabulary takes precedence when an ID is in both tables."""
    vocabulary = read_table(spark, data_dir, "vocabulary")
    return union_all(
        [
            vocabulary,
            read_table(spark, data_dir, "terms").join(
                vocabulary, "term_id", "left_anti"
            ),
        ]
    )
