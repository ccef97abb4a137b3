"""Ingestion jobs for triple tables, N-Triples dumps and their term dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators import stars
from hopweave.operators.paths import graph_nodes
from hopweave.sources import ntriples
from hopweave.sources.dictionary import (
    DictionaryTable,
    decode,
    decode_pairs,
    distinct_terms,
    predicate_name,
    write_encoded,
)
from hopweave.sources.index_store import IndexStore
from hopweave.sources.scratch import materialize, resolve_output_folder
from hopweave.sources.sinks import write_result_csv
from hopweave.sources.tables import load_allowed_predicates, load_triples, read_table
from hopweave.sources.triple_table import read_clean_copy, write_clean_copy


def _read_dump_lines(
    spark: SparkSession, data_dir: str, text_dir: str | None
) -> DataFrame:
    """Read N-Triples lines from the text files in ``text_dir`` if given, otherwise from the ``dump_lines`` table."""
    return (
        ntriples.read_lines(spark, text_dir)
        if text_dir
        else read_table(spark, data_dir, "dump_lines")
    )


def scan_triples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw triple table, quarantine rows with nulls and store a clean copy, readable by predicate."""
    output_dir = resolve_output_folder(spark, output_dir)
    write_clean_copy(read_table(spark, data_dir, "triples"), output_dir)
    return read_clean_copy(spark, output_dir)


def scan_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct triples of each predicate allowed in sequences, reporting 0 if it is not in the graph."""
    allowed = load_allowed_predicates(spark, data_dir)
    counts = (
        load_triples(spark, data_dir)
        .join(allowed, "pred", "left_semi")
        .distinct()
        .groupBy("pred")
        .count()
    )
    return allowed.join(counts, "pred", "left").selectExpr(
        "pred", "coalesce(count, 0) AS n_triples"
    )


def load_ntriples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Bulk-load a dump into a triple table and quarantine malformed lines."""
    return ntriples.load_lines(
        _read_dump_lines(spark, data_dir, text_dir),
        resolve_output_folder(spark, output_dir),
    )


def ntriples_file_report(
    spark: SparkSession, data_dir: str, text_dir: str | None = None
) -> DataFrame:
    """Validate a dump before loading it by counting valid, duplicate, skipped and malformed lines per file."""
    return ntriples.build_file_report(_read_dump_lines(spark, data_dir, text_dir))


def encode_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Store a dump dictionary-encoded as 64-bit IDs and return each triple's IDs and decoded terms."""
    output_dir = resolve_output_folder(spark, output_dir)
    graph = write_encoded(
        load_ntriples(spark, data_dir, output_dir, text_dir), output_dir
    )
    pred_ids = graph.triples.selectExpr("pred AS term_id").distinct()
    pred_decoded = decode(
        graph.triples,
        materialize(graph.dictionary.join(pred_ids, "term_id", "left_semi")),
        ["pred"],
    )
    return decode(pred_decoded, graph.dictionary, ["sub", "obj"]).selectExpr(
        "sub_term AS sub",
        "pred_term AS pred",
        "obj_term AS obj",
        "sub AS sub_id",
        "pred AS pred_id",
        "obj AS obj_id",
    )


def extend_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Merge a dump's nodes into the dictionary without changing or reusing any ID already in the graph."""
    dictionary = DictionaryTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/dictionary"
    )
    if not dictionary.exists():
        terms, vocabulary = (
            read_table(spark, data_dir, name) for name in ("terms", "vocabulary")
        )
        dictionary.replace(
            vocabulary.unionByName(
                terms.join(vocabulary, ["term_id", "term"], "left_anti")
            )
        )
    valid_triples = ntriples.parse_lines(
        _read_dump_lines(spark, data_dir, text_dir)
    ).filter("status = 'good'")
    used_ids = read_table(spark, data_dir, "triples").selectExpr(
        "explode(array(sub, obj)) AS term_id"
    )
    return dictionary.extend(distinct_terms(valid_triples, ["sub", "obj"]), used_ids)


def dump_to_star_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    pred: str = "http://dump.example/p/narrowerThan",
) -> DataFrame:
    """Load, encode and index a dump, then evaluate ``pred*`` and write the decoded result as CSV."""
    output_dir = resolve_output_folder(spark, output_dir)
    graph = write_encoded(
        load_ntriples(spark, data_dir, output_dir, text_dir), output_dir
    )
    triples = graph.triples.selectExpr("sub", "CAST(pred AS STRING) AS pred", "obj")
    expr = predicate_name(graph.dictionary, pred)
    index = IndexStore(spark, f"{output_dir}/indexes").ensure(triples, [expr])
    result = materialize(
        decode_pairs(stars.star(index, expr, graph_nodes(triples)), graph.dictionary)
    )
    write_result_csv(result, f"{output_dir}/answer")
    return result
