import csv
import gzip

import pytest

from hopweave.frames import value_frame
from hopweave.plans import loading
from hopweave.plans.common_sql import build_query
from hopweave.plans.loading_sql import STATEMENTS
from hopweave.sources import ntriples
from hopweave.sources.dictionary import DictionaryTable, assign_ids, decode, encode
from hopweave.sources.sinks import read_result_csv, write_result_csv
from hopweave.sources.tables import (
    SchemaError,
    read_predicates,
    read_triples,
    table_schema,
)
from hopweave.sources.triple_table import read_clean_copy, write_clean_copy
from tests.duck import assert_matches_sql
from tests.graphs import assert_rows, make_df, rows_of

LONG_LITERAL = '"' + 'x\\" ' * 200_000 + '"'
GOOD_LINES = {
    "<x:a> <x:p> <x:b> .": ("x:a", "x:p", "x:b"),
    " \t<x:a#1.>\t<x:p>  <x:b>. # <x:c> .\r": ("x:a#1.", "x:p", "x:b"),
    "_:a.1<x:p>_:b-é.": ("_:a.1", "x:p", "_:b-é"),
    '<x:a> <x:p> "" .': ("x:a", "x:p", '""'),
    '<x:a> <x:p> " # <x:b> . "@en-GB .': ("x:a", "x:p", '" # <x:b> . "@en-GB'),
    '<x:a> <x:p> "01"^^<x:int>.': ("x:a", "x:p", '"01"^^<x:int>'),
    '<x:\\U000000E9> <x:p> "a\\\\" .': ("x:\\U000000E9", "x:p", '"a\\\\"'),
    '<x:a> <x:p> "a\N{LINE SEPARATOR}b" . #\N{LINE SEPARATOR}': (
        "x:a",
        "x:p",
        '"a\N{LINE SEPARATOR}b"',
    ),
    f"<x:a> <x:p> {LONG_LITERAL} .": ("x:a", "x:p", LONG_LITERAL),
}
SKIPPED_LINES = [None, "", " \t\r", "# <x:a> <x:p> <x:b> .", "\r  #"]
# Synthetic test data: each line has one intentional syntax error.
MALFORMED_LINES = [
    "<x:a> <x:p> <x:b>",
    "<x:a> <x:p> .",
    "<x:a> <x:p> <x:b> <x:g> .",
    "<x:a> <x:p> <x:b> . <x:a> <x:p> <x:c> .",
    '"a" <x:p> <x:b> .',
    "<x:a> _:p <x:b> .",
    "<x:a b> <x:p> <x:b> .",
    "<relative> <x:p> <x:b> .",
    "_:a. <x:p> <x:b> .",
    '<x:a> <x:p> "open .',
    '<x:a> <x:p> "\\q" .',
    '<x:a> <x:p> "a\rb" .',
    '<x:a> <x:p> "a"@1 .',
    "<x:a> <x:p> 1 .",
    "@prefix x: <x:> .",
]


def test_classifies_lines_as_good_skipped_or_malformed(spark):
    raw_lines = [*GOOD_LINES, *SKIPPED_LINES, *MALFORMED_LINES]
    lines_df = make_df(
        spark,
        [(line_id, "a.nt", text) for line_id, text in enumerate(raw_lines)],
        table_schema("dump_lines"),
    )
    parsed = ntriples.parse_lines(lines_df)
    statuses = (
        ["good"] * len(GOOD_LINES)
        + ["skipped"] * len(SKIPPED_LINES)
        + ["malformed"] * len(MALFORMED_LINES)
    )
    assert_rows(parsed.select("line_id", "status"), enumerate(statuses))
    assert_rows(ntriples.distinct_triples(parsed).drop("n_lines"), GOOD_LINES.values())


def test_loads_directory_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "dump").mkdir()
    # Synthetic test data: the second line is intentionally malformed.
    (tmp_path / "dump/a.nt").write_bytes(b"_:n <x:p> <x:b> .\r\nno\rtriple\n\n")
    (tmp_path / "dump/b.nt.gz").write_bytes(
        gzip.compress('_:n  <x:p> <x:b>.\n_:n <x:p> "é" .'.encode())
    )
    loaded = loading.load_ntriples(
        spark, str(tmp_path), str(tmp_path / "out"), text_dir=str(tmp_path / "dump")
    )
    assert_rows(loaded, [("_:n", "x:p", "x:b", 2), ("_:n", "x:p", '"é"', 1)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).drop("line_id"),
        [("a.nt", "no\rtriple")],
    )


def test_assigns_unique_ids_despite_hash_collisions(spark):
    words = [f"term {i}" for i in range(40)]
    terms = value_frame(spark, "term", words)
    dictionary = assign_ids(
        terms, taken=value_frame(spark, "term_id", range(16), "bigint"), id_bits=7
    )
    terms_by_id = dict(rows_of(dictionary, "term_id", "term"))
    assert sorted(terms_by_id.values()) == sorted(words)
    assert min(terms_by_id) >= 16
    encoded = encode(terms.selectExpr("term AS word", "term AS s"), dictionary, ["s"])
    assert_rows(
        decode(encoded, dictionary, ["s"]).select("word", "s_term"), zip(words, words)
    )


def test_dictionary_encoding_is_lossless(spark, small_dir, tmp_path):
    encoded = loading.encode_terms(spark, small_dir, str(tmp_path))
    expected_sql = build_query("SELECT DISTINCT sub, pred, obj FROM stated", STATEMENTS)
    assert_matches_sql(
        encoded.select("sub", "pred", "obj").toArrow(), expected_sql, small_dir
    )
    entries = {entry for row in rows_of(encoded) for entry in zip(row[:3], row[3:])}
    assert (
        len(entries)
        == len({term for term, _ in entries})
        == len({term_id for _, term_id in entries})
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "predicates")),
        set(rows_of(encoded, "pred_id")),
    )


def test_extend_dictionary_preserves_existing_entries_and_skips_reserved_ids(
    spark, tmp_path
):
    existing_entries = [(7, "twice"), (3, "twice"), (5, "unused")]
    dictionary = DictionaryTable(spark, str(tmp_path))
    dictionary.replace(make_df(spark, existing_entries, table_schema("terms")))
    reserved_ids = assign_ids(value_frame(spark, "term", ["new"])).select("term_id")
    new_row, existing_row = sorted(
        rows_of(
            dictionary.extend(
                value_frame(spark, "term", ["twice", "new"]), reserved_ids
            )
        )
    )
    assert (new_row[:3], existing_row) == (("new", None, True), ("twice", 3, False, 3))
    assert new_row[3] != reserved_ids.first()["term_id"]
    assert_rows(dictionary.read(), [*existing_entries, (new_row[3], "new")])


def test_extend_dictionary_is_idempotent(spark, small_dir, tmp_path):
    first_run = loading.extend_dictionary(spark, small_dir, str(tmp_path))
    expected_sql = build_query(
        """SELECT term, min(term_id) AS known_id, known_id IS NULL AS is_new
           FROM (SELECT sub AS term FROM stated UNION SELECT obj FROM stated)
           LEFT JOIN (FROM terms UNION FROM vocabulary) USING (term) GROUP BY term""",
        STATEMENTS,
    )
    assert_matches_sql(first_run.drop("term_id").toArrow(), expected_sql, small_dir)
    files_before = set(tmp_path.rglob("*"))
    second_run = loading.extend_dictionary(spark, small_dir, str(tmp_path))
    assert_rows(
        second_run,
        [
            (term, term_id, False, term_id)
            for term, term_id in rows_of(first_run, "term", "term_id")
        ],
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_clean_copy_partitions_special_predicate_names_without_collisions(
    spark, tmp_path
):
    names = [
        "unitOf",
        "unitof",
        "007",
        "7",
        "",
        " a=b%C2",
        "_note",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 400,
        "[a*]",
    ]
    invalid_rows = [(None, "7", 1), (1, None, 1), (1, None, 1)]
    raw_df = make_df(
        spark,
        [(1, name, 1) for name in names] * 2 + invalid_rows,
        table_schema("triples"),
    )
    write_clean_copy(raw_df, str(tmp_path))
    assert_rows(
        read_clean_copy(spark, str(tmp_path)), [(1, name, 1, 2) for name in names]
    )
    filtered_df = read_clean_copy(spark, str(tmp_path), ["007", "absent"])
    assert (rows_of(filtered_df), len(filtered_df.inputFiles())) == (
        [(1, "007", 1, 2)],
        1,
    )
    assert_rows(spark.read.parquet(str(tmp_path / "quarantine")), invalid_rows)


def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.sql("SELECT 'a' AS sub, 'p' AS pred").write.parquet(path)
    with pytest.raises(
        SchemaError, match="sub is string, not bigint; column obj is missing"
    ):
        read_triples(spark, path)
    with pytest.raises(SchemaError, match="predid is missing"):
        read_predicates(spark, path)


def test_result_csv_preserves_special_characters(spark, tmp_path):
    pairs = [('"a, \\"b\\""@en', " padded "), ("back\\", "two\nlines"), ("#é", "_:b")]
    write_result_csv(
        make_df(spark, pairs, "s string, o string").coalesce(1),
        str(tmp_path / "answer"),
    )
    assert_rows(read_result_csv(spark, str(tmp_path / "answer")), pairs)
    with next(tmp_path.glob("answer/*.csv")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        header, *rows = map(tuple, csv.reader(csv_file))
    assert (header, sorted(rows)) == (("s", "o"), sorted(pairs))
