"""Test jobs on a small synthetic graph against hand-computed results."""

import pytest

from hopweave.plans import cycles, indexing, loading, paths
from tests.graphs import assert_rows, triple_rows, path_edges, write_tables

# Twenty distinct triples.
GRAPH = {
    "defersTo": path_edges(1, 2, 10, 3, 2)
    | path_edges(10, 4)
    | path_edges(3, 4)
    | path_edges(1, 4),
    "handsOverTo": path_edges(5, 5) | path_edges(6, 7, 6),
    "liesIn": path_edges(20, 21, 22),
    "unitOf": path_edges(30, 31),
    "notedFor": {(20, 2)},
    "bornIn": {(2, 20), (3, 21)},
    "worksAt": {(2, 30), (3, 31)},
    "basedIn": {(31, 21)},
    "livesIn": {(2, 22)},
}
DIRTY_TRIPLES = [
    (1, "defersTo", 2),
    (4, "defersTo", None),
    (None, "unitOf", 30),
    (98, None, 99),
]
# 98 and 99 appear only in triples containing a null, so there are 13 nodes.
N_NODES = 13
LINKS = {"p": path_edges(1, 2, 3, 2) | path_edges(3, 4), "flat": path_edges(1, 2)}
REACHABILITY_REQUESTS = [
    (1, "p", 4),
    (1, "p", 4),
    (4, "p", 1),
    (1, "flat", 2),
    (1, "P", 4),
    (9, "p", 4),
    (None, "p", 4),
]

SHAPE_PREDICATE_FILTER = "pred IN ('defersTo', 'handsOverTo', 'liesIn', 'unitOf')"
UNCHANGED_EXPRESSIONS = [
    "followedBy*",
    "friendWith*",
    "linksTo*",
    "bornOn*",
    "retiredLink*",
    "crew(s)_*",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = {
        "triples": triple_rows(GRAPH) + DIRTY_TRIPLES,
        "link_triples": triple_rows(LINKS),
        "link_questions": REACHABILITY_REQUESTS,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), **tables)


def test_nested_path_requires_middle_edge_but_last_step_is_optional(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        triples=triple_rows(
            GRAPH | {"ledBy": {(30, 2), (22, 3)}, "notedFor": {(22, 2)}}
        ),
    )
    assert_rows(paths.nested_path(spark, data_dir), [(2, 31), (2, 21), (2, 22), (2, 2)])


def test_iri_predicates_are_indexed(spark, tmp_path):
    iri = "http://example.org/p"
    result_df = indexing.index_predicates(
        spark, write_tables(tmp_path, triples=triple_rows({iri: path_edges(1, 2, 3)}))
    )
    assert_rows(result_df, [(iri, node, node, False, 3 - node) for node in (1, 2, 3)])


def test_files_with_same_basename_are_reported_separately(spark, tmp_path):
    # Synthetic test data; "broken" represents a malformed line.
    file_contents = {
        "x/part.nt": "<x:a> <x:p> <x:b> .\n# note\n<x:a> <x:p> <x:b>.\n",
        "y +%é/part.nt": "\nbroken\n",
    }
    for relative_path, text in file_contents.items():
        (tmp_path / "a b" / relative_path).parent.mkdir(parents=True)
        (tmp_path / "a b" / relative_path).write_text(text)
    report_df = loading.ntriples_file_report(
        spark, "unused", text_dir=str(tmp_path / "a b")
    ).drop("first_malformed")
    assert_rows(
        report_df, [("x/part.nt", 3, 2, 1, 1, 0), ("y +%é/part.nt", 2, 0, 0, 1, 1)]
    )
