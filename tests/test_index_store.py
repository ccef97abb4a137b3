import shutil
from functools import reduce
from itertools import permutations

import pytest
from pyspark.errors import PySparkException

from hopweave.frames import value_frame
from hopweave.operators import cycles
from hopweave.operators.paths import predicate_relations
from hopweave.operators.reach_index import build_index
from hopweave.plans.indexing import index_allowed_expressions
from hopweave.sources import path_store
from hopweave.sources.index_store import IndexStore
from tests import brute_force
from tests.graphs import assert_rows, rows_of, make_triples_df, path_edges

GRAPH = {
    "a": path_edges(1, 2, 3),
    "A": path_edges(1, 2, 1),
    "b": {(2, 1), (3, 4)},
    "a_b": path_edges(7, 8, 9, 10),
    "crew(s)_,=%": path_edges(5, 5),
}


def file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def expected_closure_rows(graph, *exprs):
    return [(expr, s, o) for expr in exprs for s, o in brute_force.closure(graph[expr])]


@pytest.fixture(scope="module")
def triples(spark):
    return make_triples_df(spark, GRAPH)


@pytest.fixture(scope="module")
def built_folder(spark, triples, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("built")
    IndexStore(spark, str(store_dir)).add_predicates(triples)
    return store_dir


@pytest.fixture
def store(spark, built_folder, tmp_path):
    """Return a per-test copy of a store with every chainable predicate indexed."""
    shutil.copytree(built_folder, tmp_path, dirs_exist_ok=True)
    return IndexStore(spark, str(tmp_path))


def test_catalogue_has_stats_for_each_chainable_predicate(store):
    expected = [
        ("a", False, 2, 1, 3),
        ("A", True, 0, 2, 4),
        ("a_b", False, 3, 1, 6),
        ("crew(s)_,=%", True, 0, 1, 1),
    ]
    assert_rows(
        store.catalogue().select(
            "expr", "cyclic", "max_hops", "max_cluster", "n_pairs"
        ),
        expected,
    )
    assert store.catalogue().filter("save_ms > 0 AND index_rows > 0").count() == 4


def test_repeated_build_writes_no_files(store, triples, tmp_path):
    mtimes_before = file_mtimes(tmp_path)
    store.add_predicates(triples)
    store.ensure(triples, ["a", "A"])
    assert file_mtimes(tmp_path) == mtimes_before


def test_read_scans_only_requested_index(store):
    index = store.read(["A", "never stored"])
    assert_rows(index.pairs(), expected_closure_rows(GRAPH, "A"))
    assert len(index.members.inputFiles()) == 1


def test_sequence_does_not_collide_with_similarly_named_predicate(store, triples):
    assert_rows(
        store.ensure(triples, [("a", "b")]).pairs(), [("a/b", 1, 1), ("a/b", 2, 4)]
    )


def test_expressions_with_same_display_name_have_separate_indexes(spark, tmp_path):
    graph = {
        "a": {(1, 2), (3, 4)},
        "b": {(2, 3), (4, 1), (6, 7)},
        "a/b": path_edges(5, 6, 8) | {(7, 6)},
        "b/a": {(2, 1)},
    }
    triples = make_triples_df(spark, graph)
    preds = value_frame(spark, "pred", graph)
    store = IndexStore(spark, str(tmp_path))
    expected = []
    for steps in (
        steps for n_steps in (1, 2, 3) for steps in permutations(graph, n_steps)
    ):
        if brute_force.compose(
            pairs := reduce(brute_force.compose, map(graph.get, steps)), pairs
        ):
            sizes = (
                len(pairs),
                len(brute_force.nodes_of(pairs)),
                len(brute_force.closure(pairs)),
            )
            expected.append((*(*steps, "", "")[:3], *sizes))
    assert {("a/b", "", ""), ("a", "b", "")} <= {row[:3] for row in expected}
    assert_rows(index_allowed_expressions(store, triples, preds), expected)
    mtimes_before = file_mtimes(tmp_path)
    assert_rows(index_allowed_expressions(store, triples, preds), expected)
    assert file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="read alike"):
        store.read(["a/b", ("a", "b")])


def test_index_is_validated_once_per_source(spark, store, triples):
    IndexStore(spark, store.path, source="second").ensure(triples, ["a"])
    unreadable_df = triples.filter("raise_error('the triples were read') IS NULL")
    assert_rows(
        IndexStore(spark, store.path, source="second")
        .ensure(unreadable_df, ["a"])
        .pairs(),
        expected_closure_rows(GRAPH, "a"),
    )


def test_replacing_indexes_preserves_other_indexes(spark, store, tmp_path):
    mtimes_before = file_mtimes(tmp_path)
    updated_graph = GRAPH | {"a": path_edges(4, 5), "A": set()}
    store.write(make_triples_df(spark, updated_graph), ["a", "A"])
    assert_rows(
        store.read().pairs(),
        expected_closure_rows(updated_graph, "a", "a_b", "crew(s)_,=%"),
    )
    assert mtimes_before.items() <= file_mtimes(tmp_path).items()


def test_uncommitted_build_files_are_ignored(spark, store, tmp_path):
    graph = GRAPH | {"late": path_edges(1, 2, 3)}
    triples = make_triples_df(spark, graph)
    uncommitted_build = store.write_files(
        build_index(predicate_relations(triples, ["late"]))
    )
    assert store.read().only("late").members.isEmpty()
    store.add_predicates(triples)
    assert_rows(
        store.read().pairs(),
        expected_closure_rows(graph, "a", "A", "a_b", "crew(s)_,=%", "late"),
    )
    assert [folder for folder in store.obsolete_folders() if "/builds/" in folder] == [
        f"{tmp_path}/builds/{uncommitted_build}"
    ]


def test_stale_index_is_not_used(spark, store):
    updated_graph = GRAPH | {"a": path_edges(3, 2, 1)}
    triples = make_triples_df(spark, updated_graph)
    assert_rows(
        store.closure(triples, ["a", "A"]),
        expected_closure_rows(updated_graph, "a", "A"),
    )
    assert_rows(
        store.ensure(triples, ["a"]).pairs(), expected_closure_rows(updated_graph, "a")
    )


def test_closure_includes_unindexed_predicates(spark, store):
    graph = GRAPH | {"late": path_edges(1, 2, 3)}
    actual = store.closure(make_triples_df(spark, graph), ["a", "b", "late", "absent"])
    assert_rows(actual, expected_closure_rows(graph, "a", "b", "late"))


def test_refresh_writes_only_changed_indexes(spark, store, triples):
    store.write(triples, [("a", "b")])
    builds_before = dict(rows_of(store.catalogue(), "expr", "build"))
    graph = {
        "a": path_edges(3, 2, 1),
        "A": GRAPH["A"],
        "b": path_edges(1, 2, 3),
        "a_b": path_edges(7, 8),
    }
    new_triples = make_triples_df(spark, graph)
    outcomes = store.refresh_predicates(new_triples).union(
        store.refresh_sequences(new_triples, value_frame(spark, "pred", "ab"))
    )
    rebuilt = [("a", "rebuilt"), ("a/b", "rebuilt")]
    dropped = [("a_b", "dropped"), ("crew(s)_,=%", "dropped")]
    created = [("b", "created"), ("b/a", "created")]
    assert_rows(
        outcomes.select("expr", "outcome"),
        [("A", "kept"), *created, *rebuilt, *dropped],
    )
    sequence_rows = [("a/b", 2, 2), ("a/b", 3, 3), ("b/a", 1, 1), ("b/a", 2, 2)]
    assert_rows(
        store.read().pairs(),
        [*expected_closure_rows(graph, "a", "A", "b"), *sequence_rows],
    )
    assert store.entries(["A"]).first()["build"] == builds_before["A"]


def test_string_nodes_and_iri_predicates(spark, tmp_path):
    graph = {"http://example.org/p": path_edges(*"abcad") | path_edges(*"xbyz")}
    index = IndexStore(spark, str(tmp_path), node_type="string").ensure(
        make_triples_df(spark, graph, "string"), [*graph]
    )
    assert_rows(index.pairs(), expected_closure_rows(graph, *graph))


def test_path_index_export_supports_lookup_by_start_node(spark, edges, tmp_path):
    index_dir = str(tmp_path / "lists")
    export_dir = str(tmp_path / "export")
    path_store.write_path_index(
        edges.filter("expr IN ('midway entry', 'tail out', 'one edge')"), index_dir
    )
    expected_catalogue = [("midway entry", False, 4, 1, 2), ("tail out", True, 1, 2, 2)]
    assert_rows(path_store.read_catalogue(spark, index_dir), expected_catalogue)
    path_store.export_by_start(path_store.read_path_index(spark, index_dir), export_dir)
    actual = path_store.read_export(spark, export_dir, ["midway entry"]).filter(
        "start_node = 6"
    )
    assert_rows(actual, [("midway entry", 6, False, 4, 0, "6,3,4,5")])


def test_path_index_recovers_from_failed_write_and_exports_large_cycle_in_parts(
    spark, edges, tmp_path, monkeypatch
):
    index_dir = str(tmp_path / "lists")
    export_dir = str(tmp_path / "export")
    cycle_edges = edges.filter("expr = 'long ring'")
    monkeypatch.setattr(cycles, "PART_MEMBERS", 16)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(path_store, "write_table", None)
        path_store.write_path_index(cycle_edges, index_dir)
    assert not path_store.is_committed(spark, index_dir)
    path_store.write_path_index(cycle_edges, index_dir)
    path_index = path_store.read_path_index(spark, index_dir)
    assert_rows(
        path_store.merge_list_parts(path_index).select("value"),
        [(",".join(map(str, range(70))),)],
    )

    monkeypatch.setattr(cycles, "MAX_LISTED_MEMBERS", 69)
    path_store.export_by_start(path_index, export_dir)
    expected_parts = [
        (part, ",".join(map(str, range(70)[16 * part :][:16]))) for part in range(5)
    ]
    assert_rows(
        path_store.read_export(spark, export_dir).select("part", "value"),
        expected_parts,
    )
    with pytest.raises(PySparkException, match="read it in parts"):
        path_store.merge_list_parts(path_index).collect()
