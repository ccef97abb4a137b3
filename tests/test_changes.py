import random

import pyarrow.parquet as pq

from hopweave.operators.changes import closure_delta
from hopweave.operators.reach_index import build_index
from hopweave.sources import index_store
from hopweave.sources.index_store import IndexStore
from hopweave.sources.tables import table_schema
from hopweave.sources.triple_table import MutableGraph
from tests import brute_force
from tests.graphs import (
    RELATIONS,
    assert_rows,
    change,
    make_edges_df,
    make_df,
    rows_of,
    make_triples_df,
    path_edges,
)


def test_merge_is_idempotent_and_independent_of_batching(spark, tmp_path):
    graph = MutableGraph(spark, str(tmp_path))
    graph.initialize(make_triples_df(spark, {"p": {(1, 1), (2, 2), (3, 3)}}))
    first = [
        change(1, 9, "delete", 2, 2),
        change(2, 5, "delete", 3, 3),
        change(7, 5, "add", 5, 5),
    ]
    second = [
        change(9, 1, "add", 2, 2),
        change(3, 5, "add", 3, 3),
        change(7, 5, "delete", 5, 5),
        change(4, 5, "add", 4, 4),
        change(4, 5, "add", 4, 4, delay=90),
        change(5, 5, "DELETE", 1, 1),
        change(6, 5, "add", None, 1),
    ]
    batches = [
        make_df(spark, rows, table_schema("triple_changes")) for rows in (first, second)
    ]
    assert [graph.merge(batch) for batch in batches] == [3, 3]
    files = set(tmp_path.rglob("*"))
    assert [graph.merge(batch) for batch in batches] == [0, 0]
    assert set(tmp_path.rglob("*")) == files
    assert_rows(
        graph.triples().select("sub", "origin"),
        [(1, "untouched"), (3, "confirmed"), (4, "inserted")],
    )
    assert_rows(
        graph.quarantine.read().select("change_id", "fault"),
        [(5, "unknown op"), (6, "incomplete triple")],
    )


def test_closure_delta_reports_only_pairs_with_changed_reachability(spark):
    old = path_edges(1, 2, 3, 1) | path_edges(1, 3, 4) | path_edges(8, 9)
    new = old - {(3, 1), (1, 3)} | {(4, 5)}
    before = brute_force.closure(old)
    after = brute_force.closure(new)
    expected = [(*pair, "gained") for pair in after - before] + [
        (*pair, "lost") for pair in before - after
    ]
    assert_rows(
        closure_delta(
            *(make_df(spark, pairs, "s bigint, o bigint") for pairs in (old, new))
        ),
        expected,
    )


def test_closure_delta_matches_brute_force_on_random_edits(spark):
    rng, old, new = random.Random(3), set(), set()
    for pairs in (
        pairs for expr, pairs in RELATIONS.items() if expr.startswith("random")
    ):
        added = {
            tuple(rng.choices(sorted(brute_force.nodes_of(pairs)), k=2))
            for _ in range(rng.randint(0, 3))
        }
        old, new = (
            old | pairs,
            new | pairs - set(rng.choices(sorted(pairs), k=rng.randint(0, 2))) | added,
        )
    before = brute_force.closure(old)
    after = brute_force.closure(new)
    expected = [(*pair, "gained") for pair in after - before] + [
        (*pair, "lost") for pair in before - after
    ]
    assert_rows(
        closure_delta(
            *(make_df(spark, pairs, "s bigint, o bigint") for pairs in (old, new))
        ),
        expected,
    )


def test_small_closure_delta_materializes_few_rows(spark, scratch_rows):
    ring = path_edges(*range(2000), 0)
    versions = (
        make_df(spark, pairs, "s bigint, o bigint")
        for pairs in (ring, ring | {(5, 900), (7, -1)})
    )
    assert_rows(
        closure_delta(*versions), [(node, -1, "gained") for node in range(2000)]
    )
    assert max(scratch_rows) <= 3 * len(ring)


def assert_matches_full_rebuild(spark, store, relations, **build_options):
    stored = store.read()
    rebuilt = build_index(make_edges_df(spark, relations), **build_options)
    for name, df in rebuilt.tables().items():
        assert_rows(stored.tables()[name].select(*df.columns), rows_of(df))
    summary = rebuilt.summary()
    assert_rows(
        store.catalogue().filter("n_edges > 0").select(*summary.columns),
        rows_of(summary),
    )


def test_incremental_update_matches_full_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index_store, "MAX_RETIRED_SHARE", 9)
    rng, relations, store = (
        random.Random(2),
        RELATIONS,
        IndexStore(spark, str(tmp_path), max_copied=1),
    )
    store.write(make_triples_df(spark, relations), list(relations))

    def apply_random_edits(pairs):
        nodes = [*sorted(brute_force.nodes_of(pairs)), 777]
        added = {tuple(rng.choices(nodes, k=2)) for _ in range(rng.randint(0, 4))}
        return pairs ^ (
            added | set(rng.sample(sorted(pairs), min(len(pairs), rng.randint(0, 2))))
        )

    for _ in range(2):
        relations = {
            expr: apply_random_edits(pairs) for expr, pairs in relations.items()
        }
        index = store.ensure(make_triples_df(spark, relations), list(relations))
    expected = [
        (expr, node, *cluster)
        for expr, pairs in relations.items()
        for node, cluster in brute_force.strongly_connected_components(pairs).items()
    ]
    assert_rows(
        index.members.select("expr", "node", "cluster", "cyclic", "cluster_size"),
        expected,
    )
    assert not store.catalogue().filter("size(patches) = 2").isEmpty()
    assert_matches_full_rebuild(spark, store, relations, max_copied=1)


def test_update_rewrites_only_affected_component_until_patch_limit(
    spark, tmp_path, scratch_rows, monkeypatch
):
    monkeypatch.setattr(index_store, "MAX_PATCHES", 1)
    rings = set().union(
        *(path_edges(*range(start, start + 5), start) for start in range(0, 5000, 5))
    )
    store = IndexStore(spark, str(tmp_path))
    store.write(make_triples_df(spark, {"p": rings}), ["p"])

    def update_and_count_written_rows(pairs, changed_edge):
        triples = make_triples_df(spark, {"p": pairs})
        changed_edges = make_edges_df(spark, {"p": [changed_edge]})
        existing_files = set(tmp_path.glob("builds/**/*.parquet"))
        scratch_rows.clear()
        store.update("p", triples, changed_edges)
        new_files = set(tmp_path.glob("builds/**/*.parquet")) - existing_files
        n_rows = sum(scratch_rows) + sum(
            pq.read_metadata(file).num_rows for file in new_files
        )
        assert_matches_full_rebuild(spark, store, {"p": pairs})
        return n_rows

    assert update_and_count_written_rows(rings | {(7, 12)}, (7, 12)) < 100
    assert update_and_count_written_rows(rings | {(7, 12)}, (7, 12)) == 1
    assert (
        update_and_count_written_rows(rings, (7, 12)) > 5000
        and store.catalogue().first().patches == []
    )
