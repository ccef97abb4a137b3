from hopweave.operators import relays
from hopweave.sources.index_store import IndexStore
from tests.graphs import assert_rows, make_df, make_triples_df


def test_sequences_without_relays_are_selected_without_enumerating_nodes(
    spark, tmp_path, monkeypatch
):
    triples = make_triples_df(spark, {"p": {(1, 2), (3, 4)}, "q": {(2, 3), (4, 5)}})
    monkeypatch.setattr(relays.Relations, "nodes", None)
    store = IndexStore(spark, str(tmp_path))
    store.add_sequences(triples, make_df(spark, [("p",), ("q",)], "pred string"))
    assert_rows(store.catalogue().select("expr", "n_edges", "n_pairs"), [("p/q", 2, 3)])
