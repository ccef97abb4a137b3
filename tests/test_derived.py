from collections import Counter

from hopweave.plans.derived import export_reachable_subgraph, materialize_inferred_graph
from tests.graphs import assert_rows, rows_of, triple_rows, path_edges, write_tables


def test_inference_connects_hierarchies_through_aliases_and_is_idempotent(
    spark, tmp_path
):
    graph = {"sameEntity": {(4, 3), (4, 2), (9, 9)}, "kindOf": {(1, 2), (4, 5), (5, 3)}}
    graph["isA"] = {(7, 1), (7, 4), (7, 2)}
    data_dir = write_tables(tmp_path, triples=triple_rows(graph) * 2)
    output_dir = tmp_path / "out"
    expected = [
        (1, "kindOf", 2, "stated"),
        (2, "kindOf", 5, "merged"),
        (5, "kindOf", 2, "merged"),
    ]
    expected += [(s, "kindOf", o, "inferred") for s, o in ((1, 5), (2, 2), (5, 5))]
    expected += [
        (7, "isA", 1, "stated"),
        (7, "isA", 2, "stated"),
        (7, "isA", 5, "inferred"),
    ]
    assert_rows(materialize_inferred_graph(spark, data_dir, str(output_dir)), expected)
    assert_rows(
        spark.read.parquet(*map(str, output_dir.glob("inferred/*/aliases"))),
        [(3, 2), (4, 2)],
    )

    write_tables(tmp_path, triples=[row[:3] for row in expected])
    assert_rows(
        materialize_inferred_graph(spark, data_dir, str(output_dir)),
        [(*row[:3], "stated") for row in expected],
    )


def test_export_writes_every_line_verbatim(spark, tmp_path):
    literal = '" a, \\"b\\" \\\\   ' + "é" * 30_000 + ' "@fr'
    data_dir = write_tables(
        tmp_path,
        triples=triple_rows(
            {"p": path_edges(0, 1, 2, 1), "q": {(2, 3), (1, 4), (2, 5), (3, 6)}}
        ),
        start_nodes=[(1, "p"), (1, "p"), (77, "p"), (None, "p"), (3, None)],
        terms=[(1, "http://old"), (3, "_:b"), (4, literal)],
        vocabulary=[(1, "http://one")],
    )
    exported = export_reachable_subgraph(
        spark, data_dir, str(tmp_path / "out"), namespace="x:"
    )
    lines = ["<http://one> <x:p> _:id2 .", "_:id2 <x:p> <http://one> ."]
    lines += [
        "_:id2 <x:q> _:b .",
        "_:id2 <x:q> _:id5 .",
        f"<http://one> <x:q> {literal} .",
    ]
    assert Counter(rows_of(exported, "line", "obj_selected")) == Counter(
        (line, "<x:p>" in line) for line in lines
    )
    written = b"".join(
        file.read_bytes() for file in tmp_path.glob("out/subgraph/*/part-*")
    )
    assert sorted(written.decode().split("\n")) == sorted([*lines, ""])
