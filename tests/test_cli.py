from hopweave.cli import main
from hopweave.sources.sinks import read_result_csv
from tests.graphs import assert_rows

DUMP = """\
<x:ann> <x:worksAt> <x:lab> .
<x:lab> <x:ledBy> <x:bo> .
<x:bo> <x:worksAt> <x:school> .
<x:school> <x:ledBy> "Cy, \\"the head\\"" .
"""


def test_end_to_end_from_ntriples_dump_to_decoded_result(spark, tmp_path, capsys):
    (tmp_path / "graph.nt").write_text(DUMP)
    triples = f"{tmp_path}/graph/encoded_triples"
    indexes = f"{tmp_path}/indexes"
    output = f"{tmp_path}/answer"

    def run_on_encoded(command, *args):
        main([command, "--pred-type", "bigint", triples, *args])

    main(["load", f"{tmp_path}/graph.nt", f"{tmp_path}/graph"])
    run_on_encoded("build", f"{tmp_path}/graph/predicates", indexes)
    assert "index_rows" in capsys.readouterr().out
    files = set((tmp_path / "indexes").rglob("*"))

    run_on_encoded(
        "star",
        indexes,
        output,
        "x:worksAt",
        "x:ledBy",
        "--dictionary",
        f"{tmp_path}/graph/dictionary",
    )
    literal = '"Cy, \\"the head\\""'
    reflexive_pairs = [
        (node, node) for node in ("x:ann", "x:lab", "x:bo", "x:school", literal)
    ]
    assert_rows(
        read_result_csv(spark, output),
        [("x:ann", "x:bo"), ("x:ann", literal), ("x:bo", literal), *reflexive_pairs],
    )

    run_on_encoded("build", f"{tmp_path}/graph/predicates", indexes)
    run_on_encoded("refresh", indexes, "--predicates", f"{tmp_path}/graph/predicates")
    assert "kept" in capsys.readouterr().out
    main(["obsolete", indexes])
    assert capsys.readouterr().out == ""
    assert set((tmp_path / "indexes").rglob("*")) == files


def test_runs_job_by_name(spark, small_dir, tmp_path):
    main(["run", "profiling.list_predicates", small_dir, f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").filter("pred = 'isA'").count() == 1
