"""The command line: load a dump, build and refresh its indexes, answer stars, or run any ready-made job."""

import argparse
import importlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators import stars
from hopweave.operators.sequences import expression_name
from hopweave.plans.indexing import build_indexes
from hopweave.session import build_session
from hopweave.sources import folders, ntriples
from hopweave.sources.dictionary import decode_pairs, predicate_name, write_encoded
from hopweave.sources.index_store import IndexStore
from hopweave.sources.sinks import write_result_csv, write_table
from hopweave.sources.tables import (
    TABLE_COLUMNS,
    read_validated,
    read_predicates,
    read_triples,
)

MAX_DISPLAY_ROWS = 200


def _open(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, IndexStore]:
    store = IndexStore(
        spark, args.index_dir, source=folders.fingerprint_files(spark, args.triples)
    )
    return read_triples(spark, args.triples, pred_type=args.pred_type), store


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load N-Triples text, and write the dictionary, the encoded triples and the predicate list."""
    write_encoded(
        ntriples.load_lines(ntriples.read_lines(spark, args.text_dir), args.output_dir),
        args.output_dir,
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index every chainable predicate, and every chainable sequence of the listed predicates."""
    catalogue = build_indexes(
        spark, args.triples, args.predicates, args.index_dir, args.pred_type
    )
    described = catalogue.drop(
        "steps", "chainable", "build", "patches", "n_retired", "fingerprint", "source"
    )
    described.orderBy("index_rows", ascending=False).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild, create or drop only the indexes that a new version of the graph has made stale."""
    triples, store = _open(spark, args)
    outcomes = store.refresh_predicates(triples)
    if args.predicates:
        preds = read_predicates(spark, args.predicates, args.pred_type)
        outcomes = outcomes.union(store.refresh_sequences(triples, preds))
    outcomes.groupBy("outcome").count().show()


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no finished index needs any more."""
    for folder in IndexStore(spark, args.index_dir).obsolete_folders():
        print(folder)


def _star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer (step/step/...)* from its index, which is built if it is missing, and write it as CSV."""
    (triples, store), steps = _open(spark, args), args.steps
    dictionary = (
        read_validated(spark, args.dictionary, TABLE_COLUMNS["terms"])
        if args.dictionary
        else None
    )
    if dictionary is not None:
        steps = [predicate_name(dictionary, step) for step in steps]
    pairs = stars.star(
        store.ensure(triples, [steps]), expression_name(steps), store.nodes(triples)
    )
    write_result_csv(
        pairs if dictionary is None else decode_pairs(pairs, dictionary),
        args.answer_dir,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job of hopweave.plans, such as cycles.classify_shape, and write its result as Parquet."""
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"hopweave.plans.{module}"), name)
    options = {"output_dir": args.output_dir} if args.output_dir else {}
    write_table(job(spark, args.data_dir, **options), args.result_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hopweave", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(action, *positionals: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for positional in positionals:
            command.add_argument(positional)
        if "triples" in positionals:
            explained = "the type of the predicate columns; bigint for a graph that 'load' has encoded"
            command.add_argument(
                "--pred-type",
                choices=["string", "int", "bigint"],
                default="string",
                help=explained,
            )
        return command

    add(_load, "text_dir", "output_dir")
    add(_build, "triples", "predicates", "index_dir")
    add(_refresh, "triples", "index_dir").add_argument(
        "--predicates", help="also refresh the sequences of this list"
    )
    add(_obsolete, "index_dir")
    star = add(_star, "triples", "index_dir", "answer_dir")
    star.add_argument("steps", nargs="+")
    star.add_argument(
        "--dictionary",
        help="look the steps up in this dictionary, and decode the answer with it",
    )
    add(_run, "job", "data_dir", "result_dir").add_argument(
        "--output-dir", help="where the job keeps what it stores"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hopweave").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
