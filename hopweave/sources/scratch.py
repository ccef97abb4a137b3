"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative algorithms truncate their lineage by writing Parquet and reading it back. These tables survive
executor loss, and Spark knows their actual size when deciding whether to broadcast them.

Only directories that this module named and created in the running application are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopweave.concurrency import run_together
from hopweave.sources import folders

_RUN_FOLDER = f"hopweave-{uuid.uuid4().hex}"
# A scratch table is only read after its write has returned, so it needs no _SUCCESS marker.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="hopweave-")


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_folder()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path. The directory is deleted when the application exits."""
    run_dir = f"{_shared_folder(spark)}/{_RUN_FOLDER}"
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, run_dir)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory."""
    return output_dir or new_scratch_folder(spark, "output")


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    scope_dir = new_scratch_folder(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_scratch_path(spark, scope_dir)


class ScratchTable:
    """A DataFrame materialized as a temporary Parquet table.

    ``rows`` reads it back. ``n_rows`` is the total row count, ``count`` the number of rows matching the SQL condition
    ``counting``, and ``greatest`` the maximum of the numeric SQL expression ``measuring``, or 0 if null. All metrics
    are observed during the write, so a loop needs no extra job to check for convergence.
    """

    def __init__(
        self, frame: DataFrame, counting: str = "true", measuring: str = "0"
    ) -> None:
        spark = frame.sparkSession
        scope_dir = _scope_folder.get()
        self._path = (
            f"{scope_dir}/table-{uuid.uuid4().hex}"
            if scope_dir
            else new_scratch_folder(spark, "table")
        )
        observation = Observation()
        metrics = map(
            F.expr,
            [
                "count(*) AS n_rows",
                f"count_if({counting}) AS n",
                f"max({measuring}) AS greatest",
            ],
        )
        frame.observe(observation, *metrics).write.options(
            **_NO_SUCCESS_MARKER_OPTIONS
        ).parquet(self._path)
        observed = observation.get
        self.n_rows: int = observed["n_rows"]
        self.count: int = observed["n"]
        self.greatest: int = observed["greatest"] or 0
        self.rows: DataFrame = spark.read.schema(frame.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the table's files. DataFrames derived from ``rows`` must not be evaluated afterwards."""
        _delete_scratch_path(self.rows.sparkSession, self._path)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame and return it with its lineage truncated."""
    return ScratchTable(frame).rows


def materialize_tables(
    spark: SparkSession, compute: Callable[[], Sequence[DataFrame]]
) -> list[ScratchTable]:
    """Materialize the DataFrames that ``compute`` returns, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(
            run_together, spark, *(partial(ScratchTable, frame) for frame in compute())
        )


def materialize_dataframes(
    spark: SparkSession, compute: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Like :func:`materialize_tables`, but return each table's DataFrame."""
    return [table.rows for table in materialize_tables(spark, compute)]
