"""A keyed Parquet table stored as an append-only sequence of version directories.

Each write goes to the next numbered directory and is committed only once Spark writes its ``_SUCCESS``
marker, so an interrupted write leaves the table unchanged. Concurrent writers are not supported.

Rows are hash-partitioned into buckets. A batch reads, appends to and compacts only the buckets for its keys.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.frames import empty_frame
from hopweave.sources import folders
from hopweave.sources.scratch import ScratchTable

# Compaction threshold in versions per bucket. It varies by bucket from 1x to 2x this value to stagger compactions.
MAX_DELTAS = 16
# Spark config key for a new table's bucket count; aim for about one per gigabyte. Existing tables keep their count.
BUCKETS_SETTING = "spark.hopweave.buckets"
DEFAULT_BUCKETS = 8
# Constant ``bucket_by`` expression for tables that are always read in full.
ONE_BUCKET = "0"
# A lookup summarizes its keys in up to about this many min/max ranges, or one per bucket if there are more buckets.
# Parquet page skipping is only practical with a small number of pushed-down ranges.
KEY_RANGES = 2048
MAX_PUSHED_RANGES = 64
# Target number of rows each task sorts during a bulk load, regardless of bucket size.
LOAD_ROWS = 500_000


class VersionedTable:
    """A table keyed by the non-null columns ``keys``, stored under ``<number>-<kind>-<buckets>/bucket=<n>``.

    A ``full`` write supersedes all earlier versions, and a ``compact`` write supersedes the buckets it contains.
    ``insert`` adds new keys and ``upsert`` inserts or updates by key. ``bucket_by`` is a SQL expression over
    the key columns and defaults to all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._bucket_by = bucket_by or ", ".join(keys)
        self._finished: dict[str, list[int]] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._finished_writes())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If ``near`` is given, read only the buckets that its rows hash to.
        """
        if near is None or not self.exists():
            return self._read_buckets(None)
        return self._read_buckets(
            {row[0] for row in near.selectExpr(self._bucket()).distinct().collect()}
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in ``keys_df``.

        Files are sorted by key. If the first key column is an integer, small lookups push down range
        filters to skip irrelevant Parquet pages.
        """
        first_key = self.keys[0]
        n_buckets = self._n_buckets()
        range_expr = F.expr(
            f"pmod(xxhash64({self._bucket_by}), {n_buckets * (KEY_RANGES // n_buckets + 1)})"
        )
        ranges = (
            keys_df.groupBy(range_expr)
            .agg(F.min(first_key), F.max(first_key))
            .collect()
            if self.exists()
            else []
        )
        df = self._read_buckets({range_id % n_buckets for range_id, _, _ in ranges})
        if 0 < len(ranges) <= MAX_PUSHED_RANGES and all(
            isinstance(low, int) for _, low, _ in ranges
        ):
            df = df.filter(
                " OR ".join(
                    f"({first_key} >= {low} AND {first_key} <= {high})"
                    for _, low, high in ranges
                )
            )
        return df.join(keys_df.select(*self.keys), self.keys, "left_semi")

    def replace(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``."""
        self._write(df, "full")

    def load(self, df: DataFrame) -> None:
        """Bulk-load variant of :meth:`replace` for large inputs that may have duplicates and are cheap to rescan.

        A single shuffle range-partitions the rows by bucket and key, and each task deduplicates its own partition.
        """
        n_partitions = df.count() // LOAD_ROWS + 1
        bucketed_df = df.selectExpr("*", self._bucket()).repartitionByRange(
            n_partitions, "bucket", *self.keys
        )
        self._write_placed(bucketed_df.distinct(), "full")

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. Expects one row per key."""
        self._write_delta(df, "upsert")

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        self._write_delta(df, "insert")

    def insert_new(self, df: DataFrame) -> None:
        """Idempotently insert rows whose keys are not yet in the table. Expects one row per key."""
        inserts = ScratchTable(df.join(self.lookup(df), self.keys, "left_anti"))
        if inserts.count:
            self.append(inserts.rows)
        inserts.discard()

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted directories, which the table's owner can delete between runs."""
        retained = {
            version for versions in self._live_writes().values() for version in versions
        }
        retained.update(
            [version for version in self._finished_writes() if "-full-" in version][-1:]
        )
        return [
            f"{self.path}/{name}"
            for name in folders.list_numbered_children(self.spark, self.path)
            if name not in retained
        ]

    def _finished_writes(self) -> list[str]:
        names = folders.list_numbered_children(self.spark, self.path)
        for name in names:
            if name not in self._finished and folders.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                parts = (
                    child.partition("=")
                    for child in folders.list_child_names(
                        self.spark, f"{self.path}/{name}"
                    )
                )
                self._finished[name] = [
                    int(value) for column, _, value in parts if column == "bucket"
                ]
        return [name for name in names if name in self._finished]

    def _live_writes(self) -> dict[int, list[str]]:
        """Map each non-empty bucket to the versions that contain its rows."""
        live = defaultdict(list)
        for version in self._finished_writes():
            if "-full-" in version:
                live.clear()
            for bucket in self._finished[version]:
                live[bucket] = (
                    [version] if "-compact-" in version else [*live[bucket], version]
                )
        return live

    def _n_buckets(self) -> int:
        if versions := self._finished_writes():
            return int(versions[-1].rpartition("-")[2])
        return int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

    def _bucket(self) -> str:
        return f"pmod(xxhash64({self._bucket_by}), {self._n_buckets()}) AS bucket"

    def _read_buckets(self, buckets: Collection[int] | None) -> DataFrame:
        base_paths, upsert_paths = [], []
        for bucket, versions in self._live_writes().items():
            for version in versions if buckets is None or bucket in buckets else ():
                (upsert_paths if "-upsert-" in version else base_paths).append(
                    f"{self.path}/{version}/bucket={bucket}"
                )
        reader = self.spark.read.schema(self.schema)
        base_df = (
            reader.parquet(*base_paths)
            if base_paths
            else empty_frame(self.spark, self.schema)
        )
        if not upsert_paths:
            return base_df
        value_columns = [
            column for column in base_df.columns if column not in self.keys
        ]
        upserts_df = reader.parquet(*upsert_paths).selectExpr(
            "*", "_metadata.file_path AS version"
        )
        latest_df = upserts_df.groupBy(*self.keys).agg(
            *(F.max_by(col, "version").alias(col) for col in value_columns)
        )
        return (
            base_df.join(upserts_df, self.keys, "left_anti")
            .unionByName(latest_df)
            .select(*base_df.columns)
        )

    def _write(self, df: DataFrame, kind: str) -> None:
        self._write_placed(
            df.selectExpr("*", self._bucket()).hint("rebalance", "bucket"), kind
        )

    def _write_placed(self, bucketed_df: DataFrame, kind: str) -> None:
        writer = bucketed_df.sortWithinPartitions(
            "bucket", *self.keys
        ).write.partitionBy("bucket")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{folders.next_version_path(self.spark, self.path)}-{kind}-{self._n_buckets()}"
        )

    def _write_delta(self, df: DataFrame, kind: str) -> None:
        self._write(df, kind)
        live = self._live_writes()
        if to_compact := {
            bucket
            for bucket, versions in live.items()
            if len(versions) > MAX_DELTAS + bucket % MAX_DELTAS
        }:
            self._write(self._read_buckets(to_compact), "compact")
