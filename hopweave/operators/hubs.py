"""Skew-aware joins and counts through hubs, where a small input can produce a very large output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split, repartition_by_keys
from hopweave.functions.digests import set_digest
from hopweave.sources.scratch import materialize

# The Cartesian product at a hub key is split into tiles of about this many rows per side.
TILE_ROWS = 1024


class Fanout:
    """The right (far) side of a join, with its high-fan-out keys (hubs) identified for salting.

    Adaptive query execution detects skew from input bytes, so it misses small inputs that explode in the join.
    Keys with more than ``TILE_ROWS`` rows are therefore salted into a grid of tiles distributed across tasks.

    ``widest`` is an upper bound on the rows per key. Passing a bound of at most ``TILE_ROWS`` skips hub detection.
    """

    def __init__(
        self, far: DataFrame, keys: Sequence[str], widest: int | None = None
    ) -> None:
        self._rows, self._keys = far, list(keys)
        if widest is None or widest > TILE_ROWS:
            largest_group = (
                far.groupBy(*keys)
                .count()
                .select("count")
                .orderBy(F.desc("count"))
                .first()
            )
            widest = largest_group["count"] if largest_group else 0
        self.widest = widest
        self._hubs = (
            materialize(self._tile_counts(far, "n_far").filter("n_far > 1"))
            if widest > TILE_ROWS
            else None
        )

    def join(self, near: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``near`` (the left side) to this side. ``how`` must be ``inner`` or ``left``."""
        far = self._rows
        keys = self._keys
        hubs = self._hubs
        if hubs is None:
            return near.join(far, keys, how)
        near_hub_rows = materialize(near.join(hubs, keys, "left_semi"))
        grid = materialize(self._tile_counts(near_hub_rows, "n_near").join(hubs, keys))
        salted_keys = [*keys, "near_tile", "far_tile"]

        def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
            salt_sql = (
                f"pmod(xxhash64({', '.join(df.columns)}), n_{side}) AS {side}_tile"
            )
            replicate_sql = (
                f"explode(sequence(0, n_{other_side} - 1)) AS {other_side}_tile"
            )
            return repartition_by_keys(
                df.join(grid, keys).selectExpr(*df.columns, salt_sql, replicate_sql),
                *salted_keys,
            )

        salted_join = (
            add_salt(near_hub_rows, "near", "far")
            .join(add_salt(far, "far", "near"), salted_keys)
            .drop(*salted_keys[-2:])
        )
        unsalted_join = near.join(hubs, keys, "left_anti").join(
            far.join(hubs, keys, "left_anti"), keys, how
        )
        return unsalted_join.unionByName(allow_skew_split(salted_join))

    def _tile_counts(self, df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*self._keys).agg(
            F.expr(f"(count(*) - 1) DIV {TILE_ROWS} + 1 AS {name}")
        )


def group_equivalent_starts(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Group start nodes that have the same set of values in ``value_columns``. Rows of ``df`` must be distinct.

    Returns ``(s, twin, weight)``, where ``twin`` is the group's representative (its smallest node) and ``weight`` is
    its size. Anything derived from those values only needs to be computed for the representative.
    """
    digests = materialize(
        df.groupBy("s").agg(set_digest(*value_columns).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.expr("min(s) AS twin"), F.expr("count(*) AS weight")
    )
    return digests.join(allow_skew_split(groups), "digest").drop("digest")
