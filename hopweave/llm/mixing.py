"""Source mixing to target weights using hash thresholds, computed from histograms without sorting documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.arrays import WORD_REGEX
from hopweave.llm.tables import MAX_BROADCAST_ROWS, broadcast_if_small
from hopweave.operators.iteration import fixpoint
from hopweave.operators.spans import running_total
from hopweave.sources.scratch import ScratchTable, materialize

HASH_BITS = 60
# Each histogram splits a range of hashes into 2 ** LEVEL_BITS buckets.
LEVEL_BITS = 12


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64("doc_id", "text", F.lit(seed)), 64 - HASH_BITS
    )


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize ``(doc_id, source, size, draw)`` with each row's word count (0 for null text) and sampling hash."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_REGEX)), F.lit(0)).cast(
        "bigint"
    )
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = (
        sizes.select("source").distinct().repartitionByRange(F.asc_nulls_last("source"))
    )
    sharded = materialize(
        sources.selectExpr("source", "spark_partition_id() AS shard", "0 AS corpus")
    )
    numbered = running_total(sharded, ["corpus"], "shard", "source NULLS LAST", "1L")
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.select(
        "source", weight_array[F.col("before") % len(weights)].alias("weight")
    )


def _allocate_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``, redistributing excess until no source exceeds its cap."""
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        n_capped, budget, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size") * float(scale)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = max(words_per_weight, budget / uncapped_weight)
        prev_n_capped = n_capped


def _refine_thresholds(
    sizes: DataFrame, state: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Split each open source's range ``[threshold, threshold + width)`` and keep the bucket where its budget ends.

    The search ends at a bucket with a single hash, which is included if that brings the total closer to the target.
    """
    open_sources = state.filter("open").selectExpr(
        "source AS own", "threshold", "width", "needed"
    )
    docs_in_range = sizes.join(
        F.broadcast(open_sources) if use_broadcast else open_sources,
        F.expr(
            "source <=> own AND size > 0 AND draw >= threshold AND draw < threshold + width"
        ),
    )
    buckets = docs_in_range.groupBy(
        "own", "needed", F.expr(f"draw - draw % shiftright(width, {LEVEL_BITS}) AS low")
    ).agg(
        F.expr("sum(size) AS words"),
        F.expr("min(draw) < max(draw) AS divisible"),
        F.expr("max(draw) AS high"),
    )
    cumulative = buckets.withColumn(
        "left",
        F.expr("needed + words - sum(words) OVER (PARTITION BY own ORDER BY low)"),
    )
    boundary = cumulative.filter("left > 0 AND left <= words").drop("needed")
    return state.join(boundary, F.expr("source <=> own"), "left").selectExpr(
        "source",
        "source_size",
        "target",
        "epochs",
        "coalesce(if(divisible OR 2 * left < words, low, high + 1), threshold) AS threshold",
        f"shiftright(width, {LEVEL_BITS}) AS width",
        "left AS needed",
        "coalesce(divisible, false) AS open",
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, scale: float = 1.0, max_epochs: float = 1.0
) -> DataFrame:
    """Build a plan ``(source, source_size, target, epochs, threshold)`` from the output of :func:`measure_documents`.

    A budget of ``scale`` times the total word count is allocated by ``(source, weight)``, with each source capped
    at ``max_epochs`` times its size. A null source is treated like any other. A source without a positive weight
    gets a target of zero, and multiple weights for the same source are summed.

    Every document is sampled ``epochs`` times, and once more if its ``draw`` is below ``threshold``. The result is
    within half a document of the target; identical rows share a hash and count as one document here. Mixes are
    nested: with the same seed, a larger target selects a superset of a smaller one. Empty input gives an empty plan.
    """
    weight_rows = weights.selectExpr(
        "source", "CAST(NULL AS BIGINT) AS size", "CAST(weight AS DOUBLE) AS weight"
    )
    totals = (
        sizes.selectExpr("source", "size", "0D AS weight")
        .union(weight_rows)
        .groupBy("source")
        .agg(
            F.expr("sum(size) AS source_size"),
            F.expr("greatest(sum(weight), 0) AS weight"),
        )
    )
    sources = ScratchTable(totals.filter("source_size IS NOT NULL"))
    initial = _allocate_targets(sources.rows, scale, max_epochs).selectExpr(
        "source",
        "source_size",
        "target",
        "CAST(round(target) AS BIGINT) DIV greatest(source_size, 1) AS epochs",
        "0L AS threshold",
        f"{1 << HASH_BITS}L AS width",
        "CAST(round(target) AS BIGINT) % greatest(source_size, 1) AS needed",
        "needed > 0 AS open",
    )
    use_broadcast = sources.count <= MAX_BROADCAST_ROWS
    plan = fixpoint(
        ScratchTable(initial, counting="open"),
        lambda state: _refine_thresholds(sizes, state, use_broadcast),
    )
    return plan.drop("width", "needed")


def assign_copy_counts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of sampled ``copies`` to rows with ``source`` and ``draw``."""
    joined = sizes.join(
        broadcast_if_small(plan.withColumnRenamed("source", "own")),
        F.expr("source <=> own"),
    )
    return joined.selectExpr(
        *sizes.columns,
        "source_size",
        "target",
        "epochs + int(draw < threshold) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of ``docs`` as many times as the plan specifies.

    ``seed`` must match the one passed to :func:`measure_documents`. All columns pass through unchanged, even if
    their names collide with the plan's.
    """
    hashed_docs = docs.select(
        F.struct("*").alias("doc"), "source", _sampling_hash(seed).alias("draw")
    )
    repeated = assign_copy_counts(hashed_docs, plan).selectExpr(
        "doc", "explode(array_repeat(0, int(copies)))"
    )
    return repeated.select("doc.*")
