"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each source is repeated in full as many times as fit its target size. To fill the remainder, every document gets a
deterministic hash (``draw``), and those below their source's threshold get one extra copy. The threshold is found
from a histogram of sizes by hash, refining only the bucket where the budget runs out. Documents are never sorted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from reelcast.functions.columns import literal_array, total
from reelcast.operators.joins import lookup_join
from reelcast.operators.ranking import with_row_number
from reelcast.sources.scratch import stage, workspace

DRAW_BITS = 60
HISTOGRAM_BITS = 12


def _null_safe_source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    with workspace(docs.sparkSession) as persist:
        sources = with_row_number(
            docs.select("source").distinct(), [asc_nulls_last("source")], "place"
        )
        weight = get(
            literal_array(pattern, "double"),
            ((col("place") - 1) % len(pattern)).cast("int"),
        )
        return persist(sources.select("source", weight.alias("weight")))


def _allocate_budget(sources: DataFrame, share: float, max_repeats: int) -> Column:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    weight = col("weight")
    cap = col("source_size") * max_repeats
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        sums = (
            total("source_size"),
            total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        )
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped), *sums
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return least(cap.cast("double"), weight * size_per_weight)
        size_per_weight = max(
            (share * total_size - capped_size) / uncapped_weight, size_per_weight
        )
        prev_n_capped = n_capped


def _compute_sampling_thresholds(draws: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's ``draw`` threshold, such that the total size below it is closest to the ``budget``."""
    running_window = (
        Window.partitionBy("source_key")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for shift in range(DRAW_BITS - HISTOGRAM_BITS, -1, -HISTOGRAM_BITS):
        buckets = draws.groupBy("source_key", shiftright("draw", shift).alias("bucket"))
        histogram = buckets.agg(
            F.sum("size").alias("held"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remaining = col("budget") - (F.sum("held").over(running_window) - col("held"))
        bucket_budgets = histogram.join(
            budgets.select("source_key", "budget"), "source_key"
        ).withColumn("budget", remaining)
        budgets = stage(
            bucket_budgets.filter((col("budget") >= 0) & (col("budget") < col("held")))
        )
        if budgets.filter(col("low") < col("high")).isEmpty():
            break
        boundary_draws = lookup_join(draws, budgets, ["source_key"]).filter(
            col("draw").between(col("low"), col("high"))
        )
        draws = stage(boundary_draws.select(*draws.columns))
    include_boundary = (2 * col("budget") >= col("held")).cast("int")
    return budgets.select(
        "source_key", (col("low") + include_boundary).alias("threshold")
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (the source's target size) and ``copies`` (the row's count in the mix).

    ``docs`` has ``doc_id`` and ``source``, and ``weights`` has ``source`` and ``weight``. A budget of ``share`` times
    the total size is allocated by weight, with each source capped at ``max_repeats`` times its own size. Each source
    meets its target to within half a document. Sampling is deterministic and mixes are nested: with the same
    ``seed``, a larger share gives every document at least as many copies.

    Null is treated as a regular source. Sources without a positive weight are excluded from the mix, and a source
    with several weights uses the highest. Null or negative sizes count as 0. Rows with the same id (including null)
    and size are counted separately but sampled together. Empty input returns no rows.
    """
    if not 0 <= share < math.inf or max_repeats < 1:
        raise ValueError("share must be at least 0, and max_repeats at least 1")
    size = greatest(size.cast("bigint"), lit(0)).alias("size")
    draw = shiftrightunsigned(xxhash64("row.doc_id", "size", lit(seed)), 64 - DRAW_BITS)
    sized_docs = docs.select(
        _null_safe_source_key(), size, struct("*").alias("row")
    ).withColumn("draw", draw)
    with workspace(docs.sparkSession) as persist:
        draws = stage(sized_docs.drop("row"))
        max_weights = weights.groupBy(_null_safe_source_key()).agg(
            F.max(col("weight").cast("double")).alias("weight")
        )
        sizes = draws.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        sources = stage(
            sizes.join(max_weights, "source_key", "left").withColumn(
                "weight", greatest("weight", lit(0))
            )
        )
        target = col("target")
        source_size = col("source_size")
        budgets = (
            sources.withColumn("target", _allocate_budget(sources, share, max_repeats))
            .withColumn("budget", try_mod(target, source_size))
            .withColumn(
                "passes",
                zeroifnull(F.round(try_divide(target - col("budget"), source_size))),
            )
        )
        quotas = persist(
            budgets.join(
                _compute_sampling_thresholds(draws, budgets), "source_key", "left"
            )
        )
    has_extra_copy = (col("draw") < col("threshold")) & (col("budget") > 0)
    copies = (
        (col("passes") + zeroifnull(has_extra_copy.cast("int")))
        .cast("int")
        .alias("copies")
    )
    added_cols = ("size", "source_size", "target", "copies")
    input_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return lookup_join(sized_docs, quotas, ["source_key"]).select(
        *input_cols, "size", "source_size", "target", copies
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` specifies, leaving the input columns unchanged."""
    wrapped = docs.select(
        "doc_id", "source", size.alias("size"), struct("*").alias("original")
    )
    mix_plan = plan_mix(wrapped, col("size"), weights, share, max_repeats, seed)
    return mix_plan.select("original", explode(array_repeat(lit(0), "copies"))).select(
        "original.*"
    )
