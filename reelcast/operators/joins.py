"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reelcast.functions.columns import floor_div, named_struct, explode_structs
from reelcast.sources.scratch import stage

HOT_KEY_SAMPLE = 0.01
MAX_SALTS = 1024

# Hot key hashes per sampled DataFrame and key columns. Entries are evicted when the DataFrame is garbage collected.
_hot_key_hash_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[int]]] = (
    WeakKeyDictionary()
)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on the input files, is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_for_size_estimate(rows: DataFrame) -> DataFrame:
    """Stage an aggregate to get an accurate size estimate, unless it can already be broadcast.

    Until it is staged, Spark estimates an aggregate to be as large as its input.
    """
    return rows if fits_broadcast(rows) else stage(rows)


def is_hot_key(rows: DataFrame, on: Sequence[str], n_keys: int) -> Column:
    """Build a predicate matching at most ``n_keys`` keys, including all with over 1 / ``n_keys`` of the sampled rows.

    The same pass caches hot keys for the other id columns, so a job samples its ratings once for all its joins.
    """
    cached_hashes = _hot_key_hash_cache.setdefault(rows, {})
    if tuple(on) not in cached_hashes:
        keys = list(
            {tuple(on), *((name,) for name in rows.columns if name.endswith("_id"))}
            - cached_hashes.keys()
        )
        hashes = rows.select(
            *(xxhash64(*key).alias(f"key_{i}") for i, key in enumerate(keys))
        )
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        coalesced_sample = hashes.sample(HOT_KEY_SAMPLE, seed=0).coalesce(
            n_cores
        )  # One freqItems summary per core.
        cached_hashes.update(
            zip(
                keys,
                coalesced_sample.stat.freqItems(hashes.columns, 1 / n_keys).first(),
            )
        )
    return (
        xxhash64(*on).isin(cached_hashes[tuple(on)])
        if cached_hashes[tuple(on)]
        else lit(False)
    )


def _max_frequent_keys(rows: DataFrame) -> int:
    return min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )


def frequent_key_hashes(rows: DataFrame, on: Sequence[str]) -> Column:
    """Build a bounded-size aggregate of the most frequent key hashes, to add to an existing pass over ``rows``."""
    n_keys = _max_frequent_keys(rows)
    return call_function("approx_top_k", xxhash64(*on), lit(n_keys), lit(4 * n_keys))[
        "item"
    ]


def is_frequent_or_hot(
    hashes: Sequence[int], other_rows: DataFrame, on: Sequence[str]
) -> Column:
    """Match keys in ``hashes`` (from ``frequent_key_hashes``) or hot in ``other_rows``, sampling only the latter."""
    return xxhash64(*on).isin(hashes) | is_hot_key(
        other_rows, on, _max_frequent_keys(other_rows)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    is_hot: Column | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have unique keys. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    ``lookup`` is broadcast only if it is small enough. Otherwise hot keys are detected by sampling and salted:
    their rows are spread over many tasks and their lookup rows are replicated to each. The sample affects only
    partitioning, never the result. ``keys_from`` is a cheaper table to sample instead of ``rows``, and
    ``is_hot``, a predicate on the join key, skips sampling when the hot keys are already known.

    ``by_hash`` requests a shuffle hash join, which avoids sorting: each task builds a hash table from its partition
    of ``lookup``. Use it when ``lookup`` is narrow and much smaller than ``rows``.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    n_salts = min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    if is_hot is None:
        is_hot = is_hot_key(
            rows if keys_from is None else keys_from, on, n_keys=n_salts
        )
    salted = rows.withColumn(
        "salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return salted.join(
        replicated.hint("shuffle_hash") if by_hash else replicated, [*on, "salt"], how
    ).drop("salt")


def forward_asof_join(
    left: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    time_col: str,
    event_order: Sequence[str],
    tolerance: int,
    is_hot: Column | None = None,
) -> DataFrame:
    """Join each row of ``left`` to the first event with the same key at or after its timestamp.

    ``time_col`` and the first ``event_order`` column are timestamps in whole seconds; an event matches if it is
    0 to ``tolerance`` seconds later. The new ``event`` column is a struct of the ``event_order`` columns, or null.
    ``left`` is read several times, so it should be materialized. ``is_hot`` identifies the hot keys of
    ``events``, as in ``lookup_join``.

    To avoid pairing each row with all its events, both sides are aggregated to one row per key and second, then
    unioned and bucketed by time. Each bucket covers offsets 0 to ``tolerance``, so window partitions stay bounded
    even for hot keys. Each bucket ends with the first event of the next one, the latest event its rows could match.
    """
    bucket_size = tolerance + 1
    left_time = col(time_col)
    event_time = col(event_order[0])
    keys = left.select(*on).distinct()
    if is_hot is not None:
        # If is_hot matches no key, nothing is salted, and the join tasks would also have to hold this aggregate.
        keys = materialize_for_size_estimate(keys)
    candidate_events = lookup_join(
        events.filter(event_time.isNotNull()), keys, on, "semi", is_hot=is_hot
    )

    def to_bucket_slot(time: Column) -> Column:
        return named_struct(
            span_no=floor_div(time, bucket_size), slot=pmod(time, lit(bucket_size))
        )

    previous_bucket_end = named_struct(
        span_no=floor_div(event_time, bucket_size) - 1, slot=bucket_size
    )
    event_slots = candidate_events.select(
        *on,
        explode_structs([to_bucket_slot(event_time), previous_bucket_end]),
        struct(*event_order).alias("event"),
    )
    timeline = (
        left.select(*on, explode_structs([to_bucket_slot(left_time)]), time_col)
        .unionByName(event_slots, allowMissingColumns=True)
        .groupBy(*on, "span_no", "slot")
        .agg(F.min("event").alias("event"), F.max(time_col).alias(time_col))
    )
    lookahead_window = (
        Window.partitionBy(*on, "span_no")
        .orderBy(desc("slot"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_events = timeline.select(
        *on, time_col, F.min("event").over(lookahead_window).alias("event")
    )
    within_tolerance = col("event")[event_order[0]] <= left_time + tolerance
    return lookup_join(
        left, next_events.filter(within_tolerance), [*on, time_col], "left"
    )
