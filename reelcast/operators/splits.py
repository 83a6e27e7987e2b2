"""Split rows into test and base (training) sets: randomly, by file position, or per user."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    rank,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from reelcast.config import N_FOLDS, SEED, TEST_SIZE
from reelcast.functions.columns import floor_div, literal_array, switch
from reelcast.operators.joins import is_hot_key, lookup_join
from reelcast.operators.ranking import (
    top_n_per_key,
    with_row_number,
    with_row_number_per_key,
    find_values_at_ranks,
)
from reelcast.sources.layouts import USER_SPLITS
from reelcast.sources.scratch import stage

USER_SET_SIZE = 10

# A task can sort a range partition of this size without spilling.
MAX_ROWS_PER_RANGE = 2_000_000
# The maximum number of values that Spark's frequent-items summary can track.
MAX_HOT_USERS = 10_000


def to_exact_fraction(test_size: float) -> Fraction:
    """Convert ``test_size`` to a fraction via its decimal representation, so that 0.2 of 15 rows is exactly 3."""
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must be from 0 to 1, not {test_size}")
    return Fraction(str(test_size))


def allocate_class_quotas(
    class_sizes: dict[int, int], test_fraction: Fraction
) -> dict[int, int]:
    """Allocate ceil(test_fraction * n) test rows across classes by largest remainder. Ties go to the lower label."""
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(test_fraction * n_rows)
    quotas = {label: n_test * size // n_rows for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_test * class_sizes[label] % n_rows), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _sampling_hash(seed: int) -> Column:
    """Return a seeded, pseudo-random 64-bit hash of ``line_no``. Distinct line numbers never collide."""
    return xxhash64(lit(seed).cast("bigint"), "line_no")


def is_stratified_test_row(
    df: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED
) -> Column:
    """Return a predicate that selects an exact quota of each ``engagement`` class: the rows with the lowest hashes.

    Only each class's hash cutoff is looked up, so the split itself is a comparison and needs no shuffle.
    """
    test_fraction = to_exact_fraction(test_size)
    labels = (0, 1)

    def get_cutoff_ranks(class_sizes: dict[int, int]) -> list[tuple[int, int]]:
        quotas = allocate_class_quotas(class_sizes, test_fraction)
        return [(label, quotas.get(label, 0) - 1) for label in labels]

    cutoffs = find_values_at_ranks(
        df, _sampling_hash(seed), get_cutoff_ranks, group=col("engagement")
    )
    return coalesce(
        _sampling_hash(seed) <= switch(col("engagement"), dict(zip(labels, cutoffs))),
        lit(False),
    )


def is_stable_test_row(test_size: float = TEST_SIZE, seed: int = SEED) -> Column:
    """Return a predicate that is true with probability ``test_size`` and depends only on ``line_no`` and the seed."""
    return shiftrightunsigned(_sampling_hash(seed), 2) < int(
        to_exact_fraction(test_size) * 2**62
    )


def _validate_fold_count(k: int) -> None:
    if k < 1:
        raise ValueError(f"the number of folds must be positive, not {k}")


def fold_by_line(ratings: DataFrame, k: int = N_FOLDS) -> Column:
    """Return each row's fold, from 1 to ``k``. Folds are equal, contiguous blocks of ``ratings`` by ``line_no``.

    Only the first line of each fold is looked up, which avoids numbering or shuffling the rows.
    """
    _validate_fold_count(k)
    line_no = col("line_no")

    def get_boundary_ranks(sizes: dict[int, int]) -> list[tuple[int, int]]:
        return [
            (0, math.ceil(Fraction(fold_index * sizes.get(0, 0), k)))
            for fold_index in range(1, k)
        ]

    boundaries = find_values_at_ranks(ratings, line_no, get_boundary_ranks)
    return sum(
        (
            (line_no >= boundary).cast("int")
            for boundary in boundaries
            if boundary is not None
        ),
        lit(1),
    )


def with_positional_folds(ratings: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Add a zero-based ``row_index``, ordered by ``line_no``, and the corresponding ``fold``."""
    _validate_fold_count(k)
    index = col("row_index") - 1
    fold = floor_div(index * k, max(ratings.count(), 1)).cast("int") + 1
    return with_row_number(ratings, ["line_no"], "row_index").withColumns(
        {"row_index": index, "fold": fold}
    )


def first_ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Return the test rows of the per-user splits, with their ``user_index`` and ``split_name``."""
    splits = [split for split in USER_SPLITS for _ in range(USER_SET_SIZE)]
    test_rows = top_n_per_key(
        ratings.filter("user_id IS NOT NULL"),
        ["user_id"],
        ["line_no"],
        len(splits),
        "user_index",
    )
    return test_rows.withColumn(
        "split_name", try_element_at(literal_array(splits), "user_index")
    )


def _user_set_boundaries(ratings: DataFrame) -> DataFrame:
    """Return each user's last ``line_no`` in each per-user test set, with one column per split."""
    last_lines = (
        F.max(when(col("split_name") == split, col("line_no"))).alias(split)
        for split in USER_SPLITS
    )
    return stage(
        first_ratings_per_user(ratings.select("user_id", "line_no"))
        .groupBy("user_id")
        .agg(*last_lines)
    )


def _user_set_from_boundaries() -> Column:
    cases = (
        when(col("line_no") <= col(split), set_no)
        for set_no, split in enumerate(USER_SPLITS, 1)
    )
    return coalesce(*cases, lit(0))


def with_user_sets(ratings: DataFrame) -> DataFrame:
    """Add ``user_set``: 1 for a user's first ten ratings by ``line_no``, 2 for the next ten, and 0 for all others.

    Only the set boundaries are computed per user, so a hot user's rows are never shuffled to a single partition.
    """
    joined = lookup_join(ratings, _user_set_boundaries(ratings), ["user_id"], "left")
    return joined.select(
        *ratings.columns, _user_set_from_boundaries().alias("user_set")
    )


def sorted_with_user_sets(ratings: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``with_user_sets`` sorted by ``user_id`` and ``sort_cols``, shuffling the ratings once.

    Range partitioning co-locates a typical user's rows, so they are ranked within their partition. A hot user's
    rows span several partitions, so set boundaries are looked up for those few users only.
    """
    n_partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(n_partitions, math.ceil(ratings.count() / MAX_ROWS_PER_RANGE))
    is_hot = isnull("user_id") | is_hot_key(
        ratings, ["user_id"], min(4 * n_ranges, MAX_HOT_USERS)
    )
    hot_sort_cols = {f"hot_{name}": when(is_hot, col(name)) for name in sort_cols}
    keyed = ratings.withColumns(hot_sort_cols)
    keys = ["user_id", *hot_sort_cols]
    # AQE coalesces small partitions only if the partition count is not set explicitly.
    partitioned = (
        keyed.repartitionByRange(n_ranges, *keys)
        if n_ranges > n_partitions
        else keyed.repartitionByRange(*keys)
    )
    ranked = partitioned.withColumn(
        "rank", rank().over(Window.partitionBy(*keys).orderBy("line_no"))
    )
    set_no = ceil(col("rank") / USER_SET_SIZE).cast("int")
    is_in_set = isnotnull("line_no") & (set_no <= len(USER_SPLITS))
    user_set = (
        when(is_hot, _user_set_from_boundaries()).when(is_in_set, set_no).otherwise(0)
    )
    joined = ranked.join(
        broadcast(_user_set_boundaries(ratings.filter(is_hot))), "user_id", "left"
    )
    return joined.select(
        *ratings.columns, user_set.alias("user_set")
    ).sortWithinPartitions("user_id", *sort_cols)


def with_user_index(ratings: DataFrame) -> DataFrame:
    """Add ``user_index``: the one-based row number per user, ordered by ``line_no``, or null if ``user_id`` is null."""
    return with_row_number_per_key(ratings, "user_id", ["line_no"], "user_index")


def leave_n_out(
    ratings: DataFrame, start: int, stop: int, max_test: int = 0
) -> DataFrame:
    """Add ``user_index`` and ``subset``: ``test`` for each user's ``start``-th to ``stop``-th rating, else ``base``.

    A positive ``max_test`` limits the test set to that many candidates, taken in file order. An existing
    ``user_index`` column from ``with_user_index`` is reused.
    """
    numbered = ratings if "user_index" in ratings.columns else with_user_index(ratings)
    line_no = col("line_no")
    is_test = col("user_index").between(start, stop)
    if max_test > 0:
        candidates = stage(numbered.filter(is_test).select(line_no))
        (cutoff_line,) = find_values_at_ranks(
            candidates, line_no, lambda _: [(0, max_test)]
        )
        if cutoff_line is not None:
            is_test &= line_no < cutoff_line
    return numbered.withColumn("subset", when(is_test, "test").otherwise("base"))
