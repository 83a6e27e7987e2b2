"""Distributed ranking that never sorts a whole table, or all rows of a hot key, in a single task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from reelcast.functions.columns import named_struct, explode_structs
from reelcast.operators.joins import lookup_join, materialize_for_size_estimate
from reelcast.sources.scratch import stage

MAX_HISTOGRAM_BITS = 14
MAX_COLLECTED_VALUES = 2048


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    This uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    other_cols = [column for column in df.columns if column not in (*key, *order_by)]
    return (
        df.groupBy(*key)
        .agg(F.max(struct(*order_by, *other_cols)).alias("winner"))
        .select(*key, "winner.*")
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``output_col``.

    Spark also applies limits below 1,000 before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    numbered = df.withColumn(
        output_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return numbered.filter(col(output_col) <= n)


def with_row_number_from_blocks(
    df: DataFrame, block: Column, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``output_col`` to rows already sorted by ``block`` and within each block.

    A block must lie within one partition. Rows are numbered locally, then offset using a cumulative sum of block
    sizes. The rows are staged, so task retries cannot change the numbering.

    ``per`` is a key that must be a prefix of the sort order. Numbering then restarts for each key, using one offset
    per block and key, and is null where the key is null.
    """
    with_ids = stage(
        df.withColumns({"block": block, output_col: monotonically_increasing_id()})
    )
    block_stats = with_ids.groupBy("block", *per).agg(
        F.max(output_col).alias("last_id"), count("*").alias("size")
    )
    last_row_number = F.sum("size").over(
        Window.partitionBy(*(per or [lit(0)])).orderBy("block")
    )
    offsets = block_stats.select(
        "block", *per, (last_row_number - col("last_id")).alias("shift")
    )
    offsets = materialize_for_size_estimate(offsets) if per else stage(offsets)
    with_offsets = lookup_join(
        with_ids, offsets, ["block", *per], "left", is_hot=lit(False)
    )
    return with_offsets.select(
        *df.columns, (col(output_col) + col("shift")).alias(output_col)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number by ``order_by`` as ``output_col``, globally or ``per`` key, using a distributed sort."""
    return with_row_number_from_blocks(
        df.orderBy(*per, *order_by), spark_partition_id(), output_col, per
    )


def with_row_number_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each ``key`` as ``output_col``, or null where the key is null.

    A window would send all rows of a hot key to one task. A distributed sort instead splits a hot key into many
    blocks, which stay distributed when they are joined to their offsets.
    """
    return with_row_number(df, order_by, output_col, per=[key])


@dataclass
class _RankSearch:
    """Search state for the value at 0-based ``rank`` among a group's ``n_rows`` values from ``low`` to ``high``."""

    group_no: int
    rank: int
    n_rows: int
    low: int
    high: int

    def is_candidate(self) -> Column:
        return (col("group_no") == self.group_no) & col("value").between(
            self.low, self.high
        )

    def bucket(self) -> Column:
        """Return a candidate's histogram bucket: a subrange, or the value itself once few candidates remain."""
        if self.n_rows <= MAX_COLLECTED_VALUES:
            return col("value")
        bits = min(math.isqrt(self.n_rows).bit_length(), MAX_HISTOGRAM_BITS)
        return shiftright("value", max((self.high - self.low).bit_length() - bits, 0))

    def narrow(self, buckets: list[Row]) -> None:
        for bucket in sorted(buckets, key=lambda bucket: bucket.low):
            if self.rank < bucket.n_rows:
                self.n_rows, self.low, self.high = (
                    bucket.n_rows,
                    bucket.low,
                    bucket.high,
                )
                return
            self.rank -= bucket.n_rows
        raise RuntimeError("the input changed while it was being ranked")


def find_values_at_ranks(
    df: DataFrame,
    value: Column,
    choose_ranks: Callable[[dict[int, int]], Sequence[tuple[int, int]]],
    group: Column | int = 0,
) -> list[int | None]:
    """Compute exact order statistics of the integer ``value`` without sorting or shuffling the rows.

    ``group`` is a low-cardinality integer. ``choose_ranks`` receives the group sizes and returns (group, 0-based rank)
    pairs. The result holds the value for each pair, or None if the group is too small. Each pass builds a bounded-size
    histogram and narrows every search to one bucket; 10^12 uniformly distributed values take three passes.
    """
    values = df.select(
        lit(group).alias("group_no"), value.cast("bigint").alias("value")
    )
    stat_aggs = (
        count("*").alias("n_rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    group_stats = {
        group_no: stats
        for group_no, *stats in values.groupBy("group_no").agg(*stat_aggs).collect()
    }
    sizes = {group_no: n_rows for group_no, (n_rows, _, _) in group_stats.items()}
    searches = [
        (
            _RankSearch(group_no, rank, *group_stats[group_no])
            if 0 <= rank < sizes.get(group_no, 0)
            else None
        )
        for group_no, rank in choose_ranks(sizes)
    ]
    while active_searches := [
        search for search in searches if search and search.low < search.high
    ]:
        buckets = (
            when(
                search.is_candidate(),
                named_struct(search_no=search_no, bucket=search.bucket()),
            )
            for search_no, search in enumerate(active_searches)
        )
        candidates = values.select("value", explode_structs(buckets)).filter(
            "search_no IS NOT NULL"
        )
        histogram = candidates.groupBy("search_no", "bucket").agg(*stat_aggs).collect()
        for search_no, search in enumerate(active_searches):
            search.narrow(
                [bucket for bucket in histogram if bucket.search_no == search_no]
            )
    return [search.low if search else None for search in searches]
