"""Test the join and ranking operators against brute-force results on data with one hot key."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, zeroifnull

from reelcast.frames import create_small_dataframe
from reelcast.operators import joins, ranking
from reelcast.sources.scratch import stage, stage_with_summary
from tests.support import assert_same_rows, nulls_first, collect_sorted_rows

HOT_KEY = 7


@pytest.fixture(scope="module")
def records() -> list[dict]:
    rng = random.Random(5)
    ids = rng.sample(
        [-(2**63), 2**63 - 1, *range(-3000, 3000), *range(10**17, 10**17 + 3000)], 9002
    )
    return [
        {
            "id": id_,
            "key": rng.choice([HOT_KEY, HOT_KEY, None, *rng.sample(range(200), 3)]),
        }
        for id_ in ids
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return stage(
        create_small_dataframe(spark, records, "id bigint, key bigint").repartition(8)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, rows, no_broadcast, how):
    lookup_df = spark.range(1, 150, 2).selectExpr("id AS key", "-id AS detail")
    assert_same_rows(
        joins.lookup_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how),
    )


def test_salted_lookup_join_distributes_hot_key_across_partitions(
    spark, rows, no_broadcast, fixed_partitions
):
    joined_df = joins.lookup_join(
        rows.repartition(8, "id"), spark.range(200).selectExpr("id AS key"), ["key"]
    )
    partition_counts = Counter(
        partition_id
        for key, partition_id in collect_sorted_rows(
            joined_df.select("key", spark_partition_id())
        )
        if key == HOT_KEY
    )
    assert max(partition_counts.values()) < 0.6 * partition_counts.total()


def test_detects_hot_keys_from_staging_summary_and_other_dataframe(spark, rows):
    _, summary = stage_with_summary(
        rows, hashes=joins.frequent_key_hashes(rows, ["key"])
    )
    other_df = spark.range(5000).select(lit(500).cast("bigint").alias("key"))
    is_hot = joins.is_frequent_or_hot(summary["hashes"], other_df, ["key"])
    hot_keys = {
        key
        for (key,) in collect_sorted_rows(spark.range(1000).toDF("key").filter(is_hot))
    }
    assert {HOT_KEY, 500} <= hot_keys and len(hot_keys) < 40


def test_broadcast_requires_small_size_estimate(spark, rows):
    assert joins.fits_broadcast(rows)
    assert not joins.fits_broadcast(spark.range(10**9))
    counts_df = spark.range(5_000_000).groupBy((col("id") % 3).alias("key")).count()
    assert not joins.fits_broadcast(counts_df)
    assert joins.fits_broadcast(joins.materialize_for_size_estimate(counts_df))


def test_assigns_global_row_numbers_across_partitions(rows, records, fixed_partitions):
    sorted_rows = sorted(
        ((record["key"], record["id"]) for record in records), key=nulls_first
    )
    numbered_df = ranking.with_row_number(rows, ["key", "id"], "place").select(
        "place", "key", "id"
    )
    assert collect_sorted_rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_assigns_row_numbers_to_hot_key_across_partitions(
    rows, records, fixed_partitions, no_broadcast
):
    key_counts, expected = Counter(), []
    for record in sorted(records, key=lambda record: record["id"]):
        key_counts[record["key"]] += 1
        expected.append(
            (
                record["id"],
                record["key"],
                None if record["key"] is None else key_counts[record["key"]],
            )
        )
    assert (
        collect_sorted_rows(
            ranking.with_row_number_per_key(rows, "key", ["id"], "place")
        )
        == expected
    )


def test_row_numbering_keeps_hot_key_distributed(rows, fixed_partitions, no_broadcast):
    numbered_df = ranking.with_row_number_per_key(rows, "key", ["id"], "place").select(
        "key", "place", spark_partition_id()
    )
    partition_counts = Counter(
        partition_id
        for key, _, partition_id in collect_sorted_rows(numbered_df)
        if key == HOT_KEY
    )
    assert max(partition_counts.values()) < 0.8 * partition_counts.total()


def test_order_statistics_are_exact_for_clustered_and_extreme_values(rows, records):
    sorted_ids = sorted(record["id"] for record in records)
    ranks = [0, 1, 4321, 6001, 9000, 9001]
    actual = ranking.find_values_at_ranks(
        rows, col("id"), lambda _: [(0, rank) for rank in (*ranks, -1, 9002)]
    )
    assert actual == [*(sorted_ids[rank] for rank in ranks), None, None]


def test_order_statistics_handle_duplicates_and_groups(rows, records):
    def get_median_ranks(group_sizes: dict[int, int]) -> list[tuple[int, int]]:
        return [(group, group_sizes[group] // 2) for group in (0, 1)]

    keys_by_group = [
        sorted(record["key"] or 0 for record in records if record["id"] % 2 == group)
        for group in (0, 1)
    ]
    actual = ranking.find_values_at_ranks(
        rows, zeroifnull("key"), get_median_ranks, pmod("id", lit(2))
    )
    assert actual == [keys[len(keys) // 2] for keys in keys_by_group]


@pytest.mark.parametrize("horizon", [0, 1, 10])
def test_forward_asof_join_matches_first_event_within_horizon(
    spark, no_broadcast, horizon
):
    rng = random.Random(horizon)

    def make_timestamped_rows(n: int) -> list[dict]:
        keys = [HOT_KEY, HOT_KEY, 1, 2, 3, None]
        times = [None, *range(-60, 60)]
        return [
            {"no": row_id, "key": rng.choice(keys), "time": rng.choice(times)}
            for row_id in range(n)
        ]

    left_rows = make_timestamped_rows(400)
    events = make_timestamped_rows(80)
    joined_df = joins.forward_asof_join(
        create_small_dataframe(spark, left_rows, "no int, key int, time bigint").toDF(
            "moment_no", "key", "moment"
        ),
        create_small_dataframe(spark, events, "no int, key int, time bigint"),
        *(["key"], "moment", ["time", "no"], horizon),
    )

    def find_next_event_id(left_row: dict) -> int | None:
        if None in left_row.values():
            return None
        time_range = range(left_row["time"], left_row["time"] + horizon + 1)
        candidates = [
            (e["time"], e["no"])
            for e in events
            if e["key"] == left_row["key"] and e["time"] in time_range
        ]
        return min(candidates)[1] if candidates else None

    assert collect_sorted_rows(joined_df.select("moment_no", "event.no")) == [
        (left_row["no"], find_next_event_id(left_row)) for left_row in left_rows
    ]
