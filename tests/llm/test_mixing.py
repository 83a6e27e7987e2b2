"""Tests for sampling sources to their weighted target sizes."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from reelcast.llm import mixing, queries
from reelcast.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from reelcast.llm.words import word_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_parquet_rows,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def create_sized_documents(spark, rows):
    return documents(
        spark,
        [
            (doc_id, None, None, source, size)
            for doc_id, (source, size) in enumerate(rows)
        ],
    )


def create_weights_df(spark, **weights):
    return create_df(spark, list(weights.items()), "source string, weight double")


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while len(targets) < len(sizes):
        remaining = [source for source in sizes if source not in targets]
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: 3 * sizes[source]
            for source in remaining
            if weights[source] * size_per_weight > 3 * sizes[source]
        }
        targets |= capped or {
            source: weights[source] * size_per_weight for source in remaining
        }
    return targets


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_sized_documents(
        spark, [(source, 1) for source in ("é", None, "a", "B", "", "a")]
    )
    assert collect_sorted_rows(assign_cyclic_weights(docs_df, (5, 2, 1))) == [
        (None, 2),
        ("", 5),
        ("B", 2),
        ("a", 1),
        ("é", 5),
    ]


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs_df = create_sized_documents(
        spark, [("a", 10), ("b", 150), ("c", 420), ("c", 420), ("d", 0)]
    )
    plan_df = plan_mix(
        docs_df, col("n_chars"), create_weights_df(spark, a=5, b=2, c=1, d=5)
    )
    source_totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum(col("size") * col("copies"))
    )
    assert collect_sorted_rows(source_totals_df) == [
        ("a", 10, 30, 30),
        ("b", 150, 450, 450),
        ("c", 840, 520, 420),
        ("d", 0, 0, 0),
    ]


def test_histogram_sampling_matches_sort_by_hash(spark, no_broadcast):
    rng = random.Random(1)
    docs_df = create_sized_documents(
        spark, [(rng.choice("aabc"), rng.randrange(1, 500)) for _ in range(30_000)]
    )
    plan_df = plan_mix(docs_df, col("n_chars"), create_weights_df(spark, a=1, b=5, c=2))
    sampling_hash = shiftrightunsigned(
        xxhash64("doc_id", "size", lit(0)), 64 - mixing.DRAW_BITS
    )
    sorted_rows = plan_df.orderBy(sampling_hash).toArrow().to_pylist()
    for source in "abc":
        rows = [row for row in sorted_rows if row["source"] == source]
        full_epochs, budget = divmod(rows[0]["target"], rows[0]["source_size"])
        budget_errors = [
            abs(cumulative_size - budget)
            for cumulative_size in accumulate((row["size"] for row in rows), initial=0)
        ]
        n_extra = budget_errors.index(min(budget_errors))
        assert [row["copies"] for row in rows] == [full_epochs + 1] * n_extra + [
            full_epochs
        ] * (len(rows) - n_extra)


def test_copies_grow_monotonically_with_mix_size_up_to_max_repeats(spark):
    docs_df = create_sized_documents(
        spark, [("ab"[doc_id % 2], 1 + doc_id % 7) for doc_id in range(400)]
    )
    plans = [
        collect_by_id(
            plan_mix(
                docs_df, col("n_chars"), create_weights_df(spark, a=3, b=1), size_ratio
            )
        )
        for size_ratio in (0, 0.3, 1.7, 9)
    ]
    for doc_id in range(400):
        copies = [plan[doc_id]["copies"] for plan in plans]
        assert copies == sorted(copies) and (copies[0], copies[-1]) == (0, 3)


def test_preserves_input_columns_for_edge_case_rows(spark):
    rows = [
        (doc_id or None, text, None, [None, "", "a"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (99, "left out", None, "unweighted")])
    )
    weight_rows = [(None, 1.0), (None, 9.0), ("", 1.0), ("a", 1.0), ("absent", 5.0)]
    weights_df = create_df(spark, weight_rows, "source string, weight double")
    plan = plan_mix(docs_df, word_count("text"), weights_df).toArrow().to_pylist()
    assert len(plan) == len(rows) + 1 and all(
        row["size"] == len(split_words(row["text"])) for row in plan
    )
    targets = {row["source"]: row["target"] for row in plan}
    assert (
        targets[None] == pytest.approx(9 * targets["a"]) and targets["unweighted"] == 0
    )
    mix_df = mix_sources(docs_df, word_count("text"), weights_df)
    assert mix_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row["text"], "mine") for row in plan for _ in range(row["copies"])
    )
    assert Counter(collect_sorted_rows(mix_df.select("text", "size"))) == expected


def test_handles_empty_input_and_blank_texts(spark):
    empty_df = documents(spark, [])
    blank_df = documents(spark, [(1, None), (2, " ")])
    assert (
        plan_mix(
            empty_df, col("n_chars"), assign_cyclic_weights(empty_df, (1,))
        ).count()
        == 0
    )
    plan_df = plan_mix(
        blank_df, word_count("text"), assign_cyclic_weights(blank_df, (1,))
    )
    assert collect_sorted_rows(plan_df.select("doc_id", "target", "copies")) == [
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_sample_mix_meets_targets_without_python_udfs(spark, medium_data):
    docs = {doc["doc_id"]: doc for doc in read_parquet_rows(medium_data, "documents")}
    mix_df = queries.source_mix(spark, medium_data)
    physical_plan = mix_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in physical_plan for keyword in ("Python", "Arrow", "Pandas")
    )
    actual = collect_by_id(mix_df)
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, doc in docs.items():
        sizes[doc["source"]] += len(split_words(doc["text"]))
        sampled_sizes[doc["source"]] += actual[doc_id]["taken"]
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    for row in actual.values():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] <= 3 * row["size"]
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in actual.values() if row["source"] == source)
            / 2
        )
    assert collect_by_id(queries.source_mix(spark, medium_data)) == actual
