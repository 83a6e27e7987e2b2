"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelcast.llm import near_duplicates, queries, queries_sql
from reelcast.llm.components import connected_components
from reelcast.llm.lsh_forest import LSHForestParams, find_candidate_pairs
from reelcast.llm.minhash import sketch
from reelcast.llm.near_duplicates import (
    NearDedupParams,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def reference_groups(texts: dict, params: NearDedupParams) -> list[tuple]:
    n = params.shingle_words
    threshold = Fraction(str(params.similarity))
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple(split_words(text, fold_case=True))
        shingles[doc_id] = {
            words[start : start + n]
            for start in range(max(len(words) - n + 1, 1))
            if words
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]
    component_ids = reference_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("max_edges_in_task", [20, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, max_edges_in_task):
    nodes = random.Random(1).sample(range(-(2**40), 2**40), 400)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[150:300]),
    ]
    edges += list(zip(nodes[300::2], nodes[301::2])) * 2
    components_df = connected_components(
        create_df(spark, edges, "left bigint, right bigint"), max_edges_in_task
    )
    assert collect_sorted_rows(components_df) == sorted(
        reference_components(nodes, edges).items()
    )


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    rng = random.Random(2)
    word_lists = [generate_text(rng, 100, 10**9).split() for _ in range(400)]
    docs_df = documents(
        spark,
        list(
            enumerate(
                " ".join(part)
                for words in word_lists
                for part in (words[:90], words[10:])
            )
        ),
    )
    rows = collect_sorted_rows(
        docs_df.select("doc_id", sketch("text", 1, 160)["signature"])
    )
    signatures = np.array([list(signature) for _, signature in rows])
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.006)
    assert match_rates.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.15)


def test_dense_buckets_use_longer_prefixes_than_sparse_buckets():
    labels = [
        b"0aaa",
        b"0aab",
        b"0aac",
        b"0aba",
        b"0abb",
        b"0baa",
        b"0bba",
        b"0bca",
        b"0caa",
        b"1caa",
    ]
    table = pa.table({"label": labels, "doc_id": range(len(labels))})
    pairs = LSHForestParams(
        n_trees=3, min_depth=1, max_depth=3, region_size=3
    ).neighbours(table)
    assert collect_sorted_rows(pairs) == [
        (0, 1),
        (0, 2),
        (1, 2),
        (2, 3),
        (3, 4),
        (5, 6),
        (5, 7),
        (6, 7),
    ]


def test_pairs_neighbours_across_partition_boundaries(spark, fixed_partitions):
    signatures_df = create_df(
        spark,
        [(doc_id, b"same") for doc_id in range(200)],
        "doc_id bigint, signature binary",
    )
    pairs_df = find_candidate_pairs(
        signatures_df, 0.8, LSHForestParams(n_trees=1, min_depth=4, max_depth=4)
    )
    assert collect_sorted_rows(pairs_df) == [
        (doc_id, doc_id + 1) for doc_id in range(199)
    ]


@pytest.mark.parametrize(
    "nearness",
    [NearDedupParams(3, 0.85), NearDedupParams(block_bytes=100_000)],
    ids=["one block", "blocks"],
)
def test_groups_match_reference_for_duplicates_stars_chains_and_near_misses(
    spark, nearness, no_broadcast
):
    rng = random.Random(3)
    star_center = generate_text(rng, 200)
    template = generate_text(rng, 200)
    chain = [generate_text(rng, 200)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    near_misses = [apply_random_edits(rng, template, 7) for _ in range(100)]
    texts = [
        star_center,
        *(
            apply_random_edits(rng, star_center, rng.choice([4, 4, 4, 8]))
            for _ in range(150)
        ),
        *chain,
        *near_misses,
    ]
    texts += [apply_random_edits(rng, text, 4) for text in near_misses[:20]] + [
        chain[7].upper()
    ] * 150
    texts += [generate_text(rng, 50) for _ in range(30)] + EDGE_CASE_TEXTS * 2
    texts = dict(zip(rng.sample(range(10**12), len(texts)), texts))
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, list(texts.items()))), nearness
    )
    assert collect_sorted_rows(groups_df) == reference_groups(texts, nearness)


@pytest.fixture
def rows_compared(monkeypatch) -> list[int]:
    """Record the number of rows sent to tasks in each comparison pass."""
    counts = []
    original_compare = near_duplicates._compare

    def count_and_compare(tiles_df, params):
        counts.append(tiles_df.count())
        return original_compare(tiles_df, params)

    monkeypatch.setattr(near_duplicates, "_compare", count_and_compare)
    return counts


def test_templated_documents_scale_linearly_without_missing_matches(
    spark, rows_compared
):
    rng = random.Random(5)
    params = NearDedupParams(3, 0.85, block_bytes=100_000)
    template = generate_text(rng, 172, 10**9)
    # The bare template matches texts with up to 30 extra words; 30 is exactly at the similarity threshold.
    texts = [
        f"{template} {generate_text(rng, n_words, 10**9)}"
        for n_words in [30] * 5 + [31] * 600
    ]
    texts += [template, *(apply_random_edits(rng, text, 5) for text in texts[-4:])]
    texts = dict(zip(rng.sample(range(10**12), len(texts)), texts))
    groups_df = group_near_duplicates(documents(spark, list(texts.items())), params)
    assert collect_sorted_rows(groups_df) == reference_groups(texts, params)
    assert (
        sum(not is_retained for *_, is_retained in collect_sorted_rows(groups_df)) == 9
    )
    assert sum(rows_compared) < 4 * len(texts)


def test_finds_near_duplicate_pair_among_documents_sharing_boilerplate(
    spark, rows_compared, no_broadcast
):
    # Shallow trees overflow with a thousand texts the way deep trees do with hundreds of thousands.
    rng = random.Random(7)
    params = NearDedupParams(forest=LSHForestParams(80, 2, 2), block_bytes=100_000)
    boilerplate = generate_text(rng, 60, 10**9)
    distractors = [f"{boilerplate} {generate_text(rng, 37, 10**9)}" for _ in range(900)]
    # These two texts share 56 of 70 shingles, which is exactly the similarity threshold.
    first, last = (
        f"{boilerplate} {generate_text(rng, n_words, 10**9)}" for n_words in (5, 9)
    )
    texts = dict(
        enumerate(
            [first, *distractors, *(f"{text} more" for text in distractors[:100]), last]
        )
    )
    actual = collect_sorted_rows(
        group_near_duplicates(documents(spark, list(texts.items())), params)
    )
    assert actual[-1] == (1001, 65, 0, False)
    assert actual == reference_groups(texts, params)
    assert sum(rows_compared) < len(texts)


def test_full_and_oversized_buckets_stay_complete_across_small_range_partitions(
    spark, fixed_partitions
):
    rows = [(doc_id, b"full" if doc_id < 8 else b"over") for doc_id in range(17)]
    signatures_df = create_df(spark, rows, "doc_id bigint, signature binary")
    pairs = find_candidate_pairs(
        signatures_df,
        0.8,
        LSHForestParams(1, 4, 4),
        lambda oversized_df: oversized_df.selectExpr("-1L", "doc_id"),
    )
    pairs = collect_sorted_rows(pairs)
    assert [right for left, right in pairs if left == -1] == list(range(8, 17))
    assert [pair for pair in pairs if pair[1] < 8] == list(combinations(range(8), 2))


def test_duplicate_rows_are_compared_once_and_empty_texts_never_match(
    spark, rows_compared
):
    rng = random.Random(6)
    text = generate_text(rng, 200)
    rows = [(1, text)] * 500 + [
        (2, apply_random_edits(rng, text, 7)),
        (1, ""),
        (2, None),
    ]
    groups_df = group_near_duplicates(documents(spark, rows), NearDedupParams(3, 0.85))
    assert collect_sorted_rows(groups_df.groupBy("doc_id", "component_id").count()) == [
        (1, 1, 501),
        (2, 2, 2),
    ]
    assert rows_compared == [4]


def test_similarity_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{index}" for index in range(100)]
    long_text = generate_text(random.Random(4), 60_000, 10**9)
    texts = [words[:22], words[:19], words[30:71], words[30:65]]
    texts = [*map(" ".join, texts), long_text, long_text + " more", long_text[:300_000]]
    groups_df = group_near_duplicates(
        documents(spark, list(enumerate(texts))), NearDedupParams(3, 0.85)
    )
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "A b c"),
        (2, "a  b c"),
        (2, "a  b c"),
        (None, "a b c"),
        (4, None),
        (5, None),
        (6, "y"),
        (6, "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).select(
        "text", "doc_id", "kept", "row", "`a.b`"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "a b c"),
        (2, "a  b c"),
        (4, None),
        (5, None),
        (6, "x"),
    ]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_sample_groups_match_sql(spark, medium_data):
    groups_df = queries.near_duplicate_groups(spark, medium_data)
    assert_matches_sql(groups_df, medium_data, queries_sql.NEAR_DUPLICATE_GROUPS)
