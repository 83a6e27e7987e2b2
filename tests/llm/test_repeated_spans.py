"""Tests for repeated span removal against a brute-force sliding-window reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelcast.llm import queries, queries_sql
from reelcast.llm.repeated_spans import (
    ShardingParams,
    find_repeated_spans,
    remove_repeated_spans,
)
from reelcast.llm.suffix_automaton import SuffixAutomaton, global_word_position
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows

SMALL_TASK_SETTINGS = dict(
    references_per_shard=16,
    readers_per_task=20,
    slice_bytes=2000,
    text_bytes_per_bucket=20_000,
)


def reference_removals(corpus: dict[int, list], min_words: int) -> dict[int, set[int]]:
    seen = set()
    removed = {doc_id: set() for doc_id in corpus}
    for doc_id, words in sorted(corpus.items()):
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed[doc_id].update(range(start, start + min_words))
            seen.add(window)
    return removed


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(st.integers(-5, 5), st.lists(st.integers(0, 2), max_size=30)),
    st.integers(1, 6),
)
def test_suffix_automaton_spans_match_reference(corpus, min_words):
    automaton = SuffixAutomaton.build(
        (global_word_position(doc_id, 0), words)
        for doc_id, words in sorted(corpus.items())
    )
    for doc_id, removed in reference_removals(corpus, min_words).items():
        spans = automaton.repeated_spans(
            global_word_position(doc_id, 0), corpus[doc_id], min_words
        )
        assert [
            position for start, end in spans for position in range(start, end)
        ] == sorted(removed)


@pytest.mark.parametrize(
    ("min_words", "sharding"),
    [
        (20, ShardingParams()),
        (20, ShardingParams(windows_per_segment=8, **SMALL_TASK_SETTINGS)),
        (
            6,
            ShardingParams(
                windows_per_segment=16, broadcast_shards=0, **SMALL_TASK_SETTINGS
            ),
        ),
    ],
    ids=["broadcast", "both", "shuffled"],
)
def test_removed_spans_are_independent_of_sharding(
    spark, no_broadcast, min_words, sharding
):
    rng = random.Random(min_words)
    passages = [generate_text(rng, length) for length in (19, 20, 21, 60, 300)]
    texts = [
        " ".join(
            f"{generate_text(rng, rng.randrange(30))} {passage}"
            for passage in rng.sample(passages, 2)
        )
        for _ in range(60)
    ]
    texts += (
        [generate_text(rng, 400, 2) for _ in range(10)]
        + [passages[3]] * 50
        + [passages[3].upper(), "la " * 500]
    )
    texts += [generate_text(rng, 30_000) + " " + passages[4], *EDGE_CASE_TEXTS]
    texts = dict(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    actual = collect_by_id(
        find_repeated_spans(documents(spark, list(texts.items())), min_words, sharding)
    )
    corpus = {doc_id: split_words(text) for doc_id, text in texts.items()}
    for doc_id, removed in reference_removals(corpus, min_words).items():
        row = actual[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(corpus[doc_id]), len(removed))
        assert [
            position
            for span in row["removed_spans"]
            for position in range(*span.values())
        ] == sorted(removed)
        assert split_words(row["text"]) == [
            word
            for position, word in enumerate(corpus[doc_id])
            if position not in removed
        ]
        assert removed or row["text"] == texts[doc_id]


def test_span_removal_preserves_remaining_whitespace_and_schema(spark):
    cases = [
        (1, " a b c\nd ", " a b c\nd "),
        (1, " a b c\nd ", " a b c\nd "),
        (2, "first\n\na  b\tc second\tline\n", "first\n\nsecond\tline\n"),
        (3, "é\nb c d\n", "é"),
        (3, "é\nb c d\n", "é"),
        (4, "c second line", ""),
        (5, "no no no no", "no"),
        (6, None, None),
        (None, "a b c", "a b c"),
    ]
    docs_df = with_conflicting_columns(documents(spark, cases))
    cleaned_df = remove_repeated_spans(docs_df, min_words=3)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text")
    ) == collect_sorted_rows(docs_df.select("doc_id", "lang"))


def test_handles_empty_input_and_input_without_repeats(spark):
    assert find_repeated_spans(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        find_repeated_spans(documents(spark, [(1, "a b c")]), 2)
    ) == [(1, 3, 0, [], "a b c")]


def test_sample_repeated_passages_match_sql(spark, medium_data):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_data),
        medium_data,
        queries_sql.REPEATED_PASSAGES,
    )
