"""Tests for word tokenization in Spark expressions and on Arrow batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelcast.llm.batches import slice_by_bytes
from reelcast.llm.words import Words, normalize_whitespace, word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé \t\n\x00", max_size=40), max_size=8),
    st.booleans(),
)
def test_hashes_are_equal_iff_words_are_equal(texts, fold_case):
    texts = texts + EDGE_CASE_TEXTS[:-1]
    words = Words.of(pa.array(texts, pa.string()), fold_case)
    expected = [split_words(text, fold_case) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_word_count_and_normalize_whitespace_match_reference_tokenizer(spark):
    docs_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    actual = collect_by_id(
        docs_df.select(
            "doc_id",
            word_count("text").alias("n"),
            normalize_whitespace("text").alias("joined"),
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (actual[doc_id]["n"], actual[doc_id]["joined"]) == (
            len(split_words(text)),
            " ".join(split_words(text)),
        )


def test_slice_by_bytes_covers_all_rows_without_splitting_oversized_values():
    values = pa.array(["a" * 10, None, "b" * 5000, "c", "d"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in slice_by_bytes(values, 1000)
    ] == [(0, 3), (3, 5)]
    assert not list(slice_by_bytes(values[:0]))
