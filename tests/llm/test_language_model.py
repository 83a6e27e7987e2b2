"""Tests for the backoff automaton against a dictionary-based implementation of the smoothing formula."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from reelcast.llm import queries
from reelcast.llm.backoff_automaton import Smoothing
from reelcast.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


class ReferenceModel:
    def __init__(self, texts: list[str | None], smoothing: Smoothing):
        self.smoothing = smoothing
        ngrams = [
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        ]
        self.counts = Counter(ngrams)
        self.histories = Counter(ngram[:-1] for ngram in ngrams)
        self.n_tokens, self.n_words = self.histories[()], sum(
            len(ngram) == 1 for ngram in self.counts
        )

    def grams(self, text: str | None) -> list[tuple]:
        tokens = ("<start> ", *split_words(text, fold_case=True), "<end> ")
        return [
            tokens[max(end - self.smoothing.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.n_tokens + self.n_words + 1)
        backoff_prob = self.probability(ngram[1:])
        prior = self.smoothing.prior_tokens
        backoff_weight = self.smoothing.backoff_share
        smoothed_prob = (self.counts[ngram] + prior * backoff_prob) / (
            self.histories[ngram[:-1]] + prior
        )
        return (1 - backoff_weight) * smoothed_prob + backoff_weight * backoff_prob

    def report(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.n_tokens,
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "b", ""], Smoothing())
    for history in [
        ("<start> ",),
        ("<start> ", "a"),
        ("a", "b"),
        ("c", "a"),
        ("new", "new"),
    ]:
        total = sum(
            model.probability((*history, token))
            for token in ("a", "b", "c", "<end> ", "new")
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    rng = random.Random(order)
    texts = (
        EDGE_CASE_TEXTS * 2
        + [generate_text(rng, rng.randrange(40), 12) for _ in range(150)]
        + [generate_text(rng, 3000, 900)]
    )
    texts += ["the the the the"] * 90
    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    smoothing = Smoothing(order)
    scores = collect_by_id(
        score_documents(
            docs_df,
            col("doc_id") % 3 > 0,
            smoothing,
            block_bytes=3000,
            tokens_per_shard=500,
        )
    )
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], smoothing
    )
    for doc_id, text in enumerate(texts):
        columns = "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
        assert [scores[doc_id][name] for name in columns] == pytest.approx(
            model.report(text), rel=1e-10
        )


def test_scores_duplicate_rows_and_null_ids(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, "A")])
    scores_df = score_documents(docs_df, col("doc_id") > 0).select(
        "doc_id", "is_training", "n_known", "train_tokens"
    )
    assert collect_sorted_rows(scores_df) == [
        (None, False, 2, 4),
        (1, True, 2, 4),
        (1, True, 2, 4),
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(False))
    assert collect_sorted_rows(
        scores_df.select("doc_id", "n_tokens", "n_known", "score")
    ) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert score_documents(documents(spark, []), lit(True)).count() == 0


def test_sample_scores_match_reference_fitted_on_training_split(spark, small_data):
    docs = read_parquet_rows(small_data, "documents")
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
    }
    model = ReferenceModel(
        [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids], Smoothing()
    )
    scores = collect_by_id(queries.language_model_scores(spark, small_data))
    for doc in docs:
        _, is_held_out, *metrics = scores[doc["doc_id"]].values()
        assert is_held_out == (doc["doc_id"] in held_out_ids)
        assert metrics == pytest.approx(model.report(doc["text"]), rel=1e-10)
