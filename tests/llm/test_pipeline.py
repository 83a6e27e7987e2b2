"""Tests that run the corpus pipeline stages in sequence."""

import random
from collections import Counter

import corpus_pipeline
from reelcast.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)


def collect_stage_results(spark, docs_df) -> list[list[dict]]:
    results, input_dtypes = [], docs_df.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, "unused"))
        results.append(docs_df.toArrow().to_pylist())
    return results


def test_each_stage_handles_its_cases_and_preserves_clean_documents(spark, small_data):
    rng = random.Random(1)
    sample = read_parquet_rows(small_data, "documents")
    english_words = [
        word
        for doc in sample
        if doc["lang"] == "en"
        for word in split_words(doc["text"])
    ]
    clean, original, passage, prefix = (
        " ".join(rng.choices(english_words, k=n)) for n in (300, 300, 60, 200)
    )
    # Synthetic documents: a clean one, a near-duplicate pair, a quotation, and one in a script with no labeled examples.
    synthetic_texts = [
        clean,
        f"{original} {passage}",
        f"{original} {passage} too",
        f"{prefix} {passage}",
        "жук " * 50,
    ]
    rows = [
        (10_000 + index, text, None, "src0")
        for index, text in enumerate(synthetic_texts)
    ]
    rows += [
        rows[0],
        *((None, text) for text in EDGE_CASE_TEXTS),
        *(tuple(doc.values()) for doc in sample),
    ]
    language_filtered, deduplicated, spans_removed, mixed, tokenized = (
        collect_stage_results(spark, with_conflicting_columns(documents(spark, rows)))
    )

    def get_synthetic_docs(result: list[dict]) -> list[tuple]:
        return sorted(
            (row["doc_id"] - 10_000, row["text"])
            for row in result
            if (row["doc_id"] or 0) >= 10_000
        )

    assert [index for index, _ in get_synthetic_docs(language_filtered)] == [
        0,
        0,
        1,
        2,
        3,
    ]
    assert len(language_filtered) >= 0.99 * len(sample)
    assert [index for index, _ in get_synthetic_docs(deduplicated)] == [0, 1, 3]
    assert get_synthetic_docs(spans_removed) == [
        (0, clean),
        (1, synthetic_texts[1]),
        (3, prefix),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in spans_removed)
    copies = Counter(row["doc_id"] for row in mixed)
    assert {copies[row["doc_id"]] for row in spans_removed if row["doc_id"]} == {
        0,
        1,
        2,
        3,
    }
    assert Counter(row["doc_id"] for row in tokenized) == copies
    assert all(
        row["round_trips"] and len(row["token_ids"]) == 4 * row["n_tokens"]
        for row in tokenized
    )


def test_full_run_matches_stage_by_stage_execution(spark, small_data):
    expected = collect_stage_results(
        spark, spark.read.parquet(f"{small_data}/documents.parquet")
    )[-1]
    actual = corpus_pipeline.run(spark, small_data).toArrow().to_pylist()
    assert sorted(map(str, actual)) == sorted(map(str, expected))


def test_handles_empty_input(spark):
    assert collect_stage_results(spark, documents(spark, [])) == [[]] * 5
