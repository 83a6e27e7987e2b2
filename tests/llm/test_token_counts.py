"""Tests for counting tokens per document by scanning flat token files for separators."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from reelcast.llm.token_counts import count_tokens
from tests.support import collect_sorted_rows


def collect_token_counts(spark, input_dir, *args) -> list[tuple]:
    counts_df = count_tokens(spark, str(input_dir), *args)
    return collect_sorted_rows(
        counts_df.withColumn("path", substring_index("path", "/", -1))
    )


@pytest.mark.parametrize(
    ("id_type", "tokens_per_block"),
    [("<u2", 1), ("<u2", 7), (">u4", 50), ("<i4", 10_000)],
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, id_type, tokens_per_block
):
    rng, expected = np.random.default_rng(1), []
    for name in ("a.bin", "b.bin"):
        lengths = [*rng.integers(1, 12, 20), 1, 1, 160, 7]
        np.concatenate([[*rng.integers(3, 1000, n - 1), 2] for n in lengths]).astype(
            id_type
        ).tofile(tmp_path / name)
        expected += [
            (name, doc_index, sum(lengths[:doc_index]), n, True)
            for doc_index, n in enumerate(lengths)
        ]
    assert (
        collect_token_counts(spark, tmp_path, 2, id_type, tokens_per_block) == expected
    )


def test_handles_edge_case_files(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    files = {
        "empty": [],
        "deeper/no end %20": [5] * 9,
        "open tail": [5, 2, 5, 5, 5, 5],
        "straddled": [0x0200, 0x0100, 2],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "torn").write_bytes(bytes([2, 0, 2]))
    assert collect_token_counts(spark, tmp_path, 2, "<u2", 2) == [
        ("no end %20", 0, 0, 9, False),
        ("open tail", 0, 0, 2, True),
        ("open tail", 1, 2, 4, False),
        ("straddled", 0, 0, 3, True),
        ("torn", 0, 0, 1, True),
    ]


def test_handles_empty_directory_and_rejects_out_of_range_separator(spark, tmp_path):
    assert collect_token_counts(spark, tmp_path, 2) == []
    with pytest.raises(ValueError):
        count_tokens(spark, str(tmp_path), 70_000)
