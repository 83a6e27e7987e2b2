"""Test the sizes and uniformity of random splits, and the output files of the split jobs."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from reelcast.operators.splits import allocate_class_quotas
from reelcast.sources.tables import read_table
from tests.support import read_rows, collect_sorted_rows, write_tables

LABELLED = """
SELECT line_no, user_id, movie_id, coalesce(rating >= 4, false)::INT AS engagement
FROM ratings JOIN movies USING (movie_id) JOIN users USING (user_id) ORDER BY line_no"""


def read_ratings_in_file_order(data_dir: str) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(pq.read_table(f"{data_dir}/ratings.parquet"))
    ]


def get_row_numbers_by_user(ratings: list[tuple]) -> list[int]:
    """Return each rating's 1-based row number per user, or 0 if the user ID is null."""
    user_counts, row_numbers = Counter(), []
    for user_id, *_ in ratings:
        user_counts[user_id] += user_id is not None
        row_numbers.append(user_counts[user_id])
    return row_numbers


def write_modified_ratings(data_dir: str, output_dir, transform) -> str:
    tables = {
        name: read_rows(f"{data_dir}/{name}.parquet")
        for name in ("ratings", "movies", "users")
    }
    return write_tables(
        output_dir, **tables | {"ratings": transform(tables["ratings"])}
    )


def test_engaged_class_quota_rounds_half_down():
    for n_other in range(40):
        for n_engaged in range(1, 40):
            n_test = math.ceil((n_other + n_engaged) / 5)
            engaged_quota = math.ceil(
                Fraction(n_test * n_engaged, n_other + n_engaged) - Fraction(1, 2)
            )
            assert allocate_class_quotas(
                {0: n_other, 1: n_engaged}, Fraction(1, 5)
            ) == {0: n_test - engaged_quota, 1: engaged_quota}
