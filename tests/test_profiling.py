"""Test the two approximate profiling jobs against exact counts and ranks."""

import numpy as np
import pytest

from reelcast.plans.profiling import approx_dataset_profile, approx_year_median
from reelcast.plans.shared_sql import JOINED_RATINGS
from tests.support import movie, collect_sorted_rows, run_sql, write_tables

EXACT_PROFILE = """
SELECT rating_group, count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
       count(DISTINCT (user_id, movie_id)) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)
FROM (SELECT *, unnest(['all', if(rating BETWEEN 1 AND 5, rating::VARCHAR, 'other')]) AS rating_group FROM ratings)
GROUP BY rating_group"""


@pytest.fixture(params=["medium_data", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    actual = collect_sorted_rows(approx_dataset_profile(spark, data_dir))
    expected = collect_sorted_rows(run_sql(data_dir, EXACT_PROFILE))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2:] for row in actual], [row[2:] for row in expected], rtol=0.03
    )


def test_approx_year_median_is_within_rank_tolerance(spark, data_dir):
    years = run_sql(data_dir, f"WITH {JOINED_RATINGS} SELECT known_year FROM joined")[0]
    known_years = years.drop_null().to_numpy()
    ((n_known, n_missing, median),) = collect_sorted_rows(
        approx_year_median(spark, data_dir)
    )
    assert (n_known, n_missing) == (len(known_years), years.null_count)
    assert (
        max((known_years < median).sum(), (known_years > median).sum())
        <= 0.501 * n_known + 1
    )


def test_all_null_values_return_zero_counts_and_null_median(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ratings=[(1, 1, 1, 5, 0), (2,)], movies=[movie(1, None)], users=[(1,)]
    )
    assert collect_sorted_rows(approx_year_median(spark, data_dir)) == [(0, 1, None)]
    assert collect_sorted_rows(approx_dataset_profile(spark, data_dir))[-1] == (
        "other",
        1,
        0,
        0,
        0,
    )
