"""Test the logistic regression jobs against an exact reference solution computed on a dense matrix."""

from collections import defaultdict

import numpy as np
import pytest
from reelcast.models import patterns
from reelcast.plans.features_sql import FEATURE_SIGNATURE
from reelcast.plans.ingest import preprocess_deliveries
from reelcast.plans.ingest_sql import PREPROCESS_DELIVERIES
from reelcast.plans.shared_sql import DELIVERED_LINES, ENGAGEMENT, RELEASE_YEAR
from reelcast.plans.training import train_logistic_regression
from tests import textbook
from tests.support import (
    make_delivery_row,
    read_logged_runs,
    get_metric_values,
    run_sql,
)

DELIVERED_ROWS = f"""
WITH {DELIVERED_LINES},
own_movies AS (
    SELECT delivery_id, movie_id, flags, {RELEASE_YEAR} AS year FROM movie_lines NATURAL JOIN data_folders
    QUALIFY line_no = max(line_no) OVER (PARTITION BY delivery_id, movie_id)),
own_users AS (
    SELECT delivery_id, user_id, gender, age, occupation FROM user_lines NATURAL JOIN data_folders
    QUALIFY line_no = max(line_no) OVER (PARTITION BY delivery_id, user_id))
SELECT delivery_id, line_no, {ENGAGEMENT} AS label, flags, gender, age, occupation,
       coalesce(year, median(year) OVER (PARTITION BY delivery_id)) AS year
FROM rating_lines NATURAL JOIN data_folders NATURAL JOIN own_movies NATURAL JOIN own_users
WHERE file_name = 'u.data' ORDER BY line_no"""


@pytest.fixture(params=["small_data", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_holdout_metrics(
    matrix: textbook.FeatureMatrix, is_test: np.ndarray, strength: float = 1.0
) -> dict:
    features = matrix.scaled_on(~is_test)
    weights = textbook.logistic_weights(
        features[~is_test], matrix.label[~is_test], strength
    )
    probabilities = textbook.predict_logistic_probabilities(weights, features[is_test])
    labels = matrix.label[is_test]
    holdout_summary = {
        "n_train": (~is_test).sum(),
        "n_test": is_test.sum(),
        "probability": probabilities,
    }
    return (
        holdout_summary
        | {"log_loss": textbook.mean_log_loss(probabilities, labels)}
        | textbook.scores(probabilities > 0.5, labels)
    )


def assert_same_metrics(row, expected: dict) -> None:
    for metric in ("n_train", "n_test", "log_loss", "accuracy", "f1_score"):
        assert row[metric] == pytest.approx(expected[metric], abs=1e-8), metric


def test_predictions_match_reference_model_fit_on_same_split(spark, data_dir, output):
    actual = (
        train_logistic_regression(spark, data_dir, str(output))
        .orderBy("line_no")
        .toPandas()
    )
    matrix = textbook.load_matrix(data_dir)
    is_test = actual.is_test.to_numpy()
    features = matrix.scaled_on()
    expected = textbook.predict_logistic_probabilities(
        textbook.logistic_weights(features[~is_test], matrix.label[~is_test]), features
    )

    assert actual.line_no.tolist() == matrix.line_no.tolist()
    assert actual.engagement.tolist() == matrix.label.tolist()
    assert is_test.sum() == -(-len(actual) // 5)
    np.testing.assert_allclose(actual.probability, expected, atol=1e-8)
    assert (actual.prediction == (actual.probability > 0.5)).all()
    (run,) = read_logged_runs(output)
    for metric, value in textbook.scores(
        expected[is_test] > 0.5, matrix.label[is_test]
    ).items():
        assert get_metric_values(run, metric) == [pytest.approx(value)]


def load_delivery_matrices(data_dir: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the feature matrix and labels per delivery. Column order varies, and unseen categories are omitted."""
    rows_by_delivery = defaultdict(list)
    for row in run_sql(data_dir, DELIVERED_ROWS).to_pylist():
        rows_by_delivery[row["delivery_id"]].append(row)
    matrices = {}
    for delivery_id, rows in rows_by_delivery.items():
        categories = {
            (column, row[column])
            for row in rows
            for column in ("gender", "age", "occupation")
        }
        features = [
            [
                row["year"],
                *(flag == 1 for flag in row["flags"]),
                *(row[column] == value for column, value in categories),
            ]
            for row in rows
        ]
        if rows[0]["year"] is not None:
            matrices[delivery_id] = np.array(features, float), np.array(
                [row["label"] for row in rows]
            )
    return matrices


def delivery(delivery_id: int, n_users: int) -> list[tuple]:
    """Build a synthetic delivery in which every user has a unique occupation and rates the same movie."""
    file_contents = {
        "u.item": "1|Title|1-Jan-1990||" + "|0" * 19,
        "u.user": "\n".join(
            f"{user_id}|30|F|job {user_id}|1" for user_id in range(n_users)
        ),
        "u.data": "\n".join(
            f"{user_id}\t1\t{5 if user_id % 4 else 1}\t0" for user_id in range(n_users)
        ),
    }
    return [
        make_delivery_row(delivery_id, file_name, text)
        for file_name, text in file_contents.items()
    ]
