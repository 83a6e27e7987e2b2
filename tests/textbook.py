"""Dense, in-memory reference implementations of both models, used to verify distributed training."""

import math
from typing import NamedTuple

import numpy as np

from reelcast.plans.features_sql import BUILD_FEATURE_TABLE, FEATURE_SIGNATURE
from reelcast.plans.shared_sql import INDEXED_RATINGS
from tests.support import run_sql


class FeatureMatrix(NamedTuple):
    """Feature rows ordered by ``line_no``, with the release year unscaled."""

    line_no: np.ndarray
    features: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    user_index: np.ndarray

    def scaled_on(self, fit_rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return standardise_year(self.features, fit_rows)


def to_dense_features(rows: list[dict], n_features: int) -> np.ndarray:
    features = np.zeros((len(rows), n_features))
    for vector, row in zip(features, rows):
        vector[:20] = [row["release_year"], *map(int, row["genre_flags"])]
        vector[
            [row["gender_feature"], row["age_feature"], row["occupation_feature"]]
        ] = 1
    return features


def load_matrix(data_dir: str) -> FeatureMatrix:
    """Build the matrix from DuckDB's feature table, independently of the Spark code."""
    split_sql = f"WITH {INDEXED_RATINGS} SELECT line_no, fold, user_index FROM placed"
    table = run_sql(
        data_dir,
        f"FROM ({BUILD_FEATURE_TABLE}) JOIN ({split_sql}) USING (line_no) ORDER BY line_no",
    )
    features = to_dense_features(
        table.to_pylist(), len(run_sql(data_dir, FEATURE_SIGNATURE))
    )
    line_no, *other_columns = (
        table[name].to_numpy()
        for name in ("line_no", "engagement", "fold", "user_index")
    )
    return FeatureMatrix(line_no, features, *other_columns)


def standardise_year(
    features: np.ndarray, fit_rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    years = features[fit_rows, 0]
    return np.column_stack(
        [(features[:, 0] - years.mean()) / (years.std() or 1), features[:, 1:]]
    )


def predict_logistic_probabilities(
    weights: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def mean_log_loss(probability: np.ndarray, label: np.ndarray) -> float:
    return -np.log(np.where(label == 1, probability, 1 - probability)).mean()


def objective(
    weights: np.ndarray,
    features: np.ndarray,
    label: np.ndarray,
    inverse_reg: float = 1.0,
) -> float:
    return (
        inverse_reg
        * len(label)
        * mean_log_loss(predict_logistic_probabilities(weights, features), label)
        + weights @ weights / 2
    )


def logistic_weights(
    features: np.ndarray, label: np.ndarray, inverse_reg: float = 1.0
) -> np.ndarray:
    """Return the intercept and weights that minimise ``objective``, using Newton's method."""
    design_matrix = np.column_stack([np.ones(len(label)), features])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probability = predict_logistic_probabilities(weights, features)
        gradient = inverse_reg * design_matrix.T @ (probability - label) + weights
        if np.abs(gradient).max() < 1e-8:
            return weights
        hessian = inverse_reg * (
            design_matrix.T * probability * (1 - probability)
        ) @ design_matrix + np.eye(len(weights))
        weights = weights - np.linalg.solve(hessian, gradient)
    raise AssertionError("the textbook fit didn't converge")


def scores(predicted: np.ndarray, label: np.ndarray) -> dict[str, float]:
    """Return accuracy and support-weighted precision, recall and F1, keyed by their run log metric names."""
    metrics = {
        "accuracy": (predicted == label).mean(),
        "precision": 0.0,
        "recall_score": 0.0,
        "f1_score": 0.0,
    }
    for class_label in (0, 1):
        true_positives = ((predicted == class_label) & (label == class_label)).sum()
        if true_positives:
            precision = true_positives / (predicted == class_label).sum()
            recall = true_positives / (label == class_label).sum()
            class_weight = (label == class_label).mean()
            metrics["precision"] += class_weight * precision
            metrics["recall_score"] += class_weight * recall
            metrics["f1_score"] += (
                class_weight * 2 * precision * recall / (precision + recall)
            )
    return metrics


def _find_best_split(
    features: np.ndarray, label: np.ndarray, min_samples_leaf: int
) -> tuple[int, float] | None:
    """Search all splits for the column and threshold with the lowest Gini impurity, or return None if none is valid."""
    sort_indices = features.argsort(axis=0)
    sorted_values = np.take_along_axis(features, sort_indices, axis=0)
    n_left = np.arange(1, len(label))[:, None]
    positives_left = label[sort_indices].cumsum(axis=0)[:-1]
    n_right = len(label) - n_left
    positives_right = label.sum() - positives_left
    impurity = positives_left * (1 - positives_left / n_left) + positives_right * (
        1 - positives_right / n_right
    )
    valid_splits = (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(n_left, n_right) >= min_samples_leaf
    )
    if not valid_splits.any():
        return None
    split_index, column = np.unravel_index(
        np.where(valid_splits, impurity, np.inf).argmin(), impurity.shape
    )
    return column, sorted_values[split_index : split_index + 2, column].mean()


def predict_forest_probabilities(
    features: np.ndarray,
    label: np.ndarray,
    test_features: np.ndarray,
    n_trees: int,
    max_depth: int = 15,
    min_samples_leaf: int = 5,
) -> np.ndarray:
    """Grow trees depth-first on exact bootstrap samples with per-node feature sampling, and score ``test_features``."""
    rng = np.random.default_rng(0)
    probability_sum = np.zeros(len(test_features))

    def grow_tree(
        train_indices: np.ndarray, test_indices: np.ndarray, depth: int
    ) -> None:
        candidate_features = rng.permutation(features.shape[1])[
            : math.isqrt(features.shape[1])
        ]
        can_split = depth < max_depth and 0 < label[train_indices].mean() < 1
        split = can_split and _find_best_split(
            features[np.ix_(train_indices, candidate_features)],
            label[train_indices],
            min_samples_leaf,
        )
        if not split:
            probability_sum[test_indices] += label[train_indices].mean()
            return
        feature = candidate_features[split[0]]
        threshold = split[1]
        for compare in (np.less_equal, np.greater):
            child_indices = train_indices[
                compare(features[train_indices, feature], threshold)
            ]
            grow_tree(
                child_indices,
                test_indices[compare(test_features[test_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(n_trees):
        grow_tree(
            rng.integers(len(label), size=len(label)), np.arange(len(test_features)), 0
        )
    return probability_sum / n_trees
