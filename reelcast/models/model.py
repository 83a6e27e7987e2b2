"""Fitted models, each bundled with its scaler and encodings, and their scoring logic."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, get, lit, zeroifnull

from reelcast.config import FOREST, LOGISTIC
from reelcast.functions.columns import literal_array, switch
from reelcast.functions.ratings import sigmoid
from reelcast.models.encoder import FEATURE_COLUMNS, USER_FEATURES, Encoder
from reelcast.models.patterns import set_features
from reelcast.models.trees import (
    Forest,
    validate_forest_size,
    fits_in_task,
    predict_forest_probability,
    remap_features,
)

# Each logistic model adds an expression to the query plan. Above this limit, score them in Arrow batches like forests.
MAX_NATIVE_MODELS = 8


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """Logistic regression with one weight per feature. When newly fitted, ``fit_report`` holds convergence details."""

    model_type: ClassVar[str] = LOGISTIC
    n_nodes: ClassVar[int] = 0

    encoder: Encoder
    intercept: float
    weights: list[float]
    fit_report: Mapping[str, object] = field(default_factory=dict)

    def movie_log_odds(self) -> Column:
        """Return the log-odds contribution of an encoded row's year and genres."""
        genre_terms = (
            flag * self.weights[index]
            for index, flag in self.encoder.genre_features().items()
        )
        return sum(genre_terms, self.encoder.year_scaled() * self.weights[0])

    def user_log_odds(self) -> Column:
        """Return the log-odds contribution of the intercept and the three user features."""
        weights = literal_array(self.weights, "double")
        return sum(
            (zeroifnull(get(weights, name)) for name in USER_FEATURES),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Predict the engagement probability for rows encoded with the model's own encoder."""
        return sigmoid(self.movie_log_odds() + self.user_log_odds())

    def score_batch(
        self, years_scaled: np.ndarray, active_indices: np.ndarray
    ) -> np.ndarray:
        log_odds = (
            self.intercept
            + self.weights[0] * years_scaled
            + np.append(0, self.weights[1:])[active_indices].sum(axis=0)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def recoded(self, encoder: Encoder) -> "LogisticModel":
        """Remap the model to ``encoder``, keeping the model's scaler. Only categories in both encoders are used."""
        index_map = self.encoder.numbers_of(encoder)
        weights = [
            self.weights[0],
            *(self.weights[index] if index else 0.0 for index in index_map[1:]),
        ]
        return replace(
            self, encoder=encoder.with_scaler_of(self.encoder), weights=weights
        )


@dataclass(frozen=True, eq=False)
class ForestModel:
    """Random forest that predicts the positive-class fraction of a row's leaf, averaged over all trees."""

    model_type: ClassVar[str] = FOREST

    encoder: Encoder
    forest: Forest

    @property
    def n_nodes(self) -> int:
        return self.forest.n_nodes

    @property
    def fit_report(self) -> Mapping[str, object]:
        return {"n_nodes": self.n_nodes}

    def probability(self) -> Column:
        """Predict the engagement probability for rows encoded with the model's own encoder."""
        return predict_probability(self, self.encoder)

    def score_batch(
        self, years_scaled: np.ndarray, active_indices: np.ndarray
    ) -> np.ndarray:
        return predict_forest_probability(
            self.forest, years_scaled, active_indices, self.encoder.n_features
        )

    def recoded(self, encoder: Encoder) -> "ForestModel":
        """Remap the model to ``encoder``, keeping the model's scaler. Only categories in both encoders are used."""
        index_map = np.array(encoder.numbers_of(self.encoder))
        return ForestModel(
            encoder.with_scaler_of(self.encoder), remap_features(self.forest, index_map)
        )


Model = LogisticModel | ForestModel


def group_models_by_size(node_counts: Mapping[int, int]) -> Iterator[list[int]]:
    """Yield groups of consecutive model keys whose combined node count fits in a single task."""
    group, group_size = [], 0
    for key, size in node_counts.items():
        validate_forest_size(size)
        if not fits_in_task(group_size + size):
            yield group
            group, group_size = [], 0
        group.append(key)
        group_size += size
    yield group


def predict_probability_by_key(
    model_key: Column, models: Mapping[int, Model], encoder: Encoder
) -> Column:
    """Score each row with the model selected by ``model_key``, in a single pass. Unmatched keys produce null.

    Rows must be encoded with ``encoder``, which must cover every category in the data that any model uses. Each model
    selects its own features and applies its own scaler. Total size is validated because every task receives all models.
    """
    if {model.model_type for model in models.values()} == {LOGISTIC} and len(
        models
    ) <= MAX_NATIVE_MODELS:
        return switch(
            model_key,
            {
                key: model.recoded(encoder).probability()
                for key, model in models.items()
            },
        )
    validate_forest_size(sum(model.n_nodes for model in models.values()))
    scorers = [
        (key, model, np.array(model.encoder.numbers_of(encoder), np.int32))
        for key, model in models.items()
    ]

    @arrow_udf("double")
    def model_probability(keys: pa.Array, *features: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(features), FEATURE_COLUMNS)
        probabilities = np.full(len(batch), np.nan)
        for key, model, index_map in scorers:
            matches_key = (
                pc.equal(keys, key).fill_null(False).to_numpy(zero_copy_only=False)
            )
            if rows := batch.filter(matches_key):
                years_scaled = model.encoder.scale(rows["release_year"].to_numpy())
                active_indices = index_map[set_features(rows, len(encoder.genres))]
                probabilities[matches_key] = model.score_batch(
                    years_scaled, active_indices
                )
        return pa.array(probabilities, mask=np.isnan(probabilities))

    return model_probability(model_key, *FEATURE_COLUMNS)


def predict_probability(model: Model, encoder: Encoder) -> Column:
    """Score all rows with a single model. See ``predict_probability_by_key``."""
    return predict_probability_by_key(lit(0), {0: model}, encoder)
