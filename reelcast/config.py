"""Shared job defaults and hyperparameters for the two model types."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from typing import ClassVar

ENGAGEMENT_THRESHOLD = 4
TEST_SIZE = 0.2
SEED = 42
N_FOLDS = 5
MIN_RATINGS_PER_USER = 20
MODEL_NAME = "engagement"

# Runs are compared within an experiment. Studies such as cross-validation use different test sets from training runs.
EXPERIMENT = "training"
STUDY_EXPERIMENT = "studies"

# Model types and artifact names as they appear in the run log and the model store.
LOGISTIC = "LogisticRegression"
FOREST = "RandomForestClassifier"
MODEL_TYPES = (LOGISTIC, FOREST)
ARTIFACTS = ("model", "scaler", "multilabel_binarizer", "ohe_user")


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters for L2-regularized logistic regression.

    The objective is ``C`` times the summed log loss plus half the sum of squared weights, including the intercept.
    """

    model_type: ClassVar[str] = LOGISTIC

    C: float = 1.0
    max_iter: int = 1000

    def __post_init__(self):
        if self.C <= 0 or self.max_iter < 1:
            raise ValueError(f"C and max_iter must be positive: {self}")


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a random forest.

    Trees are fitted on bootstrap samples, with Gini splits over floor(sqrt(feature count)) random features.
    """

    model_type: ClassVar[str] = FOREST

    n_estimators: int = 200
    max_depth: int = 15
    min_samples_leaf: int = 5
    random_state: int = SEED

    def __post_init__(self):
        if (
            min(self.n_estimators, self.max_depth, self.min_samples_leaf) < 1
            or self.random_state < 0
        ):
            raise ValueError(
                f"sizes must be positive and the seed must not be negative: {self}"
            )


def validate_model_type(model_type: str) -> str:
    if model_type not in MODEL_TYPES:
        raise ValueError(
            f"unknown model type {model_type!r}; expected one of {', '.join(MODEL_TYPES)}"
        )
    return model_type


def build_model_params(
    model_type: str, overrides: Mapping | None = None, seed: int = SEED
) -> LogisticParams | ForestParams:
    """Return the default hyperparameters for a model type with ``overrides`` applied."""
    defaults = (
        LogisticParams()
        if validate_model_type(model_type) == LOGISTIC
        else ForestParams(random_state=seed)
    )
    valid_names = [field.name for field in fields(defaults)]
    if unknown_names := [name for name in overrides or {} if name not in valid_names]:
        raise ValueError(
            f"{model_type} has no setting {unknown_names[0]!r}; it has {', '.join(valid_names)}"
        )
    return replace(defaults, **(overrides or {}))


def build_params_by_type(
    model_types: Iterable[str], overrides: Mapping | None = None, seed: int = SEED
) -> dict[str, LogisticParams | ForestParams]:
    """Return hyperparameters keyed by model type. ``overrides`` is also keyed by model type."""
    overrides = {
        validate_model_type(model_type): values
        for model_type, values in (overrides or {}).items()
    }
    return {
        model_type: build_model_params(model_type, overrides.get(model_type), seed)
        for model_type in model_types
    }
