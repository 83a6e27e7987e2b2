"""Standard training workflow: fit, evaluate and log a model on a single stratified train/test split."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from reelcast.config import (
    ENGAGEMENT_THRESHOLD,
    FOREST,
    LOGISTIC,
    SEED,
    TEST_SIZE,
    ForestParams,
    LogisticParams,
)
from reelcast.errors import EmptyFeatureTableError
from reelcast.frames import run_concurrently
from reelcast.functions.metrics import SCORES
from reelcast.functions.ratings import engagement
from reelcast.models.artifacts import load_encoder, publish_model, save_encoder
from reelcast.models.encoder import FEATURE_COLUMNS
from reelcast.models.model import Model
from reelcast.models.tracking import Run, Tracker
from reelcast.models.training import TrainingData, fit_model, predict, scores_by_part
from reelcast.operators.features import FeatureTable, fit_feature_table
from reelcast.operators.splits import is_stratified_test_row
from reelcast.sources.sinks import save_table
from reelcast.sources.storage import Location

TEST_PART = 1

_SUMMARY_FILE = "holdout.json"


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split settings. ``scale_on`` fits the year scaler on ``all`` rows or on ``train`` rows only.

    ``threshold`` is the minimum rating labelled as engagement, and so defines the classes used for stratification.
    """

    test_size: float = TEST_SIZE
    seed: int = SEED
    scale_on: str = "all"
    threshold: int = ENGAGEMENT_THRESHOLD

    def __post_init__(self):
        if not 0 < self.test_size < 1:
            raise ValueError(
                f"test_size must lie between 0 and 1, not {self.test_size}"
            )
        if self.scale_on not in ("all", "train"):
            raise ValueError(
                f"scale_on must be 'all' or 'train', not {self.scale_on!r}"
            )


def build_rated_features(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> FeatureTable:
    """Build the feature table without IDs, keeping the raw ``rating`` instead of a label. Raise if it is empty."""
    ratings = ratings.withColumn("stars", col("rating"))
    table = fit_feature_table(
        ratings, movies, users, without=("user_id", "movie_id", "engagement")
    ).require_rows()
    return replace(table, rows=table.rows.withColumnRenamed("stars", "rating"))


def label_and_split(rated: FeatureTable, split: SplitSettings) -> FeatureTable:
    """Label the output of ``build_rated_features`` and set ``part`` to ``TEST_PART`` for test rows."""
    table = replace(
        rated,
        rows=rated.rows.withColumn("engagement", engagement(split.threshold)).drop(
            "rating"
        ),
    )
    return table.with_parts(
        is_stratified_test_row(table.rows, split.test_size, split.seed)
    )


def split_features(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, split: SplitSettings
) -> FeatureTable:
    """Build the feature table with ``part`` set to ``TEST_PART`` for test rows. Raise if it is empty."""
    return label_and_split(build_rated_features(ratings, movies, users), split)


@dataclass(frozen=True)
class Holdout:
    """A reusable train/test split. ``input_example`` is the feature vector of the first training row."""

    data: TrainingData
    input_example: list[float]
    split: SplitSettings

    @classmethod
    def of(cls, table: FeatureTable, split: SplitSettings) -> "Holdout":
        first_row_df = table.rows.filter(col("part") != TEST_PART).agg(
            min_by(struct(*FEATURE_COLUMNS), "line_no")
        )
        data, (first_row,) = run_concurrently(
            table.rows.sparkSession, lambda: TrainingData.of(table), first_row_df.first
        )
        if first_row is None:
            raise EmptyFeatureTableError("the split leaves no rows to train on")
        if split.scale_on == "train":
            data = replace(data, encoder=data.base_encoders([TEST_PART])[TEST_PART])
        return cls(data, data.encoder.dense(first_row), split)

    def save(self, folder: Location) -> None:
        """Save the split for reuse by a later application. The summary is written last as a completion marker."""
        save_table(self.data.patterns, folder / "patterns")
        save_encoder(self.data.encoder, folder / "encoder")
        summary = {
            "n_rows": self.data.n_rows,
            "input_example": self.input_example,
            "split": asdict(self.split),
        }
        (folder / _SUMMARY_FILE).write_bytes(json.dumps(summary).encode())

    @classmethod
    def load(cls, folder: Location) -> "Holdout | None":
        """Load a split written by ``save``, or return None if it is missing or incomplete."""
        if not (folder / _SUMMARY_FILE).exists():
            return None
        summary = json.loads((folder / _SUMMARY_FILE).read_bytes())
        patterns = folder.spark.read.parquet((folder / "patterns").path)
        data = TrainingData(
            patterns, load_encoder(folder / "encoder"), summary["n_rows"]
        )
        return cls(data, summary["input_example"], SplitSettings(**summary["split"]))


def train_and_log_model(
    holdout: Holdout,
    params: LogisticParams | ForestParams,
    tracker: Tracker,
    run: Run,
    publish_to: Location | None = None,
) -> tuple[Model, dict]:
    """Fit a model, log its parameters and test metrics to ``run``, then register, save and optionally publish it."""
    run.log_params(
        model_type=params.model_type, **asdict(holdout.split), **asdict(params)
    )
    model = fit_model(holdout.data, params, TEST_PART)
    scores = scores_by_part(
        predict(holdout.data.patterns.filter(col("part") == TEST_PART), model)
    )[TEST_PART]
    run.log_params(**model.fit_report)
    run.log_metrics({name: scores[name] for name in SCORES})
    with tracker.logging_model(run, model, holdout.input_example) as folder:
        if publish_to:
            publish_model(folder, publish_to)
    return model, scores


def select_best_model_type(f1_scores: Mapping[str, float]) -> str:
    """Return the model type with the higher F1 score, breaking ties in favour of the forest."""
    return LOGISTIC if f1_scores[LOGISTIC] > f1_scores[FOREST] else FOREST
