"""Jobs that train the engagement models on a stratified split, then evaluate, log, register and save them.

The output folder is a tracking folder (see ``reelcast.models.tracking``). Training jobs that use the same folder
share one run log and one sequence of model versions.
"""

from collections.abc import Callable, Mapping, Sequence
from contextvars import copy_context
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelcast.config import (
    ENGAGEMENT_THRESHOLD,
    EXPERIMENT,
    FOREST,
    LOGISTIC,
    MODEL_NAME,
    MODEL_TYPES,
    SEED,
    TEST_SIZE,
    build_model_params,
    build_params_by_type,
)
from reelcast.frames import create_small_dataframe
from reelcast.models.holdout import (
    TEST_PART,
    Holdout,
    SplitSettings,
    select_best_model_type,
    label_and_split,
    build_rated_features,
    split_features,
    train_and_log_model,
)
from reelcast.models.tracking import Tracker
from reelcast.models.training import predict, with_pattern_predictions
from reelcast.operators.features import FeatureTable
from reelcast.sources.scratch import in_workspace, stage, workspace
from reelcast.sources.sinks import output_folder, resolve_publish_target
from reelcast.sources.storage import Location
from reelcast.sources.tables import read_dataset

_TEST_SCORES_SCHEMA = (
    "model_type string, n_features int, n_train bigint, n_test bigint, n_test_engaged bigint, true_positives bigint, "
    "false_positives bigint, accuracy double, precision_score double, recall_score double, f1_score double"
)
_EXPERIMENT_RESULTS_SCHEMA = (
    "experiment_name string, model_type string, threshold int, run_id string, version_no bigint, input_columns string, "
    "n_train bigint, n_test bigint, n_test_engaged bigint, true_positives bigint, false_positives bigint, "
    "accuracy double, f1_score double, is_best boolean"
)

STANDARD_EXPERIMENTS = {"liked": {"threshold": 4}, "loved": {"threshold": 5}}


def _train_one_model(
    data_dir: str,
    model_type: str,
    params: Mapping | None,
    split: SplitSettings,
    tracker: Tracker,
    target: str | None,
) -> DataFrame:
    """Train one model type in a new run and return predictions for every row of the feature table."""
    model_params = build_model_params(model_type, params, split.seed)
    with tracker.run(model_type) as run:
        features = split_features(*read_dataset(tracker.folder.spark, data_dir), split)
        holdout = Holdout.of(features, split)
        model, _ = train_and_log_model(
            holdout,
            model_params,
            tracker,
            run,
            resolve_publish_target(tracker.folder, target),
        )
    if model_type == FOREST:
        predictions_df = with_pattern_predictions(
            features.rows, stage(predict(holdout.data.patterns, model))
        )
    else:
        predictions_df = predict(features.rows, model)
    is_test = (col("part") == TEST_PART).alias("is_test")
    return predictions_df.select(
        "line_no", "engagement", is_test, "probability", "prediction"
    )


def train_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    params: Mapping | None = None,
    model_name: str = MODEL_NAME,
    experiment: str = EXPERIMENT,
    threshold: int = ENGAGEMENT_THRESHOLD,
    target: str | None = None,
) -> DataFrame:
    """Train, evaluate, log, register and save the logistic regression model, and return predictions for every row.

    ``params`` overrides ``LogisticParams``. If ``target`` is set, the model's four artifacts are published there.
    """
    tracker = Tracker(output_folder(spark, output_dir), model_name, experiment)
    split = SplitSettings(test_size, seed, threshold=threshold)
    return _train_one_model(data_dir, LOGISTIC, params, split, tracker, target)


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    params: Mapping | None = None,
    model_name: str = MODEL_NAME,
    experiment: str = EXPERIMENT,
    threshold: int = ENGAGEMENT_THRESHOLD,
    target: str | None = None,
) -> DataFrame:
    """Train, evaluate, log, register and save the random forest, and return predictions for every row.

    ``params`` overrides ``ForestParams``. If ``target`` is set, the model's four artifacts are published there.
    """
    tracker = Tracker(output_folder(spark, output_dir), model_name, experiment)
    split = SplitSettings(test_size, seed, threshold=threshold)
    return _train_one_model(data_dir, FOREST, params, split, tracker, target)


def _lazy_feature_loader(
    spark: SparkSession, data_dir: str
) -> Callable[[], FeatureTable]:
    """Return a memoized loader for ``build_rated_features`` that stages its output in the currently active workspace.

    The features are built by the first run that needs them, so invalid input is logged as a failure of that run.
    """
    return cache(
        partial(
            copy_context().run,
            lambda: build_rated_features(*read_dataset(spark, data_dir)),
        )
    )


def _train_model_types(
    load_features: Callable[[], FeatureTable],
    params_by_type: Mapping,
    split: SplitSettings,
    tracker: Tracker,
    destination: Location | None = None,
) -> list[dict]:
    """Train and log each model type on the same split, and return its run ID, dataset sizes and test scores."""
    holdout, results = None, []
    for model_type, params in params_by_type.items():
        with tracker.run(model_type) as run:
            holdout = holdout or Holdout.of(
                label_and_split(load_features(), split), split
            )
            publish_folder = destination and destination / model_type.lower()
            model, scores = train_and_log_model(
                holdout, params, tracker, run, publish_folder
            )
        sizes = {
            "n_features": model.encoder.n_features,
            "n_train": holdout.data.n_rows - scores["n_rows"],
            "n_test": scores["n_rows"],
            "n_test_engaged": scores["true_positives"] + scores["false_negatives"],
        }
        results.append(
            {"model_type": model_type, "run_id": run.run_id} | scores | sizes
        )
    return results


@in_workspace
def train_both_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    model_types: Sequence[str] = MODEL_TYPES,
    params: Mapping | None = None,
    scale_on: str = "train",
    model_name: str = MODEL_NAME,
    experiment: str = EXPERIMENT,
    threshold: int = ENGAGEMENT_THRESHOLD,
    target: str | None = None,
) -> DataFrame:
    """Prepare and split the data once, train and log each model type on it, and return the test scores.

    ``data_dir`` contains the three tables or the dataset's three delimited files. ``params`` maps a model type to
    its overrides. Each type gets its own run and the next version of ``model_name``. If ``target`` is set, its
    artifacts are published to ``<target>/<type>``. A run that raises an error is logged as failed.
    """
    params_by_type = build_params_by_type(model_types, params, seed)
    split = SplitSettings(test_size, seed, scale_on, threshold)
    output = output_folder(spark, output_dir)
    tracker = Tracker(output, model_name, experiment)
    destination = resolve_publish_target(output, target)
    results = _train_model_types(
        _lazy_feature_loader(spark, data_dir),
        params_by_type,
        split,
        tracker,
        destination,
    )
    return create_small_dataframe(spark, results, _TEST_SCORES_SCHEMA)


@in_workspace
def run_named_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiments: Mapping = STANDARD_EXPERIMENTS,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    params: Mapping | None = None,
) -> DataFrame:
    """Train and register both model types for each named experiment, and flag each experiment's best model by F1.

    ``experiments`` maps a name to its engagement ``threshold`` and the ``model_name`` to register under, which defaults
    to the experiment name. Runs are logged per experiment, so models trained on different labels are never compared.
    The tables are joined and encoded once, then labeled and split separately for each experiment.
    """
    if unknown_keys := {key for config in experiments.values() for key in config} - {
        "threshold",
        "model_name",
    }:
        raise ValueError(
            f"an experiment has a threshold and a model_name, but no {min(unknown_keys)!r}"
        )
    params_by_type = build_params_by_type(MODEL_TYPES, params, seed)
    output = output_folder(spark, output_dir)
    results = []
    load_features = _lazy_feature_loader(spark, data_dir)
    for name, config in experiments.items():
        split = SplitSettings(
            test_size, seed, "train", config.get("threshold", ENGAGEMENT_THRESHOLD)
        )
        tracker = Tracker(output, config.get("model_name", name), name)
        with workspace(spark):
            run_results = _train_model_types(
                load_features, params_by_type, split, tracker
            )
        best_type = select_best_model_type(
            {row["model_type"]: row["f1_score"] for row in run_results}
        )
        for row in run_results:
            version = tracker.version_of(row["run_id"])
            version_info = {
                "version_no": version["version_no"],
                "input_columns": "|".join(version["input_columns"]),
            }
            outcome = {
                "experiment_name": name,
                "threshold": split.threshold,
                "is_best": row["model_type"] == best_type,
            }
            results.append(row | version_info | outcome)
    return create_small_dataframe(spark, results, _EXPERIMENT_RESULTS_SCHEMA)
