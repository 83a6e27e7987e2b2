"""The daily training job. It is scheduler-agnostic and checkpoints its own progress, so it is safe to rerun."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelcast.config import (
    ENGAGEMENT_THRESHOLD,
    EXPERIMENT,
    MODEL_NAME,
    MODEL_TYPES,
    SEED,
    TEST_SIZE,
    build_params_by_type,
)
from reelcast.frames import run_concurrently, create_small_dataframe
from reelcast.models.artifacts import dated_folder
from reelcast.models.holdout import (
    Holdout,
    SplitSettings,
    select_best_model_type,
    split_features,
    train_and_log_model,
)
from reelcast.models.tracking import Run, Tracker
from reelcast.sources.scratch import in_workspace
from reelcast.sources.sinks import output_folder, resolve_publish_target
from reelcast.sources.storage import Location
from reelcast.sources.tables import read_dataset

log = logging.getLogger(__name__)

# A fixed date keeps programmatic calls reproducible. The CLI defaults to today's date.
DEFAULT_RUN_DATE = date(2024, 10, 1)

_DAILY_RUNS_SCHEMA = (
    "model_type string, run_date date, n_rows bigint, n_features int, run_id string, "
    "accuracy double, f1_score double, is_best boolean"
)


def _run_with_retry[Result](
    delay_seconds: float, stage_name: str, stage: Callable[[], Result]
) -> Result:
    try:
        return stage()
    except Exception:
        log.exception(
            "%s failed; trying once more in %s seconds", stage_name, delay_seconds
        )
    time.sleep(delay_seconds)
    return stage()


def _preprocess(data_dir: str, split: SplitSettings, folder: Location) -> Holdout:
    """Load or build the day's holdout split. It is saved so that a resumed run trains on the same rows."""
    if saved_holdout := Holdout.load(folder):
        return saved_holdout
    holdout = Holdout.of(
        split_features(*read_dataset(folder.spark, data_dir), split), split
    )
    holdout.save(folder)
    return holdout


def _record_best_model(runs: Mapping[str, Run], folder: Location) -> str:
    """Write the best model's type, run id and F1, and return its type. Ties go to the random forest."""
    f1_scores = {
        model_type: run.last_logged("f1_score") for model_type, run in runs.items()
    }
    best_type = select_best_model_type(f1_scores)
    summary = {
        "best_model": best_type,
        "best_run_id": runs[best_type].run_id,
        "best_f1_score": f1_scores[best_type],
    }
    (folder / "best_model.json").write_bytes(json.dumps(summary).encode())
    return best_type


@in_workspace
def daily_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    params: Mapping | None = None,
    model_name: str = MODEL_NAME,
    experiment: str = EXPERIMENT,
    threshold: int = ENGAGEMENT_THRESHOLD,
    target: str | None = "published",
    retry_delay_seconds: float = 5.0,
) -> DataFrame:
    """Preprocess, train both model types concurrently, and record the best by F1. Ties go to the random forest.

    ``run_date`` labels the outputs and does not filter the input. Artifacts are published to
    ``<target>/<type>/<yyyyMMdd>`` and the best model is recorded in ``daily/model-<name>/<yyyyMMdd>/best_model.json``.
    A failed stage is retried once. Run ids are derived from the date, so rerunning a date resumes it and never logs
    a duplicate model.
    """
    model_params = build_params_by_type(MODEL_TYPES, params, seed)
    split = SplitSettings(test_size, seed, threshold=threshold)
    output = output_folder(spark, output_dir)
    tracker = Tracker(output, model_name, experiment)
    destination = resolve_publish_target(output, target)
    folder = output / "daily" / tracker.safe_name / f"{run_date:%Y%m%d}"
    with_retry = partial(_run_with_retry, retry_delay_seconds)

    holdout = with_retry("preprocessing", lambda: _preprocess(data_dir, split, folder))

    def train(model_type: str) -> Run:
        run_id = uuid.uuid5(
            uuid.NAMESPACE_OID, f"{model_name}/{run_date}/{model_type}"
        ).hex
        if finished_run := tracker.finished_run(run_id):
            return finished_run
        with tracker.run(f"daily {model_type}", run_id) as run:
            run.log_params(run_date=run_date)
            publish_to = destination and dated_folder(destination, model_type, run_date)
            train_and_log_model(
                holdout, model_params[model_type], tracker, run, publish_to
            )
        return run

    tasks = (
        partial(with_retry, f"training {model_type}", partial(train, model_type))
        for model_type in model_params
    )
    runs = dict(zip(model_params, run_concurrently(spark, *tasks)))
    best_type = with_retry(
        "comparing the models", lambda: _record_best_model(runs, folder)
    )

    results = (
        {
            "model_type": model_type,
            "run_date": run_date,
            "n_rows": holdout.data.n_rows,
            "n_features": holdout.data.encoder.n_features,
            "run_id": run.run_id,
            "accuracy": run.last_logged("accuracy"),
            "f1_score": run.last_logged("f1_score"),
            "is_best": model_type == best_type,
        }
        for model_type, run in runs.items()
    )
    return create_small_dataframe(spark, results, _DAILY_RUNS_SCHEMA)
