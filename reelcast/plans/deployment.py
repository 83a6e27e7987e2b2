"""Jobs that deploy newly trained models to serving."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelcast.config import (
    ENGAGEMENT_THRESHOLD,
    EXPERIMENT,
    FOREST,
    LOGISTIC,
    MODEL_NAME,
    SEED,
    TEST_SIZE,
    build_model_params,
)
from reelcast.frames import create_small_dataframe
from reelcast.models.holdout import (
    TEST_PART,
    Holdout,
    SplitSettings,
    split_features,
    train_and_log_model,
)
from reelcast.models.model import Model
from reelcast.models.store import (
    ModelStore,
    normalize_for_storage,
    build_stored_model_row,
)
from reelcast.models.tracking import Tracker
from reelcast.models.training import predict_by_part, scores_by_part
from reelcast.sources.schemas import TABLE_SCHEMAS
from reelcast.sources.scratch import in_workspace, workspace
from reelcast.sources.sinks import output_folder, resolve_publish_target
from reelcast.sources.storage import Location
from reelcast.sources.tables import read_dataset, read_table
from reelcast.streaming.runner import AVAILABLE_NOW, TriggerConfig
from reelcast.streaming.scoring import score_requests_stream

_MODEL_COMPARISON_SCHEMA = (
    "role string, model_version bigint, model_type string, n_rows bigint, accuracy double, f1_score double, "
    "is_winner boolean"
)


def _load_all_models(
    spark: SparkSession, data_dir: str, promoted_location: Location | None
) -> ModelStore:
    """Combine ``stored_models`` with promoted versions not already in it. Both sources may be the same table."""
    stored_df = read_table(spark, data_dir, "stored_models")
    if not promoted_location or not promoted_location.exists():
        return ModelStore(stored_df)
    promoted_df = spark.read.schema(TABLE_SCHEMAS["stored_models"]).parquet(
        promoted_location.path
    )
    return ModelStore(
        stored_df.union(promoted_df.join(stored_df, "model_version", "anti"))
    )


@in_workspace
def promote_new_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_type: str = LOGISTIC,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    params: Mapping | None = None,
    model_name: str = MODEL_NAME,
    experiment: str = EXPERIMENT,
    threshold: int = ENGAGEMENT_THRESHOLD,
    target: str | None = "stored_models",
) -> DataFrame:
    """Train a challenger model and promote it if its F1 exceeds the live model's on the same holdout set.

    A winning ``challenger`` is appended to the Parquet directory ``target`` as the next version. If that is the
    ``stored_models`` table that ``score_stream_with_reload`` reads, the running stream switches to it. Models in
    ``target`` count as stored, so reruns do not store duplicates. The challenger is evaluated in its stored form,
    without missing-value features. If ``target`` is unset, the job only reports the comparison. Returns one row for
    the challenger and one for the ``live`` model, if any.
    """
    model_params = build_model_params(model_type, params, seed)
    split = SplitSettings(test_size, seed, threshold=threshold)
    output = output_folder(spark, output_dir)
    tracker = Tracker(output, model_name, experiment)
    target_location = resolve_publish_target(output, target)
    store = _load_all_models(spark, data_dir, target_location)
    with tracker.run(f"challenger {model_type}") as run:
        holdout = Holdout.of(
            split_features(*read_dataset(spark, data_dir), split), split
        )
        challenger = normalize_for_storage(
            train_and_log_model(holdout, model_params, tracker, run)[0]
        )

    def evaluate_on_holdout(model: Model) -> dict:
        predictions = predict_by_part(
            holdout.data.patterns, holdout.data.encoder, {TEST_PART: model}
        )
        return scores_by_part(predictions)[TEST_PART]

    challenger_scores = evaluate_on_holdout(challenger)
    results = []
    challenger_wins = True
    if live_entry := store.live_entry():
        live_scores = evaluate_on_holdout(store.load(live_entry.model_version))
        challenger_wins = challenger_scores["f1_score"] > live_scores["f1_score"]
        results.append(
            {"role": "live", "is_winner": not challenger_wins}
            | live_entry.asDict()
            | live_scores
        )

    version = 1 if store.catalogue.isEmpty() else store.newest_version() + 1
    if challenger_wins and target_location:
        now = datetime.now(UTC).replace(tzinfo=None)
        build_stored_model_row(spark, challenger, version, now).write.parquet(
            target_location.path, mode="append"
        )
    entry = {
        "role": "challenger",
        "model_version": version,
        "model_type": model_type,
        "is_winner": challenger_wins,
    }
    return create_small_dataframe(
        spark, [*results, entry | challenger_scores], _MODEL_COMPARISON_SCHEMA
    )


def train_publish_and_serve(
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
    target: str = "published",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Train, register and publish a random forest, then score the request stream using only models in ``target``.

    The run ID is derived from the settings, so restarting with the same arguments resumes serving without retraining.
    Models published to ``target`` later supersede this one. Appends to ``responses`` and ``quarantine``.
    """
    if not target:
        raise ValueError(
            "a model can only be served from a target that it is published to"
        )
    model_params = build_model_params(FOREST, params, seed)
    split = SplitSettings(test_size, seed, threshold=threshold)
    output = output_folder(spark, output_dir)
    tracker = Tracker(output, model_name, experiment)
    target_location = resolve_publish_target(output, target)
    run_id = uuid.uuid5(
        uuid.NAMESPACE_OID, repr((model_name, experiment, target, model_params, split))
    ).hex
    if not tracker.finished_run(run_id):
        with workspace(spark), tracker.run(f"served {FOREST}", run_id) as run:
            holdout = Holdout.of(
                split_features(*read_dataset(spark, data_dir), split), split
            )
            train_and_log_model(holdout, model_params, tracker, run, target_location)
    return score_requests_stream(
        spark, data_dir, output.path, model_dir=target_location.path, pace=pace
    ).drop("received_at")
