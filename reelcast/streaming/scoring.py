"""Streaming jobs that score incoming requests."""

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from reelcast.config import FOREST
from reelcast.errors import ModelNotFoundError
from reelcast.frames import cached
from reelcast.models.artifacts import load_versioned_model
from reelcast.models.model import Model
from reelcast.models.store import ModelStore
from reelcast.operators import scoring
from reelcast.operators.requests import select_valid_requests, rejected, validate
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.manifests import read_manifest
from reelcast.sources.scratch import stage
from reelcast.sources.sinks import output_folder
from reelcast.sources.storage import Location
from reelcast.sources.tables import read_table, stream_table
from reelcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_location,
    commit_batch_to_tables,
    deduplicate_stream,
    run_stream,
)

log = logging.getLogger(__name__)

RESPONSES_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, user_id bigint, movie_id bigint, engagement_probability double, "
    "engagement_prediction int, model_version bigint, scored_at timestamp"
)
QUARANTINE_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string, status string, bad_field string"


def _serve(
    data_dir: str,
    score_requests: Callable[[DataFrame], DataFrame],
    output: Location,
    pace: TriggerConfig,
) -> DataFrame:
    """Score each valid request once and quarantine invalid ones, then return all responses written so far.

    A request may be redelivered weeks later, so the deduplication state retains every request id.
    """
    responses = CommitTable(output / "responses", RESPONSES_SCHEMA)
    quarantine = CommitTable(output / "quarantine", QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The body dominates the row size, and after parsing it is only needed for quarantined rows.
        pruned = batch_df.withColumn("body", when(~col("is_valid"), col("body")))
        with cached(pruned, lazily=True) as validated:
            batch_responses = scoring.responses(
                score_requests(select_valid_requests(validated))
            )
            commit_batch_to_tables(
                batch_id,
                {responses: batch_responses, quarantine: rejected(validated)},
                first_alone=True,
            )

    requests = stream_table(output.spark, data_dir, "requests", pace.files_per_batch)
    run_stream(
        validate(deduplicate_stream(requests, ["request_id"])),
        process_batch,
        checkpoint_location(responses),
        pace,
    )
    return responses.read()


class _PublishedModel:
    """A model that is reloaded whenever a complete set of new artifacts is published to its directory."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._manifest = read_manifest(folder)
        self._version, self._model = load_versioned_model(folder)

    def answer(self, valid_requests: DataFrame) -> DataFrame:
        if (manifest := read_manifest(self._folder)) != self._manifest:
            try:
                self._version, self._model = load_versioned_model(self._folder)
                self._manifest = manifest
            except ModelNotFoundError as error:
                log.warning("version %s stays in service: %s", self._version, error)
        return scoring.answer(valid_requests, self._version, self._model)


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_type: str = FOREST,
    model_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming requests with the latest stored model of ``model_type``, or the one published to ``model_dir``.

    The model must exist at startup. Artifacts published to ``model_dir`` later are swapped in atomically at the next
    micro-batch. Appends to ``responses``, with the scoring timestamp, and writes invalid requests to ``quarantine``.
    """
    if model_dir is None:
        version, model = ModelStore(
            read_table(spark, data_dir, "stored_models")
        ).newest(model_type)
        score_requests = partial(scoring.answer, model_version=version, model=model)
    else:
        score_requests = _PublishedModel(Location(spark, model_dir)).answer
    return _serve(
        data_dir, score_requests, output_folder(spark, output_dir), pace
    ).drop("scored_at")


def score_stream_with_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming request with the model that was live when it was received, hot-swapping models as needed.

    Each micro-batch re-reads ``stored_models`` and loads models only if a required one is not cached. Appends
    to ``responses`` and ``quarantine``, and writes metadata for the latest live model to ``live_model.json``.
    """
    output = output_folder(spark, output_dir)
    loaded_models: dict[int, Model] = {}

    def score_requests(valid_requests: DataFrame) -> DataFrame:
        nonlocal loaded_models
        store = ModelStore(read_table(spark, data_dir, "stored_models"))
        (output / "live_model.json").write_bytes(
            json.dumps(store.live_model_info()).encode()
        )
        versioned_requests, version = store.with_live_version(
            valid_requests, col("received_at")
        ), col("model_version")
        predictions = scoring.predict_by_version(
            versioned_requests.filter(version.isNull()), {}
        )
        for loaded_models in store.load_in_groups(versioned_requests, loaded_models):
            predictions = predictions.union(
                stage(
                    scoring.predict_by_version(
                        versioned_requests.filter(version.isin(*loaded_models)),
                        loaded_models,
                    )
                )
            )
        return predictions

    status = when(isnull("model_version"), "no_model").otherwise("ok").alias("status")
    responses = _serve(data_dir, score_requests, output, pace)
    return responses.select(
        "request_id",
        status,
        "model_version",
        "engagement_probability",
        "engagement_prediction",
    )
