"""Jobs that validate and score requests and evaluate the stored models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelcast.config import FOREST, LOGISTIC
from reelcast.frames import cached
from reelcast.models.artifacts import load_versioned_model
from reelcast.models.encoder import INDICATOR_COLUMNS
from reelcast.models.model import Model
from reelcast.models.store import ModelStore
from reelcast.operators import recommendations, requests, scoring
from reelcast.sources.scratch import stage
from reelcast.sources.sinks import output_folder, save_tables
from reelcast.sources.storage import Location
from reelcast.sources.tables import read_dataset, read_table


def _load_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    return ModelStore(read_table(spark, data_dir, "stored_models"))


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.deduplicate_and_validate(read_table(spark, data_dir, "requests"))


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.select_valid_requests(_read_validated_requests(spark, data_dir))


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each logged request and assign a ``status``: valid, not_an_object, missing or wrong_type.

    ``bad_field`` is the first field that fails validation. Writes valid requests as typed rows to
    ``valid_requests``, and invalid requests with their bodies to ``quarantine``.
    """
    validated = stage(_read_validated_requests(spark, data_dir))
    output = output_folder(spark, output_dir)
    save_tables(
        output,
        valid_requests=requests.select_valid_requests(validated),
        quarantine=requests.rejected(validated),
    )
    return validated.select("request_id", "status", "bad_field")


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_type: str = FOREST,
    model_dir: str | None = None,
) -> DataFrame:
    """Score valid logged requests with the latest stored model of ``model_type``, or the model in ``model_dir``.

    Fails before reading any requests if there is no model. Writes ``responses``, with scoring timestamps, and
    ``quarantine``; a rerun overwrites both.
    """
    if model_dir is None:
        version, model = _load_model_store(spark, data_dir).newest(model_type)
    else:
        version, model = load_versioned_model(Location(spark, model_dir))
    with cached(_read_validated_requests(spark, data_dir)) as validated:
        responses = scoring.responses(
            scoring.answer(requests.select_valid_requests(validated), version, model)
        )
        output = output_folder(spark, output_dir)
        written = save_tables(
            output, responses=responses, quarantine=requests.rejected(validated)
        )
        return written["responses"].drop("received_at", "scored_at")


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid request with the latest stored model's encoder, for debugging unexpected predictions.

    A gender, age or occupation unseen in training has a null feature index.
    """
    encoder = _load_model_store(spark, data_dir).newest_encoder()
    encoded = encoder.encode(_read_valid_requests(spark, data_dir))
    return encoded.select(
        "request_id", encoder.year_scaled().alias("year_scaled"), *INDICATOR_COLUMNS
    )


def unseen_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for each genre, gender, age and occupation outside the latest stored model's vocabulary.

    Scoring silently ignores unseen values, so a frequent one indicates a client bug or a need to retrain.
    """
    return requests.find_unseen_values(
        _read_valid_requests(spark, data_dir),
        _load_model_store(spark, data_dir).newest_encoder(),
    )


def compare_models_on_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of the latest logistic regression and random forest on valid requests.

    Returns the daily request count, disagreement count, mean probability per model and mean absolute difference.
    """
    store = _load_model_store(spark, data_dir)
    (_, logistic), (_, forest) = store.newest(LOGISTIC), store.newest(FOREST)
    return scoring.compute_daily_disagreement(
        _read_valid_requests(spark, data_dir), logistic, forest
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored model against the current ratings.

    Each model uses its own scaler and encodings. ``is_best`` marks the highest F1. Fails if there is no model.
    """
    store = _load_model_store(spark, data_dir)
    store.newest_version()
    metrics = scoring.evaluate_models(
        *read_dataset(spark, data_dir), store.load_in_groups(), store.catalogue
    )
    return metrics.select(
        "model_version",
        "model_type",
        "n_rows",
        "true_positives",
        "false_positives",
        "accuracy",
        "f1_score",
        "is_best",
    )


def served_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's accuracy on the requests it served while it was live.

    A request's outcome is the user's first rating of the movie in the following week. Requests without an outcome
    count only towards ``n_requests``.
    """
    stored_models = read_table(spark, data_dir, "stored_models")
    store = ModelStore(stored_models)
    served = stage(
        store.with_live_version(
            _read_valid_requests(spark, data_dir), col("received_at")
        )
    )

    def predict(models: dict[int, Model]) -> DataFrame:
        predictions = scoring.predict_by_version(
            served.filter(col("model_version").isin(*models)), models
        )
        return predictions.select(
            "received_at",
            "user_id",
            "movie_id",
            "model_version",
            "engagement_prediction",
        )

    scored = reduce(
        DataFrame.union,
        (stage(predict(models)) for models in store.load_in_groups(served)),
        predict({}),
    )
    return scoring.compute_serving_accuracy(
        requests.with_outcomes(scored, read_table(spark, data_dir, "ratings")),
        stored_models,
    )


def top_movies_per_user(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Recommend the top ``n`` unrated movies for each user, ranked by the latest logistic regression.

    Considers the whole catalogue and includes users without ratings. Ties are broken by ascending movie id.
    """
    _, model = _load_model_store(spark, data_dir).newest(LOGISTIC)
    return recommendations.top_unrated_movies(*read_dataset(spark, data_dir), model, n)
