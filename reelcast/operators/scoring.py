"""Score requests with stored models, and compare models on requests and ratings."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    equal_null,
    explode,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from reelcast.config import FOREST
from reelcast.functions.columns import literal_array
from reelcast.functions.movies import genre_list, genre_string, release_year
from reelcast.functions.ratings import prediction
from reelcast.models.encoder import FEATURE_COLUMNS, Encoder
from reelcast.models.model import Model, predict_probability_by_key, predict_probability
from reelcast.operators.evaluation import evaluate
from reelcast.operators.features import encoded_ratings, join_dimensions
from reelcast.operators.years import impute_years, year_statistics
from reelcast.sources.scratch import stage

# The model's user and movie input columns, in the order in which mismatches are reported.
_PROFILE_COLUMNS = ("age", "gender", "occupation")
_MODEL_INPUTS = (*_PROFILE_COLUMNS, "genres", "release_year")


def _build_shared_encoder(models: Mapping[int, Model]) -> Encoder:
    return Encoder.covering([model.encoder for model in models.values()])


def _with_predictions(
    inputs: DataFrame, encoder: Encoder, probability: Column
) -> DataFrame:
    scored = encoder.encode(inputs).select(
        *inputs.columns, probability.alias("engagement_probability")
    )
    return scored.withColumn(
        "engagement_prediction", prediction(col("engagement_probability"))
    )


def answer(valid: DataFrame, model_version: int | None, model: Model) -> DataFrame:
    """Add ``model_version``, ``engagement_probability`` and ``engagement_prediction`` to valid requests."""
    versioned = valid.withColumn("model_version", lit(model_version).cast("bigint"))
    return _with_predictions(versioned, model.encoder, model.probability())


def predict_by_version(inputs: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Score each row with the model for its ``model_version``, in one pass. A null version gives a null prediction.

    ``inputs`` must have the request fields ``release_year``, ``genres``, ``gender``, ``age`` and ``occupation``.
    """
    encoder = _build_shared_encoder(models)
    return _with_predictions(
        inputs,
        encoder,
        predict_probability_by_key(col("model_version"), models, encoder),
    )


def responses(scored: DataFrame) -> DataFrame:
    """Select the response columns from scored requests and add a ``scored_at`` timestamp."""
    return scored.select(
        *("request_id", "received_at", "user_id", "movie_id"),
        *("engagement_probability", "engagement_prediction", "model_version"),
        current_timestamp().alias("scored_at"),
    )


def compute_daily_disagreement(
    valid: DataFrame, logistic: Model, forest: Model
) -> DataFrame:
    """Compute daily disagreement metrics for two models' predictions on the same requests."""
    encoder = Encoder.covering([logistic.encoder, forest.encoder])
    probabilities = {
        "logistic": predict_probability(logistic, encoder),
        "forest": predict_probability(forest, encoder),
    }
    scored = encoder.encode(valid).withColumns(probabilities)
    logistic_prob = col("logistic")
    forest_prob = col("forest")
    return scored.groupBy(to_date("received_at").alias("request_date")).agg(
        count("*").alias("n_requests"),
        count_if(prediction(logistic_prob) != prediction(forest_prob)).alias(
            "n_disagree"
        ),
        avg(logistic_prob).alias("mean_logistic"),
        avg(forest_prob).alias("mean_forest"),
        avg(F.abs(logistic_prob - forest_prob)).alias("mean_gap"),
    )


def _count_rating_patterns(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, encoder: Encoder
) -> DataFrame:
    """Count matched ratings by distinct combination of features and label, and impute missing years."""
    encoded = encoded_ratings(ratings, movies, users, encoder)
    patterns = stage(encoded.groupBy("engagement", *FEATURE_COLUMNS).count())
    return impute_years(
        patterns, year_statistics(patterns, weight=col("count")).first().median_year
    )


def _compute_model_scores(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, models: Mapping[int, Model]
) -> DataFrame:
    """Evaluate models on ratings pre-aggregated by features and label, so each model scores each combination once."""
    encoder = _build_shared_encoder(models)
    predictions = (
        _count_rating_patterns(ratings, movies, users, encoder)
        .withColumn("model_version", explode(literal_array(models, "bigint")))
        .withColumn(
            "prediction",
            prediction(
                predict_probability_by_key(col("model_version"), models, encoder)
            ),
        )
    )
    return stage(evaluate(predictions, ["model_version"], col("count")))


def evaluate_models(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    batches: Iterable[Mapping[int, Model]],
    types: DataFrame,
) -> DataFrame:
    """Evaluate every model on the matched ratings and flag the one with the highest F1 as ``is_best``.

    Ties go to the random forest, then to the higher version. The model ``batches`` are evaluated sequentially, and
    ``types`` maps each ``model_version`` to its ``model_type``.
    """
    scores = reduce(
        DataFrame.union,
        (_compute_model_scores(ratings, movies, users, models) for models in batches),
    )
    scores = scores.join(types.select("model_version", "model_type"), "model_version")
    sort_key = struct("f1_score", col("model_type") == FOREST, "model_version")
    (best_version,) = scores.agg(max_by("model_version", sort_key)).first()
    return scores.withColumn("is_best", col("model_version") == best_version)


def compute_input_skew(
    valid: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    fill_year: float | None,
    model: Model,
) -> DataFrame:
    """Measure training-serving skew by comparing request inputs with the dimension tables and scoring both.

    Only requests for a known user and movie are included. A movie's missing year falls back to ``fill_year``, then
    to the year in the request.
    """
    movie_dim = movies.select(
        "movie_id",
        genre_list(genre_string()).alias("table_genres"),
        release_year().alias("table_release_year"),
    )
    user_dim = users.select(
        "user_id", *(col(name).alias(f"table_{name}") for name in _PROFILE_COLUMNS)
    )
    normalised = {
        "genres": array_sort(array_distinct("genres")),
        "table_release_year": coalesce(
            "table_release_year", lit(fill_year), "release_year"
        ),
    }
    table_inputs = {name: col(f"table_{name}") for name in _MODEL_INPUTS}
    mismatches = concat_ws(
        "|",
        *(
            when(~equal_null(name, column), name)
            for name, column in table_inputs.items()
        ),
    )
    compared = (
        join_dimensions(valid, movie_dim, user_dim)
        .withColumns(normalised)
        .withColumn("differing", mismatches)
    )
    request_scored = model.encoder.encode(compared).select(
        *compared.columns, model.probability().alias("sent_probability")
    )
    scored = model.encoder.encode(request_scored.withColumns(table_inputs)).withColumn(
        "table_probability", model.probability()
    )
    is_flipped = prediction(col("sent_probability")) != prediction(
        col("table_probability")
    )
    predictions = scored.select(
        "request_id", "differing", "sent_probability", "table_probability"
    )
    return predictions.withColumn("is_flipped", is_flipped)


def compute_serving_accuracy(
    outcomes: DataFrame, stored_models: DataFrame
) -> DataFrame:
    """Compute each stored model's accuracy, with its counts of requests, outcomes and correct predictions."""
    counts = outcomes.groupBy("model_version").agg(
        count("*").alias("n_requests"),
        count("engagement").alias("n_outcomes"),
        count_if(col("engagement") == col("engagement_prediction")).alias("n_correct"),
    )
    return (
        stored_models.select("model_version")
        .join(counts, "model_version", "left")
        .fillna({"n_requests": 0, "n_outcomes": 0, "n_correct": 0})
        .withColumn("accuracy", try_divide("n_correct", "n_outcomes"))
    )
