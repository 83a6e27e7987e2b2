"""Scoring requests: strict validation of their JSON bodies, and matching to subsequent ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    json_object_keys,
    when,
)

from reelcast.functions import strict_json
from reelcast.functions.columns import literal_array, named_struct, explode_structs
from reelcast.functions.ratings import engagement
from reelcast.functions.time import SECONDS_PER_DAY, unix_seconds
from reelcast.models.encoder import Encoder
from reelcast.operators.joins import forward_asof_join

OUTCOME_HORIZON_SECONDS = 7 * SECONDS_PER_DAY

# Request fields and their types, in the order in which validation errors are reported.
REQUEST_FIELDS = {
    "user_id": strict_json.INTEGER,
    "movie_id": strict_json.INTEGER,
    "age": strict_json.INTEGER,
    "gender": strict_json.STRING,
    "occupation": strict_json.STRING,
    "genres": strict_json.STRINGS,
    "release_year": strict_json.INTEGER,
}


def validate(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into typed columns and add ``is_valid``, ``status`` and ``bad_field`` (the first invalid field).

    The status is ``valid``, ``not_an_object`` (anything but a single strict JSON object), ``missing`` or
    ``wrong_type``. An integer may be sent as ``25``, ``25.0`` or ``"25"``; no other type coercion is applied.
    """
    body = col("body")
    is_object = isnotnull("sent")
    bad_field = col("bad_field")
    first_invalid_field = coalesce(
        *(when(isnull(name), name) for name in REQUEST_FIELDS)
    )
    status = (
        when(~is_object, "not_an_object")
        .when(bad_field.isNull(), "valid")
        .when(array_contains(json_object_keys(body), bad_field), "wrong_type")
        .otherwise("missing")
    )
    # Predicate pushdown inlines a column's expression into every filter, which would parse each body several times.
    # Wrapping the expression in a generator prevents this.
    parsed_body = explode(array(strict_json.parse_object(body, REQUEST_FIELDS)))
    return (
        requests.withColumn("sent", parsed_body)
        .select("*", "sent.*")
        .withColumn("bad_field", when(is_object, first_invalid_field))
        .withColumns({"is_valid": is_object & bad_field.isNull(), "status": status})
        .drop("sent")
    )


def deduplicate_and_validate(requests: DataFrame) -> DataFrame:
    """Deduplicate and validate requests. Redeliveries are exact duplicates, so they are combined before the shuffle."""
    return validate(requests.distinct())


def select_valid_requests(validated: DataFrame) -> DataFrame:
    """Return the valid requests with their typed fields."""
    return validated.filter("is_valid").select(
        "request_id", "received_at", *REQUEST_FIELDS
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their raw body and rejection reason."""
    return validated.filter("NOT is_valid").select(
        "request_id", "received_at", "body", "status", "bad_field"
    )


def find_unseen_values(valid: DataFrame, encoder: Encoder) -> DataFrame:
    """Return out-of-vocabulary values in valid requests, with request counts and first and last seen timestamps."""
    observed = {
        name: array(col(name).cast("string")) for name in encoder.categories
    } | {"genres": col("genres")}
    vocab = encoder.categories | {"genres": encoder.genres}
    fields = (
        named_struct(
            field_name=name,
            unseen=array_except(observed[name], literal_array(vocab[name])),
        )
        for name in observed
    )
    unseen_values = valid.select("received_at", explode_structs(fields)).withColumn(
        "field_value", explode("unseen")
    )
    return unseen_values.groupBy("field_name", "field_value").agg(
        count("*").alias("n_requests"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def with_outcomes(
    valid: DataFrame,
    ratings: DataFrame,
    horizon: int = OUTCOME_HORIZON_SECONDS,
    is_hot: Column | None = None,
) -> DataFrame:
    """As-of join each request to the next rating for the same user and movie within ``horizon`` seconds.

    The new columns ``line_no``, ``delay_seconds`` and ``engagement`` are null if no rating matches.
    ``valid`` is scanned several times, so it should be materialised. ``is_hot`` is a predicate for the skewed
    (user, movie) keys; passing it skips the scan of ``ratings`` that detects them.
    """
    requests = valid.withColumn("second", unix_seconds(col("received_at")))
    rating_order = ["rated_at", "line_no", "rating"]
    matched = forward_asof_join(
        requests,
        ratings,
        ["user_id", "movie_id"],
        "second",
        rating_order,
        horizon,
        is_hot,
    )
    return matched.select("*", "event.*").select(
        *valid.columns,
        "line_no",
        (col("rated_at") - col("second")).alias("delay_seconds"),
        when(isnotnull("event"), engagement()).alias("engagement"),
    )
