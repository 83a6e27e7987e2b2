"""Monitoring jobs for the scoring service: live model status, feature drift and training-serving skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    expr,
    input_file_name,
    isnull,
    lit,
    to_date,
    when,
)

from reelcast.config import FOREST
from reelcast.errors import ModelNotFoundError
from reelcast.models.store import ModelStore
from reelcast.operators import feature_statistics, scoring
from reelcast.operators.features import median_year
from reelcast.operators.requests import select_valid_requests, deduplicate_and_validate
from reelcast.sources.scratch import stage
from reelcast.sources.tables import read_dataset, read_table


def live_model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day live model and the valid request count for each day with traffic.

    ``n_refused`` counts valid requests received before any model was loaded. Days without a model are ``not_loaded``.
    """
    store = ModelStore(read_table(spark, data_dir, "stored_models"))
    received_at = col("received_at")
    # Collect the timestamp as a string to avoid conversion through the driver's local time zone.
    (first_loaded_at,) = store.catalogue.agg(F.min("loaded_at").cast("string")).first()
    is_model_loaded = coalesce(
        received_at >= lit(first_loaded_at).cast("timestamp_ntz"), lit(False)
    )
    validated_df = deduplicate_and_validate(read_table(spark, data_dir, "requests"))
    by_day = validated_df.groupBy(to_date(received_at).alias("request_date"))
    count_exprs = count_if("is_valid").alias("n_requests"), count_if(
        col("is_valid") & ~is_model_loaded
    ).alias("n_refused")
    end_of_day = date_add("request_date", 1).cast("timestamp_ntz") - expr(
        "INTERVAL 1 MICROSECOND"
    )
    daily_df = store.with_live_version(stage(by_day.agg(*count_exprs)), end_of_day)
    status = (
        when(isnull("model_version"), "not_loaded")
        .otherwise("loaded")
        .alias("model_status")
    )
    return daily_df.join(store.catalogue, "model_version", "left").select(
        *("request_date", status, "model_version", "model_type", "feature_count"),
        *(col("loaded_at").alias("last_update"), "n_requests", "n_refused"),
    )


def live_model_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current live model's metadata and file path, or raise ``ModelNotFoundError`` if there is none.

    Reads only ``stored_models``, so it works as a health check whether or not a stream is running.
    """
    store = ModelStore(read_table(spark, data_dir, "stored_models"))
    if not (live_entry := store.live_entry()):
        raise ModelNotFoundError("no model is live")
    metadata_df = store.catalogue.filter(
        col("model_version") == live_entry.model_version
    )
    return metadata_df.withColumnRenamed("loaded_at", "last_update").withColumn(
        "location", input_file_name()
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly drift by comparing each feature's mean in valid requests with its training mean.

    ``mean_shift`` is measured in training standard deviations. A large shift indicates that the users or movies being
    scored differ from the training distribution.
    """
    valid_df = select_valid_requests(
        deduplicate_and_validate(read_table(spark, data_dir, "requests"))
    )
    return feature_statistics.compute_monthly_drift(
        valid_df, *read_dataset(spark, data_dir)
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the user and movie attributes in requests with the dimension tables used for training.

    ``differing`` lists the mismatched inputs. The latest stored random forest scores both versions, and ``is_flipped``
    flags requests whose predictions differ. Fails fast if no random forest is stored.
    """
    _, forest = ModelStore(read_table(spark, data_dir, "stored_models")).newest(FOREST)
    ratings, movies, users = read_dataset(spark, data_dir)
    valid_df = stage(
        select_valid_requests(
            deduplicate_and_validate(read_table(spark, data_dir, "requests"))
        )
    )
    return scoring.compute_input_skew(
        valid_df, movies, users, median_year(ratings, movies, users), forest
    )
