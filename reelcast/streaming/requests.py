"""Request stream monitoring: daily counts, and matching requests to subsequent ratings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    greatest,
    least,
    lit,
    to_date,
    when,
)

from reelcast.frames import run_concurrently
from reelcast.functions.columns import floor_div, named_struct, explode_structs
from reelcast.functions.time import unix_seconds
from reelcast.operators.joins import (
    fits_broadcast,
    frequent_key_hashes,
    is_frequent_or_hot,
    lookup_join,
)
from reelcast.operators.requests import (
    OUTCOME_HORIZON_SECONDS,
    select_valid_requests,
    validate,
    with_outcomes,
)
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.scratch import stage_with_summary
from reelcast.sources.sinks import output_folder
from reelcast.sources.storage import Location
from reelcast.sources.tables import stream_table
from reelcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_location,
    deduplicate_stream,
    upsert_aggregates,
    run_stream,
)

OUTCOMES_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, line_no bigint, delay_seconds bigint, engagement int"

# The last week of year 9999. Later or pre-1970 timestamps are invalid and are clamped to the boundary weeks.
_MAX_WEEK = 253_402_300_800 // OUTCOME_HORIZON_SECONDS


def stream_request_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert exact daily counts of rows, distinct requests, rejections and distinct users into ``daily_requests``.

    Streaming aggregations don't support distinct counts, so values are deduplicated first and then counted.
    """
    requests = stream_table(spark, data_dir, "requests", pace.files_per_batch)
    dated_requests = requests.withColumn("request_date", to_date("received_at"))
    is_valid, kind = col("is_valid"), col("kind")
    request_key = named_struct(
        kind=when(is_valid, "valid").otherwise("rejected"), id=col("request_id")
    )
    user_key = when(is_valid, named_struct(kind="user", id=col("user_id")))
    daily_keys = (
        validate(dated_requests)
        .select("request_date", explode_structs([request_key, user_key]))
        .dropna()
    )
    daily_counts = (
        deduplicate_stream(daily_keys, daily_keys.columns)
        .select("request_date", "kind")
        .union(dated_requests.select("request_date", lit("row")))
        .groupBy("request_date")
        .agg(
            count_if(kind == "row").alias("n_rows"),
            count_if(kind.isin("valid", "rejected")).alias("n_requests"),
            count_if(kind == "valid").alias("n_valid"),
            count_if(kind == "rejected").alias("n_rejected"),
            count_if(kind == "user").alias("n_users"),
        )
    )
    return upsert_aggregates(
        daily_counts,
        ["request_date"],
        output_folder(spark, output_dir) / "daily_requests",
        pace,
    )


def _find_affected_requests(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return requests whose outcome ``ratings`` may change, based on each user-movie pair's rating time range."""
    join_keys = ["user_id", "movie_id"]
    received_seconds = unix_seconds(col("received_at"))
    time_ranges = ratings.groupBy(join_keys).agg(
        F.min("rated_at").alias("first_rated"), F.max("rated_at").alias("last_rated")
    )
    overlaps_horizon = (received_seconds <= col("last_rated")) & (
        received_seconds + OUTCOME_HORIZON_SECONDS >= col("first_rated")
    )
    return (
        lookup_join(requests, time_ranges, join_keys)
        .filter(overlaps_horizon)
        .select(*requests.columns)
    )


class _WeekPartitionedLog:
    """An append-only Parquet log of processed rows, partitioned by the week of ``epoch_seconds``.

    A batch replayed after a restart is appended twice, but the duplicates don't affect request outcomes.
    """

    def __init__(self, folder: Location, epoch_seconds: Column):
        self._folder = folder
        self._week = greatest(
            lit(0),
            least(floor_div(epoch_seconds, OUTCOME_HORIZON_SECONDS), lit(_MAX_WEEK)),
        )
        self.distinct_weeks = collect_set(when(epoch_seconds.isNotNull(), self._week))

    def append(self, df: DataFrame) -> None:
        rebalanced = df.withColumn("week", self._week).hint("rebalance", "week")
        rebalanced.write.partitionBy("week").parquet(self._folder.path, mode="append")

    @staticmethod
    def weeks_of(summary: Mapping, offsets: Iterable[int]) -> set[int]:
        """Return the weeks in ``summary["weeks"]`` shifted by each of ``offsets``."""
        return {week + offset for offset in offsets for week in summary["weeks"]}

    def read(self, weeks: Iterable[int], like: DataFrame) -> DataFrame:
        """Read the given week partitions with the schema of ``like``, without listing any other partitions."""
        paths = [
            partition_dir.path
            for week in weeks
            if (partition_dir := self._folder / f"week={week}").exists()
        ]
        return (
            like.sparkSession.read.schema(like.schema).parquet(*paths)
            if paths
            else like.limit(0)
        )


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match each valid request to its user-movie pair's first rating within the next week, in ``request_outcomes``.

    Either side may arrive first or late, and a late rating can replace an outcome. A stream-stream join would need
    unbounded state and emit every match. Instead, both streams are partitioned by week in ``seen_requests`` and
    ``seen_ratings``, and each micro-batch reads only its own and adjacent weeks to recompute the affected requests.
    """
    requests = stream_table(spark, data_dir, "requests", pace.files_per_batch)
    ratings = stream_table(spark, data_dir, "ratings", pace.files_per_batch)
    valid_requests = select_valid_requests(validate(requests)).select(
        "request_id", "received_at", "user_id", "movie_id"
    )
    events = valid_requests.unionByName(
        ratings.dropna(subset=["user_id", "movie_id", "rated_at"]),
        allowMissingColumns=True,
    )
    output = output_folder(spark, output_dir)
    seen_requests = _WeekPartitionedLog(
        output / "seen_requests", unix_seconds(col("received_at"))
    )
    seen_ratings = _WeekPartitionedLog(output / "seen_ratings", col("rated_at"))
    outcomes = CommitTable(
        output / "request_outcomes", OUTCOMES_SCHEMA, key=["request_id"]
    )
    join_keys = ["user_id", "movie_id"]

    def upsert_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        staged_batch, batch_summary = stage_with_summary(
            batch_df,
            weeks=seen_ratings.distinct_weeks,
            pairs=frequent_key_hashes(batch_df, join_keys),
        )
        new_requests = staged_batch.filter("request_id IS NOT NULL").select(
            *valid_requests.columns
        )
        new_ratings = staged_batch.filter("rated_at IS NOT NULL").select(
            *ratings.columns
        )
        prior_requests = seen_requests.read(
            seen_ratings.weeks_of(batch_summary, (-1, 0)), like=new_requests
        )
        affected_requests, affected_summary = stage_with_summary(
            new_requests.union(
                _find_affected_requests(prior_requests, new_ratings)
            ).distinct(),
            weeks=seen_requests.distinct_weeks,
        )
        prior_ratings = seen_ratings.read(
            seen_requests.weeks_of(affected_summary, (0, 1)), like=new_ratings
        )
        # Key skew only matters when the requests' join keys are too large to broadcast.
        needs_shuffle = not fits_broadcast(affected_requests.select(join_keys))
        is_hot = (
            is_frequent_or_hot(batch_summary["pairs"], prior_ratings, join_keys)
            if needs_shuffle
            else None
        )
        labelled_requests = with_outcomes(
            affected_requests, new_ratings.union(prior_ratings), is_hot=is_hot
        )
        run_concurrently(
            spark,
            lambda: outcomes.commit(
                labelled_requests.filter("line_no IS NOT NULL"), batch_id
            ),
            lambda: seen_requests.append(new_requests),
            lambda: seen_ratings.append(new_ratings),
        )

    run_stream(events, upsert_outcomes, checkpoint_location(outcomes), pace)
    return outcomes.read()
