"""Upsert incoming ratings and profiles into the main tables.

Conflicts are resolved by row values, never by arrival order, so applying deliveries is order-independent
and idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from reelcast.operators.ranking import max_row_per_key
from reelcast.sources.delimited import bad_lines, format_rating_line
from reelcast.sources.layouts import RATING_FILE

PROFILE_COLUMNS = ("age", "gender", "occupation", "zip_code")


def get_ratings_to_upsert(
    ratings: DataFrame, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return rows of ``ratings`` or ``incoming`` that are new or supersede ``existing`` for their user and movie.

    Precedence is latest ``rated_at``, then deliveries over the rating table, then highest delivery id and line number.
    """
    key = ["user_id", "movie_id"]
    candidates = (
        ratings.unionByName(incoming, allowMissingColumns=True)
        .select(*existing.columns)
        .dropna(subset=key)
    )
    combined = candidates.withColumn("is_stored", lit(False)).union(
        existing.withColumn("is_stored", lit(True))
    )
    latest = max_row_per_key(
        combined, key, ["rated_at", "delivery_id", "line_no", "is_stored"]
    )
    return latest.filter("NOT is_stored").drop("is_stored")


def get_rejected_ratings(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return malformed incoming ``lines``, plus any lines and ``ratings`` rows missing a user or movie id."""
    has_empty_id = col("line").rlike(r"\A(?:[^\t]*\t)?\t")
    lines_without_id = lines.filter(has_empty_id & col("is_good"))
    rows_without_id = ratings.filter("user_id IS NULL OR movie_id IS NULL")
    return (
        bad_lines(lines, RATING_FILE)
        .select("delivery_id", "line_no", "raw_line", "reason")
        .union(
            lines_without_id.select("delivery_id", "line_no", "line", lit("missing_id"))
        )
        .union(
            rows_without_id.select(
                lit(None), "line_no", format_rating_line(), lit("missing_id")
            )
        )
    )


def get_latest_profiles(
    users: DataFrame, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return each user's latest delivered profile by file time, delivery id and line, falling back to ``users``."""
    candidates = (
        existing.filter("delivery_id IS NOT NULL")
        .unionByName(incoming.filter("user_id IS NOT NULL").select(*existing.columns))
        .unionByName(users, allowMissingColumns=True)
    )
    return max_row_per_key(
        candidates, ["user_id"], ["modified_at", "delivery_id", "line_no"]
    )


def classify_profile_changes(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each profile with ``users`` and set ``change_type`` to ``inserted``, ``updated`` or ``unchanged``."""
    profile = struct(*PROFILE_COLUMNS)
    change_type = (
        when(isnull("before"), "inserted")
        .when(col("before") == profile, "unchanged")
        .otherwise("updated")
    )
    joined = profiles.join(
        users.select("user_id", profile.alias("before")), "user_id", "left"
    )
    return joined.select("user_id", *PROFILE_COLUMNS, change_type.alias("change_type"))
