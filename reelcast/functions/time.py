"""UTC date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    hour,
    minute,
    second,
    to_date,
    unix_date,
)

from reelcast.functions.columns import floor_div

SECONDS_PER_DAY = 86_400


def utc_date(unix_millis: Column) -> Column:
    return date_from_unix_date(
        floor_div(unix_millis, 1000 * SECONDS_PER_DAY).try_cast("int")
    )


def unix_seconds(timestamp: Column) -> Column:
    """Convert a timezone-naive UTC timestamp to Unix epoch seconds, rounded down."""
    days = unix_date(to_date(timestamp)).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def now_millis() -> Column:
    return F.unix_millis(current_timestamp())
