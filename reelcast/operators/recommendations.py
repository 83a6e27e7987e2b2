"""Exact top-N unrated movies per user, without a cross join of users and movies.

The logistic regression's log-odds are a user term plus a movie term, so all users share the same movie ranking.
The catalogue is ranked once, and each user is recommended the highest-ranked movies they haven't rated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    get,
    getbit,
    lead,
    least,
    lit,
    sequence,
)

from reelcast.functions.columns import floor_div
from reelcast.functions.ratings import sigmoid
from reelcast.models.model import LogisticModel
from reelcast.operators.features import median_year
from reelcast.operators.joins import lookup_join
from reelcast.operators.ranking import with_row_number
from reelcast.operators.years import imputed_year
from reelcast.sources.scratch import stage

# Number of ranking positions per 64-bit bitmap.
BLOCK_SIZE = 64
NUM_HOT_POSITIONS = 1024


def _rank_movies(
    movies: DataFrame, model: LogisticModel, fill_year: float | None
) -> DataFrame:
    """Rank movies that have a year by descending ``movie_term``, then ascending id, with a 0-based ``place``."""
    encoded = model.encoder.encode_movies(movies).withColumn(
        "release_year", imputed_year(fill_year)
    )
    movie_terms = stage(
        encoded.select("movie_id", model.movie_log_odds().alias("movie_term"))
    ).dropna()
    ranked = with_row_number(movie_terms, [desc("movie_term"), "movie_id"], "place")
    return stage(ranked.withColumn("place", col("place") - 1))


def _first_unrated_positions(
    rated_positions: DataFrame, users: DataFrame, n: int
) -> DataFrame:
    """Return each user's ``n`` lowest 0-based positions (``place``) that aren't among their ``rated_positions``.

    Rated positions are packed into bitmaps, which also deduplicates them and reduces user skew before the shuffle.
    A running count over a user's blocks gives the number of unrated positions before each block, which determines
    the ranks that fall within the block or in the gap before the next one.
    """
    position = col("place")
    block = col("block")
    bits = col("bits")
    rank_no = col("rank_no")
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), (position % BLOCK_SIZE).cast("int")
    )
    rated_masks = rated_positions.filter("user_id IS NOT NULL").select(
        "user_id", floor_div(position, BLOCK_SIZE), bitmask
    )
    first_blocks = users.select("user_id", lit(0).alias("block"), lit(0).alias("bits"))
    blocks = (
        first_blocks.union(rated_masks)
        .groupBy("user_id", "block")
        .agg(bit_or(bits).alias("bits"))
    )

    user_window = Window.partitionBy("user_id").orderBy(block)
    n_rated = F.sum(bit_count(bits)).over(user_window)
    block_counts = blocks.withColumns(
        {"n_taken": n_rated, "next": lead(block).over(user_window)}
    )
    n_unrated_before = block * BLOCK_SIZE - col("n_taken") + bit_count(bits)
    last_rank = least(col("next") * BLOCK_SIZE - col("n_taken"), lit(n))
    unset_bits = F.filter(
        sequence(lit(0), lit(BLOCK_SIZE - 1)), lambda bit_no: getbit(bits, bit_no) == 0
    )
    candidate_blocks = block_counts.filter(n_unrated_before < last_rank).withColumn(
        "free_bits", unset_bits
    )
    ranks = candidate_blocks.withColumn(
        "rank_no", explode(sequence(n_unrated_before + 1, last_rank))
    )
    bitmap_position = block * BLOCK_SIZE + get(
        "free_bits", (rank_no - n_unrated_before - 1).cast("int")
    )
    unrated_position = coalesce(bitmap_position, rank_no - 1 + col("n_taken"))
    return ranks.select("user_id", rank_no.cast("int"), unrated_position.alias("place"))


def top_unrated_movies(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    model: LogisticModel,
    n: int = 10,
) -> DataFrame:
    """Return each user's top ``n`` unrated movies by engagement probability, with a 1-based ``rank_no``."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    ranked = _rank_movies(movies, model, median_year(ratings, movies, users))
    rated_positions = lookup_join(
        ratings, ranked.select("movie_id", "place"), ["movie_id"]
    )
    user_terms = model.encoder.encode_users(users).select(
        "user_id", model.user_log_odds().alias("user_term")
    )
    top_positions = _first_unrated_positions(rated_positions, users, n).join(
        user_terms, "user_id"
    )
    # The highest-ranked positions are hot keys, because nearly every user is recommended some of them.
    recommendations = lookup_join(
        top_positions, ranked, ["place"], is_hot=col("place") < n + NUM_HOT_POSITIONS
    )
    probability = sigmoid(col("movie_term") + col("user_term")).alias(
        "engagement_probability"
    )
    return recommendations.select("user_id", "rank_no", "movie_id", probability)
