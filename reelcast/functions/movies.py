"""Column expressions for movie genres and release years."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    equal_null,
    lit,
    split,
    try_to_date,
    when,
)

from reelcast.functions.columns import regex_fullmatch

# The standard genres and their flag columns, in the order of the movie file.
GENRE_COLUMNS = {
    "unknown": "genre_unknown",
    "Action": "genre_action",
    "Adventure": "genre_adventure",
    "Animation": "genre_animation",
    "Children's": "genre_childrens",
    "Comedy": "genre_comedy",
    "Crime": "genre_crime",
    "Documentary": "genre_documentary",
    "Drama": "genre_drama",
    "Fantasy": "genre_fantasy",
    "Film-Noir": "genre_film_noir",
    "Horror": "genre_horror",
    "Musical": "genre_musical",
    "Mystery": "genre_mystery",
    "Romance": "genre_romance",
    "Sci-Fi": "genre_sci_fi",
    "Thriller": "genre_thriller",
    "War": "genre_war",
    "Western": "genre_western",
}

# Feature order is by code point, which puts "unknown" last.
GENRES = tuple(sorted(GENRE_COLUMNS))


def has_genre(genre: str) -> Column:
    """Check whether a movie's flag for ``genre`` equals 1. Always false for non-standard genres."""
    return (
        equal_null(GENRE_COLUMNS[genre], lit(1))
        if genre in GENRE_COLUMNS
        else lit(False)
    )


def genre_string() -> Column:
    """Join a movie's genre names with ``|`` in feature order. The string is empty if it has no genres."""
    return concat_ws("|", *(when(has_genre(genre), genre) for genre in GENRES))


def genre_list(delimited_genres: Column | str) -> Column:
    """Split a pipe-delimited genre string into an array of names."""
    return array_remove(split(delimited_genres, r"\|"), "")


def genre_flags(genres: Sequence[str] = GENRES) -> Column:
    """Multi-hot encode ``genres`` as a bit string: ``1`` if the movie has that genre, else ``0``."""
    return concat_ws(
        "", *(when(has_genre(genre), "1").otherwise("0") for genre in genres)
    )


def release_year() -> Column:
    """Parse the year from a ``release_date`` such as ``07-Mar-1994`` or ``7-mar-1994``; null for invalid dates."""
    date = col("release_date")
    has_valid_format = regex_fullmatch(date, "[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}")
    return when(has_valid_format, F.year(try_to_date(date, "d-MMM-yyyy")))


def date_status(year: Column) -> Column:
    """Classify ``release_date`` as ``ok``, ``missing`` or ``malformed``, given its parsed year."""
    return (
        when(year.isNotNull(), "ok")
        .when(col("release_date") != "", "malformed")
        .otherwise("missing")
    )
