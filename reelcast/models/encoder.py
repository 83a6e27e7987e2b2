"""Fitted preprocessing state shared by training and scoring.

Encoded rows are sparse: a year, one character per genre in ``genre_flags``, and the indices of the three active
one-hot user features. This keeps rows compact regardless of the number of features.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    conv,
    equal_null,
    getbit,
    lit,
    nullifzero,
    octet_length,
    substring,
    when,
    zeroifnull,
)

from reelcast.errors import SizeLimitExceededError
from reelcast.frames import create_small_dataframe
from reelcast.functions.columns import literal_array, total
from reelcast.functions.movies import GENRES, genre_flags, release_year
from reelcast.functions.users import (
    NULL_CATEGORY,
    USER_ATTRIBUTES,
    explode_user_categories,
)

# Encodings are part of the model, which every task holds in memory. This limit allows a few million categories.
MAX_ENCODING_BYTES = 1 << 28
BYTES_PER_VALUE = 32
# Larger vocabularies use a broadcast join instead of a per-row array search.
MAX_VALUES_SEARCHED = 512
FLAGS_PER_NUMBER = 60

YEAR_FEATURE = "ReleaseYear"
USER_FEATURES = tuple(f"{column}_feature" for column in USER_ATTRIBUTES)
INDICATOR_COLUMNS = ("genre_flags", *USER_FEATURES)
FEATURE_COLUMNS = ("release_year", *INDICATOR_COLUMNS)


@dataclass(frozen=True)
class Encoder:
    """Feature encoder. Index 0 is the standardised year, followed by genres, genders, ages and occupations.

    A vocabulary may include None to treat nulls as a category. Unknown values activate no feature.
    """

    genres: tuple[str, ...]
    genders: tuple[str | None, ...]
    ages: tuple[int | None, ...]
    occupations: tuple[str | None, ...]
    year_mean: float = 0.0
    year_scale: float = 1.0

    @classmethod
    def fit(cls, users: DataFrame) -> "Encoder":
        """Fit an encoder on the standard genres and distinct user attribute values. The year scaler is not fitted."""
        return cls.from_dictionary(users.select(explode_user_categories()).distinct())

    @classmethod
    def from_dictionary(cls, dictionary_df: DataFrame) -> "Encoder":
        """Build an encoder from ``attribute_name`` and ``category`` rows, sorting categories ascending, nulls last."""
        categories_df = dictionary_df.select("attribute_name", "category")
        if (
            len(category_rows := categories_df.take(MAX_VALUES_SEARCHED + 1))
            > MAX_VALUES_SEARCHED
        ):
            (n_bytes,) = categories_df.agg(
                total(octet_length("category") + BYTES_PER_VALUE)
            ).first()
            if n_bytes > MAX_ENCODING_BYTES:
                raise SizeLimitExceededError(
                    f"the encodings need over {MAX_ENCODING_BYTES} bytes, too many for one model"
                )
            category_rows = categories_df.collect()

        def build_vocabulary(column: str, parse: type) -> tuple:
            raw_values = [
                category
                for attribute, category in category_rows
                if attribute == USER_ATTRIBUTES[column]
            ]
            values = sorted(
                parse(raw_value) for raw_value in raw_values if raw_value is not None
            )
            return (*values, None) if None in raw_values else tuple(values)

        return cls(
            GENRES,
            build_vocabulary("gender", str),
            build_vocabulary("age", int),
            build_vocabulary("occupation", str),
        )

    @classmethod
    def from_fields(cls, record: Mapping) -> "Encoder":
        """Restore an encoder from a saved record, ignoring any extra fields."""
        values = (record[field.name] for field in fields(cls))
        return cls(
            *(tuple(value) if isinstance(value, list) else value for value in values)
        )

    @classmethod
    def covering(cls, encoders: Sequence["Encoder"]) -> "Encoder":
        """Merge the vocabularies of ``encoders`` so that rows can be encoded once for several models."""

        def merge_vocabularies(field_name: str) -> tuple:
            return tuple(
                dict.fromkeys(
                    value
                    for encoder in encoders
                    for value in getattr(encoder, field_name)
                )
            )

        return cls(
            merge_vocabularies("genres"),
            merge_vocabularies("genders"),
            merge_vocabularies("ages"),
            merge_vocabularies("occupations"),
        )

    def _indicators(self) -> list[tuple[int, object]]:
        """Return the vocabulary index and category of each binary feature, in feature order."""
        vocabularies = (self.genres, self.genders, self.ages, self.occupations)
        return [
            (vocabulary_idx, value)
            for vocabulary_idx, values in enumerate(vocabularies)
            for value in values
        ]

    def numbers_of(self, other: "Encoder") -> list[int]:
        """Map each feature of ``other`` to its index in this encoder, or to 0 if it is absent."""
        index_by_indicator = {
            indicator: index for index, indicator in enumerate(self._indicators(), 1)
        }
        return [
            0,
            *(
                index_by_indicator.get(indicator, 0)
                for indicator in other._indicators()
            ),
        ]

    def with_scaler(self, year_mean: float, year_scale: float) -> "Encoder":
        return replace(self, year_mean=year_mean, year_scale=year_scale)

    def with_scaler_of(self, other: "Encoder") -> "Encoder":
        return self.with_scaler(other.year_mean, other.year_scale)

    def without_missing(self) -> "Encoder":
        """Return a copy without null categories, so that missing values activate no feature."""
        non_null_categories = (
            tuple(value for value in values if value is not None)
            for values in self.categories.values()
        )
        return Encoder(self.genres, *non_null_categories).with_scaler_of(self)

    @property
    def categories(self) -> dict[str, tuple]:
        return dict(zip(USER_ATTRIBUTES, (self.genders, self.ages, self.occupations)))

    @property
    def user_feature_numbers(self) -> dict[str, range]:
        """The feature index range for each of the three user feature columns."""
        index_ranges, start = {}, 1 + len(self.genres)
        for name, values in zip(USER_FEATURES, self.categories.values()):
            index_ranges[name] = range(start, start + len(values))
            start += len(values)
        return index_ranges

    @property
    def feature_names(self) -> list[str]:
        user_feature_names = (
            f"{USER_ATTRIBUTES[column]}_{NULL_CATEGORY if value is None else value}"
            for column, values in self.categories.items()
            for value in values
        )
        return [YEAR_FEATURE, *self.genres, *user_feature_names]

    @property
    def n_features(self) -> int:
        return 1 + len(self.genres) + sum(map(len, self.categories.values()))

    @property
    def signature(self) -> list[dict]:
        """The index, name and type of every input feature, in order."""
        types = dict.fromkeys(range(1, 1 + len(self.genres)), "long")
        return [
            {
                "feature_no": index,
                "feature_name": name,
                "feature_type": types.get(index, "double"),
                "required": True,
            }
            for index, name in enumerate(self.feature_names)
        ]

    def _with_user_features(self, df: DataFrame) -> DataFrame:
        for (column, values), (name, indices) in zip(
            self.categories.items(), self.user_feature_numbers.items()
        ):
            data_type = "bigint" if column == "age" else "string"
            if len(values) > MAX_VALUES_SEARCHED:
                entries = (
                    {"known": value, name: index}
                    for value, index in zip(values, indices)
                )
                lookup_df = broadcast(
                    create_small_dataframe(
                        df.sparkSession, entries, f"known {data_type}, {name} int"
                    )
                )
                df = df.join(lookup_df, equal_null(column, "known"), "left").drop(
                    "known"
                )
                continue
            position = array_position(literal_array(values, data_type), col(column))
            if None in values:
                position = coalesce(position, lit(values.index(None) + 1))
            df = df.withColumn(
                name, (nullifzero(position) + (indices.start - 1)).cast("int")
            )
        return df

    def encode_users(self, users: DataFrame) -> DataFrame:
        """Encode each user as three feature indices, with null for unknown categories."""
        return self._with_user_features(users).select("user_id", *USER_FEATURES)

    def encode_movies(self, movies: DataFrame) -> DataFrame:
        """Encode each movie's year and genres. ``release_year`` is null if the date is missing or malformed."""
        features = {
            "release_year": release_year().cast("double"),
            "genre_flags": genre_flags(self.genres),
        }
        return movies.withColumns(features).select("movie_id", *features)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add indicator columns derived from ``genres`` (an array), ``gender``, ``age`` and ``occupation``."""
        flags = (
            when(array_contains("genres", genre), "1").otherwise("0")
            for genre in self.genres
        )
        return self._with_user_features(
            df.withColumn("genre_flags", concat_ws("", *flags))
        )

    def scale[Years](self, years: Years) -> Years:
        """Standardise years given as a scalar, array or column."""
        return (years - self.year_mean) / self.year_scale

    def year_scaled(self) -> Column:
        return self.scale(col("release_year"))

    def genre_features(self) -> dict[int, Column]:
        """Return a 0/1 column per genre, keyed by feature index. Flags are parsed as bitmasks for speed."""
        features = {}
        for indices in batched(range(1, 1 + len(self.genres)), FLAGS_PER_NUMBER):
            bits = conv(substring("genre_flags", indices[0], len(indices)), 2, 10).cast(
                "bigint"
            )
            features |= {
                index: getbit(bits, lit(indices[-1] - index)) for index in indices
            }
        return features

    def set_features(self) -> Column:
        """Return the indices of an encoded row's active binary features, in ascending order."""
        genre_indices = (flag * index for index, flag in self.genre_features().items())
        return array_remove(array(*genre_indices, *map(zeroifnull, USER_FEATURES)), 0)

    def feature_values(self) -> list[Column]:
        """Return one column per feature, matching the order and types of the signature."""
        values = [
            self.year_scaled(),
            *(flag.cast("long") for flag in self.genre_features().values()),
        ]
        for name, indices in self.user_feature_numbers.items():
            values += [equal_null(name, lit(index)).cast("double") for index in indices]
        return values

    def dense(self, row: Row) -> list[float]:
        """Convert one collected row to a dense feature vector, equivalent to ``feature_values``."""
        active_indices = {row[name] for name in USER_FEATURES}
        user_features = (
            float(index in active_indices)
            for index in range(1 + len(self.genres), self.n_features)
        )
        return [
            self.scale(row.release_year),
            *map(float, row.genre_flags),
            *user_features,
        ]
