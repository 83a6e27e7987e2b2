"""DuckDB SQL equivalents of the ``features`` jobs."""

from reelcast.plans.shared_sql import (
    GENRE_NAMES,
    JOINED_RATINGS,
    MOVIE_DETAILS,
    USER_VALUES,
)

_GENRE_FEATURES = f"""
    SELECT place::INT AS feature_no, {GENRE_NAMES}[place] AS feature_name FROM range(1, 20) places(place)"""

BUILD_FEATURE_TABLE = f"""
WITH {JOINED_RATINGS}, {USER_VALUES}
SELECT line_no, user_id, movie_id, engagement, release_year,
       array_to_string(list_transform({GENRE_NAMES}, lambda name: list_contains(genres, name)::INT), '') AS genre_flags,
       numbers[1] AS gender_feature, numbers[2] AS age_feature, numbers[3] AS occupation_feature
FROM joined JOIN (SELECT user_id, list(feature_no ORDER BY feature_no) AS numbers FROM user_features GROUP BY ALL)
    USING (user_id)
WHERE release_year IS NOT NULL"""

MOVIE_GENRE_STRINGS = f"""
WITH {MOVIE_DETAILS}
SELECT movie_id, title, coalesce(array_to_string(m.genres, '|'), '') AS genres, len(m.genres)::INT AS n_genres
FROM movie_details m"""

MOVIE_RELEASE_YEARS = f"""
WITH {MOVIE_DETAILS}
SELECT movie_id, known_year AS release_year,
       CASE WHEN coalesce(release_date, '') = '' THEN 'missing' WHEN known_year IS NULL THEN 'malformed' ELSE 'ok' END
           AS date_status
FROM movie_details"""

MERGE_RATINGS = f"""
WITH {JOINED_RATINGS}
SELECT line_no, user_id, movie_id, rating, engagement, title, coalesce(array_to_string(genres, '|'), '') AS genres,
       age, gender, occupation, zip_code, release_year, known_year IS NULL AS year_filled
FROM joined"""

UNMATCHED_RATINGS = """
SELECT line_no, r.user_id, r.movie_id,
       CASE WHEN r.user_id IS NULL THEN 'null_id' WHEN u.user_id IS NULL THEN 'unknown' ELSE 'ok' END AS user_status,
       CASE WHEN r.movie_id IS NULL THEN 'null_id' WHEN m.movie_id IS NULL THEN 'unknown' ELSE 'ok' END AS movie_status
FROM ratings r LEFT JOIN users u ON r.user_id = u.user_id LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE u.user_id IS NULL OR m.movie_id IS NULL"""

CATEGORY_DICTIONARY = f"""
WITH {USER_VALUES}
SELECT attribute_name, category_no, category, n_users FROM dictionary"""

FEATURE_SIGNATURE = f"""
WITH {USER_VALUES}
SELECT 0 AS feature_no, 'ReleaseYear' AS feature_name, 'double' AS feature_type
UNION ALL SELECT *, 'long' FROM ({_GENRE_FEATURES})
UNION ALL SELECT feature_no, feature_name, 'double' FROM dictionary"""

SCALE_RELEASE_YEAR = f"""
WITH {JOINED_RATINGS}
SELECT line_no, release_year, year_mean, year_scale, (release_year - year_mean) / year_scale AS year_scaled
FROM joined,
     (SELECT avg(release_year) AS year_mean, coalesce(nullif(stddev_pop(release_year), 0), 1) AS year_scale FROM joined)
WHERE release_year IS NOT NULL"""

FEATURE_ENGAGEMENT_RATES = f"""
WITH {JOINED_RATINGS}, {USER_VALUES},
set_features AS (
    SELECT list_position({GENRE_NAMES}, unnest(genres)) AS feature_no, engagement FROM joined
    UNION ALL SELECT feature_no, engagement FROM joined JOIN user_features USING (user_id))
SELECT feature_no, feature_name, count(engagement) AS n_rows, count(*) FILTER (engagement = 1) AS n_engaged,
       avg(engagement) AS engaged_share
FROM ({_GENRE_FEATURES} UNION ALL SELECT feature_no, feature_name FROM dictionary)
LEFT JOIN set_features USING (feature_no)
GROUP BY ALL"""
