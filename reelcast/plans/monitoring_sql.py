"""DuckDB SQL equivalents of the ``monitoring`` jobs."""

from reelcast.plans.shared_sql import (
    VALIDATED_REQUESTS,
    GENRE_NAMES,
    JOINED_RATINGS,
    USER_VALUES,
    newest_version,
    probabilities_cte,
)

LIVE_MODEL_INFO = f"""
WITH {VALIDATED_REQUESTS},
days AS (
    SELECT received_at::DATE AS request_date, count(*) FILTER (status = 'valid') AS n_requests,
           count(*) FILTER (status = 'valid' AND NOT EXISTS (FROM stored_models WHERE loaded_at <= received_at))
               AS n_refused
    FROM checked GROUP BY 1)
SELECT request_date, if(model_version IS NULL, 'not_loaded', 'loaded') AS model_status, model_version, model_type,
       (1 + len(genres) + len(genders) + len(ages) + len(occupations))::INT AS feature_count,
       loaded_at AS last_update, n_requests, n_refused
FROM days LEFT JOIN (SELECT * EXCLUDE (trees) FROM stored_models) ON loaded_at < request_date + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY loaded_at DESC, model_version DESC) = 1"""

_FEATURE_VALUE = """
    CASE attribute_name WHEN 'Year' THEN release_year::DOUBLE
        WHEN 'Genre' THEN list_contains(genres, category)::INT
        WHEN 'Gender' THEN (gender IS NOT DISTINCT FROM category)::INT
        WHEN 'Age' THEN (age::VARCHAR IS NOT DISTINCT FROM category)::INT
        ELSE (occupation IS NOT DISTINCT FROM category)::INT END"""

REQUEST_FEATURE_DRIFT = f"""
WITH {VALIDATED_REQUESTS}, {JOINED_RATINGS}, {USER_VALUES},
features AS (
    SELECT 0 AS feature_no, 'ReleaseYear' AS feature_name, 'Year' AS attribute_name, NULL AS category
    UNION ALL SELECT place::INT, {GENRE_NAMES}[place], 'Genre', {GENRE_NAMES}[place] FROM range(1, 20) genre(place)
    UNION ALL SELECT feature_no, feature_name, attribute_name, category FROM dictionary),
trained AS (
    SELECT feature_no, avg({_FEATURE_VALUE}) AS train_mean, stddev_pop({_FEATURE_VALUE}) AS deviation
    FROM joined, features WHERE release_year IS NOT NULL GROUP BY ALL),
asked AS (
    SELECT date_trunc('month', received_at)::DATE AS request_month, feature_no, feature_name, count(*) AS n_requests,
           avg({_FEATURE_VALUE}) AS request_mean
    FROM valid, features GROUP BY ALL)
SELECT asked.*, train_mean, (request_mean - train_mean) / coalesce(nullif(deviation, 0), 1) AS mean_shift
FROM asked JOIN trained USING (feature_no)"""

TRAINING_SERVING_SKEW = f"""
WITH RECURSIVE {VALIDATED_REQUESTS}, {JOINED_RATINGS},
known AS MATERIALIZED (
    SELECT request_id, u.age, u.gender, u.occupation, d.genres,
           coalesce(known_year, (SELECT median(known_year) FROM joined), v.release_year) AS release_year
    FROM valid v JOIN users u USING (user_id) JOIN movie_details d USING (movie_id)),
inputs AS (
    SELECT 'sent ' || request_id AS id, age, gender, occupation, genres, release_year FROM valid
    UNION ALL SELECT 'known ' || request_id, age, gender, occupation, genres, release_year FROM known),
{probabilities_cte(f"SELECT *, {newest_version('RandomForestClassifier')} AS model_version FROM inputs")}
SELECT request_id,
       concat_ws('|', if(v.age = k.age, NULL, 'age'), if(v.gender = k.gender, NULL, 'gender'),
                 if(v.occupation = k.occupation, NULL, 'occupation'),
                 if(list_has_all(v.genres, k.genres) AND list_has_all(k.genres, v.genres), NULL, 'genres'),
                 if(v.release_year = k.release_year, NULL, 'release_year')) AS differing,
       s.probability AS sent_probability, t.probability AS table_probability,
       (s.probability > 0.5) != (t.probability > 0.5) AS is_flipped
FROM valid v JOIN known k USING (request_id)
JOIN probabilities s ON s.id = 'sent ' || request_id JOIN probabilities t ON t.id = 'known ' || request_id"""
