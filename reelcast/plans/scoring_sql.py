"""DuckDB reference queries for the ``scoring`` jobs."""

from reelcast.plans.shared_sql import (
    VALIDATED_REQUESTS,
    ENCODED_BY_MODEL,
    JOINED_RATINGS,
    LIVE_MODELS,
    LATEST_MODEL,
    REQUEST_OUTCOMES,
    newest_version,
    probabilities_cte,
    scores,
)

_LATEST_FOREST_VERSION = newest_version("RandomForestClassifier")
_LATEST_LOGISTIC_VERSION = newest_version("LogisticRegression")

VALIDATE_REQUESTS = (
    f"WITH {VALIDATED_REQUESTS} SELECT request_id, status, bad_field FROM checked"
)

FOREST_RESPONSES = f"""
WITH RECURSIVE {VALIDATED_REQUESTS},
{probabilities_cte(f"SELECT *, request_id AS id, {_LATEST_FOREST_VERSION} AS model_version FROM valid")}
SELECT request_id, received_at, user_id, movie_id, probability AS engagement_probability,
       (probability > 0.5)::INT AS engagement_prediction, model_version
FROM valid JOIN probabilities ON id = request_id"""

SCORE_REQUESTS = f"SELECT * EXCLUDE (received_at) FROM ({FOREST_RESPONSES})"

ENCODE_REQUESTS = f"""
WITH {VALIDATED_REQUESTS}
SELECT request_id, (release_year - year_mean) / year_scale AS year_scaled, {ENCODED_BY_MODEL}
FROM valid i, {LATEST_MODEL} m"""

UNSEEN_REQUEST_VALUES = f"""
WITH {VALIDATED_REQUESTS},
model AS {LATEST_MODEL},
unseen AS (
    SELECT request_id, received_at, 'gender' AS field_name, gender AS field_value
    FROM valid, model WHERE NOT list_contains(genders, gender)
    UNION SELECT request_id, received_at, 'age', age::VARCHAR FROM valid, model WHERE NOT list_contains(ages, age)
    UNION SELECT request_id, received_at, 'occupation', occupation
    FROM valid, model WHERE NOT list_contains(occupations, occupation)
    UNION SELECT request_id, received_at, 'genres', genre
    FROM (SELECT request_id, received_at, unnest(genres) AS genre FROM valid), model
    WHERE NOT list_contains(genres, genre))
SELECT field_name, field_value, count(*) AS n_requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM unseen GROUP BY ALL"""

COMPARE_MODELS_ON_REQUESTS = f"""
WITH RECURSIVE {VALIDATED_REQUESTS},
asked AS (SELECT *, request_id AS id, unnest([{_LATEST_LOGISTIC_VERSION}, {_LATEST_FOREST_VERSION}]) AS model_version FROM valid),
{probabilities_cte("FROM asked")},
answers AS (
    SELECT id AS request_id, max(probability) FILTER (model_version = {_LATEST_LOGISTIC_VERSION}) AS logistic,
           max(probability) FILTER (model_version = {_LATEST_FOREST_VERSION}) AS forest
    FROM probabilities GROUP BY id)
SELECT received_at::DATE AS request_date, count(*) AS n_requests,
       count(*) FILTER ((logistic > 0.5) != (forest > 0.5)) AS n_disagree,
       avg(logistic) AS mean_logistic, avg(forest) AS mean_forest, avg(abs(logistic - forest)) AS mean_gap
FROM valid JOIN answers USING (request_id) GROUP BY ALL"""

EVALUATE_STORED_MODELS = f"""
WITH RECURSIVE {JOINED_RATINGS},
asked AS (SELECT j.*, line_no AS id, model_version FROM joined j, stored_models WHERE release_year IS NOT NULL),
{probabilities_cte("FROM asked")},
predicted AS (
    SELECT model_version, engagement, (probability > 0.5)::INT AS prediction
    FROM joined JOIN probabilities ON id = line_no),
{scores("FROM predicted", "model_version")}
SELECT model_version, model_type, n_rows, true_positives, n_predicted - true_positives AS false_positives, accuracy,
       f1_score, row_number() OVER (ORDER BY f1_score DESC, model_type DESC, model_version DESC) = 1 AS is_best
FROM scores JOIN stored_models USING (model_version)"""

SERVED_PREDICTION_ACCURACY = f"""
WITH RECURSIVE {VALIDATED_REQUESTS}, {LIVE_MODELS}, {REQUEST_OUTCOMES},
{probabilities_cte("SELECT *, request_id AS id FROM served")}
SELECT model_version, count(id) AS n_requests, count(engagement) AS n_outcomes,
       count(*) FILTER (engagement = (probability > 0.5)::INT) AS n_correct,
       avg((engagement = (probability > 0.5)::INT)::INT) AS accuracy
FROM stored_models LEFT JOIN probabilities USING (model_version) LEFT JOIN outcomes ON id = request_id
GROUP BY model_version"""

TOP_MOVIES_PER_USER = f"""
WITH {JOINED_RATINGS},
model AS (FROM stored_models WHERE model_version = {_LATEST_LOGISTIC_VERSION}),
movie_terms AS MATERIALIZED (
    SELECT movie_id,
           weights[1] * (coalesce(known_year, (SELECT median(known_year) FROM joined)) - year_mean) / year_scale
           + list_sum([0] || list_transform(
               m.genres, lambda genre, no: weights[no + 1] * list_contains(d.genres, genre)::INT))
               AS movie_term
    FROM movie_details d, model m),
user_terms AS MATERIALIZED (
    SELECT user_id, intercept + coalesce(weights[1 + len(genres) + list_position(genders, gender)], 0)
           + coalesce(weights[1 + len(genres) + len(genders) + list_position(ages, age)], 0)
           + coalesce(weights[1 + len(genres) + len(genders) + len(ages) + list_position(occupations, occupation)], 0)
               AS user_term
    FROM users, model)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY engagement_probability DESC, movie_id))::INT AS rank_no,
       movie_id, engagement_probability
FROM (SELECT user_id, movie_id, 1 / (1 + exp(-user_term - movie_term)) AS engagement_probability
      FROM user_terms, movie_terms WHERE movie_term IS NOT NULL)
ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank_no <= 10"""
