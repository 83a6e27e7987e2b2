"""DuckDB SQL for the expected final output of each streaming job, regardless of batch boundaries and restarts."""

from reelcast.plans.evaluation_sql import SCORED_ROWS
from reelcast.plans.scoring_sql import FOREST_RESPONSES
from reelcast.plans.shared_sql import (
    VALIDATED_REQUESTS,
    DELIVERED_LINES,
    ENCODED_BY_MODEL,
    JOINED_RATINGS,
    LIVE_MODELS,
    LATEST_MODEL,
    INDEXED_RATINGS,
    REQUEST_OUTCOMES,
    probabilities_cte,
    scores,
)

STREAM_LOAD_DELIVERIES = f"""
WITH {DELIVERED_LINES}
SELECT d.modified_at::DATE AS file_date, file_name, count(DISTINCT (delivery_id, folder)) AS n_files,
       count(*) FILTER (is_good) AS good_lines, count(*) FILTER (NOT is_good) AS bad_lines
FROM dataset_files d LEFT JOIN lines USING (delivery_id, folder, file_name)
WHERE file_name IN ('u.data', 'u.item', 'u.user') GROUP BY ALL"""

STREAM_FEATURE_ROWS = f"""
WITH {JOINED_RATINGS}
SELECT line_no, engagement, (known_year - year_mean) / year_scale AS year_scaled, {ENCODED_BY_MODEL}
FROM joined i, {LATEST_MODEL} m"""

STREAM_DAILY_CLASS_BALANCE = """
SELECT floor(rated_at / 86400)::BIGINT AS day_no, count(*) AS n_ratings, count(*) FILTER (rating >= 4) AS n_engaged,
       n_engaged / n_ratings AS engaged_share
FROM ratings WHERE rated_at IS NOT NULL GROUP BY day_no"""

STREAM_USER_HOLDOUT = f"""
WITH {INDEXED_RATINGS}
SELECT user_id, user_index::INT AS user_index, if(user_index <= 10, 'ua', 'ub') AS split_name, line_no, movie_id, rating
FROM placed WHERE user_index <= 20"""

STREAM_WEIGHTED_METRICS = f"""
WITH {scores(f"SELECT * REPLACE (coalesce(fold, 0) AS fold) FROM ({SCORED_ROWS})", "run_id, fold")}
SELECT run_id, fold, n_rows, accuracy, precision_score, recall_score, f1_score FROM scores"""

SCORE_REQUESTS_STREAM = FOREST_RESPONSES

SCORE_STREAM_WITH_RELOAD = f"""
WITH RECURSIVE {VALIDATED_REQUESTS}, {LIVE_MODELS}, {probabilities_cte("SELECT *, request_id AS id FROM served")}
SELECT request_id, if(s.model_version IS NULL, 'no_model', 'ok') AS status, s.model_version,
       probability AS engagement_probability, (probability > 0.5)::INT AS engagement_prediction
FROM served s LEFT JOIN probabilities ON id = request_id"""

STREAM_REQUEST_COUNTS = f"""
WITH {VALIDATED_REQUESTS}
SELECT r.received_at::DATE AS request_date, count(*) AS n_rows, count(DISTINCT r.request_id) AS n_requests,
       count(DISTINCT v.request_id) AS n_valid, n_requests - n_valid AS n_rejected, count(DISTINCT user_id) AS n_users
FROM requests r LEFT JOIN valid v ON r.request_id = v.request_id GROUP BY request_date"""

STREAM_REQUEST_OUTCOMES = f"WITH {VALIDATED_REQUESTS}, {REQUEST_OUTCOMES} FROM outcomes"
