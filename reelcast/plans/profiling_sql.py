"""DuckDB SQL equivalents of the ``profiling`` jobs, except the approximate ones, which have no exact expected result."""

from reelcast.plans.shared_sql import ENGAGEMENT, JOINED_RATINGS

CLASS_BALANCE = f"""
SELECT {ENGAGEMENT} AS engagement, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM ratings) AS class_share,
       count(*) FILTER (user_id IN (SELECT user_id FROM users)
                        AND movie_id IN (SELECT movie_id FROM movies)) AS n_joined
FROM ratings GROUP BY 1"""

STAGE_ROW_COUNTS = f"""
WITH {JOINED_RATINGS}
SELECT 'ratings' AS stage, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'with_movie', count(*) FROM ratings JOIN movies USING (movie_id)
UNION ALL SELECT 'with_user', count(*) FROM joined
UNION ALL SELECT 'year_known', count(known_year) FROM joined
UNION ALL SELECT 'test', (count(release_year) + 4) // 5 FROM joined
UNION ALL SELECT 'train', count(release_year) * 4 // 5 FROM joined"""

DATASET_PROFILE = """
WITH activity AS (SELECT count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id || ' ' || movie_id) AS n_pairs,
       (SELECT min(n) FROM activity) AS min_per_user, (SELECT max(n) FROM activity) AS max_per_user,
       (SELECT count(*) FROM activity WHERE n < 20) AS n_users_under_20,
       count(*) - count(rating) AS n_null_ratings, count(*) FILTER (rating < 1 OR rating > 5) AS n_out_of_range,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings"""

FILTER_ACTIVE_USERS = """
SELECT user_id, coalesce(n, 0) AS n_ratings,
       age IS NOT NULL AND '' NOT IN (coalesce(gender, ''), coalesce(occupation, ''), coalesce(zip_code, ''))
           AS is_complete,
       is_complete AND n_ratings >= 20 AS is_kept
FROM users LEFT JOIN (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id) USING (user_id)"""

RENUMBER_IDS = """
SELECT line_no, dense_rank() OVER (ORDER BY user_id) AS new_user_id,
       dense_rank() OVER (ORDER BY movie_id) AS new_movie_id,
       rating, rated_at
FROM ratings JOIN users USING (user_id) JOIN movies USING (movie_id)"""
