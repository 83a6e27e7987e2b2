"""DuckDB reference queries for the ``splits`` jobs, except the random splits, which have no fixed expected output."""

from reelcast.plans.shared_sql import JOINED_RATINGS, INDEXED_RATINGS

_SPLIT_NAMES = (
    "(SELECT unnest(['u1', 'u2', 'u3', 'u4', 'u5', 'ua', 'ub']) AS split_name)"
)

_SPLIT_MEMBERSHIP = f"""{INDEXED_RATINGS},
members AS MATERIALIZED (
    SELECT *, if(CASE split_name WHEN 'ua' THEN user_index BETWEEN 1 AND 10 WHEN 'ub' THEN user_index BETWEEN 11 AND 20
                                 ELSE split_name = 'u' || fold END, 'test', 'base') AS subset
    FROM placed CROSS JOIN {_SPLIT_NAMES})"""

POSITIONAL_KFOLD = f"WITH {INDEXED_RATINGS} SELECT line_no, row_index, fold FROM placed"

SORT_RATINGS = """
SELECT line_no,
       row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST, rated_at NULLS FIRST,
                                   line_no) AS sorted_no,
       user_id, movie_id, rating, rated_at
FROM ratings"""

LEAVE_N_OUT_SPLIT = f"""
WITH {INDEXED_RATINGS}
SELECT line_no, user_id, user_index,
       if(line_no IN (SELECT line_no FROM placed WHERE user_index BETWEEN 1 AND 10 ORDER BY line_no LIMIT 100000),
          'test', 'base') AS subset
FROM placed"""

MAKE_SPLIT_FILES = f"""
WITH {_SPLIT_MEMBERSHIP}
SELECT split_name, subset, count(line_no) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(*) FILTER (rating >= 4) AS n_engaged,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM (SELECT *, unnest(['base', 'test']) AS subset FROM {_SPLIT_NAMES}) LEFT JOIN members USING (split_name, subset)
GROUP BY ALL"""

SPLIT_COVERAGE = f"""
WITH {_SPLIT_MEMBERSHIP},
base AS (FROM members WHERE subset = 'base'),
tested AS (
    SELECT split_name, line_no,
           user_id IS NOT NULL AND NOT EXISTS (FROM base b WHERE b.split_name = t.split_name AND b.user_id = t.user_id)
               AS new_user,
           movie_id IS NOT NULL
           AND NOT EXISTS (FROM base b WHERE b.split_name = t.split_name AND b.movie_id = t.movie_id)
               AS new_movie,
           EXISTS (FROM base b WHERE b.split_name = t.split_name AND b.user_id = t.user_id AND b.movie_id = t.movie_id)
               AS seen_pair
    FROM members t WHERE subset = 'test')
SELECT split_name, count(line_no) AS n_test, count(*) FILTER (new_user) AS n_new_user,
       count(*) FILTER (new_movie) AS n_new_movie, count(*) FILTER (seen_pair) AS n_seen_pair
FROM {_SPLIT_NAMES} LEFT JOIN tested USING (split_name) GROUP BY ALL"""

FOLD_PREPROCESSING_STATE = f"""
WITH {INDEXED_RATINGS}, {JOINED_RATINGS},
base AS (
    SELECT held_out, line_no, known_year, median(known_year) OVER (PARTITION BY held_out) AS median_year
    FROM range(1, 6) folds(held_out)
    LEFT JOIN (SELECT line_no, known_year, fold FROM joined JOIN placed USING (line_no)) ON fold != held_out)
SELECT held_out::INT AS fold, count(line_no) AS n_base, count(line_no) - count(known_year) AS n_filled, median_year,
       avg(coalesce(known_year, median_year)) AS year_mean,
       if(median_year IS NULL, NULL, coalesce(nullif(stddev_pop(coalesce(known_year, median_year)), 0), 1))
           AS year_scale
FROM base GROUP BY held_out, median_year"""
