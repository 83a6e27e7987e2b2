"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from reelcast.plans.shared_sql import DELIVERED_LINES, GENRE_NAMES, RELEASE_YEAR

READ_RATING_FILES = f"""
WITH {DELIVERED_LINES}
SELECT * EXCLUDE (file_name) FROM rating_lines WHERE file_name = 'u.data'"""

READ_MOVIE_FILES = f"""
WITH {DELIVERED_LINES}
SELECT * EXCLUDE (flags),
       coalesce(array_to_string(list_filter({GENRE_NAMES}, lambda name, place: flags[place % 19 + 1] = 1), '|'), '')
           AS genres
FROM movie_lines"""

READ_USER_FILES = f"""
WITH {DELIVERED_LINES}
SELECT * EXCLUDE (modified_at) FROM user_lines"""

LIST_BAD_LINES = f"""
WITH {DELIVERED_LINES}
SELECT delivery_id, folder, file_name, line_no, raw_line, len(f)::INT AS n_fields,
       if(len(f) != n_expected, 'field_count', 'not_integer') AS reason,
       if(len(f) = n_expected, first_bad, NULL)::INT AS bad_field
FROM lines WHERE NOT is_good AND file_name IN ('u.data', 'u.item', 'u.user')"""

LIST_DATASET_FILES = """
SELECT delivery_id, folder, file_name, modified_at, octet_length(file_bytes) AS size_bytes,
       size_bytes / 1048576 AS size_mb, count(*) OVER delivery AS delivery_files,
       sum(size_mb) OVER delivery AS delivery_mb
FROM dataset_files WHERE starts_with(folder, 'dataset')
WINDOW delivery AS (PARTITION BY delivery_id)"""

LOAD_DATASET = f"""
WITH {DELIVERED_LINES}
SELECT delivery_id, file_name, folder AS data_folder,
       CASE WHEN folder IS NULL THEN 'no_data_folder' WHEN file_bytes IS NULL THEN 'missing'
            ELSE 'loaded' END AS status,
       count(*) FILTER (is_good) AS good_lines, count(*) FILTER (NOT is_good) AS bad_lines
FROM (SELECT DISTINCT delivery_id, unnest(['u.data', 'u.item', 'u.user']) AS file_name FROM dataset_files)
LEFT JOIN data_folders USING (delivery_id)
LEFT JOIN dataset_files USING (delivery_id, folder, file_name)
LEFT JOIN lines USING (delivery_id, folder, file_name)
GROUP BY ALL"""

PREPROCESS_DELIVERIES = f"""
WITH {DELIVERED_LINES},
own_movies AS (
    SELECT delivery_id, movie_id, {RELEASE_YEAR} AS known_year FROM movie_lines NATURAL JOIN data_folders
    QUALIFY line_no = max(line_no) OVER (PARTITION BY delivery_id, movie_id)),
own_users AS (
    SELECT delivery_id, user_id, gender, age, occupation FROM user_lines NATURAL JOIN data_folders
    WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY delivery_id, user_id)),
own_ratings AS (
    SELECT * FROM rating_lines NATURAL JOIN data_folders
    JOIN own_movies USING (delivery_id, movie_id) JOIN own_users USING (delivery_id, user_id)
    WHERE file_name = 'u.data')
SELECT delivery_id, count(line_no) AS n_rows, count(*) FILTER (rating >= 4) AS n_engaged,
       median(known_year)::DOUBLE AS median_year,
       (SELECT 20 + count(DISTINCT [gender]) + count(DISTINCT [age]) + count(DISTINCT [occupation])
        FROM own_users u WHERE u.delivery_id = d.delivery_id)::INT AS n_features,
       if(count(known_year) = 0, 'empty', 'ok') AS status
FROM data_folders d LEFT JOIN own_ratings USING (delivery_id) GROUP BY delivery_id"""

MERGE_DELIVERED_RATINGS = f"""
WITH {DELIVERED_LINES}
SELECT user_id, movie_id, rating, rated_at, delivery_id
FROM (SELECT * FROM rating_lines NATURAL JOIN data_folders WHERE file_name = 'u.data'
      UNION ALL BY NAME SELECT * FROM ratings)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, delivery_id DESC NULLS LAST, line_no DESC) = 1"""

UPSERT_DELIVERED_USERS = f"""
WITH {DELIVERED_LINES},
updates AS (
    SELECT user_id, age, gender, occupation, zip_code FROM user_lines NATURAL JOIN data_folders
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY modified_at DESC, delivery_id DESC, line_no DESC) = 1),
changes AS (SELECT * FROM updates EXCEPT SELECT * FROM users)
SELECT *, if(user_id IN (SELECT user_id FROM users), 'updated', 'inserted') AS change_type FROM changes
UNION ALL SELECT *, 'unchanged' FROM users ANTI JOIN changes USING (user_id)"""
