"""DuckDB reference queries for the ``audits`` jobs."""

from reelcast.plans.shared_sql import DELIVERED_LINES, GENRE_NAMES

_TEST_FILES = """
test_files AS (
    SELECT delivery_id, folder, file_name, file_name[:2] AS split_name, file_name[2] <= '5' AS is_fold
    FROM dataset_files WHERE regexp_full_match(file_name, 'u[1-5ab][.]test'))"""

CHECK_DECLARED_TOTALS = f"""
WITH {DELIVERED_LINES},
counted AS (
    SELECT delivery_id, folder, unnest(['users', 'items', 'ratings']) AS noun,
           unnest([count(DISTINCT user_id), count(DISTINCT movie_id), count(line_no)]) AS actual
    FROM data_folders LEFT JOIN (FROM rating_lines WHERE file_name = 'u.data') USING (delivery_id, folder)
    GROUP BY delivery_id, folder),
stated AS (
    SELECT delivery_id, folder, f[2] AS noun, try_cast(f[1] AS BIGINT) AS declared
    FROM lines WHERE is_good AND file_name = 'u.info'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY delivery_id, folder, noun))
SELECT delivery_id, noun, declared, actual,
       CASE WHEN declared IS NULL THEN 'undeclared' WHEN declared = actual THEN 'match' ELSE 'mismatch' END AS status
FROM counted LEFT JOIN stated USING (delivery_id, folder, noun)"""

OCCUPATION_DICTIONARY_COVERAGE = f"""
WITH {DELIVERED_LINES},
listed AS (
    SELECT DISTINCT delivery_id, raw_line AS occupation, true AS found
    FROM lines NATURAL JOIN data_folders WHERE file_name = 'u.occupation'),
used AS (
    SELECT delivery_id, occupation, count(DISTINCT user_id) AS n
    FROM user_lines NATURAL JOIN data_folders WHERE occupation IS NOT NULL GROUP BY ALL)
SELECT delivery_id, occupation, coalesce(found, false) AS is_listed, coalesce(n, 0) AS n_users
FROM listed FULL JOIN used USING (delivery_id, occupation)"""

GENRE_DICTIONARY_COVERAGE = f"""
WITH {DELIVERED_LINES},
listed AS (
    SELECT delivery_id, folder, try_cast(f[2] AS BIGINT) AS flag_no, f[1] AS listed_name
    FROM lines WHERE is_good AND file_name = 'u.genre'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY delivery_id, folder, flag_no))
SELECT delivery_id, flag_no::INT AS flag_no, genre, listed_name, listed_name IS NOT DISTINCT FROM genre AS is_same,
       count(DISTINCT movie_id) FILTER (flags[flag_no] = 1) AS n_movies
FROM data_folders
CROSS JOIN (SELECT place % 19 + 1 AS flag_no, {GENRE_NAMES}[place] AS genre FROM range(1, 20) places(place))
LEFT JOIN listed USING (delivery_id, folder, flag_no) LEFT JOIN movie_lines USING (delivery_id, folder)
GROUP BY ALL"""

FOLD_FILE_INVENTORY = f"""
WITH {DELIVERED_LINES}, {_TEST_FILES},
ranked AS (
    SELECT *, nullif(count(user_id) OVER (PARTITION BY delivery_id, folder, file_name, user_id), 0) AS per_user,
           row_number() OVER (file ORDER BY line_no)
           = row_number() OVER (file ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, line_no) AS in_place
    FROM rating_lines WINDOW file AS (PARTITION BY delivery_id, folder, file_name))
SELECT delivery_id, folder, split_name, count(line_no) AS n_rows, count(*) FILTER (rating >= 4) AS n_engaged,
       count(DISTINCT user_id) AS n_users, min(per_user) AS min_per_user, max(per_user) AS max_per_user,
       coalesce(bool_and(in_place), true) AS is_sorted
FROM test_files LEFT JOIN ranked USING (delivery_id, folder, file_name) GROUP BY ALL"""

AUDIT_TEST_OVERLAP = f"""
WITH {DELIVERED_LINES}, {_TEST_FILES},
pairs AS (SELECT DISTINCT delivery_id, folder, file_name[:2] AS split_name, user_id, movie_id FROM rating_lines),
shared AS (
    SELECT delivery_id, folder, a.split_name AS split_a, b.split_name AS split_b, count(*) AS n
    FROM pairs a JOIN pairs b USING (delivery_id, folder, user_id, movie_id) GROUP BY ALL)
SELECT delivery_id, folder, split_a, split_b, coalesce(n, 0) AS n_shared, n IS NULL AS is_disjoint
FROM (SELECT delivery_id, folder, a.split_name AS split_a, b.split_name AS split_b
      FROM test_files a JOIN test_files b USING (delivery_id, folder, is_fold) WHERE a.split_name < b.split_name)
LEFT JOIN shared USING (delivery_id, folder, split_a, split_b)"""

AUDIT_FOLD_COVER = f"""
WITH {DELIVERED_LINES}, {_TEST_FILES},
data AS (SELECT * EXCLUDE (file_name, line_no) FROM rating_lines WHERE file_name = 'u.data'),
folds AS (SELECT * EXCLUDE (file_name, line_no) FROM rating_lines WHERE file_name[2] BETWEEN '1' AND '5'),
tagged AS (
    SELECT 'data' AS tag, * FROM data UNION ALL SELECT 'fold', * FROM folds
    UNION ALL SELECT 'missing', * FROM (FROM data EXCEPT ALL FROM folds)
    UNION ALL SELECT 'extra', * FROM (FROM folds EXCEPT ALL FROM data))
SELECT delivery_id, folder, n_fold_files, count(*) FILTER (tag = 'data') AS n_data,
       count(*) FILTER (tag = 'fold') AS n_fold_rows, count(*) FILTER (tag = 'missing') AS n_missing,
       count(*) FILTER (tag = 'extra') AS n_extra, count(*) FILTER (tag IN ('missing', 'extra')) = 0 AS is_exact
FROM (SELECT delivery_id, folder, count(*)::INT AS n_fold_files FROM test_files WHERE is_fold GROUP BY ALL)
SEMI JOIN (FROM dataset_files WHERE file_name = 'u.data') USING (delivery_id, folder)
LEFT JOIN tagged USING (delivery_id, folder) GROUP BY ALL"""

DERIVE_BASE_SETS = f"""
WITH {DELIVERED_LINES}, {_TEST_FILES}
SELECT delivery_id, folder, split_name, user_id, movie_id, rating, rated_at
FROM test_files JOIN rating_lines r USING (delivery_id, folder) WHERE r.file_name = 'u.data'
EXCEPT ALL
SELECT delivery_id, folder, split_name, user_id, movie_id, rating, rated_at
FROM test_files JOIN rating_lines USING (delivery_id, folder, file_name)"""
