"""Common table expressions shared by the DuckDB reference queries.

The queries favour readability over scalability and share no code with the Spark implementation, so they serve as
an independent test oracle.
"""

# The genre names with their flag columns, in feature order.
_GENRES = (
    ("Action", "genre_action"),
    ("Adventure", "genre_adventure"),
    ("Animation", "genre_animation"),
    ("Children''s", "genre_childrens"),
    ("Comedy", "genre_comedy"),
    ("Crime", "genre_crime"),
    ("Documentary", "genre_documentary"),
    ("Drama", "genre_drama"),
    ("Fantasy", "genre_fantasy"),
    ("Film-Noir", "genre_film_noir"),
    ("Horror", "genre_horror"),
    ("Musical", "genre_musical"),
    ("Mystery", "genre_mystery"),
    ("Romance", "genre_romance"),
    ("Sci-Fi", "genre_sci_fi"),
    ("Thriller", "genre_thriller"),
    ("War", "genre_war"),
    ("Western", "genre_western"),
    ("unknown", "genre_unknown"),
)
GENRE_NAMES = "[" + ", ".join(f"'{name}'" for name, _ in _GENRES) + "]"
_GENRE_FLAGS = "[" + ", ".join(column for _, column in _GENRES) + "]"

ENGAGEMENT = "coalesce(rating >= 4, false)::INT"

RELEASE_YEAR = """
    CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
         THEN nullif(year(try_strptime(release_date, '%d-%b-%Y')), 0)::INT END"""

MOVIE_DETAILS = f"""
movie_details AS (
    SELECT movie_id, title, release_date, {RELEASE_YEAR} AS known_year,
           list_filter({GENRE_NAMES}, lambda name, place: {_GENRE_FLAGS}[place] = 1) AS genres
    FROM movies)"""

JOINED_RATINGS = f"""{MOVIE_DETAILS},
joined AS (
    SELECT *, {ENGAGEMENT} AS engagement, coalesce(known_year, median(known_year) OVER ())::DOUBLE AS release_year
    FROM ratings JOIN movie_details USING (movie_id) JOIN users USING (user_id))"""

USER_VALUES = """
user_values AS (
    SELECT user_id, 1 AS block, 'Gender' AS attribute_name, NULL::BIGINT AS number, gender AS category FROM users
    UNION ALL SELECT user_id, 2, 'Age', age, age::VARCHAR FROM users
    UNION ALL SELECT user_id, 3, 'Occupation', NULL, occupation FROM users),
dictionary AS (
    SELECT attribute_name, category, count(*) AS n_users,
           attribute_name || '_' || coalesce(category, 'nan') AS feature_name,
           (row_number() OVER (PARTITION BY block ORDER BY number, category NULLS LAST) - 1)::INT AS category_no,
           (row_number() OVER (ORDER BY block, number, category NULLS LAST) + 19)::INT AS feature_no
    FROM user_values GROUP BY block, attribute_name, number, category),
user_features AS (
    SELECT user_id, d.attribute_name, feature_no
    FROM user_values v JOIN dictionary d
      ON v.attribute_name = d.attribute_name AND v.category IS NOT DISTINCT FROM d.category)"""

INDEXED_RATINGS = """
placed AS (
    SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS row_index,
           (5 * (row_number() OVER (ORDER BY line_no) - 1) // count(*) OVER () + 1)::INT AS fold,
           CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id ORDER BY line_no) END
               AS user_index
    FROM ratings)"""

DELIVERED_LINES = f"""
layouts(name_pattern, separator, n_expected, integer_places) AS (VALUES
    ('u[.]data|u[1-5ab][.]test', chr(9), 4, [1, 2, 3, 4]),
    ('u[.]item', '|', 24, [1] || range(6, 25)),
    ('u[.]user', '|', 5, [1, 2]),
    ('u[.]genre', '|', 2, [2]),
    ('u[.]info', ' ', 2, [1]),
    ('u[.]occupation', chr(10), 1, [])),
data_folders AS (
    SELECT delivery_id, min(folder) AS folder FROM dataset_files
    WHERE file_name = 'u.data' AND folder IN ('dataset', 'dataset/dataset') GROUP BY delivery_id),
file_texts AS (
    SELECT * EXCLUDE (file_bytes), string_split(array_to_string(list_transform(
               regexp_extract_all(hex(file_bytes), '..'), lambda pair: chr(('0x' || pair)::INT)), ''), chr(10)) AS texts
    FROM dataset_files JOIN layouts ON regexp_full_match(file_name, name_pattern)),
numbered_lines AS (
    SELECT * EXCLUDE (texts), generate_subscripts(texts, 1) AS line_no,
           regexp_replace(unnest(texts), '\\r$', '') AS raw_line
    FROM file_texts),
lines AS MATERIALIZED (
    SELECT *, len(f) = n_expected AND first_bad IS NULL AS is_good
    FROM (SELECT *, list_filter(integer_places, lambda p: NOT regexp_full_match(f[p], '-?[0-9]{{1,18}}'))[1]
                     AS first_bad
          FROM (SELECT *, list_transform(string_split(raw_line, separator), lambda field: nullif(field, '')) AS f
                FROM numbered_lines WHERE raw_line != ''))),
rating_lines AS (
    SELECT delivery_id, folder, file_name, line_no, try_cast(f[1] AS BIGINT) AS user_id,
           try_cast(f[2] AS BIGINT) AS movie_id, try_cast(f[3] AS BIGINT) AS rating,
           try_cast(f[4] AS BIGINT) AS rated_at
    FROM lines WHERE is_good AND separator = chr(9)),
movie_lines AS (
    SELECT delivery_id, folder, line_no, try_cast(f[1] AS BIGINT) AS movie_id, f[2] AS title, f[3] AS release_date,
           f[4] AS video_release_date, f[5] AS info_url, try_cast(f[6:24] AS BIGINT[]) AS flags
    FROM lines WHERE is_good AND file_name = 'u.item'),
user_lines AS (
    SELECT delivery_id, folder, modified_at, line_no, try_cast(f[1] AS BIGINT) AS user_id,
           try_cast(f[2] AS BIGINT) AS age, f[3] AS gender, f[4] AS occupation, f[5] AS zip_code
    FROM lines WHERE is_good AND file_name = 'u.user')"""

VALIDATED_REQUESTS = """
bodies AS MATERIALIZED (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
    FROM requests),
sent AS (
    SELECT request_id, m.key AS name, arg_max(m.type, m.id) AS kind, arg_max(m.value, m.id) AS value
    FROM bodies, json_each(object) m GROUP BY ALL),
members AS MATERIALIZED (
    SELECT request_id, name, place, value, kind IS NOT NULL AS is_sent, coalesce(CASE
        WHEN name IN ('gender', 'occupation') THEN kind = 'VARCHAR'
        WHEN name = 'genres' THEN kind = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
        ELSE regexp_full_match(value::VARCHAR, '"-?[0-9]+"|-?[0-9]+([.]0+)?')
             AND try_cast(value ->> '$' AS BIGINT) IS NOT NULL END, false) AS is_right
    FROM bodies
    CROSS JOIN (VALUES (1, 'user_id'), (2, 'movie_id'), (3, 'age'), (4, 'gender'), (5, 'occupation'), (6, 'genres'),
                       (7, 'release_year')) wanted(place, name)
    LEFT JOIN sent USING (request_id, name)
    WHERE object IS NOT NULL),
faults AS (
    SELECT request_id, arg_min(name, place) AS bad_field, arg_min(if(is_sent, 'wrong_type', 'missing'), place) AS fault
    FROM members WHERE NOT is_right GROUP BY request_id),
checked AS (
    SELECT request_id, received_at, if(object IS NULL, 'not_an_object', coalesce(fault, 'valid')) AS status, bad_field
    FROM bodies LEFT JOIN faults USING (request_id)),
valid AS MATERIALIZED (
    SELECT request_id, received_at, (m['user_id'] ->> '$')::BIGINT AS user_id,
           (m['movie_id'] ->> '$')::BIGINT AS movie_id,
           (m['age'] ->> '$')::BIGINT AS age, m['gender'] ->> '$' AS gender, m['occupation'] ->> '$' AS occupation,
           m['genres'] ->> '$[*]' AS genres, (m['release_year'] ->> '$')::BIGINT AS release_year
    FROM (SELECT request_id, received_at, map_from_entries(list((name, value))) AS m
          FROM checked JOIN members USING (request_id) WHERE status = 'valid' GROUP BY ALL))"""

LIVE_MODELS = """
served AS (
    SELECT *, (SELECT arg_max(model_version, (loaded_at, model_version)) FROM stored_models
               WHERE loaded_at <= received_at) AS model_version
    FROM valid)"""

REQUEST_OUTCOMES = f"""
outcomes AS (
    SELECT request_id, user_id, movie_id, line_no, rated_at - floor(epoch(received_at))::BIGINT AS delay_seconds,
           {ENGAGEMENT} AS engagement
    FROM valid JOIN ratings USING (user_id, movie_id)
    WHERE delay_seconds BETWEEN 0 AND 604800
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rated_at, line_no) = 1)"""

LATEST_MODEL = "(SELECT * FROM stored_models ORDER BY model_version DESC LIMIT 1)"

ENCODED_BY_MODEL = """
    coalesce(array_to_string(list_transform(m.genres, lambda genre: list_contains(i.genres, genre)::INT), ''), '')
        AS genre_flags,
    (len(m.genres) + list_position(m.genders, i.gender))::INT AS gender_feature,
    (len(m.genres) + len(m.genders) + list_position(m.ages::BIGINT[], i.age))::INT AS age_feature,
    (len(m.genres) + len(m.genders) + len(m.ages) + list_position(m.occupations, i.occupation))::INT
        AS occupation_feature"""

RUN_LOG = """
points AS (
    SELECT DISTINCT run_id, file_path[9:] AS metric, try_cast(split_part(line, ' ', 1) AS BIGINT) AS logged_at,
           try_cast(split_part(line, ' ', 2) AS DOUBLE) AS metric_value,
           try_cast(split_part(line, ' ', 3) AS BIGINT) AS step
    FROM (SELECT run_id, file_path, unnest(string_split(file_text, chr(10))) AS line
          FROM run_files WHERE starts_with(file_path, 'metrics/'))
    WHERE regexp_full_match(line, '[0-9]{1,18} [+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? [0-9]{1,18}')
      AND isfinite(metric_value)),
current_values AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, metric) AS n_points FROM points
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1),
model_types AS (
    SELECT run_id, arg_max(file_text, file_path) AS model_type FROM run_files
    WHERE file_path IN ('params/model_type', 'params/model_choice') GROUP BY run_id),
usable_runs AS (
    SELECT *, epoch_ms(start_time)::DATE AS run_date FROM runs WHERE status = 3 AND lifecycle_stage = 'active')"""


def newest_version(model_type: str) -> str:
    return f"(SELECT max(model_version) FROM stored_models WHERE model_type = '{model_type}')"


def probabilities_cte(input_query: str) -> str:
    """Build the ``probabilities`` CTE from a query with ``id``, ``model_version`` and the five input columns."""
    return f"""
vectors AS MATERIALIZED (
    SELECT id, model_version, model_type, intercept, weights,
           [(i.release_year - year_mean) / year_scale]
           || list_transform(m.genres, lambda value: list_contains(i.genres, value)::DOUBLE)
           || list_transform(m.genders, lambda value: coalesce(value = i.gender, false)::DOUBLE)
           || list_transform(m.ages, lambda value: coalesce(value = i.age, false)::DOUBLE)
           || list_transform(m.occupations, lambda value: coalesce(value = i.occupation, false)::DOUBLE) AS x
    FROM ({input_query}) i JOIN stored_models m USING (model_version)),
nodes AS MATERIALIZED (
    SELECT model_version, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
    FROM (SELECT model_version, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM stored_models)),
walk AS (
    SELECT id, model_version, tree_no, node_no, x[1] AS z, array_to_string(x[2:]::INT[], '') AS bits
    FROM vectors JOIN nodes USING (model_version) WHERE node_no = 0
    UNION ALL
    SELECT id, model_version, tree_no,
           if(if(feature = 0, z, (bits[feature] = '1')::DOUBLE) <= threshold, left_node, right_node), z, bits
    FROM walk JOIN nodes USING (model_version, tree_no, node_no) WHERE feature IS NOT NULL),
probabilities AS (
    SELECT id, model_version, avg(leaf_share) AS probability
    FROM walk JOIN nodes USING (model_version, tree_no, node_no) WHERE feature IS NULL GROUP BY ALL
    UNION ALL
    SELECT id, model_version,
           1 / (1 + exp(-intercept - list_sum(list_transform(x, lambda v, place: v * weights[place]))))
    FROM vectors WHERE model_type = 'LogisticRegression')"""


def scores(input_query: str, group_keys: str) -> str:
    """Build the ``scores`` CTE, grouped by ``group_keys``, from a query with ``engagement`` and ``prediction``."""
    return f"""
classes AS (
    SELECT {group_keys}, class, count(*) FILTER (engagement = class) AS actual,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (engagement = class AND prediction = class) AS correct
    FROM ({input_query}) CROSS JOIN (VALUES (0), (1)) both_classes(class) GROUP BY ALL),
scores AS (
    SELECT {group_keys}, sum(actual)::BIGINT AS n_rows, sum(class * predicted)::BIGINT AS n_predicted,
           sum(class * correct)::BIGINT AS true_positives, sum(correct) / sum(actual) AS accuracy,
           sum(actual * p) / sum(actual) AS precision_score, sum(actual * r) / sum(actual) AS recall_score,
           sum(actual * if(p + r = 0, 0, 2 * p * r / (p + r))) / sum(actual) AS f1_score
    FROM (SELECT *, if(predicted = 0, 0, correct / predicted) AS p, if(actual = 0, 0, correct / actual) AS r
          FROM classes)
    GROUP BY {group_keys})"""
