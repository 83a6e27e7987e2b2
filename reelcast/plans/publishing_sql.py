"""DuckDB reference queries for the ``publishing`` jobs."""

from reelcast.plans.shared_sql import DELIVERED_LINES, RUN_LOG

PUBLISH_DATASET = f"""
WITH {DELIVERED_LINES},
loadable AS (
    SELECT delivery_id, folder FROM data_folders NATURAL JOIN dataset_files GROUP BY ALL
    HAVING list_has_all(list(file_name), ['u.item', 'u.user']))
SELECT delivery_id, file_name,
       CASE WHEN folder IS NULL THEN 'not_loadable' WHEN file_bytes IS NULL THEN 'missing'
            ELSE 'published' END AS status,
       if(status = 'published', 'data/' || delivery_id || '/' || file_name, NULL) AS target_path,
       octet_length(file_bytes) AS size_bytes, (count(file_bytes) OVER (PARTITION BY delivery_id))::INT AS n_published,
       count(file_bytes) OVER (PARTITION BY delivery_id) = 6 AS is_complete
FROM (SELECT DISTINCT delivery_id,
             unnest(['u.data', 'u.item', 'u.user', 'u.info', 'u.genre', 'u.occupation']) AS file_name
      FROM dataset_files)
LEFT JOIN loadable USING (delivery_id) LEFT JOIN dataset_files USING (delivery_id, folder, file_name)"""

PUBLISH_MODEL_ARTIFACTS = f"""
WITH {RUN_LOG},
winners AS (
    SELECT concat_ws('/', 'models', model_name, lower(model_type), strftime(run_date, '%Y%m%d')) AS target_folder,
           run_id
    FROM usable_runs JOIN model_types USING (run_id)
    WHERE model_type IN ('LogisticRegression', 'RandomForestClassifier')
    QUALIFY row_number() OVER (PARTITION BY target_folder ORDER BY start_time DESC, run_id DESC) = 1)
SELECT target_folder, artifact, w.run_id, file_text IS NOT NULL AS is_published, strlen(file_text) AS size_bytes
FROM (SELECT *, unnest(['model', 'scaler', 'multilabel_binarizer', 'ohe_user']) AS artifact FROM winners) w
LEFT JOIN run_files f ON f.run_id = w.run_id AND file_path = 'artifacts/' || artifact"""
