"""DuckDB reference queries for the ``run_log`` jobs."""

from reelcast.plans.evaluation_sql import SCORED_ROWS
from reelcast.plans.shared_sql import RUN_LOG, scores


def _current_metric_sql(metric: str) -> str:
    return f"(SELECT metric_value FROM current_values c WHERE c.run_id = r.run_id AND metric = '{metric}')"


READ_RUN_METRICS = f"""
WITH {RUN_LOG}
SELECT run_id, metric, metric_value, step, logged_at, n_points FROM current_values"""

READ_RUN_PARAMS = """
SELECT run_id, if(file_path = 'params/model_choice', 'model_type', file_path[8:]) AS param, file_text AS param_value,
       file_path = 'params/model_choice' AS was_renamed
FROM run_files WHERE starts_with(file_path, 'params/')
QUALIFY row_number() OVER (PARTITION BY run_id, param ORDER BY was_renamed) = 1"""

BUILD_RUN_TABLE = f"""
WITH {RUN_LOG}
SELECT run_id, experiment_id,
       CASE status WHEN 1 THEN 'running' WHEN 3 THEN 'finished' WHEN 4 THEN 'failed' WHEN 5 THEN 'killed'
                   ELSE 'other' END
           AS status_name,
       end_time - start_time AS duration_ms, model_type,
       (SELECT file_text FROM run_files f WHERE f.run_id = r.run_id AND file_path = 'params/test_size') AS test_size,
       {_current_metric_sql("accuracy")} AS accuracy, {_current_metric_sql("precision")} AS precision_score,
       {_current_metric_sql("recall_score")} AS recall_score, {_current_metric_sql("f1_score")} AS f1_score
FROM runs r LEFT JOIN model_types USING (run_id) WHERE lifecycle_stage = 'active'"""

BEST_MODEL_PER_DAY = f"""
WITH {RUN_LOG}
SELECT experiment_id, run_date, model_type AS best_model, run_id AS best_run_id, metric_value AS best_f1_score,
       count(*) OVER same_day AS n_candidates
FROM usable_runs JOIN model_types USING (run_id) JOIN current_values USING (run_id)
WHERE metric = 'f1_score' AND model_type IN ('LogisticRegression', 'RandomForestClassifier')
WINDOW same_day AS (PARTITION BY experiment_id, run_date)
QUALIFY row_number() OVER (same_day ORDER BY metric_value DESC, model_type DESC, run_id) = 1"""

APPEND_RUN_METRICS = f"""
WITH {RUN_LOG}, {scores(SCORED_ROWS, "run_id")}
SELECT run_id, metric, s.metric_value, coalesce(c.step + 1, 0) AS step, epoch_ms(start_time)::DATE AS run_date
FROM (SELECT run_id, unnest(['accuracy', 'precision', 'recall_score', 'f1_score']) AS metric,
             unnest([accuracy, precision_score, recall_score, f1_score]) AS metric_value FROM scores) s
JOIN runs USING (run_id) LEFT JOIN current_values c USING (run_id, metric)"""

REGISTER_MODEL_VERSIONS = """
SELECT model_name, version_no, run_id, status, false AS is_new FROM model_versions
UNION ALL
SELECT model_name,
       (SELECT coalesce(max(version_no), 0) FROM model_versions v WHERE v.model_name = r.model_name)
       + row_number() OVER (PARTITION BY model_name ORDER BY end_time NULLS LAST, run_id),
       run_id, 'READY', true
FROM runs r ANTI JOIN model_versions USING (run_id) WHERE status = 3 AND lifecycle_stage = 'active'"""

LATEST_MODEL_INFO = f"""
WITH {RUN_LOG}
SELECT model_name, version_no, count(*) OVER (PARTITION BY model_name) AS n_versions, run_id, creation_time,
       len(input_columns)::INT AS feature_count, model_type, {_current_metric_sql("f1_score")} AS f1_score
FROM model_versions r LEFT JOIN model_types USING (run_id) WHERE status = 'READY'
QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name)"""

SIGNATURE_CHANGES = """
WITH steps AS (
    SELECT *, lag(version_no) OVER history AS previous_version, lag(input_columns) OVER history AS old_columns
    FROM model_versions WHERE status = 'READY' AND input_columns IS NOT NULL
    WINDOW history AS (PARTITION BY model_name ORDER BY version_no) QUALIFY previous_version IS NOT NULL)
SELECT DISTINCT model_name, version_no, feature_name, previous_version,
       if(list_contains(input_columns, feature_name), 'added', 'removed') AS change_type
FROM (SELECT *, unnest(input_columns || old_columns) AS feature_name FROM steps)
WHERE list_contains(input_columns, feature_name) != list_contains(old_columns, feature_name)"""
