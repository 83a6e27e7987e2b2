"""DuckDB SQL equivalents of the ``evaluation`` jobs."""

from reelcast.plans.shared_sql import ENGAGEMENT, MOVIE_DETAILS, scores

SCORED_ROWS = f"SELECT *, {ENGAGEMENT} AS engagement FROM holdout_predictions WHERE prediction IN (0, 1)"

CONFUSION_COUNTS = f"""
SELECT run_id,
       count(*) FILTER ({ENGAGEMENT} = 1 AND prediction = 1) AS true_positives,
       count(*) FILTER ({ENGAGEMENT} = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER ({ENGAGEMENT} = 1 AND prediction = 0) AS false_negatives,
       count(*) FILTER ({ENGAGEMENT} = 0 AND prediction = 0) AS true_negatives,
       count(*) FILTER (prediction IS NULL OR prediction NOT IN (0, 1)) AS n_unscored
FROM holdout_predictions GROUP BY run_id"""

WEIGHTED_METRICS = f"""
WITH {scores(SCORED_ROWS, "run_id")}
SELECT run_id, n_rows, accuracy, precision_score, recall_score, f1_score FROM scores"""

FOLD_AVERAGE_METRICS = f"""
WITH {scores(SCORED_ROWS, "run_id, fold")}
SELECT run_id, count(*) AS n_folds, avg(s.accuracy) AS accuracy, avg(s.precision_score) AS precision_score,
       avg(s.recall_score) AS recall_score, avg(s.f1_score) AS f1_score,
       min(s.f1_score) AS min_f1, max(s.f1_score) AS max_f1
FROM scores s WHERE fold IS NOT NULL GROUP BY run_id"""

SEGMENT_METRICS = f"""
WITH {MOVIE_DETAILS},
scored AS ({SCORED_ROWS}),
segmented AS (
    SELECT s.*, 'Gender' AS attribute_name, coalesce(gender, 'nan') AS segment FROM scored s JOIN users USING (user_id)
    UNION ALL SELECT s.*, 'Occupation', coalesce(occupation, 'nan') FROM scored s JOIN users USING (user_id)
    UNION ALL SELECT s.*, 'Genre', unnest(genres) FROM scored s JOIN movie_details USING (movie_id)),
{scores("FROM segmented", "run_id, attribute_name, segment")}
SELECT run_id, attribute_name, segment, n_rows, accuracy, f1_score FROM scores"""

THRESHOLD_SWEEP = f"""
WITH swept AS (
    SELECT run_id, pct::INT AS threshold_pct, {ENGAGEMENT} AS engagement,
           (probability > pct::DOUBLE / 100)::INT AS prediction
    FROM holdout_predictions CROSS JOIN range(5, 100, 5) cuts(pct) WHERE probability BETWEEN 0 AND 1),
{scores("FROM swept", "run_id, threshold_pct")}
SELECT run_id, threshold_pct, n_predicted, true_positives, accuracy, f1_score FROM scores"""
