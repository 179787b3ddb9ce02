"""DuckDB SQL for the final results of the queries in ``streams``."""

from clickcast.plans.shared_sql import (
    AUC,
    BOOKING_SCORE_CTE,
    BOOKING_TRAIN_CTE,
    CONFUSION_COUNTS,
    STDDEV,
    ERROR_RATE,
    LINEAR_MODELS_CTE,
    SCALED_FEATURES,
    SCORED_CLICKS_CTE,
    DISTINCT_IMPRESSIONS_CTE,
    VALID_SCORES_CTE,
    unnest_features_sql,
)

STREAM_EXTRACT_INGEST_SQL = f"""
WITH {BOOKING_TRAIN_CTE}
SELECT file_name,
       CASE WHEN is_valid THEN 'valid' WHEN NOT count_ok THEN 'field_count'
            WHEN list_count(x) < len(x) THEN 'bad_feature' ELSE 'bad_label' END AS status,
       count(*) AS line_count, (sum(label) FILTER (is_valid))::BIGINT AS booking_count,
       sum(x[2]) FILTER (is_valid) AS price_sum
FROM booking_train_all GROUP BY 1, 2"""

STREAM_CLICK_SCORING_SQL = f"""
WITH RECURSIVE {SCORED_CLICKS_CTE} SELECT line_id, label, node_no AS leaf_no, prediction, click_prob FROM leaves"""

STREAM_DAILY_CONFUSION_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, scored_at::DATE AS score_date, {CONFUSION_COUNTS}, {ERROR_RATE}, {AUC} AS auc FROM usable GROUP BY 1, 2"""

STREAM_SCALER_DRIFT_SQL = f"""
WITH {BOOKING_SCORE_CTE}, {LINEAR_MODELS_CTE},
scaled AS (SELECT landed_at, texts, {SCALED_FEATURES} AS x FROM booking_score, newest_linear)
SELECT landed_at::DATE AS landed_date, feature_no, count(*) AS line_count,
       count(*) FILTER (texts[feature_no + 1] = '?') AS missing_count, avg(value) AS scaled_mean,
       {STDDEV} AS scaled_deviation
FROM {unnest_features_sql("scaled")} GROUP BY 1, 2"""

STREAM_PROPERTY_RATES_SQL = f"""
WITH {DISTINCT_IMPRESSIONS_CTE}
SELECT property_id, count(*) AS shown, avg(clicked) FILTER (clicked IN (0, 1)) AS click_rate,
       avg(booked) FILTER (booked IN (0, 1)) AS booking_rate, max(searched_at)::DATE AS last_search_date
FROM shown WHERE property_id IS NOT NULL GROUP BY property_id"""

STREAM_LATE_LABEL_JOIN_SQL = """
SELECT DISTINCT score_id, update_id, model_name, (score > 0.5)::DOUBLE AS prediction, clicked, booked
FROM score_log JOIN label_updates USING (impression_id)
WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND (clicked IN (0, 1) OR booked IN (0, 1))
  AND updated_at BETWEEN scored_at AND scored_at + INTERVAL 7 DAY"""

STREAM_ONLINE_LOGREG_SQL = f"""
WITH RECURSIVE {BOOKING_TRAIN_CTE}, {LINEAR_MODELS_CTE},
training AS MATERIALIZED (
  SELECT landed_at::DATE AS day, dense_rank() OVER (ORDER BY landed_at::DATE) AS day_no, label, {SCALED_FEATURES} AS z
  FROM booking_train, newest_linear),
steps AS (
  SELECT 0::BIGINT AS t, NULL::DATE AS landed_date, 0::BIGINT AS line_count, w FROM newest_linear
  UNION ALL
  SELECT day_no, day, lines, list_transform(w, lambda v, i: v - 10 / sqrt(day_no) * (gradient[i] + 0.01 * v))
  FROM (SELECT day_no, day, w, count(*) AS lines,
               [{", ".join(f"avg(residual * z[{index}])" for index in range(1, 18))}] AS gradient
        FROM (SELECT *, 1 / (1 + exp(least(-list_dot_product(w, z), 700))) - label AS residual
              FROM steps JOIN training ON day_no = t + 1)
        GROUP BY day_no, day, w))
SELECT landed_date, (generate_subscripts(w, 1) - 1)::INT AS feature_no, unnest(w) AS weight, line_count
FROM steps WHERE t > 0"""
