"""DuckDB reference SQL for the ``served_models`` queries that have exact results."""

from clickcast.plans.shared_sql import (
    AUC,
    CONFUSION_COUNTS,
    ERROR_RATE,
    F_MEASURE,
    PRECISION,
    RECALL,
    VALID_SCORES_CTE,
)

CONFUSION_METRICS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT *, tp + tn AS correct, fp + fn AS wrong, {ERROR_RATE}, {PRECISION}, {RECALL}, {F_MEASURE}, {AUC} AS auc
FROM (SELECT model_name, {CONFUSION_COUNTS} FROM usable GROUP BY model_name)"""

SEGMENT_METRICS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, grain, CASE WHEN grain <> 'week' THEN destination_id END AS destination_id,
       CASE WHEN grain <> 'destination' THEN date_trunc('week', scored_at)::DATE END AS week_start,
       {CONFUSION_COUNTS}, {ERROR_RATE}, {AUC} AS auc
FROM usable, (SELECT unnest(['destination', 'week', 'both']) AS grain) GROUP BY 1, 2, 3, 4"""

SCORE_CALIBRATION_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, least(floor(score * 10), 9)::INT AS band, count(*) AS row_count, avg(score) AS mean_score,
       avg(label) AS observed_rate, avg(pow(score - label, 2)) AS brier,
       avg(label) / nullif(any_value(overall), 0) AS lift
FROM (SELECT *, avg(label) OVER (PARTITION BY model_name) AS overall FROM usable) GROUP BY 1, 2"""

PAIRED_MODEL_COMPARISON_SQL = f"""
WITH {VALID_SCORES_CTE},
kept AS (
  SELECT DISTINCT ON (model_name, impression_id) model_name, impression_id, prediction = label AS ok
  FROM usable ORDER BY model_name, impression_id, scored_at DESC, score_id DESC)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right, count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS chi_square
FROM kept a JOIN kept b ON a.impression_id = b.impression_id AND a.model_name < b.model_name GROUP BY 1, 2"""


def rank_sum_auc_sql(group_cols: str, table: str = "usable") -> str:
    """Build a subquery that computes ROC AUC per group from the Mann-Whitney rank sum."""
    return f"""(
  SELECT {group_cols}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
         (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
  FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
        FROM {table} WINDOW up AS (PARTITION BY {group_cols} ORDER BY score))
  GROUP BY {group_cols})"""


RANKING_AUC_SQL = f"""
WITH {VALID_SCORES_CTE},
precisions AS (
  SELECT model_name, avg(share) FILTER (label = 1) AS average_precision
  FROM (SELECT *, avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS share FROM usable)
  GROUP BY model_name)
FROM {rank_sum_auc_sql("model_name")} JOIN precisions USING (model_name)"""

WITHIN_SEARCH_AUC_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, count(*) AS searches, count(roc_auc) AS mixed_searches, avg(roc_auc) AS mean_auc,
       weighted_avg(roc_auc, positives + negatives) AS weighted_auc
FROM {rank_sum_auc_sql("model_name, search_id")} GROUP BY model_name"""

_THRESHOLDS_CTE = f"""{VALID_SCORES_CTE},
cut_offs AS (
  SELECT DISTINCT model_name, score AS threshold,
         (sum(label) OVER down)::BIGINT AS tp, (sum(label) OVER whole - sum(label) OVER down)::BIGINT AS fn,
         (sum(1 - label) OVER down)::BIGINT AS fp, (sum(1 - label) OVER whole - sum(1 - label) OVER down)::BIGINT AS tn
  FROM usable WINDOW whole AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY score DESC))"""

ROC_PR_CURVE_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT model_name, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM cut_offs"""

BEST_THRESHOLD_SQL = f"""
WITH {_THRESHOLDS_CTE},
goals AS (
  SELECT *, unnest(['auc', 'f_measure']) AS goal, unnest([{AUC}, 2 * tp / (2 * tp + fp + fn)]) AS goal_value
  FROM cut_offs WHERE tp + fn > 0 AND fp + tn > 0)
SELECT DISTINCT ON (model_name, goal) model_name, goal, threshold, goal_value, tp, fn, fp, tn
FROM (FROM goals QUALIFY goal_value >= max(goal_value) OVER (PARTITION BY model_name, goal) - 1e-12)
ORDER BY model_name, goal, threshold DESC"""
