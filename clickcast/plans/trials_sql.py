"""DuckDB SQL for the queries in ``trials`` that read the trial log."""

_SETTING_COLUMNS = (
    "impurity, max_depth, max_bins, num_iterations, step_size, batch_fraction"
)
_TRIAL_RESULTS_CTE = """results AS (
  SELECT DISTINCT ON (run_id, learner, trial_no) * FROM trial_log WHERE isfinite(auc) AND auc BETWEEN 0 AND 1
  ORDER BY run_id, learner, trial_no, finished_at DESC, attempt_id DESC)"""

BEST_TRIAL_PER_RUN_SQL = f"""
WITH {_TRIAL_RESULTS_CTE}
SELECT run_id, learner, trial_no, auc, {_SETTING_COLUMNS}, count(*) OVER (PARTITION BY run_id, learner) AS trial_count
FROM results QUALIFY row_number() OVER (PARTITION BY run_id, learner ORDER BY auc DESC, trial_no) = 1"""

BEST_TRIAL_SQL = f"""
WITH {_TRIAL_RESULTS_CTE}
SELECT learner, run_id, trial_no, auc, {_SETTING_COLUMNS}, count(*) OVER (PARTITION BY learner) AS trial_count
FROM results QUALIFY row_number() OVER (PARTITION BY learner ORDER BY auc DESC, run_id, trial_no) = 1"""

GRID_POINT_SUMMARY_SQL = f"""
WITH {_TRIAL_RESULTS_CTE}
SELECT learner, {_SETTING_COLUMNS}, count(*) AS trial_count, avg(auc) AS mean_auc, count(*) FILTER (auc = best) AS top_count,
       avg(best - auc) AS mean_regret, avg(duration_s) FILTER (isfinite(duration_s)) AS mean_duration_s
FROM (SELECT *, max(auc) OVER (PARTITION BY run_id, learner) AS best FROM results) GROUP BY learner, {_SETTING_COLUMNS}"""

PENDING_GRID_TRIALS_SQL = f"""
WITH grid AS (
  SELECT 'tree' AS learner, n::INT AS trial_no, ['gini', 'entropy'][n // 36 + 1] AS impurity,
         [3, 5, 10, 15, 20, 25][n // 6 % 6 + 1] AS max_depth, [3, 5, 10, 50, 100, 200][n % 6 + 1] AS max_bins
  FROM range(72) AS trials(n)
  UNION ALL BY NAME
  SELECT 'logistic' AS learner, n::INT AS trial_no, [70, 80, 100][n // 12 + 1] AS num_iterations,
         [10, 20, 50, 70][n // 3 % 4 + 1]::DOUBLE AS step_size, [0.5, 0.8, 1][n % 3 + 1]::DOUBLE AS batch_fraction
  FROM range(36) AS trials(n))
SELECT run_id, learner, trial_no, {_SETTING_COLUMNS}, count(DISTINCT attempt_id) AS failed_attempts
FROM (SELECT DISTINCT run_id, learner FROM trial_log) JOIN grid USING (learner)
LEFT JOIN (SELECT run_id, learner, trial_no, attempt_id, auc FROM trial_log) USING (run_id, learner, trial_no)
GROUP BY run_id, learner, trial_no, {_SETTING_COLUMNS} HAVING count(*) FILTER (isfinite(auc) AND auc BETWEEN 0 AND 1) = 0"""
