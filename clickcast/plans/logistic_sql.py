"""DuckDB reference SQL for the full-batch ``logistic`` queries."""

from clickcast.plans.features_sql import click_history_cte
from clickcast.plans.shared_sql import (
    AUC,
    BOOKING_TRAIN_CTE,
    CONFUSION_COUNTS,
    LINEAR_MODELS_CTE,
    LOG_LOSS,
    SCALED_FEATURES,
    DISTINCT_IMPRESSIONS_CTE,
    descent,
    scalers,
)

_WEIGHT_COLUMNS = (
    "(generate_subscripts(w, 1) - 1)::INT AS feature_no, unnest(w) AS weight"
)


def _fit_logistic_cte(num_features: int, step_sizes: str = "[10]") -> str:
    """Build CTEs that standardize ``examples(model, label, x)`` per model and run gradient descent from zero weights."""
    return f"""{scalers("examples")},
training AS MATERIALIZED (SELECT model, label, {SCALED_FEATURES} AS z FROM examples JOIN scalers USING (model)),
starts AS (SELECT model, unnest({step_sizes}) AS step_size, {[0] * num_features} AS w FROM scalers), {descent(num_features)}"""


_TRAINING_EXAMPLES_CTE = (
    f"{BOOKING_TRAIN_CTE}, examples AS (SELECT 0 AS model, label, x FROM booking_train)"
)

BOOKING_LOGREG_FULL_BATCH_FIT_SQL = f"""
WITH RECURSIVE {_TRAINING_EXAMPLES_CTE}, {_fit_logistic_cte(17)} SELECT {_WEIGHT_COLUMNS}, t AS iterations FROM fitted"""

BOOKING_LOGREG_LOSS_CURVES_SQL = f"""
WITH RECURSIVE {_TRAINING_EXAMPLES_CTE}, {_fit_logistic_cte(17, "[10, 50, 100, 200]")}
SELECT step_size, t AS iteration, avg({LOG_LOSS}) AS log_loss, sqrt(list_dot_product(w, w)) AS weight_norm, change_norm
FROM (SELECT *, list_dot_product(w, z) AS margin FROM descent JOIN training USING (model) WHERE t > 0)
GROUP BY ALL"""

BOOKING_LOGREG_WARM_RESTART_SQL = f"""
WITH RECURSIVE {BOOKING_TRAIN_CTE}, {LINEAR_MODELS_CTE},
training AS MATERIALIZED (SELECT 0 AS model, label, {SCALED_FEATURES} AS z FROM booking_train, newest_linear),
starts AS (SELECT 0 AS model, 10 AS step_size, w FROM newest_linear), {descent(17)}
SELECT (generate_subscripts(fitted.w, 1) - 1)::INT AS feature_no, unnest(starts.w) AS old_weight,
       unnest(fitted.w) AS weight, t AS iterations
FROM fitted JOIN starts USING (model)"""

SITE_BOOKING_MODELS_SQL = f"""
WITH RECURSIVE {DISTINCT_IMPRESSIONS_CTE},
examples AS MATERIALIZED (
  SELECT site AS model, booked AS label, x FROM shown WHERE site IS NOT NULL AND booked IN (0, 1)
  QUALIFY count(DISTINCT booked) OVER (PARTITION BY site) = 2),
{_fit_logistic_cte(17)}
SELECT model AS site, {_WEIGHT_COLUMNS}, example_count, t AS iterations
FROM fitted JOIN (SELECT model, count(*) AS example_count FROM examples GROUP BY model) USING (model)"""

_MONTHLY_EXAMPLES_CTE = """dated AS MATERIALIZED (
  SELECT impression_id, date_trunc('month', searched_at)::DATE AS month, booked AS label, x
  FROM shown WHERE searched_at IS NOT NULL AND booked IN (0, 1))"""

BOOKING_MONTHLY_BACKTEST_SQL = f"""
WITH RECURSIVE {DISTINCT_IMPRESSIONS_CTE}, {_MONTHLY_EXAMPLES_CTE},
examples AS MATERIALIZED (
  SELECT model, label, x FROM dated JOIN (SELECT DISTINCT month AS model FROM dated) ON month < model),
{_fit_logistic_cte(17)},
tested AS (
  SELECT model, label, (list_dot_product(w, {SCALED_FEATURES}) > 0)::INT AS prediction
  FROM fitted JOIN scalers USING (model) JOIN dated ON month = model)
SELECT model AS test_month, train_count, {CONFUSION_COUNTS}, {AUC} AS auc
FROM tested JOIN (SELECT model, count(*) AS train_count FROM examples GROUP BY model) USING (model)
GROUP BY model, train_count"""

BOOKING_CLICK_FEATURE_UPLIFT_SQL = f"""
WITH RECURSIVE {DISTINCT_IMPRESSIONS_CTE}, {_MONTHLY_EXAMPLES_CTE}, {click_history_cte("property")},
variants AS (SELECT unnest(['base', 'clicked', 'click_rate']) AS model),
varied AS MATERIALIZED (
  SELECT model, label, month = (SELECT max(month) FROM dated) AS is_test,
         list_append(x[1:16], CASE model WHEN 'base' THEN 0 WHEN 'clicked' THEN x[17]
                                         ELSE coalesce(property_click_rate, 0) END) AS x
  FROM dated JOIN property_history USING (impression_id), variants),
examples AS (FROM varied WHERE NOT is_test), {_fit_logistic_cte(17)},
tested AS (
  SELECT model, label, CASE WHEN w IS NOT NULL THEN list_dot_product(w, {SCALED_FEATURES}) END AS margin,
         (margin > 0)::INT AS prediction
  FROM varied LEFT JOIN fitted USING (model) LEFT JOIN scalers USING (model) WHERE is_test)
SELECT variant, test_count, log_loss, {AUC} AS auc
FROM (SELECT model AS variant, count(label) AS test_count, avg({LOG_LOSS}) AS log_loss, {CONFUSION_COUNTS}
      FROM variants LEFT JOIN tested USING (model) GROUP BY model)"""
