"""DuckDB reference SQL for the ``saved_models`` queries."""

from clickcast.plans.shared_sql import (
    AUC,
    BOOKING_SCORE_CTE,
    CONFUSION_COUNTS,
    CLICK_SCORE_CTE,
    ERROR_RATE,
    LINEAR_MODELS_CTE,
    MARGIN,
    LATEST_TREE_CTE,
    PROBABILITY,
    SCORED_BOOKINGS_CTE,
    SCORED_CLICKS_CTE,
    DISTINCT_IMPRESSIONS_CTE,
    walk,
)

_IMPRESSION_LEAVES_CTE = f"{DISTINCT_IMPRESSIONS_CTE}, {LATEST_TREE_CTE}, {LINEAR_MODELS_CTE}, {walk('shown', 'newest_tree', 'impression_id')}"

TREE_PREDICT_SQL = f"""
WITH RECURSIVE {_IMPRESSION_LEAVES_CTE} SELECT impression_id, click_prob AS probability, prediction FROM leaves"""

LOGREG_PREDICT_SQL = f"""
WITH {DISTINCT_IMPRESSIONS_CTE}, {LINEAR_MODELS_CTE}
SELECT impression_id, {PROBABILITY} AS probability, ({MARGIN} > 0)::DOUBLE AS prediction FROM shown, newest_linear"""

SCORE_LABEL_ALIGN_SQL = f"WITH RECURSIVE {SCORED_CLICKS_CTE} SELECT line_id, file_name, prediction, label FROM leaves"

MODEL_SAVE_SQL = f"""
WITH RECURSIVE {SCORED_CLICKS_CTE}, {SCORED_BOOKINGS_CTE}
SELECT 'tree' AS learner, line_id, click_prob AS probability, prediction FROM leaves
UNION ALL SELECT 'logistic', line_id, probability, prediction FROM bookings"""

PREDICTED_RATES_BY_DESTINATION_SQL = f"""
WITH RECURSIVE {_IMPRESSION_LEAVES_CTE}
SELECT destination_id, date_trunc('month', searched_at)::DATE AS search_month, count(*) AS shown,
       avg(prediction) AS predicted_click_rate, avg(({MARGIN} > 0)::INT) AS predicted_booking_rate,
       avg(click_prob) AS mean_click_prob, avg(clicked) FILTER (clicked IN (0, 1)) AS click_rate,
       avg(booked) FILTER (booked IN (0, 1)) AS booking_rate
FROM shown JOIN (SELECT impression_id, prediction, click_prob FROM leaves) USING (impression_id), newest_linear
GROUP BY 1, 2"""

_RANKED_RESULTS_CTE = f"""{_IMPRESSION_LEAVES_CTE},
after_click AS (SELECT * REPLACE (list_append(x[1:16], 1) AS x) FROM shown),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY joint_prob DESC, impression_id)::INT AS rank_no,
         row_number() OVER (PARTITION BY search_id ORDER BY list_slot NULLS LAST, impression_id) AS logged_rank
  FROM (SELECT *, {PROBABILITY} AS booking_prob, click_prob * booking_prob AS joint_prob
        FROM after_click JOIN (SELECT impression_id, click_prob FROM leaves) USING (impression_id), newest_linear))"""

TWO_STAGE_SEARCH_RANKING_SQL = f"""
WITH RECURSIVE {_RANKED_RESULTS_CTE}
SELECT search_id, rank_no, impression_id, property_id, click_prob, booking_prob, joint_prob
FROM ranked WHERE rank_no <= 3"""

SEARCH_RANKING_QUALITY_SQL = f"""
WITH RECURSIVE {_RANKED_RESULTS_CTE}
SELECT ordering, count(*) AS booked_searches, avg(best) AS mean_rank, avg(1 / best) AS mean_reciprocal_rank,
       avg((best <= 3)::INT) AS top_share
FROM (SELECT unnest(['logged', 'models']) AS ordering, unnest([min(logged_rank), min(rank_no)]) AS best
      FROM ranked WHERE booked = 1 GROUP BY search_id)
GROUP BY ordering"""

POSITION_BIAS_REPORT_SQL = f"""
WITH RECURSIVE {DISTINCT_IMPRESSIONS_CTE}, {LATEST_TREE_CTE},
placed AS (
  SELECT list_slot, clicked, unnest([false, true]) AS moved, unnest([x, list_prepend(1, x[2:])]) AS x
  FROM shown WHERE clicked IN (0, 1)),
{walk("placed", "newest_tree", "list_slot, clicked, moved")}
SELECT list_slot, count(*) FILTER (moved) AS shown, avg(clicked) AS click_rate,
       avg(click_prob) FILTER (NOT moved) AS mean_click_prob, avg(click_prob) FILTER (moved) AS first_slot_click_prob
FROM leaves GROUP BY list_slot"""

SAVED_MODELS_LEADERBOARD_SQL = f"""
WITH RECURSIVE {CLICK_SCORE_CTE}, {BOOKING_SCORE_CTE}, {LINEAR_MODELS_CTE}, {walk("click_score", "tree_nodes", "label")},
scored AS (
  SELECT 'tree' AS learner, model_id, label, prediction FROM leaves
  UNION ALL SELECT 'logistic', model_id, label, ({MARGIN} > 0)::DOUBLE FROM booking_score, linear_models
  UNION ALL SELECT 'tree', model_id, NULL, NULL FROM tree_nodes
  UNION ALL SELECT 'logistic', model_id, NULL, NULL FROM linear_models)
SELECT *, row_number() OVER (PARTITION BY learner ORDER BY auc DESC NULLS LAST, model_id)::INT AS rank_no
FROM (SELECT learner, model_id, {CONFUSION_COUNTS}, {ERROR_RATE}, {AUC} AS auc FROM scored GROUP BY learner, model_id)"""


def _feature_ablation_sql(table: str) -> str:
    """Build a subquery that emits each row once unchanged (``lost`` is -1) and once with each feature set to zero."""
    return f"""(SELECT line_id, label, lost, list_transform(x, lambda v, i: if(i = lost + 1, 0, v)) AS x
                FROM (SELECT line_id, label, x, unnest(range(-1, len(x)))::INT AS lost FROM {table}))"""


def _balanced_accuracy_sql(prediction_col: str) -> str:
    return f"(avg({prediction_col}) FILTER (label = 1) + avg(1 - {prediction_col}) FILTER (label = 0)) / 2"


MISSING_FEATURE_IMPACT_SQL = f"""
WITH RECURSIVE {CLICK_SCORE_CTE}, {BOOKING_SCORE_CTE}, {LATEST_TREE_CTE}, {LINEAR_MODELS_CTE},
{walk(_feature_ablation_sql("click_score"), "newest_tree", "line_id, label, lost")},
scored AS MATERIALIZED (
  SELECT 'tree' AS learner, line_id, label, lost AS feature_no, prediction FROM leaves
  UNION ALL
  SELECT 'logistic', line_id, label, lost, ({MARGIN} > 0)::DOUBLE FROM {_feature_ablation_sql("booking_score")}, newest_linear),
features AS (
  SELECT 'tree' AS learner, unnest(range(16))::INT AS feature_no UNION ALL SELECT 'logistic', unnest(range(17))::INT)
SELECT learner, feature_no, count(*) FILTER (prediction <> base) AS changed_lines,
       {_balanced_accuracy_sql("base")} AS base_auc, {_balanced_accuracy_sql("prediction")} AS missing_auc
FROM features LEFT JOIN scored USING (learner, feature_no)
LEFT JOIN (SELECT learner, line_id, prediction AS base FROM scored WHERE feature_no = -1) USING (learner, line_id)
GROUP BY learner, feature_no"""

BOOKING_UNSCALED_SCORING_AUDIT_SQL = f"""
WITH {BOOKING_SCORE_CTE}, {LINEAR_MODELS_CTE},
both_ways AS (
  SELECT model_id, label, ({MARGIN} > 0)::INT AS scaled, (list_dot_product(w, x) > 0)::INT AS raw
  FROM booking_score, linear_models
  UNION ALL SELECT model_id, NULL, NULL, NULL FROM linear_models)
SELECT model_id, scaling, {CONFUSION_COUNTS}, {ERROR_RATE}, count(*) FILTER (scaled <> raw) AS differing_lines
FROM (SELECT *, unnest(['scaled', 'raw']) AS scaling, unnest([scaled, raw]) AS prediction FROM both_ways)
GROUP BY model_id, scaling"""
