"""DuckDB reference SQL for the exact (non-approximate) queries in ``features``."""

from clickcast.layouts import BOOKING
from clickcast.plans.shared_sql import (
    ALL_LINES_CTE,
    BOOKING_SCORE_CTE,
    BOOKING_TRAIN_CTE,
    STDDEV,
    FEATURE_NAMES,
    SCALED_FEATURES,
    SEQ_NO,
    DISTINCT_IMPRESSIONS_CTE,
    unnest_features_sql,
    list_to_columns_sql,
    scalers,
)

_BOOKING_SCALER_CTE = (
    f"{BOOKING_TRAIN_CTE}, {scalers('(SELECT 0 AS model, x FROM booking_train)')}"
)

FEATURE_MOMENTS_SQL = f"""
WITH {BOOKING_TRAIN_CTE}
SELECT feature_no, {FEATURE_NAMES}[feature_no + 1] AS feature_name, count(*) AS line_count, avg(value) AS mean,
       {STDDEV} AS deviation
FROM {unnest_features_sql("booking_train")} GROUP BY feature_no"""

STANDARDIZE_SQL = f"""
WITH {_BOOKING_SCALER_CTE}, {BOOKING_SCORE_CTE}
SELECT line_id, {list_to_columns_sql("z", BOOKING.features)} FROM (SELECT line_id, {SCALED_FEATURES} AS z FROM booking_score, scalers)"""

LABEL_FEATURE_ALIGN_SQL = f"""
WITH {_BOOKING_SCALER_CTE}
SELECT line_id, label, {list_to_columns_sql("z", BOOKING.features)} FROM (SELECT *, {SCALED_FEATURES} AS z FROM booking_train, scalers)"""

FIRST_N_SQL = f"""
WITH {_BOOKING_SCALER_CTE}, first_line AS (SELECT *, {SCALED_FEATURES} AS z FROM booking_train, scalers QUALIFY {SEQ_NO} = 1)
SELECT line_id, feature_no, value AS raw_value, z[feature_no + 1] AS scaled_value FROM {unnest_features_sql("first_line")}"""

FEATURE_DRIFT_REPORT_SQL = f"""
WITH {ALL_LINES_CTE},
cells AS (
  SELECT split_part(table_name, '_', 1) AS layout, split_part(table_name, '_', 2) AS purpose, feature_no, value,
         (texts[feature_no + 1] = '?')::INT AS missing
  FROM {unnest_features_sql("all_lines WHERE is_valid")}),
train AS (
  SELECT layout, feature_no, avg(value) AS train_mean, {STDDEV} AS deviation, avg(missing) AS train_missing,
         min(value) AS lowest, max(value) AS highest
  FROM cells WHERE purpose = 'train' GROUP BY ALL)
SELECT layout, feature_no, train_mean, avg(value) AS score_mean,
       (avg(value) - train_mean) / nullif(deviation, 0) AS mean_shift, train_missing, avg(missing) AS score_missing,
       count(*) FILTER (value NOT BETWEEN lowest AND highest) AS out_of_range
FROM cells JOIN train USING (layout, feature_no) WHERE purpose = 'score'
GROUP BY layout, feature_no, train_mean, deviation, train_missing"""

FEATURE_CORRELATIONS_SQL = f"""
WITH {BOOKING_TRAIN_CTE},
pairs AS (SELECT a::INT AS left_no, b::INT AS right_no FROM range(18) l(a), range(18) r(b) WHERE a < b),
cells AS (
  SELECT left_no, right_no, v[left_no + 1] AS a, v[right_no + 1] AS b
  FROM pairs LEFT JOIN (SELECT list_append(x, label) AS v FROM booking_train) ON true)
SELECT left_no, right_no, count(a) AS line_count,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM cells GROUP BY ALL"""

CLICK_BOOKING_RATES_SQL = f"""
WITH {DISTINCT_IMPRESSIONS_CTE}
SELECT CASE grouping(site, destination_id) WHEN 3 THEN 'all' WHEN 1 THEN 'site' ELSE 'destination' END AS grain,
       site, destination_id, count(*) AS shown, count(DISTINCT search_id) AS searches,
       count(*) FILTER (clicked = 1) AS click_count, count(*) FILTER (booked = 1) AS booking_count,
       avg(clicked) FILTER (clicked IN (0, 1)) AS click_rate, avg(booked) FILTER (booked IN (0, 1)) AS booking_rate,
       avg(booked) FILTER (booked IN (0, 1) AND clicked = 1) AS booking_rate_after_click
FROM shown GROUP BY ROLLUP (site, destination_id)"""


def click_history_cte(entity: str) -> str:
    """Build the ``<entity>_history`` CTE: per impression, the entity's count and click rate over earlier days."""
    return f"""{entity}_history AS (
  SELECT impression_id, coalesce(sum(known), 0)::BIGINT AS {entity}_shown,
         sum(clicks) / sum(known) AS {entity}_click_rate
  FROM shown LEFT JOIN (
    SELECT {entity}_id AS id, searched_at::DATE AS day, count(*) AS known, sum(clicked) AS clicks
    FROM shown WHERE clicked IN (0, 1) GROUP BY ALL) ON id = {entity}_id AND day < searched_at::DATE
  GROUP BY impression_id)"""


CLICK_RATE_FEATURES_SQL = f"""
WITH {DISTINCT_IMPRESSIONS_CTE}, {click_history_cte("property")}, {click_history_cte("destination")}
FROM property_history JOIN destination_history USING (impression_id)"""

LATE_LABEL_MERGE_SQL = f"""
WITH {DISTINCT_IMPRESSIONS_CTE},
latest AS (
  SELECT impression_id, count(DISTINCT update_id) AS updates,
         last(clicked ORDER BY updated_at, update_id) FILTER (clicked IN (0, 1)) AS new_clicked,
         last(booked ORDER BY updated_at, update_id) FILTER (booked IN (0, 1)) AS new_booked
  FROM label_updates GROUP BY impression_id)
SELECT impression_id, coalesce(new_clicked, s.clicked) AS clicked, coalesce(new_booked, s.booked) AS booked,
       coalesce(updates, 0) AS update_count,
       (coalesce(new_clicked, s.clicked) IS DISTINCT FROM s.clicked)
       OR (coalesce(new_booked, s.booked) IS DISTINCT FROM s.booked) AS changed
FROM shown s LEFT JOIN latest USING (impression_id)"""
