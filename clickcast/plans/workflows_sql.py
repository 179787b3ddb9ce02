"""DuckDB SQL for the queries in ``workflows`` whose results do not depend on random sampling."""

from clickcast.plans.shared_sql import (
    AUC,
    CONFUSION_COUNTS,
    ERROR_RATE,
    F_MEASURE,
    PRECISION,
    RECALL,
    SCORED_BOOKINGS_CTE,
    SCORED_CLICKS_CTE,
    SEQ_NO,
)

CLICK_SCORING_JOB_SQL = f"""
WITH RECURSIVE {SCORED_CLICKS_CTE} SELECT line_id, {SEQ_NO} AS seq_no, label, prediction FROM leaves"""

BOOKING_SCORING_JOB_SQL = f"WITH {SCORED_BOOKINGS_CTE} SELECT line_id, label, probability, prediction FROM bookings"

PREDICTIONS_CSV_SINK_SQL = f"""
WITH RECURSIVE {SCORED_CLICKS_CTE} SELECT {SEQ_NO} AS seq_no, line_id, prediction FROM leaves"""

METRICS_CSV_SINK_SQL = f"""
WITH RECURSIVE {SCORED_CLICKS_CTE}
SELECT error_rate AS error, tp AS "TP", fn AS "FN", fp AS "FP", tn AS "TN"
FROM (SELECT {CONFUSION_COUNTS}, {ERROR_RATE} FROM leaves)"""

BATCH_SCORE_SQL = f"""
WITH RECURSIVE {SCORED_CLICKS_CTE}, {SCORED_BOOKINGS_CTE},
matrices AS (
  SELECT 'click_score_lines' AS table_name, {CONFUSION_COUNTS} FROM leaves
  UNION ALL SELECT 'booking_score_lines', {CONFUSION_COUNTS} FROM bookings)
SELECT *, tp + tn AS correct, fp + fn AS wrong, {ERROR_RATE}, {PRECISION}, {RECALL}, {F_MEASURE}, {AUC} AS auc
FROM matrices"""
