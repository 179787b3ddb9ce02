"""DuckDB reference SQL for the queries in ``file_metrics``."""

from clickcast.plans.shared_sql import (
    AUC,
    CONFUSION_COUNTS,
    ERROR_RATE,
    F_MEASURE,
    PRECISION,
    RECALL,
    SCORED_CLICKS_CTE,
)

CONFUSION_MATRIX_SQL = f"WITH RECURSIVE {SCORED_CLICKS_CTE} SELECT file_name, {CONFUSION_COUNTS} FROM leaves GROUP BY file_name"
CORRECT_WRONG_COUNTS_SQL = f"SELECT file_name, tp + tn AS correct, fp + fn AS wrong FROM ({CONFUSION_MATRIX_SQL})"
ERROR_RATE_SQL = f"SELECT file_name, {ERROR_RATE} FROM ({CONFUSION_MATRIX_SQL})"
PRECISION_SQL = f"SELECT file_name, {PRECISION} FROM ({CONFUSION_MATRIX_SQL})"
RECALL_SQL = f"SELECT file_name, {RECALL} FROM ({CONFUSION_MATRIX_SQL})"
F_MEASURE_SQL = f"SELECT file_name, {F_MEASURE} FROM ({CONFUSION_MATRIX_SQL})"
AUC_ROC_SQL = f"SELECT file_name, {AUC} AS auc FROM ({CONFUSION_MATRIX_SQL})"
