"""Binary classification metrics. The positive class is 1, and ratios with a zero denominator are null.

``confusion_counts`` aggregates to the columns ``tp``, ``fn``, ``fp`` and ``tn``, which the other metrics read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, expr, when

# The (label, prediction) of each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fn": (1, 0), "fp": (0, 1), "tn": (0, 0)}
CONFUSION_SCHEMA = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)


def confusion_counts(
    prediction_col: str = "prediction", label_col: str = "label"
) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    return [
        expr(
            f"count_if({label_col} = {actual} AND {prediction_col} = {predicted}) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def correct() -> Column:
    return expr("tp + tn AS correct")


def wrong() -> Column:
    return expr("fp + fn AS wrong")


def error_rate() -> Column:
    return expr("try_divide(fp + fn, tp + fn + fp + tn) AS error_rate")


def auc(name: str = "auc") -> Column:
    """Return the ROC AUC of 0/1 predictions, which is the mean of the true-positive and true-negative rates."""
    return expr(f"(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2 AS {name}")


def _round_to_thousandths_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio in thousandths, rounded half up. Uses integers, as doubles misround ties like 1001/2000."""
    return (
        f"((2000 * ({numerator}) + ({denominator})) div nullif(2 * ({denominator}), 0))"
    )


_PRECISION_SQL = _round_to_thousandths_sql("tp", "tp + fp")
_RECALL_SQL = _round_to_thousandths_sql("tp", "tp + fn")
_F_MEASURE_SQL = _round_to_thousandths_sql(
    f"2 * {_PRECISION_SQL} * {_RECALL_SQL}",
    f"1000 * ({_PRECISION_SQL} + {_RECALL_SQL})",
)


def precision() -> Column:
    """Return precision rounded to three decimal places."""
    return expr(f"{_PRECISION_SQL} / 1000 AS precision")


def recall() -> Column:
    """Return recall rounded to three decimal places."""
    return expr(f"{_RECALL_SQL} / 1000 AS recall")


def f_measure() -> Column:
    """Return the F1 score to three decimal places, computed from the rounded precision and recall."""
    return expr(f"{_F_MEASURE_SQL} / 1000 AS f_measure")


def is_known_label(label_col: str) -> Column:
    """Check whether a logged label is 0 or 1. Null or any other value means the outcome is unknown."""
    return col(label_col).isin(0, 1)


def observed_rate(label_col: str) -> Column:
    """Return an aggregate expression for the positive rate among known labels."""
    return avg(when(is_known_label(label_col), col(label_col)))


def log_loss(margin_col: str = "margin", label_col: str = "label") -> Column:
    """Return the per-row logistic loss in nats, which is finite for any finite margin."""
    return expr(
        f"greatest({margin_col} * (1 - 2 * {label_col}), 0) + log1p(exp(-abs({margin_col})))"
    )
