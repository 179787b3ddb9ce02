"""Shared CTEs for the DuckDB reference SQL that the Spark queries are tested against.

They implement the definitions directly, field by field and row by row, and share no logic with the Spark code.
DuckDB lists are 1-indexed.
"""

from collections.abc import Sequence

from clickcast.layouts import BOOKING_FEATURES

FEATURE_NAMES = repr(list(BOOKING_FEATURES))


def number(field_expr: str) -> str:
    """Build an expression that parses a string field as a finite double, or yields null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({field_expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _parsed_lines_cte(name: str, field_count: int, feature_offset: int) -> str:
    """Build the CTEs ``<name>_all`` (all lines with validation flags) and ``<name>`` (valid lines with features ``x``)."""
    return f"""
{name}_fields AS (
  SELECT *, '{name}_lines' AS table_name, {feature_offset} AS first_feature, string_split(line_text, ',') AS fields,
         len(fields) = {field_count} AS count_ok, fields[{feature_offset + 1}:21] AS texts
  FROM {name}_lines),
{name}_values AS (
  SELECT *, list_transform(texts, lambda text: CASE WHEN text = '?' THEN 0 ELSE {number("text")} END) AS x,
         {number("fields[22]")} AS label
  FROM {name}_fields),
{name}_all AS MATERIALIZED (
  SELECT *, NOT is_valid AND bool_or(line_no = 1) OVER (PARTITION BY file_name, line_text) AS is_header
  FROM (SELECT *, coalesce(count_ok AND list_count(x) = len(x) AND label IN (0, 1), false) AS is_valid
        FROM {name}_values)),
{name} AS MATERIALIZED (SELECT * FROM {name}_all WHERE is_valid)"""


CLICK_TRAIN_CTE = _parsed_lines_cte("click_train", 22, 5)
CLICK_SCORE_CTE = _parsed_lines_cte("click_score", 22, 5)
BOOKING_TRAIN_CTE = _parsed_lines_cte("booking_train", 23, 4)
BOOKING_SCORE_CTE = _parsed_lines_cte("booking_score", 23, 4)
ALL_LINES_CTE = f"""{CLICK_TRAIN_CTE}, {CLICK_SCORE_CTE}, {BOOKING_TRAIN_CTE}, {BOOKING_SCORE_CTE},
all_lines AS (
  FROM click_train_all UNION ALL FROM click_score_all
  UNION ALL FROM booking_train_all UNION ALL FROM booking_score_all)"""

_IMPUTED_FEATURE_EXPRS = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE ELSE 0 END"
    for name in BOOKING_FEATURES
)
DISTINCT_IMPRESSIONS_CTE = f"shown AS MATERIALIZED (SELECT *, [{_IMPUTED_FEATURE_EXPRS}] AS x FROM (SELECT DISTINCT * FROM impressions))"

# isfinite is required: Parquet statistics exclude NaN, and DuckDB optimizes away range checks they appear to guarantee.
VALID_SCORES_CTE = """usable AS (
  SELECT *, outcome AS label, (score > 0.5)::INT AS prediction FROM score_log
  WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND outcome IN (0, 1))"""

LATEST_TREE_CTE = "newest_tree AS (SELECT * FROM tree_nodes WHERE model_id = (SELECT max(model_id) FROM tree_nodes))"
LINEAR_MODELS_CTE = """
linear_models AS (
  SELECT model_id, list(center ORDER BY feature_no) AS center, list(spread ORDER BY feature_no) AS spread,
         list(weight ORDER BY feature_no) AS w
  FROM linear_weights GROUP BY model_id),
newest_linear AS (SELECT * FROM linear_models ORDER BY model_id DESC LIMIT 1)"""

SCALED_FEATURES = "list_transform(x, lambda v, i: CASE WHEN spread[i] = 0 THEN 0 ELSE (v - center[i]) / spread[i] END)"
MARGIN = f"list_dot_product(w, {SCALED_FEATURES})"
PROBABILITY = f"(1 / (1 + exp(least(-{MARGIN}, 700))))"
STDDEV = "CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_samp(value) END"

CONFUSION_COUNTS = """count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
ERROR_RATE = "(fp + fn) / nullif(tp + fn + fp + tn, 0) AS error_rate"
AUC = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2"
_PRECISION_PER_MILLE = "floor(1000 * tp / nullif(tp + fp, 0) + 0.5)"
_RECALL_PER_MILLE = "floor(1000 * tp / nullif(tp + fn, 0) + 0.5)"
PRECISION = f'{_PRECISION_PER_MILLE} / 1000 AS "precision"'
RECALL = f"{_RECALL_PER_MILLE} / 1000 AS recall"
F_MEASURE = f"floor(2 * {_PRECISION_PER_MILLE} * {_RECALL_PER_MILLE} / nullif({_PRECISION_PER_MILLE} + {_RECALL_PER_MILLE}, 0) + 0.5) / 1000 AS f_measure"


def list_to_columns_sql(list_expr: str, column_names: Sequence[str]) -> str:
    """Build a projection with one named column per list element."""
    return ", ".join(
        f"{list_expr}[{index}] AS {name}"
        for index, name in enumerate(column_names, start=1)
    )


def unnest_features_sql(table: str) -> str:
    """Build a subquery that unnests ``x`` into one row per feature, with ``feature_no`` and ``value`` columns."""
    return f"(SELECT *, unnest(x) AS value, (generate_subscripts(x, 1) - 1)::INT AS feature_no FROM {table})"


def scalers(table: str) -> str:
    """Build the ``scalers`` CTE with feature means (``center``) and standard deviations (``spread``) per ``model``."""
    return f"""scalers AS (
  SELECT model, list(mean ORDER BY feature_no) AS center, list(deviation ORDER BY feature_no) AS spread
  FROM (SELECT model, feature_no, avg(value) AS mean, {STDDEV} AS deviation FROM {unnest_features_sql(table)} GROUP BY ALL)
  GROUP BY model)"""


def walk(table: str, nodes_table: str, passthrough_cols: str) -> str:
    """Build the tree traversal CTEs ``visits`` (every node on each row's path) and ``leaves`` (the leaf it reaches)."""
    return f"""
visits AS (
  SELECT {passthrough_cols}, x, model_id, node_no FROM {table}, {nodes_table} WHERE node_no = 1
  UNION ALL
  SELECT {passthrough_cols}, x, model_id, 2 * node_no + (x[feature_no + 1] > threshold)::INT
  FROM visits JOIN {nodes_table} USING (model_id, node_no) WHERE feature_no >= 0),
leaves AS (
  SELECT *, node_class::DOUBLE AS prediction FROM visits JOIN {nodes_table} USING (model_id, node_no) WHERE feature_no < 0)"""


def descent(num_features: int) -> str:
    """Build CTEs for full-batch gradient descent from ``starts(model, step_size, w)`` on ``training(model, label, z)``.

    ``descent`` contains every iteration, and ``fitted`` contains the final iteration per model and step size.
    """
    gradient_exprs = ", ".join(
        f"avg(residual * z[{index}])" for index in range(1, num_features + 1)
    )
    return f"""
descent AS (
  SELECT model, step_size::DOUBLE AS step_size, 0 AS t, w::DOUBLE[] AS w, 0::DOUBLE AS change_norm FROM starts
  UNION ALL
  SELECT model, step_size, t + 1, moved, list_distance(moved, w) FROM (
    SELECT *, list_transform(w, lambda v, i: v - step_size / sqrt(t + 1) * (gradient[i] + 0.01 * v)) AS moved FROM (
      SELECT model, step_size, t, w, [{gradient_exprs}] AS gradient FROM (
        SELECT *, 1 / (1 + exp(least(-list_dot_product(w, z), 700))) - label AS residual
        FROM descent JOIN training USING (model)
        WHERE t < 100 AND NOT (t > 1 AND change_norm < 0.001 * greatest(1, sqrt(list_dot_product(w, w)))))
      GROUP BY model, step_size, t, w))),
fitted AS (SELECT * FROM descent QUALIFY t = max(t) OVER (PARTITION BY model, step_size))"""


LOG_LOSS = "greatest(margin, 0) - label * margin + ln(1 + exp(-abs(margin)))"

SCORED_CLICKS_CTE = f"""{CLICK_SCORE_CTE}, {LATEST_TREE_CTE},
{walk("click_score", "newest_tree", "line_id, file_name, line_no, label")}"""
SCORED_BOOKINGS_CTE = f"""{BOOKING_SCORE_CTE}, {LINEAR_MODELS_CTE},
bookings AS (
  SELECT line_id, file_name, line_no, label, {PROBABILITY} AS probability, ({MARGIN} > 0)::DOUBLE AS prediction
  FROM booking_score, newest_linear)"""
SEQ_NO = "row_number() OVER (ORDER BY file_name, line_no, line_id)"
