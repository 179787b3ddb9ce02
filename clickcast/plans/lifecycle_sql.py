"""DuckDB reference SQL for the ``lifecycle`` queries that do not train a model."""

from clickcast.layouts import CLICK_FEATURES
from clickcast.plans.features_sql import LATE_LABEL_MERGE_SQL
from clickcast.plans.shared_sql import number

_RAW_FEATURE_EXPRS = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
    for name in CLICK_FEATURES
)

LOG_EXTRACT_EXPORT_JOB_SQL = f"""
WITH settled AS ({LATE_LABEL_MERGE_SQL}),
dated AS (
  SELECT date_trunc('month', searched_at)::DATE AS search_month, s.clicked, s.booked, [{_RAW_FEATURE_EXPRS}] AS x
  FROM (SELECT DISTINCT * FROM impressions) JOIN settled s USING (impression_id) WHERE searched_at IS NOT NULL),
lines AS (
  SELECT 'click' AS layout, search_month, clicked AS label, x FROM dated WHERE clicked IN (0, 1)
  UNION ALL
  SELECT 'booking', search_month, booked, x || [CASE WHEN clicked IN (0, 1) THEN clicked::DOUBLE END]
  FROM dated WHERE booked IN (0, 1))
SELECT layout, search_month, feature_no, count(*) AS line_count, count(*) FILTER (label = 1) AS positive_count,
       count(*) - count(value) AS missing_count, avg(value) AS mean_value
FROM (SELECT *, (generate_subscripts(x, 1) - 1)::INT AS feature_no, unnest(x) AS value FROM lines)
GROUP BY ALL"""

ANY_WIDTH_LOAD_JOB_SQL = f"""
WITH lines AS (
  SELECT *, 'click_train_lines' AS table_name, 5 AS skipped FROM click_train_lines
  UNION ALL SELECT *, 'booking_train_lines', 4 FROM booking_train_lines),
cut AS (
  SELECT *, string_split(line_text, ',') AS fields, greatest(len(string_split(first_line, ',')) - 6, 0)::INT AS width
  FROM (SELECT *, first(line_text) OVER (PARTITION BY table_name, file_name ORDER BY line_no, line_id) AS first_line
        FROM lines)),
parsed AS (
  SELECT *, {number("fields[skipped + width + 1]")} AS label,
         list_transform(fields[skipped + 1:skipped + width],
                        lambda text: CASE WHEN text = '?' THEN 0 ELSE {number("text")} END) AS x
  FROM cut),
judged AS (
  SELECT *,
         coalesce(width > 0 AND len(fields) = width + 6 AND list_count(x) = width AND label IN (0, 1), false) AS fine,
         ltrim(line_text, chr(65279)) = ltrim(first_line, chr(65279)) AS like_first
  FROM parsed)
SELECT table_name, file_name, width AS feature_count, count(*) FILTER (NOT fine AND like_first) AS header_lines,
       count(*) FILTER (NOT fine AND NOT like_first) AS rejected_lines, count(*) FILTER (fine) AS example_lines,
       count(*) FILTER (fine AND label = 1) AS positive_lines,
       coalesce(sum(list_sum(x)) FILTER (fine), 0) AS feature_sum
FROM judged GROUP BY ALL"""
