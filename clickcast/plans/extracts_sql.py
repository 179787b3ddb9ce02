"""DuckDB reference SQL for the queries in ``extracts``."""

from clickcast.layouts import BOOKING, CLICK
from clickcast.plans.shared_sql import (
    ALL_LINES_CTE,
    BOOKING_SCORE_CTE,
    BOOKING_TRAIN_CTE,
    CLICK_SCORE_CTE,
    CLICK_TRAIN_CTE,
    FEATURE_NAMES,
    SEQ_NO,
    list_to_columns_sql,
    number,
)

EXTRACT_FILE_AUDIT_SQL = f"""
WITH {ALL_LINES_CTE}
SELECT table_name, file_name, count(*) AS total_lines, count(*) FILTER (is_header) AS header_lines,
       count(*) FILTER (NOT is_header) AS data_lines, count(*) FILTER (is_valid) AS valid_lines,
       count(*) FILTER (is_valid AND label = 1) AS positive_lines,
       min(line_no) FILTER (NOT is_valid AND NOT is_header) AS first_bad_line_no,
       first_bad_line_no IS NULL AS strict_ok
FROM all_lines GROUP BY table_name, file_name"""

ROW_COUNT_SQL = f"""
WITH {ALL_LINES_CTE}
SELECT table_name, count(DISTINCT file_name) AS file_count, count(*) FILTER (NOT is_header) AS data_lines
FROM all_lines GROUP BY table_name"""

MALFORMED_LINE_QUARANTINE_SQL = f"""
WITH {ALL_LINES_CTE}
SELECT table_name, line_id,
       CASE WHEN NOT count_ok THEN 'field_count' WHEN list_count(x) < len(x) THEN 'bad_feature'
            ELSE 'bad_label' END AS reason,
       len(fields)::INT AS field_count,
       CASE reason WHEN 'bad_feature' THEN first_feature + list_position(x, NULL) - 1
                   WHEN 'bad_label' THEN 21 END::INT AS field_no,
       fields[field_no + 1] AS field_text
FROM all_lines WHERE NOT is_valid AND NOT is_header"""

FEATURE_FIELD_PROFILE_SQL = f"""
WITH {ALL_LINES_CTE},
cells AS (
  SELECT table_name, (generate_subscripts(texts, 1) - 1)::INT AS feature_no, unnest(texts) AS text
  FROM all_lines WHERE count_ok AND NOT is_header)
SELECT table_name, feature_no, {FEATURE_NAMES}[feature_no + 1] AS feature_name, count(value) AS number_count,
       count(*) FILTER (text = '?') AS missing_count, count(*) FILTER (text = '') AS empty_count,
       count(*) - number_count - missing_count - empty_count AS other_count,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, {number("text")} AS value FROM cells) GROUP BY table_name, feature_no"""

SCORING_FIRST_N_SQL = f"""
WITH {CLICK_SCORE_CTE}, {BOOKING_SCORE_CTE}
(SELECT table_name, {SEQ_NO} AS seq_no, line_id, label FROM click_score QUALIFY seq_no <= 500000)
UNION ALL
(SELECT table_name, {SEQ_NO} AS seq_no, line_id, label FROM booking_score QUALIFY seq_no <= 20000)"""

_DICTIONARIES_CTE = f"""{CLICK_TRAIN_CTE},
dictionaries AS (
  SELECT field_no, fields[field_no + 1] AS category, count(*) AS line_count,
         row_number() OVER (PARTITION BY field_no ORDER BY fields[field_no + 1]) - 1 AS code
  FROM click_train, (VALUES (2), (3), (4)) AS positions(field_no) GROUP BY 1, 2)"""

CATEGORY_INDEX_SQL = f"WITH {_DICTIONARIES_CTE} FROM dictionaries"

CATEGORY_ENCODE_SCORING_SQL = f"""
WITH {_DICTIONARIES_CTE}, {CLICK_SCORE_CTE}
SELECT line_id, d.code AS destination_code, p.code AS property_code, c.code AS channel_code,
       (3 - list_count([d.code, p.code, c.code]))::INT AS unseen_fields
FROM click_score
LEFT JOIN dictionaries d ON d.field_no = 2 AND d.category = fields[3]
LEFT JOIN dictionaries p ON p.field_no = 3 AND p.category = fields[4]
LEFT JOIN dictionaries c ON c.field_no = 4 AND c.category = fields[5]"""

HEADER_FILTER_SQL = f"WITH {CLICK_TRAIN_CTE} SELECT line_id, file_name, line_no FROM click_train_all WHERE NOT is_header"

SPLIT_FIELDS_SQL = f"""
WITH {CLICK_TRAIN_CTE} SELECT line_id, len(fields)::INT AS field_count, {list_to_columns_sql("fields", CLICK.fields)}
FROM click_train_all"""

IMPUTE_CAST_SQL = f"""
WITH {CLICK_TRAIN_CTE}
SELECT line_id, {list_to_columns_sql("x", CLICK.features)}, len(list_filter(texts, lambda text: text = '?'))::INT AS imputed_fields
FROM click_train"""

LABEL_SELECT_SQL = f"WITH {ALL_LINES_CTE} SELECT table_name, line_id, label FROM all_lines WHERE is_valid"

FEATURE_SLICE_SQL = f"WITH {BOOKING_TRAIN_CTE} SELECT line_id, {list_to_columns_sql('x', BOOKING.features)} FROM booking_train"

ASSEMBLE_EXAMPLES_SQL = f"WITH {CLICK_SCORE_CTE} SELECT line_id, label, {list_to_columns_sql('x', CLICK.features)} FROM click_score"
