"""DuckDB SQL for the queries in ``trees`` that do not use binning."""

from clickcast.plans.shared_sql import (
    AUC,
    CONFUSION_COUNTS,
    CLICK_SCORE_CTE,
    CLICK_TRAIN_CTE,
    FEATURE_NAMES,
    LATEST_TREE_CTE,
    unnest_features_sql,
    walk,
)


def _impurity_sql(positive_rate: str) -> str:
    p = f"({positive_rate})"
    return f"""CASE WHEN {p} IN (0, 1) THEN 0 WHEN impurity = 'gini' THEN 2 * {p} * (1 - {p})
                    ELSE -{p} * log2({p}) - (1 - {p}) * log2(1 - {p}) END"""


def _candidates(source_table: str, impurities: str) -> str:
    """Build a subquery with the gain of each midpoint split, from a table with ``node_no``, ``label`` and ``x``."""
    return f"""(
  SELECT *, {_impurity_sql("clicks / lines")} - left_lines / lines * {_impurity_sql("left_clicks / left_lines")}
            - (lines - left_lines) / lines * {_impurity_sql("(clicks - left_clicks) / (lines - left_lines)")} AS gain
  FROM (SELECT node_no, feature_no, (value + lead(value) OVER up) / 2 AS threshold,
               (sum(count(*)) OVER up)::BIGINT AS left_lines, (sum(sum(label)) OVER up)::BIGINT AS left_clicks,
               sum(count(*)) OVER whole AS lines, sum(sum(label)) OVER whole AS clicks
        FROM {unnest_features_sql(source_table)} GROUP BY node_no, feature_no, value
        WINDOW whole AS (PARTITION BY node_no, feature_no), up AS (PARTITION BY node_no, feature_no ORDER BY value)),
       (SELECT unnest({impurities}) AS impurity)
  WHERE threshold IS NOT NULL)"""


_ROOT_LEVEL_CTE = f"{CLICK_TRAIN_CTE}, level_0 AS (SELECT 1::BIGINT AS node_no, label, x FROM click_train)"

CLICK_BEST_SPLITS_SQL = f"""
WITH {_ROOT_LEVEL_CTE}
SELECT DISTINCT ON (impurity, feature_no) impurity, feature_no, threshold, gain, left_lines, left_clicks
FROM (FROM {_candidates("level_0", "['gini', 'entropy']")}
      QUALIFY gain >= max(gain) OVER (PARTITION BY impurity, feature_no) - 1e-12)
ORDER BY impurity, feature_no, threshold"""


def _tree_level_cte(depth: int) -> str:
    return f"""
splits_{depth} AS MATERIALIZED (
  SELECT DISTINCT ON (node_no) node_no, feature_no, threshold
  FROM (SELECT *, max(gain) OVER (PARTITION BY node_no) AS best FROM {_candidates(f"level_{depth}", "['entropy']")})
  WHERE best > 1e-12 AND gain >= best - 1e-12 ORDER BY node_no, feature_no, threshold),
level_{depth + 1} AS MATERIALIZED (
  SELECT 2 * node_no + (x[feature_no + 1] > threshold)::INT AS node_no, label, x
  FROM level_{depth} JOIN splits_{depth} USING (node_no))"""


CLICK_EXACT_TREE_SQL = f"""
WITH {_ROOT_LEVEL_CTE}, {", ".join(_tree_level_cte(depth) for depth in range(5))}
SELECT node_no, depth, feature_no, threshold, count(*) AS line_count, count(*) FILTER (label = 1) AS click_count,
       (2 * click_count > line_count)::INT AS node_class
FROM ({" UNION ALL ".join(f"SELECT *, {depth} AS depth FROM level_{depth}" for depth in range(6))})
LEFT JOIN ({" UNION ALL ".join(f"FROM splits_{depth}" for depth in range(5))}) USING (node_no)
GROUP BY node_no, depth, feature_no, threshold"""


def _node_counts_cte(source_table: str, nodes_table: str = "tree_nodes") -> str:
    return f"""{walk(source_table, nodes_table, "label")},
traffic AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY node_no << (31 - depth), depth) AS print_no
  FROM (SELECT nodes.*, floor(log2(node_no + 0.5))::INT AS depth, count(label) AS line_count,
               count(*) FILTER (label = 1) AS click_count
        FROM {nodes_table} nodes LEFT JOIN visits USING (model_id, node_no) GROUP BY ALL))"""


SAVED_TREE_DESCRIBE_SQL = f"""
WITH RECURSIVE {CLICK_SCORE_CTE}, {_node_counts_cte("click_score")}
SELECT model_id, node_no, depth, print_no,
       CASE WHEN feature_no >= 0 THEN {FEATURE_NAMES}[feature_no + 1] END AS feature_name,
       CASE WHEN feature_no >= 0 THEN threshold END AS threshold,
       click_prob, line_count, click_count / nullif(line_count, 0) AS click_rate
FROM traffic"""

TREE_DESCRIBE_SQL = f"""
WITH RECURSIVE {CLICK_TRAIN_CTE}, {LATEST_TREE_CTE}, {_node_counts_cte("click_train", "newest_tree")}
SELECT print_no,
       repeat('  ', depth) || CASE WHEN depth = 0 THEN '' WHEN node_no % 2 = 0 THEN 'then ' ELSE 'else ' END
       || CASE WHEN feature_no < 0 THEN 'predict ' || node_class
               ELSE 'if ' || {FEATURE_NAMES}[feature_no + 1] || ' <= ' || threshold END AS rule,
       line_count, click_count
FROM traffic"""

SAVED_TREE_FEATURE_IMPORTANCE_SQL = f"""
WITH RECURSIVE {CLICK_TRAIN_CTE}, {_node_counts_cte("click_train")},
masses AS (
  SELECT *, coalesce(2 * click_count * (line_count - click_count) / nullif(line_count, 0), 0) AS mass FROM traffic),
decreases AS (
  SELECT p.model_id, p.feature_no,
         CASE WHEN l.click_count * r.line_count = r.click_count * l.line_count THEN 0
              ELSE p.mass - l.mass - r.mass END AS decrease
  FROM masses p JOIN masses l ON l.model_id = p.model_id AND l.node_no = 2 * p.node_no
                JOIN masses r ON r.model_id = p.model_id AND r.node_no = 2 * p.node_no + 1)
SELECT model_id, feature_no, count(decrease) AS split_count,
       coalesce(sum(decrease) / nullif(sum(sum(decrease)) OVER (PARTITION BY model_id), 0), 0) AS importance
FROM (SELECT model_id, unnest(range(16))::INT AS feature_no FROM tree_nodes WHERE node_no = 1)
LEFT JOIN decreases USING (model_id, feature_no) GROUP BY model_id, feature_no"""

SAVED_TREE_DEPTH_CURVE_SQL = f"""
WITH RECURSIVE {CLICK_SCORE_CTE}, {_node_counts_cte("click_score")},
cuts AS (SELECT model_id, unnest(range(max(depth) + 1))::INT AS max_depth FROM traffic GROUP BY model_id),
stops AS (
  SELECT model_id, max_depth, label, node_class AS prediction
  FROM visits JOIN traffic USING (model_id, node_no) JOIN cuts USING (model_id)
  WHERE depth = max_depth OR (depth < max_depth AND feature_no < 0))
SELECT model_id, max_depth, {CONFUSION_COUNTS}, {AUC} AS auc
FROM cuts LEFT JOIN stops USING (model_id, max_depth) GROUP BY model_id, max_depth"""

SAVED_TREE_PRUNE_SQL = f"""
WITH RECURSIVE {CLICK_SCORE_CTE}, {_node_counts_cte("click_score")},
own AS MATERIALIZED (
  SELECT *, CASE node_class WHEN 1 THEN line_count - click_count ELSE click_count END AS own_errors FROM traffic),
upward AS (
  SELECT model_id, node_no, depth, node_class, true AS is_leaf, own_errors AS error_count
  FROM own WHERE depth = (SELECT max(depth) FROM own)
  UNION ALL
  SELECT model_id, node_no, depth, node_class, coalesce(own_errors <= below, true), least(own_errors, below)::BIGINT
  FROM own LEFT JOIN (SELECT model_id, node_no // 2 AS node_no, sum(error_count) AS below FROM upward GROUP BY 1, 2)
       USING (model_id, node_no)
  WHERE depth = (SELECT min(depth) - 1 FROM upward)),
kept AS (
  FROM upward WHERE node_no = 1
  UNION ALL
  SELECT child.* FROM kept JOIN upward child ON child.model_id = kept.model_id AND child.node_no // 2 = kept.node_no
  WHERE NOT kept.is_leaf)
SELECT model_id, node_no, is_leaf, node_class, error_count FROM kept"""
