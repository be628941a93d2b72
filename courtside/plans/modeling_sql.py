"""Reference SQL (DuckDB dialect) for the split, scaler and metric jobs."""

from courtside.plans.games_sql import GAMES_CTE, PREGAME_CTE

_COMPLETE = """, complete AS (SELECT * FROM games WHERE avg_pts_1 IS NOT NULL AND avg_pts_2 IS NOT NULL
  AND avg_pts_opp_1 IS NOT NULL AND avg_pts_opp_2 IS NOT NULL)
"""

# The fixed stand-in score: home net scoring minus away net scoring, squashed.
_SCORED = _COMPLETE + """, scored AS (SELECT game_id, season_id, result_1 AS y,
  1.0 / (1.0 + exp(-(avg_pts_1 - avg_pts_opp_1 - avg_pts_2 + avg_pts_opp_2) / 10.0)) AS p
  FROM complete)
"""

LABEL_COUNTS_SQL = GAMES_CTE + _COMPLETE + """, c AS (SELECT result_1, count(*) AS n FROM complete GROUP BY result_1)
SELECT result_1, n, n / sum(n) OVER () AS share,
  CAST(row_number() OVER (ORDER BY n DESC, result_1 ASC) AS INTEGER) AS rank FROM c"""

FIT_SCALER_SQL = GAMES_CTE + _COMPLETE + """SELECT feature, position, n, mean, std,
  CASE WHEN std > 0 THEN std ELSE 1.0 END AS scale FROM (
  SELECT 'avg_pts_1' AS feature, 1 AS position, count(*) AS n, avg(avg_pts_1) AS mean,
         stddev_pop(avg_pts_1) AS std FROM complete
  UNION ALL SELECT 'avg_pts_2', 2, count(*), avg(avg_pts_2), stddev_pop(avg_pts_2) FROM complete
  UNION ALL SELECT 'avg_pts_opp_1', 3, count(*), avg(avg_pts_opp_1), stddev_pop(avg_pts_opp_1)
    FROM complete
  UNION ALL SELECT 'avg_pts_opp_2', 4, count(*), avg(avg_pts_opp_2), stddev_pop(avg_pts_opp_2)
    FROM complete)"""

APPLY_SCALER_SQL = GAMES_CTE + _COMPLETE + """, s AS (SELECT
  avg(avg_pts_1) m1, stddev_pop(avg_pts_1) s1, avg(avg_pts_2) m2, stddev_pop(avg_pts_2) s2,
  avg(avg_pts_opp_1) m3, stddev_pop(avg_pts_opp_1) s3, avg(avg_pts_opp_2) m4,
  stddev_pop(avg_pts_opp_2) s4 FROM complete)
SELECT game_id,
  (avg_pts_1 - m1) / CASE WHEN s1 > 0 THEN s1 ELSE 1 END AS z_avg_pts_1,
  (avg_pts_2 - m2) / CASE WHEN s2 > 0 THEN s2 ELSE 1 END AS z_avg_pts_2,
  (avg_pts_opp_1 - m3) / CASE WHEN s3 > 0 THEN s3 ELSE 1 END AS z_avg_pts_opp_1,
  (avg_pts_opp_2 - m4) / CASE WHEN s4 > 0 THEN s4 ELSE 1 END AS z_avg_pts_opp_2,
  result_1
FROM complete, s"""

TRAIN_VAL_SPLIT_SQL = GAMES_CTE + _COMPLETE + """SELECT DISTINCT game_id,
  CAST(concat('0x', substr(md5(concat('42:', game_id)), 1, 8)) AS BIGINT) % 10000 < 2000
    AS is_validation
FROM complete"""


def _auc(source: str, group: str) -> str:
    """Exact AUC per group: for each positive, negatives with a lower score plus half the ties."""
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    return f""", counts AS (SELECT {g}p, count(*) FILTER (WHERE y = 1) AS pos,
    count(*) FILTER (WHERE y <> 1) AS neg FROM {source} GROUP BY {g}p),
  cum AS (SELECT {g}pos, neg, coalesce(sum(neg) OVER (
      {"PARTITION BY " + group if group else ""} ORDER BY p
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM counts),
  auc AS (SELECT {g}sum(pos) AS n_pos, sum(neg) AS n_neg,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
    FROM cum {"GROUP BY " + group if group else ""})
"""


EXACT_ROC_AUC_SQL = GAMES_CTE + _SCORED + _auc("scored", "") + """SELECT CAST(n_pos AS BIGINT) AS n_pos,
  CAST(n_neg AS BIGINT) AS n_neg, roc_auc FROM auc"""

_RATES = """, conf AS (SELECT {g} count(*) AS n,
  count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
  count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn,
  -avg(y * ln(least(greatest(p, 1e-7), 1 - 1e-7))
       + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7))) AS log_loss
  FROM scored {gb})
, rates AS (SELECT *, (tp + tn) / n AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM conf)
"""

EVALUATION_REPORT_SQL = GAMES_CTE + _SCORED + _auc("scored", "") + _RATES.format(g="", gb="") + """SELECT n,
  round(100 * accuracy, 2) AS accuracy, round(100 * precision, 2) AS precision,
  round(100 * recall, 2) AS recall, round(100 * f1, 2) AS f1, round(100 * roc_auc, 2) AS roc_auc
FROM rates, auc"""

METRICS_BY_SEASON_SQL = GAMES_CTE + _SCORED + _auc("scored", "season_id") + _RATES.format(
    g="season_id,", gb="GROUP BY season_id") + """SELECT season_id, n, accuracy, precision,
  recall, f1, log_loss, roc_auc FROM rates LEFT JOIN auc USING (season_id)"""

_PRE_SCORED = """, pre AS (SELECT * FROM games WHERE avg_pts_1 IS NOT NULL AND avg_pts_2 IS NOT NULL
  AND avg_pts_opp_1 IS NOT NULL AND avg_pts_opp_2 IS NOT NULL)
, scored AS (SELECT 'earlier_only' AS variant, result_1 AS y,
  1.0 / (1.0 + exp(-(avg_pts_1 - avg_pts_opp_1 - avg_pts_2 + avg_pts_opp_2) / 10.0)) AS p FROM pre)
"""

LEAKAGE_EARLIER_ONLY_SQL = PREGAME_CTE + _PRE_SCORED + _auc("scored", "variant") + """SELECT variant,
  CAST(n_pos + n_neg AS BIGINT) AS n, roc_auc FROM auc"""

REFERENCE_SQL = {
    "label_counts": LABEL_COUNTS_SQL,
    "fit_scaler": FIT_SCALER_SQL,
    "apply_scaler": APPLY_SCALER_SQL,
    "train_val_split": TRAIN_VAL_SPLIT_SQL,
    "exact_roc_auc": EXACT_ROC_AUC_SQL,
    "evaluation_report": EVALUATION_REPORT_SQL,
    "metrics_by_season": METRICS_BY_SEASON_SQL,
}
