"""DuckDB SQL equivalents of the monitoring jobs' final results."""

from riskladder.plans.evaluation_sql import class_metrics_sql
from riskladder.plans.shared_sql import DEDUPLICATED_EVENTS, SCORE_EXPR


def _score_bins_sql(quantiles: list[float]) -> str:
    """Build CTEs that bin stored applications and timestamped events by the number of thresholds below their score."""
    thresholds_sql = f"(SELECT [round(cut, 9) FOR cut IN quantile_cont(score, {quantiles})] FROM stored)"
    bin_expr = "len([cut FOR cut IN cuts IF cut < score])::INT AS bin_no"
    return f"""
        stored AS (SELECT {SCORE_EXPR} AS score FROM applications),
        base AS (SELECT {bin_expr} FROM (SELECT score, {thresholds_sql} AS cuts FROM stored) WHERE score IS NOT NULL),
        incoming AS (
            SELECT submitted_at, {bin_expr} FROM (SELECT submitted_at, {SCORE_EXPR} AS score, {thresholds_sql} AS cuts FROM {DEDUPLICATED_EVENTS})
            WHERE score IS NOT NULL AND submitted_at IS NOT NULL)"""


DAILY_BAND_SHARES = f"""
    WITH {_score_bins_sql([0.49, 0.70, 0.80, 0.90])},
    days AS (
        SELECT submitted_at::DATE AS submitted_on, coalesce(bin_no, 0) AS band, count(*) AS n_events
        FROM incoming GROUP BY ALL)
    SELECT *, n_events / sum(n_events) OVER (PARTITION BY submitted_on) AS day_share FROM days"""

LATEST_SCORES = f"""
    WITH versions AS (
        SELECT application_id, event_id, submitted_at, {SCORE_EXPR} AS score FROM {DEDUPLICATED_EVENTS}
        UNION ALL SELECT application_id, NULL, NULL, {SCORE_EXPR} FROM applications)
    SELECT application_id, event_id, count(event_id) OVER own AS n_events,
           bool_and(event_id IS NOT NULL) OVER own AS is_new, score
    FROM versions WINDOW own AS (PARTITION BY application_id)
    QUALIFY row_number() OVER (own ORDER BY submitted_at DESC NULLS LAST, event_id DESC NULLS LAST) = 1"""

WEEKLY_PERFORMANCE = f"""
    WITH weekly AS (
        SELECT *, date_trunc('week', scored_at)::DATE AS week_start FROM predictions
        WHERE scored_at IS NOT NULL AND y_true BETWEEN 0 AND 4 AND y_pred BETWEEN 0 AND 4),
    f1 AS (
        SELECT run_id, model_name, week_start, avg(f1_score) AS f1_macro
        FROM {class_metrics_sql("weekly", "run_id, model_name, week_start")} GROUP BY ALL)
    SELECT run_id, model_name, week_start, count(*) AS n_rows, avg((y_pred = y_true)::INT) AS accuracy, f1_macro,
           avg((y_pred > y_true)::INT) AS conservative_rate, avg((y_pred < y_true)::INT) AS aggressive_rate
    FROM weekly JOIN f1 USING (run_id, model_name, week_start) GROUP BY ALL"""

MONTHLY_SCORE_DRIFT = f"""
    WITH {_score_bins_sql([decile / 10 for decile in range(1, 10)])},
    monthly AS (
        SELECT date_trunc('month', submitted_at)::DATE AS month_start, bin_no, count(*) AS n
        FROM incoming GROUP BY ALL),
    bins AS (
        SELECT *, unnest(range(10)) AS bin_no, (SELECT count(*) FROM base) AS n_base
        FROM (SELECT month_start, sum(n)::BIGINT AS n_events FROM monthly GROUP BY ALL)),
    shares AS (
        SELECT *, greatest(coalesce(n, 0) / n_events, 1e-4) AS a, greatest(coalesce(in_base, 0) / n_base, 1e-4) AS b
        FROM bins LEFT JOIN monthly USING (month_start, bin_no)
        LEFT JOIN (SELECT bin_no, count(*) AS in_base FROM base GROUP BY ALL) USING (bin_no) WHERE n_base > 0)
    SELECT month_start, n_events, n_base, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL"""
