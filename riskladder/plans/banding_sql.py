"""DuckDB reference queries for the rule-based scoring and banding jobs."""

from riskladder.domain import BAND_DESCRIPTIONS, RISK_WEIGHTS
from riskladder.plans.shared_sql import (
    ADJUSTMENT_EXPR,
    APPLICATIONS_WITH_OUTCOME,
    NUMERIC_RISK_EXPR,
    OUTCOME_NAME_EXPR,
    SCORE_EXPR,
    box_plot_sql,
    unpivot_sql,
    scaled,
)

RULE_RISK_SCORES = f"""
    SELECT application_id, round({NUMERIC_RISK_EXPR}, 9) AS numeric_risk, {ADJUSTMENT_EXPR} AS adjustment, {SCORE_EXPR} AS score
    FROM applications"""

RISK_CONTRIBUTIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {weight}::DOUBLE AS weight, avg(x) AS mean_contribution,
               stddev_samp(x) AS std_contribution, min(x) AS min_contribution, max(x) AS max_contribution
        FROM (SELECT {weight}::DOUBLE * {scaled(name)} + 0e0 AS x FROM applications)"""
    for name, weight in RISK_WEIGHTS.items()
)


def _cutoff_sql(outcome: int, quantile: float) -> str:
    return f"(SELECT round(quantile_cont(score, {quantile}), 9) FROM scored WHERE outcome = {outcome})"


RULE_RISK_BANDS = f"""
    WITH scored AS (SELECT application_id, outcome, {SCORE_EXPR} AS score FROM {APPLICATIONS_WITH_OUTCOME}),
    cut AS (
        SELECT *, CASE WHEN outcome = 1 THEN if(score <= {_cutoff_sql(1, 0.70)}, 0, 1)
                       WHEN score <= {_cutoff_sql(2, 0.33)} THEN 2
                       WHEN score <= {_cutoff_sql(2, 0.67)} THEN 3
                       ELSE 4 END AS base_band
        FROM scored WHERE score IS NOT NULL)
    SELECT *, CASE WHEN outcome = 1 AND score > 0.7e0 THEN 2
                   WHEN outcome = 2 AND score < 0.3e0 THEN base_band - 1
                   ELSE base_band END AS band
    FROM cut"""

BAND_DISTRIBUTION = f"""
    WITH sizes AS (
        SELECT band, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
        FROM ({RULE_RISK_BANDS}) GROUP BY band)
    SELECT band, coalesce(class_name, 'Class_' || band) AS class_name, recommendation, n_rows, n_total,
           round_even(10000e0 * n_rows / n_total, 0) / 100 AS pct
    FROM sizes LEFT JOIN risk_classes ON risk_class = band"""


def _mode_label_sql(feature: str) -> str:
    return f"""(SELECT code_label FROM banded JOIN code_labels ON feature = '{feature}' AND code = {feature}
        WHERE banded.band = bands.band GROUP BY code, code_label ORDER BY count(*) DESC, code LIMIT 1)"""


BAND_PROFILES = f"""
    WITH banded AS MATERIALIZED (SELECT * FROM ({RULE_RISK_BANDS}) JOIN applications USING (application_id))
    SELECT band, coalesce(class_name, 'Class_' || band) AS class_name, description, characteristics, recommendation,
           (SELECT count(*) FROM banded WHERE banded.band = bands.band) AS n_rows,
           (SELECT avg(installment_rate) FROM banded WHERE banded.band = bands.band) AS mean_installment_rate,
           {_mode_label_sql("savings_account")} AS top_savings,
           {_mode_label_sql("employment_since")} AS top_employment,
           {_mode_label_sql("credit_history")} AS top_history
    FROM (VALUES {", ".join(str((band, *texts)) for band, texts in enumerate(BAND_DESCRIPTIONS))})
        AS bands(band, description, characteristics)
    LEFT JOIN risk_classes ON risk_class = band"""

BAND_OUTCOME_CROSSTAB = f"""
    WITH banded AS ({RULE_RISK_BANDS}),
    cells AS (
        SELECT outcome, unnest((SELECT list(DISTINCT band) FROM banded)) AS band
        FROM (SELECT DISTINCT outcome FROM banded))
    SELECT outcome, band, {OUTCOME_NAME_EXPR}, count(application_id) AS n_rows,
           count(*) FILTER (band <> base_band) AS n_overridden
    FROM cells LEFT JOIN banded USING (outcome, band) GROUP BY outcome, band"""

BOXPLOTS_BY_BAND = f"""
    WITH banded AS MATERIALIZED (SELECT * FROM ({RULE_RISK_BANDS}) JOIN applications USING (application_id))
    {box_plot_sql(unpivot_sql("banded", RISK_WEIGHTS, "band"), "band")}"""
