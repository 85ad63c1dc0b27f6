"""DuckDB SQL equivalents of the exploration jobs."""

from riskladder.domain import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from riskladder.plans.shared_sql import (
    APPLICATIONS_WITH_OUTCOME,
    APPLICATIONS_WITH_OPTIONAL_OUTCOME,
    OUTCOME_NAME_EXPR,
    QUARTILE_EXPRS,
    box_plot_sql,
    repeat_template,
    unpivot_sql,
)

_NUMERIC_LONG = unpivot_sql("applications", NUMERIC_FEATURES, "application_id")
_CATEGORICAL_LONG = unpivot_sql("applications", CATEGORICAL_FEATURES, "application_id")
_NUMERIC_LONG_BY_OUTCOME = unpivot_sql(
    APPLICATIONS_WITH_OUTCOME, NUMERIC_FEATURES, "outcome"
)
_VALUES_WITH_FENCES = f"""(
    SELECT *, q25 - 1.5e0 * (q75 - q25) AS lower_fence, q75 + 1.5e0 * (q75 - q25) AS upper_fence
    FROM {_NUMERIC_LONG} JOIN (SELECT feature, {QUARTILE_EXPRS} FROM {_NUMERIC_LONG} GROUP BY feature) USING (feature))"""

_MISSING_COUNT_TEMPLATE = """
    SELECT '{name}' AS feature, {no} + 1 AS column_no,
           if(typeof(max({name})) = 'VARCHAR', 'categorical', 'numeric') AS kind,
           count(*) AS n_rows, count(*) - count({name}) AS n_missing
    FROM applications"""
MISSING_VALUES = f"""
    SELECT *, 100e0 * n_missing / nullif(n_rows, 0) AS pct_missing FROM ({repeat_template(_MISSING_COUNT_TEMPLATE, FEATURES, " UNION ALL ")})"""

NUMERIC_SUMMARY = f"""
    SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, {QUARTILE_EXPRS}, max(x) AS max_value
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN {_NUMERIC_LONG} USING (feature) GROUP BY feature"""

CATEGORY_COUNTS = f"""
    SELECT feature, x AS category, count(*) AS n_rows,
           100e0 * count(*) / (SELECT count(*) FROM applications) AS pct,
           count(*) OVER (PARTITION BY feature) AS n_categories,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x) AS rank_no
    FROM {_CATEGORICAL_LONG} WHERE x IS NOT NULL GROUP BY feature, x"""

DUPLICATE_APPLICATIONS = f"""
    SELECT application_id, min(application_id) OVER copies AS first_id, count(*) OVER copies AS group_size
    FROM applications WINDOW copies AS (PARTITION BY {", ".join(FEATURES)}) QUALIFY application_id > first_id"""

OUTCOME_DISTRIBUTION = f"""
    SELECT outcome, {OUTCOME_NAME_EXPR}, count(*) AS n_rows, 100e0 * count(*) / (SELECT count(*) FROM outcomes) AS pct,
           (SELECT count(*) FILTER (outcome = 1) / nullif(count(*) FILTER (outcome = 2), 0) FROM outcomes)
               AS imbalance_ratio
    FROM outcomes WHERE outcome IS NOT NULL GROUP BY outcome"""

OUTCOME_CROSSTABS = f"""
    SELECT feature, coalesce(x, 'All') AS category, grouping(x) = 1 AS is_total,
           count(*) FILTER (outcome = 1) AS n_good, count(*) FILTER (outcome = 2) AS n_bad, count(*) AS n_rows,
           100e0 * n_good / n_rows AS pct_good, 100e0 * n_bad / n_rows AS pct_bad
    FROM {unpivot_sql(APPLICATIONS_WITH_OUTCOME, [*CATEGORICAL_FEATURES, "existing_credits"], "outcome", "{name}::VARCHAR")}
    WHERE x IS NOT NULL GROUP BY GROUPING SETS ((feature, x), (feature))"""

CORRELATION_MATRIX = f"""
    WITH variables AS {unpivot_sql(APPLICATIONS_WITH_OPTIONAL_OUTCOME, [*NUMERIC_FEATURES, "outcome"], "application_id")},
    names(feature, feature_no) AS (VALUES {repeat_template("('{name}', {no})", [*NUMERIC_FEATURES, "outcome"])}),
    measured AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs,
               if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
        FROM variables a JOIN variables b USING (application_id)
        WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL)
    SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n_pairs, 0) AS n_pairs, correlation,
           if(b.feature = 'outcome' AND correlation IS NOT NULL,
              row_number() OVER (PARTITION BY b.feature ORDER BY round(abs(correlation), 9) DESC, a.feature_no),
              NULL)::INT AS outcome_rank
    FROM names a JOIN names b ON a.feature_no < b.feature_no
    LEFT JOIN measured ON measured.feature_a = a.feature AND measured.feature_b = b.feature"""

HISTOGRAMS_BY_OUTCOME = f"""
    WITH numbers AS (
        SELECT *, min(x) OVER histogram AS lo, max(x) OVER histogram AS hi FROM {_NUMERIC_LONG_BY_OUTCOME}
        WHERE x IS NOT NULL WINDOW histogram AS (PARTITION BY feature, outcome)),
    placed AS (
        SELECT feature, outcome, if(lo = hi, lo - 0.5e0, lo) AS low, if(lo = hi, 1, hi::HUGEINT - lo)::DOUBLE AS span,
               if(lo = hi, 10, least(20 * (x::HUGEINT - lo) // (hi::HUGEINT - lo), 19)) AS own_bin
        FROM numbers)
    SELECT feature, outcome, bin_no::INT AS bin_no, low + bin_no * span / 20 AS bin_low,
           low + (bin_no + 1) * span / 20 AS bin_high, count(*) FILTER (own_bin = bin_no) AS n_rows
    FROM (SELECT *, unnest(range(20)) AS bin_no FROM placed) GROUP BY ALL"""

BOXPLOTS_BY_OUTCOME = box_plot_sql(_NUMERIC_LONG_BY_OUTCOME, "outcome")

OUTLIER_SUMMARY = f"""
    SELECT feature, lower_fence, upper_fence, count(*) FILTER (x < lower_fence OR x > upper_fence) AS n_outliers,
           100e0 * n_outliers / (SELECT nullif(count(*), 0) FROM applications) AS pct_outliers
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN {_VALUES_WITH_FENCES} USING (feature)
    GROUP BY feature, lower_fence, upper_fence"""

OUTLIER_ROWS = f"""
    SELECT application_id, feature, x AS feature_value, if(x < lower_fence, 'low', 'high') AS side,
           if(x < lower_fence, lower_fence, upper_fence) AS fence
    FROM {_VALUES_WITH_FENCES} WHERE x < lower_fence OR x > upper_fence"""

SCATTER_BY_OUTCOME = f"""
    SELECT feature AS x_feature, outcome, x AS x_value, credit_amount, count(*) AS n_rows
    FROM {unpivot_sql(APPLICATIONS_WITH_OUTCOME, ["duration_months", "age_years"], "outcome, credit_amount")}
    WHERE x IS NOT NULL AND credit_amount IS NOT NULL GROUP BY ALL"""

_MODE_TEMPLATE = """
    SELECT feature, count(*) AS n_distinct, first(x ORDER BY n DESC, x)::VARCHAR AS top_value, max(n) AS top_count
    FROM (SELECT feature, x, count(*) AS n FROM {name} WHERE x IS NOT NULL GROUP BY ALL) GROUP BY feature"""
FEATURE_SUMMARY = f"""
    SELECT feature, kind, n_missing, coalesce(n_distinct, 0) AS n_distinct, top_value, top_count, n_outliers,
           correlation AS outcome_correlation, (SELECT count(*) FROM ({DUPLICATE_APPLICATIONS})) AS n_duplicate_rows
    FROM ({MISSING_VALUES})
    LEFT JOIN ({repeat_template(_MODE_TEMPLATE, [_NUMERIC_LONG, _CATEGORICAL_LONG], " UNION ALL ")}) USING (feature)
    LEFT JOIN ({OUTLIER_SUMMARY}) USING (feature)
    LEFT JOIN ({CORRELATION_MATRIX}) ON feature_a = feature AND feature_b = 'outcome'"""
