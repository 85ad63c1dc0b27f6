"""DuckDB SQL fragments shared by the SQL equivalents of several jobs."""

from collections.abc import Iterable

from riskladder.domain import MATRIX_FEATURES


def repeat_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Format the template for each ``{name}`` and its zero-based index ``{no}``, and join the results."""
    return separator.join(
        template.format(name=name, no=index) for index, name in enumerate(names)
    )


def unpivot_sql(
    source: str, features: Iterable[str], id_columns: str, value_expr: str = "{name}"
) -> str:
    """Build a subquery that unpivots features to rows of ``id_columns``, ``feature``, ``feature_no`` and value ``x``."""
    select_template = f"SELECT {id_columns}, '{{name}}' AS feature, {{no}} AS feature_no, {value_expr} AS x FROM {source}"
    return "(" + repeat_template(select_template, features, " UNION ALL ") + ")"


def pivot_sql(
    source: str, group_key: str, features: Iterable[str], value_expr: str
) -> str:
    """Build a query that pivots rows to one column per feature, the inverse of ``unpivot_sql``."""
    columns = repeat_template(
        f"max({value_expr}) FILTER (feature = '{{name}}') AS {{name}}", features
    )
    return f"SELECT {group_key}, {columns} FROM {source} GROUP BY {group_key}"


def scaled(column: str) -> str:
    """Build an expression that min-max scales a column using its range in the ``applications`` table."""
    min_sql, max_sql = (
        f"(SELECT {agg_func}({column})::DOUBLE FROM applications)"
        for agg_func in ("min", "max")
    )
    return f"CASE WHEN {max_sql} = {min_sql} THEN {column} * 0e0 ELSE ({column} - {min_sql}) / ({max_sql} - {min_sql}) END"


def box_plot_sql(source: str, group_key: str) -> str:
    is_inlier = "x BETWEEN q25 - 1.5e0 * (q75 - q25) AND q75 + 1.5e0 * (q75 - q25)"
    return f"""
        SELECT feature, {group_key}, count(*) AS n_values, q25, q50, q75,
               min(x) FILTER ({is_inlier}) AS whisker_low, max(x) FILTER ({is_inlier}) AS whisker_high,
               count(*) FILTER (NOT {is_inlier}) AS n_outliers
        FROM {source} JOIN (SELECT feature, {group_key}, {QUARTILE_EXPRS} FROM {source} GROUP BY ALL) USING (feature, {group_key})
        WHERE x IS NOT NULL GROUP BY feature, {group_key}, q25, q50, q75"""


QUARTILE_EXPRS = repeat_template("quantile_cont(x, 0.{name}) AS q{name}", (25, 50, 75))
OUTCOME_NAME_EXPR = "CASE outcome WHEN 1 THEN 'Good Credit' WHEN 2 THEN 'Bad Credit' END AS outcome_name"

NUMERIC_RISK_EXPR = f"""(0.25e0 * {scaled("credit_amount")} + 0.20e0 * {scaled("duration_months")}
    - 0.15e0 * {scaled("age_years")} + 0.10e0 * {scaled("installment_rate")})"""
ADJUSTMENT_EXPR = """(
      CASE checking_account_status WHEN 'A11' THEN 0.2 WHEN 'A13' THEN -0.1 WHEN 'A14' THEN 0.1 ELSE 0 END
    + CASE credit_history WHEN 'A30' THEN -0.1 WHEN 'A33' THEN 0.2 WHEN 'A34' THEN 0.3 ELSE 0 END
    + CASE savings_account WHEN 'A61' THEN 0.1 WHEN 'A64' THEN -0.2 WHEN 'A65' THEN 0.1 ELSE 0 END
    + CASE employment_since WHEN 'A71' THEN 0.3 WHEN 'A72' THEN 0.1 WHEN 'A75' THEN -0.1 ELSE 0 END
    + CASE purpose WHEN 'A40' THEN 0.1 WHEN 'A46' THEN -0.05 WHEN 'A49' THEN 0.1 ELSE 0 END)::DOUBLE"""
SCORE_EXPR = f"round({NUMERIC_RISK_EXPR} + {ADJUSTMENT_EXPR}, 9)"

APPLICATIONS_WITH_OUTCOME = "(SELECT * FROM applications JOIN outcomes USING (application_id) WHERE outcome IN (1, 2))"
APPLICATIONS_WITH_OPTIONAL_OUTCOME = """(SELECT * FROM applications
    LEFT JOIN (SELECT * FROM outcomes WHERE outcome IN (1, 2)) USING (application_id))"""
LABELLED_APPLICATIONS = "(SELECT * FROM applications JOIN risk_labels USING (application_id) WHERE risk_class BETWEEN 0 AND 4)"
DEDUPLICATED_EVENTS = "(SELECT DISTINCT * FROM application_feed)"
LABELLED_SAMPLES = f"""(SELECT * FROM feature_matrix
    WHERE risk_class BETWEEN 0 AND 4 AND {repeat_template("isfinite({name})", MATRIX_FEATURES, " AND ")})"""
