"""Data quality checks on input data. Failures are reported, never raised."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskladder.domain import BAD, FEATURES, GOOD
from riskladder.functions.frames import aggregate, unpivot_features
from riskladder.functions.sql import array

EXPECTED_ROWS = 1000


def run_quality_checks(
    applications: DataFrame,
    outcomes: DataFrame,
    n_features: int,
    expected_rows: int = EXPECTED_ROWS,
) -> DataFrame:
    """Validate features and outcomes for training, returning one row per check.

    ``data_valid`` is true if every check with severity 'error' passed; warnings do not affect it.
    """
    joined = applications.selectExpr("application_id", "true AS filed").join(
        outcomes.selectExpr("application_id", "outcome", "true AS ended"),
        "application_id",
        "full",
    )
    # Each check is (name, severity, observed value expression, pass condition).
    checks = (
        ("features_not_empty", "error", "count(filed)", "> 0"),
        ("outcomes_not_empty", "error", "count(ended)", "> 0"),
        ("equal_length", "error", "count(filed) - count(ended)", "= 0"),
        ("outcome_missing", "error", "count(*) - count(ended)", "= 0"),
        ("application_missing", "error", "count(*) - count(filed)", "= 0"),
        (
            "outcome_values",
            "error",
            f"count(ended) - count_if(outcome IN ({GOOD}, {BAD}))",
            "= 0",
        ),
        ("feature_count", "warning", f"{n_features}L", f"= {len(FEATURES)}"),
        ("row_count", "warning", "count(filed)", f"= {expected_rows}"),
    )
    results_expr = array(
        f"struct('{name}' AS check_name, '{severity}' AS severity, {observed} AS observed, {observed} {condition} AS passed)"
        for name, severity, observed, condition in checks
    )
    return joined.selectExpr(f"{results_expr} AS results").selectExpr(
        "inline(results)",
        "forall(results, result -> result.passed OR result.severity != 'error') AS data_valid",
    )


def find_unknown_codes(
    df: DataFrame, key_col: str, features: Sequence[str], code_labels: DataFrame
) -> DataFrame:
    """Return each code missing from ``code_labels``, with its distinct key count and lowest application ID."""
    unpivoted = unpivot_features(
        df, features, "category", [f"{key_col} AS holder", "application_id"]
    )
    allowed = code_labels.selectExpr("feature", "code AS category")
    unknown = unpivoted.filter("category IS NOT NULL").join(
        allowed, ["feature", "category"], "left_anti"
    )
    return aggregate(
        unknown,
        ["feature", "category"],
        "count(DISTINCT holder) AS n_rows",
        "min(application_id) AS first_id",
    )
