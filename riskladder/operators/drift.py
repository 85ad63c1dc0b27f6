"""Population stability index (PSI), which measures the drift of a score distribution from a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskladder.functions.frames import aggregate
from riskladder.functions.sql import bucket_index, literal, sum_exprs
from riskladder.operators.scoring import compute_score_cutoffs

DECILES = tuple(range(10, 100, 10))

# Lower bound on bin proportions, which keeps the PSI finite when a bin is empty.
MIN_BIN_PROPORTION = 0.0001


def compute_psi(
    baseline_df: DataFrame, incoming_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the PSI of each group of incoming ``score`` values, binned by the baseline's exact deciles."""
    cutoffs = compute_score_cutoffs(baseline_df, DECILES)
    bin_expr = f"{bucket_index('score', cutoffs)} AS bin_no"
    baseline_counts = dict(
        aggregate(baseline_df.selectExpr(bin_expr), ["bin_no"], "count(*)").collect()
    )
    n_baseline = sum(baseline_counts.values())

    terms = []
    for bin_no in range(len(DECILES) + 1):
        expected = literal(
            max(baseline_counts.get(bin_no, 0) / max(n_baseline, 1), MIN_BIN_PROPORTION)
        )
        actual = f"greatest(count_if(bin_no = {bin_no}) / count(*), {literal(MIN_BIN_PROPORTION)})"
        terms.append(f"({actual} - {expected}) * ln({actual} / {expected})")
    binned_df = incoming_df.filter(literal(n_baseline > 0)).selectExpr(
        *group_cols, bin_expr
    )
    return aggregate(
        binned_df,
        group_cols,
        "count(*) AS n_events",
        f"{n_baseline}L AS n_base",
        f"{sum_exprs(terms)} AS psi",
    )
