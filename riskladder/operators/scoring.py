"""Rule-based risk scoring: a weighted sum of min-max scaled features plus fixed adjustments for some category codes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskladder.domain import RISK_ADJUSTMENTS, RISK_WEIGHTS
from riskladder.functions.sql import (
    literal,
    round_half_up,
    rounded_number,
    case_when,
    sum_exprs,
    weighted_sum,
)
from riskladder.operators.quantiles import percentiles
from riskladder.operators.scaling import Scaler

ADJUSTMENT_EXPR = sum_exprs(
    case_when(
        feature, {code: literal(amount) for code, amount in adjustments.items()}, "0D"
    )
    for feature, adjustments in RISK_ADJUSTMENTS.items()
)


@dataclass(frozen=True)
class RuleScorer:
    """Scores batch or streaming rows using the feature ranges fixed at fit time."""

    ranges: Scaler

    @classmethod
    def fit(cls, applications: DataFrame) -> "RuleScorer":
        return cls(Scaler.fit(applications, list(RISK_WEIGHTS), "minmax"))

    @property
    def numeric_risk(self) -> str:
        """SQL expression for the weighted sum of the scaled numeric features; null if any of them is null."""
        return sum_exprs(self._contribution(feature) for feature in RISK_WEIGHTS)

    @property
    def score(self) -> str:
        """SQL expression for the risk score, which is not clipped to [0, 1]."""
        return round_half_up(f"{self.numeric_risk} + {ADJUSTMENT_EXPR}")

    def breakdown(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return each row's score with its numeric risk and categorical adjustment components."""
        return df.selectExpr(
            key_col,
            f"{round_half_up(self.numeric_risk)} AS numeric_risk",
            f"{round_half_up(ADJUSTMENT_EXPR)} AS adjustment",
            f"{self.score} AS score",
        )

    def scored(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``score`` for the rows that can be scored."""
        return df.filter(self.can_score).selectExpr(
            *keep_cols, f"{self.score} AS score"
        )

    @property
    def can_score(self) -> str:
        """SQL predicate for a non-null score, written so that it can be pushed down to the scan."""
        has_ranges = literal(all(self.ranges.statistics.values()))
        return " AND ".join(
            [has_ranges, *(f"{feature} IS NOT NULL" for feature in RISK_WEIGHTS)]
        )

    def contributions(self, df: DataFrame) -> DataFrame:
        """Return the mean, sample standard deviation, min and max of each numeric feature's score contribution."""
        agg_funcs = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
        struct_exprs = ", ".join(
            f"struct('{feature}' AS feature, {literal(weight)} AS weight, "
            + ", ".join(
                f"{func}({feature}) + 0D AS {name}_contribution"
                for name, func in agg_funcs.items()
            )
            + ")"
            for feature, weight in RISK_WEIGHTS.items()
        )
        contributions = df.selectExpr(
            *(f"{self._contribution(feature)} AS {feature}" for feature in RISK_WEIGHTS)
        )
        return contributions.selectExpr(f"inline(array({struct_exprs}))")

    def _contribution(self, feature: str) -> str:
        return weighted_sum({self.ranges.scaled(feature): RISK_WEIGHTS[feature]})


def compute_score_cutoffs(scored: DataFrame, percents: Sequence[int]) -> list[float]:
    """Return exact percentiles of ``score``, rounded like the scores, or an empty list if there are no scores."""
    return list(
        map(rounded_number, percentiles(scored, ["score"], percents).get("score", []))
    )
