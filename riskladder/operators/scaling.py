"""Standard, min-max and robust scaling, with optional median imputation. NaN is treated as null."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskladder.config import SCALINGS
from riskladder.errors import require_choice
from riskladder.functions.sql import literal, quoted
from riskladder.operators.quantiles import QUARTILES, Distribution, SummaryStats
from riskladder.sources.storage import read_json, write_json


@dataclass(frozen=True)
class Scaler:
    """A fitted feature scaler, applied as a projection. Features with no non-null values have empty statistics."""

    method: str
    statistics: dict[str, dict[str, float]]
    fill_nulls: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        method: str,
        fill_nulls: bool = False,
    ) -> "Scaler":
        """Compute per-feature statistics. With ``fill_nulls``, the mean and standard deviation include imputed medians."""
        require_choice("scaling", method, SCALINGS)
        if method == "minmax" and not fill_nulls:
            min_max_exprs = (
                f"struct(min({_nan_to_null_expr(name)}) AS min, max({_nan_to_null_expr(name)}) AS max)"
                for name in features
            )
            (ranges,) = df.selectExpr(*min_max_exprs).collect()
            return cls(
                method,
                {
                    name: {} if row.min is None else row.asDict()
                    for name, row in zip(features, ranges)
                },
            )

        distribution = Distribution(df, features)
        percents = QUARTILES if method == "robust" else (50,) if fill_nulls else ()
        statistics: dict[str, dict] = {name: {} for name in features}
        for (name,), values in distribution.percentiles(percents).items():
            quantiles = {
                f"q{percent}": value for percent, value in zip(percents, values)
            }
            fill_value = quantiles["q50"] if fill_nulls else None
            statistics[name] = quantiles | _compute_imputed_stats(
                distribution.summaries[name,], fill_value
            )
        return cls(method, statistics, fill_nulls)

    def scaled(self, feature: str) -> str:
        """Return the SQL expression that scales a feature. Values outside the fitted range are not clipped."""
        stats = self.statistics[feature]
        if not stats:
            return "0D" if self.fill_nulls else "double(NULL)"
        value_expr = _nan_to_null_expr(feature)
        if self.fill_nulls:
            value_expr = f"coalesce({value_expr}, {literal(stats['q50'])})"
        if self.method == "minmax":
            center = stats["min"]
            scale = stats["max"] - stats["min"]
        elif self.method == "robust":
            center = stats["q50"]
            scale = stats["q75"] - stats["q25"] or 1
        else:
            center = stats["mean"]
            scale = stats["deviation"] or 1
        if not scale:
            return f"nvl2({value_expr}, 0D, NULL)"
        return f"(({value_expr} - {literal(float(center))}) / {literal(float(scale))})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted features and pass the other columns through unchanged."""
        scaled_exprs = {
            name: f"{self.scaled(name)} AS {quoted(name)}" for name in self.statistics
        }
        return df.selectExpr(
            *(scaled_exprs.get(name, quoted(name)) for name in df.columns)
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        write_json(spark, f"{directory}/scaler.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Scaler":
        return cls(**read_json(spark, f"{directory}/scaler.json"))


def _nan_to_null_expr(feature: str) -> str:
    return f"nanvl(double({quoted(feature)}), NULL)"


def _compute_imputed_stats(
    summary: SummaryStats, fill_value: float | None
) -> dict[str, float]:
    n_imputed, delta = (
        (0, 0.0) if fill_value is None else (summary.n_nulls, fill_value - summary.mean)
    )
    n_rows = summary.n_values + n_imputed
    squared_deviations = (
        summary.squared_deviations + delta**2 * summary.n_values * n_imputed / n_rows
    )
    return {
        "min": summary.minimum,
        "max": summary.maximum,
        "mean": summary.mean + delta * n_imputed / n_rows,
        "deviation": math.sqrt(squared_deviations / n_rows),
    }
