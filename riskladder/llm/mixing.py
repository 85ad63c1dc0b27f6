"""Resample a corpus so that each domain reaches a target share of the tokens.

Domain assignment is soft: a classifier gives each document a posterior over all domains, and its tokens count
towards each proportionally. Every document therefore has its own sampling rate, its expected number of copies.
Projected gradient descent fits the rates to minimise the squared distance from expected to target domain totals.

Each gradient step is one aggregation. A document's gradient is the dot product of its posterior with one short
vector per step, so these vectors determine all rates. Only the vectors are stored, and no step rewrites a table.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskladder.domain import SEED
from riskladder.errors import require
from riskladder.functions.draws import uniform
from riskladder.functions.sql import literal, sum_exprs
from riskladder.llm.corpus import nest_row, text_or_empty, unnest_row
from riskladder.llm.staging import materialize
from riskladder.llm.subwords import SubwordClassifier
from riskladder.session import ship_package

log = logging.getLogger(__name__)

# Prevents a rare domain from dominating the distance.
_DAMPING = 0.01


@dataclass(frozen=True)
class MixSettings:
    """Settings for domain mixing.

    The mix has ``size`` times as many tokens as the corpus. Rates are uncapped unless ``max_rate`` is set.

    Gradient descent stops once every domain's share is within ``tolerance`` of its target. If it stalls or reaches
    ``max_steps`` first, it logs a warning with the residuals.
    """

    size: float = 1.0
    max_rate: float | None = None
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = SEED

    def __post_init__(self) -> None:
        require(self.size > 0, "size must be positive")
        require(
            self.max_rate is None or self.size <= self.max_rate,
            "size must be at most max_rate",
        )


@dataclass(frozen=True)
class DescentHistory:
    """Gradient steps, each a vector followed by its momentum, that are replayed on ``posteriors`` to compute rates."""

    settings: MixSettings
    steps: tuple[tuple[float, ...], ...] = ()

    def rate(self) -> Column:
        start = literal(float(self.settings.size))
        n_domains = len(self.steps[0]) - 1 if self.steps else 0
        gradient = sum_exprs(
            f"posteriors[{domain}] * step[{domain}]" for domain in range(n_domains)
        )
        rate = f"greatest(state.ahead - {gradient}, 0D)"
        if self.settings.max_rate is not None:
            rate = f"least({rate}, {literal(float(self.settings.max_rate))})"
        state = f"struct({rate} AS rate, {rate} + step[{n_domains}] * ({rate} - state.rate) AS ahead)"
        steps = f"cast({literal(self.steps)} AS array<array<double>>)"
        return F.expr(
            f"aggregate({steps}, struct({start} AS rate, {start} AS ahead), (state, step) -> {state}).rate"
        )

    def with_copies(self, classified: DataFrame) -> DataFrame:
        """Add ``rate`` and ``n_copies``, the rate after unbiased stochastic rounding."""
        return classified.withColumn("rate", self.rate()).withColumn(
            "n_copies", F.expr("int(floor(rate + draw))")
        )


def compute_mixing_rates(
    documents: DataFrame,
    model: SubwordClassifier,
    weights: Sequence[float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (word count), ``posteriors``, ``rate`` and ``n_copies`` for each document.

    ``weights`` are the target shares of the model's classes and need not sum to 1. Infeasible targets are
    approximated as closely as possible, with a warning that lists the residuals. Documents with no words get a rate
    but contribute to no total. Duplicate rows are each counted and get the same number of copies.
    """
    classified = materialize(
        _classify_domains(documents, model, settings).selectExpr(
            "row.doc_id", "* EXCEPT (row)"
        )
    )
    return fit_rates(classified, weights, settings).with_copies(classified).drop("draw")


def resample_documents(
    documents: DataFrame,
    model: SubwordClassifier,
    weights: Sequence[float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Repeat each row ``n_copies`` times (see ``compute_mixing_rates``), returning only the input columns.

    The texts are classified twice, which is cheaper than shuffling them to join with their rates.
    """
    classified = _classify_domains(documents, model, settings)
    history = fit_rates(
        materialize(classified.select("n_tokens", "posteriors")), weights, settings
    )
    return unnest_row(
        history.with_copies(classified).selectExpr(
            "row", "explode(array_repeat(0, n_copies))"
        )
    )


def fit_rates(
    classified: DataFrame,
    weights: Sequence[float],
    settings: MixSettings = MixSettings(),
) -> DescentHistory:
    """Fit sampling rates to rows of ``n_tokens`` and ``posteriors``, starting from uniform rates.

    The distance is whitened by the Gram matrix of the posteriors, which makes 1 a safe step size. Nesterov momentum
    compensates for the slowdown as rates reach their bounds and fewer remain free to change.
    """
    require(
        min(weights) >= 0 and sum(weights) > 0, "weights can't be negative or all zero"
    )
    domains = range(len(weights))
    products = (
        f"sum(n_tokens * posteriors[{row}] * posteriors[{column}])"
        for row in domains
        for column in domains
    )
    n_tokens, *gram = classified.selectExpr("sum(n_tokens)", *products).first()
    history = DescentHistory(settings)
    if not n_tokens:
        return history
    metric = np.reshape(gram, (len(weights), -1)) / n_tokens + _DAMPING * np.eye(
        len(weights)
    )
    targets = settings.size * np.divide(weights, sum(weights))
    totals = [f"sum(rate * n_tokens * posteriors[{domain}])" for domain in domains]

    def compute_residuals(steps: DescentHistory) -> np.ndarray:
        return (
            np.divide(
                classified.withColumn("rate", steps.rate()).selectExpr(*totals).first(),
                n_tokens,
            )
            - targets
        )

    residuals = lookahead_residuals = compute_residuals(history)
    tolerance = settings.tolerance * settings.size
    for iteration in range(settings.max_steps):
        momentum = iteration / (iteration + 3)
        history = replace(
            history,
            steps=(
                *history.steps,
                (*np.linalg.solve(metric, lookahead_residuals), momentum),
            ),
        )
        delta = compute_residuals(history) - residuals
        residuals, lookahead_residuals = (
            residuals + delta,
            residuals + (1 + momentum) * delta,
        )
        if (
            np.abs(residuals).max() <= tolerance
            or np.abs(delta).max() <= tolerance / 10
        ):
            break
    if np.abs(residuals).max() > tolerance:
        summary = ", ".join(
            f"{residual:+.3g}" for residual in residuals / settings.size
        )
        log.warning(
            "after %d steps the domains still miss their target shares by %s",
            len(history.steps),
            summary,
        )
    return history


def _classify_domains(
    documents: DataFrame, model: SubwordClassifier, settings: MixSettings
) -> DataFrame:
    ship_package(documents.sparkSession)
    classified = nest_row(documents).withColumn(
        "found", model.classify(text_or_empty("row.text"))
    )
    draw = uniform("mix", settings.seed, "row.doc_id", "row.text")
    return classified.selectExpr(
        "row",
        "found.n_words AS n_tokens",
        "found.probabilities AS posteriors",
        f"{draw} AS draw",
    )
