"""Conversion of the binary loan outcome into five ordered risk bands.

Each application is scored. Good loans are bucketed by score into two bands and bad loans into three. If a score
contradicts the outcome, an override moves the application towards the middle band.
"""

from pyspark.sql import DataFrame

from riskladder.config import BandingSettings
from riskladder.domain import BAD, BAND_DESCRIPTIONS, FEATURES, GOOD
from riskladder.functions.frames import aggregate, create_local_df, unpivot_features
from riskladder.functions.sql import (
    bucket_index,
    literal,
    round_half_up,
    rounded_number,
    case_when,
    weighted_sum,
)
from riskladder.models.forest import fit_forest
from riskladder.models.training_set import TrainingSet
from riskladder.operators.lookup import with_class_names
from riskladder.operators.preprocessing import scoring_matrix
from riskladder.operators.profiling import OUTCOME_NAME_EXPR
from riskladder.operators.quantiles import Distribution, approx_percentiles_expr
from riskladder.operators.scoring import RuleScorer
from riskladder.session import ensure_parallelism
from riskladder.sources.storage import stage_frame
from riskladder.sources.tables import as_examples, with_outcome

# Per outcome: the score percentiles used as cutoffs, and the band below the first cutoff.
CUT_PERCENTS = {GOOD: (70,), BAD: (33, 67)}
LOWEST_BAND = {GOOD: 0, BAD: 2}

# Override thresholds: a good loan above the first is medium risk; a bad loan below the second drops one band.
RISKY_GOOD_SCORE, SAFE_BAD_SCORE = 0.7, 0.3
MEDIUM_BAND = 2

# Component weights of the blended score.
BLEND_WEIGHTS = {"p_bad": 0.6, "feature_risk": 0.4}

# Features whose mode is reported in the band profiles, mapped to their output column names.
MODE_COLUMNS = {
    "savings_account": "top_savings",
    "employment_since": "top_employment",
    "credit_history": "top_history",
}

_ALL_PERCENTS = sorted(
    percent for percents in CUT_PERCENTS.values() for percent in percents
)


def compute_risk_bands(
    applications: DataFrame, outcomes: DataFrame, settings: BandingSettings
) -> DataFrame:
    """Assign a ``band`` to every application that has an outcome and a score, using the configured method."""
    if settings.method == "rules":
        return compute_rule_bands(applications, outcomes)
    return compute_probability_bands(applications, outcomes, settings)


def compute_rule_bands(
    applications: DataFrame, outcomes: DataFrame, *extra_cols: str
) -> DataFrame:
    """Assign bands using the rule-based score."""
    scored = RuleScorer.fit(applications).scored(
        applications, "application_id", *extra_cols
    )
    return assign_bands(
        with_outcome(scored, outcomes).selectExpr(
            "application_id", "outcome", "score", *extra_cols
        )
    )


def compute_probability_bands(
    applications: DataFrame, outcomes: DataFrame, settings: BandingSettings
) -> DataFrame:
    """Assign bands using a blend of a random forest's probability of default and the weighted numeric features."""
    scorer = RuleScorer.fit(applications)
    scorable = applications.filter(scorer.can_score).selectExpr(
        "*", f"{scorer.numeric_risk} AS risk"
    )
    labelled = stage_frame(with_outcome(scorable, outcomes))
    ((min_risk, max_risk),) = labelled.selectExpr("min(risk)", "max(risk)").collect()
    predictions = (
        labelled.selectExpr("*", "0D AS p_bad")
        if min_risk is None
        else _with_default_probability(labelled, settings)
    )
    feature_risk = (
        "risk"
        if min_risk == max_risk
        else f"(risk - {literal(min_risk)}) / {literal(max_risk - min_risk)}"
    )
    components = predictions.selectExpr(
        "application_id", "outcome", "p_bad", f"{feature_risk} AS feature_risk"
    )
    return assign_bands(
        components.selectExpr(
            "*", f"{round_half_up(weighted_sum(BLEND_WEIGHTS))} AS score"
        )
    )


def assign_bands(scored: DataFrame) -> DataFrame:
    """Add ``base_band`` from exact ``score`` percentiles per ``outcome``, and the final ``band`` after overrides."""
    scored = stage_frame(scored)
    band_exprs = {}
    for (_, outcome), values in (
        Distribution(scored, ["score"], ["outcome"]).percentiles(_ALL_PERCENTS).items()
    ):
        cutoffs = [
            rounded_number(values[_ALL_PERCENTS.index(percent)])
            for percent in CUT_PERCENTS[outcome]
        ]
        band_exprs[outcome] = (
            f"{LOWEST_BAND[outcome]} + {bucket_index('score', cutoffs)}"
        )
    return scored.selectExpr(
        "*", f"int({case_when('outcome', band_exprs)}) AS base_band"
    ).selectExpr(
        "*",
        f"""CASE WHEN outcome = {GOOD} AND score > {literal(RISKY_GOOD_SCORE)} THEN {MEDIUM_BAND}
                 WHEN outcome = {BAD} AND score < {literal(SAFE_BAD_SCORE)} THEN base_band - 1
                 ELSE base_band END AS band""",
    )


def estimate_band_cutoffs(scored: DataFrame) -> DataFrame:
    """Estimate the three cutoffs with a mergeable quantile sketch, in a single pass without sorting."""
    percentiles = aggregate(
        scored,
        ["outcome"],
        "count(*) AS n_scores",
        f"{approx_percentiles_expr('score', _ALL_PERCENTS)} AS cuts",
    )
    specs = [
        (outcome, p, _ALL_PERCENTS.index(p))
        for outcome, percents in CUT_PERCENTS.items()
        for p in percents
    ]
    return (
        create_local_df(scored.sparkSession, specs, "outcome int, pct int, place int")
        .join(percentiles, "outcome", "left")
        .selectExpr(
            "outcome",
            "pct",
            "coalesce(n_scores, 0) AS n_scores",
            "cuts[place] AS cut_value",
        )
    )


def band_distribution(banded: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each band's name, recommendation, row count and percentage (rounded half-even to two decimals)."""
    counts = aggregate(banded, ["band"], "count(*) AS n_rows")
    summary = counts.selectExpr(
        "collect_list(struct(band, n_rows)) AS bands", "sum(n_rows) AS n_total"
    )
    named = with_class_names(
        summary.selectExpr("inline(bands)", "n_total"), classes, "band"
    )
    return named.join(
        classes.selectExpr("risk_class AS band", "recommendation"), "band", "left"
    ).selectExpr(
        "band",
        "class_name",
        "recommendation",
        "n_rows",
        "n_total",
        "bround(100D * n_rows / n_total, 2) AS pct",
    )


def build_band_profiles(
    banded: DataFrame, classes: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Profile all five bands: description, row count, mean ``installment_rate`` and labels of the modal known codes."""
    descriptions = [(band, *fields) for band, fields in enumerate(BAND_DESCRIPTIONS)]
    bands = create_local_df(
        banded.sparkSession,
        descriptions,
        "band int, description string, characteristics string",
    )
    band_stats = aggregate(
        banded,
        ["band"],
        "count(*) AS n_rows",
        "avg(installment_rate) AS mean_installment_rate",
    )
    unpivoted = unpivot_features(banded, list(MODE_COLUMNS), "code", ["band"])
    code_counts = aggregate(unpivoted, ["band", "feature", "code"], "count(*) AS n")
    mode_exprs = (
        f"min_by(code_label, struct(-n, code)) FILTER (WHERE feature = '{feature}') AS {alias}"
        for feature, alias in MODE_COLUMNS.items()
    )
    return (
        with_class_names(bands, classes, "band")
        .join(
            classes.selectExpr("risk_class AS band", "recommendation"), "band", "left"
        )
        .select(
            "band", "class_name", "description", "characteristics", "recommendation"
        )
        .join(band_stats, "band", "left")
        .join(
            aggregate(
                code_counts.join(code_labels, ["feature", "code"]),
                ["band"],
                *mode_exprs,
            ),
            "band",
            "left",
        )
        .fillna({"n_rows": 0})
    )


def crosstab_bands_by_outcome(banded: DataFrame) -> DataFrame:
    """Cross-tabulate observed outcomes and bands with row and override counts, including empty combinations."""
    counts = aggregate(
        banded,
        ["outcome", "band"],
        "count(*) AS n_rows",
        "count_if(band != base_band) AS n_overridden",
    )
    summary = counts.selectExpr(
        "collect_set(outcome) AS outcomes",
        "collect_set(band) AS bands",
        "map_from_entries(collect_list(struct(array(outcome, band), struct(n_rows, n_overridden)))) AS cells",
    )
    cell_expr = "try_element_at(cells, array(outcome, band))"
    return summary.selectExpr(
        "cells", "explode(outcomes) AS outcome", "explode(bands) AS band"
    ).selectExpr(
        "outcome",
        "band",
        OUTCOME_NAME_EXPR,
        f"coalesce({cell_expr}.n_rows, 0) AS n_rows",
        f"coalesce({cell_expr}.n_overridden, 0) AS n_overridden",
    )


def _with_default_probability(
    labelled: DataFrame, settings: BandingSettings
) -> DataFrame:
    """Train a random forest and predict ``p_bad``. Rows without an out-of-bag prediction fall back to 0.5."""
    matrix = scoring_matrix(labelled, "application_id", FEATURES)
    examples = as_examples(
        matrix, "application_id", f"outcome = {BAD}", FEATURES, "outcome", "risk"
    )
    training = TrainingSet(examples, FEATURES)
    forest = fit_forest(training, settings.forest)
    train_df = ensure_parallelism(training.rows)
    predictions = (
        forest.out_of_bag(train_df)
        if settings.out_of_bag
        else forest.with_probabilities(train_df)
    )
    return predictions.selectExpr(
        "id AS application_id",
        "outcome",
        "risk",
        "coalesce(probabilities[1], 0.5D) AS p_bad",
    )
