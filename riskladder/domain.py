"""Domain constants: application features, loan outcomes, risk classes and misclassification costs."""

# The 20 features of a loan application, in column order.
FEATURES = (
    "checking_account_status",
    "duration_months",
    "credit_history",
    "purpose",
    "credit_amount",
    "savings_account",
    "employment_since",
    "installment_rate",
    "personal_status_sex",
    "other_debtors",
    "residence_since",
    "property",
    "age_years",
    "other_installment_plans",
    "housing",
    "existing_credits",
    "job",
    "num_dependents",
    "telephone",
    "foreign_worker",
)
NUMERIC_FEATURES = (
    "duration_months",
    "credit_amount",
    "installment_rate",
    "residence_since",
    "age_years",
    "existing_credits",
    "num_dependents",
)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)

# Loan outcome labels.
GOOD, BAD = 1, 2
OUTCOME_NAMES = {GOOD: "Good Credit", BAD: "Bad Credit"}

# Risk classes, from lowest to highest risk. The banding jobs refer to them as bands.
CLASS_NAMES = (
    "Very Low Risk",
    "Low Risk",
    "Medium Risk",
    "High Risk",
    "Very High Risk",
)
N_CLASSES = len(CLASS_NAMES)
CLASSES = tuple(range(N_CLASSES))

# Credit standing and typical applicant profile for each band.
BAND_DESCRIPTIONS = (
    (
        "Repaid, with few warning signs",
        "Borrows little, briefly, and has money put by and years with one employer",
    ),
    (
        "Repaid, though the file raised doubts",
        "Has one or two weak spots, such as thin savings or a new job",
    ),
    (
        "Borderline: file and outcome disagree",
        "Repaid against the odds, or defaulted without much warning",
    ),
    (
        "Defaulted, with clear warning signs",
        "Carries heavy instalments on small reserves and has paid late before",
    ),
    (
        "Defaulted, with nearly every sign pointing to it",
        "Wants much for long, without steady work or a clean record",
    ),
)

# Weights of the min-max scaled numeric features in the rule-based score.
RISK_WEIGHTS = {
    "credit_amount": 0.25,
    "duration_months": 0.20,
    "age_years": -0.15,
    "installment_rate": 0.10,
}

# Additive adjustments to the rule-based score, by category code.
RISK_ADJUSTMENTS = {
    "checking_account_status": {"A11": 0.2, "A13": -0.1, "A14": 0.1},
    "credit_history": {"A30": -0.1, "A33": 0.2, "A34": 0.3},
    "savings_account": {"A61": 0.1, "A64": -0.2, "A65": 0.1},
    "employment_since": {"A71": 0.3, "A72": 0.1, "A75": -0.1},
    "purpose": {"A40": 0.1, "A46": -0.05, "A49": 0.1},
}

# Misclassification cost by true class (rows) and predicted class (columns).
COST_MATRIX = (
    (0, 1, 3, 7, 10),
    (1, 0, 2, 5, 8),
    (2, 1, 0, 3, 6),
    (5, 3, 2, 0, 2),
    (10, 8, 6, 3, 0),
)

# Metric weights for ranking models in an evaluation run.
RANKING_WEIGHTS = {
    "accuracy": 0.15,
    "f1_macro": 0.25,
    "f1_weighted": 0.20,
    "precision_macro": 0.15,
    "recall_macro": 0.15,
    "cohen_kappa": 0.10,
}

# Metric weights for selecting the best model in a training run.
SELECTION_WEIGHTS = {
    "accuracy": 0.2,
    "precision_macro": 0.2,
    "recall_macro": 0.2,
    "f1_macro": 0.3,
    "f1_weighted": 0.1,
}

# Compare scores and metrics at this precision so floating-point summation order does not affect the result.
DECIMALS = 9
SEED = 42


def positional_feature_names(n_features: int) -> tuple[str, ...]:
    """Return the feature column names for a numeric training set."""
    return tuple(f"feature_{index}" for index in range(n_features))


MATRIX_FEATURES = positional_feature_names(20)
