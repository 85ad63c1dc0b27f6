"""A small dataset covering the edge cases that each input table's schema allows.

All data is synthetic, including the deliberately malformed CSV lines and JSON documents.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from riskladder.domain import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MATRIX_FEATURES,
    NUMERIC_FEATURES,
    RISK_ADJUSTMENTS,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "All",
    "a11",
    "A11 ",
    "Ａ11",
    "café",
    "cafe\u0301",
    "\U0001f600",
    "it's",
    "a\\b",
    "${x}",
    "7",
]
COST_SCHEDULE_ROWS = [
    ("a", 0, 1, 2**31 - 1),
    ("a", 1, 1, -3),
    ("A", 4, 0, 9),
    ("none", 8, 8, 1),
]
START_TIME = datetime(2025, 1, 25, 23, 30)


def build() -> dict[str, list[dict]]:
    rng = Random(7)
    applications = _make_applications(rng)
    ids = [row["application_id"] for row in applications]
    return {
        "applications": applications,
        "outcomes": _make_labels(
            rng, ids, "outcome", [1] * 7 + [2] * 4 + [None, 3, -1]
        ),
        "risk_labels": _make_labels(
            rng, ids, "risk_class", [0, 0, 0, 1, 1, 2, 4, 4, None, 5]
        ),
        "export_lines": _make_export_lines(),
        "application_feed": _make_application_feed(rng, ids),
        "feature_matrix": _make_feature_matrix(rng),
        "predictions": _make_predictions(rng),
        "saved_models": _make_saved_models(rng),
        "model_importances": _make_feature_importances(rng),
        "code_labels": _make_code_labels(),
        "risk_classes": [
            {"risk_class": c, "class_name": f"name {c}", "recommendation": f"do {c}"}
            for c in (0, 1, 3, 7)
        ],
        "cost_schedules": [
            {
                "schedule_name": name,
                "y_true": y_true,
                "y_pred": y_pred,
                "unit_cost": cost,
            }
            for name, y_true, y_pred, cost in COST_SCHEDULE_ROWS
        ],
    }


def _features(rng: Random) -> dict:
    """Generate one row of feature values.

    Both numeric and categorical features include a constant and an all-null column. The free text has too many
    distinct values to inline in a query plan.
    """
    codes_by_feature = {
        name: list(RISK_ADJUSTMENTS.get(name, ["A1", "A2"]))
        for name in CATEGORICAL_FEATURES
    }
    row = {
        name: rng.choice(codes * 6 + EDGE_CASE_STRINGS)
        for name, codes in codes_by_feature.items()
    }
    row |= {
        name: rng.choice([rng.randint(1, 60)] * 15 + [None, -500, 900])
        for name in NUMERIC_FEATURES
    }
    row["purpose"] = rng.choice(
        [row["purpose"], str(rng.randint(1, 150)), str(rng.randint(1, 150))]
    )
    row["credit_amount"] = rng.choice([rng.randint(200, 20_000)] * 20 + [None])
    row["existing_credits"] = rng.choice([1] * 12 + [2, 4 * 10**18, -(4 * 10**18)])
    row["installment_rate"] = rng.choice([3] * 20 + [None])
    return row | {"num_dependents": None, "job": "A1", "housing": None}


def _make_applications(rng: Random) -> list[dict]:
    """Generate applications, a third of which have identical feature values."""
    base_row = _features(rng) | {
        "credit_amount": 1000,
        "duration_months": 12,
        "age_years": 30,
        "installment_rate": 3,
    }
    rows = [_features(rng) for _ in range(260)]
    rows += (
        [base_row] * 130
        + rows[:6]
        + [base_row | {"telephone": None}, base_row | {"telephone": ""}, {}, {}]
    )
    rng.shuffle(rows)
    return [{"application_id": 3 * i - 20, **row} for i, row in enumerate(rows)]


def _make_labels(
    rng: Random, ids: list[int], label_col: str, values: list
) -> list[dict]:
    return [
        {"application_id": app_id, label_col: rng.choice(values)}
        for app_id in [*ids[10:], 10**12, 10**12 + 1]
    ]


def _make_application_feed(rng: Random, ids: list[int]) -> list[dict]:
    """Generate a skewed feed: one application has a third of the events, many with tied or null timestamps."""
    events = [
        {
            "event_id": event_id,
            "application_id": rng.choice(
                [ids[0], rng.choice(ids), 5000 + event_id // 3]
            ),
            "submitted_at": rng.choice(
                [START_TIME + timedelta(hours=12 * rng.randint(0, 25))] * 5 + [None]
            ),
            "received_at": START_TIME,
            **_features(rng),
            "installment_rate": rng.choice([1, 3, 4, 4, 4, None]),
            "num_dependents": rng.choice([None, 2]),
            "housing": rng.choice([None, "A151"]),
            "job": rng.choice([None, "A1", "unseen"]),
        }
        for event_id in range(200)
    ]
    return rng.sample(events + events[:30] + [events[0]] * 20, 250)


def _make_export_lines() -> list[dict]:
    def make_line(**overrides: str) -> str:
        fields = {
            name: "5" if name in NUMERIC_FEATURES else "A1" for name in FEATURES
        } | {"outcome": "1"}
        return ",".join((fields | overrides).values())

    numbers = ["", " 007 ", "-0", "+5", "1.0", "1e3", "９"]
    numbers += ["9" * 18, "9" * 19, "-" + "9" * 18, "-", "5\t", "5\n", "5\u2028"]
    texts = ['"', '""', 'say "x"', '"x', "\\", '\\"', "a\rb", "a\nb", "a\r\nb", "\tx\t"]
    texts += ["#x", "null", "x" * 70_000, "\ufeffx"]
    lines = [None, "", " \r", "\t", ",", "Attribute1", " Attribute1 ,x"]
    lines += [make_line()[:-2], make_line() + ",", make_line().replace(",", ";")]
    lines += [
        make_line(),
        make_line(),
        make_line() + "\r",
        "," * 20,
        "," * 20 + "2",
        make_line(age_years="x", outcome="3"),
    ]
    lines += [make_line(credit_amount=number) for number in numbers]
    lines += [
        make_line(purpose=text, foreign_worker=text)
        for text in [*texts, *filter(None, EDGE_CASE_STRINGS)]
    ]
    lines += [
        make_line(outcome=outcome) for outcome in ["2", " 2 ", "", "0", "01", "1.0"]
    ]
    file_names = ["a.csv", ' b,"c".csv', ""]
    return [
        {"line_id": i, "file_name": file_names[i % 3], "line_text": text}
        for i, text in enumerate(lines)
    ]


def _make_feature_matrix(rng: Random) -> list[dict]:
    rows = []
    for sample_id in range(240):
        label = rng.choice([0, 0, 0, 0, 1, 1, 1, 2, 2, None, 9]) if sample_id else 4
        row = {
            name: rng.gauss((label or 0) * (i % 3), 1)
            for i, name in enumerate(MATRIX_FEATURES)
        }
        row |= {
            "feature_3": 0.1,
            "feature_4": 0.1 * (label or 0),
            "feature_6": row["feature_5"],
        }
        row["feature_7"] += 1e4
        row["feature_8"] = rng.choice(
            [row["feature_8"]] * 30 + [None, nan, inf, -inf] * bool(sample_id)
        )
        source_set = rng.choice(["train", "train", "train", "validation", "test"])
        rows.append(
            {
                "sample_id": sample_id,
                "source_set": source_set,
                "risk_class": label,
                **row,
            }
        )
    return rows + [{**rows[5], "sample_id": 1000 + i} for i in range(120)]


def _make_predictions(rng: Random) -> list[dict]:
    invalid_probs = [
        None,
        [],
        [0.5] * 4,
        [0.1] * 6,
        [20.0] * 5,
        [None] * 5,
        [nan] * 5,
        [-0.1, 1, 0, 0, 0],
    ]

    def make_probabilities(run_id: int) -> list | None:
        tied_probs = [
            rng.choice([-0.0, 0.0, 0.1, 0.3, 0.1 + 0.2, 0.7, 1.0]) for _ in range(5)
        ]
        random_probs = [rng.random() for _ in range(5)]
        return (
            None
            if run_id == 5
            else rng.choice(
                [tied_probs] * 3 + [random_probs] * 5 + [rng.choice(invalid_probs)]
            )
        )

    true_classes = {
        1: [0, 1, 2, 3, 4] * 3 + [None, 7],
        2: [0, 1],
        3: [2],
        4: [1, 3, -(2**31)],
        5: [0, 4],
        6: [None],
    }
    rows = [
        {
            "run_id": run_id,
            "model_name": model_name,
            "application_id": app_id,
            "scored_at": rng.choice(
                [START_TIME + timedelta(hours=rng.randint(0, 400))] * 9 + [None]
            ),
            "y_true": rng.choice(classes),
            "y_pred": (
                2
                if run_id == 3
                else rng.choice([0, 1, 2, 3, 4] * 3 + [None, 2**31 - 1])
            ),
            "probabilities": make_probabilities(run_id),
        }
        for run_id, classes in true_classes.items()
        for model_name in ["forest", "Forest", "", "a/b=c"][: 1 if run_id == 4 else 4]
        for app_id in range(110 if run_id == 1 else 12)
        if rng.random() < 0.9
    ]
    return rng.sample(
        rows + rows[::7] + [rows[1]] * 300, len(rows) + len(rows[::7]) + 300
    )


def _make_saved_models(rng: Random) -> list[dict]:
    metrics = {
        "accuracy": 0.5,
        "precision_macro": 0.25,
        "recall_macro": 1,
        "f1_macro": 1e-1,
        "f1_weighted": 0,
    }
    valid = json.dumps(metrics)
    documents = [valid, valid, f" \n{valid}\t"]
    documents += [
        valid.replace("0.5", "0.5000000001"),
        valid.replace("0.25", "0.75"),
        "{}",
    ]
    documents += [
        '{"accuracy": "0.9", "f1_macro": true, "recall_macro": null, "f1_weighted": [1], "precision_macro": {"a": 1}}',
        '{"report": {"accuracy": 0.9}, "Accuracy": 0.8, "f1_macro": -2.5E-1, "note": "}\\"{"}',
    ]
    documents += [None, "", " ", "null", "3", '"text"', "[]", f"[{valid}]"]
    documents += [valid[:-1], valid[:20], valid + "}", valid + " x"]
    documents += [
        valid + valid,
        f"{valid},{valid}",
        valid + ', "more": 1',
        valid.replace('"', "'"),
        valid[:-1] + ",}",
    ]
    scores = [
        None,
        [],
        [None],
        [nan, inf],
        [0.1, None, 0.7, nan, 0.7, inf],
        [-1.0, -0.5],
        [0.3],
    ]
    return [
        {
            "run_id": run_id,
            "model_name": f"model {model_idx}",
            "model_pos": rng.randint(1, 3),
            "ensemble_weight": rng.choice(
                [None, 0.0, -1.0, nan, inf] + [0.5, 2.0] * 3 * (run_id != 1)
            ),
            "train_scores": rng.choice(scores),
            "val_scores": rng.choice(scores),
            "results_json": document,
        }
        for run_id, run_documents in enumerate(
            [documents, documents[:3], documents[5:9], documents[8:11]]
        )
        for model_idx, document in enumerate(run_documents)
    ]


def _make_feature_importances(rng: Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "model_name": f"model {model_idx}",
            "feature": f"feature_{feature_idx}",
            "importance": rng.choice(
                [None, nan, inf]
                + [0.0, 0.5, -0.25, rng.random()] * 4 * (model_idx != 2)
            ),
        }
        for run_id in (0, 1, 2, 9)
        for model_idx in range(5)
        for feature_idx in rng.sample(range(40), rng.choice([3, 30]))
    ]


def _make_code_labels() -> list[dict]:
    codes = [
        (feature, code)
        for feature, adjustments in RISK_ADJUSTMENTS.items()
        for code in adjustments
    ]
    codes += [("telephone", code) for code in EDGE_CASE_STRINGS[1::2]] + [
        ("purpose", str(i)) for i in range(100)
    ]
    return [
        {"feature": feature, "code": code, "code_label": f"'{code}' means"}
        for feature, code in codes
    ]
