"""DuckDB SQL equivalents of the evaluation jobs."""

from riskladder.domain import CLASSES, COST_MATRIX, RANKING_WEIGHTS
from riskladder.plans.shared_sql import repeat_template, unpivot_sql

_MODEL_KEY = "run_id, model_name"
_HAS_VALID_PROBABILITIES = "len(probabilities) = 5 AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 5"
_NON_NULL_PREDICTIONS = (
    "(SELECT * FROM predictions WHERE y_true IS NOT NULL AND y_pred IS NOT NULL)"
)
_VALID_PREDICTIONS = "(SELECT * FROM predictions WHERE y_true BETWEEN 0 AND 4 AND y_pred BETWEEN 0 AND 4)"
_SCORED_PREDICTIONS = f"(SELECT * FROM predictions WHERE y_true BETWEEN 0 AND 4 AND {_HAS_VALID_PROBABILITIES})"
_COST_EXPR = f"{[list(row) for row in COST_MATRIX]}[y_true + 1][y_pred + 1]"


def _class_name_sql(column: str) -> str:
    return f"coalesce((SELECT class_name FROM risk_classes r WHERE r.risk_class = t.{column}), 'Class_' || t.{column})"


def class_metrics_sql(source: str, group_by: str = _MODEL_KEY) -> str:
    """Build SQL for the support, true positives, precision, recall and F1 of each true or predicted class."""
    return f"""(
        SELECT {group_by}, risk_class, count(*) FILTER (y_true = risk_class) AS support,
               count(*) FILTER (y_pred = risk_class) AS n_predicted, count(*) FILTER (y_true = y_pred) AS hits,
               coalesce(hits / nullif(n_predicted, 0), 0) AS precision_score,
               coalesce(hits / nullif(support, 0), 0) AS recall_score, 2 * hits / (support + n_predicted) AS f1_score
        FROM (SELECT *, unnest(list_distinct([y_true, y_pred])) AS risk_class FROM {source}) GROUP BY {group_by}, risk_class)"""


def _averaged_metrics_sql(source: str) -> str:
    metrics = ("precision", "recall", "f1")
    return f"""(
        SELECT {_MODEL_KEY}, sum(support)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
               {repeat_template("avg({name}_score) AS {name}_macro", metrics)}, {repeat_template("accuracy AS {name}_micro", metrics)},
               {repeat_template("sum({name}_score * support) / n_rows AS {name}_weighted", metrics)},
               sum(support * n_predicted) / n_rows ** 2 AS chance,
               (accuracy - chance) / nullif(1 - chance, 0) AS cohen_kappa
        FROM {class_metrics_sql(source)} GROUP BY {_MODEL_KEY})"""


def _one_vs_rest_rows_sql(source: str) -> str:
    """Build SQL that expands each prediction to one row per class in its model's true labels, with its probability."""
    return f"""(
        SELECT {_MODEL_KEY}, y_true, risk_class, probabilities[risk_class + 1] AS p, y_true = risk_class AS hit
        FROM {source} JOIN (SELECT DISTINCT {_MODEL_KEY}, y_true AS risk_class FROM {source}) USING ({_MODEL_KEY}))"""


def _roc_auc_sql(source: str, group_by: str) -> str:
    """Build SQL for ROC AUC from the Mann-Whitney U statistic, using mid-ranks for ties."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (hit) AS n_positive, count(*) FILTER (NOT hit) AS n_negative,
               (sum(mid_rank) FILTER (hit) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
                   AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY p) + (count(*) OVER (PARTITION BY {group_by}, p) - 1) / 2
                            AS mid_rank
              FROM {source})
        GROUP BY {group_by})"""


CONFUSION_MATRIX = f"""
    WITH classes AS {class_metrics_sql(_NON_NULL_PREDICTIONS)},
    cells AS (
        SELECT {_MODEL_KEY}, a.risk_class AS y_true, b.risk_class AS y_pred, a.support
        FROM classes a JOIN classes b USING ({_MODEL_KEY}))
    SELECT {_MODEL_KEY}, y_true, y_pred, count(application_id) AS n_rows, n_rows / nullif(support, 0) AS row_share
    FROM cells LEFT JOIN predictions USING ({_MODEL_KEY}, y_true, y_pred) GROUP BY {_MODEL_KEY}, y_true, y_pred, support"""

CLASSIFICATION_REPORT = f"""
    SELECT {_MODEL_KEY}, risk_class, {_class_name_sql("risk_class")} AS class_name, * EXCLUDE ({_MODEL_KEY}, risk_class)
    FROM {class_metrics_sql(_NON_NULL_PREDICTIONS)} t"""

AVERAGED_METRICS = f"""
    SELECT {_MODEL_KEY}, n_rows, round(COLUMNS(* EXCLUDE ({_MODEL_KEY}, n_rows, chance)), 9) FROM {_averaged_metrics_sql(_NON_NULL_PREDICTIONS)}"""

BUSINESS_METRICS = f"""
    SELECT {_MODEL_KEY}, count(*) AS n_rows, sum({_COST_EXPR})::BIGINT AS total_cost, avg({_COST_EXPR}) AS mean_cost,
           count(*) FILTER (y_pred > y_true) AS n_conservative, count(*) FILTER (y_pred < y_true) AS n_aggressive,
           n_conservative / n_rows AS conservative_rate, n_aggressive / n_rows AS aggressive_rate
    FROM {_VALID_PREDICTIONS} GROUP BY {_MODEL_KEY}"""

COST_BY_SCHEDULE = f"""
    SELECT {_MODEL_KEY}, schedule_name, count(*) AS n_rows, count(*) - count(unit_cost) AS n_unpriced,
           coalesce(sum(unit_cost), 0)::BIGINT AS total_cost, total_cost / n_rows AS mean_cost
    FROM (SELECT *, unnest((SELECT list(DISTINCT schedule_name) FROM cost_schedules)) AS schedule_name FROM {_NON_NULL_PREDICTIONS})
    LEFT JOIN cost_schedules USING (schedule_name, y_true, y_pred) GROUP BY {_MODEL_KEY}, schedule_name"""

CLASS_DISTRIBUTIONS = f"""
    SELECT {_MODEL_KEY}, risk_class, {_class_name_sql("risk_class")} AS class_name, support AS n_true, n_predicted,
           100e0 * support / sum(support) OVER model AS pct_true,
           100e0 * n_predicted / sum(support) OVER model AS pct_predicted
    FROM {class_metrics_sql(_NON_NULL_PREDICTIONS)} t WINDOW model AS (PARTITION BY {_MODEL_KEY})"""

TOP_MISCLASSIFICATIONS = f"""
    SELECT {_MODEL_KEY}, row_number() OVER (PARTITION BY {_MODEL_KEY} ORDER BY n_rows DESC, y_true, y_pred)::INT AS rank_no,
           y_true, y_pred, {_class_name_sql("y_true")} AS true_name, {_class_name_sql("y_pred")} AS predicted_name,
           n_rows, 100 * row_share AS pct_of_true
    FROM ({CONFUSION_MATRIX}) t WHERE y_true <> y_pred AND n_rows > 0 QUALIFY rank_no <= 10"""

ERROR_SEVERITY = f"""
    SELECT {_MODEL_KEY}, error_distance, count(*) AS n_rows, mean_distance, max_distance
    FROM (SELECT *, avg(error_distance) OVER model AS mean_distance, max(error_distance) OVER model AS max_distance
          FROM (SELECT *, abs(y_true::BIGINT - y_pred) AS error_distance FROM {_NON_NULL_PREDICTIONS})
          WINDOW model AS (PARTITION BY {_MODEL_KEY}))
    GROUP BY ALL"""

ONE_VS_REST_AUC = f"""
    SELECT *, if(count(*) OVER model = 5, avg(auc) OVER model, NULL) AS macro_auc
    FROM {_roc_auc_sql(_one_vs_rest_rows_sql(_SCORED_PREDICTIONS), f"{_MODEL_KEY}, risk_class")} WINDOW model AS (PARTITION BY {_MODEL_KEY})"""

ONE_VS_ONE_AUC = f"""
    WITH duels AS (
        SELECT * FROM {_one_vs_rest_rows_sql(_SCORED_PREDICTIONS)}
        JOIN (SELECT DISTINCT {_MODEL_KEY}, y_true AS other FROM {_SCORED_PREDICTIONS}) USING ({_MODEL_KEY})
        WHERE other <> risk_class AND y_true IN (risk_class, other)),
    areas AS {_roc_auc_sql("duels", f"{_MODEL_KEY}, risk_class, other")},
    pairs AS (
        SELECT {_MODEL_KEY}, a.risk_class AS class_a, a.other AS class_b, a.auc AS auc_a, b.auc AS auc_b,
               (a.auc + b.auc) / 2 AS pair_auc
        FROM areas a JOIN areas b USING ({_MODEL_KEY})
        WHERE a.risk_class < a.other AND b.risk_class = a.other AND b.other = a.risk_class)
    SELECT *, if(count(*) OVER model = 10, avg(pair_auc) OVER model, NULL) AS macro_auc,
           if(max(class_b) OVER model = 1, auc_b, NULL) AS binary_auc
    FROM pairs WINDOW model AS (PARTITION BY {_MODEL_KEY})"""


def _curve_sql(
    x: tuple[str, str], y: tuple[str, str], start_y: int, condition: str, columns: str
) -> str:
    """Build SQL for a threshold curve and its area; each axis is (name, expression over TP/FP and total counts)."""
    curve_key = f"{_MODEL_KEY}, risk_class"
    return f"""
        WITH flagged AS (
            SELECT DISTINCT {curve_key}, p AS threshold, dense_rank() OVER falling AS point_no,
                   count(*) FILTER (hit) OVER falling AS true_flags,
                   count(*) FILTER (NOT hit) OVER falling AS false_flags,
                   count(*) FILTER (hit) OVER whole AS positives, count(*) FILTER (NOT hit) OVER whole AS negatives
            FROM {_one_vs_rest_rows_sql(_SCORED_PREDICTIONS)}
            WINDOW whole AS (PARTITION BY {curve_key}), falling AS (PARTITION BY {curve_key} ORDER BY p DESC)),
        points AS (
            SELECT {curve_key}, point_no, threshold, {x[1]} AS {x[0]}, {y[1]} AS {y[0]} FROM flagged WHERE {condition}
            UNION ALL SELECT DISTINCT {curve_key}, 0, NULL, 0, {start_y} FROM flagged WHERE {condition}),
        strips AS (
            SELECT *, ({x[0]} - lag({x[0]}) OVER along) * ({y[0]} + lag({y[0]}) OVER along) / 2 AS strip
            FROM points WINDOW along AS (PARTITION BY {curve_key} ORDER BY point_no))
        SELECT {curve_key}, point_no, threshold, {columns}, sum(strip) OVER (PARTITION BY {curve_key}) AS area FROM strips"""


ROC_CURVES = _curve_sql(
    ("fpr", "false_flags / negatives"),
    ("tpr", "true_flags / positives"),
    0,
    "negatives > 0",
    "fpr, tpr",
)
PRECISION_RECALL_CURVES = _curve_sql(
    ("recall_score", "true_flags / positives"),
    ("precision_score", "true_flags / (true_flags + false_flags)"),
    1,
    "true",
    "precision_score, recall_score",
)

CALIBRATION_BINS = f"""
    SELECT {_MODEL_KEY}, risk_class, len([edge FOR edge IN range(1, 10) IF edge / 10 < p])::INT AS bin_no,
           count(*) AS n_rows, avg(p) AS mean_probability, avg(hit::INT) AS observed_share
    FROM {_one_vs_rest_rows_sql(_SCORED_PREDICTIONS)} GROUP BY ALL"""

SOFT_VOTES = f"""
    WITH means AS (
        SELECT run_id, application_id, count(*)::INT AS n_models,
               {repeat_template("avg(probabilities[{name} + 1]) AS p{name}", CLASSES)}
        FROM (SELECT DISTINCT * FROM predictions WHERE {_HAS_VALID_PROBABILITIES}) GROUP BY ALL HAVING count(*) >= 2)
    SELECT *, CASE {repeat_template("WHEN greatest(p0, p1, p2, p3, p4) - p{name} <= 1e-12 THEN {name}", CLASSES, " ")} END
                  AS voted_class
    FROM means"""

HARD_VOTES = """
    SELECT run_id, application_id, sum(votes)::INT AS n_models,
           first(y_pred ORDER BY votes DESC, y_pred) AS voted_class, max(votes)::INT AS n_votes
    FROM (SELECT run_id, application_id, y_pred, count(DISTINCT model_name) AS votes
          FROM predictions WHERE y_pred BETWEEN 0 AND 4 GROUP BY ALL)
    GROUP BY ALL HAVING sum(votes) >= 2"""

MODEL_RANKING = f"""
    SELECT {_MODEL_KEY}, {repeat_template("round({name}, 9) + 0 AS {name}", RANKING_WEIGHTS)},
           round(score, 9) + 0 AS weighted_score,
           row_number() OVER (PARTITION BY run_id ORDER BY round(score, 9) DESC, model_name)::INT AS rank_no
    FROM (SELECT *, {" + ".join(f"{weight}e0 * {name}" for name, weight in RANKING_WEIGHTS.items())} AS score
          FROM (SELECT * REPLACE (coalesce(cohen_kappa, 0) AS cohen_kappa) FROM {_averaged_metrics_sql(_NON_NULL_PREDICTIONS)}))"""

BEST_MODEL_PER_METRIC = f"""
    WITH ranking AS ({MODEL_RANKING})
    SELECT run_id, feature AS metric, first(model_name ORDER BY x DESC, model_name) AS best_model,
           max(x) AS best_score, count(*)::INT AS n_models
    FROM {unpivot_sql("ranking", RANKING_WEIGHTS, _MODEL_KEY)} GROUP BY ALL"""

EVALUATION_SUMMARY = f"""
    WITH direct AS (
        SELECT {_MODEL_KEY}, count(DISTINCT y_true)::INT AS n_classes, avg(abs(y_true - y_pred)) AS mean_error_distance,
               avg({_COST_EXPR}) AS mean_cost
        FROM {_VALID_PREDICTIONS} GROUP BY ALL),
    areas AS (
        SELECT {_MODEL_KEY}, avg(auc) AS auc_ovr
        FROM {_roc_auc_sql(_one_vs_rest_rows_sql(f"(SELECT * FROM {_VALID_PREDICTIONS} WHERE {_HAS_VALID_PROBABILITIES})"), f"{_MODEL_KEY}, risk_class")}
        GROUP BY ALL HAVING count(*) = 5)
    SELECT {_MODEL_KEY}, n_rows, n_classes, accuracy, f1_macro, round(cohen_kappa, 9) AS cohen_kappa,
           mean_error_distance, mean_cost, auc_ovr
    FROM {_averaged_metrics_sql(_VALID_PREDICTIONS)} JOIN direct USING ({_MODEL_KEY}) LEFT JOIN areas USING ({_MODEL_KEY})"""

_CHART_TEMPLATE = """
    SELECT run_id, model_name, '{name[0]}' AS chart, n_rows, n_points
    FROM (SELECT run_id, model_name, count(*) AS n_points FROM ({name[1]}) GROUP BY ALL)
    JOIN (SELECT run_id, model_name, count(*) AS n_rows FROM {name[2]} GROUP BY ALL) USING (run_id, model_name)"""
DASHBOARD_LISTING = repeat_template(
    _CHART_TEMPLATE,
    [
        ("confusion_matrix", CONFUSION_MATRIX, _NON_NULL_PREDICTIONS),
        ("risk_distribution", CLASS_DISTRIBUTIONS, _NON_NULL_PREDICTIONS),
        ("roc_curves", ROC_CURVES, _SCORED_PREDICTIONS),
    ],
    " UNION ALL ",
)

MCNEMAR_TESTS = f"""
    WITH judged AS (SELECT DISTINCT {_MODEL_KEY}, application_id, y_true, y_pred = y_true AS hit FROM {_VALID_PREDICTIONS})
    SELECT run_id, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
           avg(a.hit::INT) AS accuracy_a, avg(b.hit::INT) AS accuracy_b,
           count(*) FILTER (a.hit AND NOT b.hit) AS n_only_a, count(*) FILTER (b.hit AND NOT a.hit) AS n_only_b,
           coalesce(greatest(abs(n_only_a - n_only_b) - 1, 0) ** 2 / nullif(n_only_a + n_only_b, 0), 0) AS chi_square,
           CASE WHEN chi_square > 3.841e0 THEN if(accuracy_a > accuracy_b, model_a, model_b) END AS winner
    FROM judged a JOIN judged b USING (run_id, application_id, y_true)
    WHERE a.model_name < b.model_name GROUP BY run_id, a.model_name, b.model_name"""
