"""DuckDB reference queries for the archive jobs."""

from riskladder.domain import SELECTION_WEIGHTS
from riskladder.plans.shared_sql import repeat_template

_JSON_NUMBER_TEMPLATE = """
    if(json_type(document, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (document ->> '$.{name}')::DOUBLE, 0)
        AS {name}"""
_IS_BEST_TEMPLATE = "row_number() OVER (PARTITION BY run_id ORDER BY round({name}, 9) DESC, model_pos, model_name) = 1"
# DuckDB accepts a trailing comma, which is invalid JSON, so reject it explicitly.
_IS_JSON = "json_valid(results_json) AND results_json NOT LIKE '%,}'"
COMPARISON_SUMMARY = f"""
    WITH documents AS (SELECT *, if({_IS_JSON}, results_json, NULL) AS document FROM saved_models),
    metrics AS (
        SELECT run_id, model_name, model_pos, {repeat_template(_JSON_NUMBER_TEMPLATE, SELECTION_WEIGHTS)}
        FROM documents WHERE json_type(document) = 'OBJECT'),
    scored AS (
        SELECT *, {" + ".join(f"{weight}e0 * {name}" for name, weight in SELECTION_WEIGHTS.items())} AS weighted_score
        FROM metrics)
    SELECT * EXCLUDE (model_pos), {_IS_BEST_TEMPLATE.format(name="weighted_score")} AS is_best,
           concat_ws(',', {repeat_template(f"if({_IS_BEST_TEMPLATE}, '{{name}}', NULL)", SELECTION_WEIGHTS)}) AS best_in
    FROM scored"""

TOP_FEATURES = """
    SELECT run_id, model_name,
           row_number() OVER (PARTITION BY run_id, model_name ORDER BY importance DESC, feature)::INT AS rank_no,
           feature, importance
    FROM model_importances WHERE isfinite(importance) QUALIFY rank_no <= 20"""

COMBINED_IMPORTANCE = f"""
    WITH lists AS (
        SELECT *, if(isfinite(ensemble_weight) AND ensemble_weight > 0, ensemble_weight, 0) AS weight
        FROM ({TOP_FEATURES}) LEFT JOIN saved_models USING (run_id, model_name)),
    runs AS (
        SELECT run_id, count(*) AS n_members, sum(weight) AS total_weight
        FROM (SELECT DISTINCT run_id, model_name, weight FROM lists) GROUP BY run_id),
    merged AS (
        SELECT run_id, feature, sum(importance) / n_members AS average_importance,
               if(total_weight > 0, sum(importance * weight) / total_weight, average_importance) AS weighted_importance
        FROM lists JOIN runs USING (run_id) GROUP BY run_id, feature, n_members, total_weight)
    SELECT *,
        row_number() OVER (PARTITION BY run_id ORDER BY round(average_importance, 9) DESC, feature)::INT AS rank_no
    FROM merged"""

_PEAK_SCORE_TEMPLATE = "list_max([score FOR score IN {name}_scores IF isfinite(score)])"
_PEAK_COLUMNS_TEMPLATE = f"""
    if({_PEAK_SCORE_TEMPLATE} IS NULL, NULL, list_position({{name}}_scores, {_PEAK_SCORE_TEMPLATE})) AS best_{{name}}_iteration,
    {_PEAK_SCORE_TEMPLATE} AS best_{{name}}_score"""
LEARNING_CURVE_PEAKS = f"""
    SELECT * FROM (SELECT run_id, model_name, {repeat_template(_PEAK_COLUMNS_TEMPLATE, ["train", "val"])} FROM saved_models)
    WHERE best_train_score IS NOT NULL OR best_val_score IS NOT NULL"""
