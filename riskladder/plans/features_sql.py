"""DuckDB SQL equivalents of the feature scaling, encoding and selection jobs."""

from riskladder.domain import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MATRIX_FEATURES,
    NUMERIC_FEATURES,
    positional_feature_names,
)
from riskladder.plans.shared_sql import (
    DEDUPLICATED_EVENTS,
    LABELLED_APPLICATIONS,
    QUARTILE_EXPRS,
    LABELLED_SAMPLES,
    repeat_template,
    unpivot_sql,
    scaled,
    pivot_sql,
)

_NUMERIC_LONG = unpivot_sql("applications", NUMERIC_FEATURES, "application_id")
_CATEGORICAL_LONG = unpivot_sql("applications", CATEGORICAL_FEATURES, "application_id")
_EVENT_CATEGORICAL_LONG = unpivot_sql(
    DEDUPLICATED_EVENTS, CATEGORICAL_FEATURES, "event_id"
)

SCORING_MATRIX = f"""
    WITH filled AS (
        SELECT application_id, feature, coalesce(x, median(x) OVER (PARTITION BY feature), 0)::DOUBLE AS x
        FROM {_NUMERIC_LONG}
        UNION ALL
        SELECT application_id, feature, if(x IS NULL, -1, dense_rank() OVER (PARTITION BY feature ORDER BY x) - 1)
        FROM {_CATEGORICAL_LONG}),
    standardised AS (
        SELECT *, coalesce((x - avg(x) OVER own) / nullif(stddev_pop(x) OVER own, 0), 0) AS z
        FROM filled WINDOW own AS (PARTITION BY feature))
    {pivot_sql("standardised", "application_id", FEATURES, "z")}"""

_STANDARD_SCALE_TEMPLATE = "({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"
STANDARD_SCALED = f"SELECT application_id, {repeat_template(_STANDARD_SCALE_TEMPLATE, NUMERIC_FEATURES)} FROM applications"

MINMAX_SCALED = f"""
    SELECT application_id, {", ".join(f"{scaled(name)} AS {name}" for name in NUMERIC_FEATURES)} FROM applications"""

ROBUST_SCALED = pivot_sql(
    f"{_NUMERIC_LONG} JOIN (SELECT feature, {QUARTILE_EXPRS} FROM {_NUMERIC_LONG} GROUP BY feature) USING (feature)",
    "application_id",
    NUMERIC_FEATURES,
    "(x - q50) / if(q75 = q25, 1, q75 - q25)",
)

ONEHOT_ENCODED = f"""
    WITH kept AS (
        SELECT * FROM (SELECT DISTINCT feature_no, x FROM {_CATEGORICAL_LONG})
        QUALIFY row_number() OVER (PARTITION BY feature_no ORDER BY x NULLS LAST) > 1),
    indicators AS (SELECT *, (row_number() OVER (ORDER BY feature_no, x NULLS LAST) - 1)::INT AS column_no FROM kept)
    SELECT event_id, (SELECT count(*) FROM indicators)::INT AS n_columns,
           coalesce(list(column_no ORDER BY column_no) FILTER (column_no IS NOT NULL), []) AS hot_columns
    FROM {_EVENT_CATEGORICAL_LONG} e
    LEFT JOIN indicators i ON i.feature_no = e.feature_no AND i.x IS NOT DISTINCT FROM e.x GROUP BY event_id"""

ORDINAL_ENCODED = f"""
    WITH numbering AS (
        SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY min(application_id)) AS place
        FROM {_CATEGORICAL_LONG} WHERE x IS NOT NULL GROUP BY feature, x),
    encoded AS (SELECT * FROM {_EVENT_CATEGORICAL_LONG} LEFT JOIN numbering USING (feature, x))
    {pivot_sql("encoded", "event_id", CATEGORICAL_FEATURES, "if(x IS NULL, -2, coalesce(place, -1))::INT")}"""

# CTEs that compute the preprocessor's fitted statistics from a relation named ``labelled``.
_PREPROCESSOR_CTES = f"""
    numbers AS {unpivot_sql("labelled", NUMERIC_FEATURES, "application_id, risk_class")},
    categories AS {unpivot_sql("labelled", CATEGORICAL_FEATURES, "application_id, risk_class")},
    prior AS (SELECT avg(risk_class) FROM labelled),
    category_values AS (
        SELECT feature, x, 1 / (1 + exp(-(count(*) - 20) / 10)) AS trust,
               trust * avg(risk_class) + (1 - trust) * (FROM prior) AS blend
        FROM categories WHERE x IS NOT NULL GROUP BY feature, x),
    number_figures AS (
        SELECT feature, middle, avg(coalesce(x, middle)) AS mean, stddev_pop(coalesce(x, middle)) AS deviation
        FROM (SELECT *, median(x) OVER (PARTITION BY feature) AS middle FROM numbers) GROUP BY ALL),
    levels AS (
        SELECT feature, risk_class,
               if(x IS NULL, NULL, 10 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1)
                                   // count(x) OVER (PARTITION BY feature))::VARCHAR AS x
        FROM numbers
        UNION ALL SELECT feature, risk_class, x FROM categories),
    shares AS (
        SELECT feature, count(*) / (SELECT count(*) FROM labelled) AS joint,
               sum(count(*)) OVER (PARTITION BY feature, x) / (SELECT count(*) FROM labelled) AS of_level,
               sum(count(*)) OVER (PARTITION BY feature, risk_class) / (SELECT count(*) FROM labelled) AS of_class
        FROM levels GROUP BY feature, x, risk_class),
    names(feature, feature_no) AS (VALUES {repeat_template("('{name}', {no})", NUMERIC_FEATURES + CATEGORICAL_FEATURES)}),
    information AS (
        SELECT feature, feature_no, round(coalesce(sum(joint * ln(joint / (of_level * of_class))), 0), 9) + 0 AS score
        FROM names LEFT JOIN shares USING (feature) GROUP BY ALL),
    ranking AS (SELECT *, row_number() OVER (ORDER BY score DESC, feature_no DESC)::INT AS rank_no FROM information)"""

TARGET_ENCODED = f"""
    WITH labelled AS {LABELLED_APPLICATIONS}, {_PREPROCESSOR_CTES},
    encoded AS (
        SELECT *, coalesce(blend, (FROM prior)) AS z
        FROM categories LEFT JOIN category_values USING (feature, x))
    {pivot_sql("encoded", "application_id", CATEGORICAL_FEATURES, "z")}"""

MUTUAL_INFORMATION_RANKING = f"WITH labelled AS {LABELLED_APPLICATIONS}, {_PREPROCESSOR_CTES} SELECT *, rank_no <= 15 AS selected FROM ranking"


def preprocessing_sql(fit_source: str, transform_source: str, keys: str) -> str:
    """Build SQL that fits the default preprocessor on ``fit_source`` and applies it to ``transform_source``."""
    return f"""
        WITH labelled AS MATERIALIZED {fit_source}, incoming AS MATERIALIZED {transform_source}, {_PREPROCESSOR_CTES},
        encoded AS (
            SELECT {keys}, feature, coalesce((coalesce(x, middle) - mean) / if(deviation = 0, 1, deviation), 0) AS z
            FROM {unpivot_sql("incoming", NUMERIC_FEATURES, keys)} LEFT JOIN number_figures USING (feature)
            UNION ALL
            SELECT {keys}, feature, coalesce(blend, (FROM prior), 0)
            FROM {unpivot_sql("incoming", CATEGORICAL_FEATURES, keys)} LEFT JOIN category_values USING (feature, x)),
        kept AS (
            SELECT {keys}, z, 'feature_' || (dense_rank() OVER (ORDER BY feature_no) - 1) AS feature
            FROM encoded JOIN ranking USING (feature) WHERE rank_no <= 15)
        {pivot_sql("kept", keys, positional_feature_names(15), "z")}"""


PREPROCESSED_APPLICATIONS = preprocessing_sql(
    LABELLED_APPLICATIONS, LABELLED_APPLICATIONS, "application_id, risk_class"
)
PREPROCESSED_EVENTS = preprocessing_sql(
    LABELLED_APPLICATIONS, DEDUPLICATED_EVENTS, "event_id, application_id"
)


def _matrix_ranking_sql(scores_sql: str) -> str:
    return f"""
        WITH samples AS MATERIALIZED {LABELLED_SAMPLES}, cells AS {unpivot_sql("samples", MATRIX_FEATURES, "risk_class")},
        names(feature, feature_no) AS (VALUES {repeat_template("('{name}', {no})", MATRIX_FEATURES)})
        SELECT feature, score,
               row_number() OVER (ORDER BY printf('%.8e', score)::DOUBLE DESC, feature_no DESC)::INT AS rank_no,
               rank_no <= 15 AS selected
        FROM names LEFT JOIN ({scores_sql}) USING (feature)"""


CHI_SQUARE_RANKING = _matrix_ranking_sql(
    """
    WITH scaled AS (
        SELECT *, (x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0) AS z
        FROM cells WINDOW own AS (PARTITION BY feature)),
    classes AS (
        SELECT feature, sum(z) AS observed,
               count(*) / (SELECT count(*) FROM samples) * sum(sum(z)) OVER (PARTITION BY feature) AS expected
        FROM scaled GROUP BY feature, risk_class)
    SELECT feature, sum((observed - expected) ** 2 / expected) AS score FROM classes GROUP BY feature"""
)

ANOVA_F_RANKING = _matrix_ranking_sql("""
    WITH centred AS (
        SELECT *, avg(x) OVER (PARTITION BY feature) AS overall, avg(x) OVER class AS class_mean,
               min(x) OVER class < max(x) OVER class AS varies
        FROM cells WINDOW class AS (PARTITION BY feature, risk_class))
    SELECT feature, count(DISTINCT risk_class) AS k,
           if(k > 1 AND bool_or(varies),
              (sum((class_mean - overall) ** 2) / (k - 1)) / (sum((x - class_mean) ** 2) / (count(*) - k)),
              NULL) AS score
    FROM centred GROUP BY feature""")
