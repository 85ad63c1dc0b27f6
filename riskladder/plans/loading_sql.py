"""DuckDB SQL equivalents of the loading jobs."""

from riskladder.domain import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from riskladder.plans.shared_sql import (
    DEDUPLICATED_EVENTS,
    APPLICATIONS_WITH_OPTIONAL_OUTCOME,
    OUTCOME_NAME_EXPR,
    repeat_template,
    unpivot_sql,
)

PARSED_EXPORT_LINES = f"""
    WITH cut AS (
        SELECT line_id, file_name, line_text,
               [nullif(trim(field, ' ' || chr(13)), '') FOR field IN string_split(line_text, ',')] AS fields
        FROM export_lines),
    named AS (SELECT *, {repeat_template("fields[{no} + 1] AS {name}", [*FEATURES, "outcome"])} FROM cut),
    judged AS (
        SELECT *, CASE
            WHEN line_text IS NULL OR (len(fields) = 1 AND fields[1] IS NULL) THEN 'blank'
            WHEN fields[1] = 'Attribute1' THEN 'header'
            WHEN len(fields) <> 21 THEN 'bad_width'
            WHEN {repeat_template("NOT regexp_full_match({name}, '-?[0-9]{{1,18}}')", NUMERIC_FEATURES, " OR ")} THEN 'bad_number'
            WHEN outcome IS NULL OR outcome NOT IN ('1', '2') THEN 'bad_outcome'
            ELSE 'ok' END AS status
        FROM named),
    accepted AS (
        SELECT line_id, file_name, status, {repeat_template("if(status = 'ok', {name}, NULL) AS {name}", [*FEATURES, "outcome"])}
        FROM judged)
    SELECT * REPLACE ({repeat_template("{name}::BIGINT AS {name}", NUMERIC_FEATURES)}, outcome::INT AS outcome) FROM accepted"""

QUALITY_CHECKS = """
    WITH observations(check_name, severity, observed) AS (VALUES
        ('features_not_empty', 'error', (SELECT count(*) FROM applications)),
        ('outcomes_not_empty', 'error', (SELECT count(*) FROM outcomes)),
        ('equal_length', 'error', (SELECT count(*) FROM applications) - (SELECT count(*) FROM outcomes)),
        ('outcome_missing', 'error', (SELECT count(*) FROM applications ANTI JOIN outcomes USING (application_id))),
        ('application_missing', 'error', (SELECT count(*) FROM outcomes ANTI JOIN applications USING (application_id))),
        ('outcome_values', 'error', (SELECT count(*) FROM outcomes WHERE outcome IS NULL OR outcome NOT IN (1, 2))),
        ('feature_count', 'warning', (SELECT count(*) - 1 FROM (DESCRIBE applications))),
        ('row_count', 'warning', (SELECT count(*) FROM applications))),
    judged AS (
        SELECT *, CASE WHEN check_name LIKE '%not_empty' THEN observed > 0
                       WHEN check_name = 'feature_count' THEN observed = 20
                       WHEN check_name = 'row_count' THEN observed = 1000
                       ELSE observed = 0 END AS passed
        FROM observations)
    SELECT *, bool_and(passed OR severity = 'warning') OVER () AS data_valid FROM judged"""

UNKNOWN_CODES = f"""
    WITH found AS (
        SELECT 'applications' AS source_table, *
        FROM {unpivot_sql("applications", CATEGORICAL_FEATURES, "application_id")}
        UNION ALL SELECT 'application_feed', * FROM {unpivot_sql(DEDUPLICATED_EVENTS, CATEGORICAL_FEATURES, "application_id")})
    SELECT source_table, feature, x AS category, count(*) AS n_rows, min(application_id) AS first_id
    FROM found ANTI JOIN (SELECT feature, code AS x FROM code_labels) USING (feature, x)
    WHERE x IS NOT NULL GROUP BY ALL"""

_LABEL_LOOKUP_TEMPLATE = "(SELECT code_label FROM code_labels WHERE feature = '{name}' AND code = {name}) AS {name}"
DECODED_APPLICATIONS = f"""
    SELECT * EXCLUDE (outcome) REPLACE ({repeat_template(_LABEL_LOOKUP_TEMPLATE, CATEGORICAL_FEATURES)}), {OUTCOME_NAME_EXPR} FROM {APPLICATIONS_WITH_OPTIONAL_OUTCOME}"""
