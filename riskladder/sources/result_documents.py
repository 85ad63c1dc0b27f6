"""Parse the JSON result documents archived with saved models."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from riskladder.functions.sql import literal

_STRICT_JSON_OPTIONS = literal(
    {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
)


def read_metrics(saved_models: DataFrame, metrics: Collection[str]) -> DataFrame:
    """Add ``is_readable`` and one column per metric, extracted from the top-level fields of ``results_json``.

    A document is readable if it is exactly one complete JSON object. A metric that is missing or isn't a JSON
    number defaults to 0.
    """
    metric_fields = ", ".join(f"{name}: variant" for name in metrics)
    schema = f"array<struct<{metric_fields}, end_mark: string>>"
    # The parser ignores anything after the first JSON value. Wrapping the document in an array with a trailing
    # sentinel forces a full parse. The sentinel is the document's own hash, so the document cannot forge it.
    sentinel = "sha2(results_json, 256)"
    wrapped_json = (
        f"""concat('[', results_json, ', {{"end_mark": "', {sentinel}, '"}}]')"""
    )
    document = "get(parsed, 0)"
    is_fully_parsed = f"size(parsed) = 2 AND get(parsed, 1).end_mark <=> {sentinel}"
    parsed_df = saved_models.selectExpr(
        "*", f"from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS}) AS parsed"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (parsed)",
        f"{document} IS NOT NULL AND {is_fully_parsed} AS is_readable",
        *(
            f"coalesce(try_cast(to_json({document}.{name}) AS double), 0D) AS {name}"
            for name in metrics
        ),
    )
