"""Ingest raw CSV exports: unquoted lines of 20 generically named attributes and an outcome."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskladder.domain import BAD, FEATURES, GOOD, NUMERIC_FEATURES
from riskladder.functions.frames import union_all
from riskladder.functions.sql import literal
from riskladder.session import run_concurrently
from riskladder.sources.csv_files import read_csv, write_csv
from riskladder.sources.storage import (
    checkpoint_frame,
    exists,
    read_json_or_empty,
    stage_frame,
    write_json,
    write_table,
)
from riskladder.sources.tables import FEATURE_TYPES

# Maps the numbered columns in an export's header to feature names.
ATTRIBUTE_NAMES = {
    f"Attribute{number}": name for number, name in enumerate(FEATURES, start=1)
}

FIELD_TYPES = {**FEATURE_TYPES, "outcome": "int"}
CSV_OUTPUT_SCHEMAS = {
    "features": {"line_id": "bigint", **FEATURE_TYPES},
    "outcomes": {"line_id": "bigint", "outcome": "int"},
    "combined": {"line_id": "bigint", "file_name": "string", **FIELD_TYPES},
}
QUARANTINE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "status": "string",
    "line_text": "string",
}

_TRIM_CHARS = literal(" \r")
_INTEGER_PATTERN = literal(r"\A-?[0-9]{1,18}\z")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files into the ``export_lines`` schema. Staging keeps the generated line IDs stable."""
    lines = spark.read.text(path, lineSep="\n")
    line_id_expr = "monotonically_increasing_id() AS line_id"
    return stage_frame(
        lines.selectExpr(line_id_expr, "_metadata.file_name", "value AS line_text")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a validation ``status`` and typed columns, which are null unless the status is 'ok'."""
    split_df = lines.selectExpr(
        "line_id", "file_name", "line_text", "split(line_text, ',') AS fields"
    )
    fields_df = split_df.selectExpr(
        "* EXCEPT (fields)",
        "size(fields) AS width",
        *(
            f"nullif(btrim(get(fields, {index}), {_TRIM_CHARS}), '') AS {name}"
            for index, name in enumerate(FIELD_TYPES)
        ),
    )
    first_header, first_column = next(iter(ATTRIBUTE_NAMES.items()))
    has_invalid_number = " OR ".join(
        f"{name} NOT RLIKE {_INTEGER_PATTERN}" for name in NUMERIC_FEATURES
    )
    validated_df = fields_df.selectExpr(
        "*",
        f"""CASE WHEN line_text IS NULL OR (width = 1 AND {first_column} IS NULL) THEN 'blank'
                 WHEN {first_column} = '{first_header}' THEN 'header'
                 WHEN width != {len(FIELD_TYPES)} THEN 'bad_width'
                 WHEN {has_invalid_number} THEN 'bad_number'
                 WHEN outcome IN ('{GOOD}', '{BAD}') THEN 'ok'
                 ELSE 'bad_outcome' END AS status""",
    )
    cast_exprs = (
        f"CAST(if(status = 'ok', {name}, NULL) AS {data_type}) AS {name}"
        for name, data_type in FIELD_TYPES.items()
    )
    return validated_df.selectExpr(*QUARANTINE_COLUMNS, *cast_exprs)


def ingest(lines: DataFrame, output_dir: str, refresh: bool = False) -> DataFrame:
    """Write valid lines as CSV, quarantine the rest, and return all lines read back from the output.

    Existing complete output is reused unless ``refresh`` is set. Output is only considered complete once
    the completion flag in its metadata file is set, which is the last write.
    """
    spark = lines.sparkSession
    if refresh or not is_complete(spark, output_dir):
        _write_metadata(spark, output_dir, complete=False)
        _write_outputs(checkpoint_frame(parse_lines(lines)), output_dir)
        _write_metadata(spark, output_dir, complete=True)
    accepted_df = read_accepted(spark, output_dir, "combined").selectExpr(
        "*", "'ok' AS status"
    )
    all_lines = union_all([accepted_df, read_quarantine(spark, output_dir)])
    return all_lines.selectExpr("line_id", "file_name", "status", *FIELD_TYPES)


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    marked_complete = read_json_or_empty(spark, f"{output_dir}/metadata.json").get(
        "complete", False
    )
    return marked_complete and all(
        exists(spark, f"{output_dir}/{name}/_SUCCESS")
        for name in (*CSV_OUTPUT_SCHEMAS, "quarantine")
    )


def read_accepted(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of the CSV outputs: 'features', 'outcomes' or 'combined'."""
    df = read_csv(
        spark,
        f"{output_dir}/{name}",
        _to_ddl_schema(CSV_OUTPUT_SCHEMAS[name]),
        multi_line=True,
    )
    return df.fillna({"file_name": ""}) if "file_name" in df.columns else df


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantined lines with their raw text and status."""
    return spark.read.schema(_to_ddl_schema(QUARANTINE_COLUMNS)).parquet(
        f"{output_dir}/quarantine"
    )


def _write_outputs(parsed_df: DataFrame, output_dir: str) -> None:
    accepted_df = parsed_df.filter("status = 'ok'")
    rejected_df = parsed_df.filter("status != 'ok'").selectExpr(*QUARANTINE_COLUMNS)
    csv_writes = [
        partial(write_csv, accepted_df.selectExpr(*columns), f"{output_dir}/{name}")
        for name, columns in CSV_OUTPUT_SCHEMAS.items()
    ]
    run_concurrently(
        parsed_df.sparkSession,
        [*csv_writes, partial(write_table, rejected_df, f"{output_dir}/quarantine")],
    )


def _write_metadata(spark: SparkSession, output_dir: str, complete: bool) -> None:
    schemas = {**CSV_OUTPUT_SCHEMAS, "quarantine": QUARANTINE_COLUMNS}
    metadata = {
        "complete": complete,
        "attribute_names": ATTRIBUTE_NAMES,
        "columns": schemas,
    }
    write_json(spark, f"{output_dir}/metadata.json", metadata)


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
