"""Read and write CSV directories with headers. Values round-trip, except that empty strings are read as null."""

from pyspark.sql import DataFrame, SparkSession

MULTI_LINE_SETTING = "spark.riskladder.csv.multiLine"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV, overwriting any existing output."""
    frame.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or malformed value.

    Large files are split across tasks by default. Values containing newlines require ``multi_line``, or
    ``spark.riskladder.csv.multiLine`` for all tables, in which case each file is read by a single task.
    """
    multi_line_option = multi_line or spark.conf.get(MULTI_LINE_SETTING, "false")
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=multi_line_option,
        enforceSchema=False,
        mode="FAILFAST"
    )
    return reader.csv(path)
