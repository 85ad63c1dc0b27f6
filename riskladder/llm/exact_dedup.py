"""Exact deduplication by most-significant-digit radix partitioning.

Documents are grouped by their leading bytes. Groups with several documents are split again on the following bytes,
until each has a single document or its text is exhausted. Raw bytes are compared, so there are no hash collisions.
The digit width grows at each level: most documents are unique after the first, and long duplicates need few levels.

Each level is an aggregation, which Spark combines map-side, and a join, whose skewed keys Spark splits. No task ever
holds an entire duplicate group. The shared digits are never broadcast: they grow with the corpus, and compress so
well that their file size is a poor estimate of their in-memory size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskladder.errors import require
from riskladder.functions.frames import aggregate, union_all
from riskladder.llm.corpus import ascii_lower, nest_row, text_or_empty, unnest_row
from riskladder.llm.staging import scratch, materialize

DIGIT_GROWTH = 16
MAX_DIGIT_BYTES = 1 << 20


def find_duplicates(
    documents: DataFrame, ignore_case: bool = True, first_digit_bytes: int = 64
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to documents. Among identical texts, the largest ``doc_id`` is kept.

    ``ignore_case`` applies to ASCII letters only. Null and empty texts are equal. Null ids have the lowest priority.
    Duplicate rows each count towards ``group_size``, and exactly one row per group is marked ``kept``.
    """
    return unnest_row(
        _radix_partition(documents, ignore_case, first_digit_bytes),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    documents: DataFrame, ignore_case: bool = True, first_digit_bytes: int = 64
) -> DataFrame:
    """Return the rows that ``find_duplicates`` marks as ``kept``, with only their original columns."""
    return unnest_row(
        _radix_partition(documents, ignore_case, first_digit_bytes).filter("kept")
    )


def _radix_partition(documents: DataFrame, ignore_case: bool, width: int) -> DataFrame:
    require(width > 0, "a digit needs at least one byte")
    df = nest_row(documents).withColumn("branch", _extract_digit(0, width, ignore_case))
    with scratch(df.groupBy("branch").count().filter("count > 1")) as shared_digits:
        with_counts = df.join(shared_digits.hint("merge"), "branch", "left")
        level_df = materialize(
            with_counts.withColumn("serial", F.monotonically_increasing_id())
        )
    singletons = level_df.filter("count IS NULL")
    resolved = [
        singletons.selectExpr(
            "row", "row.doc_id AS keep_id", "1L AS group_size", "true AS kept"
        )
    ]
    unresolved = level_df.filter("count IS NOT NULL").select("row", "serial", "branch")
    offset = 0
    while not unresolved.isEmpty():
        offset = offset + width
        width = min(width * DIGIT_GROWTH, MAX_DIGIT_BYTES)
        level_df = _split_branches(
            unresolved, _extract_digit(offset, width, ignore_case), width
        )
        resolved.append(
            level_df.filter("done").selectExpr(
                "row", "keep_id", "group_size", "serial = branch AS kept"
            )
        )
        unresolved = level_df.filter("NOT done").select("row", "serial", "branch")
    return union_all(resolved)


def _split_branches(df: DataFrame, digit: Column, width: int) -> DataFrame:
    """Split each branch on the next digit. Each new branch is identified by the ``serial`` of the row it would keep."""
    df = df.withColumn("digit", digit)
    groups = aggregate(
        df,
        ["branch", "digit"],
        "count(*) AS size",
        "max(struct(row.doc_id, serial)) AS winner",
    )
    with scratch(groups.filter("size > 1")) as shared_digits:
        return materialize(
            df.join(
                shared_digits.hint("merge"), ["branch", "digit"], "left"
            ).selectExpr(
                "row",
                "serial",
                "coalesce(winner.serial, serial) AS branch",
                "coalesce(winner.doc_id, row.doc_id) AS keep_id",
                "coalesce(size, 1L) AS group_size",
                f"size IS NULL OR length(digit) < {width} AS done",
            )
        )


def _extract_digit(offset: int, width: int, ignore_case: bool) -> Column:
    # A digit may split a multi-byte character. Latin-1 maps every byte to one character, so decoding is lossless.
    digit = F.decode(
        F.substring(text_or_empty("row.text").cast("binary"), offset + 1, width),
        "ISO-8859-1",
    )
    return ascii_lower(digit) if ignore_case else digit
