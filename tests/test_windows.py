import pytest

from riskladder.functions.frames import union_all
from riskladder.operators.windows import (
    CHUNK_ROWS_SETTING,
    numbered,
    with_running_totals,
    with_salt,
    split_by_group_size,
    with_group_aggregates,
)
from riskladder.session import temporary_settings
from tests.helpers import assert_same_table

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with tightly clustered values, where a hot key and the null key each hold 1/3 of the rows."""
    return spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 1000) END AS owner",
        "if(id % 50 = 0, NULL, 1D - pow(0.5, id % 41)) AS value",
        "id % 7 AS amount",
    )


@pytest.mark.parametrize("piece_rows", [1, 300, 10**9])
def test_running_totals_match_native_window(spark, skewed, piece_rows):
    with temporary_settings(spark, {CHUNK_ROWS_SETTING: str(piece_rows)}):
        actual_df = with_running_totals(
            skewed, ["owner"], ["value", "id"], ["amount"]
        ).drop("piece")
    expected_df = skewed.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY owner ORDER BY value, id) AS running_amount",
        "sum(amount) OVER (PARTITION BY owner) AS total_amount",
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_hot_key_is_split_into_small_chunks(spark, skewed):
    with temporary_settings(spark, {CHUNK_ROWS_SETTING: "300"}):
        chunks_df = (
            with_running_totals(skewed, ["owner"], ["value", "id"], ["amount"])
            .groupBy("owner", "piece")
            .count()
        )
    assert chunks_df.selectExpr("max(count)").first()[0] < N_ROWS / 12


def test_split_by_group_size_isolates_large_groups_and_preserves_rows(spark, skewed):
    assert [
        may_be_large for _, may_be_large in split_by_group_size(skewed, ["owner"])
    ] == [False]
    with temporary_settings(spark, {CHUNK_ROWS_SETTING: "300"}):
        (small_df, _), (large_df, may_be_large) = split_by_group_size(skewed, ["owner"])
    assert may_be_large and dict(large_df.groupBy("owner").count().collect()) == {
        "hot": N_ROWS // 3,
        None: N_ROWS // 3,
    }
    assert_same_table(union_all([small_df, large_df]).toArrow(), skewed.toArrow())


@pytest.mark.usefixtures("small_pieces")
def test_row_numbers_have_no_gaps(skewed):
    numbered_rows = (
        numbered(skewed, ["owner"], ["id"])
        .filter("owner = 'hot'")
        .orderBy("id")
        .collect()
    )
    assert [row.place for row in numbered_rows] == list(range(1, N_ROWS // 3 + 1))
    assert {row.group_size for row in numbered_rows} == {N_ROWS // 3}


def test_group_aggregates_match_native_window(skewed):
    df = skewed.filter("owner IS NOT NULL")
    actual_df = with_group_aggregates(
        with_salt(df, "id"),
        ["owner"],
        {"first": ("min", "id"), "mass": ("sum", "amount")},
    )
    expected_df = df.selectExpr(
        "id",
        "min(id) OVER (PARTITION BY owner) AS first",
        "sum(amount) OVER (PARTITION BY owner) AS mass",
    )
    assert_same_table(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )
