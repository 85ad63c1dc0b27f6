import math

import numpy as np
import pytest

from riskladder.functions.draws import random_index, uniform, uniform_array
from riskladder.functions.frames import create_local_df, unpivot_features
from riskladder.functions.sql import (
    argmax,
    literal,
    quoted,
    round_half_up,
    rounded_number,
)
from tests.awkward_tables import EDGE_CASE_STRINGS


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        *EDGE_CASE_STRINGS,
        "a\nb",
        "--",
        True,
        -(2**63),
        2**63 - 1,
        0.1,
        -1e-300,
        1e300,
        -math.inf,
        [1, 2],
        {"a'": 0.5},
    ]
    assert evaluate_expressions(spark, *map(literal, values)) == values


def test_column_names_with_special_characters_are_quoted(spark):
    names = ["a b", "c.d", "e`f"]
    df = create_local_df(
        spark, [(1, 2, 3)], ", ".join(f"{quoted(name)} int" for name in names)
    )
    assert dict(unpivot_features(df, names, "value").collect()) == dict(
        zip(names, [1, 2, 3])
    )


def test_sql_and_python_round_half_away_from_zero(spark):
    values = [1 / 1024, -3 / 1024, 5 / 1024, 0.1 + 0.2, -1e-12, 1 / 3, 12345.6789012345]
    expected = evaluate_expressions(
        spark, *(f"round({literal(value)}, 9)" for value in values)
    )
    assert (
        evaluate_expressions(
            spark, *(round_half_up(literal(value)) for value in values)
        )
        == expected
    )
    assert list(map(rounded_number, values)) == expected


def test_argmax_returns_lowest_index_on_ties(spark):
    assert evaluate_expressions(spark, argmax(literal([0.1, 0.4, 0.4, 0.1]))) == [1]


def test_sql_random_values_are_uniform_and_independent_across_streams(spark):
    random_df = spark.range(20_000).selectExpr(
        uniform("a", 1, "id"), uniform("b", 1, "id"), random_index("3", "a", 2, "id")
    )
    stream_a, stream_b, indices = np.array(random_df.collect()).T
    assert 0 <= stream_a.min() and stream_a.max() < 1
    assert np.histogram(stream_a, 10, (0, 1))[0] == pytest.approx([2000] * 10, rel=0.1)
    assert np.bincount(indices.astype(int)) == pytest.approx([6667] * 3, rel=0.05)
    assert abs(np.corrcoef(stream_a, stream_b)[0, 1]) < 0.03


def test_uniform_array_depends_only_on_key_and_stream():
    keys = np.arange(-10_000, 10_000)
    values = uniform_array(keys, "rows", 1)
    assert np.array_equal(uniform_array(keys[::-1].copy(), "rows", 1), values[::-1])
    assert np.histogram(values, 10, (0, 1))[0] == pytest.approx([2000] * 10, rel=0.1)
    assert abs(np.corrcoef(values, uniform_array(keys, "rows", 2))[0, 1]) < 0.03
    assert abs(np.corrcoef(values[1:], values[:-1])[0, 1]) < 0.03
