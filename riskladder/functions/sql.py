"""Helpers for building Spark SQL expression strings.

Most operators apply the same formula to dozens of columns. Passing an expression as a string takes one JVM call,
whereas building it from ``Column`` objects takes several calls per operation.
"""

import math
import re
from collections.abc import Iterable, Mapping
from numbers import Integral

from riskladder.domain import DECIMALS, N_CLASSES

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .-]*")
_DECIMAL_SCALE = 10.0**DECIMALS
_ROUND_HALF_UP_FACTOR = math.nextafter(1.0, 2.0)


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Floats become doubles, not decimals; strings are preserved exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, Mapping):
        return (
            "map("
            + ", ".join(
                f"{literal(key)}, {literal(item)}" for key, item in value.items()
            )
            + ")"
        )
    if isinstance(value, Iterable):
        return array(map(literal, value))
    if isinstance(value, Integral):
        return str(int(value))
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(elements: Iterable[str]) -> str:
    return "array(" + ", ".join(elements) + ")"


def sum_exprs(terms: Iterable[str]) -> str:
    """Return SQL that sums the expressions from left to right."""
    return "(" + (" + ".join(terms) or "0") + ")"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return SQL for a weighted sum, given a mapping of expressions to weights."""
    return sum_exprs(f"{literal(weight)} * {term}" for term, weight in weights.items())


def case_when(
    expr: str, branches: Mapping[object, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that maps values of ``expr`` to the result expressions in ``branches``."""
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in branches.items()
    )
    return f"CASE {expr} {when_clauses} ELSE {otherwise} END" if branches else otherwise


def bucket_index(value: str, thresholds: Iterable[float]) -> str:
    """Return SQL for the bucket index: the number of thresholds strictly below ``value``."""
    return sum_exprs(f"int({value} > {literal(threshold)})" for threshold in thresholds)


def round_half_up(value: str) -> str:
    """Return SQL that rounds a double to ``DECIMALS`` places, with ties away from zero.

    Avoids the string conversion in Spark's built-in ``round``.
    """
    return f"(rint(({value}) * {literal(_DECIMAL_SCALE)} * {literal(_ROUND_HALF_UP_FACTOR)}) / {literal(_DECIMAL_SCALE)} + 0D)"


def rounded_number(value: float) -> float:
    """Round a Python float the same way as ``round_half_up``."""
    return round(value * _DECIMAL_SCALE * _ROUND_HALF_UP_FACTOR) / _DECIMAL_SCALE


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def is_finite(value: str) -> str:
    """Return a SQL predicate for finite values. Also excludes NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"


def is_valid_class(value: str) -> str:
    return f"({value} >= 0 AND {value} < {N_CLASSES})"


def argmax(array_expr: str) -> str:
    """Return SQL for the zero-based index of an array's maximum. Ties resolve to the lowest index."""
    return f"int(array_position({array_expr}, array_max({array_expr})) - 1)"
