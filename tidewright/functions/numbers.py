"""Float-to-double conversion, rounding and finiteness checks."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

# Below this magnitude, no two numbers with this many decimal places are stored as the same float.
SHORT_DECIMAL_LIMIT = 1000
SHORT_DECIMAL_DIGITS = 4


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def to_exact_double(value: Column | str) -> Column:
    """Cast a float to its exact double value (35.6 becomes 35.599998...) for comparing, ranking and averaging."""
    return column(value).cast("double")


def to_shortest_decimal(value: Column | str) -> Column:
    """Return the shortest decimal that round-trips to the same float (35.6 stays 35.6), for display.

    Source values have few decimal places, so they take an arithmetic fast path. Other values fall back to a
    slower cast through string.
    """
    value_col = column(value)
    scale = 10**SHORT_DECIMAL_DIGITS
    rounded = rint(to_exact_double(value_col) * scale) / scale
    round_trips = (rounded.cast("float") == value_col) & (
        F.abs(value_col) < SHORT_DECIMAL_LIMIT
    )
    return when(round_trips, rounded).otherwise(value_col.cast("string").cast("double"))


def fast_round(col_name: str, digits: int) -> Column:
    """Round a column like ``F.round``, using its slow decimal arithmetic only for values close to a tie."""
    scaled = col(col_name) * 10**digits
    nearest = rint(scaled)
    without_negative_zero = nearest / 10**digits + 0.0
    return when(F.abs(scaled - nearest) < 0.499, without_negative_zero).otherwise(
        F.round(col_name, digits)
    )


def all_finite(*values: Column | str) -> Column:
    """Check that no value is null, NaN or infinite. The result is never null."""
    finite_checks = [F.abs(value) < float("inf") for value in values]
    return coalesce(reduce(operator.and_, finite_checks), lit(False))
