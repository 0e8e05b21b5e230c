"""Column expressions for handling missing and non-finite numbers.

Spark sorts NaN above infinity and its aggregates skip only nulls. These expressions treat NaN
as analysts expect: as a missing value, neither greater nor less than any other.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Never returns null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def all_finite(values: Iterable[Column | str]) -> Column:
    """Check whether all ``values`` are finite. Never returns null.

    The range comparisons are redundant, but only they can be pushed down to a Parquet scan. The negated
    predicate is not pushed down, and must not be: Parquet statistics may omit NaN.
    """
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    return reduce(
        operator.and_,
        (
            is_finite(value) & (value > -math.inf) & (value < math.inf)
            for value in columns
        ),
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(
        F.abs(value) < math.inf, F.col(value) if isinstance(value, str) else value
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(value, F.lit(None))


def strictly_below(left: Column, right: Column) -> Column:
    """Return ``left < right``, or false if either side is null or NaN."""
    return F.coalesce(left < nan_to_null(right), F.lit(False))


def min_max_scaled(value: Column, low: Column, high: Column) -> Column:
    """Scale ``[low, high]`` to ``[0, 1]``. An empty range yields 0, and nulls are preserved."""
    return F.when(high > low, (value - low) / (high - low)).when(value.isNotNull(), 0.0)


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the 0-based index among equal-width bins from ``low`` to ``high``. The last bin includes ``high``."""
    if low == high:
        return F.lit(0)
    return F.least(
        F.floor(num_bins * (value - low) / (high - low)), F.lit(num_bins - 1)
    ).cast("int")
