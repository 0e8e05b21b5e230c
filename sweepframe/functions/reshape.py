"""Generators that turn one row into a fixed number of rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Columns or constants under the given names."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_to_rows(variants: Iterable[Mapping[str, object]]) -> Column:
    """Emit one row per mapping, with its keys as the columns. Plain values become constants."""
    return F.inline(
        F.array(*(F.struct(*alias_columns(variant)) for variant in variants))
    )


def pushdown_barrier(**columns: Column) -> Column:
    """Emit the given columns through a generator, which later filters cannot be pushed below.

    Catalyst copies a projected expression into every predicate that uses it. For an expensive
    one, such as parsing a file, that would multiply the work.
    """
    return explode_to_rows([columns])
