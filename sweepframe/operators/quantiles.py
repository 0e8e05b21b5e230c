"""Exact quantiles of very large columns, computed by iterative histogram refinement instead of sorting.

Spark's ``percentile`` collects all distinct values of a column in one task. Here each pass bins values
into histogram cells, and the next pass refines only the cells that contain a target rank. Two passes
resolve millions of values and four resolve a trillion; only cell counts are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sweepframe.functions.numeric import is_finite
from sweepframe.operators.joins import attach_known, create_lookup_table
from sweepframe.runtime import collect_bounded

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_SCHEMA = "q1 double, median double, q3 double"

_LEADING_BITS = 7
_CELLS_PER_BRACKET = 4096
_MAX_SORTED_VALUES = 200_000
_MAX_BRACKETS = 100_000


class Quantiles(NamedTuple):
    """A group's value count and its quantile at each requested probability."""

    n: int
    values: list[float]


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], name: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``id_cols``, a variable column called ``name`` and ``value``, keeping finite values."""
    numeric_df = df.select(
        *id_cols, *(F.col(column).cast("double") for column in columns)
    )
    return numeric_df.unpivot(list(id_cols), list(columns), name, "value").where(
        is_finite("value")
    )


def _quantile_ranks(n: int, probability: float) -> tuple[int, int]:
    return math.floor(probability * (n - 1)), math.ceil(probability * (n - 1))


def _count_by_cell(df: DataFrame, scope: Sequence[str], cell: Column) -> DataFrame:
    """Count values by ``cell``, which must be non-decreasing in ``value``.

    ``before`` is the cumulative count of all preceding cells.
    """
    counts = df.groupBy(*scope, cell.alias("cell")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return counts.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy(*scope).orderBy("cell")) - F.col("size"),
    )


def _collect_quantile_cells(
    cells: DataFrame, probabilities: Sequence[float]
) -> list[Row]:
    rank_exprs = [f"{float(probability)}D * (n - 1)" for probability in probabilities]
    contains_rank = " OR ".join(
        f"(ceil({rank}) >= before AND floor({rank}) < before + size)"
        for rank in rank_exprs
    )
    return collect_bounded(cells.where(contains_rank), _MAX_BRACKETS, "exact quantiles")


def _build_initial_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Bin each value by its leading bits using Veltkamp splitting. The value range need not be known
    # in advance, and an outlier cannot force all other values into a single cell.
    value = F.least(F.greatest("value", F.lit(-1e290)), F.lit(1e290))
    scaled = value * (2.0 ** (53 - _LEADING_BITS) + 1)
    cell = scaled - (scaled - value)
    return _count_by_cell(df, keys, cell).withColumn(
        "n", F.sum("size").over(Window.partitionBy(*keys))
    )


def _refine_cells(
    df: DataFrame, keys: Sequence[str], unresolved_cells: dict[tuple, list[Row]]
) -> DataFrame:
    brackets = {
        group: (
            cells[0].n,
            [
                {"start": c.low, "stop": c.high, "skipped": c.before, "held": c.size}
                for c in cells
            ],
        )
        for group, cells in unresolved_cells.items()
    }
    schema = "n bigint, brackets array<struct<start: double, stop: double, skipped: bigint, held: bigint>>"
    candidates = attach_known(df, keys, brackets, schema).select(
        *keys, "value", "n", F.inline("brackets")
    )
    cell = F.expr(
        f"if(held <= {_MAX_SORTED_VALUES}, value, floor((value - start) / (stop - start) * {_CELLS_PER_BRACKET}))"
    )
    cells = _count_by_cell(
        candidates.where("value BETWEEN start AND stop"), [*keys, "n", "skipped"], cell
    )
    return cells.withColumn("before", F.col("skipped") + F.col("before"))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[tuple, Quantiles]:
    """Compute linearly interpolated quantiles of the finite ``value`` column, grouped by ``keys``.

    Intended for low-cardinality keys, such as column names or classes. Groups can be of any size.
    """
    totals, value_by_rank = {}, {}
    cells = _build_initial_cells(df, keys)
    while cells is not None:
        unresolved_cells = defaultdict(list)
        for cell in _collect_quantile_cells(cells, probabilities):
            group = tuple(cell[key] for key in keys)
            totals[group] = cell.n
            first, last = cell.before, cell.before + cell.size - 1
            target_ranks = {
                rank
                for p in probabilities
                for rank in _quantile_ranks(cell.n, p)
                if first <= rank <= last
            }
            if cell.low == cell.high or target_ranks <= {first, last}:
                value_by_rank.update(
                    {
                        (group, rank): cell.low if rank == first else cell.high
                        for rank in target_ranks
                    }
                )
            else:
                unresolved_cells[group].append(cell)
        cells = _refine_cells(df, keys, unresolved_cells) if unresolved_cells else None

    def interpolate(group: tuple, n: int, probability: float) -> float:
        lower, upper = (
            value_by_rank[group, rank] for rank in _quantile_ranks(n, probability)
        )
        fraction = probability * (n - 1) % 1
        # Interpolate from the nearer value to match NumPy and pandas exactly.
        return (
            lower + (upper - lower) * fraction
            if fraction < 0.5
            else upper - (upper - lower) * (1 - fraction)
        )

    return {
        group: Quantiles(n, [interpolate(group, n, p) for p in probabilities])
        for group, n in totals.items()
    }


def quartile_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a small lookup table with each group's ``n`` and exact ``q1``, ``median`` and ``q3``."""
    stats_by_group = {
        group: (n, *quartiles)
        for group, (n, quartiles) in exact_quantiles(df, keys).items()
    }
    return create_lookup_table(df, keys, stats_by_group, f"n bigint, {QUARTILE_SCHEMA}")
