"""Deterministic random ordering, with exact row positions and split boundaries computed without a global sort.

The order depends only on a hash of the seed and each row's unique key, so it is independent of
input order and partitioning, and stable across task retries.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.functions.reshape import pushdown_barrier
from sweepframe.operators.joins import attach_known
from sweepframe.runtime import get_task_count

DEFAULT_SEED = 42

_BUCKETS_PER_TASK = 8
# The k-th smallest of n uniform draws deviates from k/n by more than 4/sqrt(n) with probability below 3e-14.
_SEARCH_WIDTH = 4.0


class RandomOrder(NamedTuple):
    """Sort order on ``draw``, with ties broken by ``key``. ``fraction`` maps draws uniformly onto [0, 1], in order."""

    draw: Column
    key: Column
    fraction: Callable[[Column], Column]


def hashed_order(key: str, seed: int = DEFAULT_SEED, *salt: Column) -> RandomOrder:
    """Return a fast hash-based random order. Each distinct ``salt``, such as an epoch, gives an independent order."""
    return RandomOrder(
        F.xxhash64(F.lit(seed), *salt, key),
        F.col(key),
        lambda draw: draw / 2.0**64 + 0.5,
    )


def md5_order(key: str, seed: int, epoch: Column) -> RandomOrder:
    """Return an order based on the MD5 digest of ``seed:epoch:key``, which other systems can reproduce."""
    digest = F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), epoch.cast("string"), F.col(key).cast("string")
        )
    )
    return RandomOrder(
        digest,
        F.col(key),
        lambda draw: F.conv(F.substring(draw, 1, 8), 16, 10).cast("long") / 16.0**8,
    )


def with_positions(
    df: DataFrame, order: RandomOrder, strata: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its stratum, and the stratum's row count as ``stratum_rows``.

    Draws are divided into equal-width buckets, a few per task. Each bucket is sorted independently and
    offset by the preceding row count, so even a single stratum uses every task. Strata must not be null.
    """
    num_buckets = _BUCKETS_PER_TASK * get_task_count(df.sparkSession)
    bucketed_df = df.withColumn(
        "_bucket", F.floor(order.fraction(order.draw) * num_buckets)
    )
    bucket_keys = [*strata, "_bucket"]
    stratum_window = Window.partitionBy(*strata)
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(stratum_window.orderBy("_bucket")) - F.col("_size"),
        )
        .withColumn("stratum_rows", F.sum("_size").over(stratum_window))
    )
    position = F.col("_before") + F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(order.draw, order.key)
    )
    # The join and the window have the same keys, so the rows are shuffled once and nothing is broadcast.
    joined_df = bucketed_df.join(offsets_df.hint("shuffle_hash"), bucket_keys)
    return joined_df.select(*df.columns, position.alias("position"), "stratum_rows")


def _find_rows_at_positions(
    draws_df: DataFrame, strata: Sequence[str], max_boundaries: int, width: float
) -> DataFrame:
    """Find the row at each of a stratum's ``starts``, if its ``expected`` position is within ``width`` * sqrt(total)."""
    offsets = [
        F.col("expected") - F.get("starts", index) for index in range(max_boundaries)
    ]
    is_near_boundary = reduce(
        operator.or_,
        (F.abs(offset) <= width * F.sqrt("total") for offset in offsets),
        F.lit(False),
    )
    boundaries_passed = sum(
        (F.when(offset > 0, 1).otherwise(0) for offset in offsets), F.lit(0)
    )
    candidate_keys = [
        F.when(is_near_boundary, F.col(name)).alias(name) for name in ("draw", "tie")
    ]
    cumulative_window = Window.partitionBy(*strata, "starts").orderBy(
        "expected", "draw", "tie"
    )
    return (
        draws_df.groupBy(
            *strata, "starts", boundaries_passed.alias("passed"), *candidate_keys
        )
        .agg(F.count("*").alias("size"), F.min("expected").alias("expected"))
        .withColumn("reached", F.sum("size").over(cumulative_window))
        .withColumn("start", F.explode("starts"))
        .filter("draw IS NOT NULL AND start > reached - size AND start <= reached")
    )


def find_split_boundaries(
    df: DataFrame,
    order: RandomOrder,
    strata: Sequence[str],
    split_sizes: Mapping[tuple, Sequence[int]],
    width: float = _SEARCH_WIDTH,
) -> dict[tuple, tuple[list, list]]:
    """Find the boundaries that divide each ordered stratum into consecutive splits of exactly ``split_sizes``.

    Returns the draws and keys of the rows that start each split after the first. Draws are uniform,
    so each boundary row lies in a narrow search range that is known in advance. Rows outside these
    ranges are only counted, so a stratum of n rows shuffles about 8 * sqrt(n) rows per boundary.
    If a boundary row is not found, the search is retried with wider ranges.
    """
    targets = {
        stratum: (
            max(sum(sizes), 1),
            [
                cumulative_size + 1
                for cumulative_size in accumulate(sizes)
                if cumulative_size < sum(sizes)
            ],
        )
        for stratum, sizes in split_sizes.items()
    }
    draws_df = (
        df.select(*strata, pushdown_barrier(draw=order.draw, tie=order.key))
        .transform(attach_known, strata, targets, "total bigint, starts array<bigint>")
        .select(
            "*",
            pushdown_barrier(expected=order.fraction(F.col("draw")) * F.col("total")),
        )
    )
    boundaries_df = _find_rows_at_positions(
        draws_df,
        strata,
        max((len(starts) for _, starts in targets.values()), default=0),
        width,
    )
    rows_by_position = {
        (*(row[name] for name in strata), row.start): row
        for row in boundaries_df.collect()
    }

    boundaries = {
        stratum: [rows_by_position.get((*stratum, start)) for start in starts]
        for stratum, (_, starts) in targets.items()
    }
    if not any(None in rows for rows in boundaries.values()):
        return {
            stratum: ([r.draw for r in rows], [r.tie for r in rows])
            for stratum, rows in boundaries.items()
        }
    if width**2 > max(total for total, _ in targets.values()):
        raise ValueError("The piece sizes add up to more rows than the table holds")
    return find_split_boundaries(df, order, strata, split_sizes, 4 * width)


def is_at_or_after_boundary(
    draw: Column, key: Column, boundary_draw: Column, boundary_key: Column
) -> Column:
    """Check whether a row sorts at or after a boundary from :func:`find_split_boundaries`."""
    return (draw > boundary_draw) | ((draw == boundary_draw) & (key >= boundary_key))
