"""Exact-size train, validation and test splits, and per-epoch mini-batch assignment."""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions.reshape import pushdown_barrier
from sweepframe.operators.joins import attach_known
from sweepframe.operators.ordering import (
    DEFAULT_SEED,
    find_split_boundaries,
    hashed_order,
    md5_order,
    is_at_or_after_boundary,
    with_positions,
)
from sweepframe.runtime import collect_bounded

SPLITS = ("train", "val", "test")
HELD_OUT_SHARE = Fraction(2, 5)
TEST_SHARE_OF_HELD_OUT = Fraction(1, 2)
MAX_STRATA = 100_000


class SplitSizes(NamedTuple):
    """The number of rows in each split."""

    train: int
    val: int
    test: int


def _apportion(counts: Sequence[int], share: Fraction) -> list[int]:
    """Allocate ``ceil(sum(counts) * share)`` proportionally across ``counts`` by the largest remainder method."""
    total = sum(counts)
    target_total = math.ceil(total * share)
    quotas = [divmod(target_total * count, max(total, 1)) for count in counts]
    unallocated = target_total - sum(quotient for quotient, _ in quotas)
    round_up_indices = set(
        sorted(range(len(counts)), key=lambda index: -quotas[index][1])[:unallocated]
    )
    return [
        quotient + (index in round_up_indices)
        for index, (quotient, _) in enumerate(quotas)
    ]


def compute_class_split_sizes(
    class_counts: Sequence[int],
    held_out_share: Fraction = HELD_OUT_SHARE,
    test_share: Fraction = TEST_SHARE_OF_HELD_OUT,
) -> list[SplitSizes]:
    """Compute per-class split sizes from counts in label order, keeping the overall split totals exact."""
    held_out_counts = _apportion(class_counts, held_out_share)
    test_counts = _apportion(held_out_counts, test_share)
    return [
        SplitSizes(n - h, h - t, t)
        for n, h, t in zip(class_counts, held_out_counts, test_counts, strict=True)
    ]


def assign_splits(
    df: DataFrame,
    key: str,
    label_col: str | None = None,
    group_cols: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    held_out_share: Fraction = HELD_OUT_SHARE,
    test_share: Fraction = TEST_SHARE_OF_HELD_OUT,
) -> tuple[DataFrame, dict[tuple, SplitSizes]]:
    """Randomly split the rows within each group, stratified by ``label_col`` if given.

    Adds ``split`` and the split sizes of the row's stratum: ``train_rows``, ``val_rows``, ``test_rows``.
    Also returns each group's total split sizes. ``key`` must be unique. The table is never shuffled:
    two scans of its key columns find the split boundaries, and each row is then compared with them.
    """
    strata_cols = [*group_cols, label_col] if label_col else list(group_cols)
    strata_by_group = defaultdict(list)
    counts = collect_bounded(
        df.groupBy(*strata_cols).count(), MAX_STRATA, "classes to split by"
    )
    for *stratum, count in sorted(
        counts, key=lambda row: [(value is not None, value) for value in row]
    ):
        strata_by_group[tuple(stratum[: len(group_cols)])].append(
            (tuple(stratum), count)
        )

    sizes_by_stratum, sizes_by_group = {}, {}
    for group, strata in strata_by_group.items():
        stratum_keys, class_counts = zip(*strata, strict=True)
        sizes = compute_class_split_sizes(class_counts, held_out_share, test_share)
        sizes_by_stratum.update(zip(stratum_keys, sizes, strict=True))
        sizes_by_group[group] = SplitSizes(*map(sum, zip(*sizes, strict=True)))

    order = hashed_order(key, seed)
    boundaries = find_split_boundaries(df, order, strata_cols, sizes_by_stratum)
    key_type = df.schema[key].dataType.simpleString()
    joined_df = attach_known(
        df,
        strata_cols,
        {
            stratum: (*sizes, *boundaries[stratum])
            for stratum, sizes in sizes_by_stratum.items()
        },
        f"train_rows bigint, val_rows bigint, test_rows bigint, _draws array<bigint>, _keys array<{key_type}>",
    )
    is_held_out, is_test = (
        is_at_or_after_boundary(
            order.draw, order.key, F.get("_draws", i), F.get("_keys", i)
        )
        for i in (0, 1)
    )
    split = F.when(is_test, "test").when(is_held_out, "val").otherwise("train")
    return joined_df.withColumn("split", split).drop("_draws", "_keys"), sizes_by_group


def shuffle_into_batches(
    df: DataFrame, key: str, epochs: int, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replicate the rows for each ``epoch``, assigning a new random ``position`` and its ``batch_no``.

    A partial final batch is kept; ``batches`` is the number of batches per epoch.
    """
    epoch_df = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    return with_positions(
        epoch_df, hashed_order(key, seed, F.col("epoch")), ["epoch"]
    ).select(
        "epoch",
        *df.columns,
        "position",
        F.expr(f"(position - 1) div {batch_size} + 1").alias("batch_no"),
        F.expr(f"(stratum_rows - 1) div {batch_size} + 1").alias("batches"),
    )


def assign_reproducible_batches(
    df: DataFrame,
    key: str,
    row_count: int,
    epochs: int,
    batch_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``batch_by_epoch``, an array of the row's zero-based batch index in each epoch's :func:`md5_order`.

    Only the batch boundaries are computed, so the samples are neither replicated nor shuffled.
    """
    sizes = [
        min(batch_size, row_count - start) for start in range(0, row_count, batch_size)
    ]
    epoch_df = df.select(
        key, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    )
    epoch_numbers = range(1, epochs + 1)
    boundaries = find_split_boundaries(
        epoch_df,
        md5_order(key, seed, F.col("epoch")),
        ["epoch"],
        {(n,): sizes for n in epoch_numbers},
    )
    digests = pushdown_barrier(
        **{f"_digest{n}": md5_order(key, seed, F.lit(n)).draw for n in epoch_numbers}
    )

    def get_batch_index(epoch: int) -> Column:
        hashes, keys = map(F.lit, boundaries[(epoch,)])
        digest = F.col(f"_digest{epoch}")
        return F.size(
            F.filter(
                hashes,
                lambda boundary_hash, i: is_at_or_after_boundary(
                    digest, F.col(key), boundary_hash, keys[i]
                ),
            )
        )

    return df.select("*", digests).select(
        *df.columns,
        F.array(*map(get_batch_index, epoch_numbers)).alias("batch_by_epoch"),
    )
