"""Training samples cached on the executors as dense blocks and aggregated once per training step."""

import math
from collections.abc import Collection, Sequence
from contextlib import ExitStack
from functools import partial
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.models.batching import Batch, Positions, reshuffled, stored_positions
from sweepframe.models.blocks import (
    BLOCK_SCHEMA,
    FILE_BACKED_BLOCK_SCHEMA,
    EvaluationRequest,
    add_sums,
    answer,
    deal_epoch,
    pack,
    pack_numbered,
    unpack,
)
from sweepframe.models.dense import Means, compute_means
from sweepframe.operators.ordering import RandomOrder, hashed_order
from sweepframe.operators.splits import SPLITS
from sweepframe.runtime import (
    materialize,
    mounted_scratch,
    prune_partitions,
    get_shared_folder,
    ship_package,
)

# Approximate overhead of launching a task and merging its sums, in equivalent rows processed.
_TASK_COST_IN_ROWS = 500
# Cost of skipping a row outside the batch, relative to processing a row in it.
_SKIPPED_ROW_COST = 0.02
_MAX_ROWS_PER_TASK = 16_000_000
# Filtering a step's rows pays off once each task would otherwise read this many.
_FILTER_COST_IN_ROWS = 50_000
# Above this many batches per epoch, one shuffle is cheaper than a full scan for each batch.
_MAX_SCANS_PER_EPOCH = 8
# Maximum number of partial sums per part merged by a single task or the final collect.
_FAN_IN = 32
# Each split of the first four datasets has its own cache bucket. Additional datasets share those buckets.
_NUM_BUCKETS = 4 * len(SPLITS)


def to_sample_rows(
    rows: DataFrame,
    key: str,
    features: Sequence[Column | str],
    label: str,
    dataset: Column | int = 0,
    split: Column | str = "train",
    order: Column | None = None,
) -> DataFrame:
    """Convert rows to the :class:`Samples` input schema. Datasets with different feature counts can be unioned."""
    return rows.select(
        F.lit(dataset).cast("int").alias("dataset"),
        F.lit(split).alias("split"),
        F.col(key).alias("key"),
        F.array(*features, label).cast("array<double>").alias("values"),
        (F.array() if order is None else order).cast("array<bigint>").alias("order"),
    )


def training_order(key: str, seed: int) -> RandomOrder:
    """Return the random order used to index training rows, independent of the order used to split them."""
    return hashed_order(key, seed, F.lit("train"))


def _contents(blocks: DataFrame) -> RDD:
    """Unpack blocks into an RDD. There are thousands of steps, and query planning would take longer than most."""
    return blocks.rdd.map(unpack)


def _pack_blocks(rows: DataFrame, tasks: int, folder: str | None) -> DataFrame:
    partitioned = rows.repartition(tasks, "key").sortWithinPartitions("part")
    schema = FILE_BACKED_BLOCK_SCHEMA if folder else BLOCK_SCHEMA
    return partitioned.select("part", "values", "order").mapInArrow(
        partial(pack, folder), schema
    )


def _pack_ordered_blocks(
    rows: DataFrame, tasks: int, folder: str | None, order: RandomOrder
) -> DataFrame:
    """Pack rows into blocks and index the training rows by ``order``, using one shuffle for both."""
    with_task = rows.withColumn(
        "task",
        F.least(F.floor(order.fraction(order.draw) * tasks), F.lit(tasks - 1)).cast(
            "int"
        ),
    )
    train_counts = (
        with_task.filter("split = 'train'").groupBy("part", "task").count().toArrow()
    )
    parts, task_ids, counts = (column.to_numpy() for column in train_counts.columns)
    sizes = {int(part): np.zeros(tasks, np.int64) for part in np.unique(parts)}
    for part, task_sizes in sizes.items():
        task_sizes[task_ids[parts == part]] = counts[parts == part]
    offsets = {
        part: np.cumsum(task_sizes) - task_sizes for part, task_sizes in sizes.items()
    }
    # Spark fetches whole rows whenever the first sort key ties, which the part alone almost always would.
    sort_key = F.col("part") + order.fraction(order.draw) / 2
    partitioned = with_task.repartitionById(tasks, "task").sortWithinPartitions(
        sort_key, order.draw, order.key
    )
    schema = FILE_BACKED_BLOCK_SCHEMA if folder else BLOCK_SCHEMA
    return partitioned.select("part", "values", "task").mapInArrow(
        partial(pack_numbered, offsets, folder), schema
    )


def _split_requests_by_scan_type(
    requests: Sequence[EvaluationRequest],
) -> tuple[dict[int, EvaluationRequest], dict[int, EvaluationRequest]]:
    """Split requests into full scans of a part and reads of epoch slices, both keyed by request index."""
    batched = {
        index: request for index, request in enumerate(requests) if request.batch
    }
    small_requests = (
        req
        for req in batched.values()
        if req.batch.train_rows > _MAX_SCANS_PER_EPOCH * req.batch.rows
    )
    epochs = {request.part: request.batch.epoch for request in small_requests}
    sliced = {
        index: request
        for index, request in batched.items()
        if epochs.get(request.part) == request.batch.epoch
    }
    return {
        index: request for index, request in enumerate(requests) if index not in sliced
    }, sliced


class _BlockBuckets:
    """Checkpointed blocks bucketed by part, so a scan can skip most irrelevant blocks."""

    def __init__(self, blocks: DataFrame):
        checkpointed = materialize(blocks)
        self._context = blocks.sparkSession.sparkContext
        self._shelves = [
            checkpointed.filter(f"part % {_NUM_BUCKETS} = {bucket_id}")
            for bucket_id in range(_NUM_BUCKETS)
        ]
        self._cached = {}

    def holding(self, parts: Collection[int]) -> list[DataFrame]:
        return [
            self._shelves[bucket_id]
            for bucket_id in sorted({part % _NUM_BUCKETS for part in parts})
        ]

    def contents(self, buckets: Sequence[DataFrame]) -> RDD:
        """Union the buckets' blocks. Each is cached unpacked on first use, so later scans need no conversion."""
        for bucket in buckets:
            if bucket not in self._cached:
                self._cached[bucket] = _contents(bucket).persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
        return self._context.union([self._cached[bucket] for bucket in buckets])

    def unpersist(self, blocking: bool = False) -> None:
        for rdd in self._cached.values():
            rdd.unpersist(blocking)
        self._cached.clear()


class Samples:
    """Finite-valued rows from :func:`to_sample_rows`, cached for repeated scans. Use as a context manager.

    Blocks are checkpointed and then cached, so losing an executor costs one re-read of its
    blocks. ``row_count`` and ``step_rows`` (rows in a typical step) may be estimates; they determine
    the number of tasks per step. Mini-batches require ``positions_of``, which maps a row's ``order``
    to its position in an epoch. With ``numbered_by``, ``order`` is a training row's index in that ordering.

    If the shared folder is mounted, the matrices of a large table are stored there until the
    context exits. Spark then caches and shuffles only their paths and row numbers.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        positions_of: Positions | None = None,
        numbered_by: RandomOrder | None = None,
        step_rows: int | None = None,
    ):
        ship_package(rows.sparkSession)
        get_shared_folder(rows.sparkSession)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        step_cost = (step_rows or row_count) + row_count * _SKIPPED_ROW_COST
        target_tasks = min(
            cores, max(2, math.ceil(math.sqrt(step_cost / _TASK_COST_IN_ROWS)))
        )
        self._tasks = max(target_tasks, math.ceil(row_count / _MAX_ROWS_PER_TASK))
        self._positions_of = positions_of
        part = (
            F.col("dataset") * len(SPLITS)
            + F.array_position(F.lit(list(SPLITS)), F.col("split"))
            - 1
        )
        rows = rows.withColumn("part", part)
        pack_blocks = (
            partial(_pack_ordered_blocks, order=numbered_by)
            if numbered_by
            else _pack_blocks
        )

        self._worth_filtering = row_count > self._tasks * _FILTER_COST_IN_ROWS
        with ExitStack() as stack:
            if self._worth_filtering:
                folder = stack.enter_context(mounted_scratch(rows.sparkSession))
                self._blocks = _BlockBuckets(pack_blocks(rows, self._tasks, folder))
            else:
                self._blocks = _contents(pack_blocks(rows, self._tasks, None)).persist()
                self._blocks.checkpoint()
                self._blocks.count()
            self._files = stack.pop_all()
        self._dealt, self._dealt_epochs = None, {}

    @classmethod
    def reshuffling(
        cls, rows: DataFrame, row_count: int, seed: int, step_rows: int | None = None
    ) -> Self:
        """Create samples whose training rows are reshuffled every epoch."""
        return cls(
            rows,
            row_count,
            partial(reshuffled, seed),
            training_order("key", seed),
            step_rows,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        with self._files:
            self._forget_dealt()
            self._blocks.unpersist()

    def measure(self, requests: Sequence[EvaluationRequest]) -> list[Means]:
        """Evaluate all requests in one pass. Large tables use one pass for full parts and one for slices."""
        if not self._worth_filtering:
            return self._means(requests, self._positions_of, self._blocks)
        full_scans, sliced = _split_requests_by_scan_type(requests)
        results = {}
        if full_scans:
            blocks = self._blocks.contents(self._blocks_for(list(full_scans.values())))
            results |= zip(
                full_scans,
                self._means(list(full_scans.values()), self._positions_of, blocks),
                strict=True,
            )
        if sliced:
            shuffled, partitions = self._slices_for(list(sliced.values()))
            results |= zip(
                sliced,
                self._means(
                    list(sliced.values()), stored_positions, shuffled, partitions
                ),
                strict=True,
            )
        return [results[index] for index in range(len(requests))]

    def _means(
        self,
        requests: Sequence[EvaluationRequest],
        positions_of: Positions,
        blocks: RDD,
        partitions: list[int] | None = None,
    ) -> list[Means]:
        """Compute means in one job over all blocks or ``partitions`` of keyed blocks. Many sums are tree-aggregated."""
        sum_partition = partial(answer, requests, positions_of)
        if partitions and len(partitions) > min(self._tasks, _FAN_IN):
            # Every task receives all the weights, so coalesce a multi-slice batch to the task count of one slice.
            blocks = prune_partitions(blocks, partitions).coalesce(self._tasks).values()
            partitions = None
        if partitions:
            partials = blocks.context.runJob(blocks.values(), sum_partition, partitions)
        elif self._tasks > _FAN_IN:
            depth = math.ceil(math.log(self._tasks, _FAN_IN))
            partials = [
                blocks.mapPartitions(sum_partition).treeAggregate(
                    0.0, add_sums, add_sums, depth
                )
            ]
        else:
            partials = blocks.mapPartitions(sum_partition).collect()
        ends = np.cumsum([request.length for request in requests])
        with np.errstate(all="ignore"):
            return [
                compute_means(sums)
                for sums in np.split(add_sums(np.zeros(ends[-1]), *partials), ends[:-1])
            ]

    def _blocks_for(self, requests: Sequence[EvaluationRequest]) -> list[DataFrame]:
        """Return the block buckets that contain the requested parts."""
        return self._blocks.holding({request.part for request in requests})

    def _slices_for(
        self, requests: Sequence[EvaluationRequest]
    ) -> tuple[RDD, list[int]]:
        """Return the parts' rows partitioned by epoch slice, and the partition IDs of the requested batches.

        This takes one shuffle per epoch. Spark reuses the shuffle output, so each step fetches only its own slices.
        """
        if not all(
            request.batch.epoch == self._dealt_epoch(request.part)
            for request in requests
        ):
            self._forget_dealt()
            batch_by_part = {
                req.part: req.batch
                for req in sorted(requests, key=lambda req: -req.batch.rows)
            }
            num_slices = max(
                math.ceil(batch.train_rows / batch.slice_rows)
                for batch in batch_by_part.values()
            )
            blocks = self._blocks.contents(self._blocks_for(requests))
            keyed = blocks.mapPartitionsWithIndex(
                partial(deal_epoch, batch_by_part, self._positions_of, self._tasks)
            )
            self._dealt, self._dealt_epochs = (
                keyed.partitionBy(num_slices * self._tasks, int),
                batch_by_part,
            )
        slice_ids = {
            slice_id
            for req in requests
            for slice_id in req.batch.slices(self._dealt_epochs[req.part].slice_rows)
        }
        partitions = [
            slice_id * self._tasks + task
            for slice_id in sorted(slice_ids)
            for task in range(self._tasks)
        ]
        return self._dealt, partitions

    def _dealt_epoch(self, part: int) -> int | None:
        return self._dealt_epochs[part].epoch if part in self._dealt_epochs else None

    def _forget_dealt(self) -> None:
        """Clean up the last epoch's shuffle files eagerly, so disk usage does not grow with each epoch."""
        if self._dealt is not None:
            self._dealt.cleanShuffleDependencies()
