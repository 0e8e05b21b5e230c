"""Executor-side training code: packs samples into dense blocks and computes per-partition sums for each step."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sweepframe.models.batching import Batch, Positions
from sweepframe.models.dense import Network, Objective, compute_sums
from sweepframe.models.filed import FileBackedRows, write_matrix, load_matrix
from sweepframe.models.short_tasks import promptly
from sweepframe.operators.splits import SPLITS

# A block holds rows from one part (one split of a dataset). Its two matrices are serialized either as
# raw bytes or as paths to the files that contain them.
BLOCK_SCHEMA = "part bigint, size bigint, values binary, order binary"
FILE_BACKED_BLOCK_SCHEMA = "part bigint, size bigint, values string, order string"

_FILE_BLOCK_ROWS = 250_000
_SHUFFLE_BLOCK_ROWS = 80_000
_MERGED_BLOCK_ROWS = 8000

ArrowBatches = Iterator[pa.RecordBatch]
Block = tuple[int, np.ndarray | FileBackedRows, np.ndarray | FileBackedRows]


class EvaluationRequest(NamedTuple):
    """A request for a network's average metrics over a dataset split, or over one ``batch`` of that split."""

    dataset: int
    split: str
    network: Network
    objective: Objective
    gradient: bool = False
    batch: Batch | None = None

    @property
    def part(self) -> int:
        """The part ID under which this dataset split is stored."""
        return self.dataset * len(SPLITS) + SPLITS.index(self.split)

    @property
    def length(self) -> int:
        """The number of sums in the result vector."""
        return 3 + self.gradient * self.network.weights.size


def _serialize_blocks(blocks: Iterable[Block], folder: str | None) -> ArrowBatches:
    """Serialize blocks as ``BLOCK_SCHEMA`` rows, or ``FILE_BACKED_BLOCK_SCHEMA`` rows if given an output ``folder``."""

    def serialize_matrix(matrix: np.ndarray) -> bytes | str:
        if not folder:
            return matrix.tobytes()
        return write_matrix(folder, matrix) if matrix.size else ""

    for part, values, order in _merge_consecutive_blocks(
        blocks, _FILE_BLOCK_ROWS if folder else _MERGED_BLOCK_ROWS
    ):
        fields = (part, len(values), serialize_matrix(values), serialize_matrix(order))
        yield pa.record_batch(
            [[field] for field in fields], ["part", "size", "values", "order"]
        )


def _deserialize_matrix(
    serialized: bytes | str, dtype: type, num_rows: int
) -> np.ndarray | FileBackedRows:
    if not serialized:
        return np.empty((num_rows, 0), dtype)
    return (
        FileBackedRows(serialized, dtype, num_rows)
        if isinstance(serialized, str)
        else np.frombuffer(serialized, dtype).reshape(num_rows, -1)
    )


def unpack(row: Sequence) -> Block:
    """Deserialize a row of either block schema into ``(part, values, order)``."""
    part, num_rows, values, order = row
    return (
        part,
        _deserialize_matrix(values, np.float64, num_rows),
        _deserialize_matrix(order, np.int64, num_rows),
    )


def _split_by_part(batches: ArrowBatches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        parts = batch["part"].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(parts)) + 1, len(batch)]
        ):
            yield int(parts[start]), batch[start:stop]


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def pack(folder: str | None, batches: ArrowBatches) -> ArrowBatches:
    """Pack the sample rows of each ``part`` into blocks, which are file-backed if ``folder`` is given."""
    blocks = (
        (part, _lists_to_matrix(rows["values"]), _lists_to_matrix(rows["order"]))
        for part, rows in _split_by_part(batches)
    )
    return _serialize_blocks(blocks, folder)


def _build_indexed_blocks(
    first_indexes: Mapping[int, np.ndarray], batches: ArrowBatches
) -> Iterator[Block]:
    rows_seen = Counter()
    for part, rows in _split_by_part(batches):
        order = np.empty((len(rows), 0), np.int64)
        if part in first_indexes:
            order = (
                first_indexes[part][rows["task"][0].as_py()]
                + rows_seen[part]
                + np.arange(len(rows))[:, None]
            )
        rows_seen[part] += len(rows)
        yield part, _lists_to_matrix(rows["values"]), order


def pack_numbered(
    first_indexes: Mapping[int, np.ndarray], folder: str | None, batches: ArrowBatches
) -> ArrowBatches:
    """Like :func:`pack`, but set ``order`` to sequential row indexes for the parts in ``first_indexes``.

    Numbering starts at the first index assigned to this ``task``.
    """
    return _serialize_blocks(_build_indexed_blocks(first_indexes, batches), folder)


def deal_epoch(
    epochs: Mapping[int, Batch],
    positions_of: Positions,
    tasks: int,
    partition: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[int, Block]]:
    """Bucket a partition's rows by slice of their part's epoch, replacing ``order`` with their epoch position.

    Each output block is keyed by its target partition. Each slice spans ``tasks`` consecutive partitions.
    File-backed values stay in place, and only their row indexes are shuffled.
    """
    epoch_blocks = (block for block in promptly(blocks) if block[0] in epochs)
    for part, values, order in _merge_consecutive_blocks(
        epoch_blocks, _SHUFFLE_BLOCK_ROWS
    ):
        batch = epochs[part]
        position_dtype = np.min_scalar_type(max(batch.train_rows, batch.slice_rows))
        positions = np.concatenate(
            [
                positions_of(chunk, batch).astype(position_dtype)
                for chunk in _split_into_blocks(order)
            ]
        )
        slice_ids = (positions // batch.slice_rows).astype(np.uint8)
        for slice_id, row_indexes in enumerate(
            np.split(
                np.argsort(slice_ids, kind="stable"), np.bincount(slice_ids).cumsum()
            )
        ):
            if row_indexes.size:
                slice_values = (
                    values.pick(row_indexes)
                    if isinstance(values, FileBackedRows)
                    else values.take(row_indexes, 0)
                )
                yield slice_id * tasks + partition % tasks, (
                    part,
                    slice_values,
                    positions.take(row_indexes)[:, None],
                )


def _merge_blocks(blocks: Iterable[Block], target_rows: int) -> Iterator[Block]:
    """Merge small blocks of the same part until they reach ``target_rows``. File-backed blocks are already merged."""

    def flush(part: int) -> Block:
        chunks = buffers.pop(part)
        del row_counts[part]
        return part, *(
            chunks[0]
            if len(chunks) == 1
            else map(np.concatenate, zip(*chunks, strict=True))
        )

    buffers, row_counts = defaultdict(list), Counter()
    for part, values, order in blocks:
        if isinstance(values, FileBackedRows):
            yield part, values, order
            continue
        buffers[part].append((values, order))
        row_counts[part] += len(values)
        if row_counts[part] >= target_rows:
            yield flush(part)
    yield from map(flush, list(buffers))


def _merge_consecutive_blocks(
    blocks: Iterable[Block], target_rows: int
) -> Iterator[Block]:
    """Apply :func:`_merge_blocks` to consecutive blocks of the same part, buffering only one part at a time."""
    for _, part_blocks in groupby(blocks, key=lambda block: block[0]):
        yield from _merge_blocks(part_blocks, target_rows)


def _split_into_blocks(rows: np.ndarray | FileBackedRows) -> list[np.ndarray]:
    matrix = load_matrix(rows)
    return np.array_split(
        matrix, max(1, math.ceil(len(matrix) / (2 * _MERGED_BLOCK_ROWS)))
    )


def _pieces(blocks: Iterable[Block]) -> Iterator[Block]:
    """Load blocks and split large ones into chunks that stay in the CPU cache while all networks are evaluated."""
    for part, values, order in blocks:
        for matrices in zip(
            _split_into_blocks(values), _split_into_blocks(order), strict=True
        ):
            yield part, *matrices


def _select_batch_rows(
    batch: Batch, values: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    in_batch = positions // batch.rows == batch.number
    return values if in_batch.all() else values.compress(in_batch, 0)


def answer(
    requests: Sequence[EvaluationRequest],
    positions_of: Positions,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Compute each request's partial sums over one partition and yield them as a single concatenated vector."""
    totals = [np.zeros(request.length) for request in requests]
    requests_by_part = defaultdict(lambda: defaultdict(list))
    for request, total in zip(requests, totals, strict=True):
        requests_by_part[request.part][request.batch].append((request, total))

    for part, values, order in _pieces(
        _merge_blocks(promptly(blocks), _MERGED_BLOCK_ROWS)
    ):
        for batch, batch_requests in requests_by_part[part].items():
            rows = (
                _select_batch_rows(batch, values, positions_of(order, batch))
                if batch
                else values
            )
            if not len(rows):
                continue
            features = rows[:, :-1].copy(order="F")
            labels = rows[:, -1].copy()
            with np.errstate(all="ignore"):
                for request, total in batch_requests:
                    total += compute_sums(
                        request.network,
                        request.objective,
                        features,
                        labels,
                        request.gradient,
                    )
    yield np.concatenate(totals)


def add_sums(*partials: np.ndarray | float) -> np.ndarray:
    """Add partial sums, ignoring floating-point errors because a diverged run may overflow."""
    with np.errstate(all="ignore"):
        return sum(partials)
