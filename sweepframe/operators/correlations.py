"""Pearson correlations for all column pairs, computed from per-partition centred moments."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa

# Statistics for a column pair, over the rows where both values are finite: row count, means,
# centred sums of squares and cross products, minima and maxima.
MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)
_EMPTY_MOMENTS = np.array([0, 0, 0, 0, 0, 0, np.inf, np.inf, -np.inf, -np.inf])


def _compute_pair_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if not len(a):
        return _EMPTY_MOMENTS
    means = a.mean(), b.mean()
    x, y = a - means[0], b - means[1]
    return np.array(
        [len(a), *means, x @ x, y @ y, x @ y, a.min(), b.min(), a.max(), b.max()]
    )


def _merge_moments(parts: np.ndarray) -> np.ndarray:
    """Merge the partial moments of disjoint row sets, stacked along the first axis."""
    n, means, centred_sums, mins, maxs = np.split(parts, [1, 3, 6, 8], axis=-1)
    pooled_means = (n * means).sum(axis=0) / np.maximum(n.sum(axis=0), 1)
    deltas = np.where(n > 0, means - pooled_means, 0)
    centred_sums = centred_sums + n * deltas[..., [0, 1, 0]] * deltas[..., [0, 1, 1]]
    return np.concatenate(
        [
            n.sum(axis=0),
            pooled_means,
            centred_sums.sum(axis=0),
            mins.min(axis=0),
            maxs.max(axis=0),
        ],
        axis=-1,
    )


def partition_moments(
    width: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of :data:`MOMENTS` for each pair ``a <= b`` of a partition's ``width`` columns."""
    pairs = list(combinations_with_replacement(range(width), 2))
    totals = np.tile(_EMPTY_MOMENTS, (len(pairs), 1))
    with np.errstate(all="ignore"):
        for batch in blocks:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            finite = np.isfinite(values)
            batch_moments = [
                _compute_pair_moments(values[a][mask], values[b][mask])
                for a, b in pairs
                for mask in [finite[a] & finite[b]]
            ]
            totals = _merge_moments(np.array([totals, batch_moments]))
    yield pa.record_batch([*np.transpose(pairs), *totals.T], ["a", "b", *MOMENTS])


def coefficient(parts: pa.Table) -> pa.Table:
    """Merge one pair's :func:`partition_moments` rows and return ``n`` and ``r`` for both (a, b) and (b, a)."""
    a = parts["a"][0].as_py()
    b = parts["b"][0].as_py()
    with np.errstate(all="ignore"):
        n, _, _, aa, bb, ab, low_a, low_b, high_a, high_b = _merge_moments(
            np.column_stack(parts.select(MOMENTS).columns)
        )
        has_variance = low_a < high_a and low_b < high_b and aa > 0 and bb > 0
        r = (
            None
            if not has_variance
            else 1.0 if a == b else np.clip(ab / np.sqrt(aa) / np.sqrt(bb), -1, 1)
        )
    rows = [
        {"a": first, "b": second, "n": int(n), "r": r}
        for first, second in {(a, b), (b, a)}
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {"a": pa.int64(), "b": pa.int64(), "n": pa.int64(), "r": pa.float64()}
        ),
    )
