"""Find the core of each oversized group of shingle sets: the members that can skip pairwise comparison.

Each member is compared once, against the group's centre. Jaccard distance is a metric, so all sets
within half the maximum distance of a given set match each other. When only connected components are
needed, it is enough that they all match one member. A poorly chosen centre shrinks the core, but
never causes a missed match.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.frames import materialize_lookup
from sweepframe.operators.joins import join_lookup

# Approximate number of members sampled per group to compute its centre.
_SAMPLE_SIZE = 32


class _ShingleSet(NamedTuple):
    """A set's size, and either its sorted shingles or its signature."""

    size: int
    content: np.ndarray


_OverlapFn = Callable[[_ShingleSet, _ShingleSet], int]


def find_cores(
    members_df: DataFrame, threshold: Fraction, crowd: int, mutual: bool
) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``copies`` for the core members of groups with more than ``crowd`` sets.

    ``members_df`` must have ``n_shingles``. Members are compared on ``shingles`` if that column exists,
    and otherwise on an upper bound computed from ``signature``. Each core is connected at ``threshold``.
    With ``mutual``, which requires shingles, every pair of members in a core meets the threshold.
    """
    content_col, overlap = (
        ("shingles", _exact_overlap)
        if "shingles" in members_df.columns
        else ("signature", _overlap_upper_bound)
    )
    empty_df = members_df.select("group", "doc_id", "copies").limit(0)
    large_groups_df = (
        members_df.groupBy("group")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > crowd)
    )
    if large_groups_df.count() == 0:
        return empty_df
    sets_df = members_df.select(
        *empty_df.columns, "n_shingles", F.col(content_col).alias("content")
    )

    def compute_centre(sample):
        sample_sets = list(
            _iter_shingle_sets(sample.sort_by("doc_id"), "n_shingles", "content")
        )
        centre = (
            _majority_set(sample_sets) if mutual else _find_medoid(sample_sets, overlap)
        )
        return pa.table(
            {
                "group": sample["group"][:1],
                "centre_size": [centre.size],
                "centre": [bytes(centre.content)],
            }
        )

    grouped_samples = (
        join_lookup(sets_df, large_groups_df, ["group"])
        .filter(F.pmod(F.xxhash64("doc_id"), "sets") < _SAMPLE_SIZE)
        .groupBy("group")
    )
    centres_df = materialize_lookup(
        grouped_samples.applyInArrow(
            compute_centre, "group long, centre_size long, centre binary"
        )
    )
    min_similarity = (1 + threshold) / 2 if mutual else threshold
    return materialize_lookup(
        sets_df.join(centres_df, "group").mapInArrow(
            partial(_filter_near_centre, overlap, min_similarity), empty_df.schema
        )
    )


def _iter_shingle_sets(
    rows: pa.Table | pa.RecordBatch, size_col: str, content_col: str
) -> Iterator[_ShingleSet]:
    contents = (np.frombuffer(value.as_py(), np.uint64) for value in rows[content_col])
    return map(_ShingleSet, rows[size_col].to_pylist(), contents)


def _exact_overlap(a: _ShingleSet, b: _ShingleSet) -> int:
    return int(
        np.count_nonzero(
            a.content.take(a.content.searchsorted(b.content), mode="clip") == b.content
        )
    )


def _overlap_upper_bound(a: _ShingleSet, b: _ShingleSet) -> int:
    signature_chunks = np.concatenate([a.content, b.content]).reshape(
        -1, min(len(a.content), len(b.content))
    )
    hamming_distance = int(
        np.bitwise_count(np.bitwise_xor.reduce(signature_chunks)).sum()
    )
    return min((a.size + b.size - hamming_distance) // 2, a.size, b.size)


def _majority_set(sets: list[_ShingleSet]) -> _ShingleSet:
    """Return the shingles present in more than half of the sets. For near-duplicates, this recovers the original text."""
    shingles, counts = np.unique(
        np.concatenate([shingle_set.content for shingle_set in sets]),
        return_counts=True,
    )
    majority_shingles = shingles[2 * counts > len(sets)]
    return _ShingleSet(len(majority_shingles), majority_shingles)


def _find_medoid(sets: list[_ShingleSet], overlap: _OverlapFn) -> _ShingleSet:
    """Return the set with the highest total similarity to the others."""
    return max(
        sets,
        key=lambda candidate: sum(
            overlap(candidate, other) / (candidate.size + other.size) for other in sets
        ),
    )


def _filter_near_centre(
    overlap: _OverlapFn, least: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def meets_threshold(member: _ShingleSet, centre: _ShingleSet) -> bool:
        intersection_size = overlap(member, centre)
        return least.denominator * intersection_size >= least.numerator * (
            member.size + centre.size - intersection_size
        )

    for batch in batches:
        mask = map(
            meets_threshold,
            _iter_shingle_sets(batch, "n_shingles", "content"),
            _iter_shingle_sets(batch, "centre_size", "centre"),
        )
        yield batch.select(["group", "doc_id", "copies"]).filter(
            pa.array(mask, pa.bool_())
        )
