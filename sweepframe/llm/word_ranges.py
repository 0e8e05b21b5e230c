"""Count the continuations of every word prefix, for a vocabulary of any size.

The vocabulary is range-partitioned lexicographically, and each task counts the prefixes of the words
in one range. Only a prefix of a range boundary can occur in multiple ranges. These few prefixes are
counted globally, and their counts are replicated to the ranges on both sides of the boundary.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.bit_mixer import WordContextCounts
from sweepframe.llm.blocks import split_by_size, aggregate_partial_counts
from sweepframe.llm.events import tail_events
from sweepframe.runtime import materialize_table, ship_package, create_local_dataframe

# These limits cap the boundary broadcast at 8 MB. They affect range balance, not the resulting counts.
_MAX_RANGES = 1 << 16
_MAX_BOUNDARY_BYTES = 128
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class Vocabulary:
    """A range-partitioned vocabulary.

    ``cuts`` holds the broadcast range boundaries. ``words`` has the ``range`` and ``count`` of each
    ``word``, and ``shared`` has the same for each ``event`` shared between ranges.
    """

    cuts: Broadcast
    words: DataFrame
    shared: DataFrame

    @property
    def ranges(self) -> DataFrame:
        """The union of words and shared events, in the format expected by :func:`build_word_contexts`."""
        return self.words.unionByName(self.shared, allowMissingColumns=True)


def partition_vocabulary(words_df: DataFrame, num_ranges: int) -> Vocabulary:
    """Partition the vocabulary into about ``num_ranges`` ranges of similar byte size and materialize it.

    ``words_df`` has one row per distinct binary ``word``, with its ``count``.
    """
    boundaries = words_df.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(words_df, min(max(num_ranges, 1), _MAX_RANGES))
    )
    return Vocabulary(
        boundaries,
        materialize_table(with_ranges(words_df, boundaries)),
        materialize_table(_count_boundary_events(words_df, boundaries)),
    )


def with_ranges(words_df: DataFrame, boundaries: Broadcast) -> DataFrame:
    """Add a ``range`` column with the ID of the range containing each ``word``."""

    def assign_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            range_ids = boundaries.value.searchsorted(
                batch["word"].to_numpy(zero_copy_only=False), "right"
            )
            yield batch.append_column("range", pa.array(range_ids, pa.int32()))

    ship_package(words_df.sparkSession)
    return words_df.mapInArrow(
        assign_ranges, words_df.withColumn("range", F.lit(None).cast("int")).schema
    )


def tail_event_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the tail events of every non-null ``word``, and that word's ``count`` for each event."""
    words = table.filter(table["word"].is_valid())
    events, offsets = tail_events(words["word"].combine_chunks())
    return events, np.repeat(words["count"].to_numpy(), np.diff(offsets))


def sum_counts_by_event(
    events: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct events in ascending order and the total count for each."""
    unique_events, inverse_indexes = np.unique(events, return_inverse=True)
    return unique_events, np.bincount(inverse_indexes, counts).astype(np.int64)


def build_word_contexts(table: pa.Table) -> WordContextCounts:
    """Build corpus-wide counts for every word prefix that can occur in one range."""
    shared_rows = table.filter(table["event"].is_valid())
    local_events, local_counts = sum_counts_by_event(*tail_event_counts(table))
    events, first_indexes = np.unique(
        np.concatenate([shared_rows["event"].to_numpy().view(np.uint64), local_events]),
        return_index=True,
    )
    return WordContextCounts(
        events,
        np.concatenate([shared_rows["count"].to_numpy(), local_counts])[first_indexes],
    )


def _sample_range_boundaries(words_df: DataFrame, num_ranges: int) -> np.ndarray:
    """Estimate the lower bound of every range except the first from a length-weighted sample of words."""
    range_bytes = (
        words_df.agg(F.sum(F.length("word"))).first()[0] or 0
    ) // num_ranges + 1
    stride = F.lit(range_bytes // _SAMPLES_PER_RANGE + 1)
    sampled_df = words_df.filter(F.pmod(F.xxhash64("word"), stride) < F.length("word"))
    sample_weight = F.greatest(F.length("word"), stride).alias("bytes")
    sample = (
        sampled_df.select(
            F.substring("word", 1, _MAX_BOUNDARY_BYTES).alias("cut"), sample_weight
        )
        .toArrow()
        .sort_by("cut")
    )
    starts = [
        start for start, _ in split_by_size(sample["bytes"].to_numpy(), range_bytes)
    ]
    return np.array(
        sorted({sample["cut"][start].as_py() for start in starts[1:num_ranges]}), object
    )


def _count_boundary_events(words_df: DataFrame, boundaries: Broadcast) -> DataFrame:
    """Count events whose context is a prefix of a boundary, and replicate them to each adjacent ``range``."""

    def extract_shared_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        contexts = np.sort(tail_events(pa.array(boundaries.value, pa.binary()))[0] >> 8)
        for batch in batches:
            events, counts = tail_event_counts(pa.table(batch))
            is_shared = contexts.searchsorted(events >> 8) < contexts.searchsorted(
                events >> 8, "right"
            )
            yield pa.array(events[is_shared].view(np.int64)), pa.array(
                counts[is_shared]
            )

    def explode_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            events, offsets = tail_events(batch["cut"])
            range_ids = np.repeat(batch["range"].to_numpy(), np.diff(offsets))
            yield pa.record_batch(
                {"context": (events >> 8).view(np.int64), "range": range_ids}
            )

    adjacent_ranges = (
        (boundary, index + side)
        for index, boundary in enumerate(boundaries.value)
        for side in (0, 1)
    )
    adjacent_ranges = create_local_dataframe(
        words_df.sparkSession, adjacent_ranges, "cut binary, range int"
    )
    range_contexts_df = adjacent_ranges.mapInArrow(
        explode_contexts, "context long, range int"
    ).distinct()
    partial_counts_df = words_df.mapInArrow(
        lambda batches: aggregate_partial_counts(
            extract_shared_counts(batches), "event"
        ),
        "event long, count long",
    )
    totals_df = partial_counts_df.groupBy("event").agg(F.sum("count").alias("count"))
    return totals_df.join(
        range_contexts_df, F.shiftrightunsigned("event", 8) == F.col("context")
    ).drop("context")
