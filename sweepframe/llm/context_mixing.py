"""Train a context-mixing language model that encodes text like a PAQ-family compressor.

Five predictors, each based on a hashed context, estimate the odds of the next bit. Gated weights mix
their log odds, and an adaptive calibration curve refines the result. Spark counts every event in the
training corpus. Contexts of one to four bytes share a broadcast hash table. Word-prefix contexts grow
with the corpus, so they stay distributed across the vocabulary's range partitions. Each range, plus a
subset of the token openings, also forms a training stream. Weights and curves are learned online per
stream and then averaged.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.bit_mixer import (
    EVENT_BATCH_SIZE,
    BitCountTable,
    Mixer,
    Predictors,
    claim_slots,
)
from sweepframe.llm.blocks import (
    map_blocks,
    pack_segments,
    splitmix64,
    split_words,
    aggregate_partial_counts,
    unpack_segments,
)
from sweepframe.llm.events import opening_events, token_openings, strip_word_hash
from sweepframe.llm.frames import scratch_tables
from sweepframe.llm.word_ranges import (
    Vocabulary,
    sum_counts_by_event,
    tail_event_counts,
    partition_vocabulary,
    build_word_contexts,
)

_PAGE_SIZE = 1 << 12
# Each task builds its own table, so it needs this many events to justify the cost of shuffling it.
_EVENTS_PER_TABLE = 2_000_000
# Words and openings are counted in one pass. No word starts with this byte, so it marks the openings.
_OPENING_MARK = b" "

SegmentBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ContextModel:
    """A trained model: the broadcast byte-context ``table``, the distributed ``vocabulary``, and the ``mixer``."""

    table: Broadcast
    vocabulary: Vocabulary
    mixer: Mixer
    n_texts: int


def train_context_model(
    training_df: DataFrame, max_table_bits: int = 22, stream_events: int = 1 << 20
) -> ContextModel:
    """Train a model on the full ``text`` of every row. Nulls are treated as empty, and duplicate rows each count.

    Counts are kept for every word and word prefix, in range partitions of about ``stream_events`` bytes.
    The byte-context hash table is capped at ``2 ** max_table_bits`` ten-byte slots, which bounds the
    broadcast size. On a hash collision, the more frequent context keeps the slot and the rarer one
    falls back on the other predictors. Empty input yields a model in which every byte costs eight bits.
    """
    spark = training_df.sparkSession
    with scratch_tables(spark) as write_scratch:
        counts_df = write_scratch(
            _sum_counts(
                map_blocks(
                    training_df.select("text"), _count_pieces, "word binary, count long"
                )
            )
        )
        is_opening = F.col("word").startswith(F.lit(_OPENING_MARK))
        total_bytes = counts_df.agg(F.sum(F.length("word"))).first()[0] or 0
        vocabulary = partition_vocabulary(
            counts_df.filter(~is_opening), math.ceil(total_bytes / stream_events)
        )
        events_df = write_scratch(
            _sum_counts(
                counts_df.mapInArrow(_count_byte_events, "event long, count long")
            )
        )
        n_events = events_df.count()
        n_slots = max(
            _PAGE_SIZE, 1 << min((32 * n_events).bit_length(), max_table_bits)
        )
        table_bc = spark.sparkContext.broadcast(
            _build_bit_table(
                events_df.coalesce(n_events // _EVENTS_PER_TABLE + 2), n_slots
            )
        )
        mixer = (
            _train_mixer(table_bc, vocabulary, counts_df.filter(is_opening))
            if n_events
            else Mixer()
        )
    return ContextModel(table_bc, vocabulary, mixer, training_df.count())


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(counts_df.columns[0]).agg(F.sum("count").alias("count"))


def _count_pieces(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[tuple[pa.Array, pa.Array]]:
        for block in blocks:
            words = split_words(block["text"])
            yield words.vocabulary.cast(pa.binary()), pa.array(np.bincount(words.ids))
            openings, counts = np.unique(token_openings(words), return_counts=True)
            marked_openings = (openings << 8 | ord(_OPENING_MARK)).astype("<u8")
            yield pack_segments(
                marked_openings, np.arange(len(marked_openings) + 1)
            ).cast(pa.binary()), pa.array(counts)

    return aggregate_partial_counts(iter_partial_counts(), "word")


def _opening_event_counts(
    marked_openings: pa.Array, counts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    events, offsets = opening_events(unpack_segments(marked_openings, "<u8")[0] >> 8)
    return events, np.repeat(counts.to_numpy(), np.diff(offsets))


def _count_byte_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[tuple[pa.Array, pa.Array]]:
        for batch in batches:
            word_bytes, offsets = unpack_segments(batch["word"])
            is_opening = word_bytes[offsets[:-1]] == ord(_OPENING_MARK)
            openings = batch.filter(is_opening)
            words = pa.table(batch.filter(~is_opening))
            for events, counts in _opening_event_counts(
                openings["word"], openings["count"]
            ), tail_event_counts(words):
                yield pa.array(strip_word_hash(events).view(np.int64)), pa.array(counts)

    return aggregate_partial_counts(iter_partial_counts(), "event")


def _build_bit_table(events_df: DataFrame, n_slots: int) -> BitCountTable:
    """Assign each slot to the context with the most frequent event, then compute that context's exact bit counts."""

    def build_claims(event_batches: SegmentBatches) -> np.ndarray:
        claims = np.zeros(n_slots, np.int64)
        for event_batch in event_batches:
            claim_slots(claims, *event_batch)
        return claims

    def count_bits(event_batches: SegmentBatches) -> np.ndarray:
        table = BitCountTable(checks_bc.value, np.zeros((n_slots, 2), np.int64))
        for event_batch in event_batches:
            table.add(*event_batch)
        return table.counts

    checks_bc = events_df.sparkSession.sparkContext.broadcast(
        _reduce_partition_arrays(events_df, build_claims, np.maximum, np.uint16)
    )
    table = BitCountTable(
        checks_bc.value,
        _reduce_partition_arrays(events_df, count_bits, np.add, np.float32).reshape(
            n_slots, 2
        ),
    )
    checks_bc.destroy()
    return table


def _reduce_partition_arrays(
    events_df: DataFrame,
    build_fn: Callable[[SegmentBatches], np.ndarray],
    merge_fn: np.ufunc,
    dtype: type,
) -> np.ndarray:
    """Build an integer array per partition and merge them page by page, collecting only the result to the driver."""

    def build_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(EVENT_BATCH_SIZE)
        )
        partition_array = build_fn(
            (chunk["event"].to_numpy().view(np.uint64), chunk["count"].to_numpy())
            for chunk in chunks
        )
        for page_index, page in enumerate(partition_array.reshape(-1, _PAGE_SIZE)):
            yield pa.record_batch({"page": [page_index], "cells": [page.tobytes()]})

    def merge_pages(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pages = (
            np.frombuffer(page.as_buffer(), np.int64)
            for batch in batches
            for page in batch["cells"]
        )
        yield pa.record_batch(
            {
                "page": [key[0].as_py()],
                "cells": [reduce(merge_fn, pages).astype(dtype).tobytes()],
            }
        )

    schema = "page long, cells binary"
    merged_pages = (
        events_df.mapInArrow(build_pages, schema)
        .groupBy("page")
        .applyInArrow(merge_pages, schema)
        .toArrow()
    )
    return unpack_segments(
        merged_pages.sort_by("page")["cells"].combine_chunks(), dtype
    )[0]


def _train_mixer(
    table_bc: Broadcast, vocabulary: Vocabulary, openings_df: DataFrame
) -> Mixer:
    def train_on_stream(stream):
        openings = stream.filter(stream["opening"].is_valid())
        event_counts = tail_event_counts(stream), _opening_event_counts(
            openings["opening"].combine_chunks(), openings["count"]
        )
        events, counts = sum_counts_by_event(*map(np.concatenate, zip(*event_counts)))
        order = np.argsort(splitmix64(events))
        mixer = Mixer()
        evidence = mixer.learn(
            Predictors(table_bc.value, build_word_contexts(stream)),
            events[order],
            counts[order],
        )
        return pa.table(
            {
                "place": np.arange(len(evidence)),
                "value": mixer.to_vector(),
                "evidence": evidence,
            }
        )

    n_streams = len(vocabulary.cuts.value) + 1
    bucketed_openings_df = openings_df.withColumn(
        "range", F.pmod(F.xxhash64("word"), F.lit(n_streams)).cast("int")
    )
    combined_df = vocabulary.ranges.unionByName(
        bucketed_openings_df.withColumnRenamed("word", "opening"),
        allowMissingColumns=True,
    )
    by_stream = combined_df.repartitionById(n_streams, "range").groupBy("range")
    params_df = by_stream.applyInArrow(
        train_on_stream, "place long, value double, evidence double"
    )
    # Weight by evidence: ranges activate different gates, and should barely affect the weights of gates they never used.
    averaged_df = params_df.groupBy("place").agg(
        F.expr("sum(value * evidence) / sum(evidence) AS value")
    )
    return Mixer.from_vector(averaged_df.toArrow().sort_by("place")["value"].to_numpy())
