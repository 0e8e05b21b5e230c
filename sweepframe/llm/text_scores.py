"""Score texts with a context-mixing model and a word unigram baseline."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.bit_mixer import (
    EVENT_BATCH_SIZE,
    Mixer,
    Predictors,
    WordContextCounts,
)
from sweepframe.llm.blocks import (
    VectorizedCache,
    map_blocks,
    lookup_indices,
    segment_sums,
    split_words,
    count_words,
)
from sweepframe.llm.context_mixing import ContextModel
from sweepframe.llm.events import opening_events, tail_events, token_openings
from sweepframe.llm.frames import materialize_lookup, deduplicate_by_key, scratch_tables
from sweepframe.llm.word_ranges import Vocabulary, with_ranges, build_word_contexts
from sweepframe.runtime import materialize, get_task_count

# The minimum frequency for broadcasting a word scales with its length, in units of this many bytes.
_COMMON_WORD_BYTES = 32
_BLOCK_BYTES = 2 << 20
_SUM_COLUMNS = ("n_tokens", "n_bytes", "n_known", "gain", "bits")
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_bytes long, n_known long, gain double, bits double, rare array<binary>"


@dataclass(frozen=True)
class _BroadcastModel:
    """The model state that is sent to executors."""

    table: Broadcast
    mixer: Mixer

    def bits(
        self,
        events: np.ndarray,
        offsets: np.ndarray,
        words: WordContextCounts = WordContextCounts(),
    ) -> pa.Array:
        """Return the code length in bits of each segment of events."""
        unique_events, inverse = np.unique(events, return_inverse=True)
        batches = np.array_split(
            unique_events, len(unique_events) // EVENT_BATCH_SIZE + 1
        )
        lengths = np.concatenate(
            [
                self.mixer.bits(Predictors(self.table.value, words), batch)
                for batch in batches
            ]
        )
        return pa.array(segment_sums(lengths[inverse], offsets, np.float64))

    def code_words(self, word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Return each distinct ``word`` with its ``uses``, training ``count`` (null if unseen) and tail ``bits``.

        Words are cogrouped with the vocabulary by ``range``. Skewed ranges are salted and their vocabulary replicated.
        """

        def score_group(words, range_vocab):
            word_values = words["word"].combine_chunks()
            indices = lookup_indices(word_values, range_vocab["word"].combine_chunks())
            with_counts = words.select(["word", "uses"]).append_column(
                "count", range_vocab["count"].take(_negative_to_null(indices))
            )
            return with_counts.append_column(
                "bits",
                self.bits(*tail_events(word_values), build_word_contexts(range_vocab)),
            )

        def salt_and_group(df: DataFrame, salt: Column):
            salted = (
                df.join(split_counts, "range").withColumn("split", salt).drop("splits")
            )
            return salted.repartition(
                get_task_count(df.sparkSession), "range", "split"
            ).groupBy("range", "split")

        split_counts = materialize_lookup(
            word_counts.groupBy("range").agg(
                F.ceil(F.sum(F.length("word")) / _BLOCK_BYTES).alias("splits")
            )
        )
        word_salt = F.pmod(F.xxhash64("word"), "splits")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("splits") - 1))
        cogrouped = salt_and_group(word_counts, word_salt).cogroup(
            salt_and_group(vocabulary.ranges, all_salts)
        )
        return cogrouped.applyInArrow(
            score_group, "word binary, uses long, count long, bits double"
        )


def _negative_to_null(indices: np.ndarray) -> pa.Array:
    return pa.array(indices, mask=indices < 0)


def score_texts(
    docs: DataFrame,
    model: ContextModel,
    smoothing: float = 0.1,
    common_words: int = 1 << 21,
) -> DataFrame:
    """Return text log10 probabilities per ``doc_id``: ``score`` (context mixing) and ``base_score`` (unigram).

    ``n_tokens`` counts a text's whitespace-separated, ASCII-lowercased words plus an end-of-text token.
    ``n_known`` of them occur among the model's ``train_tokens``; the baseline adds ``smoothing`` to the
    training counts. Context mixing encodes their ``n_bytes`` in ``bits``, giving ``bits_per_byte``.
    Scoring does not update the model, so scores are independent of partitioning and of other texts.

    Each distinct word is encoded once. Words with a relative frequency of at least ``1 / common_words`` are
    broadcast, which caps their number at ``common_words``. The rest contain no hot keys and are joined.

    A null or empty text is just the end-of-text token. Long texts are not truncated, and identical texts
    score the same up to rounding. Rows with a null id are dropped and the rest are deduplicated by id.
    Empty input returns no rows.
    """
    docs = deduplicate_by_key(docs).select(F.col("doc_id").cast("long"), "text")
    coder = _BroadcastModel(model.table, model.mixer)
    n_train_words, vocab_size = model.vocabulary.words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    with scratch_tables(docs.sparkSession) as store:
        word_counts = store(
            with_ranges(count_words(docs).toDF("word", "uses"), model.vocabulary.cuts)
        )
        # A word's gain is the log10 ratio of its probability to that of an out-of-vocabulary word.
        gain = F.log10(F.col("count") / smoothing + 1).alias("gain")
        word_scores = store(coder.code_words(word_counts, model.vocabulary)).select(
            "word", "uses", gain, "bits"
        )
        min_uses = (word_counts.agg(F.sum("uses")).first()[0] or 0) / common_words
        is_common = F.col("uses") >= min_uses * F.ceil(
            F.length("word") / _COMMON_WORD_BYTES
        )
        common = docs.sparkSession.sparkContext.broadcast(
            word_scores.filter(is_common).drop("uses").toArrow()
        )

        partial_scores = store(
            map_blocks(
                docs,
                partial(_score_common_words, coder, common),
                _PARTIAL_SCORE_SCHEMA,
                _BLOCK_BYTES,
            )
        )
        rare_lookup = word_scores.filter(~is_common).drop("uses").hint("merge")
        rare_scores = partial_scores.select(
            "doc_id", F.explode("rare").alias("word")
        ).join(rare_lookup, "word")
        rare_scores = rare_scores.withColumn(
            "n_known", F.col("gain").isNotNull().cast("long")
        )
        contributions = partial_scores.unionByName(
            rare_scores, allowMissingColumns=True
        )
        doc_totals = materialize(
            contributions.groupBy("doc_id").agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
            )
        )

    n_train_tokens = n_train_words + model.n_texts
    end_is_known = int(model.n_texts > 0)
    oov_log_prob = math.log10(
        smoothing / (n_train_tokens + smoothing * (vocab_size + end_is_known + 1))
    )
    return doc_totals.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + end_is_known).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("n_tokens") * oov_log_prob
            + F.col("gain")
            + math.log10(model.n_texts / smoothing + 1)
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        "bits",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _score_common_words(
    coder: _BroadcastModel, common: Broadcast, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of each text's token openings and common words, and list its ``rare`` words."""
    common_vocab = common.value["word"].combine_chunks()
    gains, tail_bits = (
        np.append(common.value[name].fill_null(0.0).to_numpy(), 0.0)
        for name in ("gain", "bits")
    )
    is_known = np.append(common.value["gain"].is_valid().to_numpy(), False)
    get_opening_bits = VectorizedCache(
        lambda openings: coder.bits(*opening_events(openings.to_numpy()))
    )
    for block in blocks:
        words = split_words(block["text"])
        indices = lookup_indices(words.vocabulary, common_vocab)[words.ids]
        rare_indices = np.flatnonzero(indices < 0)
        rare_offsets = rare_indices.searchsorted(words.offsets)
        rare_words = words.vocabulary.take(words.ids[rare_indices])
        opening_bits = get_opening_bits(pa.array(token_openings(words))).to_numpy()
        bits = segment_sums(
            opening_bits, words.offsets + np.arange(len(block) + 1), np.float64
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": words.counts + 1,
                "n_bytes": segment_sums(
                    words.spans[:, 1] - words.spans[:, 0], words.offsets
                )
                + words.counts
                + 1,
                "n_known": segment_sums(is_known[indices], words.offsets),
                "gain": segment_sums(gains[indices], words.offsets, np.float64),
                "bits": bits
                + segment_sums(tail_bits[indices], words.offsets, np.float64),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, rare_words.cast(pa.binary())
                ),
            }
        )
