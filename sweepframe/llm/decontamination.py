"""Find benchmark passages in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix
of every benchmark item is then looked up in each shard by binary search, one word at a time, which
gives the length and position of each verbatim match. Texts are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.blocks import (
    NON_ALPHANUMERIC,
    WordBlock,
    split_by_size,
    map_blocks,
    lookup_indices,
    ranges,
    split_words,
    text_bytes,
)
from sweepframe.llm.frames import deduplicate_by_key, exclude_ids
from sweepframe.runtime import materialize, union_all

_MATCH_TYPE = "struct<word: long, n_words: long, item_id: string, item_word: long, start_byte: long, stop_byte: long>"
_MATCHES_SCHEMA = f"doc_id long, n_words long, matches array<{_MATCH_TYPE}>"
_SHARD_BYTES = 2 << 20
_MAX_OCCURRENCES_PER_BATCH = 1 << 20

# Word ids start at 1. Documents are terminated by 0, and items by a sentinel that no document contains.
_DOCUMENT_END = 0
_UNKNOWN_WORD_ID = -1


@dataclass(frozen=True)
class _BenchmarkItems:
    ids: pa.Array
    words: WordBlock


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Report each document's verbatim overlap with the items (``item_id``, ``text``) in ``benchmark_df``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. A match must
    span at least ``window`` words, or all of a shorter item. The output columns are ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by a match), ``item_ids`` (distinct, sorted as strings),
    ``longest_match`` (in words), and ``matches``: every maximal match, with its zero-based ``word``
    offset in the document and in the item, and its UTF-8 byte span.

    The benchmark is broadcast in chunks of about ``benchmark_bytes``, with one corpus scan per chunk.

    Null and empty texts have no words and match nothing. Long texts are not truncated, and matches
    never span two texts. Items with the same id are reported as one, and a null item id is treated as
    the empty string. Documents with a null id are dropped and the rest are deduplicated by id. An empty
    benchmark produces no matches, and an empty corpus returns an empty result.
    Other columns are ignored, regardless of their names.
    """
    return _build_contamination_report(
        deduplicate_by_key(docs_df), benchmark_df, window, benchmark_bytes
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no matches, preserving all columns."""
    docs_df = deduplicate_by_key(docs_df)
    return exclude_ids(
        docs_df,
        _build_contamination_report(
            docs_df, benchmark_df, window, benchmark_bytes
        ).filter(F.size("matches") > 0),
    )


def _build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, benchmark_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    docs_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    items_df = benchmark_df.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        text_bytes(),
    )
    items_df = materialize(items_df.distinct())
    total_bytes = (
        items_df.agg(F.sum(F.length("text") + F.octet_length("item_id") + 16)).first()[
            0
        ]
        or 1
    )
    n_chunks = math.ceil(total_bytes / benchmark_bytes)

    def find_chunk_matches(chunk_index: int) -> DataFrame:
        chunk = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_chunks) == chunk_index
        ).toArrow()
        words = split_words(chunk["text"].combine_chunks(), NON_ALPHANUMERIC)
        items_bc = docs_df.sparkSession.sparkContext.broadcast(
            _BenchmarkItems(chunk["item_id"].combine_chunks(), words)
        )
        matches_df = map_blocks(
            docs_df,
            partial(_search_blocks, items_bc, window),
            _MATCHES_SCHEMA,
            _SHARD_BYTES,
        )
        if n_chunks > 1:
            matches_df = materialize(matches_df)
            items_bc.unpersist()
        return matches_df

    matches_df = union_all(map(find_chunk_matches, range(n_chunks)))
    if n_chunks > 1:
        matches_df = matches_df.groupBy("doc_id", "n_words").agg(
            F.flatten(F.collect_list("matches")).alias("matches")
        )
    covered_words_sql = """aggregate(matches, struct(0L AS words, 0L AS stop), (seen, m) -> struct(
        seen.words + greatest(0, m.word + m.n_words - greatest(m.word, seen.stop)) AS words,
        greatest(seen.stop, m.word + m.n_words) AS stop)).words"""
    return matches_df.withColumn("matches", F.sort_array("matches")).select(
        "doc_id",
        "n_words",
        F.expr(covered_words_sql).alias("n_hit"),
        F.sort_array(F.array_distinct("matches.item_id")).alias("item_ids"),
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"),
        "matches",
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a non-negative integer sequence, in lexicographic order.

    Uses prefix doubling. The first sort compares as many symbols as fit in one integer. Each later
    pass doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.concatenate([symbols + 1, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = (keys << bits_per_symbol) | padded[offset : offset + size]
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def _lower_bound(
    symbols: np.ndarray,
    order: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
):
    """Run a vectorized binary search over suffix array ranges for the first suffix whose symbol is >= each target."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        too_low = symbols[order[middle]] < targets[active]
        low[active[too_low]] = middle[too_low] + 1
        high[active[~too_low]] = middle[~too_low]
    return low


def _find_maximal_matches(
    shard: np.ndarray, queries: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
) -> np.ndarray:
    """Return rows of shard positions, query positions and match lengths for the query suffixes at ``starts``.

    The shard suffixes that match a query suffix form a suffix array range, which narrows with each word.
    Suffixes that leave the range at a given depth match exactly that many words.
    """
    order = build_suffix_array(shard)
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(shard))
    matches, depth = [np.empty((3, 0), np.int64)], 0
    while len(starts):
        targets = queries[starts + depth]
        next_low = _lower_bound(shard[depth:], order, low, high, targets)
        next_high = _lower_bound(shard[depth:], order, next_low, high, targets + 1)
        for range_start, range_stop in ((low, next_low), (next_high, high)):
            counts = (range_stop - range_start) * (depth >= min_lengths)
            for a, b in split_by_size(counts, _MAX_OCCURRENCES_PER_BATCH):
                shard_pos = order[ranges(range_start[a:b], counts[a:b])]
                query_pos = np.repeat(starts[a:b], counts[a:b])
                is_left_maximal = shard[shard_pos - 1] != queries[query_pos - 1]
                matches.append(
                    np.stack(
                        [
                            shard_pos[is_left_maximal],
                            query_pos[is_left_maximal],
                            np.full(is_left_maximal.sum(), depth),
                        ]
                    )
                )
        active = next_low < next_high
        starts = starts[active]
        min_lengths = min_lengths[active]
        low = next_low[active]
        high = next_high[active]
        depth = depth + 1
    return np.concatenate(matches, axis=1)


def _search_blocks(
    shared: Broadcast, window: int, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids = shared.value.ids
    item_words = shared.value.words
    item_starts = item_words.offsets[:-1] + np.arange(len(item_ids))
    min_lengths = np.clip(item_words.counts, 1, window)
    suffix_counts = item_words.counts - min_lengths + 1
    starts = ranges(item_starts, suffix_counts)
    min_lengths = np.repeat(min_lengths, suffix_counts)
    for block in blocks:
        words = split_words(block["text"], NON_ALPHANUMERIC)
        shard = np.insert(words.ids + 1, words.offsets[1:], _DOCUMENT_END)
        vocab_indices = lookup_indices(item_words.vocabulary, words.vocabulary)
        queries = np.insert(
            np.where(vocab_indices < 0, _UNKNOWN_WORD_ID, vocab_indices + 1)[
                item_words.ids
            ],
            item_words.offsets[1:],
            _UNKNOWN_WORD_ID,
        )
        matches = _find_maximal_matches(shard, queries, starts, min_lengths)
        shard_pos, query_pos, length = matches[:, np.argsort(matches[0])]

        doc_starts = words.offsets + np.arange(len(words.offsets))
        doc_index = doc_starts.searchsorted(shard_pos, "right") - 1
        item_index = item_starts.searchsorted(query_pos, "right") - 1
        match_fields = {
            "word": shard_pos - doc_starts[doc_index],
            "n_words": length,
            "item_id": item_ids.take(item_index),
            "item_word": query_pos - item_starts[item_index],
            "start_byte": words.spans[shard_pos - doc_index, 0]
            - words.text_starts[doc_index],
            "stop_byte": words.spans[shard_pos - doc_index + length - 1, 1]
            - words.text_starts[doc_index],
        }
        matches_by_doc = pa.ListArray.from_arrays(
            shard_pos.searchsorted(doc_starts),
            pa.record_batch(match_fields).to_struct_array(),
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "matches": matches_by_doc,
            }
        )
