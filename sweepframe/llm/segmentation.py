"""Segment concatenated names such as ``cheappills`` into their most probable words."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.runtime import materialize, ship_package


def segment_names(
    names: DataFrame, lexicon: DataFrame, max_word_length: int = 24
) -> DataFrame:
    """Segment each distinct ``name`` into ``words`` using a unigram lexicon of ``word`` and ``count``.

    The lexicon can be any size: each name's substrings are joined to it, and a Viterbi search picks
    the best path through the matches. An out-of-vocabulary span gets a count of 1, divided by 10 for
    each character. Null and empty names are dropped.
    """
    ship_package(names.sparkSession)
    lexicon = materialize(
        lexicon.filter("count > 0").groupBy("word").agg(F.sum("count").alias("count"))
    )
    total = lexicon.agg(F.sum("count")).first()[0] or 0
    names = materialize(names.filter(F.length("name") > 0).select("name").distinct())
    starts = names.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length("name") - 1))
    )
    max_length = F.least(F.lit(max_word_length), F.length("name") - F.col("start"))
    substrings = starts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), max_length))
    ).select(
        F.xxhash64("name").alias("key"),
        "start",
        F.expr("substring(name, start + 1, length)").alias("word"),
    )
    entries = F.collect_list(F.struct("start", "word", "count"))
    matches = (
        substrings.join(lexicon, "word").groupBy("key").agg(entries.alias("known"))
    )
    lattices = names.join(matches, F.xxhash64("name") == F.col("key"), "left").select(
        "name", "known"
    )
    return lattices.mapInArrow(
        partial(_segment_batches, total), "name string, words array<string>"
    )


def find_best_segmentation(
    name: str, matches: Sequence[tuple[int, str, int]], total: int
) -> list[str]:
    """Return the most likely split of ``name``, given (start, word, count) matches and the ``total`` word count."""
    word_cost = math.log(total + 2)
    char_cost = math.log(10)
    edges_by_end = [[] for _ in range(len(name) + 1)]
    for start, word, count in matches:
        if name.startswith(word, start):
            edges_by_end[start + len(word)].append((start, word_cost - math.log(count)))
    # Track each prefix's minimum cost and the start of its last word. Ties prefer the longer last word.
    best, best_oov = [(0.0, 0)], (math.inf, 0)
    for stop in range(1, len(name) + 1):
        cost, start = min(best_oov, (best[-1][0] + word_cost, stop - 1))
        best_oov = (cost + char_cost, start)
        best.append(
            min(
                [
                    best_oov,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in edges_by_end[stop]
                    ),
                ]
            )
        )
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]


def _segment_batches(
    total: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lattices = (
            (row["name"], [tuple(entry.values()) for entry in row["known"] or ()])
            for row in batch.to_pylist()
        )
        words = pa.array(
            (
                find_best_segmentation(name, matches, total)
                for name, matches in lattices
            ),
            pa.list_(pa.string()),
        )
        yield pa.record_batch({"name": batch["name"], "words": words})
