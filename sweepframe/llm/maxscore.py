"""Exact top-k inner-product search with MaxScore, over shards of an inverted index.

A term's upper bound is its maximum contribution to any score in a shard. Once k scores are known,
terms whose upper bounds sum to less than the lowest of them are non-essential: no row can enter the
top k on those terms alone. Only the essential terms' posting lists are traversed. The rest are probed
for the remaining candidates, in descending order of upper bound. Per-shard results are then merged.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.llm.blocks import ranges
from sweepframe.llm.frames import deduplicate_by_key, scratch_tables
from sweepframe.runtime import materialize, ship_package, get_task_count

_SQUARED_NORM = (
    "aggregate(weights, 0D, (total, weight) -> total + double(weight) * weight)"
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert each ``embedding`` to ``terms`` (component indices) and ``weights`` (``floor(scale * x)``).

    A component that is null, is not finite or overflows 64 bits gets a null weight.
    """
    weights = f"transform(embedding, x -> IF(abs(double(x) * {scale}) < 9e18, floor(double(x) * {scale}), NULL))"
    terms = "transform(embedding, (x, place) -> place) AS terms"
    return embeddings.selectExpr("vec_id", terms, f"{weights} AS weights")


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    shard_postings: int = 1 << 20,
    block_postings: int = 1 << 17,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and parallel integer arrays of distinct ``terms`` and their signed
    ``weights``. Each block of about ``block_postings`` query terms is searched against each shard of
    about ``shard_postings`` postings. ``skip_own`` excludes the vector with the same id as the query.

    Ties are broken by ascending ``vec_id``. A query gets fewer than ``k`` rows only if there are too
    few vectors. An empty vector scores 0. A vector is dropped if it or its id is null, it contains a
    null or a duplicate term, its arrays differ in length, or its squared norm overflows a 64-bit score.
    Rows are deduplicated by id. Empty input returns no rows.
    Other columns are ignored, regardless of name.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_package(spark)
    with scratch_tables(spark) as store:
        queries, n_blocks = _dealt(
            store(_filter_valid_vectors(queries)), "block", block_postings
        )
        vectors, n_shards = _dealt(
            store(_filter_valid_vectors(vectors)), "shard", shard_postings
        )

        def replicate_and_group(df: DataFrame, bucket_col: str, n_buckets: int):
            replicated = df.withColumn(
                bucket_col, F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
            )
            return replicated.repartition(
                get_task_count(spark), "shard", "block"
            ).groupBy("shard", "block")

        cogrouped = replicate_and_group(queries, "shard", n_shards).cogroup(
            replicate_and_group(vectors, "block", n_blocks)
        )
        candidates = cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, skip_own),
            "query_id long, vec_id long, score long",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return materialize(
            candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id)",
        "cast(terms AS array<bigint>)",
        "cast(weights AS array<bigint>)",
    )
    well_formed = "size(terms) = size(weights) AND size(array_compact(array_distinct(terms))) = size(terms)"
    return deduplicate_by_key(typed, "vec_id", "weights").filter(
        f"{well_formed} AND {_SQUARED_NORM} < 9e18"
    )


def _dealt(
    vectors: DataFrame, bucket_col: str, postings_per_bucket: int
) -> tuple[DataFrame, int]:
    n_buckets = math.ceil(
        (vectors.agg(F.sum(F.size("terms") + 1)).first()[0] or 1) / postings_per_bucket
    )
    return (
        vectors.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
        ),
        n_buckets,
    )


class _Postings:
    """Posting list of row indices and weights for one term, stored as a dense array if most rows contain the term."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_rows: int):
        self.lowest = int(weights.min())
        self.highest = int(weights.max())
        self.rows, self.weights = rows, weights
        if 2 * len(rows) > shard_rows:
            self.rows = slice(None)
            self.weights = np.zeros(shard_rows, np.int64)
            self.weights[rows] = weights

    def bound(self, weight: int) -> int:
        return max(0, weight * self.lowest, weight * self.highest)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if isinstance(self.rows, slice):
            return self.weights[rows]
        indices = np.minimum(self.rows.searchsorted(rows), len(self.rows) - 1)
        return self.weights[indices] * (self.rows[indices] == rows)


def _build_inverted_index(
    shard: pa.Table, query_terms: np.ndarray
) -> dict[int, _Postings]:
    """Build posting lists for the ``query_terms`` that occur in a shard."""
    term_lists = shard["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    weights = shard["weights"].combine_chunks().flatten().to_numpy()
    rows = term_lists.value_parent_indices().to_numpy()
    order = np.argsort(terms, kind="stable")
    starts, stops = (
        terms.searchsorted(query_terms, side, order) for side in ("left", "right")
    )
    indices_by_term = np.split(
        order[ranges(starts, stops - starts)], np.cumsum(stops - starts)
    )
    return {
        term: _Postings(rows[idx], weights[idx], len(shard))
        for term, idx in zip(query_terms.tolist(), indices_by_term)
        if len(idx)
    }


def _top_k_rows(
    terms: list[tuple[int, _Postings]], shard_rows: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and scores for one query in one shard."""
    terms = sorted(terms, key=lambda term: -term[1].bound(term[0]))
    suffix_bounds = [
        *accumulate(
            (postings.bound(weight) for weight, postings in reversed(terms)), initial=0
        )
    ][::-1]
    scores = np.zeros(shard_rows, np.int64)

    def accumulate_scores(start: int, stop: int) -> None:
        for weight, postings in terms[start:stop]:
            scores[postings.rows] += weight * postings.weights

    # Set the pruning threshold by fully scoring the rows that rank highest on the top third of the terms.
    n_seed_terms = (len(terms) + 2) // 3
    accumulate_scores(0, n_seed_terms)
    seed_rows = np.argpartition(-scores, min(k, shard_rows) - 1)[:k]
    contributions = (
        weight * postings.probe(seed_rows) for weight, postings in terms[n_seed_terms:]
    )
    threshold = int(sum(contributions, scores[seed_rows]).min())

    n_essential = max(
        n_seed_terms, sum(bound >= threshold for bound in suffix_bounds[:-1])
    )
    accumulate_scores(n_seed_terms, n_essential)
    rows = np.flatnonzero(scores >= threshold - suffix_bounds[n_essential])
    scores = scores[rows]
    for (weight, postings), bound in zip(
        terms[n_essential:], suffix_bounds[n_essential + 1 :]
    ):
        scores += weight * postings.probe(rows)
        candidates = np.flatnonzero(scores >= threshold - bound)
        rows, scores = rows[candidates], scores[candidates]
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return rows[top_indices], scores[top_indices]


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(shard):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        index = _build_inverted_index(
            shard, np.unique(queries["terms"].combine_chunks().flatten())
        )
        for query in queries.to_pylist():
            terms = [
                (weight, index[term])
                for term, weight in zip(query["terms"], query["weights"])
                if term in index
            ]
            rows, scores = _top_k_rows(terms, len(ids), k + skip_own)
            top_indices = np.flatnonzero(
                (ids[rows] != query["vec_id"]) | (not skip_own)
            )[:k]
            results.append(
                np.stack(
                    [
                        np.full(len(top_indices), query["vec_id"]),
                        ids[rows[top_indices]],
                        scores[top_indices],
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
