"""Tests for MaxScore search, checked against brute-force scoring."""

import random

import numpy as np
import pytest

from sweepframe.llm import maxscore
from sweepframe.llm.maxscore import quantize, top_k
from tests.helpers import INF, NAN, assert_same_rows, to_tuples
from tests.llm.corpus import make_dataframe

VECTORS_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_top_k(queries, vectors, k, exclude_self=True):
    for query_id, *query in queries:
        weights = dict(zip(*query))
        candidates = (
            row for row in vectors if not (exclude_self and row[0] == query_id)
        )
        scores = [
            (-sum(weights.get(term, 0) * x for term, x in zip(*vec)), vec_id)
            for vec_id, *vec in candidates
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("terms", "weights", "skip_own"),
    [(8, (-2, 3), True), (200, (1, 99), False), (30, (-99, 99), True)],
)
def test_matches_brute_force_with_ties_signed_weights_and_many_shards(
    spark, terms, weights, skip_own
):
    rng, rows = random.Random(terms), []
    for vec_id in range(300):
        term_ids = rng.sample(range(terms), rng.randrange(min(terms, 25) + 1))
        values = [rng.randrange(*weights) for _ in term_ids]
        rows.append(
            (vec_id, *rows[1][1:]) if vec_id % 3 == 2 else (vec_id, term_ids, values)
        )
    queries = rows[::7]
    result_df = top_k(
        make_dataframe(spark, queries, VECTORS_SCHEMA),
        make_dataframe(spark, rows, VECTORS_SCHEMA),
        4,
        skip_own,
        900,
        200,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 4, skip_own))


def test_excludes_invalid_embeddings_and_handles_fewer_than_k_rows(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [-1.0, 0.5]),
        (1, [-1.0, 0.5]),
        (2, []),
        (3, [0.0, 0.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (4, None),
        (5, [None, 1.0]),
        (6, [NAN, 1.0]),
        (7, [-INF, 1.0]),
        (8, [1e30, 1.0]),
        (9, [1e10, 1.0]),
    ]
    vectors = quantize(
        make_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )
    result_df = top_k(vectors.filter("vec_id = 0 OR vec_id > 3"), vectors)
    assert_same_rows(
        result_df, [(0, 1, 2, 0), (0, 2, 3, 0), (0, 3, 1, -256 * 256 - 128)]
    )
    assert (
        to_tuples(top_k(vectors, vectors.limit(0)))
        == to_tuples(top_k(vectors.limit(0), vectors))
        == []
    )


def test_low_weight_common_term_is_probed_for_candidates_and_never_traversed():
    class SpyPostings(maxscore._Postings):
        def probe(self, rows):
            probed_rows.extend(rows)
            return np.ones(len(rows), np.int64)

    probed_rows = []
    common_postings = SpyPostings(np.arange(1000), np.ones(1000, np.int64), 1000)
    common_postings.weights = None
    rare_postings = maxscore._Postings(np.arange(10), np.arange(10, 20), 1000)
    rows, scores = maxscore._top_k_rows(
        [(1, common_postings), (5, rare_postings)], 1000, 2
    )
    assert (rows.tolist(), scores.tolist(), set(probed_rows)) == (
        [9, 8],
        [96, 91],
        {8, 9},
    )
