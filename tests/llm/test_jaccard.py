"""Test the Jaccard join and connected components against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sweepframe.llm import jaccard
from sweepframe.llm.components import connected_components
from sweepframe.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from sweepframe.operators import joins
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    make_dataframe,
    generate_words,
    spaced_words,
)


def reference_connected_components(nodes, edges):
    component = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def brute_force(rows, similarity):
    shingle_size = similarity.shingle_words
    shingle_sets = {}
    for doc_id, text in rows:
        words = spaced_words(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and y and len(x & y) >= similarity.threshold * len(x | y)
    ]
    component = reference_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingle_sets
    ]


def generate_near_duplicates():
    """Generate chains of near-duplicates whose sizes straddle the band boundaries, plus edge-case texts."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        None,
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "x " * 9000,
        "x x x x x",
    ]
    for size in (7, 12, 19, 34, 67, 70, 130, 260):
        words = generate_words(size, size)
        for _ in range(12):
            texts += [" ".join(words)] * rng.choice((1, 1, 3))
            pos = rng.choice((0, len(words), rng.randrange(len(words))))
            words[pos : pos + rng.randrange(2)] = generate_words(
                rng.random(), rng.randrange(1, 3)
            )
    ids = rng.sample(range(-500, 500), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize(
    ("similarity", "block_rows", "broadcast_bytes"),
    [
        (SimilarityConfig(4, 0.85), 512, joins.MAX_BROADCAST_BYTES),
        (SimilarityConfig(2, 0.4), 3, 0),
    ],
)
def test_components_and_degrees_match_brute_force(
    spark, monkeypatch, similarity, block_rows, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # With four-word shingles, documents 600 and 601 have a Jaccard similarity of exactly 17/20.
    words = [f"w{i}" for i in range(28)]
    rows = [
        *generate_near_duplicates(),
        (600, " ".join(words[:20])),
        (601, " ".join(words[:23])),
        (602, " ".join(words)),
    ]
    expected = brute_force(rows, similarity)
    assert (601, 24 - similarity.shingle_words, 600) in [row[:3] for row in expected]
    assert_same_rows(
        jaccard_join(make_dataframe(spark, rows), similarity, block_rows), expected
    )


def test_keeps_one_document_per_component_on_skewed_data(spark):
    shared_words = generate_words("common", 120)
    rows = [
        *generate_near_duplicates(),
        *((1000 + n, " ".join([*shared_words, f"page{n}"])) for n in range(90)),
    ]
    docs = make_dataframe(spark, [*rows, *rows[:40], (None, "no id")])
    deduplicated = drop_near_duplicates(docs, block_rows=16)
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        {row[2] for row in brute_force(rows, SimilarityConfig())}
    )
    assert_columns_preserved(deduplicated, docs)


def test_large_near_duplicate_cluster_gets_exact_degrees_with_few_tiles(
    spark, monkeypatch
):
    shared_words = generate_words("common", 300)
    tile_row_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(members, *args):
        tiles = original_tiles(members, *args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    rows = [
        (n, " ".join([*shared_words[:n], f"edit{n}", *shared_words[n + 1 :]]))
        for n in range(240)
    ]
    rows += [
        (-n_extra, " ".join([*shared_words, *generate_words(n_extra, n_extra)]))
        for n_extra in range(58, 78, 2)
    ]
    expected = brute_force(rows, SimilarityConfig())
    assert len({row[3] for row in expected}) > 4
    assert_same_rows(jaccard_join(make_dataframe(spark, rows), block_rows=16), expected)
    # Without the group-core optimization, each shingle set would be replicated to sixteen tiles.
    assert tile_row_counts[-1] < 3 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(jaccard_join(make_dataframe(spark, []))) == []


@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from((30, 80, 85, 100)),
    st.integers(0),
)
@settings(deadline=None, max_examples=400)
def test_sets_at_similarity_threshold_share_a_part_hash(
    n_shared, first_only_fraction, threshold_percent, seed
):
    n_unshared = n_shared * (100 - threshold_percent) // threshold_percent
    shingles = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_unshared, dtype=np.uint64
    )
    n_first_only = round(n_unshared * first_only_fraction)
    shingle_sets = (shingles[: n_shared + n_first_only], shingles[n_first_only:])
    first, second = (
        jaccard._part_hashes(np.sort(shingle_set), Fraction(threshold_percent, 100))
        for shingle_set in shingle_sets
    )
    assert np.intersect1d(first, second).size


@pytest.mark.parametrize("task_links", [5, 10_000])
def test_connected_components_on_long_path_star_and_self_loop(spark, task_links):
    path = random.Random(0).sample(range(1000), 150)
    star_edges = ((2000, leaf) for leaf in range(1900, 2100))
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        (5000, 5000),
        (6001, 6000),
        (6001, 6000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        make_dataframe(spark, edges, "a long, b long", clashing=False), task_links
    )
    assert_same_rows(actual, expected.items())


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
