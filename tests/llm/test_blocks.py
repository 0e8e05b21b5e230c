"""Test the executor-side array helpers against pure Python reference implementations."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sweepframe.llm import blocks
from sweepframe.llm.frames import deduplicate_by_key, scratch_tables
from tests.helpers import to_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    make_dataframe,
    lowercase_ascii,
    plain_words,
    spaced_words,
)

TEXTS = st.lists(
    st.text("aAbZÉé9 \t\n\r\v\f.,_\x00\x1f\xa0日", max_size=30), max_size=6
)


@pytest.mark.parametrize(
    ("separators", "split"),
    [(blocks.WHITESPACE, spaced_words), (blocks.NON_ALPHANUMERIC, plain_words)],
)
@given(texts=TEXTS)
@settings(deadline=None)
def test_words_and_spans_match_regex_tokenizer(separators, split, texts):
    words = blocks.split_words(
        pa.array(["cut off", *texts], pa.string()).cast(pa.binary())[1:], separators
    )
    vocabulary = words.vocabulary.to_pylist()
    for row, text in enumerate(texts):
        row_slice = slice(*words.offsets[row : row + 2])
        assert [
            vocabulary[word_id].decode() for word_id in words.ids[row_slice]
        ] == split(text)
        spans = words.spans[row_slice] - words.text_starts[row]
        assert [
            lowercase_ascii(text.encode()[start:stop].decode()) for start, stop in spans
        ] == split(text)


def test_aggregation_flushes_partial_counts_when_max_keys_exceeded():
    key_batches = np.random.default_rng(0).integers(40, size=(30, 8))
    batches = list(
        blocks.aggregate_partial_counts(
            (pa.array(keys).value_counts().flatten() for keys in key_batches),
            "key",
            max_keys=20,
        )
    )
    total = sum(
        (Counter(dict(zip(*batch.to_pydict().values()))) for batch in batches),
        Counter(),
    )
    assert len(batches) > 1 and total == Counter(key_batches.ravel().tolist())


def test_cache_avoids_recomputation_and_stays_correct_when_full():
    computed_keys = []

    def square(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array(keys.to_numpy() ** 2)

    cache = blocks.VectorizedCache(square, max_keys=3)
    for keys in ([2, 1, 2], [3, 1], [4, 3, 4], [4]):
        assert cache(pa.array(keys)).to_pylist() == [key**2 for key in keys]
    assert computed_keys == [2, 1, 3, 4, 4]


def test_deduplicate_by_key_drops_duplicate_and_null_keys(spark):
    docs = make_dataframe(
        spark,
        [(1, "b"), (1, None), (1, "a"), (2, "c"), (2, "c"), (3, None), (None, "d")],
    )
    deduplicated = deduplicate_by_key(docs)
    assert sorted(to_tuples(deduplicated.select("doc_id", "text"))) == [
        (1, "a"),
        (2, "c"),
        (3, None),
    ]
    assert_columns_preserved(deduplicated, docs)


def test_scratch_tables_use_checkpoint_dir_and_delete_only_their_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "bystander").write_text("stays")
    original_paths = set(checkpoint_dir.iterdir())
    with scratch_tables(spark) as materialize:
        assert all(
            str(checkpoint_dir) in path
            for path in materialize(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == original_paths
