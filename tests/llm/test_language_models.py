"""Test the unigram baseline against its formula, and the context-mixing model by code length on held-out text."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from sweepframe.llm import jobs, text_scores
from sweepframe.llm.bit_mixer import Mixer, Predictors, WordContextCounts
from sweepframe.llm.blocks import splitmix64
from sweepframe.llm.context_mixing import train_context_model
from sweepframe.llm.text_scores import score_texts
from tests.helpers import assert_same_rows, load_table, to_tuples
from tests.llm.corpus import index_by_key, make_dataframe, generate_words, spaced_words


def reference_unigram_scores(rows, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*spaced_words(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*spaced_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def extract_byte_events(text):
    """Return one event per byte, in order, packing the byte and its contexts into a uint64."""
    events, prev_token = [], b" "
    for token in [*(f"{word} ".encode() for word in spaced_words(text)), b"\n"]:
        byte_hashes = splitmix64(
            np.array([256 * pos + byte for pos, byte in enumerate(token, 1)], np.uint64)
        ).tolist()
        for pos in range(len(token)):
            events.append(
                sum(byte_hashes[:pos]) % 2**64 >> 40 << 40
                | int.from_bytes((prev_token + token[: pos + 1])[-5:])
            )
        prev_token = token
    return np.array(events, np.uint64)


def build_reference_model(model, train_texts):
    """Combine the model's byte contexts with word contexts counted on the driver from all training texts."""
    events = np.concatenate([extract_byte_events(text) for text in train_texts])
    return Predictors(
        model.table.value, WordContextCounts(*np.unique(events, return_counts=True))
    )


def generate_phrases(seed, count):
    """Generate text from fixed three-word phrases, so that word order is predictive."""
    return " ".join(
        word
        for first in generate_words(seed, count, 200)
        for word in [first, *generate_words(first, 2, 200)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*((n, generate_phrases(n, 100)) for n in range(100)), (None, None), (1, "")]
    return train_context_model(make_dataframe(spark, rows), stream_events=2000)


def test_scores_match_reference_regardless_of_broadcast_vocabulary_size(spark):
    rows = [(n, " ".join(generate_words(n, 30 * n))) for n in range(20)]
    rows += [
        (20, None),
        (21, "É é\tA a \0 \0b " + "long" * 30),
        (22, "long" * 30 + " unseen"),
    ]
    train_rows = [*rows[5:22], rows[6]]
    model = train_context_model(make_dataframe(spark, train_rows))
    unigram_scores = reference_unigram_scores(rows, [text for _, text in train_rows])
    predictors = build_reference_model(model, [text for _, text in train_rows])
    bits = (model.mixer.bits(predictors, extract_byte_events(text)) for _, text in rows)
    expected = [
        (
            *row,
            doc_bits.sum() * -math.log10(2),
            len(doc_bits),
            doc_bits.sum(),
            doc_bits.mean(),
        )
        for row, doc_bits in zip(unigram_scores, bits)
    ]
    for common_words in (1, 1000):
        actual = score_texts(
            make_dataframe(spark, [*rows, rows[3], (None, "a")]),
            model,
            common_words=common_words,
        )
        assert_same_rows(actual, expected)


def test_word_contexts_are_preserved_across_range_boundaries_and_table_overflow(
    spark, monkeypatch
):
    monkeypatch.setattr(text_scores, "_BLOCK_BYTES", 2000)
    prefixes = ("", "shared/beginning/", "shared/\0", "long" * 40)
    rows = [
        (
            n,
            " ".join(
                prefixes[n % 4] + word
                for word in generate_words(n, 5 if n % 4 == 3 else 80)
            ),
        )
        for n in range(24)
    ]
    train_rows, rows = rows[:12], [
        *rows,
        (24, "shared shared/beginning/ \x01first ~last"),
    ]
    model = train_context_model(
        make_dataframe(spark, train_rows), max_table_bits=12, stream_events=1500
    )
    assert len(model.vocabulary.cuts.value) > 5
    predictors = build_reference_model(model, [text for _, text in train_rows])
    expected = [
        (doc_id, model.mixer.bits(predictors, extract_byte_events(text)).sum())
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_texts(make_dataframe(spark, rows), model, common_words=500).select(
            "doc_id", "bits"
        ),
        expected,
    )


def test_next_byte_probabilities_sum_to_one(model):
    contexts = extract_byte_events(generate_phrases(0, 3) + " unheard of") >> 8 << 8
    predictors = build_reference_model(
        model, [generate_phrases(n, 100) for n in range(10)]
    )
    for context in contexts:
        bits = model.mixer.bits(predictors, context | np.arange(256, dtype=np.uint64))
        assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_bits_per_byte_increases_from_held_out_text_to_shuffled_words_to_noise(
    spark, model
):
    text = generate_phrases("held out", 300)
    rng = random.Random(0)
    shuffled = " ".join(rng.sample(text.split(), 900))
    docs = make_dataframe(
        spark, enumerate([text, shuffled, "".join(rng.sample(text, len(text)))])
    )
    original_bpb, shuffled_bpb, noise_bpb = (
        row.bits_per_byte
        for _, row in sorted(index_by_key(score_texts(docs, model)).items())
    )
    assert original_bpb < 1.5 and 1.3 * original_bpb < shuffled_bpb < noise_bpb / 1.3
    assert (
        original_bpb
        < 0.9
        * index_by_key(score_texts(docs, replace(model, mixer=Mixer())))[
            0
        ].bits_per_byte
    )


def test_score_depends_only_on_words_in_the_document(spark, model):
    text = generate_phrases(7, 20)
    reformatted = text.upper().replace(" ", " \t")
    rows = [
        (0, text),
        (1, None),
        (2, " \n"),
        (3, reformatted),
        (4, generate_phrases(4, 150_000)),
        (5, text),
    ]
    scores = index_by_key(
        score_texts(
            make_dataframe(spark, [*rows, rows[0], (None, "a")]).coalesce(1), model
        )
    )
    assert [scores[3].score, scores[5].score] == pytest.approx(
        [scores[0].score] * 2, rel=1e-12
    )
    assert scores[1].score == scores[2].score < 0
    assert [scores[n].n_bytes for n in (0, 1, 4)] == [
        len(text) + 2,
        1,
        len(rows[4][1]) + 2,
    ]


def test_empty_tables(spark):
    docs = make_dataframe(spark, [(1, "two words")])
    empty_docs = make_dataframe(spark, [])
    untrained_model = train_context_model(empty_docs)
    assert_same_rows(
        score_texts(docs, untrained_model),
        [(1, 3, 0, 0, 0.0, -88 * math.log10(2), 11, 88.0, 8.0)],
        rel=1e-6,
    )
    assert to_tuples(score_texts(empty_docs, untrained_model)) == []


def test_context_mixing_beats_unigram_baseline_on_ten_percent_holdout(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in load_table(small, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    scores = jobs.language_model_scores(spark, small).toPandas()
    unigram_scores = scores[
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    ].itertuples(index=False)
    assert_same_rows(
        unigram_scores,
        reference_unigram_scores(
            rows, [text for doc_id, text in rows if doc_id not in held_out_ids]
        ),
    )
    held_out_scores = scores[scores.held_out]
    assert (
        set(held_out_scores.doc_id) == held_out_ids
        and held_out_scores.score.sum() > held_out_scores.base_score.sum()
    )
