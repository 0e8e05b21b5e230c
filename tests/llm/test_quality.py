"""Tests for the quality classifier: held-out accuracy and the effect of site priors on document scores."""

import pytest

from sweepframe.llm.quality import drop_low_quality, score_quality
from sweepframe.llm.tables import read_corpus_table
from sweepframe.llm.urls import extract_host, extract_section
from tests.helpers import to_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    index_by_key,
    make_dataframe,
    generate_words,
)

DOCS = "doc_id long, text string, source string, lang string"
LABELS = "doc_id long, quality int"


def good(seed, words=80):
    return " ".join(generate_words(seed, words)) + "."


def junk(seed):
    """Generate synthetic low-quality text: repeated uppercase words with exclamation marks."""
    return "!! ".join(generate_words(seed, 10) * 8).upper()


def test_predicts_held_out_labels_from_a_capped_training_sample(spark, small):
    docs, labels = (
        read_corpus_table(spark, small, name) for name in ("documents", "labels")
    )
    scores = index_by_key(
        score_quality(docs, labels.filter("doc_id % 2 = 0"), max_training_rows=150)
    )
    held_out = labels.filter("doc_id % 2 = 1").collect()
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        is_correct = [
            scores[row.doc_id].keep == quality
            for row in held_out
            if row.quality == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_score_depends_on_site_prior_and_sparse_sites_shrink_toward_corpus_mean(spark):
    sections = [
        ("fine/a", good, 60),
        ("poor/a", junk, 60),
        ("tiny/a", junk, 1),
        ("new/a", good, 0),
    ]
    sections += [
        ("mixed/news", good, 30),
        ("mixed/ads", junk, 30),
        ("fine/b", good, 30),
        ("poor/b", junk, 30),
    ]
    pages = [
        (f"https://{section}/x", make_text, n)
        for section, make_text, count in sections
        for n in range(count)
    ]
    rows = [
        (doc_id, make_text(doc_id), url)
        for doc_id, (url, make_text, _) in enumerate(pages)
    ]
    labels = [
        (doc_id, int(make_text is good))
        for doc_id, (_, make_text, n) in enumerate(pages)
        if n % 3 == 0
    ]
    rows += [
        (1000 + index, good("probe"), f"https://{section}/y")
        for index, (section, *_) in enumerate(sections)
    ]
    docs = make_dataframe(spark, rows, "doc_id long, text string, url string")
    scores = index_by_key(
        score_quality(
            docs,
            make_dataframe(spark, labels, LABELS),
            extract_host("url"),
            extract_section("url"),
        )
    )

    fine, poor, tiny, new, news, ads = (scores[1000 + index] for index in range(6))
    assert fine.text_probability == poor.text_probability
    assert poor.probability < tiny.probability < new.probability < fine.probability
    assert new.path_prior == pytest.approx(
        sum(row.text_probability for row in scores.values()) / len(scores), abs=0.01
    )
    assert (
        news.host_prior == pytest.approx(ads.host_prior)
        and ads.path_prior < 0.1 < 0.9 < news.path_prior
    )


def test_filters_edge_case_rows_as_documented(spark):
    rows = [(n, (junk if n % 4 == 0 else good)(n), "site", "en") for n in range(40)]
    labels = [(n, int(n % 4 > 0)) for n in range(30)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    rows += [
        (40, None, "site", "en"),
        (41, " ", None, None),
        (42, good(42), None, None),
    ]
    rows += [rows[1], (None, good(0), "x", "y")]
    docs = make_dataframe(
        spark,
        [
            *rows,
            (43, " ".join(generate_words(43, 200_000, vocabulary=10**7)), "site", None),
        ],
        DOCS,
    )
    filtered_df = drop_low_quality(docs, make_dataframe(spark, labels, LABELS))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *(n for n in range(40) if n % 4),
        42,
        43,
    ]
    assert_columns_preserved(filtered_df, docs)


def test_empty_tables(spark):
    docs = make_dataframe(spark, [(1, good(1), "a", "b"), (2, junk(2), "a", "c")], DOCS)
    labels = make_dataframe(spark, [], LABELS)
    assert {
        (row.probability, row.keep) for row in score_quality(docs, labels).collect()
    } == {(0.5, True)}
    assert to_tuples(score_quality(docs.limit(0), labels)) == []
