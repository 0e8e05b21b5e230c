"""Test the built-in corpus jobs against their reference SQL, and the document-to-token-file pipeline end to end."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sweepframe.llm import jobs, statements
from sweepframe.llm.tables import SCHEMAS
from sweepframe.llm.token_files import read_tokens
from sweepframe.llm.tokenizing import tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_dataframe, generate_words, run_corpus_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.similar_documents, statements.SIMILAR_DOCUMENTS),
        (jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (jobs.nearest_vectors, statements.NEAREST_VECTORS),
    ],
    ids=["similar_documents", "benchmark_overlap", "nearest_vectors"],
)
def test_job_matches_reference_sql(spark, small, job, statement):
    expected = run_corpus_sql(small, statement)
    actual = job(spark, small).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: " ".join(generate_words(n, 100 + n)) for n in range(60)}
    benchmark_item = " ".join(generate_words("item", 15))
    texts_to_drop = [
        *("$$$ ".join(generate_words(n, 9) * 9).upper() for n in range(12)),
        clean_texts[3],
        clean_texts[4] + " more",
        None,
    ]
    texts_to_drop.append(" ".join(generate_words("leak", 90)) + " " + benchmark_item)
    texts = clean_texts | dict(enumerate(texts_to_drop, 100))
    rows = [
        (n, text, "en", ("web", "books", None)[n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, int(n < 100), 0) for n in (*range(30), *range(100, 108))]
    for name, table in {
        "documents": [*rows, rows[0], (None,) * 5],
        "labels": labels,
        "benchmark": [(1, benchmark_item)],
    }.items():
        make_dataframe(spark, table, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    digests = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    token_rows = read_tokens(spark, f"{tmp_path}/out").orderBy("start").collect()
    assert_same_rows(digests.drop("ids_crc32"), [row[:3] for row in token_rows])

    mixed_docs = corpus_pipeline.arrange_for_training(
        spark, make_dataframe(spark, rows[:60], SCHEMAS["documents"]), str(tmp_path)
    )
    assert [row.doc_id for row in token_rows] == [
        row.doc_id for row in mixed_docs.collect()
    ]
    assert set(Counter(row.doc_id for row in token_rows).values()) == {1, 2}
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert all(
        tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        == clean_texts[row.doc_id]
        for row in token_rows
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, tiny, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, make_dataframe(spark, [], SCHEMAS["documents"]), tiny
        ).count()
        == 0
    )
