"""Exact round-trip tests for tokenization, variable-length encoding and token files."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sweepframe.llm import jobs, token_files, varbyte
from sweepframe.llm.token_files import read_frames, read_tokens, write_tokens
from sweepframe.llm.tokenizing import Encoder, tokenizer_path
from tests.helpers import assert_same_rows, load_table, to_tuples
from tests.llm.corpus import make_dataframe, generate_words

CHARACTERS = "aZé9.,'!- \n\t\r\v\x00\x1c\x85\xa0\u2003\u3000«“日😀"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "the", "  ", "\n\n", "<|endoftext|>", "<|"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(Tokenizer.from_file(tokenizer_path(request.param)).to_str())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.lists(TEXTS, min_size=1, max_size=4), max_size=3))
@settings(deadline=None, max_examples=500)
def test_chunked_encoding_matches_full_text_encoding(encoder, blocks):
    batches = (
        pa.record_batch({"text": pa.array([text.encode() for text in texts])})
        for texts in blocks
    )
    for texts, (_, encoded) in zip(blocks, encoder.blocks(batches), strict=True):
        actual = [
            np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded.to_pylist()
        ]
        assert actual == [encode_token_ids(encoder.tokenizer, text) for text in texts]


@given(
    st.lists(
        st.sampled_from((0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1))
    )
)
def test_varbyte_round_trips_every_byte_length(values):
    encoded = varbyte.encode(np.array(values, np.uint32))
    decoded, bytes_read = varbyte.decode(encoded + b"more", len(values))
    assert (decoded.tolist(), bytes_read) == (values, len(encoded))


def test_control_bytes_precede_data_bytes():
    assert varbyte.encode(np.array([1, 0x0302, 4, 0x070605, 8])) == bytes(
        [0b10_00_01_00, 0, *range(1, 9), 0, 0, 0]
    )


def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tmp_path, tokenizer
):
    rows = [(n, " ".join(generate_words(n, 20_000 if n % 2 else n))) for n in range(30)]
    rows += [
        (30, None),
        (31, ""),
        (32, "! !!"),
        (33, "a<|endoftext|>b"),
        rows[4],
        rows[4],
        (None, "no id"),
    ]
    manifest = write_tokens(
        make_dataframe(spark, rows),
        f"{tmp_path}/a b",
        tokenizer_path(),
        50_256,
        [-F.col("doc_id")],
        50_000,
    )
    actual = read_tokens(spark, f"{tmp_path}/a b").orderBy("start").collect()

    sorted_rows = [(-1, "no id"), *sorted(rows[:-1], key=lambda row: -row[0])]
    expected = [
        (doc_id, [*encode_token_ids(tokenizer, text), 50_256])
        for doc_id, text in sorted_rows
    ]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == np.cumsum(
        [0, *(len(ids) for _, ids in expected[:-1])]
    ).tolist()
    file_sizes = {path.name: path.stat().st_size for path in tmp_path.glob("a b/*.tok")}
    assert len(file_sizes) > 4 and file_sizes == dict(
        to_tuples(manifest.select("file", "n_bytes"))
    )

    token_counts = Counter(token for _, ids in expected for token in ids)
    tokens_by_rank = np.fromfile(tmp_path / "a b" / "ranks.u32", "<u4").tolist()
    assert tokens_by_rank == sorted(
        range(50_257), key=lambda token: (-token_counts[token], token)
    )
    assert sum(file_sizes.values()) < 1.6 * token_counts.total()


def test_ignores_output_of_failed_task_attempts(spark, tmp_path, monkeypatch):
    def fail_once(*args):
        from sweepframe.llm.token_files import _write_files

        yield from _write_files(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    monkeypatch.setattr(token_files, "_write_files", fail_once)
    manifest = write_tokens(
        make_dataframe(spark, [(n, "text") for n in range(9)]),
        str(tmp_path),
        tokenizer_path(),
    )
    assert len(list(tmp_path.glob("*.tok"))) == 2 * manifest.count()
    assert_same_rows(
        read_tokens(spark, str(tmp_path)).drop("ids"), [(n, 2 * n, 2) for n in range(9)]
    )


def test_empty_export_returns_no_rows_and_is_not_overwritten(spark, tmp_path):
    write_tokens(make_dataframe(spark, []), str(tmp_path), tokenizer_path())
    assert to_tuples(read_tokens(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_tokens(
            make_dataframe(spark, [(1, "text")]), str(tmp_path), tokenizer_path()
        )


@pytest.mark.parametrize(
    "content", [b"TOK1\x01", b"not a token file", b"TOK1\x01\0\0\0\x20" + bytes(10)]
)
def test_rejects_corrupt_file(content):
    # The inputs are synthetic truncated or malformed files.
    with pytest.raises(ValueError, match="cut off"):
        list(read_frames(pa.BufferReader(content), np.arange(5)))


def test_export_job_reports_every_document(spark, tiny, tokenizer):
    expected, offset = [], 0
    for row in sorted(load_table(tiny, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*encode_token_ids(tokenizer, row["text"]), 0], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(jobs.token_export(spark, tiny), expected)
