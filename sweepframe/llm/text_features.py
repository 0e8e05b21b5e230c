"""Language-agnostic features that measure how closely a text resembles prose."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sweepframe.llm.blocks import map_blocks, split_words, unpack_segments

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@^~",
    "dividers": "|/\\_-[]{}\t",
    "line_breaks": "\n",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "repeated_words",
    "repeated_pairs",
    "stutter",
    "word_length",
    "length",
)

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values())
            if chr(code) in chars
        ),
        255,
    )
    for code in range(256)
)


def with_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_words`` and a ``features`` array computed on the full text. Treat null as empty."""
    passthrough_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in docs.dtypes if name != "text"
    )
    return map_blocks(
        docs,
        _extract_features,
        f"{passthrough_schema}, n_words long, features array<float>",
    )


def _count_repeats(rows: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    """Count the duplicate values in each text, excluding first occurrences."""
    stride = int(values.max(initial=0)) + 1
    keys = np.sort(rows * stride + values)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] // stride, minlength=n_texts)


def _extract_features(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        data, offsets = unpack_segments(block["text"])
        classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
        words = split_words(block["text"])
        n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
        rows = words.rows
        same_row = rows[1:] == rows[:-1]
        first = words.ids[:-1][same_row]
        second = words.ids[1:][same_row]
        bigram_rows = rows[1:][same_row]
        # Smooth the denominators so that a single occurrence in a very short text does not inflate the ratio.
        ratios = [
            *(
                np.diff(np.flatnonzero(classes == class_id).searchsorted(offsets))
                / (n_bytes + 10)
                for class_id in range(len(_CHARACTER_CLASSES))
            ),
            _count_repeats(rows, words.ids, len(block)) / (n_words + 2),
            _count_repeats(
                bigram_rows,
                first * np.int64(len(words.vocabulary)) + second,
                len(block),
            )
            / (n_words + 2),
            np.bincount(bigram_rows[first == second], minlength=len(block))
            / (n_words + 2),
        ]
        features = np.stack(
            [*np.sqrt(ratios), np.log(n_bytes / n_words) / 2, np.log(n_words) / 10],
            axis=1,
        )
        feature_offsets = np.arange(len(block) + 1) * len(FEATURES)
        feature_lists = pa.ListArray.from_arrays(
            feature_offsets, features.astype(np.float32).ravel()
        )
        with_counts = block.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield with_counts.append_column("features", feature_lists)
