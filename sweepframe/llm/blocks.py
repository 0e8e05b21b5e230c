"""Work on texts a block at a time inside tasks, as flat arrays of bytes and word ids."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.runtime import ship_package

BLOCK_BYTES = 1 << 20

# Two choices of what separates words. Neither ever splits a non-ASCII character.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def text_bytes(text: str | Column = "text") -> Column:
    """A text column as the UTF-8 bytes that blocks hold, null being empty."""
    return F.coalesce(text, F.lit("")).cast("binary").alias("text")


def map_blocks(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``mapInArrow``, but each batch holds about ``block_bytes`` of ``text``. No text is ever cut."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), block_bytes
            ):
                yield batch.slice(start, stop - start)

    ship_package(rows.sparkSession)
    return rows.withColumn("text", text_bytes()).mapInArrow(
        lambda batches: work(blocks(batches)), schema
    )


def split_by_size(sizes: np.ndarray, total: int) -> list[tuple[int, int]]:
    """Cut a sequence into (start, stop) runs whose sizes exceed ``total`` by their first item at most."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // total)) + 1
    return list(pairwise([0, *cuts.tolist(), len(sizes)])) if len(sizes) else []


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of ``range(start, start + length)`` for every start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run of ``values``; that of an empty run is 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View runs of numbers as one binary value each, which Arrow can gather and compare whole."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_segments(
    runs: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary array without nulls, end to end, and the offset of each value among them."""
    runs = runs.cast(pa.large_binary())
    _, offsets, data = runs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(runs) + 1, 8 * runs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers evenly over their range, one to one (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The index of each value in ``known``, or -1."""
    return (
        pc.index_in(values, value_set=known.cast(values.type)).fill_null(-1).to_numpy()
    )


@dataclass(frozen=True)
class WordBlock:
    """The words of a block of texts, end to end."""

    vocabulary: pa.Array
    """The block's distinct words."""
    ids: np.ndarray
    """Each word's index in the vocabulary."""
    offsets: np.ndarray
    """Text ``i`` has the words ``offsets[i]`` up to ``offsets[i + 1]``."""
    spans: np.ndarray
    """Each word's first byte and the byte after its last, in the texts joined by one space."""
    text_starts: np.ndarray
    """Each text's first byte, counted in the same way."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def append_suffix(values: pa.Array, ending: bytes) -> pa.Array:
    """Append the same bytes to every value."""
    return pc.binary_join_element_wise(
        values, pa.scalar(b"", values.type), pa.scalar(ending, values.type)
    )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> WordBlock:
    """Lower-case A to Z and take the runs of bytes between ``separators``, which include the space."""
    folding = bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )
    data, text_starts = unpack_segments(append_suffix(texts, b" "))
    folded = data.tobytes().translate(folding)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(folded, np.uint8) != ord(" "), prepend=False, append=True)
    )
    # Words and gaps alternate. With the gaps marked null, Arrow numbers the words without copying them.
    every_other = pa.py_buffer(b"\x55" * (len(edges) // 8 + 1))
    buffers = [every_other, pa.py_buffer(edges), pa.py_buffer(folded)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(edges) - 1, buffers
    ).dictionary_encode()
    ids = np.frombuffer(encoded.indices.buffers()[1] or b"", np.int32, len(encoded))[
        ::2
    ].copy()
    spans = edges[:-1].reshape(-1, 2)
    return WordBlock(
        encoded.dictionary,
        ids,
        np.searchsorted(edges[:-1], text_starts) // 2,
        spans,
        text_starts[:-1],
    )


def aggregate_partial_counts(
    counted: Iterable[tuple[pa.Array, pa.Array]], name: str, max_keys: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Add up (keys, counts) within a task, handing on partial sums rather than hold over ``max_keys`` keys."""
    pending, fresh = [], 0

    def merged() -> tuple[pa.Array, pa.Array]:
        keys, counts = map(pa.concat_arrays, zip(*pending))
        encoded = keys.dictionary_encode()
        return encoded.dictionary, pa.array(
            np.bincount(encoded.indices, counts).astype(np.int64)
        )

    for keys, counts in counted:
        pending.append((keys, counts))
        fresh += len(keys)
        if fresh > max_keys // 2:
            pending, fresh = [merged()], 0
            if len(pending[0][0]) > max_keys:
                yield pa.record_batch(list(pending.pop()), [name, "count"])
    if pending:
        yield pa.record_batch(list(merged()), [name, "count"])


def count_words(texts: DataFrame) -> DataFrame:
    """How often each whitespace-separated, lower-cased word occurs in ``text``: binary ``word`` and ``count``."""

    def count(block: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        words = split_words(block["text"])
        return words.vocabulary.cast(pa.binary()), pa.array(np.bincount(words.ids))

    schema = "word binary, count long"
    partial = map_blocks(
        texts.select("text"),
        lambda blocks: aggregate_partial_counts(map(count, blocks), "word"),
        schema,
    )
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


class VectorizedCache:
    """Remembers what a vectorized function gave for the first ``max_keys`` keys, which include the common ones."""

    def __init__(
        self,
        function: Callable[[pa.Array], pa.Array],
        max_keys: int = 1 << 20,
        max_bytes: int = 48 << 20,
    ):
        self._function = function
        self._max_keys = max_keys
        self._max_bytes = max_bytes
        self._keys = self._values = None

    def __call__(self, keys: pa.Array) -> pa.Array:
        """The function's value for every key. It is worked out once for each key that is not remembered."""
        if self._keys is None:
            self._keys, self._values = keys[:0], self._function(keys[:0])
        known = len(self._keys)
        encoded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, self._function(encoded.dictionary[known:])]
        )
        if (
            len(values) <= self._max_keys
            and encoded.dictionary.nbytes + values.nbytes <= self._max_bytes
        ):
            self._keys, self._values = encoded.dictionary, values
        return values.take(encoded.indices[known:])
