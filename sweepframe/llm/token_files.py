"""Write a corpus as compact binary files of token ids, and read them back.

Token ids are replaced by their corpus frequency rank, so the most frequent take one byte in the
``varbyte`` encoding. An export is a folder containing:

``ranks.u32``
    The token id of each rank, as little-endian unsigned 32-bit integers.
``*.tok``
    A sequence of frames of whole documents. Each header has the magic bytes ``TOK1``, the document
    count (uint32) and the body length (uint64). The body has the document ids (int64), the encoded
    token counts and the encoded ranks.
``manifest``
    A Parquet table of the token files, with each file's global token offset in ``start``. It is written
    last and lists only files from successful task attempts; readers must ignore any others.
"""

import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepframe.llm import varbyte
from sweepframe.llm.blocks import (
    split_by_size,
    lengths_to_offsets,
    pack_segments,
    unpack_segments,
)
from sweepframe.llm.frames import scratch_tables
from sweepframe.llm.tokenizing import tokenize
from sweepframe.runtime import materialize, ship_package, get_task_count

_MAGIC = b"TOK1"
_FRAME_HEADER = struct.Struct("<4sIQ")
_FRAME_BYTES = 1 << 18
_MANIFEST_SCHEMA = "file string, start long, n_docs long, n_tokens long, n_bytes long"


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary_file: str,
    end_id: int = 0,
    order: Sequence[str | Column] = ("doc_id",),
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write to a new ``folder`` sorted by ``order``, and return the manifest.

    The folder must be accessible to PyArrow on every executor. Files roll over once they reach
    ``file_bytes``. Frequency ties are broken by token id, and ties in ``order`` by ``doc_id`` and token hash.

    Every row is written, including duplicates. A null or empty text is written as just ``end_id``, long
    texts are not truncated, and a null ``doc_id`` is stored as -1. Empty input produces an export with
    no token files. Other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    folder = _qualify_path(spark, folder)
    fs, root = _resolve_filesystem(folder)
    if fs.get_file_info(f"{root}/manifest").type != FileType.NotFound:
        raise FileExistsError(f"{folder} holds an export already")
    keys = [f"key_{i}" for i in range(len(order))]
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))
    keyed = docs.select(*order, doc_id, "text").toDF(*keys, "doc_id", "text")
    with scratch_tables(spark) as store:
        encoded, encoder = tokenize(keyed, vocabulary_file)
        encoded = store(encoded)
        ids_by_rank = _ids_by_frequency(
            encoded, encoder.dtype, max(encoder.size, end_id + 1), end_id
        )
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/ranks.u32") as stream:
            stream.write(ids_by_rank.astype("<u4").tobytes())
        ranks = spark.sparkContext.broadcast(np.argsort(ids_by_rank).astype(np.uint32))

        # The last key is only a salt, to spread large groups of identical rows across tasks.
        sort_keys = [*keys, "doc_id", F.xxhash64("ids"), "spread"]
        salted = encoded.withColumn("spread", F.col("_metadata.row_index"))
        partitioned = salted.repartitionByRange(get_task_count(spark), *sort_keys)
        writer = partial(_write_files, folder, ranks, encoder.dtype, end_id, file_bytes)
        sorted_docs = partitioned.sortWithinPartitions(*sort_keys).select(
            "doc_id", "ids"
        )
        written_files = materialize(
            sorted_docs.mapInArrow(writer, f"part long, {_MANIFEST_SCHEMA}")
        )
    partition_sizes = written_files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    manifest = written_files.join(
        partition_sizes.select("part", partition_offset.alias("before")), "part"
    )
    manifest = manifest.withColumn("start", F.col("before") + F.col("start")).drop(
        "part", "before"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per exported token file: ``file``, ``start``, ``n_docs``, ``n_tokens`` and ``n_bytes``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode an export into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
    ship_package(spark)
    files = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_task_count(spark))
    )
    reader = partial(_read_files, _qualify_path(spark, folder))
    return files.mapInArrow(
        reader, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_tokens`, with the checksum ``ids_crc32`` in place of the ids."""
    return read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _ids_by_frequency(
    encoded: DataFrame, dtype: str, size: int, end_id: int
) -> np.ndarray:
    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for rows in _split_into_frames(batches):
            counts += np.bincount(
                unpack_segments(rows["ids"], dtype)[0], minlength=size
            )
            counts[end_id] += len(rows)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        encoded.select("ids")
        .mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.argsort(-counts, kind="stable")


def _split_into_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["ids"]).to_numpy(), _FRAME_BYTES
        ):
            yield batch.slice(start, stop - start)


def _write_files(
    folder: str,
    ranks: Broadcast,
    dtype: str,
    end_id: int,
    file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode_frames() -> Iterator[tuple[int, int, int, bytes]]:
        byte_offset = 0
        for rows in _split_into_frames(batches):
            ids, offsets = unpack_segments(rows["ids"], dtype)
            token_ranks = np.insert(
                ranks.value.take(ids), offsets[1:], ranks.value[end_id]
            )
            doc_ids = rows["doc_id"].to_numpy().astype("<i8").tobytes()
            body = (
                doc_ids
                + varbyte.encode(np.diff(offsets) + 1)
                + varbyte.encode(token_ranks)
            )
            yield byte_offset // file_bytes, len(rows), len(
                token_ranks
            ), _FRAME_HEADER.pack(_MAGIC, len(rows), len(body)) + body
            byte_offset += _FRAME_HEADER.size + len(body)

    fs, root = _resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    start = 0
    for file_index, frames in groupby(encode_frames(), key=lambda frame: frame[0]):
        filename = f"tokens-{partition_id:07d}-{file_index:05d}-{attempt_id}.tok"
        totals = np.zeros(3, np.int64)
        with fs.open_output_stream(f"{root}/{filename}") as stream:
            for _, n_docs, n_tokens, frame in frames:
                stream.write(frame)
                totals += n_docs, n_tokens, len(frame)
        entry = {"part": partition_id, "file": filename, "start": start} | dict(
            zip(("n_docs", "n_tokens", "n_bytes"), totals)
        )
        yield pa.RecordBatch.from_pylist([entry])
        start += entry["n_tokens"]


def read_frames(
    stream: pa.NativeFile, ids_by_rank: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document ids, token counts and token ids per frame of an open token file, e.g. for a training loader."""
    while header := stream.read(_FRAME_HEADER.size):
        magic, n_docs, length = _FRAME_HEADER.unpack(
            header.ljust(_FRAME_HEADER.size, b"\xff")
        )
        if (
            magic != _MAGIC
            or len(header) < _FRAME_HEADER.size
            or len(body := memoryview(stream.read(length))) < length
        ):
            raise ValueError("Not a token file, or one that is cut off")
        counts, bytes_read = varbyte.decode(body[8 * n_docs :], n_docs)
        token_ranks, _ = varbyte.decode(
            body[8 * n_docs + bytes_read :], int(counts.sum())
        )
        yield np.frombuffer(body, "<i8", n_docs), counts.astype(
            np.int64
        ), ids_by_rank.take(token_ranks)


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/ranks.u32") as stream:
        ids_by_rank = np.frombuffer(stream.read(), "<u4")
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        start = entry["start"]
        with fs.open_input_stream(f"{root}/{entry['file']}") as stream:
            for doc_ids, counts, ids in read_frames(stream, ids_by_rank):
                offsets = lengths_to_offsets(counts)
                packed_ids = pack_segments(ids, offsets).cast(pa.binary())
                starts = start + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": counts,
                        "ids": packed_ids,
                    }
                )
                start += len(ids)
