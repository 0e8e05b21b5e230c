"""File utilities for any file system accessible to the Spark session."""

from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.runtime import materialize

# Size bounds for repartitioning a scan: large enough for a second task, but too small to use every core.
_MIN_BYTES_PER_TASK = 64 << 10
_MAX_BYTES_PER_TASK = 128 << 20


class FileInfo(NamedTuple):
    """Metadata for a file or folder returned by :func:`find_files`."""

    path: str
    size: int
    modified: int


def find_files(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and folders that match a glob pattern, sorted by path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    )
    return sorted(
        FileInfo(m.getPath().toString(), m.getLen(), m.getModificationTime())
        for m in matches
    )


def write_small_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing content."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    with closing(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    ) as stream:
        stream.write(text.encode())


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A Parquet row group cannot be split, so a small table is often read by a single task. An input
    with enough files or bytes to saturate the cluster is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if len(paths) >= num_cores:
        return df
    total_bytes = sum(
        file_info.size for path in paths for file_info in find_files(spark, path)
    )
    num_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > len(paths) and total_bytes < num_cores * _MAX_BYTES_PER_TASK
        else df
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each text file under ``path`` as one row with ``file_id`` (a hash of its path), ``path`` and ``body``."""
    file_path = F.col("_metadata.file_path")
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64(file_path).alias("file_id"),
        file_path.alias("path"),
        F.col("value").alias("body"),
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring the schema from all rows. Empty and ``NA`` fields are null."""
    return spark.read.csv(path, header=True, inferSchema=True, nullValue="NA")


def read_sample_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = (), key: str = "row_id"
) -> DataFrame:
    """Read CSV with a header and only numeric or missing fields, adding a surrogate ``key`` to each row.

    ``columns`` renames the file's columns by position. NaN and infinity are parsed
    case-insensitively. The keys are checkpointed so that they stay stable across task retries.
    """
    raw_df = spark.read.csv(path, header=True, nullValue="NA")
    column_names = columns or raw_df.columns
    if len(column_names) != len(raw_df.columns):
        raise ValueError(
            f"Expected {len(column_names)} columns in {path}, found {len(raw_df.columns)}"
        )
    numeric_cols = (F.col(name).cast("double") for name in column_names)
    return materialize(
        raw_df.toDF(*column_names).select(
            F.monotonically_increasing_id().alias(key), *numeric_cols
        )
    )
