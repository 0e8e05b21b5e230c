"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepframe.operators.joins import fits_broadcast
from sweepframe.runtime import materialize, get_shared_folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temp_column_name(prefix: str) -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame as Parquet to a new shared directory and reads it back.

    The tables survive executor loss but are deleted on exit, so materialize any derived results first.
    """
    scratch_dir = new_scratch_path(spark, "scratch")

    def write_scratch(df: DataFrame) -> DataFrame:
        table_path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.option("parquet.block.size", 16 << 20).parquet(
            table_path, compression="zstd"
        )
        return spark.read.schema(df.schema).parquet(table_path)

    try:
        yield write_scratch
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored_order_keys(df: DataFrame) -> list[Column]:
    """Return sort keys that restore the write order of ``df``, or an empty list if it is not read directly from Parquet."""
    try:
        metadata = df.metadataColumn("_metadata")
        keys = [
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["row_index"],
        ]
        df.select(*keys)
    except AnalysisException:
        return []
    return keys


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint only if its measured size is small enough.

    Otherwise hint a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    df = materialize(df)
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def exclude_ids(df: DataFrame, ids_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Anti-join ``df`` against ``ids_df`` on ``key``, leaving its columns unchanged."""
    excluded_key_col = temp_column_name("unwanted")
    return df.join(
        materialize_lookup(ids_df.select(F.col(key).alias(excluded_key_col))),
        F.col(key) == F.col(excluded_key_col),
        "left_anti",
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate the rest, keeping the row per key whose ``content_col`` sorts first.

    Only the keys are shuffled to detect duplicates. Full rows are shuffled only for duplicated keys.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_key_col = temp_column_name("twin")
    row_number_col = temp_column_name("place")
    duplicate_keys_df = (
        df.groupBy(F.col(key).alias(duplicate_key_col))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if duplicate_keys_df.count() == 0:
        return df
    duplicate_keys_df = materialize_lookup(duplicate_keys_df)
    is_duplicate = F.col(key) == F.col(duplicate_key_col)
    window = Window.partitionBy(key).orderBy(
        F.asc_nulls_last(content_col), F.xxhash64(F.to_json(F.struct("*")))
    )
    ranked_df = df.join(duplicate_keys_df, is_duplicate, "left_semi").withColumn(
        row_number_col, F.row_number().over(window)
    )
    return df.join(duplicate_keys_df, is_duplicate, "left_anti").union(
        ranked_df.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )
