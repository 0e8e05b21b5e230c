"""Shared streaming utilities for query execution, deduplication and upserts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from sweepframe.operators.merges import latest_per_key
from sweepframe.runtime import is_local, create_local_dataframe
from sweepframe.sources.outputs import Output

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCHES_PER_SNAPSHOT = 16


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a query copies them when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition opens its own state store, and adaptive query execution cannot coalesce them.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Run a streaming query, checkpointed under ``folder``, until it has processed all available data."""
    with _use_state_store_defaults(spark):
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def force_batch_evaluation(batch: DataFrame) -> None:
    """Evaluate a replayed micro-batch whose output already exists. Otherwise its state is never committed."""
    batch.write.format("noop").mode("append").save()


def append_to_table(
    stream_df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream's rows to a Parquet table exactly once, and return the table."""
    spark = stream_df.sparkSession
    path = f"{folder}/{name}"
    run_available_now(
        spark,
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        folder,
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key, no matter how late its duplicates are.

    Streaming deduplication shuffles every row by key, with no partial aggregation. Each Arrow batch
    is therefore deduplicated before the shuffle, which keeps a hot key from overloading one task.
    """
    keys = list(keys)

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            indexed_keys = pa.table(record_batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(record_batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield record_batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


@dataclass(frozen=True)
class UpsertTable:
    """A table of the latest row per key, upserted from the micro-batches of an update-mode stream.

    Each micro-batch appends only its changed rows, using its batch id as the version, so replays
    are idempotent. Every sixteenth batch writes a full snapshot, which bounds the number of
    versions a reader has to merge.
    """

    output: Output
    keys: Sequence[str]
    schema: StructType

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's changed rows."""
        if batch_id in self.output.versions():
            force_batch_evaluation(updates_df)
            return
        df = updates_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if batch_id and batch_id % _BATCHES_PER_SNAPSHOT == 0:
            df = latest_per_key(df.unionByName(self.history()), self.keys, ["batch_id"])
        self.output.write(df, batch_id)

    def history(self) -> DataFrame:
        """Return the latest snapshot and all subsequent changes, each row with the ``batch_id`` that wrote it."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        latest_version = max(self.output.versions(), default=0)
        df = self.output.accumulated(
            schema, since=latest_version - latest_version % _BATCHES_PER_SNAPSHOT
        )
        return (
            create_local_dataframe(self.output.spark, [], schema) if df is None else df
        )

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return latest_per_key(self.history(), self.keys, ["batch_id"]).drop("batch_id")
