"""A bucketed merge-on-read table whose upsert cost scales with the changed rows rather than the table size."""

import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sweepframe.operators.merges import latest_per_key
from sweepframe.runtime import create_local_dataframe
from sweepframe.sources.files import find_files
from sweepframe.sources.outputs import Output

DEFAULT_BUCKETS = 16

_MANIFEST_SCHEMA = "bucket int, folder string, version bigint, buckets int"
_MAX_FOLDERS_PER_BUCKET = 8


@dataclass(frozen=True)
class BucketedTable:
    """A table of the latest row per key, hash-bucketed on ``bucket_by``, a subset of ``keys``.

    A merge appends rows to their buckets and compacts any bucket with too many folders into one.
    It commits atomically when the next ``manifest``, which lists every bucket's folders, is fully
    written, so an interrupted merge leaves the table unchanged. The number of ``buckets`` is fixed
    by the first non-empty merge.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    recency: Sequence[Column | str]
    bucket_by: Sequence[str]
    buckets: int = DEFAULT_BUCKETS

    @property
    def _manifest(self) -> Output:
        return Output(self.spark, f"{self.path}/manifest")

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return version in self._manifest.versions()

    def merge(self, df: DataFrame, version: int | None = None) -> set[int]:
        """Upsert ``df`` as ``version`` (the next by default) unless already committed. Return the affected buckets."""
        if version is None:
            version = max(self._manifest.versions(), default=-1) + 1
        entries = self._entries()
        if self.has_version(version):
            return {entry.bucket for entry in entries if entry.version >= version}
        num_buckets = entries[0].buckets if entries else self.buckets
        folders_by_bucket = defaultdict(dict)
        for entry in entries:
            folders_by_bucket[entry.bucket][entry.folder] = entry.version
        updated_buckets = self._write(df, num_buckets)
        for bucket, folder in updated_buckets.items():
            folders_by_bucket[bucket][folder] = version

        folders_to_compact = [
            folder
            for folders in folders_by_bucket.values()
            if len(folders) > _MAX_FOLDERS_PER_BUCKET
            for folder in folders
        ]
        if folders_to_compact:
            compacted_df = latest_per_key(
                self._read(folders_to_compact), self.keys, self.recency
            )
            folders_by_bucket |= {
                bucket: {folder: version}
                for bucket, folder in self._write(compacted_df, num_buckets).items()
            }
        manifest_rows = (
            (bucket, *entry, num_buckets)
            for bucket, folders in folders_by_bucket.items()
            for entry in folders.items()
        )
        self._manifest.write(
            create_local_dataframe(
                self.spark, manifest_rows, _MANIFEST_SCHEMA
            ).coalesce(1),
            version,
        )
        return set(updated_buckets)

    def stored(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default), including superseded rows not yet removed by compaction."""
        return self._read(
            [
                entry.folder
                for entry in self._entries()
                if buckets is None or entry.bucket in buckets
            ]
        )

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return latest_per_key(self.stored(), self.keys, self.recency)

    def _entries(self) -> list:
        manifest_df = self._manifest.latest(_MANIFEST_SCHEMA)
        return [] if manifest_df is None else manifest_df.collect()

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, num_buckets: int) -> dict[int, str]:
        folder = f"rows-{uuid.uuid4().hex}"
        bucketed_df = df.withColumn(
            "in_bucket", F.pmod(F.xxhash64(*self.bucket_by), F.lit(num_buckets))
        )
        bucketed_df.hint("rebalance", "in_bucket").write.partitionBy(
            "in_bucket"
        ).parquet(f"{self.path}/{folder}")
        bucket_ids = (
            int(file_info.path.rpartition("=")[2])
            for file_info in find_files(self.spark, f"{self.path}/{folder}/*=*")
        )
        return {bucket: f"{folder}/in_bucket={bucket}" for bucket in bucket_ids}
