"""Versioned output tables for jobs.

An output is a folder of numbered versions, and a version is committed only once Spark has written
its ``_SUCCESS`` marker. A new version therefore replaces the previous one atomically, an interrupted
write is ignored and redone, and nothing ever has to be deleted. Concurrent writers are not supported.
For external tools, the ``_LATEST`` file holds the folder name of the current version.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sweepframe.runtime import get_shared_folder, run_concurrently
from sweepframe.sources.files import find_files, write_small_file

_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_COMMITTED_VERSION_PATTERN = re.compile(r"(?P<folder>.*/v(?P<number>\d+)-\w+)/_SUCCESS")


@dataclass(frozen=True)
class Output:
    """A versioned output table, stored as ``parquet``, ``csv``, ``json`` lines or ``text``."""

    spark: SparkSession
    path: str
    format: str = "parquet"

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its folder, oldest first."""
        markers = find_files(self.spark, f"{self.path}/v*/_SUCCESS")
        matches = filter(
            None,
            (_COMMITTED_VERSION_PATTERN.fullmatch(marker.path) for marker in markers),
        )
        return {int(match["number"]): match["folder"] for match in matches}

    def write(self, df: DataFrame, version: int | None = None) -> str:
        """Write the next version, or the given one unless it is already committed, and return its folder."""
        committed = self.versions()
        if version is None:
            version = max(committed, default=-1) + 1
        pointer_path = f"{self.path}/_LATEST"
        if version in committed and find_files(self.spark, pointer_path):
            return committed[version]
        if version not in committed:
            committed[version] = f"{self.path}/v{version:010d}-{uuid.uuid4().hex[:8]}"
            writer = df.write.format(self.format).options(
                **_FORMAT_OPTIONS[self.format]
            )
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).save(committed[version])
        write_small_file(
            self.spark, pointer_path, committed[max(committed)].rpartition("/")[2]
        )
        return committed[version]

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write a version with :meth:`write` and read it back using the schema of ``df``."""
        return self._read([self.write(df, version)], df.schema)

    def latest(
        self, schema: StructType | str | None = None, before: int | None = None
    ) -> DataFrame | None:
        """Read the latest version, or the latest one numbered below ``before``. Return None if there is none."""
        folders = [
            folder
            for version, folder in self.versions().items()
            if before is None or version < before
        ]
        return self._read(folders[-1:], schema)

    def accumulated(
        self, schema: StructType | str | None = None, since: int = 0
    ) -> DataFrame | None:
        """Read the union of all versions from ``since`` onward, for an append-only output."""
        return self._read(
            [folder for version, folder in self.versions().items() if version >= since],
            schema,
        )

    def _read(
        self, folders: list[str], schema: StructType | str | None
    ) -> DataFrame | None:
        if not folders:
            return None
        return self.spark.read.load(
            folders, self.format, schema, **_FORMAT_OPTIONS[self.format]
        )


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write the tables concurrently, each as a new version of ``<folder>/<name>``."""
    run_concurrently(
        spark,
        [
            partial(Output(spark, f"{folder}/{name}").write, df)
            for name, df in tables.items()
        ],
    )


def publish_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict:
    """Build and publish tables concurrently, since each runs a few short jobs that alone would leave cores idle."""

    def publish_table(name: str) -> DataFrame:
        return Output(spark, f"{folder}/{name}").publish(builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(publish_table, name) for name in builders]
            ),
            strict=True,
        )
    )


def get_stable_output_folder(
    spark: SparkSession, job_name: str, run_key: object
) -> str:
    """Return a job's default output folder, derived deterministically from ``run_key``."""
    digest = hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]
    return f"{get_shared_folder(spark)}/sweepframe/{job_name}-{digest}"


def get_unique_output_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique default output folder, so that a job does not resume from another run's state."""
    return get_stable_output_folder(spark, job_name, uuid.uuid4())
