"""Runtime helpers for shared storage, checkpoints, bounded collects and concurrency."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import reduce
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETUP_LOCK = threading.RLock()
_APPLICATIONS_WITH_PACKAGE = set()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="sweepframe-")
            )
    return configured_dir or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`materialize`, but writes Parquet, so reads of a large table benefit from column pruning."""
    spark = df.sparkSession
    get_shared_folder(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def mounted_scratch(spark: SparkSession) -> Iterator[str | None]:
    """Yield a scratch folder that every task can open as a local path, and delete it on exit.

    It is created in the shared folder. Yields None if that is not locally mounted, as on HDFS or an object store.
    """
    get_shared_folder(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{spark.sparkContext.getCheckpointDir()}/scratch-{uuid.uuid4().hex}"
    )
    if path.toUri().getScheme() != "file":
        yield None
        return
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    try:
        yield path.toUri().getPath()
    finally:
        file_system.delete(path, True)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors without installing it there."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.applicationId in _APPLICATIONS_WITH_PACKAGE:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        location = f"{get_shared_folder(spark)}/{__package__}-{uuid.uuid4().hex}.zip"
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        with closing(file_system.create(path)) as stream:
            stream.write(zip_buffer.getvalue())
        sc.addPyFile(file_system.makeQualified(path).toString())
        _APPLICATIONS_WITH_PACKAGE.add(sc.applicationId)


def get_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows to the driver, raising ValueError instead of truncating if there are more."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few driver-side tuples, so the planner knows its exact size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def prune_partitions(rdd: RDD, partition_ids: Sequence[int]) -> RDD:
    """Select partitions without launching tasks for the rest. PySpark does not expose ``PartitionPruningRDD``."""
    jvm = rdd.context._jvm
    partition_filter = jvm.PythonUtils.toSeq(list(partition_ids)).toSet()
    pruned_rdd = jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        rdd._jrdd.rdd(), partition_filter
    )
    return RDD(pruned_rdd.toJavaRDD(), rdd.context, rdd._jrdd_deserializer)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently, so that none waits for another's straggler tasks."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
