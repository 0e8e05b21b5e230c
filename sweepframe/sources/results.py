"""Schemas and parsers for run records and result files, which hold JSON arrays of run records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sweepframe.functions.levels import GRID_COLUMNS
from sweepframe.functions.reshape import pushdown_barrier
from sweepframe.sources.buckets import DEFAULT_BUCKETS, BucketedTable
from sweepframe.sources.json_text import with_parsed_json

# The fields of a complete run record.
RECORD_FIELDS = {
    "problem_name": "string",
    "architecture": "string",
    "optimizer": "string",
    "learning_rate": "double",
    "batch": "int",
    "epochs": "int",
    "early_stopping": "boolean",
    "patience": "int",
    "min_delta": "double",
    "min_epochs_before_early_stop": "int",
    "epochs_ran": "int",
    "stopped_early": "boolean",
    "best_epoch": "int",
    "best_val_loss": "double",
    "test_loss": "double",
    "test_metric": "double",
    "train_loss_history": "array<double>",
    "val_loss_history": "array<double>",
    "val_metric_history": "array<double>",
    "preprocessing_enabled": "boolean",
    "scale_features": "boolean",
}

# Fields derived from the histories. Readers recompute them rather than trust the values in a file.
DERIVED_FIELDS = ("epochs_ran", "stopped_early", "best_epoch", "best_val_loss")
STORED_FIELDS = tuple(name for name in RECORD_FIELDS if name not in DERIVED_FIELDS)
LOSS_HISTORIES = ("train_loss_history", "val_loss_history")
REQUIRED_FIELDS = (*GRID_COLUMNS, *LOSS_HISTORIES)

# The columns of the summary CSV, in order.
SUMMARY_FIELDS = (
    "problem_name",
    "optimizer",
    "batch",
    "learning_rate",
    "architecture",
    "epochs_ran",
    "test_metric",
)


def record_schema(fields=RECORD_FIELDS) -> str:
    """Return the DDL schema for the given record fields."""
    return ", ".join(f"{name} {RECORD_FIELDS[name]}" for name in fields)


def parse_result_files(files_df: DataFrame, fields=REQUIRED_FIELDS) -> DataFrame:
    """Replace each ``body`` with its parsed ``records`` and a ``fault`` message, exactly one of which is null.

    A file is valid if it is a JSON array in which every record has a grid point and both loss
    histories. One invalid record invalidates the whole file. Only ``fields`` are parsed, and they must
    include the required fields.
    """
    required_fields_check = " AND ".join(
        [f"r.{name} IS NOT NULL" for name in GRID_COLUMNS]
        + [f"size(r.{name}) > 0" for name in LOSS_HISTORIES]
    )
    error_message = F.expr(f"""
        CASE WHEN body IS NULL THEN 'the file has no content'
             WHEN records IS NULL THEN 'the file is not a complete JSON array of records'
             WHEN forall(records, r -> {required_fields_check}) IS NOT TRUE THEN 'a record lacks its grid point or a loss history'
        END""")
    return (
        with_parsed_json(
            files_df, "body", "records", f"array<struct<{record_schema(fields)}>>"
        )
        .select("*", pushdown_barrier(fault=error_message))
        .withColumn("records", F.when(F.col("fault").isNull(), F.col("records")))
        .drop("body")
    )


def explode_file_records(parsed_df: DataFrame) -> DataFrame:
    """Explode each valid file into one row per record, with a 1-based ``record_no``."""
    file_columns = parsed_df.drop("records", "fault").columns
    records_df = parsed_df.select(
        *file_columns, F.posexplode("records").alias("index", "record")
    )
    return records_df.select(
        *file_columns, (F.col("index") + 1).alias("record_no"), "record.*"
    )


def damaged_files(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed files with their ``fault`` messages, dropping the empty content columns."""
    return parsed_df.filter("fault IS NOT NULL").drop(
        *(name for name, dtype in parsed_df.dtypes if dtype.startswith("array"))
    )


def latest_results(
    spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    """Return the bucketed table that stores the latest record per sweep and grid point, with its provenance.

    Timestamp ties prefer a result file over a run record, then the higher id, then the later record in the file.
    """
    provenance_ddl = (
        "source string, source_id bigint, recorded_at timestamp_ntz, record_no int"
    )
    schema = StructType.fromDDL(
        f"sweep_id bigint, {record_schema(STORED_FIELDS)}, {provenance_ddl}"
    )
    keys = ["sweep_id", *GRID_COLUMNS]
    order_by = [
        "recorded_at",
        F.col("source") == "result_files",
        "source_id",
        "record_no",
    ]
    return BucketedTable(spark, path, schema, keys, order_by, keys, num_buckets)
