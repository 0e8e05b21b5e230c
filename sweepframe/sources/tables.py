"""Input table schemas and readers. Each table is ``<data_dir>/<name>.parquet``, a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from sweepframe.problems import REGRESSION

_MATRIX_TYPE = "array<array<double>>"

SCHEMAS = {
    "banknote_scans": """
        row_id bigint, scanner_id bigint, scanned_at timestamp_ntz,
        f1 double, f2 double, f3 double, f4 double, class_label int""",
    "buildings": "row_id bigint, "
    + ", ".join(f"{name} double" for name in REGRESSION.values),
    "building_features": """
        row_id bigint, x1 double, x2 double, x3 double, x4 double, x5 double, x6 double, x7 double, x8 double,
        sent_at timestamp_ntz""",
    "building_targets": "row_id bigint, y1 double, y2 double, sent_at timestamp_ntz",
    "scan_files": "file_id bigint, body string",
    "spec_files": "spec_id bigint, sweep_id bigint, problem_name string, body string",
    "result_files": "file_id bigint, sweep_id bigint, written_at timestamp_ntz, body string",
    "run_records": """
        run_id bigint, sweep_id bigint, problem_name string, architecture string, optimizer string,
        batch int, learning_rate double, epochs int, early_stopping boolean, patience int, min_delta double,
        min_epochs_before_early_stop int, test_loss double, test_metric double,
        train_loss_history array<double>, val_loss_history array<double>, val_metric_history array<double>,
        preprocessing_enabled boolean, scale_features boolean, finished_at timestamp_ntz""",
    "run_starts": """
        run_id bigint, sweep_id bigint, problem_name string, architecture string, optimizer string,
        batch int, learning_rate double, epochs int, patience int, min_delta double,
        min_epochs_before_early_stop int, started_at timestamp_ntz""",
    "epoch_logs": """
        log_id bigint, run_id bigint, epoch int, train_loss double, val_loss double, val_metric double,
        logged_at timestamp_ntz""",
    "prediction_logs": """
        prediction_id bigint, run_id bigint, split string, y_true double, y_pred double, scored_at timestamp_ntz""",
    "networks": f"""
        network_id bigint, problem_name string, architecture string, steps_done int,
        feature_mean array<double>, feature_std array<double>,
        layers array<struct<activation: string, w: {_MATRIX_TYPE}, m: {_MATRIX_TYPE}, s: {_MATRIX_TYPE}>>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    # The file source rejects the path of a single file, but accepts a glob that matches one.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    # The default maxFileAge would silently skip any file more than a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(glob_pattern)
    )
