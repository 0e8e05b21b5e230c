"""Jobs that process the epoch logs and held-out predictions written during training."""

from pyspark.sql import DataFrame, SparkSession

from sweepframe.functions.losses import CLASS_THRESHOLD
from sweepframe.operators import epoch_logs, predictions, thresholds
from sweepframe.operators.run_facts import filter_by_problem
from sweepframe.sources.tables import read_table


def assemble_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ordered history per run from epoch logs with out-of-order, duplicate or missing lines."""
    return epoch_logs.aggregate_histories(read_table(spark, data_dir, "epoch_logs"))


def log_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each started run's current progress, best epoch and convergence directly from its epoch log."""
    return epoch_logs.compute_progress(
        read_table(spark, data_dir, "epoch_logs"),
        read_table(spark, data_dir, "run_starts"),
    )


def _compute_metrics(
    spark: SparkSession,
    data_dir: str,
    problem_name: str,
    threshold: float = CLASS_THRESHOLD,
) -> DataFrame:
    predictions_df = predictions.deduplicate_predictions(
        read_table(spark, data_dir, "prediction_logs")
    )
    runs_df = filter_by_problem(
        read_table(spark, data_dir, "run_records"), problem_name
    )
    return predictions.select_task_scores(
        predictions.score_groups(predictions_df, ["run_id", "split"], threshold),
        runs_df,
    )


def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Compute cross-entropy and accuracy per split from the logged predictions of every classification run."""
    metrics_df = _compute_metrics(spark, data_dir, "classification", threshold)
    return metrics_df.withColumnsRenamed({"loss": "bce", "metric": "accuracy"})


def tune_class_threshold(
    spark: SparkSession, data_dir: str, default: float = CLASS_THRESHOLD
) -> DataFrame:
    """Tune each classification run's threshold on the validation split and report the gain on the test split."""
    predictions_df = predictions.deduplicate_predictions(
        read_table(spark, data_dir, "prediction_logs")
    )
    runs_df = filter_by_problem(
        read_table(spark, data_dir, "run_records"), "classification"
    )
    return thresholds.tune_thresholds(predictions_df, default).join(
        runs_df, "run_id", "left_semi"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean squared and mean absolute error per split from the logged predictions of every regression run."""
    return _compute_metrics(spark, data_dir, "regression").withColumnsRenamed(
        {"loss": "mse", "metric": "mae"}
    )


def loss_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged prediction's loss and gradient, to find the samples that contribute most to a run's loss."""
    predictions_df, runs_df = (
        read_table(spark, data_dir, name) for name in ("prediction_logs", "run_records")
    )
    return predictions.compute_row_losses(predictions_df, runs_df)
