"""Compute losses and metrics from logged predictions (``y_pred``) and their labels (``y_true``).

Scoring depends on the run's problem type. Joining every prediction to its run would be skewed by
large runs, so scores are aggregated for both tasks and the matching one is selected afterwards.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions.losses import CLASS_THRESHOLD, TASKS, is_correct
from sweepframe.functions.numeric import is_finite
from sweepframe.functions.reshape import alias_columns
from sweepframe.operators.joins import join_lookup
from sweepframe.runtime import materialize


def _is_scorable(task: str) -> Column:
    return is_finite("y_pred") & TASKS[task].accepts(F.col("y_true"))


def _select_by_task(build_expr: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("problem_name") == task, build_expr(task)) for task in TASKS)
    )


def deduplicate_predictions(logs: DataFrame) -> DataFrame:
    """Drop duplicate predictions. Rows that share a ``prediction_id`` are assumed to be identical."""
    return logs.select(
        "prediction_id", "run_id", "split", "y_true", "y_pred"
    ).distinct()


def score_groups(
    predictions: DataFrame, keys: Sequence[str], threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Aggregate batch or streaming predictions by ``keys`` into a ``logged`` count and a score struct per task."""
    pred_and_label = F.col("y_pred"), F.col("y_true")
    scores = []
    for name, task in TASKS.items():
        is_scorable = _is_scorable(name)
        metric = (
            is_correct(*pred_and_label, threshold)
            if name == "classification"
            else task.metric(*pred_and_label)
        )
        fields = {
            "n": F.count_if(is_scorable),
            "loss": F.avg(F.when(is_scorable, task.loss(*pred_and_label))),
            "metric": F.avg(F.when(is_scorable, metric)),
        }
        scores.append(F.struct(*alias_columns(fields)).alias(name))
    return predictions.groupBy(*keys).agg(F.count("*").alias("logged"), *scores)


def select_task_scores(group_scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Select ``n``, ``skipped``, ``loss`` and ``metric`` for each known run's task from :func:`score_groups` output."""
    keys = group_scores.drop("logged", *TASKS).columns
    return (
        group_scores.join(runs.select("run_id", "problem_name"), "run_id")
        .withColumn("own", _select_by_task(F.col))
        .selectExpr(
            *keys, "own.n", "logged - own.n AS skipped", "own.loss", "own.metric"
        )
    )


def compute_row_losses(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute ``row_loss`` and ``gradient`` for each scorable prediction.

    ``gradient`` is the derivative of the run and split's mean loss with respect to the prediction.
    """
    keys = ["run_id", "split"]
    predictions = materialize(deduplicate_predictions(logs))
    counts = (
        score_groups(predictions, keys)
        .join(runs.select("run_id", "problem_name"), "run_id")
        .select(
            *keys,
            "problem_name",
            _select_by_task(lambda task: F.col(task).n).alias("n")
        )
    )
    pred_and_label = F.col("y_pred"), F.col("y_true")
    scorable_df = join_lookup(predictions, counts, keys).filter(
        _select_by_task(_is_scorable)
    )
    return scorable_df.select(
        "prediction_id",
        "run_id",
        _select_by_task(lambda task: TASKS[task].loss(*pred_and_label)).alias(
            "row_loss"
        ),
        F.try_divide(
            _select_by_task(lambda task: TASKS[task].slope(*pred_and_label)), "n"
        ).alias("gradient"),
    )
