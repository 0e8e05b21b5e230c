"""Tune a classifier's decision threshold from its logged predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.functions.losses import CLASS_THRESHOLD, is_binary
from sweepframe.functions.numeric import is_finite
from sweepframe.operators.joins import join_lookup
from sweepframe.runtime import materialize, materialize_table, get_task_count


def tune_thresholds(
    predictions: DataFrame, default_threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Find each run's best ``threshold`` by validation accuracy, and report test accuracy for it and the default.

    The candidates are the default threshold and every validation score. Ties go to the default, then
    to the lowest threshold. Only finite predictions with a label of 0 or 1 are included.
    """
    count_exprs = [
        F.count_if((F.col("split") == split) & (F.col("y_true") == label)).alias(
            f"{split}_{name}"
        )
        for split in ("val", "test")
        for label, name in enumerate(("negatives", "positives"))
    ]
    scorable_df = predictions.filter(is_finite("y_pred") & is_binary(F.col("y_true")))
    score_counts = materialize_table(
        scorable_df.groupBy("run_id", "y_pred").agg(*count_exprs)
    )

    def build_accuracy_sql(split: str, threshold: str) -> str:
        correct_count = (
            f"sum(if(y_pred >= {threshold}, {split}_positives, {split}_negatives))"
        )
        return (
            f"try_divide({correct_count}, sum({split}_positives + {split}_negatives))"
        )

    return (
        join_lookup(
            score_counts,
            _find_best_thresholds(score_counts, default_threshold),
            ["run_id"],
        )
        .groupBy("run_id", "threshold")
        .agg(
            F.expr("sum(val_positives + val_negatives) AS val_rows"),
            F.expr(f"{build_accuracy_sql('val', 'threshold')} AS val_accuracy"),
            F.expr("sum(test_positives + test_negatives) AS test_rows"),
            F.expr(f"{build_accuracy_sql('test', 'threshold')} AS test_accuracy"),
            F.expr(
                f"{build_accuracy_sql('test', f'{default_threshold}D')} AS default_test_accuracy"
            ),
        )
    )


def _find_best_thresholds(
    score_counts: DataFrame, default_threshold: float
) -> DataFrame:
    """Find each run's threshold with the highest cumulative gain in correct validation predictions.

    Raising the threshold past a score makes its negatives correct and its positives incorrect. Scores are
    evenly range-partitioned, so the cumulative sum uses every task even for a single very large run.
    """
    val_counts = score_counts.filter("val_positives + val_negatives > 0")
    gain_deltas = val_counts.selectExpr(
        "run_id", "y_pred", "val_negatives - val_positives AS step"
    )
    partitioned_df = gain_deltas.repartitionByRange(
        get_task_count(score_counts.sparkSession), "run_id", "y_pred"
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("stretch", F.spark_partition_id())
    )
    local_gain = F.sum("step").over(
        Window.partitionBy("run_id", "stretch").orderBy("y_pred")
    ) - F.col("step")
    partition_offset = F.sum("steps").over(
        Window.partitionBy("run_id").orderBy("stretch")
    ) - F.col("steps")
    return (
        partitioned_df.withColumn("gain", local_gain)
        .groupBy("run_id", "stretch")
        .agg(
            F.expr("sum(step) AS steps"),
            F.sum(
                F.when(F.col("y_pred") < default_threshold, F.col("step")).otherwise(0)
            ).alias("below_default"),
            F.expr("max(gain) AS best_gain"),
            F.expr("min_by(y_pred, struct(-gain, y_pred)) AS best"),
        )
        .withColumn("gain", F.col("best_gain") + partition_offset)
        .groupBy("run_id")
        .agg(
            F.expr(
                f"if(max(gain) > sum(below_default), min_by(best, struct(-gain, best)), {default_threshold}D) AS threshold"
            )
        )
    )
