"""Run metrics derived from loss histories. The history arrays are processed in place and never shuffled."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions import histories
from sweepframe.functions.numeric import is_finite
from sweepframe.functions.reshape import pushdown_barrier, explode_to_rows

TRAIN = "train_loss_history"
VAL = "val_loss_history"
MIN_EPOCHS_COLUMN = "min_epochs_before_early_stop"


def filter_by_problem(runs: DataFrame, problem_name: str | None) -> DataFrame:
    """Return the runs for ``problem_name``, or all runs if it is None."""
    return (
        runs
        if problem_name is None
        else runs.filter(F.col("problem_name") == problem_name)
    )


def with_run_facts(
    runs: DataFrame,
    rel_tol: float = histories.RELATIVE_TOLERANCE,
    min_tol: float = histories.TOLERANCE_FLOOR,
) -> DataFrame:
    """Add the epoch count, final losses, best validation loss and epoch, and convergence epoch."""
    return runs.withColumns(
        histories.summarize_loss_history(TRAIN, VAL, rel_tol, min_tol)
    )


def condense_records(
    files: DataFrame, tolerance: histories.Tolerance = histories.Tolerance()
) -> DataFrame:
    """Reduce the ``records`` of parsed result files to the ranking fields before they are stored or shuffled."""

    def summarize_record(record: Column) -> Column:
        metrics = histories.summarize_loss_history(
            record[TRAIN], record[VAL], *tolerance
        )
        key_fields = (
            record[name].alias(name)
            for name in ("problem_name", "architecture", "optimizer")
        )
        return F.struct(
            *key_fields,
            *(
                metrics[name].alias(name)
                for name in ("convergence_epoch", "best_val_loss")
            ),
        )

    return files.select(
        *files.drop("records").columns,
        pushdown_barrier(records=F.transform("records", summarize_record)),
    )


def with_stopping_facts(runs: DataFrame) -> DataFrame:
    """Add ``epochs_ran``, ``stopped_early``, ``best_epoch`` and ``best_val_loss`` as a trainer reports them.

    With early stopping enabled, the best epoch is the checkpoint epoch; otherwise it is the epoch
    with the lowest validation loss.
    """
    min_delta = F.when(F.col("early_stopping"), F.col("min_delta")).otherwise(0.0)
    metrics = {
        "epochs_ran": F.size(TRAIN),
        "stopped_early": F.size(TRAIN) < F.col("epochs"),
        "best_epoch": F.col("walk.checkpoint_epoch"),
        "best_val_loss": F.col("walk.checkpoint_loss"),
    }
    return (
        runs.withColumn("walk", histories.replay_stopping(VAL, min_delta))
        .withColumns(metrics)
        .drop("walk")
    )


def curves(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode loss histories into one row per run and ``epoch``, with both losses and the run's ``end_epoch``."""
    history_df = runs.select(*keys, TRAIN, VAL, F.size(TRAIN).alias("end_epoch"))
    epoch_df = history_df.select(
        *keys,
        "end_epoch",
        F.posexplode(F.arrays_zip(TRAIN, VAL)).alias("index", "losses"),
    )
    return epoch_df.selectExpr(
        *keys,
        "index + 1 AS epoch",
        f"losses.{TRAIN} AS train_loss",
        f"losses.{VAL} AS val_loss",
        "end_epoch",
    )


def replay_early_stopping(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replay early stopping with each run's settings to get its stop epoch, checkpoint and ``overfit_epochs``.

    ``overfit_epochs`` counts the consecutive epochs before the stop, and after the minimum epoch count, in
    which training loss improved but validation loss did not. It is diagnostic and never triggers a stop.
    """
    min_delta = F.col("min_delta")
    stopping_state = histories.replay_stopping(
        VAL, min_delta, F.col("patience"), F.col(MIN_EPOCHS_COLUMN)
    )
    stale_epochs = F.col("walk.stop_epoch") - F.greatest(
        "walk.checkpoint_epoch", MIN_EPOCHS_COLUMN, F.lit(0)
    )
    train_streak = histories.improvement_streak(
        F.slice(TRAIN, 1, F.col("walk.stop_epoch")), min_delta
    )
    overfit_epochs = F.when(
        stale_epochs > 0, F.least(train_streak, stale_epochs)
    ).otherwise(0)
    return runs.withColumn("walk", stopping_state).select(
        *keys, "walk.*", overfit_epochs.alias("overfit_epochs")
    )


def compare_stopping_rules(
    runs: DataFrame,
    patiences: Sequence[int],
    min_deltas: Sequence[float],
    min_epoch_counts: Sequence[int],
) -> DataFrame:
    """Compute the epochs saved and average loss increase for each problem and early stopping configuration.

    Histories should be complete, that is, from runs that did not stop early. A run that would stop
    before its first finite loss has no checkpoint and is excluded from the average loss.
    """
    param_grid = explode_to_rows(
        {"patience": patience, "guard": min_epochs}
        for patience, min_epochs in product(patiences, min_epoch_counts)
    )
    plateaus = histories.find_plateaus(VAL, F.col("min_delta"), min(patiences))
    stopping_plateau = F.expr("""coalesce(
        get(filter(stretches, stretch -> greatest(stretch.checkpoint, guard) + patience <= stretch.epoch), 0),
        element_at(stretches, -1))""")
    return (
        runs.select(
            "problem_name",
            VAL,
            pushdown_barrier(lowest=histories.least_finite(VAL), length=F.size(VAL)),
        )
        .filter("lowest IS NOT NULL")
        .withColumn(
            "min_delta",
            F.explode(F.lit([float(min_delta) for min_delta in min_deltas])),
        )
        .select("*", pushdown_barrier(stretches=plateaus))
        .select("*", param_grid)
        .select("*", pushdown_barrier(ending=stopping_plateau))
        .withColumn(
            "saved",
            F.expr(
                "greatest(length - greatest(ending.checkpoint, guard) - patience, 0)"
            ),
        )
        .groupBy("problem_name", "patience", "min_delta", "guard")
        .agg(
            F.expr("count(*) AS num_runs"),
            F.expr("count_if(saved > 0) AS runs_cut"),
            F.expr("sum(saved) AS epochs_saved"),
            F.expr(
                "avg(if(ending.checkpoint > 0, ending.best - lowest, NULL)) AS avg_loss_given_up"
            ),
        )
    )


def failure_rates(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the diverged, stuck and early-stopped runs in each group, and the epochs wasted on failed runs.

    A run has diverged if either loss was ever non-finite. It is stuck if, over two or more finite
    epochs, its training loss never fell more than ``min_delta`` below its initial value.
    """
    is_diverged = histories.count_non_finite_epochs(F.concat(TRAIN, VAL)) > 0
    is_flat = F.expr(
        f"size({TRAIN}) >= 2 AND array_min({TRAIN}) >= get({TRAIN}, 0) - min_delta"
    )
    outcomes = runs.select(
        *group_cols,
        "epochs",
        pushdown_barrier(is_diverged=is_diverged, is_flat=is_flat, ran=F.size(TRAIN)),
    )
    return outcomes.groupBy(*group_cols).agg(
        F.expr("count(*) AS num_runs"),
        F.expr("count_if(is_diverged) AS diverged"),
        F.expr("count_if(is_flat AND NOT is_diverged) AS stuck"),
        F.expr("count_if(ran < epochs) AS stopped_early"),
        F.expr("sum(ran) AS total_epochs"),
        F.expr("sum(if(is_diverged OR is_flat, ran, 0)) AS wasted_epochs"),
    )


def loss_bands(
    runs: DataFrame, group_cols: Sequence[str], accuracy: int = 400
) -> DataFrame:
    """Estimate p10, p50 and p90 of finite validation losses per group and epoch, with a rank error of 1/accuracy."""
    losses = runs.select(*group_cols, F.posexplode(VAL).alias("index", "loss")).filter(
        is_finite("loss")
    )
    bands = losses.groupBy(*group_cols, (F.col("index") + 1).alias("epoch")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("loss", [0.1, 0.5, 0.9], accuracy).alias("band"),
    )
    return bands.selectExpr(
        *group_cols, "epoch", "n", "band[0] AS p10", "band[1] AS p50", "band[2] AS p90"
    )
