"""Build training histories and progress from epoch log lines that may be out of order, duplicated or missing."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions import histories
from sweepframe.functions.numeric import is_finite
from sweepframe.operators.joins import join_lookup
from sweepframe.runtime import materialize, union_all

LOGGED_VALUES = ("train_loss", "val_loss", "val_metric")

_EPOCHS_PER_STRETCH = 4096


def get_latest_log_lines(
    logs_df: DataFrame, value_columns: Sequence[str] = LOGGED_VALUES
) -> DataFrame:
    """Return the latest line per run and epoch from batch or streaming logs. ``relogged`` marks replacements."""
    return logs_df.groupBy("run_id", "epoch").agg(
        F.max("log_id").alias("log_id"),
        (F.min("log_id") < F.max("log_id")).alias("relogged"),
        *(F.max_by(name, "log_id").alias(name) for name in value_columns),
    )


def _epoch_bucket() -> Column:
    return F.expr(f"(epoch - 1) div {_EPOCHS_PER_STRETCH} AS stretch")


def _collect_in_epoch_order(*value_columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("epoch", *value_columns)))


def aggregate_histories(logs_df: DataFrame) -> DataFrame:
    """Return one row per run with a history array for each logged value, using null for missing epochs.

    Lines are deduplicated first, so the data collected per run is bounded by the size of its output histories.
    """
    latest_df = get_latest_log_lines(logs_df)
    runs_df = latest_df.groupBy("run_id").agg(
        F.expr("max(epoch) AS last_epoch"),
        F.expr("int(max(epoch) - count(*)) AS lost_epochs"),
        F.expr("int(count_if(relogged)) AS relogged_epochs"),
        _collect_in_epoch_order(*LOGGED_VALUES).alias("lines"),
    )
    padded_lines_sql = """flatten(transform(lines, (line, index) -> concat(
        array_repeat(NULL, line.epoch - coalesce(get(lines, index - 1).epoch, 0) - 1), array(line))))"""
    return runs_df.withColumn(
        "lines", F.expr(f"if(lost_epochs = 0, lines, {padded_lines_sql})")
    ).selectExpr(
        *runs_df.drop("lines").columns,
        *(f"lines.{name} AS {name}_history" for name in LOGGED_VALUES),
    )


def compute_progress(logs_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Return the logged epoch count, best epoch and convergence epoch so far for every started run.

    Logs are split into buckets of a few thousand epochs. Each bucket is compared with the run's latest
    train loss independently and the results are merged, so no task collects a long run's entire log.
    """
    train_loss_entry = F.when(
        F.col("train_loss").isNotNull(), F.struct("epoch", "train_loss")
    )
    buckets_df = materialize(
        get_latest_log_lines(logs_df)
        .groupBy("run_id", _epoch_bucket())
        .agg(
            F.count("*").alias("logged_epochs"),
            F.max("epoch").alias("last_epoch"),
            F.min(F.when(is_finite("val_loss"), F.struct("val_loss", "epoch"))).alias(
                "best"
            ),
            F.collect_list(train_loss_entry).alias("lines"),
        )
    )
    final_losses_df = (
        buckets_df.groupBy("run_id")
        .agg(F.max(F.array_max("lines")).alias("latest"))
        .selectExpr(
            "run_id", "latest.epoch AS final_epoch", "latest.train_loss AS final_loss"
        )
        .withColumn("band", histories.convergence_tolerance(F.col("final_loss")))
    )
    last_unconverged_epoch_sql = "array_max(transform(lines, line -> if(abs(line.train_loss - final_loss) <= band, 0, line.epoch)))"
    runs_df = (
        join_lookup(buckets_df, final_losses_df, ["run_id"])
        .withColumn("last_stray", F.expr(last_unconverged_epoch_sql))
        .withColumn(
            "calm_from",
            F.expr("array_min(filter(lines.epoch, epoch -> epoch > last_stray))"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("logged_epochs").alias("logged_epochs"),
            F.min("best").alias("best"),
            F.collect_list("calm_from").alias("calm_from"),
            *(
                F.max(name).alias(name)
                for name in ("last_epoch", "last_stray", "final_epoch")
            ),
        )
    )
    return starts_df.join(runs_df, "run_id", "left").selectExpr(
        "run_id",
        "int(coalesce(logged_epochs, 0)) AS logged_epochs",
        "last_epoch",
        "best.epoch AS best_epoch",
        "best.val_loss AS best_val_loss",
        "coalesce(array_min(filter(calm_from, epoch -> epoch > last_stray)), final_epoch) AS convergence_epoch",
    )


def evaluate_early_stopping(latest_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Apply each started run's early stopping rule to its latest log lines, up to the first missing epoch.

    The rule is sequential, so runs are evaluated in parallel, one epoch bucket at a time. A run advances
    only if it completes the current bucket, and log lines are never collected beyond one bucket per group.
    """
    buckets_df = materialize(
        latest_df.groupBy("run_id", _epoch_bucket()).agg(
            _collect_in_epoch_order("val_loss").alias("lines")
        )
    )
    settings = ("min_delta", "patience", "min_epochs_before_early_stop")
    active_df = starts_df.join(buckets_df, "run_id", "left_semi")
    state = None
    finished_dfs = []
    for bucket_index in count():
        epoch_offset = bucket_index * _EPOCHS_PER_STRETCH
        contiguous_losses = F.expr(
            f"coalesce(filter(lines, (line, i) -> line.epoch = {epoch_offset} + i + 1).val_loss, array())"
        )
        next_state = histories.replay_stopping(
            contiguous_losses, *map(F.col, settings), resume=state
        )
        active_df = active_df.join(
            buckets_df.filter(F.col("stretch") == bucket_index), "run_id", "left"
        )
        active_df = materialize(
            active_df.select("run_id", *settings, next_state.alias("walk"))
        )
        state = F.col("walk")

        should_continue = ~state.triggered & (
            state.stop_epoch == epoch_offset + _EPOCHS_PER_STRETCH
        )
        finished_dfs.append(active_df.filter(~should_continue))
        active_df = active_df.filter(should_continue)
        if active_df.isEmpty():
            break
    return union_all(finished_dfs).selectExpr(
        "run_id",
        "walk.stop_epoch AS epochs_judged",
        "walk.triggered AS should_stop",
        "walk.checkpoint_epoch",
        "walk.checkpoint_loss",
    )
