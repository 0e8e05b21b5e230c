"""Streaming jobs for the output of running experiments: predictions, epoch logs and result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sweepframe.operators import epoch_logs, leaderboards, predictions
from sweepframe.operators.joins import join_lookup
from sweepframe.operators.merges import latest_per_key
from sweepframe.operators.run_facts import condense_records
from sweepframe.runtime import materialize, create_local_dataframe
from sweepframe.sources.buckets import DEFAULT_BUCKETS, BucketedTable
from sweepframe.sources.outputs import Output, get_unique_output_folder
from sweepframe.sources.results import (
    damaged_files,
    explode_file_records,
    parse_result_files,
)
from sweepframe.sources.tables import read_table, stream_table
from sweepframe.streaming.support import (
    UpsertTable,
    run_available_now,
    deduplicate_stream,
)

_VERDICT_SCHEMA = "run_id bigint, epochs_judged int, should_stop boolean, checkpoint_epoch int, checkpoint_loss double"
_TOTALS_SCHEMA = "optimizer string, num_runs bigint, epoch_sum bigint, loss_sum double, losses bigint"


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each run's daily loss and metric into ``daily_metrics``.

    Predictions are deduplicated, and a late one updates the day on which it was scored. Daily scores
    for runs with no record yet are staged in ``days_of_unknown_runs``, computed for both task types.
    """
    folder = output_dir or get_unique_output_folder(spark, "stream_daily_metrics")
    keys = ["run_id", "scored_day"]
    logs_df = stream_table(spark, data_dir, "prediction_logs").select(
        "prediction_id",
        "run_id",
        F.col("scored_at").cast("date").alias("scored_day"),
        "y_true",
        "y_pred",
    )
    daily_scores_df = predictions.score_groups(
        deduplicate_stream(logs_df, ["prediction_id"]), keys
    )
    runs_df = read_table(spark, data_dir, "run_records")

    def select_metrics(scores_df: DataFrame) -> DataFrame:
        return (
            predictions.select_task_scores(scores_df, runs_df)
            .filter("n > 0")
            .drop("skipped")
        )

    metrics_table = UpsertTable(
        Output(spark, f"{folder}/daily_metrics"),
        keys,
        select_metrics(daily_scores_df).schema,
    )
    pending_output = Output(spark, f"{folder}/days_of_unknown_runs")

    def upsert_metrics(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = updates_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if (
            previous_df := pending_output.latest(updates_df.schema, before=batch_id)
        ) is not None:
            updates_df = latest_per_key(
                updates_df.unionByName(previous_df), keys, ["batch_id"]
            )
        updates_df = materialize(updates_df)
        # Commit unmatched rows first, so that a replay splits the rows the same way even if more runs have arrived.
        unmatched_df = pending_output.publish(
            updates_df.join(runs_df, "run_id", "left_anti"), batch_id
        )
        metrics_table.update(
            select_metrics(
                updates_df.join(unmatched_df, keys, "left_anti").drop("batch_id")
            ),
            batch_id,
        )

    run_available_now(
        spark,
        daily_scores_df.writeStream.outputMode("update").foreachBatch(upsert_metrics),
        folder,
    )
    # A pending row's run record may have arrived since the last micro-batch.
    pending_df = pending_output.latest(daily_scores_df.schema)
    return (
        metrics_table.current()
        if pending_df is None
        else metrics_table.current().unionByName(select_metrics(pending_df))
    )


def stream_early_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert each active run's early-stopping decision and the checkpoint to keep into ``verdicts``.

    The latest log line per run and epoch is stored in ``lines``, split by run into ``buckets`` buckets.
    Runs with a new line are re-evaluated by reading only their buckets, so a late or re-logged epoch
    updates an earlier decision.
    """
    folder = output_dir or get_unique_output_folder(spark, "stream_early_stop")
    run_starts_df = read_table(spark, data_dir, "run_starts")
    logs_df = stream_table(spark, data_dir, "epoch_logs").select(
        "run_id", "epoch", "log_id", "val_loss"
    )
    logs_table = BucketedTable(
        spark,
        f"{folder}/lines",
        logs_df.schema,
        ["run_id", "epoch"],
        ["log_id"],
        ["run_id"],
        buckets,
    )
    verdicts_table = UpsertTable(
        Output(spark, f"{folder}/verdicts"),
        ["run_id"],
        StructType.fromDDL(_VERDICT_SCHEMA),
    )

    def upsert_verdicts(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            epoch_logs.get_latest_log_lines(batch_df, ["val_loss"]).drop("relogged")
        )
        bucket_logs_df = logs_table.stored(logs_table.merge(updates_df, batch_id))
        run_logs_df = join_lookup(
            bucket_logs_df, updates_df.select("run_id").distinct(), ["run_id"]
        )
        verdicts_table.update(
            epoch_logs.evaluate_early_stopping(
                epoch_logs.get_latest_log_lines(run_logs_df, ["val_loss"]),
                run_starts_df,
            ),
            batch_id,
        )

    run_available_now(spark, logs_df.writeStream.foreachBatch(upsert_verdicts), folder)
    return verdicts_table.current()


def _aggregate_leaderboard(sums_df: DataFrame) -> DataFrame:
    """Aggregate partial sums by optimizer and compute the averages."""
    totals_df = sums_df.groupBy("optimizer").agg(
        *(F.sum(name).alias(name) for name in sums_df.drop("optimizer").columns)
    )
    averages = {
        "avg_convergence_epoch": F.try_divide("epoch_sum", "num_runs"),
        "avg_normalized_best_val_loss": F.try_divide("loss_sum", "losses"),
    }
    return totals_df.withColumns(averages)


def stream_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the optimizer ``leaderboard`` as result files arrive, quarantining malformed ones in ``damaged_files``.

    Files are deduplicated by content hash within each sweep. Each leaderboard version stores its
    running sums and is computed incrementally from the previous version and the new files.
    """
    folder = output_dir or get_unique_output_folder(spark, "stream_leaderboard")
    leaderboard_output = Output(spark, f"{folder}/leaderboard")
    quarantine_output = Output(spark, f"{folder}/damaged_files")

    def read_totals(before: int | None = None) -> DataFrame:
        totals_df = leaderboard_output.latest(_TOTALS_SCHEMA, before)
        return (
            create_local_dataframe(spark, [], _TOTALS_SCHEMA)
            if totals_df is None
            else totals_df
        )

    def update_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df.drop("digest"))
        quarantine_output.write(damaged_files(parsed_df), batch_id)
        increments_df = leaderboards.with_normalized_loss(
            explode_file_records(parsed_df), ["file_id"], small_scopes=True
        ).selectExpr(
            "optimizer",
            "1 AS num_runs",
            "convergence_epoch AS epoch_sum",
            "normalized_loss AS loss_sum",
            "int(normalized_loss IS NOT NULL) AS losses",
        )
        leaderboard_output.write(
            _aggregate_leaderboard(
                increments_df.unionByName(read_totals(before=batch_id))
            ),
            batch_id,
        )

    # Fall back to file_id for a null body, so that each such file is reported rather than deduplicated.
    digest = F.coalesce(F.sha2("body", 256), F.col("file_id").cast("string"))
    files_df = stream_table(spark, data_dir, "result_files").withColumn(
        "digest", digest
    )
    new_files_df = deduplicate_stream(
        condense_records(parse_result_files(files_df)), ["sweep_id", "digest"]
    )
    run_available_now(
        spark, new_files_df.writeStream.foreachBatch(update_leaderboard), folder
    )
    return _aggregate_leaderboard(read_totals()).drop("epoch_sum", "loss_sum", "losses")
