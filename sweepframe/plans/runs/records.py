"""Jobs that read, export and upsert run records, and report on saved result files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.functions import histories
from sweepframe.functions.histories import Tolerance
from sweepframe.functions.levels import GRID_COLUMNS
from sweepframe.operators import comparisons, leaderboards
from sweepframe.operators.joins import fits_broadcast
from sweepframe.operators.run_facts import (
    TRAIN,
    VAL,
    condense_records,
    with_run_facts,
    with_stopping_facts,
)
from sweepframe.runtime import materialize
from sweepframe.sources import results
from sweepframe.sources.buckets import DEFAULT_BUCKETS
from sweepframe.sources.files import repartition_small_input
from sweepframe.sources.outputs import (
    Output,
    get_unique_output_folder,
    get_stable_output_folder,
)
from sweepframe.sources.tables import read_table
from sweepframe.workflows import write_analysis, write_comparisons


def _read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "result_files"))


def read_result_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw result files into one typed row per run. Malformed files are listed in ``damaged_files``."""
    folder = output_dir or get_stable_output_folder(
        spark, "read_result_files", data_dir
    )
    parsed_df = materialize(
        results.parse_result_files(
            _read_result_files(spark, data_dir), results.STORED_FIELDS
        )
    )
    Output(spark, f"{folder}/damaged_files").write(results.damaged_files(parsed_df))
    non_finite_count = histories.count_non_finite_epochs(VAL).alias("non_finite_epochs")
    return with_run_facts(results.explode_file_records(parsed_df)).select(
        "file_id",
        "record_no",
        "sweep_id",
        *GRID_COLUMNS,
        "epochs_ran",
        "final_val_loss",
        non_finite_count,
        "test_metric",
    )


def export_run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export seven columns per run as CSV with a header, replacing any earlier export, and read them back."""
    folder = output_dir or get_stable_output_folder(
        spark, "export_run_summary", data_dir
    )
    summary_df = with_run_facts(read_table(spark, data_dir, "run_records")).select(
        *results.SUMMARY_FIELDS
    )
    # Names are never null, but the CSV reader parses empty strings as null.
    return Output(spark, f"{folder}/summary", "csv").publish(summary_df).fillna("")


def export_run_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add early-stopping fields to the run records, export them as JSON Lines, and read them back.

    Replaces any earlier export. Loss histories, NaN and infinities round-trip unchanged.
    """
    folder = output_dir or get_stable_output_folder(
        spark, "export_run_records", data_dir
    )
    runs_df = with_stopping_facts(
        repartition_small_input(read_table(spark, data_dir, "run_records"))
    )
    return Output(spark, f"{folder}/records", "json").publish(
        runs_df.select("run_id", "sweep_id", *results.RECORD_FIELDS)
    )


def upsert_run_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert the result files into ``latest_results``, which holds the latest record per sweep and grid point.

    The initial load builds the table from the run records with the given number of ``buckets``. Loads
    are incremental: only files not yet listed in ``merged_files`` are parsed and written. An
    interrupted merge leaves the table unchanged and is safe to retry.
    """
    folder = output_dir or get_unique_output_folder(spark, "upsert_run_results")
    table = results.latest_results(spark, f"{folder}/latest_results", buckets)

    def prepare_updates(
        df: DataFrame, source: str, source_id_col: str, timestamp_col: str
    ) -> DataFrame:
        lineage_cols = {
            "source": F.lit(source),
            "source_id": F.col(source_id_col),
            "recorded_at": F.col(timestamp_col),
        }
        return df.withColumns(lineage_cols).select(*table.schema.names)

    runs_df = read_table(spark, data_dir, "run_records").withColumn(
        "record_no", F.lit(0)
    )
    table.merge(
        prepare_updates(runs_df, "run_records", "run_id", "finished_at"), version=0
    )

    files_df = read_table(spark, data_dir, "result_files")
    join_keys = ["file_id", "sweep_id", "written_at"]
    merge_log = Output(spark, f"{folder}/merged_files")
    if merge_log.versions():
        processed_df = merge_log.accumulated().select(*join_keys)
        files_df = files_df.join(
            processed_df.hint("broadcast" if fits_broadcast(processed_df) else "merge"),
            join_keys,
            "left_anti",
        )
    parsed_df = materialize(
        results.parse_result_files(
            repartition_small_input(files_df), results.STORED_FIELDS
        )
    )
    table.merge(
        prepare_updates(
            results.explode_file_records(parsed_df),
            "result_files",
            "file_id",
            "written_at",
        )
    )
    merge_log.write(file_status_df := parsed_df.drop("records"))
    Output(spark, f"{folder}/damaged_files").write(
        results.damaged_files(merge_log.accumulated(file_status_df.schema))
    )
    return table.current().select(
        *table.keys,
        "source",
        "source_id",
        F.size(TRAIN).alias("epochs_ran"),
        "test_metric",
    )


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Summarise each result file by optimizer and by architecture, flagging the fastest and the best.

    Each problem is ranked by its own loss, and both together by normalised loss. The report
    replaces any earlier one, and also lists each file's findings and the malformed files.
    """
    folder = output_dir or get_stable_output_folder(spark, "analysis_report", data_dir)
    return write_analysis(_read_result_files(spark, data_dir), folder, tolerance)


def comparison_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wanted: Sequence[comparisons.Comparison] = comparisons.STANDARD_COMPARISONS,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Run matched comparisons per result file: by default three of optimizers, one of depth and one of learning rate.

    The report also includes the compared runs' loss curves, the verdicts and any mismatches.
    """
    folder = output_dir or get_stable_output_folder(
        spark, "comparison_report", data_dir
    )
    return write_comparisons(
        _read_result_files(spark, data_dir), folder, wanted, tolerance
    )


def _summarize_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = results.parse_result_files(_read_result_files(spark, data_dir))
    return leaderboards.summarize_files(
        results.explode_file_records(condense_records(parsed_df))
    )


def analysis_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result file's fastest optimizer, best optimizer and depth effect, without writing output."""
    return leaderboards.build_file_answers(_summarize_result_files(spark, data_dir))


def analysis_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each result file's findings and summary tables as a human-readable Markdown page."""
    return leaderboards.render_file_pages(_summarize_result_files(spark, data_dir))


def comparison_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winners of each result file's depth and learning-rate comparisons, without writing output."""
    parsed_df = results.parse_result_files(_read_result_files(spark, data_dir))
    return comparisons.compare_file_pairs(
        comparisons.explode_file_lineups(comparisons.build_file_lineups(parsed_df))
    )
