"""Jobs that validate experiment specs and plan their runs."""

from pyspark.sql import DataFrame, SparkSession

from sweepframe.functions.levels import GRID_COLUMNS
from sweepframe.operators import grids
from sweepframe.problems import PROBLEMS
from sweepframe.runtime import materialize
from sweepframe.sources.files import repartition_small_input
from sweepframe.sources.outputs import Output, get_stable_output_folder
from sweepframe.sources.specs import parse_specs, get_valid_specs
from sweepframe.sources.tables import read_table


def _read_spec_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "spec_files"))


def validate_specs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every spec before training. Invalid specs are also written to ``rejected`` with the reason."""
    validated_df = materialize(
        parse_specs(_read_spec_files(spark, data_dir)).select(
            "spec_id", "sweep_id", "reason"
        )
    )
    folder = output_dir or get_stable_output_folder(spark, "validate_specs", data_dir)
    Output(spark, f"{folder}/rejected").write(validated_df.filter("reason IS NOT NULL"))
    return validated_df.selectExpr("spec_id", "reason IS NULL AS valid", "reason")


def experiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every valid spec into numbered runs, one per architecture, optimizer, learning rate and batch size."""
    grid_df = grids.expand_grid(get_valid_specs(_read_spec_files(spark, data_dir)))
    return grid_df.select(
        "spec_id", "run_no", "sweep_id", *GRID_COLUMNS, "update_rule", "hidden_layers"
    )


def spec_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valid spec's workload, and flag specs that would still fail once training starts."""
    preflight_cols = (
        "total_runs",
        "max_epochs",
        "max_weights",
        "width_ok",
        "optimizers_ok",
        "batches_ok",
        "output_ok",
    )
    return grids.add_preflight_checks(
        get_valid_specs(_read_spec_files(spark, data_dir)), PROBLEMS
    ).select("spec_id", *preflight_cols)


def architecture_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layer shapes and weight counts of every network in the valid specs."""
    return grids.layer_shapes(get_valid_specs(_read_spec_files(spark, data_dir)))


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sweep's unfinished grid points, so that a restart can skip completed runs."""
    grid_df = grids.expand_grid(get_valid_specs(_read_spec_files(spark, data_dir)))
    finished_df, started_df = (
        read_table(spark, data_dir, name) for name in ("run_records", "run_starts")
    )
    return grids.find_unfinished_points(grid_df, finished_df, started_df)
