"""End-to-end experiments and sweeps, from the raw sample tables to saved results.

Each update triggers a Spark job, so every entry point limits updates per epoch with ``max_steps``.
If the requested batch size would need more updates, it is multiplied by the smallest integer that meets
the limit; results report the effective size as ``batch_rows``. Pass None to always use the requested size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.functions.numeric import all_finite, finite_or_null
from sweepframe.functions.reshape import alias_columns
from sweepframe.models.batching import StepBudget, StepsIfLarge
from sweepframe.models.catalog import get_most_trained_network
from sweepframe.models.dense import Layer
from sweepframe.models.experiments import Experiment, run_experiments, standard_spec
from sweepframe.models.per_source import train_per_source
from sweepframe.models.scoring import network_outputs
from sweepframe.operators.cleaning import normalize_delivery_columns
from sweepframe.operators.ordering import DEFAULT_SEED
from sweepframe.problems import CLASSIFICATION, PROBLEMS, REGRESSION, Problem
from sweepframe.sources.files import repartition_small_input
from sweepframe.sources.outputs import Output, get_stable_output_folder
from sweepframe.sources.tables import read_table
from sweepframe.workflows import (
    SCORE_COLUMNS,
    SIZE_COLUMNS,
    records_to_dataframe,
    run_sweep,
    sweep_csv_files,
    write_analysis,
    write_comparisons,
)

# Small tables use the requested batch size; at a size of 16, such a sweep can already take 6,300 Spark jobs.
SWEEP_BUDGET = StepsIfLarge(steps=20, train_rows=1000)

# The nominal batch size of each problem's single experiment.
_BATCH_SIZES = {CLASSIFICATION: 64, REGRESSION: 16}
# Maps each ablation setting to its (preprocessing_enabled, scale_features) flags.
_ABLATION_SETTINGS = {
    "raw": (False, False),
    "cleaned": (True, False),
    "scaled": (True, True),
}
_HISTORY_COLUMNS = ("train_loss_history", "val_loss_history", "val_metric_history")


def _read_problem_tables(
    spark: SparkSession, data_dir: str, *problems: Problem
) -> dict[Problem, DataFrame]:
    return {problem: read_table(spark, data_dir, problem.table) for problem in problems}


def _run_single_experiment(
    spark: SparkSession, data_dir: str, problem: Problem, inputs: int, **options
) -> DataFrame:
    problem.require_width(inputs, "The network")
    (result,) = run_experiments(
        _read_problem_tables(spark, data_dir, problem),
        [Experiment(problem, _BATCH_SIZES[problem])],
        **options,
    )
    columns = (
        "problem_name",
        *SIZE_COLUMNS,
        "epochs_ran",
        "stopped_early",
        *SCORE_COLUMNS,
        *_HISTORY_COLUMNS,
    )
    return records_to_dataframe(spark, [result.record()], columns)


def run_classification_experiment(
    spark: SparkSession,
    data_dir: str,
    inputs: int = 4,
    seed: int = DEFAULT_SEED,
    max_steps: int | None = 14,
) -> DataFrame:
    """Prepare the scans, train a shallow classifier with early stopping, and test its best weights."""
    return _run_single_experiment(
        spark, data_dir, CLASSIFICATION, inputs, seed=seed, max_steps=max_steps
    )


def run_regression_experiment(
    spark: SparkSession,
    data_dir: str,
    inputs: int = 8,
    seed: int = DEFAULT_SEED,
    max_steps: int | None = 14,
) -> DataFrame:
    """Prepare the buildings, train a shallow regressor with early stopping, and test its best weights."""
    return _run_single_experiment(
        spark, data_dir, REGRESSION, inputs, seed=seed, max_steps=max_steps
    )


def scaling_ablation(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    max_steps: int | None = 14,
) -> DataFrame:
    """Measure the effect of preprocessing by running each problem's experiment on raw, cleaned and scaled data."""
    setting_by_experiment = {
        Experiment(
            problem,
            _BATCH_SIZES[problem],
            preprocessing_enabled=clean,
            scale_features=scale,
        ): setting
        for problem in PROBLEMS
        for setting, (clean, scale) in _ABLATION_SETTINGS.items()
    }
    results = run_experiments(
        _read_problem_tables(spark, data_dir, *PROBLEMS),
        list(setting_by_experiment),
        seed,
        max_steps,
    )
    records = [
        result.record() | {"setting": setting_by_experiment[result.experiment]}
        for result in results
    ]
    columns = (
        "problem_name",
        "setting",
        "train_rows",
        "test_rows",
        "epochs_ran",
        "test_metric",
    )
    return records_to_dataframe(spark, records, columns)


def train_per_scanner(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = 50,
    seed: int = DEFAULT_SEED,
    max_steps: int | None = 56,
) -> DataFrame:
    """Train and test a separate classifier for each scanner with enough valid scans."""
    scans_df = read_table(spark, data_dir, CLASSIFICATION.table)
    experiment = Experiment(CLASSIFICATION, batch=16)
    results_df = train_per_source(
        scans_df, "scanner_id", experiment, min_rows, seed, max_steps=max_steps
    )
    return results_df.withColumnRenamed("test_metric", "test_accuracy")


def experiment_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    specs: Mapping[Problem, str] | None = None,
    seed: int = DEFAULT_SEED,
    max_steps: StepBudget = SWEEP_BUDGET,
) -> DataFrame:
    """Train and test the hyperparameter grid in each problem's JSON spec and save the results (48 runs by default).

    All specs are validated before any samples are read. Writes ``summary`` (CSV), ``results`` (a JSON
    array of full run records), the trained ``networks`` and a report on each problem's ``data``,
    overwriting the outputs of any previous sweep.
    """
    specs = specs or {problem: standard_spec(problem) for problem in PROBLEMS}
    folder = output_dir or get_stable_output_folder(spark, "experiment_sweep", data_dir)
    return run_sweep(
        _read_problem_tables(spark, data_dir, *specs), specs, folder, seed, max_steps
    )


def sweep_and_rank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    specs: Mapping[Problem, str] | None = None,
    seed: int = DEFAULT_SEED,
    max_steps: StepBudget = SWEEP_BUDGET,
) -> DataFrame:
    """Run the sweep, analyse its saved results and compare matched runs to find the best optimizer and depth.

    Returns summaries by optimizer and by architecture, per problem and combined, with the
    fastest and the best of each flagged. The stages write to ``sweep``, ``analysis`` and
    ``comparisons``, and share data only through the saved result file.
    """
    folder = output_dir or get_stable_output_folder(spark, "sweep_and_rank", data_dir)
    experiment_sweep(spark, data_dir, f"{folder}/sweep", specs, seed, max_steps)
    results_df = (
        Output(spark, f"{folder}/sweep/results", "text")
        .latest("body string")
        .withColumn("file_id", F.lit(1))
    )
    ranking_df = write_analysis(results_df, f"{folder}/analysis")
    write_comparisons(results_df, f"{folder}/comparisons")
    return ranking_df.drop("file_id")


def sweep_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: str | None = None,
    seed: int = DEFAULT_SEED,
    max_steps: int | None = 32,
) -> DataFrame:
    """Run a sweep on the raw scan CSV files and return each run's scores with data quality counts.

    The default spec compares one and two tanh layers, using momentum and AdaBelief. In addition to the
    sweep outputs, this writes ``bad_lines`` and the exploratory tables for the train split.
    """
    spec = spec or standard_spec(
        CLASSIFICATION,
        {"shallow": [Layer(16, "tanh")], "deep": [Layer(16, "tanh")] * 2},
        optimizers=["momentum", "adabelief"],
        learning_rates=[0.03],
        batch_sizes=[32],
        epochs=30,
        early_stopping=False,
    )
    folder = output_dir or get_stable_output_folder(spark, "sweep_from_csv", data_dir)
    files_df = repartition_small_input(read_table(spark, data_dir, "scan_files"))
    runs_df = sweep_csv_files(files_df, CLASSIFICATION, spec, folder, seed, max_steps)
    counts = {"bad_lines": Output(spark, f"{folder}/bad_lines").latest().count()}
    counts |= (
        Output(spark, f"{folder}/data/classification/row_counts")
        .latest()
        .drop("rows_read")
        .first()
        .asDict()
    )
    score_exprs = (
        "batch_rows",
        "epochs_ran",
        "best_val_loss",
        "test_loss",
        "test_metric AS test_accuracy",
    )
    return runs_df.selectExpr(
        "architecture",
        "optimizer",
        *(f"{count}L AS {name}" for name, count in counts.items()),
        *score_exprs,
    )


def train_and_predict_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: str | None = None,
    seed: int = DEFAULT_SEED,
    max_steps: StepBudget = SWEEP_BUDGET,
) -> DataFrame:
    """Train candidate networks on the buildings and use the best to predict the delivered buildings' heating load.

    The defaults cover both standard architectures and learning rates, using AdaBelief. Selects the lowest
    validation loss, breaking ties by earliest run. Writes the sweep to ``candidates``, the best network and
    its scaler to ``chosen_network``, and its ``predictions`` joined to the actual loads where available.
    """
    spec = spec or standard_spec(REGRESSION, optimizers=["adabelief"], batch_sizes=[16])
    folder = output_dir or get_stable_output_folder(
        spark, "train_and_predict_delivery", data_dir
    )
    runs_df = experiment_sweep(
        spark, data_dir, f"{folder}/candidates", {REGRESSION: spec}, seed, max_steps
    )
    best_run = runs_df.orderBy(F.asc_nulls_last("best_val_loss"), "run_no").first()
    best_network_df = (
        Output(spark, f"{folder}/candidates/networks")
        .latest()
        .filter(F.col("network_id") == best_run.run_no)
    )
    saved_network = get_most_trained_network(
        Output(spark, f"{folder}/chosen_network").publish(best_network_df), REGRESSION
    )

    delivery_dfs = (
        read_table(spark, data_dir, name)
        for name in ("building_features", "building_targets")
    )
    features_df, targets_df = normalize_delivery_columns(*delivery_dfs, REGRESSION)
    predictions_df = features_df.select(
        "row_id",
        *alias_columns(
            {
                "architecture": best_run.architecture,
                "learning_rate": best_run.learning_rate,
            }
        ),
        F.lit(best_run.batch_rows).cast("bigint").alias("batch_rows"),
        all_finite(REGRESSION.features).alias("scored"),
        F.get(network_outputs([saved_network.network], REGRESSION.features), 0).alias(
            "prediction"
        ),
    )
    labels_df = targets_df.groupBy("row_id").agg(
        F.max(finite_or_null(REGRESSION.label)).alias(REGRESSION.label)
    )
    return Output(spark, f"{folder}/predictions").publish(
        predictions_df.join(labels_df, "row_id", "left")
    )
