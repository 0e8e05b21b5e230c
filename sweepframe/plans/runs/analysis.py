"""Analysis of completed runs: convergence, early stopping, leaderboards and matched comparisons."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepframe.functions.histories import Tolerance
from sweepframe.functions.levels import GRID_COLUMNS, STANDARD_LEVELS, depth_label
from sweepframe.operators import comparisons, grids, leaderboards, run_facts
from sweepframe.operators.joins import join_lookup
from sweepframe.runtime import materialize, materialize_table
from sweepframe.sources.files import repartition_small_input
from sweepframe.sources.outputs import Output, get_stable_output_folder, write_tables
from sweepframe.sources.specs import get_valid_specs
from sweepframe.sources.tables import read_table


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_records")


def _load_run_facts(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    return run_facts.with_run_facts(_read_runs(spark, data_dir), *tolerance)


def _materialize_ranking_facts(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Checkpoint the columns that a ranking reuses, so the loss histories are scanned only once."""
    facts_df = _load_run_facts(spark, data_dir, tolerance)
    return materialize(
        facts_df.select("run_id", "sweep_id", "problem_name", "best_val_loss", *columns)
    )


def run_metrics(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Derive each run's final losses, best validation epoch and convergence epoch from its loss histories."""
    metric_cols = (
        "epochs_ran",
        "final_train_loss",
        "final_val_loss",
        "best_val_loss",
        "best_epoch",
        "band",
    )
    return _load_run_facts(spark, data_dir, tolerance).select(
        "run_id", *metric_cols, "convergence_epoch"
    )


def loss_curves(
    spark: SparkSession, data_dir: str, problem_name: str | None = "classification"
) -> DataFrame:
    """Return train and validation loss per run and epoch for ``problem_name``, or for all problems if None."""
    return run_facts.curves(
        run_facts.filter_by_problem(_read_runs(spark, data_dir), problem_name),
        ["run_id"],
    )


def approx_loss_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each optimizer's typical validation curve with a 10th to 90th percentile band (1% rank error)."""
    return run_facts.loss_bands(
        _read_runs(spark, data_dir), ["problem_name", "optimizer"]
    )


def normalize_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each run's best validation loss to [0, 1] within its sweep and problem."""
    return leaderboards.with_normalized_loss(
        _materialize_ranking_facts(spark, data_dir), ["sweep_id"]
    )


def early_stop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on each loss history to get the stop epoch, retained checkpoint and overfitting flag."""
    return run_facts.replay_early_stopping(_read_runs(spark, data_dir), ["run_id"])


def stopping_rule_tradeoff(
    spark: SparkSession,
    data_dir: str,
    patiences: Sequence[int] = (3, 5, 10),
    min_deltas: Sequence[float] = (0.0, 0.0001, 0.001),
    guards: Sequence[int] = (0, 20),
) -> DataFrame:
    """Compare early-stopping settings by epochs saved and loss increase, on runs trained without early stopping."""
    full_runs_df = repartition_small_input(_read_runs(spark, data_dir)).filter(
        "NOT early_stopping"
    )
    return run_facts.compare_stopping_rules(full_runs_df, patiences, min_deltas, guards)


def run_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report divergence, stalls, early stops and wasted epochs by problem, optimizer and learning rate."""
    return run_facts.failure_rates(
        _read_runs(spark, data_dir), ["problem_name", "optimizer", "learning_rate"]
    )


def task_summary(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Summarise every sweep and problem by its standard optimizers and architectures, in display order."""
    standard_levels_df = leaderboards.explode_factors(
        _load_run_facts(spark, data_dir, tolerance)
    ).filter("position IS NOT NULL")
    group_cols = ["sweep_id", "problem_name", "factor", "group_name", "position"]
    return leaderboards.summarize_runs(
        standard_levels_df, group_cols, "best_val_loss"
    ).withColumnRenamed("avg_loss", "avg_best_val_loss")


def combined_summary(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Build one leaderboard of optimizers and architectures over all sweeps and both problems."""
    facts_df = _materialize_ranking_facts(
        spark,
        data_dir,
        "convergence_epoch",
        *leaderboards.RANKED_FACTORS,
        tolerance=tolerance,
    )
    levels_df = leaderboards.explode_factors(
        leaderboards.with_normalized_loss(facts_df, ["sweep_id"])
    )
    summary_df = leaderboards.summarize_runs(
        levels_df, ["factor", "group_name"], "normalized_loss"
    )
    return summary_df.withColumnRenamed("avg_loss", "avg_normalized_best_val_loss")


def _find_sweep_winners(
    spark: SparkSession, data_dir: str, factor: str, tolerance: Tolerance
) -> DataFrame:
    facts_df = _materialize_ranking_facts(
        spark, data_dir, "convergence_epoch", factor, tolerance=tolerance
    )
    return leaderboards.find_best_levels(facts_df, ["sweep_id"], factor, "run_id")


def best_optimizer(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return each sweep's fastest-converging optimizer and the one with the best normalised loss."""
    return _find_sweep_winners(spark, data_dir, "optimizer", tolerance).selectExpr(
        "sweep_id",
        "fastest.name AS fastest_optimizer",
        "fastest.average AS fastest_avg_epoch",
        "best.name AS best_optimizer",
        "best.average AS best_avg_loss",
    )


def depth_effect(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return each sweep's faster-converging architecture, its lower-loss architecture, and whether they match."""
    faster = depth_label(F.col("fastest.name"))
    better = depth_label(F.col("best.name"))
    return _find_sweep_winners(spark, data_dir, "architecture", tolerance).select(
        "sweep_id",
        faster.alias("faster_architecture"),
        better.alias("better_architecture"),
        (faster == better).alias("same_winner"),
    )


def top_runs(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the top ``places`` runs per sweep and problem by validation loss, with their test metric.

    Spark applies the top-N limit within each task before the shuffle, so a large sweep causes no skew.
    """
    rank_window = Window.partitionBy("sweep_id", "problem_name").orderBy(
        F.asc_nulls_last("best_val_loss"), "run_id"
    )
    return (
        _load_run_facts(spark, data_dir)
        .withColumn("place", F.row_number().over(rank_window))
        .filter((F.col("place") <= places) & F.isnotnull("best_val_loss"))
        .select(
            "sweep_id",
            "problem_name",
            "place",
            "run_id",
            *STANDARD_LEVELS,
            "best_val_loss",
            "test_metric",
        )
    )


def _build_standard_lineups(
    spark: SparkSession,
    data_dir: str,
    factor: str,
    output_dir: str | None,
    tolerance: Tolerance,
) -> DataFrame:
    """Match runs across a factor's standard levels, writing settings with an unexpected run count to ``mismatches``."""
    lineups = materialize(
        comparisons.build_lineups(
            _load_run_facts(spark, data_dir, tolerance), factor, STANDARD_LEVELS[factor]
        )
    )
    folder = output_dir or get_stable_output_folder(
        spark, f"matched_{factor}", data_dir
    )
    Output(spark, f"{folder}/mismatches").write(comparisons.find_mismatches(lineups))
    return lineups


def _compare_run_pairs(
    lineups: DataFrame, first_label: str, second_label: str
) -> DataFrame:
    run_id_cols = {
        f"{label.lower()}_run_id": F.get("runs", index).run_id
        for index, label in enumerate((first_label, second_label))
    }
    return comparisons.compare_pairs(
        lineups.withColumns(run_id_cols), first_label, second_label
    ).drop("runs")


def matched_optimizers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Compare the three optimizers with all other factors fixed. Incomplete settings go to ``mismatches``."""
    metric_cols = (
        "epochs_ran",
        "final_train_loss",
        "final_val_loss",
        "convergence_epoch",
    )
    optimizer = F.element_at(
        F.lit(list(STANDARD_LEVELS["optimizer"])), F.col("position")
    )
    lineups = _build_standard_lineups(
        spark, data_dir, "optimizer", output_dir, tolerance
    )
    runs_df = comparisons.explode_matched_runs(lineups).withColumn(
        "optimizer", optimizer
    )
    return runs_df.select("run_id", "sweep_id", *GRID_COLUMNS, "position", *metric_cols)


def matched_depths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Compare architectures A1 and A2 with all other factors fixed. Incomplete settings go to ``mismatches``."""
    return _compare_run_pairs(
        _build_standard_lineups(spark, data_dir, "architecture", output_dir, tolerance),
        "A1",
        "A2",
    )


def matched_learning_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Compare learning rates 0.1 and 0.001 with all other factors fixed. Incomplete settings go to ``mismatches``."""
    return _compare_run_pairs(
        _build_standard_lineups(
            spark, data_dir, "learning_rate", output_dir, tolerance
        ),
        "high",
        "low",
    )


def factor_win_rates(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Compute pairwise win rates for optimizer, depth, learning rate and batch size, with all other factors fixed."""
    return comparisons.compute_win_rates(_load_run_facts(spark, data_dir, tolerance))


def spec_comparisons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: Sequence[str] = ("optimizer", "architecture", "learning_rate"),
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Compare each valid spec's factor levels in every setting it defines, using the runs of its sweep.

    Also writes ``verdicts`` with their settings and metrics, ``loss_curves`` for the compared runs,
    and ``mismatches`` for settings with a missing or duplicate run.
    """
    folder = output_dir or get_stable_output_folder(spark, "spec_comparisons", data_dir)
    requests_df = grids.explode_requested_levels(
        get_valid_specs(
            repartition_small_input(read_table(spark, data_dir, "spec_files"))
        ),
        factors,
    )
    lineups = materialize_table(
        comparisons.build_requested_lineups(
            _load_run_facts(spark, data_dir, tolerance), requests_df, ["spec_id"]
        )
    )
    matched_df = comparisons.explode_matched_runs(lineups)
    level_exprs = (
        F.when(F.col("factor") == name, F.col("runs")[name].cast("array<string>"))
        for name in factors
    )
    levels = F.coalesce(*level_exprs)
    histories_df = join_lookup(
        _read_runs(spark, data_dir), matched_df.select("run_id").distinct(), ["run_id"]
    )
    tables = {
        "verdicts": comparisons.build_detailed_verdicts(
            lineups.withColumn("levels", levels)
        ),
        "loss_curves": run_facts.curves(histories_df, ["run_id"]),
        "mismatches": comparisons.find_mismatches(lineups),
    }
    write_tables(spark, folder, tables)
    metric_cols = (
        "epochs_ran",
        *comparisons.CRITERIA,
        "is_fastest",
        "lowest_train",
        "lowest_val",
    )
    return matched_df.select(
        "spec_id",
        "factor",
        "run_id",
        "position",
        "sweep_id",
        *GRID_COLUMNS,
        *metric_cols,
    )


def convergence_sensitivity(
    spark: SparkSession,
    data_dir: str,
    relative_tolerances: Sequence[float] = (0.001, 0.01, 0.05),
    absolute_floors: Sequence[float] = (0.0001, 0.01),
) -> DataFrame:
    """Show whether each sweep's fastest optimizer and architecture stay the same under other convergence tolerances."""
    tolerances = [
        Tolerance(*pair) for pair in product(relative_tolerances, absolute_floors)
    ]
    return leaderboards.find_fastest_by_tolerance(
        repartition_small_input(_read_runs(spark, data_dir)), tolerances
    )
