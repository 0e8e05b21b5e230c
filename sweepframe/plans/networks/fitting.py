"""Training jobs that start from saved networks and their scalers and use all valid rows."""

import math
from collections.abc import Sequence
from itertools import product, takewhile

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.functions.levels import STANDARD_LEVELS
from sweepframe.models.batching import preassigned
from sweepframe.models.catalog import (
    SavedNetwork,
    map_networks,
    networks_to_df,
    explode_weights,
)
from sweepframe.models.dense import OBJECTIVES, Objective, get_objective_by_loss
from sweepframe.models.samples import Samples, to_sample_rows
from sweepframe.models.training import EarlyStopping, Run, finite_or_none, fit, score
from sweepframe.models.updates import UpdateRule, get_update_rule
from sweepframe.operators.cleaning import join_targets
from sweepframe.operators.ordering import DEFAULT_SEED
from sweepframe.operators.splits import assign_reproducible_batches
from sweepframe.problems import CLASSIFICATION, PROBLEMS, REGRESSION, Problem
from sweepframe.runtime import create_local_dataframe, union_all
from sweepframe.sources.files import repartition_small_input
from sweepframe.sources.outputs import Output, get_unique_output_folder
from sweepframe.sources.tables import SCHEMAS, read_table

OPTIMIZERS = STANDARD_LEVELS["optimizer"]
# A run has diverged once its loss exceeds this threshold.
DIVERGENCE_THRESHOLD = 1e12

HUBER = Objective(
    loss=lambda output, label: np.where(
        (abs_error := np.abs(output - label)) <= 1,
        abs_error * abs_error / 2,
        abs_error - 0.5,
    ),
    slope=lambda output, label: np.clip(output - label, -1.0, 1.0),
    metric=OBJECTIVES["regression"].metric,
)


def _sgd_with_weight_decay(w, g, m, s, t):
    return 0.999 * w - 0.05 * g, m, s


def _select_valid_samples(
    df: DataFrame, problem: Problem, **sample_options
) -> DataFrame:
    valid_df = df.filter(problem.is_usable())
    return to_sample_rows(
        valid_df,
        problem.key,
        problem.features,
        problem.label,
        PROBLEMS.index(problem),
        **sample_options,
    )


def _load_all_samples(
    spark: SparkSession, data_dir: str, problems: Sequence[Problem]
) -> Samples:
    tables = {
        problem: read_table(spark, data_dir, problem.table) for problem in problems
    }
    samples_df = union_all(
        _select_valid_samples(table, problem) for problem, table in tables.items()
    )
    return Samples(samples_df, sum(table.count() for table in tables.values()))


def _read_untrained_networks(
    spark: SparkSession, data_dir: str, problems: Sequence[Problem]
) -> DataFrame:
    problem_names = [problem.name for problem in problems]
    return (
        read_table(spark, data_dir, "networks")
        .filter(F.col("problem_name").isin(problem_names))
        .filter("steps_done = 0")
    )


def _restore_run(
    saved_network: SavedNetwork,
    update: UpdateRule,
    epochs: int,
    objective: Objective | None = None,
    **run_options,
) -> Run:
    dataset_index = [problem.name for problem in PROBLEMS].index(
        saved_network.problem_name
    )
    problem = PROBLEMS[dataset_index]
    problem.require_width(
        saved_network.network.inputs, f"Network {saved_network.network_id}"
    )
    optimizer_state = {
        "m": saved_network.m,
        "s": saved_network.s,
        "steps_done": saved_network.steps_done,
    }
    return Run(
        saved_network.network,
        objective or OBJECTIVES[problem.task],
        update,
        epochs,
        dataset_index,
        **optimizer_state,
        **run_options,
    )


def full_batch_grid(
    spark: SparkSession,
    data_dir: str,
    rates: Sequence[float] = STANDARD_LEVELS["learning_rate"],
    epochs: int = 20,
) -> DataFrame:
    """Run full-batch training for every untrained network, optimizer and learning rate to compare loss curves.

    ``train_loss`` is the loss before the epoch's single update, and is null once the run has diverged.
    """

    def train_networks(saved_networks: list[SavedNetwork]) -> DataFrame:
        grid = list(product(saved_networks, OPTIMIZERS, rates))
        runs = [
            _restore_run(
                saved_network,
                get_update_rule(optimizer, rate),
                epochs,
                max_loss=DIVERGENCE_THRESHOLD,
            )
            for saved_network, optimizer, rate in grid
        ]
        fit(samples, runs)
        rows = []
        for (saved_network, optimizer, rate), run in zip(grid, runs, strict=True):
            valid_losses = list(
                takewhile(lambda loss: loss <= DIVERGENCE_THRESHOLD, run.train_losses)
            )
            losses = valid_losses + [None] * (epochs - len(valid_losses))
            rows += [
                (saved_network.network_id, optimizer, rate, epoch, loss)
                for epoch, loss in enumerate(losses, 1)
            ]
        schema = "network_id bigint, optimizer string, learning_rate double, epoch int, train_loss double"
        return create_local_dataframe(spark, rows, schema)

    with _load_all_samples(spark, data_dir, PROBLEMS) as samples:
        return map_networks(
            _read_untrained_networks(spark, data_dir, PROBLEMS), train_networks
        )


def minibatch_fit(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 5,
    batch_percent: int = 15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the untrained classifiers with AdaBelief on mini-batches that are reproducible across environments.

    Each epoch orders the scans by the MD5 of ``seed:epoch:row_id``. ``train_loss`` is the unweighted
    mean of its batch losses, and ``end_loss`` is the loss over all scans at the end of the epoch.
    """
    scans_df = repartition_small_input(
        read_table(spark, data_dir, CLASSIFICATION.table)
    ).filter(CLASSIFICATION.is_usable())
    row_count = scans_df.count()
    batch_rows = max(1, math.ceil(row_count * batch_percent / 100))
    batched_df = assign_reproducible_batches(
        scans_df, CLASSIFICATION.key, row_count, epochs, batch_rows, seed
    )

    def train_networks(saved_networks: list[SavedNetwork]) -> DataFrame:
        run_options = {
            "train_rows": row_count,
            "batch_rows": batch_rows,
            "validate_on": "train",
        }
        runs = [
            _restore_run(
                saved_network,
                get_update_rule("adabelief", 0.001),
                epochs,
                **run_options,
            )
            for saved_network in saved_networks
        ]
        fit(samples, runs)
        rows = [
            (
                saved_network.network_id,
                epoch,
                math.ceil(row_count / batch_rows),
                *map(finite_or_none, losses),
            )
            for saved_network, run in zip(saved_networks, runs, strict=True)
            for epoch, losses in enumerate(
                zip(run.train_losses, run.val_losses, strict=True), 1
            )
        ]
        return create_local_dataframe(
            spark,
            rows,
            "network_id bigint, epoch int, batches int, train_loss double, end_loss double",
        )

    samples_df = _select_valid_samples(
        batched_df, CLASSIFICATION, order=F.col("batch_by_epoch")
    )
    with Samples(samples_df, row_count, preassigned) as samples:
        return map_networks(
            _read_untrained_networks(spark, data_dir, [CLASSIFICATION]), train_networks
        )


def early_stopping_fit(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.1,
    epochs: int = 100,
    stopping: EarlyStopping | None = None,
) -> DataFrame:
    """Train the untrained regression networks on the buildings with early stopping, validating on the delivered data.

    Each run restores the weights from its best epoch and is then scored on the train and validation sets.
    """
    buildings_df, features_df, targets_df = (
        read_table(spark, data_dir, name)
        for name in (REGRESSION.table, "building_features", "building_targets")
    )
    val_df = join_targets(features_df, targets_df, REGRESSION)
    samples_df = _select_valid_samples(buildings_df, REGRESSION).unionByName(
        _select_valid_samples(val_df, REGRESSION, split="val")
    )

    def train_and_evaluate(saved_networks: list[SavedNetwork]) -> DataFrame:
        grid = list(product(saved_networks, OPTIMIZERS))
        run_options = {"validate_on": "val", "stopping": stopping or EarlyStopping()}
        runs = [
            _restore_run(
                saved_network, get_update_rule(optimizer, rate), epochs, **run_options
            )
            for saved_network, optimizer in grid
        ]
        fit(samples, runs)
        scored_runs = zip(
            grid,
            runs,
            score(samples, runs, "val"),
            score(samples, runs, "train"),
            strict=True,
        )
        results = [
            (
                saved_network.network_id,
                optimizer,
                run.epochs_ran,
                run.epochs_ran < epochs,
                run.best_epoch,
                run.best_val_loss,
            )
            + (
                (val_score.metric, finite_or_none(train_score.loss))
                if run.best_epoch
                else (None, None)
            )
            for (saved_network, optimizer), run, val_score, train_score in scored_runs
        ]
        schema = """network_id bigint, optimizer string, epochs_ran int, stopped_early boolean, best_epoch int,
            best_val_loss double, restored_val_mae double, restored_train_loss double"""
        return create_local_dataframe(spark, results, schema)

    with Samples(samples_df, buildings_df.count() + features_df.count()) as samples:
        return map_networks(
            _read_untrained_networks(spark, data_dir, [REGRESSION]), train_and_evaluate
        )


def _resume_training(
    samples: Samples, table: Output, target_updates: int, update_rule: UpdateRule
) -> None:
    """Train from the latest checkpoint up to ``target_updates``. Table versions are numbered by updates applied."""
    completed_updates = max(table.versions())

    def train_networks(saved_networks: list[SavedNetwork]) -> DataFrame:
        runs = [
            _restore_run(saved_network, update_rule, target_updates - completed_updates)
            for saved_network in saved_networks
        ]
        fit(samples, runs)
        updated_networks = (
            saved_network._replace(
                network=run.network, m=run.m, s=run.s, steps_done=run.steps_done
            )
            for saved_network, run in zip(saved_networks, runs, strict=True)
        )
        return networks_to_df(table.spark, updated_networks)

    if completed_updates < target_updates:
        table.write(
            map_networks(table.latest(SCHEMAS["networks"]), train_networks),
            version=target_updates,
        )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    updates: int = 10,
    save_every: int = 5,
) -> DataFrame:
    """Apply additional AdaBelief updates to every trained network, checkpointing to recover from interruptions.

    Every ``save_every`` updates, the job checkpoints weights, optimizer state and step count to the
    ``networks`` table, discards its in-memory state and reloads from that table. Rerunning with the same
    ``output_dir`` resumes from the latest checkpoint, so each update is applied exactly once.
    """
    table = Output(
        spark,
        f"{output_dir or get_unique_output_folder(spark, 'resume_training')}/networks",
    )
    table.write(
        read_table(spark, data_dir, "networks").filter("steps_done > 0"), version=0
    )
    with _load_all_samples(spark, data_dir, PROBLEMS) as samples:
        for target_updates in (*range(save_every, updates, save_every), updates):
            _resume_training(
                samples, table, target_updates, get_update_rule("adabelief", 0.001)
            )
    weights_df = explode_weights(table.latest(SCHEMAS["networks"]))
    return weights_df.select(
        "network_id", "layer", "i", "j", "w", F.col("steps_done").alias("t")
    )


def custom_loss_fit(
    spark: SparkSession,
    data_dir: str,
    objective: Objective | str = HUBER,
    update: UpdateRule = _sgd_with_weight_decay,
    epochs: int = 15,
) -> DataFrame:
    """Train the untrained regression networks with a custom loss and update rule.

    Defaults to Huber loss, which is less sensitive to outliers, and gradient descent with weight decay.
    A built-in loss can be specified by name. Each epoch reports the loss and mean absolute error
    measured before its update.
    """
    base_objective = (
        get_objective_by_loss(objective) if isinstance(objective, str) else objective
    )
    objective_with_mae = base_objective._replace(metric=OBJECTIVES["regression"].metric)

    def train_networks(saved_networks: list[SavedNetwork]) -> DataFrame:
        runs = [
            _restore_run(saved_network, update, epochs, objective_with_mae)
            for saved_network in saved_networks
        ]
        fit(samples, runs)
        rows = [
            (saved_network.network_id, epoch, *map(finite_or_none, scores))
            for saved_network, run in zip(saved_networks, runs, strict=True)
            for epoch, scores in enumerate(
                zip(run.train_losses, run.train_metrics, strict=True), 1
            )
        ]
        return create_local_dataframe(
            spark,
            rows,
            "network_id bigint, epoch int, train_loss double, train_mae double",
        )

    with _load_all_samples(spark, data_dir, [REGRESSION]) as samples:
        return map_networks(
            _read_untrained_networks(spark, data_dir, [REGRESSION]), train_networks
        )
