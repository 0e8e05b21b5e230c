"""Run experiments end to end: prepare data, train with early stopping, restore the best weights and evaluate."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sweepframe.functions.levels import STANDARD_LEVELS
from sweepframe.functions.losses import LOSS_NAMES
from sweepframe.models.batching import StepBudget, batch_multiple
from sweepframe.models.catalog import SavedNetwork
from sweepframe.models.dense import OBJECTIVES, Layer, Means, Network, init_network
from sweepframe.models.samples import Samples, to_sample_rows
from sweepframe.models.training import EarlyStopping, Run, fit, score
from sweepframe.models.updates import get_update_rule
from sweepframe.operators.grids import expand_grid
from sweepframe.operators.ordering import DEFAULT_SEED
from sweepframe.operators.preparation import PreparedDataset, prepare
from sweepframe.problems import Problem
from sweepframe.runtime import (
    collect_bounded,
    materialize,
    create_local_dataframe,
    run_concurrently,
    union_all,
)
from sweepframe.sources.specs import parse_specs

MAX_GRID_POINTS = 100_000

# Hidden layers for each standard architecture, and the output layer for each task type.
HIDDEN_LAYERS = {"A1": (Layer(32, "sigmoid"),), "A2": (Layer(32, "relu"),) * 3}
OUTPUT_LAYER = {"classification": Layer(1, "sigmoid"), "regression": Layer(1, "linear")}


def standard_layers(architecture: str, task: str) -> tuple[Layer, ...]:
    """Return the hidden and output layers of ``A1`` or ``A2`` for a task type."""
    if architecture not in HIDDEN_LAYERS:
        raise ValueError(
            f"Architecture {architecture!r} is not among {sorted(HIDDEN_LAYERS)}, so it needs its layers"
        )
    return (*HIDDEN_LAYERS[architecture], OUTPUT_LAYER[task])


@dataclass(frozen=True)
class Experiment:
    """Configuration for one grid point. Non-standard architectures require ``layers``.

    Features are scaled only if both ``preprocessing_enabled`` and ``scale_features`` are true.
    """

    problem: Problem
    batch: int
    architecture: str = "A1"
    optimizer: str = "adabelief"
    learning_rate: float = 0.1
    layers: tuple[Layer, ...] | None = None
    epochs: int = 100
    early_stopping: bool = True
    stopping: EarlyStopping = EarlyStopping()
    preprocessing_enabled: bool = True
    scale_features: bool = True

    def __post_init__(self):
        if self.batch is None or self.batch < 1:
            raise ValueError("A batch size must be an integer from 1")
        if self.learning_rate is None:
            raise ValueError("A learning rate must be a number")
        # Fail fast: building a run validates the layers and optimizer before any table is read.
        self.new_run(train_rows=0)

    @property
    def grid_point(self) -> tuple:
        """The problem's name, the architecture, the optimizer, the learning rate and the batch size."""
        return (
            self.problem.name,
            self.architecture,
            self.optimizer,
            self.learning_rate,
            self.batch,
        )

    def new_run(
        self,
        train_rows: int,
        batch_multiplier: int = 1,
        dataset: int = 0,
        seed: int = DEFAULT_SEED,
    ) -> Run:
        """Create a run with the batch size scaled by ``batch_multiplier``. Raises on unknown names."""
        layers = self.layers or standard_layers(self.architecture, self.problem.task)
        return Run(
            init_network(len(self.problem.features), layers, seed),
            OBJECTIVES[self.problem.task],
            get_update_rule(self.optimizer, self.learning_rate),
            self.epochs,
            dataset=dataset,
            train_rows=train_rows,
            batch_rows=self.batch * batch_multiplier,
            validate_on="val",
            stopping=self.stopping if self.early_stopping else None,
        )


@dataclass(frozen=True)
class ExperimentResult:
    """A completed experiment with its prepared dataset and test scores."""

    experiment: Experiment
    data: PreparedDataset
    run: Run
    test: Means

    def record(self) -> dict:
        """Return the full run record, including train and test row counts and the effective batch size."""
        experiment, run = self.experiment, self.run
        return {
            "problem_name": experiment.problem.name,
            "architecture": experiment.architecture,
            "optimizer": experiment.optimizer,
            "learning_rate": experiment.learning_rate,
            "batch": experiment.batch,
            "epochs": experiment.epochs,
            "early_stopping": experiment.early_stopping,
            "patience": experiment.stopping.patience,
            "min_delta": experiment.stopping.min_delta,
            "min_epochs_before_early_stop": experiment.stopping.guard,
            "epochs_ran": run.epochs_ran,
            "stopped_early": run.epochs_ran < experiment.epochs,
            "best_epoch": run.best_epoch,
            "best_val_loss": run.best_val_loss,
            "test_loss": self.test.loss,
            "test_metric": self.test.metric,
            "train_loss_history": run.train_losses,
            "val_loss_history": run.val_losses,
            "val_metric_history": run.val_metrics,
            "preprocessing_enabled": experiment.preprocessing_enabled,
            "scale_features": experiment.scale_features,
            "train_rows": self.data.sizes.train,
            "test_rows": self.data.sizes.test,
            "batch_rows": run.batch_rows,
        }

    def saved_network(self, network_id: int) -> SavedNetwork:
        """Return the evaluated weights, scaler and optimizer state for scoring or resuming training."""
        run, experiment = self.run, self.experiment
        return SavedNetwork(
            network_id,
            experiment.problem.name,
            experiment.architecture,
            run.steps_done,
            run.network,
            run.m,
            run.s,
        )


def _with_scaler(network: Network, scaler: Row) -> Network:
    mean, std = (
        np.array(values, float) for values in (scaler.feature_mean, scaler.feature_std)
    )
    return network._replace(feature_mean=mean, feature_std=std)


def run_experiments(
    tables: Mapping[Problem, DataFrame],
    experiments: Sequence[Experiment],
    seed: int = DEFAULT_SEED,
    max_steps: StepBudget = None,
) -> list[ExperimentResult]:
    """Train and evaluate all experiments concurrently, each on its problem's table.

    Each table is prepared once per preprocessing setting. Runs with that setting share the split and
    row order, and runs with the same architecture share initial weights, so results are comparable.
    Batch sizes are used as configured unless ``max_steps`` is set. In that case, all batch sizes for a
    problem are scaled by the smallest integer factor that keeps an epoch within the step budget.
    """
    spark = next(iter(tables.values())).sparkSession
    dataset_keys = list(
        dict.fromkeys((exp.problem, exp.preprocessing_enabled) for exp in experiments)
    )
    datasets = run_concurrently(
        spark,
        [
            partial(prepare, tables[problem], problem, preprocess, seed)
            for problem, preprocess in dataset_keys
        ],
    )

    multipliers = dict.fromkeys(tables, 1)
    for dataset in datasets:
        batch_sizes = {
            exp.batch for exp in experiments if exp.problem == dataset.problem
        }
        multipliers[dataset.problem] = max(
            multipliers[dataset.problem],
            batch_multiple(dataset.sizes.train, batch_sizes, max_steps),
        )

    runs = []
    for experiment in experiments:
        dataset_id = dataset_keys.index(
            (experiment.problem, experiment.preprocessing_enabled)
        )
        run = experiment.new_run(
            datasets[dataset_id].sizes.train,
            multipliers[experiment.problem],
            dataset_id,
            seed,
        )
        if experiment.preprocessing_enabled and experiment.scale_features:
            run.network = _with_scaler(run.network, datasets[dataset_id].scaler)
        runs.append(run)

    samples_df = union_all(
        to_sample_rows(
            dataset.rows,
            dataset.problem.key,
            dataset.problem.features,
            dataset.problem.label,
            dataset_id,
            F.col("split"),
        )
        for dataset_id, dataset in enumerate(datasets)
    )
    rows_per_step = sum(run.batch_rows for run in runs)
    with Samples.reshuffling(
        samples_df, sum(sum(dataset.sizes) for dataset in datasets), seed, rows_per_step
    ) as samples:
        fit(samples, runs)
        test_scores = score(samples, runs, "test")
    return [
        ExperimentResult(experiment, datasets[run.dataset], run, test_score)
        for experiment, run, test_score in zip(
            experiments, runs, test_scores, strict=True
        )
    ]


def standard_spec(
    problem: Problem,
    hidden_layers: Mapping[str, Sequence[Layer]] = HIDDEN_LAYERS,
    **overrides,
) -> str:
    """Build the JSON spec for the standard 24-run grid.

    ``hidden_layers`` replaces the default architectures, and ``overrides`` is merged into the ``experiments`` block.
    """
    stopping = EarlyStopping()
    architectures = {
        name: [
            {"type": "dense", **layer._asdict()}
            for layer in (*layers, OUTPUT_LAYER[problem.task])
        ]
        for name, layers in hidden_layers.items()
    }
    experiments = {
        "optimizers": STANDARD_LEVELS["optimizer"],
        "learning_rates": STANDARD_LEVELS["learning_rate"],
        "batch_sizes": STANDARD_LEVELS["batch"],
        "epochs": Experiment.epochs,
        "early_stopping": True,
        "patience": stopping.patience,
        "min_delta": stopping.min_delta,
        "min_epochs_before_early_stop": stopping.guard,
    }
    spec = {
        "task_type": problem.task,
        "input_dimension": len(problem.features),
        "loss": LOSS_NAMES[problem.task][0],
        "preprocessing": {"enabled": True, "scale_features": True},
        "architectures": architectures,
        "experiments": experiments | overrides,
    }
    return json.dumps(spec, indent=2)


def experiments_from_specs(
    spark: SparkSession, specs: Mapping[Problem, str]
) -> list[Experiment]:
    """Validate one JSON spec per problem and return the experiments in grid order. Raises if any spec is invalid."""
    problems = list(specs)
    specs_df = materialize(
        parse_specs(
            create_local_dataframe(
                spark, enumerate(specs.values()), "spec_id int, body string"
            )
        )
    )
    for spec in specs_df.select(
        "spec_id", "reason", "task_type", "input_dimension"
    ).collect():
        problem = problems[spec.spec_id]
        if spec.reason:
            raise ValueError(f"The spec for {problem.name} is invalid: {spec.reason}")
        if spec.task_type != problem.task:
            raise ValueError(
                f"The spec for {problem.name} is meant for a {spec.task_type} task"
            )
        problem.require_width(spec.input_dimension, "The spec")

    points = collect_bounded(
        expand_grid(specs_df), MAX_GRID_POINTS, "grid points in one sweep"
    )
    return [
        Experiment(
            problems[point.spec_id],
            batch=point.batch,
            architecture=point.architecture,
            optimizer=point.optimizer,
            learning_rate=point.learning_rate,
            layers=tuple(
                Layer(layer.units, layer.activation) for layer in point.layers
            ),
            epochs=point.epochs,
            early_stopping=point.early_stopping,
            stopping=EarlyStopping(point.patience, point.min_delta, point.guard),
            preprocessing_enabled=point.preprocessing_enabled,
            scale_features=point.scale_features,
        )
        for point in sorted(points, key=lambda point: (point.spec_id, point.run_no))
    ]
