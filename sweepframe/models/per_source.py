"""A separate model for every data source, when sources differ in size by orders of magnitude.

Most sources are spread over the tasks, and each is split, scaled and trained inside its task,
in step with others of about its size. A source with more than a task's fair share of the rows
never meets in one: it goes to the data-parallel trainer, with many others at a time. Both routes
produce the same model.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from sweepframe.models.batching import batch_multiple, epoch_positions
from sweepframe.models.dense import (
    Means,
    compute_means,
    compute_stacked_sums,
    compute_sums,
)
from sweepframe.models.experiments import Experiment
from sweepframe.models.samples import Samples, to_sample_rows, training_order
from sweepframe.models.scoring import as_matrix
from sweepframe.models.training import Run, finite_or_none, fit, score
from sweepframe.operators.joins import join_lookup, attach_known
from sweepframe.operators.ordering import DEFAULT_SEED, hashed_order
from sweepframe.operators.scaling import (
    CONSTANT_FEATURE_STD,
    fit_scalers,
    standardize_features,
)
from sweepframe.operators.splits import (
    SplitSizes,
    assign_splits,
    compute_class_split_sizes,
)
from sweepframe.problems import Problem
from sweepframe.runtime import (
    materialize,
    materialize_table,
    ship_package,
    create_local_dataframe,
    get_task_count,
    union_all,
)

# A source up to this size is always trained inside a task.
SMALL_SOURCE_ROWS = 20_000
# No task holds a source above this size, whatever its fair share.
MAX_ROWS_IN_TASK = 1_000_000

_LARGE_SOURCES_PER_WAVE = 1000
# The rows in the batches of all the sources that a task updates at once.
_MAX_STACK_ROWS = 1536
_RESULT_SCHEMA = """n bigint, test_rows bigint, batch_rows bigint, epochs_ran int, best_epoch int,
    test_loss double, test_metric double"""


@dataclass(frozen=True)
class _TrainingConfig:
    """The settings that both routes share, and the schema of their results."""

    source: str
    experiment: Experiment
    seed: int
    max_steps: int | None
    schema: StructType

    def new_run(self, sizes: SplitSizes, dataset: int = 0) -> Run:
        multiple = batch_multiple(sizes.train, [self.experiment.batch], self.max_steps)
        return self.experiment.new_run(sizes.train, multiple, dataset, self.seed)


class _SourceState(NamedTuple):
    """A source inside its task: its run, and the scaled features and the labels of each split."""

    name: object
    sizes: SplitSizes
    run: Run
    train: tuple[np.ndarray, np.ndarray]
    val: tuple[np.ndarray, np.ndarray]
    test: tuple[np.ndarray, np.ndarray]

    def scores(self, rows: tuple[np.ndarray, np.ndarray]) -> Means:
        return compute_means(
            compute_sums(self.run.network, self.run.objective, *rows, gradient=False)
        )


def _build_result_row(name: object, sizes: SplitSizes, run: Run, test: Means) -> tuple:
    scores = finite_or_none(test.loss), finite_or_none(test.metric)
    return (
        name,
        sum(sizes),
        sizes.test,
        run.batch_rows,
        run.epochs_ran,
        run.best_epoch,
        *scores,
    )


def _split_and_scale(
    group: pa.Table, problem: Problem
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The features and labels of one source's train, validation and test rows, in the order given."""
    features = as_matrix(group.select(problem.features).columns)
    labels = as_matrix([group[problem.label]])[:, 0]

    strata = labels if problem.class_column else np.zeros_like(labels)
    quotas = compute_class_split_sizes(
        np.unique(strata, return_counts=True)[1].tolist()
    )
    split = np.empty(len(labels), int)
    split[np.lexsort((group["split_draw"].to_numpy(), strata))] = np.repeat(
        [0, 1, 2] * len(quotas), np.ravel(quotas)
    )

    train = features[split == 0]
    constant = train.min(axis=0) == train.max(axis=0)
    mean = np.where(constant, train[0], train.mean(axis=0))
    std = np.where(constant, CONSTANT_FEATURE_STD, train.std(axis=0))
    return [
        ((features[split == part] - mean) / std, labels[split == part])
        for part in range(3)
    ]


def _iter_source_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Each source's rows, from a partition in which every source begins with ``train_place`` 1."""
    pieces = []
    for batch in batches:
        starts = np.flatnonzero(batch["train_place"].to_numpy() == 1)
        for number, (start, stop) in enumerate(pairwise([0, *starts, len(batch)])):
            if number and pieces:
                yield pa.Table.from_batches(pieces)
                pieces = []
            if start < stop:
                pieces.append(batch[start:stop])
    if pieces:
        yield pa.Table.from_batches(pieces)


def _iter_source_stacks(
    groups: Iterable[pa.Table], recipe: _TrainingConfig
) -> Iterator[list[_SourceState]]:
    """Consecutive sources with one batch size, as many as fit a stack and a task's memory."""
    stack, rows = [], 0
    for group in groups:
        splits = _split_and_scale(group, recipe.experiment.problem)
        sizes = SplitSizes(*(len(labels) for _, labels in splits))
        run = recipe.new_run(sizes)
        full = (
            len(stack) * run.batch_rows >= _MAX_STACK_ROWS
            or rows + len(group) > MAX_ROWS_IN_TASK
        )
        if stack and (full or run.batch_rows != stack[0].run.batch_rows):
            yield stack
            stack, rows = [], 0
        stack.append(_SourceState(group[recipe.source][0].as_py(), sizes, run, *splits))
        rows += len(group)
    if stack:
        yield stack


def _epoch_batches(
    sources: Sequence[_SourceState], firsts: np.ndarray, seed: int
) -> list[np.ndarray]:
    """The features, labels and presence of all batches in the next epoch. Each source's begin at its ``firsts``."""
    run = sources[0].run
    rows = firsts[-1] * run.batch_rows
    features = np.zeros((rows, run.network.inputs))
    labels = np.zeros(rows)
    present = np.zeros(rows, bool)
    sizes = {source.sizes.train for source in sources}
    positions = {
        n: epoch_positions(np.arange(n), n, run.epochs_ran, seed) for n in sorted(sizes)
    }
    for source, first in zip(sources, firsts[:-1], strict=True):
        places = first * run.batch_rows + positions[source.sizes.train]
        features[places], labels[places], present[places] = *source.train, True
    return [
        each.reshape(-1, run.batch_rows, *each.shape[1:])
        for each in (features, labels, present)
    ]


def _train_epoch(sources: Sequence[_SourceState], seed: int) -> None:
    """Make every source's first update at once, then the second of those that have one, and so on.

    On a batch of a few rows a NumPy call costs far more than its arithmetic, so the sources share
    the calls. They share nothing else.
    """
    sources = sorted(sources, key=lambda source: -source.sizes.train)
    runs = [source.run for source in sources]
    steps = np.array([run.steps_per_epoch for run in runs])
    firsts = np.concatenate([[0], steps.cumsum()])
    batches = _epoch_batches(sources, firsts, seed)
    w, m, s = (
        np.array([(run.network.weights, run.m, run.s) for run in runs])
        .swapaxes(0, 1)
        .copy()
    )
    done = np.array([[run.steps_done] for run in runs])
    scores = np.zeros((len(runs), 2))
    for step in range(steps[0]):
        due = slice(np.count_nonzero(steps > step))
        rows = (each.take(firsts[due] + step, axis=0) for each in batches)
        totals = compute_stacked_sums(
            runs[0].network._replace(weights=w[due]), runs[0].objective, *rows
        )
        averages = totals / totals[:, :1]
        w[due], m[due], s[due] = runs[0].update(
            w[due], averages[:, 3:], m[due], s[due], done[due] + step + 1
        )
        scores[due] += averages[:, 1:3]
    for run, *state, (loss, metric) in zip(
        runs, w, m, s, (scores / steps[:, None]).tolist(), strict=True
    ):
        run.take_epoch(*state, loss, metric)


def _train_partition(
    recipe: _TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for stack in _iter_source_stacks(_iter_source_groups(batches), recipe):
        with np.errstate(all="ignore"):
            while going := [source for source in stack if source.run.wants_step]:
                _train_epoch(going, recipe.seed)
                for source in going:
                    source.run.record_validation(source.scores(source.val))
            results = [
                _build_result_row(
                    source.name, source.sizes, source.run, source.scores(source.test)
                )
                for source in stack
            ]
        yield pa.record_batch(
            list(map(list, zip(*results, strict=True))),
            schema=to_arrow_schema(recipe.schema),
        )


def _train_in_tasks(rows: DataFrame, recipe: _TrainingConfig) -> DataFrame:
    """Train sources whose rows carry their count as ``source_rows``. Sorting by it puts like sources side by side."""
    key = recipe.experiment.problem.key
    ship_package(rows.sparkSession)
    by_size = ["source_rows", recipe.source]
    in_training = ["train_draw", key]
    return (
        # A fixed count, since adaptive execution would merge partitions that are light in bytes but heavy in work.
        rows.repartition(get_task_count(rows.sparkSession), recipe.source)
        .withColumn("split_draw", hashed_order(key, recipe.seed).draw)
        .withColumn("train_draw", training_order(key, recipe.seed).draw)
        .withColumn(
            "train_place",
            F.row_number().over(Window.partitionBy(*by_size).orderBy(*in_training)),
        )
        .sortWithinPartitions(*by_size, *in_training)
        .mapInArrow(partial(_train_partition, recipe), recipe.schema)
    )


def _train_distributed(
    rows: DataFrame, names: Sequence, recipe: _TrainingConfig
) -> DataFrame:
    problem = recipe.experiment.problem
    rows = attach_known(
        rows,
        [recipe.source],
        {(name,): (number,) for number, name in enumerate(names)},
        "dataset int",
    )
    rows, totals = assign_splits(
        rows, problem.key, problem.class_column, ["dataset"], recipe.seed
    )
    rows = join_lookup(
        rows,
        fit_scalers(rows.where("split = 'train'"), problem.features, ["dataset"]),
        ["dataset"],
    )
    features = standardize_features(
        problem.features, F.col("feature_mean"), F.col("feature_std")
    )
    rows = to_sample_rows(
        rows, problem.key, features, problem.label, F.col("dataset"), F.col("split")
    )

    sizes = [totals[(number,)] for number in range(len(names))]
    runs = [recipe.new_run(size, number) for number, size in enumerate(sizes)]
    step_rows = sum(run.batch_rows for run in runs)
    with Samples.reshuffling(
        rows, sum(map(sum, sizes)), recipe.seed, step_rows
    ) as samples:
        fit(samples, runs)
        tests = score(samples, runs, "test")
    return create_local_dataframe(
        rows.sparkSession,
        map(_build_result_row, names, sizes, runs, tests),
        recipe.schema,
    )


def train_per_source(
    rows: DataFrame,
    source: str,
    experiment: Experiment,
    min_rows: int = 50,
    seed: int = DEFAULT_SEED,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
    max_steps: int | None = None,
) -> DataFrame:
    """Run the experiment on each non-null ``source`` that has at least ``min_rows`` usable rows.

    A source keeps its repeats, and gets its own split and scaler. Its batches have the experiment's
    size, or with ``max_steps`` the least multiple that keeps its epochs within so many updates.
    Returns its sizes, the epochs run, and the restored checkpoint's ``test_loss`` and ``test_metric``.
    """
    if min_rows < 3:
        raise ValueError("A source needs at least three rows, one for each split")
    problem = experiment.problem
    schema = StructType(
        [
            StructField(source, rows.schema[source].dataType),
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )
    recipe = _TrainingConfig(source, experiment, seed, max_steps, schema)
    usable = rows.where(problem.is_usable() & F.isnotnull(source))
    usable = usable.select(source, problem.key, *problem.features, problem.label)

    sources = materialize(
        usable.groupBy(source).count().where(F.col("count") >= min_rows)
    )
    fair_share = (sources.agg(F.sum("count")).first()[0] or 0) // get_task_count(
        rows.sparkSession
    )
    is_large = F.col("count") > min(
        max(fair_share, SMALL_SOURCE_ROWS), max_rows_in_task
    )
    small = sources.where(~is_large).withColumnRenamed("count", "source_rows")
    results = [_train_in_tasks(join_lookup(usable, small, [source]), recipe)]

    if waves := math.ceil(sources.where(is_large).count() / _LARGE_SOURCES_PER_WAVE):
        large = sources.where(is_large).select(
            source, F.pmod(F.xxhash64(source), F.lit(waves)).alias("wave")
        )
        # Stored by wave, so that no wave scans the rows of another.
        stored = materialize_table(
            join_lookup(usable, large, [source]), partition_by=["wave"]
        )
        for wave, names in (
            large.groupBy("wave").agg(F.collect_list(source)).toLocalIterator()
        ):
            results.append(
                _train_distributed(stored.where(F.col("wave") == wave), names, recipe)
            )
    return union_all(results)
