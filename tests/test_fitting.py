"""Tests that distributed training matches a single-process reference implementation."""

import hashlib
import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from pyspark import TaskContext

from sweepframe.models import catalog, samples
from sweepframe.models.dense import OBJECTIVES, Layer, Means, init_network
from sweepframe.models.training import EarlyStopping, Run
from sweepframe.models.updates import get_update_rule
from sweepframe.plans.networks import fitting
from sweepframe.problems import CLASSIFICATION, PROBLEMS, REGRESSION
from sweepframe.sources.outputs import Output
from tests.helpers import NAN, assert_same_rows, load_table, to_tuples
from tests.plain_networks import ReferenceNetwork, get_valid_samples

pytestmark = pytest.mark.filterwarnings("ignore::RuntimeWarning")


@pytest.fixture(params=["tiny", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def load_saved_networks(data_dir, problem, trained=False):
    rows = load_table(data_dir, "networks")
    return [
        row
        for row in rows
        if row["problem_name"] == problem.name and bool(row["steps_done"]) == trained
    ]


def test_full_batch_grid(spark, tables):
    expected = []
    for problem in PROBLEMS:
        _, x, y = get_valid_samples(load_table(tables, problem.table), problem)
        for row, optimizer, lr in product(
            load_saved_networks(tables, problem), fitting.OPTIMIZERS, (0.1, 0.001)
        ):
            net, diverged = ReferenceNetwork(row), False
            for epoch in range(1, 21):
                loss = net.scores(x, y)[0]
                diverged = diverged or not loss <= 1e12
                expected.append(
                    (net.id, optimizer, lr, epoch, None if diverged else loss)
                )
                net.step(x, y, optimizer, lr)
    assert_same_rows(fitting.full_batch_grid(spark, tables), expected, rel=1e-7)


def test_diverged_run_has_null_losses_and_does_not_affect_other_runs(spark, awkward):
    combined_df = fitting.full_batch_grid(spark, awkward, rates=(1e9, 0.001), epochs=5)
    baseline_df = fitting.full_batch_grid(spark, awkward, rates=(0.001,), epochs=5)
    assert (
        combined_df.filter(
            "learning_rate > 1 AND epoch = 5 AND train_loss IS NULL"
        ).count()
        > 0
    )
    assert_same_rows(combined_df.filter("learning_rate < 1"), baseline_df)


def test_minibatches_follow_md5_order(spark, tables):
    rows, x, y = get_valid_samples(
        load_table(tables, CLASSIFICATION.table), CLASSIFICATION
    )
    batch_size = math.ceil(3 * len(rows) / 20)
    expected = []
    for net in map(ReferenceNetwork, load_saved_networks(tables, CLASSIFICATION)):
        for epoch in range(1, 6):
            order = np.argsort(
                [
                    hashlib.md5(f"42:{epoch}:{row['row_id']}".encode()).hexdigest()
                    for row in rows
                ]
            )
            losses = []
            for batch in np.split(order, range(batch_size, len(rows), batch_size)):
                losses.append(net.scores(x[batch], y[batch])[0])
                net.step(x[batch], y[batch], "adabelief", 0.001)
            expected.append(
                (
                    net.id,
                    epoch,
                    len(losses),
                    sum(losses) / len(losses),
                    net.scores(x, y)[0],
                )
            )
    assert_same_rows(fitting.minibatch_fit(spark, tables), expected)


def test_early_stopping_restores_best_checkpoint(spark, tables):
    train = get_valid_samples(load_table(tables, REGRESSION.table), REGRESSION)[1:]
    heating_loads = {
        row["row_id"]: row["y1"] for row in load_table(tables, "building_targets")
    }
    delivery_rows = [
        {name: row[f"x{k}"] for k, name in enumerate(REGRESSION.features, 1)}
        | {"heating_load": heating_loads.get(row["row_id"])}
        for row in load_table(tables, "building_features")
    ]
    val = get_valid_samples(delivery_rows, REGRESSION)[1:]
    expected = []
    for row, optimizer in product(
        load_saved_networks(tables, REGRESSION), fitting.OPTIMIZERS
    ):
        net = ReferenceNetwork(row)
        _, losses, best_epoch = net.fit(
            lambda _: [train], val, optimizer, 0.1, 100, 10, 1e-4, 20
        )
        best_scores = (
            (losses[best_epoch - 1], net.scores(*val)[1], net.scores(*train)[0])
            if best_epoch
            else (None,) * 3
        )
        expected.append(
            (
                net.id,
                optimizer,
                len(losses),
                len(losses) < 100,
                best_epoch,
                *best_scores,
            )
        )
    assert_same_rows(fitting.early_stopping_fit(spark, tables), expected, rel=1e-7)


def test_custom_loss_and_update_rule(spark, tables):
    _, x, y = get_valid_samples(load_table(tables, REGRESSION.table), REGRESSION)
    expected = []
    for net in map(ReferenceNetwork, load_saved_networks(tables, REGRESSION)):
        for epoch in range(1, 16):
            r = net.output(x) - y
            expected.append(
                (
                    net.id,
                    epoch,
                    np.where(abs(r) <= 1, r * r / 2, abs(r) - 0.5).mean(),
                    abs(r).mean(),
                )
            )
            net.w = [
                0.999 * w - 0.05 * g
                for w, g in zip(net.w, net.gradients(x, y, r.clip(-1, 1)), strict=True)
            ]
    assert_same_rows(fitting.custom_loss_fit(spark, tables), expected)


def reference_uninterrupted_updates(data_dir):
    expected = []
    for problem in PROBLEMS:
        _, x, y = get_valid_samples(load_table(data_dir, problem.table), problem)
        for net in map(
            ReferenceNetwork, load_saved_networks(data_dir, problem, trained=True)
        ):
            for _ in range(10):
                net.step(x, y, "adabelief", 0.001)
            expected += [(*cell, net.t) for cell in net.cells(net.w)]
    return expected


def test_resumed_training_matches_uninterrupted_run(spark, tables):
    assert_same_rows(
        fitting.resume_training(spark, tables),
        reference_uninterrupted_updates(tables),
        abs=1e-9,
    )


def test_crash_between_checkpoints_does_not_lose_or_duplicate_updates(
    spark, awkward, tmp_path, monkeypatch
):
    original_measure = samples.Samples.measure
    calls = []

    def fail_on_eighth_step(self, requests):
        calls.append(requests)
        if len(calls) == 8:
            raise ConnectionError("made-up outage")
        return original_measure(self, requests)

    monkeypatch.setattr(samples.Samples, "measure", fail_on_eighth_step)
    with pytest.raises(ConnectionError):
        fitting.resume_training(spark, awkward, str(tmp_path))
    assert list(Output(spark, f"{tmp_path}/networks").versions()) == [0, 5]
    for _ in range(2):
        assert_same_rows(
            fitting.resume_training(spark, awkward, str(tmp_path)),
            reference_uninterrupted_updates(awkward),
            abs=1e-9,
        )
    assert len(calls) == 8 + 5


def test_model_is_independent_of_partitioning_and_network_batching(
    spark, awkward, monkeypatch
):
    expected = to_tuples(fitting.minibatch_fit(spark, awkward, epochs=1))
    monkeypatch.setattr(samples, "_MAX_ROWS_PER_TASK", 50)
    monkeypatch.setattr(samples, "_FILTER_COST_IN_ROWS", 0)
    monkeypatch.setattr(samples, "_FAN_IN", 2)
    monkeypatch.setattr(catalog, "MAX_WEIGHTS_PER_WAVE", 1)
    assert_same_rows(fitting.minibatch_fit(spark, awkward, epochs=1), expected)


@pytest.mark.parametrize("filter_cost", [1, 50_000])
def test_cache_eviction_does_not_change_results(
    spark, awkward, monkeypatch, filter_cost
):
    expected = to_tuples(fitting.minibatch_fit(spark, awkward, epochs=1))
    original_measure = samples.Samples.measure

    def measure_uncached(self, requests):
        self._blocks.unpersist(blocking=True)
        return original_measure(self, requests)

    monkeypatch.setattr(samples, "_FILTER_COST_IN_ROWS", filter_cost)
    monkeypatch.setattr(samples.Samples, "measure", measure_uncached)
    assert_same_rows(fitting.minibatch_fit(spark, awkward, epochs=1), expected)


def test_task_retries_do_not_double_count_rows(spark, awkward):
    def fail_on_first_attempt(output, label):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up outage")
        return np.square(output - label)

    flaky_loss = OBJECTIVES["regression"]._replace(loss=fail_on_first_attempt)
    retried_df, baseline_df = (
        fitting.custom_loss_fit(spark, awkward, loss, epochs=2)
        for loss in (flaky_loss, "MSE")
    )
    assert_same_rows(retried_df, baseline_df)


def test_losses_are_null_for_empty_input(spark, empty):
    assert {row[2:] for row in to_tuples(fitting.minibatch_fit(spark, empty))} == {
        (0, None, None)
    }
    assert {row[2:] for row in to_tuples(fitting.early_stopping_fit(spark, empty))} == {
        (30, True, None, None, None, None)
    }


def make_scripted_run(val_losses, stopping):
    """Simulate a run with the given validation losses and return (epochs run, best epoch, final weight).

    The network's only weight increases by one per epoch, so it identifies the epoch it came from.
    """
    network = init_network(1, [Layer(1, "linear")], 0)._replace(weights=np.zeros(1))
    rule = get_update_rule("sgd", 1.0)
    run = Run(
        network,
        OBJECTIVES["regression"],
        rule,
        len(val_losses),
        validate_on="val",
        stopping=stopping,
    )
    while run.wants_step:
        run.take_step(Means(1.0, 1.0, -np.ones(1)))
        run.record_validation(Means(val_losses[run.epochs_ran - 1], 0.0, None))
    return run.epochs_ran, run.best_epoch, run.network.weights[0]


@pytest.mark.parametrize(
    ("val_losses", "stopping", "expected"),
    [
        ([1.0] * 100, EarlyStopping(), (30, 1, 1)),
        ([NAN] * 100, EarlyStopping(), (30, None, 30)),
        ([1.0, 0.99995, 0.99992, 0.99985, 2.0], EarlyStopping(), (5, 4, 4)),
        ([3.0, 2.0, 2.5, 2.5, 1.0], EarlyStopping(patience=2, guard=0), (4, 2, 2)),
        ([1.0, 0.99995, 2.0], None, (3, 2, 3)),
    ],
)
def test_epochs_run_best_epoch_and_final_weights(val_losses, stopping, expected):
    assert make_scripted_run(val_losses, stopping) == expected
