"""Test training overhead and verify that the optimizations reducing it do not change the trained models."""

import os
import pickle
import socket
import tracemalloc
from contextlib import nullcontext
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from sweepframe.models import dense, per_source, samples
from sweepframe.models.blocks import EvaluationRequest, answer
from sweepframe.models.dense import (
    OBJECTIVES,
    TILE_ROWS,
    Layer,
    init_network,
    compute_sums,
)
from sweepframe.models.experiments import (
    OUTPUT_LAYER,
    Experiment,
    run_experiments,
    standard_spec,
)
from sweepframe.plans.networks import experiments as jobs
from sweepframe.plans.networks import fitting
from sweepframe.problems import CLASSIFICATION, REGRESSION
from sweepframe.runtime import mounted_scratch
from tests.helpers import assert_same_rows, to_tuples


def generate_scans(spark, num_rows, *extra_exprs):
    """Generate synthetic scans, 10% of which duplicate earlier rows."""
    features = [f"sin({k} * (id % {num_rows * 9 // 10})) AS f{k}" for k in range(1, 5)]
    return spark.range(num_rows).selectExpr(
        "id AS row_id", *features, "int(f1 > f2) AS class_label", *extra_exprs
    )


def train_and_get_weights(df, grid):
    return np.array(
        [
            result.run.network.weights
            for result in run_experiments({CLASSIFICATION: df}, grid)
        ]
    )


def test_large_table_is_planned_once_per_split_not_per_update(spark, monkeypatch):
    original_contents = samples._contents
    planned_blocks = []
    monkeypatch.setattr(samples, "_FILTER_COST_IN_ROWS", 0)
    monkeypatch.setattr(
        samples,
        "_contents",
        lambda blocks: planned_blocks.append(blocks) or original_contents(blocks),
    )
    train_and_get_weights(
        generate_scans(spark, 500),
        [Experiment(CLASSIFICATION, 30, epochs=2, preprocessing_enabled=False)],
    )
    assert len(planned_blocks) == 3


def test_sliced_batches_match_full_scan_with_uneven_sizes_and_tree_aggregation(
    spark, monkeypatch
):
    configs = [(20, True), (33, True), (150, True), (31, False), (1000, False)]
    grid = [
        Experiment(
            CLASSIFICATION, batch_size, epochs=2, preprocessing_enabled=preprocess
        )
        for batch_size, preprocess in configs
    ]
    full_scan_weights = train_and_get_weights(generate_scans(spark, 500), grid)
    monkeypatch.setattr(samples, "_FILTER_COST_IN_ROWS", 0)
    monkeypatch.setattr(samples, "_MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(samples, "_FAN_IN", 2)
    assert train_and_get_weights(generate_scans(spark, 500), grid) == pytest.approx(
        full_scan_weights, abs=1e-9
    )


def test_step_disables_delayed_acks_and_leaves_sockets_open_and_blocking():
    request = EvaluationRequest(
        0, "train", init_network(1, [Layer(1, "linear")], 0), OBJECTIVES["regression"]
    )
    with socket.socket() as sock:
        sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 0)
        (totals,) = answer([request], None, [(0, np.ones((3, 2)), np.empty((3, 0)))])
        assert sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK) == 1
        assert os.get_blocking(sock.fileno()) and totals[0] == 3


@pytest.mark.parametrize("task", OBJECTIVES)
@pytest.mark.parametrize(
    "hidden",
    [
        [],
        ["sigmoid"],
        ["relu"],
        ["linear"],
        ["relu"] * 3,
        ["tanh", "linear", "sigmoid"],
        ["sigmoid", "tanh"],
    ],
    ids=str,
)
def test_large_block_sums_match_chunked_sums(task, hidden):
    layers = [
        Layer(5 + depth % 2 * 4, activation) for depth, activation in enumerate(hidden)
    ]
    network = init_network(3, [*layers, OUTPUT_LAYER[task]], 0)
    network = network._replace(
        weights=5 * network.weights,
        feature_mean=np.ones(3),
        feature_std=np.arange(1.0, 4),
    )
    features = np.random.default_rng(0).normal(size=(2003, 3))
    labels = (features[:, 0] > features[:, 1]).astype(float)
    chunks = np.array_split(np.arange(len(labels)), 20)
    for gradient in (True, False):
        expected = sum(
            compute_sums(
                network, OBJECTIVES[task], features[indices], labels[indices], gradient
            )
            for indices in chunks
        )
        assert compute_sums(
            network, OBJECTIVES[task], features, labels, gradient
        ) == pytest.approx(expected, rel=1e-10)


def test_large_block_backpropagation_allocates_one_extra_matrix():
    network = init_network(1, [Layer(200, "sigmoid"), Layer(1, "linear")], 0)
    features = np.ones((TILE_ROWS + 8, 1))
    tracemalloc.start()
    compute_sums(
        network, OBJECTIVES["regression"], features, features[:, 0], gradient=True
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2.5 * 200 * features.nbytes


def test_sources_in_same_task_share_update_calls_but_train_independently(
    spark, session_setting
):
    update_calls = spark.sparkContext.accumulator(0)

    class UpdateCountingExperiment(Experiment):
        def new_run(self, *args, **kwargs):
            run = super().new_run(*args, **kwargs)
            original_update = run.update
            run.update = lambda *state: update_calls.add(1) or original_update(*state)
            return run

    scans_df = generate_scans(spark, 3600, "string(int(sqrt(id))) AS site")
    distributed_df = per_source.train_per_source(
        scans_df, "site", Experiment(CLASSIFICATION, 16, epochs=2), max_rows_in_task=0
    )
    expected = to_tuples(distributed_df)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", 51)
    task_local_results = to_tuples(
        per_source.train_per_source(
            scans_df, "site", UpdateCountingExperiment(CLASSIFICATION, 16, epochs=2)
        )
    )
    assert len(task_local_results) == 35
    assert_same_rows(task_local_results, expected, rel=1e-7)
    num_tasks, epochs, max_batches = 4, 2, 5
    assert 0 < update_calls.value <= num_tasks * epochs * max_batches


@pytest.fixture
def conversions(monkeypatch):
    """Force the large-table code path and record the blocks converted for Python."""
    original_contents = samples._contents
    converted_blocks = []
    monkeypatch.setattr(samples, "_FILTER_COST_IN_ROWS", 0)
    monkeypatch.setattr(
        samples,
        "_contents",
        lambda blocks: converted_blocks.append(blocks) or original_contents(blocks),
    )
    return converted_blocks


def test_delivery_model_selection_converts_each_split_once(
    spark, awkward, tmp_path, conversions
):
    spec = standard_spec(
        REGRESSION, batch_sizes=[8], epochs=2, min_epochs_before_early_stop=0
    )
    assert (
        jobs.train_and_predict_delivery(spark, awkward, str(tmp_path), spec).count() > 0
    )
    assert len(conversions) == 3


def test_classification_experiment_converts_each_split_once(
    spark, awkward, monkeypatch, conversions
):
    monkeypatch.setattr(jobs, "Experiment", partial(Experiment, epochs=2))
    assert jobs.run_classification_experiment(spark, awkward).first().epochs_ran == 2
    assert len(conversions) == 3


def test_regression_experiment_converts_each_split_once(
    spark, awkward, monkeypatch, conversions
):
    monkeypatch.setattr(jobs, "Experiment", partial(Experiment, epochs=2))
    assert jobs.run_regression_experiment(spark, awkward).first().epochs_ran == 2
    assert len(conversions) == 3


def test_full_batch_grid_converts_each_table_once(spark, awkward, conversions):
    assert (
        fitting.full_batch_grid(spark, awkward, epochs=4).where("epoch = 4").count() > 0
    )
    assert len(conversions) == 2


def test_epoch_shuffles_only_row_indices_and_cleans_up_scratch_files(
    spark, monkeypatch
):
    monkeypatch.setattr(samples, "_FILTER_COST_IN_ROWS", 0)
    num_rows = 40_000
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    samples_df = samples.to_sample_rows(
        generate_scans(spark, num_rows),
        "row_id",
        CLASSIFICATION.features,
        CLASSIFICATION.label,
    )
    request = (
        Experiment(CLASSIFICATION, num_rows // 10).new_run(num_rows).step_request()
    )
    with samples.Samples.reshuffling(samples_df, num_rows, seed=1) as dataset:
        slices = dataset._slices_for([request])[0].values().collect()
        assert sum(len(positions) for _, _, positions in slices) == num_rows
        assert len(pickle.dumps(slices)) < 8 * num_rows
        assert list(shared_dir.glob("*/scratch-*/*"))
    assert not list(shared_dir.glob("*/scratch-*"))


def test_models_match_when_shared_folder_is_not_mounted(spark, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.sparkContext, "getCheckpointDir", lambda: "hdfs://made-up-host/shared"
        )
        with mounted_scratch(spark) as scratch_dir:
            assert scratch_dir is None
    monkeypatch.setattr(samples, "_FILTER_COST_IN_ROWS", 0)
    grid = [
        Experiment(CLASSIFICATION, batch_size, epochs=2, preprocessing_enabled=False)
        for batch_size in (30, 70)
    ]
    expected_weights = train_and_get_weights(generate_scans(spark, 500), grid)
    monkeypatch.setattr(samples, "mounted_scratch", lambda spark: nullcontext())
    assert train_and_get_weights(generate_scans(spark, 500), grid) == pytest.approx(
        expected_weights, abs=1e-9
    )


def test_rows_are_indexed_in_training_order_with_unique_leading_sort_key(
    spark, monkeypatch
):
    scans_df = generate_scans(spark, 300, "if(id % 3 = 0, 'val', 'train') AS split")
    samples_df = samples.to_sample_rows(
        scans_df, "row_id", ["row_id"], "class_label", split=scans_df.split
    )
    original_sort = type(samples_df).sortWithinPartitions
    leading_keys = []

    def spy_sort(df, leading_col, *other_cols):
        leading_keys.extend(to_tuples(df.select(leading_col)))
        return original_sort(df, leading_col, *other_cols)

    monkeypatch.setattr(type(samples_df), "sortWithinPartitions", spy_sort)
    with samples.Samples.reshuffling(samples_df, 300, seed=1) as dataset:
        blocks = [
            np.column_stack([order, values[:, 0]])
            for part, values, order in dataset._blocks.collect()
            if not part
        ]
    sorted_rows = (
        samples_df.where("split = 'train'")
        .orderBy(samples.training_order("key", 1).draw)
        .collect()
    )
    assert np.concatenate(blocks).tolist() == [
        [index, row.key] for index, row in enumerate(sorted_rows)
    ]
    assert len(set(leading_keys)) == 300


@pytest.mark.parametrize(
    ("outlier", "is_clipped"), [(3.0, False), (1e6, True), (-1e6, True)]
)
def test_sigmoid_input_is_clipped_only_when_it_could_reach_limit(
    monkeypatch, outlier, is_clipped
):
    network = init_network(3, [Layer(8, "sigmoid"), Layer(1, "linear")], 0)
    objective = OBJECTIVES["regression"]
    features = np.random.default_rng(0).normal(size=(2 * TILE_ROWS, 3))
    features[7, 1], labels = outlier, features[:, 0]
    halves = np.array_split(np.arange(len(labels)), 2)
    expected = sum(
        compute_sums(network, objective, features[indices], labels[indices], True)
        for indices in halves
    )
    original_sigmoid = dense._ACTIVATION_FORWARD["sigmoid"]
    clipped_inputs = []
    monkeypatch.setitem(
        dense._ACTIVATION_FORWARD,
        "sigmoid",
        lambda z: clipped_inputs.append(z) or original_sigmoid(z),
    )
    with np.errstate(over="raise"):
        assert compute_sums(
            network, objective, features, labels, True
        ) == pytest.approx(expected, rel=1e-10)
    assert bool(clipped_inputs) == is_clipped


def test_full_batch_grid_evaluates_shared_initial_weights_once_and_skips_diverged_runs(
    spark, awkward, monkeypatch
):
    original_measure = samples.Samples.measure
    request_counts = []
    monkeypatch.setattr(
        samples.Samples,
        "measure",
        lambda self, requests: request_counts.append(len(requests))
        or original_measure(self, requests),
    )
    curves_pdf = fitting.full_batch_grid(
        spark, awkward, rates=(1e9, 0.001), epochs=4
    ).toPandas()
    run_count = len(curves_pdf) // 4
    active_runs_by_epoch = curves_pdf.groupby("epoch").train_loss.count()
    assert active_runs_by_epoch[3] < active_runs_by_epoch[1] == run_count
    assert request_counts == [
        run_count // 6,
        active_runs_by_epoch[1],
        active_runs_by_epoch[2],
        active_runs_by_epoch[3],
    ]
