"""Tests for gradients, single optimizer steps and scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sweepframe.models import catalog, dense, scoring
from sweepframe.models.dense import OBJECTIVES, Layer, Network
from sweepframe.models.updates import get_update_rule
from sweepframe.plans.datasets.preparation import standard_scale
from sweepframe.plans.networks import scoring as jobs
from sweepframe.problems import CLASSIFICATION, PROBLEMS
from tests.helpers import assert_same_rows, load_table, to_tuples, write_table
from tests.plain_networks import ReferenceNetwork, get_valid_samples


def networks_with_samples(data_dir):
    samples = {
        problem.name: get_valid_samples(load_table(data_dir, problem.table), problem)[
            1:
        ]
        for problem in PROBLEMS
    }
    return [
        (ReferenceNetwork(row), samples[row["problem_name"]])
        for row in load_table(data_dir, "networks")
    ]


def test_gradients_match_reference_backpropagation(spark, data_dir):
    expected = [
        cell
        for net, batch in networks_with_samples(data_dir)
        for cell in net.cells(net.gradients(*batch))
    ]
    assert_same_rows(jobs.batch_gradient(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("optimizer", "rate"), [("sgd", 0.01), ("momentum", 0.01), ("adabelief", 0.001)]
)
def test_optimizer_step_matches_reference_for_every_saved_network(
    spark, data_dir, optimizer, rate
):
    expected = []
    for net, batch in networks_with_samples(data_dir):
        weight_deltas = [-rate * gradient for gradient in net.gradients(*batch)]
        net.step(*batch, optimizer, rate)
        state = {
            "sgd": [weight_deltas],
            "momentum": [net.m],
            "adabelief": [net.m, net.s],
        }[optimizer]
        expected += [
            (*cell, net.t) if optimizer == "adabelief" else cell
            for cell in net.cells(net.w, *state)
        ]
    assert_same_rows(getattr(jobs, f"{optimizer}_step")(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("task", "last"), [("classification", "sigmoid"), ("regression", "linear")]
)
def test_gradients_match_finite_differences(task, last):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2 * dense.TILE_ROWS + 5, 3))
    labels = rng.integers(2, size=2 * dense.TILE_ROWS + 5)
    layers = [
        Layer(4, "tanh"),
        Layer(3, "relu"),
        Layer(3, "linear"),
        Layer(2, "sigmoid"),
        Layer(1, last),
    ]
    network = dense.init_network(3, layers, seed=1)

    def evaluate(weights):
        return dense.compute_means(
            dense.compute_sums(
                network._replace(weights=weights),
                OBJECTIVES[task],
                features,
                labels,
                True,
            )
        )

    w0 = 8 * network.weights
    numerical_grad = [
        (evaluate(w0 + eps).loss - evaluate(w0 - eps).loss) / 2e-7
        for eps in 1e-7 * np.eye(w0.size)
    ]
    assert evaluate(w0).gradient == pytest.approx(numerical_grad, abs=1e-7)


@pytest.mark.parametrize(
    ("optimizer", "expected"),
    [
        ("SGD", [-0.264, -0.592]),
        ("momentum_sgd", [0.17196, -0.07972]),
        ("AdaBelief", [0.289394, 0.000073]),
    ],
)
def test_two_optimizer_steps_match_hand_computed_weights(optimizer, expected):
    features = np.array([[1.0, 2.0], [3.0, 4.0]])
    labels = np.array([1.0, 0.0])
    w, m, s = np.array([0.1, -0.2]), 0.0, 0.0
    for t in (1, 2):
        totals = dense.compute_sums(
            Network(2, (Layer(1, "linear"),), w),
            OBJECTIVES["regression"],
            features,
            labels,
            True,
        )
        w, m, s = get_update_rule(optimizer, 0.1)(
            w, dense.compute_means(totals).gradient, m, s, t
        )
    assert w == pytest.approx(expected, abs=1e-6)


def test_saturated_output_has_finite_loss_and_zero_gradient():
    network = Network(1, (Layer(1, "sigmoid"),), np.array([1000.0]))
    actual = dense.compute_means(
        dense.compute_sums(
            network, OBJECTIVES["classification"], np.ones((1, 1)), np.zeros(1), True
        )
    )
    assert (actual.loss, actual.gradient[0]) == (pytest.approx(27.631043), 0.0)


def test_initial_weights_depend_only_on_shape_and_seed():
    layers = [Layer(32, "sigmoid"), Layer(1, "sigmoid")]
    assert dense.init_network(4, layers, 42).weights[:3] == pytest.approx(
        [0.049671, -0.013826, 0.064769], abs=1e-6
    )
    assert dense.init_network(4, layers, 7).weights[0] != pytest.approx(
        0.049671, abs=1e-6
    )


def test_validates_loss_optimizer_and_activation_names():
    assert dense.get_objective_by_loss(
        "Mean_Squared_Error"
    ) is dense.get_objective_by_loss("mse")
    with pytest.raises(ValueError, match="Unknown loss"):
        dense.get_objective_by_loss("hinge")
    with pytest.raises(ValueError, match="Unknown optimizer"):
        get_update_rule("rmsprop", 0.1)
    with pytest.raises(ValueError, match="activation"):
        dense.init_network(2, [Layer(1, "softmax")], 0)


def test_duplicate_rows_get_bitwise_identical_outputs_regardless_of_position(
    spark, tiny
):
    networks_df = spark.read.parquet(f"{tiny}/networks.parquet")
    features = [
        (F.col("id") % 7 * 0.37 + k).alias(name)
        for k, name in enumerate(CLASSIFICATION.features)
    ]
    features_df = spark.range(5003, numPartitions=3).select(features)
    outputs_df = catalog.map_networks(
        networks_df,
        lambda networks: scoring.predict(features_df, CLASSIFICATION, networks),
    )
    assert outputs_df.distinct().count() == 7 * 6


def test_scores_are_unchanged_when_catalog_is_split_into_batches(
    spark, awkward, monkeypatch
):
    expected = to_tuples(jobs.evaluate_networks(spark, awkward))
    monkeypatch.setattr(catalog, "MAX_WEIGHTS_PER_WAVE", 70)
    assert_same_rows(jobs.evaluate_networks(spark, awkward), expected)


@pytest.mark.parametrize(
    "job", [jobs.predict_classes, jobs.predict_heating_load, jobs.batch_gradient]
)
def test_rejects_network_with_wrong_input_dimension(spark, awkward, tmp_path, job):
    other_problem = {"classification": "regression", "regression": "classification"}
    swapped_rows = [
        row | {"problem_name": other_problem[row["problem_name"]]}
        for row in load_table(awkward, "networks")
    ]
    write_table(tmp_path, "networks", swapped_rows)
    for problem in PROBLEMS:
        write_table(tmp_path, problem.table, [])
    with pytest.raises(ValueError, match="expects . features"):
        job(spark, str(tmp_path))


def test_scaling_requires_fitted_scaler(spark, tmp_path):
    write_table(tmp_path, "networks", [])
    with pytest.raises(ValueError, match="no fitted scaler"):
        standard_scale(spark, str(tmp_path))
