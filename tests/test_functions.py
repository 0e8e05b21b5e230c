"""Tests for column expressions against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from sweepframe.functions import histories, levels, losses
from sweepframe.functions.activations import ACTIVATIONS
from sweepframe.functions.numeric import min_max_scaled, strictly_below
from tests.helpers import INF, NAN, assert_same_rows


@pytest.fixture
def evaluate(spark):
    def evaluate_on_literals(func, *args):
        columns = func(*map(F.lit, args))
        return (
            spark.range(1)
            .select(F.struct(*columns) if isinstance(columns, tuple) else columns)
            .first()[0]
        )

    return evaluate_on_literals


@pytest.mark.parametrize(
    ("history", "epoch"),
    [
        ([1.0, 0.5, 0.7, 0.502, 0.5], 4),
        ([9.0, 9.0, 9.0], 1),
        ([0.00009, 0.0], 1),
        ([0.5, NAN, 0.5], 3),
        ([1.0, INF, INF], 3),
        ([NAN], 1),
    ],
)
def test_convergence_epoch(evaluate, history, epoch):
    assert evaluate(histories.convergence_epoch, history) == epoch


@pytest.mark.parametrize(
    ("history", "least"), [([NAN, 2.0, -INF, 1.0, INF], 1.0), ([NAN, INF, -INF], None)]
)
def test_min_finite_loss(evaluate, history, least):
    assert evaluate(histories.least_finite, history) == least


@pytest.mark.parametrize(
    ("history", "patience", "guard", "verdict"),
    [
        ([1.0] * 40, 10, 20, (True, 30, 1, 1.0)),
        ([1.0, 0.99995, 0.99992, 0.99985], 10, 0, (False, 4, 4, 0.99985)),
        ([1.0, 0.99995], 10, 0, (False, 2, 1, 1.0)),
        ([2.0, 2.0, 2.0, 1.0], 2, 0, (True, 3, 1, 2.0)),
        ([NAN, -INF, 1.0], 2, 0, (True, 2, None, None)),
    ],
)
def test_early_stopping_compares_against_last_improvement(
    evaluate, history, patience, guard, verdict
):
    assert (
        evaluate(histories.replay_stopping, history, 1e-4, patience, guard) == verdict
    )


def test_excludes_plateaus_too_short_to_trigger_early_stopping(evaluate):
    plateaus = evaluate(
        lambda *args: histories.find_plateaus(*args, shortest=2),
        [5.0, 5.0, 4.0, 4.0, 4.5, 3.0],
        0.0,
    )
    assert plateaus == [(5, 3, 4.0), (6, 6, 3.0)]


@pytest.mark.parametrize(
    ("output", "label", "loss"),
    [(0.8, 1.0, 0.223144), (0.0, 1.0, 27.631021), (1.0, 0.0, 27.631043)],
)
def test_cross_entropy_is_clipped(evaluate, output, label, loss):
    assert evaluate(losses.cross_entropy, output, label) == pytest.approx(
        loss, abs=1e-6
    )


def test_output_at_threshold_predicts_class_one(evaluate):
    assert [
        evaluate(losses.predicted_class, output) for output in (0.49, 0.5, NAN)
    ] == [0, 1, None]


@pytest.mark.parametrize(
    ("name", "x", "expected"),
    [
        ("relu", 0.0, (0.0, 0.0)),
        ("relu", 2.0, (2.0, 3.0)),
        ("sigmoid", 0.0, (0.5, 0.75)),
        ("sigmoid", 1e300, (1.0, 0.0)),
        ("sigmoid", NAN, (NAN, NAN)),
        ("tanh", 0.0, (0.0, 3.0)),
        ("linear", -2.0, (-2.0, 3.0)),
    ],
)
def test_activation_forward_and_backward_pass(evaluate, name, x, expected):
    assert_same_rows([evaluate(ACTIVATIONS[name], x, 3.0)], [expected])


def test_strictly_below_is_false_for_nan_operands(evaluate):
    pairs = [(1.0, INF), (1.0, NAN), (NAN, 1.0), (1.0, 1.0)]
    assert [evaluate(strictly_below, *pair) for pair in pairs] == [
        True,
        False,
        False,
        False,
    ]


def test_min_max_scaling_returns_zero_when_min_equals_max(evaluate):
    assert [
        evaluate(min_max_scaled, *case) for case in [(4.0, 2.0, 10.0), (3.0, 3.0, 3.0)]
    ] == [0.25, 0.0]


def test_factor_level_names(evaluate):
    assert [
        evaluate(levels.update_rule_name, name) for name in ("MomentumSGD", " sgd")
    ] == ["momentum", None]
    assert [evaluate(levels.depth_label, name) for name in ("A2", "a1")] == [
        "A2 (3 hidden layers)",
        "a1",
    ]
