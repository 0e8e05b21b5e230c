"""The matrix arithmetic that a task applies to its own block of rows."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from sweepframe.functions.activations import SIGMOID_LIMIT
from sweepframe.functions.losses import (
    CLASS_THRESHOLD,
    LOSS_ALIASES,
    LOSS_NAMES,
    PROBABILITY_EPSILON,
)

INITIAL_WEIGHT_STD = 0.1
# Rows per matrix product: few enough that a layer's values stay in the processor's cache.
TILE_ROWS = 960
_CACHE_LINE_VALUES = 8


def _sigmoid_of_negative(z: np.ndarray) -> np.ndarray:
    """The sigmoid of ``-z``, for values within the limit."""
    return np.divide(1.0, np.add(np.exp(z, out=z), 1.0, out=z), out=z)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return _sigmoid_of_negative(
        np.negative(z.clip(-SIGMOID_LIMIT, SIGMOID_LIMIT, out=z), out=z)
    )


# Each activation, applied in place, and the gradient that it passes back given its own output.
_ACTIVATION_FORWARD = {
    "relu": lambda z: z.clip(0.0, np.inf, out=z),
    "sigmoid": _sigmoid,
    "tanh": lambda z: np.tanh(z, out=z),
    "linear": lambda z: z,
}
_ACTIVATION_BACKWARD = {
    "relu": lambda gradient, a: np.multiply(gradient, a > 0, out=gradient),
    "sigmoid": lambda gradient, a: gradient * a * (1.0 - a),
    "tanh": lambda gradient, a: gradient * (1.0 - a * a),
    "linear": lambda gradient, a: gradient,
}
# Each activation's slope given its own output. It may be written to ``spare``.
_ACTIVATION_DERIVATIVES = {
    "relu": lambda a, spare: a > 0,
    "sigmoid": lambda a, spare: np.multiply(
        np.subtract(1.0, a, out=spare), a, out=spare
    ),
    "tanh": lambda a, spare: np.subtract(1.0, np.square(a, out=spare), out=spare),
    "linear": lambda a, spare: np.ones_like(a),
}


class Objective(NamedTuple):
    """Per-row functions of outputs and labels: the ``loss``, its ``slope`` by the output, and a ``metric``."""

    loss: Callable[[np.ndarray, np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray, np.ndarray], np.ndarray]
    metric: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _likelihood(output: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The clipped probability given to the true class, without a branch on labels that come in random order."""
    return np.abs(
        (label == 0) - output.clip(PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    )


def _cross_entropy(output: np.ndarray, label: np.ndarray) -> np.ndarray:
    return -np.log(_likelihood(output, label))


def _cross_entropy_derivative(output: np.ndarray, label: np.ndarray) -> np.ndarray:
    return (1 - 2 * label) / _likelihood(output, label)


def _is_correct(
    output: np.ndarray, label: np.ndarray, threshold: float = CLASS_THRESHOLD
) -> np.ndarray:
    return (output >= threshold) == label


def _squared_error(output: np.ndarray, label: np.ndarray) -> np.ndarray:
    return np.square(output - label)


def _squared_error_derivative(output: np.ndarray, label: np.ndarray) -> np.ndarray:
    return 2 * (output - label)


def _absolute_error(output: np.ndarray, label: np.ndarray) -> np.ndarray:
    return np.abs(output - label)


# Named functions, because a lambda's code would be sent along with every training step.
OBJECTIVES = {
    "classification": Objective(_cross_entropy, _cross_entropy_derivative, _is_correct),
    "regression": Objective(_squared_error, _squared_error_derivative, _absolute_error),
}


def get_task_objective(task: str, threshold: float = CLASS_THRESHOLD) -> Objective:
    """A task's objective, with accuracy counting outputs from ``threshold`` upwards as class 1."""
    if task == "classification":
        return OBJECTIVES[task]._replace(
            metric=partial(_is_correct, threshold=threshold)
        )
    return OBJECTIVES[task]


def get_objective_by_loss(loss: str) -> Objective:
    """The built-in objective with this loss, named in any case."""
    for task, names in LOSS_NAMES.items():
        if loss.lower() in names + LOSS_ALIASES.get(task, ()):
            return OBJECTIVES[task]
    raise ValueError(f"Unknown loss {loss!r}")


class Layer(NamedTuple):
    """A dense layer without bias, followed by its activation."""

    units: int
    activation: str


class Network(NamedTuple):
    """Layers over ``inputs`` features, with all weights in one vector and an optional scaler."""

    inputs: int
    layers: tuple[Layer, ...]
    weights: np.ndarray
    feature_mean: np.ndarray | None = None
    feature_std: np.ndarray | None = None


def init_network(inputs: int, layers: Sequence[Layer], seed: int) -> Network:
    """A network with normal starting weights. Equal shapes and seeds give equal weights."""
    if not layers or layers[-1].units != 1:
        raise ValueError("A network must end in a layer of one unit")
    if any(
        layer.units < 1 or layer.activation not in _ACTIVATION_FORWARD
        for layer in layers
    ):
        raise ValueError(
            f"Every layer needs at least one unit and an activation among {sorted(_ACTIVATION_FORWARD)}"
        )
    widths = [inputs, *(layer.units for layer in layers)]
    count = np.dot(widths[:-1], widths[1:])
    return Network(
        inputs,
        tuple(layers),
        np.random.RandomState(seed).normal(0.0, INITIAL_WEIGHT_STD, count),
    )


def as_layer_matrices(network: Network, vector: np.ndarray) -> list[np.ndarray]:
    """Views of a per-weight vector as one matrix per layer, indexed by input and unit. Vectors may be stacked."""
    views, start, inputs = [], 0, network.inputs
    for units, _ in network.layers:
        views.append(
            vector[..., start : start + inputs * units].reshape(
                *vector.shape[:-1], inputs, units
            )
        )
        start, inputs = start + inputs * units, units
    return views


def iter_layer_activations(
    network: Network, features: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """For each tile of rows: the scaled features, then every layer's values after its activation."""
    weights = as_layer_matrices(network, network.weights)
    if network.feature_mean is not None:
        features = (features - network.feature_mean) / network.feature_std
    for start in range(0, len(features), TILE_ROWS):
        values = [features[start : start + TILE_ROWS]]
        for layer, matrix in zip(network.layers, weights, strict=True):
            values.append(_ACTIVATION_FORWARD[layer.activation](values[-1] @ matrix))
        yield values


def compute_outputs(network: Network, features: np.ndarray) -> np.ndarray:
    """The last layer's values for every row.

    The last tile is padded, because a shorter product may be summed in another order and equal
    rows should get bit-equal outputs.
    """
    padded = np.pad(features, ((0, -len(features) % TILE_ROWS), (0, 0)))
    with np.errstate(all="ignore"):
        return np.concatenate(
            [values[-1] for values in iter_layer_activations(network, padded)]
        )[: len(features)]


def _backprop_single_tile(
    network: Network,
    objective: Objective,
    features: np.ndarray,
    labels: np.ndarray,
    totals: np.ndarray,
) -> None:
    """Plain backpropagation over a single tile, for which nothing is worth setting up."""
    weights = as_layer_matrices(network, network.weights)
    (values,) = iter_layer_activations(network, np.ascontiguousarray(features))
    output = values[-1][:, 0]
    totals[1:3] = (
        objective.loss(output, labels).sum(),
        objective.metric(output, labels).sum(),
    )
    if len(totals) > 3:
        upstream = objective.slope(output, labels)[:, None].copy()
        for depth, gradient in reversed(
            list(enumerate(as_layer_matrices(network, totals[3:])))
        ):
            upstream = _ACTIVATION_BACKWARD[network.layers[depth].activation](
                upstream, values[depth + 1]
            )
            gradient += values[depth].T.dot(upstream)
            if depth:
                upstream = upstream.dot(weights[depth].T.copy())


def _allocate_workspace(heights: Sequence[int], rows: int) -> list[np.ndarray]:
    """Matrices with a column per row, laid out from the start of a cache line, where vector loads are fastest."""
    memory = np.empty(sum(heights) * rows + _CACHE_LINE_VALUES)
    start = -(memory.ctypes.data // memory.itemsize) % _CACHE_LINE_VALUES
    lines = memory[start : start + sum(heights) * rows].reshape(-1, rows)
    return [
        lines[end - height : end]
        for height, end in zip(heights, accumulate(heights), strict=True)
    ]


def _balanced_tile_size(rows: int) -> int:
    """The size, in whole cache lines, that divides the rows most evenly among the fewest tiles."""
    tiles = math.ceil(rows / TILE_ROWS)
    return _CACHE_LINE_VALUES * math.ceil(rows / (tiles * _CACHE_LINE_VALUES))


def _forward_steps(
    layers: Sequence[Layer], weights: Sequence[np.ndarray], columns: np.ndarray
) -> list[tuple[np.ndarray, Callable]]:
    """Each layer's matrix, indexed by unit and input, and the function that activates its product.

    A first sigmoid layer that these ``columns`` cannot take to its limit saves two passes over its
    values: it needs no clipping, and its weights are negated in their place.
    """
    steps = [
        (matrix.T, _ACTIVATION_FORWARD[layer.activation])
        for layer, matrix in zip(layers, weights, strict=True)
    ]
    if layers[0].activation == "sigmoid":
        reach = np.maximum(columns.max(axis=1), -columns.min(axis=1))
        if (reach @ np.abs(weights[0])).max() < SIGMOID_LIMIT:
            steps[0] = (-weights[0].T, _sigmoid_of_negative)
    return steps


def _add_hidden_gradients(
    layers: Sequence[Layer],
    weights: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    error: np.ndarray,
    gradients: Sequence[np.ndarray],
    spare: np.ndarray,
) -> None:
    """Pass each row's ``error`` back through the hidden layers, overwriting their ``values`` on the way."""
    slope = _ACTIVATION_DERIVATIVES[layers[-1].activation](
        values[len(layers)], spare[: layers[-1].units]
    )
    if len(layers) == 1:
        # The inputs are usually far fewer than the units, so they take the error.
        gradients[0] += (values[0] * error) @ slope.T
        return
    upstream = values[len(layers)]
    upstream[:] = slope
    upstream *= error
    for depth in reversed(range(len(layers))):
        gradients[depth] += values[depth] @ upstream.T
        if depth:
            slope = _ACTIVATION_DERIVATIVES[layers[depth - 1].activation](
                values[depth], spare[: layers[depth - 1].units]
            )
            upstream = np.matmul(weights[depth], upstream, out=values[depth])
            upstream *= slope


def _backprop_tiled(
    network: Network,
    objective: Objective,
    features: np.ndarray,
    labels: np.ndarray,
    totals: np.ndarray,
) -> None:
    """Backpropagation with each unit's values side by side, tile after tile in the same memory.

    The last unit passes back its weights times each row's error. That product is never formed:
    the weights are the same for all rows, so they are applied to the layer below instead.
    """
    *hidden, last = network.layers
    weights = as_layer_matrices(network, network.weights)
    gradients = as_layer_matrices(network, totals[3:]) if len(totals) > 3 else []
    backward = (
        [*weights[:-2], weights[-2] * weights[-1].T] if gradients and hidden else []
    )
    widths = [layer.units for layer in network.layers]
    columns = np.ascontiguousarray(features.T)
    if network.feature_mean is not None:
        columns = (columns - network.feature_mean[:, None]) / network.feature_std[
            :, None
        ]
    forward = _forward_steps(network.layers, weights, columns)

    output = np.empty(len(labels))
    tile_rows = _balanced_tile_size(len(labels))
    for start in range(0, len(labels), tile_rows):
        tile = slice(start, start + tile_rows)
        if not start or tile.stop > len(labels):
            *workspace, spare = _allocate_workspace(
                [*widths, max(widths)], len(labels[tile])
            )
        values = [columns[:, tile], *workspace]
        for depth, (matrix, activate) in enumerate(forward):
            activate(np.matmul(matrix, values[depth], out=values[depth + 1]))
        output[tile] = values[-1][0]
        if gradients:
            error = _ACTIVATION_BACKWARD[last.activation](
                objective.slope(output[tile], labels[tile]).copy(), output[tile]
            )
            gradients[-1][:, 0] += values[-2] @ error
        if backward:
            _add_hidden_gradients(hidden, backward, values, error, gradients, spare)
    if backward:
        gradients[-2] *= weights[-1].T
    totals[1:3] = (
        objective.loss(output, labels).sum(),
        objective.metric(output, labels).sum(),
    )


def compute_sums(
    network: Network,
    objective: Objective,
    features: np.ndarray,
    labels: np.ndarray,
    gradient: bool,
) -> np.ndarray:
    """The row count, loss and metric summed over the rows, followed by each weight's summed gradient if asked.

    Sums from different blocks simply add up; :func:`means` divides them once at the end.
    """
    totals = np.zeros(3 + gradient * network.weights.size)
    totals[0] = len(labels)
    if len(labels):
        (_backprop_tiled if len(labels) > TILE_ROWS else _backprop_single_tile)(
            network, objective, features, labels, totals
        )
    return totals


def compute_stacked_sums(
    networks: Network,
    objective: Objective,
    features: np.ndarray,
    labels: np.ndarray,
    present: np.ndarray,
) -> np.ndarray:
    """:func:`sums` with gradients for a stack of weight vectors, each over its own batch of scaled rows.

    The first axis of every array counts the networks. Rows that are not ``present`` only fill up a short batch.
    """
    weights = as_layer_matrices(networks, networks.weights)
    values = [features]
    for layer, matrix in zip(networks.layers, weights, strict=True):
        values.append(_ACTIVATION_FORWARD[layer.activation](values[-1] @ matrix))
    loss, slope, metric = (
        np.where(present, function(values[-1][..., 0], labels), 0.0)
        for function in objective
    )
    upstream, gradients = slope[..., None], []
    for depth in reversed(range(len(weights))):
        upstream = _ACTIVATION_BACKWARD[networks.layers[depth].activation](
            upstream, values[depth + 1]
        )
        gradients.insert(0, (values[depth].mT @ upstream).reshape(len(labels), -1))
        if depth:
            upstream = (
                upstream @ weights[depth].mT
                if upstream.shape[-1] > 1
                else upstream * weights[depth].mT
            )
    return np.column_stack(
        [present.sum(axis=1), loss.sum(axis=1), metric.sum(axis=1), *gradients]
    )


class Means(NamedTuple):
    """Averages over a set of rows. Without rows the loss and the metric are NaN and the gradient is 0."""

    loss: float
    metric: float
    gradient: np.ndarray


def compute_means(totals: np.ndarray) -> Means:
    """Divide added-up :func:`sums` by their row count."""
    if not totals[0]:
        return Means(np.nan, np.nan, totals[3:])
    averages = totals / totals[0]
    return Means(float(averages[1]), float(averages[2]), averages[3:])
