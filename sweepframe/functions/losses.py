"""Per-row losses, gradients and metrics of a model output against its label. Average them to score a dataset."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sweepframe.functions.numeric import is_finite

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-12
# The minimum probability that predicts class 1.
CLASS_THRESHOLD = 0.5

# Lower-case loss names accepted in a spec for each task, and extra aliases accepted only from code.
LOSS_NAMES = {
    "classification": ("bce", "binary_crossentropy", "binary_cross_entropy"),
    "regression": ("mse",),
}
LOSS_ALIASES = {
    "regression": ("mean_squared_error", "mean_squarederror", "meansquared_error")
}


def _clip_probability(output: Column) -> Column:
    return F.least(
        F.greatest(output, F.lit(PROBABILITY_EPSILON)), F.lit(1 - PROBABILITY_EPSILON)
    )


def is_binary(label: Column) -> Column:
    """Check whether the label is 0 or 1. Never returns null."""
    return label.isNotNull() & label.isin(0, 1)


def cross_entropy(output: Column, label: Column) -> Column:
    """Return the binary cross-entropy of a finite output. Clipping caps the loss at about 27.63."""
    probability = _clip_probability(output)
    return -(label * F.log(probability) + (1 - label) * F.log(1 - probability))


def cross_entropy_slope(output: Column, label: Column) -> Column:
    """Return the derivative of :func:`cross_entropy` with respect to the clipped output."""
    probability = _clip_probability(output)
    return (1 - label) / (1 - probability) - label / probability


def predicted_class(output: Column, threshold: float = CLASS_THRESHOLD) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null for a null or NaN output."""
    return F.when(~F.isnan(output), (output >= threshold).cast("int"))


def is_correct(
    output: Column, label: Column, threshold: float = CLASS_THRESHOLD
) -> Column:
    """Return 1.0 if the predicted class matches the label and 0.0 if it differs, so the mean is the accuracy."""
    return (predicted_class(output, threshold) == label).cast("double")


def squared_error(output: Column, label: Column) -> Column:
    """Return the square of the residual."""
    return (output - label) * (output - label)


def squared_error_slope(output: Column, label: Column) -> Column:
    """Return the derivative of :func:`squared_error` with respect to the output."""
    return 2 * (output - label)


def absolute_error(output: Column, label: Column) -> Column:
    """Return the absolute value of the residual."""
    return F.abs(output - label)


class Task(NamedTuple):
    """Scoring functions for a problem type: label validation, loss, loss gradient and evaluation metric."""

    accepts: Callable[[Column], Column]
    loss: Callable[[Column, Column], Column]
    slope: Callable[[Column, Column], Column]
    metric: Callable[[Column, Column], Column]


TASKS = {
    "classification": Task(is_binary, cross_entropy, cross_entropy_slope, is_correct),
    "regression": Task(is_finite, squared_error, squared_error_slope, absolute_error),
}
