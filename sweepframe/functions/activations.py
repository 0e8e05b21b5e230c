"""Activation functions as column expressions. Each returns its output and the backpropagated gradient."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sigmoid inputs are clipped to this magnitude to keep exp from overflowing.
SIGMOID_LIMIT = 500.0


def relu(x: Column, upstream: Column) -> tuple[Column, Column]:
    """Apply ``max(0, x)``, propagating the gradient only where ``x`` is positive."""
    return F.when(x <= 0, 0.0).otherwise(x), F.when(x <= 0, 0.0).otherwise(upstream)


def sigmoid(x: Column, upstream: Column) -> tuple[Column, Column]:
    """Apply the logistic function ``s``, whose derivative is ``s * (1 - s)``."""
    clipped = F.when(F.abs(x) > SIGMOID_LIMIT, F.signum(x) * SIGMOID_LIMIT).otherwise(x)
    value = 1.0 / (1.0 + F.exp(-clipped))
    return value, upstream * value * (1.0 - value)


def tanh(x: Column, upstream: Column) -> tuple[Column, Column]:
    """Apply the hyperbolic tangent ``t``, whose derivative is ``1 - t * t``."""
    value = F.tanh(x)
    return value, upstream * (1.0 - value * value)


def linear(x: Column, upstream: Column) -> tuple[Column, Column]:
    """Return the input and the upstream gradient unchanged."""
    return x, upstream


ACTIVATIONS = {"relu": relu, "sigmoid": sigmoid, "tanh": tanh, "linear": linear}
