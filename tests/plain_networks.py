"""Slow NumPy reference implementation of network training, used to verify the distributed implementation."""

import numpy as np

from tests.helpers import finite


def get_valid_samples(rows, problem):
    """Return the rows with a valid label and finite features, plus their feature matrix and label column."""
    is_valid_label = (
        (lambda label: label in (0, 1)) if problem.task == "classification" else finite
    )
    valid_rows = [
        row
        for row in rows
        if is_valid_label(row[problem.label])
        and all(finite(row[name]) for name in problem.features)
    ]
    values = np.array(
        [
            [row[name] for name in (*problem.features, problem.label)]
            for row in valid_rows
        ],
        float,
    )
    values = values.reshape(len(valid_rows), len(problem.features) + 1)
    return valid_rows, values[:, :-1], values[:, -1:]


class ReferenceNetwork:
    """An in-memory network built from one row of the networks table."""

    def __init__(self, row):
        self.id = row["network_id"]
        self.t = row["steps_done"]
        self.task = row["problem_name"]
        self.mean = np.array(row["feature_mean"])
        self.std = np.array(row["feature_std"])
        self.names = [layer["activation"] for layer in row["layers"]]
        self.w, self.m, self.s = (
            [np.array(layer[field]) for layer in row["layers"]] for field in "wms"
        )

    def trace(self, x):
        """Run a forward pass. Return the activations (layer inputs, then the output) and activation derivatives."""
        activations = [(x - self.mean) / self.std]
        derivatives = []
        for name, w in zip(self.names, self.w, strict=True):
            z = activations[-1] @ w
            sigmoid = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            activation, derivative = {
                "relu": (np.maximum(z, 0), z > 0),
                "sigmoid": (sigmoid, sigmoid * (1 - sigmoid)),
                "tanh": (np.tanh(z), 1 - np.tanh(z) ** 2),
                "linear": (z, 1),
            }[name]
            activations.append(activation)
            derivatives.append(derivative)
        return activations, derivatives

    def output(self, x):
        return self.trace(x)[0][-1]

    def scores(self, x, y):
        """Return the mean loss and the metric: MSE and MAE for regression, otherwise cross-entropy and accuracy."""
        p = self.output(x)
        if self.task == "regression":
            return float(np.mean((y - p) ** 2)), float(np.mean(abs(y - p)))
        q = np.clip(p, 1e-12, 1 - 1e-12)
        return float(-np.mean(y * np.log(q) + (1 - y) * np.log(1 - q))), float(
            np.mean((p >= 0.5) == (y == 1))
        )

    def gradients(self, x, y, output_grad=None):
        activations, derivatives = self.trace(x)
        p = activations[-1]
        q = np.clip(activations[-1], 1e-12, 1 - 1e-12)
        if output_grad is None:
            output_grad = (
                2 * (p - y)
                if self.task == "regression"
                else -(y / q - (1 - y) / (1 - q))
            )
        upstream_grad = output_grad / max(len(x), 1)
        weight_grads = []
        for layer_input, derivative, w in reversed(
            list(zip(activations, derivatives, self.w, strict=False))
        ):
            weight_grads.insert(0, layer_input.T @ (upstream_grad * derivative))
            upstream_grad = (upstream_grad * derivative) @ w.T
        return weight_grads

    def step(self, x, y, optimizer, rate):
        self.t += 1
        for k, g in enumerate(self.gradients(x, y)):
            direction = g
            if optimizer != "sgd":
                direction = self.m[k] = 0.9 * self.m[k] + 0.1 * g
            if optimizer == "adabelief":
                self.s[k] = 0.999 * self.s[k] + 0.001 * (g - self.m[k]) ** 2
                direction = (
                    self.m[k]
                    / (1 - 0.9**self.t)
                    / (np.sqrt(self.s[k] / (1 - 0.999**self.t)) + 1e-8)
                )
            self.w[k] = self.w[k] - rate * direction

    def fit(
        self,
        get_batches,
        val_data,
        optimizer,
        rate,
        epochs,
        patience,
        min_delta,
        min_epochs,
    ):
        """Train with early stopping and restore the best weights. Return both loss histories and the best epoch."""
        train_losses = []
        val_losses = []
        best = (np.inf, None)
        best_weights = None
        stale_epochs = 0
        for epoch in range(1, epochs + 1):
            losses = []
            for batch in get_batches(epoch):
                losses.append(self.scores(*batch)[0])
                self.step(*batch, optimizer, rate)
            train_losses.append(sum(losses) / len(losses))
            val_losses.append(self.scores(*val_data)[0])
            stale_epochs += epoch > min_epochs
            if val_losses[-1] < best[0] - min_delta:
                best = (val_losses[-1], epoch)
                best_weights = list(self.w)
                stale_epochs = 0
            if stale_epochs == patience:
                break
        self.w = best_weights or self.w
        return train_losses, val_losses, best[1]

    def cells(self, *matrix_lists):
        """Return one row per weight: network ID, 1-based (layer, row, column), and its value in each matrix list."""
        return [
            (
                self.id,
                k + 1,
                i + 1,
                j + 1,
                *(float(matrices[k][i, j]) for matrices in matrix_lists),
            )
            for k, w in enumerate(self.w)
            for i, j in np.ndindex(w.shape)
        ]
