"""Synchronous data-parallel training of many runs at once.

One Spark job computes the gradients of all runs due for an update, so a grid needs barely more
scans than a single run. Gradients are summed over the whole batch before any weight is updated,
so the model is the same on any number of executors, up to floating-point summation order.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from sweepframe.models.batching import Batch
from sweepframe.models.blocks import EvaluationRequest
from sweepframe.models.catalog import chunk_by_weight_count
from sweepframe.models.dense import Means, Network, Objective
from sweepframe.models.samples import Samples
from sweepframe.models.updates import UpdateRule

logger = logging.getLogger(__name__)


class EarlyStopping(NamedTuple):
    """Stop after ``patience`` epochs with no improvement above ``min_delta``, not counting the first ``guard`` epochs."""

    patience: int = 10
    min_delta: float = 1e-4
    guard: int = 20


@dataclass(eq=False)
class Run:
    """Training configuration and state for one network.

    Without ``batch_rows``, each epoch is one full-batch update. ``validate_on`` names the split
    to score after each epoch, if any. With ``stopping``, the run restores the weights from its
    best epoch; otherwise it keeps the final weights. ``m``, ``s`` and ``steps_done`` are the
    optimizer state and can be supplied to resume training. With ``max_loss``, the run stops
    after an epoch whose training loss exceeds that limit or is NaN.
    """

    network: Network
    objective: Objective
    update: UpdateRule
    epochs: int
    dataset: int = 0
    train_rows: int = 0
    batch_rows: int | None = None
    validate_on: str | None = None
    stopping: EarlyStopping | None = None
    m: np.ndarray | None = None
    s: np.ndarray | None = None
    steps_done: int = 0
    max_loss: float | None = None

    train_losses: list[float] = field(default_factory=list, init=False)
    train_metrics: list[float] = field(default_factory=list, init=False)
    val_losses: list[float] = field(default_factory=list, init=False)
    val_metrics: list[float] = field(default_factory=list, init=False)
    best_epoch: int | None = field(default=None, init=False)
    _batches: list[tuple[float, float]] = field(default_factory=list, init=False)
    _checkpoint: tuple | None = field(default=None, init=False)
    _stopped: bool = field(default=False, init=False)

    def __post_init__(self):
        if self.stopping and not self.validate_on:
            raise ValueError("Early stopping needs a split to validate on")
        if self.m is None:
            self.m, self.s = np.zeros((2, self.network.weights.size))

    @property
    def epochs_ran(self) -> int:
        """The number of epochs completed."""
        return len(self.train_losses)

    @property
    def best_val_loss(self) -> float | None:
        """The validation loss of the best epoch."""
        return self.val_losses[self.best_epoch - 1] if self.best_epoch else None

    @property
    def steps_per_epoch(self) -> int:
        """The number of batches per epoch, including a final partial batch."""
        return (
            max(1, math.ceil(self.train_rows / self.batch_rows))
            if self.batch_rows
            else 1
        )

    @property
    def next_batch(self) -> Batch | None:
        """The mini-batch for the next update, or None for full-batch training."""
        batch = Batch(
            self.epochs_ran, len(self._batches), self.batch_rows, self.train_rows
        )
        return batch if self.steps_per_epoch > 1 else None

    @property
    def wants_validation(self) -> bool:
        """Whether validation is pending for the last completed epoch."""
        return self.validate_on is not None and len(self.val_losses) < self.epochs_ran

    @property
    def wants_step(self) -> bool:
        """Whether any training steps remain."""
        diverged = (
            self.max_loss is not None
            and self.epochs_ran
            and not self.train_losses[-1] <= self.max_loss
        )
        return not (self._stopped or diverged) and self.epochs_ran < self.epochs

    def scoring_request(self, split: str) -> EvaluationRequest:
        """Build a request for the loss and metric of the current weights on a split."""
        return EvaluationRequest(self.dataset, split, self.network, self.objective)

    def step_request(self) -> EvaluationRequest:
        """Build a request for the gradient of the next batch."""
        return self.scoring_request("train")._replace(
            gradient=True, batch=self.next_batch
        )

    def take_step(self, batch: Means) -> None:
        """Update the weights. An epoch's training loss is the unweighted mean of its pre-update batch losses."""
        self.steps_done += 1
        weights, self.m, self.s = self.update(
            self.network.weights, batch.gradient, self.m, self.s, self.steps_done
        )
        self.network = self.network._replace(weights=weights)
        self._batches.append((batch.loss, batch.metric))
        if len(self._batches) == self.steps_per_epoch:
            loss, metric = np.mean(self._batches, axis=0).tolist()
            self.train_losses.append(loss)
            self.train_metrics.append(metric)
            self._batches.clear()

    def take_epoch(
        self,
        weights: np.ndarray,
        m: np.ndarray,
        s: np.ndarray,
        loss: float,
        metric: float,
    ) -> None:
        """Record the result of a full epoch that was trained externally, together with other runs."""
        self.steps_done += self.steps_per_epoch
        self.network, self.m, self.s = (
            self.network._replace(weights=weights.copy()),
            m.copy(),
            s.copy(),
        )
        self.train_losses.append(loss)
        self.train_metrics.append(metric)

    def record_validation(self, scores: Means) -> None:
        """Record scores and checkpoint on improvement. With early stopping, restore the best one when the run ends."""
        self.val_losses.append(scores.loss)
        self.val_metrics.append(scores.metric)
        best_loss = self.best_val_loss if self.best_epoch else math.inf
        if math.isfinite(scores.loss) and scores.loss < best_loss - (
            self.stopping.min_delta if self.stopping else 0.0
        ):
            self.best_epoch = self.epochs_ran
            self._checkpoint = (
                self.network.weights.copy(),
                np.copy(self.m),
                np.copy(self.s),
                self.steps_done,
            )
        if self.stopping:
            self._stopped = (
                self.epochs_ran - max(self.best_epoch or 0, self.stopping.guard)
                >= self.stopping.patience
            )
            if self._checkpoint and not self.wants_step:
                weights, self.m, self.s, self.steps_done = self._checkpoint
                self.network = self.network._replace(weights=weights)


def _select_runs_to_update(runs: Sequence[Run]) -> list[Run]:
    """Select the runs to update next. Runs with larger batches wait for the rest, so all read the same rows."""
    spans = {
        run: [
            (run.epochs_ran, fraction)
            for fraction in (run.next_batch.span if run.next_batch else (0.0, 1.0))
        ]
        for run in runs
        if run.wants_step
    }
    earliest_end = min((end for _, end in spans.values()), default=None)
    return [run for run, (start, _) in spans.items() if start < earliest_end]


def _evaluate_distinct_requests(
    samples: Samples, requests: Sequence[EvaluationRequest]
) -> list[Means]:
    """Evaluate requests, deduplicating identical ones from runs that still share a network."""
    keys = [
        (id(req.network), id(req.objective), req.part, req.gradient, req.batch)
        for req in requests
    ]
    distinct = dict(zip(keys, requests, strict=True))
    results = dict(zip(distinct, samples.measure(list(distinct.values())), strict=True))
    return [
        results[key]._replace(gradient=results[key].gradient.copy()) for key in keys
    ]


def fit(samples: Samples, runs: Sequence[Run]) -> None:
    """Train the runs to completion, in place. A diverging run does not affect the others.

    An epoch's validation uses the same weights as the next epoch's first gradient, so the two
    share a job. That gradient is discarded if the validation stops the run.
    """
    run_numbers = {run: number for number, run in enumerate(runs, 1)}
    for chunk in chunk_by_weight_count(runs):
        while any(run.wants_validation or run.wants_step for run in chunk):
            runs_to_validate = [run for run in chunk if run.wants_validation]
            runs_to_update = _select_runs_to_update(chunk)
            requests = [
                run.scoring_request(run.validate_on) for run in runs_to_validate
            ]
            results = _evaluate_distinct_requests(
                samples, requests + [run.step_request() for run in runs_to_update]
            )
            for run, scores in zip(runs_to_validate, results, strict=False):
                run.record_validation(scores)
                progress = (
                    run_numbers[run],
                    run.epochs_ran,
                    run.train_losses[-1],
                    scores.loss,
                    scores.metric,
                )
                logger.info(
                    "run %d, epoch %d: train loss %.6g, val loss %.6g, val metric %.6g",
                    *progress
                )
            with np.errstate(all="ignore"):
                for run, batch in zip(
                    runs_to_update, results[len(runs_to_validate) :], strict=True
                ):
                    if run.wants_step:
                        run.take_step(batch)


def score(samples: Samples, runs: Sequence[Run], split: str) -> list[Means]:
    """Compute the loss and metric of each run's current weights on one split of its dataset."""
    return [
        scores
        for chunk in chunk_by_weight_count(runs)
        for scores in samples.measure([run.scoring_request(split) for run in chunk])
    ]


def finite_or_none(value: float | None) -> float | None:
    """Replace NaN and infinity with None for reporting."""
    return value if value is not None and math.isfinite(value) else None
