"""Column expressions over a loss history: an array with one value per epoch. Epochs are 1-based."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sweepframe.functions.numeric import finite_or_null, is_finite

# A loss has converged once it stays within this fraction of its final value, or within the absolute floor.
RELATIVE_TOLERANCE = 0.01
TOLERANCE_FLOOR = 1e-4


class Tolerance(NamedTuple):
    """Convergence tolerance: a ``relative`` fraction of the final loss, with an absolute minimum of ``floor``."""

    relative: float = RELATIVE_TOLERANCE
    floor: float = TOLERANCE_FLOOR


def final_loss(history: Column | str) -> Column:
    """Return the last loss, even if it is NaN or infinite."""
    return F.try_element_at(history, F.lit(-1))


def least_finite(history: Column | str) -> Column:
    """Return the minimum finite loss, or null if there is none."""
    return finite_or_null(F.array_min(F.array_remove(history, -math.inf)))


def count_non_finite_epochs(history: Column | str) -> Column:
    """Count the losses that are null, NaN or infinite."""
    return F.size(F.filter(history, lambda loss: ~is_finite(loss)))


def convergence_tolerance(
    final: Column, relative: float = RELATIVE_TOLERANCE, floor: float = TOLERANCE_FLOOR
) -> Column:
    """Return how far a converged loss may deviate from the final loss, or null if the final loss is not finite."""
    return F.when(is_finite(final), F.greatest(F.lit(floor), relative * F.abs(final)))


def convergence_epoch(
    history: Column | str,
    relative: float = RELATIVE_TOLERANCE,
    floor: float = TOLERANCE_FLOOR,
) -> Column:
    """Return the first epoch from which every loss is within :func:`convergence_tolerance` of the final loss.

    This measures stability, not quality: a run that never learns converges immediately. A history
    that ends in NaN or infinity has no tolerance band, and converges at its last epoch.
    """

    def find_converged_epoch(ref: Column) -> Column:
        outliers = F.transform(
            history,
            lambda loss, i: F.when(F.abs(loss - ref.loss) <= ref.band, 0).otherwise(
                i + 1
            ),
        )
        return F.when(ref.band.isNull(), F.size(history)).otherwise(
            F.array_max(outliers) + 1
        )

    # Pass the tolerance as a lambda argument so that it is evaluated once instead of once per epoch.
    final = final_loss(history)
    ref = F.struct(
        final.alias("loss"), convergence_tolerance(final, relative, floor).alias("band")
    )
    return F.transform(F.array(ref), find_converged_epoch)[0]


def summarize_loss_history(
    train: Column | str,
    val: Column | str,
    relative: float = RELATIVE_TOLERANCE,
    floor: float = TOLERANCE_FLOOR,
) -> dict[str, Column]:
    """Return summary metrics of a run's training and validation losses, keyed by column name.

    ``best_val_loss`` is the minimum finite loss, regardless of which checkpoint the run saved.
    Convergence is measured on the training loss.
    """
    return {
        "epochs_ran": F.size(train),
        "final_train_loss": final_loss(train),
        "final_val_loss": final_loss(val),
        "best_val_loss": least_finite(val),
        "best_epoch": F.array_position(val, least_finite(val)).cast("int"),
        "band": convergence_tolerance(final_loss(train), relative, floor),
        "convergence_epoch": convergence_epoch(train, relative, floor),
    }


def _is_improvement(loss: Column, best_loss: Column, min_delta: Column) -> Column:
    return (loss < F.nanvl(best_loss - min_delta, F.lit(-math.inf))) & (
        loss > -math.inf
    )


def _epoch_state(epoch: Column, checkpoint_epoch: Column, best_loss: Column) -> Column:
    return F.struct(
        epoch.alias("epoch"),
        checkpoint_epoch.alias("checkpoint"),
        best_loss.alias("best"),
    )


def replay_stopping(
    history: Column | str,
    min_delta: Column,
    patience: Column | None = None,
    guard: Column | None = None,
    resume: Column | None = None,
) -> Column:
    """Replay early stopping over a validation loss history.

    An epoch is an improvement if its loss is finite and more than ``min_delta`` below that of the
    previous improvement. This is not a running minimum, so it needs a fold. The replay stops once
    ``patience`` epochs have passed since both the last improvement and the ``guard`` epoch;
    without ``patience`` it covers the whole history.

    Returns a struct of ``triggered``, ``stop_epoch``, ``checkpoint_epoch`` and ``checkpoint_loss``.
    Pass a previous result as ``resume`` to continue with the subsequent epochs.
    """

    def has_stopped(acc: Column) -> Column:
        if patience is None:
            return F.lit(False)
        return (acc.epoch - F.greatest(acc.checkpoint, F.lit(guard)) >= patience) & (
            acc.epoch > 0
        )

    def update_state(acc: Column, loss: Column) -> Column:
        epoch = acc.epoch + 1
        return (
            F.when(has_stopped(acc), acc)
            .when(
                _is_improvement(loss, acc.best, min_delta),
                _epoch_state(epoch, epoch, loss),
            )
            .otherwise(_epoch_state(epoch, acc.checkpoint, acc.best))
        )

    def build_result(acc: Column) -> Column:
        has_checkpoint = acc.checkpoint > 0
        return F.struct(
            has_stopped(acc).alias("triggered"),
            acc.epoch.alias("stop_epoch"),
            F.when(has_checkpoint, acc.checkpoint).alias("checkpoint_epoch"),
            F.when(has_checkpoint, acc.best).alias("checkpoint_loss"),
        )

    initial_state = F.lit(0), F.lit(0), F.lit(math.inf)
    if resume is not None:
        initial_state = map(
            F.coalesce,
            (resume.stop_epoch, resume.checkpoint_epoch, resume.checkpoint_loss),
            initial_state,
        )
    return F.aggregate(
        history, _epoch_state(*initial_state), update_state, build_result
    )


def find_plateaus(history: Column | str, min_delta: Column, shortest: int) -> Column:
    """Return the plateaus (spans without improvement) of at least ``shortest`` epochs, plus the final span.

    Each is a struct of the preceding ``checkpoint`` epoch (0 if none), that epoch's loss ``best``,
    and the plateau's last ``epoch``. Early stopping can only trigger within a plateau, so a single
    pass covers every guard and every patience of at least ``shortest``.
    """
    no_plateaus = F.array().cast(
        "array<struct<epoch: int, checkpoint: int, best: double>>"
    )

    def build_state(current: Column, earlier: Column) -> Column:
        return F.struct(current.alias("current"), earlier.alias("earlier"))

    def update_state(acc: Column, loss: Column) -> Column:
        current = acc.current
        epoch = acc.current.epoch + 1
        completed = F.when(
            current.epoch - current.checkpoint >= shortest,
            F.array_append(acc.earlier, current),
        )
        improved_state = build_state(
            _epoch_state(epoch, epoch, loss), completed.otherwise(acc.earlier)
        )
        plateau_state = build_state(
            _epoch_state(epoch, current.checkpoint, current.best), acc.earlier
        )
        return F.when(
            _is_improvement(loss, current.best, min_delta), improved_state
        ).otherwise(plateau_state)

    initial_state = build_state(
        _epoch_state(F.lit(0), F.lit(0), F.lit(math.inf)), no_plateaus
    )
    return F.aggregate(
        history,
        initial_state,
        update_state,
        lambda acc: F.array_append(acc.earlier, acc.current),
    )


def improvement_streak(history: Column, min_delta: Column) -> Column:
    """Count the consecutive epochs at the end of the history that each improved on the previous best loss."""

    def build_state(streak: Column, best_loss: Column) -> Column:
        return F.struct(streak.alias("streak"), best_loss.alias("best"))

    def update_state(acc: Column, loss: Column) -> Column:
        improved = _is_improvement(loss, acc.best, min_delta)
        return F.when(improved, build_state(acc.streak + 1, loss)).otherwise(
            build_state(F.lit(0), acc.best)
        )

    return F.aggregate(
        history, build_state(F.lit(0), F.lit(math.inf)), update_state
    ).streak
