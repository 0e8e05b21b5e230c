"""Weight update rules.

A rule maps weights ``w``, their gradient ``g``, two state values ``m`` and ``s`` and the number
``t`` of this update, from 1, to the new ``(w, m, s)``. The rules use only arithmetic operators,
so the same code updates the columns of a weight table and the vectors of a running fit.
"""

from collections.abc import Callable
from functools import partial

from sweepframe.functions.levels import OPTIMIZER_ALIASES

UpdateRule = Callable[..., tuple]


def sgd(w, g, m, s, t, *, rate=0.01):
    """Plain gradient descent, which keeps no state."""
    return w - rate * g, m, s


def momentum(w, g, m, s, t, *, rate=0.01, decay=0.9):
    """Descent along ``m``, a moving average of gradients. Unlike a plain sum, it does not lengthen the step."""
    m = decay * m + (1 - decay) * g
    return w - rate * m, m, s


def adabelief(
    w, g, m, s, t, *, rate=0.001, decay=0.9, spread_decay=0.999, epsilon=1e-8
):
    """AdaBelief (Zhuang et al., 2020), without the paper's constant inside ``s``.

    ``s`` tracks how far gradients stray from their average ``m``; steps are long where they agree.
    """
    m = decay * m + (1 - decay) * g
    s = spread_decay * s + (1 - spread_decay) * (g - m) ** 2
    return (
        w
        - rate * (m / (1 - decay**t)) / ((s / (1 - spread_decay**t)) ** 0.5 + epsilon),
        m,
        s,
    )


_UPDATE_RULES = {"sgd": sgd, "momentum": momentum, "adabelief": adabelief}


def get_update_rule(optimizer: str, rate: float) -> UpdateRule:
    """The rule that an optimizer name in any case stands for, at the given learning rate."""
    if str(optimizer).lower() not in OPTIMIZER_ALIASES:
        raise ValueError(
            f"Unknown optimizer {optimizer!r}; choose from {sorted(OPTIMIZER_ALIASES)}"
        )
    return partial(_UPDATE_RULES[OPTIMIZER_ALIASES[optimizer.lower()]], rate=rate)
