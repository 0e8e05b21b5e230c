"""Sweep factors, their level names and their display order in reports."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_COLUMNS = ("problem_name", "architecture", "optimizer", "learning_rate", "batch")

# The levels of the standard sweep, in display order.
STANDARD_LEVELS = {
    "architecture": ("A1", "A2"),
    "optimizer": ("sgd", "momentum", "adabelief"),
    "learning_rate": (0.1, 0.001),
    "batch": (16, 64),
}

# Accepted spellings of each optimizer, in lower case.
OPTIMIZER_ALIASES = {
    "sgd": "sgd",
    "momentum": "momentum",
    "momentumsgd": "momentum",
    "momentum_sgd": "momentum",
    "adabelief": "adabelief",
}

# Display labels for the standard architectures in reports.
DEPTH_LABELS = {"A1": "A1 (1 hidden layer)", "A2": "A2 (3 hidden layers)"}


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def update_rule_name(optimizer: Column) -> Column:
    """Resolve a case-insensitive optimizer name to its canonical update rule, or null if it is unknown."""
    return _map_lookup(F.lower(optimizer), OPTIMIZER_ALIASES)


def depth_label(architecture: Column) -> Column:
    """Label a standard architecture with its depth. Other names are returned unchanged."""
    return F.coalesce(_map_lookup(architecture, DEPTH_LABELS), architecture)


def level_position(level: Column, levels: Sequence) -> Column:
    """Return the 1-based position of ``level`` in ``levels``, or null if it is not listed."""
    return F.coalesce(
        *(
            F.when(level == candidate, position)
            for position, candidate in enumerate(levels, 1)
        )
    )
