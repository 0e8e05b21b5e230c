"""Learning problem definitions: the key, feature and label columns of each sample table."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sweepframe.functions.losses import TASKS
from sweepframe.functions.numeric import all_finite


@dataclass(frozen=True)
class Problem:
    """A sample table and its learning task, either ``classification`` or ``regression``.

    ``other_targets`` are neither features nor the label, but are included when detecting duplicates.
    ``key`` must be unique. ``table`` names the input table that the built-in jobs read.
    """

    name: str
    task: str
    features: tuple[str, ...]
    label: str
    other_targets: tuple[str, ...] = ()
    key: str = "row_id"
    table: str | None = None

    def __post_init__(self):
        if self.task not in TASKS:
            raise ValueError(f"Unknown task {self.task!r}; choose from {sorted(TASKS)}")

    @property
    def values(self) -> tuple[str, ...]:
        """All feature and target columns. Rows that match on all of them are duplicates."""
        return (*self.features, self.label, *self.other_targets)

    @property
    def class_column(self) -> str | None:
        """The column to stratify splits by, if any."""
        return self.label if self.task == "classification" else None

    def is_usable(self) -> Column:
        """Return a predicate that is true where all features are finite and the label is valid for the task."""
        return all_finite(self.features) & TASKS[self.task].accepts(F.col(self.label))

    def require_width(self, expected: int, consumer_name: str) -> None:
        """Raise ValueError unless the table has the number of features that ``consumer_name`` expects."""
        if expected != len(self.features):
            raise ValueError(
                f"{consumer_name} expects {expected} features, but {self.name} has {len(self.features)}"
            )


CLASSIFICATION = Problem(
    name="classification",
    task="classification",
    table="banknote_scans",
    features=("f1", "f2", "f3", "f4"),
    label="class_label",
)

REGRESSION = Problem(
    name="regression",
    task="regression",
    table="buildings",
    # Building design measurements, in source column order.
    features=(
        "relative_compactness",
        "surface_area",
        "wall_area",
        "roof_area",
        "overall_height",
        "orientation",
        "glazing_area",
        "glazing_area_distribution",
    ),
    label="heating_load",
    other_targets=("cooling_load",),
)

PROBLEMS = (CLASSIFICATION, REGRESSION)
