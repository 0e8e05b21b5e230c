"""Prepare model-ready splits from a raw sample table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sweepframe.functions.reshape import explode_to_rows
from sweepframe.operators.cleaning import deduplicate_rows, replace_nan_with_null
from sweepframe.operators.ordering import DEFAULT_SEED
from sweepframe.operators.scaling import fit_scalers, standardize_features
from sweepframe.operators.splits import SPLITS, SplitSizes, assign_splits
from sweepframe.problems import Problem
from sweepframe.runtime import materialize_table, create_local_dataframe


@dataclass(frozen=True)
class PreparedDataset:
    """A problem's usable, unscaled ``rows``, each assigned to a ``split``.

    ``cleaned`` holds both usable and unusable rows. Its ``copies`` column counts the source rows each one represents.
    """

    problem: Problem
    rows: DataFrame
    sizes: SplitSizes
    cleaned: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training split. Fit only on these rows to avoid data leakage."""
        return self.rows.filter("split = 'train'")

    @cached_property
    def scaler(self) -> Row:
        """``feature_mean`` and ``feature_std`` of the training split, fitted on first access."""
        return fit_scalers(self.train, self.problem.features).first()

    def samples(self, scale: bool = True) -> DataFrame:
        """Return the key, split, optionally scaled features (``z1``, ``z2``, ...) and unscaled label."""
        feature_names = self.problem.features
        if scale:
            features = standardize_features(
                feature_names, self.scaler.feature_mean, self.scaler.feature_std
            )
        else:
            features = [
                F.col(name).alias(f"z{index}")
                for index, name in enumerate(feature_names, 1)
            ]
        return self.rows.select(
            self.problem.key, "split", *features, self.problem.label
        )

    def scaler_table(self) -> DataFrame:
        """Return the fitted scaler parameters, one row per feature."""
        entries = zip(
            self.problem.features,
            self.scaler.feature_mean,
            self.scaler.feature_std,
            strict=True,
        )
        return create_local_dataframe(
            self.rows.sparkSession, entries, "feature string, mean double, std double"
        )

    def size_table(self) -> DataFrame:
        """Return the row count and feature count of each split."""
        shapes = [
            (split, count, len(self.problem.features))
            for split, count in zip(SPLITS, self.sizes, strict=True)
        ]
        return create_local_dataframe(
            self.rows.sparkSession,
            shapes,
            "split string, row_count bigint, feature_count int",
        )

    def row_counts(self) -> DataFrame:
        """Return a one-row summary of input, duplicate, unusable and per-split row counts.

        Also reports the number of missing values after deduplication.
        """
        columns = self.problem.values
        counts = replace_nan_with_null(self.cleaned, columns).agg(
            F.expr("coalesce(sum(copies), 0) AS rows_read"),
            F.expr("coalesce(sum(copies - 1), 0) AS repeats_removed"),
            sum(F.count_if(F.isnull(name)) for name in columns).alias("missing_values"),
            (F.count("*") - sum(self.sizes)).alias("unusable_rows"),
        )
        return counts.selectExpr(
            "*",
            *(
                f"{size}L AS {split}_rows"
                for split, size in self.sizes._asdict().items()
            ),
        )


def prepare(
    rows: DataFrame, problem: Problem, clean: bool = True, seed: int = DEFAULT_SEED
) -> PreparedDataset:
    """Deduplicate if ``clean`` is set, filter to usable rows, and split them 60/20/20.

    Deduplication is the only shuffle of the table. Its result is materialized because the
    split, the scaler and the caller all read it.
    """
    if clean:
        cleaned_df = materialize_table(
            deduplicate_rows(rows, problem.values, problem.key)
        )
    else:
        cleaned_df = rows.select(problem.key, *problem.values, F.lit(1).alias("copies"))
    usable_df = cleaned_df.filter(problem.is_usable())
    split_df, sizes = assign_splits(
        usable_df, problem.key, problem.class_column, seed=seed
    )
    return PreparedDataset(
        problem,
        split_df.select(*usable_df.columns, "split"),
        sizes.get((), SplitSizes(0, 0, 0)),
        cleaned_df,
    )


def compute_split_stats(samples: DataFrame, column: str) -> DataFrame:
    """Compute ``row_count`` and the population ``std`` of ``column`` for each split, including empty splits."""
    split_filters = {split: F.col("split") == split for split in SPLITS}
    return samples.agg(
        explode_to_rows(
            {
                "split": split,
                "row_count": F.count_if(in_split),
                "std": F.stddev_pop(F.when(in_split, F.col(column))),
            }
            for split, in_split in split_filters.items()
        )
    )
