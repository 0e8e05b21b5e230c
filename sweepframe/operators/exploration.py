"""Tables for standard exploratory plots, computed from the train split only."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.operators import distributions, profiles, quantiles
from sweepframe.operators.preparation import PreparedDataset
from sweepframe.problems import Problem
from sweepframe.runtime import materialize_table


def class_densities(df: DataFrame, problem: Problem) -> DataFrame:
    """Compute each feature's density curve per class, weighted by class share."""
    return distributions.density_curves(
        df, problem.features, problem.label, margin=3.0, order=4
    )


def label_density(df: DataFrame, problem: Problem) -> DataFrame:
    """Compute the density curve of a numeric label."""
    return distributions.density_curves(df, [problem.label]).drop("feature")


def get_exploratory_table_builders(
    dataset: PreparedDataset,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each table that applies to the problem's task, keyed by table name."""
    problem = dataset.problem
    features, label = problem.features, problem.label
    train_df = materialize_table(dataset.train.select(*problem.values))
    if problem.class_column:
        values_df = quantiles.unpivot_finite_values(
            train_df, features, "feature", [label]
        )
        builders = {
            "class_quartiles": lambda: quantiles.quartile_table(
                values_df, [label, "feature"]
            ),
            "class_counts": lambda: train_df.groupBy(label).agg(
                F.count("*").alias("n")
            ),
            "pair_counts": lambda: distributions.pair_counts(train_df, features, label),
            "densities": lambda: class_densities(train_df, problem),
        }
    else:
        builders = {
            "correlations": lambda: profiles.correlations(train_df, problem.values),
            "histogram": lambda: distributions.histogram(train_df, label),
            "density": lambda: label_density(train_df, problem),
        }
    return builders | {
        "box_statistics": lambda: distributions.box_statistics(train_df, features)
    }
