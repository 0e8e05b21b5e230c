"""Standard scaling by the mean and the population standard deviation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions.numeric import finite_or_null
from sweepframe.functions.reshape import explode_to_rows
from sweepframe.operators.joins import join_lookup

# Fallback standard deviation for constant features, to avoid division by zero.
CONSTANT_FEATURE_STD = 1e-8


def scaler_aggregates(features: Sequence[Column | str]) -> list[Column]:
    """Build the ``feature_mean`` and ``feature_std`` aggregates as arrays with one element per feature.

    Constant features are detected by comparing min and max, since floating-point error can leave the
    standard deviation slightly above 0. The constant is used as the mean, so it scales to exactly 0.
    """
    means, stddevs = [], []
    for feature in features:
        is_constant = (F.min(feature) == F.max(feature)) | (F.stddev_pop(feature) == 0)
        means.append(F.when(is_constant, F.min(feature)).otherwise(F.avg(feature)))
        stddevs.append(
            F.when(is_constant, CONSTANT_FEATURE_STD).otherwise(F.stddev_pop(feature))
        )
    return [
        F.array(*means).alias("feature_mean"),
        F.array(*stddevs).alias("feature_std"),
    ]


def fit_scalers(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit one scaler per group, or a global scaler if ``group_cols`` is empty. All feature values must be finite."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"), *scaler_aggregates(features)
    )


def explode_scalers(
    scalers: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode fitted scalers into one row per ``feature``, with ``n``, ``mean`` and ``std``."""
    entries = (
        {
            "feature": name,
            "n": F.col("n"),
            "mean": F.get("feature_mean", index),
            "std": F.get("feature_std", index),
        }
        for index, name in enumerate(features)
    )
    return scalers.select(*group_cols, explode_to_rows(entries))


def standardize_features(
    features: Sequence[str],
    mean: Sequence[float] | Column,
    std: Sequence[float] | Column,
) -> list[Column]:
    """Return the standardized features as ``z1``, ``z2`` and so on. Non-finite values become null."""
    return [
        ((finite_or_null(name) - F.lit(mean[index])) / F.lit(std[index])).alias(
            f"z{index + 1}"
        )
        for index, name in enumerate(features)
    ]


def scale_within_groups(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Replace the features, which must be finite, with their z-scores within each group."""
    scaled_cols = standardize_features(
        features, F.col("feature_mean"), F.col("feature_std")
    )
    return join_lookup(
        df, fit_scalers(df, features, group_cols).drop("n"), group_cols
    ).select(*df.drop(*features).columns, *scaled_cols)
