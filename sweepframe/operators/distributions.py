"""Aggregations for exploratory plots: histograms, densities, pair counts and box plot statistics."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.functions.numeric import equal_width_bin
from sweepframe.functions.reshape import explode_to_rows
from sweepframe.operators.joins import attach_known, join_null_safe, create_lookup_table
from sweepframe.operators.quantiles import (
    exact_quantiles,
    unpivot_finite_values,
    quartile_table,
)
from sweepframe.operators.scaling import scaler_aggregates
from sweepframe.runtime import collect_bounded

DENSITY_POINTS = 200
PAIR_BINS = 20
MAX_BINS = 2**31 - 1
# Whiskers extend up to this many IQRs past the box. The tolerance keeps values on a fence from counting as outliers.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

_CELLS_PER_BANDWIDTH = 8
# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_MAX_CURVES = 100_000


def _bin_count(n: int, value_range: float, iqr: float) -> int:
    """Return the larger of the bin counts from Sturges' rule and the Freedman-Diaconis rule."""
    if value_range == 0:
        return 1
    bin_width = value_range / (math.log2(n) + 1)
    if iqr > 0:
        bin_width = min(bin_width, 2 * iqr / n ** (1 / 3))
    return math.ceil(value_range / bin_width)


def histogram(df: DataFrame, column: str) -> DataFrame:
    """Count a column's finite values in equal-width bins, including empty bins.

    The bin count is derived from the data. Raises ``ValueError`` if an extreme outlier pushes it above ``MAX_BINS``.
    """
    values_df = unpivot_finite_values(df, [column], "column_name")
    quantiles = exact_quantiles(values_df, ["column_name"], (0.0, 0.25, 0.75, 1.0))
    n, (low, q1, q3, high) = quantiles.get((column,), (0, [0.0] * 4))
    num_bins = _bin_count(n, high - low, q3 - q1)
    if num_bins > MAX_BINS:
        raise ValueError(
            f"{column} spans {low:g} to {high:g}, which calls for {num_bins} bins; filter its outliers first"
        )

    binned_df = values_df.select(
        equal_width_bin(F.col("value"), low, high, num_bins).alias("bin"),
        F.lit(1).alias("hit"),
    )
    all_bins_df = df.sparkSession.range(num_bins if n else 0).selectExpr(
        "int(id) AS bin", "0 AS hit"
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy("bin")
        .agg(F.sum("hit").alias("frequency"))
    )
    return counts_df.select(
        "bin",
        (low + F.col("bin") * (high - low) / num_bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * (high - low) / num_bins).alias("bin_high"),
        "frequency",
    )


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    label: str | None = None,
    margin: float = 0.0,
    num_points: int = DENSITY_POINTS,
    order: int = 12,
) -> DataFrame:
    """Estimate the Gaussian kernel density of each ``feature`` on a grid, using Scott's rule for the bandwidth.

    If ``label`` is given, each class gets a curve weighted by its share of rows. The grid extends ``margin``
    bandwidths past the minimum and maximum. Series with fewer than two distinct values are omitted.

    Uses the fast Gauss transform to avoid evaluating every value at every grid point: values are
    aggregated into Taylor moments per cell, each an eighth of a bandwidth wide, and the cells are
    evaluated on the grid. An even ``order`` keeps densities positive. Order 12 is as accurate as
    summing the kernels directly, and order 4 is within 0.03% wherever a curve is visible.
    """
    label_columns = [label] if label else []
    keys = ["feature", *label_columns]
    values_df = unpivot_finite_values(df, columns, "feature", label_columns)
    summary_df = values_df.groupBy(*keys).agg(
        *map(F.expr, ("count(*)", "std(value)", "min(value)", "max(value)"))
    )
    series_stats = collect_bounded(summary_df, _MAX_CURVES, "density curves")

    feature_counts = dict.fromkeys(columns, 0)
    for row in series_stats:
        feature_counts[row.feature] += row[len(keys)]
    grids = {}
    for *key, n, std, low, high in series_stats:
        if low < high and std > 0:
            bandwidth = std * n**-0.2
            start = low - margin * bandwidth
            stop = high + margin * bandwidth
            height = 1 / (feature_counts[key[0]] * bandwidth * math.sqrt(2 * math.pi))
            grids[tuple(key)] = (
                start,
                (stop - start) / (num_points - 1),
                bandwidth,
                height,
            )
    grid_schema = "start double, step double, bandwidth double, height double"

    # From here on, distances are in bandwidths from the start of the grid.
    moments = [
        f"sum({' * '.join(['weight'] + ['shift'] * k)}) / {math.factorial(k)} AS m{k}"
        for k in range(order + 1)
    ]
    cells_df = (
        attach_known(values_df, keys, grids, grid_schema)
        .selectExpr(*keys, "(value - start) / bandwidth AS place")
        .selectExpr(
            "*",
            f"rint(place * {_CELLS_PER_BANDWIDTH}) / {_CELLS_PER_BANDWIDTH} AS centre",
        )
        .selectExpr("*", "place - centre AS shift")
        .selectExpr("*", "exp(-shift * shift / 2) AS weight")
        .groupBy(*keys, "centre")
        .agg(*map(F.expr, moments))
    )
    polynomial = f"m{order}"
    for k in reversed(range(order)):
        polynomial = f"m{k} + gap * ({polynomial})"
    contributions_df = (
        attach_known(cells_df, keys, grids, grid_schema)
        .selectExpr("*", "step / bandwidth AS stride")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(0, floor((centre - {_KERNEL_CUTOFF}) / stride)),"
            f" least({num_points - 1}, ceil((centre + {_KERNEL_CUTOFF}) / stride)))) AS point",
        )
        .selectExpr("*", "point * stride - centre AS gap")
        .selectExpr(
            *keys,
            "start",
            "step",
            "point",
            f"height * exp(-gap * gap / 2) * ({polynomial}) AS density",
        )
    )
    all_points_df = create_lookup_table(values_df, keys, grids, grid_schema).selectExpr(
        *keys,
        "start",
        "step",
        f"explode(sequence(0L, {num_points - 1})) AS point",
        "0D AS density",
    )
    return (
        contributions_df.unionByName(all_points_df)
        .groupBy(*keys, F.col("point").cast("int").alias("point"))
        .agg(
            F.expr("first(start + point * step) AS x"),
            F.sum("density").alias("density"),
        )
    )


def pair_counts(
    df: DataFrame, features: Sequence[str], label: str, num_bins: int = PAIR_BINS
) -> DataFrame:
    """Compute a per-class 2D histogram for each pair of finite features, omitting empty bins."""
    mins, maxs = df.agg(
        F.array(*map(F.min, features)), F.array(*map(F.max, features))
    ).first()
    binned_df = df.select(
        label,
        *(
            equal_width_bin(F.col(name), low, high, num_bins).alias(name)
            for name, low, high in zip(features, mins, maxs, strict=True)
        ),
    )
    pairs = explode_to_rows(
        {"a": a, "b": b, "bin_a": F.col(features[a]), "bin_b": F.col(features[b])}
        for a, b in combinations(range(len(features)), 2)
    )
    counts_df = (
        binned_df.select(label, pairs)
        .groupBy("a", "b", label, "bin_a", "bin_b")
        .agg(F.count("*").alias("n"))
    )
    feature_names = F.lit(list(features))
    return counts_df.select(
        F.get(feature_names, "a").alias("feature_a"),
        F.get(feature_names, "b").alias("feature_b"),
        label,
        "bin_a",
        "bin_b",
        "n",
    )


def box_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's quartiles, whiskers and outlier counts for the ``raw`` and ``scaled`` stages.

    Standard scaling preserves order, so the scaled statistics are derived from the raw ones.
    """
    values_df = unpivot_finite_values(df, features, "feature")
    value = F.col("value")
    fence_offset = (
        WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + FENCE_TOLERANCE
    )
    is_low_outlier = value < F.col("q1") - fence_offset
    is_high_outlier = value > F.col("q3") + fence_offset
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, value)
    stats_df = (
        join_null_safe(
            values_df,
            quartile_table(values_df, ["feature"]),
            ["feature"],
            hint="broadcast",
        )
        .groupBy("feature")
        .agg(
            *(F.first(name).alias(name) for name in ("q1", "median", "q3")),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.count_if(is_low_outlier).alias("outliers_low"),
            F.count_if(is_high_outlier).alias("outliers_high"),
            *scaler_aggregates([value]),
        )
    )
    raw = {
        name: F.col(name)
        for name in ("q1", "median", "q3", "whisker_low", "whisker_high")
    }
    scaled = {
        name: F.expr(f"({name} - feature_mean[0]) / feature_std[0]") for name in raw
    }
    stages = explode_to_rows([{"stage": "raw", **raw}, {"stage": "scaled", **scaled}])
    return stats_df.select("feature", stages, "outliers_low", "outliers_high")
