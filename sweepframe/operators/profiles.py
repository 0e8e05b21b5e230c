"""Column profiling: missing values, descriptive statistics, correlations and sketch-based estimates."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.functions.numeric import finite_or_null
from sweepframe.functions.reshape import alias_columns, explode_to_rows
from sweepframe.operators.cleaning import normalize_floats, replace_nan_with_null
from sweepframe.operators.correlations import MOMENTS, coefficient, partition_moments
from sweepframe.operators.quantiles import (
    QUARTILES,
    unpivot_finite_values,
    quartile_table,
)
from sweepframe.runtime import ship_package

# The quantile sketch's rank error is 1/accuracy. The HyperLogLog sketch's relative error is about 0.8%.
_QUANTILE_ACCURACY = 4000
_DISTINCT_SKETCH_BITS = 14


def _union_scopes(
    overall_df: DataFrame, grouped_df: DataFrame, group_scope: str
) -> DataFrame:
    """Union overall and per-group statistics. ``scope`` distinguishes them, since a group key may be null."""
    scoped_df = grouped_df.withColumn("scope", F.lit(group_scope))
    return scoped_df.unionByName(
        overall_df.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )


def missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position, data type, and non-null and missing counts. NaN counts as missing."""
    dtypes = dict(rows.dtypes)
    counts = replace_nan_with_null(rows, columns).agg(
        F.count("*").alias("n"), F.array(*map(F.count, columns)).alias("present")
    )
    entries = explode_to_rows(
        {
            "column_name": name,
            "position": index + 1,
            "data_type": dtypes[name],
            "non_null": F.get("present", index),
        }
        for index, name in enumerate(columns)
    )
    missing_counts = {
        "missing": F.expr("n - non_null"),
        "total_missing": F.expr(
            "aggregate(present, 0L, (total, filled) -> total + n - filled)"
        ),
    }
    return counts.select("*", entries).withColumns(missing_counts).drop("n", "present")


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""

    def build_stats_struct(name: str) -> Column:
        value = finite_or_null(F.col(name).cast("double"))
        stats = {
            "n": F.count,
            "mean": F.avg,
            "std": F.stddev_samp,
            "min_value": F.min,
            "max_value": F.max,
        }
        return F.struct(
            F.lit(name).alias("column_name"),
            *(stat(value).alias(key) for key, stat in stats.items()),
        )

    quartiles = quartile_table(
        unpivot_finite_values(rows, columns, "column_name"), ["column_name"]
    ).drop("n")
    return (
        rows.agg(F.array(*map(build_stats_struct, columns)).alias("columns"))
        .select(F.inline("columns"))
        .join(F.broadcast(quartiles), "column_name", "left")
        .select(
            "column_name",
            "n",
            "mean",
            "std",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
        )
    )


def class_shares(
    rows: DataFrame, label_col: str, group_col: str, group_scope: str
) -> DataFrame:
    """Compute each class's row count and ``share``, overall (scope ``all``) and per group."""
    counts = rows.groupBy(group_col, label_col).agg(F.count("*").alias("n"))
    totals = _union_scopes(
        counts.groupBy(label_col).agg(F.sum("n").alias("n")), counts, group_scope
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("scope", group_col))
    return totals.select("scope", group_col, label_col, "n", share.alias("share"))


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the ``n`` rows where both are finite.

    ``r`` is null if either column is constant on those rows. The table is scanned once, and each task
    emits one partial aggregate per pair.
    """
    ship_package(rows.sparkSession)
    schema = ", ".join(["a bigint, b bigint", *(f"{name} double" for name in MOMENTS)])
    column_names = F.lit(list(columns))
    return (
        rows.select(*(F.col(name).cast("double") for name in columns))
        .mapInArrow(partial(partition_moments, len(columns)), schema)
        .groupBy("a", "b")
        .applyInArrow(coefficient, "a bigint, b bigint, n bigint, r double")
        .select(
            column_names[F.col("a")].alias("column_a"),
            column_names[F.col("b")].alias("column_b"),
            "n",
            "r",
        )
    )


def approximate_quartiles(
    rows: DataFrame, columns: Sequence[str], group_col: str, group_scope: str
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of each ``feature``, overall and per group."""

    def build_stats_struct(name: str) -> Column:
        value = finite_or_null(name)
        quartiles = F.percentile_approx(value, list(QUARTILES), _QUANTILE_ACCURACY)
        stats = {
            "n": F.count(value),
            "min_value": F.min(value),
            "quartiles": quartiles,
            "max_value": F.max(value),
        }
        return F.struct(*alias_columns({"feature": name, **stats}))

    scope = F.when(F.grouping(group_col) == 1, "all").otherwise(group_scope)
    profiles = rows.rollup(group_col).agg(
        scope.alias("scope"),
        F.array(*map(build_stats_struct, columns)).alias("columns"),
    )
    quartiles = [
        F.get("quartiles", index).alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    ]
    return (
        profiles.select("scope", group_col, F.inline("columns"))
        .filter("n > 0")
        .select(
            "scope", group_col, "feature", "n", "min_value", *quartiles, "max_value"
        )
    )


def approximate_distinct_rows(
    rows: DataFrame, columns: Sequence[str], group_col: str, group_scope: str
) -> DataFrame:
    """Compute the exact ``row_count`` and approximate ``distinct_rows``, overall and per group.

    The overall sketch is the union of the per-group sketches, so the table is hashed only once.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    sketch = F.hll_sketch_agg(row_hash, _DISTINCT_SKETCH_BITS)
    grouped_df = (
        normalize_floats(rows, columns)
        .groupBy(group_col)
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )
    overall_df = grouped_df.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count", "hll_union_agg(sketch) AS sketch"
    )
    sketches = _union_scopes(overall_df, grouped_df, group_scope)
    estimate = F.least(F.hll_sketch_estimate("sketch"), "row_count")
    return sketches.select(
        "scope", group_col, "row_count", estimate.alias("distinct_rows")
    )
