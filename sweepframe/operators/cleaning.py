"""Deduplicate rows, join delivered features and targets, and assemble feature vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.functions.numeric import nan_to_null
from sweepframe.problems import Problem


def _get_float_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name
        for name, data_type in rows.dtypes
        if name in columns and data_type in ("double", "float")
    ]


def replace_nan_with_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in ``columns``."""
    return rows.withColumns(
        {name: nan_to_null(name) for name in _get_float_columns(rows, columns)}
    )


def normalize_floats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize NaN to null and -0.0 to 0.0, so equal values have the same hash."""
    return rows.withColumns(
        {name: nan_to_null(name) + 0.0 for name in _get_float_columns(rows, columns)}
    )


def count_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count as ``copies``."""
    return (
        normalize_floats(rows, columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"))
    )


def deduplicate_rows(
    rows: DataFrame, columns: Sequence[str], key: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the row with the lowest ``key`` and the group's row count as ``copies``.

    ``carry`` lists additional columns to take from the retained row. This is an aggregation, so
    duplicates are combined map-side and heavily duplicated rows do not cause skew.
    """
    carry_columns = [F.min_by(name, key).alias(name) for name in carry]
    deduplicated = (
        normalize_floats(rows, columns)
        .groupBy(*columns)
        .agg(F.min(key).alias(key), *carry_columns, F.count("*").alias("copies"))
    )
    return deduplicated.select(key, *carry, *columns, "copies")


def summarize_deduplication(distinct_rows: DataFrame) -> DataFrame:
    """Compute row counts before and after deduplication from the ``copies`` column."""
    counts = distinct_rows.selectExpr(
        "coalesce(sum(copies), 0) AS rows_before", "count(*) AS rows_after"
    )
    return counts.withColumn("rows_removed", F.expr("rows_before - rows_after"))


def normalize_delivery_columns(
    features: DataFrame, targets: DataFrame, problem: Problem
) -> tuple[DataFrame, DataFrame]:
    """Rename a delivery's feature and target columns by position, and replace NaN with null.

    Each DataFrame starts with the key, followed by its value columns. Any extra columns are dropped.
    """

    def normalize(rows: DataFrame, names: Sequence[str]) -> DataFrame:
        return replace_nan_with_null(
            rows.select(*rows.columns[: len(names) + 1]).toDF(problem.key, *names),
            names,
        )

    return normalize(features, problem.features), normalize(
        targets, (problem.label, *problem.other_targets)
    )


def join_targets(
    features: DataFrame, targets: DataFrame, problem: Problem
) -> DataFrame:
    """Full outer join features and targets on the key; ``complete`` flags keys present on both sides.

    Targets are deduplicated by key, so a redelivered row counts once.
    """
    features, targets = normalize_delivery_columns(features, targets, problem)
    joined = features.withColumn("has_features", F.lit(True)).join(
        targets.dropDuplicates([problem.key]).withColumn("has_targets", F.lit(True)),
        problem.key,
        "full",
    )
    is_complete = F.expr("(has_features AND has_targets) IS TRUE")
    return joined.select(problem.key, *problem.values, is_complete.alias("complete"))


def assemble(rows: DataFrame, problem: Problem, expected_width: int) -> DataFrame:
    """Assemble usable rows into a ``features`` vector and a ``label``. Raise if the width is not ``expected_width``."""
    problem.require_width(expected_width, "The caller")
    return rows.filter(problem.is_usable()).select(
        problem.key,
        F.array(*problem.features).cast("array<double>").alias("features"),
        F.col(problem.label).cast("double").alias("label"),
    )
