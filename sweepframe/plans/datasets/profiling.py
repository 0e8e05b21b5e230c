"""Profiling jobs for the sample tables: data quality checks, summary statistics and plot data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.operators import cleaning, distributions, exploration, profiles
from sweepframe.operators.ordering import DEFAULT_SEED
from sweepframe.operators.preparation import prepare
from sweepframe.problems import CLASSIFICATION, PROBLEMS, REGRESSION, Problem
from sweepframe.runtime import materialize_table, run_concurrently, union_all
from sweepframe.sources.files import repartition_small_input
from sweepframe.sources.outputs import publish_tables, get_stable_output_folder
from sweepframe.sources.tables import read_table


def _read_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLASSIFICATION.table)


def _read_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGRESSION.table)


def _profile_cleaned_datasets(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame, tuple], DataFrame]
) -> DataFrame:
    """Run ``report`` on the value columns of each deduplicated sample table and union the results."""

    def profile_dataset(problem: Problem) -> DataFrame:
        deduped_df = cleaning.count_duplicates(
            read_table(spark, data_dir, problem.table), problem.values
        )
        return report(deduped_df, problem.values).select(
            F.lit(problem.table).alias("dataset"), "*"
        )

    return union_all(
        run_concurrently(
            spark, [partial(profile_dataset, problem) for problem in PROBLEMS]
        )
    )


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's shape before and after deduplication."""

    def audit(deduped_df: DataFrame, columns: tuple) -> DataFrame:
        return cleaning.summarize_deduplication(deduped_df).withColumn(
            "column_count", F.lit(len(columns))
        )

    return _profile_cleaned_datasets(spark, data_dir, audit)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's position, type and missing values after deduplication."""
    return _profile_cleaned_datasets(spark, data_dir, profiles.missing_values)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for each column's finite values after deduplication."""

    def describe(deduped_df: DataFrame, columns: tuple) -> DataFrame:
        return profiles.describe(materialize_table(deduped_df), columns)

    return _profile_cleaned_datasets(spark, data_dir, describe)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution overall and per scanner. Every label value counts as a class."""
    return profiles.class_shares(
        _read_scans(spark, data_dir), CLASSIFICATION.label, "scanner_id", "scanner"
    )


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid scans by class on a 20x20 grid for each feature pair, as an alternative to a scatter plot."""
    valid_df = _read_scans(spark, data_dir).filter(CLASSIFICATION.is_usable())
    return distributions.pair_counts(
        valid_df, CLASSIFICATION.features, CLASSIFICATION.label
    )


def class_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's density by class, weighted by class proportion, to show class separability."""
    return exploration.class_densities(
        _read_scans(spark, data_dir).filter(CLASSIFICATION.is_usable()), CLASSIFICATION
    )


def scaling_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the box-plot statistics of every feature before and after standard scaling."""

    def compute_box_stats(problem: Problem) -> DataFrame:
        valid_df = read_table(spark, data_dir, problem.table).filter(
            problem.is_usable()
        )
        stats_df = distributions.box_statistics(valid_df, problem.features)
        return stats_df.select(F.lit(problem.name).alias("problem_name"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(compute_box_stats, problem) for problem in PROBLEMS]
        )
    )


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of the heating load, with the bin count derived from the data."""
    return distributions.histogram(_read_buildings(spark, data_dir), REGRESSION.label)


def target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed density of the heating load at 200 points from its minimum to its maximum."""
    return exploration.label_density(_read_buildings(spark, data_dir), REGRESSION)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the building columns, including heating and cooling load."""
    return profiles.correlations(
        repartition_small_input(_read_buildings(spark, data_dir)), REGRESSION.values
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature overall and per scanner in a single pass, with quartile rank error within 0.1%."""
    scans_df = repartition_small_input(_read_scans(spark, data_dir))
    return profiles.approximate_quartiles(
        scans_df, CLASSIFICATION.features, "scanner_id", "scanner"
    )


def approx_distinct_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct scan count, overall and per scanner, without shuffling the input rows."""
    return profiles.approximate_distinct_rows(
        _read_scans(spark, data_dir), CLASSIFICATION.values, "scanner_id", "scanner"
    )


def explore_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run exploratory analysis on the scans, using only the train split to avoid data leakage.

    Returns each feature's quartiles by class. Also writes ``class_counts``, ``pair_counts``,
    ``densities`` and ``box_statistics``.
    """
    label_col = CLASSIFICATION.label
    prepared = prepare(_read_scans(spark, data_dir), CLASSIFICATION, seed=seed)
    folder = output_dir or get_stable_output_folder(
        spark, "explore_classification", data_dir
    )
    published_tables = publish_tables(
        spark, folder, exploration.get_exploratory_table_builders(prepared)
    )
    return published_tables["class_quartiles"].selectExpr(
        label_col,
        "feature",
        "n AS train_rows",
        f"n / {prepared.sizes.train} AS class_share",
        "q1",
        "median",
        "q3",
    )


def explore_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run exploratory analysis on the buildings, using only the train split to avoid data leakage.

    Returns the ``correlations`` of all ten columns. Also writes the heating load's ``histogram``
    and ``density``, and the features' ``box_statistics``.
    """
    prepared = prepare(_read_buildings(spark, data_dir), REGRESSION, seed=seed)
    folder = output_dir or get_stable_output_folder(
        spark, "explore_regression", data_dir
    )
    published_tables = publish_tables(
        spark, folder, exploration.get_exploratory_table_builders(prepared)
    )
    return published_tables["correlations"].selectExpr(
        "column_a", "column_b", f"{prepared.sizes.train}L AS train_rows", "r"
    )
