"""Training data preparation jobs: deduplication, feature assembly, scaling, splitting and batching."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.functions.numeric import all_finite
from sweepframe.functions.reshape import alias_columns
from sweepframe.models.catalog import get_most_trained_network
from sweepframe.operators import cleaning, profiles, scaling, splits
from sweepframe.operators.ordering import DEFAULT_SEED
from sweepframe.operators.preparation import compute_split_stats, prepare
from sweepframe.problems import CLASSIFICATION, PROBLEMS, REGRESSION, Problem
from sweepframe.runtime import run_concurrently, union_all
from sweepframe.sources.outputs import Output, get_stable_output_folder, write_tables
from sweepframe.sources.tables import read_table

_SIZE_COLUMNS = ("train_rows", "val_rows", "test_rows")


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scans on features and label, returning each group's first row and row count."""
    scans_df = read_table(spark, data_dir, CLASSIFICATION.table)
    return cleaning.deduplicate_rows(
        scans_df, CLASSIFICATION.values, CLASSIFICATION.key, carry=["scanner_id"]
    )


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, width: int = 8
) -> DataFrame:
    """Return a feature vector and label for each valid building. Invalid rows are written to ``unusable``."""
    buildings_df = read_table(spark, data_dir, REGRESSION.table)
    samples_df = cleaning.assemble(buildings_df, REGRESSION, width)
    folder = output_dir or get_stable_output_folder(
        spark, "assemble_features", data_dir
    )
    Output(spark, f"{folder}/unusable").write(
        buildings_df.filter(~REGRESSION.is_usable())
    )
    return samples_df


def scaler_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a standard scaler on each problem's valid rows and save both to the ``scalers`` table."""

    def fit_problem_scaler(problem: Problem) -> DataFrame:
        valid_df = read_table(spark, data_dir, problem.table).filter(
            problem.is_usable()
        )
        scaler_df = scaling.explode_scalers(
            scaling.fit_scalers(valid_df, problem.features), problem.features
        )
        return scaler_df.select(F.lit(problem.name).alias("problem_name"), "*")

    folder = output_dir or get_stable_output_folder(spark, "scaler_fit", data_dir)
    return Output(spark, f"{folder}/scalers").publish(
        union_all(map(fit_problem_scaler, PROBLEMS))
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale newly delivered buildings with the scaler of the most trained regression network, without refitting."""
    network = get_most_trained_network(
        read_table(spark, data_dir, "networks"), REGRESSION
    ).network
    features = [f"x{index}" for index in range(1, network.inputs + 1)]
    scaled_cols = scaling.standardize_features(
        features, network.feature_mean.tolist(), network.feature_std.tolist()
    )
    return read_table(spark, data_dir, "building_features").select(
        "row_id", *scaled_cols
    )


def scale_per_scanner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize scan features per scanner to remove calibration differences."""
    features = CLASSIFICATION.features
    scans_df = read_table(spark, data_dir, CLASSIFICATION.table).filter(
        all_finite(features)
    )
    return scaling.scale_within_groups(
        scans_df.select("row_id", "scanner_id", *features), features, ["scanner_id"]
    )


def random_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the buildings into train, validation and test sets in an exact 60/20/20 ratio."""
    split_df, _ = splits.assign_splits(
        read_table(spark, data_dir, REGRESSION.table), "row_id", seed=seed
    )
    return split_df.select("row_id", "split", *_SIZE_COLUMNS)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the labelled scans exactly 60/20/20, stratified by class."""
    labelled_df = read_table(spark, data_dir, CLASSIFICATION.table).filter(
        "class_label IS NOT NULL"
    )
    split_df, _ = splits.assign_splits(labelled_df, "row_id", "class_label", seed=seed)
    return split_df.select("row_id", "class_label", "split", *_SIZE_COLUMNS)


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    batch: int = 64,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reshuffle the buildings for each epoch and assign them to consecutive mini-batches."""
    keys_df = read_table(spark, data_dir, REGRESSION.table).select("row_id")
    return splits.shuffle_into_batches(keys_df, "row_id", epochs, batch, seed)


def _prepare_and_report(
    spark: SparkSession,
    data_dir: str,
    problem: Problem,
    output_dir: str | None,
    seed: int,
) -> DataFrame:
    raw_df = read_table(spark, data_dir, problem.table)
    prepared = prepare(raw_df, problem, seed=seed)
    reports = {
        "unusable": raw_df.filter(~problem.is_usable()),
        "row_counts": cleaning.summarize_deduplication(prepared.rows),
        "missing_values": profiles.missing_values(raw_df, problem.values),
        "scaler": prepared.scaler_table(),
        "split_sizes": prepared.size_table(),
    }
    write_tables(
        spark,
        output_dir
        or get_stable_output_folder(spark, f"prepare_{problem.name}", data_dir),
        reports,
    )
    return prepared.samples()


def prepare_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare raw scans for training: deduplicate, apply a stratified split and scale with training statistics.

    Also writes ``unusable``, ``row_counts``, ``missing_values``, ``scaler`` and ``split_sizes``.
    """
    return _prepare_and_report(spark, data_dir, CLASSIFICATION, output_dir, seed)


def prepare_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare raw buildings for training: deduplicate, split and scale with training statistics.

    The cooling load is part of the deduplication key and is then dropped; the heating load is never scaled.
    Writes the same reports as :func:`prepare_classification`.
    """
    return _prepare_and_report(spark, data_dir, REGRESSION, output_dir, seed)


def prepare_with_switches(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report the shape of each split for all four combinations of the two preprocessing flags.

    Disabling preprocessing skips both deduplication and scaling, but the data is always split.
    """

    def summarize_splits(problem: Problem, preprocess: bool) -> DataFrame:
        prepared = prepare(
            read_table(spark, data_dir, problem.table),
            problem,
            clean=preprocess,
            seed=seed,
        )
        return union_all(
            compute_split_stats(
                prepared.samples(scale=preprocess and scale), "z1"
            ).select(
                *alias_columns(
                    {
                        "problem_name": problem.name,
                        "preprocessing_enabled": preprocess,
                        "scale_features": scale,
                    }
                ),
                "split",
                "row_count",
                *alias_columns(
                    {
                        "feature_count": len(problem.features),
                        "scaled": preprocess and scale,
                    }
                ),
                F.col("std").alias("first_feature_std"),
            )
            for scale in (True, False)
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(summarize_splits, *args)
                for args in product(PROBLEMS, (True, False))
            ],
        )
    )
