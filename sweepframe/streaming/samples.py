"""Streaming jobs for banknote scans and for building features and targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.functions.losses import predicted_class
from sweepframe.functions.numeric import all_finite, finite_or_null
from sweepframe.functions.reshape import explode_to_rows
from sweepframe.models.catalog import get_most_trained_network
from sweepframe.models.scoring import predict
from sweepframe.operators.cleaning import normalize_floats, normalize_delivery_columns
from sweepframe.operators.scaling import scaler_aggregates
from sweepframe.problems import CLASSIFICATION, REGRESSION
from sweepframe.sources.outputs import Output, get_unique_output_folder
from sweepframe.sources.tables import read_table, stream_table
from sweepframe.streaming.support import (
    UpsertTable,
    append_to_table,
    run_available_now,
    deduplicate_stream,
)


def stream_dedup_scans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming scans by features and label, appending the first occurrence of each to ``scans``."""
    folder = output_dir or get_unique_output_folder(spark, "stream_dedup_scans")
    value_columns = CLASSIFICATION.values
    scans_df = normalize_floats(
        stream_table(spark, data_dir, CLASSIFICATION.table), value_columns
    ).select("row_id", *value_columns)
    return append_to_table(deduplicate_stream(scans_df, value_columns), folder, "scans")


def stream_scaler_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the mean and standard deviation of each scanner's features into ``scalers``.

    The state holds only a few running moments per scanner, regardless of the number of scans.
    """
    folder = output_dir or get_unique_output_folder(spark, "stream_scaler_fit")
    features = CLASSIFICATION.features
    counts = F.count("*").alias("scans"), F.array(*map(F.count, features)).alias(
        "finite"
    )
    moments_df = (
        stream_table(spark, data_dir, CLASSIFICATION.table)
        .select("scanner_id", *(finite_or_null(name).alias(name) for name in features))
        .groupBy("scanner_id")
        .agg(*counts, *scaler_aggregates(features))
    )
    feature_stats = (
        {
            "feature": name,
            "n": F.get("finite", index),
            "not_finite": F.col("scans") - F.get("finite", index),
            "mean": F.get("feature_mean", index),
            "std": F.get("feature_std", index),
        }
        for index, name in enumerate(features)
    )
    scalers_df = moments_df.select("scanner_id", explode_to_rows(feature_stats))
    table = UpsertTable(
        Output(spark, f"{folder}/scalers"), ["scanner_id", "feature"], scalers_df.schema
    )
    run_available_now(
        spark,
        scalers_df.writeStream.outputMode("update").foreachBatch(table.update),
        folder,
    )
    return table.current()


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify incoming scans with the most trained classifier, and return all scans scored so far.

    ``scores`` has two partitions, ``outcome=scored`` and ``outcome=quarantined``; the latter holds
    scans with a non-finite feature. Both are written in one commit, so each scan lands in exactly one.
    """
    network = get_most_trained_network(
        read_table(spark, data_dir, "networks"), CLASSIFICATION
    )
    is_valid = all_finite(CLASSIFICATION.features)
    scores_df = predict(
        stream_table(spark, data_dir, CLASSIFICATION.table), CLASSIFICATION, [network]
    ).select(
        "row_id",
        "scanner_id",
        "network_id",
        F.col("output").alias("probability"),
        predicted_class(F.col("output")).alias("predicted_class"),
        F.when(~is_valid, F.struct("scanned_at", *CLASSIFICATION.values)).alias(
            "rejected_scan"
        ),
        F.when(is_valid, "scored").otherwise("quarantined").alias("outcome"),
    )
    output_df = append_to_table(
        scores_df,
        output_dir or get_unique_output_folder(spark, "stream_scoring"),
        "scores",
        ["outcome"],
    )
    return output_df.filter("outcome = 'scored'").drop("outcome", "rejected_scan")


def stream_attach_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the building feature and target streams and append matches to ``buildings``, regardless of arrival order."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("building_features", "building_targets")
    )
    features_df, targets_df = normalize_delivery_columns(*streams, REGRESSION)
    joined_df = features_df.join(
        deduplicate_stream(targets_df, [REGRESSION.key]), REGRESSION.key
    )
    return append_to_table(
        joined_df,
        output_dir or get_unique_output_folder(spark, "stream_attach_targets"),
        "buildings",
    )
