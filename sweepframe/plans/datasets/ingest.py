"""Jobs that ingest data deliveries and raw files into clean tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.operators import cleaning, merges, profiles
from sweepframe.problems import CLASSIFICATION, REGRESSION
from sweepframe.runtime import materialize
from sweepframe.sources import csv_text
from sweepframe.sources.files import (
    find_files,
    read_inferred_csv,
    repartition_small_input,
)
from sweepframe.sources.outputs import (
    Output,
    get_unique_output_folder,
    get_stable_output_folder,
    write_tables,
)
from sweepframe.sources.tables import read_table


def _read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    features, targets = (
        read_table(spark, data_dir, table)
        for table in ("building_features", "building_targets")
    )
    return cleaning.join_targets(features, targets, REGRESSION)


def _get_staging_output(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Output:
    source_files = find_files(
        spark, f"{data_dir}/building_{{features,targets}}.parquet"
    )
    return Output(
        spark,
        f"{output_dir or get_stable_output_folder(spark, 'stage_dataset', source_files)}/buildings",
        "csv",
    )


def stage_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the building features and targets and stage them as CSV with a header.

    The write is idempotent: an already staged dataset is left untouched, and an incomplete write is
    redone. Returns the CSV as read back, with nulls where features or targets are missing.
    """
    return _get_staging_output(spark, data_dir, output_dir).publish(
        _read_delivery(spark, data_dir).drop("complete"), version=0
    )


def inspect_staged_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the delivery if needed, then read the CSV back with schema inference.

    Returns each column's inferred type and missing value count.
    """
    staged_path = _get_staging_output(spark, data_dir, output_dir).write(
        _read_delivery(spark, data_dir).drop("complete"), version=0
    )
    staged_df = read_inferred_csv(spark, staged_path)
    return profiles.missing_values(staged_df, staged_df.columns)


def load_and_clean_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw scan files into a typed, deduplicated table with each row's occurrence count in ``copies``.

    Writes that table as ``cleaned``, along with the ``bad_lines``, ``line_counts``, ``row_counts``,
    ``missing_values`` and ``statistics`` data quality reports.
    """
    folder = output_dir or get_stable_output_folder(
        spark, "load_and_clean_csv", data_dir
    )
    columns = CLASSIFICATION.values
    lines = materialize(
        csv_text.parse_sample_lines(
            repartition_small_input(read_table(spark, data_dir, "scan_files")),
            CLASSIFICATION,
        )
    )
    cleaned_df = Output(spark, f"{folder}/cleaned").publish(
        cleaning.count_duplicates(lines.filter("status = 'good'"), columns)
    )
    quality_reports = {
        "bad_lines": lines.filter("status = 'bad'").select(
            "file_id", "line_no", "line"
        ),
        "line_counts": lines.groupBy("status").agg(F.count("*").alias("lines")),
        "row_counts": cleaning.summarize_deduplication(cleaned_df),
        "missing_values": profiles.missing_values(cleaned_df, columns),
        "statistics": profiles.describe(cleaned_df, columns),
    }
    write_tables(spark, folder, quality_reports)
    return cleaned_df


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw scan file to detect schema mismatches between files."""
    return csv_text.infer_column_types(
        repartition_small_input(read_table(spark, data_dir, "scan_files"))
    )


def merge_building_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert delivered buildings that are not yet in the stored dataset, and return the merged dataset.

    The first run stores the deduplicated existing buildings. The merge is append-only and idempotent:
    stored files are never rewritten and a rerun inserts nothing. Rows missing features or targets are
    quarantined in ``held_back``, and ``merge_report`` counts the inserted and skipped rows.
    """
    folder = output_dir or get_unique_output_folder(spark, "merge_building_delivery")
    key = REGRESSION.key
    value_cols = REGRESSION.values

    def deduplicate_and_tag(df: DataFrame, origin: str) -> DataFrame:
        return cleaning.deduplicate_rows(df, value_cols, key).select(
            F.lit(origin).alias("origin"), key, *value_cols
        )

    dataset = Output(spark, f"{folder}/buildings")
    existing_df = deduplicate_and_tag(
        read_table(spark, data_dir, REGRESSION.table), "stored"
    )
    dataset.write(existing_df, version=0)

    delivery_df = materialize(_read_delivery(spark, data_dir))
    incoming_df = deduplicate_and_tag(delivery_df.filter("complete"), "delivery")
    inserted_df = dataset.publish(
        merges.filter_new_keys(
            dataset.accumulated(existing_df.schema), incoming_df, value_cols
        )
    )

    inserted_count = inserted_df.count()
    report = delivery_df.selectExpr(
        f"{inserted_count}L AS inserted",
        f"count_if(complete) - {inserted_count} AS skipped",
        "count_if(NOT complete) AS held_back",
    )
    write_tables(
        spark,
        folder,
        {
            "held_back": delivery_df.filter("NOT complete").drop("complete"),
            "merge_report": report,
        },
    )
    return dataset.accumulated(existing_df.schema)
