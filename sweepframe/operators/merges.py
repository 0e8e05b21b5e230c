"""Deduplication helpers for merging incoming rows into an existing table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.operators.joins import fits_broadcast, join_null_safe
from sweepframe.runtime import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key, according to ``order_by``.

    Spark applies the rank limit within each task before the shuffle, so even a frequently updated
    key shuffles only one row per task.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_new_keys(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose keys are not in ``existing_df`` (null-safe). Keys must be unique on each side.

    If ``incoming_df`` is small enough to broadcast, the existing table is only scanned, not shuffled.
    """
    incoming_df = materialize(incoming_df)
    if fits_broadcast(incoming_df):
        existing_df = join_null_safe(
            existing_df, incoming_df, keys, "left_semi", hint="broadcast"
        )
    return join_null_safe(incoming_df, existing_df, keys, "left_anti")
