"""Join and lookup helpers that handle skewed keys."""

import json
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sweepframe.functions.reshape import pushdown_barrier, alias_columns
from sweepframe.runtime import materialize, create_local_dataframe, get_task_count

MAX_BROADCAST_BYTES = 128 << 20

# Per-row and per-field overhead in a broadcast hash table, excluding string and array contents.
_HASH_ENTRY_BYTES = 64
_HASHED_FIELD_BYTES = 24
_MAX_CONSTANT_KEYS = 16


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Join on null-safe equality, keeping the left key columns. ``hint`` applies to the right side."""
    aliases = {key: f"_right_{key}" for key in keys}
    right_df = right_df.withColumnsRenamed(aliases)
    join_condition = reduce(
        operator.and_, (F.equal_null(key, alias) for key, alias in aliases.items())
    )
    return left_df.join(
        right_df.hint(hint) if hint else right_df, join_condition, how
    ).drop(*aliases.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a materialized table of numbers, strings, bytes and numeric arrays fits the broadcast limit."""
    size_exprs = [f"{_HASH_ENTRY_BYTES + _HASHED_FIELD_BYTES * len(rows.columns)}L"]
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif data_type.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size(`{name}`), 0)")
    return (
        rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``rows`` to ``lookup_df``, which must have one row per key.

    The lookup is broadcast if it fits the size limit. Otherwise only the top N most frequent keys are
    broadcast, where N is the task count, and the rest use a sort-merge join. No remaining key can
    hold more than 1/N of the rows, and rows with hot keys are never shuffled.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return join_null_safe(rows, lookup_df, keys, hint="broadcast")
    key_counts_df = (
        rows.groupBy(*keys).agg(F.count("*").alias("_rows")).orderBy(F.desc("_rows"))
    )
    hot_keys_df = materialize(
        key_counts_df.limit(get_task_count(rows.sparkSession)).drop("_rows")
    )
    hot_lookup_df = join_null_safe(
        lookup_df, hot_keys_df, keys, "left_semi", hint="broadcast"
    )
    remaining_df = join_null_safe(
        rows, hot_keys_df, keys, "left_anti", hint="broadcast"
    )
    return join_null_safe(rows, hot_lookup_df, keys, hint="broadcast").unionByName(
        join_null_safe(remaining_df, lookup_df, keys, hint="merge")
    )


def with_group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    small_groups: bool = False,
) -> DataFrame:
    """Add group aggregates to each row, equivalent to a window partitioned by ``keys``.

    A window processes each group in a single task, so it is used only when ``small_groups`` is set.
    Otherwise ``rows`` is read twice: once to aggregate and once to join the results back.
    """
    if small_groups:
        return rows.withColumns(
            {
                name: aggregate.over(Window.partitionBy(*keys))
                for name, aggregate in aggregates.items()
            }
        )
    return join_lookup(rows, rows.groupBy(*keys).agg(*alias_columns(aggregates)), keys)


def create_lookup_table(
    reference_df: DataFrame,
    keys: Sequence[str],
    values: Mapping[tuple, Sequence],
    schema: str,
) -> DataFrame:
    """Create a small lookup table from ``values``, taking the key column types from ``reference_df``."""
    fields = [
        StructField(key, reference_df.schema[key].dataType) for key in keys
    ] + StructType.fromDDL(schema).fields
    return create_local_dataframe(
        reference_df.sparkSession,
        ((*key, *row) for key, row in values.items()),
        StructType(fields),
    )


def attach_known(
    rows: DataFrame, keys: Sequence[str], values: Mapping[tuple, Sequence], schema: str
) -> DataFrame:
    """Look up driver-side ``values`` by key and add them as the columns in ``schema``, dropping unmatched rows.

    Small mappings are inlined in the plan as literals and larger ones are broadcast, so no shuffle is needed.
    """
    if len(values) > _MAX_CONSTANT_KEYS:
        return join_null_safe(
            rows,
            create_lookup_table(rows, keys, values, schema),
            keys,
            hint="broadcast",
        )
    field_names = StructType.fromDDL(schema).names
    entries_json = json.dumps(
        [dict(zip(field_names, row, strict=True)) for row in values.values()]
    )
    key_conditions = (
        reduce(operator.and_, map(F.equal_null, keys, map(F.lit, key)), F.lit(True))
        for key in values
    )
    entry_index = F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(key_conditions)),
        F.lit(-1),
    )
    entry = F.get(
        F.from_json(F.lit(entries_json), f"array<struct<{schema}>>"), "_place"
    )
    matched_df = rows.select("*", pushdown_barrier(_place=entry_index)).filter(
        "_place >= 0"
    )
    return matched_df.select(
        *rows.columns, *(entry[name].alias(name) for name in field_names)
    )
