"""Mix sources according to target weights that vary during training, using only DataFrame operations.

A source's schedule defines its weight at evenly spaced points in training, interpolated linearly.
The schedule's integral sets the source's share of the budget. Each source's documents are put in a
seeded random order, repeated once per epoch. Each document is assigned the training position at which
the source's cumulative scheduled word count reaches it. Sorting by that position interleaves the
sources according to their schedules.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.llm.frames import (
    materialize_lookup,
    deduplicate_by_key,
    scratch_tables,
    temp_column_name,
)
from sweepframe.operators.joins import join_lookup
from sweepframe.runtime import materialize, get_task_count

ScheduleFn = Callable[[Column, Column], Column]
"""Maps a source's name and zero-based index to the array of its weights over time."""

MAX_SOURCES = 1_000_000


def named_schedules(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (1.0,)
) -> ScheduleFn:
    """Assign schedules by source name. One weight is a constant, two are a linear ramp, and so on."""

    def get_schedule(source: Column, source_index: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), _schedule_knots(weights))
            for name, weights in schedules.items()
        )
        return F.coalesce(*cases, _schedule_knots(default))

    return get_schedule


def cycled_schedules(*schedules: Sequence[float]) -> ScheduleFn:
    """Assign schedules round-robin to the sources, sorted by code point with null last."""
    return lambda source, source_index: F.array(*map(_schedule_knots, schedules))[
        source_index % len(schedules)
    ]


def _schedule_knots(weights: Sequence[float]) -> Column:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "A schedule needs one or more finite weights, none of them negative"
        )
    return F.lit(
        [float(weight) for weight in weights] * (2 if len(weights) == 1 else 1)
    )


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``budget`` times the corpus word count, with each source capped at ``max_epochs`` epochs.

    Any shortfall from a capped source is redistributed among the others in proportion to their weights.
    """

    schedules: ScheduleFn = named_schedules({})
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 42


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Plan how often and when each document appears in training, based on its ``text`` and ``source``.

    The output columns are ``doc_id``, ``source``, ``size`` (whitespace-separated words), ``source_size``,
    the source's ``target``, ``taken`` (words sampled, including repeats), and ``positions`` (one
    training position between 0 and 1 per occurrence). Documents are never split, so a source misses
    its target by at most half a document. The same seed produces the same plan on any cluster.

    A null source is treated as a separate source. Null texts and texts without words have size 0 and
    are never sampled. Rows with a null id are dropped and the rest are deduplicated by id. Empty input
    returns an empty result. More than ``MAX_SOURCES`` sources raises ``ValueError``.
    Other columns are ignored, regardless of their names.
    """
    return _build_plan(deduplicate_by_key(docs_df), config)


def mix_sources(
    docs_df: DataFrame, config: MixConfig, position: str | None = None
) -> DataFrame:
    """Return one row per document occurrence in :func:`plan_mix`, globally sorted by training position and id.

    Input columns are preserved. If ``position`` is set, the training position is written to that column.
    """
    docs_df = deduplicate_by_key(docs_df)
    join_key = temp_column_name("key")
    position_col = temp_column_name("moment")
    positions_df = materialize_lookup(
        _build_plan(docs_df, config).select(
            F.col("doc_id").alias(join_key), F.explode("positions").alias(position_col)
        )
    )
    mixed_df = docs_df.join(positions_df, F.col("doc_id") == F.col(join_key)).orderBy(
        position_col, "doc_id"
    )
    return (
        mixed_df.withColumn(position, F.col(position_col)) if position else mixed_df
    ).drop(join_key, position_col)


def _build_plan(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    if config.budget < 0 or config.max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    with scratch_tables(docs_df.sparkSession) as write_scratch:
        sizes_df = write_scratch(
            docs_df.select("doc_id", "source", word_count.alias("size"))
        )
        joined_df = join_lookup(
            _with_word_offsets(sizes_df, config.seed),
            _compute_source_targets(sizes_df, config),
            ["source"],
        )
        # Include a document in every epoch where its midpoint offset is below the source's target.
        midpoint = F.col("ahead") + F.col("size") / 2
        epochs = F.sequence(F.lit(0), F.lit(config.max_epochs - 1))
        epoch_offsets = F.transform(
            epochs, lambda epoch: epoch * F.col("source_size") + midpoint
        )
        selected_offsets = F.filter(
            epoch_offsets,
            lambda offset: (offset < F.col("target")) & (F.col("size") > 0),
        )
        plan_df = joined_df.withColumn(
            "positions",
            F.transform(
                selected_offsets,
                lambda offset: _invert_schedule_cdf(offset / F.col("target")),
            ),
        )
        sampled_words = (F.size("positions") * F.col("size")).alias("taken")
        return materialize(
            plan_df.select(
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                sampled_words,
                "positions",
            )
        )


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, ``schedule`` and ``areas`` (cumulative integral at each knot)."""
    sources_df = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if sources_df.count() > MAX_SOURCES:
        raise ValueError(f"Expected at most {MAX_SOURCES} sources")
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    trapezoid_sql = "(areas, knot) -> array_append(areas, areas[knot - 1] + (schedule[knot - 1] + schedule[knot]) / 2)"
    weighted_df = (
        sources_df.withColumn(
            "schedule", config.schedules(F.col("source"), source_index)
        )
        .withColumn(
            "areas",
            F.expr(
                f"aggregate(sequence(1, size(schedule) - 1), array(0D), {trapezoid_sql})"
            ),
        )
        .withColumn("weight", F.element_at("areas", -1) / (F.size("schedule") - 1))
    )
    # Water-filling: sources reach their caps in order of cap / weight. For each source, assume all earlier
    # ones are capped and compute the words per unit weight for the rest. The maximum is the true level.
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * config.max_epochs
    ).otherwise(0)
    fill_window = Window.orderBy(F.try_divide(cap, "weight"), "source")
    capped_words = F.coalesce(
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    reverse_window = Window.orderBy(
        F.try_divide(cap, "weight").desc(), F.desc("source")
    )
    global_window = Window.partitionBy()
    level = F.try_divide(
        F.sum("source_size").over(global_window) * config.budget - capped_words,
        F.sum("weight").over(reverse_window),
    )
    target = F.least(
        cap.cast("double"), F.max("level").over(global_window) * F.col("weight")
    )
    levels_df = weighted_df.withColumn("level", level)
    return levels_df.select(
        "source", "source_size", target.alias("target"), "schedule", "areas"
    )


def _with_word_offsets(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add ``ahead``, each document's word offset in its source's seeded order, using about one hash bucket per task."""
    n_tasks = get_task_count(sizes_df.sparkSession)
    hashed_df = sizes_df.withColumn("luck", F.xxhash64("doc_id", F.lit(seed)))
    hashed_df = hashed_df.withColumn(
        "stretch", F.shiftright("luck", 64 - n_tasks.bit_length())
    )
    bucket_totals_df = hashed_df.groupBy("source", "stretch").agg(
        F.sum("size").alias("words")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("words")
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("source", "stretch").orderBy("luck", "doc_id")
    ) - F.col("size")
    offsets_df = bucket_totals_df.select(
        "source", "stretch", bucket_offset.alias("before")
    )
    return join_lookup(hashed_df, offsets_df, ["source", "stretch"]).withColumn(
        "ahead", F.col("before") + offset_in_bucket
    )


def _invert_schedule_cdf(fraction: Column) -> Column:
    """Invert the integral of ``schedule`` to find the training position where ``fraction`` of a source's target is reached."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    target_area = fraction * F.element_at(areas, -1)
    knot = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    weight = schedule[knot]
    slope = schedule[knot + 1] - schedule[knot]
    remaining_area = target_area - areas[knot]
    sqrt_discriminant = F.sqrt(
        F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
    )
    return (knot + 2 * remaining_area / (weight + sqrt_discriminant)) / (
        F.size(schedule) - 1
    )
