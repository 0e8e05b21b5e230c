"""Matched comparisons of runs that differ in exactly one factor.

A *lineup* is one row per setting of the other factors. ``run_counts`` holds the number of runs at
each level, and ``matched`` is true if every count is exactly one; ``runs`` then holds those runs
in level order. Lineups are built by aggregation, which avoids self-joining the runs.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions import histories
from sweepframe.functions.levels import GRID_COLUMNS, STANDARD_LEVELS, level_position
from sweepframe.functions.numeric import strictly_below
from sweepframe.functions.reshape import (
    pushdown_barrier,
    alias_columns,
    explode_to_rows,
)
from sweepframe.operators.run_facts import TRAIN, VAL

# Metrics used to compare runs. Lower is better for each.
CRITERIA = ("convergence_epoch", "final_train_loss", "final_val_loss")

_VERDICT_COLUMNS = ("faster", "lower_train_loss", "lower_val_loss")
_MATCHED_CONDITION = "array_min(run_counts) = 1 AND array_max(run_counts) = 1"


class Comparison(NamedTuple):
    """Vary ``factor`` over ``levels`` (its standard levels by default) while the other factors stay ``fixed``."""

    factor: str
    fixed: Mapping[str, object]
    levels: Sequence | None = None


def find_comparisons(points: Iterable[Sequence]) -> list[Comparison]:
    """Return a comparison for each factor and setting with at least two levels among the grid points."""
    levels_by_setting = defaultdict(dict)
    for factor, point in product(STANDARD_LEVELS, points):
        setting = dict(zip(GRID_COLUMNS, point, strict=True))
        level = setting.pop(factor)
        levels_by_setting[factor, tuple(setting.items())][level] = None
    return [
        Comparison(factor, dict(fixed), (*levels,))
        for (factor, fixed), levels in levels_by_setting.items()
        if len(levels) > 1
    ]


def _build_comparison(*point: object) -> Comparison:
    fixed = {
        name: level
        for name, level in zip(GRID_COLUMNS, point, strict=True)
        if level is not None
    }
    return Comparison(GRID_COLUMNS[point.index(None)], fixed)


# Comparisons in the standard report, as grid points where None marks the varying factor.
STANDARD_COMPARISONS = (
    _build_comparison("classification", "A1", None, 0.1, 16),
    _build_comparison("classification", "A2", None, 0.1, 64),
    _build_comparison("regression", "A2", None, 0.001, 64),
    _build_comparison("classification", None, "sgd", 0.1, 16),
    _build_comparison("classification", "A1", "sgd", None, 16),
)


def _aggregate_lineups(
    indexed_runs: DataFrame, keys: Sequence[str], num_levels: int, fields: Sequence[str]
) -> DataFrame:
    """Aggregate runs into lineups, using the ``position`` column as the 1-based level index."""
    level_conditions = [
        F.col("position") == position for position in range(1, num_levels + 1)
    ]
    run_structs = (
        F.struct(
            *(F.max(F.when(condition, F.col(name))).alias(name) for name in fields)
        )
        for condition in level_conditions
    )
    return (
        indexed_runs.filter("position IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.array(*map(F.count_if, level_conditions)).alias("run_counts"),
            F.array(*run_structs).alias("runs"),
        )
        .withColumn("matched", F.expr(_MATCHED_CONDITION))
    )


def build_lineups(
    runs: DataFrame, factor: str, levels: Sequence, scope: Sequence[str] = ("sweep_id",)
) -> DataFrame:
    """Build a lineup of a factor's ``levels`` for every setting with a run at any of those levels."""
    group_keys = [*scope, *(name for name in GRID_COLUMNS if name != factor)]
    indexed_runs = runs.filter(F.col(factor).isin(*levels)).withColumn(
        "position", level_position(F.col(factor), levels)
    )
    return _aggregate_lineups(
        indexed_runs, group_keys, len(levels), ["run_id", "epochs_ran", *CRITERIA]
    )


def build_requested_lineups(
    runs: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build lineups from ``requests``, where each row is a sweep's grid point with a ``factor`` and a ``position``.

    Return one lineup per combination of ``keys``, factor and ``setting`` of the other factors.
    """
    join_keys = ["sweep_id", *GRID_COLUMNS]
    run_fields = ["run_id", "epochs_ran", *CRITERIA]
    runs_by_point = runs.groupBy(*join_keys).agg(
        F.count("*").alias("found"), *(F.max(name).alias(name) for name in run_fields)
    )
    setting = F.struct(
        *(
            F.when(F.col("factor") != name, F.col(name)).alias(name)
            for name in join_keys
        )
    )
    entry = F.struct(
        "position",
        F.coalesce("found", F.lit(0)).alias("found"),
        F.struct(*join_keys, *run_fields).alias("run"),
    )
    return (
        requests.join(runs_by_point, join_keys, "left")
        .groupBy(*keys, "factor", setting.alias("setting"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(
            *keys,
            "factor",
            "setting",
            "entries.found AS run_counts",
            "entries.run AS runs",
        )
        .withColumn("matched", F.expr(_MATCHED_CONDITION))
    )


def build_file_lineups(
    files: DataFrame,
    comparisons: Sequence[Comparison] = STANDARD_COMPARISONS,
    tolerance: histories.Tolerance = histories.Tolerance(),
) -> DataFrame:
    """Replace the ``records`` of parsed result files with ``lineups``: one per ``comparison``, numbered from 1.

    Lineups are computed within each file's row, without a shuffle. Their runs retain the loss histories.
    """

    def filter_records(point: Mapping[str, object]) -> Column:
        target = F.struct(*alias_columns(point))
        return F.filter(
            "records",
            lambda record: F.struct(*(record[name].alias(name) for name in point))
            == target,
        )

    def find_candidates(
        number: int, factor: str, fixed: Mapping[str, object], levels: Sequence | None
    ) -> Column:
        levels = levels or STANDARD_LEVELS[factor]
        records_by_level = F.array(
            *(filter_records({**fixed, factor: level}) for level in levels)
        )
        setting = ", ".join(f"{name}={level}" for name, level in fixed.items())
        metadata = {
            "comparison": number,
            "factor": factor,
            "setting": setting,
            "levels": [*map(str, levels)],
        }
        return F.struct(*alias_columns(metadata | {"found": records_by_level}))

    def summarize_run(records: Column) -> Column:
        losses = {name: records[0][name] for name in (TRAIN, VAL)}
        return F.struct(
            *alias_columns(
                histories.summarize_loss_history(*losses.values(), *tolerance) | losses
            )
        )

    def build_lineup(result: Column) -> Column:
        matched = F.forall(result.found, lambda records: F.size(records) == 1)
        metadata = {
            name: result[name] for name in ("comparison", "factor", "setting", "levels")
        }
        match_stats = {
            "run_counts": F.transform(result.found, F.size),
            "matched": matched,
        }
        return F.struct(
            *alias_columns(metadata | match_stats),
            F.when(matched, F.transform(result.found, summarize_run)).alias("runs"),
        )

    if not comparisons:
        raise ValueError("There is nothing to compare: no factor has two levels")
    candidates = F.array(
        *(
            find_candidates(number, *comparison)
            for number, comparison in enumerate(comparisons, 1)
        )
    )
    lineups = F.when(F.isnotnull("records"), F.transform(candidates, build_lineup))
    return files.select(
        *files.drop("records").columns, pushdown_barrier(lineups=lineups)
    )


def explode_file_lineups(files: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_file_lineups` into one row per lineup."""
    return files.select("file_id", F.inline("lineups"))


def find_mismatches(lineups: DataFrame) -> DataFrame:
    """Return the settings with a missing or duplicated level."""
    return lineups.filter("NOT matched").drop("matched", "runs")


def _is_strictly_best(run: Column, criterion: str) -> Column:
    worse_runs = F.filter(
        "runs", lambda other: strictly_below(run[criterion], other[criterion])
    )
    return F.size(worse_runs) == F.size("runs") - 1


def explode_matched_runs(lineups: DataFrame) -> DataFrame:
    """Explode matched lineups into one row per run, with its ``position``.

    ``is_fastest``, ``lowest_train`` and ``lowest_val`` flag runs that are strictly better than every other level.
    """
    flag_names = ("is_fastest", "lowest_train", "lowest_val")
    flags = {
        name: _is_strictly_best(F.col("run"), criterion)
        for name, criterion in zip(flag_names, CRITERIA, strict=True)
    }
    setting_columns = lineups.drop("run_counts", "matched", "runs").columns
    return (
        lineups.filter("matched")
        .select("*", F.posexplode("runs").alias("index", "run"))
        .select(
            *setting_columns,
            (F.col("index") + 1).alias("position"),
            "run.*",
            *alias_columns(flags),
        )
    )


def _pick_winner(
    criterion: str, first_label: Column | str, second_label: Column | str
) -> Column:
    a, b = (F.get("runs", index)[criterion] for index in (0, 1))
    return (
        F.when(strictly_below(a, b), first_label)
        .when(strictly_below(b, a), second_label)
        .otherwise("tie")
    )


def compare_pairs(
    lineups: DataFrame, first_label: Column | str, second_label: Column | str
) -> DataFrame:
    """Return matched pairs with ``faster``, ``lower_train_loss`` and ``lower_val_loss`` columns.

    Each holds the label of the run with the strictly lower value, or else ``tie``, including when either is NaN.
    """
    verdicts = {
        name: _pick_winner(criterion, first_label, second_label)
        for name, criterion in zip(_VERDICT_COLUMNS, CRITERIA, strict=True)
    }
    return (
        lineups.filter("matched AND size(run_counts) = 2")
        .drop("run_counts", "matched")
        .withColumns(verdicts)
    )


def compare_file_pairs(lineups: DataFrame) -> DataFrame:
    """Apply :func:`compare_pairs` to the output of :func:`explode_file_lineups`, labeling winners by level."""
    return compare_pairs(lineups, F.get("levels", 0), F.get("levels", 1)).drop(
        "setting", "levels", "runs"
    )


def build_detailed_verdicts(lineups: DataFrame) -> DataFrame:
    """Build a self-contained verdict for each matched lineup. Requires a ``levels`` column.

    Each row holds the setting, the run metrics in level order and, for each criterion, the level
    with the strictly lowest value, or else ``tie``.
    """

    def pick_best_level(criterion: str) -> Column:
        def level_if_lowest(run: Column, level: Column) -> Column:
            return F.when(_is_strictly_best(run, criterion), level)

        return F.coalesce(
            F.array_max(F.zip_with("runs", "levels", level_if_lowest)), F.lit("tie")
        )

    metrics = {name: F.col("runs")[name] for name in ("epochs_ran", *CRITERIA)}
    winners = dict(zip(_VERDICT_COLUMNS, map(pick_best_level, CRITERIA), strict=True))
    return (
        lineups.filter("matched")
        .withColumns(metrics | winners)
        .drop("run_counts", "matched", "runs")
    )


def compute_win_rates(
    runs: DataFrame, levels: Mapping[str, Sequence] = STANDARD_LEVELS
) -> DataFrame:
    """Count wins and ties for each pair of a factor's levels across all sweeps, per problem and criterion."""
    level_pairs = explode_to_rows(
        {
            "factor": factor,
            "level_a": str(a),
            "level_b": str(b),
            "position": level_position(F.col(factor), (a, b)),
        }
        for factor, factor_levels in levels.items()
        for a, b in combinations(factor_levels, 2)
    )
    fixed_factors = {
        name: F.when(F.col("factor") != name, F.col(name)) for name in levels
    }
    indexed_runs = runs.select(
        "sweep_id", *GRID_COLUMNS, *CRITERIA, level_pairs
    ).withColumns(fixed_factors)
    pair_keys = ["factor", "level_a", "level_b"]
    outcomes = explode_to_rows(
        {"criterion": name, "winner": _pick_winner(name, "a", "b")} for name in CRITERIA
    )
    return (
        _aggregate_lineups(
            indexed_runs, ["sweep_id", *GRID_COLUMNS, *pair_keys], 2, CRITERIA
        )
        .filter("matched")
        .select("problem_name", *pair_keys, outcomes)
        .groupBy("problem_name", *pair_keys, "criterion")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("count_if(winner = 'a') AS wins_a"),
            F.expr("count_if(winner = 'b') AS wins_b"),
            F.expr("count_if(winner = 'tie') AS ties"),
        )
    )
