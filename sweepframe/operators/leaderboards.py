"""Rank optimizers and architectures by convergence speed and best loss.

The input is one row per run with ``convergence_epoch`` and ``best_val_loss``. A *scope* is the
set of runs that are ranked together, such as a sweep or a result file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.functions.histories import Tolerance, convergence_epoch
from sweepframe.functions.levels import STANDARD_LEVELS, depth_label, level_position
from sweepframe.functions.numeric import min_max_scaled
from sweepframe.functions.reshape import alias_columns, explode_to_rows
from sweepframe.operators.joins import with_group_stats
from sweepframe.runtime import materialize

RANKED_FACTORS = ("optimizer", "architecture")
# Averages within this tolerance of the minimum count as ties, since they may differ only by summation order.
TIE_TOLERANCE = 1e-9
COMBINED = "combined"

_PAGE_TEMPLATE = """# Sweep results

- Optimizer that settles soonest: %s
- Optimizer with the best loss: %s
- Architecture that settles soonest: %s
- Architecture with the best loss: %s

Losses are best validation losses. The combined scope first scales them from 0 to 1 within each problem.

| Scope | Factor | Level | Runs | Mean convergence epoch | Mean loss | Leads as |
| --- | --- | --- | ---: | ---: | ---: | --- |
%s
"""


def with_normalized_loss(
    runs_df: DataFrame, scope_keys: Sequence[str], small_scopes: bool = False
) -> DataFrame:
    """Add ``normalized_loss``: 0 for the best run of each scope and problem, 1 for the worst.

    Cross-entropy and squared error need a common scale before they can be averaged together.
    """
    loss_bounds = {"_low": F.min("best_val_loss"), "_high": F.max("best_val_loss")}
    with_bounds_df = with_group_stats(
        runs_df, [*scope_keys, "problem_name"], loss_bounds, small_scopes
    )
    normalized_loss = min_max_scaled(
        F.col("best_val_loss"), F.col("_low"), F.col("_high")
    )
    return with_bounds_df.withColumn("normalized_loss", normalized_loss).drop(
        *loss_bounds
    )


def explode_factors(
    runs_df: DataFrame, factors: Sequence[str] = RANKED_FACTORS
) -> DataFrame:
    """Explode each run into one row per ``factor``, with its level as ``group_name``.

    ``position`` is the level's index in the display order, or null for non-standard levels.
    """
    levels = (
        {
            "factor": name,
            "group_name": F.col(name),
            "position": level_position(F.col(name), STANDARD_LEVELS[name]),
        }
        for name in factors
    )
    return runs_df.select("*", explode_to_rows(levels))


def summarize_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    loss_column: str,
    order_column: str | None = None,
) -> DataFrame:
    """Compute ``num_runs``, ``avg_convergence_epoch`` and ``avg_loss`` per group, plus ``first_run`` by ``order_column``."""
    first_run_aggregate = (
        [F.min(order_column).alias("first_run")] if order_column else []
    )
    return runs_df.groupBy(*keys).agg(
        F.count("*").alias("num_runs"),
        F.avg("convergence_epoch").alias("avg_convergence_epoch"),
        F.avg(loss_column).alias("avg_loss"),
        *first_run_aggregate,
    )


def _with_min_averages(
    summary_df: DataFrame, scope_keys: Sequence[str], small_scopes: bool
) -> DataFrame:
    min_averages = {
        f"_least_{name}": F.min(name) for name in ("avg_convergence_epoch", "avg_loss")
    }
    return with_group_stats(summary_df, scope_keys, min_averages, small_scopes)


def _winner_aggregate(average_column: str) -> Column:
    """Aggregate to the ``name`` and ``average`` of the group with the lowest average, breaking ties by earliest run."""
    candidate_first_run = F.when(
        F.col(average_column) <= F.col(f"_least_{average_column}") + TIE_TOLERANCE,
        F.col("first_run"),
    )
    return F.min_by(
        F.struct(
            F.col("group_name").alias("name"), F.col(average_column).alias("average")
        ),
        candidate_first_run,
    )


def _winner_aggregates() -> dict[str, Column]:
    return {
        "fastest": _winner_aggregate("avg_convergence_epoch"),
        "best": _winner_aggregate("avg_loss"),
    }


def find_best_levels(
    runs_df: DataFrame, scope_keys: Sequence[str], factor: str, order_column: str
) -> DataFrame:
    """Return a factor's ``fastest`` and ``best`` level per scope, each as a struct of ``name`` and ``average``."""
    levels_df = with_normalized_loss(runs_df, scope_keys).withColumnRenamed(
        factor, "group_name"
    )
    summary_df = summarize_runs(
        levels_df, [*scope_keys, "group_name"], "normalized_loss", order_column
    )
    return (
        _with_min_averages(summary_df, scope_keys, small_scopes=False)
        .groupBy(*scope_keys)
        .agg(*alias_columns(_winner_aggregates()))
    )


def find_fastest_by_tolerance(
    runs_df: DataFrame, tolerances: Sequence[Tolerance]
) -> DataFrame:
    """Return the ``fastest`` level per sweep, factor and tolerance, and whether it matches the default tolerance's.

    ``runs_df`` must include the train loss histories, which are read once for all tolerances.
    """

    def build_convergence_columns(tolerance: Tolerance) -> dict[str, object]:
        return {
            "relative_tolerance": float(tolerance.relative),
            "absolute_floor": float(tolerance.floor),
            "is_default": tolerance == Tolerance(),
            "is_wanted": tolerance in tolerances,
            "convergence_epoch": convergence_epoch("train_loss_history", *tolerance),
        }

    ranking_keys = [
        "sweep_id",
        "factor",
        "relative_tolerance",
        "absolute_floor",
        "is_default",
        "is_wanted",
    ]
    variants = explode_to_rows(
        map(build_convergence_columns, dict.fromkeys([*tolerances, Tolerance()]))
    )
    levels_df = explode_factors(
        runs_df.select("run_id", "sweep_id", *RANKED_FACTORS, variants)
    )
    summary_df = materialize(
        summarize_runs(
            levels_df, [*ranking_keys, "group_name"], "convergence_epoch", "run_id"
        )
    )
    winners_df = (
        _with_min_averages(summary_df, ranking_keys, small_scopes=False)
        .groupBy(*ranking_keys)
        .agg(*alias_columns(_winner_aggregates()))
    )
    default_fastest = F.max(F.when(F.col("is_default"), F.col("fastest.name"))).over(
        Window.partitionBy("sweep_id", "factor")
    )
    return (
        winners_df.withColumn(
            "same_as_default", F.col("fastest.name") == default_fastest
        )
        .filter("is_wanted")
        .selectExpr(
            *ranking_keys[:4],
            "fastest.name AS fastest",
            "fastest.average AS fastest_avg_epoch",
            "same_as_default",
        )
    )


def summarize_files(records_df: DataFrame) -> DataFrame:
    """Summarize each result file by factor, per problem and ``combined``, flagging the fastest and best levels.

    A file's records come from a single row, so they fit in one window partition. Every step reuses
    a single shuffle on ``file_id``.
    """
    normalized_df = with_normalized_loss(
        records_df.repartition("file_id"), ["file_id"], small_scopes=True
    )
    scopes = [
        {"scope": F.col("problem_name"), "loss": F.col("best_val_loss")},
        {"scope": COMBINED, "loss": F.col("normalized_loss")},
    ]
    ranking_keys = ["file_id", "scope", "factor"]
    levels_df = explode_factors(normalized_df.select("*", explode_to_rows(scopes)))
    summary_df = summarize_runs(
        levels_df, [*ranking_keys, "group_name"], "loss", "record_no"
    )
    with_winners_df = with_group_stats(
        _with_min_averages(summary_df, ranking_keys, small_scopes=True),
        ranking_keys,
        _winner_aggregates(),
        small_groups=True,
    )
    return with_winners_df.selectExpr(
        *summary_df.drop("first_run").columns,
        "group_name <=> fastest.name AS is_fastest",
        "group_name <=> best.name AS is_best",
    )


def _answer_aggregates() -> dict[str, Column]:
    def get_flagged_level(factor: str, flag: str) -> Column:
        is_combined_factor = (F.col("scope") == COMBINED) & (F.col("factor") == factor)
        return F.max(F.when(is_combined_factor & F.col(flag), F.col("group_name")))

    return {
        "fastest_optimizer": get_flagged_level("optimizer", "is_fastest"),
        "best_optimizer": get_flagged_level("optimizer", "is_best"),
        "faster_architecture": depth_label(
            get_flagged_level("architecture", "is_fastest")
        ),
        "better_architecture": depth_label(
            get_flagged_level("architecture", "is_best")
        ),
    }


def build_file_answers(summaries_df: DataFrame) -> DataFrame:
    """Return each file's fastest and best optimizer and architecture depth from :func:`summarize_files` output."""
    answers_df = summaries_df.groupBy("file_id").agg(
        *alias_columns(_answer_aggregates())
    )
    return answers_df.withColumn(
        "same_winner", F.expr("faster_architecture = better_architecture")
    )


def render_file_pages(summaries_df: DataFrame) -> DataFrame:
    """Render each file's summaries and winners from :func:`summarize_files` as a Markdown ``page``."""
    standard_levels = [
        level for factor in RANKED_FACTORS for level in STANDARD_LEVELS[factor]
    ]
    line = F.expr(
        """
        format_string('| %s | %s | %s | %d | %.2f | %s | %s |', scope, factor, group_name, num_runs,
            bround(avg_convergence_epoch, 2), nvl2(avg_loss, format_string('%.6f', avg_loss), '-'),
            concat_ws(', ', if(is_fastest, 'fastest', NULL), if(is_best, 'best', NULL)))"""
    )
    sortable_line = F.struct(
        F.col("scope") == COMBINED,
        "scope",
        level_position(F.col("factor"), RANKED_FACTORS),
        F.coalesce(
            level_position(F.col("group_name"), standard_levels),
            F.lit(len(standard_levels) + 1),
        ),
        line.alias("line"),
    )
    table_body = F.array_join(F.sort_array(F.collect_list(sortable_line)).line, "\n")
    answers = (
        F.coalesce(answer, F.lit("none")) for answer in _answer_aggregates().values()
    )
    return summaries_df.groupBy("file_id").agg(
        F.format_string(_PAGE_TEMPLATE, *answers, table_body).alias("page")
    )
