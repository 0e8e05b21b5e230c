"""Expand valid specs into hyperparameter grids of runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions.levels import GRID_COLUMNS, update_rule_name
from sweepframe.functions.reshape import pushdown_barrier, explode_to_rows
from sweepframe.problems import Problem
from sweepframe.runtime import union_all

# Maps each swept array column to its exploded column name, slowest-varying axis first.
_AXES = {
    "architectures": "design",
    "optimizers": "optimizer",
    "learning_rates": "learning_rate",
    "batch_sizes": "batch",
}
_MAX_BIGINT = 2**63 - 1


def expand_grid(specs_df: DataFrame) -> DataFrame:
    """Return one row per hyperparameter combination in each spec, with a 1-based ``run_no``. Other settings are kept."""
    grid_df = specs_df.withColumn("ordinal", F.lit(0))
    for axis, value_column in _AXES.items():
        grid_df = grid_df.select("*", F.posexplode(axis).alias("place", value_column))
        grid_df = grid_df.withColumn(
            "ordinal", F.col("ordinal") * F.size(axis) + F.col("place")
        ).drop(axis, "place")
    derived_columns = {
        "run_no": F.col("ordinal") + 1,
        "architecture": F.col("design.name"),
        "layers": F.col("design.layers"),
        "hidden_layers": F.size("design.layers") - 1,
        "batch": F.col("batch").try_cast("int"),
        "update_rule": update_rule_name(F.col("optimizer")),
    }
    return grid_df.withColumns(derived_columns).drop("ordinal", "design")


def explode_requested_levels(specs_df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return one row per spec, distinct grid point and ``factor`` that has at least two levels in that spec.

    ``position`` is the 1-based index of the point's level, in order of first appearance. Null levels are dropped.
    """
    factor_arrays = {
        "architecture": F.col("architectures.name"),
        "optimizer": F.col("optimizers"),
        "learning_rate": F.transform("learning_rates", lambda rate: rate + 0.0),
        "batch": F.transform("batch_sizes", lambda size: size.try_cast("int")),
    }
    distinct_levels = {
        f"{name}_levels": F.array_distinct(F.array_compact(entries))
        for name, entries in factor_arrays.items()
    }
    points_df = specs_df.select(
        "spec_id", "sweep_id", "problem_name", pushdown_barrier(**distinct_levels)
    )
    for name in factor_arrays:
        points_df = points_df.select(
            "*", F.posexplode(f"{name}_levels").alias(f"{name}_place", name)
        )
    factor_positions = explode_to_rows(
        {
            "factor": name,
            "position": F.col(f"{name}_place") + 1,
            "levels": F.size(f"{name}_levels"),
        }
        for name in factors
    )
    return (
        points_df.select("spec_id", "sweep_id", *GRID_COLUMNS, factor_positions)
        .filter("levels > 1")
        .drop("levels")
    )


def _clamp_overflow(count: Column) -> Column:
    """Replace an overflowed (null) count with the maximum bigint, so an oversized spec cannot fail the job."""
    return F.coalesce(count, F.lit(_MAX_BIGINT))


def _layer_inputs(units: Column) -> Column:
    return F.slice(F.array_prepend(units, F.col("input_dimension")), 1, F.size(units))


def _weight_count(architecture: Column) -> Column:
    units = architecture.layers.units
    weights_per_layer = F.zip_with(_layer_inputs(units), units, F.try_multiply)
    return _clamp_overflow(
        F.aggregate(weights_per_layer, F.lit(0).cast("bigint"), F.try_add)
    )


def layer_shapes(specs_df: DataFrame) -> DataFrame:
    """Return the shape and activation of each ``layer`` (1-based) per spec and architecture.

    Weight counts that overflow a bigint are clamped to 2**63 - 1.
    """
    architectures_df = specs_df.select(
        "spec_id", "input_dimension", F.inline("architectures")
    )
    layers_df = architectures_df.select(
        "*", F.posexplode("layers").alias("index", "part")
    )
    inputs = F.get(_layer_inputs(F.col("layers.units")), "index")
    return layers_df.select(
        "spec_id",
        F.col("name").alias("architecture"),
        (F.col("index") + 1).alias("layer"),
        inputs.alias("inputs"),
        "part.units",
        "part.activation",
        _clamp_overflow(F.try_multiply(inputs, "part.units")).alias("weights"),
    )


def add_preflight_checks(
    specs_df: DataFrame, problems: tuple[Problem, ...]
) -> DataFrame:
    """Add workload estimates to each valid spec, plus check flags for issues that could still fail training.

    Epoch and weight counts that overflow a bigint are clamped to 2**63 - 1.
    """
    num_features = F.coalesce(
        *(
            F.when(F.col("problem_name") == problem.name, len(problem.features))
            for problem in problems
        )
    )
    total_runs = F.expr(" * ".join(f"bigint(size({axis}))" for axis in _AXES))
    preflight_columns = {
        "total_runs": total_runs,
        "max_epochs": _clamp_overflow(F.try_multiply(total_runs, "epochs")),
        "max_weights": F.array_max(F.transform("architectures", _weight_count)),
        "width_ok": F.equal_null("input_dimension", num_features),
        "optimizers_ok": F.forall(
            "optimizers", lambda name: update_rule_name(name).isNotNull()
        ),
        "batches_ok": F.expr("forall(batch_sizes, size -> size >= 1) IS TRUE"),
        "output_ok": F.expr(
            "forall(architectures, a -> try_element_at(a.layers, -1).units = 1)"
        ),
    }
    return specs_df.withColumns(preflight_columns)


def find_unfinished_points(
    grid_df: DataFrame, finished_df: DataFrame, started_df: DataFrame
) -> DataFrame:
    """Return each sweep's grid points that have no finished run, with the lowest ``spec_id`` requesting each.

    Uses a union and one aggregation instead of two joins, so duplicates in any input are combined
    before the shuffle and cannot cause join fan-out.
    """
    point_keys = ["sweep_id", *GRID_COLUMNS]
    tagged_dfs = [
        grid_df.dropna(subset=point_keys).selectExpr(
            *point_keys, "spec_id", "false AS started", "false AS finished"
        ),
        started_df.selectExpr(
            *point_keys,
            "bigint(NULL) AS spec_id",
            "true AS started",
            "false AS finished",
        ),
        finished_df.selectExpr(
            *point_keys,
            "bigint(NULL) AS spec_id",
            "false AS started",
            "true AS finished",
        ),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*point_keys)
        .agg(
            F.min("spec_id").alias("spec_id"),
            *(F.bool_or(flag).alias(flag) for flag in ("started", "finished")),
        )
        .filter("spec_id IS NOT NULL AND NOT finished")
        .drop("finished")
    )
