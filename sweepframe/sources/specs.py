"""Strictly typed parsing and validation of JSON experiment specs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions.activations import ACTIVATIONS
from sweepframe.functions.losses import LOSS_NAMES
from sweepframe.functions.reshape import pushdown_barrier
from sweepframe.sources.json_text import with_variant

_TASK_LOSSES = tuple(
    f"{task}:{loss}" for task, losses in LOSS_NAMES.items() for loss in losses
)
_ALL_LAYERS_TEMPLATE = "forall(flatten(architectures.layers), layer -> {})"

# (SQL condition, failure reason) pairs. Only the first rule that a spec fails is reported.
_VALIDATION_RULES = (
    (
        "is_object",
        "the body is not a strict JSON object, or has a repeated key or an overlong text",
    ),
    (
        f"task_type IN {tuple(LOSS_NAMES)}",
        "task_type: expected classification or regression",
    ),
    ("input_dimension >= 1", "input_dimension: expected an integer from 1"),
    (
        f"concat(task_type, ':', loss) IN {_TASK_LOSSES}",
        "loss: not a loss of this task_type",
    ),
    ("preprocessing_enabled IS NOT NULL", "preprocessing.enabled: expected a boolean"),
    ("scale_features IS NOT NULL", "preprocessing.scale_features: expected a boolean"),
    (
        "size(architectures) > 0",
        "architectures: expected an object with at least one entry",
    ),
    (
        "forall(architectures, a -> size(a.layers) > 0)",
        "architectures: each needs a list of at least one layer",
    ),
    (_ALL_LAYERS_TEMPLATE.format("layer.type = 'dense'"), "layer type: expected dense"),
    (
        _ALL_LAYERS_TEMPLATE.format("layer.units >= 1"),
        "layer units: expected an integer from 1",
    ),
    (
        _ALL_LAYERS_TEMPLATE.format(f"layer.activation IN {tuple(ACTIVATIONS)}"),
        "layer activation: unknown name",
    ),
    (
        "size(optimizers) > 0",
        "experiments.optimizers: expected a list with at least one entry",
    ),
    (
        "size(learning_rates) > 0",
        "experiments.learning_rates: expected a list with at least one entry",
    ),
    (
        "size(batch_sizes) > 0",
        "experiments.batch_sizes: expected a list with at least one entry",
    ),
    ("epochs >= 1", "experiments.epochs: expected an integer from 1"),
    ("early_stopping IS NOT NULL", "experiments.early_stopping: expected a boolean"),
    ("patience >= 1", "experiments.patience: expected an integer from 1"),
    ("min_delta >= 0", "experiments.min_delta: expected a number from 0"),
    (
        "guard BETWEEN 0 AND epochs",
        "experiments.min_epochs_before_early_stop: expected an integer from 0 to epochs",
    ),
)


def _get_field(value: Column | str, path: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _parse_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def _parse_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _parse_number(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def _parse_array(value: Column, parse_element: Callable[[Column], Column]) -> Column:
    return F.transform(value.try_cast("array<variant>"), parse_element)


def _parse_layer(value: Column) -> Column:
    return F.struct(
        F.lower(_parse_string(_get_field(value, "type"))).alias("type"),
        _parse_integer(_get_field(value, "units")).alias("units"),
        F.lower(_parse_string(_get_field(value, "activation"))).alias("activation"),
    )


def _parse_architectures() -> Column:
    # A variant sorts its keys, so read the architecture names from the raw JSON to preserve their order.
    names = F.json_object_keys(F.get_json_object("body", "$.architectures"))
    return F.transform(
        names,
        lambda name: F.struct(
            name.alias("name"),
            _parse_array(F.try_element_at("layer_lists", name), _parse_layer).alias(
                "layers"
            ),
        ),
    )


def parse_specs(files_df: DataFrame) -> DataFrame:
    """Replace each ``body`` with its typed settings and a failure ``reason``, which is null for a valid spec.

    JSON types are enforced: ``"4"``, ``4.0`` and ``true`` are not integers. A setting or list entry of
    the wrong type becomes null, so no spec can fail the job. Integers must fit in 64 bits. Duplicate keys
    and strings over 20 million characters are invalid anywhere in a body, even under an unrecognized key.
    """
    settings = {
        "is_object": F.col("spec").try_cast("map<string, variant>").isNotNull(),
        "task_type": _parse_string(_get_field("spec", "task_type")),
        "input_dimension": _parse_integer(_get_field("spec", "input_dimension")),
        "loss": F.lower(_parse_string(_get_field("spec", "loss"))),
        "preprocessing_enabled": _parse_boolean(
            _get_field("spec", "preprocessing.enabled")
        ),
        "scale_features": _parse_boolean(
            _get_field("spec", "preprocessing.scale_features")
        ),
        "architectures": _parse_architectures(),
        "optimizers": _parse_array(
            _get_field("spec", "experiments.optimizers"), _parse_string
        ),
        "learning_rates": _parse_array(
            _get_field("spec", "experiments.learning_rates"), _parse_number
        ),
        "batch_sizes": _parse_array(
            _get_field("spec", "experiments.batch_sizes"), _parse_integer
        ),
        "epochs": _parse_integer(_get_field("spec", "experiments.epochs")),
        "early_stopping": _parse_boolean(
            _get_field("spec", "experiments.early_stopping")
        ),
        "patience": _parse_integer(_get_field("spec", "experiments.patience")),
        "min_delta": _parse_number(_get_field("spec", "experiments.min_delta")),
        "guard": _parse_integer(
            _get_field("spec", "experiments.min_epochs_before_early_stop")
        ),
    }
    specs_df = (
        with_variant(files_df, "body", "spec")
        .select(
            "*",
            pushdown_barrier(
                layer_lists=_get_field("spec", "architectures", "map<string, variant>")
            ),
        )
        .select(*files_df.drop("body").columns, pushdown_barrier(**settings))
    )
    when_clauses = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{reason}'"
        for check, reason in _VALIDATION_RULES
    )
    return specs_df.withColumn("reason", F.expr(f"CASE {when_clauses} END")).drop(
        "is_object"
    )


def get_valid_specs(files_df: DataFrame) -> DataFrame:
    """Return the typed settings of the specs that pass validation."""
    return parse_specs(files_df).filter("reason IS NULL").drop("reason")
