"""Single-pass scoring of saved networks on a sample table. All networks share one scan."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.functions.losses import CLASS_THRESHOLD
from sweepframe.functions.numeric import all_finite
from sweepframe.models.catalog import SavedNetwork, explode_weights
from sweepframe.models.dense import (
    OBJECTIVES,
    Layer,
    Network,
    iter_layer_activations,
    as_layer_matrices,
    compute_outputs,
    compute_sums,
    get_task_objective,
)
from sweepframe.models.updates import UpdateRule
from sweepframe.problems import Problem
from sweepframe.runtime import ship_package


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a matrix of doubles, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


def _filter_problem_networks(
    networks: Sequence[SavedNetwork], problem: Problem
) -> dict[int, Network]:
    networks_by_id = {
        saved.network_id: saved.network
        for saved in networks
        if saved.problem_name == problem.name
    }
    for network_id, network in networks_by_id.items():
        problem.require_width(network.inputs, f"Network {network_id}")
    return networks_by_id


def network_outputs(networks: Sequence[Network], features: Sequence[str]) -> Column:
    """Return an array of network outputs for each row, or null if any feature is not finite."""
    ship_package(SparkSession.active())

    @F.arrow_udf("array<double>")
    def forward(*columns: pa.Array) -> pa.Array:
        inputs = as_matrix(columns)
        outputs = np.hstack(
            [inputs[:, :0], *(compute_outputs(network, inputs) for network in networks)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(inputs) + 1, dtype=np.int32) * outputs.shape[1],
            outputs.ravel(),
        )

    return F.when(all_finite(features), forward(*features))


def predict(
    rows: DataFrame, problem: Problem, networks: Sequence[SavedNetwork]
) -> DataFrame:
    """Repeat each row for every network of the problem, adding its ``network_id`` and ``output``."""
    networks_by_id = _filter_problem_networks(networks, problem)
    return (
        rows.withColumn(
            "outputs", network_outputs(list(networks_by_id.values()), problem.features)
        )
        .select(
            "*",
            F.posexplode(F.lit(list(networks_by_id)).cast("array<bigint>")).alias(
                "place", "network_id"
            ),
        )
        .select(*rows.columns, "network_id", F.get("outputs", "place").alias("output"))
    )


def first_layer_projection(network: Network, features: Sequence[str]) -> Column:
    """Multiply each row's scaled features by the first weight matrix, without applying an activation."""
    return network_outputs(
        [network._replace(layers=(Layer(network.layers[0].units, "linear"),))], features
    )


def _partition_summaries(
    rows: DataFrame,
    problem: Problem,
    networks: Sequence[SavedNetwork],
    summarize: Callable[[Network, np.ndarray, np.ndarray], dict[str, np.ndarray]],
    schema: str,
    **combine: np.ufunc,
) -> DataFrame:
    """Compute partial aggregates of usable rows per partition and network, including the row count ``n``.

    ``combine`` maps columns to the ufuncs that merge them across batches. Other columns are the same in every batch.
    """
    networks_by_id = _filter_problem_networks(networks, problem)
    ship_package(rows.sparkSession)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, n = {}, 0
        for batch in filter(len, batches):
            values = as_matrix(batch.columns)
            n = n + len(batch)
            for network_id, network in networks_by_id.items():
                with np.errstate(all="ignore"):
                    summary = summarize(network, values[:, :-1], values[:, -1])
                    if previous := totals.get(network_id):
                        summary |= {
                            name: merge(previous[name], summary[name])
                            for name, merge in combine.items()
                        }
                totals[network_id] = summary
        for network_id, columns in totals.items():
            summary = pa.record_batch(columns)
            for name, constant in (("network_id", network_id), ("n", n)):
                summary = summary.append_column(
                    name, pa.array(np.full(len(summary), constant))
                )
            yield summary

    usable_rows = rows.filter(problem.is_usable()).select(
        *problem.features, problem.label
    )
    return usable_rows.mapInArrow(
        summarize_partition, f"{schema}, network_id bigint, n bigint"
    )


def evaluate(
    rows: DataFrame,
    problem: Problem,
    networks: Sequence[SavedNetwork],
    threshold: float = CLASS_THRESHOLD,
) -> DataFrame:
    """Return each network's mean ``loss`` and ``metric`` over the ``n`` usable rows. Empty if no rows are usable."""
    objective = get_task_objective(problem.task, threshold)

    def summarize(network: Network, features: np.ndarray, labels: np.ndarray) -> dict:
        totals = compute_sums(network, objective, features, labels, gradient=False)
        return {"loss": totals[1:2], "metric": totals[2:3]}

    schema = "loss double, metric double"
    partials = _partition_summaries(
        rows, problem, networks, summarize, schema, loss=np.add, metric=np.add
    )
    return partials.groupBy("network_id").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(loss) / sum(n) AS loss"),
        F.expr("sum(metric) / sum(n) AS metric"),
    )


def gradients(
    rows: DataFrame, problem: Problem, networks: Sequence[SavedNetwork]
) -> DataFrame:
    """Return the ``gradient`` of each network's mean loss with respect to each weight. Empty if no rows are usable."""
    objective = OBJECTIVES[problem.task]

    def summarize(network: Network, features: np.ndarray, labels: np.ndarray) -> dict:
        shapes = [
            matrix.shape for matrix in as_layer_matrices(network, network.weights)
        ]
        indexes = [
            np.mgrid[k : k + 1, :inputs, :units].reshape(3, -1)
            for k, (inputs, units) in enumerate(shapes)
        ]
        layer, i, j = np.hstack(indexes).astype(np.int32) + 1
        return {
            "layer": layer,
            "i": i,
            "j": j,
            "total": compute_sums(network, objective, features, labels, gradient=True)[
                3:
            ],
        }

    schema = "layer int, i int, j int, total double"
    partials = _partition_summaries(
        rows, problem, networks, summarize, schema, total=np.add
    )
    return partials.groupBy("network_id", "layer", "i", "j").agg(
        F.expr("sum(total) / sum(n) AS gradient")
    )


def with_gradients(networks: DataFrame, found: DataFrame) -> DataFrame:
    """Left-join each weight in a network table to its gradient from :func:`gradients`, defaulting to 0."""
    weights = explode_weights(networks).join(
        found, ["network_id", "layer", "i", "j"], "left"
    )
    return weights.withColumn("gradient", F.coalesce("gradient", F.lit(0.0)))


def apply_update(weights: DataFrame, rule: UpdateRule) -> DataFrame:
    """Apply one optimizer step to the weights from :func:`with_gradients`. ``t`` is the 1-based step number."""
    step = F.col("steps_done") + 1
    w, m, s = rule(F.col("w"), F.col("gradient"), F.col("m"), F.col("s"), step)
    return weights.withColumns({"w": w, "m": m, "s": s, "t": step})


def hidden_activity(
    rows: DataFrame, problem: Problem, networks: Sequence[SavedNetwork]
) -> DataFrame:
    """Compute each hidden unit's mean and maximum activation, and the fraction of rows where it is exactly 0."""

    def summarize(network: Network, features: np.ndarray, _labels: np.ndarray) -> dict:
        widths = [layer.units for layer in network.layers[:-1]]
        total = np.zeros(sum(widths))
        peak = np.full(sum(widths), -np.inf)
        zeros = np.zeros(sum(widths), np.int64)
        for activations in iter_layer_activations(network, features):
            hidden = np.hstack(activations[1:])[:, : sum(widths)]
            total += hidden.sum(axis=0)
            peak = np.maximum(peak, hidden.max(axis=0))
            zeros += np.count_nonzero(hidden == 0, axis=0)
        indexes = [
            (depth, unit) for depth, width in enumerate(widths) for unit in range(width)
        ]
        layer, unit = np.array(indexes, np.int32).reshape(-1, 2).T + 1
        return {
            "layer": layer,
            "unit": unit,
            "total": total,
            "peak": peak,
            "zeros": zeros,
        }

    schema = "layer int, unit int, total double, peak double, zeros bigint"
    combine = {"total": np.add, "peak": np.maximum, "zeros": np.add}
    partials = _partition_summaries(
        rows, problem, networks, summarize, schema, **combine
    )
    return partials.groupBy("network_id", "layer", "unit").agg(
        F.expr("sum(total) / sum(n) AS mean_activation"),
        F.expr("max(peak) AS max_activation"),
        F.expr("sum(zeros) / sum(n) AS zero_share"),
        F.expr("sum(zeros) = sum(n) AS dead"),
    )
