"""Catalog table of saved networks, with one row of weights, optimizer state and scaler per network."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sweepframe.models.dense import Layer, Network, as_layer_matrices
from sweepframe.problems import Problem
from sweepframe.runtime import materialize, create_local_dataframe, union_all
from sweepframe.sources.tables import SCHEMAS

# Maximum number of weights sent to the tasks of one job (8 MB). Larger sets of networks run as multiple jobs.
MAX_WEIGHTS_PER_WAVE = 1_000_000

Holder = TypeVar("Holder")


class SavedNetwork(NamedTuple):
    """A catalog row. ``m`` and ``s`` hold the optimizer state after ``steps_done`` updates."""

    network_id: int
    problem_name: str
    architecture: str
    steps_done: int
    network: Network
    m: np.ndarray
    s: np.ndarray


def _from_row(row: Row) -> SavedNetwork:
    w, m, s = (
        np.concatenate([np.ravel(layer[field]) for layer in row.layers])
        for field in "wms"
    )
    layers = tuple(
        Layer(len(layer.w[0]), layer.activation.lower()) for layer in row.layers
    )
    network = Network(
        len(row.layers[0].w),
        layers,
        w,
        np.array(row.feature_mean),
        np.array(row.feature_std),
    )
    return SavedNetwork(
        row.network_id,
        row.problem_name,
        row.architecture,
        row.steps_done,
        network,
        m,
        s,
    )


def networks_to_df(spark: SparkSession, networks: Iterable[SavedNetwork]) -> DataFrame:
    """Convert networks to a DataFrame with the catalog schema. A missing scaler is saved as mean 0 and std 1."""

    def to_row(saved: SavedNetwork) -> tuple:
        network = saved.network
        layer_matrices = (
            [matrix.tolist() for matrix in as_layer_matrices(network, vector)]
            for vector in (network.weights, saved.m, saved.s)
        )
        layers = list(
            zip(
                (layer.activation for layer in network.layers),
                *layer_matrices,
                strict=True,
            )
        )
        is_unscaled = network.feature_mean is None
        mean = [0.0] * network.inputs if is_unscaled else network.feature_mean.tolist()
        std = [1.0] * network.inputs if is_unscaled else network.feature_std.tolist()
        return (
            saved.network_id,
            saved.problem_name,
            saved.architecture,
            saved.steps_done,
            mean,
            std,
            layers,
        )

    return create_local_dataframe(spark, map(to_row, networks), SCHEMAS["networks"])


def explode_weights(networks: DataFrame) -> DataFrame:
    """Return one row per weight with its optimizer state. ``layer``, ``i`` and ``j`` are 1-based."""
    key_cols = ("network_id", "steps_done")
    return (
        networks.selectExpr(*key_cols, "posexplode(layers) AS (layer, part)")
        .selectExpr(
            *key_cols,
            "layer",
            "posexplode(arrays_zip(part.w, part.m, part.s)) AS (i, line)",
        )
        .selectExpr(
            *key_cols,
            "layer",
            "i",
            "posexplode(arrays_zip(line.w, line.m, line.s)) AS (j, cell)",
        )
        .selectExpr(
            *key_cols, "layer + 1 AS layer", "i + 1 AS i", "j + 1 AS j", "cell.*"
        )
    )


def get_most_trained_network(networks: DataFrame, problem: Problem) -> SavedNetwork:
    """Return the problem's network with the most training steps, breaking ties by lowest ID.

    Raises ``ValueError`` if no network is saved for the problem.
    """
    candidates_df = networks.filter(F.col("problem_name") == problem.name)
    row = candidates_df.orderBy(F.desc("steps_done"), "network_id").first()
    if row is None:
        raise ValueError(
            f"No network, and so no fitted scaler, is saved for {problem.name}"
        )
    saved = _from_row(row)
    problem.require_width(saved.network.inputs, f"Network {saved.network_id}")
    return saved


def chunk_by_weight_count(items: Iterable[Holder]) -> Iterator[list[Holder]]:
    """Group items with a ``network`` attribute into chunks of at most ``MAX_WEIGHTS_PER_WAVE`` weights.

    A network that exceeds the limit gets its own chunk.
    """
    chunk, weight_count = [], 0
    for item in items:
        if chunk and weight_count + item.network.weights.size > MAX_WEIGHTS_PER_WAVE:
            yield chunk
            chunk, weight_count = [], 0
        chunk.append(item)
        weight_count += item.network.weights.size
    if chunk:
        yield chunk


def map_networks(
    networks: DataFrame, job: Callable[[list[SavedNetwork]], DataFrame]
) -> DataFrame:
    """Apply ``job`` to the catalog's networks in chunks and union the results.

    A typical catalog fits in one chunk and needs a single scan of the samples. Larger catalogs are
    streamed one chunk at a time, with each result checkpointed so that its weights can be released.
    """
    results = []
    for chunk in chunk_by_weight_count(map(_from_row, networks.toLocalIterator())):
        if results:
            results[-1] = materialize(results[-1])
        results.append(job(chunk))
    return union_all(results or [job([])])
