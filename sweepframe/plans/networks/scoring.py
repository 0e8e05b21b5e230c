"""Single-pass jobs applying saved networks to the sample tables: predictions, metrics, gradients and optimizer steps."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.functions.activations import ACTIVATIONS
from sweepframe.functions.losses import CLASS_THRESHOLD, predicted_class
from sweepframe.functions.numeric import all_finite, finite_or_null
from sweepframe.functions.reshape import explode_to_rows
from sweepframe.models import scoring
from sweepframe.models.catalog import map_networks, get_most_trained_network
from sweepframe.models.updates import get_update_rule
from sweepframe.problems import CLASSIFICATION, PROBLEMS, REGRESSION, Problem
from sweepframe.runtime import union_all
from sweepframe.sources.files import repartition_small_input
from sweepframe.sources.tables import read_table

_WEIGHT_KEYS = ("network_id", "layer", "i", "j")


def _read_networks(
    spark: SparkSession, data_dir: str, problem: Problem | None = None
) -> DataFrame:
    networks = read_table(spark, data_dir, "networks")
    return (
        networks.filter(F.col("problem_name") == problem.name) if problem else networks
    )


def _score_all_problems(
    spark: SparkSession, data_dir: str, operator: Callable
) -> DataFrame:
    """Run a scoring operator for each saved network on its problem's sample table."""
    tables = {
        problem: repartition_small_input(read_table(spark, data_dir, problem.table))
        for problem in PROBLEMS
    }
    return map_networks(
        _read_networks(spark, data_dir),
        lambda saved_networks: union_all(
            operator(df, problem, saved_networks) for problem, df in tables.items()
        ),
    )


def _predict(df: DataFrame, problem: Problem, networks: DataFrame) -> DataFrame:
    return map_networks(
        networks, lambda saved_networks: scoring.predict(df, problem, saved_networks)
    )


def _classify_predictions(
    predictions_df: DataFrame, threshold: float, *key_cols: str
) -> DataFrame:
    class_col = predicted_class(F.col("output"), threshold)
    return predictions_df.select(
        *key_cols,
        F.col("output").alias("probability"),
        class_col.alias("predicted_class")
    )


def dense_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's first-layer pre-activations using the most trained regression network."""
    network = get_most_trained_network(
        _read_networks(spark, data_dir), REGRESSION
    ).network
    buildings_df = read_table(spark, data_dir, REGRESSION.table).filter(
        all_finite(REGRESSION.features)
    )
    return buildings_df.select(
        "row_id",
        scoring.first_layer_projection(network, REGRESSION.features).alias(
            "projection"
        ),
    )


def activation_gradients(
    spark: SparkSession, data_dir: str, column: str = "f1", upstream: str = "f4"
) -> DataFrame:
    """Apply each activation to a scan column and backpropagate the gradient in the ``upstream`` column."""
    x, g = F.col("x"), F.col("g")
    scans_df = read_table(spark, data_dir, CLASSIFICATION.table)
    inputs_df = scans_df.select(
        "row_id", finite_or_null(column).alias("x"), finite_or_null(upstream).alias("g")
    )
    activation_exprs = {
        name: activation(x, g) for name, activation in ACTIVATIONS.items()
    }
    activation_rows = (
        {
            "activation": name,
            "activated": value,
            "gradient": F.when(x.isNotNull() & g.isNotNull(), gradient),
        }
        for name, (value, gradient) in activation_exprs.items()
    )
    return inputs_df.select("row_id", explode_to_rows(activation_rows))


def predict_classes(
    spark: SparkSession, data_dir: str, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Score every scan with every trained classifier. Predictions are null for scans with a non-finite feature."""
    scans_df = repartition_small_input(
        read_table(spark, data_dir, CLASSIFICATION.table)
    )
    trained_networks_df = _read_networks(spark, data_dir, CLASSIFICATION).filter(
        "steps_done > 0"
    )
    return _classify_predictions(
        _predict(scans_df, CLASSIFICATION, trained_networks_df),
        threshold,
        "network_id",
        "row_id",
    )


def predict_heating_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every building's heating load with every trained network, with the residual where the load is known."""
    buildings_df = repartition_small_input(
        read_table(spark, data_dir, REGRESSION.table)
    )
    trained_networks_df = _read_networks(spark, data_dir, REGRESSION).filter(
        "steps_done > 0"
    )
    residual = finite_or_null(REGRESSION.label) - finite_or_null("output")
    return _predict(buildings_df, REGRESSION, trained_networks_df).select(
        "network_id",
        "row_id",
        F.col("output").alias("prediction"),
        residual.alias("residual"),
    )


def evaluate_networks(
    spark: SparkSession, data_dir: str, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Compute each saved network's loss and metric (accuracy or mean absolute error) on its problem's valid rows."""
    scores_df = _score_all_problems(
        spark, data_dir, partial(scoring.evaluate, threshold=threshold)
    )
    networks_df = _read_networks(spark, data_dir).select("network_id", "problem_name")
    return networks_df.join(scores_df, "network_id", "left").fillna({"n": 0})


def unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each hidden unit's activations over the full dataset to detect dead or saturated units."""
    return _score_all_problems(spark, data_dir, scoring.hidden_activity)


def label_with_best_network(
    spark: SparkSession, data_dir: str, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Classify the unlabelled scans using the classifier with the lowest loss on the labelled scans."""
    scans_df = read_table(spark, data_dir, CLASSIFICATION.table)
    classifiers_df = _read_networks(spark, data_dir, CLASSIFICATION)
    scores_df = map_networks(
        classifiers_df,
        lambda saved_networks: scoring.evaluate(
            repartition_small_input(scans_df), CLASSIFICATION, saved_networks
        ),
    )
    best_network_ids = [
        row.network_id for row in scores_df.orderBy("loss", "network_id").take(1)
    ]
    unlabelled_df = scans_df.filter(
        F.isnull(CLASSIFICATION.label) & all_finite(CLASSIFICATION.features)
    )
    best_network_df = classifiers_df.filter(F.col("network_id").isin(best_network_ids))
    return _classify_predictions(
        _predict(unlabelled_df, CLASSIFICATION, best_network_df),
        threshold,
        "row_id",
        "network_id",
    )


def _weights_and_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_gradients(
        _read_networks(spark, data_dir),
        _score_all_problems(spark, data_dir, scoring.gradients),
    )


def _step(spark: SparkSession, data_dir: str, optimizer: str, rate: float) -> DataFrame:
    return scoring.apply_update(
        _weights_and_gradients(spark, data_dir), get_update_rule(optimizer, rate)
    )


def batch_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-batch gradient of each saved network's mean loss with respect to its weights."""
    return _weights_and_gradients(spark, data_dir).select(*_WEIGHT_KEYS, "gradient")


def sgd_step(spark: SparkSession, data_dir: str, rate: float = 0.01) -> DataFrame:
    """Apply one gradient descent step to each saved network and return the updated weights and their deltas."""
    return _step(spark, data_dir, "sgd", rate).select(
        *_WEIGHT_KEYS, "w", (0.0 - rate * F.col("gradient")).alias("delta")
    )


def momentum_step(spark: SparkSession, data_dir: str, rate: float = 0.01) -> DataFrame:
    """Apply one momentum step to each saved network, resuming from its saved moving average of gradients."""
    return _step(spark, data_dir, "momentum", rate).select(*_WEIGHT_KEYS, "w", "m")


def adabelief_step(
    spark: SparkSession, data_dir: str, rate: float = 0.001
) -> DataFrame:
    """Apply one bias-corrected AdaBelief step to each saved network, resuming from its saved optimizer state."""
    return _step(spark, data_dir, "adabelief", rate).select(
        *_WEIGHT_KEYS, "w", "m", "s", "t"
    )
