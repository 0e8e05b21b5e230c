"""Score document quality with hierarchical empirical Bayes.

A logistic regression scores each text. Its probabilities are aggregated into a posterior proportion
of high-quality documents per host, shrunk toward the corpus mean, and per path, shrunk toward its
host. The shrinkage strength at each level is estimated from the between-group variance. A document's
prior is the leave-one-out posterior of its path.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.frames import deduplicate_by_key, scratch_tables, exclude_ids
from sweepframe.llm.text_features import FEATURES, with_features
from sweepframe.operators.joins import join_lookup
from sweepframe.runtime import materialize

_RIDGE_PENALTY = 0.02
_NEWTON_STEPS = 30
# Bounds on each level's prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str | Column = "source",
    path: str | Column = "lang",
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Score every document with a model trained on ``labels`` (``doc_id`` and a 0/1 ``quality``).

    ``host`` and ``path`` identify a document's site and site section; ``urls.extract_host`` and
    ``urls.extract_section`` derive them from a URL. The text model is fitted on at most
    ``max_training_rows`` labelled documents, sampled by id hash. Site statistics cover all documents.
    Returns ``doc_id``, ``text_probability``, ``host_prior``, ``path_prior``, the combined
    ``probability`` of high quality, and ``keep``, which is true when ``probability >= threshold``.

    A null or wordless text has probability 0 and is excluded from site statistics. A null host or path
    forms its own group. Null labels are ignored and duplicates are averaged; with no labels, every
    text has probability 0.5. Long texts are not truncated. Rows with a null id are dropped and the
    rest are deduplicated by id. Empty input returns no rows.
    Other columns are ignored, regardless of name.
    """
    return _score_documents(
        deduplicate_by_key(docs), labels, host, path, threshold, max_training_rows
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str | Column = "source",
    path: str | Column = "lang",
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Keep the documents that :func:`score_quality` accepts, with all their columns."""
    docs = deduplicate_by_key(docs)
    return exclude_ids(
        docs,
        _score_documents(docs, labels, host, path, threshold, max_training_rows).filter(
            "NOT keep"
        ),
    )


def _score_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: str | Column,
    path: str | Column,
    threshold: float,
    max_rows: int,
) -> DataFrame:
    site_docs = docs.select(F.col("doc_id").cast("long"), host, path, "text").toDF(
        "doc_id", "host", "path", "text"
    )
    with scratch_tables(docs.sparkSession) as store:
        features = store(with_features(site_docs))
        (intercept, *coefficients), sample_log_odds = _fit_logistic_regression(
            features.filter("n_words > 0"), labels, max_rows
        )
        log_odds = sum(
            (F.col("features")[i] * coef for i, coef in enumerate(coefficients)),
            F.lit(intercept),
        )
        scored = features.withColumn(
            "log_odds", F.when(F.col("n_words") > 0, log_odds)
        ).drop("features")
        scored = _with_priors(scored.withColumn("p", _sigmoid(F.col("log_odds"))))
        prior_log_odds = F.log("path_prior") - F.log(1 - F.col("path_prior"))
        probability = F.coalesce(
            _sigmoid(F.col("log_odds") - sample_log_odds + prior_log_odds), F.lit(0.0)
        )
        return materialize(
            scored.select(
                "doc_id",
                F.coalesce("p", F.lit(0.0)).alias("text_probability"),
                "host_prior",
                "path_prior",
                probability.alias("probability"),
                (probability >= threshold).alias("keep"),
            )
        )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_logistic_regression(
    features: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[list[float], float]:
    """Fit a ridge logistic regression and return its coefficients (intercept first) and the sample's log odds."""
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    sample_hash = F.xxhash64("doc_id").alias("luck")
    examples = materialize(
        features.join(targets, "doc_id").select(sample_hash, "features", "target")
    )
    # Downsample first so that each partition does not send max_rows rows to the final sort.
    fraction = 2 * max_rows / max(examples.count(), 1)
    sample = (
        examples.filter(F.col("luck") / 2.0**64 + 0.5 <= fraction)
        .orderBy("luck")
        .limit(max_rows)
        .toArrow()
    )
    x = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    x, y = np.column_stack([np.ones(len(x)), x]), sample["target"].to_numpy()

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.sum(np.logaddexp(0, x @ weights) - y * (x @ weights))
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(x.shape[1])
    for _ in range(_NEWTON_STEPS):
        p = (1 + np.tanh(x @ weights / 2)) / 2
        hessian = (x.T * (p * (1 - p))) @ x + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, x.T @ (y - p) - _RIDGE_PENALTY * weights)
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights.tolist(), math.log((y.sum() + 1) / (len(y) - y.sum() + 1))


def _with_priors(scored: DataFrame) -> DataFrame:
    """Add leave-one-out ``host_prior`` and ``path_prior`` columns, computed from the probabilities ``p``."""
    path_aggs = [
        F.count("p").alias("path_n"),
        F.coalesce(F.sum("p"), F.lit(0.0)).alias("path_sum"),
    ]
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            *path_aggs, F.sum(F.col("p") ** 2).alias("squares")
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")
    )
    site_stats = materialize(join_lookup(path_stats, host_stats, ["host"]))
    corpus_mean, host_strength, path_strength = _estimate_hyperparameters(
        site_stats.filter("path_n > 0")
    )
    doc_n = F.col("p").isNotNull().cast("int")
    doc_sum = F.coalesce("p", F.lit(0.0))

    def shrink_mean(level: str, prior_mean: Column, strength: float) -> Column:
        return (F.col(f"{level}_sum") - doc_sum + strength * prior_mean) / (
            F.col(f"{level}_n") - doc_n + strength
        )

    return (
        join_lookup(scored, site_stats, ["host", "path"])
        .withColumn(
            "host_prior", shrink_mean("host", F.lit(corpus_mean), host_strength)
        )
        .withColumn(
            "path_prior", shrink_mean("path", F.col("host_prior"), path_strength)
        )
    )


def _estimate_hyperparameters(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths using nested ANOVA."""
    totals = site_stats.selectExpr(
        "sum(path_n) AS n",
        "sum(path_sum) AS good",
        "sum(squares) AS squares",
        "count(*) AS paths",
        "round(sum(path_n / host_n)) AS hosts",
        "sum(pow(path_sum, 2) / path_n) AS by_path",
        "sum(path_sum * host_sum / host_n) AS by_host",
        "sum(pow(path_n, 2) / host_n) AS path_sizes_in_hosts",
        "sum(pow(path_n, 2)) AS path_sizes",
        "sum(double(path_n) * host_n) AS host_sizes",
    ).first()
    if not totals.paths:
        return 0.5, _MAX_STRENGTH, _MAX_STRENGTH

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares, 0.0) / dof if dof > 0.5 else 0.0

    def estimate_strength(within: float, between: float) -> float:
        return (
            min(max(within / between, _MIN_STRENGTH), _MAX_STRENGTH)
            if between > 1e-12
            else _MAX_STRENGTH
        )

    doc_var = estimate_variance(
        totals.squares - totals.by_path, totals.n - totals.paths
    )
    path_var = estimate_variance(
        totals.by_path - totals.by_host - (totals.paths - totals.hosts) * doc_var,
        totals.n - totals.path_sizes_in_hosts,
    )
    explained = (totals.hosts - 1) * doc_var + (
        totals.path_sizes_in_hosts - totals.path_sizes / totals.n
    ) * path_var
    host_var = estimate_variance(
        totals.by_host - totals.good**2 / totals.n - explained,
        totals.n - totals.host_sizes / totals.n,
    )
    return (
        (totals.good + 1) / (totals.n + 2),
        estimate_strength(doc_var + path_var, host_var),
        estimate_strength(doc_var, path_var),
    )
