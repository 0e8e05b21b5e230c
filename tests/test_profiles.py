"""Tests for quantiles, densities, sketches and exploratory analysis jobs against NumPy and pandas."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from sweepframe.operators import distributions, quantiles
from sweepframe.plans.datasets import preparation, profiling
from sweepframe.plans.runs.analysis import approx_loss_bands
from sweepframe.problems import CLASSIFICATION, REGRESSION
from sweepframe.runtime import create_local_dataframe
from tests.helpers import assert_same_rows, finite, load_table, published, to_tuples
from tests.plain_networks import get_valid_samples


@pytest.mark.parametrize("narrow_slowly", [False, True])
def test_exact_quantiles_on_edge_case_distributions(spark, monkeypatch, narrow_slowly):
    if narrow_slowly:
        monkeypatch.setattr(quantiles, "_MAX_SORTED_VALUES", 3)
        monkeypatch.setattr(quantiles, "_CELLS_PER_BRACKET", 8)
    rng = np.random.default_rng(5)
    series = {
        "one": [4.0],
        "by hand": [1.0, 2.0, 3.0, 10.0],
        "a third alike": [*rng.normal(size=2000), *[0.0, -0.0] * 500],
        "crowded": 1e9 + rng.random(3000),
        "neighbours": 1 + rng.integers(5, size=1001) * 2.0**-52,
        "every magnitude": rng.choice([-1, 1], 2000)
        * 10 ** rng.uniform(-320, 300, 2000),
    }
    df = create_local_dataframe(
        spark,
        [(name, x) for name, xs in series.items() for x in xs],
        "name string, value double",
    )
    probabilities = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    actual = quantiles.exact_quantiles(df, ["name"], probabilities)
    for name, xs in series.items():
        assert actual[(name,)] == (
            len(xs),
            pytest.approx(np.quantile(xs, probabilities).tolist(), rel=1e-14, abs=0),
        )
    assert actual[("by hand",)].values[2:5] == [1.75, 2.5, 4.75]


def test_constant_column_has_one_bin_and_no_density(spark):
    df = spark.sql("VALUES (2.5D), (2.5D), (NULL), (double('inf')) AS t(x)")
    assert to_tuples(distributions.histogram(df, "x")) == [(0, 2.5, 2.5, 2)]
    assert to_tuples(distributions.density_curves(df, ["x"])) == []


def reference_density(values, margin, total_count):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - margin * bandwidth, values.max() + margin * bandwidth, 200
    )
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return grid, kernels.sum(axis=1) / total_count


def test_density_estimates_stay_accurate_with_extreme_outliers(spark):
    values = np.append(np.random.default_rng(1).normal(size=20_000), [-3e4, 1e5])
    df = create_local_dataframe(spark, values[:, None].tolist(), "x double")
    _, expected = reference_density(values, 0, len(values))
    exact, approximate = (
        distributions.density_curves(df, ["x"], order=k).orderBy("point").toPandas()
        for k in (12, 4)
    )
    assert exact.density.to_numpy() == pytest.approx(expected, rel=1e-9, abs=1e-18)
    assert approximate.density.to_numpy() == pytest.approx(
        expected, abs=3e-4 * expected.max()
    )


def test_class_densities_are_weighted_by_class_proportion(spark, data_dir):
    _, x, y = get_valid_samples(load_table(data_dir, "banknote_scans"), CLASSIFICATION)
    curves = (
        profiling.class_feature_density(spark, data_dir).toPandas().sort_values("point")
    )
    assert len(curves) == (1600 if len(x) else 0)
    for (feature, label), curve in curves.groupby(["feature", "class_label"]):
        grid, expected = reference_density(
            x[y[:, 0] == label, CLASSIFICATION.features.index(feature)], 3, len(x)
        )
        assert curve.x.to_numpy() == pytest.approx(grid, rel=1e-9)
        assert curve.density.to_numpy() == pytest.approx(
            expected, abs=3e-4 * expected.max()
        )
        assert (curve.density >= 0).all()


def assert_within_rank_error(estimates, probabilities, values, relative_error):
    sorted_values, n = sorted(values), len(values)
    for estimate, p in zip(estimates, probabilities, strict=True):
        low = max(math.floor((p - relative_error) * n), 1)
        high = min(math.ceil((p + relative_error) * n) + 1, n)
        assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def group_scans_by_scope(data_dir):
    groups = defaultdict(list, {("all", None): []})
    for row in load_table(data_dir, "banknote_scans"):
        groups["all", None].append(row)
        groups["scanner", row["scanner_id"]].append(row)
    return groups


def test_approximate_quartiles(spark, data_dir):
    actual = {
        row[:3]: row[3:]
        for row in to_tuples(profiling.approx_quartiles(spark, data_dir))
    }
    for group, rows in group_scans_by_scope(data_dir).items():
        for feature in CLASSIFICATION.features:
            if values := [row[feature] for row in rows if finite(row[feature])]:
                n, min_value, *estimates, max_value = actual.pop((*group, feature))
                assert (n, min_value, max_value) == (
                    len(values),
                    min(values),
                    max(values),
                )
                assert_within_rank_error(estimates, (0.25, 0.5, 0.75), values, 0.001)
    assert not actual


def test_approximate_distinct_counts(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in to_tuples(profiling.approx_distinct_scans(spark, data_dir))
    }
    for group, rows in group_scans_by_scope(data_dir).items():
        distinct_count = len(
            pd.DataFrame(
                rows, columns=CLASSIFICATION.values, dtype=float
            ).drop_duplicates()
        )
        assert actual.pop(group) == (len(rows), pytest.approx(distinct_count, rel=0.03))
    assert not actual


def test_loss_bands(spark, data_dir):
    losses = defaultdict(list)
    for run in load_table(data_dir, "run_records"):
        for epoch, loss in enumerate(run["val_loss_history"], 1):
            if finite(loss):
                losses[run["problem_name"], run["optimizer"], epoch].append(loss)
    bands = to_tuples(approx_loss_bands(spark, data_dir))
    assert {row[:3]: row[3] for row in bands} == {
        key: len(values) for key, values in losses.items()
    }
    for row in bands:
        assert_within_rank_error(row[4:], (0.1, 0.5, 0.9), losses[row[:3]], 0.01)


def train_rows(prepared_df, data_dir, problem):
    train_ids = {row[0] for row in to_tuples(prepared_df.where("split = 'train'"))}
    rows = [
        row for row in load_table(data_dir, problem.table) if row["row_id"] in train_ids
    ]
    return pd.DataFrame(rows, columns=problem.values, dtype=float)


def test_explore_classification_uses_only_train_split(spark, data_dir, tmp_path):
    train = train_rows(
        preparation.prepare_classification(spark, data_dir), data_dir, CLASSIFICATION
    )
    expected = [
        (
            int(label),
            feature,
            len(rows),
            len(rows) / len(train),
            *rows[feature].quantile([0.25, 0.5, 0.75]),
        )
        for label, rows in train.groupby("class_label")
        for feature in CLASSIFICATION.features
    ]
    assert_same_rows(
        profiling.explore_classification(spark, data_dir, str(tmp_path)), expected
    )
    assert published(spark, tmp_path, "class_counts").toPandas().n.sum() == len(train)
    assert published(spark, tmp_path, "pair_counts").toPandas().n.sum() == 6 * len(
        train
    )
    assert published(spark, tmp_path, "densities").count() == 200 * len(expected)
    medians_df = (
        published(spark, tmp_path, "box_statistics")
        .where("stage = 'raw'")
        .select("feature", "median")
    )
    assert_same_rows(
        medians_df, train.median().dropna().drop("class_label", errors="ignore").items()
    )


def test_explore_regression_uses_only_train_split(spark, data_dir, tmp_path):
    train = train_rows(
        preparation.prepare_regression(spark, data_dir), data_dir, REGRESSION
    )
    corr = train.where(np.isfinite(train)).corr()
    expected = [
        (a, b, len(train), corr[a][b] if finite(corr[a][b]) else None)
        for a in train
        for b in train
    ]
    assert_same_rows(
        profiling.explore_regression(spark, data_dir, str(tmp_path)), expected
    )
    assert published(spark, tmp_path, "histogram").toPandas().frequency.sum() == len(
        train
    )
    assert published(spark, tmp_path, "density").count() == (200 if len(train) else 0)
    assert published(spark, tmp_path, "box_statistics").count() == (
        16 if len(train) else 0
    )
