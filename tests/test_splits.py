"""Test exact train/val/test splits, per-epoch shuffling and the preprocessing built on them."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sweepframe.operators.ordering import find_split_boundaries, hashed_order
from sweepframe.operators.preparation import prepare
from sweepframe.operators.scaling import fit_scalers, standardize_features
from sweepframe.operators.splits import (
    assign_splits,
    compute_class_split_sizes,
    shuffle_into_batches,
)
from sweepframe.plans.datasets import preparation as jobs
from sweepframe.problems import CLASSIFICATION, PROBLEMS, REGRESSION, Problem
from sweepframe.sources.tables import read_table
from tests.helpers import assert_same_rows, load_table, published, to_tuples
from tests.plain_networks import get_valid_samples


def expected_split_sizes(n):
    holdout_size = -(-2 * n // 5)
    return {
        "train": n - holdout_size,
        "val": holdout_size // 2,
        "test": holdout_size - holdout_size // 2,
    }


def deduplicate_rows(rows, problem):
    first_row_by_values = {}
    for row in sorted(rows, key=lambda row: row["row_id"]):
        first_row_by_values.setdefault(
            tuple(
                row[name] if row[name] == row[name] else None for name in problem.values
            ),
            row,
        )
    return {row["row_id"]: row for row in first_row_by_values.values()}


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([7], [(4, 1, 2)]),
        ([768], [(460, 154, 154)]),
        ([1], [(0, 0, 1)]),
        ([0], [(0, 0, 0)]),
        ([1, 1, 1], [(0, 0, 1), (0, 1, 0), (1, 0, 0)]),
        ([3, 8], [(2, 0, 1), (4, 2, 2)]),
    ],
)
def test_class_split_sizes_match_hand_computed_values(counts, expected):
    assert compute_class_split_sizes(counts) == expected


@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=6))
def test_class_split_sizes_sum_to_totals_and_are_proportional_within_one_row(counts):
    class_split_sizes = compute_class_split_sizes(counts)
    expected_sizes = expected_split_sizes(sum(counts))
    assert [sum(column) for column in zip(*class_split_sizes, strict=True)] == list(
        expected_sizes.values()
    )
    for count, sizes in zip(counts, class_split_sizes, strict=True):
        assert sum(sizes) == count and min(sizes) >= 0
        assert abs(sizes.train * sum(counts) - expected_sizes["train"] * count) < sum(
            counts
        )


def test_random_split_has_exact_sizes(spark, data_dir):
    rows = to_tuples(jobs.random_split(spark, data_dir))
    expected_sizes = expected_split_sizes(len(load_table(data_dir, "buildings")))
    assert Counter(row[1] for row in rows) == +Counter(expected_sizes)
    assert len({row[0] for row in rows}) == len(rows)
    assert all(row[2:] == tuple(expected_sizes.values()) for row in rows)


def test_stratified_split_has_exact_sizes_per_class(spark, data_dir):
    label_counts = Counter(
        row["class_label"] for row in load_table(data_dir, "banknote_scans")
    )
    classes = sorted(label_counts.keys() - {None})
    rows = to_tuples(jobs.stratified_split(spark, data_dir))
    actual_counts = Counter(row[1:3] for row in rows)
    for label, sizes in zip(
        classes,
        compute_class_split_sizes([label_counts[label] for label in classes]),
        strict=True,
    ):
        assert (
            tuple(actual_counts[label, split] for split in ("train", "val", "test"))
            == sizes
        )
        assert {row[3:] for row in rows if row[1] == label} == {sizes}
    assert len(rows) == label_counts.total() - label_counts[None]


@pytest.mark.parametrize("n", [1, 2, 3, 7, 40])
def test_split_handles_small_classes_and_string_keys(spark, n):
    df = spark.range(n).selectExpr("string(id) AS key", "nullif(id % 9, 8) AS label")
    split_df, totals = assign_splits(df, "key", "label")
    assert (
        Counter(row.split for row in split_df.collect())
        == +Counter(expected_split_sizes(n))
        == +Counter(totals[()]._asdict())
    )


def test_split_depends_only_on_seed(spark):
    def get_assignments(df, seed):
        return assign_splits(df, "id", seed=seed)[0].orderBy("id").toPandas().split

    df = spark.range(20_000)
    assignments = get_assignments(df, 42)
    assert assignments.equals(
        get_assignments(df.orderBy(F.desc("id")).repartition(7), 42)
    )
    assert (assignments == get_assignments(df, 43)).mean() == pytest.approx(
        0.6**2 + 2 * 0.2**2, abs=0.02
    )
    assert (assignments == "train").to_numpy().reshape(10, -1).mean(
        axis=1
    ) == pytest.approx([0.6] * 10, abs=0.04)


def test_split_boundary_search_widens_range_after_miss(spark):
    df, order = spark.range(3000), hashed_order("id")
    sorted_rows = df.select(order.draw.alias("draw"), "id").orderBy("draw").collect()
    boundary_rows = sorted_rows[1000], sorted_rows[2999]
    boundaries = find_split_boundaries(df, order, [], {(): [1000, 1999, 1]}, width=0.01)
    assert boundaries == {
        (): ([row.draw for row in boundary_rows], [row.id for row in boundary_rows])
    }
    with pytest.raises(ValueError, match="more rows than"):
        find_split_boundaries(df, order, [], {(): [3000, 1]})


def test_each_epoch_is_reshuffled_and_batched(spark, data_dir):
    row_ids = sorted(row["row_id"] for row in load_table(data_dir, "buildings"))
    batches_pdf = (
        jobs.epoch_batches(spark, data_dir).toPandas().sort_values(["epoch", "row_id"])
    )
    assert batches_pdf.row_id.tolist() == 3 * row_ids
    positions = batches_pdf.position.to_numpy().reshape(3, len(row_ids))
    assert (np.sort(positions) == np.arange(1, len(row_ids) + 1)).all()
    assert (batches_pdf.batch_no == np.ceil(batches_pdf.position / 64)).all() and (
        batches_pdf.batches == math.ceil(len(row_ids) / 64)
    ).all()
    if row_ids:
        assert np.abs(
            np.corrcoef([row_ids, *positions]) - np.eye(4)
        ).max() < 4 / math.sqrt(len(row_ids))


def test_positions_do_not_depend_on_partitioning(spark, session_setting):
    df = spark.range(1000)
    expected = to_tuples(shuffle_into_batches(df, "id", 2, 4))
    session_setting("spark.sql.shuffle.partitions", 37)
    assert_same_rows(shuffle_into_batches(df.repartition(9), "id", 2, 4), expected)


@pytest.mark.parametrize(
    ("problem", "job"),
    [
        (CLASSIFICATION, jobs.prepare_classification),
        (REGRESSION, jobs.prepare_regression),
    ],
)
def test_preparation_cleans_splits_and_scales_with_train_statistics(
    spark, data_dir, tmp_path, problem, job
):
    raw_rows = load_table(data_dir, problem.table)
    valid_rows = get_valid_samples(raw_rows, problem)[0]
    unique_rows = deduplicate_rows(valid_rows, problem)
    actual_pdf = job(spark, data_dir, str(tmp_path)).toPandas()
    assert sorted(actual_pdf.row_id) == sorted(unique_rows)
    assert Counter(actual_pdf.split) == +Counter(expected_split_sizes(len(unique_rows)))

    assert published(spark, tmp_path, "unusable").count() == len(raw_rows) - len(
        valid_rows
    )
    assert to_tuples(published(spark, tmp_path, "row_counts")) == [
        (len(valid_rows), len(unique_rows), len(valid_rows) - len(unique_rows))
    ]
    assert published(spark, tmp_path, "missing_values").count() == len(problem.values)
    shapes = [
        (split, count, len(problem.features))
        for split, count in expected_split_sizes(len(unique_rows)).items()
    ]
    assert_same_rows(published(spark, tmp_path, "split_sizes"), shapes)
    if unique_rows:
        _, x, y = get_valid_samples(
            [unique_rows[row_id] for row_id in actual_pdf.row_id], problem
        )
        x_train = x[actual_pdf.split == "train"]
        is_constant = np.ptp(x_train, axis=0) == 0
        mean = np.where(is_constant, x_train[0], x_train.mean(axis=0))
        std = np.where(is_constant, 1e-8, x_train.std(axis=0))
        assert np.allclose(
            actual_pdf.iloc[:, 2:].to_numpy(),
            np.hstack([(x - mean) / std, y]),
            rtol=1e-9,
            atol=1e-9,
        )
        assert_same_rows(
            published(spark, tmp_path, "scaler"),
            zip(problem.features, mean, std, strict=True),
        )


def test_holdout_rows_do_not_leak_into_scaler(spark):
    problem = Problem("line", "regression", ("x",), "y", key="id")
    df = spark.range(200).selectExpr("id", "double(id) AS x", "1D AS y")
    baseline = prepare(df, problem)
    shifted_df = baseline.rows.withColumn(
        "x", F.expr("if(split = 'train', x, x + 1e6)")
    )
    assert_same_rows([prepare(shifted_df, problem).scaler], [baseline.scaler])


def test_zero_variance_train_feature_is_divided_by_epsilon(spark):
    scaler = fit_scalers(
        spark.sql("VALUES (1D, 5D), (3D, 5D) AS t(a, b)"), ["a", "b"]
    ).first()
    scaled_df = spark.sql("VALUES (1D, 6D) AS t(a, b)").select(
        standardize_features("ab", scaler.feature_mean, scaler.feature_std)
    )
    assert to_tuples(scaled_df) == [(-1.0, 1e8)]


def test_preprocessing_flags(spark, data_dir):
    shapes = jobs.prepare_with_switches(spark, data_dir).collect()
    assert len({row[:4] for row in shapes}) == len(shapes) == 24
    for problem in PROBLEMS:
        valid_rows = get_valid_samples(load_table(data_dir, problem.table), problem)[0]
        sizes = {
            False: expected_split_sizes(len(valid_rows)),
            True: expected_split_sizes(len(deduplicate_rows(valid_rows, problem))),
        }
        for row in (row for row in shapes if row.problem_name == problem.name):
            assert row.row_count == sizes[row.preprocessing_enabled][row.split]
            assert row.scaled == (row.preprocessing_enabled and row.scale_features)
            assert row.feature_count == len(problem.features)
            assert (row.first_feature_std is None) == (row.row_count == 0)
            assert (row.first_feature_std == pytest.approx(1)) == (
                bool(valid_rows) and row.scaled and row.split == "train"
            )


def test_assemble_features_validates_feature_count_and_quarantines_invalid_rows(
    spark, awkward, tmp_path
):
    with pytest.raises(ValueError, match="expects 9 features"):
        jobs.assemble_features(spark, awkward, str(tmp_path), width=9)
    vector_count = jobs.assemble_features(spark, awkward, str(tmp_path)).count()
    assert (
        vector_count + published(spark, tmp_path, "unusable").count()
        == read_table(spark, awkward, "buildings").count()
    )
