"""Tests that run jobs on small inputs and check them against hand-computed results."""

import json
import math

import pytest

from sweepframe.functions.histories import Tolerance
from sweepframe.jobs import all_jobs
from sweepframe.models.experiments import standard_spec
from sweepframe.problems import CLASSIFICATION, REGRESSION
from sweepframe.sources.tables import SCHEMAS
from tests.helpers import INF, NAN, assert_same_rows, published, write_table

DEFAULT_GRID_POINT = {
    "problem_name": "regression",
    "architecture": "A1",
    "optimizer": "sgd",
    "learning_rate": 0.1,
    "batch": 16,
}
SHALLOW = "A1 (1 hidden layer)"
DEEP = "A2 (3 hidden layers)"


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_job(job, options=(), **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for name in SCHEMAS:
            write_table(data_dir, name, tables.get(name, []))
        return all_jobs()[job](spark, str(data_dir), **dict(options))

    return run_job


def table(columns, *rows):
    """Build row dicts with a 1-based sequential ID in the first column."""
    return [
        dict(zip(columns, (row_id, *row), strict=True))
        for row_id, row in enumerate(rows, 1)
    ]


def make_scans(*rows):
    return table(("row_id", "scanner_id", *CLASSIFICATION.values), *rows)


def make_buildings(columns, *rows):
    return [
        dict.fromkeys(REGRESSION.values, 1.0) | row
        for row in table(("row_id", *columns), *rows)
    ]


def make_runs(*rows):
    """Build run records from (training loss history, validation loss history, overrides) tuples."""
    defaults = DEFAULT_GRID_POINT | {
        "sweep_id": 1,
        "epochs": 4,
        "min_delta": 0.1,
        "early_stopping": False,
    }
    histories = table(
        ("run_id", "train_loss_history", "val_loss_history"), *(row[:2] for row in rows)
    )
    return [
        defaults | history | row[2]
        for history, row in zip(histories, rows, strict=True)
    ]


def make_predictions(*rows):
    return table(("prediction_id", "run_id", "split", "y_true", "y_pred"), *rows)


def network(network_id, problem, *layers, steps=1, mean=0.0, std=1.0):
    """Build a network record whose first-layer weights are zero for all but the first feature."""
    num_features = len(problem.features)
    (activation, first_weights), *remaining_layers = layers
    padded_layers = [
        (
            activation,
            [first_weights] + [[0.0] * len(first_weights)] * (num_features - 1),
        ),
        *remaining_layers,
    ]
    metadata = {
        "network_id": network_id,
        "problem_name": problem.name,
        "architecture": "x",
        "steps_done": steps,
    }
    scaler = {
        "feature_mean": [mean] * num_features,
        "feature_std": [std] * num_features,
    }
    return (
        metadata
        | scaler
        | {
            "layers": [
                {"activation": name, "w": w, "m": w, "s": w}
                for name, w in padded_layers
            ]
        }
    )


def test_null_profile(result_of):
    rows = make_scans(
        (1, None, 0.0, 1, INF, 0), (2, NAN, -0.0, 1, INF, 0), (1, NAN, 2, None, 4, None)
    )
    result_df = (
        result_of("null_profile", banknote_scans=rows)
        .filter("dataset = 'banknote_scans'")
        .drop("dataset")
    )
    expected = [
        ("f1", 1, "double", 0, 2, 4),
        ("f2", 2, "double", 2, 0, 4),
        ("f3", 3, "double", 1, 1, 4),
    ]
    assert_same_rows(
        result_df,
        [*expected, ("f4", 4, "double", 2, 0, 4), ("class_label", 5, "int", 1, 1, 4)],
    )


def test_class_distribution(result_of):
    rows = make_scans(
        *(
            (scanner, 0, 0, 0, 0, label)
            for scanner, label in [(7, 1), (7, 1), (7, -1), (None, None)]
        )
    )
    overall = [
        ("all", None, 1, 2, 0.5),
        ("all", None, -1, 1, 0.25),
        ("all", None, None, 1, 0.25),
    ]
    by_scanner = [
        ("scanner", 7, 1, 2, 2 / 3),
        ("scanner", 7, -1, 1, 1 / 3),
        ("scanner", None, None, 1, 1.0),
    ]
    assert_same_rows(
        result_of("class_distribution", banknote_scans=rows), overall + by_scanner
    )


def test_pair_density(result_of):
    rows = make_scans(
        *(
            (1, f1, 5, 0, 0, label)
            for f1, label in [(0, 0), (0.4, 0), (5, 1), (10, 1), (99, -1)]
        )
    )
    result_df = result_of("pair_density", banknote_scans=rows).filter(
        "feature_b = 'f2'"
    )
    assert_same_rows(
        result_df,
        [
            ("f1", "f2", 0, 0, 0, 2),
            ("f1", "f2", 1, 10, 0, 1),
            ("f1", "f2", 1, 19, 0, 1),
        ],
    )


def test_scaling_box_stats(result_of):
    rows = make_scans(*((1, f1, 3, 0, 0, 0) for f1 in (1, 2, 3, 4, 15)))
    result_df = (
        result_of("scaling_box_stats", banknote_scans=rows)
        .filter("feature <= 'f2'")
        .drop("problem_name")
    )
    scaled = [(value - 5) / math.sqrt(26) for value in (2, 3, 4, 1, 4)]
    expected_f1 = [
        ("f1", "raw", 2.0, 3.0, 4.0, 1.0, 4.0, 0, 1),
        ("f1", "scaled", *scaled, 0, 1),
    ]
    assert_same_rows(
        result_df,
        [
            *expected_f1,
            ("f2", "raw", *[3.0] * 5, 0, 0),
            ("f2", "scaled", *[0.0] * 5, 0, 0),
        ],
    )


def test_target_histogram(result_of):
    # Eight values over a range of 8 give a bin width of 2; the interquartile range of 5.75 would allow wider bins.
    rows = make_buildings(["heating_load"], *zip((0, 0, 1, 1, 6, 6, 8, 8, NAN, None)))
    expected = [(0, 0.0, 2.0, 4), (1, 2.0, 4.0, 0), (2, 4.0, 6.0, 0), (3, 6.0, 8.0, 4)]
    assert_same_rows(result_of("target_histogram", buildings=rows), expected)


def test_target_histogram_rejects_bin_count_overflow(result_of):
    with pytest.raises(ValueError, match="filter its outliers"):
        result_of(
            "target_histogram",
            buildings=make_buildings(["heating_load"], *zip((1, 2, 3, 4, 1e11))),
        )


def test_correlation_matrix(result_of):
    rows = make_buildings(
        ["wall_area", "roof_area", "surface_area"],
        (1, 1, 5),
        (2, 3, 5),
        (3, 2, 5),
        (1e12, NAN, None),
    )
    result_df = result_of("correlation_matrix", buildings=rows).filter(
        "column_a = 'wall_area' AND column_b > 'ro'"
    )
    assert_same_rows(
        result_df.drop("column_a"),
        [("wall_area", 4, 1.0), ("roof_area", 3, 0.5), ("surface_area", 3, None)],
    )


def test_dense_project(result_of):
    output_layer = ("linear", [[1.0], [1.0]])
    networks = [
        network(
            n,
            REGRESSION,
            ("relu", [n, -3.0]),
            output_layer,
            steps=min(n, 2),
            mean=1.0,
            std=2.0,
        )
        for n in (1, 2, 3)
    ]
    rows = make_buildings(["relative_compactness", "heating_load"], (5, None), (NAN, 1))
    assert_same_rows(
        result_of("dense_project", buildings=rows, networks=networks),
        [(1, [4.0, -6.0])],
    )


def test_unit_activity(result_of):
    networks = [
        network(1, REGRESSION, ("relu", [2.0, 0.0]), ("linear", [[1.0], [1.0]]))
    ]
    rows = make_buildings(["relative_compactness"], *zip((3, 1, -1, -4, INF)))
    expected = [(1, 1, 1, 2.0, 6.0, 0.5, False), (1, 1, 2, 0.0, 0.0, 1.0, True)]
    assert_same_rows(
        result_of("unit_activity", buildings=rows, networks=networks), expected
    )


@pytest.mark.parametrize(
    ("threshold", "classes", "accuracy"), [(0.5, (1, 1), 1.0), (0.74, (0, 1), 0.5)]
)
def test_label_with_best_network(result_of, threshold, classes, accuracy):
    networks = [
        network(n, CLASSIFICATION, ("sigmoid", [weight]))
        for n, weight in enumerate((-1.0, 1.0, 1.0), 1)
    ]
    samples = [(1, 1), (-1, 0), (0, None), (math.log(3), None), (NAN, None), (9, -1)]
    tables = {
        "banknote_scans": make_scans(
            *((1, f1, 0, 0, 0, label) for f1, label in samples)
        ),
        "networks": networks,
    }
    result_df = result_of("label_with_best_network", {"threshold": threshold}, **tables)
    assert_same_rows(result_df, [(3, 2, 0.5, classes[0]), (4, 2, 0.75, classes[1])])
    scores = result_of("evaluate_networks", {"threshold": threshold}, **tables)
    assert scores.filter("network_id = 2").first().metric == accuracy


def test_read_result_files(result_of):
    record = DEFAULT_GRID_POINT | {
        "train_loss_history": [3, 2],
        "val_loss_history": [NAN, INF],
        "note": "extra",
    }
    bodies = (
        json.dumps([record, record | {"test_metric": NAN}]),
        json.dumps([record, DEFAULT_GRID_POINT]),
        "[]",
        None,
    )
    files = table(
        ("file_id", "sweep_id", "body"),
        *((9, body) for body in (*bodies, bodies[0][:-1])),
    )
    expected = [
        (1, position, 9, *DEFAULT_GRID_POINT.values(), 2, INF, 2, metric)
        for position, metric in ((1, None), (2, NAN))
    ]
    assert_same_rows(result_of("read_result_files", result_files=files), expected)


def test_stopping_rule_tradeoff(result_of):
    histories = (
        ([5, 6, 6, 6, 6, 1], {}),
        ([NAN, NAN, NAN, 2], {}),
        ([NAN], {}),
        ([1, 2], {"early_stopping": True}),
    )
    records = make_runs(
        *((losses, losses, overrides) for losses, overrides in histories)
    )
    grid = {"patiences": (3, 5), "min_deltas": (0.0,), "guards": (0,)}
    expected = [
        ("regression", 3, 0.0, 0, 2, 2, 3, 4.0),
        ("regression", 5, 0.0, 0, 2, 0, 0, 0.0),
    ]
    assert_same_rows(
        result_of("stopping_rule_tradeoff", grid, run_records=records), expected
    )


def test_run_failure_rates(result_of):
    records = make_runs(
        ([4, 3, 2, 1], [1] * 4, {}),
        ([1, 1], [1, INF], {}),
        ([1, 0.95, 2], [1] * 3, {}),
        ([1], [1], {}),
    )
    result_df = result_of("run_failure_rates", run_records=records)
    assert_same_rows(result_df, [("regression", "sgd", 0.1, 4, 1, 1, 3, 10, 5)])


# These runs converge at epochs 2, 3, 1 and 2, with normalised losses of 1, 0, 0.25 and null.
RANKING_RUNS = make_runs(
    ([2, 1, 1], [9, 5, 6], {}),
    ([3, 2, 1], [1, 2, 3], {"architecture": "A2"}),
    ([1, 1, 1], [2, 2, 7], {"optimizer": "momentum"}),
    ([1, NAN], [NAN, NAN], {"optimizer": "adabelief"}),
)


def test_combined_summary(result_of):
    optimizer_rows = [
        ("sgd", 2, 2.5, 0.5),
        ("momentum", 1, 1.0, 0.25),
        ("adabelief", 1, 2.0, None),
    ]
    result_df = result_of("combined_summary", run_records=RANKING_RUNS).drop("factor")
    assert_same_rows(
        result_df, [*optimizer_rows, ("A1", 3, 5 / 3, 0.625), ("A2", 1, 3.0, 0.0)]
    )


def test_depth_effect(result_of):
    unpaired_run = RANKING_RUNS[3] | {"run_id": 5, "sweep_id": 2, "architecture": "a1"}
    result_df = result_of("depth_effect", run_records=[*RANKING_RUNS, unpaired_run])
    assert_same_rows(result_df, [(1, SHALLOW, DEEP, False), (2, "a1", None, None)])


def test_wider_tolerance_changes_the_fastest_optimizer(result_of):
    result_df = result_of(
        "best_optimizer", {"tolerance": Tolerance(floor=2)}, run_records=RANKING_RUNS
    )
    assert_same_rows(
        result_df.select("fastest_optimizer", "fastest_avg_epoch"), [("sgd", 1.0)]
    )
    grid = {"relative_tolerances": [0], "absolute_floors": [1, 2]}
    result_df = (
        result_of("convergence_sensitivity", grid, run_records=RANKING_RUNS)
        .filter("factor = 'optimizer'")
        .drop("factor")
    )
    assert_same_rows(
        result_df,
        [(1, 0.0, 1.0, "momentum", 1.0, True), (1, 0.0, 2.0, "sgd", 1.0, False)],
    )


def test_matched_optimizers(result_of):
    result_df = result_of("matched_optimizers", run_records=RANKING_RUNS).drop(
        "sweep_id", *DEFAULT_GRID_POINT
    )
    assert_same_rows(
        result_df,
        [(1, 1, 3, 1.0, 6.0, 2), (3, 2, 3, 1.0, 7.0, 1), (4, 3, 2, NAN, NAN, 2)],
    )


def test_matched_learning_rates(result_of):
    low_lr = {"learning_rate": 0.001}
    duplicate_config = {"batch": 64}
    records = make_runs(
        ([2, 2], [0, INF], {}),
        ([3, 2], [5, 5], low_lr),
        *[([1], [1], duplicate_config)] * 2,
        ([1], [1], low_lr | duplicate_config),
    )
    result_df = result_of("matched_learning_rates", run_records=records)
    assert_same_rows(
        result_df, [(1, "regression", "A1", "sgd", 16, 1, 2, "high", "tie", "low")]
    )


def test_factor_win_rates(result_of):
    result_df = result_of("factor_win_rates", run_records=RANKING_RUNS).filter(
        "criterion != 'final_train_loss'"
    )
    # Each value encodes the winner by convergence epoch, then by final validation loss ("=" is a tie).
    winners_by_pair = {
        ("sgd", "momentum"): "ba",
        ("sgd", "adabelief"): "==",
        ("momentum", "adabelief"): "a=",
    }
    winners_by_pair["A1", "A2"] = "ab"
    expected = [
        (*levels, criterion, 1, *(int(winner == outcome) for outcome in "ab="))
        for levels, winners in winners_by_pair.items()
        for criterion, winner in zip(
            ("convergence_epoch", "final_val_loss"), winners, strict=True
        )
    ]
    assert_same_rows(result_df.drop("problem_name", "factor"), expected)


def test_spec_comparisons(spark, result_of, tmp_path):
    grid = {"learning_rates": [0.1, "fast", 0.1], "batch_sizes": [16]}
    optimizer_lists = ["momentum", 7, "sgd", "momentum"], ["sgd", "adabelief"]
    bodies = [
        *(
            standard_spec(REGRESSION, optimizers=names, **grid)
            for names in optimizer_lists
        ),
        "{",
    ]
    specs = table(
        ("spec_id", "sweep_id", "problem_name", "body"),
        *((1, "regression", body) for body in bodies),
    )
    duplicate_runs = [
        RANKING_RUNS[3] | {"run_id": run_id, "architecture": "A2"} for run_id in (5, 6)
    ]
    result_df = result_of(
        "spec_comparisons",
        {"output_dir": str(tmp_path)},
        spec_files=specs,
        run_records=RANKING_RUNS + duplicate_runs,
    )

    arch_rows = [
        ("architecture", 1, 1, 2, True, False, False),
        ("architecture", 2, 2, 3, False, False, True),
    ]
    spec1_rows = [
        ("optimizer", 3, 1, 1, True, False, False),
        ("optimizer", 1, 2, 2, False, False, True),
    ]
    spec2_rows = [
        ("optimizer", 1, 1, 2, False, False, False),
        ("optimizer", 4, 2, 2, False, False, False),
    ]
    expected = [(1, *row) for row in arch_rows + spec1_rows] + [
        (2, *row) for row in arch_rows + spec2_rows
    ]
    assert_same_rows(
        result_df.drop(
            "sweep_id",
            *DEFAULT_GRID_POINT,
            "epochs_ran",
            "final_train_loss",
            "final_val_loss",
        ),
        expected,
    )
    verdicts = published(spark, tmp_path, "verdicts").filter(
        "spec_id = 1 AND factor = 'optimizer'"
    )
    verdict = verdicts.select(
        "setting.architecture", "levels", "final_val_loss", "faster", "lower_train_loss"
    )
    assert_same_rows(
        verdict, [("A1", ["momentum", "sgd"], [7.0, 6.0], "momentum", "tie")]
    )
    mismatches = published(spark, tmp_path, "mismatches").select(
        "spec_id", "factor", "run_counts"
    )
    assert_same_rows(
        mismatches.filter("factor = 'optimizer'"),
        [(1, "optimizer", [0, 1]), (2, "optimizer", [1, 2])],
    )
    assert published(spark, tmp_path, "loss_curves").count() == 11


def test_assemble_histories(result_of):
    columns = ("log_id", "run_id", "epoch", "train_loss", "val_loss", "val_metric")
    log_rows = table(columns, (5, 3, 1, NAN, 3), (5, 1, 4, 5, 6), (5, 1, 7, None, 9))
    result_df = result_of("assemble_histories", epoch_logs=[*log_rows, log_rows[0]])
    assert_same_rows(
        result_df, [(5, 3, 1, 1, [7.0, None, 1.0], [None, None, NAN], [9.0, None, 3.0])]
    )


def test_regression_metrics(result_of):
    predictions = make_predictions(
        (1, "val", 1, 2),
        (1, "val", 5, 2),
        (1, "val", 1, INF),
        (1, "test", None, 1),
        (9, "val", 1, 1),
    )
    result_df = result_of(
        "regression_metrics",
        prediction_logs=[*predictions, predictions[0]],
        run_records=RANKING_RUNS,
    )
    assert_same_rows(
        result_df, [(1, "val", 2, 1, 5.0, 2.0), (1, "test", 0, 1, None, None)]
    )


def test_tune_class_threshold(result_of):
    run1_val_rows = [
        (1, "val", label, output)
        for label, output in ((0, 0.1), (1, 0.2), (0, 0.3), (1, 0.4), (1, NAN))
    ]
    other_rows = [
        (1, "test", 1, 0.25),
        (1, "test", 0, 0.05),
        (2, "val", 0, 0.2),
        (2, "val", 1, 0.9),
        (3, "test", 1, 1),
    ]
    tables = {
        "prediction_logs": make_predictions(*run1_val_rows, *other_rows),
        "run_records": [
            run | {"problem_name": "classification"} for run in RANKING_RUNS
        ],
    }
    expected = [(1, 0.2, 4, 0.75, 2, 1.0, 0.5), (2, 0.5, 2, 1.0, 0, None, None)]
    assert_same_rows(result_of("tune_class_threshold", **tables), expected)
    metrics = result_of("classification_metrics", {"threshold": 0.2}, **tables).filter(
        "run_id = 1"
    )
    assert_same_rows(
        metrics.select("split", "accuracy"), [("val", 0.75), ("test", 1.0)]
    )


def test_validate_specs_enforces_documented_limits(result_of):
    spec = standard_spec(REGRESSION)
    extras = (
        '{"a": 1, "b": 2}',
        '{"a": 1, "a": 2}',
        json.dumps("x" * 1_000_000),
        json.dumps("x" * 21_000_000),
    )
    bodies = [f'{spec[:-1]}, "extra": {extra}}}' for extra in extras]
    bodies += [
        standard_spec(REGRESSION, patience=patience) for patience in (2**63 - 1, 2**63)
    ]
    files = table(("spec_id", "body"), *zip(bodies))
    actual = result_of("validate_specs", spec_files=files).orderBy("spec_id").collect()
    assert [row.valid for row in actual] == [True, False] * 3
    assert (
        "repeated key" in actual[1].reason
        and "overlong text" in actual[3].reason
        and "patience" in actual[5].reason
    )
