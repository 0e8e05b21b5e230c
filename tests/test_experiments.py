"""End-to-end tests for experiments, sweeps and per-source models, from raw tables to saved results."""

import json
import math
from collections import Counter
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pytest

from sweepframe.models import per_source, samples
from sweepframe.models.catalog import map_networks
from sweepframe.models.experiments import (
    Experiment,
    experiments_from_specs,
    run_experiments,
    standard_spec,
)
from sweepframe.models.samples import training_order
from sweepframe.models.scoring import evaluate
from sweepframe.models.training import EarlyStopping
from sweepframe.operators.preparation import prepare
from sweepframe.plans.networks import experiments as jobs
from sweepframe.problems import CLASSIFICATION, PROBLEMS, REGRESSION
from sweepframe.sources.outputs import Output
from sweepframe.sources.results import RECORD_FIELDS, SUMMARY_FIELDS
from sweepframe.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    load_table,
    published,
    to_tuples,
    write_table,
)
from tests.plain_networks import get_valid_samples

SHORT_RUN_OPTIONS = {
    "epochs": 8,
    "stopping": EarlyStopping(patience=2, min_delta=0.01, guard=1),
}


def test_small_batches_avoid_full_scans_and_produce_same_models(spark, monkeypatch):
    features = [f"sin({k} * id) AS f{k}" for k in range(1, 5)]
    tables = {
        CLASSIFICATION: spark.range(400_000).selectExpr(
            "id AS row_id", *features, "int(f1 > f2) AS class_label"
        )
    }
    grid = [
        Experiment(CLASSIFICATION, batch, epochs=2, preprocessing_enabled=False)
        for batch in (16, 48)
    ]
    original_blocks_for = samples.Samples._blocks_for
    rows_read = []

    def spy_blocks_for(self, requests):
        sources = original_blocks_for(self, requests)
        rows_read[-1] += sum(
            size
            for source in sources
            for (size,) in to_tuples(source.where("part = 0").select("size"))
        )
        return sources

    def train_and_get_weights():
        rows_read.append(0)
        return np.array(
            [
                outcome.run.network.weights
                for outcome in run_experiments(tables, grid, max_steps=12)
            ]
        )

    monkeypatch.setattr(samples.Samples, "_blocks_for", spy_blocks_for)
    weights_from_sorted_rows = train_and_get_weights()
    monkeypatch.setattr(samples, "_MAX_SCANS_PER_EPOCH", 100)
    assert weights_from_sorted_rows == pytest.approx(train_and_get_weights(), abs=1e-9)
    scans_per_epoch = [row_count / 240_000 / 2 for row_count in rows_read]
    assert scans_per_epoch[0] < 2.5 and scans_per_epoch[1] == 12


def test_low_learning_rate_reaches_low_error_when_batch_size_is_preserved(spark, tiny):
    tables = {REGRESSION: read_table(spark, tiny, REGRESSION.table)}
    (outcome,) = run_experiments(
        tables, [Experiment(REGRESSION, 64, learning_rate=0.001)]
    )
    assert (outcome.run.batch_rows, outcome.run.steps_done) == (
        64,
        100 * math.ceil(outcome.data.sizes.train / 64),
    )
    assert outcome.test.metric == pytest.approx(3.77, abs=0.01)


def test_default_step_budget_preserves_batch_sizes_for_small_tables(spark, tiny):
    specs = {
        problem: standard_spec(problem, epochs=1, min_epochs_before_early_stop=0)
        for problem in PROBLEMS
    }
    runs = jobs.experiment_sweep(spark, tiny, specs=specs).toPandas()
    assert len(runs) == 48 and (runs.batch_rows == runs.batch).all()


@pytest.mark.parametrize(
    ("job", "batch", "is_good"),
    [
        (jobs.run_classification_experiment, 64, lambda accuracy: accuracy >= 0.8),
        (jobs.run_regression_experiment, 16, lambda mae: mae <= 4),
    ],
    ids=["classification", "regression"],
)
def test_single_experiment_meets_metric_threshold(spark, tiny, job, batch, is_good):
    (run,) = job(spark, tiny).collect()
    assert run.batch_rows == batch and is_good(run.test_metric)
    assert (
        len(run.train_loss_history)
        == len(run.val_loss_history)
        == len(run.val_metric_history)
        == run.epochs_ran
    )
    assert run.best_val_loss == run.val_loss_history[run.best_epoch - 1]
    assert run.epochs_ran == min(100, max(run.best_epoch, 20) + 10)
    assert run.stopped_early == (run.epochs_ran < 100)


def test_ablation_shares_split_and_scaling_improves_metric(spark, tiny):
    ablation_df = jobs.scaling_ablation(spark, tiny, max_steps=3)
    runs = {(row.problem_name, row.setting): row for row in ablation_df.collect()}
    for problem in PROBLEMS:
        n = len(get_valid_samples(load_table(tiny, problem.table), problem)[0])
        raw, cleaned, scaled = (
            runs[problem.name, setting] for setting in ("raw", "cleaned", "scaled")
        )
        assert (
            n - math.ceil(2 * n / 5)
            == raw.train_rows
            > cleaned.train_rows
            == scaled.train_rows
        )
    assert runs["classification", "scaled"].test_metric >= 0.8
    assert (
        runs["regression", "scaled"].test_metric
        <= 4
        < runs["regression", "cleaned"].test_metric
    )


def test_sweep_and_rank_end_to_end(spark, tiny, tmp_path):
    ranking = jobs.sweep_and_rank(spark, tiny, str(tmp_path), max_steps=5).toPandas()
    assert len(ranking) == 3 * (3 + 2)
    assert (
        ranking.groupby(["scope", "factor"])[["is_fastest", "is_best"]].sum() == 1
    ).all(axis=None)
    assert published(spark, tmp_path, "comparisons/compared_runs").count() == 13
    assert published(spark, tmp_path, "sweep/summary", "csv").columns == list(
        SUMMARY_FIELDS
    )

    records = json.loads(published(spark, tmp_path, "sweep/results", "text").first()[0])
    factors = ("problem_name", "architecture", "optimizer", "learning_rate", "batch")
    levels = (
        ("classification", "regression"),
        ("A1", "A2"),
        ("sgd", "momentum", "adabelief"),
        (0.1, 0.001),
        (16, 64),
    )
    assert [tuple(record[name] for name in factors) for record in records] == list(
        product(*levels)
    )
    assert all(
        RECORD_FIELDS.keys() <= record.keys() and 30 <= record["epochs_ran"] <= 100
        for record in records
    )
    assert (
        len(
            {
                (record["problem_name"], record["batch_rows"] / record["batch"])
                for record in records
            }
        )
        == 2
    )
    assert max(record["test_metric"] for record in records[:24]) >= 0.85
    assert min(record["test_metric"] for record in records[24:]) <= 4

    test_df = prepare(
        read_table(spark, tiny, CLASSIFICATION.table), CLASSIFICATION
    ).rows.where("split = 'test'")
    networks_df = published(spark, tmp_path, "sweep/networks")
    rescored_df = map_networks(
        networks_df, lambda networks: evaluate(test_df, CLASSIFICATION, networks)
    ).drop("n")
    assert_same_rows(
        rescored_df,
        [(run["run_no"], run["test_loss"], run["test_metric"]) for run in records[:24]],
    )


def test_sweep_replaces_previous_output_and_retains_diverged_run(
    spark, awkward, tmp_path
):
    spec_options = {
        "optimizers": ["SGD"],
        "batch_sizes": [8],
        "epochs": 3,
        "min_epochs_before_early_stop": 0,
    }
    for learning_rates in ([0.1, 0.01], [1e200]):
        specs = {
            REGRESSION: standard_spec(
                REGRESSION, learning_rates=learning_rates, **spec_options
            )
        }
        runs = jobs.experiment_sweep(spark, awkward, str(tmp_path), specs)
    assert to_tuples(
        runs.where("run_no = 1").select("optimizer", "best_epoch", "test_loss")
    ) == [("SGD", None, None)]
    assert published(spark, tmp_path, "summary", "csv").count() == 2


@pytest.mark.parametrize(
    ("spec", "fault"),
    [
        ("{", "not a strict JSON object"),
        (standard_spec(REGRESSION, patience=0), "patience"),
        (standard_spec(CLASSIFICATION), "meant for a classification task"),
        (
            standard_spec(REGRESSION).replace(
                '"input_dimension": 8', '"input_dimension": 5'
            ),
            "expects 5 features",
        ),
        (standard_spec(REGRESSION).replace('"units": 1', '"units": 2'), "one unit"),
        (standard_spec(REGRESSION, optimizers=["rmsprop"]), "Unknown optimizer"),
        (standard_spec(REGRESSION, batch_sizes=[0]), "batch size"),
        (standard_spec(REGRESSION, learning_rates=["fast"]), "learning rate"),
    ],
    ids=range(8),
)
def test_sweep_fails_fast_on_any_invalid_spec(spark, tiny, tmp_path, spec, fault):
    specs = {CLASSIFICATION: standard_spec(CLASSIFICATION), REGRESSION: spec}
    with pytest.raises(ValueError, match=fault):
        jobs.experiment_sweep(spark, tiny, str(tmp_path), specs)
    assert not Output(spark, f"{tmp_path}/summary").versions()


def test_spec_settings_propagate_to_experiments(spark):
    spec = standard_spec(
        REGRESSION,
        epochs=7,
        early_stopping=False,
        patience=2,
        min_epochs_before_early_stop=3,
    )
    first, *_ = experiments_from_specs(
        spark, {REGRESSION: spec.replace('"enabled": true', '"enabled": false')}
    )
    assert (first.epochs, first.early_stopping, first.stopping) == (
        7,
        False,
        EarlyStopping(2, 1e-4, 3),
    )
    assert (first.preprocessing_enabled, first.scale_features) == (False, True)


def test_experiment_reports_nulls_for_empty_input(spark, empty):
    (run,) = jobs.run_classification_experiment(spark, empty).collect()
    assert (run.train_rows, run.epochs_ran, run.best_epoch, run.test_metric) == (
        0,
        30,
        None,
        None,
    )


def test_trains_model_for_each_scanner_meeting_min_rows(spark, small):
    scans, _, _ = get_valid_samples(
        load_table(small, CLASSIFICATION.table), CLASSIFICATION
    )
    counts = Counter(
        row["scanner_id"] for row in scans if row["scanner_id"] is not None
    )
    models = jobs.train_per_scanner(spark, small).toPandas()
    assert dict(zip(models.scanner_id, models.n, strict=True)) == {
        key: n for key, n in counts.items() if n >= 50
    }
    assert (models.test_rows == np.ceil(np.ceil(2 * models.n / 5) / 2)).all()
    assert (models.batch_rows % 16 == 0).all() and models.epochs_ran.between(
        30, 100
    ).all()
    assert np.average(models.test_accuracy, weights=models.test_rows) >= 0.75


def test_per_source_model_is_independent_of_execution_path_and_other_sources(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(per_source, "_LARGE_SOURCES_PER_WAVE", 2)
    scans_df = read_table(spark, awkward, CLASSIFICATION.table)

    def train_models(df, max_rows_in_task):
        experiment = Experiment(CLASSIFICATION, 4, **SHORT_RUN_OPTIONS)
        limits = {"max_rows_in_task": max_rows_in_task, "max_steps": 3}
        return to_tuples(
            per_source.train_per_source(
                df, "scanner_id", experiment, min_rows=20, **limits
            )
        )

    expected = train_models(scans_df, 10_000)
    assert len(expected) == 3
    assert_same_rows(train_models(scans_df.repartition(5), 0), expected, rel=1e-7)
    assert_same_rows(
        train_models(scans_df, min(row[1] for row in expected)), expected, rel=1e-7
    )
    assert_same_rows(
        train_models(scans_df.where("scanner_id = 2"), 10_000),
        [row for row in expected if row[0] == 2],
    )


def test_crossing_row_threshold_changes_execution_path_but_not_updates(
    spark, tmp_path, monkeypatch
):
    # Override only the epoch count, so the job still uses its own batch settings.
    monkeypatch.setattr(jobs, "Experiment", partial(Experiment, epochs=1))
    columns = [
        "id AS row_id",
        "id % 2 AS scanner_id",
        *(f"sin({k} * id) AS f{k}" for k in range(1, 5)),
    ]
    scans_df = spark.range(40_001).selectExpr(*columns, "int(f1 > f2) AS class_label")
    scans_df.write.parquet(f"{tmp_path}/banknote_scans.parquet")
    mixed_path_results = to_tuples(jobs.train_per_scanner(spark, str(tmp_path)))
    assert sorted(
        (n, batch_rows) for _, n, _, batch_rows, *_ in mixed_path_results
    ) == [(20_000, 224), (20_001, 224)]
    monkeypatch.setattr(per_source, "SMALL_SOURCE_ROWS", 30_000)
    assert_same_rows(
        jobs.train_per_scanner(spark, str(tmp_path)), mixed_path_results, rel=1e-7
    )


def test_sweep_from_csv_accounts_for_every_line(spark, tmp_path):
    # Synthetic raw files with duplicates, missing values and malformed lines.
    features = np.random.default_rng(0).normal(size=(100, 4)).round(3)
    lines = [",".join([*map(str, row), str(int(row[0] > row[1]))]) for row in features]
    dirty_lines = [
        "1,NA,,4,0",
        "1,,NaN,4,0",
        "1,2,3,4,",
        "1,2,3,4,2",
        "1;2",
        "",
        "f1,f2,f3,f4,class",
    ]
    bodies = [
        "\n".join(["f1,f2,f3,f4,class", *file_lines])
        for file_lines in (lines, lines[:7] + dirty_lines)
    ]
    write_table(
        tmp_path,
        "scan_files",
        [{"file_id": n, "body": body} for n, body in enumerate([*bodies, None])],
    )

    runs = jobs.sweep_from_csv(spark, str(tmp_path), f"{tmp_path}/out").toPandas()
    run_keys = product(("shallow", "deep"), ("momentum", "adabelief"))
    assert_same_rows(
        runs.iloc[:, :11].to_numpy(),
        [(*key, 3, 8, 3, 2, 60, 20, 20, 32, 30) for key in run_keys],
    )
    assert runs.test_accuracy.max() >= 0.9
    assert_same_rows(
        published(spark, tmp_path, "out/bad_lines").drop("line"),
        [(1, 12), (1, 13), (1, 15)],
    )
    assert (
        published(spark, tmp_path, "out/data/classification/class_counts")
        .toPandas()
        .n.sum()
        == 60
    )


def test_delivery_is_scored_by_saved_model_with_lowest_validation_loss(
    spark, tiny, tmp_path
):
    spec = standard_spec(
        REGRESSION, optimizers=["adabelief"], batch_sizes=[16], epochs=20
    )
    predictions = (
        jobs.train_and_predict_delivery(spark, tiny, str(tmp_path), spec)
        .toPandas()
        .set_index("row_id")
    )
    records = json.loads(
        published(spark, tmp_path, "candidates/results", "text").first()[0]
    )
    best_run = min(records, key=lambda record: record["best_val_loss"])
    selected_params = (
        predictions[["architecture", "learning_rate", "batch_rows"]]
        .drop_duplicates()
        .to_numpy()
        .tolist()
    )
    assert len(records) == 4 and selected_params == [
        [best_run["architecture"], best_run["learning_rate"], 16]
    ]

    (model,) = published(spark, tmp_path, "chosen_network").toArrow().to_pylist()
    features = (
        pd.DataFrame(load_table(tiny, "building_features"))
        .set_index("row_id")
        .iloc[:, :8]
        .loc[predictions.index]
    )
    assert (np.isfinite(features).all(axis=1) == predictions.scored).all()
    assert (predictions.prediction.notna() == predictions.scored).all() and model[
        "network_id"
    ] == best_run["run_no"]
    values = (features[predictions.scored].to_numpy() - model["feature_mean"]) / model[
        "feature_std"
    ]
    for layer in model["layers"]:
        values = values @ np.array(layer["w"])
        values = {"relu": values.clip(0), "sigmoid": (1 + np.tanh(values / 2)) / 2}.get(
            layer["activation"], values
        )
    assert predictions.prediction.dropna().to_numpy() == pytest.approx(values[:, 0])
    assert (predictions.heating_load - predictions.prediction).abs().mean() <= 3
