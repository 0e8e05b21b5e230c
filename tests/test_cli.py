"""End-to-end CLI tests, from CSV input to reports."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from sweepframe.cli import main
from sweepframe.jobs import all_jobs
from sweepframe.models.experiments import standard_spec
from sweepframe.problems import CLASSIFICATION
from sweepframe.sources.files import read_sample_csv
from tests.helpers import INF, NAN, assert_same_rows, published


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


@pytest.mark.parametrize("job", ["dedup_audit", "scaler_fit"])
def test_run_writes_job_result(spark, tiny, tmp_path, job):
    main(["run", job, "--data", tiny, "--output", str(tmp_path)])
    assert (
        published(spark, tmp_path, "result").count()
        == all_jobs()[job](spark, tiny).count()
    )


def test_sweep_analyse_and_compare_on_a_csv_file(spark, tmp_path):
    samples = pd.DataFrame(
        np.random.default_rng(0).normal(size=(300, 4)), columns=list("abcd")
    )
    samples.assign(label=(samples.a > samples.b).astype(int)).to_csv(
        tmp_path / "samples.csv", index=False
    )
    (tmp_path / "spec.json").write_text(
        standard_spec(CLASSIFICATION, epochs=4, min_epochs_before_early_stop=0)
    )
    output_args = ["--output", f"{tmp_path}/out"]

    input_args = [
        "--classification",
        f"{tmp_path}/samples.csv",
        "--classification-spec",
        f"{tmp_path}/spec.json",
    ]
    main(["sweep", *input_args, *output_args, "--max-steps", "5"])
    main(["analyse", f"{tmp_path}/out/results", *output_args])
    main(["compare", f"{tmp_path}/out/results", *output_args])

    assert published(spark, tmp_path, "out/summary", "csv").count() == 24
    assert (
        published(spark, tmp_path, "out/answers").first().best_optimizer == "adabelief"
    )
    assert published(spark, tmp_path, "out/verdicts").count() == 4
    assert published(spark, tmp_path, "out/damaged_files").count() == 0
    with pytest.raises(ValueError, match="Expected 10 columns"):
        main(["sweep", "--regression", f"{tmp_path}/samples.csv", *output_args])


def test_sweep_profiles_dirty_data_and_compare_uses_spec_factor_levels(spark, tmp_path):
    # Synthetic samples with duplicates, missing values and an infinite value.
    samples = pd.DataFrame(np.random.default_rng(0).normal(size=(103, 10)))
    samples.iloc[0, :2], samples.iloc[1, 8], samples.iloc[2, 3], samples.iloc[3, 9] = (
        NAN,
        NAN,
        INF,
        NAN,
    )
    pd.concat([samples, samples[:5]]).to_csv(tmp_path / "samples.csv", index=False)
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (tmp_path / "spec.json").write_text(readme.split("```json")[1].split("```")[0])
    options = [
        "--regression-spec",
        f"{tmp_path}/spec.json",
        "--output",
        f"{tmp_path}/out",
    ]

    main(["sweep", "--regression", f"{tmp_path}/samples.csv", "--explore", *options])
    read_report = partial(published, spark, f"{tmp_path}/out/data/regression")
    assert_same_rows(read_report("row_counts"), [(108, 5, 4, 3, 60, 20, 20)])
    assert read_report("missing_values").orderBy(
        "position"
    ).toPandas().missing.tolist() == [1, 1, 0, 0, 0, 0, 0, 0, 1, 1]
    assert (
        read_report("statistics").count() == 10
        and read_report("histogram").toPandas().frequency.sum() == 60
    )

    main(["compare", f"{tmp_path}/out/results", "--floor", "1000", *options])
    runs = json.loads(published(spark, tmp_path, "out/results", "text").first()[0])
    (verdict,) = published(spark, tmp_path, "out/verdicts").collect()
    assert (
        verdict.setting
        == "problem_name=regression, architecture=narrow, learning_rate=0.03, batch=32"
    )
    assert verdict.levels == ["momentum", "adabelief"] and [
        run["batch_rows"] for run in runs
    ] == [32, 32]
    assert verdict.final_val_loss == [run["val_loss_history"][-1] for run in runs]
    assert verdict.lower_val_loss == verdict.levels[np.argmin(verdict.final_val_loss)]
    assert (verdict.convergence_epoch, verdict.faster) == ([1, 1], "tie")


def test_read_sample_csv_parses_missing_and_infinite_value_formats(spark, tmp_path):
    (tmp_path / "samples.csv").write_text(
        "a.1,b\n1e2,nan\nNA,-inf\n,Infinity\nNaN, 3\n"
    )
    samples = read_sample_csv(spark, f"{tmp_path}/samples.csv", ["x", "y"])
    assert_same_rows(
        samples, [(0, 100.0, NAN), (1, None, -INF), (2, None, INF), (3, NAN, 3.0)]
    )


def test_sweep_requires_input_samples(tmp_path):
    with pytest.raises(SystemExit):
        main(["sweep", "--output", str(tmp_path)])
