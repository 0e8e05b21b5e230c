"""Tests for idempotency and failure recovery of job outputs: staging, exports, merges and reports."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sweepframe.jobs import load_duckdb_statements
from sweepframe.plans.datasets import ingest
from sweepframe.plans.runs import analysis, records
from sweepframe.sources.outputs import Output
from sweepframe.sources.results import latest_results
from tests.helpers import (
    assert_same_rows,
    load_table,
    published,
    run_sql,
    to_tuples,
    write_table,
)


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    assert output.latest() is None
    output.write(spark.range(3))
    with pytest.raises(PySparkException):
        output.write(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('made-up fault')) AS id"
            )
        )
    assert output.latest().count() == 3
    output.write(spark.range(5))
    assert (
        output.latest().count(),
        output.latest(before=1).count(),
        output.accumulated().count(),
    ) == (5, 3, 8)


def test_staging_recovers_from_partial_write_and_is_idempotent(
    spark, awkward, tmp_path
):
    # Simulate a partial file left by an interrupted write.
    partial_file = tmp_path / "buildings" / "v0000000000-00000000" / "part-00000.csv"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("row_id,relative_compactness\n1,0.")

    expected = run_sql(awkward, load_duckdb_statements()["stage_dataset"])
    assert_same_rows(
        ingest.stage_dataset(spark, awkward, str(tmp_path)), expected, rel=0, abs=0
    )
    mtimes = get_modification_times(tmp_path)
    assert_same_rows(
        ingest.stage_dataset(spark, awkward, str(tmp_path)), expected, rel=0, abs=0
    )
    profile_df = ingest.inspect_staged_csv(spark, awkward, str(tmp_path)).select(
        "column_name", "data_type", "missing"
    )
    assert get_modification_times(tmp_path) == mtimes

    dtypes = {
        name: "int" if name == "row_id" else "double" for name in expected.column_names
    }
    assert_same_rows(
        profile_df,
        [(name, dtype, expected[name].null_count) for name, dtype in dtypes.items()],
    )


def test_staging_to_default_directory_is_idempotent(spark, awkward):
    assert sorted(ingest.stage_dataset(spark, awkward).inputFiles()) == sorted(
        ingest.stage_dataset(spark, awkward).inputFiles()
    )


@pytest.mark.parametrize(
    ("job", "name", "format"),
    [
        ("export_run_summary", "summary", "csv"),
        ("export_run_records", "records", "json"),
    ],
)
def test_export_replaces_previous_version_and_preserves_precision(
    spark, tiny, awkward, tmp_path, job, name, format
):
    for data_dir in (awkward, tiny):
        expected = run_sql(data_dir, load_duckdb_statements()[job])
        assert_same_rows(
            getattr(records, job)(spark, data_dir, str(tmp_path)),
            expected,
            rel=0,
            abs=0,
        )
        assert published(spark, tmp_path, name, format).count() == len(expected)
    latest_path = tmp_path / name / (tmp_path / name / "_LATEST").read_text()
    assert spark.read.load(str(latest_path), format, header=True).count() == len(
        expected
    )


def test_delivery_merge_is_idempotent(spark, awkward, tmp_path):
    first_result = to_tuples(
        ingest.merge_building_delivery(spark, awkward, str(tmp_path))
    )
    inserted_count = sum(row[0] == "delivery" for row in first_result)
    assert 0 < inserted_count < 50
    assert to_tuples(published(spark, tmp_path, "merge_report")) == [
        (inserted_count, 50 - inserted_count, 10)
    ]
    assert published(spark, tmp_path, "held_back").count() == 10

    assert_same_rows(
        ingest.merge_building_delivery(spark, awkward, str(tmp_path)), first_result
    )
    assert to_tuples(published(spark, tmp_path, "merge_report")) == [(0, 50, 10)]


def test_upsert_handles_out_of_order_and_duplicate_result_files(
    spark, awkward, tmp_path
):
    files = sorted(
        load_table(awkward, "result_files"), key=lambda file: file["written_at"]
    )
    for batch_id, batch in enumerate([files[9:], files[:9], files[5:12]]):
        write_table(
            tmp_path / str(batch_id), "run_records", load_table(awkward, "run_records")
        )
        write_table(tmp_path / str(batch_id), "result_files", batch)
        merged_df = records.upsert_run_results(
            spark, f"{tmp_path}/{batch_id}", f"{tmp_path}/out"
        )
    assert_same_rows(
        merged_df, run_sql(awkward, load_duckdb_statements()["upsert_run_results"])
    )
    stored_df = latest_results(spark, f"{tmp_path}/out/latest_results").current()
    assert stored_df.where("size(val_loss_history) > 0").count() == merged_df.count()


def test_upsert_writes_only_new_records_and_can_be_retried_after_failure(
    spark, awkward, tmp_path, monkeypatch
):
    io_dirs = f"{tmp_path}/in", f"{tmp_path}/out"
    for name in ("run_records", "result_files"):
        write_table(io_dirs[0], name, load_table(awkward, name))
    initial_count = records.upsert_run_results(spark, *io_dirs).count()
    table = latest_results(spark, f"{tmp_path}/out/latest_results")
    stored_count = table.stored().count()
    mtimes = get_modification_times(tmp_path / "out" / "latest_results")

    first_file = next(
        file for file in load_table(awkward, "result_files") if file["file_id"] == 0
    )
    overrides = {
        "file_id": 999,
        "sweep_id": 999,
        "body": json.dumps(json.loads(first_file["body"])[:1]),
    }
    write_table(io_dirs[0], "result_files", [first_file | overrides])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Output, "write", lambda *_: 1 / 0)
        records.upsert_run_results(spark, *io_dirs)
    assert table.current().count() == initial_count

    assert records.upsert_run_results(spark, *io_dirs).count() == initial_count + 1
    assert (
        table.stored().count() == stored_count + 1
        and published(spark, tmp_path, "out/merged_files").count() == 1
    )
    assert all(
        path.stat().st_mtime_ns == mtime
        for path, mtime in mtimes.items()
        if path.suffix == ".parquet"
    )
    assert published(spark, tmp_path, "out/damaged_files").count() == 8


def test_analysis_report_accounts_for_every_file(spark, awkward, tmp_path):
    summaries_df = records.analysis_report(spark, awkward, str(tmp_path))
    assert sorted(
        row[0] for row in to_tuples(published(spark, tmp_path, "damaged_files"))
    ) == list(range(11, 19))
    assert_same_rows(
        published(spark, tmp_path, "answers"),
        run_sql(awkward, load_duckdb_statements()["analysis_answers"]),
    )

    pages = dict(to_tuples(records.analysis_pages(spark, awkward)))
    assert pages == dict(to_tuples(published(spark, tmp_path, "pages")))
    for row in summaries_df.collect():
        prefix = f"| {row.scope} | {row.factor} | {row.group_name} | {row.num_runs} | {row.avg_convergence_epoch:.2f} |"
        assert prefix in pages[row.file_id]
    assert "Optimizer with the best loss: none" in pages[10]
    levels = [
        line.split(" | ")[2]
        for line in pages[0].splitlines()
        if line.startswith("| combined | optimizer")
    ]
    assert levels[:3] == ["sgd", "momentum", "adabelief"]


def test_comparison_report_accounts_for_every_comparison(spark, awkward, tmp_path):
    compared_runs = records.comparison_report(spark, awkward, str(tmp_path)).toPandas()
    matched_count = len(compared_runs.groupby(["file_id", "comparison"]))
    assert matched_count + published(spark, tmp_path, "mismatches").count() == 5 * 11
    assert (
        published(spark, tmp_path, "loss_curves").count()
        == compared_runs.epochs_ran.sum()
    )
    assert published(spark, tmp_path, "damaged_files").count() == 8
    expected = run_sql(awkward, load_duckdb_statements()["comparison_verdicts"])
    actual_df = published(spark, tmp_path, "verdicts")
    assert actual_df.count() == matched_count
    assert_same_rows(
        actual_df.where("factor != 'optimizer'").select(*expected.column_names),
        expected,
    )


def test_reports_configurations_with_mismatched_run_counts(spark, awkward, tmp_path):
    analysis.matched_depths(spark, awkward, str(tmp_path))
    reference_sql = """
        SELECT sweep_id, problem_name, optimizer, learning_rate, batch,
               [count(*) FILTER (architecture = 'A1'), count(*) FILTER (architecture = 'A2')] AS run_counts
        FROM run_records GROUP BY ALL HAVING run_counts NOT IN ([1, 1], [0, 0])"""
    assert_same_rows(
        published(spark, tmp_path, "mismatches"), run_sql(awkward, reference_sql)
    )
