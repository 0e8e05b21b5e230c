"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and crashes."""

import os
import random
from datetime import datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from sweepframe.jobs import all_jobs, load_duckdb_statements
from sweepframe.problems import CLASSIFICATION
from sweepframe.sources.buckets import BucketedTable
from sweepframe.sources.outputs import Output
from sweepframe.streaming import runs, samples, support
from tests.helpers import (
    assert_same_rows,
    load_table,
    published,
    run_sql,
    to_tuples,
    write_table,
)

STREAMED_TABLES = {
    "stream_dedup_scans": ["banknote_scans"],
    "stream_scaler_fit": ["banknote_scans"],
    "stream_scoring": ["banknote_scans"],
    "stream_attach_targets": ["building_features", "building_targets"],
    "stream_daily_metrics": ["prediction_logs"],
    "stream_early_stop": ["epoch_logs"],
    "stream_leaderboard": ["result_files"],
}


def deliver_micro_batches(source_dir, target_dir, job, num_batches):
    """Copy the static tables, then append a random batch from each of the job's streamed tables before each yield."""
    for name in ("networks", "run_records", "run_starts"):
        write_table(target_dir, name, load_table(source_dir, name))
    tables = {name: load_table(source_dir, name) for name in STREAMED_TABLES[job]}
    for name, rows in tables.items():
        random.Random(name).shuffle(rows)
    for batch_index in range(num_batches):
        for name, rows in tables.items():
            write_table(target_dir, name, rows[batch_index::num_batches])
        yield batch_index


def assert_matches_batch_result(job, result_df, data_dir):
    if job == "stream_dedup_scans":
        expected = run_sql(data_dir, load_duckdb_statements()["dedup_rows"]).select(
            CLASSIFICATION.values
        )
        assert_same_rows(result_df.drop("row_id"), expected)
    else:
        assert_same_rows(result_df, run_sql(data_dir, load_duckdb_statements()[job]))


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_across_restarts(
    spark, awkward, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(support, "_BATCHES_PER_SNAPSHOT", 2)
    io_dirs = f"{tmp_path}/in", f"{tmp_path}/out"
    for _ in deliver_micro_batches(awkward, io_dirs[0], job, 4):
        all_jobs()[job](spark, *io_dirs)
    assert_matches_batch_result(job, all_jobs()[job](spark, *io_dirs), awkward)


@pytest.mark.parametrize(
    "job",
    [
        "stream_scaler_fit",
        "stream_daily_metrics",
        "stream_early_stop",
        "stream_leaderboard",
    ],
)
def test_stream_recovers_from_crash_between_write_and_commit(
    spark, awkward, tmp_path, monkeypatch, job
):
    original_write = Output.write

    def write_then_crash(self, rows, version=None):
        original_write(self, rows, version)
        if not self.path.endswith("damaged_files"):
            raise ConnectionError("made-up outage")

    io_dirs = f"{tmp_path}/in", f"{tmp_path}/out"
    for batch_index in deliver_micro_batches(awkward, io_dirs[0], job, 3):
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up outage"
            ):
                patch.setattr(Output, "write", write_then_crash)
                all_jobs()[job](spark, *io_dirs)
        else:
            result_df = all_jobs()[job](spark, *io_dirs)
    assert_matches_batch_result(job, result_df, awkward)


def test_early_stop_updates_one_run_without_full_log_scan(spark, tmp_path, monkeypatch):
    early_stop_config = {
        "patience": 3,
        "min_delta": 0.0,
        "min_epochs_before_early_stop": 0,
    }
    write_table(
        tmp_path,
        "run_starts",
        [{"run_id": run_id, **early_stop_config} for run_id in range(200)],
    )
    log_ids = count()
    rows_read = []
    original_stored = BucketedTable.stored

    def append_logs(*entries):
        columns = ("run_id", "epoch", "val_loss")
        write_table(
            tmp_path,
            "epoch_logs",
            [
                {"log_id": next(log_ids), **dict(zip(columns, entry))}
                for entry in entries
            ],
        )

    def get_run_7_result():
        return to_tuples(
            runs.stream_early_stop(spark, str(tmp_path), f"{tmp_path}/out").filter(
                "run_id = 7"
            )
        )

    def spy_stored(self, buckets):
        rows_read.append(original_stored(self, buckets).count())
        return original_stored(self, buckets)

    monkeypatch.setattr(BucketedTable, "stored", spy_stored)
    monkeypatch.setattr(
        runs, "stream_table", partial(runs.stream_table, files_per_batch=1)
    )
    append_logs(
        *((run_id, epoch, 1 / epoch) for run_id in range(200) for epoch in range(1, 11))
    )
    assert get_run_7_result() == [(7, 10, False, 10, 0.1)]
    for epoch in range(28, 10, -1):
        append_logs((7, epoch, 1 / epoch))
    assert get_run_7_result() == [(7, 28, False, 28, 1 / 28)]
    append_logs((7, 4, 0.001))
    assert get_run_7_result() == [(7, 7, True, 4, 0.001)]
    assert (
        len(rows_read) == 20 and rows_read[0] == 2000 and max(rows_read[1:]) < 2000 / 8
    )


def test_daily_metrics_are_persisted_and_include_late_arriving_runs(spark, tmp_path):
    def log_prediction(prediction_id, run_id):
        scored_at = datetime(2025, 3, 1)
        record = {
            "prediction_id": prediction_id,
            "run_id": run_id,
            "y_true": 1.0,
            "y_pred": 3.0,
            "scored_at": scored_at,
        }
        write_table(tmp_path, "prediction_logs", [record])

    def get_metrics():
        return sorted(
            to_tuples(
                runs.stream_daily_metrics(spark, str(tmp_path), f"{tmp_path}/out").drop(
                    "scored_day"
                )
            )
        )

    write_table(tmp_path, "run_records", [{"run_id": 1, "problem_name": "regression"}])
    log_prediction(0, 1)
    log_prediction(1, 2)
    assert get_metrics() == [(1, 1, 4.0, 2.0)]
    write_table(tmp_path, "run_records", [{"run_id": 2, "problem_name": "regression"}])
    assert get_metrics() == [(1, 1, 4.0, 2.0), (2, 1, 4.0, 2.0)]
    log_prediction(2, 1)
    assert get_metrics() == [(1, 2, 4.0, 2.0), (2, 1, 4.0, 2.0)]
    assert_same_rows(
        published(spark, tmp_path, "out/daily_metrics").drop("scored_day", "batch_id"),
        get_metrics(),
    )


def test_late_file_with_old_modification_time_is_processed(spark, awkward, tmp_path):
    seen_files = set()
    for batch_index in deliver_micro_batches(
        awkward, tmp_path / "in", "stream_scoring", 2
    ):
        for file in set(tmp_path.glob("in/banknote_scans.parquet/*")) - seen_files:
            mtime = file.stat().st_mtime - batch_index * 400 * 86_400
            os.utime(file, (mtime, mtime))
            seen_files.add(file)
        result_df = samples.stream_scoring(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_matches_batch_result("stream_scoring", result_df, awkward)


def test_deduplicated_scans_match_their_source_rows(spark, data_dir):
    scans_by_id = {row["row_id"]: row for row in load_table(data_dir, "banknote_scans")}
    result_df = samples.stream_dedup_scans(spark, data_dir)
    assert_matches_batch_result("stream_dedup_scans", result_df, data_dir)
    for row_id, *values in to_tuples(result_df):
        assert values == [
            value if value == value else None
            for value in map(scans_by_id[row_id].get, CLASSIFICATION.values)
        ]


def test_every_scan_is_either_scored_or_quarantined(spark, awkward, tmp_path):
    scored_df = samples.stream_scoring(spark, awkward, str(tmp_path)).select("row_id")
    quarantined_df = (
        spark.read.parquet(f"{tmp_path}/scores")
        .filter("outcome = 'quarantined'")
        .select("row_id")
    )
    assert_same_rows(
        scored_df.union(quarantined_df),
        [(row["row_id"],) for row in load_table(awkward, "banknote_scans")],
    )


def test_stream_uses_rocksdb_state_store_and_leaves_session_unchanged(
    spark, awkward, tmp_path
):
    original_conf = spark.conf.getAll
    samples.stream_dedup_scans(spark, awkward, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf and not spark.streams.active
