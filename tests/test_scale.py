"""Test behavior that matters only at scale: query plans, data skew and size-limit fallbacks."""

import re

import pytest
from pyspark.sql import functions as F

from sweepframe.jobs import all_jobs, load_duckdb_statements
from sweepframe.models import scoring
from sweepframe.operators import epoch_logs, joins
from sweepframe.problems import CLASSIFICATION
from sweepframe.runtime import collect_bounded, get_shared_folder
from sweepframe.sources.tables import read_table
from tests.helpers import NAN, assert_same_rows, run_sql, write_table


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(job):
        all_jobs()[job](spark, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "scale_per_scanner",
        "normalize_loss",
        "best_optimizer",
        "loss_gradients",
        "log_convergence",
        "tune_class_threshold",
        "upsert_run_results",
        "stream_early_stop",
    ],
)
def test_results_match_with_broadcast_joins_disabled(
    spark, awkward, monkeypatch, session_setting, job
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        all_jobs()[job](spark, awkward), run_sql(awkward, load_duckdb_statements()[job])
    )


@pytest.mark.parametrize("job", ["log_convergence", "stream_early_stop"])
def test_results_match_when_logs_span_many_epoch_ranges(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(epoch_logs, "_EPOCHS_PER_STRETCH", 4)
    assert_same_rows(
        all_jobs()[job](spark, awkward), run_sql(awkward, load_duckdb_statements()[job])
    )


@pytest.mark.parametrize(
    "job", ["describe_columns", "target_density", "stratified_split"]
)
def test_results_match_when_lookup_keys_exceed_literal_limit(
    spark, small, monkeypatch, job
):
    expected = all_jobs()[job](spark, small).toArrow()
    monkeypatch.setattr(joins, "_MAX_CONSTANT_KEYS", 0)
    assert_same_rows(all_jobs()[job](spark, small), expected)


def test_skewed_key_is_spread_across_partitions(spark, monkeypatch, session_setting):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    session_setting("spark.sql.shuffle.partitions", 12)
    skewed_df = spark.range(60_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 5000) AS source"
    )
    joined_df = joins.with_group_stats(skewed_df, ["source"], {"peers": F.count("*")})
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("peers"))
        .toPandas()
    )
    assert (
        partition_stats.rows.sum() == 60_000
        and partition_stats["max(peers)"].max() == 20_000
    )
    assert partition_stats.rows.max() < 60_000 / 12


@pytest.mark.parametrize(
    "job",
    [
        "random_split",
        "stratified_split",
        "standard_scale",
        "scale_per_scanner",
        "predict_classes",
        "activation_gradients",
        "run_metrics",
        "loss_curves",
        "early_stop_replay",
        "experiment_grid",
    ],
)
def test_row_wise_jobs_do_not_shuffle(plan_of, job):
    assert not re.search(
        r"\bExchange|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(job)
    )


@pytest.mark.parametrize(
    "job",
    [
        "dedup_rows",
        "task_summary",
        "pending_runs",
        "analysis_answers",
        "infer_csv_types",
    ],
)
def test_plan_has_exactly_one_shuffle(plan_of, job):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(job))) == 1


@pytest.mark.parametrize(
    ("job", "parser"),
    [
        ("experiment_grid", "parseJson"),
        ("analysis_answers", r"from_json\("),
        ("comparison_verdicts", r"from_json\("),
    ],
)
def test_json_is_parsed_once(plan_of, job, parser):
    assert len(re.findall(parser, plan_of(job))) == 1


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("loss_curves")
    assert (
        "EqualTo(problem_name,classification)" in plan
        and "val_metric_history" not in plan
    )
    assert "ReadSchema: struct<row_id:bigint>" in plan_of("random_split")
    assert "history" not in plan_of("classification_metrics")


def test_valid_row_filter_is_pushed_down_and_its_negation_matches_nan(
    spark, plan_of, tmp_path
):
    pushed_filters = "".join(re.findall(r"PushedFilters: .*", plan_of("pair_density")))
    assert (
        "LessThan(f1,Infinity)" in pushed_filters and "In(class_label" in pushed_filters
    )
    scans = [
        {"row_id": 0, "f1": f1, "f2": 1.0, "f3": 1.0, "f4": 1.0, "class_label": 0}
        for f1 in (1.0, NAN)
    ]
    write_table(tmp_path, CLASSIFICATION.table, scans)
    scans_df = read_table(spark, str(tmp_path), CLASSIFICATION.table)
    is_usable = CLASSIFICATION.is_usable()
    assert scans_df.where(is_usable).count() == scans_df.where(~is_usable).count() == 1


def test_correlation_matrix_avoids_explode_and_aggregates_across_arrow_batches(
    spark, awkward, plan_of, session_setting
):
    assert "Generate" not in plan_of("correlation_matrix")
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    expected = run_sql(awkward, load_duckdb_statements()["correlation_matrix"])
    assert_same_rows(all_jobs()["correlation_matrix"](spark, awkward), expected)


@pytest.mark.parametrize(
    "job", ["batch_gradient", "unit_activity", "evaluate_networks"]
)
def test_partition_summary_count_is_independent_of_arrow_batch_size(
    spark, awkward, monkeypatch, session_setting, job
):
    original_summaries = scoring._partition_summaries
    summary_counts = []
    results = []

    def spy_summaries(*args, **kwargs):
        summary_counts[-1] += original_summaries(*args, **kwargs).count()
        return original_summaries(*args, **kwargs)

    monkeypatch.setattr(scoring, "_partition_summaries", spy_summaries)
    for arrow_batch_size in (10_000, 7):
        session_setting(
            "spark.sql.execution.arrow.maxRecordsPerBatch", arrow_batch_size
        )
        summary_counts.append(0)
        results.append(all_jobs()[job](spark, awkward).toArrow())
    assert summary_counts[0] == summary_counts[1] > 0
    assert_same_rows(*results)


def test_top_runs_applies_partial_window_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("top_runs"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 classes"):
        collect_bounded(spark.range(6), 5, "classes")


def test_outputs_default_to_configured_shared_folder(spark, awkward):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) == checkpoint_dir
    assert all(
        checkpoint_dir in path
        for path in all_jobs()["scaler_fit"](spark, awkward).inputFiles()
    )


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_broadcast_size_includes_binary_values(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    can_broadcast = [
        joins.fits_broadcast(spark.range(1).select(F.lit(bytes(size)).alias("data")))
        for size in (10, 2000)
    ]
    assert can_broadcast == [True, False]
