"""Test that hot keys are split across tasks even when neither side of a join is small enough to broadcast."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from sweepframe.llm import jaccard, licenses
from sweepframe.operators import joins

LARGE_CORPUS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(autouse=True)
def planned_like_a_large_corpus(monkeypatch, session_setting):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    for name, value in LARGE_CORPUS_SETTINGS.items():
        session_setting(name, value)


def collect_and_assert_skew_join(df):
    """Collect the rows and assert that AQE split a skewed join partition in the executed plan."""
    rows = df.collect()
    has_skew_join = "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    assert has_skew_join
    return rows


def test_tiles_of_one_group_are_distributed_across_tasks(spark):
    members = spark.range(400).selectExpr(
        "id AS doc_id", "0L AS group", "100L AS n_shingles"
    )
    tiles = jaccard._tiles(
        members, members.limit(0), jaccard.SimilarityConfig(), block_rows=50
    ).groupBy(*jaccard._TILE_KEYS)
    tasks = tiles.applyInArrow(
        lambda tile: pa.table({"task": [TaskContext.get().partitionId()]}), "task long"
    )
    assert len({row.task for row in tasks.collect()}) > 6


def test_part_hash_shared_by_all_sets_uses_skew_join(spark):
    sets = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id", "array(-1L, id) AS parts"
    )
    assert sorted(collect_and_assert_skew_join(jaccard._group_candidates(sets))) == [
        (0, doc_id) for doc_id in range(20_000)
    ]


def test_shared_root_directory_uses_skew_join(spark):
    scanned = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "id = 0 AS is_license",
        "IF(id = 0, '', md5(string(id))) AS directory",
        "IF(id = 0, 'MIT', NULL) AS license",
        "IF(id = 0, 1D, NULL) AS cosine",
    )
    nearest_licenses = collect_and_assert_skew_join(
        licenses._find_nearest_licenses(scanned)
    )
    assert len(nearest_licenses) == 20_000 and {
        row[1:] for row in nearest_licenses
    } == {("MIT", 1.0, 0)}
