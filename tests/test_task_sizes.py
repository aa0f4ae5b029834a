"""Test that task count scales with table size while task size and results stay the same."""

import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast import session
from holdfast.jobs import weekly
from holdfast.operators import outcomes
from holdfast.plans import retention, scoring
from holdfast.sources import tables
from holdfast.sources.sinks import SnapshotStore
from tests.support import assert_same_rows, get_physical_plan, rows

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def set_task_size_limits(monkeypatch, n_bytes=1000):
    monkeypatch.setattr(tables, "TASK_BYTES", n_bytes)
    for name in (MAX_PARTITION_BYTES_KEY, BROADCAST_THRESHOLD_KEY):
        monkeypatch.setitem(session._TASK_SIZE_LIMITS, name, n_bytes)


def run_with_small_task_limits(query, spark, data_dir, monkeypatch):
    expected = rows(query(spark, data_dir))
    set_task_size_limits(monkeypatch)
    result_df = query(spark, data_dir)
    assert expected
    assert_same_rows(rows(result_df), expected)
    return result_df


def test_task_size_limits_inherit_caller_config_without_mutating_it(
    spark, many_partitions
):
    original_conf = spark.conf.getAll
    limited_conf = session.with_task_size_limits(spark, 500).conf
    assert spark.conf.getAll == original_conf
    assert [
        limited_conf.get(name)
        for name in (
            SHUFFLE_PARTITIONS_KEY,
            MAX_PARTITION_BYTES_KEY,
            BROADCAST_THRESHOLD_KEY,
        )
    ] == ["500", "8388608", "-1"]
    assert limited_conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false"
    assert (
        session.with_task_size_limits(spark, 2).conf.get(SHUFFLE_PARTITIONS_KEY)
        == original_conf[SHUFFLE_PARTITIONS_KEY]
    )


def test_partition_count_scales_with_table_size(
    spark, small_data, tmp_path, monkeypatch
):
    reports_df = tables.read_table(spark, small_data, "crm_reports").coalesce(1)
    partition_counts = []
    set_task_size_limits(monkeypatch)
    for _ in range(2):
        reports_df.write.parquet(
            tables.table_path(str(tmp_path), "crm_reports"), mode="append"
        )
        reloaded_df = tables.read_table(spark, str(tmp_path), "crm_reports")
        partition_counts.append(
            [
                reloaded_df.rdd.getNumPartitions(),
                int(reloaded_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
            ]
        )
    assert partition_counts[1] == pytest.approx(
        [2 * count for count in partition_counts[0]], abs=1
    )


def test_label_validation_does_not_broadcast_cancellations(
    spark, small_data, monkeypatch
):
    result_df = run_with_small_task_limits(
        retention.label_validation, spark, small_data, monkeypatch
    )
    assert "SortMergeJoin LeftOuter" in get_physical_plan(result_df)


def test_attach_outcomes_does_not_broadcast_cancellations(
    spark, small_data, monkeypatch
):
    result_df = run_with_small_task_limits(
        retention.attach_outcomes, spark, small_data, monkeypatch
    )
    assert "SortMergeJoin LeftOuter" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "query",
    [
        scoring.weekly_retention_cycle,
        scoring.weekly_scoring_export,
        scoring.threshold_rollout,
    ],
)
def test_large_reports_are_sorted_in_many_tasks(spark, small_data, monkeypatch, query):
    def spy_score(df, *args, score=weekly.score_current_lines):
        partition_counts.append(df.rdd.getNumPartitions())
        return score(df, *args)

    partition_counts = []
    monkeypatch.setattr(weekly, "score_current_lines", spy_score)
    run_with_small_task_limits(query, spark, small_data, monkeypatch)
    assert partition_counts[1] > 10 * partition_counts[0]


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (scoring.weekly_retention_cycle, "crm_reports"),
        (scoring.merge_risk_flags, "inference_log"),
    ],
)
def test_account_updates_use_shuffle_partitions_of_larger_table(
    spark, small_data, monkeypatch, query, name
):
    def spy_write(snapshots, write=SnapshotStore.write, **state):
        partition_counts[:] = [
            df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY) for df in state.values()
        ]
        write(snapshots, **state)

    partition_counts = []
    monkeypatch.setattr(SnapshotStore, "write", spy_write)
    run_with_small_task_limits(query, spark, small_data, monkeypatch)
    larger_df = tables.read_table(spark, small_data, name)
    assert (
        partition_counts
        == [larger_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)] * 2
    )


def run_with_large_row_groups(query, spark, data_dir, monkeypatch):
    expected = rows(query(spark, data_dir))
    monkeypatch.setattr(tables, "TASK_BYTES", 10_000)
    monkeypatch.setattr(tables, "_TASK_ROWS", 300)
    result_df = query(spark, data_dir)
    assert expected
    assert_same_rows(rows(result_df), expected)


def track_max_task_rows(monkeypatch, module, name):
    def spy(df, *args, original_func=getattr(module, name)):
        max_task_rows.append(
            max(rows(df.groupBy(spark_partition_id()).count(), "count"))[0]
        )
        return original_func(df, *args)

    max_task_rows = []
    monkeypatch.setattr(module, name, spy)
    return max_task_rows


def test_large_row_group_is_repartitioned_before_export(spark, small_data, monkeypatch):
    max_task_rows = track_max_task_rows(monkeypatch, weekly, "score_current_lines")
    run_with_large_row_groups(
        scoring.weekly_scoring_export, spark, small_data, monkeypatch
    )
    assert max_task_rows[0] > 600 > max_task_rows[1]


def test_large_row_group_is_repartitioned_before_rollout(
    spark, small_data, monkeypatch
):
    max_task_rows = track_max_task_rows(monkeypatch, weekly, "score_current_lines")
    run_with_large_row_groups(scoring.threshold_rollout, spark, small_data, monkeypatch)
    assert max_task_rows[0] > 600 > max_task_rows[1]


def test_large_row_group_is_repartitioned_before_deduplication(
    spark, small_data, monkeypatch
):
    max_task_rows = track_max_task_rows(monkeypatch, outcomes, "prediction_outcomes")
    run_with_large_row_groups(retention.attach_outcomes, spark, small_data, monkeypatch)
    assert max_task_rows[0] > 600 > max_task_rows[1]
