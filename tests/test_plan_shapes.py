"""Tests for physical plan properties that affect performance on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from daymark.accounts.arrivals import late_registrations
from daymark.accounts.channels import channel_switches
from daymark.accounts.deduplicate import get_latest_accounts
from daymark.audience.adoption import top_accounts_by_devices
from daymark.audience.overlap import platform_overlap
from daymark.downloads.collectors import download_collector_lag
from daymark.downloads.quarantine import get_malformed_rows
from daymark.downloads.series import download_counter_drops, downloads_daily_gains
from daymark.operators.joins import tiled_join
from daymark.quality.profiles import meta_json_key_profile, source_column_profile
from daymark.session import settings
from daymark.sinks.results import stage
from daymark.sinks.tables import KeyedTable
from daymark.sources.tables import SNAPSHOTS, USERS, read_table
from tests.spark_tools import get_physical_plan, get_plan_operators

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (platform_overlap, 2),
        (source_column_profile, 4),
    ],
)
def test_plan_avoids_redundant_scans_and_row_explosion(spark, sample_dir, job, scans):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == scans
    assert not re.search("Expand|CartesianProduct|NestedLoopJoin|Python", plan)


def test_malformed_row_detection_parses_json_once(spark, sample_dir):
    assert (
        get_plan_operators(
            get_malformed_rows(read_table(spark, sample_dir, SNAPSHOTS))
        ).count("from_json")
        == 1
    )


def test_top_accounts_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(top_accounts_by_devices(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_late_registrations_shuffles_only_partial_aggregates(spark, sample_dir):
    plan = get_physical_plan(late_registrations(spark, sample_dir))
    scan_stages = [
        fragment.rpartition(" Exchange ")[2] for fragment in plan.split("FileScan")[:-1]
    ]
    assert all("HashAggregate(keys=[reg_day" in fragment for fragment in scan_stages)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(channel_switches, 4), (download_collector_lag, 3)],
)
def test_shuffle_count_with_auto_broadcast_disabled(spark, sample_dir, job, shuffles):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_physical_plan(job(spark, sample_dir)).count("Exchange") == shuffles


def test_collector_lag_does_not_reparse_json(spark, sample_dir):
    assert "from_json" not in get_plan_operators(
        download_collector_lag(spark, sample_dir)
    )


def test_latest_accounts_shuffles_full_rows_once(spark, sample_dir):
    operators = get_plan_operators(
        get_latest_accounts(read_table(spark, sample_dir, USERS))
    )
    assert (
        len(re.findall(r"Exchange\nInput .*valueWithExtremumOrdering", operators)) == 1
    )


def test_tiled_join_distributes_hot_key_across_tasks(spark):
    left_df, right_df = (
        spark.range(row_count).selectExpr(
            "'hot' AS key", "id AS salt", f"id AS {col_name}"
        )
        for col_name, row_count in (("a", 2000), ("b", 3000))
    )
    by_partition = tiled_join(left_df, right_df).groupBy(F.spark_partition_id())
    _, pair_counts, checksums = zip(
        *by_partition.agg(F.count("*"), F.expr("sum(a * b)")).collect()
    )
    assert (sum(pair_counts), sum(checksums)) == (
        6_000_000,
        sum(range(2000)) * sum(range(3000)),
    )
    assert max(pair_counts) <= 3_000_000


def test_tiled_join_partition_count_scales_with_output_size(spark):
    df = spark.range(20_000).selectExpr("'hot' AS key", "id AS salt")
    assert re.search(r"n_block#\w+, 40\)", get_physical_plan(tiled_join(df, df)))
    assert tiled_join(df.where("salt < 0"), df.where("salt < 0")).isEmpty()


def test_tiled_join_matches_standard_join_for_null_unmatched_and_mixed_type_keys(spark):
    left_df = spark.range(200).selectExpr(
        "nullif(int(sqrt(id)), 3) AS key", "id AS salt", "id AS a"
    )
    right_df = spark.range(99).selectExpr(
        "nullif(ceil(sqrt(id)), 5) AS key", "id AS salt", "id AS b"
    )
    tiled_df = tiled_join(left_df, right_df, block_rows=4)
    expected_df = left_df.join(right_df, "key")
    assert sorted(tiled_df.select("a", "b").collect()) == sorted(
        expected_df.select("a", "b").collect()
    )


def test_small_batch_lookup_does_not_shuffle_stored_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    for value in range(3):
        table.upsert(
            spark.range(50_000).selectExpr("xxhash64(id) AS id", f"{value}L AS value")
        )
    batch_df = stage(spark.sql("SELECT xxhash64(7L) AS id"), "load")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        matched_df = table.read_matching(batch_df, ["id"])
        plan = get_physical_plan(matched_df)
    scan_ancestors = re.findall(rf"((?:.*\n){{1,2}}).*FileScan.*{tmp_path}", plan)
    assert len(scan_ancestors) == 3
    assert all(
        re.search("BroadcastHashJoin.*LeftSemi", fragment)
        for fragment in scan_ancestors
    )
    assert [row.value for row in matched_df.collect()] == [2]
