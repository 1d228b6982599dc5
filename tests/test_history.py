"""Tests for ingestion and maintenance of the snapshot history catalog table."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from daymark.plans.storage import snapshot_unused_folders, stored_table
from daymark.sinks.history import SnapshotHistory
from daymark.snapshots import upkeep
from daymark.snapshots.upkeep import apply_retention, compact
from daymark.snapshots.versions import snapshot_as_of, snapshot_pending_changes
from daymark.sources.tables import LIVE_META, SCHEMAS, SNAPSHOTS
from tests.spark_tools import get_physical_plan
from tests.tables import at, counter, make_df, sorted_rows, write_tables

RUN_TIME = at("2024-03-10 22:00")
EXISTING_SNAPSHOTS = [
    counter(1, "a", "2024-02-27 09:00"),
    counter(1, "b", "2024-03-03 09:00"),
    counter(1, "c", "2024-03-03 23:59:59.999999"),
    counter(1, "c", "2024-03-03 23:59:59.999999"),
    counter(2, "d", "2024-03-10 00:00"),
]
LIVE_ROWS = [(3, "", " é\n", None), (4, None, None, at("2020-01-01"))]
EXPECTED_SNAPSHOT_ROWS = [(3, "", " é\n", RUN_TIME), (4, None, None, RUN_TIME)]


def open_history(spark, location):
    return SnapshotHistory(spark, location, SCHEMAS[SNAPSHOTS])


def content(history):
    return sorted_rows(history.read().drop("snapshot_date"))


def get_data_file_mtimes(location):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(location.folder).rglob("*.parquet")
    }


@pytest.fixture
def history(spark, location):
    snapshot_history = open_history(spark, location)
    snapshot_history.append(make_df(spark, SNAPSHOTS, EXISTING_SNAPSHOTS))
    return snapshot_history


@pytest.fixture
def source(spark):
    return make_df(spark, LIVE_META, LIVE_ROWS)


def test_rejects_table_registered_at_different_location(spark, history, location):
    with pytest.raises(ValueError, match="not an external table at"):
        open_history(spark, replace(location, folder=f"{location.folder}-other"))
    assert content(history) == EXISTING_SNAPSHOTS


def test_appends_leave_no_unused_folders(spark, history, location):
    assert snapshot_unused_folders(spark, location).isEmpty()


def test_replace_days_rejects_rows_outside_target_partitions(spark, history):
    with pytest.raises(ValueError, match="must lie on the days"):
        history.replace_days(
            [date(2024, 3, 3)], make_df(spark, SNAPSHOTS, EXPECTED_SNAPSHOT_ROWS)
        )
    assert content(history) == EXISTING_SNAPSHOTS


def test_retention_keeps_one_run_per_week_before_cutoff_and_is_idempotent(history):
    cutoff = at("2024-03-04")
    assert sorted_rows(apply_retention(history, cutoff).drop("modified_at")) == [
        (False, 1, 0),
        (False, 1, 0),
        (True, 1, 1),
        (True, 2, 2),
    ]
    assert apply_retention(history, cutoff).where("NOT kept").isEmpty()
    assert content(history) == EXISTING_SNAPSHOTS[2:]


def test_retention_keeps_latest_run_before_mid_week_cutoff(history):
    apply_retention(history, at("2024-03-03 12:00"))
    assert content(history) == EXISTING_SNAPSHOTS[1:]


def test_compaction_leaves_one_file_per_day(spark, location):
    compacted_df = compact(
        make_df(spark, SNAPSHOTS, EXISTING_SNAPSHOTS).repartition(5), location
    )
    assert sorted(row.copies for row in compacted_df.collect()) == [1, 1, 1, 2]
    assert sorted(path.parent.name for path in get_data_file_mtimes(location)) == [
        f"snapshot_date=2024-{day}" for day in ("02-27", "03-03", "03-10")
    ]


def test_compaction_does_not_register_table_on_row_count_mismatch(
    spark, location, monkeypatch
):
    monkeypatch.setattr(upkeep, "clustered_by_day", lambda df: df.where("meta_id = 1"))
    with pytest.raises(RuntimeError, match="accounts for 4 of 5 rows"):
        compact(make_df(spark, SNAPSHOTS, EXISTING_SNAPSHOTS), location)
    assert not spark.catalog.tableExists(location.name)


def test_rejects_incompatible_table_layout_before_writing(spark, location):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {location.database}")
    spark.sql(
        f"CREATE TABLE {location.name} (meta_id bigint, day date) USING parquet "
        f"PARTITIONED BY (day) LOCATION '{location.folder}'"
    )
    with pytest.raises(ValueError, match="is not partitioned by"):
        open_history(spark, location)
    spark.sql(f"INSERT INTO {location.name} VALUES (1, DATE '2024-03-10')")
    with pytest.raises(ValueError, match="not those of a history"):
        open_history(spark, replace(location, table=f"{location.table}_again"))


@pytest.mark.parametrize(
    ("job", "options", "days"),
    [
        (snapshot_as_of, [[at("2024-03-03 08:00")]], ["2024-02-27", "2024-03-03"]),
        (snapshot_pending_changes, [], ["2024-03-10"]),
    ],
)
def test_history_queries_prune_partitions(
    spark, location, tmp_path, job, options, days
):
    data_dir = write_tables(
        tmp_path, meta_information=LIVE_ROWS, meta_snapshots=EXISTING_SNAPSHOTS
    )
    unpartitioned_rows = sorted_rows(job(spark, data_dir, *options))
    upkeep.snapshot_compact_by_day(
        spark, data_dir, replace(location, folder=f"{data_dir}/{SNAPSHOTS}")
    )
    result_df = job(spark, data_dir, *options)
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[[^]]+", get_physical_plan(result_df)
    )
    assert re.findall(r"\d{4}-\d\d-\d\d", partition_filters) == days
    assert sorted_rows(result_df) == unpartitioned_rows
