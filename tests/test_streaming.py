"""Tests for the streaming jobs, including out-of-order files and replay of the last batch."""

import re
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from daymark.audience.contacts import ContactRegistry
from daymark.plans.watch import watch, watch_platform_users, watch_snapshots
from daymark.session import settings
from daymark.sinks.tables import AppendTable
from daymark.sources.tables import DEVICES, SCHEMAS, SNAPSHOTS, USERS, read_table
from daymark.streaming.job import STATE_STORE_CONF, read_file_stream
from daymark.streaming.registrations import FirstRegistrationStream
from daymark.streaming.sign_ins import PlatformUsersStream
from daymark.streaming.snapshots import DailyDownloadsStream
from tests.spark_tools import get_physical_plan, plans_of_writes
from tests.tables import (
    DAY,
    TODAY,
    YESTERDAY,
    at,
    counter,
    sign_in,
    sorted_rows,
    user,
    write_file,
)

MARCH_7, MARCH_9, MARCH_10 = (date(2024, 3, day) for day in (7, 9, 10))


class StreamingJobHarness:
    """Manage the source table directories and output directory of a streaming job under test."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.data_dir = str(root / "data")
        self.output = str(root / "output")
        for table in SCHEMAS:
            self.folder(table).mkdir(parents=True)

    def folder(self, table):
        return self.root / "data" / f"{table}.parquet"

    def land(self, table, *rows):
        file_index = len(list(self.folder(table).iterdir()))
        write_file(self.folder(table) / f"{file_index}.parquet", table, rows)

    def catch_up(self, stream_name):
        return sorted_rows(watch(self.spark, self.data_dir, stream_name, self.output))

    def catch_up_platform_users(self):
        return sorted_rows(
            watch_platform_users(self.spark, self.data_dir, MARCH_10, self.output)
        )

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash right after the batch write."""
        (commits_dir,) = self.root.glob("**/checkpoint/commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()


@pytest.fixture
def landing(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def test_daily_counts_are_distinct_across_batches(landing):
    landing.land(USERS, user(1, "a"), user(2, "b", created_at=YESTERDAY - 2 * DAY))
    assert len(landing.catch_up("registered-daily")) == 2
    landing.land(
        USERS, user(3, "a"), user(4, ""), user(5, "a", created_at=YESTERDAY), user(6)
    )
    expected = [
        ("BSNL", MARCH_7, 0, 1, 1, None),
        ("BSNL", MARCH_9, 0, 1, 1, None),
        ("BSNL", MARCH_10, 1, 2, 1, 100.0),
    ]
    assert landing.catch_up("registered-daily") == expected
    landing.forget_last_commit()
    assert landing.catch_up("registered-daily") == expected


def test_late_arriving_earlier_row_updates_first_registration(landing):
    landing.land(USERS, user(5, "a"), user(6, "b"), user(7, "c", created_at=-1))
    landing.catch_up("first-registration")
    landing.land(
        USERS, user(8, "a", created_at=YESTERDAY), user(1, "b"), user(9, "a", "WEB")
    )
    expected = [("BSNL", "a", 8, MARCH_9, 2), ("BSNL", "b", 1, MARCH_10, 2)]
    assert landing.catch_up("first-registration") == expected
    landing.forget_last_commit()
    assert landing.catch_up("first-registration") == expected


def test_running_query_ingests_new_files(spark, landing):
    job = FirstRegistrationStream(
        spark, landing.output, "50 milliseconds", state_partitions=2
    )
    query = job.start(read_file_stream(spark, str(landing.folder(USERS)), USERS))
    try:
        for row_id in (1, 2):
            landing.land(USERS, user(row_id, "a"))
            query.processAllAvailable()
            assert sorted_rows(job.read()) == [("BSNL", "a", 1, MARCH_10, row_id)]
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_each_registration_is_counted_in_four_sliding_windows(landing):
    landing.land(USERS, user(1, created_at=TODAY))
    landing.catch_up("registration-rate")
    landing.land(USERS, user(2, created_at=TODAY - 1, status=None))
    expected = [
        ("BSNL", at("2024-03-09 23:00"), at("2024-03-10 00:00"), 1, 0),
        ("BSNL", at("2024-03-09 23:15"), at("2024-03-10 00:15"), 2, 1),
        ("BSNL", at("2024-03-09 23:30"), at("2024-03-10 00:30"), 2, 1),
        ("BSNL", at("2024-03-09 23:45"), at("2024-03-10 00:45"), 2, 1),
        ("BSNL", at("2024-03-10 00:00"), at("2024-03-10 01:00"), 1, 1),
    ]
    assert landing.catch_up("registration-rate") == expected
    landing.forget_last_commit()
    assert landing.catch_up("registration-rate") == expected


def test_activations_join_regardless_of_arrival_order(landing):
    start = TODAY - 1
    landing.land(USERS, user(1, "early", created_at=start))
    landing.land(DEVICES, *[sign_in("late", None, linked_at=start + DAY)] * 2)
    assert landing.catch_up("signup-activation") == []
    landing.land(USERS, user(2, "late", created_at=start), user(3, None))
    delays = (-1, 0, DAY + 1)
    landing.land(
        DEVICES, sign_in(None), *(sign_in("early", linked_at=start + d) for d in delays)
    )
    expected = [(1, "early", "BSNL", 1, 0), *[(2, "late", "BSNL", None, DAY)] * 2]
    assert landing.catch_up("signup-activation") == expected
    landing.forget_last_commit()
    assert landing.catch_up("signup-activation") == expected


def test_activations_recover_from_failure_between_table_writes(landing, monkeypatch):
    original_append = AppendTable.append

    def fail_on_events_append(table, *args):
        if table.folder.endswith("events"):
            raise InterruptedError
        original_append(table, *args)

    landing.land(USERS, user(1, "a"))
    landing.land(DEVICES, sign_in("a"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", fail_on_events_append)
        landing.catch_up("signup-activation")
    landing.land(DEVICES, sign_in("a", 2, linked_at=TODAY + 5))
    assert landing.catch_up("signup-activation") == [
        (1, "a", "BSNL", 1, 0),
        (1, "a", "BSNL", 2, 5),
    ]


def test_activations_write_events_once_and_shuffle_once_per_batch(
    spark, landing, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    row_counts = []
    plans = []
    original_append = AppendTable.append

    def capture_row_count(writer, path, **options):
        original_parquet(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    def capture_plan(table, df, bookmark):
        if table.folder.endswith("table"):
            plans.append(get_physical_plan(df))
        original_append(table, df, bookmark)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_row_count)
    monkeypatch.setattr(AppendTable, "append", capture_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        for parity in (0, 1):
            landing.land(USERS, *(user(n, f"u{n}") for n in range(parity, 4000, 2)))
            landing.land(
                DEVICES, *(sign_in(f"u{n}") for n in range(1 - parity, 4000, 2))
            )
            actual = landing.catch_up("signup-activation")
    assert actual == [(n, f"u{n}", "BSNL", 1, 0) for n in range(4000)]
    shuffle_counts = [plan.count("Exchange hashpartitioning") for plan in plans]
    assert (sum(row_counts), shuffle_counts) == (8000 + 4000, [2, 2])


def test_activations_do_not_count_or_collect_to_size_batches(
    spark, landing, monkeypatch
):
    def fail_on_action(df):
        raise AssertionError(f"a pass that writes nothing:\n{get_physical_plan(df)}")

    for row_id in range(3):
        landing.land(USERS, user(row_id, f"u{row_id}"))
        landing.land(DEVICES, sign_in(f"u{2 - row_id}"))
        with monkeypatch.context() as patch:
            for action in ("count", "collect"):
                patch.setattr(type(spark.range(0)), action, fail_on_action)
            result_df = watch(
                spark, landing.data_dir, "signup-activation", landing.output
            )
    assert sorted_rows(result_df) == [(n, f"u{n}", "BSNL", 1, 0) for n in range(3)]


def test_activations_handle_empty_batches_and_invalid_rows(landing):
    landing.land(DEVICES)
    assert landing.catch_up("signup-activation") == []
    landing.land(
        USERS, *[user(1, "a", None)] * 2, user(2, None), user(3, "b", created_at=None)
    )
    assert landing.catch_up("signup-activation") == []
    landing.land(
        DEVICES, sign_in(None), sign_in("a", linked_at=None), sign_in("a", linked_at=-1)
    )
    assert landing.catch_up("signup-activation") == []
    landing.land(
        DEVICES, *[sign_in("a", None, linked_at=TODAY + DAY)] * 2, sign_in("b")
    )
    assert landing.catch_up("signup-activation") == [(1, "a", None, None, DAY)] * 4


def test_small_batch_joins_only_events_for_its_accounts(landing):
    landing.land(USERS, *(user(n, f"u{n}") for n in range(10_000)))
    landing.catch_up("signup-activation")
    landing.land(DEVICES, sign_in("u7"))
    with plans_of_writes() as plans:
        assert landing.catch_up("signup-activation") == [(7, "u7", "BSNL", 1, 0)]
    (join_plan,) = (plan for path, plan in plans.items() if "/table/" in path)
    assert "near_events" in join_plan
    assert "events/part_1_" not in join_plan


def test_activations_handle_skewed_keys_across_large_and_small_batches(landing):
    uuids = ["crowded"] * 60 + ["guest"] * 2 + [f"u{n % 9}" for n in range(27)]
    users = [
        user(n, uuid, created_at=TODAY + n % 7 * DAY // 2)
        for n, uuid in enumerate(uuids)
    ]
    uuids = (
        ["crowded"] * 300
        + ["guest", "unknown"] * 1100
        + [f"u{n % 11}" for n in range(99)]
    )
    sign_ins = [
        sign_in(uuid, linked_at=TODAY + n % 13 * DAY // 4)
        for n, uuid in enumerate(uuids)
    ]
    for offsets in (range(10, 19), range(1, 10), [0]):
        landing.land(USERS, *(row for offset in offsets for row in users[offset::19]))
        landing.land(
            DEVICES, *(row for offset in offsets for row in sign_ins[offset::19])
        )
        actual = landing.catch_up("signup-activation")
    assert actual == sorted(
        (row_id, uuid, channel, device_type, linked_at - created_at)
        for row_id, uuid, channel, created_at, *_ in users
        for user_id, device_type, _, linked_at in sign_ins
        if user_id == uuid and 0 <= linked_at - created_at <= DAY
    )


def test_platform_users_are_distinct_across_batches(spark, landing):
    def run_stream():
        return sorted_rows(
            watch_platform_users(spark, landing.data_dir, MARCH_10, landing.output)
        )

    landing.land(
        USERS,
        user(1, "a"),
        user(2, "b", created_at=YESTERDAY),
        user(3, "c", mobile="1"),
    )
    landing.land(DEVICES, sign_in("a"))
    assert run_stream() == [(1, 0, 1, 1, None)]
    landing.land(DEVICES, sign_in("a"), sign_in("b"), sign_in("c"), sign_in("c", 6))
    assert run_stream() == [(1, 1, 2, 1, 100.0)]
    landing.forget_last_commit()
    assert run_stream() == [(1, 1, 2, 1, 100.0)]


def test_platform_users_do_not_materialize_single_use_dataframes(spark, landing):
    def get_written_tables(plans):
        return [re.search(r"first_seen|\w+(?=/part_)|\w+$", path)[0] for path in plans]

    landing.land(USERS, *(user(n, f"u{n}", mobile=str(n)) for n in range(10_000)))
    landing.land(DEVICES, *(sign_in(f"u{n}") for n in range(10_000)))
    with plans_of_writes() as plans:
        landing.catch_up_platform_users()
    assert get_written_tables(plans) == ["contacts", "ledger", "table"]
    landing.land(DEVICES, sign_in("u7"), sign_in("u7", 2))
    broadcast_batch_only_conf = {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    with settings(spark, broadcast_batch_only_conf), plans_of_writes() as plans:
        metrics = landing.catch_up_platform_users()
    assert metrics == [(1, 0, 10_000, 10_000, None), (2, 0, 1, 1, None)]
    assert get_written_tables(plans) == ["first_seen", "contacts", "ledger", "table"]
    accounts_join_plan, registry_join_plan, *_ = plans.values()
    assert re.search("BroadcastHashJoin.*Inner, BuildRight", accounts_join_plan)
    assert re.search("BroadcastHashJoin.*LeftSemi", registry_join_plan)


def test_platform_users_handle_dirty_data_and_failure_before_registry_update(
    landing, monkeypatch
):
    def fail_on_apply(*_):
        raise InterruptedError

    earlier = user(1, "a", created_at=YESTERDAY)
    undated = user(2, "b", created_at=None)
    landing.land(
        USERS, earlier, earlier, undated, user(3, None), user(4, "c", status=None)
    )
    landing.land(DEVICES)
    assert landing.catch_up_platform_users() == []
    excluded_sign_ins = sign_in(None, 2), sign_in("c", 3), sign_in("a", None)
    landing.land(DEVICES, sign_in("b"), sign_in("b"), *excluded_sign_ins)
    assert landing.catch_up_platform_users() == [(1, 0, 1, 1, None)]
    landing.land(DEVICES, sign_in("a"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ContactRegistry, "apply", fail_on_apply)
        landing.catch_up_platform_users()
    assert landing.catch_up_platform_users() == [(1, 1, 1, 0, 0.0)]
    registry = ContactRegistry(landing.spark, f"{landing.output}/contacts")
    assert sorted_rows(registry.read()) == [(1, "_", MARCH_9, 2)]


def test_platform_users_keep_running_when_accounts_are_overwritten(spark, landing):
    landing.land(USERS, user(1, "a"))
    job = PlatformUsersStream(spark, landing.output, "50 milliseconds")
    sign_ins_df = read_file_stream(spark, str(landing.folder(DEVICES)), DEVICES)
    query = job.start(sign_ins_df, read_table(spark, landing.data_dir, USERS), MARCH_10)
    try:
        write_file(landing.folder(USERS) / "0.parquet", USERS, [])
        landing.land(DEVICES, sign_in("a"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.read()) == [(1, 0, 1, 1, None)]


def test_snapshot_rows_are_deduplicated(spark, landing, location):
    def run_stream():
        return sorted_rows(watch_snapshots(spark, landing.data_dir, location))

    older = counter(1, "a", "2024-03-09")
    newer = counter(1, "b")
    other = counter(2, None)
    landing.land(SNAPSHOTS, newer, newer)
    assert run_stream() == [(*newer, MARCH_10)]
    landing.land(SNAPSHOTS, older, newer, other)
    expected = [(*older, MARCH_9), (*newer, MARCH_10), (*other, MARCH_10)]
    assert run_stream() == expected
    landing.forget_last_commit()
    assert run_stream() == expected


def test_downloads_keep_max_value_and_quarantine_malformed_records(spark, landing):
    landing.land(SNAPSHOTS, counter(1, '{"LG":9,"Roku":1,"iOS":null}'))
    landing.catch_up("downloads-daily")
    # These synthetic counter payloads are intentionally malformed.
    landing.land(
        SNAPSHOTS,
        counter(2, '{"LG":4,"iOS":"N/A"}', "2024-03-10 20:00"),
        counter(3, "{"),
    )
    expected = [("LG", MARCH_10, 9, at("2024-03-10 20:00"))]
    assert landing.catch_up("downloads-daily") == expected
    landing.forget_last_commit()
    assert landing.catch_up("downloads-daily") == expected
    quarantine_df = DailyDownloadsStream(spark, landing.output).read_quarantine()
    assert sorted_rows(quarantine_df.select("meta_id", "problem", "bad_keys")) == [
        (2, "bad_value", ["iOS"]),
        (3, "not_object", []),
    ]


def test_late_arriving_row_can_split_run_of_unchanged_values(landing):
    def make_snapshot(meta_id, day, value):
        return counter(meta_id, value, f"2024-03-0{day}")

    landing.land(
        SNAPSHOTS,
        make_snapshot(1, 1, "a"),
        make_snapshot(1, 4, "a"),
        make_snapshot(1, 5, "a"),
        make_snapshot(2, 3, None),
    )
    assert landing.catch_up("stale-counters") == [
        (1, at("2024-03-05"), at("2024-03-01"), True),
        (2, at("2024-03-03"), at("2024-03-03"), False),
    ]
    landing.land(
        SNAPSHOTS,
        make_snapshot(1, 3, "b"),
        make_snapshot(1, 2, "a"),
        make_snapshot(2, 1, None),
        make_snapshot(2, 3, None),
    )
    expected = [
        (1, at("2024-03-05"), at("2024-03-04"), False),
        (2, at("2024-03-03"), at("2024-03-01"), True),
    ]
    assert landing.catch_up("stale-counters") == expected
    landing.forget_last_commit()
    assert landing.catch_up("stale-counters") == expected
