"""Tests for output folders, the commit log, and the keyed and append-only tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from daymark.plans.storage import stored_table, stored_table_unused_folders
from daymark.sinks.commit_log import CommitLog
from daymark.sinks.results import repartition_evenly, save, write_clean_and_quarantine
from daymark.sinks.tables import AppendTable, KeyedTable
from daymark.sinks.workspace import new_work_folder
from tests.spark_tools import get_physical_plan
from tests.tables import with_failing_task, make_df, sorted_rows

SCHEMA = "key int, low int, note string"


def make_keyed_table(spark, folder, **options):
    return KeyedTable(spark, str(folder), SCHEMA, ["key"], **options)


def test_reopened_commit_log_restores_latest_state(spark, tmp_path):
    for version in range(1, 12):
        log = CommitLog(spark, str(tmp_path))
        assert log.version == version - 1
        log.commit(**{"first" if version == 1 else "last": version})
    assert CommitLog(spark, str(tmp_path)).state == {"first": 1, "last": 11}


def test_commit_log_rejects_stale_writer(spark, tmp_path):
    first_writer = CommitLog(spark, str(tmp_path))
    stale_writer = CommitLog(spark, str(tmp_path))
    first_writer.commit(writer="one")
    with pytest.raises(FileExistsError):
        stale_writer.commit(writer="other")
    assert CommitLog(spark, str(tmp_path)).state == {"writer": "one"}


def test_upserts_match_dict_updates_across_compactions(spark, tmp_path):
    expected = {}
    for batch_id in range(6):
        rows = [
            (key, batch_id, None if batch_id % 2 else "set")
            for key in {0, batch_id, batch_id + 1}
        ]
        make_keyed_table(spark, tmp_path, max_parts=3).upsert(
            make_df(spark, SCHEMA, rows)
        )
        expected |= {row[0]: row for row in rows}
        table = make_keyed_table(spark, tmp_path)
        assert sorted_rows(table.read()) == sorted(expected.values())
        assert len(table.parts) <= 3
    parts_on_disk = {folder.name for folder in tmp_path.glob("part_*")}
    assert {
        Path(folder).name for folder in table.unused_folders()
    } == parts_on_disk - set(table.parts)


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    base_df = spark.range(20_000).selectExpr(
        "int(id) AS key", "0 AS low", "md5(string(id)) AS note"
    )
    keyed_table = make_keyed_table(spark, tmp_path / "updated", max_parts=3)
    append_table = AppendTable(spark, str(tmp_path / "grown"), SCHEMA)
    keyed_table.upsert(base_df)
    append_table.append(base_df)
    base_parts = (keyed_table.parts[0], append_table.parts[0])
    for batch_id in range(1, 5):
        batch_df = make_df(
            spark, SCHEMA, [(0, batch_id, None), (-batch_id, batch_id, None)]
        )
        keyed_table.upsert(batch_df)
        append_table.append(batch_df)
        append_table.compact(["key"], max_parts=3)
    assert (keyed_table.parts[0], append_table.parts[0]) == base_parts
    assert len(keyed_table.parts) == len(append_table.parts) == 3
    changed_df = keyed_table.read().where("key <= 0").select("key", "low")
    assert sorted_rows(changed_df) == [(-4, 4), (-3, 3), (-2, 2), (-1, 1), (0, 4)]
    assert (keyed_table.read().count(), append_table.read().count()) == (20_004, 20_008)


def test_stored_table_is_readable_from_path_alone(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    for low in (5, 1):
        table.merge(make_df(spark, SCHEMA, [(1, low, "a")]), {"low": "new.low"})
    assert sorted_rows(stored_table(spark, str(tmp_path))) == [(1, 1, "a")]
    (unused,) = stored_table_unused_folders(spark, str(tmp_path)).collect()
    assert Path(unused.folder).is_dir() and Path(unused.folder).name not in table.parts
    with pytest.raises(FileNotFoundError, match="holds no stored table"):
        stored_table(spark, str(tmp_path / "other"))


def test_repartition_evenly_balances_skewed_keys(spark):
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "greatest(id div 500, 20) AS day"
    )
    partition_stats_df = (
        repartition_evenly(skewed_df, "day")
        .groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.count_distinct("day").alias("days"))
    )
    partitions = partition_stats_df.collect()
    assert len(partitions) >= 6
    assert max(partition.rows for partition in partitions) < 1.5 * 30_000 / len(
        partitions
    )
    assert sum(partition.days for partition in partitions) < 40 + len(partitions)


def test_merge_combines_matched_rows_and_writes_only_changes(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    merge_exprs = {"low": "least(old.low, new.low)"}
    table.merge(
        make_df(spark, SCHEMA, [(1, 5, "old"), (2, 5, "old"), (3, None, None)]),
        merge_exprs,
    )
    before_df = table.read()
    batch = [(1, 9, "new"), (2, 1, "new"), (3, 7, "new"), (4, None, None)]
    table.merge(make_df(spark, SCHEMA, batch), merge_exprs)
    assert sorted_rows(table.read()) == [
        (1, 5, "old"),
        (2, 1, "old"),
        (3, 7, None),
        batch[3],
    ]
    assert sorted(pq.read_table(tmp_path / table.parts[-1])["key"].to_pylist()) == [
        2,
        3,
        4,
    ]
    assert before_df.count() == 3


def test_read_matching_avoids_shuffle_for_small_batch(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path / "table")
    table.upsert(
        spark.range(1000).selectExpr("int(id) AS key", "0 AS low", "'old' AS note")
    )
    table.upsert(make_df(spark, SCHEMA, [(2, 1, "new")]))
    batch_df = save(
        make_df(spark, "key int", [(1,), (2,), (-1,)]), str(tmp_path / "load")
    )
    matched_df = table.read_matching(batch_df, ["key"])
    assert sorted_rows(matched_df) == [(1, 0, "old"), (2, 1, "new")]
    assert "Exchange hashpartitioning" not in get_physical_plan(matched_df)


def test_failed_upsert_preserves_previous_state(spark, tmp_path):
    initial_df = make_df(spark, SCHEMA, [(1, 5, "kept")])
    make_keyed_table(spark, tmp_path).upsert(initial_df)
    with pytest.raises(SparkRuntimeException):
        make_keyed_table(spark, tmp_path).upsert(
            with_failing_task(make_df(spark, SCHEMA, [(1, 6, "lost")]))
        )
    assert sorted_rows(make_keyed_table(spark, tmp_path).read()) == [(1, 5, "kept")]


def test_compaction_preserves_appended_rows_and_bookmark(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(3):
        table.append(make_df(spark, SCHEMA, [(1, 1, "same")]), bookmark=batch_id)
        table.compact(["key"], max_parts=2)
    reopened = AppendTable(spark, str(tmp_path), SCHEMA)
    assert (len(reopened.parts), reopened.read().count(), reopened.bookmark) == (
        1,
        3,
        2,
    )


@pytest.mark.parametrize(("limit", "clean_keys"), [(0, []), (2, [1]), (9, [1, 2])])
def test_quarantine_split_writes_each_row_to_exactly_one_table(
    spark, tmp_path, limit, clean_keys
):
    df = make_df(spark, SCHEMA, [(1, 1, "a"), (2, 5, "b"), (3, None, "c")])
    write_clean_and_quarantine(df, F.col("low") < limit, str(tmp_path / "out"))
    clean, quarantine = (
        sorted(pq.read_table(tmp_path / "out" / f"table={name}")["key"].to_pylist())
        for name in ("clean", "quarantine")
    )
    assert clean == clean_keys
    assert clean + quarantine == [1, 2, 3]


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_folders_are_unique_and_under_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    folders = {new_work_folder(session, "job") for _ in range(2)}
    assert len(folders) == 2
    assert all(folder.startswith("hdfs:///shared/job_") for folder in folders)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(make_fake_session(master, {}), "job")
