"""Check that sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from daymark.audience.cross_check import OVERLAPS_SQL
from daymark.audience.pairing import read_audience
from daymark.cross_check import DATED_USERS, IS_PROVIDER, IS_REPORTED, PAIRS, READINGS
from daymark.defaults import REPORT_DATE, SERVICE_START
from daymark.estimates.counters import approx_download_consensus
from daymark.estimates.reach import (
    approx_platform_overlap,
    approx_platform_users,
    approx_registered_until,
    estimate_platform_users,
)
from daymark.estimates.sign_ins import (
    approx_activation_quantiles,
    approx_heavy_accounts,
    find_heavy_hitters,
)
from tests.comparison import query
from tests.tables import DAY, TODAY, collect_rows, sorted_rows, user, write_tables


@pytest.fixture(params=["large", "hostile", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def get_max_sketch_size(folder):
    return max(map(len, pq.read_table(folder)["sketch"].to_pylist()), default=0)


def test_platform_users(spark, data_dir):
    exact = query(
        data_dir,
        f"""SELECT coalesce(device_type, -1) AS code,
                   count(DISTINCT contact) FILTER (reg_day < '2024-03-10'), count(DISTINCT contact)
            FROM {PAIRS} GROUP BY ROLLUP (device_type) ORDER BY code""",
    )
    expected = [
        (code, approx_count(prev_users), approx_count(users))
        for code, prev_users, users in exact
    ]
    assert sorted_rows(approx_platform_users(spark, data_dir)) == expected


def test_duplicates_and_row_order_do_not_change_estimates(spark, large_dir):
    users_df, devices_df = read_audience(spark, large_dir)
    duplicated_dfs = users_df.union(users_df).repartition(5), devices_df.union(
        devices_df
    )
    expected = sorted_rows(estimate_platform_users(users_df, devices_df, REPORT_DATE))
    assert (
        sorted_rows(estimate_platform_users(*duplicated_dfs, REPORT_DATE)) == expected
    )


def test_platform_overlap(spark, data_dir, tmp_path):
    expected = []
    for type_a, type_b, size_a, size_b, overlap, _ in sorted(
        query(data_dir, OVERLAPS_SQL)
    ):
        union_size = size_a + size_b - overlap
        expected.append(
            (
                type_a,
                type_b,
                approx_count(union_size),
                pytest.approx(overlap, abs=0.05 * union_size),
            )
        )
    estimates_df = approx_platform_overlap(spark, data_dir, str(tmp_path / "sketches"))
    assert sorted_rows(estimates_df) == expected
    assert get_max_sketch_size(tmp_path / "sketches") < 140_000


def test_cumulative_and_rolling_28_day_registrations(spark, data_dir, tmp_path):
    accounts_by_day = {}
    for provider, day, uuids in query(
        data_dir,
        f"""SELECT reg_platform, reg_day, list(uuid)
            FROM {DATED_USERS} WHERE {IS_PROVIDER} GROUP BY ALL""",
    ):
        accounts_by_day.setdefault(provider, {})[day] = set(uuids) - {None}

    def count_accounts(provider, as_of, window_days):
        daily_uuids = accounts_by_day[provider]
        return len(
            set().union(
                *(
                    daily_uuids[d]
                    for d in daily_uuids
                    if d and 0 <= (as_of - d).days < window_days
                )
            )
        )

    dates = [
        SERVICE_START + timedelta(n)
        for n in range((REPORT_DATE - SERVICE_START).days + 1)
    ]
    estimates_df = approx_registered_until(
        spark, data_dir, output=str(tmp_path / "sketches")
    )
    assert sorted_rows(estimates_df) == [
        (
            day,
            provider,
            approx_count(count_accounts(provider, day, 10**6)),
            approx_count(count_accounts(provider, day, 28)),
        )
        for day in dates
        for provider in sorted(accounts_by_day)
    ]
    assert get_max_sketch_size(tmp_path / "sketches") < 20_000


def test_incremental_batch_merges_into_stored_sketches(spark, tmp_path):
    batches = [
        [user(1, "a", created_at=TODAY - 28 * DAY), user(2, "b")],
        [user(3, "b"), user(4, "c"), user(5, None, created_at=TODAY - DAY)],
    ]
    for batch_id, rows in enumerate(batches):
        input_dir = write_tables(tmp_path / str(batch_id), app_users=rows)
        estimates_df = approx_registered_until(
            spark, input_dir, REPORT_DATE, output=f"{tmp_path}/stored"
        )
    assert collect_rows(estimates_df) == [(REPORT_DATE, "BSNL", 3, 2)]


def test_download_consensus(spark, data_dir):
    exact = query(
        data_dir,
        f"""SELECT platform, record_date, list_sort(list(highest))
            FROM (SELECT meta_id, platform, record_date, max(downloads) AS highest
                  FROM {READINGS} WHERE downloads IS NOT NULL AND {IS_REPORTED} GROUP BY ALL)
            GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted_rows(approx_download_consensus(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for (*_, collector_count, median, max_downloads, is_suspect), (*_, values) in zip(
        estimates, exact
    ):
        median_index = (len(values) - 1) // 2
        assert (collector_count, max_downloads) == (len(values), values[-1])
        assert median in values[max(median_index - 1, 0) : median_index + 2]
        assert is_suspect == (max_downloads > max(2 * median, 0))


def test_activation_quantiles(spark, data_dir):
    delays = dict(
        query(
            data_dir,
            f"""SELECT reg_platform, list_sort(list(first_linked_at - created_at))
                FROM {DATED_USERS}
                JOIN (SELECT user_id, min(linked_at) AS first_linked_at FROM user_devices
                      WHERE linked_at BETWEEN 0 AND 2147483647 GROUP BY ALL) ON user_id = uuid
                WHERE reg_platform IS NOT NULL AND reg_day IS NOT NULL GROUP BY ALL""",
        )
    )
    estimates = sorted_rows(approx_activation_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (c, len(d)) for c, d in delays.items()
    )
    for channel, row_count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays[channel], value) + 1
            max_rank = bisect_right(delays[channel], value)
            rank_tolerance = 0.005 * row_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * row_count
                <= max_rank + rank_tolerance
            )


def test_heavy_hitter_accounts(spark, data_dir):
    counts_sql = "SELECT user_id, count(*) FROM user_devices WHERE user_id IS NOT NULL GROUP BY ALL"
    assert_heavy_hitters(
        collect_rows(approx_heavy_accounts(spark, data_dir)),
        dict(query(data_dir, counts_sql)),
    )


def test_finds_heavy_hitters_across_partitions_exceeding_sketch_capacity(spark):
    user_id_expr = """CASE WHEN id % 3 = 0 THEN 'guest' WHEN id % 498 = 1 THEN ''
                      WHEN id % 1101 = 2 THEN 'light' ELSE string(id) END AS user_id"""
    devices_df = spark.range(400_000, numPartitions=7).selectExpr(user_id_expr)
    heavy_hitters = collect_rows(find_heavy_hitters(devices_df))
    assert {row[0] for row in heavy_hitters} == {"guest", ""}
    assert_heavy_hitters(
        heavy_hitters, dict(collect_rows(devices_df.groupBy("user_id").count()))
    )


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    required_ids = {
        user_id
        for user_id, row_count in exact_counts.items()
        if row_count >= 0.002 * total
    }
    assert required_ids <= {row[0] for row in heavy_hitters}
    for user_id, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert exact_counts[user_id] >= 0.001 * total
        assert abs(estimate - exact_counts[user_id]) <= 0.001 * total
