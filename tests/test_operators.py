"""Tests for the general-purpose operators against brute-force reference implementations."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from daymark.operators.figures import with_total
from daymark.operators.joins import lookup_join, drop_singleton_keys
from daymark.operators.series import (
    build_date_spine,
    forward_fill,
    cumulative_distinct,
    daily_distinct,
    rolling_distinct,
)
from daymark.operators.tally import ObservedMetrics
from tests.tables import make_df, sorted_rows

FIRST, LAST = date(2024, 3, 5), date(2024, 3, 15)
DAYS = [FIRST + timedelta(days=n) for n in range(11)]
ACTIVITY_SCHEMA = "team string, key int, day date"


@pytest.fixture(scope="module")
def sightings():
    rng = random.Random(3)
    days = [
        None,
        *(FIRST + timedelta(days=n) for n in range(-12, 16) if n not in (0, 4, 5)),
    ]
    keys = [None, 0, 0, 0, *range(25)]
    rows = [(rng.choice("ab"), rng.choice(keys), rng.choice(days)) for _ in range(300)]
    return [
        *rows,
        ("undated", 1, None),
        ("future", 1, date(2030, 1, 1)),
        ("keyless", None, LAST),
    ]


def count_distinct_keys_in_window(rows, team, end_date, window_days):
    """Count a team's distinct non-null keys in the ``window_days`` days ending on ``end_date``."""
    keys = {
        k
        for t, k, day in rows
        if t == team and day and 0 <= (end_date - day).days < window_days
    }
    return len(keys - {None})


def compute_brute_force_series(rows, *window_sizes):
    teams = sorted({team for team, _, _ in rows})
    return [
        (
            t,
            day,
            *(count_distinct_keys_in_window(rows, t, day, n) for n in window_sizes),
        )
        for t in teams
        for day in DAYS
    ]


def test_daily_distinct(spark, sightings):
    series_df = daily_distinct(
        make_df(spark, ACTIVITY_SCHEMA, sightings), ["team"], "key", FIRST, LAST
    )
    assert sorted_rows(series_df) == compute_brute_force_series(sightings, 1)


def test_cumulative_distinct(spark, sightings):
    series_df = cumulative_distinct(
        make_df(spark, ACTIVITY_SCHEMA, sightings), ["team"], "key", FIRST, LAST
    )
    assert sorted_rows(series_df) == compute_brute_force_series(sightings, 10_000)


def test_rolling_distinct(spark, sightings):
    activity_df = make_df(spark, ACTIVITY_SCHEMA, sightings)
    window_sizes = {"one": 1, "three": 3, "nine": 9}
    series_df = rolling_distinct(
        activity_df, ["team"], "key", FIRST, LAST, window_sizes
    )
    assert sorted_rows(series_df) == compute_brute_force_series(sightings, 1, 3, 9)


def test_forward_fill_fills_only_interior_gaps(spark):
    series_df = make_df(
        spark,
        ACTIVITY_SCHEMA,
        [("a", 5, DAYS[3]), ("a", 7, DAYS[6]), ("b", 1, DAYS[0])],
    )
    assert sorted_rows(forward_fill(series_df, ["team"])) == [
        ("a", 5, DAYS[3], False),
        ("a", 5, DAYS[4], True),
        ("a", 5, DAYS[5], True),
        ("a", 7, DAYS[6], False),
        ("b", 1, DAYS[0], False),
    ]


def test_date_spine_rejects_start_after_end(spark):
    with pytest.raises(ValueError, match="after its end"):
        build_date_spine(spark, LAST, FIRST)


def test_total_row_is_distinct_from_group_named_total(spark):
    metrics_df = make_df(spark, "label string, n long", [("Total", 1), ("x", 2)])
    expected = [("Total", False, 1), ("Total", True, 3), ("x", False, 2)]
    assert sorted_rows(with_total(metrics_df, "label")) == expected


def test_total_is_null_for_date_without_rows(spark):
    metrics_df = make_df(spark, "day date, label int, n long", [(DAYS[0], 7, 2)])
    totals_df = with_total(
        metrics_df, "label", -1, per=build_date_spine(spark, DAYS[0], DAYS[1])
    )
    expected = [
        (DAYS[0], -1, True, 2),
        (DAYS[0], 7, False, 2),
        (DAYS[1], -1, True, None),
    ]
    assert sorted_rows(totals_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = make_df(
        spark, "key string, n int", [("a", 1), ("a", 2), ("", 3), (None, 4), ("b", 5)]
    )
    lookup_df = make_df(
        spark, "key string, m int", [("a", 1), ("", 2), (None, 3), ("c", 4)]
    )
    assert sorted_rows(lookup_join(df, lookup_df, "key", how)) == sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_drop_singleton_keys_keeps_all_rows_with_duplicate_keys(spark):
    df = make_df(spark, "key string, n int", [("a", 1), ("a", 1), ("a", 2), ("b", 3)])
    assert sorted_rows(drop_singleton_keys(df, "key")) == [("a", 1), ("a", 1), ("a", 2)]


@pytest.mark.parametrize("later_filter", ["id >= 0", "id < 0"])
def test_observed_metrics_are_recorded_even_if_all_rows_are_filtered_out(
    spark, later_filter
):
    metrics = ObservedMetrics()
    observed_df = metrics.watch(spark.range(10), F.count("*").alias("rows"))
    observed_df.where(later_filter).groupBy(F.col("id") * 2).count().collect()
    assert metrics.result() == {"rows": 10}
