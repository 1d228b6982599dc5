"""Engagement and retention metrics for the accounts included in the report.

Per-platform metrics cover active accounts, matching the platform section; closed accounts and
unmatched ``user_id`` values are excluded. Cohort metrics cover all provisioned accounts, matching
the corresponding report section.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.accounts.registrations import read_registrations, select_registrations
from daymark.defaults import (
    ALL_TYPES,
    COUNTED_TYPES,
    PROVIDERS,
    REPORT_DATE,
    SERVICE_START,
)
from daymark.functions.contacts import is_active
from daymark.functions.days import epoch_day
from daymark.functions.platforms import is_counted
from daymark.operators.joins import lookup_join
from daymark.operators.series import (
    daily_window,
    fill_missing_days,
    compute_activity_gaps,
    rolling_distinct,
)
from daymark.sinks.results import stage
from daymark.sources.tables import DEVICES, USERS, read_table


def count_active_accounts(
    users: DataFrame,
    devices: DataFrame,
    first: date,
    last: date,
    window_days: Sequence[int] = (1, 7, 28),
    device_types: Collection[int] = COUNTED_TYPES,
) -> DataFrame:
    """Count the accounts that signed in during the last n days for each date, as ``active_<n>d``.

    Returns one time series per device type with a sign-in on or before ``last``, plus an overall
    series across all types.
    """
    days_by_column = {f"active_{days}d": days for days in window_days}
    sign_ins = _add_overall_rows(
        _filter_active_accounts(
            _select_sign_in_days(devices, last, device_types), users
        )
    )
    rolling_counts = rolling_distinct(
        sign_ins, ["device_type"], "user_id", first, last, days_by_column
    )
    return rolling_counts.select(
        F.col("day").alias("as_of"), "device_type", *days_by_column
    )


def compute_weekly_flows(
    users: DataFrame,
    devices: DataFrame,
    first: date,
    last: date,
    device_types: Collection[int] = COUNTED_TYPES,
) -> DataFrame:
    """Break down weekly ``active`` accounts by prior activity, per device type and overall.

    An account is ``new`` in its first week, ``retained`` if it was also active the previous week,
    and ``returned`` otherwise. ``lapsed`` counts accounts active in the previous week but not the
    current one. The change in ``active`` therefore equals ``new + returned - lapsed``.
    """
    first_week_start = first - timedelta(days=first.weekday())
    prev_week_start = first_week_start - timedelta(weeks=1)
    weekly_sign_ins = _select_sign_in_days(devices, last, device_types).withColumn(
        "day", F.trunc("day", "week")
    )
    weekly_counts = (
        compute_activity_gaps(
            _add_overall_rows(_filter_active_accounts(weekly_sign_ins, users)),
            ["device_type", "user_id"],
        )
        .where(F.col("day") >= prev_week_start)
        .groupBy("device_type", "day")
        .agg(
            F.expr("count(*) AS active"),
            F.expr("count_if(days_since IS NULL) AS new"),
            F.expr("count_if(days_since = 7) AS retained"),
            F.expr("count_if(days_since > 7) AS returned"),
        )
    )
    return (
        fill_missing_days(weekly_counts, ["device_type"], prev_week_start, last)
        .where("weekday(day) = 0")
        .withColumn(
            "lapsed",
            F.lag("active").over(daily_window(["device_type"])) - F.col("retained"),
        )
        .where(F.col("day") >= first_week_start)
        .withColumnRenamed("day", "week")
    )


def compute_retention_by_cohort(
    users: DataFrame,
    devices: DataFrame,
    first: date,
    last: date,
    providers: Sequence[str] = PROVIDERS,
    device_types: Collection[int] = COUNTED_TYPES,
) -> DataFrame:
    """Count ``active`` accounts per provider, weekly cohort and week since registration.

    An account's cohort is the week of its first registration with the provider, if that date is in
    range. ``week_no`` runs from 0 (the cohort week) through the week of ``last``. Both sides are
    reduced to one row per account and week before the join.
    """
    cohort_cols = ["reg_platform", "cohort_week"]
    accounts = (
        select_registrations(users, providers)
        .where("uuid IS NOT NULL")
        .groupBy("uuid", "reg_platform")
        .agg(F.min("day").alias("day"))
        .where(F.col("day").between(first, last))
        .withColumn("cohort_week", F.trunc("day", "week"))
    )
    active_weeks = (
        _select_sign_in_days(devices, last, device_types)
        .selectExpr("user_id AS uuid", "trunc(day, 'week') AS week")
        .distinct()
    )
    active_counts = (
        accounts.join(active_weeks, "uuid")
        .groupBy(
            *cohort_cols, F.expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(F.count("*").alias("active"))
    )
    week_no_expr = f"explode(sequence(0, int(datediff(DATE '{last}', cohort_week) div 7))) AS week_no"
    return (
        accounts.groupBy(*cohort_cols)
        .agg(F.count("*").alias("accounts"))
        .selectExpr("*", week_no_expr)
        .join(active_counts, [*cohort_cols, "week_no"], "left")
        .fillna(0, "active")
        .withColumn("share", F.expr("active / accounts"))
    )


def platform_active_accounts(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    last: date = REPORT_DATE,
) -> DataFrame:
    """Report 1-, 7- and 28-day active accounts per platform for each date in the range."""
    users = read_table(spark, data_dir, USERS, ["uuid", "status"])
    return count_active_accounts(
        users, read_table(spark, data_dir, DEVICES), first, last
    )


def weekly_growth_accounting(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    last: date = REPORT_DATE,
) -> DataFrame:
    """Break down the weekly change in active accounts into new, returned and lapsed accounts."""
    users = read_table(spark, data_dir, USERS, ["uuid", "status"])
    return compute_weekly_flows(
        users, read_table(spark, data_dir, DEVICES), first, last
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    last: date = REPORT_DATE,
) -> DataFrame:
    """Report week-by-week sign-in retention for weekly cohorts of provisioned accounts."""
    users = read_registrations(spark, data_dir)
    devices = read_table(spark, data_dir, DEVICES)
    return compute_retention_by_cohort(users, devices, first, last)


def _select_sign_in_days(
    devices: DataFrame, last: date, device_types: Collection[int]
) -> DataFrame:
    return (
        devices.where(is_counted(device_types) & F.col("user_id").isNotNull())
        .select("device_type", "user_id", epoch_day("linked_at").alias("day"))
        .where(F.col("day") <= last)
    )


def _filter_active_accounts(sign_ins: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct sign-ins of active accounts.

    Deduplicating before the join reduces skew from high-volume guest accounts.
    """
    active_user_ids = users.where(is_active()).selectExpr("uuid AS user_id").distinct()
    return stage(
        lookup_join(sign_ins.distinct(), active_user_ids, "user_id", "semi"),
        "active_days",
    )


def _add_overall_rows(sign_ins: DataFrame) -> DataFrame:
    return sign_ins.withColumn(
        "device_type", F.expr(f"explode(array(device_type, {ALL_TYPES}))")
    )
