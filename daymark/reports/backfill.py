"""Backfill report sections over a date range, with a single pass over each section's input."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.accounts.registrations import read_registrations, select_registrations
from daymark.audience.pairing import (
    join_account_platforms,
    explode_platforms,
    read_audience,
)
from daymark.defaults import (
    ALL_TYPES,
    COUNTED_TYPES,
    DOWNLOADS_ROW,
    HISTORY_START,
    PROVIDERS,
    REPORT_DATE,
    SERVICE_START,
    TOTAL_LABEL,
    UNREPORTED_PLATFORMS,
)
from daymark.downloads.readings import (
    select_counter_rows,
    compute_daily_max,
    is_reported,
    log_skipped,
)
from daymark.functions.days import ONE_DAY, epoch_day
from daymark.operators.figures import with_growth, with_total
from daymark.operators.series import (
    daily_window,
    build_date_spine,
    cumulative_distinct,
    daily_distinct,
)
from daymark.operators.tally import ObservedMetrics
from daymark.reports.downloads import read_counters
from daymark.sinks.history import filter_by_date_range
from daymark.sinks.tables import CommittedTable
from daymark.sinks.workspace import new_work_folder

log = logging.getLogger(__name__)


def registered_daily_by_date(
    users: DataFrame, first: date, last: date, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Count new accounts per date and provider, compared with the previous day."""
    registrations = select_registrations(users, providers)
    counts = daily_distinct(
        registrations, ["reg_platform"], "uuid", first - ONE_DAY, last
    )
    return _compare_day_over_day(counts, "reg_platform", TOTAL_LABEL, first, last)


def registered_until_by_date(
    users: DataFrame, first: date, last: date, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Count cumulative accounts per date and provider, compared with the previous day."""
    registrations = select_registrations(users, providers)
    counts = cumulative_distinct(
        registrations, ["reg_platform"], "uuid", first - ONE_DAY, last
    )
    return _compare_day_over_day(counts, "reg_platform", TOTAL_LABEL, first, last)


def platform_users_by_date(
    users: DataFrame,
    devices: DataFrame,
    first: date,
    last: date,
    types: Collection[int] = COUNTED_TYPES,
) -> DataFrame:
    """Count cumulative contacts per date and device type, compared with the previous day."""
    accounts = join_account_platforms(users, devices, types).withColumn(
        "day", epoch_day("created_at")
    )
    exploded = explode_platforms(accounts, types)
    counts = cumulative_distinct(
        exploded, ["device_type"], "contact", first - ONE_DAY, last
    )
    return _compare_day_over_day(counts, "device_type", ALL_TYPES, first, last)


def downloads_by_date(
    snapshots: DataFrame,
    first: date,
    last: date,
    row_name: str = DOWNLOADS_ROW,
    excluded: Sequence[str] = UNREPORTED_PLATFORMS,
    skip_metrics: ObservedMetrics | None = None,
) -> DataFrame:
    """Compare each date's maximum download counters with the previous day's, skipping bad records.

    A total that overflows 64 bits is null, so one extreme count does not fail the other dates.
    """
    snapshots_in_range = filter_by_date_range(snapshots, first - ONE_DAY, last)
    stack_prev_curr_expr = "stack(2, day, 0L, downloads, date_add(day, 1), downloads, 0L) AS (as_of, prev, curr)"
    metrics = (
        compute_daily_max(
            select_counter_rows(snapshots_in_range, row_name), skip_metrics
        )
        .where(is_reported(excluded))
        .selectExpr("platform", stack_prev_curr_expr)
        .where(F.col("as_of").between(first, last))
        .fillna(0)
    )
    dates = build_date_spine(snapshots.sparkSession, first, last, "as_of")
    return with_growth(with_total(metrics, "platform", per=dates, add_up=F.try_sum))


def overwrite_date_range(
    df: DataFrame, first: date, last: date, folder: str
) -> DataFrame:
    """Overwrite a date range in a report history table and read that range back."""
    table = CommittedTable(df.sparkSession, folder, df.schema.toNullable())
    in_range = F.col("as_of").between(first, last)
    table.replace(table.read().where(~in_range).unionByName(df).hint("rebalance"))
    return table.read().where(in_range)


def registered_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    last: date = REPORT_DATE,
    output: str | None = None,
    providers: Sequence[str] = PROVIDERS,
) -> DataFrame:
    """Backfill the daily registrations history table for a date range."""
    df = registered_daily_by_date(
        read_registrations(spark, data_dir), first, last, providers
    )
    return overwrite_date_range(
        df, first, last, output or new_work_folder(spark, "registered_daily")
    )


def registered_until_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    last: date = REPORT_DATE,
    output: str | None = None,
    providers: Sequence[str] = PROVIDERS,
) -> DataFrame:
    """Backfill the provisioned accounts history table for a date range."""
    df = registered_until_by_date(
        read_registrations(spark, data_dir), first, last, providers
    )
    return overwrite_date_range(
        df, first, last, output or new_work_folder(spark, "registered_until")
    )


def platform_users_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    last: date = REPORT_DATE,
    output: str | None = None,
    types: Sequence[int] = COUNTED_TYPES,
) -> DataFrame:
    """Backfill the platform users history table for a date range."""
    df = platform_users_by_date(*read_audience(spark, data_dir), first, last, types)
    return overwrite_date_range(
        df, first, last, output or new_work_folder(spark, "platform_users")
    )


def downloads_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_START,
    last: date = REPORT_DATE,
    output: str | None = None,
    row_name: str = DOWNLOADS_ROW,
    excluded: Sequence[str] = UNREPORTED_PLATFORMS,
) -> DataFrame:
    """Backfill the downloads history table for a date range."""
    snapshots = read_counters(spark, data_dir)
    skip_metrics = ObservedMetrics()
    df = downloads_by_date(snapshots, first, last, row_name, excluded, skip_metrics)
    stored = overwrite_date_range(
        df, first, last, output or new_work_folder(spark, "downloads")
    )
    log_skipped(skip_metrics)
    has_overflow = F.expr(
        "count(*) > 1 AND bool_or(prev IS NULL OR curr IS NULL) AS is_unsummed"
    )
    for row in stored.groupBy("as_of").agg(has_overflow).where("is_unsummed").collect():
        log.warning(
            "the downloads total of %s exceeds 64 bits and is left empty", row.as_of
        )
    return stored


def _compare_day_over_day(
    counts: DataFrame, label_col: str, total_label: str | int, first: date, last: date
) -> DataFrame:
    """Compute day-over-day growth. ``counts`` must be gap-free from the day before ``first``."""
    metrics = counts.select(
        F.col("day").alias("as_of"),
        label_col,
        F.lag("count").over(daily_window([label_col])).alias("prev"),
        F.col("count").alias("curr"),
    ).where(F.col("as_of") >= first)
    dates = build_date_spine(counts.sparkSession, first, last, "as_of")
    return with_growth(with_total(metrics, label_col, total_label, per=dates)).drop(
        "is_total"
    )
