"""Registration trends: weekly and monthly growth, rolling counts and anomaly detection."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.accounts.registrations import read_registrations, select_registrations
from daymark.defaults import PROVIDERS, REPORT_DATE, SERVICE_START
from daymark.functions.days import ONE_DAY
from daymark.operators.figures import with_growth
from daymark.operators.series import daily_window, daily_distinct, rolling_distinct

BASELINE_DAYS = 28
FIRST_DAY_WITH_BASELINE = SERVICE_START + timedelta(days=BASELINE_DAYS)


def compute_period_growth(
    users: DataFrame, first: date, last: date, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Compute period-over-period growth in distinct accounts by week and month.

    Every period that overlaps the date range is included. Registration dates are truncated to the
    start of their period so that the daily distinct count can be reused.
    """
    prev_month_start = (first.replace(day=1) - ONE_DAY).replace(day=1)
    group_cols = ["grain", "reg_platform"]
    registrations = (
        select_registrations(users, providers)
        .withColumn("day", F.when(F.col("day") <= last, F.col("day")))
        .selectExpr(
            "reg_platform",
            "uuid",
            "stack(2, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) AS (grain, day)",
        )
    )
    period_counts = (
        daily_distinct(registrations, group_cols, "uuid", prev_month_start, last)
        .where("day = trunc(day, grain)")
        .select(
            "grain",
            F.col("day").alias("period_start"),
            "reg_platform",
            F.lag("count").over(daily_window(group_cols)).alias("prev"),
            F.col("count").alias("curr"),
        )
    )
    return with_growth(
        period_counts.where(f"period_start >= trunc(DATE '{first}', grain)")
    )


def count_rolling_accounts(
    users: DataFrame, first: date, last: date, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct accounts over the last n days per date and channel, as ``accounts_<n>d``."""
    days_by_column = {f"accounts_{days}d": days for days in window_days}
    rolling_counts = rolling_distinct(
        select_registrations(users, None),
        ["reg_platform"],
        "uuid",
        first,
        last,
        days_by_column,
    )
    return rolling_counts.select(
        F.col("day").alias("as_of"), "reg_platform", *days_by_column
    )


def detect_anomalies(
    users: DataFrame,
    first: date,
    last: date,
    providers: Sequence[str] = PROVIDERS,
    baseline_days: int = BASELINE_DAYS,
    tolerance: float = 5,
) -> DataFrame:
    """Classify each provider's daily registration count as a spike, a dip or normal.

    ``baseline`` is the median of the preceding days and ``spread`` is their median absolute
    deviation (MAD), so both are robust to earlier outliers. A count is anomalous if it deviates
    from the baseline by more than ``tolerance * max(spread, 1)``.
    """
    start = first - timedelta(days=baseline_days)
    daily_counts = daily_distinct(
        select_registrations(users, providers), ["reg_platform"], "uuid", start, last
    )
    baseline_window = daily_window(["reg_platform"]).rowsBetween(-baseline_days, -1)
    threshold_expr = f"{float(tolerance)} * greatest(spread, 1)"
    return (
        daily_counts.withColumn(
            "earlier", F.collect_list("count").over(baseline_window)
        )
        .where(F.col("day") >= first)
        .withColumn("baseline", _median("earlier"))
        .withColumn("distances", F.expr("transform(earlier, n -> abs(n - baseline))"))
        .withColumn("spread", _median("distances"))
        .selectExpr(
            "day AS reg_day",
            "reg_platform",
            "count AS accounts",
            "baseline",
            "spread",
            f"""CASE WHEN count - baseline > {threshold_expr} THEN 'spike'
                     WHEN baseline - count > {threshold_expr} THEN 'dip'
                     ELSE 'normal' END AS verdict""",
        )
    )


def registrations_period_growth(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    last: date = REPORT_DATE,
    providers: Sequence[str] = PROVIDERS,
) -> DataFrame:
    """Report week-over-week and month-over-month registration growth per provider."""
    return compute_period_growth(
        read_registrations(spark, data_dir), first, last, providers
    )


def registrations_rolling(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    last: date = REPORT_DATE,
) -> DataFrame:
    """Count distinct accounts registered in the trailing 1, 7 and 28 days, per channel and date."""
    return count_rolling_accounts(read_registrations(spark, data_dir), first, last)


def registration_anomalies(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY_WITH_BASELINE,
    last: date = REPORT_DATE,
    providers: Sequence[str] = PROVIDERS,
) -> DataFrame:
    """Flag days on which a provider's registrations spike or dip."""
    return detect_anomalies(read_registrations(spark, data_dir), first, last, providers)


def _median(array_col: str) -> Column:
    sorted_expr = f"sort_array({array_col})"
    return F.expr(
        f"({sorted_expr}[(size({array_col}) - 1) div 2] + {sorted_expr}[size({array_col}) div 2]) / 2"
    )
