"""Least-squares forecasts. Each fit has a closed form, so all series are fitted by aggregation."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.accounts.registrations import read_registrations, select_registrations
from daymark.defaults import REPORT_DATE, SERVICE_START, UNREPORTED_PLATFORMS
from daymark.downloads.readings import (
    select_counter_rows,
    compute_daily_max,
    is_reported,
)
from daymark.functions.days import ONE_DAY, start_of_day
from daymark.operators.series import daily_distinct
from daymark.sources.tables import SNAPSHOTS, read_table

WEEK = 7


def forecast_registrations(
    users: DataFrame, first: date, last: date, horizon_days: int
) -> DataFrame:
    """Fit on ``first`` through ``last`` and forecast each channel's daily registrations."""
    return _extrapolate(_daily_accounts(users, first, last), first, last, horizon_days)


def forecast_errors(
    users: DataFrame, first: date, last: date, held_out_days: int
) -> DataFrame:
    """Backtest each channel's forecast on a holdout period at the end of the date range.

    ``naive_error`` is the mean absolute error of a seasonal naive baseline that repeats the last
    training week. A channel's forecast is worth using if its ``model_error`` is lower.
    """
    training_end = last - timedelta(days=held_out_days)
    series = _daily_accounts(users, first, last)
    training_day = F.when(F.col("day") <= training_end, F.col("day"))
    weekday_window = Window.partitionBy("reg_platform", F.weekday("day"))
    actuals = series.select(
        "reg_platform",
        F.col("day").alias("forecast_day"),
        "count",
        F.max_by("count", training_day).over(weekday_window).alias("naive"),
    )
    return (
        _extrapolate(series, first, training_end, held_out_days)
        .join(actuals, ["reg_platform", "forecast_day"])
        .groupBy("reg_platform")
        .agg(
            F.expr("sum(count) AS accounts"),
            F.expr("sum(forecast) AS forecast"),
            F.expr("avg(abs(forecast - count)) AS model_error"),
            F.expr("avg(abs(naive - count)) AS naive_error"),
        )
    )


def forecast_downloads(
    snapshots: DataFrame,
    as_of: date,
    horizon_days: int,
    min_points: int = WEEK,
    excluded_platforms: Sequence[str] = UNREPORTED_PLATFORMS,
) -> DataFrame:
    """Extrapolate each platform's daily maxima linearly to ``horizon_days`` after ``as_of``."""
    history = snapshots.where(F.col("modified_at") < start_of_day(as_of + ONE_DAY))
    return (
        compute_daily_max(select_counter_rows(history))
        .where(is_reported(excluded_platforms))
        .withColumn("x", F.datediff("day", F.lit(as_of + timedelta(days=horizon_days))))
        .groupBy("platform")
        .agg(
            F.expr("count(downloads) AS points"),
            F.expr("regr_slope(downloads, x) AS daily_gain"),
            F.expr("regr_intercept(downloads, x) AS forecast"),
        )
        .where(F.col("points") >= min_points)
    )


def registrations_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    as_of: date = REPORT_DATE,
    horizon_days: int = 2 * WEEK,
) -> DataFrame:
    """Forecast registrations per channel from the trend and weekly seasonality of complete days."""
    users = read_registrations(spark, data_dir)
    return forecast_registrations(users, first, as_of - ONE_DAY, horizon_days)


def registrations_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    as_of: date = REPORT_DATE,
    held_out_days: int = 2 * WEEK,
) -> DataFrame:
    """Evaluate each channel's registration forecast on a holdout set of recent days."""
    users = read_registrations(spark, data_dir)
    return forecast_errors(users, first, as_of - ONE_DAY, held_out_days)


def downloads_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    horizon_days: int = WEEK,
) -> DataFrame:
    """Forecast each platform's download counter from its historical trend."""
    return forecast_downloads(
        read_table(spark, data_dir, SNAPSHOTS), as_of, horizon_days
    )


def _daily_accounts(users: DataFrame, first: date, last: date) -> DataFrame:
    registrations = select_registrations(users, None).where(
        F.col("day").between(first, last)
    )
    return daily_distinct(registrations, ["reg_platform"], "uuid", first, last)


def _extrapolate(
    series: DataFrame, first: date, last: date, horizon_days: int
) -> DataFrame:
    """Forecast each channel with one slope and per-weekday intercepts, fitted through ``last``.

    The slope is the pooled within-weekday slope, and each weekday's regression line passes through
    that weekday's mean.
    """
    if (last - first).days < WEEK:
        raise ValueError(
            "a trend and seven weekday levels need at least eight training days"
        )
    channel_window = Window.partitionBy("reg_platform")
    weekday_stats = (
        series.withColumn("x", F.datediff("day", F.lit(last)))
        .where("x <= 0")
        .groupBy("reg_platform", F.weekday("day"))
        .agg(
            F.expr("max(x) AS last_x"),
            F.expr("avg(x) AS mean_x"),
            F.expr("avg(count) AS mean_y"),
            F.expr("regr_sxy(count, x) AS sxy"),
            F.expr("regr_sxx(count, x) AS sxx"),
        )
        .withColumn(
            "daily_trend",
            F.sum("sxy").over(channel_window) / F.sum("sxx").over(channel_window),
        )
    )
    return (
        weekday_stats.selectExpr(
            "*", f"explode(sequence(last_x, {horizon_days:d}, {WEEK})) AS x"
        )
        .where("x > 0")
        .selectExpr(
            "reg_platform",
            f"date_add(DATE '{last}', x) AS forecast_day",
            "mean_y + daily_trend * (x - mean_x) AS forecast",
            "daily_trend",
        )
    )
