"""Operators for gap-filled daily time series.

Each operator aggregates its input to one row per group and day before applying a window, so window
partitions are bounded by the number of days regardless of group size. The date column is ``day``.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, date_col: str = "day"
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date``, inclusive."""
    _validate_date_range(start_date, end_date)
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.selectExpr(f"date_add(DATE '{start_date}', int(id)) AS {date_col}")


def daily_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``group_cols`` and ordered by day."""
    return Window.partitionBy(*group_cols).orderBy("day")


def forward_fill(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Forward-fill gaps within each group's series, flagging the added rows as ``carried``."""
    return _expand_to_daily_rows(df, group_cols, F.col("day"), F.col("day"))


def fill_missing_days(
    df: DataFrame,
    group_cols: Sequence[str],
    start_date: date,
    end_date: date,
    filler: int | None = 0,
) -> DataFrame:
    """Return a row for every group and day in the range, using ``filler`` for missing days.

    ``df`` must have at most one row per group and day, and none outside the range.
    """
    _validate_date_range(start_date, end_date)
    value_cols = [name for name in df.columns if name not in (*group_cols, "day")]
    filled_cols = [
        F.when(F.col("carried"), filler).otherwise(F.col(c)).alias(c)
        for c in value_cols
    ]
    return _expand_to_daily_rows(
        df, group_cols, F.lit(start_date), F.lit(end_date)
    ).select(*group_cols, "day", *filled_cols)


def daily_distinct(
    df: DataFrame, group_cols: Sequence[str], key: str, start_date: date, end_date: date
) -> DataFrame:
    """Return the distinct key ``count`` for every group and day in the range."""
    counts = (
        _nullify_out_of_range(df, group_cols, key, start_date, end_date)
        .groupBy(*group_cols, "day")
        .agg(F.count_distinct(key).alias("count"))
    )
    return fill_missing_days(counts, group_cols, start_date, end_date)


def cumulative_distinct(
    df: DataFrame, group_cols: Sequence[str], key: str, start_date: date, end_date: date
) -> DataFrame:
    """Return the cumulative distinct key ``count`` for every group and day in the range.

    A key is counted once, on its first day, so the cost does not depend on the number of days.
    """
    first_seen = df.groupBy(*group_cols, key).agg(F.min("day").alias("seen"))
    seen_by_end = F.col("seen") <= end_date
    new_key_counts = first_seen.groupBy(
        *group_cols,
        F.greatest(F.when(seen_by_end, F.col("seen")), F.lit(start_date)).alias("day"),
    ).agg(F.count(F.when(seen_by_end, F.col(key))).alias("count"))
    return fill_missing_days(
        new_key_counts, group_cols, start_date, end_date
    ).withColumn("count", F.sum("count").over(daily_window(group_cols)))


def compute_activity_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's active days, with ``days_since`` the previous and ``days_until`` the next.

    Each key's days are collected into a set, whose size is bounded by the number of days rather
    than rows. This takes one shuffle, whereas deduplicating before a window takes two.
    """
    return (
        df.groupBy(*keys)
        .agg(F.sort_array(F.collect_set("day")).alias("days"))
        .selectExpr("*", "posexplode(days) AS (at, day)")
        .selectExpr(
            *keys,
            "day",
            "datediff(day, get(days, at - 1)) AS days_since",
            "datediff(get(days, at + 1), day) AS days_until",
        )
    )


def rolling_distinct(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    start_date: date,
    end_date: date,
    window_sizes: Mapping[str, int],
) -> DataFrame:
    """Count distinct keys over trailing n-day windows per group and day, one column per window.

    Each occurrence of a key counts until it leaves the window or the key occurs again. It emits +1
    on its own day and -1 on that later day, and the counts are running sums of these deltas. This
    avoids exploding each row across all the days it covers.
    """
    max_window_size = max(window_sizes.values())
    lookback_start = start_date - timedelta(days=max_window_size - 1)
    keys_per_gap = (
        compute_activity_gaps(
            _nullify_out_of_range(df, group_cols, key, lookback_start, end_date),
            [*group_cols, key],
        )
        .withColumn("gap", F.least("days_until", F.lit(max_window_size)))
        .groupBy(*group_cols, "day", "gap")
        .agg(F.count(key).alias("keys"))
    )
    delta_expr = (
        "stack(2, day, keys, date_add(day, least(gap, span)), -keys) AS (day, change)"
    )
    deltas = (
        keys_per_gap.withColumn(
            "span", F.explode(F.lit(sorted(set(window_sizes.values()))))
        )
        .selectExpr(*group_cols, "span", delta_expr)
        .where(F.col("day") <= end_date)
        .groupBy(*group_cols, "day")
        .agg(
            *(
                F.expr(f"sum(if(span = {n}, change, 0)) AS {name}")
                for name, n in window_sizes.items()
            )
        )
    )
    return (
        fill_missing_days(deltas, group_cols, lookback_start, end_date)
        .withColumns(
            {name: F.sum(name).over(daily_window(group_cols)) for name in window_sizes}
        )
        .where(F.col("day") >= start_date)
    )


def _nullify_out_of_range(
    df: DataFrame, group_cols: Sequence[str], key: str, start_date: date, end_date: date
) -> DataFrame:
    """Null the key of out-of-range rows and move them to ``start_date`` to preserve their group."""
    in_range = F.col("day").between(start_date, end_date)
    return df.select(
        *group_cols,
        F.when(in_range, F.col(key)).alias(key),
        F.when(in_range, F.col("day")).otherwise(start_date).alias("day"),
    )


def _expand_to_daily_rows(
    df: DataFrame, group_cols: Sequence[str], start_date: Column, end_date: Column
) -> DataFrame:
    """Repeat each row daily until its group's next row, extending both ends to the range bounds."""
    window = daily_window(group_cols)
    fill_start = F.when(F.lag("day").over(window).isNull(), start_date).otherwise(
        F.col("day")
    )
    fill_end = F.coalesce(F.date_sub(F.lead("day").over(window), 1), end_date)
    return (
        df.withColumn(
            "_days", F.sequence(F.unix_date(fill_start), F.unix_date(fill_end))
        )
        .selectExpr("*", "explode(_days) AS _day")
        .withColumns(
            {
                "carried": F.expr("_day != unix_date(day)"),
                "day": F.date_from_unix_date("_day"),
            }
        )
        .drop("_days", "_day")
    )


def _validate_date_range(start_date: date, end_date: date) -> None:
    if start_date > end_date:
        raise ValueError(
            f"the range of days starts on {start_date}, after its end on {end_date}"
        )
