"""Turn aggregated metrics into report rows with totals, growth and row numbers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.defaults import TOTAL_LABEL
from daymark.functions.growth import growth_percent


def with_total(
    metrics: DataFrame,
    label_col: str,
    total_label: str | int = TOTAL_LABEL,
    per: DataFrame | None = None,
    add_up: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Append a row that sums the metrics across all labels, flagged by a new ``is_total`` column.

    The total sums the per-group values, so a user in two groups is counted twice. Empty input still
    produces a total row, with null metrics. If ``per`` is given, one total is added for each of its
    rows, such as each date of a calendar. ``metrics`` is evaluated once.
    """
    per = (
        metrics.sparkSession.range(1, numPartitions=1).drop("id")
        if per is None
        else per
    )
    metric_cols = [
        name for name in metrics.columns if name not in (label_col, *per.columns)
    ]
    return (
        metrics.selectExpr("*", "explode(array(false, true)) AS is_total")
        .unionByName(per.selectExpr("*", "true AS is_total"), allowMissingColumns=True)
        .withColumn(
            label_col,
            F.when(F.col("is_total"), total_label).otherwise(F.col(label_col)),
        )
        .groupBy(*per.columns, label_col, "is_total")
        .agg(*(add_up(name).alias(name) for name in metric_cols))
    )


def with_growth(metrics: DataFrame) -> DataFrame:
    """Add ``growth`` and ``growth_pct`` from the columns ``prev`` and ``curr``."""
    return metrics.withColumns(
        {"growth": F.expr("curr - prev"), "growth_pct": growth_percent("prev", "curr")}
    )


def number_rows(
    report: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Sort a report and prepend a one-based ``row_no`` column.

    Intended for final reports with one row per label, as each window partition runs in one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return report.select(row_number.alias("row_no"), "*").orderBy(
        *partition_by, "row_no"
    )
