"""The projection of the accounts table shared by all registration metrics."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.days import epoch_day
from daymark.sources.tables import USERS, read_table


def matches_providers(providers: Collection[str] | None) -> Column:
    """Match the sign-up channel exactly against ``providers``. None matches any non-null value."""
    channel = F.col("reg_platform")
    return channel.isNotNull() if providers is None else channel.isin(list(providers))


def select_registrations(
    users: DataFrame,
    providers: Collection[str] | None,
    utc_offset: timedelta = timedelta(0),
) -> DataFrame:
    """Select ``reg_platform``, ``uuid`` and ``day`` for ``providers``, regardless of status."""
    return users.where(matches_providers(providers)).select(
        "reg_platform", "uuid", epoch_day("created_at", utc_offset).alias("day")
    )


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts table and validate the columns required by ``select_registrations``."""
    return read_table(spark, data_dir, USERS, ["uuid", "reg_platform", "created_at"])
