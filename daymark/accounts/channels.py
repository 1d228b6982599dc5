"""Accounts that registered through more than one sign-up channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.accounts.registrations import matches_providers, read_registrations
from daymark.functions.days import SECONDS_PER_DAY, is_valid_time
from daymark.operators.joins import lookup_join, drop_singleton_keys
from daymark.sinks.results import stage


def compute_channel_switches(users: DataFrame) -> DataFrame:
    """Compute the account count and mean gap in days for each (first, later) channel pair.

    An account's entry time for a channel is its earliest valid timestamp in that channel. The
    earliest channel, with ties broken by name, is paired with each of the account's other channels.
    Nearly all accounts have a single row and are filtered out before any wide rows are shuffled.
    """
    registrations = users.where(
        matches_providers(None)
        & is_valid_time("created_at")
        & F.col("uuid").isNotNull()
    )
    channel_entries = stage(
        drop_singleton_keys(registrations, "uuid")
        .groupBy("uuid", F.col("reg_platform").alias("later_channel"))
        .agg(F.min("created_at").alias("entered_at")),
        "channel_entries",
    )
    first_entries = channel_entries.groupBy("uuid").agg(
        F.expr("min(struct(entered_at, later_channel AS channel)) AS first")
    )
    mean_days_expr = (
        f"avg(entered_at - first.entered_at) / {SECONDS_PER_DAY} AS mean_days"
    )
    return (
        lookup_join(channel_entries, first_entries, "uuid")
        .where("later_channel != first.channel")
        .groupBy(F.col("first.channel").alias("first_channel"), "later_channel")
        .agg(F.count("*").alias("accounts"), F.expr(mean_days_expr))
    )


def channel_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts that re-register through another channel and are double-counted in totals."""
    return compute_channel_switches(read_registrations(spark, data_dir))
