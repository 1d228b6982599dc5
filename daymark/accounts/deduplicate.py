"""Deduplication of retried and repeated registrations to one row per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.days import is_valid_time
from daymark.sinks.results import save
from daymark.sinks.workspace import new_work_folder
from daymark.sources.tables import USERS, read_table


def get_latest_accounts(users: DataFrame) -> DataFrame:
    """Return each uuid's last inserted row, earliest valid timestamp, and row and channel counts.

    Unlike a ranking window, an aggregation reduces a skewed uuid before the shuffle. Full rows are
    shuffled once; the channel count uses only ``uuid`` and ``reg_platform``.
    """
    valid_created_at = F.when(is_valid_time("created_at"), F.col("created_at"))
    by_account = users.where("uuid IS NOT NULL").groupBy("uuid")
    latest_records = by_account.agg(
        F.expr("max_by(struct(id, reg_platform, status, mobile, email), id) AS latest"),
        F.min(valid_created_at).alias("first_created_at"),
        F.expr("count(*) AS row_count"),
    )
    channel_counts = by_account.agg(
        F.expr("count(DISTINCT reg_platform) AS channel_count")
    )
    return latest_records.join(channel_counts, "uuid").select(
        "uuid", "latest.*", "first_created_at", "row_count", "channel_count"
    )


def users_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an account table with one row per uuid."""
    accounts = get_latest_accounts(read_table(spark, data_dir, USERS))
    return save(accounts, output or new_work_folder(spark, "accounts"))
