"""Validation of the account extract before it is used for reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.defaults import REPORT_DATE
from daymark.functions.days import epoch_day
from daymark.operators.joins import lookup_join
from daymark.sinks.results import CLEAN, write_clean_and_quarantine
from daymark.sinks.workspace import new_work_folder
from daymark.sources.tables import USERS, read_table


def with_problems(users: DataFrame, as_of: date) -> DataFrame:
    """Add ``problems``: the comma-separated names of all failed checks, or an empty string.

    Only duplicate uuids are joined back, so the lookup table is usually small enough to broadcast.
    """
    duplicate_uuids = (
        users.where("uuid != ''")
        .groupBy("uuid")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    reg_day = epoch_day("created_at")
    checks = {
        "no_uuid": F.expr("coalesce(uuid, '') = ''"),
        "repeated_uuid": F.expr("id > first_id"),
        "no_provider": F.expr("coalesce(reg_platform, '') = ''"),
        "bad_time": reg_day.isNull(),
        "future": reg_day > as_of,
        "no_status": F.expr("status IS NULL"),
        "no_contact": F.expr("coalesce(mobile, '') = '' AND coalesce(email, '') = ''"),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    return (
        lookup_join(users, duplicate_uuids, "uuid", "left")
        .withColumn("problems", failed_checks)
        .drop("first_id")
    )


def validate_accounts(users: DataFrame, as_of: date, folder: str) -> DataFrame:
    """Write each full row to the clean or quarantine table and return its validation result."""
    written_df = write_clean_and_quarantine(
        with_problems(users, as_of), F.expr("problems = ''"), folder
    )
    return written_df.select(
        "id", (F.col("table") == CLEAN).alias("accepted"), "problems"
    )


def users_quarantine(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Split the accounts into accepted and quarantined rows, listing every failed check."""
    users = read_table(spark, data_dir, USERS)
    return validate_accounts(
        users, as_of, output or new_work_folder(spark, "screened_accounts")
    )
