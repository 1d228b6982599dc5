"""Coverage checks that explain which records the users-per-platform section excludes or merges."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.audience.pairing import (
    join_account_platforms,
    explode_platforms,
    read_audience,
)
from daymark.defaults import COUNTED_TYPES, REPORT_DATE
from daymark.functions.contacts import SEPARATOR, contact_key, is_active
from daymark.functions.days import epoch_day
from daymark.functions.platforms import is_counted
from daymark.operators.joins import lookup_join, drop_singleton_keys
from daymark.sources.tables import DEVICES, REPORT_COLUMNS, USERS, read_table


def reconcile_sign_ins(
    users: DataFrame, devices: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Count all sign-ins by device type and first matching exclusion reason, if any."""
    accounts = users.groupBy(F.col("uuid").alias("user_id")).agg(
        F.bool_or(is_active().eqNullSafe(True)).alias("active")
    )
    outcome = (
        F.when(F.expr("user_id IS NULL"), "no_user_id")
        .when(F.expr("active IS NULL"), "unknown_user")
        .when(F.expr("NOT active"), "not_active")
        .when(is_counted(device_types), "counted")
        .otherwise("type_not_counted")
    )
    return (
        lookup_join(
            devices.groupBy("user_id", "device_type").count(),
            accounts,
            "user_id",
            "left",
        )
        .groupBy("device_type", outcome.alias("outcome"))
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(user_id) AS user_count"))
    )


def find_uncounted_accounts(
    users: DataFrame, devices: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Return active accounts that have no counted sign-in, with their number of other sign-ins."""
    accounts = (
        users.where(is_active())
        .where("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(
            F.expr("min(id) AS id"), F.expr("min_by(reg_platform, id) AS reg_platform")
        )
    )
    sign_ins = devices.groupBy(F.col("user_id").alias("uuid")).agg(
        F.count("*").alias("links"),
        F.bool_or(is_counted(device_types)).alias("counted"),
    )
    return (
        accounts.join(sign_ins, "uuid", "left")
        .where("counted IS NOT TRUE")
        .selectExpr("uuid", "id", "reg_platform", "coalesce(links, 0) AS other_links")
    )


def find_shared_contacts(users: DataFrame) -> DataFrame:
    """Return contact keys shared by multiple active accounts, which therefore count as one user.

    A ``pair_count`` above 1 means that different (mobile, email) pairs collide on the same contact
    key. For a given key, the mobile number alone is enough to distinguish these pairs.
    """
    accounts = (
        users.where(is_active())
        .where("uuid IS NOT NULL")
        .withColumn("contact", contact_key())
    )
    return (
        drop_singleton_keys(accounts, "contact")
        .groupBy("contact")
        .agg(
            F.expr("count(DISTINCT uuid) AS accounts"),
            F.expr("count(*) AS row_count"),
            F.expr("min(id) AS first_id"),
            F.expr("count(DISTINCT coalesce(mobile, '')) AS pair_count"),
        )
        .where("accounts > 1")
        .withColumn("is_blank", F.col("contact") == SEPARATOR)
    )


def growth_sources(
    users: DataFrame,
    devices: DataFrame,
    as_of: date,
    device_types: Collection[int] = COUNTED_TYPES,
) -> DataFrame:
    """Break down each platform's ``growth`` by its contacts' earliest valid registration date.

    The report section compares all contacts with those registered before ``as_of``. In addition to
    ``registered_today``, it therefore counts ``future_dated`` and ``undated`` contacts as new
    every day.
    """
    reg_day = epoch_day("created_at")
    platforms = F.col("platforms")
    conditions = {
        "earlier": reg_day < as_of,
        "by_today": reg_day <= as_of,
        "dated": reg_day.isNotNull(),
    }
    masks = (
        F.bit_or(F.when(cond, platforms).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    contacts = (
        join_account_platforms(users, devices, device_types)
        .groupBy("contact")
        .agg(F.bit_or(platforms).alias("platforms"), *masks)
    )
    return (
        explode_platforms(contacts, device_types)
        .groupBy("device_type")
        .agg(
            F.expr("sum(1 - getbit(earlier, bit)) AS growth"),
            F.expr("sum(getbit(by_today & ~earlier, bit)) AS registered_today"),
            F.expr("sum(getbit(dated & ~by_today, bit)) AS future_dated"),
            F.expr("sum(1 - getbit(dated, bit)) AS undated"),
        )
    )


def find_backdated_contacts(
    users: DataFrame,
    devices: DataFrame,
    as_of: date,
    device_types: Collection[int] = COUNTED_TYPES,
) -> DataFrame:
    """Count contacts in each platform's previous-day total that first signed in there later.

    The report section dates contacts by registration. An existing account that adds a platform on
    ``as_of`` is ``backdated``: it counts in both ``prev`` and ``curr``, so never appears as growth.
    If its first sign-in on that platform is after ``as_of``, it is reported separately as
    ``signed_in_later``. Sign-ins without a valid timestamp are treated as earlier than ``as_of``.
    """
    linked_earlier = F.coalesce(epoch_day("linked_at") < as_of, F.lit(True))
    linked_today = epoch_day("linked_at") == as_of
    registered_earlier = epoch_day("created_at") < as_of
    contacts = (
        join_account_platforms(
            users,
            devices,
            device_types,
            old_platforms=linked_earlier,
            new_platforms=linked_today,
        )
        .groupBy("contact")
        .agg(
            F.bit_or("platforms").alias("platforms"),
            F.bit_or(F.when(registered_earlier, F.col("platforms"))).alias("counted"),
            F.bit_or(F.when(registered_earlier, F.col("old_platforms"))).alias(
                "present"
            ),
            F.bit_or(F.when(registered_earlier, F.col("new_platforms"))).alias("today"),
        )
    )
    return (
        explode_platforms(contacts, device_types)
        .groupBy("device_type")
        .agg(
            F.expr("count_if(getbit(counted, bit) = 1) AS prev"),
            F.expr("count(*) AS curr"),
            F.expr("count_if(getbit(today & ~present, bit) = 1) AS backdated"),
            F.expr(
                "count_if(getbit(counted & ~present & ~today, bit) = 1) AS signed_in_later"
            ),
        )
        .withColumn("full_growth", F.expr("curr - prev + backdated"))
    )


def platform_backdated_users(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the growth that the platform section misses when existing accounts add a platform."""
    users = read_table(spark, data_dir, USERS, REPORT_COLUMNS[USERS])
    return find_backdated_contacts(users, read_table(spark, data_dir, DEVICES), as_of)


def platform_growth_sources(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Split each platform's reported growth into actual growth and timestamp errors."""
    return growth_sources(*read_audience(spark, data_dir), as_of)


def platform_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all device rows against the platform section, with exclusion reasons."""
    return reconcile_sign_ins(*read_audience(spark, data_dir))


def users_without_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active accounts that never signed in on a counted platform."""
    return find_uncounted_accounts(
        read_table(spark, data_dir, USERS), read_table(spark, data_dir, DEVICES)
    )


def shared_contact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contact keys that merge multiple accounts into one user."""
    return find_shared_contacts(read_table(spark, data_dir, USERS))
