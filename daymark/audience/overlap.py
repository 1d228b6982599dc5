"""Audience overlap between platforms, which the report total does not show.

All metrics are derived from contact counts per platform bitmask. Nine platforms produce at most
511 bitmasks, so the data size is bounded after that aggregation.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.accounts.registrations import matches_providers
from daymark.audience.pairing import (
    join_account_platforms,
    explode_platforms,
    explode_platforms_with_overall,
    read_audience,
    build_type_array_sql,
)
from daymark.defaults import ALL_TYPES, COUNTED_TYPES, PROVIDERS, TOTAL_LABEL
from daymark.functions.quoting import text_literal


def compute_platform_combinations(
    users: DataFrame, devices: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Count contacts per exact platform combination, with their share of all distinct contacts."""
    codes_sql = f"filter({build_type_array_sql(device_types)}, (code, bit) -> getbit(platforms, bit) = 1)"
    return _count_contacts_per_mask(users, devices, device_types).select(
        F.expr(f"array_join({codes_sql}, ',') AS device_types"),
        F.expr("bit_count(platforms) AS type_count"),
        "contacts",
        (F.col("contacts") / F.sum("contacts").over(Window.partitionBy())).alias(
            "share"
        ),
    )


def compute_platform_overlaps(
    users: DataFrame, devices: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Compute audience sizes, shared contacts and Jaccard index per pair of non-empty platforms."""
    overlap_matrix = (
        explode_platforms(
            _count_contacts_per_mask(users, devices, device_types), device_types
        )
        .selectExpr(
            "*", f"posexplode({build_type_array_sql(device_types)}) AS (bit_b, type_b)"
        )
        .groupBy(F.col("device_type").alias("type_a"), "type_b")
        .agg(
            F.expr("sum(contacts) AS contacts_a"),
            F.expr("sum(contacts * getbit(platforms, bit_b)) AS shared"),
        )
    )
    contacts_b = F.max("shared").over(Window.partitionBy("type_b"))
    return (
        overlap_matrix.withColumn("contacts_b", contacts_b)
        .select("type_a", "type_b", "contacts_a", "contacts_b", "shared")
        .where("type_a < type_b AND contacts_b > 0")
        .withColumn("jaccard", F.expr("shared / (contacts_a + contacts_b - shared)"))
    )


def compute_provider_totals(
    users: DataFrame,
    devices: DataFrame,
    providers: Sequence[str] = PROVIDERS,
    device_types: Collection[int] = COUNTED_TYPES,
) -> DataFrame:
    """Count contacts per provider and platform, with both distinct and summed subtotals.

    Each contact is shuffled once, with one bitmask per provider. The set bits give the number of
    (provider, platform) cells it belongs to within a subtotal. It contributes that number to
    ``summed_contacts`` and at most 1 to ``contacts``.
    """
    provider_masks = F.array(
        *(
            F.bit_or(F.col("platforms") * matches_providers([name]).cast("int"))
            for name in providers
        )
    )
    provider_args = (
        f"{text_literal(name)}, array(masks[{i}])" for i, name in enumerate(providers)
    )
    stack_args = f"{len(providers) + 1}, {', '.join(provider_args)}, {text_literal(TOTAL_LABEL)}, masks"
    mask_counts = (
        join_account_platforms(
            users.where(matches_providers(providers)), devices, device_types
        )
        .groupBy("contact")
        .agg(provider_masks.alias("masks"))
        .groupBy("masks")
        .count()
        .selectExpr("count", f"stack({stack_args}) AS (reg_platform, masks)")
        .withColumn(
            "platforms", F.expr("aggregate(masks, 0L, (union, mask) -> union | mask)")
        )
        .where("platforms != 0")
    )
    cell_count_sql = f"""aggregate(masks, 0, (cells, mask) ->
        cells + if(device_type = {ALL_TYPES}, bit_count(mask), getbit(mask, bit)))"""
    exploded = explode_platforms_with_overall(mask_counts, device_types).selectExpr(
        "reg_platform", "device_type", "count", f"{cell_count_sql} AS cells"
    )
    zero_total_row = users.sparkSession.sql(
        "VALUES (?, ?, 0L, 0)", [TOTAL_LABEL, ALL_TYPES]
    )
    return (
        exploded.union(zero_total_row)
        .groupBy("reg_platform", "device_type")
        .agg(
            F.expr("sum(count) AS contacts"),
            F.expr("sum(count * cells) AS summed_contacts"),
        )
    )


def platform_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by the exact combination of platforms they use."""
    return compute_platform_combinations(*read_audience(spark, data_dir))


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each platform pair, which the report total double-counts."""
    return compute_platform_overlaps(*read_audience(spark, data_dir))


def provider_platform_totals(
    spark: SparkSession, data_dir: str, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Count users by provider and platform, with distinct and report-style summed subtotals."""
    return compute_provider_totals(*read_audience(spark, data_dir), providers)


def _count_contacts_per_mask(
    users: DataFrame, devices: DataFrame, device_types: Collection[int]
) -> DataFrame:
    return (
        join_account_platforms(users, devices, device_types)
        .groupBy("contact")
        .agg(F.expr("bit_or(platforms) AS platforms"))
        .groupBy("platforms")
        .agg(F.expr("count(*) AS contacts"))
    )
