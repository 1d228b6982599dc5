"""Join active accounts to the platforms they signed in on.

The sign-in table is the largest and most skewed: a guest account can own a large share of its rows.
Sign-ins are aggregated into one bitmask per account before any join, so partial aggregation reduces
the hot key to one row per task before the shuffle, and the join does not fan out. Bit ``i`` of
``platforms`` represents the ``i``-th smallest counted device type.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.defaults import ALL_TYPES, COUNTED_TYPES
from daymark.functions.contacts import contact_key, is_active
from daymark.functions.platforms import is_counted
from daymark.operators.joins import lookup_join
from daymark.sources.tables import DEVICES, REPORT_COLUMNS, USERS, read_table

_MASK_BITS = 64


def build_platform_masks(
    devices: DataFrame,
    device_types: Collection[int] = COUNTED_TYPES,
    **mask_filters: Column,
) -> DataFrame:
    """Build a ``platforms`` bitmask for each ``uuid`` that signed in on a counted device type.

    Each keyword argument adds a bitmask column of that name for the sign-ins matching its condition.
    """
    bit = F.expr(
        f"shiftleft(1L, int(array_position({build_type_array_sql(device_types)}, device_type)) - 1)"
    )
    filtered_masks = (
        F.bit_or(F.when(cond, bit).otherwise(0)).alias(name)
        for name, cond in mask_filters.items()
    )
    return (
        devices.where(is_counted(device_types))
        .groupBy(F.col("user_id").alias("uuid"))
        .agg(F.bit_or(bit).alias("platforms"), *filtered_masks)
    )


def join_account_platforms(
    users: DataFrame,
    devices: DataFrame,
    device_types: Collection[int] = COUNTED_TYPES,
    **mask_filters: Column,
) -> DataFrame:
    """Return active account rows that have a counted platform, adding ``contact`` and bitmasks."""
    active_users = users.where(is_active()).withColumn("contact", contact_key())
    return lookup_join(
        active_users,
        build_platform_masks(devices, device_types, **mask_filters),
        "uuid",
    )


def explode_platforms(
    df: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Explode each bitmask into one row per platform, adding ``device_type`` and its ``bit``."""
    explode_sql = (
        f"posexplode({build_type_array_sql(device_types)}) AS (bit, device_type)"
    )
    return df.selectExpr("*", explode_sql).where("getbit(platforms, bit) = 1")


def explode_platforms_with_overall(
    df: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Like ``explode_platforms``, but also emit each row with device type ``ALL_TYPES``."""
    explode_sql = f"posexplode(array_append({build_type_array_sql(device_types)}, {ALL_TYPES})) AS (bit, device_type)"
    filter_sql = f"device_type = {ALL_TYPES} OR getbit(platforms, bit) = 1"
    return df.selectExpr("*", explode_sql).where(filter_sql)


def build_type_array_sql(device_types: Collection[int]) -> str:
    """Build a SQL array of the device type codes in bit order."""
    codes = sorted({int(code) for code in device_types})
    if not 0 < len(codes) <= _MASK_BITS:
        raise ValueError(f"between 1 and {_MASK_BITS} device types can be counted")
    return f"array({', '.join(map(str, codes))})"


def read_audience(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the account and sign-in tables, validating the columns required by the reports."""
    return (
        read_table(spark, data_dir, USERS, REPORT_COLUMNS[USERS]),
        read_table(spark, data_dir, DEVICES, REPORT_COLUMNS[DEVICES]),
    )
