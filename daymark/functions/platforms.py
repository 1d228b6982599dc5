"""Column expressions for device type codes."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from daymark.defaults import COUNTED_TYPES, PLATFORM_NAMES, UNKNOWN_PLATFORM


def is_counted(device_types: Collection[int] = COUNTED_TYPES) -> Column:
    """Return whether ``device_type`` is included in reports, or null if it is null."""
    return F.col("device_type").isin(list(device_types))


def platform_name_map(names: Mapping[int, str] = PLATFORM_NAMES) -> Column:
    """Build a map column from device type to display name."""
    return F.create_map(*(F.lit(item) for pair in names.items() for item in pair))


def platform_name(names: Mapping[int, str] = PLATFORM_NAMES) -> Column:
    """Look up the display name for ``device_type``, defaulting to ``Unknown``."""
    return F.coalesce(
        F.try_element_at(platform_name_map(names), "device_type"),
        F.lit(UNKNOWN_PLATFORM),
    )
