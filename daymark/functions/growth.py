"""Column expressions for growth rates and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_percent(prev: str, curr: str) -> Column:
    """Return ``100 * (curr - prev) / prev`` to two decimal places, or null if ``prev`` is 0.

    Ties round away from zero. Decimal arithmetic keeps ties exact and avoids overflow on 64-bit
    inputs.
    """
    change = f"(CAST({curr} AS DECIMAL(19, 0)) - {prev})"
    return F.expr(f"double(round({change} * 100 / nullif({prev}, 0), 2))")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide without rounding, returning null unless the denominator is positive."""
    return F.expr(f"CASE WHEN {denominator} > 0 THEN {numerator} / {denominator} END")
