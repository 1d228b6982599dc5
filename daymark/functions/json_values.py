"""Column expressions for JSON text and extracted JSON values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures a JSON string after its opening quote. Possessive quantifiers and the optional closing
# quote keep matching linear on long or truncated input.
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint, or null if invalid or out of range."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def tag_strings(json_col: str) -> Column:
    """Prefix every key and string value in JSON text with a type tag.

    Extracting values as strings loses the distinction between ``"12"`` and ``12``. The tag
    preserves it without affecting whether the JSON is valid.
    """
    return F.regexp_replace(json_col, _STRING_TOKEN, f'"{_STRING_TAG}$1')


def untag(text: str) -> Column:
    """Strip the type tag from a key or string extracted from tagged JSON."""
    return F.expr(f"substring({text}, {len(_STRING_TAG) + 1})")


def tagged_type(value: str) -> Column:
    """Return the original JSON type of a value extracted as a string from tagged JSON."""
    return F.expr(f"""CASE
          WHEN {value} IS NULL THEN 'null'
          WHEN startswith({value}, '{_STRING_TAG}') THEN 'string'
          WHEN startswith({value}, '{{') THEN 'object'
          WHEN startswith({value}, '[') THEN 'array'
          WHEN {value} IN ('true', 'false') THEN 'boolean'
          ELSE 'number'
        END""")
