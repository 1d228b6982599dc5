"""Strict parsing of JSON objects stored in string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.json_grammar import tokenize_json, parse_top_level_entries

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# After sorting by key and position, an entry is the last for its key if the next key differs.
_SORT_IF_DUPLICATE_KEYS = """
    CASE WHEN size(array_distinct(entries.key)) < size(entries)
    THEN sort_array(transform(entries, (e, i) -> struct(e.key AS key, i, e.value AS value)))
    END"""
_LAST_ENTRY_PER_KEY = """
    transform(
      filter(_sorted, (e, i) -> NOT e.key <=> get(_sorted, i + 1).key),
      e -> struct(e.key AS key, e.value AS value))"""


def with_entries(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``entries``, the top-level ``(key, value)`` pairs of the JSON object in ``json_col``.

    Values are returned as strings, a JSON null becomes null, and a duplicate key keeps its last
    value. ``entries`` is null unless the entire string is exactly one valid JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    input is parsed as the first element of an array, followed by a sentinel that the parser reaches
    only if there is no trailing content. The sentinel is a hash of the input, so the input itself
    cannot contain it.

    The parser also rejects valid objects that exceed its size limits. Only the few rejected inputs
    fall back to ``json_grammar``, which shortens their nested values.
    """
    sentinel = f"string(xxhash64({json_col}))"
    wrapped_json = F.expr(
        f"""concat('[', {json_col}, ',{{"seal":', {sentinel}, '}}]')"""
    )
    is_fully_parsed = (
        f"size(_parsed) = 2 AND try_element_at(get(_parsed, 1), 'seal') = {sentinel}"
    )
    return (
        df.withColumn(
            "_parsed",
            F.from_json(
                wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn(
            "entries",
            F.expr(f"CASE WHEN {is_fully_parsed} THEN map_entries(_parsed[0]) END"),
        )
        .withColumn("_tokens", F.when(F.isnull("entries"), tokenize_json(json_col)))
        .withColumn(
            "entries", F.coalesce("entries", parse_top_level_entries("_tokens"))
        )
        .withColumn("_sorted", F.expr(_SORT_IF_DUPLICATE_KEYS))
        .withColumn(
            "entries", F.expr(f"if(_sorted IS NULL, entries, {_LAST_ENTRY_PER_KEY})")
        )
        .drop("_parsed", "_tokens", "_sorted")
    )


def explode_entries(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each JSON object into one row per entry, with ``key``, ``value`` and ``is_object``.

    Rows without entries are kept with a null key. Filter on the output columns: a predicate on
    ``entries`` itself would be pushed down and cause the JSON to be parsed again.
    """
    return (
        with_entries(df, json_col)
        .selectExpr("*", "inline_outer(entries)")
        .withColumn("is_object", F.expr("key IS NOT NULL OR entries IS NOT NULL"))
        .drop("entries")
    )
