"""Parse the top level of arbitrarily large JSON objects using built-in expressions.

Spark's JSON functions reject valid input with keys over 50,000 characters, numbers over 1,000
digits or more than 1,000 nesting levels. These expressions are slower but have no such limits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches must be contiguous. End of input produces an empty token.
_TOKEN = (
    r'\G[ \t\r\n]*+("(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null|[\[\]{}:,]|\z)"
)

# Parse table: maps (top of stack, next token type) to the symbols that replace the top.
# Stack symbols: T document, V value, F first key, K subsequent key, O rest of object, E first
# element, A rest of array, $ end of input. Token types: " string, x other scalar, else the token.
_GRAMMAR = """map(
    'T{', 'F',  'V"', '',   'Vx', '',    'V{', 'F',   'V[', 'E',
    'F}', '',   'F"', ':VO', 'K"', ':VO', '::', '',   'O,', 'K',  'O}', '',
    'E]', '',   'E"', 'A',  'Ex', 'A',   'E{', 'FA',  'E[', 'EA', 'A,', 'VA', 'A]', '',
    '$', '$')"""
_TOKEN_TYPE = "translate(substr(token, 1, 1), '-0123456789tfn', 'xxxxxxxxxxxxxx')"

_DECODE_STRING_SQL = r"""array_join(transform(
    regexp_extract_all(substr({0}, 2, length({0}) - 2), r'[^\\]++|(?:\\u....|\\.)++', 0),
    part -> if(startswith(part, chr(92)), get_json_object(concat('"', part, '"'), '$'), part)),
    '')"""


def tokenize_json(json_col: str) -> Column:
    """Split JSON text into tokens, stopping at the first invalid token."""
    return F.regexp_extract_all(json_col, F.lit(_TOKEN), 1)


def parse_top_level_entries(tokens: str) -> Column:
    """Parse tokens into top-level ``(key, value)`` pairs, or null if they are not a valid object.

    Scalars are returned as strings, JSON null as null, and nested arrays or objects as their
    opening bracket.
    """
    key, value = f"{tokens}[i]", f"{tokens}[i + 2]"
    return F.expr(f"""transform(
          aggregate(
            {tokens},
            struct('T$' AS expected, 0 AS position, cast(array() AS array<int>) AS keys),
            (state, token) -> struct(
              concat(try_element_at({_GRAMMAR}, concat(substr(state.expected, 1, 1), {_TOKEN_TYPE})),
                     substr(state.expected, 2)) AS expected,
              state.position + 1 AS position,
              if(state.expected = ':VO$', concat(state.keys, array(state.position - 1)), state.keys)
                AS keys),
            state -> if(
              state.expected = '$' AND try_element_at({tokens}, -1) = '', state.keys, NULL)),
          i -> struct(
            {_DECODE_STRING_SQL.format(key)} AS key,
            CASE WHEN startswith({value}, '"') THEN {_DECODE_STRING_SQL.format(value)}
                 WHEN {value} != 'null' THEN {value} END AS value))""")
