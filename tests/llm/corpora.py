"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Mapping
from itertools import combinations

import duckdb
from pyspark.sql import functions as F

from tests.tables import make_df, nulls_last

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ré ñu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """kept row node key label digest document words hashes lines cell tokens id rate score
    features known capture payload entity ids n_tokens topic n_lines Probability""".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate reproducible text from random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


def split_ascii_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def make_df_with_conflicting_columns(spark, rows, schema=TEXTS_SCHEMA):
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    return make_df(spark, schema, rows).repartition(3).withColumns(extra_columns)


def groups_by_brute_force(sets: Mapping[Hashable, set], min_percent: int = 80) -> dict:
    """Map each key to its connected component using all-pairs Jaccard similarity."""
    groups = {key: {key} for key in sets}
    for (left_key, left), (right_key, right) in combinations(sets.items(), 2):
        if left and 100 * len(left & right) >= min_percent * len(left | right):
            merged = groups[left_key] | groups[right_key]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def query_documents(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the documents in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return sorted(connection.sql(sql).fetchall(), key=nulls_last)


EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\v\f"),
    (-5, "Tie"),
    (-4, "Tie"),
    (-3, "a row that is\nthere twice"),
    (-3, "a row that is\nthere twice"),
    (-2, "ÉTÉ été\u00a0no\u2003break \x00 😀 東京 it's <|endoftext|> 12345"),
    (-1, "z" * 30_000),
    (None, "Tie"),
    (None, "a row without an id"),
    (None, None),
    (2**63 - 1, random_text(0, 60_000)),
]
