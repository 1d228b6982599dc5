"""Tests for counters that are valid JSON but exceed Spark's parser limits. Data is synthetic."""

import pytest

from daymark.downloads.quarantine import downloads_quarantine
from daymark.downloads.readings import download_readings
from daymark.functions.json_grammar import tokenize_json, parse_top_level_entries
from daymark.quality.profiles import meta_json_key_profile
from tests.tables import counter, make_df, sorted_rows, write_tables

LONG_KEY = "k" * 60_000
DEEPLY_NESTED_JSON = '[{"a":' * 550 + "1" + "}]" * 550
EARLIER_DATE = "2024-03-01"


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    counters = [
        counter(1, f'{{"A":1,"{LONG_KEY}":7,"A":"5"}}'),
        counter(2, f'{{"A":6,"B":{"9" * 1200}}}', EARLIER_DATE),
        counter(3, f'{{"C":{DEEPLY_NESTED_JSON},"A":null}}', EARLIER_DATE),
        counter(4, f'{{"A":8,"C":{DEEPLY_NESTED_JSON[:-1]}}}', EARLIER_DATE),
    ]
    return write_tables(tmp_path_factory.mktemp("large_json"), meta_snapshots=counters)


def test_keeps_valid_readings_from_large_json(spark, tables):
    readings_df = download_readings(spark, tables).select(
        "meta_id", "platform", "downloads"
    )
    assert sorted_rows(readings_df) == [
        (1, "A", 5),
        (1, LONG_KEY, 7),
        (2, "A", 6),
        (3, "A", None),
    ]


def test_quarantines_only_malformed_rows(spark, tables):
    quarantine_df = downloads_quarantine(spark, tables).select(
        "meta_id", "problem", "bad_keys"
    )
    expected = [(2, "bad_value", ["B"]), (3, "bad_value", ["C"]), (4, "not_object", [])]
    assert sorted_rows(quarantine_df) == expected


def test_profiles_keys_of_large_json(spark, tables):
    assert sorted_rows(
        meta_json_key_profile(spark, tables).select("json_key", "json_type")
    ) == [
        ("A", "null"),
        ("A", "number"),
        ("A", "string"),
        ("B", "number"),
        ("C", "array"),
        (LONG_KEY, "number"),
    ]


def test_decodes_escapes_and_truncates_nested_values(spark):
    json_text = r' {"a\"\\\u00e9\ud83d\ude00\nnull":"\u0035", "":-1.5e3, "n":{"x":[]}, "t":true} '
    tokens_df = make_df(spark, "text string", [(json_text,)]).select(
        tokenize_json("text").alias("tokens")
    )
    (entries,) = tokens_df.select(parse_top_level_entries("tokens")).first()
    assert entries == [
        ('a"\\é😀\nnull', "5"),
        ("", "-1.5e3"),
        ("n", "{"),
        ("t", "true"),
    ]
