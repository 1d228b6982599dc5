"""Check column expressions against Python's arithmetic, date handling and JSON parser."""

import json
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from daymark.functions.contacts import contact_key, normalize_email, normalize_mobile
from daymark.functions.days import format_display_date, epoch_day, utc_date
from daymark.functions.growth import growth_percent
from daymark.functions.json_grammar import tokenize_json, parse_top_level_entries
from daymark.functions.json_values import parse_integer, tag_strings, tagged_type, untag
from daymark.functions.platforms import platform_name
from daymark.functions.quoting import quote_identifier, text_literal
from daymark.operators.json_objects import explode_entries, with_entries
from daymark.session import settings
from tests.tables import MALFORMED_JSON_TEXTS, TODAY, at, make_df, collect_rows

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def evaluate_expression(spark, schema, inputs, expression):
    """Evaluate an expression on single-column inputs and return the results keyed by input."""
    return dict(
        collect_rows(
            make_df(spark, schema, [(x,) for x in inputs]).select("*", expression)
        )
    )


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def mutated_json():
    """Generate synthetic fuzz inputs by corrupting JSON objects with random edits."""
    rng = random.Random(0)
    seeds = [
        '{"a":"1","b":2}',
        r'{"a":1,"a":"x\"y","c":[1,{"d":0,"d":1}],"é":{}}',
        "{}",
    ]
    seeds.append('{ "t" : true, "n":null, "e":-1.5e999 }')
    fragments = [*"{}[]\",:\\ \n01-.e'", "null", "NaN", '"a"', "\x00", ""]
    texts = {*seeds, *MALFORMED_JSON_TEXTS}
    while len(texts) < 6000:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(3) :]
            )
        texts.add(text)
    return texts


def test_growth_percent_rounds_exact_quotient_half_away_from_zero(spark):
    pairs = [(prev, curr) for prev in range(-8, 170) for curr in range(-8, 60)]
    pairs += [(20_000, 20_001), (20_000, 19_999), (1, 2**63 - 1), (2**63 - 1, -(2**63))]
    result_df = make_df(spark, "prev long, curr long", pairs).select(
        "*", growth_percent("prev", "curr")
    )
    for prev, curr, percent in collect_rows(result_df):
        if prev == 0:
            assert percent is None
        else:
            exact = Decimal(100 * (curr - prev)) / prev
            assert percent == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "Pacific/Honolulu"])
def test_dates_are_independent_of_session_time_zone(spark, zone):
    dates_by_epoch = {
        None: None,
        -1: None,
        0: date(1970, 1, 1),
        TODAY - 1: date(2024, 3, 9),
        TODAY: date(2024, 3, 10),
        2**31 - 1: date(2038, 1, 19),
        2**31: None,
        2**63 - 1: None,
    }
    timestamps = [
        at("1969-12-31 23:59:59.999999"),
        at("2024-03-09 23:59:59.999999"),
        at("2024-03-10"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate_expression(spark, "s long", dates_by_epoch, epoch_day("s"))
            == dates_by_epoch
        )
        dates = evaluate_expression(spark, "t timestamp", timestamps, utc_date("t"))
    assert dates == {timestamp: timestamp.date() for timestamp in timestamps}


def test_utc_offset_shifts_day_boundary(spark):
    east_of_utc = {
        TODAY - 19_801: date(2024, 3, 9),
        TODAY - 19_800: date(2024, 3, 10),
        2**63 - 1: None,
    }
    west_of_utc = {0: date(1969, 12, 31), 3600: date(1970, 1, 1)}
    assert (
        evaluate_expression(
            spark, "s long", east_of_utc, epoch_day("s", timedelta(hours=5.5))
        )
        == east_of_utc
    )
    assert (
        evaluate_expression(
            spark, "s long", west_of_utc, epoch_day("s", timedelta(hours=-1))
        )
        == west_of_utc
    )


def test_format_display_date():
    assert format_display_date(date(2024, 3, 9)) == "09 Mar 2024"
    assert format_display_date(date(2023, 12, 31)) == "31 Dec 2023"


def test_contact_key_treats_nulls_as_empty_and_may_collide(spark):
    pairs = [(None, None), ("", ""), ("a", "b_"), ("a_b", "")]
    contacts_df = make_df(spark, "mobile string, email string", pairs).select(
        contact_key()
    )
    assert collect_rows(contacts_df) == [("_",), ("_",), ("a_b_",), ("a_b_",)]


def test_mobile_and_email_normalization_is_ascii_only(spark):
    # The phone numbers and email addresses are synthetic test data.
    mobiles = {"+9 (1)-2": "912", "_": None, "٣": None, None: None}
    emails = {
        " A@B.test ": "a@b.test",
        "ÉA@B": "Éa@b",
        "\tA@b": "\ta@b",
        "no": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "mobile string", mobiles, normalize_mobile())
        == mobiles
    )
    assert (
        evaluate_expression(spark, "email string", emails, normalize_email()) == emails
    )


def test_unmapped_device_types_default_to_unknown(spark):
    expected = {1: "Android", 10: "Jio TV", 6: "Unknown", None: "Unknown"}
    assert (
        evaluate_expression(spark, "device_type int", expected, platform_name())
        == expected
    )


def test_parse_integer_accepts_only_optional_minus_and_digits_in_bigint_range(spark):
    valid_cases = {
        "0": 0,
        "-0": 0,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_cases = dict.fromkeys(
        ["", "-", "+5", " 5", "5\n", "1.0", "1e3", "1,2", "٣", str(2**63)]
    )
    expected = valid_cases | invalid_cases
    assert (
        evaluate_expression(
            spark, "text string", expected, parse_integer(F.col("text"))
        )
        == expected
    )


def test_with_entries_parses_only_valid_json_objects(spark, mutated_json):
    texts_df = make_df(spark, "text string", [(text,) for text in mutated_json])
    for text, entries in collect_rows(with_entries(texts_df, "text")):
        expected = parse_json_object(text)
        if expected is None:
            assert entries is None, text
        else:
            assert sorted(entry["key"] for entry in entries) == sorted(expected), text


def test_json_grammar_matches_reference_parser(spark, mutated_json):
    texts_df = make_df(spark, "text string", [(text,) for text in mutated_json])
    tokenized_df = texts_df.withColumn("tokens", tokenize_json("text"))
    for text, entries in collect_rows(
        tokenized_df.select("text", parse_top_level_entries("tokens"))
    ):
        expected = parse_json_object(text)
        assert (entries is None) == (expected is None), text
        assert {entry["key"] for entry in entries or ()} == set(expected or ()), text


def test_tagged_json_preserves_type_of_last_value_per_key(spark, mutated_json):
    texts_df = make_df(spark, "text string", [(text,) for text in mutated_json])
    entries_df = explode_entries(
        texts_df.withColumn("tagged", tag_strings("text")), "tagged"
    )
    result_df = entries_df.where("key IS NOT NULL").select(
        "text", untag("key"), tagged_type("value")
    )
    assert sorted(collect_rows(result_df)) == sorted(
        (text, key, JSON_TYPES[type(value)])
        for text in mutated_json
        for key, value in (parse_json_object(text) or {}).items()
    )


def test_quoting_handles_quotes_and_backslashes(spark):
    text = "it's `a\\b`"
    result_df = spark.sql(f"SELECT {text_literal(text)} AS {quote_identifier(text)}")
    assert result_df.first().asDict() == {text: text}
