import hashlib
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, transform

from tests.building import make_df
from tidevault.functions.hashing import (
    hash_delimited,
    to_canonical_strings,
    hash_length_prefixed,
)
from tidevault.functions.money import cents
from tidevault.functions.parsing import split_csv_fields, csv_value
from tidevault.functions.text import clean_email, clean_phone, number_text
from tidevault.functions.times import utc_day


@pytest.fixture
def check(strained_spark):
    def assert_column_results(data_type, func, expected: dict):
        df = make_df(strained_spark, f"x {data_type}", [(value,) for value in expected])
        actual = df.select(func(col("x"))).toArrow().column(0).to_pylist()
        assert actual == list(expected.values())

    return assert_column_results


def test_change_hash_uses_canonical_string_for_each_type(strained_spark):
    timestamp = datetime(2024, 3, 10, 5, 30, 0, 120_000, UTC)
    df = make_df(
        strained_spark,
        "a double, b double, c double, d date, e timestamp, f boolean, g string, h string, i int",
        [(310.0, 1.25e7, 0.0004, date(2024, 1, 5), timestamp, True, None, "", -1)],
    )
    text = "310.0||1.25E7||4.0E-4||2024-01-05||2024-03-10 05:30:00.12||true||||-1"
    [digest] = df.select(
        hash_delimited(to_canonical_strings(df.schema, df.columns))
    ).first()
    assert digest == hashlib.md5(text.encode()).hexdigest()


def test_only_length_prefixed_hash_distinguishes_shifted_values(spark):
    colliding_rows = [
        ("a", "b", None),
        ("a", None, "b"),
        (None, "a", "b"),
        ("a||b", None, None),
    ]
    df = make_df(spark, "x string, y string, z string", colliding_rows)
    assert df.select(hash_delimited(df.columns)).distinct().count() == 1
    assert df.select(hash_length_prefixed(df.columns)).distinct().count() == len(
        colliding_rows
    )


def test_cents_rounds_half_away_from_zero(check):
    check("double", cents, {0.125: 13, -0.125: -13, 19.99: 1999})
    check("double", cents, {None: 0, float("nan"): 0, float("-inf"): 0})


def test_number_text_matches_python_repr(check):
    numbers = [
        0.0,
        0.05,
        0.0001,
        0.00099,
        1.2e-05,
        -3e-06,
        1.4e7,
        123456789.125,
        9e15,
        1e16,
    ]
    check("double", number_text, {number: repr(number) for number in numbers})


def test_utc_day_ignores_session_time_zone(check):
    timestamps = [
        datetime(2024, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    check(
        "timestamp", utc_day, {timestamp: timestamp.date() for timestamp in timestamps}
    )


def test_contact_details_are_normalized_and_placeholders_become_null(check):
    # The email addresses and phone numbers are fictitious.
    check(
        "string",
        clean_email,
        {" Ann@X.example ": "ann@x.example", "É@x": "É@x", "n/a": None},
    )
    check("string", clean_phone, {"(555) 01-23": "5550123", "555-012": None})


def test_csv_records_must_be_well_formed_and_complete(check):
    long_field = "x" * 50_000
    expected = {
        'a, b ,"c,""d"""': ["a", " b ", 'c,"d"'],
        ',"",': [None, None, None],
        f'"{long_field}",{long_field},': [long_field, long_field, None],
        "a,b": None,
        "a,b,c,": None,
        'a,"b,c': None,
        'a,b"b,c': None,
        'a,"b"b,c': None,
    }
    check(
        "string", lambda line: transform(split_csv_fields(line, 3), csv_value), expected
    )
