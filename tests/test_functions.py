"""Tests for the date, price, money and text column functions. Malformed values are synthetic."""

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.files import to_cents, to_date
from tillbook.functions import money, parsing, text


def apply(spark, func, values, dtype="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [result for (result,) in df.select(func("value")).collect()]


def assert_maps(spark, func, expected: dict, dtype="string") -> None:
    assert dict(zip(expected, apply(spark, func, expected, dtype))) == expected


def test_date_parsing_matches_reference_with_and_without_padding(spark):
    values = [
        fmt.format(day, month, year)
        for fmt in ("{}/{}/{:04}", "{:02}/{:02}/{:04}")
        for year in (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
        for month in range(14)
        for day in range(33)
    ]
    assert apply(spark, parsing.day_first_date, values) == [to_date(v) for v in values]


def test_unsupported_date_formats_parse_to_null(spark):
    values = [
        None,
        "",
        "2016-01-01",
        "1/2/16",
        "01/02/20166",
        "001/2/2016",
        "01/02/2016 10:00",
    ]
    values += [
        " 1/2/2016",
        "1/2/2016 ",
        "1/2/2016\n",
        "+1/2/2016",
        "١/٢/٢٠١٦",
        "a/b/cdef",
    ]
    assert set(apply(spark, parsing.day_first_date, values)) == {None}


def test_percent_signs_are_removed_and_do_not_scale_the_price(spark):
    valid_prices = {
        "7%": 7.0,
        "7%%": 7.0,
        "12.5": 12.5,
        " -3. %": -3.0,
        "+.5": 0.5,
        None: None,
    }
    assert_maps(spark, parsing.price, valid_prices)
    assert not any(apply(spark, parsing.is_bad_price, valid_prices))


def test_malformed_prices_are_null_and_flagged(spark):
    values = [
        "",
        "%",
        "x",
        "12,50",
        "1e3",
        "NaN",
        "Infinity",
        "12d",
        "%7",
        "7% ",
        "1.2.3",
        "7\n",
    ]
    assert set(apply(spark, parsing.price, values)) == {None}
    assert all(apply(spark, parsing.is_bad_price, values))


def test_infers_narrowest_type(spark):
    cases = {
        "int": ["0", "+007", "-2147483648"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "1.", ".5", "-1e-3"],
        "boolean": ["true", "FALSE"],
        "string": [" 1", "NaN", "1,5", "yes", "e3", "true\n"],
        None: [None],
    }
    assert_maps(
        spark,
        parsing.narrowest_type,
        {v: dtype for dtype in cases for v in cases[dtype]},
    )


def test_rounding_of_half_cents_and_adjacent_floats(spark):
    offsets = 0, 10**5, 10**9, 10**14 - 500, 10**15
    ties = [
        float(Decimal(2 * (offset + n) + 1) / 200)
        for offset in offsets
        for n in range(1000)
    ]
    near_ties = [
        math.nextafter(tie, toward) for tie in ties for toward in (0, tie, math.inf)
    ]
    amounts = near_ties + [-amount for amount in near_ties]
    expected = [to_cents(amount) for amount in amounts]
    assert apply(spark, money.cents, amounts, "double") == [
        value * 100 for value in expected
    ]
    assert apply(spark, money.rounded, amounts, "double") == list(map(float, expected))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(amounts=st.lists(st.floats(-1e13, 1e13), min_size=20, max_size=200))
def test_total_is_exact_sum_of_rounded_amounts(spark, amounts):
    assert apply(spark, money.total, amounts, "double") == [sum(map(to_cents, amounts))]


def test_total_skips_nulls_and_is_null_for_all_null_input(spark):
    assert apply(spark, money.total, [None, 1.005], "double") == [Decimal("1.01")]
    assert apply(spark, money.total, [None], "double") == [None]


def test_rounding_does_not_produce_negative_zero(spark):
    (result,) = apply(spark, money.rounded, [-0.001], "double")
    assert str(result) == "0.0"


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def either_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


@pytest.mark.parametrize("amounts", [[1e17, 0.015], [9e16, 9e16], [1e29, 0.01, -1e29]])
def test_total_is_exact_when_cents_exceed_int64(either_mode, amounts):
    assert apply(either_mode, money.total, amounts, "double") == [
        Decimal(sum(round(Fraction(str(amount)) * 100) for amount in amounts)) / 100
    ]


@pytest.mark.parametrize("amounts", [[1e300, 1.0], [9e35, 9e35]])
def test_total_raises_on_overflow(either_mode, amounts):
    with pytest.raises(PySparkException):
        apply(either_mode, money.total, amounts, "double")


def test_plain_name_keeps_only_letters(spark):
    expected = {
        "Zoë O'Neil 3": "zoeoneil",
        "Zoe\u0308": "zoe",
        "Иван-2": "иван",
        "42": "",
    }
    assert_maps(spark, text.plain_name, expected | {None: None})


def test_contact_keys_are_null_for_placeholder_values(spark):
    assert_maps(
        spark,
        text.email_key,
        {" A@B.example ": "a@b.example", "none": None, None: None},
    )
    assert_maps(
        spark, text.phone_key, {"+555 (01)-23": "5550123", "555012": None, None: None}
    )
