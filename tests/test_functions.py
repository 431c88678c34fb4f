"""Tests that compare column expressions with plain Python results for the same input."""

import csv
from collections.abc import Callable
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tests.support import make_string_df
from tillroll.functions import csv_fields, labels, parsing
from tillroll.functions.measures import correlation, percent


def apply_to_texts(
    spark: SparkSession, function: Callable[[Column], Column], texts
) -> dict:
    df = make_string_df(spark, ["text"], [{"text": text} for text in texts])
    return dict(df.select("text", function(F.col("text"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_dialect(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_parse_quantity_accepts_only_int32_in_ascii_digits(either_dialect):
    valid = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        " ",
        "2147483648",
        "1.0",
        "1e2",
        "\t1",
        "1\n",
        "1 2",
        "٣",
        "+",
        "two",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_texts(either_dialect, parsing.parse_quantity, expected) == expected


def test_parse_price_rounds_half_away_from_zero_and_rejects_invalid_input(
    either_dialect,
):
    valid = {
        "12.75": "12.75",
        " 1.005 ": "1.01",
        "-1.005": "-1.01",
        "1.0049999999999999999999999999999999999999999": "1.00",
        ".5": "0.50",
        "+5.": "5.00",
        "1.5E2": "150.00",
        "5e-3": "0.01",
        "1e-999999999": "0.00",
        "0e99": "0.00",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [None, "", ".", "e1", "NaN", "Infinity", "$5", "1,5", "1d", "0x10", "\t1"]
    out_of_range = ["1e16", "9999999999999999.995", "1e999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid + out_of_range)
    assert apply_to_texts(either_dialect, parsing.parse_price, expected) == expected


def test_parse_date_accepts_only_valid_dates_from_1970_to_2069(spark):
    expected = dict.fromkeys(
        [None, "", " 1/5/24", "1/5/24\n", "1/5/2024", "1/5/4", "2024-01-05"]
    )
    for year, month, day in product(
        range(1970, 2070), range(14), [0, 1, 9, 28, 29, 30, 31, 32]
    ):
        try:
            expected_date = date(year, month, day)
        except ValueError:
            expected_date = None
        expected[f"{month}/{day}/{year % 100:02}"] = expected_date
        expected[f"{month:02}/{day:02}/{year % 100:02}"] = expected_date
    assert apply_to_texts(spark, parsing.parse_date, expected) == expected


def test_century_pivot_is_configurable(spark):
    parsed = apply_to_texts(
        spark, lambda text: parsing.parse_date(text, 30), ["1/1/29", "1/1/30"]
    )
    assert parsed == {"1/1/29": date(2029, 1, 1), "1/1/30": date(1930, 1, 1)}
    with pytest.raises(ValueError):
        parsing.parse_date(F.col("text"), 0)


def test_split_fields_matches_csv_module_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a," \\', repeat=length)
    ]
    expected = {line: next(csv.reader([line])) for line in lines}
    assert apply_to_texts(spark, csv_fields.split_fields, lines) == expected


def test_split_fields_preserves_very_long_quoted_field(spark):
    field = 'é, 12" ' * 100_000
    line = '1,"' + field.replace('"', '""') + '",2'
    assert apply_to_texts(spark, csv_fields.split_fields, [line])[line] == [
        "1",
        field,
        "2",
    ]


def test_headers_with_spaces_or_underscores_normalise_to_same_name(spark):
    headers = apply_to_texts(
        spark, csv_fields.normalise_heading, [" Price per Unit ", "Price_per_Unit"]
    )
    assert set(headers.values()) == {"price_per_unit"}


def test_boundary_price_belongs_to_higher_tier(spark):
    expected = {
        "-1": "Budget",
        "99.99": "Budget",
        "100": "Mid-Range",
        "300": "Premium",
        "499.99": "Premium",
        "500": "Luxury",
        None: "Luxury",
    }
    tiers = apply_to_texts(
        spark, lambda text: labels.price_tier(parsing.parse_price(text)), expected
    )
    assert tiers == expected


def test_zero_divisor_and_constant_column_correlation_return_null(spark):
    df = spark.range(3).withColumn("constant", F.lit(0.1))
    percentage = percent(F.sum("id"), F.min("id"))
    assert tuple(df.agg(percentage, correlation(df.id, df.constant)).first()) == (
        None,
        None,
    )
