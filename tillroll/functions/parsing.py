"""Parse numbers and dates from raw text. Malformed input returns null and never raises.

Each parser validates the format before casting. Spark's casts accept more than the export format
allows (tabs, non-ASCII digits, four-digit years). They also reject invalid input by throwing
internally, which is slow when a broken export has many invalid values.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
AMOUNT_TYPE = "decimal(28,2)"

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 70

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"^ *{_MANTISSA} *\z"
_SCIENTIFIC_PATTERN = rf"^ *{_MANTISSA}[eE][+-]?[0-9]+ *\z"

# Valid month/day/year dates: days 1-28, days 29-30, day 31, and leap days.
_VALID_DATE_PATTERNS = [
    "(?:1[0-2]|0?[1-9])/(?:1[0-9]|2[0-8]|0?[1-9])/[0-9]{2}",
    "(?:1[0-2]|0?[13-9])/(?:29|30)/[0-9]{2}",
    "(?:1[02]|0?[13578])/31/[0-9]{2}",
    "0?2/29/(?:[02468][048]|[13579][26])",
]


def parse_quantity(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse decimal or scientific notation, rounding to cents with ties away from zero."""
    price = text.try_cast(PRICE_TYPE)
    # Casting 1e-999999999 to decimal would expand every digit before rounding to zero.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return F.when(text.rlike(_DECIMAL_PATTERN), price).when(
        text.rlike(_SCIENTIFIC_PATTERN),
        F.when(is_near_zero, F.lit(0).cast(PRICE_TYPE)).otherwise(price),
    )


def parse_date(text: Column, century_pivot: int = CENTURY_PIVOT) -> Column:
    """Parse untrimmed month/day/two-digit-year text as a date, or return null if it is invalid.

    ``to_date`` puts all two-digit years in the 2000s, and takes three times as long.
    """
    if not 1 <= century_pivot <= 100:
        raise ValueError(f"century_pivot must be from 1 to 100, not {century_pivot}")
    month, day, year = [
        F.substring_index(F.substring_index(text, "/", position), "/", -1).try_cast(
            "int"
        )
        for position in (1, 2, 3)
    ]
    full_year = 1900 + century_pivot + F.pmod(year - century_pivot, F.lit(100))
    return F.when(
        text.rlike(rf"^(?:{'|'.join(_VALID_DATE_PATTERNS)})\z"),
        F.make_date(full_year, month, day),
    )


def line_amount(quantity: Column, price: Column) -> Column:
    """Return quantity times price as an exact decimal, or null if either is null."""
    return (quantity * price).cast(AMOUNT_TYPE)


def is_non_empty(column_name: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return F.col(column_name).isNotNull() & (F.col(column_name) != "")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so accented letters and their Unicode forms stay distinct."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_id(text: Column) -> Column:
    """Fix common id typos by uppercasing and replacing the letter O with zero."""
    return F.translate(ascii_upper(text), "O", "0")
