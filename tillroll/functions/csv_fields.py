"""Split CSV lines into fields and infer field types.

Spark's CSV reader is unsuitable for these feeds. It applies one column order to all files, drops
empty lines, and doesn't report a line's field count. Here, every file has its own header, and a
line with too few fields is a reason to reject a load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field types from narrowest to widest; each accepts the values of those before it.
WHOLE, FRACTIONAL, TEXT = 0, 1, 2

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_INSIDE_AND_AFTER_QUOTES = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'


def _unquote(field: Column) -> Column:
    quoted_text = F.regexp_extract(field, _INSIDE_AND_AFTER_QUOTES, 1)
    suffix = F.regexp_extract(field, _INSIDE_AND_AFTER_QUOTES, 2)
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of strings. An empty line has no fields; ``a,`` has two.

    A field that starts with a double quote is quoted up to its closing quote or the end of the
    line. Inside quotes, commas are literal and ``""`` is an escaped quote. Other quotes and
    backslashes are literal.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(line.contains('"'), F.transform(raw_fields, _unquote))
        .otherwise(F.split(line, ","))
    )


def normalise_heading(heading: Column) -> Column:
    """Convert a header such as ``Price per Unit`` or ``Price_per_Unit`` to ``price_per_unit``."""
    return F.translate(F.lower(F.trim(heading)), " ", "_")


def infer_field_type(field: Column) -> Column:
    """Return ``WHOLE``, ``FRACTIONAL`` or ``TEXT`` for an untrimmed field, or null if empty."""
    return (
        F.when(field.rlike(r"^[+-]?[0-9]{1,18}\z"), WHOLE)
        .when(field.rlike(r"^[+-]?[0-9]++(?:\.[0-9]++)?\z"), FRACTIONAL)
        .when(field != "", TEXT)
    )
