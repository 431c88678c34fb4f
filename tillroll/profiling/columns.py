"""Column profiling for raw sales: most frequent values and format patterns."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_or_zero
from tillroll.functions.parsing import (
    is_non_empty,
    parse_date,
    parse_price,
    parse_quantity,
)
from tillroll.sources.raw import SALES_COLUMNS

CATEGORICAL_COLUMNS = [
    "customer_id",
    "product_id",
    "salesperson_id",
    "payment_method",
    "store_id",
]

_PARSERS = {
    "quantity_sold": parse_quantity,
    "price_per_unit": parse_price,
    "transaction_date": parse_date,
}
# Maps each pattern symbol to the character class it represents.
_PATTERN_SYMBOLS = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "a": string.ascii_lowercase,
}


def summarise_categories(raw_sales_df: DataFrame) -> DataFrame:
    """Compute null, empty and padded counts, cardinality and mode for each categorical column.

    Values are trimmed first to match staging. Cardinality and mode exclude nulls and empty strings.
    """
    raw_value = F.col("spelling")
    row_count = F.col("rows")
    value_counts_df = (
        raw_sales_df.unpivot([], CATEGORICAL_COLUMNS, "column_name", "spelling")
        .groupBy("column_name", raw_value)
        .count()
        .groupBy("column_name", F.trim(raw_value).alias("value"))
        .agg(
            F.sum("count").alias("rows"),
            sum_or_zero("count", raw_value != F.trim(raw_value)).alias("padded"),
        )
    )
    has_value = is_non_empty("value")
    return value_counts_df.groupBy("column_name").agg(
        sum_or_zero(row_count, F.isnull("value")).alias("null_count"),
        sum_or_zero(row_count, F.col("value") == "").alias("empty_count"),
        F.sum("padded").alias("padded_count"),
        F.count_if(has_value).alias("unique_values"),
        F.count_if(has_value & (row_count == 1)).alias("single_use_values"),
        F.min(F.when(has_value, F.struct(-row_count, "value")))["value"].alias(
            "top_value"
        ),
        (F.max(F.when(has_value, row_count)) / F.sum(row_count)).alias("top_share"),
    )


def profile_value_patterns(raw_sales_df: DataFrame) -> DataFrame:
    """Count total rows and rows that staging cannot parse, by column and format pattern.

    In a pattern, ``9`` is one digit, ``A`` a run of uppercase letters and ``a`` a run of lowercase
    letters. Other characters are preserved, which makes format drift easy to spot, such as a POS
    terminal that starts sending ``9999-99-99`` or ``$99.99``.
    """

    def build_pattern_struct(name: str) -> Column:
        symbols = "".join(
            symbol * len(characters) for symbol, characters in _PATTERN_SYMBOLS.items()
        )
        is_unparseable = (
            _PARSERS[name](F.col(name)).isNull() if name in _PARSERS else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.translate(name, "".join(_PATTERN_SYMBOLS.values()), symbols).alias(
                "symbols"
            ),
            is_unparseable.alias("is_unreadable"),
        )

    pattern = F.regexp_replace(F.regexp_replace("symbols", "A+", "A"), "a+", "a")
    return (
        raw_sales_df.select(
            F.inline(F.array(*map(build_pattern_struct, SALES_COLUMNS)))
        )
        .groupBy("column_name", "symbols")
        .agg(
            F.count("*").alias("rows"), F.count_if("is_unreadable").alias("unreadable")
        )
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("unreadable").alias("unreadable_rows"),
        )
    )
