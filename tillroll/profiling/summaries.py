"""Exact sales summaries: counts, date range, measure distributions and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    to_cents,
    correlation,
    mean_from_total,
    coalesce_zero,
    sum_or_zero,
    has_multiple_values,
    weighted_total,
)
from tillroll.functions.parsing import AMOUNT_TYPE, line_amount, parse_date
from tillroll.models.staging import MEASURES
from tillroll.operators.quantiles import QUARTILES, exact_quantiles
from tillroll.sources.scratch import materialize

_DISTINCT_COUNTS = {
    "total_customers": "customer_id",
    "total_products": "product_id",
    "total_stores": "store_id",
    "total_salespeople": "salesperson_id",
}


def summarise_dataset(raw_sales: DataFrame) -> DataFrame:
    """Return one row with the row count, range of parseable dates and distinct counts of raw ids.

    Null counts as a distinct id.
    """
    columns = [*_DISTINCT_COUNTS.values(), "transaction_date"]
    value_counts = (
        raw_sales.unpivot([], columns, "name", "value").groupBy("name", "value").count()
    )
    is_date = F.col("name") == "transaction_date"
    parsed_date = F.when(is_date, parse_date(F.col("value")))
    return value_counts.agg(
        sum_or_zero("count", is_date).alias("total_records"),
        F.date_format(F.min(parsed_date), "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.max(parsed_date), "yyyy-MM-dd").alias("end_date"),
        F.datediff(F.max(parsed_date), F.min(parsed_date)).alias("time_span_days"),
        *[
            F.count_if(F.col("name") == col).alias(name)
            for name, col in _DISTINCT_COUNTS.items()
        ],
    )


def unpivot_measures(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot quantity, price and amount into rows of ``column_name`` and ``value``."""
    cast_measures = df.select(
        *id_columns, *[F.col(name).cast(AMOUNT_TYPE) for name in MEASURES]
    )
    return cast_measures.unpivot(list(id_columns), MEASURES, "column_name", "value")


def build_measure_histogram(
    sales: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` per measure (``column_name``) and ``value``, including nulls."""
    pair_counts = sales.groupBy(*group_by, "quantity_sold", "price_per_unit").count()
    amount = line_amount(F.col("quantity_sold"), F.col("price_per_unit"))
    stacked = unpivot_measures(
        pair_counts.withColumn("total_amount", amount), [*group_by, "count"]
    )
    return stacked.groupBy(*group_by, "column_name", "value").agg(
        F.sum("count").alias("row_count")
    )


def histogram_value_count() -> Column:
    """Return an aggregate expression that counts a histogram's non-null values."""
    return sum_or_zero("row_count", F.isnotnull("value"))


def histogram_mean() -> Column:
    """Return an aggregate expression for a histogram's mean, computed from an exact total."""
    return mean_from_total(
        weighted_total("value", "row_count"), histogram_value_count()
    )


def summarise_measures(sales: DataFrame) -> DataFrame:
    """Compute summary statistics for each measure.

    Includes counts, mean, standard deviation, range, exact quartiles, skewness and excess kurtosis.
    """
    histogram = materialize(build_measure_histogram(sales))
    quartiles = exact_quantiles(histogram, ["column_name"], "value", QUARTILES)
    # Zero-count placeholders keep every measure in the summary when the input is empty.
    placeholders = sales.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(MEASURES)).alias("column_name"), F.col("id").alias("row_count")
    )
    padded_histogram = histogram.unionByName(placeholders, allowMissingColumns=True)

    # The median is within one standard deviation of the mean, so converting moments about the
    # median to central moments is numerically stable.
    n = histogram_value_count()
    offset = (F.col("value") - F.col("p50")).cast("double")
    a1, a2, a3, a4 = [
        F.try_divide(F.sum(offset**k * F.col("row_count")), n) for k in (1, 2, 3, 4)
    ]
    m2 = a2 - a1**2
    m3 = a3 - 3 * a1 * a2 + 2 * a1**3
    m4 = a4 - 4 * a1 * a3 + 6 * a1**2 * a2 - 3 * a1**4
    return (
        padded_histogram.join(F.broadcast(quartiles), "column_name", "left")
        .groupBy("column_name")
        .agg(
            n.alias("value_count"),
            (F.sum("row_count") - n).alias("null_count"),
            F.count_if(F.col("row_count") > 0).alias("unique_values"),
            histogram_mean().alias("mean_value"),
            F.sqrt(F.try_divide(m2 * n, n - 1)).alias("std_value"),
            F.min("value").cast("double").alias("min_value"),
            F.max("value").cast("double").alias("max_value"),
            *[F.max(name).cast("double").alias(name) for name in QUARTILES],
            F.try_divide(m3, m2**1.5).alias("skewness"),
            (F.try_divide(m4, m2**2) - 3).alias("kurtosis"),
        )
    )


def correlate_measures(sales: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of measures, treating nulls as 0."""

    def compute_coefficient(a: str, b: str) -> Column:
        if a == b:
            return F.when(has_multiple_values(coalesce_zero(a)), 1.0)
        return correlation(*[to_cents(coalesce_zero(name)) for name in sorted((a, b))])

    cells = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            compute_coefficient(a, b).alias("correlation"),
        )
        for a in MEASURES
        for b in MEASURES
    ]
    return sales.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
