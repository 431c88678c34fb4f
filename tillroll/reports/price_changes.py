"""Impact of list price changes on product sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_or_zero
from tillroll.operators.joins import lookup_join
from tillroll.operators.quantiles import exact_quantiles
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN

_PRICE_CHANGE_KEYS = ["product_id", "change_date"]


def compute_price_change_impact(
    sales: DataFrame, versions: DataFrame, days: int = 14
) -> DataFrame:
    """Compare sales in the ``days`` before and after each change between non-null list prices.

    The "after" period starts on the change date. A product reappearing in the catalogue is not a
    price change. Periods may overlap, so a sale can count towards several changes. Empty sums are
    0. The median price is the lower median, or null if the period has no prices.
    """
    old_price = F.lag("original_price").over(
        Window.partitionBy("product_id").orderBy("version_no")
    )
    changes = materialize(
        versions.withColumn("old_price", old_price)
        .withColumnsRenamed(
            {"valid_from": "change_date", "original_price": "new_price"}
        )
        .filter("change_type = 'changed' and old_price <> new_price")
        .select(*_PRICE_CHANGE_KEYS, "old_price", "new_price")
    )
    day_offset = F.datediff(DATE_COLUMN, "change_date")
    histogram = materialize(
        lookup_join(sales, changes.select(*_PRICE_CHANGE_KEYS), "product_id", "inner")
        .filter(day_offset.between(-days, days - 1))
        .groupBy(
            *_PRICE_CHANGE_KEYS, (day_offset >= 0).alias("is_after"), "price_per_unit"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.sum("quantity_sold").alias("units"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    medians = exact_quantiles(
        histogram, [*_PRICE_CHANGE_KEYS, "is_after"], "price_per_unit", {"median": 0.5}
    )

    periods = {"before": ~F.col("is_after"), "after": F.col("is_after")}
    sum_columns = {"transactions": "row_count", "units": "units", "revenue": "revenue"}
    return (
        changes.unionByName(histogram, allowMissingColumns=True)
        .unionByName(medians, allowMissingColumns=True)
        .groupBy(*_PRICE_CHANGE_KEYS)
        .agg(
            *[F.max(name).alias(name) for name in ("old_price", "new_price")],
            *[
                sum_or_zero(column, in_period).alias(f"{name}_{period}")
                for name, column in sum_columns.items()
                for period, in_period in periods.items()
            ],
            *[
                F.max(F.when(in_period, F.col("median"))).alias(
                    f"median_price_{period}"
                )
                for period, in_period in periods.items()
            ],
        )
    )
