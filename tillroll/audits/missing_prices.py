"""Impute missing sale prices and estimate the revenue that the models omit as a result."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import is_non_empty, line_amount
from tillroll.operators.joins import lookup_join
from tillroll.operators.quantiles import exact_quantiles
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN

_PRODUCT_DAY_KEY = ["product_id", DATE_COLUMN]


def estimate_missing_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sale without a parseable price, with an estimated price and its source.

    ``price_source`` is ``sales`` for the lower median of the product's positive prices on
    ``source_date``, the latest date with such prices on or before the sale. It falls back to
    ``list`` for the product's highest positive list price, and is otherwise ``none``.
    """
    price = F.col("price_per_unit")
    price_counts = sales.groupBy(*_PRODUCT_DAY_KEY, price).agg(
        F.count("*").alias("row_count")
    )
    prices = materialize(price_counts).filter(
        is_non_empty("product_id") & F.isnotnull(DATE_COLUMN)
    )

    # Window partitions stay small: one row per day, even for the best-selling product.
    window = Window.partitionBy("product_id").orderBy(DATE_COLUMN)
    gaps = materialize(
        prices.groupBy(*_PRODUCT_DAY_KEY)
        .agg(
            F.bool_or(price > 0).alias("gives"),
            F.bool_or(price.isNull()).alias("lacks"),
        )
        .withColumn(
            "source_date",
            F.max(F.when(F.col("gives"), F.col(DATE_COLUMN))).over(window),
        )
        .filter("lacks and source_date is not null")
        .select(*_PRODUCT_DAY_KEY, "source_date")
    )
    join_keys = ["product_id", "source_date"]
    candidates = prices.filter(price > 0).withColumnRenamed(DATE_COLUMN, "source_date")
    source_prices = materialize(
        lookup_join(candidates, gaps.select(*join_keys), join_keys, "semi")
    )
    medians = exact_quantiles(
        source_prices, join_keys, "price_per_unit", {"sold_at": 0.5}
    )
    list_prices = (
        products.filter(is_non_empty("product_id") & (F.col("original_price") > 0))
        .groupBy("product_id")
        .agg(F.max("original_price").alias("listed_at"))
    )

    unpriced = sales.filter(price.isNull())
    unpriced = lookup_join(
        unpriced, materialize(gaps.join(medians, join_keys)), _PRODUCT_DAY_KEY
    )
    estimated_price = F.coalesce("sold_at", "listed_at")
    price_source = F.when(F.isnotnull("sold_at"), "sales").when(
        F.isnotnull("listed_at"), "list"
    )
    return lookup_join(unpriced, list_prices, "product_id").select(
        "transaction_id",
        DATE_COLUMN,
        "product_id",
        "store_id",
        "quantity_sold",
        estimated_price.alias("estimated_price"),
        line_amount(F.col("quantity_sold"), estimated_price).alias("estimated_amount"),
        price_source.otherwise("none").alias("price_source"),
        "source_date",
    )
