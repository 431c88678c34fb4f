"""Staging models: trim and cast the raw tables. Invalid and duplicate rows are retained."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import labels
from tillroll.functions.parsing import (
    line_amount,
    parse_date,
    parse_price,
    parse_quantity,
)
from tillroll.operators.ordering import GroupOrder
from tillroll.sources.raw import STORE_COLUMNS
from tillroll.sources.scratch import materialize

RUN_TIME_COLUMN = "updated_at"
MEASURES = ["quantity_sold", "price_per_unit", "total_amount"]


def _trim_columns(*names: str) -> list[Column]:
    return [F.trim(name).alias(name) for name in names]


def stage_sales(raw_sales: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return typed sales with the total amount and payment flags, then ``passthrough_cols``.

    The flags use the untrimmed payment method, so ``Cash`` padded with whitespace is not flagged.
    """
    typed_df = raw_sales.withColumns(
        {
            "quantity_sold": parse_quantity(F.col("quantity_sold")),
            "price_per_unit": parse_price(F.col("price_per_unit")),
            "transaction_date": parse_date(F.col("transaction_date")),
        }
    )
    return typed_df.select(
        *_trim_columns("transaction_id", "customer_id", "product_id"),
        "quantity_sold",
        "price_per_unit",
        line_amount(F.col("quantity_sold"), F.col("price_per_unit")).alias(
            "total_amount"
        ),
        "transaction_date",
        *_trim_columns("salesperson_id", "payment_method", "store_id"),
        (typed_df.payment_method == labels.BANK_TRANSFER).alias("is_bank_transfer"),
        (typed_df.payment_method == labels.CASH).alias("is_cash"),
        *passthrough_cols,
    )


def clean_products(raw_products: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the typed product catalogue with price tiers, which is sufficient for joins."""
    typed_df = raw_products.select(
        *_trim_columns("product_id", "product_name", "product_category", "supplier_id"),
        parse_price(F.col("orig_price")).alias("original_price"),
        *passthrough_cols,
    )
    return typed_df.withColumn("price_tier", labels.price_tier(F.col("original_price")))


def stage_products(raw_products: DataFrame) -> DataFrame:
    """Clean the catalogue and add each product's price rank and percentile within its category."""
    # The serial number breaks ties, so even a large set of duplicates can be split across tasks.
    products = materialize(
        clean_products(raw_products).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    price_order = GroupOrder(
        products,
        ["product_category"],
        "original_price",
        ties=["product_id", "product_name", "supplier_id", "serial"],
        descending=True,
    )
    return price_order.with_rank(
        products, "price_rank_in_category", "price_percentile"
    ).drop("serial")


def stage_stores(raw_stores: DataFrame) -> DataFrame:
    """Trim the store columns and add the region category and store count per region.

    The category and Midwest flag use the untrimmed region; the count uses the trimmed one. The
    table is manually maintained and doesn't grow with sales, so a plain window is sufficient.
    """
    stores = raw_stores.select(
        *_trim_columns(*STORE_COLUMNS),
        labels.region_category(raw_stores.region).alias("region_category"),
        (raw_stores.region == "Midwest").alias("is_midwest"),
    )
    return stores.withColumn(
        "stores_in_region", F.count("*").over(Window.partitionBy("region"))
    )


def with_run_time(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add the run timestamp (default: now) as a literal, so it is stable across reads and retries."""
    return df.withColumn(
        RUN_TIME_COLUMN, F.lit(run_time or datetime.now().astimezone())
    )


def register_staging_view(
    staged_df: DataFrame, name: str, run_time: datetime | None = None
) -> DataFrame:
    """Add the run timestamp and register a temp view for downstream models and SQL users."""
    view = with_run_time(staged_df, run_time)
    view.createOrReplaceTempView(name)
    return view
