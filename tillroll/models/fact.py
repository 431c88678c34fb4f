"""Sales fact table: staged sales enriched with product category and list price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import transaction_month
from tillroll.functions.measures import percent
from tillroll.functions.parsing import line_amount
from tillroll.operators.joins import partial_broadcast_join
from tillroll.operators.upsert import upsert
from tillroll.sources.tables import Table

SALE_KEY = ["transaction_id", "transaction_date"]


def fact_table(spark: SparkSession, warehouse_dir: str) -> Table:
    return Table(
        spark,
        f"{warehouse_dir}/fct_sales",
        by_day=True,
        cluster_by=["product_id", "store_id", "customer_id"],
        derived={
            "transaction_month": transaction_month(),
            "total_amount": line_amount(
                F.col("quantity_sold"), F.col("price_per_unit")
            ),
            **_list_price_differences(),
        },
    )


def _list_price_differences() -> dict[str, Column]:
    difference = F.col("price_per_unit") - F.col("product_original_price")
    return {
        "price_difference": difference,
        "price_difference_pct": percent(difference, "product_original_price"),
    }


def build_sales_fact(
    sales: DataFrame, products: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Left join sales to the product catalogue, leaving product columns null for unmatched sales.

    Duplicate product IDs in the catalogue produce one row per match. ``passthrough_cols`` are
    selected from ``sales`` and placed last.
    """
    catalogue = products.select(
        "product_id",
        F.col("original_price").alias("product_original_price"),
        "product_category",
    )
    return partial_broadcast_join(sales, catalogue, "product_id").select(
        *SALE_KEY,
        transaction_month(),
        "customer_id",
        "product_id",
        "store_id",
        "salesperson_id",
        "quantity_sold",
        "price_per_unit",
        "total_amount",
        "product_original_price",
        "product_category",
        *[expr.alias(name) for name, expr in _list_price_differences().items()],
        "payment_method",
        "is_bank_transfer",
        "is_cash",
        *passthrough_cols,
    )


def upsert_batches(fact: Table, updates: DataFrame) -> None:
    """Upsert each batch in ascending ``batch_no`` order, skipping batches already merged."""
    batch_numbers = [
        row.batch_no for row in updates.select("batch_no").distinct().collect()
    ]
    for batch_no in sorted(batch_numbers):
        batch_df = updates.filter(F.col("batch_no") == batch_no)
        upsert(fact, batch_df, SALE_KEY, f"delivery-{batch_no}")
