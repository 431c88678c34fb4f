"""Queries that build the warehouse models from a directory of raw tables.

Queries that persist a table write it to a scratch warehouse, then read it back as the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import daily, dimensions, history, versions
from tillroll.models.fact import SALE_KEY, build_sales_fact, fact_table, upsert_batches
from tillroll.models.inputs import InputTables
from tillroll.models.staging import (
    RUN_TIME_COLUMN,
    register_staging_view,
    stage_products,
    with_run_time,
)
from tillroll.operators.joins import lookup_join
from tillroll.sources.raw import as_initial_delivery, union_with_deliveries
from tillroll.sources.scratch import materialize, create_scratch_folder
from tillroll.sources.tables import get_distinct_dates


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_sales`` view: trimmed, typed sales with line amount and payment flags."""
    return register_staging_view(
        InputTables(spark, data_dir).sales(), "stg_sales"
    ).drop(RUN_TIME_COLUMN)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_products`` view: products with price tier, rank and percentile."""
    products = stage_products(InputTables(spark, data_dir).raw("raw_products"))
    return register_staging_view(products, "stg_products").drop(RUN_TIME_COLUMN)


def stg_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_stores`` view: stores with region category and store count per region."""
    return register_staging_view(
        InputTables(spark, data_dir).stores(), "stg_stores"
    ).drop(RUN_TIME_COLUMN)


def fct_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table, partitioned by day and clustered, and read it back."""
    inputs = InputTables(spark, data_dir)
    fact = fact_table(spark, create_scratch_folder(spark, "warehouse"))
    fact.replace(
        build_sales_fact(
            with_run_time(inputs.sales()), inputs.products(), RUN_TIME_COLUMN
        )
    )
    return fact.read().drop(RUN_TIME_COLUMN)


def _build_fact_updates(sales: DataFrame, products: DataFrame) -> DataFrame:
    return build_sales_fact(with_run_time(sales), products, "batch_no", RUN_TIME_COLUMN)


def fct_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, then upsert each batch of new, late and corrected sales in order."""
    inputs = InputTables(spark, data_dir)
    products = inputs.products()
    fact = fact_table(spark, create_scratch_folder(spark, "warehouse"))
    fact.replace(
        _build_fact_updates(as_initial_delivery(inputs.sales()), products), "history"
    )
    upsert_batches(fact, _build_fact_updates(inputs.deliveries(), products))
    return fact.read().drop(RUN_TIME_COLUMN)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension with lifetime sales and selling price versus list price."""
    inputs = InputTables(spark, data_dir)
    dim_df = dimensions.build_product_dimension(
        stage_products(inputs.raw("raw_products")), inputs.sales()
    )
    return (
        dimensions.product_table(spark, create_scratch_folder(spark, "warehouse"))
        .replace(dim_df)
        .read()
    )


def dim_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD type 2 product history from the initial and next catalogue snapshots."""
    inputs = InputTables(spark, data_dir)
    table = history.product_history_table(
        spark, create_scratch_folder(spark, "warehouse")
    )
    for export_no, products in enumerate(
        [inputs.products(), inputs.next_products()], start=1
    ):
        history.merge_product_snapshot(table, products, export_no)
    return table.read()


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product version and its effective date range, derived from dated snapshots."""
    return versions.build_product_versions(
        InputTables(spark, data_dir).product_exports()
    )


def sales_point_in_time_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its product's category and list price as of the sale date."""
    sales = InputTables(spark, data_dir).sales()
    return versions.join_prices_as_of_sale(
        sales, product_version_history(spark, data_dir)
    )


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store dimension with lifetime transactions and revenue for each staged store."""
    inputs = InputTables(spark, data_dir)
    dim_df = dimensions.build_store_dimension(inputs.stores(), inputs.sales())
    return (
        dimensions.store_table(spark, create_scratch_folder(spark, "warehouse"))
        .replace(dim_df)
        .read()
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension with lifetime sales, first and last purchase, and main store."""
    dim_df = dimensions.build_customer_dimension(InputTables(spark, data_dir).sales())
    return (
        dimensions.customer_table(spark, create_scratch_folder(spark, "warehouse"))
        .replace(dim_df)
        .read()
    )


def store_product_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales metrics per store and product."""
    inputs = InputTables(spark, data_dir)
    return daily.aggregate_store_product_daily(
        build_sales_fact(inputs.sales(), inputs.products())
    )


def product_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales metrics per product across all stores."""
    inputs = InputTables(spark, data_dir)
    return daily.aggregate_product_daily(
        build_sales_fact(inputs.sales(), inputs.products())
    )


def category_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales metrics per category across all stores."""
    inputs = InputTables(spark, data_dir)
    return daily.aggregate_category_daily(
        build_sales_fact(inputs.sales(), inputs.products())
    )


def _daily_revenue(inputs: InputTables) -> DataFrame:
    return daily.aggregate_sales_by_store_product_day(inputs.sales()).drop(
        "avg_selling_price"
    )
