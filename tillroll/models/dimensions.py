"""Product, store and customer dimensions, enriched with lifetime sales metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    mean_from_total,
    coalesce_zero,
    percent,
    sum_or_zero,
)
from tillroll.functions.parsing import is_non_empty
from tillroll.operators.grouping import transform_by_key
from tillroll.operators.joins import lookup_join, partial_broadcast_join, salted_join
from tillroll.sources.tables import Table


def product_table(spark: SparkSession, warehouse_dir: str) -> Table:
    return Table(
        spark,
        f"{warehouse_dir}/dim_products",
        cluster_by=["product_category", "product_id"],
    )


def store_table(spark: SparkSession, warehouse_dir: str) -> Table:
    return Table(
        spark, f"{warehouse_dir}/dim_stores", cluster_by=["region", "store_name"]
    )


def customer_table(spark: SparkSession, warehouse_dir: str) -> Table:
    return Table(spark, f"{warehouse_dir}/dim_customers", cluster_by=["customer_id"])


def build_product_dimension(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Enrich staged products with lifetime sales and compare mean selling price to list price."""
    lifetime_sales = sales.groupBy("product_id").agg(
        F.count("*").alias("transactions"),
        F.sum("quantity_sold").alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.sum("price_per_unit").alias("price_sum"),
        F.count("price_per_unit").alias("price_count"),
    )
    mean_price = mean_from_total("price_sum", "price_count")
    # Compare totals rather than a rounded mean, so sales at list price differ by exactly zero.
    list_price_total = F.col("original_price") * F.col("price_count")
    price_diff = F.col("price_sum") - list_price_total
    return salted_join(products, lifetime_sales, ["product_id"]).select(
        *products.columns,
        coalesce_zero("transactions").alias("total_transactions"),
        coalesce_zero("units").alias("total_units_sold"),
        coalesce_zero("revenue").alias("total_revenue"),
        F.coalesce(mean_price, F.col("original_price").cast("double")).alias(
            "avg_selling_price"
        ),
        F.coalesce(price_diff > 0, F.lit(False)).alias("is_price_increased"),
        coalesce_zero(percent(price_diff, list_price_total)).alias(
            "price_change_percentage"
        ),
    )


def build_store_dimension(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Enrich staged stores with lifetime transaction count and revenue."""
    lifetime_sales = sales.groupBy("store_id").agg(
        F.count("*").alias("transactions"), F.sum("total_amount").alias("revenue")
    )
    return stores.join(lifetime_sales, "store_id", "left").select(
        *stores.columns,
        coalesce_zero("transactions").alias("total_transactions"),
        coalesce_zero("revenue").alias("total_revenue"),
    )


def build_customer_dimension(sales: DataFrame) -> DataFrame:
    """Compute lifetime sales, first and last purchase, and main store per non-empty customer ID."""
    customer_sales = sales.filter(is_non_empty("customer_id"))
    return transform_by_key(
        customer_sales,
        ["customer_id"],
        _aggregate_customers,
        _aggregate_skewed_customers,
    )


def _aggregate_customers(sales: DataFrame) -> DataFrame:
    """Build dimension rows for customers whose sales fit in a single task."""
    return sales.groupBy("customer_id").agg(
        F.count("*").alias("total_transactions"),
        sum_or_zero("quantity_sold").alias("total_units"),
        sum_or_zero("total_amount").alias("total_revenue"),
        F.size(F.collect_set("product_id")).cast("long").alias("unique_products"),
        F.size(F.collect_set("transaction_date")).cast("long").alias("active_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.mode("store_id", deterministic=True).alias("main_store_id"),
    )


def _aggregate_skewed_customers(sales: DataFrame) -> DataFrame:
    """Build dimension rows for customers with too many sales for a single task.

    Grouping sets pre-aggregate each customer by product, by day and by store in one pass. This
    spreads hot keys such as the walk-in ID across tasks and turns distinct counts into plain counts.
    """
    group_cols = ["product_id", "transaction_date", "store_id"]
    grouping_sets = [["customer_id", col_name] for col_name in group_cols]
    subtotals = sales.groupingSets(grouping_sets, "customer_id", *group_cols).agg(
        (F.grouping("store_id") == 0).alias("is_store_total"),
        F.count("*").alias("transactions"),
        F.sum("quantity_sold").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    is_store_total = F.col("is_store_total")
    store_sort_key = F.struct(-F.col("transactions"), "store_id")
    return subtotals.groupBy("customer_id").agg(
        sum_or_zero("transactions", is_store_total).alias("total_transactions"),
        sum_or_zero("units", is_store_total).alias("total_units"),
        sum_or_zero("revenue", is_store_total).alias("total_revenue"),
        F.count("product_id").alias("unique_products"),
        F.count("transaction_date").alias("active_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.min(F.when(F.isnotnull("store_id"), store_sort_key))["store_id"].alias(
            "main_store_id"
        ),
    )


def build_store_calendar(
    stores: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per non-null ``store_id`` and ``calendar_date`` in the inclusive range."""
    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    return (
        stores.select("store_id").dropna().distinct().withColumn("calendar_date", dates)
    )


def with_region(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Look up ``region`` by store, using the minimum if a store has several."""
    return lookup_join(
        df, stores.groupBy("store_id").agg(F.min("region").alias("region")), "store_id"
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Look up ``product_category`` by product, using the minimum if a product has several."""
    min_category = F.min("product_category").alias("product_category")
    return partial_broadcast_join(
        df, products.groupBy("product_id").agg(min_category), "product_id"
    )
