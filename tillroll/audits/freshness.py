"""Check the stored fact table's freshness against data ingested since it was built."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import transaction_month
from tillroll.functions.measures import sum_or_zero
from tillroll.operators.joins import lookup_join, partial_broadcast_join


def check_fact_freshness(
    sales: DataFrame, products: DataFrame, stores: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compare live and stored transactions and revenue by month, region category and product category.

    Live rows are the staged sales joined to the current catalogue. As in the fact table and the
    mart, duplicate product or store keys fan out the matching sales.
    """
    columns = [transaction_month(), "store_id", "product_category", "total_amount"]
    live_sales = partial_broadcast_join(
        sales, products.select("product_id", "product_category"), "product_id"
    )
    combined = live_sales.select(*columns, F.lit(True).alias("is_live")).union(
        fact.select(*columns, F.lit(False))
    )
    is_live = F.col("is_live")
    return (
        lookup_join(combined, stores.select("store_id", "region_category"), "store_id")
        .groupBy("transaction_month", "region_category", "product_category")
        .agg(
            F.count_if(is_live).alias("live_transactions"),
            F.count_if(~is_live).alias("stored_transactions"),
            sum_or_zero("total_amount", is_live).alias("live_revenue"),
            sum_or_zero("total_amount", ~is_live).alias("stored_revenue"),
        )
    )
