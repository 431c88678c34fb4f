"""Performance rankings for salespeople and store managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import transaction_month
from tillroll.functions.measures import coalesce_zero, sum_or_zero
from tillroll.functions.parsing import is_non_empty
from tillroll.operators.joins import lookup_join
from tillroll.reports.revenue import MONTH, revenue_share, with_revenue_rank


def rank_salespeople(sales: DataFrame) -> DataFrame:
    """Rank each store's salespeople by monthly revenue, with customer counts and revenue share."""
    monthly = (
        sales.filter(is_non_empty("store_id") & is_non_empty("salesperson_id"))
        .groupBy("store_id", transaction_month(), "salesperson_id")
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_distinct("customer_id").alias("unique_customers"),
            sum_or_zero("total_amount").alias("total_revenue"),
        )
        .filter(F.isnotnull(MONTH))
    )
    ranked = with_revenue_rank(monthly, ["store_id", MONTH], "salesperson_id")
    return ranked.select(*monthly.columns, "revenue_rank", revenue_share())


def rank_managers(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank managers by lifetime revenue across their stores, deduplicating store assignments."""
    assignments = stores.dropna(subset="manager_id")
    managers = assignments.groupBy("manager_id").agg(
        F.min("manager_name").alias("manager_name"),
        F.count_distinct("store_id").alias("store_count"),
    )
    metrics = {
        "total_transactions": F.count("*"),
        "unique_customers": F.count_distinct("customer_id"),
        "unique_salespeople": F.count_distinct("salesperson_id"),
        "total_revenue": F.sum("total_amount"),
    }
    sales_by_manager = (
        lookup_join(
            sales,
            assignments.select("store_id", "manager_id").distinct(),
            "store_id",
            "inner",
        )
        .groupBy("manager_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    totals = managers.join(sales_by_manager, "manager_id", "left").withColumns(
        {name: coalesce_zero(name) for name in metrics}
    )
    return with_revenue_rank(totals, [], "manager_id").select(
        *totals.columns, "revenue_rank"
    )
