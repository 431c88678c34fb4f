"""Daily aggregates of the sales fact table by store and product, by product, and by category.

Averages are carried as a sum and a count until the final step. This keeps the measures additive, so
the mart can roll up to coarser grains without rescanning the fact table.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import mean_from_total, percent, snap_to_zero
from tillroll.operators.grouping import transform_by_key
from tillroll.operators.joins import join_on_keys
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN

STORE_PRODUCT_DAY_KEYS = [DATE_COLUMN, "store_id", "product_id"]

VOLUME_TOTALS = ["total_units", "total_revenue", "price_sum", "price_count"]
TRANSACTION_TOTALS = [
    "total_transactions",
    "amount_count",
    "bank_transfer_revenue",
    "cash_revenue",
]
DEVIATION_TOTALS = [
    "deviation_sum",
    "deviation_count",
    "deviation_pct",
    "deviation_pct_count",
]


def totals(names: Iterable[str]) -> list[Column]:
    """Return aggregate expressions for the named additive measures of the fact table."""

    def sum_revenue_where(flag_col: str) -> Column:
        return F.sum(F.when(F.col(flag_col), F.col("total_amount")).otherwise(0))

    agg_exprs = {
        "total_units": F.sum("quantity_sold"),
        "total_revenue": F.sum("total_amount"),
        "price_sum": F.sum("price_per_unit"),
        "price_count": F.count("price_per_unit"),
        "total_transactions": F.count("*"),
        "amount_count": F.count("total_amount"),
        "bank_transfer_revenue": sum_revenue_where("is_bank_transfer"),
        "cash_revenue": sum_revenue_where("is_cash"),
        "deviation_sum": F.sum("price_difference"),
        "deviation_count": F.count("price_difference"),
        "deviation_pct": F.sum("price_difference_pct"),
        "deviation_pct_count": F.count("price_difference_pct"),
    }
    return [agg_exprs[name].alias(name) for name in names]


def mean_price(prefix: str = "") -> Column:
    """Compute the unweighted mean price from ``VOLUME_TOTALS`` columns with this ``prefix``."""
    return mean_from_total(f"{prefix}price_sum", f"{prefix}price_count")


def mean_amount() -> Column:
    return mean_from_total("total_revenue", "amount_count")


def mean_deviations(prefix: str = "") -> dict[str, Column]:
    """Compute mean deviations from list price, using ``DEVIATION_TOTALS`` with this ``prefix``."""
    mean = mean_from_total(f"{prefix}deviation_sum", f"{prefix}deviation_count")
    mean_pct = F.try_divide(f"{prefix}deviation_pct", f"{prefix}deviation_pct_count")
    return {
        "avg_price_deviation": mean,
        "avg_price_deviation_pct": snap_to_zero(mean_pct),
    }


def with_daily_shares(
    df: DataFrame, detail_df: DataFrame, units_col: str, revenue_col: str
) -> DataFrame:
    """Add each product's share of daily units and revenue, using totals from ``detail_df``."""
    daily_totals = detail_df.groupBy(DATE_COLUMN).agg(
        F.sum(units_col).alias("_units"), F.sum(revenue_col).alias("_revenue")
    )
    share_cols = {
        "daily_quantity_share": percent("product_total_units", "_units"),
        "daily_revenue_share": percent("product_total_revenue", "_revenue"),
    }
    # Safe to broadcast: two-digit years limit the daily totals to 100 years of dates.
    joined_df = join_on_keys(
        df, F.broadcast(daily_totals), [DATE_COLUMN], "left", nulls_match=True
    )
    return joined_df.withColumns(share_cols).drop("_units", "_revenue")


def aggregate_store_product_daily(fact: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, customers, payment split and prices by store, product and day."""
    agg_df = fact.groupBy(*STORE_PRODUCT_DAY_KEYS, "product_category").agg(
        *totals(VOLUME_TOTALS + TRANSACTION_TOTALS),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.max("price_per_unit").alias("max_selling_price"),
        F.min("price_per_unit").alias("min_selling_price"),
    )
    return agg_df.select(
        *STORE_PRODUCT_DAY_KEYS,
        "product_category",
        "total_transactions",
        "total_units",
        "total_revenue",
        "unique_customers",
        F.isnotnull("product_id").cast("long").alias("unique_products"),
        mean_amount().alias("avg_transaction_value"),
        "bank_transfer_revenue",
        "cash_revenue",
        mean_price().alias("avg_selling_price"),
        "max_selling_price",
        "min_selling_price",
    )


def aggregate_product_daily(fact: DataFrame) -> DataFrame:
    """Compute daily product totals, store and customer counts, shares and list price deviation."""
    group_keys = [DATE_COLUMN, "product_id"]

    def aggregate_sales(
        sales: DataFrame, count_distinct: Callable[[str], Column]
    ) -> DataFrame:
        return sales.groupBy(*group_keys).agg(
            *totals(VOLUME_TOTALS + DEVIATION_TOTALS),
            count_distinct("store_id").cast("long").alias("stores"),
            count_distinct("customer_id").cast("long").alias("customers"),
        )

    # Two count_distinct calls triple the rows, so use them only for keys too large for collect_set.
    agg_df = transform_by_key(
        fact,
        group_keys,
        lambda sales: aggregate_sales(sales, lambda name: F.size(F.collect_set(name))),
        lambda sales: aggregate_sales(sales, F.count_distinct),
    )
    metric_cols = {
        "product_total_units": F.col("total_units"),
        "product_total_revenue": F.col("total_revenue"),
        "product_avg_price": mean_price(),
        "product_selling_stores": F.col("stores"),
        "product_unique_customers": F.col("customers"),
    }
    deviation_cols = mean_deviations()
    daily_df = materialize(
        agg_df.withColumns(metric_cols | deviation_cols).select(
            "product_id", DATE_COLUMN, *metric_cols, *deviation_cols
        )
    )
    return with_daily_shares(
        daily_df, daily_df, "product_total_units", "product_total_revenue"
    ).select(
        "product_id",
        DATE_COLUMN,
        *metric_cols,
        "daily_quantity_share",
        "daily_revenue_share",
        *deviation_cols,
    )


def aggregate_category_daily(fact: DataFrame) -> DataFrame:
    """Compute daily category totals, distinct product and store counts, and revenue share."""
    agg_df = fact.groupBy(DATE_COLUMN, "product_category").agg(
        *totals(VOLUME_TOTALS),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("store_id").alias("stores"),
    )
    return compute_category_metrics(agg_df)


def compute_category_metrics(agg_df: DataFrame) -> DataFrame:
    """Derive daily category metrics from ``VOLUME_TOTALS``, ``products`` and ``stores``."""
    daily_revenue = F.sum("total_revenue").over(Window.partitionBy(DATE_COLUMN))
    return agg_df.select(
        DATE_COLUMN,
        "product_category",
        F.col("products").alias("category_unique_products"),
        F.col("total_units").alias("category_units_sold"),
        F.col("total_revenue").alias("category_revenue"),
        mean_price().alias("category_avg_price"),
        F.col("stores").alias("category_selling_stores"),
        percent("total_revenue", daily_revenue).alias("category_revenue_share"),
    )


def aggregate_sales_by_store_product_day(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and mean price from staged sales at the grain used for ranks and trends."""
    agg_df = sales.groupBy(*STORE_PRODUCT_DAY_KEYS).agg(*totals(VOLUME_TOTALS))
    return agg_df.select(
        *STORE_PRODUCT_DAY_KEYS,
        "total_revenue",
        mean_price().alias("avg_selling_price"),
    )
