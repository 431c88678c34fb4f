"""Revenue by period, region, category, payment method and product."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import BANK_TRANSFER, CASH, transaction_month
from tillroll.functions.measures import coalesce_zero, percent, sum_or_zero
from tillroll.functions.parsing import ascii_upper, is_non_empty
from tillroll.models.daily import totals
from tillroll.models.dimensions import build_store_calendar, with_category, with_region
from tillroll.operators.grouping import transform_by_key
from tillroll.operators.ordering import GroupOrder
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN

MONTH = "transaction_month"

# ABC thresholds: a product gets the first class whose threshold exceeds the cumulative revenue
# percentage of the products ranked above it.
REVENUE_CLASSES = {"A": 80, "B": 95}
LAST_REVENUE_CLASS = "C"


def build_date_range_report(
    fact: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate sales by store and category over an inclusive date range.

    On the stored fact table, partition pruning skips dates outside the range.
    """
    return (
        fact.filter(F.col(DATE_COLUMN).between(start_date, end_date))
        .groupBy("store_id", "product_category")
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_distinct(DATE_COLUMN).alias("selling_days"),
            F.count_distinct("customer_id").alias("unique_customers"),
            *totals(["total_units", "total_revenue"]),
        )
    )


def build_monthly_rollup(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by region and category.

    Includes all subtotals, each with an exact distinct customer count.
    """
    enriched = with_region(with_category(sales, products), stores)
    additive_cols = ["total_transactions", "total_units", "total_revenue"]
    dimensions = ["region", "product_category"]
    grains = {
        "region_and_category": dimensions,
        "region": ["region"],
        "category": ["product_category"],
        "month": [],
    }
    grain_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            *[
                F.when(F.lit(dim in group_cols), F.col(dim)).alias(dim)
                for dim in dimensions
            ],
            F.col(f"new_to_{grain}").alias("unique_customers"),
        )
        for grain, group_cols in grains.items()
    ]

    def aggregate_with_customer_counts(df: DataFrame) -> DataFrame:
        """Pre-aggregate sales, counting each customer once per group at each grain.

        Distinct counts are not additive, so flag each customer's first row and sum the flags.
        """
        first_row_flags = {}
        for grain, group_cols in grains.items():
            window = Window.partitionBy("customer_id", MONTH, *group_cols).orderBy(
                *dimensions
            )
            is_first = F.isnotnull("customer_id") & (F.row_number().over(window) == 1)
            first_row_flags[f"new_to_{grain}"] = is_first.cast("long")
        return (
            df.groupBy("customer_id", MONTH, *dimensions)
            .agg(*totals(additive_cols))
            .withColumns(first_row_flags)
            .groupBy(MONTH, *dimensions)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in [*additive_cols, *first_row_flags]
                ]
            )
        )

    with_month = enriched.withColumn(MONTH, transaction_month())
    measure_cols = [additive_cols[0], "unique_customers", *additive_cols[1:]]
    return (
        materialize(
            transform_by_key(
                with_month, ["customer_id"], aggregate_with_customer_counts
            )
        )
        .filter(F.isnotnull(MONTH))
        .select(MONTH, F.inline(F.array(*grain_structs)), *additive_cols)
        .groupBy(MONTH, "grain", *dimensions)
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
    )


def with_revenue_rank(df: DataFrame, group_by: list[str], tiebreaker: str) -> DataFrame:
    """Add ``revenue_rank``, ``revenue_so_far`` and ``revenue_in_group``.

    Revenue ties are broken by the ``tiebreaker`` column.
    """
    materialized = materialize(df)
    order = GroupOrder(
        materialized, group_by, "total_revenue", [tiebreaker], descending=True
    )
    weights = {"rows": F.lit(1), "revenue": F.col("total_revenue")}
    ranked = order.with_running_totals(materialized, weights)
    return ranked.withColumnRenamed("rows_so_far", "revenue_rank").drop("rows_in_group")


def revenue_share() -> Column:
    """Return a ranked row's revenue as a percentage of its group total."""
    return percent("total_revenue", "revenue_in_group").alias("revenue_share")


def get_top_products(sales: DataFrame, stores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products per region and month, with revenue share and prior-month rank."""
    by_product = (
        with_region(sales, stores)
        .groupBy("region", transaction_month(), "product_id")
        .agg(*totals(["total_revenue"]))
        .dropna(subset=[MONTH, "product_id", "total_revenue"])
    )
    product_window = Window.partitionBy("product_id", "region").orderBy(MONTH)
    sold_last_month = F.lag(MONTH).over(product_window) == F.add_months(MONTH, -1)
    previous_rank = F.when(sold_last_month, F.lag("revenue_rank").over(product_window))
    return (
        with_revenue_rank(by_product, ["region", MONTH], "product_id")
        .select(*by_product.columns, "revenue_rank", revenue_share())
        .withColumn("previous_rank", previous_rank)
        .filter(F.col("revenue_rank") <= top_n)
    )


def compute_payment_mix(sales: DataFrame) -> DataFrame:
    """Break down each store's monthly revenue by payment flag.

    ``unflagged_revenue`` is cash or bank transfer revenue that the flags miss because of case or
    whitespace differences in the payment method.
    """
    by_method = sales.groupBy(
        "store_id", transaction_month(), "payment_method", "is_cash", "is_bank_transfer"
    ).agg(F.sum("total_amount").alias("revenue"))
    is_other = ~(F.col("is_cash") | F.col("is_bank_transfer")).eqNullSafe(True)
    is_known_method = ascii_upper(F.col("payment_method")).isin(
        CASH.upper(), BANK_TRANSFER.upper()
    )
    return (
        by_method.groupBy("store_id", MONTH)
        .agg(
            sum_or_zero("revenue").alias("total_revenue"),
            sum_or_zero("revenue", F.col("is_cash")).alias("cash_revenue"),
            sum_or_zero("revenue", F.col("is_bank_transfer")).alias(
                "bank_transfer_revenue"
            ),
            sum_or_zero("revenue", is_other).alias("other_revenue"),
            sum_or_zero("revenue", is_other & is_known_method).alias(
                "unflagged_revenue"
            ),
        )
        .withColumn("cash_share", percent("cash_revenue", "total_revenue"))
    )


def compute_calendar_trend(
    sales: DataFrame, stores: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute revenue for each store in ``stores`` on every calendar day in the range.

    Includes day-over-day and week-over-week changes, and rolling 7-day and month-to-date totals.
    """
    lookback_start = min(start_date - timedelta(days=7), start_date.replace(day=1))
    revenue = (
        sales.filter(F.col(DATE_COLUMN).between(lookback_start, end_date))
        .groupBy("store_id", F.col(DATE_COLUMN).alias("calendar_date"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    daily_revenue = coalesce_zero("revenue")
    store_window = Window.partitionBy("store_id").orderBy("calendar_date")
    month_window = store_window.partitionBy(
        "store_id", F.trunc("calendar_date", "month")
    )
    return (
        build_store_calendar(stores, lookback_start, end_date)
        .join(revenue, ["store_id", "calendar_date"], "left")
        .select(
            "store_id",
            "calendar_date",
            daily_revenue.alias("daily_revenue"),
            (daily_revenue - F.lag(daily_revenue, 1).over(store_window)).alias(
                "day_change"
            ),
            (daily_revenue - F.lag(daily_revenue, 7).over(store_window)).alias(
                "week_change"
            ),
            F.sum(daily_revenue)
            .over(store_window.rowsBetween(-6, 0))
            .alias("revenue_7day"),
            F.sum(daily_revenue).over(month_window).alias("month_to_date_revenue"),
        )
        .filter(F.col("calendar_date") >= start_date)
    )


def compute_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank products with positive lifetime revenue, adding cumulative share and ABC class."""
    product_revenue = (
        sales.filter(is_non_empty("product_id"))
        .groupBy("product_id")
        .agg(*totals(["total_revenue"]))
        .filter("total_revenue > 0")
    )
    preceding_revenue = F.col("revenue_so_far") - F.col("total_revenue")
    class_exprs = [
        F.when(preceding_revenue * 100 < F.col("revenue_in_group") * threshold, name)
        for name, threshold in REVENUE_CLASSES.items()
    ]
    return with_revenue_rank(product_revenue, [], "product_id").select(
        *product_revenue.columns,
        "revenue_rank",
        F.col("revenue_so_far").alias("cumulative_revenue"),
        percent("revenue_so_far", "revenue_in_group").alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit(LAST_REVENUE_CLASS)).alias("revenue_class"),
    )
