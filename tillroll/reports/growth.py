"""Month-over-month growth reports: price-volume revenue bridge and customer cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import transaction_month
from tillroll.functions.measures import TOTAL_TYPE, coalesce_zero, percent, sum_or_zero
from tillroll.functions.parsing import is_non_empty
from tillroll.models.dimensions import with_category
from tillroll.models.trading import infer_trading_days
from tillroll.reports.revenue import MONTH
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN, is_on_dates


def build_revenue_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into effects that sum exactly.

    Products sold in only one of the two months count as ``entering`` or ``leaving``. For the rest,
    the volume effect is the change in units at the previous month's mean price, truncated to whole
    cents, and the price effect is the remainder. These effects cover sales with a positive quantity
    and price; the change in all other amounts is reported as ``returns``. A category that stops
    selling gets a row bridging to zero, unless that month is after the last month in the data.
    Sales without a date are excluded.
    """
    is_valid = F.coalesce(
        F.expr("quantity_sold > 0 and price_per_unit > 0"), F.lit(False)
    )
    product_keys = ["product_category", "product_id"]
    measures = {
        "units": F.when(is_valid, F.col("quantity_sold")),
        "revenue": F.when(is_valid, F.col("total_amount")),
        "returns": F.when(~is_valid, F.col("total_amount")),
    }
    monthly = materialize(
        with_category(sales, products)
        .groupBy(*product_keys, transaction_month())
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    )
    last_month = F.lit(monthly.agg(F.max(MONTH)).first()[0])

    def sum_at_lag(months_ago: int, name: str) -> Column:
        return F.sum(F.when(F.col("months_ago") == months_ago, F.col(name)))

    month_pairs = (
        monthly.withColumn("months_ago", F.explode(F.lit([0, 1])))
        .groupBy(*product_keys, F.add_months(MONTH, "months_ago").alias(MONTH))
        .agg(
            *[sum_at_lag(0, name).alias(name) for name in measures],
            *[sum_at_lag(1, name).alias(f"old_{name}") for name in measures],
        )
        .filter(F.col(MONTH) <= last_month)
    )
    # Subtract the remainder first so the division stays exact, even for large values.
    scaled = (F.col("old_revenue") * 100).cast("decimal(38,0)") * F.expr(
        "units - old_units"
    )
    volume = ((scaled - scaled % F.col("old_units")) / F.col("old_units") / 100).cast(
        TOTAL_TYPE
    )
    return month_pairs.groupBy("product_category", MONTH).agg(
        (sum_or_zero("old_revenue") + sum_or_zero("old_returns")).alias(
            "previous_revenue"
        ),
        sum_or_zero(volume).alias("volume_effect"),
        sum_or_zero(F.col("revenue") - F.col("old_revenue") - volume).alias(
            "price_effect"
        ),
        sum_or_zero("revenue", F.isnull("old_revenue")).alias("entering_effect"),
        sum_or_zero(-F.col("old_revenue"), F.isnull("revenue")).alias("leaving_effect"),
        (sum_or_zero("returns") - sum_or_zero("old_returns")).alias("returns_effect"),
        (sum_or_zero("revenue") + sum_or_zero("returns")).alias("total_revenue"),
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention of customers with an id, in cohorts by first purchase month.

    Each cohort has a row for every month through the last trading month, even with no active
    customers. Dates outside the trading periods are treated as data entry errors and excluded,
    as are null dates.
    """
    trading_days = infer_trading_days(sales.groupBy(DATE_COLUMN).count())
    activity = (
        sales.filter(is_non_empty("customer_id") & is_on_dates(trading_days))
        .groupBy("customer_id", transaction_month())
        .agg(F.sum("total_amount").alias("revenue"))
    )
    # Each window partition has one row per month, so even the walk-in id causes no skew.
    cohorts = materialize(
        activity.withColumn(
            "cohort_month", F.min(MONTH).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            _months_since_cohort_start(F.col(MONTH)).alias("months_since"),
        )
        .agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    )
    last_month = F.trunc(F.lit(max(trading_days, default=None)), "month")
    month_spine = cohorts.filter("months_since = 0").select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), _months_since_cohort_start(last_month))).alias(
            "months_since"
        ),
        F.col("active").alias("cohort_size"),
    )
    return month_spine.join(cohorts, ["cohort_month", "months_since"], "left").select(
        *month_spine.columns,
        coalesce_zero("active").alias("active_customers"),
        percent(coalesce_zero("active"), "cohort_size").alias("retention_pct"),
        coalesce_zero("revenue").alias("total_revenue"),
    )


def _months_since_cohort_start(month: Column) -> Column:
    return F.months_between(month, "cohort_month").cast("int")
