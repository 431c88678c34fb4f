"""Short-term forecast of daily transactions per category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.models.dimensions import with_category
from tillroll.sources.tables import DATE_COLUMN

# Half-life of the exponential decay that weights training days when estimating the level.
HALF_LIFE_DAYS = 14
# Weight of the chain-wide seasonality prior, as a pseudo-count of sales per category and weekday.
CHAIN_PATTERN_WEIGHT = 200
BASELINE_DAYS = 7


def forecast_demand(
    sales: DataFrame,
    products: DataFrame,
    first_day: date,
    last_day: date,
    horizon: int = 14,
) -> DataFrame:
    """Train on ``first_day`` through ``last_day`` and forecast the next ``horizon`` days.

    Each prediction is the category's exponentially weighted level times its weekday factor. Small
    categories have too few sales to estimate weekly seasonality, so their factors are shrunk
    towards the chain-wide ones. The output includes the actual count and a baseline (the mean of
    the last training week) for comparison.
    """
    forecast_end = last_day + timedelta(days=horizon)
    daily = _count_daily_transactions(
        with_category(sales, products), first_day, forecast_end
    )
    age = F.datediff(F.lit(last_day), DATE_COLUMN)

    def mask_holdout(value: Column) -> Column:
        return F.when(age >= 0, value)

    observed = mask_holdout(F.col("transactions"))
    category_window = Window.partitionBy("product_category")
    weekday_window = Window.partitionBy(F.dayofweek(DATE_COLUMN))
    category_weekday_window = Window.partitionBy(
        "product_category", F.dayofweek(DATE_COLUMN)
    )

    daily = daily.withColumn("chain_mean", F.avg(observed).over(weekday_window))
    overall_mean = F.avg(mask_holdout(F.col("chain_mean"))).over(category_window)
    chain_factor = F.try_divide("chain_mean", overall_mean)
    daily = daily.withColumns(
        {
            "chain_factor": F.coalesce(chain_factor, F.lit(1.0)),
            "own_mean": F.avg(observed).over(category_window),
        }
    ).filter("own_mean > 0")

    def sum_with_prior(count: Column) -> Column:
        return (
            coalesce_zero(F.sum(count).over(category_weekday_window))
            + CHAIN_PATTERN_WEIGHT
        )

    expected = mask_holdout(F.col("own_mean") * F.col("chain_factor"))
    category_adjustment = sum_with_prior(observed) / sum_with_prior(expected)
    daily = daily.withColumn("factor", F.col("chain_factor") * category_adjustment)

    def sum_with_decay(value: Column) -> Column:
        return F.sum(mask_holdout(value * F.pow(0.5, age / HALF_LIFE_DAYS))).over(
            category_window
        )

    level = coalesce_zero(
        F.try_divide(
            sum_with_decay(F.col("transactions")), sum_with_decay(F.col("factor"))
        )
    )
    return daily.select(
        "product_category",
        F.col(DATE_COLUMN).alias("forecast_date"),
        F.col("transactions").alias("actual_transactions"),
        F.avg(F.when(age < BASELINE_DAYS, observed))
        .over(category_window)
        .alias("baseline_transactions"),
        F.round(level * F.col("factor"), 6).alias("predicted_transactions"),
    ).filter(F.col("forecast_date") > last_day)


def _count_daily_transactions(
    sales: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count transactions per category and day in the period, filling missing days with 0."""
    period_sales = sales.filter(F.col(DATE_COLUMN).between(first_day, last_day))
    daily_counts = period_sales.groupBy("product_category", DATE_COLUMN).count()
    count_map = F.map_from_entries(
        F.collect_list(F.struct(DATE_COLUMN, "count"))
    ).alias("by_day")
    return (
        daily_counts.groupBy("product_category")
        .agg(count_map)
        .withColumn(
            DATE_COLUMN, F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .withColumn(
            "transactions", coalesce_zero(F.try_element_at("by_day", DATE_COLUMN))
        )
        .drop("by_day")
    )
