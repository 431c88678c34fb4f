"""Reporting queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.fact import build_sales_fact, fact_table
from tillroll.models.inputs import SEASON_END, SEASON_START, InputTables
from tillroll.models.versions import build_product_versions
from tillroll.reports import (
    baskets,
    forecast,
    growth,
    people,
    price_changes,
    pricing,
    revenue,
)
from tillroll.sources.scratch import create_scratch_folder


def fct_sales_date_range_read(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Write the fact table partitioned by day and report on a date range with partition pruning."""
    inputs = InputTables(spark, data_dir)
    fact = fact_table(spark, create_scratch_folder(spark, "warehouse"))
    fact.replace(build_sales_fact(inputs.sales(), inputs.products()))
    return revenue.build_date_range_report(fact.read(), first_day, last_day)


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales by region and category, with subtotals and distinct customer counts."""
    inputs = InputTables(spark, data_dir)
    return revenue.build_monthly_rollup(
        inputs.sales(), inputs.products(), inputs.stores()
    )


def top_products_by_region_month(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the best-selling products per region and month, with their previous month's rank."""
    inputs = InputTables(spark, data_dir)
    return revenue.get_top_products(inputs.sales(), inputs.stores(), top)


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's monthly revenue into cash, bank transfer and other payments."""
    return revenue.compute_payment_mix(InputTables(spark, data_dir).sales())


def store_calendar_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = SEASON_START,
    last_day: date = SEASON_END,
) -> DataFrame:
    """Return revenue per store and calendar day, with daily, weekly and month-to-date metrics."""
    inputs = InputTables(spark, data_dir)
    return revenue.compute_calendar_trend(
        inputs.sales(), inputs.stores(), first_day, last_day
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by lifetime revenue to show revenue concentration."""
    return revenue.compute_revenue_concentration(InputTables(spark, data_dir).sales())


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly revenue change into volume, price, assortment and returns."""
    inputs = InputTables(spark, data_dir)
    return growth.build_revenue_bridge(inputs.sales(), inputs.products())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return growth.compute_cohort_retention(InputTables(spark, data_dir).sales())


def salesperson_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's salespeople by monthly revenue."""
    return people.rank_salespeople(InputTables(spark, data_dir).sales())


def manager_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by lifetime revenue across their stores."""
    inputs = InputTables(spark, data_dir)
    return people.rank_managers(inputs.sales(), inputs.stores())


def product_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles, outlier counts and price-quantity correlation per product."""
    return pricing.build_price_profiles(InputTables(spark, data_dir).sales())


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's normal price band, excluding data entry errors by sigma clipping."""
    return pricing.compute_normal_price_bands(InputTables(spark, data_dir).sales())


def price_tier_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise discounts and markups relative to list price, by category and price tier."""
    inputs = InputTables(spark, data_dir)
    return pricing.summarise_tier_discounts(inputs.sales(), inputs.products())


def price_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    inputs = InputTables(spark, data_dir)
    return pricing.fit_price_elasticity(inputs.sales(), inputs.products())


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product sales in the two weeks before and after each list price change."""
    inputs = InputTables(spark, data_dir)
    versions = build_product_versions(inputs.product_exports())
    return price_changes.compute_price_change_impact(inputs.sales(), versions)


def product_copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by at least five customers, with confidence and lift."""
    return baskets.find_copurchase_pairs(InputTables(spark, data_dir).sales())


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = SEASON_START,
    last_day: date = date(2024, 4, 16),
    horizon: int = 14,
) -> DataFrame:
    """Return predicted and actual daily transactions per category over the forecast horizon."""
    inputs = InputTables(spark, data_dir)
    return forecast.forecast_demand(
        inputs.sales(), inputs.products(), first_day, last_day, horizon
    )
