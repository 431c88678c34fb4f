"""Pricing reports: price distribution by product, deviation from list price, and elasticity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    to_cents,
    correlation,
    mean_money,
    coalesce_zero,
    percent,
    sum_or_zero,
    has_multiple_values,
    weighted_total,
    snap_to_zero,
)
from tillroll.functions.parsing import PRICE_TYPE, is_non_empty
from tillroll.operators.clipping import sigma_clip
from tillroll.operators.joins import join_on_keys, lookup_join
from tillroll.operators.quantiles import QUARTILES, exact_quantiles
from tillroll.sources.scratch import materialize


def build_price_profiles(sales: DataFrame) -> DataFrame:
    """Compute price quartiles, Tukey outlier counts and price-quantity correlation per product."""
    keys = ["product_id"]
    price = F.col("price_per_unit")
    histogram = materialize(
        sales.groupBy(*keys, price).agg(F.count("*").alias("row_count"))
    )
    quartiles = materialize(
        exact_quantiles(histogram, keys, "price_per_unit", QUARTILES)
    )

    distance_outside_iqr = F.greatest(F.col("p25") - price, price - F.col("p75"))
    is_outlier = 2 * distance_outside_iqr > 3 * (F.col("p75") - F.col("p25"))
    outlier_stats = (
        lookup_join(histogram, quartiles, keys, "inner", nulls_match=True)
        .groupBy(*keys, *QUARTILES)
        .agg(sum_or_zero("row_count", is_outlier).alias("outliers"))
    )
    summary = sales.groupBy(*keys).agg(
        F.count(price).alias("price_count"),
        F.count_if(price.isNull()).alias("null_count"),
        mean_money(price).alias("mean_price"),
        correlation(to_cents(price), F.col("quantity_sold")).alias("correlation"),
    )
    return join_on_keys(summary, outlier_stats, keys, "left", nulls_match=True).select(
        *keys,
        "price_count",
        "null_count",
        "mean_price",
        *QUARTILES,
        coalesce_zero("outliers").alias("outlier_count"),
        snap_to_zero(F.col("correlation")).alias("price_quantity_corr"),
    )


def compute_normal_price_bands(sales: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each product's normal price band, iteratively sigma-clipping data entry errors."""
    cents = (F.col("price_per_unit") * 100).cast("long").alias("value")
    counts = (
        sales.filter(is_non_empty("product_id"))
        .groupBy("product_id", "price_per_unit")
        .count()
    )
    histogram = materialize(
        counts.select("product_id", cents, F.col("count").alias("row_count"))
    )
    return sigma_clip(histogram.filter("value > 0"), "product_id", sigmas).select(
        "product_id",
        "rounds",
        F.col("kept_rows").alias("kept_count"),
        (F.col("all_rows") - F.col("kept_rows")).alias("dropped_count"),
        (F.col("mean") / 100).alias("mean_price"),
        (F.col("low").cast("decimal(20,0)") / 100).cast(PRICE_TYPE).alias("min_price"),
        (F.col("high").cast("decimal(20,0)") / 100).cast(PRICE_TYPE).alias("max_price"),
    )


def _join_list_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join sales to every matching catalogue row, keeping only positive quantities and prices."""
    list_prices = products.filter("original_price > 0").select(
        "product_id", "product_category", "original_price", "price_tier"
    )
    valid_sales = sales.filter("quantity_sold > 0 and price_per_unit > 0")
    return lookup_join(valid_sales, list_prices, "product_id", "inner")


def summarise_tier_discounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise deviations from list price by category and price tier.

    Includes counts of sales below, at and above list price, total discount and markup, and the
    median percentage difference.
    """
    keys = ["product_category", "price_tier"]
    price_diff = F.col("price_per_unit") - F.col("original_price")
    net_markup = weighted_total(price_diff, "quantity_sold")
    histogram = materialize(
        _join_list_prices(sales, products)
        .groupBy(*keys, percent(price_diff, "original_price").alias("pct"))
        .agg(F.count("*").alias("row_count"), net_markup.alias("gain"))
    )
    pct = F.col("pct")
    summary = histogram.groupBy(*keys).agg(
        sum_or_zero("row_count", pct < 0).alias("below_list"),
        sum_or_zero("row_count", pct == 0).alias("at_list"),
        sum_or_zero("row_count", pct > 0).alias("above_list"),
        sum_or_zero(-F.col("gain"), pct < 0).alias("discount_given"),
        sum_or_zero("gain", pct > 0).alias("markup_earned"),
    )
    medians = exact_quantiles(histogram, keys, "pct", {"median_difference_pct": 0.5})
    return join_on_keys(summary, medians, keys, "inner", nulls_match=True)


def fit_price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(price / list price) per category."""
    observations = _join_list_prices(sales, products).select(
        "product_category",
        F.log(to_cents("price_per_unit") / to_cents("original_price")).alias("x"),
        F.log("quantity_sold").alias("y"),
    )
    slope = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    slope = F.when(
        has_multiple_values("x"), F.when(has_multiple_values("y"), slope).otherwise(0.0)
    )
    r_squared = F.when(
        has_multiple_values("y"),
        F.try_divide(slope * F.covar_pop("x", "y"), F.var_pop("y")),
    )
    return observations.groupBy("product_category").agg(
        F.count("*").alias("row_count"),
        snap_to_zero(slope).alias("elasticity"),
        snap_to_zero(F.avg("y") - slope * F.avg("x")).alias("intercept"),
        snap_to_zero(r_squared).alias("r_squared"),
    )
