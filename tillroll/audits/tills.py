"""Detect till errors that row-level checks miss: missing or duplicated days and decimal errors."""

import json
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.functions.parsing import PRICE_TYPE, is_non_empty, line_amount
from tillroll.models.trading import infer_trading_days
from tillroll.operators.joins import lookup_join
from tillroll.operators.quantiles import exact_quantiles
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN

# A daily count is anomalous if it is off by this factor and this many Poisson standard deviations.
VOLUME_FACTOR = 1.5
VOLUME_DEVIATIONS = 4
# The chain's daily baseline uses the same weekday within this many weeks before and after.
NEARBY_WEEKS = 3

# A price between these multiples of its product's median is treated as missing its decimal point.
MISSING_DECIMAL_RATIO_RANGE = (50, 200)


def check_store_volumes(
    sales: DataFrame,
    stores: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compare actual and expected transaction counts for each known store and trading day.

    Trading days are inferred from sales unless both ``first_day`` and ``last_day`` are given. A
    store's expected count is its usual share of the chain's daily total, and the chain's baseline
    comes from the same weekday in nearby weeks. ``status`` is the first match among:

    - ``chain_missing``: no known store has a sale that day.
    - ``missing``, ``low``, ``high``: the store deviates from its expected share of the chain.
    - ``chain_low``, ``chain_high``: the whole chain deviates, due to a bad export or a special day.
    - ``idle``: no sales, which can happen by chance at such a low-volume store.
    - ``normal``.

    All other sales are also counted by store and day, as ``unlisted_store`` or ``stray_date``.
    """
    counts = materialize(sales.groupBy("store_id", DATE_COLUMN).count())
    if first_day and last_day:
        calendar = F.sequence(F.lit(first_day), F.lit(last_day))
    else:
        calendar = F.from_json(
            F.lit(json.dumps(infer_trading_days(counts), default=str)), "array<date>"
        )
    join_keys = ["store_id", "calendar_date"]
    daily_counts = counts.toDF(*join_keys, "transactions")
    known_stores = stores.select("store_id").dropna().distinct()
    store_days = materialize(
        known_stores.withColumn("calendar_date", F.explode(calendar))
        .join(daily_counts, join_keys, "left")
        .fillna(0, ["transactions"])
    )
    unmatched = (
        daily_counts.join(store_days, join_keys, "anti")
        .join(
            known_stores.withColumn("status", F.lit("stray_date")), "store_id", "left"
        )
        .fillna("unlisted_store", ["status"])
    )

    # Each window partition holds only one row per day.
    store_window = Window.partitionBy("store_id")
    actual = F.col("transactions")
    chain_total = F.col("chain_transactions")
    share = F.try_divide(
        F.sum(actual).over(store_window), F.sum(chain_total).over(store_window)
    )
    status = F.coalesce(
        F.when(chain_total == 0, "chain_missing"),
        _classify_volume_anomaly(actual, F.col("expected_transactions")),
        F.concat(
            F.lit("chain_"),
            _classify_volume_anomaly(chain_total, F.col("usual_chain_transactions")),
        ),
        F.when(actual == 0, "idle").otherwise("normal"),
    )
    return (
        store_days.join(_compute_chain_baseline(store_days), "calendar_date")
        .withColumn("expected_transactions", coalesce_zero(share * chain_total))
        .select(
            *store_days.columns,
            "expected_transactions",
            chain_total,
            "usual_chain_transactions"
        )
        .withColumn("status", status)
        .unionByName(unmatched, allowMissingColumns=True)
    )


def _compute_chain_baseline(store_days: DataFrame) -> DataFrame:
    """Return daily chain totals with the nearby same-weekday median, or else the overall median."""
    epoch_day = F.unix_date("calendar_date")
    weekday_window = Window.partitionBy(F.dayofweek("calendar_date")).orderBy(epoch_day)
    max_days = 7 * NEARBY_WEEKS
    frames = [
        weekday_window.rangeBetween(-max_days, -1),
        weekday_window.rangeBetween(1, max_days),
    ]
    nearby = F.sort_array(
        F.concat(*[F.collect_list("chain").over(frame) for frame in frames])
    )
    mid_values = [
        F.get("nearby", F.shiftright(F.size("nearby") - offset, 1)) for offset in (0, 1)
    ]
    overall_median = F.median("chain").over(Window.partitionBy())
    baseline = F.coalesce((mid_values[0] + mid_values[1]) / 2, overall_median)
    return (
        store_days.groupBy("calendar_date")
        .agg(F.sum("transactions").alias("chain"))
        .withColumn("nearby", nearby)
        .select("calendar_date", "chain", baseline)
        .toDF("calendar_date", "chain_transactions", "usual_chain_transactions")
    )


def _classify_volume_anomaly(actual: Column, expected: Column) -> Column:
    """Return ``missing``, ``low`` or ``high`` for an anomalous count, otherwise null."""
    is_noise = F.abs(actual - expected) <= VOLUME_DEVIATIONS * F.sqrt(
        F.greatest(actual, expected)
    )
    return (
        F.when(is_noise, None)
        .when(actual == 0, "missing")
        .when(actual * VOLUME_FACTOR < expected, "low")
        .when(actual > expected * VOLUME_FACTOR, "high")
    )


def find_missing_decimal_points(sales: DataFrame) -> DataFrame:
    """Return sales priced at about 100 times their product's median, with the likely true price."""
    price = F.col("price_per_unit")
    price_counts = sales.groupBy("product_id", price).agg(
        F.count("*").alias("row_count")
    )
    histogram = materialize(price_counts).filter(
        is_non_empty("product_id") & (price > 0)
    )
    medians = exact_quantiles(
        histogram, ["product_id"], "price_per_unit", {"usual_price": 0.5}
    )
    low, high = [
        F.col("usual_price") * multiple for multiple in MISSING_DECIMAL_RATIO_RANGE
    ]
    likely_price = (price / 100).cast(PRICE_TYPE)
    return (
        lookup_join(sales, materialize(medians), "product_id", "inner")
        .filter(price.between(low, high))
        .select(
            "transaction_id",
            DATE_COLUMN,
            "store_id",
            "product_id",
            "quantity_sold",
            price,
            "usual_price",
            likely_price.alias("likely_price"),
            line_amount(F.col("quantity_sold"), price - likely_price).alias(
                "overstated_revenue"
            ),
        )
    )
