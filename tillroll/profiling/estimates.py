"""Approximate profiling with sketches, using a single pass over the data and bounded memory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import transaction_month
from tillroll.functions.measures import coalesce_zero
from tillroll.functions.parsing import AMOUNT_TYPE, is_non_empty
from tillroll.models.staging import MEASURES
from tillroll.operators.joins import lookup_join
from tillroll.operators.quantiles import QUARTILES, exact_quantiles
from tillroll.profiling.summaries import build_measure_histogram
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN, Table

KEY_COLUMNS = ["product_id", "customer_id", "store_id"]

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# The quantile sketch stores doubles, which lose cent precision at around this magnitude.
_MAX_EXACT_DOUBLE = 10**13
# This many counters limits the error in a key's count to 0.03% of all rows.
_MAX_TRACKED_KEYS = 10_000


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count (including null) per column."""

    def build_column_stats(name: str) -> Column:
        # Hash the values first, because the sketch ignores nulls and empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64(name), _HLL_BITS)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_records"),
            F.count_if(F.isnull(name)).alias("null_count"),
            coalesce_zero(F.hll_sketch_estimate(sketch)).alias("approx_unique_values"),
        )

    column_stats = F.array(*map(build_column_stats, df.columns)).alias("columns")
    return df.agg(column_stats).select(F.inline("columns"))


def find_frequent_keys(sales_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products, customers and stores that account for roughly ``min_share`` of rows or more.

    The threshold is 5% below ``min_share`` so that sketch error does not cause false negatives.
    """
    threshold = 0.95 * min_share

    def estimate_top_keys(name: str) -> Column:
        top_keys = F.expr(
            f"approx_top_k({name}, {math.ceil(2 / threshold)}, {_MAX_TRACKED_KEYS})"
            f" filter (where {name} is not null)"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            top_keys.alias("top"),
        )

    return (
        sales_df.agg(F.array(*map(estimate_top_keys, KEY_COLUMNS)).alias("columns"))
        .select(F.inline("columns"))
        .select("column_name", "n", F.inline("top").alias("key_value", "approx_rows"))
        .filter(F.col("approx_rows") >= threshold * F.col("n"))
        .drop("n")
    )


def estimate_quartiles_by_store(sales_df: DataFrame) -> DataFrame:
    """Estimate the quartiles of each measure, per store and across all stores.

    Quartiles are observed values, not interpolated. If one is too large for the sketch to preserve
    cent precision, that group falls back to exact quartiles.
    """

    def estimate_quartiles(name: str) -> Column:
        estimates = F.percentile_approx(
            F.col(name).cast("double"), list(QUARTILES.values()), _QUANTILE_ACCURACY
        ).cast(f"array<{AMOUNT_TYPE}>")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            *[estimates[i].alias(quartile) for i, quartile in enumerate(QUARTILES)],
        )

    group_cols = ["scope", "store_id"]
    by_store_df = sales_df.withColumn("scope", F.lit("store"))
    all_stores_df = sales_df.withColumns(
        {"scope": F.lit("all"), "store_id": F.lit(None).cast("string")}
    )
    scoped_df = by_store_df.unionByName(all_stores_df)
    approx_df = materialize(
        scoped_df.groupBy(*group_cols)
        .agg(F.array(*map(estimate_quartiles, MEASURES)).alias("measures"))
        .select(*group_cols, F.inline("measures"))
        .filter("value_count > 0")
    )

    exceeds_precision = F.greatest(F.abs("p25"), F.abs("p75")) >= _MAX_EXACT_DOUBLE
    fallback_df = approx_df.filter(exceeds_precision).drop(*QUARTILES)
    if fallback_df.isEmpty():
        return approx_df
    join_keys = [*group_cols, "column_name"]
    histogram_df = lookup_join(
        build_measure_histogram(scoped_df, group_cols),
        fallback_df,
        join_keys,
        "inner",
        nulls_match=True,
    )
    exact_df = exact_quantiles(
        materialize(histogram_df), fallback_df.columns, "value", QUARTILES
    )
    return approx_df.filter(~exceeds_precision).unionByName(exact_df)


def customer_sketch_table(spark: SparkSession, warehouse: str) -> Table:
    return Table(
        spark,
        f"{warehouse}/daily_customer_sketches",
        cluster_by=[DATE_COLUMN, "store_id"],
    )


def build_daily_customer_sketches(sales_df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer IDs for each store and day."""
    return (
        sales_df.filter(is_non_empty("customer_id"))
        .groupBy(DATE_COLUMN, "store_id")
        .agg(
            F.count("*").alias("total_transactions"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("customers"),
        )
        .filter(F.isnotnull(DATE_COLUMN))
    )


def estimate_customer_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per store using only the daily sketches."""
    monthly_df = sketches_df.groupBy("store_id", transaction_month()).agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.hll_union_agg("customers").alias("customers"),
    )
    cumulative_sketch = F.hll_union_agg("customers").over(
        Window.partitionBy("store_id").orderBy("transaction_month")
    )
    return monthly_df.withColumns(
        {
            "approx_customers": F.hll_sketch_estimate("customers"),
            "approx_customers_to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("customers")
