"""Audit join keys across sales, products and stores, and measure their impact on totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero, sum_or_zero, weighted_total
from tillroll.functions.parsing import normalize_id
from tillroll.operators.joins import lookup_join
from tillroll.sources.raw import STORE_COLUMNS
from tillroll.sources.tables import DATE_COLUMN

_KEY_COLUMNS = ["dimension", "key_value"]


def _aggregate_sales_by_key(sales: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate sales by product id and by store id in a single pass."""
    renamed = sales.withColumnsRenamed({"product_id": "product", "store_id": "store"})
    unpivoted = renamed.unpivot(
        ["total_amount", DATE_COLUMN], ["product", "store"], *_KEY_COLUMNS
    )
    return unpivoted.groupBy(*_KEY_COLUMNS).agg(
        F.count("*").alias("sales_rows"), *measures
    )


def _select_dimension_keys(
    dim_df: DataFrame, dimension: str, *extra_columns: str
) -> DataFrame:
    key_value = F.col(f"{dimension}_id").alias("key_value")
    return dim_df.select(F.lit(dimension).alias("dimension"), key_value, *extra_columns)


def find_orphan_keys(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return product and store ids missing from their dimension table, with their sales totals."""
    sales_by_key = _aggregate_sales_by_key(
        sales,
        F.sum("total_amount").alias("total_revenue"),
        F.min(DATE_COLUMN).alias("first_date"),
        F.max(DATE_COLUMN).alias("last_date"),
    )
    dim_keys = (
        _select_dimension_keys(products, "product")
        .union(_select_dimension_keys(stores, "store"))
        .distinct()
    )
    # Avoid an anti join: Spark would push it below the aggregation and run it on every sales row.
    joined = sales_by_key.join(
        dim_keys.withColumn("listed", F.lit(True)), _KEY_COLUMNS, "left"
    )
    return joined.filter(F.isnull("listed")).drop("listed")


def find_invalid_keys(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return null and duplicate keys in both dimensions, with the join fan-out they cause."""

    def count_rows_per_version(dim_df: DataFrame, dimension: str) -> DataFrame:
        return _select_dimension_keys(
            dim_df.groupBy(*dim_df.columns).count(), dimension, "count"
        )

    invalid_keys = (
        count_rows_per_version(products, "product")
        .union(count_rows_per_version(stores.select(*STORE_COLUMNS), "store"))
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.isnull("key_value") | (F.col("row_count") > 1))
    )
    problem = (
        F.when(F.isnull("key_value"), "null_key")
        .when(F.col("version_count") == 1, "copies")
        .otherwise("conflict")
    )
    return invalid_keys.join(
        _aggregate_sales_by_key(sales), _KEY_COLUMNS, "left"
    ).select(
        *_KEY_COLUMNS,
        problem.alias("problem"),
        "row_count",
        "version_count",
        coalesce_zero("sales_rows").alias("sales_rows"),
        (coalesce_zero("sales_rows") * (F.col("row_count") - 1)).alias(
            "extra_join_rows"
        ),
    )


def repair_store_ids(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store's totals, including sales recorded under a mistyped form of its id."""
    normalized_id = normalize_id(
        F.regexp_replace("store_id", "[^A-Za-z0-9]", "")
    ).alias("folded")
    store_lookup = (
        stores.groupBy(normalized_id)
        .agg(F.min("store_id").alias("store_id"), F.count("*").alias("listed_rows"))
        .filter(F.col("folded") != "")
    )
    sales_by_raw_id = (
        sales.groupBy("store_id")
        .agg(F.count("*").alias("transactions"), F.sum("total_amount").alias("revenue"))
        .select(
            normalized_id,
            F.col("store_id").alias("booked_as"),
            "transactions",
            "revenue",
        )
    )
    is_repaired = F.col("booked_as") != F.col("store_id")
    return (
        store_lookup.join(sales_by_raw_id, "folded", "left")
        .groupBy("store_id", "listed_rows")
        .agg(
            sum_or_zero("transactions").alias("total_transactions"),
            sum_or_zero("transactions", is_repaired).alias("repaired_transactions"),
            sum_or_zero("revenue").alias("total_revenue"),
            sum_or_zero("revenue", is_repaired).alias("repaired_revenue"),
        )
    )


def reconcile_layers(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compare daily transactions and revenue across the staging, fact and mart layers.

    The fact fans out each sale by its matching product rows. The mart fans it out by product rows
    again, then by store rows. Counting those rows gives the totals without building either layer.
    """

    def add_fanout(df: DataFrame, dim_df: DataFrame, key: str, name: str) -> DataFrame:
        duplicate_keys = (
            dim_df.groupBy(key).agg(F.count("*").alias(name)).filter(F.col(name) > 1)
        )
        return lookup_join(df, duplicate_keys, key).withColumn(
            name, F.coalesce(name, F.lit(1))
        )

    sales_with_fanout = add_fanout(sales, products, "product_id", "product_rows")
    sales_with_fanout = add_fanout(sales_with_fanout, stores, "store_id", "store_rows")
    grouped = sales_with_fanout.groupBy(DATE_COLUMN, "product_rows", "store_rows").agg(
        F.count("*").alias("transactions"), F.sum("total_amount").alias("revenue")
    )
    weights = {
        "staged": F.lit(1),
        "fact": F.col("product_rows"),
        "mart": F.col("product_rows") * F.col("product_rows") * F.col("store_rows"),
    }
    daily = grouped.groupBy(DATE_COLUMN).agg(
        *[
            F.sum(F.col("transactions") * w).alias(f"{n}_transactions")
            for n, w in weights.items()
        ],
        *[
            weighted_total("revenue", w).alias(f"{n}_revenue")
            for n, w in weights.items()
        ],
    )
    return daily.withColumn(
        "is_balanced", daily.staged_transactions == daily.mart_transactions
    )
