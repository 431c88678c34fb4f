"""Detect product catalogue changes between exports and group ids that refer to the same product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero, sum_or_zero
from tillroll.functions.parsing import ascii_upper, normalize_id, is_non_empty
from tillroll.models.history import deduplicate_products
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize


def diff_catalogues(
    old_products: DataFrame, new_products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return products added, removed or changed by a reload, with their affected sales counts."""

    def pack_snapshot(products: DataFrame, alias: str) -> DataFrame:
        return deduplicate_products(products).select(
            "product_id", F.struct("*").alias(alias)
        )

    changed = (
        pack_snapshot(old_products, "old")
        .join(pack_snapshot(new_products, "new"), "product_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )
    change_type = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
    return changed.join(
        sales.groupBy("product_id").count(), "product_id", "left"
    ).select(
        "product_id",
        change_type.otherwise("changed").alias("change_type"),
        F.col("old.original_price").alias("old_price"),
        F.col("new.original_price").alias("new_price"),
        F.col("old.product_category").alias("old_category"),
        F.col("new.product_category").alias("new_category"),
        (F.col("old.price_tier") != F.col("new.price_tier"))
        .eqNullSafe(True)
        .alias("tier_changed"),
        coalesce_zero("count").alias("sales_rows"),
    )


def group_product_aliases(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each catalogue id with its alias group and the group's sales totals.

    Ids are linked if they match after normalization, or if they share a supplier and product name.
    Each group is a connected component of the resulting graph.
    """
    valid_products = products.filter(is_non_empty("product_id"))
    components = connected_components(_build_alias_edges(valid_products)).toDF(
        "product_id", "component"
    )
    sales_totals = sales.groupBy("product_id").agg(
        F.count("*").alias("transactions"), F.sum("total_amount").alias("revenue")
    )
    members = materialize(
        valid_products.select("product_id")
        .distinct()
        .join(sales_totals, "product_id", "left")
        .join(components, "product_id", "left")
    )
    # Most ids have no alias and form singleton groups that need no aggregation.
    groups = materialize(
        members.dropna(subset="component")
        .groupBy("component")
        .agg(
            F.min("product_id").alias("group_id"),
            F.count("*").alias("group_size"),
            sum_or_zero("transactions").alias("group_transactions"),
            sum_or_zero("revenue").alias("group_revenue"),
        )
    )
    return lookup_join(members, groups, "component").select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_transactions", coalesce_zero("transactions")).alias(
            "group_transactions"
        ),
        F.coalesce("group_revenue", coalesce_zero("revenue")).alias("group_revenue"),
    )


def _build_alias_edges(products: DataFrame) -> DataFrame:
    """Link each id to the smallest id with the same match key, avoiding all-pairs edges."""
    normalized_name = F.rtrim(ascii_upper(F.col("product_name")), F.lit("_"))
    # Name keys require a non-empty supplier, so id keys use an empty one to avoid collisions.
    by_id = products.select(
        "product_id", F.lit("").alias("supplier"), normalize_id(F.col("product_id"))
    )
    by_name = products.filter(
        is_non_empty("supplier_id") & (normalized_name != "")
    ).select("product_id", "supplier_id", normalized_name)
    match_key = ["supplier", "text"]
    candidates = by_id.union(by_name).toDF("a", *match_key)
    shared_keys = candidates.groupBy(*match_key).agg(
        F.min("a").alias("b"), F.max("a").alias("largest")
    )
    shared_keys = materialize(shared_keys.filter("b < largest").drop("largest"))
    return (
        lookup_join(candidates, shared_keys, match_key, "inner")
        .filter("a <> b")
        .select("a", "b")
        .distinct()
    )
