"""Market basket analysis: product pairs bought by the same customers.

A basket is the set of products a customer has ever bought, so its pair count is quadratic in its
size. Three optimisations limit the cost without losing any qualifying pair. Products below the
minimum support are pruned first. The ``n - 1`` largest baskets are excluded from pair generation
and only used for lookups, since a pair shared by ``n`` customers must also occur in another basket.
The remaining large baskets are split into blocks that are paired in parallel.

To avoid shuffling individual pairs, each purchase carries an array of codes for the more frequent
products in its basket. The task for its product counts the pairs and prunes those that cannot
reach the minimum support.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import is_non_empty
from tillroll.operators.grouping import transform_by_key
from tillroll.operators.joins import lookup_join, partial_broadcast_join
from tillroll.settings import shuffle_partitions
from tillroll.sources.scratch import materialize

# Placeholder id recorded at the point of sale for anonymous customers.
WALK_IN = "CU00000000"

_PRODUCTS_PER_BLOCK = 128
# Number of code pairs that can be counted in roughly the memory of one typical row.
_PAIRS_PER_ROW = 8


def find_copurchase_pairs(sales: DataFrame, min_customers: int = 5) -> DataFrame:
    """Find product pairs bought by at least ``min_customers`` customers, with confidence and lift.

    Excludes returns, the walk-in id, and rows with a missing customer or product id.
    """
    is_known = is_non_empty("customer_id") & (
        F.translate("customer_id", "cu", "CU") != WALK_IN
    )
    purchases = sales.filter(
        is_known & is_non_empty("product_id") & (F.col("quantity_sold") > 0)
    )
    items = materialize(purchases.select("customer_id", "product_id").distinct())
    basket_sizes = materialize(items.groupBy("customer_id").count())
    excluded_ids = [
        row[0] for row in basket_sizes.orderBy(F.desc("count")).take(min_customers - 1)
    ]
    is_excluded = F.col("customer_id").isin(excluded_ids)
    # Codes increase with a product's customer count, and code % min_customers is the number of
    # excluded baskets that contain the product.
    code = F.monotonically_increasing_id() * min_customers + F.size("set_aside")
    products = materialize(
        items.groupBy("product_id")
        .agg(
            F.count("*").alias("customers"),
            F.collect_list(F.when(is_excluded, F.col("customer_id"))).alias(
                "set_aside"
            ),
        )
        .filter(F.col("customers") >= min_customers)
        .orderBy("customers", "product_id")
        .withColumn("code", code)
    )

    codes = products.select("product_id", "code")
    encoded = partial_broadcast_join(
        items.filter(~is_excluded), codes, "product_id", "inner"
    )
    max_excluded = F.least(
        F.col("rarer") % min_customers, F.col("commoner") % min_customers
    )
    pairs = materialize(
        _count_pairs(encoded, basket_sizes).filter(
            F.col("count") + max_excluded >= min_customers
        )
    )
    details = F.struct(F.col("product_id").alias("product"), "customers", "set_aside")
    for key in ("rarer", "commoner"):
        pairs = lookup_join(
            pairs, products.select("code", details).toDF(key, f"of_{key}"), key
        )
    sides = {
        "a": F.least("of_rarer", "of_commoner"),
        "b": F.greatest("of_rarer", "of_commoner"),
    }
    pairs = pairs.withColumns(
        {
            f"{name}_{side}": product[name]
            for side, product in sides.items()
            for name in ("product", "customers", "set_aside")
        }
    )
    support = F.col("shared_customers")
    excluded_support = F.size(F.array_intersect("set_aside_a", "set_aside_b"))
    lift_denominator = F.col("customers_a").cast("double") * F.col("customers_b")
    return (
        pairs.withColumn("shared_customers", F.col("count") + excluded_support)
        .filter(support >= min_customers)
        .select(
            "product_a",
            "product_b",
            support,
            "customers_a",
            "customers_b",
            *[
                (support / F.col(f"customers_{side}")).alias(f"confidence_{side}")
                for side in "ab"
            ],
            (support.cast("double") * basket_sizes.count() / lift_denominator).alias(
                "lift"
            ),
        )
    )


def _count_pairs(items: DataFrame, basket_sizes: DataFrame) -> DataFrame:
    large_baskets = basket_sizes.filter(F.col("count") > _PRODUCTS_PER_BLOCK)
    block_count = F.coalesce(F.ceil(F.col("count") / _PRODUCTS_PER_BLOCK), F.lit(1))
    block_id = F.pmod(F.xxhash64("code"), block_count)
    blocks = (
        lookup_join(items, large_baskets, "customer_id")
        .groupBy("customer_id", block_id.alias("block"), block_count.alias("blocks"))
        .agg(F.sort_array(F.collect_list("code")).alias("products"))
    )
    # Pair each block with every block in its basket, including itself, using one key per pair.
    block_pair_key = F.sort_array(F.array("block", "partner"))
    block_pairs = (
        blocks.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .select("customer_id", block_pair_key.alias("meeting"), "products")
        .repartition(shuffle_partitions(items.sparkSession), "customer_id", "meeting")
        .groupBy("customer_id", "meeting")
        .agg(F.collect_list("products").alias("sides"))
    )
    # A block paired with itself has a single entry in "sides", which serves as both sides.
    other_side = F.get("sides", F.size("sides") - 1 - F.col("side"))
    more_frequent_codes = F.filter("others", lambda code: code > F.col("rarer"))
    candidates = (
        materialize(block_pairs.select("sides"), compact=True)
        .select("sides", F.posexplode("sides").alias("side", "own"))
        .select("own", other_side.alias("others"))
        .select(F.explode("own").alias("rarer"), "others")
        .select("rarer", more_frequent_codes.alias("partners"))
    )

    def count_support(df: DataFrame) -> DataFrame:
        pairs = df.select("rarer", F.explode("partners").alias("commoner"))
        return pairs.groupBy("rarer", "commoner").count()

    return transform_by_key(
        candidates, ["rarer"], count_support, load=F.size("partners") / _PAIRS_PER_ROW
    )
