"""Product catalogue history. Each load overwrites the raw catalogue, so changes are tracked here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import nulls_last
from tillroll.sources.tables import Table


def product_history_table(spark: SparkSession, warehouse_dir: str) -> Table:
    return Table(
        spark, f"{warehouse_dir}/dim_products_history", cluster_by=["product_id"]
    )


def deduplicate_products(products: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the highest-priced row per non-null ID, breaking ties by name, category and supplier."""
    group_keys = ["product_id", *extra_keys]
    tiebreak_cols = ["product_name", "product_category", "supplier_id"]
    price_cols = ["original_price", "price_tier"]
    sort_struct = F.struct(
        *nulls_last([-F.col("original_price"), *tiebreak_cols]), *price_cols
    )
    deduped_df = (
        products.dropna(subset="product_id")
        .groupBy(*group_keys)
        .agg(F.min(sort_struct).alias("row"))
    )
    return deduped_df.select(
        *group_keys, *[f"row.{name}" for name in tiebreak_cols + price_cols]
    )


def merge_product_snapshot(history: Table, products: DataFrame, export_no: int) -> None:
    """Merge a full catalogue snapshot into the history table, a type 2 slowly changing dimension.

    A version is valid from export ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is
    null for current versions. Exports must be merged in order; merging one again is a no-op.
    """
    change_id = f"export-{export_no}"
    if not history.needs(change_id):
        return
    snapshot = deduplicate_products(products)
    versions = snapshot.withColumns(
        {"valid_from": F.lit(export_no), "valid_to": F.lit(None).cast("int")}
    )
    if history.exists():
        latest_export_no = (
            history.read().agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        )
        if latest_export_no is not None and latest_export_no > export_no:
            raise ValueError(
                f"export {export_no} is older than the recorded export {latest_export_no}"
            )
        versions = history.read().unionByName(versions)
    new_valid_to = F.when(F.max("valid_from") < export_no, export_no)
    merged_df = versions.groupBy(
        *snapshot.columns, F.col("valid_to").alias("ended")
    ).agg(F.min("valid_from").alias("valid_from"), new_valid_to.alias("ends_now"))
    valid_to = F.coalesce("ended", "ends_now").alias("valid_to")
    history.replace(
        merged_df.select(*snapshot.columns, "valid_from", valid_to), change_id
    )
