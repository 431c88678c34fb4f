"""SCD Type 2 product versions from dated catalogue exports, and point-in-time pricing of sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import percent
from tillroll.models.history import deduplicate_products
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN

_TRACKED_COLUMNS = [
    "product_name",
    "product_category",
    "supplier_id",
    "original_price",
    "price_tier",
]


def build_product_versions(exports: DataFrame) -> DataFrame:
    """Return one row per run of consecutive exports in which a product is unchanged.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), the date of the
    first export that changes or omits the product, or null if there is none. ``change_type`` is
    ``added`` for the first version, ``returned`` after an absence, and otherwise ``changed``.
    """
    # The unpartitioned window sees only one row per export date, regardless of catalogue size.
    next_export_date = F.lead("export_date").over(Window.orderBy("export_date"))
    dates = materialize(
        exports.select("export_date").distinct().withColumn("until", next_export_date)
    )
    snapshots = deduplicate_products(exports, "export_date").join(
        F.broadcast(dates), "export_date"
    )

    product_window = Window.partitionBy("product_id").orderBy("export_date")
    attributes = F.struct(*_TRACKED_COLUMNS)
    prev_valid_to = F.lag("until").over(product_window)
    change_type = (
        F.when(prev_valid_to.isNull(), "added")
        .when(prev_valid_to != F.col("export_date"), "returned")
        .when(F.lag(attributes).over(product_window) != attributes, "changed")
    )
    return (
        snapshots.withColumn("change_type", change_type)
        .withColumn(
            "version_no", F.count("change_type").over(product_window).cast("int")
        )
        .groupBy("product_id", "version_no", *_TRACKED_COLUMNS)
        .agg(
            F.min("export_date").alias("valid_from"),
            F.max_by("until", "export_date").alias("valid_to"),
            F.max("change_type").alias("change_type"),
        )
    )


def join_prices_as_of_sale(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each sale to the product version valid on its date, with nulls if there is none.

    A product has at most one version per export, so its versions are collected into a small array
    and joined on the product ID alone. This avoids join fan-out.
    """
    version_cols = ["version_no", "product_category", "price_tier"]
    version_struct = F.struct("valid_from", "valid_to", *version_cols, "original_price")
    version_arrays = materialize(
        versions.groupBy("product_id").agg(
            F.collect_list(version_struct).alias("versions")
        )
    )

    def is_valid_on_sale_date(version: Column) -> Column:
        is_expired = F.coalesce(version["valid_to"] <= F.col(DATE_COLUMN), F.lit(False))
        return (version["valid_from"] <= F.col(DATE_COLUMN)) & ~is_expired

    price_diff = F.col("price_per_unit") - F.col("version.original_price")
    return (
        lookup_join(sales, version_arrays, "product_id")
        .withColumn("version", F.get(F.filter("versions", is_valid_on_sale_date), 0))
        .select(
            "transaction_id",
            DATE_COLUMN,
            "product_id",
            "store_id",
            "quantity_sold",
            "price_per_unit",
            "total_amount",
            *[f"version.{name}" for name in version_cols],
            F.col("version.original_price").alias("product_original_price"),
            price_diff.alias("price_difference"),
            percent(price_diff, "version.original_price").alias("price_difference_pct"),
        )
    )
