"""Classify duplicate transaction ids and select the latest record for each id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero, weighted_total
from tillroll.functions.parsing import is_non_empty
from tillroll.operators.grouping import transform_by_key
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import nulls_last
from tillroll.sources.raw import SALES_COLUMNS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN


def classify_duplicates(sales: DataFrame) -> DataFrame:
    """Classify duplicate ids as exact resends, conflicting versions or ids used on several dates."""
    # Duplicate ids are rare. Finding them first avoids shuffling full rows for all other sales.
    id_counts = (
        sales.filter(is_non_empty("transaction_id")).groupBy("transaction_id").count()
    )
    duplicate_ids = materialize(id_counts.filter("count > 1").drop("count"))
    versions = (
        lookup_join(sales, duplicate_ids, "transaction_id", "semi")
        .groupBy(*SALES_COLUMNS)
        .count()
    )
    version_count = F.count("*")
    date_count = F.count_distinct(DATE_COLUMN)
    duplicate_type = (
        F.when(version_count == 1, "resent")
        .when(date_count > 1, "several_dates")
        .otherwise("conflicting")
    )
    amount = F.col("quantity_sold") * F.col("price_per_unit")
    return versions.groupBy("transaction_id").agg(
        F.sum("count").alias("row_count"),
        version_count.alias("version_count"),
        date_count.alias("date_count"),
        duplicate_type.alias("kind"),
        coalesce_zero(weighted_total(amount, "count")).alias("total_revenue"),
        coalesce_zero(weighted_total(amount, F.col("count") - 1)).alias(
            "copied_revenue"
        ),
    )


def get_latest_records(sales: DataFrame) -> DataFrame:
    """Return one row per id, preferring the latest delivery, then latest date, then lowest values.

    Nulls always sort last. Taking the minimum sort key instead of using a ``row_number`` window
    lets hot keys be partially aggregated before the shuffle. All other keys are sorted after the
    shuffle, in tasks of bounded size.
    """
    tiebreakers = [
        name for name in SALES_COLUMNS if name not in ("transaction_id", DATE_COLUMN)
    ]
    sort_columns = [
        -F.col("batch_no").cast("long"),
        -F.unix_date(DATE_COLUMN),
        *tiebreakers,
    ]
    sort_key = F.struct(*nulls_last(sort_columns), DATE_COLUMN, "batch_no")

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("transaction_id")
            .agg(
                F.min(sort_key).alias("first"),
                (F.count("*") - 1).alias("superseded_rows"),
            )
            .select("*", "first.*")
            .select(*SALES_COLUMNS, "batch_no", "superseded_rows")
        )

    return transform_by_key(
        sales.filter(is_non_empty("transaction_id")), ["transaction_id"], deduplicate
    )
