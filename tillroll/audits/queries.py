"""Query entry points that run the audits on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.audits import (
    catalogue,
    deliveries,
    duplicates,
    feeds,
    keys,
    missing_prices,
    tills,
)
from tillroll.models.inputs import InputTables
from tillroll.sources.raw import read_raw, union_with_deliveries


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the structure of each delivered CSV file and the lines that would break a load."""
    return feeds.audit_files(read_raw(spark, data_dir, "feed_lines"))


def feed_schema_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column names and types to detect schema drift before a load."""
    return feeds.detect_schemas(read_raw(spark, data_dir, "feed_lines"))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product and store ids in sales that have no dimension row, with their revenue."""
    inputs = InputTables(spark, data_dir)
    return keys.find_orphan_keys(inputs.sales(), inputs.products(), inputs.stores())


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate product and store dimension keys, with their join fan-out."""
    inputs = InputTables(spark, data_dir)
    return keys.find_invalid_keys(inputs.sales(), inputs.products(), inputs.stores())


def store_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate store totals to include sales recorded under mistyped ids."""
    inputs = InputTables(spark, data_dir)
    return keys.repair_store_ids(inputs.sales(), inputs.stores())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals across the staging, fact and mart layers."""
    inputs = InputTables(spark, data_dir)
    return keys.reconcile_layers(inputs.sales(), inputs.products(), inputs.stores())


def duplicate_transaction_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate transaction ids and report the revenue that the duplicates add."""
    return duplicates.classify_duplicates(InputTables(spark, data_dir).sales())


def sales_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each transaction id across history and all deliveries."""
    inputs = InputTables(spark, data_dir)
    return duplicates.get_latest_records(
        union_with_deliveries(inputs.sales(), inputs.deliveries())
    )


def delivery_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each delivery's new, changed and unchanged keys, keyless rows and late rows."""
    inputs = InputTables(spark, data_dir)
    return deliveries.summarize_delivery_changes(inputs.sales(), inputs.deliveries())


def delivery_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's data drift against history to catch broken exports early."""
    inputs = InputTables(spark, data_dir)
    return deliveries.profile_drift(inputs.sales(), inputs.deliveries())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and late-arriving revenue for each store."""
    return deliveries.compute_arrival_lags(InputTables(spark, data_dir).deliveries())


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-days restated by new, late-arriving and corrected sales."""
    inputs = InputTables(spark, data_dir)
    return deliveries.find_restated_store_days(inputs.sales(), inputs.deliveries())


def catalog_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a catalogue reload adds, removes or changes, and how many sales it affects."""
    inputs = InputTables(spark, data_dir)
    return catalogue.diff_catalogues(
        inputs.products(), inputs.next_products(), inputs.sales()
    )


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue ids that refer to the same product and report each group's sales."""
    inputs = InputTables(spark, data_dir)
    return catalogue.group_product_aliases(inputs.products(), inputs.sales())


def store_volume_check(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compare actual and expected volume per store-day to find missing or duplicated exports."""
    inputs = InputTables(spark, data_dir)
    return tills.check_store_volumes(
        inputs.sales(), inputs.stores(), first_day, last_day
    )


def price_keying_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price is missing its decimal point, with the overstated revenue."""
    return tills.find_missing_decimal_points(InputTables(spark, data_dir).sales())


def missing_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales without a parseable price, each with an estimate from sales or the catalogue."""
    inputs = InputTables(spark, data_dir)
    return missing_prices.estimate_missing_prices(inputs.sales(), inputs.products())
