"""Profiling queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.inputs import InputTables
from tillroll.operators.sampling import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    sample_stored_rows,
)
from tillroll.profiling import anomalies, columns, estimates, rules, summaries
from tillroll.profiling.rules import AS_OF
from tillroll.sources.raw import read_raw
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.tables import Table

_SCORED_COLUMNS = [*anomalies.FEATURES, "anomaly_score", "anomaly_label"]


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_sales")


def sales_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of the raw sales."""
    return sample_stored_rows(_read_raw_sales(spark, data_dir), fraction, seed)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row count, date range and distinct customers, products, stores and salespeople."""
    return summaries.summarise_dataset(_read_raw_sales(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for quantity, price and amount."""
    return summaries.summarise_measures(InputTables(spark, data_dir).sales())


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, padded, distinct and most frequent values of the ids and payment method."""
    return columns.summarise_categories(_read_raw_sales(spark, data_dir))


def value_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value formats in each raw sales column and report which fail to parse."""
    return columns.profile_value_patterns(_read_raw_sales(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of quantity, price and amount over all sales."""
    return summaries.correlate_measures(InputTables(spark, data_dir).sales())


def quality_rule_violations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the raw sales that violate quality rules, with one row per sale and violated rule."""
    return rules.violations(_read_raw_sales(spark, data_dir), as_of)


def quality_rule_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the rows and transaction ids that violate each quality rule."""
    return rules.rule_counts(_read_raw_sales(spark, data_dir), as_of)


def sales_quarantine(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write accepted and quarantined sales; return each row with its destination and violations."""
    folder = create_scratch_folder(spark, "warehouse")
    accepted, quarantined = rules.quarantine(
        _read_raw_sales(spark, data_dir), folder, as_of
    )
    return accepted.withColumn("destination", F.lit("accepted")).unionByName(
        quarantined.withColumn("destination", F.lit("quarantine")),
        allowMissingColumns=True,
    )


def store_quality_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarise data quality violations by store and rule."""
    return rules.build_store_scorecard(_read_raw_sales(spark, data_dir), as_of)


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw sales column."""
    return estimates.estimate_distinct_counts(_read_raw_sales(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of quantity, price and amount, per store and chain-wide."""
    return estimates.estimate_quartiles_by_store(InputTables(spark, data_dir).sales())


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily customer sketches and estimate each store's monthly and total reach."""
    sketches = estimates.customer_sketch_table(
        spark, create_scratch_folder(spark, "warehouse")
    )
    sketches.replace(
        estimates.build_daily_customer_sketches(InputTables(spark, data_dir).sales())
    )
    return estimates.estimate_customer_reach(sketches.read())


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, customers and stores that appear in at least 1% of sales."""
    return estimates.find_frequent_keys(InputTables(spark, data_dir).sales())


def anomaly_detection(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each sale's isolation score and label, and write full anomalous rows to ``folder``."""
    scored = anomalies.score_sales(_read_raw_sales(spark, data_dir))
    folder = folder or create_scratch_folder(spark, "profile")
    Table(spark, f"{folder}/anomalies").replace(anomalies.filter_anomalies(scored))
    return scored.select("transaction_id", *_SCORED_COLUMNS)


def anomaly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (quantity, price) points labelled normal or anomalous, for a scatter plot."""
    return anomalies.score_points(_read_raw_sales(spark, data_dir))


def anomaly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's isolation score and label within its product category."""
    inputs = InputTables(spark, data_dir)
    sales = inputs.raw("raw_sales").select(
        "transaction_id", "product_id", *anomalies.FEATURES
    )
    scored = anomalies.score_sales_by_category(sales, inputs.products())
    return scored.select("transaction_id", "product_category", *_SCORED_COLUMNS)
