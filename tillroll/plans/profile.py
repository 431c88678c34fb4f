"""Entry point for profiling raw sales in one run and writing the report as a folder of tables."""

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.models.staging import stage_sales
from tillroll.operators.sampling import DEFAULT_FRACTION, DEFAULT_SEED, sample_rows
from tillroll.profiling import anomalies, rules, summaries
from tillroll.sources.csv_files import CsvExport, read_lines
from tillroll.sources.raw import SALES_COLUMNS
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.tables import Table


class Profile(NamedTuple):
    """The tables of a profile report, each stored in a subfolder named after its field."""

    dataset_summary: DataFrame
    numeric_summary: DataFrame
    correlations: DataFrame
    rule_violations: DataFrame
    anomalies: DataFrame
    date_summary: DataFrame


def write_profile(
    raw_sales_df: DataFrame, folder: str, as_of: date | None = None
) -> Profile:
    """Write summary statistics, rule violations and anomalies for all raw sales to ``folder``.

    Dates after ``as_of`` (default: today) are treated as future dates.
    """
    spark = raw_sales_df.sparkSession
    sales_df = stage_sales(raw_sales_df)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, f"{folder}/{name}").replace(df).read()

    with scratch_scope():
        summary_df, *other_dfs = run_concurrently(
            spark,
            lambda: write_table(
                "dataset_summary", summaries.summarise_dataset(raw_sales_df)
            ),
            lambda: write_table(
                "numeric_summary", summaries.summarise_measures(sales_df)
            ),
            lambda: write_table("correlations", summaries.correlate_measures(sales_df)),
            lambda: write_table(
                "rule_violations", rules.violations(raw_sales_df, as_of or date.today())
            ),
            lambda: write_table(
                "anomalies",
                anomalies.filter_anomalies(anomalies.score_sales(raw_sales_df)),
            ),
        )
    date_summary_df = write_table(
        "date_summary", summary_df.select("start_date", "end_date", "time_span_days")
    )
    return Profile(summary_df, *other_dfs, date_summary_df)


def sample_export(
    spark: SparkSession,
    source: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample raw sales rows from CSV files so they can be profiled before loading."""
    export = CsvExport(read_lines(spark, source), SALES_COLUMNS)
    columns = [export.filled_field(name).alias(name) for name in SALES_COLUMNS]
    return materialize(
        sample_rows(export.filled_records().select(*columns), fraction, seed)
    )


def estimate_bad_rows(sample_df: DataFrame, fraction: float, as_of: date) -> DataFrame:
    """Count the sample's rows and violations by type, and extrapolate to the full export."""
    flags_df = rules.flag_row_violations(sample_df, as_of)
    counts_df = flags_df.agg(
        *[F.count_if(F.col(name) == 1).alias(name) for name in rules.COUNT_COLUMNS]
    )
    return counts_df.unpivot(
        [], rules.COUNT_COLUMNS, "measure", "sample_rows"
    ).withColumn("estimated_rows", F.col("sample_rows") / fraction)


def collect_key_metrics(profile: Profile) -> DataFrame:
    """Combine the report's metrics into one long-format table for dashboards and run comparisons."""
    epoch_days = {
        name: F.unix_date(F.to_date(name)) for name in ("start_date", "end_date")
    }
    violation_counts_df = profile.rule_violations.groupBy("rule_name").agg(
        F.count("*").alias("rows")
    )
    sections = [
        _unpivot_metrics(
            "dataset", profile.dataset_summary.withColumns(epoch_days), F.lit("sales")
        ),
        _unpivot_metrics("numeric", profile.numeric_summary, F.col("column_name")),
        profile.correlations.select(
            F.lit("correlation"), "column_a", "column_b", "correlation"
        ),
        _unpivot_metrics("rules", violation_counts_df, F.col("rule_name")),
    ]
    return reduce(DataFrame.union, sections)


def _unpivot_metrics(section: str, df: DataFrame, subject: Column) -> DataFrame:
    metric_cols = [name for name, dtype in df.dtypes if dtype != "string"]
    wide_df = df.select(
        F.lit(section).alias("section"),
        subject.alias("subject"),
        *[F.col(name).cast("double") for name in metric_cols],
    )
    return wide_df.unpivot(
        ["section", "subject"], metric_cols, "metric", "metric_value"
    )
