"""Audit incoming CSV files and infer their schemas before loading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import (
    FRACTIONAL,
    WHOLE,
    infer_field_type,
    split_fields,
)
from tillroll.functions.measures import sum_or_zero
from tillroll.operators.joins import lookup_join
from tillroll.sources.csv_files import extract_file_headers
from tillroll.sources.scratch import materialize


def audit_files(feed_lines: DataFrame) -> DataFrame:
    """Count each file's empty, short, long and duplicate data lines, and find its first ragged line."""
    headers = materialize(
        extract_file_headers(feed_lines, "request_id").select(
            "file_id",
            "request_id",
            "header_no",
            F.size("headings").alias("header_fields"),
        )
    )
    file_columns = ["file_id", "request_id", "header_fields"]
    distinct_lines = (
        lookup_join(feed_lines.drop("request_id"), headers, "file_id", "inner")
        .groupBy(
            *file_columns,
            "line_text",
            (F.col("line_no") > F.col("header_no")).alias("is_data")
        )
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
        .withColumn("fields", F.size(split_fields(F.col("line_text"))))
    )
    is_data = F.col("is_data")
    has_fields = is_data & (F.col("fields") > 0)
    field_count_diff = F.col("fields") - F.col("header_fields")
    return distinct_lines.groupBy(*file_columns).agg(
        sum_or_zero("copies", is_data).alias("data_lines"),
        sum_or_zero("copies", is_data & ~has_fields).alias("empty_lines"),
        sum_or_zero("copies", has_fields & (field_count_diff < 0)).alias("short_lines"),
        sum_or_zero("copies", has_fields & (field_count_diff > 0)).alias("long_lines"),
        sum_or_zero(F.col("copies") - 1, has_fields).alias("repeated_lines"),
        F.min(F.when(has_fields & (field_count_diff != 0), F.col("line_no"))).alias(
            "first_ragged_line"
        ),
    )


def detect_schemas(feed_lines: DataFrame) -> DataFrame:
    """Infer each request's schema, using the narrowest type that fits all values in a column."""
    headers = materialize(
        extract_file_headers(feed_lines, "request_id").drop("header_text")
    )
    column_window = Window.partitionBy("file_id", "column_name").orderBy("place")
    header_columns = headers.select(
        "request_id", "file_id", F.posexplode("headings").alias("place", "column_name")
    ).withColumn("repeated_at", F.lead("place").over(column_window))

    field_stats = (
        lookup_join(
            feed_lines, headers.select("file_id", "header_no"), "file_id", "inner"
        )
        .filter("line_no > header_no")
        .select("file_id", split_fields(F.col("line_text")).alias("fields"))
        .withColumn("width", F.size("fields"))
        .select("file_id", "width", F.posexplode("fields").alias("place", "field"))
        .filter(F.col("field") != "")
        .groupBy("file_id", "place", "width")
        .agg(
            F.count("*").alias("filled"),
            F.max(infer_field_type(F.col("field"))).alias("kind"),
        )
    )
    # For duplicate column names, include a field only if its line ends before the next occurrence.
    is_last_occurrence = F.isnull("repeated_at") | (
        F.col("repeated_at") >= F.col("width")
    )
    widest_type = F.max(F.when(is_last_occurrence, F.col("kind")))
    detected_type = F.when(widest_type == WHOLE, "bigint").when(
        widest_type == FRACTIONAL, "double"
    )
    return (
        header_columns.join(field_stats, ["file_id", "place"], "left")
        .groupBy("request_id", "column_name")
        .agg(
            (F.min("place") + 1).alias("first_position"),
            sum_or_zero("filled", is_last_occurrence).alias("filled_count"),
            detected_type.otherwise("string").alias("detected_type"),
        )
    )
