"""Audit incremental deliveries and the effect of merging them into the historical load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero, sum_or_zero
from tillroll.models.fact import SALE_KEY
from tillroll.operators.joins import join_on_keys, lookup_join
from tillroll.operators.ordering import GroupOrder
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.upsert import with_is_latest
from tillroll.profiling.summaries import (
    histogram_mean,
    histogram_value_count,
    build_measure_histogram,
)
from tillroll.sources.raw import SALES_COLUMNS, union_with_deliveries
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN

LATE_AFTER_DAYS = 7
LAG_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99, "max_days": 1.0}


def summarize_delivery_changes(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count each delivery's rows, new, unchanged and changed keys, affected dates and late rows."""
    row_counts = deliveries.groupBy("batch_no").agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("transaction_id") | F.isnull(DATE_COLUMN)).alias(
            "keyless_rows"
        ),
        F.count_distinct(DATE_COLUMN).alias("days_touched"),
        F.count_if(F.datediff("received_on", DATE_COLUMN) > LATE_AFTER_DAYS).alias(
            "late_rows"
        ),
    )
    change_types = ["new_keys", "unchanged_keys", "changed_keys"]
    key_counts = (
        _classify_key_changes(history, deliveries)
        .groupBy("batch_no")
        .agg(*[F.count_if(F.col("fate") == name).alias(name) for name in change_types])
    )
    return row_counts.join(key_counts, "batch_no", "left").select(
        "batch_no",
        "total_rows",
        "keyless_rows",
        *[coalesce_zero(name).alias(name) for name in change_types],
        "days_touched",
        "late_rows",
    )


def _classify_key_changes(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Classify each key by comparing its row set with that of the previous batch containing it.

    Two sets are equal if they have the same size and every row in the later batch last appeared in
    the earlier one. This avoids collecting sets and limits window partitions to one row per batch.
    """
    updates = deliveries.dropna(subset=SALE_KEY)
    matched_history = lookup_join(
        history, materialize(updates.select(*SALE_KEY).distinct()), SALE_KEY, "semi"
    )
    versions = (
        union_with_deliveries(matched_history, updates)
        .select(*SALES_COLUMNS, "batch_no")
        .distinct()
    )
    # The struct distinguishes the historical load (null batch_no) from having no previous batch.
    source_batch = F.struct("batch_no")
    row_window = Window.partitionBy(*SALES_COLUMNS).orderBy("batch_no")
    row_set_stats = (
        versions.withColumn("last_seen", F.lag(source_batch).over(row_window))
        .groupBy(*SALE_KEY, "batch_no")
        .agg(
            F.count("*").alias("size"),
            F.count("last_seen").alias("seen_before"),
            F.min("last_seen").alias("earliest_seen"),
        )
    )
    key_window = Window.partitionBy(*SALE_KEY).orderBy("batch_no")
    previous_size = F.lag("size").over(key_window)
    is_unchanged = (
        (F.col("size") == previous_size)
        & (F.col("size") == F.col("seen_before"))
        & (F.col("earliest_seen") == F.lag(source_batch).over(key_window))
    )
    change_type = F.when(previous_size.isNull(), "new_keys").when(
        is_unchanged, "unchanged_keys"
    )
    return row_set_stats.select(
        "batch_no", change_type.otherwise("changed_keys").alias("fate")
    )


def compute_arrival_lags(deliveries: DataFrame) -> DataFrame:
    """Summarize arrival lag in days per store, showing how long its totals may keep changing.

    Sales with a null date, or dated after their arrival, have no lag and are counted separately.
    """
    lag_days = F.datediff("received_on", DATE_COLUMN)
    histogram = materialize(
        deliveries.groupBy(
            "store_id", F.when(lag_days >= 0, lag_days).alias("lag")
        ).agg(F.count("*").alias("row_count"), F.sum("total_amount").alias("revenue"))
    )
    is_late = F.col("lag") > LATE_AFTER_DAYS
    totals = histogram.groupBy("store_id").agg(
        F.sum("row_count").alias("total_rows"),
        sum_or_zero("row_count", F.isnull("lag")).alias("misdated_rows"),
        sum_or_zero("row_count", is_late).alias("late_rows"),
        sum_or_zero("revenue", is_late).alias("late_revenue"),
    )
    lag_quantiles = exact_quantiles(histogram, ["store_id"], "lag", LAG_QUANTILES)
    return join_on_keys(totals, lag_quantiles, ["store_id"], "left", nulls_match=True)


def profile_drift(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each measure's null rate, mean and distribution per delivery against the history."""
    is_history = F.isnull("batch_no")
    history_count = F.when(is_history, F.col("row_count")).otherwise(0)
    value_window = Window.partitionBy("column_name", "value")
    histogram = materialize(
        build_measure_histogram(
            union_with_deliveries(history, deliveries), ["batch_no"]
        ).withColumns(
            {
                "is_delivery": ~is_history,
                "history_here": F.sum(history_count).over(value_window),
            }
        )
    )
    null_count = F.sum("row_count") - histogram_value_count()
    profiles = histogram.groupBy("batch_no", "column_name").agg(
        (null_count / F.sum("row_count")).alias("null_share"),
        histogram_mean().alias("mean_value"),
    )
    baseline = profiles.filter(is_history).select(
        "column_name",
        F.col("null_share").alias("baseline_null_share"),
        F.col("mean_value").alias("baseline_mean"),
    )
    return (
        profiles.filter(~is_history)
        .join(F.broadcast(baseline), "column_name", "left")
        .join(
            _compute_ks_distances(histogram, history_count),
            ["batch_no", "column_name"],
            "left",
        )
        .select(
            "batch_no",
            "column_name",
            "null_share",
            "baseline_null_share",
            "mean_value",
            "baseline_mean",
            "ks_distance",
        )
    )


def _compute_ks_distances(histogram: DataFrame, history_count: Column) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each delivery and the history.

    Between a delivery's values, its empirical CDF is constant and the historical CDF never
    decreases, so the maximum difference occurs at or just below one of those values. The historical
    CDF is therefore computed only once for all deliveries.
    """
    non_null = histogram.filter(F.isnotnull("value"))
    totals = GroupOrder(
        non_null, ["column_name"], "value", ["is_delivery"]
    ).with_running_totals(non_null, {"history": history_count})
    delivery_order = GroupOrder(
        non_null.filter("is_delivery"), ["batch_no", "column_name"], "value"
    )
    totals = delivery_order.with_running_totals(
        totals.filter("is_delivery"), {"own": F.col("row_count")}
    )

    def cdf_diff(delivery_cumsum: Column, history_cumsum: Column) -> Column:
        return F.abs(
            delivery_cumsum / F.col("own_in_group")
            - F.try_divide(history_cumsum, "history_in_group")
        )

    delivery_cumsum = F.col("own_so_far")
    history_cumsum = F.col("history_so_far")
    left_limit_diff = cdf_diff(
        delivery_cumsum - F.col("row_count"), history_cumsum - F.col("history_here")
    )
    max_diff = F.max(
        F.greatest(cdf_diff(delivery_cumsum, history_cumsum), left_limit_diff)
    )
    return totals.groupBy("batch_no", "column_name").agg(max_diff.alias("ks_distance"))


def find_restated_store_days(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return store-days whose transaction count or revenue changes after merging all deliveries."""
    all_sales = with_is_latest(
        union_with_deliveries(history, deliveries), SALE_KEY, "batch_no"
    )
    is_history = F.isnull("batch_no")
    is_latest = F.col("is_latest")
    return (
        all_sales.groupBy(DATE_COLUMN, "store_id")
        .agg(
            F.count_if(is_history).alias("transactions_before"),
            F.count_if(is_latest).alias("transactions_after"),
            sum_or_zero("total_amount", is_history).alias("revenue_before"),
            sum_or_zero("total_amount", is_latest).alias("revenue_after"),
        )
        .withColumn("revenue_change", F.col("revenue_after") - F.col("revenue_before"))
        .filter("revenue_change <> 0 or transactions_before <> transactions_after")
    )
