"""Streaming jobs that check incoming sales for duplicates, rule violations and anomalies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_or_zero
from tillroll.functions.parsing import is_non_empty
from tillroll.models.staging import stage_sales
from tillroll.operators.upsert import accumulate
from tillroll.profiling import anomalies, rules
from tillroll.sources.raw import SALES_COLUMNS, SALES_SCHEMA
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.tables import (
    AppendLog,
    DatePartitionedLog,
    Table,
    rebalance_by_date,
)
from tillroll.streaming.copies import deduplicate_batch
from tillroll.streaming.job import StreamJob


class DeduplicatedSales(StreamJob):
    """Cleaned sales with the duplicates from at-least-once delivery removed.

    Corrected versions of a sale are kept, as are rows without an id, which can't be identified as
    duplicates. The date-partitioned output doubles as the deduplication state: each batch is
    compared against the partitions for its dates.
    """

    name = "distinct_sales"

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, warehouse)
        self.sales = DatePartitionedLog(spark, self.location)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stage_sales(stream_df).select(*SALES_COLUMNS)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        sales = self.settle(batch_df)
        has_id = is_non_empty("transaction_id")
        new_sales = deduplicate_batch(sales.filter(has_id), self.sales, load_id)
        self.sales.append(
            new_sales.union(rebalance_by_date(sales.filter(~has_id), ["product_id"])),
            load_id,
        )

    def read(self) -> DataFrame:
        return self.sales.read(
            self.prepare(self.spark.createDataFrame([], SALES_SCHEMA)).schema
        )


class RuleViolationCounts(StreamJob):
    """Running counts of the rows and ids that violate each data quality rule.

    A new row can cause earlier rows with the same id to violate a rule, so state holds counts per
    id. Each batch retracts the previous contribution of its ids and adds their current one.
    """

    name = "rule_counts"
    output_mode = "update"

    def __init__(self, spark: SparkSession, warehouse: str, as_of: date):
        super().__init__(spark, warehouse)
        self.as_of = as_of
        self.counts = Table(spark, self.location)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        row_flags = rules.flag_row_violations(stream_df, self.as_of)
        counts_by_id = rules.tally_by_id(row_flags).withColumn("is_tally", F.lit(True))
        return counts_by_id.union(row_flags.withColumn("is_tally", F.lit(False)))

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        is_tally = F.col("is_tally")
        current_counts = {
            name: sum_or_zero(name, is_tally) for name in rules.COUNT_COLUMNS
        }
        previous_counts = {
            name: current_counts[name] - sum_or_zero(name, ~is_tally)
            for name in rules.COUNT_COLUMNS
        }
        states = [
            F.struct(
                F.lit(weight).alias("weight"),
                *[count.alias(name) for name, count in counts.items()],
            )
            for weight, counts in ((1, current_counts), (-1, previous_counts))
        ]
        weighted_counts = (
            batch_df.groupBy("transaction_id")
            .agg(F.array(*states).alias("states"))
            .select("transaction_id", F.inline("states"))
        )
        deltas = self.settle(rules.count_violations(weighted_counts, F.col("weight")))
        accumulate(self.counts, deltas, ["rule_name"], load_id)

    def read(self) -> DataFrame:
        return self.counts.read().filter("violating_rows > 0")


class AnomalyScores(StreamJob):
    """Incoming sales scored by a saved forest model, trained once on historical sales."""

    name = "scored_sales"

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, warehouse)
        self.model = Table(spark, f"{warehouse}/anomaly_model")
        self.scored = AppendLog(spark, self.location)

    def train(self, raw_sales: DataFrame) -> None:
        """Fit and save the model and its threshold, unless a saved model already exists."""
        if not self.model.exists():
            with scratch_scope():
                self.model.replace(anomalies.train_model(raw_sales))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return anomalies.apply_model(stream_df, self.model.read())

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        self.scored.append(batch_df, load_id)

    def read(self) -> DataFrame:
        return self.scored.read()
