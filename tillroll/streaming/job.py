"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.scratch import materialize
from tillroll.streaming.runner import run_stream


class StreamJob(ABC):
    """Maintains ``<warehouse>/<name>`` from a stream of raw sales, with a checkpoint alongside it.

    Jobs have no watermark, so late data is never dropped. The result is independent of arrival
    order, micro-batch boundaries and restarts.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.location = f"{warehouse}/{self.name}"

    def run(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running at trigger interval ``every``."""
        checkpoint_location = f"{self.location}.checkpoint"
        return run_stream(
            self.prepare(stream_df),
            checkpoint_location,
            self.store,
            self.output_mode,
            every,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a stateful micro-batch once and return it in the job's own session.

        Otherwise every action on the batch would update state again. The stream's cloned session
        also disables adaptive query execution, which downstream writes use to size their files.
        """
        return materialize(batch_df, self.spark)

    @abstractmethod
    def store(self, batch_df: DataFrame, load_id: str) -> None:
        """Write one prepared micro-batch. Must be idempotent for the same batch and ``load_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from storage."""
