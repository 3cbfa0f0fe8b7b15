"""Base class for all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickledger.plans.checkpoints import temporary_tables
from clickledger.schema import require_columns
from clickledger.settings import Settings


class StreamJob(ABC):
    """A job that passes each micro-batch of a hit stream, optionally aggregated by ``prepare``, to ``process``.

    Spark retries a batch after a failure, so ``process`` must be idempotent. This holds as long as it writes to
    the tables in ``sinks.tables`` and reads them as they were before the batch.
    """

    # Columns that the job needs beyond the seven required ones.
    needs: tuple[str, ...] = ("hit_seq",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. Without ``trigger`` arguments, process all available data and then stop."""
        self.check(stream)
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(temporary_tables()(self.process))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def check(self, stream: DataFrame) -> None:
        """Validate that the stream's declared schema has all required columns."""
        require_columns(stream.columns, *self.needs, source="the hit stream")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""
