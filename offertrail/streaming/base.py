"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offertrail.scale.workspace import scratch_scope
from offertrail.sources.keyed import KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one directory.

    Restarting a job on the same directory resumes from the checkpoint. Spark replays the in-flight
    micro-batch with the same batch ID and rows, so ``publish`` must be idempotent.
    """

    output_mode = "append"
    default_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which Spark executes incrementally."""
        return df

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result. Safe to call while the job runs, and from another session."""

    def start(
        self, source_df: DataFrame, every: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if None."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(source_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        # A query copies the session config at startup, so the defaults can be unset afterwards.
        with _with_default_conf(self.spark, self.default_settings):
            return writer.start()

    def catch_up(self, source_df: DataFrame) -> Self:
        """Process all data currently available in the source, then stop."""
        self.start(source_df, every=None).awaitTermination()
        return self

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.publish(batch_df, batch_id)


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into a table keyed by ``keys``."""

    schema: StructType
    keys: tuple[str, ...]
    searchable = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/table",
            self.schema,
            *self.keys,
            searchable=self.searchable,
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
