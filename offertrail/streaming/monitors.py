"""Streaming metrics over the event log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import StructType

from offertrail.lifecycle import FRESHNESS_SLA_HOURS
from offertrail.operators import activity, freshness
from offertrail.sources.batches import BatchLog
from offertrail.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from offertrail.streaming.base import StreamJob, UpsertJob


class FunnelCounts(UpsertJob):
    """Maintains a running count per event name, including redeliveries and invalid names."""

    output_mode = "update"
    keys = ("event_name",)
    schema = build_schema(event_name=STRING, count=LONG)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.groupBy("event_name").count()


class _MonitorJob(StreamJob):
    """A streaming job with a small, bounded result that each batch writes as a full snapshot."""

    output_mode = "complete"
    schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = BatchLog(spark, f"{folder}/versions", self.schema)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.versions.write(batch_id, batch_df.repartition(1))

    def read(self) -> DataFrame:
        return self.versions.latest()


class FreshnessMonitor(_MonitorJob):
    """Tracks the total event count and the latest event time."""

    schema = build_schema(total_events=LONG, last_event_time=TIMESTAMP)

    def transform(self, df: DataFrame) -> DataFrame:
        return freshness.event_log_totals(df)

    def verdicts(
        self, check_times: Sequence[datetime], sla_hours: int = FRESHNESS_SLA_HOURS
    ) -> DataFrame:
        """Evaluate the freshness SLA at each of ``check_times``.

        This runs on read rather than per batch, because a stalled source triggers no batches.
        """
        totals_df = self.read().agg(
            zeroifnull(F.max("total_events")).alias("total_events"),
            F.max("last_event_time").alias("last_event_time"),
        )
        return freshness.evaluate_freshness(totals_df, check_times, sla_hours)


class RollingAcceptance(_MonitorJob):
    """Tracks rolling 24-hour view, signature and acceptance counts and flags low acceptance rates.

    The state holds one row per clock hour, so its size is bounded by the time range of the events.
    """

    schema = build_schema(
        window_start=TIMESTAMP,
        viewed=LONG,
        signed=LONG,
        accepted=LONG,
        acceptance_rate_pct=DOUBLE,
        alert=BOOLEAN,
    )

    def transform(self, df: DataFrame) -> DataFrame:
        return activity.hourly_responses(df)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        super().publish(activity.rolling_acceptance(batch_df), batch_id)
