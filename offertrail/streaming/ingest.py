"""Streaming ingestion and validation of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from offertrail.functions.columns import all_not_null
from offertrail.functions.stages import is_stage_event
from offertrail.functions.times import day_of
from offertrail.lifecycle import LOGGED_STAGES
from offertrail.scale.joins import flag_unmatched
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import materialize_partitioned
from offertrail.session import ROCKSDB_STATE_SETTINGS
from offertrail.sources.batches import BatchLog
from offertrail.sources.day_log import DATED_EVENTS, DayPartitionedLog
from offertrail.sources.keyed import KeyedTable
from offertrail.sources.schemas import (
    BOOLEAN,
    OFFER_EVENTS,
    STRING,
    extend_schema,
    build_schema,
)
from offertrail.streaming.base import StreamJob

_STORED_STATUS = "STORED"


class EventIngest(StreamJob):
    """Deduplicates events, writes valid ones to a day-partitioned log and quarantines the rest.

    The state holds every event ID, so a batch never has to read the log. While the job is
    stopped, ``log.compact`` can compact the small files written by its batches.
    """

    default_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = DayPartitionedLog(spark, f"{folder}/log")
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", extend_schema(DATED_EVENTS, outcome=STRING)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        outcome = (
            when(isnull("event_timestamp"), "NO_TIME")
            .when(is_stage_event(*LOGGED_STAGES), _STORED_STATUS)
            .otherwise("BAD_NAME")
        )
        deduped_df = df.dropDuplicates(["event_id"])
        return deduped_df.withColumns(
            {"event_day": day_of("event_timestamp"), "outcome": outcome}
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize_partitioned(batch_df, "outcome")
        is_valid = col("outcome") == _STORED_STATUS
        self.quarantine.write(batch_id, events_df.filter(~is_valid))
        self.log.append(batch_id, events_df.filter(is_valid))

    def read(self) -> DataFrame:
        return union_by_name(
            self.log.read().withColumn("outcome", lit(_STORED_STATUS)),
            self.quarantine.read(),
        )


class OrphanEventMonitor(StreamJob):
    """Records events whose candidate or offer ID is null or unknown, including redeliveries.

    The parent tables are assumed to be static. Their keys are sorted and stored once, then used
    for lookups in every batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, candidates: DataFrame, offers: DataFrame
    ):
        super().__init__(spark, folder)
        self.parents = {
            "no_candidate": (candidates, "candidate_id"),
            "no_offer": (offers, "offer_id"),
        }
        schema = extend_schema(OFFER_EVENTS, no_candidate=BOOLEAN, no_offer=BOOLEAN)
        self.findings = BatchLog(spark, f"{folder}/findings", schema)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df
        for flag_col, (parent_df, key) in self.parents.items():
            flagged_df = flag_unmatched(
                flagged_df,
                self._known(parent_df, key).matching(batch_df),
                key,
                flag_col,
            )
        self.findings.write(batch_id, flagged_df.filter("no_candidate OR no_offer"))

    def read(self) -> DataFrame:
        return self.findings.read()

    def _known(self, parent_df: DataFrame, key: str) -> KeyedTable:
        schema = build_schema(**{key: STRING})
        key_table = KeyedTable(
            self.spark, f"{self.folder}/{key}s", schema, key, searchable=True
        )
        if not key_table.layers():
            key_table.upsert(
                0, parent_df.filter(all_not_null(key)).select(key).distinct()
            )
        return key_table
