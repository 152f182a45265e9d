"""Streaming jobs that maintain one row per offer, upserting only the offers in each batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from offertrail.functions.columns import all_not_null
from offertrail.functions.stages import stage_event_time
from offertrail.lifecycle import ACCEPTED, LOGGED_STAGES, SEAL_TAG, SIGNED
from offertrail.operators import changes, freshness, journeys
from offertrail.scale.workspace import materialize_with_stats
from offertrail.session import ROCKSDB_STATE_SETTINGS
from offertrail.sources.keyed import KeyedTable
from offertrail.sources.schemas import LONG, STRING, TIMESTAMP, build_schema
from offertrail.streaming.base import UpsertJob


class LastEventPerOffer(UpsertJob):
    """Tracks the latest event time per offer ID. Late events never move it backwards."""

    output_mode = "update"
    default_settings = ROCKSDB_STATE_SETTINGS
    keys = ("offer_id",)
    schema = build_schema(offer_id=STRING, last_event_time=TIMESTAMP)

    def transform(self, df: DataFrame) -> DataFrame:
        return freshness.last_event_per_offer(df)


class OfferState(UpsertJob):
    """Tracks each offer's earliest time per stage, updating it if an earlier event arrives late."""

    output_mode = "update"
    default_settings = ROCKSDB_STATE_SETTINGS
    keys = ("offer_id",)
    schema = build_schema(
        offer_id=STRING,
        candidate_id=STRING,
        **{stage.column: TIMESTAMP for stage in LOGGED_STAGES},
        furthest_stage=STRING,
    )

    def transform(self, df: DataFrame) -> DataFrame:
        return journeys.offer_lifecycles(df)


class SignToAccept(UpsertJob):
    """Tracks whether each signed offer was accepted within four hours.

    The state holds each offer's earliest signature and its earliest and latest acceptance, which
    is almost always enough. The full acceptances table is searched only when an offer has
    acceptances both before and after its signature. Acceptances are stored in a table because a
    hot key would bloat a single state value. Outcomes are evaluated at ``as_of`` (default: the
    current time), both on write and again on read.
    """

    output_mode = "update"
    default_settings = ROCKSDB_STATE_SETTINGS
    keys = ("offer_id",)
    schema = build_schema(
        offer_id=STRING, signed_time=TIMESTAMP, accepted_time=TIMESTAMP, outcome=STRING
    )

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime | None = None):
        super().__init__(spark, folder)
        self.as_of = as_of
        acceptance_schema = build_schema(offer_id=STRING, acceptance=TIMESTAMP)
        self.acceptances = KeyedTable(
            spark,
            f"{folder}/acceptances",
            acceptance_schema,
            *acceptance_schema.names,
            searchable=True,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Emit a summary row (null ``acceptance``) per updated offer and a row per acceptance."""
        accepted_time = stage_event_time(ACCEPTED)
        grouping_key = explode(array_distinct(array(lit(None), accepted_time)))
        events_df = journeys.filter_stage_events(df, [SIGNED, ACCEPTED]).withColumn(
            "acceptance", grouping_key
        )
        return events_df.groupBy("offer_id", "acceptance").agg(
            F.min(stage_event_time(SIGNED)).alias("signed_time"),
            F.min(accepted_time).alias("earliest"),
            F.max(accepted_time).alias("latest"),
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_with_stats(batch_df)
        self.acceptances.upsert(batch_id, batch_df.filter(all_not_null("acceptance")))
        signed_df = batch_df.filter(all_not_null("signed_time"))
        pairs_df = signed_df.select(
            "offer_id", "signed_time", col("earliest").alias("acceptance")
        )
        ambiguous_df = signed_df.filter(
            "earliest < signed_time AND signed_time <= latest"
        )
        if not ambiguous_df.isEmpty():
            acceptances_df = self.acceptances.matching(ambiguous_df)
            pairs_df = pairs_df.union(
                ambiguous_df.select("offer_id", "signed_time").join(
                    acceptances_df, "offer_id"
                )
            )
        valid_acceptance = when(
            col("acceptance") >= col("signed_time"), col("acceptance")
        )
        offer_times_df = pairs_df.groupBy("offer_id", "signed_time").agg(
            F.min(valid_acceptance).alias("accepted_time")
        )
        super().publish(self._judge(offer_times_df), batch_id)

    def read(self) -> DataFrame:
        return self._judge(super().read())

    def _judge(self, offer_times_df: DataFrame) -> DataFrame:
        return journeys.classify_acceptance_outcomes(
            offer_times_df, self.as_of or datetime.now()
        )


class ChangeVerifier(UpsertJob):
    """Tracks the verification status of each offer's latest change and any earlier tampering.

    The state holds one aggregate per offer, plus the ID of each tampered change so that
    redeliveries are not double-counted. Other changes do not need deduplication.
    """

    output_mode = "update"
    default_settings = ROCKSDB_STATE_SETTINGS
    keys = ("offer_id",)
    schema = build_schema(
        offer_id=STRING,
        changed_at=TIMESTAMP,
        change_id=LONG,
        status=STRING,
        tampered_changes=LONG,
        first_tampered_at=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, folder: str, tag: str = SEAL_TAG):
        super().__init__(spark, folder)
        self.tag = tag

    def transform(self, df: DataFrame) -> DataFrame:
        checked_df = changes.verify_changes(df, self.tag)
        is_tampered = col("status") == "TAMPERED"
        tampered_df = checked_df.filter(is_tampered).dropDuplicates(["change_id"])
        by_offer = tampered_df.union(checked_df.filter(~is_tampered)).groupBy(
            "offer_id"
        )
        return by_offer.agg(
            F.max(struct(*changes.VERSION_COLUMNS, "status")).alias("latest"),
            count_if(is_tampered).alias("tampered_changes"),
            F.min(when(is_tampered, col("changed_at"))).alias("first_tampered_at"),
        ).select("*", "latest.*")

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .drop("changed_at")
            .withColumnRenamed("change_id", "last_change_id")
        )
