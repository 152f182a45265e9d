"""Streaming jobs driven by candidate activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, equal_null, lit, unix_millis

from offertrail.functions.columns import all_not_null
from offertrail.functions.stages import is_stage_event
from offertrail.functions.times import moment
from offertrail.jobs import booking
from offertrail.lifecycle import ACCEPTED, DEFAULT_SEED
from offertrail.operators import scheduling, sessions
from offertrail.scale.workspace import materialize_with_stats
from offertrail.session import ROCKSDB_STATE_SETTINGS
from offertrail.sources.keyed import KeyedTable
from offertrail.sources.notes import MetadataFile
from offertrail.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from offertrail.sources.store import Store
from offertrail.streaming.base import StreamJob, UpsertJob


class AutoSchedule(StreamJob):
    """Books an interview in the store when a candidate's first acceptance arrives.

    A candidate with any row in the interviews table, whether from an earlier batch or another
    writer, is not booked again. Each batch reads only the table's new files, upserts their
    candidate IDs into a searchable table, and looks up its own candidates in that table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, store: Store, seed: int = DEFAULT_SEED
    ):
        super().__init__(spark, folder)
        self.store = store
        self.seed = seed
        schema = build_schema(candidate_id=STRING)
        self.booked = KeyedTable(
            spark, f"{folder}/booked", schema, "candidate_id", searchable=True
        )
        self._followed = MetadataFile(spark, f"{folder}/booked/_followed")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter(is_stage_event(ACCEPTED)).withColumnRenamed(
            "event_timestamp", ACCEPTED.column
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        booking.recover_interrupted_append(self.store)
        checksum = self._follow_interviews()
        booked_df = self.booked.matching(batch_df)
        plan_df = scheduling.plan_interviews(
            batch_df, booked_df, self.seed, True, id_digest=lit(checksum)
        )
        booking.append_bookings(plan_df, self.store)
        self._follow_interviews()

    def read(self) -> DataFrame:
        return booking.read_committed_bookings(self.store).select(
            "candidate_id",
            "interview_id",
            ACCEPTED.column,
            "schedule_time",
            "interview_status",
        )

    def _follow_interviews(self) -> str:
        """Ingest new interview files and return a checksum of all interview IDs seen so far."""
        cursor = {"until": 0, "files": [], "digest": 0} | self._followed.read()
        mtime = unix_millis("_metadata.file_modification_time")
        file_name = col("_metadata.file_name")
        # Spark prunes older files by modification time without opening them.
        new_df = self.store.interviews.filter(
            (mtime >= cursor["until"]) & ~file_name.isin(cursor["files"])
        )
        by_mtime_df = new_df.groupBy(mtime.alias("time")).agg(
            collect_set(file_name).alias("files"),
            scheduling.interview_id_checksum().alias("digest"),
        )
        max_mtime, latest_files, checksum = by_mtime_df.selectExpr(
            "max(time)", "max_by(files, time)", "sum(digest)"
        ).first()
        if max_mtime is not None:
            candidate_ids_df = (
                new_df.filter(all_not_null("candidate_id"))
                .select("candidate_id")
                .distinct()
            )
            self.booked.upsert(self.booked.next_number(), candidate_ids_df)
            latest_files += cursor["files"] if max_mtime == cursor["until"] else []
            cursor = {
                "until": max_mtime,
                "files": latest_files,
                "digest": cursor["digest"] + int(checksum),
            }
            self._followed.write(cursor)
        return str(cursor["digest"])


class CandidateSessions(UpsertJob):
    """Sessionizes candidate activity, updating sessions that late events extend or merge.

    Spark's session windows finalize a session once the watermark passes, and they shuffle all of
    a candidate's events to one task. This job instead merges each batch's new actions into the
    neighboring stored sessions and writes only the sessions that changed. A session merged into
    another is overwritten by a tombstone with null ``events``. The state holds every action's ID.
    """

    default_settings = ROCKSDB_STATE_SETTINGS
    keys = ("candidate_id", "session_start")
    searchable = True
    schema = build_schema(
        candidate_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        events=LONG,
        views=LONG,
        signed=BOOLEAN,
    )

    def transform(self, df: DataFrame) -> DataFrame:
        return sessions.candidate_actions(df).dropDuplicates(["event_id"])

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        actions_df = materialize_with_stats(batch_df)
        min_time, max_time = actions_df.agg(
            F.min("event_timestamp"), F.max("event_timestamp")
        ).first()
        if min_time is None:
            return
        nearby_sessions_df = self.table.matching(actions_df, before=batch_id).filter(
            (col("session_end") >= moment(min_time) - sessions.SESSION_GAP)
            & (col("session_start") <= moment(max_time) + sessions.SESSION_GAP)
        )
        existing_df = materialize_with_stats(nearby_sessions_df)
        old_counts_df = existing_df.select(
            *self.keys, col("events").alias("events_before")
        )
        merged_df = sessions.candidate_sessions(actions_df, existing_df).join(
            old_counts_df, [*self.keys], "full"
        )
        super().publish(
            merged_df.filter(~equal_null("events", "events_before")), batch_id
        )

    def read(self) -> DataFrame:
        return super().read().filter(all_not_null("events"))
