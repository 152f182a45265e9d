"""An outbox with one reminder per upcoming interview. A separate mailer handles sending."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, trim, when

from offertrail.functions.emails import is_valid_email
from offertrail.functions.times import moment
from offertrail.scale.joins import semi_join, join_lookup
from offertrail.scale.workspace import scratch_scope, materialize_with_stats
from offertrail.sources.batches import BatchLog
from offertrail.sources.schemas import STRING, TIMESTAMP, build_schema

REMINDER_WINDOW_HOURS = 48

_BOOKING_COLUMNS = ("interview_id", "candidate_id", "schedule_time")
_REMINDERS_SCHEMA = build_schema(
    interview_id=STRING,
    candidate_id=STRING,
    schedule_time=TIMESTAMP,
    queued_at=TIMESTAMP,
    email=STRING,
    outcome=STRING,
)

log = logging.getLogger(__name__)


class Outbox:
    """An append-only reminder table. Each run commits its reminders as one atomic batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._runs = BatchLog(spark, f"{folder}/outbox", _REMINDERS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the reminders from all runs."""
        return self._runs.read()

    def queue(
        self,
        interviews: DataFrame,
        candidates: DataFrame,
        as_of: datetime,
        hours: int = REMINDER_WINDOW_HOURS,
    ) -> dict[str, int]:
        """Queue reminders for interviews scheduled in the next ``hours``, unless already queued.

        A rescheduled interview gets a new reminder. Returns this run's reminder counts by outcome:
        READY, NO_ADDRESS or NO_CANDIDATE.
        """
        start = col("schedule_time")
        in_window = (start > moment(as_of)) & (
            start <= moment(as_of + timedelta(hours=hours))
        )
        upcoming = interviews.filter(
            in_window & (col("interview_status") == "Scheduled")
        )
        pending = upcoming.select(*_BOOKING_COLUMNS).subtract(
            self.read().filter(in_window).select(*_BOOKING_COLUMNS)
        )
        with scratch_scope(self._runs.spark):
            reminders = _with_recipient_email(
                materialize_with_stats(pending), candidates
            )
            timestamped = reminders.withColumn("queued_at", moment(as_of))
            queued = self._runs.write(self._runs.next_number(), timestamped)
        counts = dict(queued.groupBy("outcome").count().collect())
        log.info("Queued reminders as of %s: %s", as_of, counts)
        return counts


def _with_recipient_email(bookings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each candidate's lexicographically first valid ``email`` and the lookup ``outcome``."""
    email = trim("email")
    contacts = (
        semi_join(candidates, bookings, "candidate_id")
        .groupBy("candidate_id")
        .agg(
            F.min(when(is_valid_email(email), email)).alias("email"),
            count("*").alias("accounts"),
        )
    )
    outcome = (
        when(isnull("accounts"), "NO_CANDIDATE")
        .when(isnull("email"), "NO_ADDRESS")
        .otherwise("READY")
    )
    return join_lookup(bookings, contacts, "candidate_id").withColumn(
        "outcome", outcome
    )
