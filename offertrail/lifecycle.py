"""Offer lifecycle definitions: funnel stages, statuses and business thresholds."""

from itertools import pairwise
from typing import NamedTuple


class Stage(NamedTuple):
    """A funnel stage. An offer has reached it when its ``column`` is not null."""

    name: str
    column: str
    event: str
    count_column: str


CREATED = Stage("Created", "created_timestamp", "Offer Created", "total_offers")
SENT = Stage("Sent", "sent_timestamp", "Offer Sent", "sent")
VIEWED = Stage("Viewed", "viewed_timestamp", "Offer Viewed", "viewed")
SIGNED = Stage("Signed", "signed_timestamp", "Offer Signed", "signed")
ACCEPTED = Stage("Accepted", "accepted_timestamp", "Offer Accepted", "accepted")
INTERVIEW = Stage(
    "Interview", "interview_timestamp", "Interview Scheduled", "interview_scheduled"
)

# The offers table records five stages. The event log also records the interview stage.
STAGES = (CREATED, SENT, VIEWED, SIGNED, ACCEPTED)
LOGGED_STAGES = (*STAGES, INTERVIEW)
STAGE_TRANSITIONS = tuple(pairwise(STAGES))

STAGE_NAMES = tuple(stage.name for stage in STAGES)
STAGE_COLUMNS = tuple(stage.column for stage in STAGES)
EVENT_NAMES = tuple(stage.event for stage in LOGGED_STAGES)


class ConversionRate(NamedTuple):
    """A conversion rate: the offer count at stage ``reached`` divided by that at ``out_of``."""

    name: str
    column: str
    reached: Stage
    out_of: Stage


CONVERSION_RATES = (
    ConversionRate("send", "send_rate_pct", SENT, CREATED),
    ConversionRate("view", "view_rate_pct", VIEWED, SENT),
    ConversionRate("sign", "sign_rate_pct", SIGNED, VIEWED),
    ConversionRate("acceptance", "acceptance_rate_pct", ACCEPTED, SIGNED),
    ConversionRate("overall", "overall_offer_to_acceptance_pct", ACCEPTED, CREATED),
)

# The documented values of each status column. They are not enforced upstream.
CANDIDATE_STATUSES = ("Active", "Inactive")
OFFER_STATUSES = (
    "Created",
    "Sent",
    "Viewed",
    "Signed",
    "Accepted",
    "Declined",
    "Expired",
)
INTERVIEW_STATUSES = ("Scheduled", "Completed", "Cancelled", "No-Show")

# Maps each offer status to its funnel stage.
STAGE_BY_STATUS = {stage.name: stage for stage in STAGES} | {
    "Declined": SIGNED,
    "Expired": VIEWED,
}

# Non-terminal offer statuses, and statuses that require a hash.
OPEN_STATUSES = ("Created", "Sent", "Viewed", "Signed")
HASH_REQUIRED_STATUSES = ("Signed", "Accepted")

# Business defaults. Each can be overridden through the operators' arguments.
FRESHNESS_SLA_HOURS = 24
ACCEPTANCE_THRESHOLD_PCT = 70
SEAL_TAG = "OFFER_V1"
DEFAULT_SEED = 42
