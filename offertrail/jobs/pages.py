"""Jobs that write the tables behind each dashboard page. Each refresh overwrites the previous one.

Every function returns its tables by name, as read back from the output store.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from offertrail.lifecycle import FRESHNESS_SLA_HOURS
from offertrail.operators import (
    candidates,
    cohorts,
    funnel,
    interviews,
    overview,
    quality,
    trends,
)
from offertrail.scale.workspace import checkpoint
from offertrail.sources.store import Store

log = logging.getLogger(__name__)


def refresh_overview(
    store: Store, output: Store, as_of: datetime, sla_hours: int = FRESHNESS_SLA_HOURS
) -> dict[str, DataFrame]:
    """Refresh the executive overview: metric dictionary, KPI cards and daily trend."""
    offers = store.offers
    interviews_df = store.interviews
    headline = checkpoint(overview.headline_metrics(offers, interviews_df))
    tables = output.replace_all(
        {
            "metric_dictionary": overview.describe_metrics(headline, interviews_df),
            "headline_metrics": headline,
            "quality_summary": quality.quality_summary(
                store.candidates, offers, store.events, as_of, sla_hours
            ),
            "daily_conversion": trends.daily_conversion(offers),
        }
    )
    if not tables["headline_metrics"].first().has_data:
        log.warning(
            "There are no offers yet in %s. Load data, then refresh again.",
            store.folder,
        )
    return tables


def refresh_funnel(store: Store, output: Store) -> dict[str, DataFrame]:
    """Refresh the funnel page: stages with drop-off, weekly cohorts and the most recent offers."""
    offers = store.offers
    return output.replace_all(
        {
            "funnel": funnel.funnel_table(offers),
            "weekly_cohort_acceptance": cohorts.weekly_cohort_acceptance(offers),
            "recent_candidate_funnel": candidates.recent_candidate_funnel(
                store.candidates, offers
            ),
        }
    )


def refresh_monitoring(
    store: Store, output: Store, as_of: datetime, sla_hours: int = FRESHNESS_SLA_HOURS
) -> dict[str, DataFrame]:
    """Refresh the monitoring page: the data quality summary and the flagged rows.

    Failed checks are logged and never fail the job.
    """
    offers = store.offers
    tables = output.replace_all(
        {
            "quality_summary": quality.quality_summary(
                store.candidates, offers, store.events, as_of, sla_hours
            ),
            "duplicate_offers": quality.duplicate_offers(offers),
            "missing_hash_offers": quality.missing_hash_offers(offers),
        }
    )
    log.info("Quality checks: %s", tables["quality_summary"].first().asDict())
    return tables


def refresh_scheduling(store: Store, output: Store) -> dict[str, DataFrame]:
    """Refresh the scheduling page: interview statuses, upcoming interviews and unscheduled offers.

    This job only reports; it does not schedule interviews.
    """
    interviews_df = store.interviews
    tables = output.replace_all(
        {
            "interview_statuses": interviews.interview_status_share(interviews_df),
            "upcoming_interviews": interviews.upcoming_interviews(
                interviews_df, store.candidates
            ),
            "unscheduled_accepted": interviews.unscheduled_accepted(
                store.offers, interviews_df
            ),
        }
    )
    log.info(
        "%d accepted offers await an interview", tables["unscheduled_accepted"].count()
    )
    return tables
