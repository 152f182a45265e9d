"""Dashboard summaries that combine funnel, interview and data quality metrics."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offertrail.functions.columns import explode_records
from offertrail.functions.stages import conversion_rate_columns
from offertrail.functions.times import moment
from offertrail.lifecycle import FRESHNESS_SLA_HOURS
from offertrail.operators.funnel import funnel_counts
from offertrail.operators.interviews import (
    interview_completion_rate,
    interview_status_counts,
)
from offertrail.operators.quality import quality_summary
from offertrail.scale.unions import combine_single_rows


class Metric(NamedTuple):
    """A metric dictionary entry, including the column that holds its value."""

    name: str
    column: str
    source: str
    decision: str


METRICS = (
    Metric(
        "Total Offers",
        "total_offers",
        "The number of rows in the offers table.",
        "Check this first: a jump or a fall here moves every rate below it.",
    ),
    Metric(
        "Send Rate %",
        "send_rate_pct",
        "Offers with a sent time, out of all offers.",
        "If it falls, offers are stuck before they leave. Look at outgoing mail.",
    ),
    Metric(
        "View Rate %",
        "view_rate_pct",
        "Offers with a viewed time, out of those with a sent time.",
        "If it falls, messages go unread. Look at spam placement and the subject line.",
    ),
    Metric(
        "Sign Rate %",
        "sign_rate_pct",
        "Offers with a signed time, out of those with a viewed time.",
        "If it falls, people read and walk away. Test the signing link, then revisit the terms.",
    ),
    Metric(
        "Acceptance Rate %",
        "acceptance_rate_pct",
        "Offers with an accepted time, out of those with a signed time.",
        "Below 70 percent, find out what happens to candidates after they sign.",
    ),
    Metric(
        "Overall Offer->Acceptance %",
        "overall_offer_to_acceptance_pct",
        "Offers with an accepted time, out of all offers.",
        "Use it to work out how many offers a hiring target takes.",
    ),
    Metric(
        "Interview Scheduled Count",
        "total_interviews",
        "The number of rows in the interviews table, of any status.",
        "If it trails the accepted offers, run the booking job.",
    ),
    Metric(
        "Interview Completion Rate",
        "completion_rate_pct",
        "Interviews marked Completed, out of all interviews.",
        "If it falls, send reminders and work through the follow-up queue.",
    ),
)


def headline_metrics(offers: DataFrame, interviews: DataFrame) -> DataFrame:
    """Return one row with stage counts, the five conversion rates and interview status counts."""
    has_data = (col("total_offers") > 0).alias("has_data")
    funnel = funnel_counts(offers).select("*", has_data, *conversion_rate_columns())
    return combine_single_rows(funnel, interview_status_counts(interviews))


def metric_dictionary(offers: DataFrame, interviews: DataFrame) -> DataFrame:
    """Return one row per headline metric with its value, source and recommended action."""
    return describe_metrics(
        funnel_counts(offers).select("*", *conversion_rate_columns()), interviews
    )


def describe_metrics(funnel: DataFrame, interviews: DataFrame) -> DataFrame:
    """Build the ``metric_dictionary`` from a precomputed row of funnel counts and rates."""
    entries = explode_records(
        {
            "position": position,
            "metric": metric.name,
            "value": col(metric.column).cast("double"),
            "source": metric.source,
            "decision": metric.decision,
        }
        for position, metric in enumerate(METRICS, start=1)
    )
    return combine_single_rows(funnel, interview_completion_rate(interviews)).select(
        entries
    )


def dashboard_summary(
    candidates: DataFrame,
    offers: DataFrame,
    interviews: DataFrame,
    events: DataFrame,
    as_of: datetime,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Return one dashboard row with the headline metrics and data quality statuses."""
    quality = quality_summary(candidates, offers, events, as_of, sla_hours)
    return build_dashboard_row(headline_metrics(offers, interviews), quality, as_of)


def build_dashboard_row(
    headline: DataFrame, quality: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the dashboard row from precomputed ``headline_metrics`` and ``quality_summary``."""
    quality_statuses = quality.select(
        col("overall_status").alias("data_quality_status"),
        "freshness_status",
        moment(as_of).alias("generated_at"),
    )
    return combine_single_rows(headline.drop("has_data"), quality_statuses)
