"""Offer funnel metrics: stage counts, conversion rates and drop-off."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from offertrail.functions.columns import explode_records
from offertrail.functions.rates import percent, percent_or_zero
from offertrail.functions.stages import conversion_rate_columns, stage_count_aggregates
from offertrail.functions.times import month_label
from offertrail.lifecycle import ACCEPTANCE_THRESHOLD_PCT, CREATED, STAGES
from offertrail.operators.candidates import UNKNOWN, with_email_domain


def total_offers(offers: DataFrame) -> DataFrame:
    """Return one row with the offer count and a ``has_data`` flag."""
    return offers.agg(
        count("*").alias("total_offers"), (count("*") > 0).alias("has_data")
    )


def funnel_counts(offers: DataFrame) -> DataFrame:
    """Return one row with the total, sent, viewed, signed and accepted offer counts."""
    return offers.agg(*stage_count_aggregates())


def conversion_rates(offers: DataFrame) -> DataFrame:
    """Return one row with the stage-to-stage and overall conversion rates, as percentages."""
    return funnel_counts(offers).select(*conversion_rate_columns())


def acceptance_ratio(offers: DataFrame) -> DataFrame:
    """Return one row with the unrounded ratio of accepted to signed offers, null if none is signed."""
    rate = try_divide("accepted", "signed").alias("acceptance_rate")
    return funnel_counts(offers).select("signed", "accepted", rate)


def funnel_table(offers: DataFrame) -> DataFrame:
    """Return each stage's count, drop-off from the previous stage and percentage of all offers.

    Drop-off is negative when more offers reached a stage than the previous one.
    """
    counts = [col(stage.count_column) for stage in STAGES]
    previous_counts = [lit(None).cast("bigint"), *counts]
    stages = explode_records(
        {
            "stage_order": index + 1,
            "stage": stage.name,
            "chart_label": stage.event,
            "count": counts[index],
            "dropoff_from_prev": previous_counts[index] - counts[index],
            "dropoff_pct": percent(
                previous_counts[index] - counts[index], previous_counts[index]
            ),
            "pct_of_initial": percent(counts[index], counts[0]),
        }
        for index, stage in enumerate(STAGES)
    )
    return funnel_counts(offers).select(stages)


def funnel_stages(offers: DataFrame) -> DataFrame:
    """Return the stage labels and counts for a funnel chart."""
    return funnel_table(offers).select(col("chart_label").alias("stage"), "count")


def funnel_dropoff(offers: DataFrame) -> DataFrame:
    """Return each stage's drop-off from the previous stage, as a count and a percentage."""
    return funnel_table(offers).select(
        "stage", "count", "dropoff_from_prev", "dropoff_pct"
    )


def funnel_percent_of_initial(offers: DataFrame) -> DataFrame:
    """Return funnel chart labels and counts, with each stage's percentage of all offers."""
    label = col("chart_label").alias("stage")
    return funnel_table(offers).select(label, "count", "pct_of_initial")


def funnel_rollup(
    offers: DataFrame,
    candidates: DataFrame,
    threshold_pct: float = ACCEPTANCE_THRESHOLD_PCT,
) -> DataFrame:
    """Aggregate the funnel by creation month and email domain, with subtotals labelled ``ALL``.

    A group needs review if fewer than ``threshold_pct`` percent of its signed offers are accepted.
    """
    month = coalesce(month_label(CREATED.column), lit(UNKNOWN)).alias("month")
    sums = [F.sum(stage.count_column).alias(stage.count_column) for stage in STAGES]
    rate = percent_or_zero("accepted", "signed")
    needs_review = (col("signed") > 0) & (rate < threshold_pct)
    return (
        with_email_domain(offers, candidates)
        .groupBy(month, "email_domain")
        .agg(*stage_count_aggregates())
        .cube("month", "email_domain")
        .agg(*sums)
        .fillna("ALL", ["month", "email_domain"])
        .withColumns({"acceptance_rate_pct": rate, "needs_review": needs_review})
    )
