"""Funnel metrics by weekly cohort, where a cohort is the offers created in the same week.

All window functions here run on weekly aggregates, so the number of weeks bounds their size.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from offertrail.functions.columns import explode_records, all_not_null, integer_divide
from offertrail.functions.rates import percent
from offertrail.functions.stages import cohort_week, stage_count_aggregates
from offertrail.functions.times import moment, whole_seconds_between
from offertrail.lifecycle import ACCEPTED, CREATED, STAGE_TRANSITIONS
from offertrail.scale.joins import join_lookup

_SECONDS_PER_DAY = int(timedelta(days=1).total_seconds())


def _weekly_counts(offers: DataFrame) -> DataFrame:
    return offers.groupBy(cohort_week()).agg(*stage_count_aggregates())


def weekly_cohort_acceptance(offers: DataFrame) -> DataFrame:
    """Return acceptance rates in cohort order. Offers with no creation time form a null cohort."""
    rate = percent("accepted", "total_offers").alias("acceptance_rate_pct")
    weekly = _weekly_counts(offers).select(
        "cohort_week", "total_offers", "accepted", rate
    )
    return weekly.orderBy("cohort_week")


def six_stage_funnel(offers: DataFrame, interviews: DataFrame) -> DataFrame:
    """Return each cohort's funnel, plus counts of accepted offers whose candidate has an interview."""
    interview_flags = interviews.groupBy("candidate_id").agg(
        (count_if(col("interview_status") == "Completed") > 0).alias("has_completed")
    )
    has_completed = when(isnotnull(ACCEPTED.column), col("has_completed"))
    return (
        join_lookup(offers, interview_flags, "candidate_id")
        .groupBy(cohort_week())
        .agg(
            *stage_count_aggregates(),
            count(has_completed).alias("interview_scheduled"),
            count_if(has_completed).alias("interview_completed"),
        )
        .withColumn("scheduling_rate_pct", percent("interview_scheduled", "accepted"))
    )


def weekly_worst_stage(offers: DataFrame) -> DataFrame:
    """Return each cohort's drop-off per stage and flag the highest. Ties go to the earlier stage."""
    transitions = explode_records(
        {
            "position": position,
            "stage": later.name,
            "previous": col(earlier.count_column),
            "reached": col(later.count_column),
        }
        for position, (earlier, later) in enumerate(STAGE_TRANSITIONS)
    )
    dropoff_window = Window.partitionBy("cohort_week").orderBy(
        desc("dropoff_pct"), "position"
    )
    return (
        _weekly_counts(offers)
        .select("cohort_week", transitions)
        .withColumn(
            "dropoff_pct", percent(col("previous") - col("reached"), "previous")
        )
        .withColumn("is_worst", row_number().over(dropoff_window) == 1)
        .drop("position")
    )


def weekly_acceptance_shift(offers: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Compare each cohort's acceptance rate with the previous one using a two-proportion z-test."""
    week_window = Window.orderBy("cohort_week")
    size = col("total_offers")
    accepted = col("accepted")
    prev_size = lag(size).over(week_window)
    prev_accepted = lag(accepted).over(week_window)
    difference = accepted / size - prev_accepted / prev_size
    pooled_rate = (accepted + prev_accepted) / (size + prev_size)
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / size + 1 / prev_size))
    z_scores = _weekly_counts(offers.filter(all_not_null(CREATED.column))).select(
        "cohort_week",
        "total_offers",
        "accepted",
        lag("cohort_week").over(week_window).alias("previous_week"),
        difference.alias("difference"),
        try_divide(difference, standard_error).alias("z_score"),
    )
    trend = (
        when(col("z_score") > critical_z, "UP")
        .when(col("z_score") < -critical_z, "DOWN")
        .when(isnotnull("previous_week"), "UNCHANGED")
    )
    return z_scores.withColumn("verdict", trend)


def cohort_acceptance_curves(
    offers: DataFrame, as_of: datetime, max_age_days: int = 14
) -> DataFrame:
    """Return each cohort's cumulative acceptance rate within 1, 2, ... days of creation.

    An offer is eligible at a given age only if it had reached that age by ``as_of``, so offers
    that are still open do not bias the rates of recent cohorts downward.
    """
    as_of_time = moment(as_of)
    days_observed = integer_divide(
        whole_seconds_between(CREATED.column, as_of_time), _SECONDS_PER_DAY
    )
    ceil_seconds_to_accept = -whole_seconds_between(ACCEPTED.column, CREATED.column)
    days_to_accept = integer_divide(
        ceil_seconds_to_accept + (_SECONDS_PER_DAY - 1), _SECONDS_PER_DAY
    )
    # Pre-aggregate so that the explode by age runs on grouped counts instead of raw rows.
    offer_counts = (
        offers.filter(all_not_null(CREATED.column))
        .groupBy(
            cohort_week(),
            days_observed.alias("observed"),
            days_to_accept.alias("taken"),
        )
        .count()
    )
    is_eligible = col("observed") >= col("age_days")
    is_accepted = is_eligible & (col("taken") <= col("age_days"))
    return (
        offer_counts.withColumn(
            "age_days", explode(sequence(lit(1), lit(max_age_days)))
        )
        .groupBy("cohort_week", "age_days")
        .agg(
            F.sum(when(is_eligible, col("count")).otherwise(0)).alias("eligible"),
            F.sum(when(is_accepted, col("count")).otherwise(0)).alias("accepted"),
        )
        .withColumn("acceptance_rate_pct", percent("accepted", "eligible"))
    )
