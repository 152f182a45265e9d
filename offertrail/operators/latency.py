"""Latency statistics for transitions between offer stages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    least,
    percentile_approx,
    product,
    when,
    zeroifnull,
)

from offertrail.functions.columns import (
    explode_records,
    label_at,
    all_not_null,
    integer_divide,
)
from offertrail.functions.stages import cohort_week
from offertrail.functions.times import moment, whole_seconds_between
from offertrail.lifecycle import ACCEPTED, CREATED, STAGE_TRANSITIONS, Stage
from offertrail.scale.running import with_running_aggregates, total
from offertrail.scale.unions import union_by_name

PERCENTILES = (50, 90, 99)


def _explode_step_latencies(steps: Sequence[tuple[Stage, Stage]]) -> Column:
    """Explode each offer into one row per ``step`` (1-based), with its latency in whole ``seconds``."""
    return explode_records(
        {
            "step": step_number,
            "seconds": whole_seconds_between(from_stage.column, to_stage.column),
        }
        for step_number, (from_stage, to_stage) in enumerate(steps, start=1)
    )


def stage_latency_stats(offers: DataFrame) -> DataFrame:
    """Compute exact latency statistics for each step, and from creation to acceptance.

    Percentiles use the nearest-rank method, with no interpolation.
    Negative latencies are counted separately and excluded from the statistics.
    """
    steps = (*STAGE_TRANSITIONS, (CREATED, ACCEPTED))
    latency = when(col("seconds") >= 0, col("seconds")).alias("wait")
    histogram = (
        offers.select(_explode_step_latencies(steps))
        .dropna()
        .groupBy("step", latency)
        .count()
    )
    valid_count = when(isnotnull("wait"), col("count"))
    ranked = with_running_aggregates(
        histogram, ["step"], ["wait"], shorter=total(valid_count)
    )
    # One row per step, so this is small enough to broadcast.
    sample_sizes = broadcast(
        ranked.groupBy("step").agg(F.sum(valid_count).alias("size"))
    )

    scaled_cumulative_count = (col("shorter") + col("count")) * 100
    percentiles = [
        F.min(when(scaled_cumulative_count >= col("size") * rank, col("wait"))).alias(
            f"p{rank}_seconds"
        )
        for rank in PERCENTILES
    ]
    total_seconds = F.sum(col("wait").cast("decimal(19,0)") * col("count")).cast(
        "double"
    )
    all_steps = offers.sparkSession.range(1, len(steps) + 1, numPartitions=1).toDF(
        "step"
    )
    return (
        union_by_name(ranked.join(sample_sizes, "step"), all_steps)
        .groupBy(
            label_at("step", [from_stage.name for from_stage, _ in steps]).alias(
                "from_stage"
            ),
            label_at("step", [to_stage.name for _, to_stage in steps]).alias(
                "to_stage"
            ),
        )
        .agg(
            zeroifnull(F.sum(valid_count)).alias("waits"),
            zeroifnull(F.sum(when(isnull("wait"), col("count")))).alias(
                "negative_waits"
            ),
            (total_seconds / F.sum(valid_count)).alias("mean_seconds"),
            *percentiles,
            F.max("wait").alias("max_seconds"),
        )
    )


def approx_stage_latency_percentiles(
    offers: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Compute approximate latency percentiles per stage and weekly cohort in a single pass.

    Each percentile is an observed latency with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = [rank / 100 for rank in PERCENTILES]
    approx_percentiles = percentile_approx("seconds", quantiles, accuracy)
    cohort_stats = (
        offers.filter(all_not_null(CREATED.column))
        .withColumn("cohort_week", cohort_week())
        .select("cohort_week", _explode_step_latencies(STAGE_TRANSITIONS))
        .filter("seconds >= 0")
        .groupBy("cohort_week", "step")
        .agg(count("*").alias("waits"), approx_percentiles.alias("at"))
    )
    return cohort_stats.select(
        "cohort_week",
        label_at("step", [to_stage.name for _, to_stage in STAGE_TRANSITIONS]).alias(
            "stage"
        ),
        "waits",
        *(
            get("at", index).alias(f"p{rank}_seconds")
            for index, rank in enumerate(PERCENTILES)
        ),
    )


def time_to_accept_survival(offers: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of offers still unaccepted after each hour.

    Offers not accepted by ``as_of`` are right-censored at that time.
    Offers that were accepted before they were created are excluded.
    """
    now = moment(as_of)
    created = col(CREATED.column)
    accepted = col(ACCEPTED.column)
    observed_until = least(accepted, now)
    elapsed_hours = integer_divide(whole_seconds_between(created, observed_until), 3600)
    durations = (
        offers.filter(created <= observed_until)
        .groupBy(elapsed_hours.alias("elapsed_hours"))
        .agg(count("*").alias("offers"), count_if(accepted <= now).alias("accepted"))
    )
    # One row per elapsed hour, so both unpartitioned windows are bounded by the time range.
    at_risk = F.sum("offers").over(Window.orderBy(desc("elapsed_hours")))
    survival = product(1 - col("accepted") / col("at_risk"))
    return (
        durations.select("elapsed_hours", at_risk.alias("at_risk"), "accepted")
        .filter("accepted > 0")
        .withColumn("still_unaccepted", survival.over(Window.orderBy("elapsed_hours")))
    )
