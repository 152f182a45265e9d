"""Daily funnel trends.

All windows here run over data aggregated to one row per day, so the date range bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    min_by,
    negative,
    posexplode,
    row_number,
    sequence,
    try_divide,
    unix_date,
)

from offertrail.functions.columns import all_not_null
from offertrail.functions.rates import percent
from offertrail.functions.times import day_of
from offertrail.lifecycle import ACCEPTED, CREATED, STAGES


def daily_counts(offers: DataFrame) -> DataFrame:
    """Count created and accepted offers by creation date, regardless of acceptance date."""
    return offers.groupBy(day_of(CREATED.column).alias("day")).agg(
        count("*").alias("offers_created"),
        count(ACCEPTED.column).alias("offers_accepted"),
    )


def daily_conversion(offers: DataFrame) -> DataFrame:
    """Return ``daily_counts`` with the acceptance rate, by day. Undated offers get a null day."""
    return _with_acceptance_rate(daily_counts(offers)).orderBy("day")


def revise_daily_conversion(
    daily: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update a ``daily_conversion`` table for removed and added offer rows."""
    count_columns = ("offers_created", "offers_accepted")
    retractions = daily_counts(removed).withColumns(
        {name: negative(name) for name in count_columns}
    )
    combined = (
        daily.select("day", *count_columns)
        .unionByName(retractions)
        .unionByName(daily_counts(added))
    )
    revised = combined.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return _with_acceptance_rate(revised.filter("offers_created > 0"))


def _with_acceptance_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "acceptance_rate_pct", percent("offers_accepted", "offers_created")
    )


def acceptance_drop_alerts(
    offers: DataFrame,
    baseline_days: int = 14,
    threshold_pct: int = 75,
    min_days: int = 2,
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive creation days with a low acceptance rate.

    A day is low if its acceptance rate is below ``threshold_pct`` percent of the pooled rate over
    the preceding ``baseline_days`` days.
    """
    baseline_window = Window.orderBy(unix_date("day")).rangeBetween(-baseline_days, -1)
    daily = daily_counts(offers.filter(all_not_null(CREATED.column))).withColumns(
        {
            "created_before": F.sum("offers_created").over(baseline_window),
            "accepted_before": F.sum("offers_accepted").over(baseline_window),
        }
    )
    # Cross-multiply so that rounding errors never flag a rate that is exactly at the threshold.
    scaled_rate = _exact_product("offers_accepted", "created_before", 100)
    scaled_threshold = _exact_product(
        "accepted_before", "offers_created", threshold_pct
    )
    streak_id = unix_date("day") - row_number().over(Window.orderBy("day"))
    return (
        daily.filter(scaled_rate < scaled_threshold)
        .withColumn("run", streak_id)
        .groupBy("run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.sum("offers_created").alias("offers_created"),
            F.sum("offers_accepted").alias("offers_accepted"),
            min_by(try_divide("accepted_before", "created_before"), "day").alias(
                "baseline_rate"
            ),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def _exact_product(left_column: str, right_column: str, factor: int) -> Column:
    return col(left_column).cast("decimal(19,0)") * col(right_column) * factor


def daily_stage_backlog(offers: DataFrame) -> DataFrame:
    """Count the offers at each stage at the end of every calendar day.

    An offer is counted at the furthest stage it has reached by that day. A stage's backlog is the
    cumulative number of offers that reached at least that stage, minus those that went further.
    """
    stage_dates = [day_of(stage.column) for stage in STAGES]
    first_reached_dates = [
        array_min(array(*stage_dates[index:])) for index in range(len(STAGES))
    ]
    # Include each offer's latest date. It affects no count, but the date range must cover it.
    milestones = offers.select(
        posexplode(array(*first_reached_dates, greatest(*stage_dates))).alias(
            "position", "day"
        )
    ).dropna()
    daily_arrivals = milestones.groupBy("day").agg(
        *(
            count_if(col("position") == i).alias(stage.name)
            for i, stage in enumerate(STAGES)
        )
    )

    day_window = Window.orderBy("day")
    running_totals = [F.sum(stage.name).over(day_window) for stage in STAGES] + [lit(0)]
    backlog_columns = {
        f"at_{stage.name.lower()}": running_totals[index] - running_totals[index + 1]
        for index, stage in enumerate(STAGES)
    }
    period_end = coalesce(date_sub(lead("day").over(day_window), 1), "day")
    periods = daily_arrivals.withColumns({**backlog_columns, "holds_until": period_end})
    return periods.select(
        explode(sequence("day", "holds_until")).alias("day"), *backlog_columns
    )
