"""Event volume metrics: active candidates, hot keys and hourly response counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    make_dt_interval,
    pmod,
    unix_date,
    xxhash64,
)

from offertrail.functions.columns import explode_records, all_not_null
from offertrail.functions.rates import percent_or_zero
from offertrail.functions.stages import is_stage_event
from offertrail.functions.times import day_of
from offertrail.lifecycle import ACCEPTANCE_THRESHOLD_PCT, ACCEPTED, SIGNED, VIEWED

_RESPONSE_STAGES = (VIEWED, SIGNED, ACCEPTED)
_ACTIVE_WINDOW_DAYS = (1, 7, 28)
_HASH_BUCKETS = 2**15


def approx_active_candidates(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct active candidates per day and over trailing 7-day and 28-day windows.

    Builds one HyperLogLog sketch per day and unions them over each window. The standard error is
    ``1.04 / sqrt(2 ** sketch_bits)``, or 0.8 percent by default.
    """
    # Hash the id first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("candidate_id"), sketch_bits)
    daily = (
        events.filter(all_not_null("candidate_id", "event_timestamp"))
        .groupBy(day_of("event_timestamp").alias("day"))
        .agg(count("*").alias("events"), sketch.alias("sketch"))
    )
    # There is one row per day, so the unpartitioned window stays small.
    day_window = Window.orderBy(unix_date("day"))
    estimates = {
        f"active_{days}d": hll_sketch_estimate(
            hll_union_agg("sketch").over(day_window.rangeBetween(1 - days, 0))
        )
        for days in _ACTIVE_WINDOW_DAYS
    }
    return daily.withColumns(estimates).drop("sketch")


def find_hot_keys(events: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return the candidate and offer ids that appear in at least ``1 / one_in`` of all events.

    The first pass counts events per hash bucket. A hot key always falls in a hot bucket, so the
    second pass counts only the keys in those few buckets. Counts are exact, and most keys are
    never shuffled.
    """
    keys = events.select(
        explode_records(
            {"key_name": key, "key_value": col(key)}
            for key in ("candidate_id", "offer_id")
        )
    ).dropna()
    keys = keys.withColumn(
        "bucket", pmod(F.hash("key_name", "key_value"), _HASH_BUCKETS)
    )
    total_events = events.agg(count("*")).scalar()
    is_hot = col("count") * one_in >= total_events
    # Safe to broadcast: there are at most _HASH_BUCKETS rows.
    hot_buckets = broadcast(keys.groupBy("bucket").count().filter(is_hot))
    return (
        keys.join(hot_buckets, "bucket", "left_semi")
        .groupBy("key_name", "key_value")
        .count()
        .filter(is_hot)
        .withColumnRenamed("count", "estimated_events")
        .withColumn("total_events", total_events)
    )


def hourly_responses(events: DataFrame) -> DataFrame:
    """Count views, signatures and acceptances per clock ``hour``. Supports streaming input."""
    midnight = day_of("event_timestamp").cast("timestamp_ntz")
    hour = midnight + make_dt_interval(hours=F.hour("event_timestamp"))
    return (
        events.filter(is_stage_event(*_RESPONSE_STAGES) & isnotnull("event_timestamp"))
        .groupBy(hour.alias("hour"))
        .agg(
            *(
                count_if(is_stage_event(stage)).alias(stage.count_column)
                for stage in _RESPONSE_STAGES
            )
        )
    )


def rolling_acceptance(
    hourly: DataFrame,
    window_hours: int = 24,
    threshold_pct: float = ACCEPTANCE_THRESHOLD_PCT,
) -> DataFrame:
    """Sum ``hourly_responses`` over windows that slide hourly, and flag low acceptance rates.

    Exploding the hourly aggregates avoids replicating every event ``window_hours`` times.
    """
    window_starts = [
        col("hour") - timedelta(hours=offset) for offset in range(window_hours)
    ]
    rate = percent_or_zero("accepted", "signed")
    return (
        hourly.withColumn("window_start", explode(array(*window_starts)))
        .groupBy("window_start")
        .agg(
            *(
                F.sum(stage.count_column).alias(stage.count_column)
                for stage in _RESPONSE_STAGES
            )
        )
        .withColumns({"acceptance_rate_pct": rate, "alert": rate < threshold_pct})
    )
