"""Funnel and journey analysis derived from the event log, without the offers table."""

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from offertrail.functions.columns import explode_records, label_at, all_not_null
from offertrail.functions.stages import (
    event_stage_position,
    stage_event_time,
    furthest_stage_position,
    is_stage_event,
)
from offertrail.functions.times import mean_seconds_between, moment
from offertrail.lifecycle import ACCEPTED, EVENT_NAMES, LOGGED_STAGES, SIGNED, Stage
from offertrail.scale.joins import join_lookup
from offertrail.scale.running import running_min, with_running_aggregates
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import materialize_with_stats

ACCEPTANCE_DEADLINE = timedelta(hours=4)


def filter_stage_events(
    events: DataFrame, stages: Sequence[Stage] = LOGGED_STAGES
) -> DataFrame:
    """Return events for the given stages that have a non-null offer id and timestamp."""
    return events.filter(
        is_stage_event(*stages) & all_not_null("offer_id", "event_timestamp")
    )


def earliest_stage_times(
    events: DataFrame, stages: Sequence[Stage] = LOGGED_STAGES
) -> DataFrame:
    """Return each offer's smallest logged candidate id and earliest timestamp per stage."""
    earliest_times = [
        F.min(stage_event_time(stage)).alias(stage.column) for stage in stages
    ]
    by_offer = filter_stage_events(events, stages).groupBy("offer_id")
    return by_offer.agg(F.min("candidate_id").alias("candidate_id"), *earliest_times)


def offer_lifecycles(events: DataFrame) -> DataFrame:
    """Add the furthest stage's event name to ``earliest_stage_times``. Supports streaming input."""
    furthest_stage = label_at(furthest_stage_position(LOGGED_STAGES), EVENT_NAMES)
    return earliest_stage_times(events).withColumn("furthest_stage", furthest_stage)


def ordered_event_funnel(events: DataFrame) -> DataFrame:
    """Count the offers that logged each stage, and those that reached it in funnel order.

    An offer reaches a stage in order if it has an event for every stage up to that one, with
    non-decreasing timestamps. For most offers the earliest event per stage is enough to decide.
    The full event history is only checked for offers whose earliest events are out of order.
    """
    times = [col(stage.column) for stage in LOGGED_STAGES]
    is_out_of_order = reduce(
        operator.or_, (earlier > later for earlier, later in pairwise(times))
    )
    missing_flags = array(*map(isnull, times), lit(True))
    earliest_times = materialize_with_stats(
        earliest_stage_times(events).select(
            "offer_id", *times, is_out_of_order.eqNullSafe(True).alias("tangled")
        )
    )
    in_order_depth = when(~col("tangled"), array_position(missing_flags, True) - 1)
    out_of_order_ids = materialize_with_stats(
        earliest_times.filter("tangled").select("offer_id")
    )
    out_of_order_depths = _ordered_funnel_depth(
        join_lookup(
            filter_stage_events(events), out_of_order_ids, "offer_id", how="inner"
        )
    )

    progress = union_by_name(
        earliest_times.select(*times, in_order_depth.alias("depth")),
        out_of_order_depths,
    )
    reached_flags = [col("depth") > index for index in range(len(LOGGED_STAGES))]
    stage_counts = progress.agg(
        array(*map(count, times)).alias("logged"),
        array(*map(count_if, reached_flags)).alias("ordered"),
    )
    return stage_counts.select(
        explode_records(
            {
                "stage_order": index + 1,
                "event_name": name,
                "offers_logged": get("logged", index),
                "offers_in_order": get("ordered", index),
            }
            for index, name in enumerate(EVENT_NAMES)
        )
    )


def _ordered_funnel_depth(events: DataFrame) -> DataFrame:
    """Compute each offer's ``depth`` by greedily matching the earliest in-order event per stage."""
    steps = materialize_with_stats(
        events.select(
            "offer_id", event_stage_position().alias("depth"), "event_timestamp"
        ).distinct()
    )
    stage_matches = []
    for depth in range(1, len(LOGGED_STAGES) + 1):
        eligible = steps.filter(col("depth") == depth)
        if stage_matches:
            eligible = join_lookup(
                eligible, stage_matches[-1].drop("depth"), "offer_id", how="inner"
            )
            eligible = eligible.filter("event_timestamp >= reached_at")
        earliest_time = F.min("event_timestamp").alias("reached_at")
        stage_matches.append(eligible.groupBy("offer_id", "depth").agg(earliest_time))
    return (
        union_by_name(*stage_matches)
        .groupBy("offer_id")
        .agg(F.max("depth").alias("depth"))
    )


def offer_journey_variants(events: DataFrame) -> DataFrame:
    """Return each distinct journey with its offer count, share of offers and mean duration.

    A journey lists an offer's stages by earliest timestamp, with ties broken by funnel order.
    """
    times = [col(stage.column) for stage in LOGGED_STAGES]
    stage_structs = [
        when(
            time.isNotNull(),
            struct(time.alias("time"), lit(position).alias("position")),
        )
        for position, time in enumerate(times, start=1)
    ]
    variants = (
        earliest_stage_times(events)
        .groupBy(sort_array(array(*stage_structs))["position"].alias("route"))
        .agg(
            count("*").alias("offers"),
            mean_seconds_between(least(*times), greatest(*times)).alias("mean_seconds"),
        )
    )
    event_names = transform("route", lambda position: label_at(position, EVENT_NAMES))
    # Six stages give at most 1,956 variants, so the unpartitioned window stays small.
    total_offers = F.sum("offers").over(Window.partitionBy())
    return variants.select(
        array_join(event_names, " > ").alias("journey"),
        "offers",
        (col("offers") / total_offers).alias("share"),
        (col("mean_seconds") / 3600).alias("mean_hours"),
    )


def event_transitions(events: DataFrame, busy_above: int = 1_000) -> DataFrame:
    """Count transitions from each event to the same offer's next event, or to ``END``.

    Redelivered events are deduplicated, and timestamp ties are broken by funnel order. Offers with
    more than ``busy_above`` events are split across tasks to handle skew; results are unaffected.
    """
    steps = filter_stage_events(events).select(
        "event_id",
        "offer_id",
        col("event_timestamp").alias("time"),
        event_stage_position().alias("position"),
    )
    transitions = _with_next_step(steps, busy_above)
    transition_stats = transitions.groupBy(
        "position", col("next.position").alias("next_position")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("offer_id").alias("offers"),
        mean_seconds_between("time", "next.time").alias("mean_seconds"),
    )
    return transition_stats.select(
        label_at("position", EVENT_NAMES).alias("from_event"),
        coalesce(label_at("next_position", EVENT_NAMES), lit("END")).alias("to_event"),
        "transitions",
        "offers",
        "mean_seconds",
    )


def _with_next_step(steps: DataFrame, busy_above: int) -> DataFrame:
    """Deduplicate steps and add ``next``, the time and position of the offer's following step."""
    skewed_keys = materialize_with_stats(
        steps.groupBy("offer_id").count().filter(col("count") > busy_above)
    )
    step = struct("time", "position")

    # For non-skewed offers, one shuffle serves both the deduplication and the window.
    regular_steps = join_lookup(
        steps, skewed_keys, "offer_id", how="left_anti"
    ).repartition("offer_id")
    next_step = lead(step).over(
        Window.partitionBy("offer_id").orderBy("time", "position")
    )

    skewed_steps = join_lookup(steps, skewed_keys, "offer_id", how="left_semi")
    latest_first = [desc("time"), desc("position"), "event_id"]
    return union_by_name(
        regular_steps.distinct().withColumn("next", next_step),
        with_running_aggregates(
            skewed_steps.distinct(), ["offer_id"], latest_first, next=running_min(step)
        ),
    )


def pair_signatures_with_acceptances(events: DataFrame) -> DataFrame:
    """Return each signed offer's first signature time and its first acceptance at or after it."""
    signatures = filter_stage_events(events, [SIGNED]).groupBy("offer_id")
    first_signatures = signatures.agg(F.min("event_timestamp").alias("signed_time"))
    # The signature event itself passes the filter, so offers with no acceptance are retained.
    return (
        join_lookup(
            filter_stage_events(events, [SIGNED, ACCEPTED]),
            first_signatures,
            "offer_id",
            how="inner",
        )
        .filter("event_timestamp >= signed_time")
        .groupBy("offer_id", "signed_time")
        .agg(F.min(stage_event_time(ACCEPTED)).alias("accepted_time"))
    )


def classify_acceptance_outcomes(
    pairs: DataFrame, as_of: datetime, max_delay: timedelta = ACCEPTANCE_DEADLINE
) -> DataFrame:
    """Label ``pair_signatures_with_acceptances`` rows as ON_TIME, LATE, OVERDUE or WAITING."""
    deadline = col("signed_time") + max_delay
    outcome = (
        when(col("accepted_time") <= deadline, "ON_TIME")
        .when(isnotnull("accepted_time"), "LATE")
        .when(deadline < moment(as_of), "OVERDUE")
        .otherwise("WAITING")
    )
    return pairs.withColumn("outcome", outcome)
