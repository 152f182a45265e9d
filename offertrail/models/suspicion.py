"""Anomaly scoring for offers, to detect fraud that hash verification misses.

Each signal is scored as the negative log of its empirical tail probability: the fraction of offers
with a value at least as extreme. The method needs no labels or feature scaling, and every score
can be attributed to its signals (Li et al., "ECOD", 2022).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    equal_null,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log2,
    map_from_entries,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from offertrail.functions.columns import explode_records, label_at, all_not_null
from offertrail.functions.emails import normalize_text
from offertrail.functions.rates import percent
from offertrail.functions.stages import is_stage_event
from offertrail.functions.times import hours_between, time_bucket, whole_seconds_between
from offertrail.lifecycle import (
    ACCEPTED,
    SEAL_TAG,
    SENT,
    SIGNED,
    STAGE_COLUMNS,
    STAGES,
    STAGE_TRANSITIONS,
    VIEWED,
    Stage,
)
from offertrail.operators.forensics import sealed_offer_edits
from offertrail.operators.journeys import earliest_stage_times
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import checkpoint

# Short waits suggest automation. For all other signals, high values are anomalous.
# Signals are listed in priority order, which breaks ties when choosing the main signal.
_WAIT_SIGNALS = ("seconds_to_view", "seconds_to_sign", "seconds_to_accept")
_COUNT_SIGNALS = (
    "silent_edits",
    "mixed_candidates",
    "backdated_hours",
    "clockwork",
    "unlogged_signature",
    "extra_signatures",
    "irregular_steps",
    "views",
    "saves",
)
SIGNALS = (*_WAIT_SIGNALS, *_COUNT_SIGNALS)
_BINS_PER_DOUBLING = 2
# Scheduled scripts act within a few seconds after a five-minute boundary.
_TICK_SECONDS, _TICK_DELAY_SECONDS = 300, 5


def suspicious_offer_scores(
    offers: DataFrame, events: DataFrame, changes: DataFrame, tag: str = SEAL_TAG
) -> DataFrame:
    """Return each offer's anomaly score, main signal and signal values, highest score first."""
    signals = checkpoint(compute_offer_signals(offers, events, changes, tag))
    # Each signal has at most 128 bins, which bounds the size of the windows and the lookup.
    bins = signals.select(
        explode_records(
            {"signal": i, "bin": _signal_bin(s)} for i, s in enumerate(SIGNALS)
        )
    )
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("bin")))
    bin_scores = (
        bins.dropna()
        .groupBy("signal", "bin")
        .count()
        .withColumn("surprise", log(F.sum("count").over(signal_window) / tail_count))
    )
    map_entry = struct("bin", "surprise")
    score_maps = [
        map_from_entries(collect_list(when(col("signal") == index, map_entry))).alias(
            signal
        )
        for index, signal in enumerate(SIGNALS)
    ]
    lookup = bin_scores.agg(struct(*score_maps)).scalar()

    signal_scores = array(
        *(zeroifnull(try_element_at(f"lookup.{s}", _signal_bin(s))) for s in SIGNALS)
    )
    score = sum(get("parts", index) for index in range(len(SIGNALS)))
    main_signal = label_at(array_position("parts", array_max("parts")), SIGNALS)
    return (
        signals.withColumn("lookup", lookup)
        .withColumn("parts", signal_scores)
        .select(
            "offer_id",
            score.alias("score"),
            when(score > 0, main_signal).alias("main_signal"),
            *SIGNALS,
        )
        .orderBy(desc("score"), "offer_id")
    )


def _signal_bin(signal: str) -> Column:
    """Return the log-scale bin of the signal's value. Higher bins are more suspicious."""
    log_bin = floor(log2(col(signal) + 1) * _BINS_PER_DOUBLING)
    return -log_bin if signal in _WAIT_SIGNALS else log_bin


def compute_offer_signals(
    offers: DataFrame, events: DataFrame, changes: DataFrame, tag: str = SEAL_TAG
) -> DataFrame:
    """Compute ``SIGNALS`` for each offer in ``offers``, deduplicating events and changes.

    ``mixed_candidates`` flags offers whose rows, views and signatures span multiple candidates.
    ``irregular_steps`` counts stages whose preceding stage is missing or has a later timestamp.
    ``silent_edits`` counts fields modified after signing by a change whose hash still verifies.
    ``backdated_hours`` is the maximum time by which a stage timestamp precedes its first event.
    ``clockwork`` flags offers that were both viewed and signed on a scheduler tick.
    """
    irregular_flags = [
        (isnotnull(later.column) & _wait_seconds(earlier, later).isNull()).cast("int")
        for earlier, later in STAGE_TRANSITIONS
    ]
    timing_signals = offers.select(
        "offer_id",
        _wait_seconds(SENT, VIEWED).alias("seconds_to_view"),
        _wait_seconds(VIEWED, SIGNED).alias("seconds_to_sign"),
        _wait_seconds(SIGNED, ACCEPTED).alias("seconds_to_accept"),
        sum(irregular_flags).alias("irregular_steps"),
        isnotnull(SIGNED.column).alias("is_signed"),
        (_is_on_tick(VIEWED) & _is_on_tick(SIGNED)).cast("int").alias("clockwork"),
        struct(*STAGE_COLUMNS).alias("claimed"),
        _numeric_candidate_id(),
    )
    first_event_times = earliest_stage_times(events, STAGES).select(
        "offer_id", *STAGE_COLUMNS
    )
    backdated_hours = [
        floor(hours_between(F.min(f"claimed.{name}"), F.min(name)))
        for name in STAGE_COLUMNS
    ]
    stage_events = (
        events.filter(is_stage_event(VIEWED, SIGNED))
        .select(
            "event_id",
            "offer_id",
            is_stage_event(SIGNED).alias("is_signature"),
            _numeric_candidate_id(),
        )
        .distinct()
    )
    change_ids = changes.select("offer_id", "change_id").distinct()
    edits = sealed_offer_edits(offers, changes, tag).select(
        "offer_id", "still_verifies"
    )

    signature_count = count_if("is_signature")
    per_offer = union_by_name(
        timing_signals, first_event_times, stage_events, change_ids, edits
    ).groupBy("offer_id")
    return per_offer.agg(
        *(F.min(signal).alias(signal) for signal in _WAIT_SIGNALS),
        F.max("irregular_steps").alias("irregular_steps"),
        (bool_or("is_signed") & (signature_count == 0))
        .cast("int")
        .alias("unlogged_signature"),
        count_if(~col("is_signature")).alias("views"),
        greatest(signature_count - 1, lit(0)).alias("extra_signatures"),
        (~equal_null(F.min("person"), F.max("person")))
        .cast("int")
        .alias("mixed_candidates"),
        greatest(*backdated_hours, lit(0)).alias("backdated_hours"),
        F.max("clockwork").alias("clockwork"),
        count("change_id").alias("saves"),
        count_if("still_verifies").alias("silent_edits"),
    ).filter(all_not_null("irregular_steps"))


def evaluate_score_thresholds(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall against review labels at each integer ``min_score`` threshold.

    An offer counts as ``accused`` if any review found it automated or tampered, and as ``reviewed``
    if it is accused or was cleared. The labels are noisy, so neither metric is expected to reach 100.
    """
    finding = normalize_text("finding")
    conclusive_reviews = reviews.filter(
        finding.isin("cleared", "automated", "tampered")
    )
    labels = conclusive_reviews.groupBy("offer_id").agg(
        bool_or(finding != "cleared").alias("is_accused")
    )
    score_buckets = scores.join(labels, "offer_id", "left").groupBy(
        floor("score").alias("min_score")
    )
    counts = score_buckets.agg(
        count("*").alias("flagged"),
        count("is_accused").alias("reviewed"),
        count_if("is_accused").alias("accused"),
    )
    # Scores are sums of a few logarithms, so the unpartitioned window covers only a few buckets.
    score_window = Window.orderBy(desc("min_score"))
    cumulative = counts.withColumns(
        {name: F.sum(name).over(score_window) for name in counts.columns[1:]}
    )
    return cumulative.select(
        "*",
        percent("accused", "reviewed").alias("precision_pct"),
        percent("accused", F.max("accused").over(Window.partitionBy())).alias(
            "recall_pct"
        ),
    )


def _is_on_tick(stage: Stage) -> Column:
    return (
        time_bucket(stage.column, timedelta(seconds=1)) % _TICK_SECONDS
        < _TICK_DELAY_SECONDS
    )


def _wait_seconds(earlier: Stage, later: Stage) -> Column:
    is_in_order = col(earlier.column) <= col(later.column)
    return when(is_in_order, whole_seconds_between(earlier.column, later.column))


def _numeric_candidate_id() -> Column:
    """Hash the candidate id to a long for cheaper comparisons, preserving nulls."""
    return when(isnotnull("candidate_id"), xxhash64("candidate_id")).alias("person")
