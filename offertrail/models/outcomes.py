"""Predict offer acceptance and interview no-shows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, weekday, when, zeroifnull

from offertrail.functions.columns import all_not_null
from offertrail.functions.times import hours_between, moment
from offertrail.lifecycle import ACCEPTED, CREATED, SENT, VIEWED
from offertrail.models.logistic import fit_log_odds, probability, wait_features
from offertrail.operators.candidates import with_email_domain
from offertrail.operators.interviews import interview_offer_attribution
from offertrail.scale.joins import join_lookup

# Prior standard deviation of an email domain's effect on the log-odds.
_DOMAIN_SPREAD = 0.2


def acceptance_propensity(
    offers: DataFrame, candidates: DataFrame, split: datetime
) -> DataFrame:
    """Predict the acceptance probability of each offer viewed at or after ``split``.

    The model is trained on offers viewed earlier and uses only what is known at view time: the wait
    times before sending and viewing, and the candidate's email domain. Domains have unbounded
    cardinality, so they are not regression features. Instead, each gets a log-odds correction
    estimated from its residuals and shrunk towards zero.
    """
    features = {
        **wait_features("send_wait", hours_between(CREATED.column, SENT.column)),
        **wait_features("view_wait", hours_between(SENT.column, VIEWED.column)),
    }
    examples = offers.withColumns({**features, "accepted": isnotnull(ACCEPTED.column)})
    is_before_split = col(VIEWED.column) < moment(split)
    training_df = examples.filter(is_before_split)
    scoring_df = examples.filter(~is_before_split)

    log_odds = fit_log_odds(training_df, "accepted", list(features))
    predicted = probability(log_odds)
    residual_sum = F.sum(col("accepted").cast("double") - predicted)
    precision = F.sum(predicted * (1 - predicted)) + _DOMAIN_SPREAD**-2
    corrections = (
        with_email_domain(training_df, candidates)
        .groupBy("email_domain")
        .agg(F.round(residual_sum / precision, 4).alias("correction"))
    )
    return join_lookup(
        with_email_domain(scoring_df, candidates), corrections, "email_domain"
    ).select(
        "offer_id",
        "candidate_id",
        VIEWED.column,
        "accepted",
        probability(log_odds + zeroifnull("correction")).alias("probability"),
    )


def no_show_risk(
    interviews: DataFrame, offers: DataFrame, split: datetime
) -> DataFrame:
    """Predict the no-show probability of each interview scheduled at or after ``split``.

    The features are the time since the candidate last accepted an offer and whether the interview
    is on a weekend. The model is trained only on earlier interviews that were completed or missed.
    """
    status = col("interview_status")
    no_show = when(status.isin("No-Show", "Completed"), status == "No-Show")
    features = {
        **wait_features("lead", col("wait_hours")),
        "on_weekend": (weekday("schedule_time") >= 5).cast("double"),
    }
    attributed = interview_offer_attribution(
        interviews.filter(all_not_null("schedule_time")), offers
    )
    examples = attributed.withColumns({**features, "no_show": no_show})
    is_before_split = col("schedule_time") < moment(split)

    training_df = examples.filter(is_before_split & isnotnull("no_show"))
    risk = probability(fit_log_odds(training_df, "no_show", list(features)))
    return examples.filter(~is_before_split).select(
        "interview_id",
        "candidate_id",
        "schedule_time",
        "no_show",
        risk.alias("probability"),
    )
