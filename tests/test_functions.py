"""Tests for shared column expressions, using Python and NumPy as reference implementations."""

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql.functions import col, date_add, explode, lit

from offertrail.functions import emails, times
from offertrail.functions.rates import percent, percent_or_zero
from offertrail.functions.seals import compute_offer_hash
from tests.support import sha256, values


def test_week_labels_and_business_days_match_python_and_numpy(spark):
    day = date_add(lit(date(1968, 12, 1)), col("id").cast("int")).cast("timestamp_ntz")
    days_df = spark.range(0, 25_000, 3).select(
        day.alias("day"), (col("id") % 11 + 1).alias("n")
    )
    result_df = days_df.select(
        "*", times.week_label("day"), times.add_business_days("day", "n")
    )
    for start, offset, week, end in result_df.collect():
        assert week == start.strftime("%Y-W%W")
        assert end.date() == np.busday_offset(start.date(), offset, roll="backward")


def test_time_functions_ignore_dst_gap(spark):
    before_gap = times.moment(datetime(2026, 3, 8, 1, 30, 0, 250_000))
    in_gap = times.moment(datetime(2026, 3, 8, 2, 30))
    result_df = spark.range(1).select(
        times.format_iso_seconds(before_gap),
        times.format_iso_seconds(in_gap),
        times.whole_seconds_between(before_gap, in_gap),
        times.whole_seconds_between(in_gap, before_gap),
        times.hours_between(before_gap, before_gap + timedelta(hours=2)),
    )
    assert values(result_df) == [
        ("2026-03-08T01:30:00", "2026-03-08T02:30:00", 3599, -3600, 2.0)
    ]


def test_parse_timestamp_accepts_only_valid_iso_timestamps(spark):
    valid = ["2024-02-29T23:59:59", "2026-03-08 02:30:00"]
    invalid = [
        "2026-02-29T00:00:00",
        "2026-01-05T24:00:00",
        "2026-01-05T09:30:60",
        "2026-1-5T09:30:00",
        "2026-01-05",
        "2026-01-05T09:30:00Z",
        "2026-01-05T09:30:00.5",
        " 2026-01-05T09:30:00",
        "2026-01-05T09:30:00\n",
        "0000-01-01T00:00:00",
    ]
    input_df = spark.range(1).select(explode(lit(valid + invalid)).alias("text"))
    parsed = dict(input_df.select("text", times.parse_timestamp("text")).collect())
    assert parsed == {
        text: datetime.fromisoformat(text) for text in valid
    } | dict.fromkeys(invalid)


def test_percentages_round_half_to_even_and_are_not_clamped(spark):
    cases = [(1, 32), (1, 4000), (2, 3), (2, 1), (-1, 8), (1, 0)]
    result_df = spark.range(1).select(
        *(
            percent(lit(numerator), lit(denominator))
            for numerator, denominator in cases
        ),
        percent_or_zero(lit(1), lit(0)),
    )
    assert values(result_df) == [(3.12, 0.02, 66.67, 200.0, -12.5, None, 0.0)]


def test_offer_hash_includes_identity_columns_and_tag(table):
    offers = table(
        "offers",
        {
            "offer_id": "o1",
            "candidate_id": "c1",
            "created_timestamp": datetime(2026, 1, 1),
        },
        {"offer_id": "ö2"},
    )
    assert values(offers.select(compute_offer_hash(), compute_offer_hash("OTHER"))) == [
        (
            sha256("c1|o1|2026-01-01T00:00:00|OFFER_V1"),
            sha256("c1|o1|2026-01-01T00:00:00|OTHER"),
        ),
        (sha256("None|ö2|None|OFFER_V1"), sha256("None|ö2|None|OTHER")),
    ]


def test_email_domain_extraction_and_validation(spark):
    expected = {
        " Ada@X.Example ": ("x.example", True),
        "a@@x.example": ("x.example", False),
        "@x.example": ("x.example", False),
        "ada@ ": (None, False),
        "no address": (None, False),
    }
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("email"))
    is_valid = emails.is_valid_email(emails.normalize_text("email"))
    result_df = input_df.select(emails.email_domain("email"), is_valid)
    assert values(result_df) == list(expected.values())
