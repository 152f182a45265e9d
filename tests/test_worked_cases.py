"""Test catalog queries on small edge-case datasets against hand-computed expected results."""

import math
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from offertrail.plans.catalog import QUERIES
from offertrail.plans.defaults import AS_OF
from offertrail.sources.schemas import SCHEMAS
from tests.support import assert_same_records, at, collect_records, sha256, write_tables


class QueryCase(NamedTuple):
    """Input tables and the rows expected after filtering the query result by ``where``.

    Input rows are tuples in schema order and may omit trailing columns.
    """

    tables: dict[str, list[tuple]]
    expected: list[tuple]
    where: str = "true"


def make_offer(
    offer_id="o",
    who=None,
    status=None,
    seal=None,
    created=None,
    sent=None,
    viewed=None,
    signed=None,
    accepted=None,
) -> tuple:
    return offer_id, who, status, seal, created, sent, viewed, signed, accepted


def events(*rows: tuple) -> list[tuple]:
    """Build offer event rows from (offer ID, stage, timestamp) tuples."""
    return [
        (f"e{i}", "c", offer_id, f"Offer {stage}", ts)
        for i, (offer_id, stage, ts) in enumerate(rows)
    ]


def hours_ago(hours: float = 0, **kwargs: float):
    return AS_OF - timedelta(hours=hours, **kwargs)


def make_cohort(week: int, size: int, accepted: int) -> list[tuple]:
    start = at(weeks=week)
    return [
        make_offer(created=start, accepted=start if i < accepted else None)
        for i in range(size)
    ]


# All candidates and email addresses are synthetic.
CASES = {
    "time_to_accept_survival": QueryCase(
        {
            "offers": [
                make_offer(created=at(), accepted=at(1.99)),
                make_offer(created=hours_ago(3), accepted=hours_ago()),
                make_offer(created=hours_ago(3), accepted=hours_ago(seconds=-1)),
                make_offer(created=hours_ago(1)),
                make_offer(created=hours_ago(0.5)),
                make_offer(created=at(1), accepted=at()),
                make_offer(accepted=at()),
            ]
        },
        [(1, 4, 1, 3 / 4), (3, 2, 1, 3 / 4 * 1 / 2)],
    ),
    "weekly_acceptance_shift": QueryCase(
        {
            "offers": [
                *make_cohort(0, 2, 0),
                *make_cohort(1, 2, 0),
                *make_cohort(3, 2, 2),
                *make_cohort(4, 2, 1),
                make_offer(),
            ]
        },
        [
            ("2026-W01", 2, 0, None, None, None, None),
            ("2026-W02", 2, 0, "2026-W01", 0.0, None, "UNCHANGED"),
            ("2026-W04", 2, 2, "2026-W02", 1.0, 2.0, "UP"),
            ("2026-W05", 2, 1, "2026-W04", -0.5, -2 / math.sqrt(3), "UNCHANGED"),
        ],
    ),
    "cohort_acceptance_curves": QueryCase(
        {
            "offers": [
                make_offer(created=hours_ago(48), accepted=hours_ago(24)),
                make_offer(created=hours_ago(48), accepted=hours_ago(24, seconds=-1)),
                make_offer(created=hours_ago(47), accepted=at()),
            ]
        },
        [
            ("2026-W13", 1, 3, 2, 66.67),
            ("2026-W13", 2, 2, 2, 100.0),
            ("2026-W13", 3, 0, 0, None),
        ],
        "age_days <= 3",
    ),
    "weekly_worst_stage": QueryCase(
        {
            "offers": [
                make_offer(),
                make_offer(),
                make_offer(sent=at()),
                make_offer(sent=at(), viewed=at(), signed=at(), accepted=at()),
            ]
        },
        [
            (None, "Sent", 4, 2, 50.0, True),
            (None, "Viewed", 2, 1, 50.0, False),
            (None, "Signed", 1, 1, 0.0, False),
            (None, "Accepted", 1, 1, 0.0, False),
        ],
    ),
    "six_stage_funnel": QueryCase(
        {
            "offers": [
                make_offer(who=candidate_id, accepted=at())
                for candidate_id in ("a", "b", None)
            ]
            + [make_offer(who="a")],
            "interviews": [
                ("1", "a", None, "Completed"),
                ("2", "a"),
                ("3", "b", None, "completed"),
                ("4",),
            ],
        },
        [(None, 4, 0, 0, 0, 3, 2, 1, 66.67)],
    ),
    "stage_latency_stats": QueryCase(
        {
            "offers": [
                make_offer(created=at(), sent=at(seconds=latency + 0.5))
                for latency in range(-1, 10)
            ]
        },
        [
            ("Created", "Sent", 10, 1, 4.5, 4, 8, 9, 9),
            ("Created", "Accepted", 0, 0, *[None] * 5),
        ],
        "from_stage = 'Created'",
    ),
    "funnel_rollup": QueryCase(
        {
            "candidates": [
                ("a", None, "x@y@ B.test "),
                ("a", None, "x@c.test"),
                ("b", None, "x@"),
            ],
            "offers": [make_offer(who="a", created=at(), signed=at(), accepted=at())]
            * 7
            + [make_offer(who="a", created=at(), signed=at())] * 3
            + [make_offer(who="b", signed=at()), make_offer(created=at())],
        },
        [
            ("2026-01", "b.test", 10, 0, 0, 10, 7, 70.0, False),
            ("2026-01", "UNKNOWN", 1, 0, 0, 0, 0, 0.0, False),
            ("UNKNOWN", "UNKNOWN", 1, 0, 0, 1, 0, 0.0, True),
            ("2026-01", "ALL", 11, 0, 0, 10, 7, 70.0, False),
            ("UNKNOWN", "ALL", 1, 0, 0, 1, 0, 0.0, True),
            ("ALL", "b.test", 10, 0, 0, 10, 7, 70.0, False),
            ("ALL", "UNKNOWN", 2, 0, 0, 1, 0, 0.0, True),
            ("ALL", "ALL", 12, 0, 0, 11, 7, 63.64, True),
        ],
    ),
    "constraint_audit": QueryCase(
        {
            "candidates": [("a", "", "e", "Active", at())] * 3
            + [("A", "n", None, "active", at())],
            "offers": [make_offer(status=""), make_offer(status="Sent")],
        },
        [
            ("candidates", "candidate_id", "PRIMARY_KEY", 2),
            ("candidates", "email", "UNIQUE", 2),
            ("candidates", "email", "NOT_NULL", 1),
            ("candidates", "status", "ALLOWED_VALUES", 1),
            ("offers", "offer_id", "PRIMARY_KEY", 1),
            ("offers", "candidate_id", "NOT_NULL", 2),
            ("offers", "offer_status", "ALLOWED_VALUES", 1),
        ],
        "violations > 0",
    ),
    "foreign_key_audit": QueryCase(
        {
            "candidates": [("a",), ("a",)],
            "offers": [
                make_offer(who=candidate_id) for candidate_id in ("a", "A", "A", None)
            ],
            "offer_events": [("1", "", "o"), ("2", "a ", "O"), ("3", "b")],
        },
        [
            ("offers", "candidate_id", "candidates", 2),
            ("interviews", "candidate_id", "candidates", 0),
            ("offer_events", "candidate_id", "candidates", 3),
            ("offer_events", "offer_id", "offers", 1),
        ],
    ),
    "reconcile_offers_with_events": QueryCase(
        {
            "offers": [
                make_offer(created=at(), sent=at(3), viewed=at(4)),
                make_offer(created=at(1)),
            ],
            "offer_events": events(
                ("o", "Created", at()),
                ("o", "Created", at(9)),
                ("o", "Sent", at(2)),
                ("o", "Viewed", None),
                ("o", "Signed", at(5)),
                ("O", "Sent", at()),
                (None, "Sent", at()),
            ),
        },
        [
            ("o", "Sent", at(3), at(2), "TIME_DIFFERS"),
            ("o", "Viewed", at(4), None, "MISSING_EVENT"),
            ("o", "Signed", None, at(5), "MISSING_TIMESTAMP"),
            ("O", "Sent", None, at(), "UNKNOWN_OFFER"),
        ],
    ),
    "event_owner_mismatches": QueryCase(
        {
            "offers": [
                make_offer(who="b"),
                make_offer(who="a"),
                make_offer("ownerless"),
            ],
            "offer_events": [("1", "b", "o"), ("2", None, "o"), ("3", "x", "unknown")]
            + [("4", "x", "o", None, at())] * 2
            + [("5", "x", "o"), ("6", "x", "ownerless")],
        },
        [("o", "x", "a", 2, at(), at()), ("ownerless", "x", None, 1, None, None)],
    ),
    "stalled_offers": QueryCase(
        {
            "offers": [
                make_offer("edge", status="Sent", sent=hours_ago(24)),
                make_offer("idle", status="Sent", created=hours_ago(30), sent=at()),
                make_offer("stirred", status="Sent", sent=at()),
                make_offer("blank", status="Created"),
                make_offer("closed", status="Expired"),
            ],
            "offer_events": events(("stirred", "Nudged", hours_ago(1))),
        },
        [
            ("idle", None, "Sent", hours_ago(30), 30.0),
            ("blank", None, "Created", None, None),
        ],
    ),
    "offer_status_mismatches": QueryCase(
        {
            "offers": [
                make_offer("fits", status="Declined", signed=at()),
                make_offer("bare", status="Created"),
                make_offer("behind", status="Expired", signed=at()),
                make_offer("ahead", status="Accepted", viewed=at()),
                make_offer("odd", status="sent", sent=at()),
            ]
        },
        [
            ("behind", "Expired", "Signed", "STATUS_BEHIND"),
            ("ahead", "Accepted", "Viewed", "STATUS_AHEAD"),
            ("odd", "sent", "Sent", "UNKNOWN_STATUS"),
        ],
    ),
    "offer_status_history": QueryCase(
        {
            "offer_changes": [
                (seq, at(hour), *make_offer(status=status))
                for seq, hour, status in [
                    (5, 0, None),
                    (5, 0, None),
                    (4, 1, None),
                    (1, 2, "Sent"),
                    (2, 2, None),
                ]
            ]
        },
        [
            ("o", 1, None, at(), at(2), 2),
            ("o", 2, "Sent", at(2), at(2), 1),
            ("o", 3, None, at(2), None, 1),
        ],
    ),
    "overdue_interviews": QueryCase(
        {
            "interviews": [
                ("edge", "a", hours_ago(24), "Scheduled"),
                ("moved", "a", at(), "Scheduled"),
                ("moved", "a", hours_ago(25), "Scheduled"),
                ("closed", "a", at(), "Scheduled"),
                ("closed", "a", at(), "No-Show"),
            ]
        },
        [("moved", "a", hours_ago(25), 25.0)],
    ),
    "interview_follow_up_queue": QueryCase(
        {
            "offers": [
                make_offer(who=candidate_id, accepted=at(hour))
                for candidate_id in "ab"
                for hour in (1, 2)
            ],
            "interviews": [("1", "a", at(9), "No-Show")] * 2
            + [
                ("2", "a", hours_ago(seconds=1), "Scheduled"),
                ("3", "b", None, "Cancelled"),
            ]
            + [
                ("4", "b", hours_ago(), "Scheduled"),
                ("5", "never accepted", at(), "Cancelled"),
            ],
        },
        [("a", 0, 1, at(9), at(2))],
    ),
    "interview_double_bookings": QueryCase(
        {
            "interviews": [
                (interview_id, "a", at(hour), "Scheduled")
                for interview_id, hour in [
                    ("1", 0),
                    ("1", 0),
                    ("2", 0),
                    ("3", 0.5),
                    ("4", 1),
                    ("5", 2),
                ]
            ]
        },
        [
            ("1", "a", at(), 2),
            ("2", "a", at(), 2),
            ("3", "a", at(0.5), 3),
            ("4", "a", at(1), 1),
        ],
    ),
    "mistyped_request_matches": QueryCase(
        {
            "offers": [
                make_offer("abc"),
                make_offer(UUID := "0000000a-0000-0000-0000-000000000000"),
            ],
            "verify_requests": [
                (1, "abc"),
                (2, " ABC"),
                (3, f"see {UUID}!"),
                (4, "see abc"),
                (5,),
            ],
        },
        [
            (2, " ABC", "abc", "CASE_OR_PADDING"),
            (3, f"see {UUID}!", UUID, "PASTED_TEXT"),
        ],
    ),
    "seal_ledger_breaks": QueryCase(
        {
            "offers": [
                make_offer(offer_id, seal="h", signed=at(days=day))
                for day, offer_id in enumerate("abc")
            ],
            "offer_changes": [
                (1, at(), *make_offer("a", seal="new", signed=at())),
                (2, at(), *make_offer("b", seal="h", signed=at(days=9))),
                (
                    3,
                    at(),
                    *make_offer("c", status="Accepted", seal="h", signed=at(days=2)),
                ),
            ],
        },
        [
            (date(2026, 1, 5), 1, sha256("a|h"), 1, sha256("a|new")),
            (date(2026, 1, 6), 1, sha256("b|h"), 0, None),
        ],
    ),
    "stream_sign_to_accept": QueryCase(
        {
            "offer_events": events(
                *[("edge", "Signed", at()), ("edge", "Accepted", at(4))],
                *[("late", "Accepted", at(hour)) for hour in (-1, 4.5, 9)],
                *[("late", "Signed", at(hour)) for hour in (0, 1)],
                *[("overdue", "Accepted", at(-1)), ("overdue", "Signed", at())],
                *[("waiting", "Signed", hours_ago(4)), ("unsigned", "Accepted", at())],
            )
        },
        [
            ("edge", at(), at(4), "ON_TIME"),
            ("late", at(), at(4.5), "LATE"),
            ("overdue", at(), None, "OVERDUE"),
            ("waiting", hours_ago(4), None, "WAITING"),
        ],
    ),
    "stream_rolling_acceptance": QueryCase(
        {
            "offer_events": events(
                *[("o", "Signed", at())] * 10, *[("o", "Accepted", at(23))] * 7
            )
        },
        [
            (at(-23), 0, 10, 0, 0.0, True),
            (at(-1), 0, 10, 0, 0.0, True),
            (at(), 0, 10, 7, 70.0, False),
            (at(1), 0, 0, 7, 0.0, True),
            (at(23), 0, 0, 7, 0.0, True),
        ],
        "hour(window_start) IN (23, 0, 1)",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_all):
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(name: str) -> list[dict]:
        tables = {
            table: [dict(zip(SCHEMAS[table].names, row)) for row in rows]
            for table, rows in CASES[name].tables.items()
        }
        result_df = QUERIES[name](
            spark.newSession(), write_tables(base_dir / name, tables)
        )
        return collect_records(result_df.filter(CASES[name].where))

    return start_all(run_case)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    assert actual
    assert_same_records(
        actual, [dict(zip(actual[0], row, strict=True)) for row in CASES[name].expected]
    )
