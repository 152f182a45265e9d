"""Generators for small tables dense in edge cases. All people, IDs and hashes are synthetic.

Values are sampled from short lists, so ties, duplicates, nulls and orphaned foreign keys are
common. Timestamps cover hours skipped or repeated by DST, year boundaries, fractional seconds,
and gaps that fall exactly on the operators' thresholds.
"""

import random
from datetime import datetime, timedelta
from itertools import zip_longest

from offertrail.lifecycle import (
    CANDIDATE_STATUSES,
    EVENT_NAMES,
    INTERVIEW_STATUSES,
    OFFER_STATUSES,
    STAGE_COLUMNS,
    STAGES,
)
from offertrail.plans.defaults import AS_OF
from offertrail.sources.schemas import SCHEMAS
from tests.support import compute_offer_hash

ANCHOR_TIMESTAMPS = [
    datetime(2025, 11, 2, 0, 30),
    datetime(2025, 12, 31, 23, 30),
    datetime(2026, 1, 4, 23, 0),
    datetime(2026, 2, 28, 22, 0),
    datetime(2026, 3, 7, 2, 30),
    datetime(2026, 3, 8, 1, 30),
    datetime(2026, 3, 30),
    datetime(2026, 3, 31),
    datetime(2026, 3, 31, 20, 0),
]
TIME_GAPS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(seconds=1.5),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(hours=-1),
    timedelta(hours=4),
    timedelta(hours=24),
]
NAMES = [
    None,
    "",
    " ",
    "NULL",
    "#",
    "Ada Quill",
    " ada quill ",
    "ADA QUILL",
    "Quill, Ada",
    'Ada "A" Quill',
    "back\\slash\\",
    "two\nlines",
    "car\r\nriage",
    "Zoë Ørn",
    "🌱",
    "ｚ",
]
EMAILS = [
    None,
    "",
    "none",
    "@x.example",
    "ada@",
    "a@@x.example",
    "ada@x.example",
    " ADA@X.example ",
    "adb@x.example",
    "zoë@y.example",
    "zoe@y.example",
    "z🌱e@y.example",
    "q@ Y.example",
]


def build_boundary_rows() -> dict[str, list[tuple]]:
    """Return boundary cases that random sampling is unlikely to produce.

    Values are in schema order, and omitted trailing columns are null.
    """
    day_before = AS_OF - timedelta(hours=24)
    signed_at = AS_OF - timedelta(hours=4)
    uuid = "0a1b2c3d-0000-4000-8000-00000000abcd"
    return {
        "candidates": [
            ("twin-1", "Twin", "twin@t.example"),
            ("twin-2", "Twin", "twin1@t.example"),
            ("twin-2", "Twin", "twin12@t.example"),
        ],
        "offers": [
            ("idle-for-a-day", "idler", "Created", None, day_before),
            (
                "taken-at-once",
                "rebooked",
                "Accepted",
                None,
                AS_OF,
                None,
                None,
                None,
                AS_OF,
            ),
            (
                uuid,
                "stranded",
                "Accepted",
                None,
                day_before,
                None,
                None,
                signed_at,
                AS_OF,
            ),
            (
                uuid,
                "stranded",
                "Accepted",
                None,
                day_before,
                None,
                None,
                signed_at,
                AS_OF,
            ),
        ],
        "interviews": [
            ("lost", "rebooked", day_before, "Cancelled"),
            ("right-now", "rebooked", AS_OF, "Scheduled"),
            ("moved", "stranded", day_before, "Cancelled"),
            ("moved", "stranded", signed_at, "Cancelled"),
            ("a-day-old", "idler", day_before, "Scheduled"),
        ],
        "offer_events": [
            ("due-now", "stranded", uuid, "Offer Signed", signed_at),
            ("same-moment", "idler", uuid, "Offer Signed", signed_at),
        ],
        "verify_requests": [
            (-1, uuid, signed_at),
            (-2, f" {uuid.upper()}", AS_OF),
            (-3, f"see {uuid}, I mean {uuid}", AS_OF),
        ],
    }


def generate_edge_case_tables(seed: int, size: int = 120) -> dict[str, list[dict]]:
    """Generate records for the six tables with declared schemas, with about ``size`` offers."""
    rng = random.Random(seed)
    choice = rng.choice
    candidate_ids = [f"c{n}" for n in range(size // 2)] + [
        "",
        " c1",
        "C1",
        "None",
        "ｃ",
        "🌱",
    ]
    offer_ids = [f"o{n}" for n in range(size)] + ["", "O1", "o|1", "ｏ", "🌱"]

    def add_noise(value: object, *alternatives: object) -> object:
        return value if rng.random() < 0.85 else choice([None, *alternatives])

    def sample_status(allowed: tuple[str, ...]) -> object:
        return add_noise(choice(allowed), "", allowed[0].lower(), f"{allowed[-1]} ")

    def sample_time() -> datetime:
        return choice(ANCHOR_TIMESTAMPS) + choice(TIME_GAPS) + choice(TIME_GAPS)

    def sample_candidate_id() -> str:
        return "c0" if rng.random() < 0.25 else choice(candidate_ids)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(rows, len(rows))

    def make_offer(offer_id: str) -> dict:
        row = {
            "offer_id": offer_id,
            "candidate_id": add_noise(sample_candidate_id(), "stranger"),
        }
        stage_time = sample_time()
        for column in STAGE_COLUMNS[: choice([1, 2, 3, 4, 5, 5, 5])]:
            row[column] = add_noise(stage_time)
            stage_time += choice(TIME_GAPS)
        valid_hash = compute_offer_hash(row)
        stored_hash = add_noise(
            valid_hash, "", valid_hash.upper(), valid_hash[:20], f"{valid_hash}\n"
        )
        row["offer_hash"] = stored_hash if "signed_timestamp" in row else None
        return row | {"offer_status": sample_status(OFFER_STATUSES)}

    def mutate_offer(row: dict) -> dict:
        edit = choice(
            [
                {},
                {"candidate_id": add_noise(sample_candidate_id())},
                {choice(STAGE_COLUMNS): add_noise(sample_time())},
            ]
        )
        return row | edit | {"offer_status": sample_status(OFFER_STATUSES[2:5])}

    base_offers = [make_offer(offer_id) for offer_id in offer_ids]
    events = [
        {
            "candidate_id": add_noise(row["candidate_id"], sample_candidate_id()),
            "offer_id": add_noise(row["offer_id"], "o0", "unknown"),
            "event_name": add_noise(stage.event, stage.event.upper()),
            "event_timestamp": add_noise(row[stage.column], sample_time()),
        }
        for row in base_offers
        for stage in STAGES
        if stage.column in row
    ]
    events += [
        {
            "candidate_id": add_noise(sample_candidate_id()),
            "offer_id": choice(offer_ids[: choice([1, 12, size])]),
            "event_name": sample_status(EVENT_NAMES),
            "event_timestamp": add_noise(sample_time()),
        }
        for _ in range(3 * size)
    ]
    offers = base_offers[:-3] + [
        mutate_offer(row) for row in rng.choices(base_offers, k=size // 4)
    ]
    offers += [
        choice(base_offers) | {"offer_id": f"a-retry-{n}"} for n in range(size // 8)
    ]
    changes = [
        mutate_offer(choice(base_offers[: choice([1, size])]))
        | {"change_id": 10**12 + n, "changed_at": sample_time()}
        for n in range(2 * size)
    ]
    changes += [
        make_offer("brand-new") | {"change_id": 10**12 - 1, "changed_at": sample_time()}
    ]
    candidates = [
        {
            "candidate_id": choice(candidate_ids),
            "full_name": choice(NAMES),
            "email": choice([choice(EMAILS), f"u{rng.randrange(size)}@z.example"]),
            "status": sample_status(CANDIDATE_STATUSES),
            "created_at": add_noise(sample_time()),
        }
        for _ in range(size)
    ]
    candidates += [{"candidate_id": "c0", "full_name": "Intake desk"}]
    interviews = [
        {
            "interview_id": f"i{rng.randrange(size)}",
            "candidate_id": add_noise(
                choice(candidate_ids[: choice([1, size // 4])]), "stranger"
            ),
            "schedule_time": add_noise(sample_time()),
            "interview_status": sample_status(("Scheduled", *INTERVIEW_STATUSES)),
        }
        for _ in range(size)
    ]
    requests = [
        {
            "request_id": n,
            "offer_id": add_noise(
                choice(offer_ids[: choice([1, None])]), "unknown", "o1 "
            ),
            "requested_at": sample_time(),
        }
        for n in range(size)
    ]
    tables = {
        "candidates": add_duplicates(candidates),
        "offers": add_duplicates(offers),
        "interviews": add_duplicates(interviews),
        "offer_events": add_duplicates(
            [row | {"event_id": f"e{n}"} for n, row in enumerate(events)]
        ),
        "offer_changes": add_duplicates(changes),
        "verify_requests": requests,
    }
    for name, rows in build_boundary_rows().items():
        tables[name] += [dict(zip_longest(SCHEMAS[name].names, row)) for row in rows]
    return tables
