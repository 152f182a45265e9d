"""Tests for offer sealing, verification and tamper triage. All IDs and hashes are synthetic."""

from collections import defaultdict

from offertrail.operators import forensics, ledger, verification
from tests.support import at, compute_offer_hash, sha256, values

SIGNED_OFFER = {
    "offer_id": "o1",
    "candidate_id": "c1",
    "created_timestamp": at(),
    "signed_timestamp": at(3),
}
HASHED_OFFER = SIGNED_OFFER | {"offer_hash": compute_offer_hash(SIGNED_OFFER)}


def test_sealing_verifies_with_same_tag_and_does_not_mask_tampering(table):
    offers_df = table(
        "offers",
        SIGNED_OFFER,
        SIGNED_OFFER | {"offer_hash": "wrong"},
        {"offer_id": "o2"},
    )
    sealed_df = verification.seal_offers(
        verification.seal_offers(offers_df, "TAG"), "OTHER"
    )
    statuses = values(verification.verify_offers(sealed_df, "TAG"), "status")
    assert statuses == [("VERIFIED",), ("TAMPERED",), ("UNSIGNED",)]


def test_verification_detects_edits_only_to_identity_columns(table):
    edits = [
        {"offer_status": "Expired"},
        {"candidate_id": "c2"},
        {"created_timestamp": at(1)},
    ]
    results_df = verification.verify_offers(
        table("offers", *(HASHED_OFFER | edit for edit in edits))
    )
    assert values(results_df, "status") == [("VERIFIED",), ("TAMPERED",), ("TAMPERED",)]


def test_verify_offer_ids_returns_all_four_statuses(table):
    offers_df = table(
        "offers",
        HASHED_OFFER,
        HASHED_OFFER | {"offer_id": "copy"},
        {"offer_id": "open"},
    )
    results_df = verification.verify_offer_ids(offers_df, "o1", "copy", "open", "O1")
    assert sorted(values(results_df, "request_id", "status", "reason")) == [
        (0, "VERIFIED", None),
        (1, "TAMPERED", None),
        (2, "UNSIGNED", "Offer was never signed."),
        (3, "NOT_FOUND", None),
    ]


def test_triage_classifies_all_four_causes(table):
    original_offer = {"offer_id": "moved", "candidate_id": "old"}
    offers_df = table(
        "offers",
        HASHED_OFFER,
        HASHED_OFFER | {"offer_id": "copy"},
        HASHED_OFFER
        | {"offer_id": "loud", "offer_hash": HASHED_OFFER["offer_hash"].upper()},
        original_offer
        | {"candidate_id": "new", "offer_hash": compute_offer_hash(original_offer)},
        HASHED_OFFER | {"offer_id": "odd", "offer_hash": sha256("something else")},
    )
    events_df = table(
        "offer_events", original_offer, original_offer | {"candidate_id": "bystander"}
    )
    triage_df = forensics.tampered_offer_triage(offers_df, events_df)
    assert sorted(values(triage_df, "offer_id", "cause", "original_id")) == [
        ("copy", "COPIED", "o1"),
        ("loud", "MALFORMED", None),
        ("moved", "REASSIGNED", "old"),
        ("odd", "UNEXPLAINED", None),
    ]


def test_merkle_roots_are_independent_of_block_size(table):
    def compute_merkle_root(nodes: list[str]) -> str:
        while len(nodes) > 1:
            pairs = [nodes[start : start + 2] for start in range(0, len(nodes), 2)]
            nodes = [
                sha256("".join(pair)) if len(pair) == 2 else pair[0] for pair in pairs
            ]
        return nodes[0]

    height_by_leaf_count = {1: 0, 2: 1, 4: 2, 5: 3, 17: 5, 43: 6}
    rows = [
        {
            "offer_id": f"o{n}",
            "offer_hash": "h",
            "signed_timestamp": at(days=leaf_count),
        }
        for leaf_count in height_by_leaf_count
        for n in [*range(leaf_count), 0]
    ]
    roots_df = ledger.seal_ledger_roots(table("offers", *rows), levels_per_pass=2)
    assert sorted(values(roots_df, "leaves", "rounds", "root")) == [
        (
            leaf_count,
            height,
            compute_merkle_root(sorted(sha256(f"o{n}|h") for n in range(leaf_count))),
        )
        for leaf_count, height in height_by_leaf_count.items()
    ]


def test_audit_sample_is_deterministic_and_covers_every_cohort(awkward, awkward_rows):
    offer_ids_by_week = defaultdict(set)
    for offer in awkward_rows["offers"]:
        if offer["offer_hash"] is not None:
            created_at = offer["created_timestamp"]
            offer_ids_by_week[created_at and created_at.strftime("%Y-W%W")].add(
                offer["offer_id"]
            )

    def collect_sample(offers_df, seed):
        return set(
            verification.audit_sample_by_week(
                offers_df, per_week=5, seed=seed
            ).collect()
        )

    sample = collect_sample(awkward.offers, 42)
    assert {row.cohort_week for row in sample} == offer_ids_by_week.keys()
    for week, population in offer_ids_by_week.items():
        week_sample = [row for row in sample if row.cohort_week == week]
        assert sorted(row.draw for row in week_sample) == list(
            range(1, min(5, len(population)) + 1)
        )
        assert len({row.offer_id for row in week_sample} & population) == len(
            week_sample
        )
        assert {row.population for row in week_sample} == {len(population)}
    assert (
        collect_sample(awkward.offers.union(awkward.offers).repartition(3), 42)
        == sample
    )
    assert collect_sample(awkward.offers, 43) != sample
