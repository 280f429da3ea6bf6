"""Unit tests for profile, phone holder and drop policy rules."""

import pytest

from custory import schemas
from custory.operators import events
from custory.operators.holders import duplicate_phones, merge_holder_pages
from custory.operators.profiles import build_profile_pages, merge_profile_pages
from custory.operators.quality import DropPolicy, drop_rate_gate
from tests.support import (
    at,
    make_df,
    make_phone_payload,
    make_record,
    collect_sorted_rows,
    update,
)


def compute_profiles(spark, *updates: tuple, **columns: list):
    """Build profiles from (key, kind, value, seconds) tuples given in arrival order.

    `columns` maps a column name to a list of override values, one per update.
    """
    rows = [
        update(seq, *fields, **{k: v[seq] for k, v in columns.items()})
        for seq, fields in enumerate(updates)
    ]
    return merge_profile_pages(
        build_profile_pages(make_df(spark, rows[::-1], schemas.UPDATE_SCHEMA))
    )


def collect_duplicate_phone_alerts(spark, *phone_updates: tuple, **columns: list):
    profiles = compute_profiles(
        spark,
        *((key, "phone", number, seconds) for key, number, seconds in phone_updates),
        **columns
    )
    return collect_sorted_rows(
        merge_holder_pages(duplicate_phones(profiles)), "phone", "customer_ids"
    )


def test_history_is_ordered_by_arrival_not_event_time(spark):
    profiles = compute_profiles(
        spark,
        ("A", "name", "Ann", 20),
        ("A", "name", "Anna", 10),
        ("A", "name", "Ana", 10.0009),
    )
    name_history = [
        (at(20), at(10), ("Ann", "Doe")),
        (at(10), at(10), ("Anna", "Doe")),
        (at(10), None, ("Ana", "Doe")),
    ]
    assert collect_sorted_rows(profiles) == [
        ("A", "A", ("Ana", "Doe"), name_history, [], [])
    ]


def test_unchanged_and_null_values_create_history_entries(spark):
    profiles = compute_profiles(
        spark, ("A", "name", "Ann", 1), ("A", "name", "Ann", 2), ("A", "name", None, 3)
    )
    assert collect_sorted_rows(profiles, "current_name", "names.element") == [
        (None, [("Ann", "Doe"), ("Ann", "Doe"), None])
    ]


def test_profile_keeps_first_non_null_id_and_ignores_null_keys(spark):
    updates = [(key, "email", "e@x.test", 1) for key in (None, "K", "K", "K")]
    assert collect_sorted_rows(
        compute_profiles(spark, *updates, customer_id=["W", None, "X", "Y"]),
        "record_key",
        "customer_id",
    ) == [("K", "X")]


def test_combined_update_creates_empty_profile(spark):
    profiles = compute_profiles(
        spark,
        ("A", "customer", None, 1),
        person=[{"first_name": "Ann"}],
        phone=[{"phone_number": "1"}],
    )
    assert collect_sorted_rows(profiles) == [("A", "A", None, [], [], [])]


def test_previously_held_phone_number_triggers_alert(spark):
    assert collect_duplicate_phone_alerts(
        spark, ("A", "555-0001", 10), ("A", "555-0002", 20), ("B", "(555) 0001", 30)
    ) == [("5550001", ["A", "B"])]


def test_phone_numbers_are_normalized_to_ascii_digits(spark):
    phone_updates = [
        ("A", "+1 555 0001", 1),
        ("B", "555 0001", 2),
        ("C", "n/a", 3),
        ("D", "٥٥٥", 4),
        ("E", None, 5),
        ("F", None, 6),
    ]
    assert collect_duplicate_phone_alerts(spark, *phone_updates) == [("", ["C", "D"])]


def test_holders_are_distinct_customer_ids_ordered_by_earliest_event_time(spark):
    phone_updates = [
        ("k1", "7", 30),
        ("k2", "7", 20),
        ("k3", "7", 20),
        ("k4", "7", 10),
        ("k5", "7", 0),
    ]
    assert collect_duplicate_phone_alerts(
        spark, *phone_updates, customer_id=["B", "C", "A", "B", None]
    ) == [("7", ["B", "A", "C"])]


def test_update_is_routed_by_kind_and_uses_record_timestamp(spark):
    payload = make_phone_payload("A", "1") | {"timestamp": "2030-01-01T00:00:00Z"}
    rows = [
        make_record(0, "A", payload, 1.0009, topic="names"),
        make_record(2, "A", make_phone_payload("A", "2"), topic="emails"),
        make_record(3, "A", make_phone_payload("A", "3")),
        make_record(4, "A", "{"),
        make_record(5, "A", payload, topic="other"),
    ]
    log = make_df(spark, rows, schemas.RECORD_SCHEMA)
    topic_dfs = (
        events.read_updates(log, [topic]) for topic in ("names", "emails", "phones")
    )
    routed = events.mask_elements_by_kind(
        events.assign_event_time(events.union_updates(*topic_dfs))
    )
    expected = [("phone", at(n), None, ("home", str(n))) for n in (1, 2, 3)]
    assert (
        collect_sorted_rows(routed, "kind", "event_time", "person", "phone") == expected
    )


@pytest.mark.parametrize(
    ("seconds", "policy", "failures"),
    [
        ([5, 5, 5, 5, 5], DropPolicy(0.1), [4]),
        ([0, 60, 120, 180, 240], DropPolicy(0.1), []),
        ([0, 30, 60.000001], DropPolicy(), [1]),
        ([0], DropPolicy(100, hard_reasons=("bad_field",)), [0]),
        ([0], DropPolicy(100, hard_reasons=("null_value",)), []),
    ],
)
def test_drop_rate_gate_fails_on_bursts_and_hard_reasons(
    spark, seconds, policy, failures
):
    rejected_df = make_df(
        spark,
        [
            make_record(n, None, None, time, reason="bad_field")
            for n, time in enumerate(seconds)
        ],
        schemas.REJECT_SCHEMA,
    )
    decisions = collect_sorted_rows(
        drop_rate_gate(rejected_df, policy), "log_offset", "decision"
    )
    assert decisions == [
        (n, "FAIL" if n in failures else "CONTINUE") for n in range(len(seconds))
    ]


@pytest.mark.parametrize("threshold", ["0.1", None, True, float("nan")])
def test_drop_policy_rejects_non_numeric_threshold(threshold):
    with pytest.raises(ValueError, match="must be a number"):
        DropPolicy(threshold)
