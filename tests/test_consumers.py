"""Tests for consumer group reports, using synthetic offset commits and hand-computed expected results."""

from datetime import date

from custory import schemas
from custory.functions.instants import MICROS_PER_MINUTE
from custory.operators.consumers import (
    collapse_repeated_commits,
    consumer_lag,
    consumption_delay,
    replay_audit,
    stalls,
)
from custory.operators.events import read_updates
from custory.plans.staging import stage
from tests.support import (
    at,
    make_df,
    make_phone_payload,
    make_record,
    collect_sorted_rows,
)


def commit(group_id, offset, seconds=0, partition_id=0):
    position = {"topic": "phones", "partition_id": partition_id, "log_offset": offset}
    return {"group_id": group_id, **position, "committed_at": at(seconds)}


def make_duplicated_commits_df(spark, commits):
    rows = [
        {"commit_id": commit_id, **fields} for commit_id, fields in enumerate(commits)
    ]
    return make_df(spark, rows * 2, schemas.COMMIT_SCHEMA)


def log(spark, offsets_and_times, partition_id=0):
    payload = make_phone_payload("A", "7")
    rows = [
        make_record(offset, "A", payload, seconds, partition_id=partition_id)
        for offset, seconds in offsets_and_times
    ]
    return make_df(spark, rows, schemas.RECORD_SCHEMA)


def test_lag_uses_last_commit_and_falls_back_to_log_start_offset(spark):
    records_df = log(spark, [(10, 1), (11, 50), (20, 30), (20, 30)]).union(
        log(spark, [(3, 7)], partition_id=1)
    )
    partitions_df = make_df(
        spark, [{"topic": "phones", "partition_id": 2}], schemas.TOPIC_PARTITION_SCHEMA
    )
    commits = [
        commit("back", 21, 100),
        commit("back", 11, 90),
        commit("far", 99, 1),
        commit("far", None, 2, 1),
    ]
    assert collect_sorted_rows(
        consumer_lag(
            make_duplicated_commits_df(spark, commits), records_df, partitions_df
        ).drop("topic")
    ) == [
        ("back", 0, 11, at(90), 21, 10, 2, at(30)),
        ("back", 1, None, None, 4, 1, 1, at(7)),
        ("back", 2, None, None, 0, 0, 0, None),
        ("far", 0, 99, at(1), 21, 0, 0, None),
        ("far", 1, None, at(2), 4, 1, 1, at(7)),
        ("far", 2, None, None, 0, 0, 0, None),
    ]


def test_consumption_delay_uses_earliest_commit_past_offset_and_is_non_negative(spark):
    records_df = log(spark, [(1, 0), (2, 10), (3, 20.0009), (4, 40), (5, 50)])
    commits = [
        commit("g", None),
        commit("g", 2, 11),
        commit("g", 4, 35),
        commit("g", 5, 30),
        commit("once", 5),
    ]
    assert collect_sorted_rows(
        consumption_delay(make_duplicated_commits_df(spark, commits), records_df)
    ) == [("g", "phones", date(2025, 1, 1), 3, 10_000, 20_000, 20_000)]


def test_replay_audit_counts_rereads_for_each_offset_advance_after_rewind(spark):
    updates = read_updates(log(spark, [(0, 0), (1, 9), (2, 5), (2, 5), (3, 1)]))
    offsets_by_group = {
        "replaying": [0, 4, 1, 3, 2, None, 3],
        "rewound": [0, 4, 0],
        "steady": [0, 2, 2, 4],
    }
    commits_df = make_duplicated_commits_df(
        spark,
        [
            commit(group_id, offset)
            for group_id in offsets_by_group
            for offset in offsets_by_group[group_id]
        ],
    )
    assert collect_sorted_rows(replay_audit(commits_df, updates)) == [
        ("replaying", "A", "phone", 2, 3, at(5))
    ]


def test_stall_requires_consecutive_same_offset_commits_and_record_pending_past_timeout(
    spark,
):
    commits_by_group = {
        "stalled": [(5, 400.000001), (5, 0)],
        "recovered": [(7, 200), (7, 900), (8, 901)],
        "just_in_time": [(5, 0), (5, 400)],
        "interrupted": [(5, 0), (None, 1), (5, 900)],
        "caught_up": [(8, 0), (8, 900)],
    }
    commits_df = make_duplicated_commits_df(
        spark,
        [
            commit(group_id, *fields)
            for group_id in commits_by_group
            for fields in commits_by_group[group_id]
        ],
    )
    stalls_df = stalls(
        stage(collapse_repeated_commits(commits_df.distinct())),
        log(spark, [(7, 100)]),
        patience=5 * MICROS_PER_MINUTE,
    )
    assert collect_sorted_rows(stalls_df.drop(*schemas.PARTITION_KEY)) == [
        (0, "stalled", 5, 7, at(100), at(400.000001), 2, True),
        (2, "recovered", 7, 7, at(200), at(900), 2, False),
    ]
