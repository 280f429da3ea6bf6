"""Tests for batch job outputs and idempotency."""

import csv
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from custory import schemas
from custory.jobs import analysis, logs, profiles, publish
from custory.jobs.ingest import ingest_requests
from custory.operators import log_stats
from custory.operators.decode import decode_profiles, decode_requests, decode_updates
from custory.operators.documents import read_profiles
from custory.operators.encode import encode_profile_payload
from custory.operators.events import filter_valid
from custory.operators.holders import HOLDER_PAGE_SCHEMA, merge_holder_pages
from custory.operators.log_upkeep import compact
from custory.operators.profiles import merge_profile_pages
from custory.queries import steps
from custory.session import COMPACT_AFTER, PAGE_SIZE
from custory.sources.tables import Table
from custory.sources.topics import StoredLog
from custory.stores.histories import HistoryStore
from tests.support import (
    TINY_LIMITS,
    assert_matches_spec,
    assert_results_equal,
    at,
    make_df,
    make_record,
    collect_sorted_rows,
    count_scanned_rows,
    sample,
    settings,
    update,
)


def assert_well_formed_log(rows: list[tuple]) -> None:
    """Assert that offsets are contiguous in arrival order and each non-null key maps to one partition.

    Each row is (arrival, topic, record_key, partition_id, log_offset).
    """
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for _, topic, key, partition, offset in sorted(rows):
        offsets_by_partition[topic, partition].append(offset)
        partitions_by_key[key].add(partition)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )


@pytest.mark.usefixtures("tiny_limits")
def test_incremental_ingest_continues_offsets_without_duplicates(
    spark, awkward, tmp_path
):
    requests = awkward.requests()
    output_paths = (f"{tmp_path}/log", f"{tmp_path}/refused")
    ingest_requests(requests.where(F.col("request_id") < 500_000), *output_paths)
    receipts = ingest_requests(requests, *output_paths)

    decoded_df = decode_requests(requests).distinct()
    assert collect_sorted_rows(receipts, "request_id", "status") == collect_sorted_rows(
        decoded_df.fillna({"reason": "accepted"}), "request_id", "reason"
    )
    assert_well_formed_log(
        collect_sorted_rows(
            receipts.dropna(subset="topic"),
            "request_id",
            "topic",
            "record_key",
            "partition_id",
            "log_offset",
        )
    )
    columns = [
        "request_id",
        "kind",
        "customer_id",
        "person",
        "email",
        "phone",
        "payload_ts",
    ]
    assert_results_equal(
        decode_updates(Table(spark, output_paths[0]).read()).select(columns),
        filter_valid(decoded_df).select(columns),
    )
    assert Table(spark, output_paths[1]).read().columns == [
        "request_id",
        "received_at",
        "status",
    ]
    with pytest.raises(ValueError, match="has 4 partitions"):
        ingest_requests(requests, *output_paths, partitions=5)


def test_published_offsets_follow_arrival_order(spark, awkward):
    published_df = steps.publish_records(spark, awkward.folder)
    assert_results_equal(
        published_df.select("seq", "topic", "record_key"),
        awkward.updates().select("seq", "topic", "record_key").distinct(),
    )
    assert_well_formed_log(
        collect_sorted_rows(
            published_df, "seq", "topic", "record_key", "partition_id", "log_offset"
        )
    )


def test_published_keys_are_evenly_distributed_across_partitions(spark, data_root):
    published_df = steps.publish_records(spark, str(data_root / "sf0.01"))
    key_counts = Counter(
        partition
        for _, partition in set(
            collect_sorted_rows(published_df, "record_key", "partition_id")
        )
    )
    assert set(key_counts) == {0, 1, 2, 3} and max(key_counts.values()) < 1.2 * min(
        key_counts.values()
    )


@pytest.mark.parametrize("page_size", [3, 5_000])
def test_published_profiles_round_trip_after_compaction(
    spark, awkward_dir, tmp_path, page_size
):
    expected = merge_profile_pages(steps.customer360(spark, awkward_dir))
    log = StoredLog(spark, str(tmp_path))
    with settings(spark, {PAGE_SIZE: page_size}):
        publish.write_profiles(steps.customer360(spark, awkward_dir), log, F.lit(at(0)))
        records = compact(log.read())
        assert_results_equal(
            steps.write_profiles(spark, awkward_dir),
            publish.get_latest_complete_pages(records),
        )
        received = merge_profile_pages(publish.get_published_profiles(records))
        assert_results_equal(
            read_profiles(
                received.select("record_key", encode_profile_payload().alias("payload"))
            ),
            expected,
        )


def test_published_alerts_round_trip_when_paginated(spark, awkward_dir, tmp_path):
    expected = steps.write_alerts(spark, awkward_dir)
    log = StoredLog(spark, str(tmp_path))
    assert_matches_spec(expected, "write_alerts", awkward_dir)
    with settings(spark, TINY_LIMITS):
        publish.write_alerts(
            steps.duplicate_phones(spark, awkward_dir), log, F.lit(at(0))
        )
        pages = steps.write_alerts(spark, awkward_dir)
        records = compact(log.read())
        assert (
            max(
                len(json.loads(payload))
                for payload, in collect_sorted_rows(pages, "payload")
            )
            == TINY_LIMITS[PAGE_SIZE]
        )
        assert_results_equal(pages, publish.get_latest_complete_pages(records))
        received = merge_holder_pages(publish.get_published_alerts(records)).withColumn(
            "ids", F.to_json("customer_ids")
        )
        assert collect_sorted_rows(
            received, "topic", "phone", "ids"
        ) == collect_sorted_rows(expected, "topic", "record_key", "payload")


def test_reader_returns_latest_value_with_complete_pages(spark, tmp_path):
    log = StoredLog(spark, str(tmp_path))

    def publish_pages(*pages):
        rows = [
            {
                "phone": "7",
                "page_no": page_no,
                "page_count": len(pages),
                "customer_ids": list(ids),
            }
            for page_no, ids in enumerate(pages, 1)
            if ids
        ]
        publish.write_alerts(
            make_df(spark, rows, HOLDER_PAGE_SCHEMA), log, F.lit(at(0))
        )

    def read_customer_ids(records):
        return [
            "".join(ids)
            for ids, in collect_sorted_rows(
                merge_holder_pages(publish.get_published_alerts(records)),
                "customer_ids",
            )
        ]

    publish_pages("ab", "cd", "e")
    publish_pages("xy", None)
    assert read_customer_ids(log.read().union(log.read())) == ["abcde"]
    publish_pages("fg", "h")
    assert read_customer_ids(compact(log.read())) == ["fgh"]
    publish_pages("ij")
    assert read_customer_ids(compact(log.read())) == ["ij"]
    assert collect_sorted_rows(
        compact(log.read()).where("record_key = '7'"), "payload"
    ) == [('["i","j"]',)]


def test_send_avoids_full_log_scan_after_crash_before_saving_end_offsets(
    spark, tmp_path, monkeypatch
):
    log = StoredLog(spark, str(tmp_path), partitions=1)

    def send_records(count):
        fields = {
            "topic": F.lit("t"),
            "record_key": F.lit("k"),
            "record_ts": F.lit(at(0)),
            "payload": F.lit("{}"),
        }
        return log.send(spark.range(count).withColumns(fields), ["id"])

    send_records(5_000)
    with monkeypatch.context() as patch:
        patch.setattr(log.ends, "publish", lambda *_: None)
        send_records(2)
    assert count_scanned_rows(spark, lambda: send_records(1)) < 50
    assert collect_sorted_rows(log.read(), "log_offset") == [
        (offset,) for offset in range(5_003)
    ]


def reference_producer_hash(key: str) -> int:
    data = key.encode()
    multiplier = 0x5BD1E995
    modulus = 2**32
    state = 0x9747B28C ^ len(data)
    aligned_length = len(data) // 4 * 4
    for start in range(0, aligned_length, 4):
        mixed = int.from_bytes(data[start : start + 4], "little") * multiplier % modulus
        state = (
            state * multiplier % modulus ^ (mixed ^ mixed >> 24) * multiplier % modulus
        )
    if data[aligned_length:]:
        state = (
            (state ^ int.from_bytes(data[aligned_length:], "little"))
            * multiplier
            % modulus
        )
    state = (state ^ state >> 13) * multiplier % modulus
    return state ^ state >> 15


@pytest.mark.usefixtures("tiny_limits")
def test_repartition_matches_producer_partitioner_and_preserves_log_order(
    spark, awkward, tmp_path
):
    assert reference_producer_hash("abc") == 479470107
    records = awkward.update_log()
    expected = []
    next_offsets = Counter()
    for offset, topic, partition, key in collect_sorted_rows(
        records.distinct(), *schemas.LOG_ORDER, "record_key"
    ):
        target_partition = (
            partition if key is None else reference_producer_hash(key) % 2**31
        ) % 12
        expected.append(
            (
                topic,
                partition,
                offset,
                key,
                target_partition,
                next_offsets[topic, target_partition],
            )
        )
        next_offsets[topic, target_partition] += 1
    for _ in range(2):
        assert collect_sorted_rows(
            logs.repartition_log(records, str(tmp_path), 12)
        ) == sorted(expected)
    columns = ["topic", "record_ts", "record_key", "payload"]
    assert_results_equal(
        StoredLog(spark, str(tmp_path), 12).read().select(columns),
        records.distinct().select(columns),
    )


def test_batch_job_cleans_up_checkpoints(spark, awkward, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": tmp_path / "scratch"}
    ):
        profiles.requests_to_alerts(awkward.requests(), f"{tmp_path}/output")
    assert [list(folder.iterdir()) for folder in (tmp_path / "scratch").iterdir()] == [
        []
    ]


def test_build_profiles_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        profiles.build_profiles(
            awkward.update_log(), f"{tmp_path}/profiles", f"{tmp_path}/quarantine"
        )
    assert_matches_spec(
        merge_profile_pages(Table(spark, f"{tmp_path}/profiles").read()),
        "profile_build",
        awkward.folder,
    )
    invalid_df = decode_updates(awkward.update_log().distinct()).dropna(subset="reason")
    assert_results_equal(
        Table(spark, f"{tmp_path}/quarantine").read(),
        invalid_df.select(*schemas.RECORD_ID_COLUMNS, "record_ts", "reason"),
    )


def test_batch_pipeline_recovers_from_interruption_after_ingest(awkward, tmp_path):
    ingest_requests(
        awkward.requests(), f"{tmp_path}/log", f"{tmp_path}/refused", partitions=7
    )
    alerts = profiles.requests_to_alerts(
        awkward.requests(), str(tmp_path), partitions=7
    )
    assert_matches_spec(
        merge_holder_pages(alerts), "requests_to_alerts", awkward.folder
    )


def test_late_update_rewrites_only_history_tail(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    batches = [[10, 20], [30, 50, 60], [40]]
    changes = [
        store.merge(
            make_df(
                spark,
                [update(seq, "A", "name", "Ann") for seq in batch],
                schemas.UPDATE_SCHEMA,
            )
        )
        for batch in batches * 2
    ]
    assert collect_sorted_rows(changes[2], "seq", "entry_no") == [
        (30, 3),
        (40, 4),
        (50, 5),
        (60, 6),
    ]
    assert all(replay_changes.isEmpty() for replay_changes in changes[3:])
    assert collect_sorted_rows(store.read(), "seq", "valid_to") == [
        *((seq, at(seq + 10)) for seq in range(10, 60, 10)),
        (60, None),
    ]


def test_history_merge_handles_overlapping_out_of_order_batches(
    spark, awkward, tmp_path
):
    store = HistoryStore(spark, str(tmp_path))
    bucket = F.pmod(F.xxhash64("seq"), 12)
    with settings(spark, {COMPACT_AFTER: 4}):
        for batch_id in range(6):
            store.merge(
                awkward.updates().where(
                    bucket.isin(2 * batch_id, 2 * batch_id + 1, batch_id)
                )
            )
    assert_matches_spec(store.read(), "history_incremental_merge", awkward.folder)


def test_holder_index_is_order_independent_and_idempotent(awkward, tmp_path):
    is_early = F.col("seq") < 5 * 10**9
    for batch_name, batch_filter in {
        "late": ~is_early,
        "early": is_early,
        "again": ~is_early,
    }.items():
        index = profiles.index_phone_holders(
            awkward.updates().where(batch_filter),
            f"{tmp_path}/index",
            f"{tmp_path}/state",
            batch_name,
        )
    assert index.lists.versions().where("_commit = 3").isEmpty()
    assert_matches_spec(index.read(), "phone_holders", awkward.folder)


def test_collecting_metrics_does_not_change_alerts(spark, awkward, tmp_path):
    profiles.write_alerts_with_metrics(awkward.update_log(), str(tmp_path))
    assert_matches_spec(
        merge_holder_pages(Table(spark, tmp_path).read()),
        "updates_to_alerts_stream",
        awkward.folder,
    )


@pytest.mark.parametrize("size", [0, 1])
def test_empty_stages_count_as_zero(spark, tmp_path, size):
    counts = profiles.write_alerts_with_metrics(
        make_df(spark, [make_record(0, None, "{")] * size, schemas.RECORD_SCHEMA),
        str(tmp_path),
    )
    zero_counts = [
        (stage, 0, 0)
        for stage in ("alerts", "decoded", "numbers", "phone_entries", "profiles")
    ]
    assert collect_sorted_rows(counts) == [*zero_counts, ("read", size, size)]


def test_every_record_is_either_valid_or_rejected(spark, awkward, tmp_path):
    rejected_df = logs.quarantine_invalid_records(
        {"docs": decode_profiles(awkward.profile_log())},
        f"{tmp_path}/valid",
        f"{tmp_path}/rejects",
    )
    valid_df = Table(spark, f"{tmp_path}/valid/docs").read()
    combined_df = valid_df.select(*schemas.RECORD_ID_COLUMNS).union(
        rejected_df.select(*schemas.RECORD_ID_COLUMNS)
    )
    assert_results_equal(
        combined_df, awkward.profile_log().select(*schemas.RECORD_ID_COLUMNS).distinct()
    )


def test_topic_report_round_trips_through_csv_and_json(spark, awkward, tmp_path):
    report = logs.write_topic_report(
        awkward.topic_partitions(), awkward.topic_settings(), str(tmp_path)
    )
    assert_matches_spec(report, "topic_report", awkward.folder)
    rows = []
    for file in Path(Table(spark, tmp_path / "csv").exported()).glob("*.csv"):
        with file.open(newline="") as csv_file:
            rows += [
                (row["topic"], int(row["partitions"]), row["configs"])
                for row in csv.DictReader(csv_file)
            ]
    assert sorted(rows) == collect_sorted_rows(report)

    files = Path(Table(spark, tmp_path / "json").exported()).glob("*.json")
    configs = {
        row["topic"]: row["configs"]
        for file in files
        for row in map(json.loads, file.read_text().splitlines())
    }
    assert configs["phones"] == {}
    assert configs["names"] == {
        "note": None,
        "retention": 'a "b",\\\r\nc\n ',
        "retention.ms": "-1",
    }


def test_messages_since_uses_offset_differences(spark):
    partitions = [{0: 10, 1: 20, 2: 5, 3: 30}, {0: 10, 1: 15}, {4: 25, 7: 26}]
    rows = [
        make_record(offset, None, None, time, partition_id=partition_id)
        for partition_id, times_by_offset in enumerate(partitions)
        for offset, time in times_by_offset.items()
    ]
    log = make_df(spark, rows, schemas.RECORD_SCHEMA)
    since = log_stats.parse_time(spark, "2025-01-01 01:00:20 Europe/Paris")
    assert collect_sorted_rows(
        log_stats.get_partition_offsets(log, since).drop("topic")
    ) == [(0, 1, 4), (1, -1, 2), (2, 4, 8)]
    assert collect_sorted_rows(log_stats.messages_since(log, since)) == [("phones", 7)]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "2025-03-01",
        "2025-03-01 00:00:00",
        "2025-02-30 00:00:00 UTC",
        "2025-3-1 0:0:0 UTC",
    ],
)
def test_parse_time_rejects_invalid_timestamps(spark, text):
    with pytest.raises(ValueError, match="is not a time"):
        log_stats.parse_time(spark, text)


def test_log_compaction_is_idempotent(awkward, tmp_path):
    compacted_df = logs.compact_log(awkward.profile_log(), f"{tmp_path}/once")
    assert_matches_spec(compacted_df, "profile_log_compaction", awkward.folder)
    assert_results_equal(
        logs.compact_log(compacted_df, f"{tmp_path}/twice"),
        compacted_df.withColumn("superseded", F.lit(0)),
    )


def test_retention_output_matches_reported_start_offsets(spark, awkward, tmp_path):
    report = logs.apply_retention(
        awkward.update_log(), awkward.topic_settings(), at(90 * 86_400), str(tmp_path)
    )
    expected = (
        awkward.update_log()
        .distinct()
        .join(report, list(schemas.PARTITION_KEY))
        .where("log_offset >= start_offset")
    )
    assert_results_equal(
        Table(spark, tmp_path).read(), expected.select(awkward.update_log().columns)
    )


def test_customer_erasure_is_idempotent(spark, awkward, tmp_path):
    first_report = logs.erase_customers(awkward.update_log(), f"{tmp_path}/once")
    remaining_df = Table(spark, f"{tmp_path}/once").read()
    assert (
        awkward.update_log().distinct().exceptAll(remaining_df).count()
        == sum(row[0] for row in collect_sorted_rows(first_report, "removed_count"))
        > 0
    )
    assert_results_equal(
        logs.erase_customers(remaining_df, f"{tmp_path}/twice"),
        first_report.withColumn("removed_count", F.lit(0)),
    )


def test_instance_with_two_applications_is_reported_without_duplicating_rows(
    spark, tmp_path
):
    rows = [
        sample("stream_info", 0, 1, instance="i", application_id="one"),
        sample("stream_info", 2, 1, instance="i", application_id="two"),
        sample("stream_info", 4, None, instance="i", application_id="one"),
        sample("stream_thread_metrics_poll_total", 0, 7, instance="i"),
        sample("stream_thread_metrics_poll_total", 5, None, instance="i"),
    ]
    labelled = analysis.label_thread_counters(
        make_df(spark, rows, schemas.SAMPLE_SCHEMA), str(tmp_path)
    )
    assert collect_sorted_rows(labelled, "tick", "application_id", "product") == [
        (at(0), "one", 7),
        (at(4), "two", 7),
    ]
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [("", "i", at(2), 2)]
