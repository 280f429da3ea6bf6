"""Test that streaming results match batch results across batch splits, reordering, duplicates and crashes."""

from collections.abc import Iterator

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory import schemas, session
from custory.jobs.publish import (
    get_published_alerts,
    get_published_profiles,
    unwrap_pages,
)
from custory.operators import log_upkeep
from custory.operators.activity import content_digest
from custory.operators.decode import decode_updates
from custory.operators.events import read_updates
from custory.operators.holders import merge_holder_pages
from custory.operators.profiles import build_profile_pages, merge_profile_pages
from custory.operators.quality import DropPolicy, get_rejected_records
from custory.sources.replay import Replay
from custory.sources.tables import Table
from custory.sources.topics import StoredLog
from custory.streaming.activity import (
    HeavyHitterStream,
    PairedChangeStream,
    ResendFilter,
    SessionStream,
)
from custory.streaming.alerts import (
    ChangelogAlertStream,
    CurrentSharingStream,
    DocumentAlertStream,
)
from custory.streaming.feeds import ProfileFeed, UpdateFeed
from custory.streaming.job import DropRateExceeded
from custory.streaming.monitoring import DropAlarmStream, RollupStream, TrafficStream
from custory.streaming.profiles import CutoverStream, ProfileStream
from tests.support import (
    assert_matches_spec,
    assert_results_equal,
    at,
    document,
    make_df,
    make_phone_payload,
    make_record,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    update,
)


class StreamHarness:
    """A Parquet streaming source for tests, with sibling output and state directories for the job."""

    def __init__(self, spark, base_dir, schema):
        self.path = f"{base_dir}/inbox"
        self.folders = (f"{base_dir}/output", f"{base_dir}/state")
        self.stream = spark.readStream.schema(schema).parquet(f"{self.path}/*.parquet")

    def deliver(self, df: DataFrame) -> DataFrame:
        df.write.mode("append").parquet(self.path)
        return self.stream


def make_shuffled_batches(df: DataFrame) -> Iterator[DataFrame]:
    """Split rows by hash into three out-of-order batches; the last also duplicates some rows from the first."""
    bucket = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), 6)
    return (
        df.where(bucket.isin(bucket_ids)) for bucket_ids in ([0, 1], [2, 3], [4, 5, 0])
    )


@pytest.fixture
def crash_after_each_write(monkeypatch):
    """Return a runner that injects a failure after every commit and restarts the job until it completes."""

    def run_with_restarts(make_job, stream_df):
        original_write = Table._write

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise ConnectionError("a crash made up for the test")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_then_fail)
            for crash_count in range(12):
                try:
                    make_job().run(stream_df)
                except StreamingQueryException as error:
                    assert "a crash made up for the test" in str(error)
                else:
                    assert crash_count > 0
                    return
        pytest.fail("the job does not get past its crashes")

    return run_with_restarts


def test_alert_is_retracted_when_late_record_resolves_keys_to_same_customer(
    spark, tmp_path, crash_after_each_write
):
    harness = StreamHarness(spark, tmp_path, schemas.RECORD_SCHEMA)
    profile_job = ProfileStream(spark, *harness.folders)

    def make_alert_job():
        return ChangelogAlertStream(
            spark, f"{tmp_path}/output", f"{tmp_path}/alert-state"
        )

    def run_and_collect_alerts(*records):
        profile_job.run(
            harness.deliver(
                make_df(
                    spark,
                    [make_record(*fields) for fields in records],
                    schemas.RECORD_SCHEMA,
                )
            )
        )
        crash_after_each_write(make_alert_job, profile_job.profiles.changelog.follow())
        return collect_sorted_rows(make_alert_job().result(), "phone", "customer_ids")

    initial_records = [
        (5, "a", make_phone_payload("A", "7")),
        (6, "b", make_phone_payload("B", "7")),
        (7, "c", make_phone_payload(None, "8")),
    ]
    assert run_and_collect_alerts(*initial_records) == [("7", ["A", "B"])]
    assert run_and_collect_alerts(
        (1, "b", make_phone_payload("A", "8")), (9, "c", make_phone_payload("C", None))
    ) == [("8", ["A", "C"])]


def test_shared_phone_alert_is_reemitted_on_each_update(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.RECORD_SCHEMA)
    job = DocumentAlertStream(spark, *harness.folders)
    first_batch = [
        make_record(0, "A", document("A", ("7", None), ("8", 1))),
        make_record(1, "B", document("B", ("7", 5), ("8", 2))),
    ]
    for records in (first_batch, [make_record(2, "B", document("B", ("7", 5)))]):
        job.run(harness.deliver(make_df(spark, records, schemas.RECORD_SCHEMA)))
    assert collect_sorted_rows(
        job.alerts.versions(), "_commit", "phone", "customer_ids", "last_touched"
    ) == [
        (1, "7", ["B", "A"], at(1)),
        (1, "8", ["A", "B"], at(1)),
        (2, "7", ["B", "A"], at(2)),
    ]


def test_paginated_profiles_and_alerts_round_trip_through_sinks(
    spark, awkward, tmp_path
):
    harness = StreamHarness(spark, tmp_path, schemas.RECORD_SCHEMA)
    document_sink = StoredLog(spark, f"{tmp_path}/documents")
    alert_sink = StoredLog(spark, f"{tmp_path}/alerts")
    profile_job = ProfileStream(spark, *harness.folders, sink=document_sink)
    alert_job = DocumentAlertStream(
        spark, f"{tmp_path}/check", f"{tmp_path}/check-state", sink=alert_sink
    )
    with settings(spark, {session.PAGE_SIZE: 3}):
        profile_job.run(harness.deliver(awkward.update_log()))
        alert_job.run(unwrap_pages(document_sink.subscribe([schemas.PROFILE_TOPIC])))
    profiles_df = merge_profile_pages(
        get_published_profiles(log_upkeep.compact(document_sink.read()))
    )
    assert_matches_spec(profiles_df.drop("topic"), "profile_build", awkward.folder)
    alerts_df = merge_holder_pages(
        get_published_alerts(log_upkeep.compact(alert_sink.read()))
    ).drop("topic")
    alerts_with_counts_df = alerts_df.withColumn("holder_count", F.size("customer_ids"))
    assert_matches_spec(
        alerts_with_counts_df, "updates_to_alerts_stream", awkward.folder
    )


def test_cutover_publishes_only_profiles_changed_after_restore(
    spark, awkward, tmp_path, crash_after_each_write
):
    harness = StreamHarness(spark, tmp_path, schemas.RECORD_SCHEMA)
    records_df = awkward.update_log()
    job = CutoverStream(spark, *harness.folders, tag_prefix="their.model.")
    for consumer_group in ("profiles", "audit"):
        job.restore(records_df, awkward.commits(), consumer_group)
    assert job.sink.read().isEmpty()
    job.run(harness.deliver(records_df.where("log_offset % 2 = 1")))
    crash_after_each_write(
        lambda: job, harness.deliver(records_df.where("log_offset % 2 = 0"))
    )

    assert_matches_spec(job.result(), "profile_cutover_stream", awkward.folder)
    changed_df = read_updates(records_df).join(
        read_updates(job.unread(records_df)), "record_key", "left_semi"
    )
    assert_results_equal(
        get_published_profiles(job.sink.read()).drop("topic"),
        build_profile_pages(changed_df, schemas.LOG_ORDER),
    )
    assert all(
        payload.startswith('{"$type":"their.model.Customer360"')
        for payload, in collect_sorted_rows(job.sink.read(), "payload")
    )
    assert_results_equal(
        job.quarantine.read(), get_rejected_records(decode_updates(records_df))
    )


def test_single_record_batch_scans_under_ten_percent_of_state(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.RECORD_SCHEMA)
    num_keys = 60_000
    profile_job = ProfileStream(spark, *harness.folders)
    alert_job = ChangelogAlertStream(
        spark, f"{tmp_path}/output", f"{tmp_path}/alert-state"
    )

    def run_and_count_scanned_rows(offsets):
        rows = [
            make_record(
                n,
                f"k{n % num_keys}",
                make_phone_payload(f"c{n % num_keys}", str(n // 2)),
            )
            for n in offsets
        ]
        harness.deliver(make_df(spark, rows, schemas.RECORD_SCHEMA))
        return (
            count_scanned_rows(spark, lambda: profile_job.run(harness.stream)),
            count_scanned_rows(
                spark, lambda: alert_job.run(profile_job.profiles.changelog.follow())
            ),
        )

    assert min(run_and_count_scanned_rows(range(num_keys))) >= num_keys
    assert max(run_and_count_scanned_rows([num_keys + 777])) < num_keys / 10


def test_hard_drop_reason_stops_alert_stream_regardless_of_threshold(
    spark, tmp_path, crash_after_each_write
):
    harness = StreamHarness(spark, tmp_path, schemas.RECORD_SCHEMA)
    payloads = [
        document("A", ("7", 1)),
        "{",
        document("B", ("7", 2)),
        None,
        document("C", ("7", 3)),
    ]
    harness.deliver(
        make_df(
            spark,
            [make_record(n, "k", payload) for n, payload in enumerate(payloads)],
            schemas.RECORD_SCHEMA,
        )
    )
    strict_job = DocumentAlertStream(
        spark, *harness.folders, policy=DropPolicy(100, hard_reasons=("null_value",))
    )
    with pytest.raises(DropRateExceeded) as exc_info:
        strict_job.run(harness.stream)
    assert (
        exc_info.value.topic,
        exc_info.value.partition_id,
        exc_info.value.log_offset,
    ) == ("phones", 0, 3)
    assert collect_sorted_rows(strict_job.result(), "customer_ids") == [(["A", "B"],)]

    crash_after_each_write(
        lambda: DocumentAlertStream(spark, *harness.folders, policy=DropPolicy(100)),
        harness.stream,
    )
    assert collect_sorted_rows(strict_job.alerts.versions(), "customer_ids") == [
        (["A", "B"],),
        (["A", "B", "C"],),
    ]
    assert collect_sorted_rows(
        strict_job.quarantine.read(), "log_offset", "reason"
    ) == [(1, "malformed_json"), (3, "null_value")]


def test_job_stops_mid_batch_on_drop_rate_and_resumes_with_higher_threshold(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, schemas.RECORD_SCHEMA)
    malformed_offsets = {1, 2, 3, 5, 7}
    rows = [
        make_record(
            n,
            "A",
            "{" if n in malformed_offsets else make_phone_payload("A", f"555-{n}"),
        )
        for n in range(10)
    ]
    log_df = make_df(spark, rows, schemas.RECORD_SCHEMA)
    strict_job = ProfileStream(
        spark, *harness.folders, policy=DropPolicy(threshold=0.1)
    )
    strict_job.run(harness.deliver(log_df.where("log_offset <= 3")))
    harness.deliver(log_df.where("log_offset >= 3"))
    for _ in range(2):
        with pytest.raises(
            DropRateExceeded, match="topic=phones, partition=0, offset=7"
        ):
            strict_job.run(harness.stream)
        assert collect_sorted_rows(strict_job.progress(log_df)) == [
            ("phones", 0, 3, 4, 3, 7)
        ]
        assert collect_sorted_rows(strict_job.result(), "contact") == [
            ("555-0",),
            ("555-4",),
            ("555-6",),
        ]

    tolerant_job = ProfileStream(
        spark, *harness.folders, policy=DropPolicy(threshold=1)
    )
    tolerant_job.run(harness.stream)
    assert collect_sorted_rows(tolerant_job.progress(log_df)) == [
        ("phones", 0, 5, 5, 0, None)
    ]
    assert collect_sorted_rows(tolerant_job.quarantine.read()) == [
        ("phones", 0, n, at(n), "malformed_json") for n in sorted(malformed_offsets)
    ]
    assert_results_equal(
        tolerant_job.profiles.pages(),
        build_profile_pages(read_updates(log_df), schemas.LOG_ORDER),
    )


def test_heavy_hitter_estimates_stay_within_error_bound_with_few_counters(
    spark, tmp_path, crash_after_each_write
):
    harness = StreamHarness(spark, tmp_path, schemas.UPDATE_SCHEMA)
    num_counters = 9
    batches = [
        ["early"] * 90 + ["steady"] * 30,
        ["steady"] * 30,
        ["steady"] * 30 + ["late"] * 80,
    ]

    def make_job():
        return HeavyHitterStream(spark, *harness.folders, counters=num_counters)

    for batch_id, keys in enumerate(batches):
        rows = [
            update(0, key, "name", "Ann")
            for key in [*keys, None, *(f"rare-{batch_id}-{n // 2}" for n in range(100))]
        ]
        crash_after_each_write(
            make_job, harness.deliver(make_df(spark, rows, schemas.UPDATE_SCHEMA))
        )
        assert make_job().summary.read().count() <= num_counters + 1

    exact_counts = {"early": 90, "late": 80, "steady": 90}
    total = 560
    heavy_hitters = collect_sorted_rows(make_job().result(least_share=0.04))
    assert [(row[0], row[1], row[3]) for row in heavy_hitters] == [
        ("key", key, total) for key in exact_counts
    ]
    assert all(
        0 <= exact_counts[key] - estimate <= total / (num_counters + 1)
        for _, key, estimate, _ in heavy_hitters
    )


def test_resend_filter_stores_truncated_digests_and_reads_full_length_digests(
    spark, tmp_path, staged_tables
):
    updates = [
        update(seq, "a", "phone", "555-0101", seconds)
        for seq, seconds in ((1, 0), (2, 10), (3, 21))
    ]
    updates_df = make_df(spark, updates, schemas.UPDATE_SCHEMA)
    harness = StreamHarness(spark, tmp_path, updates_df.schema)
    job = ResendFilter(spark, *harness.folders)
    full_digests_df = updates_df.where("seq = 1").select(
        "seq", content_digest().alias("content"), "record_ts"
    )
    Table(spark, job.seen.path).append(full_digests_df)

    job.run(harness.deliver(updates_df))
    assert collect_sorted_rows(job.result(), "seq") == [(3,)]
    assert {len(row.content) for row in job.seen.written_after(1).collect()} == {16}
    assert staged_tables[0].columns == updates_df.columns


def test_replays_multi_file_table_without_shuffle(spark, tmp_path, monkeypatch):
    num_files = 3 * spark.sparkContext.defaultParallelism
    spark.range(0, 30_000, numPartitions=num_files).select(
        F.xxhash64("id").alias("seq")
    ).write.parquet(f"{tmp_path}/rows")
    source_df = spark.read.parquet(f"{tmp_path}/rows")
    with monkeypatch.context() as patch:
        patch.setattr(
            type(source_df),
            "repartition",
            lambda *_: pytest.fail("the rows were shuffled"),
        )
        replay = Replay(source_df, "seq")
        assert list(replay.deliveries()) == [0, 1, 2]
    assert_results_equal(spark.read.parquet(f"{replay._inbox}/*"), source_df)
