"""Tests for the CLI commands, run in-process on small inputs."""

import json

import pytest
from pyspark.sql import functions as F

from custory import schemas
from custory.cli import main
from custory.metrics.system import jvm_dashboard
from custory.operators.log_upkeep import compact
from custory.queries import OUTPUT_DIR_CONF
from custory.sources.tables import Table
from custory.sources.topics import Kafka, StoredLog, from_kafka, to_kafka
from custory.streaming.activity import SessionStream
from custory.streaming.alerts import ChangelogAlertStream
from tests.support import (
    assert_matches_spec,
    assert_results_equal,
    at,
    make_df,
    make_phone_payload,
    make_record,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that replaces {data} with the dataset directory and {out} with a temporary directory."""
    return lambda command, *extra_args: main(
        [
            *(arg.format(data=awkward_dir, out=tmp_path) for arg in command.split()),
            *extra_args,
        ]
    )


def test_query_prints_preview_and_writes_result_and_job_output(
    spark, run, awkward_dir, tmp_path, capsys
):
    with settings(spark, {OUTPUT_DIR_CONF: ""}):
        assert run("query topic_report --data {data} --output {out}") == 0
    assert "partition_count" in capsys.readouterr().out
    assert_matches_spec(
        Table(spark, tmp_path / "result").read(), "topic_report", awkward_dir
    )
    assert list(tmp_path.glob("topics-*/csv/*/*.csv"))


def test_profiles_job_reads_ingest_output(spark, run, tmp_path):
    path_args = "--source {data}/update_requests.parquet --log {out}/log --refused {out}/refused"
    run(f"ingest {path_args} --phone-topic calls --partitions 2")
    run(
        "profiles --source {out}/log --topics calls --output {out}/profiles --quarantine {out}/quarantine"
    )
    assert {
        row[0]
        for row in collect_sorted_rows(
            Table(spark, tmp_path / "log").read(), "partition_id"
        )
    } == {0, 1}
    histories = collect_sorted_rows(
        Table(spark, tmp_path / "profiles").read(), "names", "phones"
    )
    assert histories and all(phones and not names for names, phones in histories)


def test_messages_since_accepts_time_zone_and_rejects_invalid_timestamp(run, capsys):
    command = "messages-since --source {data}/update_log.parquet {data}/profile_log.parquet --topic older --since"
    assert run(command, "2025-03-01 00:00:00 PST") == 0
    stdout = capsys.readouterr().out
    assert "older" in stdout and "names" not in stdout
    assert run(command, "last week") == 2
    assert "is not a time" in capsys.readouterr().err


def test_filtered_dashboard_matches_subset_of_full_dashboard(
    spark, run, awkward, tmp_path
):
    command = "dashboard jvm --source {data}/metric_samples.parquet --output {out} --match instance=a|b.*"
    assert (
        run(
            command,
            "--since",
            "2025-01-01 01:00:15 UTC",
            "--until",
            "2025-01-01 01:03:00 UTC",
        )
        == 0
    )
    matches_filters = F.col("instance").isin("a", "b:1:2") & F.col("tick").between(
        at(3615), at(3780)
    )
    expected_df = jvm_dashboard(awkward.metric_samples()).where(matches_filters)
    assert not expected_df.isEmpty()
    assert_results_equal(Table(spark, tmp_path).read(), expected_df)


def test_profile_and_alert_streams_can_run_separately(
    spark, run, awkward_dir, tmp_path
):
    command = "updates-to-alerts --source {data}/update_log.parquet --output {out} --state {out}/state --only"
    for job in ("alerts", "profiles", "alerts"):
        assert run(command, job) == 0
    alerts_df = ChangelogAlertStream(
        spark, str(tmp_path), f"{tmp_path}/state/alerts"
    ).result()
    assert_matches_spec(alerts_df, "updates_to_alerts_stream", awkward_dir)


def test_streams_stop_under_strict_error_policy_and_resume_when_relaxed(
    spark, run, awkward_dir, tmp_path, capsys
):
    command = "updates-to-alerts --source {data}/update_log.parquet --output {out} --state {out}/state --threshold 100"
    assert run(command, "--hard-reasons", "unknown_type") == 1
    assert "(unknown_type)" in capsys.readouterr().err
    assert run(command) == 0
    alerts_df = ChangelogAlertStream(
        spark, str(tmp_path), f"{tmp_path}/state/alerts"
    ).result()
    assert_matches_spec(alerts_df, "updates_to_alerts_stream", awkward_dir)


def test_streaming_after_backfill_does_not_double_count(
    spark, run, awkward_dir, tmp_path
):
    job_args = "sessions --source {data}/customer_updates.parquet --output {out} --state {out}/state"
    assert run(f"backfill {job_args} --arrival record_ts --parts 2") == 0
    assert run(f"stream {job_args}") == 0
    sessions_df = SessionStream(spark, str(tmp_path), f"{tmp_path}/state").result()
    assert_matches_spec(sessions_df, "edit_sessions_stream", awkward_dir)


def test_guarded_profiles_reports_stop_position_and_rejects_invalid_threshold(
    run, capsys
):
    command = "guarded-profiles --source {data}/update_log.parquet --output {out} --state {out}/state --threshold"
    assert run(command, "0.1") == 1
    assert "Stopped at topic=" in capsys.readouterr().err
    assert run(command, "nan") == 2
    with pytest.raises(SystemExit):
        run(command, "plenty")


def test_services_resume_and_propagate_requests_to_alert_topic(spark, run, tmp_path):
    def process_requests_and_read_alerts(*requests):
        rows = [
            {
                "request_id": n,
                "received_at": at(n),
                "route": "/phone",
                "request_body": json.dumps(make_phone_payload(*payload_args)),
            }
            for n, *payload_args in requests
        ]
        make_df(spark, rows, schemas.REQUEST_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/requests"
        )
        assert (
            run(
                "services --source {out}/requests --output {out}/live --state {out}/state --tag-prefix our."
            )
            == 0
        )
        return collect_sorted_rows(
            compact(StoredLog(spark, f"{tmp_path}/live/alerts/log").read()),
            "record_key",
            "payload",
        )

    assert process_requests_and_read_alerts(
        (1, "B", "555-1"), (2, "A", "(555) 1"), (3, "A", "555-2")
    ) == [("5551", '["B","A"]')]
    assert process_requests_and_read_alerts((3, "A", "555-2"), (4, "C", "5552")) == [
        ("5551", '["B","A"]'),
        ("5552", '["A","C"]'),
    ]
    ingested_rows = collect_sorted_rows(
        StoredLog(spark, f"{tmp_path}/live/ingest/log").read(), "payload"
    )
    assert [json.loads(payload)["$type"] for payload, in ingested_rows] == [
        "our.PhoneUpdated"
    ] * 4


def test_records_map_to_and_from_the_kafka_connector(spark):
    records_df = make_df(
        spark,
        [make_record(offset, "é", f"payload {offset}") for offset in (2, 0, 1)],
        schemas.RECORD_SCHEMA,
    )
    produced_df = to_kafka(records_df, ["log_offset"])
    assert [tuple(row) for row in produced_df.collect()] == [
        ("phones", "é", f"payload {offset}") for offset in range(3)
    ]

    kafka_metadata = {
        "partition": F.lit(3),
        "offset": F.lit(7),
        "timestamp": F.lit(at(5)),
    }
    consumed_df = produced_df.limit(1).withColumns(
        {name: F.col(name).cast("binary") for name in ("key", "value")} | kafka_metadata
    )
    assert collect_sorted_rows(from_kafka(consumed_df)) == [
        ("phones", 3, 7, at(5), "é", "payload 0")
    ]
    assert Kafka(
        spark, "broker.test:9092", {"maxOffsetsPerTrigger": "9"}
    ).reader_options(["names", "phones"]) == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "names,phones",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
