"""Queries that replay a stored table through a streaming job in batches, restarting the job between batches."""

import math
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.operators.quality import TOLERANT_POLICY, DropPolicy
from custory.queries import output_path
from custory.schemas import UPDATE_TOPICS
from custory.sources.dataset import Dataset
from custory.sources.replay import Replay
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
from custory.streaming.consumers import StallStream
from custory.streaming.erasure import ErasureCascade
from custory.streaming.feeds import ProfileFeed, UpdateFeed
from custory.streaming.job import DropRateExceeded, StreamJob, run_concurrently
from custory.streaming.monitoring import DropAlarmStream, RollupStream, TrafficStream
from custory.streaming.profiles import CutoverStream, ProfileStream

PROFILE_GROUP = "profiles"
# In run order: fail only on a null payload, fail only on a burst of invalid records, never fail.
SUCCESSIVE_POLICIES = (
    DropPolicy(math.inf, hard_reasons=("null_value",)),
    TOLERANT_POLICY,
    DropPolicy(math.inf),
)


def _new_job_paths(spark: SparkSession) -> tuple[str, str]:
    return output_path(spark, "output"), output_path(spark, "state")


def _run_backfill(
    job_class: type[StreamJob], df: DataFrame, arrival: str, **options: object
) -> DataFrame:
    job = job_class(df.sparkSession, *_new_job_paths(df.sparkSession), **options)
    job.backfill(Replay(df, arrival))
    return job.result()


def profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's history entries as last published by the profile stream."""
    return _run_backfill(
        ProfileStream, Dataset(spark, data_dir).update_log(), "log_offset"
    )


def guarded_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the profile stream's progress per partition, stopping if the drop rate limit is exceeded."""
    records = Dataset(spark, data_dir).update_log()
    job = ProfileStream(spark, *_new_job_paths(spark), policy=TOLERANT_POLICY)
    with suppress(DropRateExceeded):
        job.backfill(Replay(records, "record_ts"))
    return job.progress(records)


def shared_phone_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert published for each shared phone number."""
    return _run_backfill(
        DocumentAlertStream, Dataset(spark, data_dir).profile_log(), "log_offset"
    )


def updates_to_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared phone numbers by chaining two independent streams: updates to profiles, and profiles to alerts."""
    replay = Replay(Dataset(spark, data_dir).update_log(), "log_offset")
    profile_job = ProfileStream(spark, *_new_job_paths(spark))
    alert_job = ChangelogAlertStream(spark, *_new_job_paths(spark))
    profile_writer = profile_job.writer(replay.stream)
    alert_writer = alert_job.writer(profile_job.profiles.changelog.follow())
    for _ in replay.deliveries():
        # Each alert run reads only what the profile job published before that run started.
        run_concurrently([alert_writer, profile_writer])
    run_concurrently([alert_writer])
    return alert_job.result()


def guarded_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alert stream's progress and totals over three runs that resume under different drop policies."""
    records = Dataset(spark, data_dir).profile_log()
    job_paths = _new_job_paths(spark)
    replay, reports = Replay(records, "record_ts"), []
    for run_no, policy in enumerate(SUCCESSIVE_POLICIES, 1):
        job = DocumentAlertStream(spark, *job_paths, policy=policy)
        with suppress(DropRateExceeded):
            job.backfill(replay)
        run_no_col, *total_cols = (
            F.lit(value).cast("bigint").alias(name)
            for name, value in {"run_no": run_no, **job.totals()}.items()
        )
        reports.append(job.progress(records).select(run_no_col, "*", *total_cols))
    return reduce(DataFrame.union, reports)


def profile_cutover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histories of profiles that change after cutover from the existing profile application."""
    dataset = Dataset(spark, data_dir)
    job = CutoverStream(spark, *_new_job_paths(spark))
    job.restore(dataset.update_log(), dataset.commits(), PROFILE_GROUP)
    job.backfill(Replay(job.unread(dataset.update_log()), "log_offset"))
    return job.result()


def erasure_cascade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holders of phone numbers that remain shared after all deletion requests have been propagated."""
    return _run_backfill(
        ErasureCascade, Dataset(spark, data_dir).update_log(), "log_offset"
    )


def consumer_stalls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a consumer group repeatedly committed the same offset despite pending records."""
    dataset = Dataset(spark, data_dir)
    return _run_backfill(
        StallStream, dataset.commits(), "commit_id", read_log=dataset.all_logs
    )


def update_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three raw update topics into one typed feed."""
    return _run_backfill(
        UpdateFeed,
        Dataset(spark, data_dir).update_log(),
        "record_ts",
        topics=UPDATE_TOPICS.values(),
    )


def profile_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the profile changelog to maintain the latest profile for each customer."""
    return _run_backfill(
        ProfileFeed, Dataset(spark, data_dir).profile_log(), "record_ts"
    )


def resend_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates that a sender retried after a timeout."""
    deduplicated = _run_backfill(
        ResendFilter, Dataset(spark, data_dir).updates(), "seq"
    )
    return deduplicated.select("seq", "record_key", "kind", "record_ts")


def current_shared_phones_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers currently shared by multiple customers."""
    return _run_backfill(
        CurrentSharingStream, Dataset(spark, data_dir).updates(), "seq"
    )


def paired_contact_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone updates that closely follow an email update, a common sign of account takeover."""
    return _run_backfill(PairedChangeStream, Dataset(spark, data_dir).updates(), "seq")


def edit_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's updates into sessions."""
    return _run_backfill(SessionStream, Dataset(spark, data_dir).updates(), "seq")


def heavy_hitters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and phone numbers frequent enough to produce oversized profiles and holder lists."""
    return _run_backfill(HeavyHitterStream, Dataset(spark, data_dir).updates(), "seq")


def log_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume and error metrics for the update topics."""
    return _run_backfill(
        TrafficStream, Dataset(spark, data_dir).update_log(), "record_ts"
    )


def metric_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric series into one-minute windows."""
    return _run_backfill(RollupStream, Dataset(spark, data_dir).metric_samples(), "ts")


def drop_rate_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a task dropped more than 0.1 records per second."""
    return _run_backfill(
        DropAlarmStream, Dataset(spark, data_dir).metric_samples(), "ts"
    )
