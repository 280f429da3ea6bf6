"""Analytical jobs that also persist an auxiliary output: a mapping, a sketch or an error report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import instant
from custory.metrics import applications
from custory.operators import identity, sketches
from custory.operators.events import extract_phone_digits, has_phone_number
from custory.plans.staging import stage
from custory.sources.tables import Table


def merge_duplicate_accounts(updates_df: DataFrame, output_path: str) -> DataFrame:
    """Write the master key mapping to `output_path`/master_keys and the golden records to `output_path`/records."""
    master_keys_df = Table(
        updates_df.sparkSession, f"{output_path}/master_keys"
    ).publish(identity.master_keys(updates_df))
    return Table(updates_df.sparkSession, f"{output_path}/records").publish(
        identity.golden_records(updates_df, master_keys_df)
    )


def estimate_active_customers(updates_df: DataFrame, output_path: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily, weekly and monthly active customers."""
    daily_sketches_df = Table(updates_df.sparkSession, output_path).publish(
        sketches.build_daily_key_sketches(updates_df)
    )
    return sketches.estimate_trailing_active_keys(daily_sketches_df)


def screen_new_phones(
    updates_df: DataFrame, since: datetime, output_path: str
) -> DataFrame:
    """Write a Bloom filter of phone numbers seen before `since`, and probe it with those seen at or after `since`."""
    phones_df = updates_df.where(has_phone_number()).select(
        extract_phone_digits().alias("phone"), "seq", "record_ts"
    )
    is_new = F.col("record_ts") >= instant(since)
    bloom_filter_df = Table(updates_df.sparkSession, output_path).publish(
        sketches.build_phone_bloom_filter(phones_df.where(~is_new))
    )
    incoming_df = (
        phones_df.where(is_new)
        .groupBy("phone")
        .agg(F.count_distinct("seq").alias("update_count"))
    )
    return sketches.probe_phone_bloom_filter(incoming_df, bloom_filter_df)


def label_thread_counters(samples_df: DataFrame, errors_path: str) -> DataFrame:
    """Return thread counters labeled with their application, and write ambiguously matched ticks to `errors_path`."""
    instance_apps_df = stage(applications.get_instance_applications(samples_df))
    ambiguous_df = instance_apps_df.where(F.col("partners") > 1).select(
        "cluster_id", "instance", "tick", "partners"
    )
    Table(samples_df.sparkSession, errors_path).publish(ambiguous_df)
    return applications.thread_counters_by_application(samples_df, instance_apps_df)
