"""Raw log queries: decoding, encoding, data quality, administration and maintenance."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from custory.jobs import logs
from custory.jobs.profiles import write_alerts_with_metrics
from custory.operators import log_stats, quality, timeline
from custory.operators.decode import decode_profiles, decode_updates
from custory.plans.staging import stage
from custory.queries import output_path
from custory.sources.dataset import Dataset

COUNT_START = datetime(2025, 3, 1, tzinfo=UTC)
REPLAY_START = datetime(2025, 3, 31, 12, tzinfo=UTC)
RETENTION_TIME = datetime(2025, 4, 1, tzinfo=UTC)
TARGET_PARTITIONS = 12


def decode_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the update log into typed rows, with a rejection reason for each invalid record."""
    return decode_updates(
        Dataset(spark, data_dir).update_log().drop("record_ts")
    ).distinct()


def encode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export typed updates as type-tagged JSON records."""
    return logs.export_updates(
        Dataset(spark, data_dir).updates(), output_path(spark, "records")
    )


def encode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the profile changelog in the canonical wire format."""
    records = Dataset(spark, data_dir).profile_log()
    output_dir = output_path(spark, "changelog")
    return logs.rewrite_profiles(
        records, f"{output_dir}/records", f"{output_dir}/quarantine"
    ).drop("record_ts")


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location and reason of decode failures in both raw logs, excluding personal data."""
    dataset = Dataset(spark, data_dir)
    output_dir = output_path(spark, "split")
    decoded_logs = {
        "update_log": decode_updates(dataset.update_log()),
        "profile_log": decode_profiles(dataset.profile_log()),
    }
    return logs.quarantine_invalid_records(
        decoded_logs, f"{output_dir}/valid", f"{output_dir}/quarantine"
    )


def drop_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether a job may continue after each rejected record under the tolerant and default policies."""
    rejected_records = stage(
        quality.get_rejected_records(
            decode_updates(Dataset(spark, data_dir).update_log())
        )
    )
    decisions = quality.drop_rate_gate(rejected_records, quality.TOLERANT_POLICY)
    return decisions.withColumn("default_decision", quality.DropPolicy().decision())


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and null keys at each pipeline stage, from raw records to alerts."""
    return write_alerts_with_metrics(
        Dataset(spark, data_dir).update_log(), output_path(spark, "alerts")
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON fields and value types observed in update payloads."""
    return quality.count_field_types(Dataset(spark, data_dir).update_log())


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition count and non-default settings."""
    dataset = Dataset(spark, data_dir)
    return logs.write_topic_report(
        dataset.topic_partitions(),
        dataset.topic_settings(),
        output_path(spark, "topics"),
    )


def messages_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic since 1 March 2025 using offset differences."""
    return log_stats.messages_since(Dataset(spark, data_dir).all_logs(), COUNT_START)


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's replay offset for noon on 31 March 2025 and its log end offset."""
    dataset = Dataset(spark, data_dir)
    return log_stats.get_partition_offsets(
        dataset.all_logs(), REPLAY_START, dataset.topic_partitions()
    )


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and duplicate deliveries in each partition of the update log."""
    return log_stats.offset_audit(Dataset(spark, data_dir).update_log())


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew by record count and bytes."""
    return log_stats.compute_partition_skew(Dataset(spark, data_dir).update_log())


def key_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose records span multiple partition IDs."""
    return log_stats.find_multi_partition_keys(Dataset(spark, data_dir).update_log())


def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and lateness of out-of-order updates."""
    return timeline.update_lateness(Dataset(spark, data_dir).updates())


def profile_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the profile changelog to the latest record per key, applying tombstones."""
    return logs.compact_log(
        Dataset(spark, data_dir).profile_log(), output_path(spark, "compacted")
    )


def log_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the update log into twelve partitions per topic and return each record's new position."""
    return logs.repartition_log(
        Dataset(spark, data_dir).update_log(),
        output_path(spark, "log"),
        TARGET_PARTITIONS,
    )


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each topic's retention setting to the update log as of 1 April 2025 and report what expires."""
    dataset = Dataset(spark, data_dir)
    output_dir = output_path(spark, "kept")
    return logs.apply_retention(
        dataset.update_log(), dataset.topic_settings(), RETENTION_TIME, output_dir
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletion requests to the update log and report what each one removes."""
    return logs.erase_customers(
        Dataset(spark, data_dir).update_log(), output_path(spark, "erased")
    )
