"""Jobs that export, split and maintain logs. Each writes a new table and does not modify its source."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.jobs.profiles import quarantine_faults
from custory.operators import log_upkeep
from custory.operators.decode import decode_profiles
from custory.operators.encode import encode_profile_payload, encode_update_payload
from custory.operators.events import filter_valid
from custory.operators.log_stats import format_settings, summarize_topics
from custory.operators.quality import get_rejected_records
from custory.plans.staging import stage
from custory.schemas import (
    PROFILE_TAG_PREFIX,
    RECORD_SCHEMA,
    RECORD_ID_COLUMNS,
    UPDATE_TAG_PREFIX,
)
from custory.sources.tables import Table
from custory.sources.topics import StoredLog

# Follow RFC 4180: escape embedded quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_updates(
    updates: DataFrame, output_path: str, tag_prefix: str = UPDATE_TAG_PREFIX
) -> DataFrame:
    """Write typed updates as type-tagged JSON records, partitioned by topic, and return the written table."""
    records = updates.distinct().select(
        "seq", "topic", "record_key", encode_update_payload(tag_prefix).alias("payload")
    )
    written = Table(updates.sparkSession, output_path).publish(
        records, partition_by="topic"
    )
    # Empty partition values are read back as null. Topics are never null, so restore the empty string.
    return written.fillna({"topic": ""})


def rewrite_profiles(
    records: DataFrame,
    output_path: str,
    quarantine_path: str,
    tag_prefix: str = PROFILE_TAG_PREFIX,
) -> DataFrame:
    """Write the profile changelog in canonical form, preserving offsets, and return the written table."""
    canonical = decode_profiles(records).withColumn(
        "payload", encode_profile_payload(tag_prefix)
    )
    valid_records = quarantine_faults(
        canonical.select(*records.columns, "reason"), quarantine_path
    )
    return Table(records.sparkSession, output_path, RECORD_SCHEMA).publish(
        valid_records.distinct()
    )


def quarantine_invalid_records(
    decoded_logs: Mapping[str, DataFrame], output_path: str, quarantine_path: str
) -> DataFrame:
    """Write each log's valid records under `output_path` and all rejects to `quarantine_path`. Return the rejects."""
    rejected_dfs = []
    for log_name, decoded in decoded_logs.items():
        staged = stage(decoded)
        Table(staged.sparkSession, f"{output_path}/{log_name}").publish(
            filter_valid(staged).distinct()
        )
        rejected_dfs.append(
            get_rejected_records(staged).select(
                F.lit(log_name).alias("source_table"), "*"
            )
        )
    return Table(rejected_dfs[0].sparkSession, quarantine_path).publish(
        reduce(DataFrame.union, rejected_dfs)
    )


def write_topic_report(
    partitions: DataFrame, settings: DataFrame, output_path: str
) -> DataFrame:
    """Write each topic's partition count and selected settings to `output_path`/csv and `output_path`/json."""
    spark = partitions.sparkSession
    summary = stage(summarize_topics(partitions, settings))
    report = summary.withColumn("configs", format_settings("configs"))
    header = ("topic", "partitions", "configs")
    Table(spark, f"{output_path}/csv").export(
        report.toDF(*header).write.options(**CSV_OPTIONS).csv
    )
    Table(spark, f"{output_path}/json").export(summary.toDF(*header).write.json)
    return report


def compact_log(records: DataFrame, output_path: str) -> DataFrame:
    """Write the latest record for each non-deleted key, and return the result with its `superseded` counts."""
    return Table(records.sparkSession, output_path).publish(log_upkeep.compact(records))


def repartition_log(
    records: DataFrame, output_path: str, num_partitions: int
) -> DataFrame:
    """Write the log with `num_partitions` per topic, using the producer partitioner. Return old and new positions."""
    repartitioned = StoredLog(records.sparkSession, output_path, num_partitions).refill(
        records
    )
    new_position = F.col("partition_id").alias("new_partition"), F.col(
        "log_offset"
    ).alias("new_offset")
    return repartitioned.select(
        "topic", "origin.partition_id", "origin.log_offset", "record_key", *new_position
    )


def apply_retention(
    records: DataFrame, settings: DataFrame, now: datetime, output_path: str
) -> DataFrame:
    """Write the log without records expired as of `now`. Return each partition's new start offset and counts."""
    start_offsets = stage(log_upkeep.compute_retention_offsets(records, settings, now))
    is_expired = F.col("is_expired")
    Table(records.sparkSession, output_path, RECORD_SCHEMA).publish(
        log_upkeep.drop_expired_records(records, start_offsets)
    )
    return (
        log_upkeep.with_expiry(records.select(*RECORD_ID_COLUMNS), start_offsets)
        .distinct()
        .groupBy(start_offsets.columns)
        .agg(
            F.count_if(is_expired).alias("expired_count"),
            F.count_if(~is_expired).alias("kept_count"),
        )
    )


def erase_customers(records: DataFrame, output_path: str) -> DataFrame:
    """Write the log with erasure requests applied. Return removed and kept counts per requesting customer."""
    requests = stage(log_upkeep.get_erasure_requests(records))
    is_erased = F.col("is_erased")
    Table(records.sparkSession, output_path, RECORD_SCHEMA).publish(
        log_upkeep.drop_erased_records(records, requests)
    )
    # The counts only depend on whether the payload is null, so discard its content.
    stripped_records = records.withColumn(
        "payload", F.when(F.col("payload").isNotNull(), "")
    )
    removed_count = F.count_if(is_erased)
    return (
        log_upkeep.with_erasure(stripped_records, requests)
        .dropna(subset="erased_until")
        .distinct()
        .groupBy(requests.columns)
        .agg(
            removed_count.alias("removed_count"),
            (F.count("payload") - removed_count).alias("kept_count"),
        )
    )
