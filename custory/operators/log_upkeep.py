"""Compaction, retention and erasure for stored logs. Offsets are always preserved."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import MICROS_PER_MILLI, to_micros
from custory.operators.events import drop_null_keys
from custory.plans.skew import find_hot_keys
from custory.schemas import PARTITION_KEY, RECORD_ID_COLUMNS

RETENTION_SETTING = "retention.ms"


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per key and partition, unless it is a tombstone, and count the records it `superseded`."""
    compaction_key = ["record_key", *PARTITION_KEY]
    latest = F.max_by(F.struct("log_offset", "record_ts", "payload"), "log_offset")
    # Count in a separate aggregation to keep superseded payloads out of the deduplication shuffle.
    latest_records = (
        drop_null_keys(records)
        .groupBy(*compaction_key)
        .agg(latest.alias("last"))
        .where(F.col("last.payload").isNotNull())
    )
    counts = (
        drop_null_keys(records)
        .groupBy(*compaction_key)
        .agg((F.count_distinct("log_offset") - 1).alias("superseded"))
    )
    return latest_records.join(counts, compaction_key).select(
        *PARTITION_KEY, "record_key", "last.*", "superseded"
    )


def compute_retention_offsets(
    records: DataFrame, settings: DataFrame, now: datetime
) -> DataFrame:
    """Return, per partition, the topic's `retention_ms` and the `start_offset` below which records have expired.

    Only a prefix of a partition expires: an old record that follows an unexpired one is retained. A retention value
    that is not a plain number of milliseconds, such as -1, means unlimited retention.
    """
    retention_settings = settings.where(
        (F.col("setting") == RETENTION_SETTING)
        & F.col("setting_value").rlike(r"\A[0-9]{1,15}\z")
    ).select("topic", F.col("setting_value").try_cast("bigint").alias("retention_ms"))
    age_micros = to_micros(now) - F.unix_micros("record_ts")
    is_within_retention = F.col("retention_ms").isNull() | (
        age_micros <= F.col("retention_ms") * MICROS_PER_MILLI
    )
    start_offset = F.coalesce(
        F.min(F.when(is_within_retention, F.col("log_offset"))), F.max("log_offset") + 1
    )
    offsets = records.select(*RECORD_ID_COLUMNS, "record_ts")
    with_retention = find_hot_keys(offsets, ["topic"]).join(
        offsets.distinct(), retention_settings, "left"
    )
    return with_retention.groupBy(*PARTITION_KEY, "retention_ms").agg(
        start_offset.alias("start_offset")
    )


def with_expiry(records: DataFrame, retention_offsets: DataFrame) -> DataFrame:
    """Add the columns from `compute_retention_offsets` and an `is_expired` flag to each record."""
    joined = find_hot_keys(records, PARTITION_KEY).join(records, retention_offsets)
    return joined.withColumn("is_expired", F.col("log_offset") < F.col("start_offset"))


def drop_expired_records(records: DataFrame, retention_offsets: DataFrame) -> DataFrame:
    """Drop expired and duplicate records. Deduplication runs last so that it does not shuffle expired payloads."""
    return (
        with_expiry(records, retention_offsets)
        .where(~F.col("is_expired"))
        .select(records.columns)
        .distinct()
    )


def get_erasure_requests(records: DataFrame) -> DataFrame:
    """Return each key's `erased_until`: the timestamp of its latest erasure request (a null-payload tombstone)."""
    tombstones = drop_null_keys(records).where(F.col("payload").isNull())
    return tombstones.groupBy("record_key").agg(
        F.max("record_ts").alias("erased_until")
    )


def with_erasure(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the key's `erased_until` and an `is_erased` flag to each record.

    A request covers all of the key's data up to and including its timestamp, across all topics. The tombstones
    themselves are retained so that late-arriving data can still be erased.
    """
    joined = find_hot_keys(records, ["record_key"]).join(records, requests, "left")
    is_covered = F.coalesce(F.col("record_ts") <= F.col("erased_until"), F.lit(False))
    return joined.withColumn("is_erased", F.col("payload").isNotNull() & is_covered)


def drop_erased_records(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Drop erased and duplicate records. Deduplication runs last so that it does not shuffle erased payloads."""
    return (
        with_erasure(records, requests)
        .where(~F.col("is_erased"))
        .select(records.columns)
        .distinct()
    )
