"""Statistics on topics and their stored logs, computed without decoding payloads."""

from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custory.functions.instants import from_micros, instant
from custory.operators.events import drop_null_keys
from custory.plans.ordered import OrderedGroups, previous
from custory.schemas import PARTITION_KEY, RECORD_ID_COLUMNS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"


def payload_bytes() -> Column:
    return F.coalesce(F.octet_length("payload"), F.lit(0))


def summarize_topics(partitions: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the partition count and a map of non-default settings, sorted by name, for each topic with partitions."""
    partition_counts = partitions.groupBy("topic").agg(
        F.count_distinct("partition_id").alias("partition_count")
    )
    overrides = (
        settings.where(~F.col("is_default"))
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_set(F.struct("setting", "setting_value"))).alias(
                "entries"
            )
        )
    )
    return partition_counts.join(overrides, "topic", "left").select(
        "topic",
        "partition_count",
        F.map_from_entries(F.coalesce("entries", F.array())).alias("configs"),
    )


def format_settings(configs: Column | str) -> Column:
    """Format a settings map as ``name=value,...``, rendering null values as empty strings."""
    values = F.transform(
        F.map_values(configs), lambda value: F.coalesce(value, F.lit(""))
    )
    pairs = F.zip_with(
        F.map_keys(configs),
        values,
        lambda name, value: F.concat(name, F.lit("="), value),
    )
    return F.array_join(pairs, ",")


def parse_time(spark: SparkSession, text: str) -> datetime:
    """Read a time such as '2025-03-01 00:00:00 UTC'. The zone may be a name, an abbreviation or an offset."""
    try:
        micros = (
            spark.range(1)
            .select(F.unix_micros(F.try_to_timestamp(F.lit(text), F.lit(TIME_FORMAT))))
            .first()[0]
        )
    except PySparkException:
        micros = None
    if micros is None:
        raise ValueError(f"{text!r} is not a time of the form '{TIME_FORMAT}'")
    return from_micros(micros)


def get_partition_offsets(
    records: DataFrame, since: datetime, partitions: DataFrame | None = None
) -> DataFrame:
    """Return each partition's lowest offset timestamped at or after `since` (-1 if none) and its log end offset.

    The log end offset is the next offset to be written. Pass `partitions` to include empty partitions.
    """
    offsets = records.select(*RECORD_ID_COLUMNS, "record_ts")
    if partitions is not None:
        offsets = offsets.unionByName(
            partitions.select(*PARTITION_KEY), allowMissingColumns=True
        )
    return _get_offset_ranges(offsets, since).fillna(
        {"start_offset": -1, "end_offset": 0}
    )


def messages_since(records: DataFrame, since: datetime) -> DataFrame:
    """Count the offsets written to each topic since the given time.

    The count includes offset gaps and any records after the start offset that have older timestamps.
    """
    message_count = F.coalesce(
        F.sum(F.col("end_offset") - F.col("start_offset")), F.lit(0)
    )
    return (
        _get_offset_ranges(records, since)
        .groupBy("topic")
        .agg(message_count.alias("messages"))
    )


def _get_offset_ranges(records: DataFrame, since: datetime) -> DataFrame:
    start_offset = F.min(
        F.when(F.col("record_ts") >= instant(since), F.col("log_offset"))
    )
    return records.groupBy(*PARTITION_KEY).agg(
        start_offset.alias("start_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
    )


def offset_audit(records: DataFrame) -> DataFrame:
    """Report offset gaps and duplicate deliveries for each partition."""
    offsets = records.select(*RECORD_ID_COLUMNS)
    with_previous = (
        OrderedGroups.of(offsets, PARTITION_KEY, ["log_offset"])
        .distinct()
        .annotate(before=previous("log_offset"))
    )
    gap_width = F.coalesce(F.col("log_offset") - F.col("before") - 1, F.lit(0))
    gap_histogram = (
        with_previous.rows()
        .groupBy(*PARTITION_KEY, gap_width.alias("width"))
        .agg(
            F.count("*").alias("records"), (F.min("before") + 1).alias("first_missing")
        )
    )
    is_gap = F.col("width") > 0
    gap_stats = gap_histogram.groupBy(*PARTITION_KEY).agg(
        F.sum("records").alias("record_count"),
        F.sum(F.when(is_gap, F.col("records")).otherwise(0)).alias("gap_count"),
        F.sum(F.col("width") * F.col("records")).alias("missing_offsets"),
        F.max("width").alias("widest_gap"),
        F.max_by(F.when(is_gap, F.col("first_missing")), "width").alias(
            "widest_gap_start"
        ),
    )
    offset_stats = offsets.groupBy(*PARTITION_KEY).agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.count("*").alias("delivered"),
    )
    return offset_stats.join(gap_stats, list(PARTITION_KEY)).select(
        *PARTITION_KEY,
        "first_offset",
        "last_offset",
        "record_count",
        (F.col("delivered") - F.col("record_count")).alias("extra_copies"),
        "gap_count",
        "missing_offsets",
        "widest_gap",
        "widest_gap_start",
    )


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Report the distribution of records and bytes across each topic's partitions, with each partition's top key."""
    key_stats = (
        records.select(*RECORD_ID_COLUMNS, "record_key", payload_bytes().alias("bytes"))
        .distinct()
        .groupBy(*PARTITION_KEY, "record_key")
        .agg(F.count("*").alias("records"), F.sum("bytes").alias("bytes"))
    )
    has_key = F.col("record_key").isNotNull()
    partition_stats = key_stats.groupBy(*PARTITION_KEY).agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.count("record_key").alias("key_count"),
        F.min_by(
            "record_key", F.when(has_key, F.struct(-F.col("records"), "record_key"))
        ).alias("top_key"),
        F.max(F.when(has_key, F.col("records")).otherwise(0)).alias("top_key_records"),
    )
    topic_share = F.col("record_count") / F.sum("record_count").over(
        Window.partitionBy("topic")
    )
    return partition_stats.withColumn("topic_share", topic_share).select(
        *PARTITION_KEY,
        "record_count",
        "topic_share",
        "payload_bytes",
        "key_count",
        "top_key",
        "top_key_records",
    )


def find_multi_partition_keys(records: DataFrame) -> DataFrame:
    """Find keys whose records span multiple partition IDs, which breaks per-key ordering."""
    key_partition_stats = (
        drop_null_keys(records)
        .select(*RECORD_ID_COLUMNS, "record_key", "record_ts")
        .distinct()
        .groupBy("record_key", "partition_id")
        .agg(
            F.count("*").alias("records"),
            F.collect_set("topic").alias("topics"),
            F.min("record_ts").alias("first_at"),
        )
    )
    count_desc_window = Window.partitionBy("record_key").orderBy(
        F.desc("records"), "partition_id"
    )
    is_misrouted = F.col("partition_id") != F.col("home_partition")
    misrouted_topics = F.array_distinct(
        F.flatten(F.collect_list(F.when(is_misrouted, F.col("topics"))))
    )
    return (
        key_partition_stats.withColumn(
            "home_partition", F.first("partition_id").over(count_desc_window)
        )
        .groupBy("record_key")
        .agg(
            F.sort_array(F.collect_list("partition_id")).alias("partition_ids"),
            F.min("home_partition").alias("home_partition"),
            F.sum(F.when(is_misrouted, F.col("records"))).alias("stray_records"),
            F.sort_array(misrouted_topics).alias("stray_topics"),
            F.min(F.when(is_misrouted, F.col("first_at"))).alias("first_stray_at"),
        )
        .where(F.col("stray_records") > 0)
    )
