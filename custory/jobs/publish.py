"""Publish profiles and alerts to their topics, and read back complete values.

A single-page value is sent as one plain message under its key. Brokers limit message size, so each page of a larger
value is wrapped in an envelope, which prevents consumers from mistaking it for the complete value:

    {"$type":"Page","key":...,"version":...,"pageNo":2,"pageCount":4,"content":"<the page's JSON>"}

Each page has its own message key, so log compaction retains all pages. The first page uses the original key and is
sent last: it supersedes, and is superseded by, plain messages with that key.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.picks import position
from custory.operators.documents import read_profiles
from custory.operators.encode import encode_profile_payload
from custory.operators.events import drop_null_keys
from custory.plans.staging import select_without_inlining, stage
from custory.schemas import ALERT_TOPIC, LOG_ORDER, PROFILE_TAG_PREFIX, PROFILE_TOPIC
from custory.sources.topics import Transport

PAGE_TAG = "Page"

_PAGE_KEY_SEPARATOR = "\x00page-"
_ENVELOPE_SCHEMA = (
    "key string, version string, pageNo bigint, pageCount bigint, content string"
)
_VERSION_KEY_COLUMNS = ["topic", "record_key", "version", "page_count"]


def write_profiles(
    pages: DataFrame,
    sink: Transport,
    timestamp: Column,
    topic: str = PROFILE_TOPIC,
    batch_id: str | None = None,
    tag_prefix: str = PROFILE_TAG_PREFIX,
) -> None:
    """Publish all pages of the given profiles as documents, keyed by record key."""
    _send_pages(
        pages.withColumn("payload", encode_profile_payload(tag_prefix)),
        sink,
        timestamp,
        topic,
        batch_id,
    )


def write_alerts(
    pages: DataFrame,
    sink: Transport,
    timestamp: Column,
    topic: str = ALERT_TOPIC,
    batch_id: str | None = None,
) -> None:
    """Publish all holder pages of the given phone numbers as JSON arrays of customer ids, keyed by phone digits."""
    messages = pages.withColumns(
        {"record_key": F.col("phone"), "payload": F.to_json("customer_ids")}
    )
    _send_pages(messages, sink, timestamp, topic, batch_id)


def get_published_profiles(records: DataFrame) -> DataFrame:
    """Return the pages of the latest complete profile per key. Combine them with `merge_profile_pages`."""
    return read_profiles(get_latest_complete_pages(records))


def get_published_alerts(records: DataFrame) -> DataFrame:
    """Return the pages of the latest complete holder list per phone number. Combine them with `merge_holder_pages`."""
    customer_ids = F.from_json("payload", "array<string>").alias("customer_ids")
    return get_latest_complete_pages(records).select(
        "topic",
        F.col("record_key").alias("phone"),
        "page_no",
        "page_count",
        customer_ids,
    )


def unwrap_pages(records: DataFrame) -> DataFrame:
    """Extract the key and payload from each record's envelope, if any, and add `version`, `page_no` and `page_count`.

    This is sufficient for consumers that process entries independently, such as the phone check. Supports streaming.
    """
    is_envelope = F.col("payload").startswith(f'{{"$type":"{PAGE_TAG}"')
    parsed = select_without_inlining(
        records,
        records.columns,
        envelope=F.when(is_envelope, F.from_json("payload", _ENVELOPE_SCHEMA)),
    )
    columns = {
        "record_key": F.coalesce("envelope.key", "record_key"),
        "payload": F.coalesce("envelope.content", "payload"),
        "version": F.col("envelope.version"),
        "page_no": F.coalesce("envelope.pageNo", F.lit(1)),
        "page_count": F.coalesce("envelope.pageCount", F.lit(1)),
    }
    return parsed.withColumns(columns).drop("envelope")


def get_latest_complete_pages(records: DataFrame) -> DataFrame:
    """Return (topic, record_key, page_no, page_count, payload) for each key's latest value with no missing pages.

    Keys whose latest message is a tombstone (null payload) are omitted.
    """
    unwrapped = stage(unwrap_pages(drop_null_keys(records)))
    multi_page = unwrapped.where(F.col("page_count") > 1)
    received_counts = multi_page.groupBy(_VERSION_KEY_COLUMNS).agg(
        F.count_distinct("page_no").alias("arrived")
    )
    complete_versions = received_counts.where(F.col("arrived") == F.col("page_count"))
    first_pages = multi_page.where(F.col("page_no") == 1).join(
        complete_versions, _VERSION_KEY_COLUMNS, "left_semi"
    )
    latest = (
        first_pages.unionByName(unwrapped.where(F.col("page_count") == 1))
        .groupBy("topic", "record_key")
        .agg(F.max_by(F.struct(*unwrapped.columns), position(LOG_ORDER)).alias("head"))
        .select("head.*")
    )
    remaining_pages = (
        multi_page.where(F.col("page_no") > 1)
        .join(latest, _VERSION_KEY_COLUMNS, "left_semi")
        .dropDuplicates([*_VERSION_KEY_COLUMNS, "page_no"])
    )
    pages = latest.dropna(subset="payload").unionByName(remaining_pages)
    return stage(
        pages.select("topic", "record_key", "page_no", "page_count", "payload")
    )


def _send_pages(
    pages: DataFrame,
    sink: Transport,
    timestamp: Column,
    topic: str,
    batch_id: str | None,
) -> None:
    key = F.col("record_key")
    page_no = F.col("page_no")
    fields = F.struct(
        F.lit(PAGE_TAG),
        key,
        F.lit(batch_id or uuid.uuid4().hex),
        page_no,
        "page_count",
        "payload",
    )
    envelope = F.to_json(fields.cast(f"struct<`$type` string, {_ENVELOPE_SCHEMA}>"))
    records = pages.select(
        F.lit(topic).alias("topic"),
        F.when(page_no > 1, F.concat_ws(_PAGE_KEY_SEPARATOR, key, page_no))
        .otherwise(key)
        .alias("record_key"),
        (page_no == 1).alias("is_head"),
        timestamp.alias("record_ts"),
        F.when(F.col("page_count") > 1, envelope)
        .otherwise(F.col("payload"))
        .alias("payload"),
    )
    sink.send(stage(records), ["is_head", "record_key"], batch_id)
