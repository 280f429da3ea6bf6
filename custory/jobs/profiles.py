"""Batch jobs that build profiles and shared-contact alerts from requests or raw records."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.jobs.ingest import ingest_requests
from custory.operators import holders
from custory.operators.decode import decode_profiles, decode_updates
from custory.operators.events import mask_elements_by_kind, subscribe, filter_valid
from custory.operators.profiles import (
    ATTRIBUTE_COLUMNS,
    first_customer_id,
    build_profile_pages,
)
from custory.operators.quality import observe_stage, get_rejected_records
from custory.plans.skew import lookup
from custory.plans.staging import scratch_scope, stage
from custory.schemas import LOG_ORDER, REJECT_SCHEMA, UPDATE_TAG_PREFIX, UPDATE_TOPICS
from custory.sources.tables import Table
from custory.stores.holder_index import HolderIndex


def quarantine_faults(decoded: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the position and reason of each invalid record to `quarantine_path`. Return the staged valid records."""
    staged = stage(decoded)
    Table(decoded.sparkSession, quarantine_path, REJECT_SCHEMA).publish(
        get_rejected_records(staged)
    )
    return filter_valid(staged)


def build_profiles(
    records: DataFrame,
    output_path: str,
    quarantine_path: str,
    topics: Iterable[str] | None = None,
) -> DataFrame:
    """Build customer profiles from the raw update topics, write their pages and return the written table."""
    with scratch_scope(records.sparkSession):
        decoded = mask_elements_by_kind(decode_updates(subscribe(records, topics)))
        projected = decoded.select(
            *LOG_ORDER,
            "record_ts",
            "record_key",
            "reason",
            "kind",
            "customer_id",
            *ATTRIBUTE_COLUMNS,
        )
        updates = quarantine_faults(projected, quarantine_path)
        return Table(records.sparkSession, output_path).publish(
            build_profile_pages(updates, LOG_ORDER)
        )


def alert_shared_phones(
    records: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return holder pages for phone numbers shared by multiple customers in raw profile documents."""
    with scratch_scope(records.sparkSession):
        profiles = quarantine_faults(
            decode_profiles(records).drop("current_name", "names", "emails"),
            quarantine_path,
        )
        return Table(records.sparkSession, output_path).publish(
            holders.duplicate_phones(profiles)
        )


def alert_shared_emails(updates: DataFrame, output_path: str) -> DataFrame:
    """Write and return holder pages for email addresses shared by multiple customers."""
    with scratch_scope(updates.sparkSession):
        return Table(updates.sparkSession, output_path).publish(
            holders.find_duplicate_emails(updates)
        )


def index_phone_holders(
    updates: DataFrame, output_path: str, state_path: str, load_id: str
) -> HolderIndex:
    """Merge a batch of typed updates, identified by `load_id`, into the index of all phone numbers and holders."""
    index = HolderIndex(updates.sparkSession, output_path, state_path)
    with scratch_scope(updates.sparkSession):
        index.merge(updates, holders.phone_entries(updates), load_id)
    return index


def requests_to_alerts(
    requests: DataFrame,
    output_path: str,
    topics: Mapping[str, str] = UPDATE_TOPICS,
    partitions: int = 4,
    tag_prefix: str = UPDATE_TAG_PREFIX,
) -> DataFrame:
    """Ingest requests, build profiles and generate phone alerts. Each stage reads the previous stage's table.

    Writes the log, refused, profiles, quarantine and alerts tables under `output_path` and returns the alert pages.
    """
    spark = requests.sparkSession
    ingest_requests(
        requests,
        f"{output_path}/log",
        f"{output_path}/refused",
        topics,
        partitions,
        tag_prefix,
    )
    profiles = build_profiles(
        Table(spark, f"{output_path}/log").read(),
        f"{output_path}/profiles",
        f"{output_path}/quarantine",
    )
    with scratch_scope(spark):
        return Table(spark, f"{output_path}/alerts").publish(
            holders.duplicate_phones(profiles)
        )


def write_alerts_with_metrics(records: DataFrame, output_path: str) -> DataFrame:
    """Write phone alerts for a raw update log and return the row count and null key count of each stage.

    Metrics are observed during the writes, so they require no extra pass over the data.
    """
    observations = {}
    decoded = decode_updates(records).drop("person", "email", "payload_ts").distinct()
    decoded, observations["read"] = observe_stage(decoded, "record_key")
    updates, observations["decoded"] = observe_stage(
        filter_valid(decoded), "record_key"
    )
    updates = stage(updates)

    customer_ids, observations["profiles"] = observe_stage(
        first_customer_id(updates, LOG_ORDER), "customer_id"
    )
    entries = lookup(
        holders.phone_entries(updates), stage(customer_ids), ["record_key"]
    )
    entries, observations["phone_entries"] = observe_stage(entries, "customer_id")

    is_first_page = (F.col("page_no") == 1).cast("int")
    holder_pages, observations["numbers"] = observe_stage(
        holders.build_holder_pages(stage(entries)), "phone", is_first_page
    )
    alerts, observations["alerts"] = observe_stage(
        holders.filter_shared_contacts(holder_pages), "phone", is_first_page
    )
    Table(records.sparkSession, output_path).publish(alerts)

    metrics = pa.Table.from_pylist(
        [
            {"stage": name, **observation.get}
            for name, observation in observations.items()
        ]
    )
    return records.sparkSession.createDataFrame(metrics).select(
        "stage", "row_count", "null_keys"
    )
