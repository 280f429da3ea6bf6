"""Standalone queries for individual steps of the request-to-alert pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.jobs import ingest
from custory.operators import documents, holders, profiles, quality
from custory.operators.encode import encode_profile_payload, encode_update_payload
from custory.plans.staging import stage
from custory.queries import output_path
from custory.schemas import ALERT_TOPIC, PROFILE_TOPIC, RECORD_ID_COLUMNS
from custory.sources.dataset import Dataset
from custory.sources.topics import StoredLog


def ingest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each accepted request to a keyed record with a type-tagged payload."""
    validated = ingest.ingest_updates(Dataset(spark, data_dir).requests())
    accepted = validated.where(F.col("status") == ingest.ACCEPTED)
    return accepted.select("request_id", "topic", "record_key", "payload").distinct()


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed updates to a new log and return their assigned partitions and offsets."""
    updates = Dataset(spark, data_dir).updates()
    records = updates.select(
        "seq",
        "topic",
        "record_key",
        "record_ts",
        encode_update_payload().alias("payload"),
    )
    requests = stage(records.distinct()).withColumnRenamed("seq", "request_id")
    published = StoredLog(spark, output_path(spark, "log")).send(
        requests, ["request_id"]
    )
    return published.select(
        F.col("request_id").alias("seq"), "record_key", *RECORD_ID_COLUMNS, "record_ts"
    )


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile changelog in one batch and return the latest document for each customer."""
    latest = documents.get_latest_profiles(
        documents.read_profiles(Dataset(spark, data_dir).profile_log())
    )
    return latest.select(
        "record_key",
        "log_offset",
        "customer_id",
        "current_name",
        "names",
        "emails",
        "phones",
    )


def customer360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate typed updates into full profiles, paginating the histories of hot keys."""
    return profiles.build_profile_pages(Dataset(spark, data_dir).updates())


def first_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first customer ID for each key, which its profile retains."""
    return profiles.first_customer_id(Dataset(spark, data_dir).updates())


def current_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name in each key's profile."""
    return profiles.current_name(Dataset(spark, data_dir).updates())


def duplicate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers used by multiple customers across all typed updates, with paginated holder lists."""
    updates = Dataset(spark, data_dir).updates()
    entries = holders.with_profile_ids(
        holders.phone_entries(updates), profiles.first_customer_id(updates)
    )
    return holders.filter_shared_contacts(holders.build_holder_pages(entries))


def write_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each key's document for the profile topic, paginated so that no task has to hold a full history."""
    pages = customer360(spark, data_dir).withColumn("topic", F.lit(PROFILE_TOPIC))
    return pages.select(
        "topic",
        "record_key",
        "page_no",
        "page_count",
        encode_profile_payload().alias("payload"),
    )


def write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each shared phone number's customer IDs as paginated JSON arrays for the alert topic."""
    pages = duplicate_phones(spark, data_dir).withColumns(
        {"topic": F.lit(ALERT_TOPIC), "record_key": F.col("phone")}
    )
    return pages.select(
        "topic",
        "record_key",
        "page_no",
        "page_count",
        F.to_json("customer_ids").alias("payload"),
    )


def sender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per topic and update kind, where the profile logic overrides the source topic or sender timestamp."""
    return quality.build_sender_report(Dataset(spark, data_dir).updates())
