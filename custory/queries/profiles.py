"""Queries for ingestion, customer profiles and attribute histories."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from custory.functions.instants import MICROS_PER_DAY, period_index
from custory.jobs import ingest
from custory.jobs.profiles import build_profiles
from custory.operators import documents, history, profiles, timeline
from custory.queries import output_path
from custory.sources.dataset import Dataset
from custory.sources.replay import split_by_arrival
from custory.stores.histories import HistoryStore

MONTH_STARTS = [datetime(2025, month, 1, tzinfo=UTC) for month in (2, 3, 4)]


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw requests to a new update log and return a receipt for each."""
    output_dir = output_path(spark, "ingest")
    return ingest.ingest_requests(
        Dataset(spark, data_dir).requests(),
        f"{output_dir}/log",
        f"{output_dir}/refused",
    )


def profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one profile per customer from the raw update log, with its current name and three histories."""
    output_dir = output_path(spark, "profiles")
    pages = build_profiles(
        Dataset(spark, data_dir).update_log(),
        f"{output_dir}/profiles",
        f"{output_dir}/quarantine",
    )
    return profiles.merge_profile_pages(pages)


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each name, email address and phone number with its validity interval."""
    return history.attribute_history(Dataset(spark, data_dir).updates())


def history_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates into the history store in three batches split on day boundaries and return the result."""
    store = HistoryStore(spark, output_path(spark, "history"))
    for batch in split_by_arrival(
        Dataset(spark, data_dir).updates(),
        period_index("record_ts", MICROS_PER_DAY),
        parts=3,
    ):
        store.merge(batch)
    return store.read()


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat row per customer with the current name, email address and phone number."""
    return profiles.build_current_profiles(Dataset(spark, data_dir).updates())


def profiles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flat profile snapshots as of the start of each month."""
    return profiles.profiles_as_of(Dataset(spark, data_dir).updates(), MONTH_STARTS)


def profile_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of the customer's profile after each update."""
    return profiles.profile_changelog(Dataset(spark, data_dir).updates())


def key_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record keys with multiple customer IDs and customer IDs with multiple record keys."""
    return profiles.key_id_conflicts(Dataset(spark, data_dir).updates())


def contact_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild histories in timestamp order per contact type, merging consecutive duplicate values."""
    return timeline.repair_contact_history(Dataset(spark, data_dir).updates())


def phone_change_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone number change with the customer's email address as of that change."""
    return timeline.phone_change_notices(Dataset(spark, data_dir).updates())


def profile_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of all customers and of those with a name, email address and phone number."""
    return timeline.compute_daily_coverage(Dataset(spark, data_dir).updates())


def profile_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published profile documents whose histories fail validation."""
    return documents.audit_documents(
        documents.read_profiles(Dataset(spark, data_dir).profile_log())
    )


def profile_document_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history entries added or removed in each version of a profile document."""
    return documents.diff_documents(
        documents.read_profiles(Dataset(spark, data_dir).profile_log())
    )
