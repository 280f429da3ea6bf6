"""Queries for shared phone numbers and email addresses, and the customers they connect."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from custory.jobs import analysis
from custory.jobs import profiles as profile_jobs
from custory.operators import holders, identity, timeline
from custory.operators.documents import read_profiles
from custory.queries import output_path
from custory.schemas import RECORD_ID_COLUMNS
from custory.sources.dataset import Dataset
from custory.sources.replay import split_by_arrival

SCREENING_START = datetime(2025, 3, 1, tzinfo=UTC)


def shared_phone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers ever held by more than one customer, using the raw profile documents."""
    records = Dataset(spark, data_dir).profile_log()
    output_dir = output_path(spark, "alerts")
    pages = profile_jobs.alert_shared_phones(
        records, f"{output_dir}/alerts", f"{output_dir}/quarantine"
    )
    return holders.merge_holder_pages(pages)


def requests_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline as one batch: raw requests to log, log to profiles, and profiles to alerts."""
    pages = profile_jobs.requests_to_alerts(
        Dataset(spark, data_dir).requests(), output_path(spark, "system")
    )
    return holders.merge_holder_pages(pages)


def explode_profile_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per phone history entry in each profile document, with the number normalized to digits."""
    documents = read_profiles(Dataset(spark, data_dir).profile_log())
    profiles = documents.select(*RECORD_ID_COLUMNS, "customer_id", "phones").distinct()
    entries = holders.normalize_phones(
        holders.explode_phones(profiles, *RECORD_ID_COLUMNS)
    )
    return entries.select(
        *RECORD_ID_COLUMNS,
        "entry_no",
        "customer_id",
        "phone_number",
        "phone",
        "valid_from",
        "valid_to",
    )


def phone_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the persisted phone-to-holders index incrementally from two batches of updates, and return it."""
    output_dir = output_path(spark, "holders")
    for batch_no, batch_df in enumerate(
        split_by_arrival(Dataset(spark, data_dir).updates(), "seq", parts=2)
    ):
        index = profile_jobs.index_phone_holders(
            batch_df, f"{output_dir}/index", f"{output_dir}/state", f"load-{batch_no}"
        )
    return index.read()


def alert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that added a second or subsequent holder to a phone number."""
    return holders.alert_changelog(Dataset(spark, data_dir).updates())


def shared_email_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses ever used by more than one customer."""
    pages = profile_jobs.alert_shared_emails(
        Dataset(spark, data_dir).updates(), output_path(spark, "alerts")
    )
    return holders.merge_holder_pages(pages)


def concurrent_phone_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each shared phone number was held concurrently or only sequentially."""
    return timeline.concurrent_phone_sharing(Dataset(spark, data_dir).updates())


def phone_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transfer of a phone number from one customer to another."""
    return timeline.phone_handovers(Dataset(spark, data_dir).updates())


def known_phone_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen phone numbers submitted from March 2025 onwards against a Bloom filter of all earlier numbers."""
    updates = Dataset(spark, data_dir).updates()
    return analysis.screen_new_phones(
        updates, SCREENING_START, output_path(spark, "filter")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers that are transitively connected by shared phone numbers or email addresses."""
    return identity.build_identity_clusters(Dataset(spark, data_dir).updates())


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record for each group of accounts with the same name and a shared contact."""
    return analysis.merge_duplicate_accounts(
        Dataset(spark, data_dir).updates(), output_path(spark, "masters")
    )


def abuse_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distance, in shared-contact hops, from the nearest confirmed abusive account."""
    dataset = Dataset(spark, data_dir)
    return identity.abuse_link_distance(dataset.updates(), dataset.reviews())


def abuse_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from confirmed abusive accounts through shared contacts."""
    dataset = Dataset(spark, data_dir)
    return identity.abuse_risk_scores(dataset.updates(), dataset.reviews())


def similar_email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate email addresses that exact matching misses."""
    return identity.find_similar_emails(Dataset(spark, data_dir).updates())
