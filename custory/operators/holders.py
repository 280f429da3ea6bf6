"""Track all past and present holders of each phone number or email address, and alert on shared contacts.

Holders are identified by customer id, so two keys with the same id count as one holder and keys without an id are
ignored. Holders are never removed, so a number that was only reassigned also raises an alert.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.functions.contacts import folded, is_email_address, phone_digits
from custory.functions.instants import truncate_to_millis
from custory.operators.events import (
    extract_email_address,
    extract_phone_digits,
    has_phone_number,
    drop_null_keys,
)
from custory.operators.profiles import first_customer_id
from custory.plans.ordered import OrderedGroups, first_so_far, row_number
from custory.plans.pages import merge_pages, paginate
from custory.plans.skew import find_hot_keys, lookup
from custory.plans.staging import stage

HOLDER_PAGE_SCHEMA = "phone string, page_no bigint, page_count bigint, customer_ids array<string>, holder_count bigint"


def explode_phones(profiles: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per open or closed phone history entry with a number. `entry_no` is its 1-based array index."""
    entries = profiles.select(
        *passthrough_columns,
        "customer_id",
        F.posexplode("phones").alias("index", "entry"),
    )
    return entries.where(F.col("entry.element.phone_number").isNotNull()).select(
        *passthrough_columns,
        (F.col("index") + 1).cast("bigint").alias("entry_no"),
        "customer_id",
        "entry.element.phone_number",
        "entry.valid_from",
        "entry.valid_to",
    )


def normalize_phones(df: DataFrame, column: str = "phone_number") -> DataFrame:
    """Add `phone`, the normalized key used to match phone numbers."""
    return df.withColumn("phone", phone_digits(column))


def phone_entries(updates: DataFrame) -> DataFrame:
    """Return (record_key, phone, valid_from) for each phone update that has a key and a number."""
    phone_updates = drop_null_keys(updates).where(has_phone_number())
    return phone_updates.select(
        "record_key",
        extract_phone_digits().alias("phone"),
        truncate_to_millis("record_ts").alias("valid_from"),
    )


def holdings(
    entries: DataFrame, contact_column: str = "phone", greatest: Sequence[str] = ()
) -> DataFrame:
    """Return one row per contact and customer id, with the earliest `valid_from`. The result can be re-aggregated."""
    return (
        entries.where(F.col("customer_id").isNotNull())
        .groupBy(contact_column, "customer_id")
        .agg(
            F.min("valid_from").alias("valid_from"),
            *(F.max(name).alias(name) for name in greatest),
        )
    )


def build_holder_pages(
    entries: DataFrame, contact_column: str = "phone", greatest: Sequence[str] = ()
) -> DataFrame:
    """Build a paginated list of each contact's distinct holders from (contact, customer_id, valid_from) rows."""
    return paginate_holders(
        stage(holdings(entries, contact_column, greatest)), contact_column, greatest
    )


def paginate_holders(
    staged_holdings: DataFrame,
    contact_column: str = "phone",
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Paginate the staged output of `holdings`, ordered by `valid_from` (nulls last) and then by customer id."""
    sortable = staged_holdings.withColumn("is_undated", F.col("valid_from").isNull())
    pages = paginate(
        sortable,
        [contact_column],
        ["is_undated", "valid_from", "customer_id"],
        "customer_id",
        greatest,
    )
    holder_columns = (
        F.col("items").alias("customer_ids"),
        F.col("item_count").alias("holder_count"),
    )
    return pages.select(
        contact_column, "page_no", "page_count", *holder_columns, *greatest
    )


def filter_shared_contacts(pages: DataFrame, min_holders: int = 2) -> DataFrame:
    return pages.where(F.col("holder_count") >= min_holders)


def merge_holder_pages(pages: DataFrame) -> DataFrame:
    """Merge the pages from `build_holder_pages` into one row per contact."""
    return merge_pages(pages, ["customer_ids"])


def duplicate_phones(profiles: DataFrame, min_holders: int = 2) -> DataFrame:
    """Return holder pages for the numbers that occur in the histories of at least `min_holders` customers."""
    return filter_shared_contacts(
        build_holder_pages(normalize_phones(explode_phones(profiles))), min_holders
    )


def with_profile_ids(
    entries: DataFrame, customer_ids: DataFrame, contact_column: str = "phone"
) -> DataFrame:
    """Return the earliest entry per key and contact, joined to the key's `customer_id` from `customer_ids`."""
    earliest = entries.groupBy("record_key", contact_column).agg(
        F.min("valid_from").alias("valid_from")
    )
    return find_hot_keys(entries, ["record_key"]).join(earliest, customer_ids)


def find_duplicate_emails(updates: DataFrame, min_holders: int = 2) -> DataFrame:
    """Return holder pages for shared email addresses. `spellings` counts each address's distinct raw variants."""
    raw_emails = (
        drop_null_keys(updates)
        .where(is_email_address(extract_email_address()))
        .select(
            "record_key",
            extract_email_address().alias("spelling"),
            F.col("record_ts").alias("valid_from"),
        )
    )
    emails_with_ids = with_profile_ids(
        raw_emails, first_customer_id(updates).dropna(), "spelling"
    )
    normalized = stage(
        emails_with_ids.select(
            folded("spelling").alias("address"), "spelling", "customer_id", "valid_from"
        )
    )
    # Nearly every address is used by only one key, so filter to repeated addresses before building holder pages.
    repeated_addresses = (
        normalized.groupBy("address")
        .agg(
            F.count_distinct("spelling").alias("spellings"),
            F.count("*").alias("givers"),
        )
        .where(F.col("givers") >= min_holders)
    )
    return filter_shared_contacts(
        build_holder_pages(
            lookup(normalized, repeated_addresses, ["address"]),
            "address",
            ["spellings"],
        ),
        min_holders,
    )


def alert_changelog(updates: DataFrame) -> DataFrame:
    """Return the updates at which each number gained its second and subsequent holders, numbered in arrival order.

    A key becomes a holder once its updates have supplied both the number and a customer id, whichever comes later.
    """
    keyed_updates = drop_null_keys(updates).withColumn(
        "valid_from", F.struct("seq", "record_ts")
    )
    customer_ids = (
        keyed_updates.dropna(subset="customer_id")
        .groupBy("record_key")
        .agg(
            F.min_by("customer_id", "seq").alias("customer_id"),
            F.min("valid_from").alias("identified"),
        )
    )
    phone_updates = keyed_updates.where(has_phone_number()).select(
        "record_key", extract_phone_digits().alias("phone"), "valid_from"
    )
    holder_additions = stage(
        with_profile_ids(phone_updates, customer_ids)
        .groupBy("phone", "customer_id")
        .agg(F.min(F.greatest("valid_from", "identified")).alias("joined"))
        .select(
            "phone",
            "customer_id",
            "joined.seq",
            F.col("joined.record_ts").alias("alerted_at"),
        )
    )
    ranked_holders = OrderedGroups.of(holder_additions, ["phone"], ["seq"]).annotate(
        holder_no=row_number(), first_customer_id=first_so_far("customer_id")
    )
    return (
        ranked_holders.rows()
        .where(F.col("holder_no") > 1)
        .select(
            "phone",
            "holder_no",
            "customer_id",
            "first_customer_id",
            "seq",
            "alerted_at",
        )
    )
