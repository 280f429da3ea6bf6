"""Transformations that prepare typed updates for the profile logic. All support streaming DataFrames as well."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.contacts import phone_digits
from custory.functions.instants import truncate_to_millis
from custory.operators.decode import decode_updates
from custory.schemas import ATTRIBUTES


def subscribe(records: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Filter records to the given topics, or return all records if `topics` is None."""
    return (
        records if topics is None else records.where(F.col("topic").isin(list(topics)))
    )


def read_updates(records: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """Return the valid records of the update topics as typed updates, keeping duplicates."""
    return filter_valid(decode_updates(subscribe(records, topics)))


def filter_valid(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason")


def drop_null_keys(updates: DataFrame) -> DataFrame:
    """Drop updates with a null `record_key`, as they belong to no profile."""
    return updates.where(F.col("record_key").isNotNull())


def union_updates(*feeds: DataFrame) -> DataFrame:
    """Union update feeds by column name. A feed may lack the element columns of the other kinds."""
    return reduce(
        lambda merged, feed: merged.unionByName(feed, allowMissingColumns=True), feeds
    )


def assign_event_time(updates: DataFrame) -> DataFrame:
    """Set `event_time` to `record_ts` truncated to milliseconds; the producer's `payload_ts` is not trusted."""
    return updates.withColumn("event_time", truncate_to_millis("record_ts")).drop(
        "payload_ts"
    )


def mask_elements_by_kind(updates: DataFrame) -> DataFrame:
    """Null out the elements that do not match the update's kind. For a combined update, all become null."""
    return updates.withColumns(
        {a.column: F.when(is_kind(a.kind), F.col(a.column)) for a in ATTRIBUTES}
    )


def is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def has_phone_number() -> Column:
    """Match phone updates with a number. This filter is pushed down to the scan and avoids computing digits twice."""
    return is_kind("phone") & F.col("phone.phone_number").isNotNull()


def extract_phone_digits() -> Column:
    """Return the digits of a phone update's number, or null for other kinds and for updates without a number."""
    return F.when(is_kind("phone"), phone_digits("phone.phone_number"))


def extract_email_address() -> Column:
    """Return an email update's address without normalizing it, or null for other kinds."""
    return F.when(is_kind("email"), F.col("email.address"))
