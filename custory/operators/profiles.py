"""Customer profiles, built by applying each record key's updates in arrival order.

A profile keeps its first non-null customer ID. The latest update of each kind is current, even if its element is null.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import truncate_to_millis, instant
from custory.functions.picks import first_non_null, last_where
from custory.operators.events import is_kind, drop_null_keys, mask_elements_by_kind
from custory.plans.ordered import (
    OrderedGroups,
    first_so_far,
    following,
    group_first,
    group_last,
    group_size,
    last_so_far,
    row_number,
    running_sum,
)
from custory.plans.pages import merge_pages, get_page_number
from custory.plans.skew import find_hot_keys, lookup
from custory.plans.staging import stage
from custory.schemas import ARRIVAL_ORDER, ATTRIBUTES, Attribute

ATTRIBUTE_COLUMNS = [attribute.column for attribute in ATTRIBUTES]


def first_customer_id(
    updates: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each key's first non-null customer ID, or null if it has none."""
    return (
        drop_null_keys(updates).groupBy("record_key").agg(_first_customer_id(order_by))
    )


def current_name(
    updates: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each key's latest name element, even if it is null."""
    latest_name = last_where(is_kind("name"), F.col("person"), order_by)
    return (
        drop_null_keys(updates)
        .groupBy("record_key")
        .agg(latest_name.alias("current_name"))
    )


def build_profile_pages(
    updates: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Build full profiles, splitting the histories of hot keys across multiple numbered pages."""
    with_valid_from = mask_elements_by_kind(drop_null_keys(updates)).withColumn(
        "valid_from", truncate_to_millis("record_ts")
    )
    profile_columns = [
        "record_key",
        "kind",
        "customer_id",
        "valid_from",
        *ATTRIBUTE_COLUMNS,
    ]
    projected = with_valid_from.select(
        *profile_columns, *(name for name in order_by if name not in profile_columns)
    )
    annotated = (
        OrderedGroups.of(projected, ["record_key"], order_by)
        .distinct()
        .annotate(
            update_no=row_number(),
            update_count=group_size(),
            profile_id=group_first("customer_id"),
            last_name_update=group_last(F.when(is_kind("name"), F.struct("person"))),
            **{
                f"next_{a.kind}": following(
                    F.when(is_kind(a.kind), F.col("valid_from"))
                )
                for a in ATTRIBUTES
            },
        )
        .rows()
    )

    def collect_history(attribute: Attribute) -> Column:
        entry = F.struct(
            "valid_from",
            F.col(f"next_{attribute.kind}").alias("valid_to"),
            F.col(attribute.column).alias("element"),
        )
        numbered_entry = F.when(
            is_kind(attribute.kind), F.struct("update_no", entry.alias("entry"))
        )
        return F.sort_array(F.collect_list(numbered_entry))["entry"].alias(
            attribute.history
        )

    return annotated.groupBy(
        "record_key",
        get_page_number(updates, F.col("update_no")).alias("page_no"),
        get_page_number(updates, F.col("update_count")).alias("page_count"),
        F.col("profile_id").alias("customer_id"),
        F.col("last_name_update.person").alias("current_name"),
    ).agg(*map(collect_history, ATTRIBUTES))


def merge_profile_pages(pages: DataFrame) -> DataFrame:
    """Merge the output of `build_profile_pages` into one row per key."""
    return merge_pages(pages, [attribute.history for attribute in ATTRIBUTES])


def build_current_profiles(
    updates: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Build one flat row per key with its customer ID, current name, email and phone number, and update count."""
    return (
        _flatten_updates(updates, *order_by)
        .distinct()
        .groupBy("record_key")
        .agg(*_current_value_aggregates(order_by), F.count("*").alias("update_count"))
    )


def profiles_as_of(
    updates: DataFrame,
    as_of_times: Sequence[datetime],
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Build a snapshot of the flat profiles for each as-of time, from the updates timestamped at or before it."""
    return (
        _flatten_updates(updates, *order_by, "record_ts")
        .withColumn(
            "as_of", F.explode(F.array(*map(instant, sorted(set(as_of_times)))))
        )
        .where(F.col("record_ts") <= F.col("as_of"))
        .groupBy("record_key", "as_of")
        .agg(*_current_value_aggregates(order_by))
        .select(
            "as_of",
            "record_key",
            "customer_id",
            "first_name",
            "last_name",
            "address",
            "phone_number",
        )
    )


def profile_changelog(
    updates: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the state of the profile after each update.

    Each version stores only the lengths of its histories: length n means the first n entries of `attribute_history`.
    This keeps the changelog linear in the number of updates, whereas repeating the lists would be quadratic.
    """
    projected = drop_null_keys(updates).select(
        "record_key", *order_by, "kind", "customer_id", *ATTRIBUTE_COLUMNS
    )
    versions = (
        OrderedGroups.of(projected, ["record_key"], order_by)
        .distinct()
        .annotate(
            version_no=row_number(),
            profile_id=first_so_far("customer_id"),
            **{
                f"{a.kind}_entries": running_sum(is_kind(a.kind).cast("int"))
                for a in ATTRIBUTES
            },
            **{
                f"last_{a.kind}": last_so_far(
                    F.when(is_kind(a.kind), F.struct(a.column))
                )
                for a in ATTRIBUTES
            },
        )
    )
    return versions.rows().select(
        *order_by,
        "record_key",
        "version_no",
        F.col("profile_id").alias("customer_id"),
        *(f"{a.kind}_entries" for a in ATTRIBUTES),
        *(f"last_{a.kind}.{a.column}" for a in ATTRIBUTES),
    )


def key_id_conflicts(updates: DataFrame) -> DataFrame:
    """Find (key, customer ID) pairs where the key has multiple IDs, mixing profiles, or the ID has multiple keys."""
    pairs = stage(
        drop_null_keys(updates)
        .where(F.col("customer_id").isNotNull())
        .select("record_key", "customer_id", "seq")
        .distinct()
        .groupBy("record_key", "customer_id")
        .agg(F.count("*").alias("update_count"), F.min("seq").alias("first_seq"))
    )
    multi_id_keys = (
        pairs.groupBy("record_key")
        .agg(F.count("*").alias("ids_of_key"), F.min("first_seq").alias("profile_seq"))
        .where(F.col("ids_of_key") > 1)
    )
    multi_key_ids = (
        pairs.groupBy("customer_id")
        .agg(F.count("*").alias("keys_of_id"))
        .where(F.col("keys_of_id") > 1)
    )
    joined = find_hot_keys(pairs, ["customer_id"]).join(
        lookup(pairs, multi_id_keys, ["record_key"], "left"), multi_key_ids, "left"
    )
    return joined.where(F.coalesce("ids_of_key", "keys_of_id").isNotNull()).select(
        "record_key",
        "customer_id",
        F.coalesce("ids_of_key", F.lit(1)).alias("ids_of_key"),
        F.coalesce("keys_of_id", F.lit(1)).alias("keys_of_id"),
        "update_count",
        "first_seq",
        (F.coalesce("profile_seq", "first_seq") == F.col("first_seq")).alias(
            "is_profile_id"
        ),
    )


def _first_customer_id(order_by: Sequence[str]) -> Column:
    return first_non_null(F.col("customer_id"), order_by).alias("customer_id")


def _flatten_updates(updates: DataFrame, *extra_columns: str) -> DataFrame:
    fields = (
        "person.first_name",
        "person.last_name",
        "email.address",
        "phone.phone_number",
    )
    return drop_null_keys(updates).select(
        "record_key", "kind", "customer_id", *fields, *extra_columns
    )


def _current_value_aggregates(order_by: Sequence[str]) -> list[Column]:
    kind_by_field = {
        "first_name": "name",
        "last_name": "name",
        "address": "email",
        "phone_number": "phone",
    }
    latest_values = [
        last_where(is_kind(kind), F.col(field), order_by).alias(field)
        for field, kind in kind_by_field.items()
    ]
    return [_first_customer_id(order_by), *latest_values]
