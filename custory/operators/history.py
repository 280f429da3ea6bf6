"""Build attribute histories as flat SCD Type 2 rows: each update opens a version and closes the previous one.

A history is one customer's updates of one kind, in arrival order. Every update opens a version, even if its element
is null or unchanged, and all contact types share the same history. A late record therefore produces a version that
ends before it starts; see `custory.operators.timeline` for views ordered by event time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.picks import position
from custory.operators.events import (
    drop_null_keys,
    mask_elements_by_kind,
    assign_event_time,
)
from custory.plans.ordered import OrderedGroups, first_so_far, following, row_number
from custory.plans.skew import find_hot_keys
from custory.plans.staging import stage
from custory.schemas import ARRIVAL_ORDER, ATTRIBUTE_KINDS

HISTORY_KEY = ("record_key", "kind")
ELEMENT_FIELDS = ("first_name", "last_name", "contact_type", "contact")
ENTRY_SCHEMA = (
    "record_key string, kind string, entry_no bigint, valid_from timestamp, valid_to timestamp, has_element boolean, "
    "first_name string, last_name string, contact_type string, contact string"
)


def build_history_entries(updates: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build the history entry that each update opens, without `entry_no` or `valid_to`."""
    attribute_updates = mask_elements_by_kind(
        assign_event_time(
            drop_null_keys(updates).where(F.col("kind").isin(ATTRIBUTE_KINDS))
        )
    )
    return attribute_updates.select(
        *HISTORY_KEY,
        *order_by,
        F.col("event_time").alias("valid_from"),
        (
            F.col("person").isNotNull()
            | F.col("email").isNotNull()
            | F.col("phone").isNotNull()
        ).alias("has_element"),
        "person.first_name",
        "person.last_name",
        F.coalesce("email.email_type", "phone.phone_type").alias("contact_type"),
        F.coalesce("email.address", "phone.phone_number").alias("contact"),
    )


def attribute_history(
    updates: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return all versions, with `entry_no` starting at 1 in each history and a null `valid_to` for the current one."""
    histories = OrderedGroups.of(
        build_history_entries(updates, order_by), HISTORY_KEY, order_by
    ).distinct()
    versions = histories.annotate(
        entry_no=row_number(), valid_to=following("valid_from")
    ).rows()
    return versions.select(
        *HISTORY_KEY,
        "entry_no",
        "valid_from",
        "valid_to",
        "has_element",
        *ELEMENT_FIELDS,
    )


def compute_history_upserts(
    stored: DataFrame | None, entries: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert, keyed by `HISTORY_KEY` and `entry_no`, to merge new `entries` into a stored history.

    `stored` has the columns of the result plus `_commit`, and may still contain superseded versions of its rows. Only
    the tail of each affected history is rebuilt, starting at the entry before the first new one. For in-order updates
    that is one stored row per history, regardless of its length. Entries that are already stored produce no upserts.
    """
    null_stored_columns = {
        "old_no": F.lit(None).cast("bigint"),
        "old_next": F.when(F.lit(False), position(order_by)),
    }
    affected_entries = entries.withColumns(null_stored_columns)
    if stored is not None:
        affected_entries = stage(
            _union_affected_entries(stored, affected_entries, order_by)
        )
    histories = OrderedGroups.of(affected_entries, HISTORY_KEY, order_by)
    rebuilt = (
        (histories.distinct() if stored is None else histories)
        .annotate(
            place=row_number(),
            head=first_so_far(F.struct("old_no")),
            successor=following(
                F.struct(position(order_by).alias("position"), "valid_from")
            ),
        )
        .rows()
        .withColumns(
            {
                "entry_no": F.coalesce("head.old_no", F.lit(1)) + F.col("place") - 1,
                "valid_to": F.col("successor.valid_from"),
                "next_position": F.col("successor.position"),
            }
        )
    )
    is_unchanged = F.col("old_no").eqNullSafe(F.col("entry_no")) & F.col(
        "old_next"
    ).eqNullSafe(F.col("next_position"))
    return rebuilt.where(~is_unchanged).select(
        *entries.columns, "entry_no", "valid_to", "next_position"
    )


def _union_affected_entries(
    stored: DataFrame, new_entries: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Union the new entries with the stored entries from the first new position onward, plus the one before it."""

    def extends_to(bound: Column) -> Column:
        return F.col("next_position").isNull() | (F.col("next_position") >= bound)

    entry_position = position(order_by)
    first_new_position = F.col("first_new")
    first_new_by_key = new_entries.groupBy(*HISTORY_KEY).agg(
        F.min(entry_position).alias("first_new")
    )
    # Filter out entries closed before the start of the batch at the scan, so most of the history is never shuffled.
    recent = stored.where(extends_to(new_entries.agg(F.min(entry_position)).scalar()))
    affected_stored = (
        find_hot_keys(stored, HISTORY_KEY)
        .join(recent, first_new_by_key)
        .where(extends_to(first_new_position))
        .withColumnsRenamed({"entry_no": "old_no", "next_position": "old_next"})
    )
    # Superseded versions of earlier entries can pass that filter too, so deduplicate by `slot`. All entries before the
    # first new one share a null `slot`, and only the last is kept. For any other `slot`, the latest stored version
    # takes precedence over an incoming duplicate.
    candidates = affected_stored.select(
        *new_entries.columns,
        "_commit",
        F.when(entry_position >= first_new_position, entry_position).alias("slot"),
    ).unionByName(
        new_entries.withColumns({"_commit": F.lit(0), "slot": entry_position})
    )
    latest_row = F.max_by(
        F.struct(*new_entries.columns), F.struct(*order_by, "_commit")
    )
    return (
        candidates.groupBy(*HISTORY_KEY, "slot")
        .agg(latest_row.alias("row"))
        .select("row.*")
    )
