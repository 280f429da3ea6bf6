"""Attribute histories and full profiles, stored as one row per history entry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.functions.picks import position
from custory.operators.events import is_kind, drop_null_keys
from custory.operators.history import (
    HISTORY_KEY,
    ELEMENT_FIELDS,
    ENTRY_SCHEMA,
    compute_history_upserts,
    build_history_entries,
)
from custory.operators.profiles import build_profile_pages
from custory.plans.pruning import prune_by_keys
from custory.plans.skew import lookup
from custory.plans.staging import stage
from custory.schemas import (
    ARRIVAL_ORDER,
    ATTRIBUTE_KINDS,
    ATTRIBUTES,
    LOG_ORDER,
    NAME,
    Attribute,
)
from custory.sources.tables import KeyedTable

HEADER_KIND = "profile"

ENTRY_KEY = (*HISTORY_KEY, "entry_no")
LOG_POSITION_SCHEMA = "log_offset bigint, topic string, partition_id bigint"


class HistoryStore:
    """Attribute history built from typed updates. Supports late updates that fall between existing entries."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, f"{ENTRY_SCHEMA}, seq bigint, next_position bigint", ENTRY_KEY
        )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Merge `updates` in one commit and return the changed rows. Merging the same updates again changes none."""
        stored = (
            prune_by_keys(self.table.versions(), updates, "record_key")
            if self.table.exists()
            else None
        )
        return self.table.upsert(
            compute_history_upserts(
                stored, build_history_entries(updates, ARRIVAL_ORDER), ARRIVAL_ORDER
            )
        )

    def read(self) -> DataFrame:
        is_current = F.col("next_position").isNull().alias("is_current")
        return self.table.read().select(
            "seq", *HISTORY_KEY, "valid_from", "valid_to", is_current, *ELEMENT_FIELDS
        )


class ProfileStore:
    """Profiles built from a raw update log and stored as a changelog.

    A commit contains a header row with the customer ID for each affected profile, plus any new or changed entries.
    This keeps commit size proportional to the input, even for customers with long histories.
    """

    def __init__(self, spark: SparkSession, path: str):
        header_ddl = "customer_id string, has_entries boolean"
        schema = f"{ENTRY_SCHEMA}, {header_ddl}, {LOG_POSITION_SCHEMA}, next_position struct<{LOG_POSITION_SCHEMA}>"
        self.changelog = KeyedTable(spark, path, schema, ENTRY_KEY)

    def merge(self, updates: DataFrame, batch: str | None = None) -> DataFrame:
        """Merge staged, decoded log records in one commit and return its rows."""
        stored = self.changelog.versions()
        stored_entries = None
        if self.changelog.exists():
            stored = prune_by_keys(stored, updates, "record_key")
            stored_entries = stored.where(~is_kind(HEADER_KIND))
        entries = compute_history_upserts(
            stored_entries, build_history_entries(updates, LOG_ORDER), LOG_ORDER
        )
        headers = _build_header_rows(
            drop_null_keys(updates), stored.where(is_kind(HEADER_KIND))
        )
        return self.changelog.upsert(
            entries.unionByName(headers, allowMissingColumns=True), batch
        )

    def entries(self, *extra_columns: str) -> DataFrame:
        """Return all history entries with their customer ID. A profile with no entries gets one row of kind 'none'."""
        headers = self.changelog.read(where=is_kind(HEADER_KIND))
        entries = stage(
            self.changelog.read(where=~is_kind(HEADER_KIND)).drop("customer_id")
        )
        entries_with_ids = lookup(
            entries, headers.select("record_key", "customer_id"), ["record_key"]
        )
        empty_profiles = headers.where(~F.col("has_entries")).withColumn(
            "kind", F.lit("none")
        )
        return entries_with_ids.unionByName(empty_profiles).select(
            *ENTRY_KEY,
            "customer_id",
            "valid_from",
            "valid_to",
            "has_element",
            *ELEMENT_FIELDS,
            *extra_columns,
        )

    def pages(self, keys: DataFrame | None = None) -> DataFrame:
        """Return full profiles in the `build_profile_pages` format, optionally limited to `keys`."""

        def build_element(attribute: Attribute) -> Column:
            fields = (
                ("first_name", "last_name")
                if attribute == NAME
                else ("contact_type", "contact")
            )
            return F.when(
                F.col("has_element"), F.struct(*fields).cast(attribute.element_type)
            )

        elements = {
            attribute.column: build_element(attribute) for attribute in ATTRIBUTES
        }
        df = stage(self.changelog.read(among=keys)).withColumns(
            {"record_ts": F.col("valid_from"), **elements}
        )
        return build_profile_pages(df, ["kind", "entry_no"])


def _build_header_rows(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Build a header row for each affected profile, with the log position of the record that supplied its ID."""
    columns = ["record_key", "customer_id", *LOG_ORDER, "has_entries"]
    incoming = updates.withColumn(
        "has_entries", F.col("kind").isin(ATTRIBUTE_KINDS)
    ).select(columns)
    first_id = F.min(
        F.when(F.col("customer_id").isNotNull(), position([*LOG_ORDER, "customer_id"]))
    )
    return (
        incoming.union(
            stored.select(columns).join(
                updates.select("record_key").distinct(), "record_key", "left_semi"
            )
        )
        .groupBy("record_key")
        .agg(first_id.alias("id"), F.bool_or("has_entries").alias("has_entries"))
        .select(
            "record_key",
            F.lit(HEADER_KIND).alias("kind"),
            F.lit(0).alias("entry_no"),
            "id.*",
            "has_entries",
        )
    )
